"""Array column helpers that operate within a row, avoiding explode, groupBy and join."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def compact_or_null(values: Column | str) -> Column:
    """Return the non-null elements in order, or null if there are none."""
    return F.nullif(F.array_compact(values), F.array())


def or_empty(values: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(values, F.array())


def pattern_tags(categories: Column | str, attributes: Column | str) -> Column:
    """Concatenate a pattern's category names and attribute slugs (hyphens become spaces). Return null if empty."""
    attribute_tags = F.transform(attributes, lambda slug: F.translate(slug, "-", " "))
    return compact_or_null(F.concat(or_empty(categories), or_empty(attribute_tags)))


def lower_tags(tags: Column | str) -> Column:
    """Return the non-null tags in lowercase, keeping duplicates. Never null."""
    return F.transform(or_empty(F.array_compact(tags)), lambda tag: F.lower(tag))


def tag_set(tags: Column | str) -> Column:
    """Return the distinct lowercase tags sorted by code point. Never null."""
    return F.sort_array(F.array_distinct(lower_tags(tags)))
