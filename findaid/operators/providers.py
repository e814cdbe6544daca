"""Build the provider tables by flattening decoded responses and joining search hits with their details.

Each `..._INPUT` names the endpoints and columns that the responses must have been decoded with.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame

from findaid.functions.json import protect_numbers, restore_numbers
from findaid.functions.lists import pattern_tags
from findaid.functions.urls import pattern_url
from findaid.operators.relational import fill_defaults, last_per_key, lookup
from findaid.sources.endpoints import (
    PATTERN_DETAIL,
    PATTERN_SEARCH,
    REPO_SEARCH,
    SEARCH_ENDPOINTS,
    THING_DETAIL,
    THING_SEARCH,
)
from findaid.sources.responses import select_endpoint_pages, records

# The order in which records landed: by response, then by position within the response.
ARRIVAL_ORDER = ["seq", "pos"]

_REPO_COLUMNS = "repo_id url description readme license stargazer_count fork_count issues pull_requests topics".split()
_THING_COLUMNS = "thing_id url public_url name description license tags".split()

REPO_TABLE_INPUT = (REPO_SEARCH.only(*_REPO_COLUMNS),)
PATTERN_TABLE_INPUT = (
    PATTERN_SEARCH.only("pattern_id", "permalink", "name"),
    PATTERN_DETAIL.only("pattern_id", "notes", "categories", "attributes"),
)
THING_TABLE_INPUT = (
    THING_SEARCH.only("url", "like_count"),
    THING_DETAIL.only(*_THING_COLUMNS),
)
SECTION_TEXT_INPUT = (
    replace(THING_DETAIL.only("thing_id", "sections"), text=protect_numbers("body")),
)
SEARCH_RESULT_INPUT = tuple(endpoint.only("item_id") for endpoint in SEARCH_ENDPOINTS)


def extract_repo_nodes(decoded: DataFrame, *page_columns: Column | str) -> DataFrame:
    """Return one row per repository on each search page."""
    return records(select_endpoint_pages(decoded, REPO_SEARCH), *page_columns)


def extract_pattern_hits(decoded: DataFrame, *page_columns: Column | str) -> DataFrame:
    """Return the pattern search hits that have an id."""
    return records(
        select_endpoint_pages(decoded, PATTERN_SEARCH), *page_columns
    ).filter("pattern_id IS NOT NULL")


def extract_pattern_details(
    decoded: DataFrame, *page_columns: Column | str
) -> DataFrame:
    """Return the pattern detail records that have an id."""
    return records(
        select_endpoint_pages(decoded, PATTERN_DETAIL), *page_columns
    ).filter("pattern_id IS NOT NULL")


def extract_thing_hits(decoded: DataFrame, *page_columns: Column | str) -> DataFrame:
    """Return the thing search hits that have an id."""
    return records(select_endpoint_pages(decoded, THING_SEARCH), *page_columns).filter(
        "thing_id IS NOT NULL"
    )


def extract_thing_details(decoded: DataFrame, *page_columns: Column | str) -> DataFrame:
    """Return the thing detail records that have an id; those without one contain only an error message."""
    return records(select_endpoint_pages(decoded, THING_DETAIL), *page_columns).filter(
        "thing_id IS NOT NULL"
    )


def build_repo_table(responses: DataFrame) -> DataFrame:
    """Return one row per repository search hit; a missing README becomes an empty string."""
    return fill_defaults(extract_repo_nodes(responses, "facet"), "readme").selectExpr(
        *ARRIVAL_ORDER, "facet", *_REPO_COLUMNS
    )


def enrich_pattern_hits(responses: DataFrame) -> DataFrame:
    """Add the `tags` and other columns of the latest detail record to each pattern hit. Unmatched hits are kept."""
    details = extract_pattern_details(responses).withColumn(
        "tags", pattern_tags("categories", "attributes")
    )
    latest_details = last_per_key(
        details.drop("categories", "attributes"),
        ["pattern_id"],
        ARRIVAL_ORDER,
        has_detail="true",
    )
    return lookup(
        extract_pattern_hits(responses), latest_details, ["pattern_id"]
    ).fillna({"has_detail": False})


def build_pattern_table(responses: DataFrame) -> DataFrame:
    """Return one row per pattern hit, with its public URL and the notes and tags of its detail record."""
    hits_with_url = enrich_pattern_hits(responses).withColumn(
        "url", pattern_url("permalink")
    )
    return hits_with_url.selectExpr(
        *ARRIVAL_ORDER,
        "pattern_id",
        "permalink",
        "url",
        "name",
        "has_detail",
        "notes",
        "tags",
    )


def build_thing_table(responses: DataFrame) -> DataFrame:
    """Return one row per thing detail record, with the like count of its latest search hit (details lack it)."""
    latest_hits = last_per_key(
        records(select_endpoint_pages(responses, THING_SEARCH)), ["url"], ARRIVAL_ORDER
    )
    return lookup(extract_thing_details(responses), latest_hits, ["url"]).selectExpr(
        "seq", *_THING_COLUMNS, "like_count"
    )


def build_section_texts(responses: DataFrame) -> DataFrame:
    """Concatenate each thing's sections into one string: a heading per section, then a line per field except `type`."""
    text_expr = r"""array_join(transform(sections, section -> concat(
        '<h2>', coalesce(try_element_at(section, 'name'), ''), '</h2>\n',
        array_join(filter(map_entries(section), field -> field.key != 'type').value, '\n', ''))), '\n')"""
    return extract_thing_details(responses).selectExpr(
        "seq",
        "thing_id",
        "coalesce(array_size(sections), 0) AS sections",
        f"IF(array_size(sections) > 0, {restore_numbers(text_expr)}, NULL) AS details_text",
    )


def normalize_search_results(decoded: DataFrame) -> DataFrame:
    """Normalize all providers' search pages to one schema: the `reported` total, and records with only an `item_id`."""
    page_exprs = (
        f"IF({e.name} IS NULL, NULL, struct({e.name}.reported, {e.name}.records))"
        for e in SEARCH_ENDPOINTS
    )
    pages = decoded.selectExpr(
        "seq",
        "provider",
        "facet",
        "fetched_at",
        f"coalesce({', '.join(page_exprs)}) AS page",
    )
    return pages.filter("page IS NOT NULL").selectExpr("* EXCEPT (page)", "page.*")


def extract_search_items(
    search_pages: DataFrame, *page_columns: Column | str
) -> DataFrame:
    """Return one row per hit with an id in the output of `normalize_search_results`."""
    return records(search_pages, "provider", *page_columns).filter(
        "item_id IS NOT NULL"
    )
