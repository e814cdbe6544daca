"""Aggregate reports over listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findaid.functions.lists import tag_set
from findaid.functions.urls import url_host
from findaid.operators.ordering import top_k
from findaid.operators.relational import lookup, with_columns_once
from findaid.sources.workspace import checkpoint_with_metrics

# Tag sets up to this size are expanded into pairs without repartitioning, giving at most 2,016 pairs per row.
SHORT_TAG_SET_SIZE = 64


def count_hosts(listings: DataFrame) -> DataFrame:
    """Count the rows per URL host."""
    per_host = listings.filter("url IS NOT NULL").groupBy(url_host("url").alias("host"))
    return per_host.agg(F.expr("count(*) AS listing_rows"))


def _count_tag_occurrences(listings: DataFrame, *columns: str) -> DataFrame:
    exploded = listings.selectExpr(*columns, "explode(tags) AS tag").filter(
        "tag IS NOT NULL"
    )
    return exploded.groupBy(F.expr("lower(tag) AS tag"), *columns).agg(
        F.expr("count(*) AS occurrences")
    )


def count_tags(listings: DataFrame) -> DataFrame:
    """Count the occurrences and distinct providers of each lower-cased tag."""
    per_tag = _count_tag_occurrences(listings, "provider").groupBy("tag")
    return per_tag.agg(
        F.expr("sum(occurrences) AS occurrences"), F.expr("count(*) AS providers")
    )


def get_top_tags(listings: DataFrame, k: int = 100) -> DataFrame:
    """Return the `k` most frequent lower-cased tags, ranked."""
    return top_k(
        _count_tag_occurrences(listings), [F.desc("occurrences"), "tag"], k
    ).select("rank", "tag", "occurrences")


def count_topics(repositories: DataFrame) -> DataFrame:
    """Count the occurrences and distinct repositories of each topic."""
    repo_topics = repositories.selectExpr("repo_id", "explode(topics) AS topic")
    return repo_topics.groupBy("topic").agg(
        F.expr("count(*) AS occurrences"),
        F.expr("count(DISTINCT repo_id) AS repositories"),
    )


def compute_license_shares(listings: DataFrame) -> DataFrame:
    """Compute the listing count, star total and share of the provider's listings for each provider and license."""
    counts = listings.groupBy(
        "provider", F.expr("coalesce(nullif(license, ''), '(none)') AS license")
    ).agg(F.expr("count(*) AS listing_count"), F.expr("sum(stargazer_count) AS stars"))
    totals = counts.groupBy("provider").agg(F.expr("sum(listing_count) AS total"))
    return lookup(counts, totals, ["provider"]).selectExpr(
        "provider",
        "license",
        "listing_count",
        "listing_count / total AS share",
        "stars",
    )


def compute_tag_affinities(listings: DataFrame, min_support: int = 2) -> DataFrame:
    """Return the tag pairs that co-occur in at least `min_support` listings, with their lift.

    Pairs are generated within each listing, avoiding a self-join on tag, and identical tag sets are expanded only once.
    """
    tag_sets = (
        listings.select(tag_set("tags").alias("tags"))
        .groupBy("tags")
        .agg(F.expr("count(*) AS listings"))
    )
    tag_sets, metrics = checkpoint_with_metrics(
        tag_sets,
        tagged="sum(IF(size(tags) > 0, listings, 0))",
        longest="max(size(tags))",
    )
    support = (
        tag_sets.selectExpr("explode(tags) AS tag", "listings")
        .groupBy("tag")
        .agg(F.expr("sum(listings) AS support"))
    )

    suffixes = _expand_tag_suffixes(
        tag_sets.filter(f"size(tags) <= {SHORT_TAG_SET_SIZE}")
    )
    if (metrics["longest"] or 0) > SHORT_TAG_SET_SIZE:
        frequent_tags = support.filter(f"support >= {min_support}").select("tag")
        long_sets = tag_sets.filter(f"size(tags) > {SHORT_TAG_SET_SIZE}")
        suffixes = suffixes.unionByName(
            _expand_long_tag_suffixes(long_sets, frequent_tags)
        )
    pairs = (
        suffixes.selectExpr("tag_a", "explode(later) AS tag_b", "listings")
        .groupBy("tag_a", "tag_b")
        .agg(F.expr("sum(listings) AS together"))
        .filter(f"together >= {min_support}")
    )
    for side in "ab":
        pairs = lookup(
            pairs, support.toDF(f"tag_{side}", f"support_{side}"), [f"tag_{side}"]
        )
    lift = f"double(together) * {metrics['tagged'] or 0} / (double(support_a) * support_b) AS lift"
    return pairs.selectExpr("tag_a", "tag_b", "together", lift)


def _expand_tag_suffixes(tag_sets: DataFrame) -> DataFrame:
    exploded = tag_sets.selectExpr(
        "tags", "listings", "posexplode(tags) AS (place, tag_a)"
    )
    return exploded.selectExpr(
        "tag_a", "slice(tags, place + 2, size(tags)) AS later", "listings"
    )


def _expand_long_tag_suffixes(
    tag_sets: DataFrame, frequent_tags: DataFrame
) -> DataFrame:
    """Like `_expand_tag_suffixes`, for oversized sets: prune tags below minimum support, then repartition in blocks."""
    sets_with_id = with_columns_once(tag_sets, set_id=F.sha2(F.to_json("tags"), 256))
    members = sets_with_id.selectExpr("set_id", "listings", "explode(tags) AS tag")
    pruned = lookup(members, frequent_tags, ["tag"], "inner").groupBy(
        "set_id", "listings"
    )
    blocks = pruned.agg(F.expr("sort_array(collect_list(tag)) AS tags")).selectExpr(
        "*", f"explode(sequence(1, size(tags), {SHORT_TAG_SET_SIZE})) AS start"
    )
    repartitioned = blocks.repartition(
        tag_sets.sparkSession.sparkContext.defaultParallelism, "set_id", "start"
    )
    exploded = repartitioned.selectExpr(
        "*", f"posexplode(slice(tags, start, {SHORT_TAG_SET_SIZE})) AS (place, tag_a)"
    )
    return exploded.selectExpr(
        "tag_a", "slice(tags, start + place + 1, size(tags)) AS later", "listings"
    )
