"""Crawl audits over the response log: failures, body versions, search coverage, URL changes and schema drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from findaid.functions.json import json_skeleton, json_type
from findaid.functions.times import utc_date
from findaid.operators.graph import shortest_distances
from findaid.operators.ordering import OrderedGroups
from findaid.operators.providers import extract_search_items
from findaid.operators.relational import (
    last_per_key,
    bloom_prefilter,
    lookup,
    allow_skew_split,
    union_by_name,
)
from findaid.sources.endpoints import ENDPOINTS
from findaid.sources.responses import (
    REQUEST_KEY_COLUMNS,
    filter_status_ok,
    filter_by_endpoints,
    is_usable,
    records,
    usable,
    without_copies,
)
from findaid.sources.workspace import checkpoint

# Extract each endpoint's records as raw JSON strings to preserve fields that no schema declares.
_RAW_RECORDS = """CASE provider || ' ' || kind
    WHEN 'repos search' THEN
        from_json(outline, 'data STRUCT<search STRUCT<edges ARRAY<STRUCT<node STRING>>>>').data.search.edges.node
    WHEN 'patterns search' THEN from_json(outline, 'patterns ARRAY<STRING>').patterns
    WHEN 'patterns detail' THEN map_values(from_json(outline, 'patterns MAP<STRING, STRING>').patterns)
    WHEN 'things search' THEN from_json(outline, 'hits ARRAY<STRING>').hits
    WHEN 'things detail' THEN array(outline)
END"""


def find_failure_streaks(responses: DataFrame) -> DataFrame:
    """Return requests whose latest response is unusable, summarizing the failures since their last success."""
    # Aggregate each request's successes into one row, and deduplicate its failures to one row each.
    outcomes = responses.groupBy(
        *REQUEST_KEY_COLUMNS, F.when(~is_usable(), F.col("seq")).alias("failure")
    ).agg(
        F.expr("max(seq) AS seq"),
        F.expr("min(fetched_at) AS fetched_at"),
        F.expr("max(status_code) AS status_code"),
    )
    outcomes = checkpoint(outcomes)
    last_success = outcomes.filter("failure IS NULL").selectExpr(
        *REQUEST_KEY_COLUMNS, "seq AS good_seq"
    )
    failures = lookup(
        outcomes.filter("failure IS NOT NULL"), last_success, REQUEST_KEY_COLUMNS
    )
    streaks = failures.filter("good_seq IS NULL OR seq > good_seq")
    return (
        allow_skew_split(streaks)
        .groupBy(*REQUEST_KEY_COLUMNS)
        .agg(
            F.expr("count(*) AS failures"),
            F.expr("min(fetched_at) AS failing_since"),
            F.expr("max(seq) AS last_seq"),
            F.expr("max_by(status_code, seq) AS last_status"),
            F.expr("any(good_seq IS NOT NULL) AS has_older_answer"),
        )
    )


def get_body_versions(responses: DataFrame) -> DataFrame:
    """Return one row per run of identical bodies in a request's usable responses. Only body hashes are sorted."""
    fetches = (
        usable(responses)
        .selectExpr(
            *REQUEST_KEY_COLUMNS,
            "seq",
            "fetched_at",
            "unhex(sha2(body, 256)) AS digest",
        )
        .distinct()
    )
    versioned = (
        OrderedGroups.of(fetches, REQUEST_KEY_COLUMNS, ["seq"])
        .with_previous("previous", "digest")
        .with_running_sum("version", "IF(digest <=> previous, 0, 1)")
    )
    return versioned.rows.groupBy(*REQUEST_KEY_COLUMNS, "version").agg(
        F.expr("min(seq) AS first_seq"),
        F.expr("max(seq) AS last_seq"),
        F.expr("count(*) AS fetches"),
        F.expr("min_by(fetched_at, seq) AS first_fetched_at"),
    )


def with_first_bodies(
    versions: DataFrame, version_count: int, responses: DataFrame
) -> DataFrame:
    """Join each `get_body_versions` row to its first response. Refetches are dropped before bodies are shuffled."""
    candidates = bloom_prefilter(
        filter_status_ok(responses),
        versions.selectExpr("first_seq AS seq"),
        version_count,
    )
    bodies = without_copies(
        candidates.select("seq", "kind", "url", "facet", "after_cursor", "body")
    )
    return versions.join(bodies.withColumnRenamed("seq", "first_seq"), "first_seq")


def with_late_flag(df: DataFrame, responses: DataFrame) -> DataFrame:
    """Flag log rows as `late` if they arrived after any row in `responses` (the full log) with a later UTC date."""
    day = utc_date("fetched_at").alias("_day")
    # There is one row per date, so the number of dates bounds both the window and the broadcast.
    later_days_window = Window.orderBy(F.desc("_day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    first_seq_by_day = responses.groupBy(day).agg(F.min("seq").alias("seq"))
    cutoffs = checkpoint(
        first_seq_by_day.select(
            "_day", F.min("seq").over(later_days_window).alias("_closed_at")
        )
    )
    joined = df.select("*", day).join(F.broadcast(cutoffs), "_day")
    return joined.selectExpr(*df.columns, "coalesce(seq > _closed_at, false) AS late")


def profile_payload_fields(responses: DataFrame) -> DataFrame:
    """Return the record count and first and last dates seen for each endpoint, field and JSON type."""
    skeletons = usable(filter_by_endpoints(responses, *ENDPOINTS)).select(
        "seq",
        "provider",
        "kind",
        utc_date("fetched_at").alias("day"),
        json_skeleton("body").alias("outline"),
    )
    fields = (
        without_copies(skeletons)
        .selectExpr("provider", "kind", "day", f"explode({_RAW_RECORDS}) AS record")
        .selectExpr(
            "provider",
            "kind",
            "day",
            "explode(from_json(record, 'MAP<STRING, STRING>')) AS (field, value)",
        )
    )
    return fields.groupBy(
        "provider", "kind", "field", json_type("value").alias("json_type")
    ).agg(
        F.expr("count(*) AS records"),
        F.expr("min(day) AS first_date"),
        F.expr("max(day) AS last_date"),
    )


def compute_search_coverage(facets: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Compute coverage per saved search: page count, provider-reported total, items found and items unique to it."""
    pages = checkpoint(search_pages.filter("facet IS NOT NULL"))
    search_items = (
        extract_search_items(pages, "facet")
        .select("provider", "facet", "item_id")
        .distinct()
    )
    search_counts = search_items.groupBy("provider", "item_id").agg(
        F.expr("min(facet) AS facet"), F.expr("count(*) AS searches")
    )
    facts = union_by_name(
        [
            pages.select("provider", "facet", "seq", "reported"),
            search_items.selectExpr("provider", "facet", "true AS found"),
            search_counts.filter("searches = 1").selectExpr(
                "provider", "facet", "true AS exclusive"
            ),
        ]
    )
    totals = facts.groupBy("facet", "provider").agg(
        F.expr("count(seq) AS pages"),
        F.expr("max_by(reported, seq) FILTER (WHERE reported IS NOT NULL) AS reported"),
        F.expr("count(found) AS found"),
        F.expr("count(exclusive) AS exclusive"),
    )
    return (
        facets.select("facet", "provider")
        .join(totals, ["facet", "provider"], "left")
        .fillna(0, ["pages", "found", "exclusive"])
        .selectExpr("*", "IF(reported > 0, found / reported, NULL) AS coverage")
    )


def find_url_changes(repo_pages: DataFrame) -> DataFrame:
    """Return each repository's former URLs. The current URL comes from its latest observation by fetch time."""
    observations = records(repo_pages, "fetched_at").filter(
        "repo_id IS NOT NULL AND url IS NOT NULL"
    )
    fetch_order = ["fetched_at", "seq", "pos"]
    repo_urls = last_per_key(
        observations, ["repo_id", "url"], fetch_order, sightings="count(*)"
    )
    latest = last_per_key(repo_urls, ["repo_id"], fetch_order, urls="count(*)")
    moved_repos = latest.filter("urls > 1").selectExpr("repo_id", "url AS current_url")
    return (
        lookup(repo_urls, moved_repos, ["repo_id"], "inner")
        .filter("url != current_url")
        .selectExpr(
            "repo_id",
            "url AS old_url",
            "current_url",
            "sightings",
            "fetched_at AS last_seen_at",
        )
    )


def assign_page_numbers(repo_pages: DataFrame) -> DataFrame:
    """Number each page by the shortest cursor chain from a first page. Unreachable pages get null."""
    pages = repo_pages.filter("facet IS NOT NULL").selectExpr(
        "seq",
        "struct(facet, after_cursor AS cursor) AS node",
        "struct(facet, next_cursor AS cursor) AS next",
        "coalesce(array_size(array_compact(records)), 0) AS repositories",
    )
    pages = checkpoint(pages)
    edges = (
        pages.filter("next.cursor IS NOT NULL")
        .selectExpr("node AS src", "next AS dst")
        .distinct()
    )
    distances = shortest_distances(
        edges, sources=pages.filter("node.cursor IS NULL").select("node").distinct()
    )
    return pages.join(allow_skew_split(distances), "node", "left").selectExpr(
        "seq", "node.facet", "int(hops + 1) AS page_number", "repositories"
    )
