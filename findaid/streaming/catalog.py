"""Streaming views of crawled content: the catalog, topic counts, new items and alerts.

Each job processes all available responses and returns its table. Rerunning with the same `target` processes only new
data. If `every` is set, the job runs continuously with that trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findaid.functions.urls import last_segment
from findaid.operators import providers
from findaid.operators.lookups import fetch_by_keys
from findaid.operators.providers import ARRIVAL_ORDER
from findaid.operators.relational import first_per_key, last_per_key, net_totals
from findaid.search.analyzer import Analyzer
from findaid.search.keyword import match_all_terms
from findaid.session import run_concurrently
from findaid.sources.endpoints import REPO_SEARCH, THING_DETAIL
from findaid.sources.responses import (
    filter_status_ok,
    filter_by_endpoints,
    decode_responses_with_errors,
    decode_usable_pages,
    decode_usable_responses,
    select_endpoint_pages,
    records,
    without_copies,
)
from findaid.sources.store import Change, Store, Table
from findaid.sources.tables import read_table
from findaid.sources.workspace import resolve_output_dir
from findaid.streaming.runner import (
    deduplicate_across_batches,
    run_stream,
    read_response_stream,
)

LISTINGS = Table("listings", lambda df: last_per_key(df, ["url"], ARRIVAL_ORDER))
MALFORMED_RESPONSES = Table("broken", without_copies)
# Pages are hash-partitioned and sorted by key, so a batch reads only the row groups that contain its keys.
PAGE_BUCKETS = 64
PAGE_TOPICS = Table(
    "page_topics",
    lambda df: (
        last_per_key(df, ["request_key"], ["seq"])
        .hint("rebalance", "bucket")
        .sortWithinPartitions("bucket", "request_key")
    ),
    partition_by=("bucket",),
    lookup_keys=("request_key",),
)
TOPIC_COUNTS = Table("topic_counts", lambda df: net_totals(df, "occurrences"))
DISCOVERIES = Table(
    "discoveries",
    lambda df: first_per_key(
        df,
        ["provider", "item_id"],
        ["first_seen_at", "seq"],
        sightings="sum(sightings)",
    ),
)
ALERTS = Table(
    "alerts", lambda df: first_per_key(df, ["query_id", "thing_id"], ["seq"])
)


def stream_catalog_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a catalog of repositories and things with the latest record for each URL."""
    repo_endpoint = REPO_SEARCH.only("url", "description", "license", "topics")
    thing_endpoint = THING_DETAIL.only(
        "public_url", "name", "description", "license", "tags"
    )
    common_columns = ["provider", *ARRIVAL_ORDER, "name", "description", "license"]

    def update(batch: DataFrame, change: Change) -> None:
        decoded, malformed = decode_responses_with_errors(
            batch, repo_endpoint, thing_endpoint
        )
        repos = providers.extract_repo_nodes(decoded, "provider").withColumn(
            "name", last_segment("url")
        )
        things = records(
            select_endpoint_pages(decoded, thing_endpoint), "provider"
        ).selectExpr("public_url AS url", *common_columns, "tags")
        listings = things.unionByName(
            repos.selectExpr("url", *common_columns, "topics AS tags")
        ).filter("url IS NOT NULL")
        run_concurrently(
            batch.sparkSession,
            lambda: change.merge(LISTINGS, listings),
            lambda: change.append(MALFORMED_RESPONSES, malformed),
        )

    stream = filter_status_ok(
        filter_by_endpoints(
            read_response_stream(spark, data_dir), repo_endpoint, thing_endpoint
        )
    )
    return (
        run_stream(
            stream, f"{resolve_output_dir(spark, target)}/live_catalog", update, every
        )
        .read(LISTINGS)
        .drop("pos")
    )


def stream_topic_counts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain repository topic counts, retracting a page's previous contribution when it is refetched."""

    def update(batch: DataFrame, change: Change) -> None:
        incoming_pages = change.merge(
            PAGE_TOPICS,
            batch.selectExpr("*", f"pmod(hash(request_key), {PAGE_BUCKETS}) AS bucket"),
        )
        previous_pages = _read_previous_pages(change.store, incoming_pages)
        previous_pages = previous_pages.selectExpr(
            "request_key", "seq AS old_seq", "topics AS old_topics"
        )
        joined = incoming_pages.join(previous_pages, "request_key", "left")
        upserts = joined.filter("old_seq IS NULL OR seq > old_seq")
        deltas = upserts.selectExpr(
            "stack(2, topics, 1L, old_topics, -1L) AS (topics, occurrences)"
        )
        change.merge(
            TOPIC_COUNTS, deltas.selectExpr("explode(topics) AS topic", "occurrences")
        )

    pages = decode_usable_pages(
        read_response_stream(spark, data_dir), REPO_SEARCH.only("topics")
    )
    stream = pages.selectExpr(
        "request_key", "seq", "flatten(array_compact(records.topics)) AS topics"
    )
    return run_stream(
        stream, f"{resolve_output_dir(spark, target)}/live_topics", update, every
    ).read(TOPIC_COUNTS)


def stream_first_sightings(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track when each item was first seen, which search found it, and how many times it has appeared."""

    def update(batch: DataFrame, change: Change) -> None:
        hits = providers.extract_search_items(
            deduplicate_across_batches(batch, change), "fetched_at", "facet"
        ).selectExpr(
            "provider",
            "item_id",
            "fetched_at AS first_seen_at",
            "seq",
            "facet",
            "1L AS sightings",
        )
        change.merge(DISCOVERIES, hits)

    decoded = decode_usable_responses(
        read_response_stream(spark, data_dir), *providers.SEARCH_RESULT_INPUT
    )
    store = run_stream(
        providers.normalize_search_results(decoded),
        f"{resolve_output_dir(spark, target)}/discoveries",
        update,
        every,
    )
    return store.read(DISCOVERIES)


def stream_saved_query_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit one alert per saved keyword query and thing whose description contains all of the query's terms."""
    analyzer = Analyzer.load(spark, data_dir)

    def update(batch: DataFrame, change: Change) -> None:
        # Deduplicate first: descriptions rarely change between polls, and only the first occurrence can raise an alert.
        descriptions = first_per_key(batch, ["thing_id", "description"], ["seq"])
        matches = match_all_terms(
            descriptions,
            analyzer,
            read_table(batch.sparkSession, data_dir, "keyword_queries"),
        )
        change.merge(
            ALERTS,
            matches.select("query_id", "thing_id", "seq", "fetched_at", "public_url"),
        )

    detail_endpoint = THING_DETAIL.only("thing_id", "public_url", "description")
    stream = providers.extract_thing_details(
        decode_usable_responses(read_response_stream(spark, data_dir), detail_endpoint),
        "fetched_at",
    )
    return run_stream(
        stream, f"{resolve_output_dir(spark, target)}/alerts", update, every
    ).read(ALERTS)


def _read_previous_pages(store: Store, incoming_pages: DataFrame) -> DataFrame:
    """Return the stored `PAGE_TOPICS` rows whose request keys appear in `incoming_pages`."""
    if PAGE_TOPICS not in store:
        return incoming_pages.limit(0)
    partition_filter = F.col("bucket").isin(
        incoming_pages.selectExpr("collect_set(bucket)").first()[0]
    )
    keys = incoming_pages.select("request_key")
    return store.read(
        PAGE_TOPICS,
        lambda df: fetch_by_keys(df.filter(partition_filter), keys, "request_key"),
    )
