"""Streaming views for crawl monitoring: hourly fetch health, crawl sessions and hit-to-detail latency.

Each job processes all available responses and returns its table. Rerunning with the same `target` processes only new
data. If `every` is set, the job runs continuously with that trigger interval.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findaid.functions.times import MICROSECOND, period_start
from findaid.functions.urls import strip_query
from findaid.operators.ordering import OrderedGroups
from findaid.operators.relational import (
    broadcast_if_small,
    first_per_key,
    union_by_name,
)
from findaid.session import run_concurrently
from findaid.sources.endpoints import THING_DETAIL, THING_SEARCH
from findaid.sources.responses import is_usable, decode_usable_responses
from findaid.sources.store import Change, Table
from findaid.sources.workspace import checkpoint_with_metrics, resolve_output_dir
from findaid.streaming.runner import (
    deduplicate_across_batches,
    run_stream,
    read_response_stream,
)
from findaid.streaming.sessions import SessionTracker

SESSION_GAP = timedelta(minutes=30)
DETAIL_MATCH_WINDOW = timedelta(hours=1)

_OUTCOME_CONDITIONS = {
    "attempts": "true",
    "usable": "ok",
    "corrupt": "status_code <=> 200 AND NOT ok",
    "throttled": "status_code <=> 429",
    "timed_out": "status_code IS NULL",
    "other_errors": "coalesce(status_code, 200) NOT IN (200, 429)",
}

HOURLY_HEALTH = Table(
    "hourly_health",
    lambda df: df.groupBy("provider", "hour_start").agg(
        *(F.sum(name).alias(name) for name in _OUTCOME_CONDITIONS)
    ),
)
DETAILS = Table("details", lambda df: df.distinct())
HITS = Table(
    "hits", lambda df: first_per_key(df, ["seq", "pos"], ["detail IS NULL", "detail"])
)


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count usable, corrupt, throttled, timed-out and otherwise failed fetches per provider and hour."""

    def update(batch: DataFrame, change: Change) -> None:
        flags = (
            f"bigint({condition}) AS {name}"
            for name, condition in _OUTCOME_CONDITIONS.items()
        )
        change.merge(
            HOURLY_HEALTH,
            deduplicate_across_batches(batch, change).selectExpr(
                "provider", "hour_start", *flags
            ),
        )

    hour_start = period_start("fetched_at", timedelta(hours=1)).alias("hour_start")
    attempts = read_response_stream(spark, data_dir).select(
        "seq", "provider", hour_start, "status_code", is_usable().alias("ok")
    )
    return run_stream(
        attempts, f"{resolve_output_dir(spark, target)}/fetch_health", update, every
    ).read(HOURLY_HEALTH)


def stream_crawl_sessions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each saved search's requests with a 30-minute inactivity gap and report each session's outcome."""
    tracker = SessionTracker(["provider", "facet"], SESSION_GAP)

    def update(batch: DataFrame, change: Change) -> None:
        tracker.update(deduplicate_across_batches(batch, change), change)

    searches = read_response_stream(spark, data_dir).filter(
        "kind = 'search' AND facet IS NOT NULL"
    )
    attempts = searches.select(
        "seq", "provider", "facet", "request_key", "fetched_at", is_usable().alias("ok")
    )
    store = run_stream(
        attempts, f"{resolve_output_dir(spark, target)}/crawl_sessions", update, every
    )
    return store.read(tracker.sessions).selectExpr(
        "provider",
        "facet",
        "timestamp_micros(started) AS started_at",
        "timestamp_micros(ended) AS ended_at",
        "attempts",
        "pages",
        "ended_well",
    )


def stream_hit_detail_match(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match each thing search hit to the first detail response fetched within the following hour, if any."""
    search_endpoint = THING_SEARCH.only("thing_id", "url")
    detail_endpoint = THING_DETAIL.only("thing_id")
    # Emit one event per search hit and one per detail response. Detail events have a null `pos`.
    events = (
        decode_usable_responses(
            read_response_stream(spark, data_dir), search_endpoint, detail_endpoint
        )
        .selectExpr(
            "*", f"posexplode_outer({search_endpoint.name}.records) AS (pos, hit)"
        )
        .filter("kind = 'detail' OR hit.thing_id IS NOT NULL AND hit.url IS NOT NULL")
        .withColumn("url", strip_query(F.coalesce("hit.url", "request_url")))
        .selectExpr(
            "url", "unix_micros(fetched_at) AS at", "seq", "pos", "hit.thing_id"
        )
    )
    hits = run_stream(
        events,
        f"{resolve_output_dir(spark, target)}/hit_details",
        _match_details,
        every,
    ).read(HITS)
    return hits.selectExpr(
        "seq",
        "pos",
        "thing_id",
        "detail.seq AS detail_seq",
        "detail.at - at AS wait_micros",
    )


def _match_details(batch: DataFrame, change: Change) -> None:
    """Match each hit to the next detail for its URL by sorting new events with stored events in the match window.

    A join would produce every hit-detail pair for a URL, which is expensive for hot keys.
    """
    window_micros = DETAIL_MATCH_WINDOW // MICROSECOND
    events, time_range = checkpoint_with_metrics(
        batch.distinct(), first="coalesce(min(at), 0)", last="coalesce(max(at), 0)"
    )
    new_details = events.filter("pos IS NULL").select("url", "at", "seq")
    if HITS in change.store:
        urls = broadcast_if_small(events.select("url").distinct())

        def filter_candidates(df: DataFrame) -> DataFrame:
            in_window = df.filter(
                F.col("at").between(
                    time_range["first"] - window_micros,
                    time_range["last"] + window_micros,
                )
            )
            return in_window.join(urls, "url", "left_semi")

        events = union_by_name(
            [
                events,
                change.store.read(HITS, filter_candidates).drop("detail"),
                change.store.read(DETAILS, filter_candidates),
            ]
        )

    # In descending time order, the closest preceding detail is the next one chronologically.
    # On timestamp ties, details sort before hits, with the lowest seq last.
    events_desc = OrderedGroups.of(
        events, ["url"], [F.desc("at"), "pos", F.desc("seq")]
    )
    hits = events_desc.with_previous(
        "detail", "IF(pos IS NULL, struct(at, seq), NULL)"
    ).rows.filter("pos IS NOT NULL")
    matched = hits.withColumn(
        "detail", F.expr(f"IF(detail.at - at <= {window_micros}, detail, NULL)")
    )
    run_concurrently(
        batch.sparkSession,
        lambda: change.merge(HITS, matched),
        lambda: change.append(DETAILS, new_details),
    )
