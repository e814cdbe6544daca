"""Jobs that ingest, compact and profile the response log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findaid.functions.times import on_utc_date, utc_date
from findaid.functions.urls import strip_query
from findaid.operators import audits, providers, sketches
from findaid.operators.relational import last_per_key
from findaid.plans.publishing import write_schema_mismatches
from findaid.sources.endpoints import ENDPOINTS
from findaid.sources.exports import write_table
from findaid.sources.responses import (
    REQUEST_KEY_COLUMNS,
    decode_usable_responses,
    usable,
    without_copies,
)
from findaid.sources.store import Store, Table
from findaid.sources.tables import read_table
from findaid.sources.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    resolve_output_dir,
)
from findaid.streaming import landing

# Number of days prepared per scan of the log when the store has a backlog.
DAYS_PER_PASS = 7

LATEST_RESPONSES = Table(
    "newest_answers", lambda df: last_per_key(df, REQUEST_KEY_COLUMNS, ["seq"])
)
DAILY_REACH = Table(
    "daily_reach", lambda df: last_per_key(df, ["provider", "fetch_date"], ["hits"])
)


def ingest_responses(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest new JSON Lines files from `data_dir` into accepted and quarantine tables, and list the rows of both."""
    store = landing.load_landed_files(
        spark, data_dir, f"{resolve_output_dir(spark, target)}/landed"
    )
    ingested = (
        landing.read_accepted(store)
        .unionByName(landing.read_quarantined(store))
        .withColumn("endpoint", strip_query("url"))
    )
    body_size_expr = "bigint(octet_length(body)) AS body_bytes"
    return ingested.selectExpr(
        "seq",
        "provider",
        "kind",
        "fetched_at",
        "endpoint",
        "verdict",
        "copies",
        body_size_expr,
    )


def scan_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each usable response and count its records with a non-null ID, to detect empty and error pages."""
    decoded = decode_usable_responses(
        read_table(spark, data_dir, "responses"),
        *(e.only("item_id") for e in ENDPOINTS),
    )
    id_columns = ", ".join(f"{endpoint.name}.records.item_id" for endpoint in ENDPOINTS)
    item_count_expr = f"size(array_compact(coalesce({id_columns}, array()))) AS items"
    return decoded.selectExpr(
        "seq", "provider", "kind", "request_key", item_count_expr
    ).distinct()


def quarantine_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine every record, record field or envelope value whose type doesn't match the declared schema.

    Other jobs read these values as null. `path` locates the value in the body, and `pos` identifies its record.
    """
    return write_schema_mismatches(
        read_table(spark, data_dir, "responses"), resolve_output_dir(spark, target)
    )


def response_store_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the log, one day at a time, into a table of the latest usable response per request.

    A restart skips days that are already merged, unless they have since received late-arriving responses.
    """
    responses = read_table(spark, data_dir, "responses")
    store = Store(spark, f"{resolve_output_dir(spark, target)}/response_store")
    unmerged_days = _find_unmerged_days(responses, store)
    for start in range(0, len(unmerged_days), DAYS_PER_PASS):
        days = list(unmerged_days)[start : start + DAYS_PER_PASS]
        usable_responses = usable(
            responses.filter(on_utc_date("fetched_at", *days))
        ).withColumn("day", utc_date("fetched_at"))
        staged_by_day = store.prepare(
            LATEST_RESPONSES,
            last_per_key(usable_responses, ["day", *REQUEST_KEY_COLUMNS], ["seq"]),
            by="day",
        )
        for day in days:
            with store.change(
                days={
                    **store.notes.get("days", {}),
                    day.isoformat(): unmerged_days[day],
                }
            ) as transaction:
                if day.isoformat() in staged_by_day:
                    transaction.adopt(LATEST_RESPONSES, staged_by_day[day.isoformat()])
    stored = store.read(LATEST_RESPONSES, like=responses)
    return stored.selectExpr(
        *REQUEST_KEY_COLUMNS,
        "kind",
        "seq",
        "fetched_at",
        "sha2(body, 256) AS body_sha256",
    )


def response_log_compact(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a compacted copy of the log, dropping failed responses and unchanged refetches."""
    responses = read_table(spark, data_dir, "responses")
    versions, metrics = checkpoint_with_metrics(
        audits.get_body_versions(responses), versions="count(*)"
    )
    compacted = audits.with_first_bodies(versions, metrics["versions"], responses)
    return write_table(
        compacted, resolve_output_dir(spark, target), "compacted_log"
    ).select(*versions.columns)


def payload_schema_infer(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Infer fields and types from the observed payloads and write one schema file per endpoint."""
    fields = checkpoint(
        audits.profile_payload_fields(read_table(spark, data_dir, "responses"))
    )
    partition_columns = ["provider", "kind"]
    sorted_fields = fields.hint("rebalance", *partition_columns).sortWithinPartitions(
        *partition_columns, "field", "json_type"
    )
    sorted_fields.write.partitionBy(*partition_columns).json(
        f"{resolve_output_dir(spark, target)}/payload_schemas", mode="overwrite"
    )
    return fields


def approx_body_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of body size per endpoint, for capacity planning."""
    sizes = usable(read_table(spark, data_dir, "responses")).selectExpr(
        "seq", "provider", "kind", "bigint(octet_length(body)) AS bytes"
    )
    summary = sketches.approx_quantiles(
        sizes.distinct(), ["provider", "kind"], "bytes", [50, 90, 99]
    )
    return summary.withColumnsRenamed(
        {"quantile": "size_bytes", "count": "response_count", "max": "max_bytes"}
    )


def approx_crawl_reach(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate the daily and cumulative number of distinct items returned by each provider's searches.

    A small sketch is stored per provider and day. Later runs decode only days that are new or have new responses.
    """
    responses = read_table(spark, data_dir, "responses").filter("kind = 'search'")
    store = Store(spark, f"{resolve_output_dir(spark, target)}/crawl_reach")
    unmerged_days = _find_unmerged_days(responses, store)
    if unmerged_days or DAILY_REACH not in store:
        decoded = decode_usable_responses(
            responses.filter(on_utc_date("fetched_at", *unmerged_days)),
            *providers.SEARCH_RESULT_INPUT,
        )
        pages = without_copies(providers.normalize_search_results(decoded))
        hits = providers.extract_search_items(
            pages, utc_date("fetched_at").alias("fetch_date")
        )
        merged_days = {
            **store.notes.get("days", {}),
            **{day.isoformat(): stats for day, stats in unmerged_days.items()},
        }
        with store.change(days=merged_days) as transaction:
            transaction.append(
                DAILY_REACH,
                sketches.build_distinct_sketches(
                    hits, ["provider", "fetch_date"], "item_id"
                ),
            )
    return sketches.estimate_reach_over_time(
        store.read(DAILY_REACH), "provider", "fetch_date"
    )


def _find_unmerged_days(responses: DataFrame, store: Store) -> dict[date, list[int]]:
    """Return the sorted days whose row count or max `seq` differs from the store's metadata. Doesn't read bodies."""
    daily_stats = sorted(
        responses.groupBy(utc_date("fetched_at"))
        .agg(F.expr("array(count(*), max(seq))"))
        .collect()
    )
    return {
        day: stats
        for day, stats in daily_stats
        if store.notes.get("days", {}).get(day.isoformat()) != stats
    }
