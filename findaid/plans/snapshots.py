"""Daily provider snapshots built from the response log.

The jobs write `<target>/<provider>_snapshots.parquet`, so a target can serve as the data directory for the search
and history jobs.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from findaid.functions.times import on_utc_date, utc_date
from findaid.operators import providers
from findaid.operators import whole_records as whole
from findaid.operators.audits import with_late_flag
from findaid.operators.providers import ARRIVAL_ORDER
from findaid.operators.relational import last_per_key, union_by_name
from findaid.session import run_concurrently
from findaid.sources import files, snapshots
from findaid.sources.endpoints import (
    PATTERN_DETAIL,
    PATTERN_SEARCH,
    REPO_SEARCH,
    THING_SEARCH,
    Endpoint,
)
from findaid.sources.responses import (
    filter_status_ok,
    filter_by_endpoints,
    filter_by_provider,
    decode_responses_with_errors,
    decode_usable_responses,
    without_copies,
)
from findaid.sources.store import Store, Table
from findaid.sources.tables import SCHEMAS, read_table, table_path
from findaid.sources.workspace import checkpoint, resolve_output_dir

BACKFILLS = Table("backfills", lambda df: last_per_key(df, ["snapshot_date"], ["run"]))

_REPO_COLUMNS = "url description readme stargazer_count fork_count issues pull_requests updated_at topics".split()
_PATTERN_COLUMNS = "pattern_id permalink name notes".split()
_THING_COLUMNS = "thing_id url public_url name like_count".split()
_THING_HITS = THING_SEARCH.only(*_THING_COLUMNS, "tag_slugs")
_PATTERN_HITS = PATTERN_SEARCH.only("pattern_id")
_PATTERN_DETAILS = PATTERN_DETAIL.only(
    *_PATTERN_COLUMNS, "pattern_categories", "pattern_attributes"
)
# Columns that determine which records a snapshot includes.
_ID_COLUMNS = {"url", "pattern_id", "thing_id", "item_id"}


def repo_snapshot_job(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Write a snapshot for each day, or only `day`, with a row per repository on a search page fetched that day."""
    endpoint = REPO_SEARCH.only(*_REPO_COLUMNS, "funding_links")
    stored = _SnapshotRun.start(spark, data_dir, target, day).publish(
        "repo_snapshots", _extract_repo_rows, endpoint
    )
    return stored.selectExpr(*ARRIVAL_ORDER, "snapshot_date", *_REPO_COLUMNS)


def pattern_snapshot_job(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Write a snapshot for each day, or only `day`, with that day's latest detail per pattern in its search results."""
    run = _SnapshotRun.start(spark, data_dir, target, day)

    def extract_rows(landed: DataFrame) -> DataFrame:
        return _get_same_day_details(
            providers.extract_pattern_details(landed, _snapshot_date()),
            landed,
            "pattern_id",
        )

    return run.publish(
        "pattern_snapshots", extract_rows, _PATTERN_HITS, _PATTERN_DETAILS
    ).selectExpr(
        "snapshot_date",
        *_PATTERN_COLUMNS,
        "pattern_categories.name AS categories",
        "pattern_attributes.permalink AS attributes",
    )


def thing_snapshot_job(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Write a snapshot for each day, or only `day`, with a row per thing on a search page fetched that day."""
    stored = _SnapshotRun.start(spark, data_dir, target, day).publish(
        "thing_snapshots", _extract_thing_rows, _THING_HITS
    )
    return stored.selectExpr(*ARRIVAL_ORDER, "snapshot_date", *_THING_COLUMNS, "tags")


def snapshot_all_fields(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Write the full records of the pattern and thing snapshots, and return every field of every stored record.

    Records are stored as JSON strings, so new fields and type changes don't require a schema change.
    """
    endpoints = _PATTERN_HITS, whole.PATTERNS, whole.THINGS
    run = _SnapshotRun.start(spark, data_dir, target, day).with_answers_stored(
        *endpoints
    )
    ids, errors = run.ids_and_flaws(*endpoints)
    patterns = _get_same_day_details(
        whole.extract_whole_records(ids, whole.PATTERNS, _snapshot_date()),
        ids,
        "item_id",
    )
    things = whole.extract_whole_records(ids, whole.THINGS, _snapshot_date())

    def publish_records(
        name: str, endpoint: Endpoint, positions: DataFrame
    ) -> DataFrame:
        def extract_rows(landed: DataFrame) -> DataFrame:
            return whole.extract_whole_records(
                without_copies(landed), endpoint, _snapshot_date(), "provider"
            )

        return run.publish(
            name,
            extract_rows,
            endpoint,
            outline=_SnapshotOutline(
                positions, filter_by_provider(errors, endpoint.provider)
            ),
        )

    stored = run_concurrently(
        spark,
        lambda: publish_records("pattern_records", whole.PATTERNS, patterns),
        lambda: publish_records("thing_records", whole.THINGS, things),
    )
    fields = whole.explode_record_fields(union_by_name(stored))
    value_columns = ["json_type", "text_value", "number_value", "nested_json"]
    return fields.select(
        "provider", *ARRIVAL_ORDER, "field", "snapshot_date", "item_id", *value_columns
    )


def snapshot_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rewrite thing snapshots only for days with late-arriving responses, and report on every day.

    A day with no snapshot under `target` first gets the one its end-of-day run would have written. A day that is
    unchanged since its last backfill is neither decoded nor written, and keeps its previous report row.
    """
    output_dir = resolve_output_dir(spark, target)
    path = table_path(output_dir, "thing_snapshots")
    store = Store(spark, f"{output_dir}/backfills")
    responses = read_table(spark, data_dir, "responses")
    pages = with_late_flag(
        filter_status_ok(filter_by_endpoints(responses, THING_SEARCH)), responses
    )
    # One row per date, computed from the metadata columns only.
    daily_stats = pages.groupBy(_snapshot_date().cast("string")).agg(
        F.expr("array(count(*), count_if(late), max(seq))")
    )
    daily_stats, previous_stats = dict(daily_stats.collect()), store.notes.get(
        "days", {}
    )
    changed_days = [
        date.fromisoformat(day)
        for day, stats in sorted(daily_stats.items())
        if previous_stats.get(day) != stats
    ]
    if changed_days or BACKFILLS not in store:
        decoded = decode_responses_with_errors(
            responses.filter(on_utc_date("fetched_at", *changed_days)), _THING_HITS
        )[0]
        report = _backfill(with_late_flag(decoded, responses), path).withColumn(
            "run", F.lit(store.version)
        )
        with store.change(days=previous_stats | daily_stats) as transaction:
            transaction.append(BACKFILLS, report)
    return store.read(BACKFILLS).drop("run")


def snapshot_day_read(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Archive repository snapshots without each day's all-null columns, then profile each day with the full schema."""
    repo_snapshots = read_table(spark, data_dir, "repo_snapshots")
    path = f"{resolve_output_dir(spark, target)}/repo_snapshot_archive"

    def read_partition(day: date) -> DataFrame:
        stored_columns = ",".join(snapshots.list_partition_columns(spark, path, day))
        return snapshots.read_date_partition(
            spark, path, day, repo_snapshots.schema
        ).withColumn("layout", F.lit(stored_columns))

    partitions = run_concurrently(
        spark,
        *(
            partial(read_partition, day)
            for day in snapshots.write_non_null_columns(repo_snapshots, path)
        ),
    )
    columns = [
        column
        for column in repo_snapshots.columns
        if column not in ("row_id", "snapshot_date")
    ]
    count_entries = ", ".join(f"'{column}', count({column})" for column in columns)
    is_stored_expr = "find_in_set(column_name, layout) > 0 AS stored"
    return (
        union_by_name(partitions or [repo_snapshots.selectExpr("*", "'' AS layout")])
        .groupBy("snapshot_date", "layout")
        .agg(F.expr("count(*) AS row_count"), F.expr(f"map({count_entries}) AS counts"))
        .selectExpr("*", "explode(counts) AS (column_name, filled)")
        .selectExpr(
            "snapshot_date", "column_name", is_stored_expr, "row_count", "filled"
        )
    )


def _snapshot_date() -> Column:
    return utc_date("fetched_at").alias("snapshot_date")


def _extract_repo_rows(landed: DataFrame) -> DataFrame:
    return providers.extract_repo_nodes(without_copies(landed), _snapshot_date())


def _get_same_day_details(
    details: DataFrame, landed: DataFrame, id_column: str
) -> DataFrame:
    """Return each day's latest detail record for every pattern in that day's search results."""
    key_columns = ["snapshot_date", id_column]
    hits = providers.extract_pattern_hits(landed, _snapshot_date()).filter(
        "snapshot_date IS NOT NULL"
    )
    hit_keys = hits.selectExpr(
        "snapshot_date", f"pattern_id AS {id_column}", "true AS shown"
    )
    # Hits have null `ARRIVAL_ORDER` columns here, so a hit sorts last only if its pattern has no detail record.
    latest = last_per_key(
        union_by_name([details, hit_keys]),
        key_columns,
        ARRIVAL_ORDER,
        shown="any(shown)",
    )
    return latest.filter("shown AND pos IS NOT NULL").select(
        *key_columns, *details.drop(*key_columns).columns
    )


def _extract_thing_rows(landed: DataFrame) -> DataFrame:
    return providers.extract_thing_hits(
        without_copies(landed), _snapshot_date()
    ).withColumnRenamed("tag_slugs", "tags")


def _backfill(landed: DataFrame, path: str) -> DataFrame:
    """Rewrite the date partitions that have `late` decoded pages, and return each day's row counts before and after."""
    spark = landed.sparkSession
    late_counts = landed.groupBy(_snapshot_date()).agg(
        F.expr("count(DISTINCT IF(late, seq, NULL)) AS late_responses")
    )
    late_per_day = dict(late_counts.collect())

    def write_partitions(pages: DataFrame, dates: list[date]) -> None:
        if dates:
            things = _extract_thing_rows(
                pages.filter(on_utc_date("fetched_at", *dates))
            )
            snapshots.overwrite_date_partitions(
                snapshots.numbered(things, things), path, dates
            )

    def count_stored_rows(name: str) -> DataFrame:
        stored = snapshots.read_date_partitions(spark, path, SCHEMAS["thing_snapshots"])
        stored = stored.filter(F.col("snapshot_date").isin(list(late_per_day)))
        return checkpoint(stored.groupBy("snapshot_date").agg(F.count("*").alias(name)))

    write_partitions(
        landed.filter("NOT late"),
        sorted(late_per_day.keys() - snapshots.list_partition_dates(spark, path)),
    )
    counts_before = count_stored_rows("rows_before")
    write_partitions(
        landed, [day for day, late_responses in late_per_day.items() if late_responses]
    )
    return (
        late_counts.selectExpr("*", "late_responses > 0 AS rewritten")
        .join(counts_before, "snapshot_date", "left")
        .join(count_stored_rows("rows_after"), "snapshot_date", "left")
        .fillna(0)
    )


@dataclass(frozen=True)
class _SnapshotOutline:
    """Result of a snapshot's first pass over the log: record positions (`places`) and decoding errors (`broken`)."""

    places: DataFrame
    broken: DataFrame


@dataclass(frozen=True)
class _SnapshotRun:
    """A snapshot job run: its slice of the log, the `responses` to decode, the output directory and an optional day."""

    log: DataFrame
    responses: DataFrame
    folder: str
    day: date | None

    @classmethod
    def start(
        cls, spark: SparkSession, data_dir: str, target: str | None, day: date | None
    ) -> Self:
        log = read_table(spark, data_dir, "responses")
        log = log.filter(on_utc_date("fetched_at", day)) if day else log
        return cls(log, log, resolve_output_dir(spark, target), day)

    def with_answers_stored(self, *endpoints: Endpoint) -> Self:
        """Eagerly checkpoint the endpoints' successful responses so that later passes don't scan unrelated bodies."""
        return replace(
            self,
            responses=checkpoint(
                filter_status_ok(filter_by_endpoints(self.log, *endpoints))
            ),
        )

    def ids_and_flaws(self, *endpoints: Endpoint) -> tuple[DataFrame, DataFrame]:
        """Eagerly decode the responses, keeping only their ID fields, and return them with the decoding errors."""
        id_projections = (
            endpoint.outline(*sorted(_ID_COLUMNS & endpoint.fields.keys()))
            for endpoint in endpoints
        )
        return decode_responses_with_errors(self.responses, *id_projections)

    def publish(
        self,
        name: str,
        extract_rows: Callable[[DataFrame], DataFrame],
        *endpoints: Endpoint,
        outline: _SnapshotOutline | None = None,
    ) -> DataFrame:
        """Overwrite this run's date partitions in a snapshot table and its error table, and return all stored days.

        `extract_rows` extracts the records from the endpoints' decoded responses. The first pass over the log keeps
        only IDs and errors. Once the IDs are counted, the second pass writes the text fields directly to the snapshot.

        Snapshots that share a first pass each supply their own `outline`. Only records at its positions are kept.
        """
        spark = self.responses.sparkSession
        path = table_path(self.folder, name)
        errors_path = f"{self.folder}/broken/{name}"
        days = (
            self._days()
            if files.exists(spark, path) or files.exists(spark, errors_path)
            else []
        )
        if outline is None:
            ids, errors = self.ids_and_flaws(*endpoints)
            outline = _SnapshotOutline(extract_rows(ids), errors)

        def write_rows() -> StructType:
            numbered = snapshots.numbered(
                extract_rows(decode_usable_responses(self.responses, *endpoints)),
                outline.places,
            )
            snapshots.overwrite_date_partitions(numbered, path, days)
            return numbered.schema

        errors_by_date = snapshots.rebalance_by_date(
            outline.broken.select("*", _snapshot_date())
        )
        schema, _ = run_concurrently(
            spark,
            write_rows,
            lambda: snapshots.overwrite_date_partitions(
                errors_by_date, errors_path, days
            ),
        )
        return snapshots.read_date_partitions(spark, path, schema)

    def _days(self) -> list[date]:
        return (
            [self.day]
            if self.day
            else snapshots.list_snapshot_dates(self.log.select(_snapshot_date()))
        )
