"""Ingest JSON Lines response files from a fetcher's landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findaid.functions.json import NO_LIMIT
from findaid.operators.relational import last_per_key, with_columns_once
from findaid.sources.responses import verdict
from findaid.sources.store import Change, Store, Table
from findaid.sources.tables import SCHEMAS
from findaid.streaming.runner import create_file_stream_reader, run_stream


def _deduplicate_responses(rows: DataFrame) -> DataFrame:
    return last_per_key(
        rows, ["seq", "unreadable_line"], ["copies"], copies="sum(copies)"
    )


# Accepted and quarantined rows are written to separate partitions in a single pass.
LANDED_RESPONSES = Table(
    "responses", _deduplicate_responses, partition_by=("zone", "provider", "kind")
)


def load_landed_files(spark: SparkSession, landing_dir: str, path: str) -> Store:
    """Ingest new files into the store at `path`, deduplicating responses and adding `verdict` and `copies` columns.

    Lines that can't be parsed as a response or have no `seq` are quarantined with the verdict `unreadable`.
    """
    raw_stream = (
        create_file_stream_reader(
            spark, f"{SCHEMAS['responses']}, unreadable_line STRING"
        )
        .options(
            columnNameOfCorruptRecord="unreadable_line",
            maxStringLen=NO_LIMIT,
            timeZone="UTC",
        )
        .json(landing_dir)
    )

    def load_batch(batch: DataFrame, change: Change) -> None:
        corrupt_record_expr = (
            "coalesce(unreadable_line, IF(seq IS NULL, to_json(struct(*)), NULL))"
        )
        rows = batch.withColumn("unreadable_line", F.expr(corrupt_record_expr))
        verdict_col = F.when(F.isnull("unreadable_line"), verdict()).otherwise(
            "unreadable"
        )
        zone_expr = "IF(verdict = 'ok', 'accepted', 'quarantine') AS zone"
        change.merge(
            LANDED_RESPONSES,
            with_columns_once(rows, verdict=verdict_col).selectExpr(
                "*", "1L AS copies", zone_expr
            ),
        )

    return run_stream(raw_stream, path, load_batch)


def read_accepted(store: Store) -> DataFrame:
    """Return the usable responses with their raw bodies, stored in partitions by provider and kind."""
    return store.read(
        LANDED_RESPONSES, lambda rows: rows.filter("zone = 'accepted'")
    ).drop("zone")


def read_quarantined(store: Store) -> DataFrame:
    """Return the quarantined records, with the rejection reason in `verdict`."""
    return store.read(
        LANDED_RESPONSES, lambda rows: rows.filter("zone = 'quarantine'")
    ).drop("zone")
