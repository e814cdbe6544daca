"""Daily snapshots: one Parquet table per provider, partitioned by `snapshot_date`."""

import logging
from collections import defaultdict
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from findaid.operators.ordering import with_offsets
from findaid.sources import files
from findaid.sources.workspace import observe_metrics

logger = logging.getLogger(__name__)

ROWS_PER_DAY = 2**40


def overwrite_date_partitions(
    df: DataFrame, path: str, target_dates: Collection[date] = ()
) -> None:
    """Overwrite the date partitions in `df`, and truncate existing partitions in `target_dates` that have no new rows.

    Other partitions are unchanged. `df` should already be clustered by date, e.g. by `rebalance_by_date` or `numbered`.
    """
    stale_dates = list_partition_dates(df.sparkSession, path).intersection(target_dates)
    observed_df, observation = observe_metrics(
        df, rows="count(*)", days="collect_set(string(snapshot_date))"
    )
    writer = observed_df.write.partitionBy("snapshot_date").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite")
    for snapshot_date in stale_dates.difference(
        map(date.fromisoformat, observation.get["days"])
    ):
        df.drop("snapshot_date").limit(0).write.parquet(
            _date_partition_path(path, snapshot_date), mode="overwrite"
        )
    logger.info("Wrote %d rows to %s", observation.get["rows"], path)


def rebalance_by_date(df: DataFrame) -> DataFrame:
    """Rebalance by `snapshot_date` so that small date partitions get one file and large ones are split across tasks."""
    return df.hint("rebalance", "snapshot_date")


def numbered(df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Add a `row_id` ordered by date, response and position within the response, then rebalance by date.

    `positions_df` identifies the records to keep and must include `snapshot_date`, `seq` and `pos`. A record's rank is
    the number of records in that date's earlier responses plus its rank within its own response. The first term is a
    prefix sum over one small row per response, so `df` is scanned once and never sorted or materialized.

    Each date has its own id range, so ids stay unique regardless of which partitions a rerun overwrites.
    """
    responses = positions_df.groupBy("snapshot_date", "seq").agg(
        F.expr("sort_array(collect_set(pos)) AS _positions")
    )
    offsets = with_offsets(
        responses, ["snapshot_date"], "seq", "size(_positions)", "_offset"
    ).drop("snapshot_date")
    rank = "_offset + array_position(_positions, pos)"
    checked_rank = f"IF({rank} < {ROWS_PER_DAY}, {rank}, raise_error('A snapshot has more rows than its day has ids.'))"
    row_id = F.expr(
        f"unix_date(snapshot_date) * {ROWS_PER_DAY} + {checked_rank} AS row_id"
    )
    matched_df = df.join(offsets.hint("shuffle_hash"), "seq").filter(
        "array_contains(_positions, pos)"
    )
    return rebalance_by_date(matched_df.select(*df.columns, row_id))


def write_non_null_columns(df: DataFrame, path: str) -> list[date]:
    """Write each date partition without its all-null columns, and return the sorted dates."""
    columns = [column for column in df.columns if column != "snapshot_date"]
    non_null_counts = (
        df.groupBy("snapshot_date")
        .agg(*(F.count(column).alias(column) for column in columns))
        .collect()
    )
    dates_by_columns = defaultdict(list)
    for row in non_null_counts:
        dates_by_columns[tuple(column for column in columns if row[column])].append(
            row.snapshot_date
        )
    for populated_columns, dates in dates_by_columns.items():
        overwrite_date_partitions(
            rebalance_by_date(
                df.filter(F.col("snapshot_date").isin(dates)).select(
                    "snapshot_date", *populated_columns
                )
            ),
            path,
        )
    return sorted(row.snapshot_date for row in non_null_counts)


def list_partition_dates(spark: SparkSession, path: str) -> set[date]:
    """Return the dates that have a partition directory under `path`."""
    partition_values = (
        name.partition("snapshot_date=")[2] for name in files.list_names(spark, path)
    )
    return {date.fromisoformat(value) for value in partition_values if value}


def read_date_partitions(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read all date partitions with the full schema, or return an empty DataFrame if none has been written."""
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else spark.createDataFrame([], schema)
    )


def _date_partition_path(path: str, snapshot_date: date) -> str:
    return f"{path}/snapshot_date={snapshot_date.isoformat()}"


def read_date_partition(
    spark: SparkSession, path: str, snapshot_date: date, schema: StructType | str
) -> DataFrame:
    """Read one date partition with the full schema, without listing the others. Missing columns are read as null."""
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(_date_partition_path(path, snapshot_date))
    )


def list_partition_columns(
    spark: SparkSession, path: str, snapshot_date: date
) -> list[str]:
    """Return the columns physically stored in a date partition's files."""
    return spark.read.parquet(_date_partition_path(path, snapshot_date)).columns


def list_snapshot_dates(snapshots: DataFrame) -> list[date]:
    """Return the sorted distinct dates. This collects at most one row per day, regardless of table size."""
    return sorted(
        row.snapshot_date
        for row in snapshots.select("snapshot_date").distinct().collect()
    )


def filter_by_snapshot_date(
    snapshots: DataFrame, snapshot_date: date | None = None
) -> DataFrame:
    """Return the rows for `snapshot_date` (default: the latest). Filtering on a literal enables partition pruning."""
    snapshot_date = (
        snapshot_date or snapshots.selectExpr("max(snapshot_date)").first()[0]
    )
    return snapshots.filter(F.col("snapshot_date") == F.lit(snapshot_date))
