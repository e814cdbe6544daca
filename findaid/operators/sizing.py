"""Shuffles whose partition count scales with the size of the working set.

A session's shuffle partition count is tuned to its input. A step that expands each row into hundreds would get ever
larger tasks from it, since adaptive execution coalesces partitions but splits only skewed ones.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from findaid.operators.relational import lookup

# Approximate upper bound on the data that one task holds in memory.
TASK_BYTES = 256 * 2**20


def repartition_by_size(
    rows: DataFrame, keys: Sequence[str], total_bytes: int
) -> DataFrame:
    """Repartition by `keys` into enough partitions for a working set of `total_bytes`. Small ones are left to Spark."""
    num_partitions = _estimate_partitions(rows, total_bytes)
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


def partitioned_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], total_bytes: int
) -> DataFrame:
    """Run an inner `lookup`, partitioned with `repartition_by_size`, against a `table` with few rows per key.

    Each task holds only its partition of `table` in memory. `rows` is the streamed side, so it may be skewed.
    """
    build_side = (
        table.hint("shuffle_hash") if _estimate_partitions(rows, total_bytes) else table
    )
    return lookup(
        repartition_by_size(rows, keys, total_bytes), build_side, keys, "inner"
    )


def _estimate_partitions(rows: DataFrame, total_bytes: int) -> int | None:
    spark = rows.sparkSession
    num_partitions = math.ceil(total_bytes / TASK_BYTES)
    default_partitions = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return num_partitions if num_partitions > default_partitions else None
