"""Approximate aggregates from bounded-size sketches, which can be merged without rescanning the rows."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^16 HyperLogLog registers take at most 64 kB and have a standard error of 0.4%.
HLL_PRECISION = 16
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Per-task frequent-item sketches are merged in this many groups first, so that no single task merges them all.
MERGE_GROUPS = 256


def build_distinct_sketches(
    df: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Return each key's exact row count (`hits`) and a HyperLogLog `sketch` of its distinct values."""
    return df.groupBy(*keys).agg(
        F.expr("count(*) AS hits"),
        F.hll_sketch_agg(value, HLL_PRECISION).alias("sketch"),
    )


def estimate_reach_over_time(sketches: DataFrame, key: str, day: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts from one sketch per key and day."""
    return sketches.selectExpr(
        key,
        day,
        "hits",
        "hll_sketch_estimate(sketch) AS day_items",
        f"hll_sketch_estimate(hll_union_agg(sketch) OVER (PARTITION BY {key} ORDER BY {day})) AS total_items",
    )


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, percents: Sequence[int]
) -> DataFrame:
    """Return the approximate `quantile` per key and `percent`, with the key's exact `count` and `max`."""
    probabilities = ", ".join(f"{percent / 100}D" for percent in percents)
    summary = df.groupBy(*keys).agg(
        F.lit(list(percents)).alias("percent"),
        F.expr(
            f"percentile_approx({value}, array({probabilities}), {QUANTILE_ACCURACY}) AS quantile"
        ),
        F.expr("count(*) AS count"),
        F.expr(f"max({value}) AS max"),
    )
    return summary.selectExpr(
        *keys, "inline(arrays_zip(percent, quantile))", "count", "max"
    )


def find_frequent_items(df: DataFrame, value: str, min_share: float) -> DataFrame:
    """Return `(item, count, total)` for all values in at least `min_share` of the rows, and none below half that.

    Counts come from a single pass of Misra-Gries sketches, with an error of less than a tenth of `min_share`.
    """
    max_tracked = ceil(35 / min_share)
    max_reported = ceil(2 / min_share)
    grouped = df.groupBy(
        F.expr(f"spark_partition_id() % {MERGE_GROUPS} AS merge_group")
    )
    partials = grouped.agg(
        F.expr(f"approx_top_k_accumulate({value}, {max_tracked}) AS summary"),
        F.expr("count(*) AS total"),
    )
    # All partial sketches fall into one group. With a global aggregate, Spark would fail on empty input.
    merged = partials.groupBy(F.expr("total > 0")).agg(
        F.expr(f"approx_top_k_combine(summary, {max_tracked}) AS summary"),
        F.expr("sum(total) AS total"),
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(summary, {max_reported}))", "total"
    )
    return estimates.filter(f"count >= {0.75 * min_share}D * total")
