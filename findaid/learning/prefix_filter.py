"""Prefix filtering: find pairs of sparse unit vectors that can reach a similarity threshold, without a cross join.

Given a lower bound on its neighbors' similarity, a vector skips its most frequent features as long as they alone cannot
reach that bound. Every true neighbor must then share one of its remaining, rarer features (Bayardo et al., "Scaling Up
All Pairs Similarity Search", 2007). The contribution of the skipped features is bounded by the residual L2 norms of
both vectors (Anastasiu and Karypis, "L2Knng", 2015), which prunes most of the joined pairs.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findaid.operators.relational import lookup
from findaid.sources.workspace import checkpoint, checkpoint_with_metrics

# Maximum number of features per vector to sort in a single task.
ORDERED_FEATURES = 20_000

# Exceeds the rounding error of a sum, so candidates that tie with the lower bound are kept.
_EPSILON = 1e-6


@dataclass(frozen=True)
class Candidates:
    """`pairs (id, neighbor)` includes all pairs reaching the lower bound, except for high-fanout ids in `crowded (id)`.

    `meetings` is the total join fanout: the number of products computed to find the pairs.
    """

    pairs: DataFrame
    crowded: DataFrame
    meetings: int


def candidates(
    parts: DataFrame, lower_bounds: DataFrame, max_fanout: float
) -> Candidates:
    """Prefix-filter `Vectors.parts` with positive weights by `lower_bounds (id, floor)`; missing bounds default to 0.

    Vectors whose join fanout would still exceed `max_fanout` are returned in `crowded` for the caller to handle.
    """
    entries = _explode_vectors(parts)
    oversized_ids = checkpoint(
        entries.groupBy("id").count().filter(f"count > {ORDERED_FEATURES}").select("id")
    )
    shared_entries = lookup(
        entries.join(oversized_ids, "id", "left_anti"),
        _shared_features(entries),
        ["feature"],
        "inner",
    )

    prefixes = _split_prefix(lookup(shared_entries, lower_bounds, ["id"])).withColumn(
        "crowded", F.col("meetings") > max_fanout
    )
    prefixes, metrics = checkpoint_with_metrics(
        prefixes, meetings="coalesce(sum(IF(crowded, 0, meetings)), 0)"
    )
    high_fanout_ids = prefixes.filter("crowded").select("id").union(oversized_ids)
    return Candidates(
        _filter_by_upper_bound(prefixes.filter("NOT crowded"), entries),
        high_fanout_ids,
        metrics["meetings"],
    )


def high_fanout_fraction(
    parts: DataFrame, sample: DataFrame, lower_bounds: DataFrame, max_fanout: float
) -> float:
    """Return the fraction of `sample (id)` whose join fanout would exceed `max_fanout`, without generating pairs."""
    shared_entries = lookup(
        _explode_vectors(parts.join(sample, "id")),
        _shared_features(_explode_vectors(parts)),
        ["feature"],
        "inner",
    )
    prefixes = _split_prefix(lookup(shared_entries, lower_bounds, ["id"]))
    return (
        prefixes.select(F.avg((F.col("meetings") > max_fanout).cast("int"))).first()[0]
        or 0.0
    )


def _explode_vectors(parts: DataFrame) -> DataFrame:
    return parts.selectExpr("id", "explode(vector) AS (feature, weight)")


def _shared_features(entries: DataFrame) -> DataFrame:
    feature_stats = entries.groupBy("feature").agg(
        F.expr("count(*) - 1 AS others"), F.expr("max(weight) AS heaviest")
    )
    return feature_stats.filter("others > 0")


def _split_prefix(shared_entries: DataFrame) -> DataFrame:
    """Split each vector into prefix features to join on and skipped features.

    Per `id`, `probes` is the prefix and `meetings` is its join fanout. `length` is the L2 norm of the skipped features
    and `most` is their maximum contribution to a dot product.
    """
    running_window = (
        "OVER (PARTITION BY id ORDER BY others DESC, feature ROWS UNBOUNDED PRECEDING)"
    )
    running_bounds = shared_entries.selectExpr(
        "id",
        "others",
        "struct(feature, weight) AS entry",
        f"coalesce(floor, 0D) - {_EPSILON} AS floor",
        f"sqrt(sum(weight * weight) {running_window}) AS length",
        f"sum(weight * heaviest) {running_window} AS most",
    )
    in_prefix = "least(length, most) >= floor"
    return running_bounds.groupBy("id", "floor").agg(
        F.expr(f"collect_list(IF({in_prefix}, entry, NULL)) AS probes"),
        F.expr(f"sum(IF({in_prefix}, others, 0)) AS meetings"),
        F.expr(f"max(IF({in_prefix}, 0D, length)) AS length"),
        F.expr(f"max(IF({in_prefix}, 0D, most)) AS most"),
    )


def _filter_by_upper_bound(prefixes: DataFrame, entries: DataFrame) -> DataFrame:
    """Return `(id, neighbor)` where the prefix dot product plus the residual upper bound reaches the lower bound."""
    probes = prefixes.selectExpr("id", "floor", "length", "most", "inline(probes)")
    joined = probes.join(entries.toDF("neighbor", "feature", "pull"), "feature").filter(
        "id != neighbor"
    )
    pairs = joined.groupBy("id", "neighbor", "floor", "length", "most").agg(
        F.expr("sum(weight * pull) AS known"),
        F.expr("sqrt(greatest(1 - sum(pull * pull), 0)) AS theirs"),
    )
    return pairs.filter("known + least(length * theirs, most) >= floor").select(
        "id", "neighbor"
    )
