"""Approximate nearest neighbor search over sparse unit vectors, where each iteration is linear in the vector count.

Each vector is bucketed by a few signatures: its highest-weight features, pairs and triples of the top few, and a hash
of all its leading features. It is joined only with the highest-strength vectors in each bucket, and exact similarity is
computed for the best candidates. As the corpus grows, more matches come from longer signatures, whose buckets stay small.

Quality is measured against an exact search on a sample of vectors. While it is below the target, further iterations of
the same size sample new signatures and expand to neighbors of neighbors. Each iteration merges its results with those
of the previous one.

The exact search uses the same iterations to get a similarity lower bound per vector, which prunes most other pairs.
Pruning is evaluated on the sample first; if it is ineffective, the search goes straight to tiled brute force.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findaid.learning.all_pairs import DIGITS, brute_force_neighbors
from findaid.learning.prefix_filter import candidates, high_fanout_fraction
from findaid.learning.vectors import Vectors
from findaid.operators.ordering import top_k
from findaid.operators.relational import (
    broadcast_if_small,
    allow_skew_split,
    with_columns_once,
)
from findaid.operators.sizing import repartition_by_size, partitioned_lookup
from findaid.session import run_concurrently
from findaid.sources.workspace import IterativeCheckpointer, checkpoint

logger = logging.getLogger(__name__)

# Per-iteration limits: features used as single-feature signatures, features combined into pairs and triples, vectors
# joined per signature, and candidates scored exactly per requested neighbor.
SINGLE_LEADS = 8
PAIRED_LEADS = 4
STRONGEST = 12
CANDIDATES_PER_NEIGHBOR = 3

AUDIT_SAMPLE_SIZE = 100
# The search has converged when an iteration improves total similarity by less than this fraction.
CONVERGENCE_THRESHOLD = 1e-3

# Up to this many vectors, tiled brute force is cheaper than pruning.
PRUNED_ABOVE = 50_000
# One joined row costs about as much as this many brute-force comparisons.
MEETING_COST = 40
# At this fraction of high-fanout vectors, brute force still has to compare 15/16 of all pairs.
MAX_HIGH_FANOUT_FRACTION = 0.75
# Up to this many weights, a wasted iteration shuffles too little data to justify checking the sample first.
TRIED_ABOVE = 500_000

# Estimates for partition sizing: memory per joined row, memory per id pair, and pairs per vector in one iteration.
_MEETING_BYTES = 128
_PAIR_BYTES = 256
_PAIRS_PER_VECTOR = 24


def nearest_neighbors(vectors: Vectors, k: int, min_quality: float = 0.92) -> DataFrame:
    """Return `(id, neighbor, rank, similarity)` for up to `k` neighbors per vector, using full cosine similarity.

    On the audit sample, total similarity is at least `min_quality` times that of the exact neighbors. If the search
    converges below that target, it logs a warning and falls back to exact search.
    """
    spark = vectors.parts.sparkSession
    checkpointer = IterativeCheckpointer(vectors.parts.sparkSession)
    sample = _sample(vectors)
    total_expr = "coalesce(sum(similarity), 0)"
    (neighbors, metrics), exact_total = run_concurrently(
        spark,
        lambda: checkpointer.advance(
            _top_k_pairs(_compared(_promising(vectors, k, 0), vectors), k),
            total=total_expr,
        ),
        lambda: exact_neighbors(vectors.parts.join(sample, "id"), vectors.parts, k)
        .selectExpr(total_expr)
        .first()[0],
    )
    iteration, previous_total = 0, -1.0
    while (
        sample_total := neighbors.join(sample, "id").selectExpr(total_expr).first()[0]
    ) < (min_quality - 1e-9) * exact_total:
        if metrics["total"] - previous_total <= CONVERGENCE_THRESHOLD * previous_total:
            logger.warning(
                "Stalled at %.0f%% of the best similarity; searching exactly",
                100 * sample_total / exact_total,
            )
            return top_k_neighbors(vectors, k, neighbors)
        iteration = iteration + 1
        previous_total = metrics["total"]
        logger.info(
            "The audit found %.0f%% of the best similarity; widening the search",
            100 * sample_total / exact_total,
        )
        size_bytes = _estimate_pairs_bytes(vectors)
        candidate_pairs = repartition_by_size(
            _promising(vectors, k, iteration).union(
                _expand_candidates(neighbors, k, size_bytes)
            ),
            ["id", "neighbor"],
            size_bytes,
        )
        scored_pairs = _compared(
            candidate_pairs.distinct().join(neighbors, ["id", "neighbor"], "left_anti"),
            vectors,
        )
        merged_pairs = repartition_by_size(
            scored_pairs.unionByName(neighbors.drop("rank")), ["id"], size_bytes
        )
        neighbors, metrics = checkpointer.advance(
            _top_k_pairs(merged_pairs, k), total=total_expr
        )
    return neighbors


def top_k_neighbors(
    vectors: Vectors, k: int, found: DataFrame | None = None
) -> DataFrame:
    """Return `(id, neighbor, rank, similarity)` for each vector's top `k` positive cosines; the smaller id wins ties.

    The `k`-th similarity in `found`, or from one approximate iteration, is the lower bound for a prefix filter.
    High-fanout vectors, whose rarest features are still common, fall back to tiled brute force. If most of a sample is
    high-fanout even with exact bounds, all vectors use brute force. The result is the same either way.
    """
    num_vectors = vectors.leads.count()
    if num_vectors <= PRUNED_ABOVE or _is_mostly_high_fanout(
        vectors, k, num_vectors / MEETING_COST
    ):
        return brute_force_neighbors(vectors.parts, k)
    if found is None:
        found = _top_k_pairs(_compared(_promising(vectors, k, 0), vectors), k)
    candidate_set = candidates(
        vectors.parts, _similarity_lower_bounds(found, k), num_vectors / MEETING_COST
    )
    logger.info(
        "The prefix filter takes %d meetings for %d vectors",
        candidate_set.meetings,
        num_vectors,
    )
    neighbors = _top_k_pairs(
        _compared(candidate_set.pairs, vectors).withColumn(
            "similarity", F.round("similarity", DIGITS)
        ),
        k,
    )
    return (
        neighbors
        if candidate_set.crowded.isEmpty()
        else neighbors.union(
            brute_force_neighbors(vectors.parts, k, candidate_set.crowded)
        )
    )


def exact_neighbors(probes: DataFrame, parts: DataFrame, k: int) -> DataFrame:
    """Return the exact `k` nearest neighbors of a few `probes` in one full scan. Both inputs are `Vectors.parts`."""
    probe_entries = broadcast_if_small(
        probes.selectExpr("id", "explode(vector) AS (feature, probe_weight)")
    )
    size_bytes = parts.count() * probes.count() * _PAIR_BYTES
    neighbor_parts = repartition_by_size(
        parts.withColumnRenamed("id", "neighbor"), ["neighbor"], size_bytes
    )
    joined = neighbor_parts.selectExpr(
        "neighbor", "explode(vector) AS (feature, weight)"
    ).join(probe_entries, "feature")
    pairs = joined.filter("id != neighbor").groupBy("id", "neighbor")
    return _top_k_pairs(
        pairs.agg(F.expr("sum(weight * probe_weight) AS similarity")), k
    )


def _sample(vectors: Vectors) -> DataFrame:
    return F.broadcast(
        checkpoint(
            vectors.leads.select("id")
            .orderBy(F.xxhash64("id"), "id")
            .limit(AUDIT_SAMPLE_SIZE)
        )
    )


def _similarity_lower_bounds(found: DataFrame, k: int) -> DataFrame:
    return checkpoint(
        found.filter(f"rank = {k}").selectExpr("id", "similarity AS floor")
    )


def _is_mostly_high_fanout(vectors: Vectors, k: int, max_fanout: float) -> bool:
    if vectors.weights <= TRIED_ABOVE:
        return False
    sample = _sample(vectors)
    fraction = high_fanout_fraction(
        vectors.parts,
        sample,
        _similarity_lower_bounds(brute_force_neighbors(vectors.parts, k, sample), k),
        max_fanout,
    )
    logger.info(
        "The prefix filter leaves %.0f%% of a sample to the tiles", 100 * fraction
    )
    return fraction > MAX_HIGH_FANOUT_FRACTION


def _promising(vectors: Vectors, k: int, number: int) -> DataFrame:
    """Generate candidate pairs `(id, neighbor)` from the signatures of iteration `number`."""
    # Use a hash of the id as a compact join key; a collision would only add a candidate.
    keyed_leads = vectors.leads.selectExpr("xxhash64(id) AS key", "*")
    signatures = _signatures(keyed_leads, number)
    top_per_signature = top_k(
        signatures,
        [F.desc("strength"), "key"],
        max(STRONGEST, k + 1),
        per=["signature"],
    )
    size_bytes = (
        vectors.count
        * (SINGLE_LEADS + PAIRED_LEADS**2 // 2 + 1)
        * max(STRONGEST, k + 1)
        * _MEETING_BYTES
    )
    bucket_members = top_per_signature.selectExpr(
        "signature", "key AS other", "strength AS pull"
    )
    joined = partitioned_lookup(signatures, bucket_members, ["signature"], size_bytes)
    # Fanout per vector is bounded, so one shuffle by key covers the aggregation, the top-k and the join.
    pairs = repartition_by_size(
        joined.filter("key != other").repartition("key"), ["key"], size_bytes
    ).groupBy("key", "other")
    approx_scores = pairs.agg(F.expr("sum(strength * pull) AS promise"))
    top_candidates = top_k(
        approx_scores,
        [F.desc("promise"), "other"],
        CANDIDATES_PER_NEIGHBOR * k,
        per=["key"],
    )
    with_ids = top_candidates.select("key", "other").join(
        keyed_leads.drop("leads"), "key"
    )
    with_neighbor_ids = partitioned_lookup(
        with_ids,
        keyed_leads.selectExpr("key AS other", "id AS neighbor"),
        ["other"],
        _estimate_pairs_bytes(vectors),
    )
    return with_neighbor_ids.select("id", "neighbor")


def _signatures(keyed_leads: DataFrame, number: int) -> DataFrame:
    """Return `(key, signature, strength)`. Strengths are integer thousandths, so sums don't depend on row order."""
    # After the first iteration, sample leading features by squared weight, using the same random values for all vectors.
    sampling_key = f"-ln((pmod(xxhash64(lead.feature, {number}), {2**30}) + 0.5D) / {2**30}) / (lead.weight * lead.weight)"
    sampled_leads = (
        f"sort_array(transform(leads, lead -> struct({sampling_key} AS lot, lead))).lead"
        if number
        else "leads"
    )

    def combine_features(*leads: str) -> str:
        sum_of_squares = " + ".join(f"{lead}.weight * {lead}.weight" for lead in leads)
        return f"struct({' ^ '.join(f'{lead}.feature' for lead in leads)} AS feature, sqrt({sum_of_squares}) AS weight)"

    pairs_with_preceding = (
        f"transform(slice(drawn, 1, at), b -> {combine_features('a', 'b')})"
    )
    pairs = (
        f"transform(slice(drawn, 1, {PAIRED_LEADS}), (a, at) -> {pairs_with_preceding})"
    )
    triples = f"transform(slice(drawn, 3, {max(PAIRED_LEADS - 2, 0)}), c -> {combine_features('drawn[0]', 'drawn[1]', 'c')})"
    full_signature = f"array_repeat(struct(xxhash64(sort_array(leads.feature)) AS feature, 1D AS weight), {int(not number)})"
    signatures = f"concat(slice(drawn, 1, {SINGLE_LEADS}), flatten({pairs}), {triples}, {full_signature})"
    exploded = with_columns_once(keyed_leads, drawn=F.expr(sampled_leads)).selectExpr(
        "key", f"inline({signatures})"
    )
    return exploded.selectExpr(
        "key", "feature AS signature", "ceil(1000 * weight) AS strength"
    )


def _expand_candidates(found: DataFrame, k: int, size_bytes: int) -> DataFrame:
    """Return `(id, neighbor)` for each vector's top `k` reverse neighbors and its two-hop neighbors."""
    reverse_neighbors = _top_k_pairs(
        found.selectExpr("neighbor AS id", "id AS neighbor", "similarity"), k
    ).select("id", "neighbor")
    one_hop = found.select("id", "neighbor").union(reverse_neighbors).toDF("id", "via")
    two_hop = partitioned_lookup(
        one_hop, found.selectExpr("id AS via", "neighbor"), ["via"], size_bytes
    ).filter("id != neighbor")
    return reverse_neighbors.union(two_hop.select("id", "neighbor"))


def _compared(pairs: DataFrame, vectors: Vectors) -> DataFrame:
    """Add the exact `similarity` to pairs `(id, neighbor)`."""
    neighbor_parts = vectors.parts.selectExpr(
        "id AS neighbor", "part", "vector AS theirs"
    )
    size_bytes = _estimate_pairs_bytes(vectors)
    joined = partitioned_lookup(
        repartition_by_size(pairs, ["id"], size_bytes).join(vectors.parts, "id"),
        neighbor_parts,
        ["neighbor", "part"],
        size_bytes,
    )
    products = "map_values(map_zip_with(vector, theirs, (feature, a, b) -> a * b))"
    partial_dots = joined.selectExpr(
        "id",
        "neighbor",
        f"aggregate({products}, 0D, (total, x) -> total + coalesce(x, 0)) AS dot",
    )
    return (
        repartition_by_size(allow_skew_split(partial_dots), ["id"], size_bytes)
        .groupBy("id", "neighbor")
        .agg(F.expr("sum(dot) AS similarity"))
    )


def _estimate_pairs_bytes(vectors: Vectors) -> int:
    """Estimate the in-memory size of one iteration's pairs, each joined with a vector."""
    return _PAIRS_PER_VECTOR * (_PAIR_BYTES * vectors.count + 16 * vectors.weights)


def _top_k_pairs(pairs: DataFrame, k: int) -> DataFrame:
    top_pairs = top_k(pairs, [F.desc("similarity"), "neighbor"], k, per=["id"])
    return top_pairs.filter("similarity > 0").select(
        "id", "neighbor", "rank", "similarity"
    )
