"""Graph algorithms over a DataFrame of distinct `(src, dst)` edges, used for remix trees and cursor chains.

Chains can be very long, so reachability uses path doubling instead of traversing one edge per iteration. To limit
skew, high-degree nodes only pass through partial aggregations and joins that adaptive query execution can split.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findaid.operators.relational import broadcast_if_small, lookup, union_by_name
from findaid.session import run_concurrently
from findaid.sources.workspace import (
    IterativeCheckpointer,
    checkpoint,
    checkpoint_with_metrics,
)

STEPS_PER_CHECKPOINT = 4


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest path length `(src, dst, hops)` from each node to every other node it can reach.

    Once all paths of up to `max_hops` edges are known, longer ones are built from a prefix of exactly `max_hops` edges
    and a known suffix. Fixing the split point avoids generating a path once per intermediate node.
    """
    paths = edges.selectExpr("src", "dst", "1 AS hops")
    max_hops = 1
    checkpointer = IterativeCheckpointer(edges.sparkSession)
    while True:
        prefixes = paths.filter(f"hops = {max_hops}").selectExpr("src", "dst AS via")
        suffixes = paths.selectExpr("src AS via", "dst", f"hops + {max_hops} AS hops")
        extended_paths = prefixes.join(suffixes, "via").filter("src != dst").drop("via")
        shortest = (
            paths.unionByName(extended_paths)
            .groupBy("src", "dst")
            .agg(F.expr("min(hops) AS hops"))
        )
        paths, metrics = checkpointer.advance(
            shortest, longest="coalesce(max(hops), 0)"
        )
        max_hops *= 2
        if metrics["longest"] < max_hops:
            return paths


def shortest_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the shortest distance `(node, hops)` from any `node` in `sources` to each reachable node.

    Distances are relaxed along the edges and along shortcuts that double in length each iteration. Shortcuts only pass
    through nodes with out-degree 1, so the number of shortcuts of a given length never exceeds the edge count.
    """
    out_degrees = edges.groupBy("src").agg(
        F.expr("min(dst) AS dst"), F.expr("count(*) AS exits")
    )
    shortcuts = out_degrees.filter("exits = 1").selectExpr("src", "dst", "1L AS length")
    weighted_edges = edges.selectExpr("src", "dst", "1L AS length")
    distances = sources.selectExpr("node", "0L AS hops", "true AS improved")
    checkpointer = IterativeCheckpointer(edges.sparkSession)
    while True:
        frontier = distances.filter("improved").selectExpr("node AS src", "hops")
        frontier_edges = lookup(weighted_edges, frontier, ["src"], "inner")
        candidates = frontier_edges.selectExpr(
            "dst AS node", "hops + length AS hops", "true AS improved"
        )
        # Ties keep the existing distance because false sorts before true.
        grouped = (
            distances.selectExpr("node", "hops", "false AS improved")
            .unionByName(candidates)
            .groupBy("node")
        )
        relaxed = grouped.agg(F.expr("min(struct(hops, improved)) AS best")).select(
            "node", "best.*"
        )
        doubled_shortcuts = _double_shortcuts(shortcuts)
        (distances, metrics), shortcuts = run_concurrently(
            edges.sparkSession,
            lambda df=relaxed: checkpointer.advance(df, improved="count_if(improved)"),
            lambda df=doubled_shortcuts: checkpoint(df),
        )
        if not metrics["improved"]:
            return distances.drop("improved")
        weighted_edges = weighted_edges.unionByName(shortcuts)


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    joined = lookup(
        shortcuts, shortcuts.selectExpr("src AS dst", "dst AS beyond"), ["dst"], "inner"
    )
    return joined.selectExpr("src", "beyond AS dst", "2 * length AS length").filter(
        f"src != dst AND length < {2**31}"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, root)` for each non-root node in `edges`, where `root` is the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which never increase the edge count.
    """
    canonical_edges = edges.selectExpr(
        "greatest(src, dst) AS node", "least(src, dst) AS other"
    ).distinct()
    summary_checkpointer = IterativeCheckpointer(edges.sparkSession)
    edge_checkpointer = IterativeCheckpointer(edges.sparkSession)
    while True:
        neighbors = canonical_edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        # Converged when every component is a star: each node has either no smaller neighbor or exactly one neighbor.
        summary = neighbors.groupBy("node").agg(
            F.expr("least(node, min(other)) AS root"), F.expr("count(*) AS degree")
        )
        summary, unconverged = summary_checkpointer.advance(
            summary, nodes="count_if(root < node AND degree > 1)"
        )
        if not unconverged["nodes"]:
            return summary.filter("root < node").drop("degree")
        large_star = lookup(
            neighbors.filter("other > node"), summary, ["node"]
        ).selectExpr("other AS node", "root AS other")
        min_neighbors = large_star.groupBy("node").agg(F.expr("min(other) AS root"))
        small_star = lookup(large_star, min_neighbors, ["node"]).selectExpr(
            "IF(other = root, node, other) AS node", "root AS other"
        )
        canonical_edges, _ = edge_checkpointer.advance(small_star.distinct())


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return PageRank `(node, in_degree, score)` after exactly `iterations` iterations from a uniform distribution.

    Dangling nodes redistribute their score to all nodes. Each iteration gives every node the same base score, which
    then propagates along the edges. The result is therefore a weighted sum of the mass distributions after 0, 1, 2, ...
    steps, starting from unit mass per node. The steps need no global aggregation between them and shrink as walks
    terminate, so several run in one job and only the weights are computed afterwards.
    """
    endpoints = edges.selectExpr(
        "stack(2, src, 1, 0, dst, 0, 1) AS (node, leaving, arriving)"
    ).groupBy("node")
    degrees = endpoints.agg(
        F.expr("sum(leaving) AS out_degree"), F.expr("sum(arriving) AS in_degree")
    )
    nodes, graph_metrics = checkpoint_with_metrics(degrees, size="count(*)")
    transitions = broadcast_if_small(
        lookup(
            edges.selectExpr("src AS node", "dst"), nodes.drop("in_degree"), ["node"]
        )
    )

    distribution = nodes.selectExpr("node", "1D AS mass", "0 AS step")
    distributions = [distribution]
    step_masses = [max(graph_metrics["size"], 1)]
    while len(step_masses) <= iterations and step_masses[-1]:
        steps = {}
        for step in range(len(step_masses), iterations + 1)[:STEPS_PER_CHECKPOINT]:
            contributions = lookup(
                transitions, distribution, ["node"], "inner"
            ).groupBy(F.expr("dst AS node"))
            distribution = steps[step] = contributions.agg(
                F.expr("sum(mass / out_degree) AS mass"), F.expr(f"{step} AS step")
            )
        totals = {f"step_{step}": f"sum(IF(step = {step}, mass, 0))" for step in steps}
        checkpointed, totals = checkpoint_with_metrics(
            union_by_name(steps.values()), **totals
        )
        distributions.append(checkpointed)
        step_masses += [totals[f"step_{step}"] or 0.0 for step in steps]
        distribution = checkpointed.filter(f"step = {max(steps)}")

    weight = F.lit(_walk_weights(step_masses, iterations, damping))[F.col("step")]
    scores = (
        union_by_name(distributions)
        .groupBy("node")
        .agg(F.sum(weight * F.col("mass")).alias("score"))
    )
    return nodes.drop("out_degree").join(scores, "node")


def _walk_weights(
    step_masses: list[float], iterations: int, damping: float
) -> list[float]:
    """Compute the weight of each walk length. Each iteration's base score is chosen so that all scores sum to 1."""
    base_scores: list[float] = []
    for _ in range(iterations + 1):
        base_mass_pairs = zip(reversed(base_scores), step_masses[1:], strict=False)
        propagated_mass = sum(
            base * mass * damping**steps
            for steps, (base, mass) in enumerate(base_mass_pairs, 1)
        )
        base_scores.append((1 - propagated_mass) / step_masses[0])
    return [base * damping**steps for steps, base in enumerate(reversed(base_scores))]
