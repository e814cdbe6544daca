"""Approximate nearest neighbor graph construction with NN-descent (Dong et al., 2011), as iterative Spark joins.

A neighbor of a neighbor is likely a neighbor. In each iteration, every node is the hub of a local join group containing
its neighbors and a sample of its reverse neighbors. Each group is joined with its members' vectors, members are
proposed as neighbors of each other, and each node keeps the nearest of its current and proposed neighbors. Group size
is bounded regardless of in-degree, so an iteration is linear in the number of nodes. A link is marked `fresh` for the
iteration after it is found. A pair is proposed only if at least one member joined through a fresh link, and groups with
no fresh links are skipped, so iterations get cheaper as the graph converges.

The initial groups contain nodes with similar directions, which saves the iterations that random initialization spends
finding any nearby nodes. Only this initial grouping uses int8-quantized vectors. Distances use the unquantized vectors,
so nearly identical vectors can still be distinguished.

Large inputs are partitioned into shards, and nodes are compared only within their shard. A task then receives a shard's
vectors once instead of once per group membership, and a search can traverse a shard within a single task.
"""

import logging
import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from findaid.llm.batches import (
    to_list_array,
    flat_lists,
    reduce_sorted_groups,
    positions_in_runs,
    run_starts,
    splitmix64,
    rebatch_by_group,
)
from findaid.llm.vectors import as_matrix, cosine_distances, cogroup_by_salted_shard
from findaid.operators.relational import broadcast_below_limit, lookup
from findaid.sources.workspace import IterativeCheckpointer, checkpoint

logger = logging.getLogger(__name__)

# Number of neighbors proposed to each member of a join group.
PROPOSALS = 6

# Approximate input size per task: join groups plus their members' vectors.
_TASK_BYTES = 128 * 2**20
_PENDING_PROPOSALS = 2**19
_MEMBERS_PER_BATCH = 4_096
# Maximum number of random projection directions per level.
_DIRECTIONS = 128
# Upper bound on the broadcast size of one cell's id and count.
_CELL_BYTES = 64
# A link is packed into one integer: the target node id in the high bits and these flags in the low bits.
_REVERSE, _FRESH, _FLAG_BITS = 1, 2, 2
# Approximately the smallest distance that single-precision unit vectors can resolve.
_RESOLUTION = 1e-15
_NEIGHBOR_LIST_SCHEMA = (
    "node BIGINT, neighbors ARRAY<BIGINT>, distances ARRAY<FLOAT>, fresh ARRAY<BOOLEAN>"
)
_NEIGHBORHOOD_SCHEMA = "node BIGINT, links ARRAY<BIGINT>, fresh ARRAY<BOOLEAN>"


def build_neighbor_lists(
    nodes: DataFrame,
    num_nodes: int,
    dimensions: int,
    degree: int,
    tolerance: float,
    shards: int = 1,
) -> DataFrame:
    """Build neighbor lists `(node, neighbors, distances, fresh)`, sorted nearest first.

    `nodes (node, vector)` must hold `num_nodes` unit vectors with randomly assigned ids. Iteration stops when the
    relative improvement in the geometric mean of the cosine distances falls below `tolerance`. The geometric mean gives
    progress within a dense cluster the same weight as progress elsewhere. Neighbors are always in the same shard
    (`node % shards`).
    """

    @F.arrow_udf("BINARY")
    def encode_int8(vectors: pa.Array) -> pa.Array:
        matrix = as_matrix(vectors, dimensions)
        codes = np.rint(
            127 * (matrix / np.abs(matrix).max(axis=1, keepdims=True))
        ).astype(np.int8)
        return pa.array([code.tobytes() for code in codes], pa.binary())

    @F.arrow_udf("BINARY")
    def encode_float32(vectors: pa.Array) -> pa.Array:
        return pa.array(
            [
                vector.tobytes()
                for vector in as_matrix(vectors, dimensions).astype(np.float32)
            ],
            pa.binary(),
        )

    member_bytes = num_nodes * (4 * dimensions + 64)
    cores = nodes.sparkSession.sparkContext.defaultParallelism
    maybe_broadcast = partial(broadcast_below_limit, measured_bytes=member_bytes)
    # AQE would size tasks from the links alone, which are about 1% of the data that the tasks process.
    tasks = max(cores, math.ceil(2 * degree * member_bytes / _TASK_BYTES))
    encoded = checkpoint(
        nodes.select(
            "node",
            encode_int8("vector").alias("code"),
            encode_float32("vector").alias("unit"),
        )
    )
    unit_vectors = encoded.drop("code")
    join_groups = initial_join_groups(
        encoded.drop("unit"), num_nodes, degree, shards
    ).withColumn("fresh", F.lit(True))
    if shards == 1:
        join_groups = join_groups.repartition(tasks, "hub")
    empty_arrays = (
        f"array_repeat({zero}, 0) AS {name}"
        for zero, name in [("0L", "neighbors"), ("0F", "distances")]
    )
    neighbor_lists = unit_vectors.selectExpr("node", *empty_arrays)
    checkpointer = IterativeCheckpointer(nodes.sparkSession)
    mean_distance = np.inf
    for iteration in count(1):
        worst_distances = neighbor_lists.selectExpr(
            "node", f"get(distances, {degree - 1}) AS worst"
        )
        if shards == 1:
            group_members = with_members(
                join_groups,
                maybe_broadcast(
                    unit_vectors.join(maybe_broadcast(worst_distances), "node")
                ),
                tasks,
            )
            proposals = group_members.mapInArrow(
                partial(_propose_neighbors, degree=degree), _NEIGHBOR_LIST_SCHEMA
            )
        else:
            proposals = _propose_neighbors_in_shards(
                join_groups,
                unit_vectors.join(worst_distances, "node"),
                degree,
                shards,
                tasks,
            )
        updated_lists = _merge_proposals(neighbor_lists, proposals, degree)
        log_sum_expr = f"sum(aggregate(distances, 0D, (total, distance) -> total + ln(distance + {_RESOLUTION})))"
        fresh_count_expr = "coalesce(sum(size(array_remove(fresh, false))), 0)"
        neighbor_lists, metrics = checkpointer.advance(
            updated_lists,
            sum=log_sum_expr,
            n="sum(size(distances))",
            fresh=fresh_count_expr,
        )
        previous_distance = mean_distance
        mean_distance = math.exp(metrics["sum"] / metrics["n"]) if metrics["n"] else 0.0
        logger.info(
            "Round %d of NN-descent: %d fresh links, mean distance %.4g",
            iteration,
            metrics["fresh"],
            mean_distance,
        )
        if (
            mean_distance <= 0
            or previous_distance - mean_distance < tolerance * mean_distance
        ):
            return neighbor_lists
        join_groups = next_join_groups(neighbor_lists, degree, iteration, tasks)


def initial_join_groups(
    codes: DataFrame, num_nodes: int, degree: int, shards: int = 1
) -> DataFrame:
    """Return `(hub, node)`, assigning each of the `num_nodes` rows of `codes (node, code)` to several join groups.

    Each random projection partitions the sphere into cells by nearest direction. Oversized cells are split by hash, so
    a group has at most about `2 * degree` members. Each node also joins one random group, so that it gets neighbors
    even if it is alone in all its cells. Cells and groups never span shards.
    """
    group_size = 2 * degree
    num_projections = max(1, degree // 2)
    num_groups = max(1, num_nodes // shards // group_size)
    shard_expr = f"pmod(node, {shards})"
    levels = max(1, math.ceil(math.log(num_groups, _DIRECTIONS)))
    fanout = round(num_groups ** (1 / levels))

    @F.arrow_udf("ARRAY<BIGINT>")
    def assign_cells(encoded: pa.Array) -> pa.Array:
        matrix = _decode_vectors(encoded, np.int8)
        rng = np.random.default_rng(0)
        cell_ids = np.tile(np.arange(num_projections), (len(matrix), 1))
        for projection in np.repeat(np.arange(num_projections), levels):
            # Products of int8 codes and signs are exact, so a retried task assigns the same cells.
            directions = rng.choice(np.float32([-1, 1]), (matrix.shape[1], fanout))
            cell_ids[:, projection] = cell_ids[:, projection] * fanout + (
                matrix @ directions
            ).argmax(axis=1)
        return to_list_array(np.full(len(matrix), num_projections), cell_ids.ravel())

    assignments = checkpoint(
        codes.select("node", assign_cells("code").alias("cells"))
    ).selectExpr("node", "explode(cells) AS cell")
    assignments = assignments.withColumn(
        "cell", F.expr(f"cell * {shards} + {shard_expr}")
    )
    split_counts = (
        assignments.groupBy("cell")
        .agg(F.expr(f"ceil(count(*) / {group_size}) AS parts"))
        .where("parts > 1")
    )
    assignments = lookup(
        assignments,
        broadcast_below_limit(
            split_counts, _CELL_BYTES * shards * num_projections * fanout**levels
        ),
        ["cell"],
    )
    cell_groups = assignments.selectExpr(
        "xxhash64(cell, pmod(xxhash64(node, cell), coalesce(parts, 1))) AS hub", "node"
    )
    return cell_groups.union(
        codes.selectExpr(
            f"pmod(xxhash64(node), {num_groups}) * {shards} + {shard_expr} AS hub",
            "node",
        )
    )


def next_join_groups(
    neighbor_lists: DataFrame, degree: int, seed: int, tasks: int = 1
) -> DataFrame:
    """Return `(hub, node, fresh)`, grouping each node that has a fresh link with its sampled neighborhood.

    The result is partitioned by hub into `tasks` partitions.
    """
    neighborhoods = (
        sample_neighborhoods(neighbor_lists, degree, seed)
        .where("array_contains(fresh, true)")
        .withColumnRenamed("node", "hub")
    )
    members_expr = "inline(arrays_zip(array_append(links, hub), array_append(fresh, false))) AS (node, fresh)"
    return neighborhoods.repartition(tasks, "hub").selectExpr("hub", members_expr)


def with_members(join_groups: DataFrame, members: DataFrame, tasks: int) -> DataFrame:
    """Add the columns of `members (node, ...)` to `join_groups`, then partition and sort by hub in `tasks` partitions.

    No vectors are shuffled if the groups are already partitioned this way and `members` is broadcast.
    """
    return (
        lookup(join_groups, members, ["node"], "inner")
        .repartition(tasks, "hub")
        .sortWithinPartitions("hub")
    )


def sample_neighborhoods(
    neighbor_lists: DataFrame, degree: int, seed: int = 0
) -> DataFrame:
    """Return `(node, links, fresh)` with each node's `degree` neighbors and up to `degree` sampled reverse neighbors.

    A link is fresh only if it is fresh in every sampled direction. Nodes without links are omitted. Each batch and each
    merge emits only its sampled links, so nodes with arbitrarily high in-degree are supported.
    """

    def sample_bidirectional_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            nodes, neighbors, fresh = _flatten_edges(batch)
            forward = neighbors << _FLAG_BITS | fresh * _FRESH
            reverse = nodes << _FLAG_BITS | fresh * _FRESH | _REVERSE
            yield _sample_links(
                np.append(nodes, neighbors), np.append(forward, reverse), degree, seed
            )

    def merge_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in reduce_sorted_groups(
            batches, lambda rows: _sample_links(*_flatten_edges(rows), degree, seed)
        ):
            yield _deduplicate_links(*_flatten_edges(batch))

    links = neighbor_lists.select("node", "neighbors", "fresh").mapInArrow(
        sample_bidirectional_links, "node BIGINT, links ARRAY<BIGINT>"
    )
    return _map_by_node(links, merge_samples, _NEIGHBORHOOD_SCHEMA)


def _sample_links(
    nodes: np.ndarray, links: np.ndarray, degree: int, seed: int
) -> pa.RecordBatch:
    """Sample up to `degree` packed `links` per node and direction, by a hash priority that is stable across batches."""
    priorities = splitmix64(
        splitmix64((nodes + seed).view(np.uint64))
        + (links >> _FLAG_BITS).view(np.uint64)
    )
    group_keys = nodes << 1 | links & _REVERSE
    order = np.argsort(priorities)
    order = order[np.argsort(group_keys[order], kind="stable")]
    return _lists_by_node(
        order[positions_in_runs(group_keys[order]) < degree], nodes, links=links
    )


def _deduplicate_links(nodes: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
    """Unpack links grouped by node and deduplicate forward and reverse copies, preferring one that is not fresh."""
    order = np.lexsort((links, nodes))
    neighbors = links >> _FLAG_BITS
    unique_indices = np.sort(
        order[run_starts(nodes[order]) | run_starts(neighbors[order])]
    )
    return _lists_by_node(
        unique_indices, nodes, links=neighbors, fresh=links & _FRESH > 0
    )


def _propose_neighbors(
    seats: Iterable[pa.RecordBatch], degree: int
) -> Iterator[pa.RecordBatch]:
    """Yield proposed neighbor lists from group memberships `seats (hub, node, fresh, unit, worst)` sorted by hub."""

    def combine_proposals(proposals: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        nodes, neighbors, distances = map(np.concatenate, zip(*proposals, strict=True))
        return _top_k_neighbor_lists(
            nodes, neighbors, distances, np.ones(len(nodes), bool), degree
        )

    pending = []
    for batch in rebatch_by_group(seats, "hub"):
        pending.append(_local_join(batch))
        if sum(len(part[0]) for part in pending) >= _PENDING_PROPOSALS:
            yield combine_proposals(pending)
            pending = []
    if pending:
        yield combine_proposals(pending)


def _propose_neighbors_in_shards(
    join_groups: DataFrame, members: DataFrame, degree: int, shards: int, tasks: int
) -> DataFrame:
    """Run `_propose_neighbors` in about `tasks` tasks, each joining some groups to a copy of their shard's members."""
    schema = to_arrow_schema(StructType.fromDDL(_NEIGHBOR_LIST_SCHEMA))

    def propose_in_shard(seats: pa.Table, shard: pa.Table) -> pa.Table:
        seats = seats.sort_by("hub")
        member_columns = {
            name: shard[name].combine_chunks() for name in ("unit", "worst")
        }
        seats = seats.append_column(
            "place", pc.index_in(seats["node"], shard["node"].combine_chunks())
        )

        def add_member_columns(batch: pa.RecordBatch) -> pa.RecordBatch:
            for name, values in member_columns.items():
                batch = batch.append_column(name, values.take(batch["place"]))
            return batch

        proposals = _propose_neighbors(
            map(add_member_columns, seats.to_batches(_MEMBERS_PER_BATCH)), degree
        )
        return pa.Table.from_batches(
            (batch.cast(schema) for batch in proposals), schema
        )

    sharded_groups = join_groups.withColumn("shard", F.pmod("node", F.lit(shards)))
    return cogroup_by_salted_shard(
        sharded_groups, "hub", members, shards, math.ceil(tasks / shards)
    ).applyInArrow(propose_in_shard, _NEIGHBOR_LIST_SCHEMA)


def _merge_proposals(
    neighbor_lists: DataFrame, proposals: DataFrame, degree: int
) -> DataFrame:
    """Merge `proposals` into `neighbor_lists`, keeping each node's `degree` nearest neighbors."""

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce_sorted_groups(
            batches, lambda rows: _top_k_neighbor_lists(*_flatten_edges(rows), degree)
        )

    existing_lists = neighbor_lists.withColumn(
        "fresh", F.expr("array_repeat(false, size(neighbors))")
    )
    return _map_by_node(
        proposals.union(existing_lists), merge_batches, _NEIGHBOR_LIST_SCHEMA
    )


def _map_by_node(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    return df.repartition("node").sortWithinPartitions("node").mapInArrow(func, schema)


def _flatten_edges(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Explode each node's equal-length list columns into flat arrays with one entry per edge."""
    lengths, values = zip(*map(flat_lists, batch.columns[1:]), strict=True)
    return np.repeat(batch["node"].to_numpy(), lengths[0]), *values


def _lists_by_node(
    indices: np.ndarray, nodes: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Collect the edges at `indices`, which must be grouped by node, into lists. The inverse of `_flatten_edges`."""
    starts = np.flatnonzero(run_starts(nodes[indices]))
    lengths = np.diff(starts, append=len(indices))
    list_columns = {
        name: to_list_array(lengths, values[indices])
        for name, values in columns.items()
    }
    return pa.record_batch({"node": nodes[indices[starts]], **list_columns})


def _decode_vectors(codes: pa.Array, dtype: type) -> np.ndarray:
    byte_width = len(codes[0].as_py())
    values = np.frombuffer(
        codes.cast(pa.binary(byte_width)).buffers()[1][: len(codes) * byte_width], dtype
    )
    return values.reshape(len(codes), -1).astype(np.float32, copy=False)


def _local_join(
    join_groups: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each member's nearest candidates within its join group. The batch must contain complete groups.

    A pair qualifies only if either member is fresh and the candidate is closer than the node's current worst neighbor.
    """
    hubs = join_groups["hub"].to_numpy()
    nodes = join_groups["node"].to_numpy()
    vectors = _decode_vectors(join_groups["unit"], np.float32)
    group_ids = np.cumsum(run_starts(hubs)) - 1
    positions = positions_in_runs(hubs)
    shape = (group_ids[-1] + 1, max(positions.max() + 1, PROPOSALS))

    # Rank candidates by dot product in double precision, since nearly identical vectors tie in single precision.
    padded = np.zeros((*shape, vectors.shape[1]))
    half_sq_norms = np.full(shape, np.inf)
    padded[group_ids, positions], half_sq_norms[group_ids, positions] = (
        vectors,
        np.einsum("ij,ij->i", vectors, vectors, dtype=float) / 2,
    )
    distances = (half_sq_norms[:, None] - padded @ padded.swapaxes(1, 2))[
        group_ids, positions
    ]
    distances[np.arange(len(nodes)), positions] = np.inf
    is_old = np.zeros(shape, bool)
    is_old[group_ids, positions] = ~join_groups["fresh"].to_numpy(zero_copy_only=False)
    np.putmask(
        distances, is_old[group_ids] & is_old[group_ids, positions, None], np.inf
    )

    nearest = np.argpartition(distances, PROPOSALS - 1, axis=1)[:, :PROPOSALS]
    distances = (
        np.take_along_axis(distances, nearest, axis=1)
        + half_sq_norms[group_ids, positions, None]
    )
    rows, columns = (
        distances < join_groups["worst"].fill_null(np.inf).to_numpy()[:, None]
    ).nonzero()
    neighbor_rows = rows - positions[rows] + nearest[rows, columns]
    # Recompute each distance separately so that a pair gets the same value in every group.
    return (
        nodes[rows],
        nodes[neighbor_rows],
        cosine_distances(vectors[rows], vectors[neighbor_rows]),
    )


def _top_k_neighbor_lists(
    nodes: np.ndarray,
    neighbors: np.ndarray,
    distances: np.ndarray,
    fresh: np.ndarray,
    degree: int,
) -> pa.RecordBatch:
    """Return each node's `degree` nearest distinct neighbors. An edge is fresh only if all its duplicates are."""
    # Pack the node, the distance's exponent and leading mantissa bits, and tie-breaking neighbor bits into a sort key.
    node_indices = (
        pa.array(nodes).dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    distance_bits = distances.view(np.int32).astype(np.int64) >> 10
    order = np.argsort(
        node_indices << 42
        | distance_bits << 21
        | (neighbors & (2**20 - 1)) << 1
        | fresh
    )
    order = order[run_starts(nodes[order]) | run_starts(neighbors[order])]
    order = order[positions_in_runs(nodes[order]) < degree]
    return _lists_by_node(
        order, nodes, neighbors=neighbors, distances=distances, fresh=fresh
    )
