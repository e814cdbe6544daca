"""A trie of conversation prefixes, showing what a prefix cache or a packed training set can share.

It is built as a burst trie (Heinz, Zobel and Williams, 2002). Under each *head* (access trie node), one *container*
holds the suffixes of all conversations with the same next turn. A container that exceeds its capacity *bursts*: it
becomes a head, with one container per next turn. The remaining containers are hash-partitioned, sorted, and scanned to
produce nodes. Heads are only ever aggregated, which avoids skew: a widely shared system prompt, millions of duplicates
or one extremely long conversation never ends up in a single task.

Texts are read once and never shuffled: each turn is reduced to a 128-bit digest and a size. A *prefix* row represents a
conversation at one depth. Its node id is a digest of the turns so far, so one burst pass can cover many levels.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findaid.llm.batches import tuples_to_batches, batches_to_tuples
from findaid.llm.trie_sweep import (
    SUFFIX_COLUMNS,
    NODE_SCHEMA,
    NODE_DDL,
    sweep_containers,
)
from findaid.operators.ordering import OrderedGroups
from findaid.operators.relational import (
    ROW_BYTES,
    broadcast_below_limit,
    lookup,
    union_by_name,
)
from findaid.sources.workspace import checkpoint, checkpoint_with_metrics

# Maximum number of turns a container can hold without bursting.
CAPACITY = 1_024

# Maximum depth of the first burst pass, and the factor by which that depth grows in each later pass.
_REACH = 8
# Conversation ids are concatenated in ranges of 2^10, so that the work is spread across tasks.
_ID_RANGE_BITS = 10


@dataclass(frozen=True)
class PrefixTrie:
    """A trie stored as two tables.

    `nodes` has one row per distinct prefix of turns. A node's *members* are the conversations with that prefix:

    - `node_id`, and `parent_id`, which is null for the root; `depth`, the number of turns;
    - `conv_id`, the minimum member id, and `parent_conv_id`, the same for the parent; `n_convs`, the member count;
    - `n_children`; `n_leaves`, the leaf count of its subtree; `size`, the UTF-8 byte length of its last turn's text;
    - `saved_bytes`, the bytes saved in its subtree by storing each node's last text once instead of once per member.

    `ends (conv_id, node_id)` maps each conversation to its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame

    @classmethod
    def build(
        cls,
        turns: DataFrame,
        conversations: DataFrame | None = None,
        capacity: int = CAPACITY,
    ) -> Self:
        """Build the trie from `turns (conv_id, turn, role, text)`; other columns are ignored.

        `conversations (conv_id)` may list additional conversations, which have no turns and end at the root. Turns are
        ordered by `turn`, nulls first, with ties broken by digest. Duplicate rows count as separate turns. A null role
        or text is treated as empty, and rows with a null `conv_id` are dropped. Empty input produces no nodes, not even
        a root. `capacity` does not affect the result.
        """
        prefixes = _explode_prefixes(turns, conversations)
        heads = _burst(prefixes, capacity)
        # A conversation's container is identified by its shortest prefix that is not a head.
        entries = prefixes.join(
            heads.selectExpr("node_id AS parent_id", "first AS parent_conv_id"),
            "parent_id",
        )
        entries = entries.join(heads, "node_id", "left_anti")
        entries = entries.selectExpr(
            "conv_id", "node_id AS container", "depth AS top", "parent_conv_id"
        )
        suffixes = (
            lookup(prefixes, entries, ["conv_id"], "inner")
            .filter("depth >= top")
            .select(*SUFFIX_COLUMNS)
        )
        sorted_suffixes = suffixes.repartition("container").sortWithinPartitions(
            "container", "conv_id", "depth"
        )
        container_nodes = checkpoint(
            sorted_suffixes.mapInArrow(sweep_containers, NODE_DDL)
        )
        nodes = container_nodes.drop("is_top").unionByName(
            _head_nodes(prefixes, heads, container_nodes.filter("is_top"))
        )
        return cls(
            nodes, prefixes.filter("depth = length").select("conv_id", "node_id")
        )

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with `ends_sha256`, a digest of the sorted, comma-joined ids of conversations ending there.

        SHA-256 can't be parallelized, so one task hashes each node's ids. It streams pre-joined chunks rather than
        collecting them in memory.
        """
        ids_expr = F.expr(
            "array_join(sort_array(collect_list(conv_id))::ARRAY<STRING>, ',') AS ids"
        )
        id_chunks = self.ends.groupBy(
            "node_id", F.shiftright("conv_id", _ID_RANGE_BITS).alias("span")
        ).agg(ids_expr)
        sorted_chunks = (
            id_chunks.repartition("node_id")
            .sortWithinPartitions("node_id", "span")
            .drop("span")
        )
        digests = sorted_chunks.mapInArrow(
            _compute_digests, "node_id BINARY, ends_sha256 STRING"
        )
        return self.nodes.join(digests, "node_id", "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


def _explode_prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return `(conv_id, depth, length, turn_id, size, node_id, parent_id)` per prefix, from depth 0 to `length`."""
    role, text = (f"coalesce(string({column}), '')" for column in ("role", "text"))
    hashed_turns = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        f"unhex(left(sha2(concat(octet_length({role}), ':', {role}, {text}), 256), 32)) AS turn_id",
        f"bigint(octet_length({text})) AS size",
    )
    extra_ids = (
        []
        if conversations is None
        else [conversations.selectExpr("bigint(conv_id) AS conv_id")]
    )
    hashed_turns = checkpoint(
        union_by_name([hashed_turns, *extra_ids]).filter("conv_id IS NOT NULL")
    )
    # Only the depth-0 row has the length. It sorts first, so the running XOR propagates the length to the other rows.
    root_rows = hashed_turns.groupBy("conv_id").agg(
        F.expr("count(turn_id) AS length"), F.expr("0L AS size")
    )
    unordered = union_by_name([root_rows, hashed_turns.filter("turn_id IS NOT NULL")])
    ordered = OrderedGroups.of(unordered, ["conv_id"], ["turn", "turn_id"])
    # A node id is the XOR of each turn's hash with its position, so partial results from any slices can be combined.
    hash_exprs = {
        name: f"nvl2(turn_id, xxhash64('{name}', place, turn_id), 0)"
        for name in ("high", "low")
    }
    prefixes = (
        ordered.with_rank("place")
        .with_running_xor(turns="coalesce(length, 0)", **hash_exprs)
        .rows
    )

    def as_bytes(high: str, low: str) -> str:
        return f"unhex(lpad(hex({high}), 16, '0') || lpad(hex({low}), 16, '0'))"

    parent_exprs = (f"{name} ^ {turn_hash}" for name, turn_hash in hash_exprs.items())
    id_exprs = [
        f"{as_bytes(*hash_exprs)} AS node_id",
        f"IF(place > 1, {as_bytes(*parent_exprs)}, NULL) AS parent_id",
    ]
    return checkpoint(
        prefixes.selectExpr(
            "conv_id",
            "place - 1 AS depth",
            "turns AS length",
            "turn_id",
            "size",
            *id_exprs,
        )
    )


def _burst(prefixes: DataFrame, capacity: int) -> DataFrame:
    """Return the heads `(node_id, first)` with their minimum member id: the root and every container over capacity.

    A container is never larger than its parent was, so all overflowing containers in a depth range burst in one pass.
    Only conversations that still overflow at the deepest level of that range are processed in the next pass.
    """
    heads = []
    total_bytes = 0
    prev_depth = -1
    max_depth = _REACH
    overflowing = prefixes
    while True:
        depth_slice = overflowing.filter(
            f"depth > {prev_depth} AND depth <= {max_depth}"
        )
        turn_counts = depth_slice.groupBy("node_id", "depth").agg(
            F.expr("min(conv_id) AS first"), F.expr("sum(length - depth + 1) AS turns")
        )
        new_heads = turn_counts.filter(f"depth = 0 OR turns > {int(capacity)}").drop(
            "turns"
        )
        new_heads, metrics = checkpoint_with_metrics(
            new_heads, bytes=ROW_BYTES, deepest="max(depth)"
        )
        heads.append(new_heads.drop("depth"))
        total_bytes += metrics["bytes"]
        if metrics["deepest"] != max_depth:
            return broadcast_below_limit(union_by_name(heads), total_bytes)
        members = depth_slice.filter(f"depth = {max_depth}").join(
            broadcast_below_limit(new_heads, total_bytes), "node_id", "left_semi"
        )
        overflowing = prefixes.join(
            checkpoint(members.select("conv_id")), "conv_id", "left_semi"
        )
        prev_depth = max_depth
        max_depth = max_depth * _REACH


def _head_nodes(
    prefixes: DataFrame, heads: DataFrame, container_roots: DataFrame
) -> DataFrame:
    """Build the node rows for the heads, computing each subtree total as a sum over the members of its root.

    A container's totals are attributed to its minimum member, as is the leaf count of a childless head. At a head,
    every member except the minimum saves the size of the text. Once a conversation is the minimum it stays so at
    greater depths, so it only saves at the heads before that point. Its savings from a given head down are therefore
    its total savings minus those above that head.
    """
    ordered = OrderedGroups.of(prefixes.join(heads, "node_id"), ["conv_id"], ["depth"])
    head_prefixes = checkpoint(ordered.with_running_sum("read", "size").rows)
    unique_heads = head_prefixes.filter("conv_id = first")
    children = union_by_name(
        nodes.selectExpr("parent_id AS node_id")
        for nodes in (container_roots, unique_heads)
    )
    children = children.groupBy("node_id").agg(F.expr("count(*) AS n_children"))
    leaf_heads = unique_heads.join(children, "node_id", "left_anti")
    contributions = union_by_name(
        [
            container_roots.selectExpr(
                "conv_id", "n_leaves AS leaves", "saved_bytes AS in_container"
            ),
            leaf_heads.selectExpr("conv_id", "1L AS leaves"),
            head_prefixes.selectExpr(
                "conv_id", "IF(conv_id = first, 0, size) AS at_heads"
            ),
        ]
    ).fillna(0)
    contributions = contributions.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in contributions.columns[1:])
    )
    totals = lookup(head_prefixes, contributions, ["conv_id"], "inner").groupBy(
        "node_id", "parent_id", "depth", "size"
    )
    totals = totals.agg(
        F.expr("min(conv_id) AS conv_id"),
        F.expr("count(*) AS n_convs"),
        F.expr("sum(leaves) AS n_leaves"),
        F.expr(
            "sum(in_container + greatest(at_heads - (read - size), 0)) AS saved_bytes"
        ),
    )
    parents = heads.selectExpr("node_id AS parent_id", "first AS parent_conv_id")
    nodes = (
        totals.join(children, "node_id", "left")
        .fillna({"n_children": 0})
        .join(parents, "parent_id", "left")
    )
    return nodes.select(*NODE_SCHEMA.names[:-1])


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_node_digests() -> Iterator[tuple[bytes, str]]:
        for node_id, id_chunks in groupby(batches_to_tuples(batches), itemgetter(0)):
            digest = hashlib.sha256()
            for i, (_, ids) in enumerate(id_chunks):
                digest.update(f"{',' * (i > 0)}{ids}".encode())
            yield node_id, digest.hexdigest()

    return tuples_to_batches(
        iter_node_digests(),
        pa.schema({"node_id": pa.binary(), "ends_sha256": pa.string()}),
    )
