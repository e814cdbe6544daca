"""Build burst trie nodes by sorting and scanning the suffixes in each container."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields
from itertools import chain, groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa

from findaid.llm.batches import tuples_to_batches, batches_to_tuples


class _Step(NamedTuple):
    """A single turn of a suffix. `parent_conv_id` is the minimum conversation id of the container's parent node."""

    container: bytes
    parent_conv_id: int
    conv_id: int
    depth: int
    turn_id: bytes
    size: int
    node_id: bytes
    parent_id: bytes


@dataclass(slots=True)
class _Node:
    node_id: bytes
    parent_id: bytes
    depth: int
    size: int
    conv_id: int
    parent_conv_id: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_bytes: int = 0
    is_top: bool = False


_TYPES = {
    bytes: (pa.binary(), "BINARY"),
    int: (pa.int64(), "BIGINT"),
    bool: (pa.bool_(), "BOOLEAN"),
}

SUFFIX_COLUMNS = _Step._fields
NODE_SCHEMA = pa.schema({field.name: _TYPES[field.type][0] for field in fields(_Node)})
NODE_DDL = ", ".join(f"{field.name} {_TYPES[field.type][1]}" for field in fields(_Node))


def sweep_containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build `NODE_SCHEMA` batches from `SUFFIX_COLUMNS` rows already sorted by container, conversation and depth."""
    containers = groupby(
        map(_Step._make, batches_to_tuples(batches)), attrgetter("container")
    )
    nodes = chain.from_iterable(_sweep(steps) for _, steps in containers)
    return tuples_to_batches(map(attrgetter(*NODE_SCHEMA.names), nodes), NODE_SCHEMA)


def _sweep(steps: Iterable[_Step]) -> Iterator[_Node]:
    """Yield the nodes of one container. Suffixes are sorted, so a node is complete once a suffix diverges from it."""
    suffixes = [list(suffix) for _, suffix in groupby(steps, attrgetter("conv_id"))]
    suffixes.sort(key=lambda suffix: [step.turn_id for step in suffix])
    # Stack of (turn id, node, completed children) along the previous suffix.
    path: list[tuple[bytes, _Node, list[_Node]]] = []
    for suffix in [*suffixes, []]:
        common_prefix_len = 0
        while (
            common_prefix_len < min(len(path), len(suffix))
            and path[common_prefix_len][0] == suffix[common_prefix_len].turn_id
        ):
            common_prefix_len += 1
        while len(path) > common_prefix_len:
            _, node, children = path.pop()
            _add_child_totals(node, children)
            yield from children
            if path:
                path[-1][2].append(node)
            else:
                node.is_top = True
                yield node
        for step in suffix[common_prefix_len:]:
            node = _Node(
                step.node_id,
                step.parent_id,
                step.depth,
                step.size,
                step.conv_id,
                step.parent_conv_id,
            )
            path.append((step.turn_id, node, []))
        if suffix:
            # The stable sort keeps identical suffixes in id order, so this node already has their minimum `conv_id`.
            path[-1][1].n_convs += 1


def _add_child_totals(node: _Node, children: list[_Node]) -> None:
    """Roll up child totals into `node`, which so far counts only the suffixes that end at it."""
    for child in children:
        node.conv_id = min(node.conv_id, child.conv_id)
        node.n_convs += child.n_convs
        node.n_leaves += child.n_leaves
        node.saved_bytes += child.saved_bytes
    for child in children:
        child.parent_conv_id = node.conv_id
    node.n_children, node.n_leaves = len(children), node.n_leaves or 1
    node.saved_bytes += (node.n_convs - 1) * node.size
