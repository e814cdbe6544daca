"""Lyndon array construction using the grouping phase of Baier's algorithm ("Linear-time Suffix Sorting", 2016).

A Lyndon word is lexicographically smaller than all its other rotations. Each position has a *context*, initially just
its symbol. Positions with equal contexts form a group, and groups are stored in an array sorted by context. Each step
processes the highest remaining group: its contexts are appended to the contexts that immediately precede them, whose
positions move into new groups just above their old ones. After all groups are processed in descending order, each
position's context is the longest Lyndon word starting there.
"""

import numpy as np

# Python lists are the fastest to index, but take ten times the memory of arrays, so only shorter sequences use them.
_LONGEST_LIST = 2**20


def lyndon_array(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest Lyndon word starting at each position of an integer sequence."""
    if not len(symbols):
        return np.empty(0, np.int64)
    to_sequence = np.ndarray.tolist if len(symbols) <= _LONGEST_LIST else memoryview
    # Prepend a sentinel smaller than every symbol, as the parent of contexts that have no predecessor.
    order, group_ids, sizes, position_sums = map(
        to_sequence, _initial_groups(np.concatenate([[symbols.min() - 1], symbols]))
    )
    context_ends = to_sequence(np.arange(1, len(order) + 1, dtype=np.int32))
    start_by_end = to_sequence(np.arange(-1, len(order), dtype=np.int32))
    # Initial members of each group created by a split. Stale entries are skipped when the group is processed.
    split_members: dict[int, list[int]] = {}

    for group_id in range(len(order) - 1, 0, -1):
        count = sizes[group_id]
        if count == 1:
            # Fast path: most groups are singletons, so the position sum is the member's position.
            member = position_sums[group_id]
            parent = start_by_end[member]
            context_ends[parent] = end = context_ends[member]
            start_by_end[end] = parent
            old_group = group_ids[parent]
            if remaining := sizes[old_group] - 1:
                group_ids[parent] = new_group = old_group + remaining
                sizes[old_group], sizes[new_group], position_sums[new_group] = (
                    remaining,
                    1,
                    parent,
                )
                position_sums[old_group] -= parent
        elif count:
            candidates, index = (
                (split_members.pop(group_id), 0)
                if group_id in split_members
                else (order, group_id)
            )
            append_counts: dict[int, int] = {}
            while count:
                member, index = candidates[index], index + 1
                if group_ids[member] == group_id:
                    parent = start_by_end[member]
                    context_ends[parent] = end = context_ends[member]
                    start_by_end[end] = parent
                    append_counts[parent] = append_counts.get(parent, 0) + 1
                    count -= 1
            parent_buckets: dict[tuple[int, int], list[int]] = {}
            for parent, append_count in append_counts.items():
                parent_buckets.setdefault(
                    (-append_count, group_ids[parent]), []
                ).append(parent)
            # Contexts with more appended copies sort higher, so split those parents off the top of their group first.
            for (_, old_group), parents in sorted(parent_buckets.items()):
                if remaining := sizes[old_group] - len(parents):
                    new_group = old_group + remaining
                    sizes[old_group], sizes[new_group], position_sums[new_group] = (
                        remaining,
                        len(parents),
                        sum(parents),
                    )
                    position_sums[old_group] -= position_sums[new_group]
                    if len(parents) > 1:
                        split_members[new_group] = parents
                    for parent in parents:
                        group_ids[parent] = new_group
    return (np.asarray(context_ends) - np.arange(len(context_ends)))[1:]


def _initial_groups(symbols: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the positions sorted by symbol, each position's group id, and each group's size and position sum.

    A group's id is its start offset in the sorted order.
    """
    order = np.argsort(symbols, kind="stable").astype(np.int32)
    group_starts = np.flatnonzero(np.diff(symbols[order], prepend=symbols[0] - 1))
    group_ids = np.empty_like(order)
    sizes = np.zeros_like(order)
    position_sums = np.zeros(len(order), np.int64)
    sizes[group_starts] = np.diff(group_starts, append=len(order))
    position_sums[group_starts] = np.add.reduceat(order, group_starts, dtype=np.int64)
    group_ids[order] = np.repeat(group_starts, sizes[group_starts])
    return order, group_ids, sizes, position_sums
