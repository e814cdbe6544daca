"""Exact Jaccard similarity pairs among a bounded number of sets, and connected components via union-find."""

import numpy as np

from findaid.llm.batches import parent_indices, run_starts

_MAX_CELLS_PER_BATCH = 2**21


def find_similar_pairs(
    sizes: np.ndarray, elements: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of sets with `100 * intersection >= threshold_pct * union`.

    The sets are concatenated in `elements`. Empty sets never match.
    """
    order = np.argsort(elements)
    is_first = run_starts(elements[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_indices = parent_indices(sizes)[order][is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1

    # Multiply the incidence matrix by its transpose, one block of columns at a time.
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    block_width = max(1, min(_MAX_CELLS_PER_BATCH // len(sizes), len(columns)))
    splits = np.flatnonzero(run_starts(columns // block_width))[1:]
    for rows, block_columns in zip(
        np.split(set_indices, splits),
        np.split(columns % block_width, splits),
        strict=True,
    ):
        block = np.zeros((len(sizes), block_columns.max(initial=0) + 1), np.float32)
        block[rows, block_columns] = 1
        intersections += (block @ block.T).astype(np.int64)
    is_similar = (intersections > 0) & (
        100 * intersections
        >= threshold_pct * (np.add.outer(sizes, sizes) - intersections)
    )
    return np.triu(is_similar, 1).nonzero()


def union_find(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each of `count` items with the smallest index in its connected component, given edges `(left, right)`.

    Each round applies all unions at once, attaching the larger root to the smaller, and then compresses every path.
    """
    parents = np.arange(count)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        unmerged = parents[left] != parents[right]
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
    return parents
