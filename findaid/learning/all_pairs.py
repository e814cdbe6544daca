"""Exact all-pairs nearest neighbor search over sparse unit vectors.

Vectors are hash-partitioned into bounded-size blocks, and each pair of blocks is multiplied once. Blocks are grouped
into bands, and each pair of bands forms a tile, so a vector is shuffled once per band rather than once per block. The
tile count is quadratic in the number of bands, but tile size is bounded regardless of feature skew.
"""

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement, product
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findaid.operators.ordering import top_k
from findaid.operators.relational import lookup

# Approximate maximum number of vectors and weights per block.
BLOCK_VECTORS = 2_500
BLOCK_WEIGHTS = 500_000
# Maximum blocks per band. A task holds two bands and the dot products of one block pair in memory.
BAND_BLOCKS = 8

# A feature shared by more than this fraction of vector pairs is cheaper to multiply as a dense column.
_DENSE_SHARE = 0.002
_DENSE_COLUMNS = 256
# Round similarities so floating-point summation order does not break ties between equal vectors.
DIGITS = 12


def brute_force_neighbors(
    parts: DataFrame, k: int, query_ids: DataFrame | None = None
) -> DataFrame:
    """Return `(id, neighbor, rank, similarity)` for the top `k` positive cosines of each vector in `Vectors.parts`.

    Ties are broken by ascending neighbor id. If `query_ids (id)` is given, only those vectors are searched against the
    full set. Query vectors get separate blocks, and non-query blocks are never compared with each other.
    """
    query_flag = F.lit(True).alias("asks")
    flagged = (
        parts.select("*", query_flag)
        if query_ids is None
        else lookup(parts, query_ids.select("id", query_flag), ["id"])
    )
    sizes = (
        flagged.groupBy("asks")
        .agg(F.count_distinct("id"), F.sum(F.size("vector")))
        .collect()
    )
    block_counts = {
        is_query: math.ceil(max(n_ids / BLOCK_VECTORS, nnz / BLOCK_WEIGHTS))
        for is_query, n_ids, nnz in sizes
    }
    query_blocks = block_counts.get(True, 1)
    other_blocks = block_counts.get(None, 0)
    # Use enough bands to produce about two tiles per core.
    min_bands = math.ceil(
        2 * math.sqrt(parts.sparkSession.sparkContext.defaultParallelism)
    )
    query_bands, other_bands = (
        min(n, max(math.ceil(n / BAND_BLOCKS), min_bands))
        for n in (query_blocks, other_blocks)
    )
    total_bands = query_bands + other_bands

    block = f"int(pmod(xxhash64(id), IF(asks, {query_blocks}, {max(other_blocks, 1)})))"
    band = f"IF(asks, {block} % {query_bands}, {query_bands} + {block} % {max(other_bands, 1)})"
    blocked = flagged.selectExpr(
        "id",
        "map_keys(vector) AS features",
        "map_values(vector) AS weights",
        f"{block} AS block",
        f"{band} AS band",
    )
    paired_bands = (
        f"sequence(0, IF(band < {query_bands}, {total_bands}, {query_bands}) - 1)"
    )
    tile_ids = f"transform({paired_bands}, other -> least(band, other) * {total_bands} + greatest(band, other))"
    # Tiles are compute-heavy for their size, so give each its own partition, which is not coalesced by size.
    tiled = blocked.withColumn("tile", F.explode(F.expr(tile_ids))).repartitionById(
        query_bands * total_bands, "tile"
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        band_i, band_j = divmod(tile["tile"][0].as_py(), total_bands)
        blocks = _split_into_blocks(tile, band_i)
        pairs = (
            combinations_with_replacement(blocks, 2)
            if band_i == band_j
            else product(blocks, _split_into_blocks(tile, band_j))
        )
        candidates = [
            pa.table(
                {
                    "id": tile["id"][:0],
                    "neighbor": tile["id"][:0],
                    "similarity": np.empty(0),
                }
            )
        ]
        for left, right in pairs:
            similarities = _dot_products(left, right)
            if left is right:
                np.fill_diagonal(similarities, 0)
            candidates.append(_top_k_neighbors(left, right, similarities, k))
            if left is not right and band_j < query_bands:
                candidates.append(_top_k_neighbors(right, left, similarities.T, k))
        return pa.concat_tables(candidates)

    id_type = parts.schema["id"].dataType.simpleString()
    candidates = tiled.groupBy("tile").applyInArrow(
        search_tile, f"id {id_type}, neighbor {id_type}, similarity DOUBLE"
    )
    top_neighbors = top_k(candidates, [F.desc("similarity"), "neighbor"], k, per=["id"])
    return top_neighbors.select("id", "neighbor", "rank", "similarity")


@dataclass(frozen=True)
class _Block:
    """Sparse vectors sorted by id, stored in coordinate (COO) format as row, feature and weight arrays."""

    ids: pa.Array
    rows: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, parts: pa.Table) -> Self:
        parts = parts.sort_by("id")
        encoded_ids = parts["id"].combine_chunks().dictionary_encode()
        rows = np.repeat(
            encoded_ids.indices.to_numpy(),
            pc.list_value_length(parts["features"]).to_numpy(),
        )
        features, weights = (
            pc.list_flatten(parts[name]).to_numpy() for name in ("features", "weights")
        )
        return cls(encoded_ids.dictionary, rows, features, weights)

    def dense(self, columns: np.ndarray) -> np.ndarray:
        """Build a dense matrix from the entries whose column index in `columns` is in `[0, _DENSE_COLUMNS)`."""
        matrix = np.zeros((len(self.ids), _DENSE_COLUMNS))
        in_range = (columns >= 0) & (columns < _DENSE_COLUMNS)
        matrix[self.rows[in_range], columns[in_range]] = self.weights[in_range]
        return matrix


def _split_into_blocks(tile: pa.Table, band: int) -> list[_Block]:
    in_band = tile["band"].to_numpy() == band
    block_ids = tile["block"].to_numpy()
    return [
        _Block.of(tile.filter(in_band & (block_ids == block_id)))
        for block_id in np.unique(block_ids[in_band])
    ]


def _dot_products(left: _Block, right: _Block) -> np.ndarray:
    """Compute pairwise dot products between the left and right vectors over all features."""
    encoded = pa.array(
        np.concatenate([left.features, right.features])
    ).dictionary_encode()
    left_codes, right_codes = np.split(encoded.indices.to_numpy(), [len(left.features)])
    left_freq, right_freq = (
        np.bincount(codes, minlength=len(encoded.dictionary))
        for codes in (left_codes, right_codes)
    )
    products = np.zeros((len(left.ids), len(right.ids)))

    is_dense = left_freq * right_freq > _DENSE_SHARE * products.size
    columns = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    for start in range(0, is_dense.sum(), _DENSE_COLUMNS):
        products += (
            left.dense(columns[left_codes] - start)
            @ right.dense(columns[right_codes] - start).T
        )

    # For the remaining sparse features, use an inverted index to visit only the right vectors that share the feature.
    order = np.argsort(right_codes)
    right_rows = right.rows[order]
    right_weights = right.weights[order]
    offsets = np.cumsum(right_freq) - right_freq
    sparse_idx = np.flatnonzero(~is_dense[left_codes] & (right_freq[left_codes] > 0))
    for row, entries in enumerate(
        np.split(
            sparse_idx, left.rows[sparse_idx].searchsorted(np.arange(1, len(left.ids)))
        )
    ):
        counts = right_freq[left_codes[entries]]
        matches = (offsets[left_codes[entries]] - counts.cumsum() + counts).repeat(
            counts
        ) + np.arange(counts.sum())
        products[row] += np.bincount(
            right_rows[matches],
            right_weights[matches] * left.weights[entries].repeat(counts),
            len(right.ids),
        )
    return products.round(DIGITS, out=products)


def _top_k_neighbors(
    queries: _Block, candidates: _Block, similarities: np.ndarray, k: int
) -> pa.Table:
    """Return the top `k` neighbors with positive similarity per row, breaking ties by lowest column index."""
    remaining, results = similarities.copy(), []
    for _ in range(max(1, min(k, len(candidates.ids)))):
        best_cols = remaining.argmax(axis=1)
        rows = np.flatnonzero(remaining[np.arange(len(best_cols)), best_cols] > 0)
        pairs = {
            "id": queries.ids.take(rows),
            "neighbor": candidates.ids.take(best_cols[rows]),
        }
        results.append(
            pa.table({**pairs, "similarity": remaining[rows, best_cols[rows]]})
        )
        remaining[rows, best_cols[rows]] = 0
    return pa.concat_tables(results)
