"""Exact top-k inner product search over vectors sorted by norm (based on Li et al., FEXIPRO, 2017).

Vectors are sharded by descending norm, and query blocks search the shards in rounds, largest norms first. A query's
current k-th best score is the threshold for two pruning rules, both based on the Cauchy-Schwarz inequality:

- Skip a shard, or the remainder of one, once the product of the norms is below the threshold.
- Skip a vector if the partial inner product over the leading coordinates, plus the product of the residual norms, is
  below the threshold. Vectors are first rotated onto their singular directions to keep the residuals small.

The remaining candidates are scored exactly, using integer arithmetic.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from findaid.llm.batches import positions_in_runs
from findaid.llm.vectors import as_matrix, deduplicate_vectors
from findaid.operators.ordering import with_row_number, top_k
from findaid.operators.relational import (
    ROW_BYTES,
    broadcast_below_limit,
    broadcast_if_small,
)
from findaid.sources.workspace import checkpoint, checkpoint_with_metrics

# Rows per shard and per query block. A task holds one of each at a time.
TILE_ROWS = 2**14
# Fraction of the total squared norm that the leading coordinates must capture.
LEADING_ENERGY = 0.85
# Maximum components per tile, so high-dimensional vectors get tiles with fewer rows.
TILE_CELLS = 2**22
# Maximum Gram matrix cells to collect. Larger matrices are replaced by a random sketch of this size.
SKETCH_CELLS = 2**20

_WAVE_GROWTH = 8
# Upper bounds are padded by this fraction of the product of the norms, which far exceeds any rounding error.
_EPSILON = 1e-9
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_SIDE = 1024
# `excess` is the sort key for scores that overflow `score`. It is wide enough for any sum of products of doubles.
_RESULT_SCHEMA = "query_id BIGINT, vec_id BIGINT, score BIGINT, excess BINARY"
_EXCESS_BYTES = 264
_NORM = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x)) AS norm"


def quantize(vectors: DataFrame, scale: int) -> DataFrame:
    """Quantize finite `(vec_id, vector)` rows: each `x` becomes `floor(scale * x)`, clamped to a finite double."""
    # Every double with a magnitude of at least 2^52 is already an integer.
    scaled = f"greatest(least(double(x) * {scale}, {sys.float_info.max}D), {-sys.float_info.max}D)"
    floored = f"IF(abs({scaled}) < {2**52}, double(floor({scaled})), {scaled})"
    return vectors.selectExpr("vec_id", f"transform(vector, x -> {floored}) AS vector")


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return up to `k` highest inner products per query, as `(query_id, rank, vec_id, score)`.

    Both inputs are integer-valued `(vec_id, vector)` rows, as produced by `quantize`. Other columns are ignored and ids
    are deduplicated. Self-matches are excluded, ties are broken by the smaller id, and shorter vectors are zero-padded.
    Any dimension and magnitude is supported: ranking uses exact scores, and only the output is clamped to 64 bits.
    """
    spark = vectors.sparkSession
    query_df = deduplicate_vectors(queries).selectExpr(
        "vec_id AS query_id", "vector", _NORM
    )
    query_df, query_metrics = checkpoint_with_metrics(
        query_df, rows="count(*)", widest="greatest(max(size(vector)), 1)"
    )
    tile_rows = min(tile_rows, math.ceil(TILE_CELLS / query_metrics["widest"]))
    items = deduplicate_vectors(vectors).selectExpr("vec_id", "vector", _NORM)
    items = with_row_number(items, [F.desc("norm"), "vec_id"])
    items = items.selectExpr("* EXCEPT (rank)", f"(rank - 1) DIV {tile_rows} AS shard")
    shard_stats = items.groupBy("shard").agg(
        F.expr("max(norm) AS longest"), F.expr("max(size(vector)) AS dimensions")
    )
    shard_stats = broadcast_if_small(shard_stats)
    num_shards, dimensions = shard_stats.selectExpr(
        "count(*)", "greatest(max(dimensions), 1)"
    ).first()
    searcher = _Searcher(_top_singular_vectors(items, dimensions), k)

    num_blocks = max(1, math.ceil(query_metrics["rows"] / tile_rows))
    best = spark.createDataFrame([], f"{_RESULT_SCHEMA}, rank INT").limit(0)
    start = 0
    stop = 1
    while start < num_shards:
        thresholds = best.filter(f"rank = {int(k)}").selectExpr(
            "query_id", f"nullif(score, {_LOWEST}L) AS floor"
        )
        probes = query_df.join(thresholds, "query_id", "left").selectExpr(
            "*",
            f"pmod(xxhash64(query_id), {num_blocks}) AS block",
            f"explode(sequence({start}L, {stop - 1}L)) AS shard",
        )
        probes = probes.join(shard_stats, "shard").filter(
            f"floor IS NULL OR norm * longest * {1 + _EPSILON}D >= floor"
        )
        tile_keys, tile_metrics = checkpoint_with_metrics(
            probes.select("shard", "block").distinct(), bytes=ROW_BYTES
        )
        if not tile_metrics["bytes"]:
            break
        # Replicate each shard only to the blocks with at least one query that has not pruned it.
        candidates = items.filter(F.col("shard").between(start, stop - 1))
        candidates = candidates.join(
            broadcast_below_limit(tile_keys, tile_metrics["bytes"]), "shard"
        )
        tiles = _group_by_tile(probes, "query_id", "vector", "floor").cogroup(
            _group_by_tile(candidates, "vec_id", "vector")
        )
        matches = tiles.applyInArrow(
            lambda block, shard: searcher.search(block, shard), _RESULT_SCHEMA
        )
        order = [F.desc("score"), F.desc("excess"), "vec_id"]
        best = checkpoint(
            top_k(matches.union(best.drop("rank")), order, k, per=["query_id"])
        )
        start = stop
        stop = min(num_shards, stop * _WAVE_GROWTH)
    return best.select("query_id", "rank", "vec_id", "score")


def _group_by_tile(rows: DataFrame, *columns: str) -> GroupedData:
    return rows.select(F.struct("shard", "block").alias("tile"), *columns).groupBy(
        "tile"
    )


def _top_singular_vectors(items: DataFrame, dimensions: int) -> np.ndarray:
    """Return the top right singular vectors of the item matrix as columns, computed from its Gram matrix.

    They are approximated in high dimensions (Halko et al., 2011). The pruning bounds hold for any orthonormal vectors.
    """
    width = min(dimensions, math.ceil(SKETCH_CELLS / dimensions))

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dimensions, width))
        projection = np.random.default_rng(0).normal(size=(dimensions, width))
        for batch in batches:
            matrix = (
                as_matrix(batch["vector"], dimensions)
                .astype(float)
                .clip(_LOWEST, _HIGHEST)
            )
            gram += matrix.T @ (matrix if width == dimensions else matrix @ projection)
        cells = np.flatnonzero(gram)
        yield pa.record_batch({"cell": cells, "value": gram.ravel()[cells]})

    partial_grams = items.select("vector").mapInArrow(
        compute_partial_gram, "cell BIGINT, value DOUBLE"
    )
    cells = partial_grams.groupBy("cell").sum("value").toArrow()
    gram = np.zeros(dimensions * width)
    gram[cells[0].to_numpy()] = cells[1].to_numpy()
    directions, energies, _ = np.linalg.svd(
        gram.reshape(dimensions, width), full_matrices=False
    )
    return directions[
        :, : 1 + np.searchsorted(np.cumsum(energies), LEADING_ENERGY * energies.sum())
    ].copy()


@dataclass(frozen=True)
class _Searcher:
    """Runs the top-k search for one query block against one shard."""

    directions: np.ndarray
    k: int

    def search(self, block: pa.Table, shard: pa.Table) -> pa.Table:
        matches = [np.empty((3, 0), np.int64)]
        # Overflow is safe: the bound becomes infinite or NaN and prunes nothing.
        with np.errstate(over="ignore", invalid="ignore"):
            if len(block) and len(shard):
                ids, items = self._longest_first(shard)
                reduced_items = self._outlines(items)
                for start in range(0, len(block), _SIDE):
                    matches.append(
                        self._scan(
                            block[start : start + _SIDE], ids, items, reduced_items
                        )
                    )
        exact = np.concatenate(matches, axis=1)
        clamped = exact.clip(_LOWEST, _HIGHEST).astype(np.int64)
        excess = [b""] * exact.shape[1]
        for row in np.flatnonzero((clamped[2] == _LOWEST) | (clamped[2] == _HIGHEST)):
            excess[row] = (int(exact[2, row]) + 2 ** (8 * _EXCESS_BYTES - 1)).to_bytes(
                _EXCESS_BYTES
            )
        return pa.table(
            [*clamped, pa.array(excess, pa.binary())],
            ["query_id", "vec_id", "score", "excess"],
        )

    def _longest_first(self, shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard's ids and vectors, sorted by descending norm.

        For duplicate vectors, only the `k + 1` smallest ids are kept, since no others can reach a query's top k.
        """
        ids = shard["vec_id"].to_numpy()
        items = as_matrix(shard["vector"], len(self.directions))
        group_ids = (
            pa.array([row.tobytes() for row in items])
            .dictionary_encode()
            .indices.to_numpy()
        )
        order = np.lexsort((ids, group_ids, -np.linalg.norm(items, axis=1)))
        order = order[positions_in_runs(group_ids[order]) <= self.k]
        return ids[order], items[order]

    def _outlines(self, vectors: np.ndarray) -> np.ndarray:
        """Reduce each vector to its leading coordinates, residual norm and a rounding margin.

        The inner product of two reduced vectors is an upper bound on that of the originals.
        """
        leading = vectors @ self.directions
        residual_norms = np.linalg.norm(vectors - leading @ self.directions.T, axis=1)
        return np.column_stack(
            [
                leading,
                residual_norms,
                math.sqrt(_EPSILON) * np.linalg.norm(vectors, axis=1),
            ]
        )

    def _scan(
        self,
        block: pa.Table,
        ids: np.ndarray,
        items: np.ndarray,
        reduced_items: np.ndarray,
    ) -> np.ndarray:
        query_ids = block["query_id"].to_numpy()
        queries = as_matrix(block["vector"], len(self.directions))
        thresholds = (
            block["floor"]
            .cast(pa.float64(), safe=False)
            .fill_null(-np.inf)
            .to_numpy()
            .copy()
        )
        padded_norms = np.linalg.norm(queries, axis=1) * (1 + _EPSILON)
        reduced_queries = self._outlines(queries)
        best, start = np.empty((3, 0), np.int64), 0
        while start < len(ids) and len(
            active := np.flatnonzero(
                ~(padded_norms * np.linalg.norm(items[start]) < thresholds)
            )
        ):
            # Start with small batches, while there is no threshold to prune with yet.
            stop = start + min(_SIDE, start + 4 * self.k)
            bounds = reduced_queries[active] @ reduced_items[start:stop].T
            rows, columns = (
                (bounds >= thresholds[active, None]) | ~np.isfinite(bounds)
            ).nonzero()
            rows, columns = active[rows], start + columns
            scores = _exact_products(queries, rows, items, columns)
            is_candidate = (_scores_to_doubles(scores) >= thresholds[rows]) & (
                ids[columns] != query_ids[rows]
            )
            best = np.concatenate(
                [best, np.stack([rows, ids[columns], scores])[:, is_candidate]], axis=1
            )
            best = best[:, np.lexsort((best[1], ~best[2], best[0]))]
            ranks = positions_in_runs(best[0])
            thresholds[best[0, ranks == self.k - 1].astype(np.int64)] = (
                _scores_to_doubles(best[2, ranks == self.k - 1])
            )
            best, start = best[:, ranks < self.k], stop
        return np.stack([query_ids[best[0].astype(np.int64)], best[1], best[2]])


def _scores_to_doubles(scores: np.ndarray) -> np.ndarray:
    """Convert scores to doubles. Order is preserved, but distinct scores may become ties."""
    return (
        scores.clip(-sys.float_info.max, sys.float_info.max)
        if scores.dtype == object
        else scores
    ).astype(float)


def _exact_products(
    queries: np.ndarray, rows: np.ndarray, items: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute exact inner products in int64, falling back to Python integers where overflow is possible."""
    scores = [np.empty(0, np.int64)]
    to_python_int = np.frompyfunc(int, 1, 1)
    step = math.ceil(TILE_CELLS / 8 / items.shape[1])
    for start in range(0, len(rows), step):
        left, right = (
            queries[rows[start : start + step]],
            items[columns[start : start + step]],
        )
        if (
            math.prod(
                int(np.abs(side, dtype=float).max()) + 1 for side in (left, right)
            )
            * left.shape[1]
            < 2**62
        ):
            scores.append(
                np.einsum("ij,ij->i", left.astype(np.int64), right.astype(np.int64))
            )
        else:
            scores.append((to_python_int(left) * to_python_int(right)).sum(axis=1))
    return np.concatenate(scores)
