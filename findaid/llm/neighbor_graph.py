"""Approximate nearest neighbor search by cosine similarity, using beam search over an NN-descent graph.

The graph is broadcast if its measured size is small enough. Larger inputs are randomly partitioned into shards of that
size, each with its own graph. Every query searches all shards and keeps the nearest results overall.

With a fixed beam width, recall drops as the index grows, so the width can be tuned against brute-force results for a
sample of queries. If no width reaches the target recall, exact search is used instead.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from findaid.llm.exact_search import quantize, top_inner_products
from findaid.llm.graph_walk import (
    Shard,
    BeamSearchConfig,
    search_shards,
    search_single_shard,
)
from findaid.llm.nn_descent import build_neighbor_lists, sample_neighborhoods
from findaid.llm.vectors import as_matrix, cosine_distances, deduplicate_vectors
from findaid.llm.workers import broadcast_model
from findaid.operators.ordering import with_row_number, top_k
from findaid.operators.relational import lookup
from findaid.sources import files
from findaid.sources.exports import write_table
from findaid.sources.workspace import checkpoint, checkpoint_with_metrics

logger = logging.getLogger(__name__)

DEGREE = 24
TOLERANCE = 0.02
BEAM_WIDTH = 384
ENTRY_POINTS = 64
# Entry points per unit of beam width. In most shards a query has no matching node to start from, so scaling the entry
# points lets a wider beam also find clusters with no incoming links.
SHARD_ENTRY_POINTS = 8
# Beam tuning: the initial width, the target recall and the maximum number of sampled queries.
NARROWEST_BEAM = 24
TARGET_RECALL = 0.95
AUDITED_QUERIES = 200
# Maximum size of a broadcast graph, including its vectors. Also the shard size for larger graphs.
MAX_BROADCAST_GRAPH_BYTES = 48 * 2**20

# The beam is ranked in single precision, so this multiple of `k` nodes is rescored exactly.
_RESCORE_FACTOR = 4
# Quantization scale for unit vector components, since exact search requires integers.
_UNIT_STEPS = 2**27
# Absolute tolerance for treating cosine similarities as tied.
_TIE_TOLERANCE = 1e-6
# Relative tolerance for treating distances as tied.
_DISTANCE_TIE_TOLERANCE = 1e-6
_CANDIDATE_SCHEMA = "query_id BIGINT, node BIGINT, distance FLOAT"


@dataclass(frozen=True)
class NeighborGraph:
    """Graph index for approximate nearest neighbor search.

    Identical vectors share one node, so duplicates can't fill a neighbor list or trap a search.
    `rows` is `(key, vec_id, vector, node)`, where `key` is a hash of the vector, and `nodes` is `(node, unit, links)`.
    Nodes are numbered from 1 to `size` in key order, which randomizes the ids and keeps links compact in a shuffle.
    Links only connect nodes in the same shard (`node % shards`).
    """

    rows: DataFrame
    nodes: DataFrame
    size: int
    dimensions: int
    degree: int
    shards: int = 1

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        degree: int = DEGREE,
        tolerance: float = TOLERANCE,
        shard_bytes: int = MAX_BROADCAST_GRAPH_BYTES,
    ) -> Self:
        """Build an index over `vectors (vec_id, vector)`, whose values must be finite.

        Zero vectors are excluded, ids are deduplicated, shorter vectors are zero-padded, and extra columns are
        ignored.
        """
        rows = checkpoint(_with_keys(vectors))
        rows = lookup(
            rows,
            checkpoint(
                with_row_number(rows.select("key").distinct(), ["key"], name="node")
            ),
            ["key"],
            "inner",
        )
        nodes = (
            rows.groupBy("node")
            .agg(F.first("vector").alias("vector"))
            .select("node", _unit_vector().alias("vector"))
        )
        nodes, metrics = checkpoint_with_metrics(
            nodes, size="count(*)", dimensions="coalesce(max(size(vector)), 1)"
        )
        size = metrics["size"]
        dimensions = metrics["dimensions"]
        shards = max(
            1, math.ceil(_estimate_graph_bytes(size, dimensions, degree) / shard_bytes)
        )
        links = sample_neighborhoods(
            build_neighbor_lists(nodes, size, dimensions, degree, tolerance, shards),
            degree,
        )
        linked_nodes = nodes.join(links, "node", "left")
        linked_nodes = linked_nodes.selectExpr(
            "node", "vector AS unit", "coalesce(links, array()) AS links"
        )
        return cls(rows, checkpoint(linked_nodes), size, dimensions, degree, shards)

    def save(self, path: str) -> None:
        """Write the index to `path` so that other sessions can query it."""
        write_table(self.rows, path, "rows")
        write_table(self.nodes, path, "nodes")
        metadata = {
            "size": self.size,
            "dimensions": self.dimensions,
            "degree": self.degree,
            "shards": self.shards,
        }
        files.write_json(self.rows.sparkSession, f"{path}/graph.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written by `save`."""
        tables = (spark.read.parquet(f"{path}/{name}") for name in ("rows", "nodes"))
        return cls(*tables, **files.read_json(spark, f"{path}/graph.json"))

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam: int | None = BEAM_WIDTH,
        sent_bytes: int = MAX_BROADCAST_GRAPH_BYTES,
    ) -> DataFrame:
        """Return `(query_id, rank, vec_id, score)` for the `k` nearest rows found for each query.

        `queries (vec_id, vector)` must have finite values. `score` is the double-precision cosine similarity of the
        original vectors, and ties go to the smaller id. A query never matches its own id, and a zero vector returns no
        results. A wider `beam` improves recall, and `beam=None` runs an exact search instead of using the graph.
        """
        prepared_queries = checkpoint(self._asked(queries))
        num_candidates = _RESCORE_FACTOR * k + 1
        candidate_nodes = (
            self._nearest_of_all(prepared_queries, num_candidates)
            if beam is None
            else self._walk(prepared_queries, beam, num_candidates, sent_bytes)
        )

        candidates = lookup(
            candidate_nodes,
            top_k(self.rows, ["vec_id"], k + 1, per=["node"]).drop("rank"),
            ["node"],
            "inner",
        )
        candidates = candidates.filter("vec_id != query_id").join(
            prepared_queries.selectExpr("query_id", "vector AS wanted"), "query_id"
        )
        cosine = _dot("wanted", "vector") / (
            F.sqrt(_dot("wanted", "wanted")) * F.sqrt(_dot("vector", "vector"))
        )
        scored = candidates.select("query_id", "vec_id", cosine.alias("score"))
        nearest = top_k(scored, [F.desc("score"), "vec_id"], k, per=["query_id"])
        return nearest.select("query_id", "rank", "vec_id", "score")

    def sufficient_beam(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = TARGET_RECALL,
        beam: int = NARROWEST_BEAM,
    ) -> int | None:
        """Double `beam` until recall at `k` reaches `target_recall`, and return the resulting width.

        Recall excludes each query's own node and counts ties as hits. Ground truth comes from one brute-force pass over
        the index for up to `AUDITED_QUERIES` queries, sampled by hash. If doubling doesn't improve recall, the graph is
        missing links: log a warning and return None, which makes `search` exact.
        """
        sampled_queries = checkpoint(
            self._asked(queries).orderBy(F.xxhash64("query_id")).limit(AUDITED_QUERIES)
        )

        def top_k_excluding_self(candidates: DataFrame) -> DataFrame:
            others = candidates.join(sampled_queries, ["query_id", "node"], "left_anti")
            return top_k(others, ["distance", "node"], k, per=["query_id"])

        ground_truth = top_k_excluding_self(self._scan(sampled_queries, k + 1)).groupBy(
            "query_id"
        )
        ground_truth = ground_truth.agg(
            F.expr("count(*) AS wanted"),
            F.expr(f"max(distance) * {1 + _DISTANCE_TIE_TOLERANCE}D AS most"),
        )
        ground_truth, metrics = checkpoint_with_metrics(
            ground_truth, wanted="sum(wanted)"
        )
        previous_recall = -1.0
        while metrics["wanted"]:
            results = top_k_excluding_self(
                self._walk(sampled_queries, beam, k + 1)
            ).join(ground_truth, "query_id")
            recall = results.filter("distance <= most").count() / metrics["wanted"]
            logger.info("A beam of %d has a recall of %.3f", beam, recall)
            if recall >= target_recall:
                break
            if recall <= previous_recall:
                logger.warning(
                    "Recall stays at %.3f, below %.3f; searching exactly instead",
                    previous_recall,
                    target_recall,
                )
                return None
            previous_recall = recall
            beam = 2 * max(beam, k + 1)
        return beam

    def recall(
        self, queries: DataFrame, k: int, beam: int | None = BEAM_WIDTH
    ) -> DataFrame:
        """Return `(query_id, recall)`, the fraction of each query's true `k` nearest rows that `search` finds.

        Ties count as hits. Ground truth comes from an exact search over all rows, which supports any number of queries.
        """
        inputs = (_with_keys(queries), self.rows)
        query_vectors, index_vectors = (
            quantize(df.select("vec_id", _unit_vector().alias("vector")), _UNIT_STEPS)
            for df in inputs
        )
        ground_truth = top_inner_products(query_vectors, index_vectors, k).groupBy(
            "query_id"
        )
        ground_truth = ground_truth.agg(
            F.expr("count(*) AS wanted"),
            F.expr(f"min(score) / {_UNIT_STEPS**2} - {_TIE_TOLERANCE} AS least"),
        )
        results = ground_truth.join(
            self.search(queries, k, beam), "query_id", "left"
        ).groupBy("query_id")
        return results.agg(F.expr("count_if(score >= least) / max(wanted) AS recall"))

    def visits(self, queries: DataFrame, beam: int = BEAM_WIDTH) -> DataFrame:
        """Return `(query_id, visits)`, the number of nodes visited per query, to measure the cost of a beam width."""
        shard_results = self._walks(self._asked(queries), beam, wanted=0)
        return shard_results.groupBy("query_id").agg(
            F.expr("int(sum(visits)) AS visits")
        )

    def _asked(self, queries: DataFrame) -> DataFrame:
        """Prepare queries as `(query_id, vector, aim, node)`, where `aim` is the normalized vector.

        An indexed vector gets its node id, which is also used as an entry point. Any other gets its own negative id.
        """
        queries_with_nodes = lookup(
            _with_keys(queries), self.rows.select("key", "node").distinct(), ["key"]
        )
        node = F.expr("coalesce(node, key | shiftleft(1L, 63)) AS node")
        return queries_with_nodes.select(
            F.col("vec_id").alias("query_id"),
            "vector",
            _unit_vector().alias("aim"),
            node,
        )

    @property
    def _bytes(self) -> int:
        return _estimate_graph_bytes(self.size, self.dimensions, self.degree)

    @cached_property
    def _sent(self) -> Broadcast:
        return broadcast_model(
            self.nodes.sparkSession, Shard.of(self.nodes.toArrow(), self.dimensions)
        )

    def _scan(self, sampled_queries: DataFrame, wanted: int) -> DataFrame:
        """Find the `wanted` nearest nodes in each batch by brute force. The queries must fit on the driver."""
        query_table = sampled_queries.select("query_id", "aim").toArrow()
        query_ids = query_table["query_id"].to_numpy()
        query_vectors = as_matrix(query_table["aim"], self.dimensions)

        def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                node_vectors = as_matrix(batch["unit"], query_vectors.shape[1])
                k = min(wanted, len(batch))
                distances = (
                    np.einsum("ij,ij->i", node_vectors, node_vectors, dtype=float) / 2
                    - query_vectors.astype(float) @ node_vectors.T
                )
                nearest = np.argpartition(distances, k - 1, axis=1)[:, :k]
                columns = {
                    "query_id": np.repeat(query_ids, k),
                    "node": batch["node"].take(nearest.ravel()),
                    "distance": cosine_distances(
                        node_vectors[nearest], query_vectors[:, None]
                    ).ravel(),
                }
                yield pa.record_batch(columns)

        return self.nodes.select("node", "unit").mapInArrow(
            scan_batches, _CANDIDATE_SCHEMA
        )

    def _nearest_of_all(self, prepared_queries: DataFrame, wanted: int) -> DataFrame:
        """Return `(query_id, node)` for each query's own node and the `wanted` nearest other nodes.

        Uses exact search and supports any number of queries.
        """
        inputs = prepared_queries.select("node", "aim"), self.nodes.select(
            "node", "unit"
        )
        nearest = top_inner_products(
            *(quantize(df.toDF("vec_id", "vector"), _UNIT_STEPS) for df in inputs),
            wanted,
        )
        query_nodes = prepared_queries.select("query_id", "node")
        neighbors = lookup(
            query_nodes,
            nearest.selectExpr("query_id AS node", "vec_id"),
            ["node"],
            "inner",
        )
        return query_nodes.union(neighbors.select("query_id", "vec_id"))

    def _walk(
        self,
        prepared_queries: DataFrame,
        beam: int,
        wanted: int,
        sent_bytes: int = MAX_BROADCAST_GRAPH_BYTES,
    ) -> DataFrame:
        """Return `(query_id, node, distance)` for the `wanted` nearest nodes that beam search finds for each query."""
        shard_results = self._walks(
            prepared_queries, max(beam, wanted), wanted, sent_bytes
        )
        candidates = shard_results.selectExpr(
            "query_id", "inline(arrays_zip(nodes, distances)) AS (node, distance)"
        )
        if self.shards == 1:
            return candidates
        return top_k(candidates, ["distance", "node"], wanted, per=["query_id"]).drop(
            "rank"
        )

    def _walks(
        self,
        prepared_queries: DataFrame,
        beam_width: int,
        wanted: int,
        sent_bytes: int = MAX_BROADCAST_GRAPH_BYTES,
    ) -> DataFrame:
        """Run beam search and return `(query_id, nodes, distances, visits)` for each query and shard."""
        prepared_queries = prepared_queries.select("query_id", "aim", "node")
        config = BeamSearchConfig(
            (
                ENTRY_POINTS
                if self.shards == 1
                else max(ENTRY_POINTS, SHARD_ENTRY_POINTS * beam_width)
            ),
            beam_width,
            wanted,
        )
        if self.shards == 1 and self._bytes <= sent_bytes:
            return search_single_shard(self._sent, prepared_queries, config)
        return search_shards(
            self.nodes, self.shards, self.dimensions, prepared_queries, config
        )


def _estimate_graph_bytes(size: int, dimensions: int, degree: int) -> int:
    return size * (4 * dimensions + 16 * degree + 16)


def _with_keys(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.filter(_dot("vector", "vector").between(5e-324, 1e308))
    return deduplicate_vectors(valid_vectors).withColumn("key", F.xxhash64("vector"))


def _dot(left: str, right: str) -> Column:
    return F.expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> coalesce(a * b, 0D)), 0D, (total, x) -> total + x)"
    )


def _unit_vector() -> Column:
    norms = F.array_repeat(F.sqrt(_dot("vector", "vector")), F.size("vector"))
    return F.zip_with("vector", norms, lambda x, norm: (x / norm).cast("float"))
