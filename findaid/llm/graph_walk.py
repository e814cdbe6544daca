"""Greedy beam search over a neighbor graph `(node, unit, links)`, for queries `(query_id, aim, node)`.

Each query keeps a beam of the nearest nodes visited so far. Each step expands the nearest few unexpanded nodes, and the
search ends when none remain. The distance to a node is computed at most once per query.

A small graph is broadcast. A large one consists of bounded-size shards with no cross-shard edges, and every query
searches every shard. In both cases a search runs within a single task, which holds one beam at a time and emits only
its nearest few nodes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from findaid.llm.batches import distinct, flat_lists, lengths_to_offsets, concat_ranges
from findaid.llm.vectors import as_matrix, cosine_distances, cogroup_by_salted_shard

# Fraction of the beam width expanded per step.
FOLLOWED_SHARE = 1 / 6
# Approximate maximum number of queries per shard replica.
SHARD_QUERIES = 2_000

_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "nodes": pa.list_(pa.int64()),
        "distances": pa.list_(pa.float32()),
        "visits": pa.int32(),
    }
)


@dataclass(frozen=True)
class BeamSearchConfig:
    """Search parameters: keep a beam of `width` nodes and return the nearest `wanted`.

    The search starts from a shard's first `entry_points` nodes, plus the query's own node if it is in the shard.
    """

    entry_points: int
    width: int
    wanted: int


@dataclass(frozen=True)
class Shard:
    """An in-memory graph shard with nodes sorted by ascending id. `links` holds indices into `ids`."""

    ids: np.ndarray
    units: np.ndarray
    degrees: np.ndarray
    offsets: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table, dimensions: int) -> Self:
        """Build a shard from `(node, unit, links)` rows in any order. Every link must point to one of these nodes."""
        nodes = nodes.sort_by("node")
        ids, (degrees, links) = nodes["node"].to_numpy(), flat_lists(nodes["links"])
        return cls(
            ids,
            as_matrix(nodes["unit"], dimensions),
            degrees,
            lengths_to_offsets(degrees),
            ids.searchsorted(links),
        )

    def search(
        self, queries: pa.Table | pa.RecordBatch, config: BeamSearchConfig
    ) -> pa.Table:
        """Return `(query_id, nodes, distances, visits)`: the nearest nodes found and the number visited per query."""
        results = []
        vectors = as_matrix(queries["aim"], self.units.shape[1])
        entry_points = np.arange(min(config.entry_points, len(self.ids)))
        for query_id, vector, node in zip(
            queries["query_id"].to_pylist(),
            vectors,
            queries["node"].to_numpy(),
            strict=True,
        ):
            self_index = np.arange(
                self.ids.searchsorted(node), self.ids.searchsorted(node, "right")
            )
            beam, distances, num_visited = self._walked(
                vector, distinct(np.append(entry_points, self_index)), config.width
            )
            nearest = {
                "nodes": self.ids[beam[: config.wanted]],
                "distances": distances[: config.wanted].copy(),
            }
            results.append({"query_id": query_id, **nearest, "visits": num_visited})
        return pa.Table.from_pylist(results, _RESULT_SCHEMA)

    def _walked(
        self, query_vector: np.ndarray, frontier: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        visited = np.zeros(len(self.ids), bool)
        expanded = self.degrees == 0
        beam = frontier[:0]
        distances = np.empty(0, np.float32)
        while len(frontier):
            visited[frontier] = True
            new_distances = cosine_distances(
                self.units.take(frontier, axis=0), query_vector
            )
            is_candidate = new_distances <= (
                distances[-1] if len(beam) == width else np.inf
            )
            beam = np.append(beam, frontier[is_candidate])
            distances = np.append(distances, new_distances[is_candidate])
            top_indices = np.lexsort((beam, distances))[:width]
            beam = beam[top_indices]
            distances = distances[top_indices]
            frontier = frontier[:0]
            while not len(frontier) and len(
                nearest := beam[~expanded[beam]][: math.ceil(FOLLOWED_SHARE * width)]
            ):
                expanded[nearest] = True
                neighbors = self.links[
                    concat_ranges(self.offsets[nearest], self.degrees[nearest])
                ]
                frontier = distinct(neighbors[~visited[neighbors]])
        return beam, distances, np.count_nonzero(visited)


def search_single_shard(
    graph: Broadcast, queries: DataFrame, config: BeamSearchConfig
) -> DataFrame:
    """Run `Shard.search` for all queries against a broadcast `graph` that holds a single `Shard`."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from graph.value.search(batch, config).to_batches()

    repartitioned = queries.repartition(
        queries.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned.mapInArrow(search_partition, from_arrow_schema(_RESULT_SCHEMA))


def search_shards(
    nodes: DataFrame,
    shards: int,
    dimensions: int,
    queries: DataFrame,
    config: BeamSearchConfig,
) -> DataFrame:
    """Run `Shard.search` for all queries against every shard, replicating the shards for each query block."""

    def search_block(block: pa.Table, shard: pa.Table) -> pa.Table:
        return (
            Shard.of(shard, dimensions).search(block, config)
            if len(block) and len(shard)
            else _RESULT_SCHEMA.empty_table()
        )

    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_replicas = math.ceil(max(queries.count() / SHARD_QUERIES, parallelism / shards))
    probes = queries.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    )
    return cogroup_by_salted_shard(
        probes, "query_id", nodes, shards, num_replicas
    ).applyInArrow(search_block, from_arrow_schema(_RESULT_SCHEMA))
