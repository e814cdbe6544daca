"""Tests for the shuffle behavior of exact nearest-neighbor search over sparse vectors."""

import numpy as np
import pytest

from findaid.learning import all_pairs, neighbors
from findaid.learning.vectors import unit_vectors
from tests.support import sum_plan_metric, rows

SIZE = 400


@pytest.fixture(scope="module")
def dense(spark):
    """Return vectors that share all features, along with their brute-force `(id, rank, neighbor)` rows."""
    matrix = np.random.default_rng(1).uniform(0.1, 1, (SIZE, 8))
    entries = [
        (row, column, float(weight), True)
        for (row, column), weight in np.ndenumerate(matrix)
    ]
    vectors = unit_vectors(
        spark.createDataFrame(
            entries, "id BIGINT, feature BIGINT, weight DOUBLE, shared BOOLEAN"
        )
    )
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    neighbor_ids = np.argsort(-normalized @ normalized.T)[:, 1:4]
    return vectors, [
        (row, index + 1, neighbor)
        for (row, index), neighbor in np.ndenumerate(neighbor_ids)
    ]


def test_each_vector_is_shuffled_once_per_band_of_blocks(dense, monkeypatch):
    vectors, expected = dense
    monkeypatch.setattr(all_pairs, "BLOCK_VECTORS", SIZE // 80)
    monkeypatch.setattr(
        type(vectors.parts.sparkSession.sparkContext), "defaultParallelism", 4
    )
    result_df = all_pairs.brute_force_neighbors(vectors.parts, 3)
    assert (
        sorted((row.id, row.rank, row.neighbor) for row in result_df.collect())
        == expected
    )
    assert sum_plan_metric(result_df, "numOutputRows", "Generate") == 10 * SIZE


def test_unprunable_vectors_use_tiled_search_without_candidate_pairs(
    dense, monkeypatch
):
    vectors, expected = dense
    monkeypatch.setattr(neighbors, "PRUNED_ABOVE", 0)
    monkeypatch.setattr(neighbors, "TRIED_ABOVE", 0)
    monkeypatch.setattr(
        neighbors,
        "_compared",
        lambda *_: pytest.fail("Vectors were shuffled to single pairs."),
    )
    assert (
        rows(neighbors.top_k_neighbors(vectors, 3), "id", "rank", "neighbor")
        == expected
    )
