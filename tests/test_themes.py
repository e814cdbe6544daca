"""Tests for data movement during theme clustering iterations."""

import numpy as np
import pytest

from findaid.learning import themes
from findaid.sources.workspace import IterativeCheckpointer
from tests.support import physical_plan


def test_centroids_are_normalized_cluster_sums_and_never_broadcast(spark, monkeypatch):
    original_advance = IterativeCheckpointer.advance
    plans = []

    def record_plan_and_advance(self, df, **aggregates):
        plans.append(physical_plan(df))
        return original_advance(self, df, **aggregates)

    monkeypatch.setattr(IterativeCheckpointer, "advance", record_plan_and_advance)
    positions_df = spark.range(60).selectExpr(
        "id AS url", "explode(sequence(0, 3)) AS place"
    )
    term_counts_df = positions_df.selectExpr(
        "url",
        "string(url % 3 * 3 + place) AS term",
        "1 + pmod(hash(url, place), 3) AS tf",
    )
    weights_df = term_counts_df.selectExpr("*", "double(tf) AS weight")
    assignments, centroids = (df.toPandas() for df in themes.train(weights_df, 3))
    assert len(plans) >= 4 and not any("Broadcast" in plan for plan in plans)

    vectors = (
        weights_df.toPandas()
        .pivot(index="url", columns="term", values="weight")
        .fillna(0)
    )
    cluster_sums = (
        vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
        .groupby(assignments.set_index("url").theme)
        .sum()
    )
    centroid_matrix = centroids.pivot(
        index="theme", columns="term", values="weight"
    ).fillna(0)
    assert centroid_matrix.to_numpy() == pytest.approx(
        cluster_sums.div(np.linalg.norm(cluster_sums, axis=1), axis=0).to_numpy()
    )
