"""Tests that partition sizes stay bounded as data volume grows."""

from findaid.learning import neighbors
from findaid.learning.vectors import unit_vectors
from findaid.operators import sizing
from tests.support import configured


def test_partition_count_scales_with_pairs_without_changing_similarities(
    spark, monkeypatch
):
    positions_df = spark.range(600).selectExpr("id", "explode(sequence(0, 5)) AS place")
    feature_expr = "place * 20 + pmod(hash(id, place), 20)"
    weight_expr = "1 + pmod(hash(place, id), 100) / 100D"
    vectors_df = unit_vectors(
        positions_df.selectExpr(
            "id",
            f"{feature_expr} AS feature",
            f"{weight_expr} AS weight",
            "true AS shared",
        )
    )

    def compute_similarities():
        pairs_df = neighbors._compared(
            neighbors._promising(vectors_df, 5, 0), vectors_df
        )
        pairs_pdf = (
            pairs_df.selectExpr("*", "spark_partition_id() AS task")
            .toArrow()
            .to_pandas()
        )
        return pairs_pdf.pop("task").value_counts().max(), sorted(
            pairs_pdf.itertuples(index=False)
        )

    with configured(
        spark,
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        _, expected = compute_similarities()
        monkeypatch.setattr(sizing, "TASK_BYTES", 2**19)
        max_partition_rows, pairs = compute_similarities()
    assert pairs == expected
    assert max_partition_rows < len(pairs) / 6
