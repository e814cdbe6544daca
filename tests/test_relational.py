import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from findaid.operators import relational
from findaid.operators.ordering import (
    OrderedGroups,
    with_row_number,
    top_k,
    with_offsets,
)
from findaid.sources.workspace import bucketed_checkpoint
from tests.support import configured, physical_plan, rows

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a hot key on half the rows, a null key, and long runs of null values."""
    return spark.range(2_000, numPartitions=8).selectExpr(
        "id",
        "IF(id % 2 = 0, 0, nullif(id % 37, 5)) AS key",
        "IF(id % 997 < 3, id, NULL) AS value",
    )


def test_first_and_last_per_key_preserve_entire_rows(spark):
    df = spark.sql(
        "VALUES (1, 1, NULL), (1, 2, 'b'), (1, 3, NULL), (2, 1, 'c') AS t(key, place, value)"
    )
    assert rows(relational.first_per_key(df, ["key"], ["place"])) == [
        (1, 1, None),
        (2, 1, "c"),
    ]
    assert rows(relational.last_per_key(df, ["key"], ["place"], n="count(*)")) == [
        (1, 3, None, 3),
        (2, 1, "c", 1),
    ]


def test_lookup_keeps_left_value_for_overlapping_columns(spark):
    hits = spark.sql("VALUES (1, NULL), (2, 'hit') AS t(id, name)")
    details = spark.sql("VALUES (1, 'detail', 'notes') AS t(id, name, notes)")
    assert rows(relational.lookup(hits, details, ["id"])) == [
        (1, None, "notes"),
        (2, "hit", None),
    ]


def test_lookup_uses_skew_join_even_against_an_aggregate(spark, skewed):
    aggressive_skew_config = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    }
    with configured(spark, NO_BROADCAST_CONFIG | aggressive_skew_config):
        joined_df = relational.lookup(skewed, skewed.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 2_000
        assert "skew=true" in physical_plan(joined_df)


@pytest.mark.parametrize(
    ("limit", "broadcast"), [(relational.BROADCAST_BYTES, True), (10, False)]
)
def test_broadcasts_only_below_size_limit(spark, skewed, monkeypatch, limit, broadcast):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", limit)
    with configured(spark, NO_BROADCAST_CONFIG):
        joined_df = skewed.join(relational.broadcast_if_small(spark.range(5)), "id")
        assert len(joined_df.collect()) == 5
        assert ("BroadcastHashJoin" in physical_plan(joined_df)) == broadcast


def test_explode_range_handles_empty_and_multi_chunk_ranges(spark):
    pages = relational.explode_range(
        spark.sql("VALUES NULL, 0, 1, 2, 25000 AS t(last)"), "2", "last", "page"
    )
    summary = pages.groupBy("last").agg(
        F.count("*"), F.count_distinct("page"), F.min("page"), F.max("page")
    )
    assert rows(summary) == [(2, 1, 1, 2, 2), (25_000, 24_999, 24_999, 2, 25_000)]


def test_fill_defaults_affects_only_named_columns(spark):
    df = spark.sql(
        "SELECT string(NULL) AS text, CAST(NULL AS ARRAY<STRING>) AS list, string(NULL) AS other"
    )
    assert rows(relational.fill_defaults(df, "text", "list")) == [("", [], None)]
    assert rows(relational.fill_defaults(df, "list")) == [(None, [], None)]


def test_ordered_groups_match_window_functions(spark, skewed):
    window = Window.partitionBy("key").orderBy(F.desc("id"))
    expected_df = skewed.select(
        "*",
        F.last("value", ignorenulls=True)
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("previous"),
        F.sum("id").over(window).alias("total"),
        F.row_number().over(window).alias("rank"),
    )
    with configured(spark, NO_COALESCE_CONFIG):
        groups = OrderedGroups.of(skewed, ["key"], [F.desc("id")])
        actual_df = (
            groups.with_previous("previous", "value")
            .with_running_sum("total", "id")
            .with_rank("rank")
            .rows
        )
        assert rows(actual_df) == rows(expected_df)
        assert (
            max(size for _, size in groups.sliced.groupBy("_slice").count().collect())
            < 500
        )


def test_global_row_number_avoids_single_partition(spark, skewed):
    with configured(spark, NO_COALESCE_CONFIG):
        numbered_df = with_row_number(skewed.select("id"), ["id"])
        assert sorted(map(tuple, numbered_df.collect())) == [
            (i, i + 1) for i in range(2_000)
        ]
        assert "SinglePartition" not in physical_plan(numbered_df)


def test_top_k_applies_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in physical_plan(
        top_k(skewed, ["id"], 3, per=["key"])
    )
    assert "TakeOrderedAndProject" in physical_plan(top_k(skewed, ["value", "id"], 3))


def test_offsets_and_running_xors_match_window_functions(spark):
    df = spark.range(-300, 300).selectExpr(
        "nullif(id % 3, 0) part", "id * id * id serial", "id % 7 size"
    )
    window = Window.partitionBy("part").orderBy("serial")
    expected_offsets = df.withColumn(
        "offset", F.sum("size").over(window) - F.col("size")
    )
    assert rows(with_offsets(df, ["part"], "serial", "size")) == rows(expected_offsets)

    with configured(spark, NO_COALESCE_CONFIG):
        running_xor_df = (
            OrderedGroups.of(df, ["part"], ["serial"])
            .with_running_xor(a="serial", b="size + 1")
            .rows
        )
    xor_columns = {
        "a": F.bit_xor("serial").over(window),
        "b": F.bit_xor(F.col("size") + 1).over(window),
    }
    assert rows(running_xor_df) == rows(df.withColumns(xor_columns))


def test_bucketed_checkpoint_groups_without_shuffle_and_leaves_no_catalog_table(spark):
    bucketed_df = bucketed_checkpoint(
        spark.range(100).selectExpr("id % 5 AS key"), "key", 3
    )
    counts = bucketed_df.groupBy("key").count()
    assert rows(counts) == [(key, 20) for key in range(5)]
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    assert spark.catalog.listTables(pattern="findaid_*") == []
