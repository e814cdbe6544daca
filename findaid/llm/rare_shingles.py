"""Bucket documents by rare shingles to split large candidate groups without losing any similar pairs.

This is prefix and positional filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
Two similar sets overlap so much that their rarest shared shingle is among the rarest of each. Boilerplate shared by a
whole group sorts last in that order, so it no longer puts otherwise different texts in the same bucket.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findaid.llm.batches import parent_indices, text_chunks
from findaid.llm.superminhash import build_shingle_sets
from findaid.operators.relational import lookup
from findaid.sources.workspace import checkpoint

_MEMBER_COLUMNS = ["hood", "doc_id", "n_shingles", "anchored"]
_MEMBER_SHINGLE_SCHEMA = "hood BIGINT, doc_id BIGINT, n_shingles BIGINT, anchored BOOLEAN, version BIGINT, shingle BIGINT"


def rare_shingle_buckets(
    members: DataFrame, shingle_words: int, threshold_pct: int
) -> DataFrame:
    """Return `(doc_id, n_shingles, bucket)` assignments for `members (hood, doc_id, n_shingles, anchored, text)`.

    Any two members of a candidate group (`hood`) with a Jaccard similarity of at least `threshold_pct` percent share a
    bucket, unless both are `anchored`, meaning already connected. Shingles are counted without sampling or truncation.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            sizes, shingles = build_shingle_sets(chunk["text"], shingle_words)
            member_rows = chunk.drop_columns("text").take(parent_indices(sizes))
            yield member_rows.append_column(
                "shingle", pa.array(shingles.view(np.int64))
            )

    doc_shingles = members.select(
        *_MEMBER_COLUMNS, F.xxhash64("text").alias("version"), "text"
    ).mapInArrow(explode_shingles, _MEMBER_SHINGLE_SCHEMA)
    doc_shingles = checkpoint(
        doc_shingles.select(
            *_MEMBER_COLUMNS, "version", F.xxhash64("hood", "shingle").alias("bucket")
        )
    )
    with_counts = lookup(
        doc_shingles,
        doc_shingles.groupBy("bucket").agg(F.expr("count(*) AS holders")),
        ["bucket"],
        "inner",
    )
    shingle_sets = with_counts.groupBy(*_MEMBER_COLUMNS, "version").agg(
        F.expr(
            "sort_array(collect_set(struct(holders, bucket))).bucket AS rarest_first"
        )
    )

    def build_positional_filter(other_size: str) -> str:
        """Build a predicate that bounds the overlap by `rest`, the shingle count from the rarest shared shingle on."""
        return (
            f"{100 + threshold_pct}L * rest >= {threshold_pct}L * (size + {other_size})"
        )

    entries = shingle_sets.selectExpr(
        *_MEMBER_COLUMNS,
        "size(rarest_first) AS size",
        "posexplode(rarest_first) AS (place, bucket)",
    )
    entries = checkpoint(
        entries.withColumn("rest", F.expr("size - place")).filter(
            f"100L * rest >= {threshold_pct}L * size"
        )
    )
    # A set can only be the smaller one of a pair if it passes the positional filter against its own size.
    buckets = entries.groupBy("bucket").agg(
        F.expr(
            f"min(size) FILTER (WHERE {build_positional_filter('size')}) AS smallest"
        ),
        F.expr("NOT bool_and(anchored) AND min(doc_id) < max(doc_id) AS unsettled"),
    )
    entries = lookup(
        entries,
        buckets.filter("unsettled AND smallest IS NOT NULL"),
        ["bucket"],
        "inner",
    )
    return entries.filter(build_positional_filter("smallest")).select(
        "doc_id", "n_shingles", "bucket"
    )
