"""Label preparation and bounded sampling for the classifiers."""

from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from findaid.operators.relational import (
    ROW_BYTES,
    broadcast_below_limit,
    bloom_prefilter,
)
from findaid.sources.workspace import checkpoint_with_metrics


def held_out(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. False for a null id."""
    return F.expr(f"crc32(string(doc_id)) % {int(num_folds)} <=> {int(fold)}")


@dataclass(frozen=True)
class Labels:
    """Deduplicated `(doc_id, label)` rows and their `count`, for documents labelled 0 or 1 but not both."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, labels: DataFrame) -> Self:
        """Build from raw `(doc_id, label)` rows, dropping invalid and conflicting labels."""
        mean_labels = (
            labels.filter("label IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.expr("avg(label) AS label"))
        )
        valid_labels = mean_labels.filter("label IN (0, 1)").selectExpr(
            "bigint(doc_id) AS doc_id", "int(label) AS label"
        )
        valid_labels, metrics = checkpoint_with_metrics(
            valid_labels, rows="count(*)", bytes=ROW_BYTES
        )
        return cls(
            broadcast_below_limit(valid_labels, metrics["bytes"]), metrics["rows"]
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return `(text, label)` for the labelled `docs`. A Bloom filter drops most other rows before any shuffle."""
        texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
        return (
            bloom_prefilter(texts, self.rows.select("doc_id"), self.count)
            .join(self.rows, "doc_id")
            .drop("doc_id")
        )


def sample_key() -> Column:
    """Return the sort key used for sampling. It is a hash of `text`, so duplicates share a key."""
    return F.shiftrightunsigned(F.xxhash64("text"), 1).alias("key")


def sample_by_key(df: DataFrame, limit: int) -> DataFrame:
    """Keep one row per `label` for each of the `limit` smallest distinct keys, so duplicates displace no other rows."""
    max_key = (
        df.select("key")
        .distinct()
        .orderBy("key")
        .limit(limit)
        .agg(F.max("key"))
        .first()[0]
    )
    return df.filter(F.col("key") <= max_key).dropDuplicates(["key", "label"])


def collect_sample(df: DataFrame, limit: int) -> pa.Table:
    """Collect the output of `sample_by_key` and return at most `limit` rows, ordered independently of partitioning."""
    return df.toArrow().sort_by([("key", "ascending"), ("label", "ascending")])[:limit]
