"""A stored index that is updated incrementally from daily snapshots.

Each day writes signed delta rows: +1 for an inserted document or posting and -1 for a deleted one. They cancel out when
the index is read or compacted, so unchanged documents are never reanalyzed or rewritten.
"""

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findaid.operators.relational import (
    ROW_BYTES,
    broadcast_below_limit,
    last_per_key,
    net_totals,
)
from findaid.search.analyzer import Analyzer
from findaid.search.index import (
    TextIndex,
    load_index_from_tables,
    build_index_metadata,
    build_postings,
)
from findaid.session import run_concurrently
from findaid.sources.snapshots import filter_by_snapshot_date, list_snapshot_dates
from findaid.sources.store import Store, Table
from findaid.sources.workspace import checkpoint_with_metrics, observe_metrics

_JOURNAL_COUNTS = (
    "added",
    "changed",
    "removed",
    "n_docs",
    "n_terms",
    "postings",
    "total_length",
)
_JOURNAL_SCHEMA = pa.schema(
    [("snapshot_date", pa.date32()), *((name, pa.int64()) for name in _JOURNAL_COUNTS)]
)


def _net_documents(rows: DataFrame) -> DataFrame:
    return last_per_key(rows, ["url", "digest"], ["sign"], sign="sum(sign)").filter(
        "sign != 0"
    )


DOCUMENTS = Table("documents", _net_documents)
POSTINGS = Table(
    "postings", lambda rows: net_totals(rows, "sign").sortWithinPartitions("term")
)
TERMS = Table("terms", lambda rows: net_totals(rows, "df"))


class DailyIndex:
    """An incremental index of one text column of a snapshot table, stored at `path` with one document per URL."""

    def __init__(self, spark: SparkSession, path: str, analyzer: Analyzer, column: str):
        self.store = Store(spark, path)
        self.analyzer = analyzer
        self.column = column
        self._settings = {**build_index_metadata(analyzer, ["url"]), "column": column}
        if any(
            self.store.notes.get(name, value) != value
            for name, value in self._settings.items()
        ):
            raise ValueError(
                f"The index under {path} was built from another column or with another analyzer."
            )

    def catch_up(self, snapshots: DataFrame) -> None:
        """Apply all snapshots after the last committed day, in date order."""
        for day in list_snapshot_dates(snapshots):
            if day.isoformat() > self.store.notes.get("last_day", ""):
                self._apply(
                    filter_by_snapshot_date(snapshots, day).filter("url IS NOT NULL"),
                    day,
                )

    def index(self) -> TextIndex:
        """Load the index as of the last committed day."""
        return load_index_from_tables(self.store, (DOCUMENTS, POSTINGS, TERMS))

    def journal(self) -> DataFrame:
        """Return one row per committed day, with its document change counts and the resulting index size."""
        entries = self.store.notes.get("journal", {})
        rows = [
            {"snapshot_date": date.fromisoformat(day), **counts}
            for day, counts in entries.items()
        ]
        return self.store.spark.createDataFrame(
            pa.Table.from_pylist(rows, _JOURNAL_SCHEMA)
        )

    def _apply(self, snapshot: DataFrame, day: date) -> None:
        texts = snapshot.selectExpr(
            "url",
            "row_id",
            self.column,
            f"coalesce(sha2({self.column}, 256), '') AS digest",
        )
        delta, counts = self._signed_documents(texts)
        metric_exprs = {
            "n_docs": "sum(sign)",
            "postings": "sum(sign * size(terms))",
            "total_length": "sum(sign * dl)",
        }
        with self.store.change(**self._settings, last_day=day.isoformat()) as txn:
            delta, delta_metrics = observe_metrics(delta, **metric_exprs)
            postings = build_postings(txn.append(DOCUMENTS, delta), ["url", "sign"])
            term_changes = postings.selectExpr("term", "sign AS df")
            vocabulary = TERMS.fold(
                self.store.read(TERMS, like=term_changes).unionByName(term_changes)
            )
            *_, n_terms = run_concurrently(
                self.store.spark,
                lambda: txn.merge(POSTINGS, postings),
                lambda: txn.merge(TERMS, term_changes),
                vocabulary.count,
            )
            totals = {
                name: txn.notes.get(name, 0) + (delta_metrics.get[name] or 0)
                for name in metric_exprs
            }
            entry = {day.isoformat(): {**counts, **totals, "n_terms": n_terms}}
            txn.notes.update(totals, journal={**txn.notes.get("journal", {}), **entry})

    def _signed_documents(self, texts: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        """Return the analyzed documents to insert (+1) and delete (-1), and the change counts.

        Changes are detected by digest, so unchanged text is not shuffled.
        """
        schema_template = self._analyzed(texts)
        stored_digests = self.store.read(
            DOCUMENTS,
            lambda rows: rows.select("url", "digest", "sign"),
            like=schema_template,
        )
        changes, counts = checkpoint_with_metrics(
            last_per_key(texts.drop(self.column), ["url"], ["row_id"])
            .join(
                stored_digests.selectExpr("url", "digest AS old_digest"), "url", "full"
            )
            .filter("NOT digest <=> old_digest"),
            added="count_if(old_digest IS NULL)",
            changed="count_if(digest != old_digest)",
            removed="count_if(digest IS NULL)",
            bytes=ROW_BYTES,
        )
        changes = broadcast_below_limit(changes, counts.pop("bytes"))
        inserts = self._analyzed(
            texts.join(changes.select("row_id"), "row_id", "left_semi")
        )
        changed_urls = changes.select("url")
        deletes = self.store.read(
            DOCUMENTS,
            lambda rows: rows.join(changed_urls, "url", "left_semi"),
            like=schema_template,
        )
        return inserts.unionByName(deletes.withColumn("sign", -F.col("sign"))), counts

    def _analyzed(self, texts: DataFrame) -> DataFrame:
        return self.analyzer.with_terms(texts, self.column).selectExpr(
            "url", "digest", "terms", "dl", "1L AS sign"
        )
