"""Inverted indexes as three tables: `documents`, `postings (term, keys..., tf, dl)` and `terms (term, df)`.

Term frequencies are computed within each document's row, so postings need no shuffle until they are sorted for storage.
Postings include the document length, so scoring only has to join them to the query terms. A stored index groups them
into blocks (`findaid.search.blocks`) and uses numeric document IDs, which are resolved to keys only for the results.
"""

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from findaid.functions.text import sql_in_list
from findaid.operators.relational import (
    ROW_BYTES,
    broadcast_below_limit,
    lookup,
    with_columns_once,
)
from findaid.search.analyzer import Analyzer, bm25_impact
from findaid.search.blocks import (
    explode_postings,
    build_posting_blocks,
    listing_fingerprint,
    assign_doc_numbers,
)
from findaid.session import run_concurrently
from findaid.sources.store import Store, Table
from findaid.sources.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    observe_metrics,
)

# Maximum number of query terms pushed down to the scan as literals, so that it can skip unrelated postings.
MAX_PUSHED_TERMS = 5_000

DOCUMENTS = Table("documents")
BLOCKS, TERMS = (
    Table(name, lookup_keys=("term",)) for name in ("posting_blocks", "terms")
)

_CORPUS_SIZE = {"n_docs": "count(*)", "total_length": "coalesce(sum(dl), 0)"}


@dataclass(frozen=True)
class QueryTerms:
    """Query `rows` with a `term` column, their count and size, and the distinct `terms` if few enough to push down."""

    rows: DataFrame
    count: int
    size_bytes: int
    terms: frozenset[str] | None

    @classmethod
    def of(cls, rows: DataFrame) -> Self:
        """Checkpoint the rows and record their count and size in bytes."""
        rows, metrics = checkpoint_with_metrics(rows, rows="count(*)", bytes=ROW_BYTES)
        can_push_down = metrics["rows"] <= MAX_PUSHED_TERMS
        terms = (
            frozenset(row.term for row in rows.select("term").collect())
            if can_push_down
            else None
        )
        return cls(rows, metrics["rows"], metrics["bytes"], terms)

    def narrow(self, table: DataFrame) -> DataFrame:
        """Filter `table` to the rows that match a query term."""
        if self.terms is not None:
            return table.filter(sql_in_list("term", self.terms))
        return table.join(
            broadcast_below_limit(self.rows, self.size_bytes), "term", "left_semi"
        )

    def join(self, table: DataFrame) -> DataFrame:
        """Inner join the query rows to `table` on `term`, using predicate pushdown and a broadcast where possible."""
        if self.terms is not None:
            table = table.filter(sql_in_list("term", self.terms))
        return lookup(
            table, broadcast_below_limit(self.rows, self.size_bytes), ["term"], "inner"
        )


@dataclass(frozen=True)
class TextIndex:
    """A queryable inverted index. `keys` are the columns that identify a document."""

    analyzer: Analyzer
    keys: Sequence[str]
    documents: DataFrame
    postings: DataFrame
    terms: DataFrame
    n_docs: int
    total_length: int

    @property
    def avgdl(self) -> float:
        """The average document length, including documents with no terms."""
        return self.total_length / max(self.n_docs, 1)

    @property
    def postings_with_df(self) -> DataFrame:
        """All postings, joined with their term's document frequency (`df`)."""
        return lookup(self.postings, self.terms.select("term", "df"), ["term"], "inner")

    def known(self, wanted: QueryTerms) -> QueryTerms:
        """Filter `wanted` to indexed terms and add their document frequency (`df`)."""
        return replace(wanted, rows=wanted.join(self.terms.select("term", "df")))

    def hits(self, indexed_terms: QueryTerms) -> DataFrame:
        """Join `indexed_terms` to their postings, adding the document's `ids` columns and a `weight`."""
        return self.weighted(indexed_terms.join(self.postings))

    def weighted(self, postings: DataFrame) -> DataFrame:
        """Add a `weight` column unless it was precomputed. The postings must include their term's `df`."""
        if "weight" in postings.columns:
            return postings
        return postings.withColumn(
            "weight", self.analyzer.weight(self.n_docs, bm25_impact(self.avgdl))
        )

    @property
    def ids(self) -> Sequence[str]:
        """The columns that identify a document in the output of `hits`."""
        return self.keys

    def with_keys(self, rows: DataFrame) -> DataFrame:
        """Replace the `ids` columns with the document keys."""
        return rows


@dataclass(frozen=True)
class StoredIndex(TextIndex):
    """An index written by `build_index`. `documents` is sorted by key and supports lookups by `doc` or first key."""

    blocks: DataFrame

    def hits(self, indexed_terms: QueryTerms) -> DataFrame:
        return self.weighted(explode_postings(indexed_terms.join(self.blocks)))

    @property
    def ids(self) -> Sequence[str]:
        return ["doc"]

    def with_keys(self, rows: DataFrame) -> DataFrame:
        return _with_document_keys(rows, self.documents, self.keys)

    def weight_of(self, impact_column: str) -> Column:
        """Convert an impact column to a weight. Requires the term's `df`."""
        return self.analyzer.weight(self.n_docs, F.col(impact_column))

    @property
    def best_weight(self) -> Column:
        """The maximum weight in a block. Requires the term's `df`."""
        return self.weight_of("best_impact")


def _with_document_keys(
    rows: DataFrame, documents: DataFrame, keys: Sequence[str]
) -> DataFrame:
    columns = [
        name
        for column in rows.columns
        for name in (keys if column == "doc" else [column])
    ]
    return lookup(rows, documents.select("doc", *keys), ["doc"], "inner").select(
        columns
    )


def build_postings(analyzed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode the output of `Analyzer.with_terms` into one row per document and term."""
    return analyzed.selectExpr("inline(terms)", *keys, "dl")


def compute_term_statistics(postings: DataFrame) -> DataFrame:
    """Compute each term's document frequency (`df`) and total `occurrences`."""
    return postings.groupBy("term").agg(
        F.expr("count(*) AS df"), F.expr("sum(tf) AS occurrences")
    )


def build_vocabulary(documents: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Build and checkpoint the `(term, df)` table of the `description` column, for jobs that need no postings."""
    postings = documents.select(F.inline(analyzer.term_counts("description")))
    return checkpoint(compute_term_statistics(postings).select("term", "df"))


def build_session_index(
    documents: DataFrame,
    keys: Sequence[str],
    analyzer: Analyzer,
    include_terms: Collection[str] | None = None,
) -> TextIndex:
    """Build a session-scoped index of the `description` column, in one pass and without sorting.

    If the queries are known in advance, pass their terms as `include_terms`. Other terms, and documents with no
    included term, are dropped but still count toward the corpus statistics.
    """
    analyzed, corpus_stats = observe_metrics(
        analyzer.with_terms(documents).drop("description"), **_CORPUS_SIZE
    )
    if include_terms is not None:
        filtered_terms = F.expr(
            f"filter(terms, entry -> {sql_in_list('entry.term', include_terms)})"
        )
        analyzed = with_columns_once(analyzed, wanted=filtered_terms).filter(
            "size(wanted) > 0"
        )
        analyzed = analyzed.drop("terms").withColumnRenamed("wanted", "terms")
    analyzed = checkpoint(analyzed)
    postings = build_postings(analyzed, keys)
    terms = checkpoint(compute_term_statistics(postings))
    return TextIndex(
        analyzer, keys, analyzed.drop("terms"), postings, terms, **corpus_stats.get
    )


def build_index(
    documents: DataFrame, keys: Sequence[str], analyzer: Analyzer, path: str
) -> StoredIndex:
    """Write an index of the `description` column to `path`. Readers see the previous index until this one commits.

    Documents are stored with their text and other columns. The web profile also stores each posting's weight.
    """
    store = Store(documents.sparkSession, path)
    analyzed, corpus_stats = observe_metrics(
        analyzer.with_terms(assign_doc_numbers(documents, keys)), **_CORPUS_SIZE
    )
    with store.change(**build_index_metadata(analyzer, keys)) as txn:
        stored_docs = txn.replace(
            replace(DOCUMENTS, lookup_keys=("doc", keys[0])), analyzed
        )
        txn.notes.update(corpus_stats.get)
        n_docs, total_length = (corpus_stats.get[name] for name in _CORPUS_SIZE)
        impacts = bm25_impact(total_length / max(n_docs, 1))
        postings = build_postings(
            stored_docs.select("terms", "dl", "doc", listing_fingerprint(keys[0])),
            ["doc", "mark"],
        )
        terms = (
            compute_term_statistics(postings)
            .repartitionByRange("term")
            .sortWithinPartitions("term")
        )
        if analyzer.profile == "web":
            with_doc_freq = lookup(
                postings, txn.replace(TERMS, terms), ["term"], "inner"
            )
            weighted = with_doc_freq.select(
                *postings.columns, analyzer.weight(n_docs, impacts).alias("weight")
            )
            txn.replace(BLOCKS, build_posting_blocks(weighted, impacts))
        else:
            blocks = build_posting_blocks(postings, impacts)
            run_concurrently(
                store.spark,
                lambda: txn.replace(TERMS, terms),
                lambda: txn.replace(BLOCKS, blocks),
            )
    return _load_stored_index(store)


def open_index(spark: SparkSession, path: str) -> StoredIndex:
    """Open the index that `build_index` wrote to `path`, in this or any other session."""
    return _load_stored_index(Store(spark, path))


def build_index_metadata(analyzer: Analyzer, keys: Sequence[str]) -> dict[str, Any]:
    """Return the metadata needed to open a store as an index, apart from the corpus statistics."""
    return {
        "analyzer": {**asdict(analyzer), "stop_words": sorted(analyzer.stop_words)},
        "keys": list(keys),
    }


def load_index_from_tables(store: Store, tables: Sequence[Table]) -> TextIndex:
    """Load an index from a store's documents, postings (one per row) and terms tables."""
    documents, postings, terms = map(store.read, tables)
    return TextIndex(
        documents=documents.drop("terms"),
        postings=postings,
        terms=terms,
        **_read_index_metadata(store),
    )


def _load_stored_index(store: Store) -> StoredIndex:
    documents = store.read(DOCUMENTS).drop("terms")
    blocks = store.read(BLOCKS)
    terms = store.read(TERMS)
    postings_by_id = explode_postings(blocks).selectExpr(
        "term", "tf", "doc", "* EXCEPT (term, tf, doc, block)"
    )
    postings = _with_document_keys(postings_by_id, documents, store.notes["keys"])
    return StoredIndex(
        documents=documents,
        postings=postings,
        terms=terms,
        blocks=blocks,
        **_read_index_metadata(store),
    )


def _read_index_metadata(store: Store) -> dict[str, Any]:
    metadata = {name: store.notes[name] for name in ("keys", *_CORPUS_SIZE)}
    return {"analyzer": Analyzer(**store.notes["analyzer"]), **metadata}
