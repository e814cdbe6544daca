"""Keyword search: match any query term and return the top-k results.

Queries are a table `(query_id, query_text)`. Query text is always treated as data, so it has no special characters.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from findaid.functions.lists import tag_set
from findaid.functions.urls import pattern_url
from findaid.operators.lookups import fetch_by_keys, fetch_by_bounded_keys
from findaid.operators.ordering import top_k
from findaid.operators.relational import (
    broadcast_if_small,
    first_per_key,
    repartition_if_small,
    union_by_name,
    with_columns_once,
)
from findaid.search.analyzer import Analyzer
from findaid.search.expansion import find_fuzzy_matches
from findaid.search.index import QueryTerms, StoredIndex, TextIndex, build_session_index
from findaid.search.pruning import score_top_k_candidates
from findaid.sources.workspace import checkpoint

CORPUS_KEYS = ("url", "field", "row_id")
# Below this many (document, query term) pairs, scoring all hits is faster than computing the pruning bounds.
PAIRS_WORTH_PRUNING = 10_000_000

# Round scores to six decimals so that floating-point summation order can't break a tie.
SCORE_SORT_KEY = "-round(score, 6)"


def score_sort_key() -> Column:
    """Return the sort key for descending `score`."""
    return F.expr(SCORE_SORT_KEY)


def create_query_table(spark: SparkSession, text: str) -> DataFrame:
    """Create a single-row query table for `text`."""
    return (
        spark.range(1, numPartitions=1)
        .toDF("query_id")
        .withColumn("query_text", F.lit(text).cast("string"))
    )


def build_snapshot_corpus(
    repos: DataFrame, patterns: DataFrame, things: DataFrame | None = None
) -> DataFrame:
    """Build a search corpus from snapshot rows: READMEs, descriptions, pattern notes and, optionally, thing names."""
    source_columns = ["row_id", "snapshot_date"]
    notes = patterns.withColumn("url", pattern_url("permalink"))
    texts = [
        repos.unpivot(
            [*source_columns, "url"], ["readme", "description"], "field", "text"
        ),
        notes.selectExpr(*source_columns, "url", "'notes' AS field", "notes AS text"),
    ]
    if things is not None:
        texts.append(
            things.selectExpr(
                *source_columns, "public_url AS url", "'name' AS field", "name AS text"
            )
        )
    return union_by_name(texts).selectExpr(
        "field", *source_columns, "url", "text AS description"
    )


def extract_query_terms(queries: DataFrame, analyzer: Analyzer) -> QueryTerms:
    """Extract the distinct terms of each query."""
    return QueryTerms.of(
        queries.select(
            "query_id", F.explode(analyzer.terms("query_text")).alias("term")
        )
    )


def scores(index: TextIndex, wanted: QueryTerms) -> DataFrame:
    """Compute, per query, the BM25 `score` of every document that contains a query term."""
    hits = index.hits(index.known(wanted))
    return index.with_keys(
        hits.groupBy("query_id", *index.ids).agg(F.expr("sum(weight) AS score"))
    )


def get_top_documents(index: TextIndex, wanted: QueryTerms, k: int = 10) -> DataFrame:
    """Return the top `k` documents per query with their `rank`, breaking ties by the index keys."""
    return top_k(
        _get_candidate_scores(index, wanted, k),
        [score_sort_key(), *index.keys],
        k,
        per=["query_id"],
    )


def get_top_listings(index: TextIndex, wanted: QueryTerms, k: int = 10) -> DataFrame:
    """Return the top `k` URLs per query, each scored by its best document. `url` must be the first index key."""
    matches = _get_candidate_scores(index, wanted, k).filter("url IS NOT NULL")
    best_per_url = first_per_key(
        matches, ["query_id", "url"], [SCORE_SORT_KEY, *index.keys]
    )
    return top_k(best_per_url, [score_sort_key(), "url"], k, per=["query_id"])


def get_top_texts(
    index: TextIndex, texts: DataFrame, wanted: QueryTerms, k: int = 10
) -> DataFrame:
    """Return the top `k` indexed `texts` per query, with all columns. Each text gets its URL's highest score."""
    # Every URL has at least one text, so a query's top k URLs contain its top k texts.
    top_urls = get_top_listings(index, wanted, k).select("query_id", "url", "score")
    candidates = fetch_by_bounded_keys(texts, top_urls, "url", wanted.count * k)
    return top_k(candidates, [score_sort_key(), *index.keys], k, per=["query_id"])


def _get_candidate_scores(index: TextIndex, wanted: QueryTerms, k: int) -> DataFrame:
    """Compute `scores`. Large searches on a stored index prune most documents that can't reach the top `k`."""
    if (
        not isinstance(index, StoredIndex)
        or index.n_docs * wanted.count < PAIRS_WORTH_PRUNING
    ):
        return scores(index, wanted)
    candidates = fetch_by_keys(
        index.documents.select("doc", *index.keys),
        score_top_k_candidates(index, wanted, k),
        "doc",
    )
    return candidates.select("query_id", *index.keys, "score")


def search_corpus_once(
    corpus: DataFrame, analyzer: Analyzer, text: str, k: int = 10
) -> DataFrame:
    """Run `get_top_texts` for one query on the output of `build_snapshot_corpus`, without storing an index."""
    query_terms = extract_query_terms(
        create_query_table(corpus.sparkSession, text), analyzer
    )
    return get_top_texts(
        build_session_index(
            repartition_if_small(corpus), CORPUS_KEYS, analyzer, query_terms.terms
        ),
        corpus,
        query_terms,
        k,
    )


def match_any_term(
    documents: DataFrame, analyzer: Analyzer, queries: DataFrame
) -> DataFrame:
    """Return one row per document and `query_id` where the description contains any of the query's terms.

    Each pair is kept only for its first matching term, which avoids a shuffle to deduplicate the matches.
    """
    analyzed_queries = with_columns_once(queries, wanted=analyzer.terms("query_text"))
    exploded_terms = analyzed_queries.selectExpr(
        "*", "posexplode(wanted) AS (place, term)"
    )
    join_terms = exploded_terms.selectExpr(
        "query_id", "term", "slice(wanted, 1, place) AS earlier"
    )
    return _join_on_terms(
        documents, analyzer, join_terms, "NOT arrays_overlap(held, earlier)"
    )


def match_all_terms(
    documents: DataFrame, analyzer: Analyzer, queries: DataFrame
) -> DataFrame:
    """Return one row per document and `query_id` where the description contains all terms of a non-empty query.

    One term per query is enough as the join key. The longest is used because it is the most likely to be rare.
    """
    longest_term = (
        "array_max(transform(wanted, one -> struct(length(one), one))).one AS term"
    )
    join_terms = with_columns_once(
        queries, wanted=analyzer.terms("query_text")
    ).selectExpr("query_id", longest_term, "wanted")
    return _join_on_terms(
        documents,
        analyzer,
        join_terms,
        "size(array_intersect(held, wanted)) = size(wanted)",
    )


def _join_on_terms(
    documents: DataFrame, analyzer: Analyzer, join_terms: DataFrame, condition: str
) -> DataFrame:
    doc_terms = with_columns_once(
        documents, held=analyzer.terms("description")
    ).selectExpr("*", "explode(held) AS term")
    return (
        doc_terms.join(broadcast_if_small(join_terms), "term")
        .filter(condition)
        .select("query_id", *documents.columns)
    )


def compute_tag_facets(
    listings: DataFrame, analyzer: Analyzer, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Compute each query's number of `matches` and the `k` most frequent tags among them."""
    # Append a null tag to every match to get the total from the same aggregation. It sorts before the real tags.
    documents = listings.select(
        "description", F.array_append(tag_set("tags"), None).alias("tags")
    )
    tags = match_any_term(documents, analyzer, queries).selectExpr(
        "query_id", "explode_outer(tags) AS tag"
    )
    counts = tags.groupBy("query_id", "tag").agg(F.expr("count(*) AS tagged"))
    top_tags = top_k(counts, [F.desc("tagged"), "tag"], k + 1, per=["query_id"])
    return top_tags.selectExpr(
        "query_id",
        "rank - 1 AS rank",
        "tag",
        "tagged",
        "max(tagged) OVER (PARTITION BY query_id) AS matches",
    ).filter("tag IS NOT NULL")


def find_unknown_terms(
    vocabulary: DataFrame, analyzer: Analyzer, queries: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Find query terms missing from `vocabulary (term, df)` and suggest the closest term, breaking ties by `df`."""
    query_counts = (
        extract_query_terms(queries, analyzer)
        .rows.groupBy("term")
        .agg(F.expr("count(*) AS query_count"))
    )
    unknown_terms = checkpoint(query_counts.join(vocabulary, "term", "left_anti"))
    candidates = find_fuzzy_matches(
        unknown_terms.selectExpr("term AS word", f"{int(max_edits)} AS edits"),
        vocabulary,
    )
    best_matches = first_per_key(candidates, ["word"], ["distance", "-df", "term"])
    suggestions = best_matches.selectExpr(
        "word AS term", "term AS suggestion", "distance", "df AS suggestion_df"
    )
    return unknown_terms.join(suggestions, "term", "left")
