"""Web search: rank all matches. Advanced searches add presence constraints, boosts, wildcards and fuzzy matching.

Advanced searches are given as a table of clauses `(clause_id, search_id, term, presence, boost, edits)`.
"""

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findaid.functions.lists import or_empty
from findaid.functions.text import term_counts, split_web_tokens
from findaid.operators.lookups import fetch_by_bounded_keys
from findaid.operators.ordering import with_row_number, top_k
from findaid.operators.relational import (
    broadcast_if_small,
    lookup,
    union_by_name,
    with_columns_once,
)
from findaid.search.analyzer import Analyzer
from findaid.search.complements import rank_complements
from findaid.search.expansion import find_fuzzy_matches, find_wildcard_matches
from findaid.search.index import QueryTerms, StoredIndex, TextIndex
from findaid.search.keyword import SCORE_SORT_KEY, score_sort_key
from findaid.session import run_concurrently

# Maximum number of negative-only searches (all clauses prohibited) evaluated in one pass over the documents.
SEARCHES_PER_PASS = 5_000

_WILDCARD = "contains(term, '*')"
_FUZZY = f"term != '' AND NOT {_WILDCARD} AND edits >= 1"
_EXACT = f"term != '' AND NOT {_WILDCARD} AND coalesce(edits, 0) < 1"
_CLAUSE_COLUMNS = ["clause_id", "search_id", "presence", "boost"]


def rank_matches(matches: DataFrame, per: str) -> DataFrame:
    """Add each match's `rank` by `score` within its search. Scales to any number of matches per search."""
    with_sort_key = matches.selectExpr("*", f"{SCORE_SORT_KEY} AS _merit")
    return with_row_number(with_sort_key, ["_merit", "url"], per=[per]).drop("_merit")


def extract_plain_query_terms(queries: DataFrame, analyzer: Analyzer) -> QueryTerms:
    """Extract each plain query's terms with their frequency as `boost`, without trimming or stop word removal."""
    term_frequencies = term_counts(
        split_web_tokens("query_text"), stemming=analyzer.stemming
    )
    return QueryTerms.of(
        queries.select("query_id", F.inline(term_frequencies)).withColumnRenamed(
            "tf", "boost"
        )
    )


def score_plain_queries(index: TextIndex, query_terms: QueryTerms) -> DataFrame:
    """Compute, per query, the `score` of every document that contains a term from `extract_plain_query_terms`."""
    return index.with_keys(_compute_scores_by_id(index, query_terms))


def get_first_page(
    index: StoredIndex, query_terms: QueryTerms, k: int = 10
) -> DataFrame:
    """Fetch only the top `k` documents per query, with `rank`, `score` and all stored columns."""
    top_docs = top_k(
        _compute_scores_by_id(index, query_terms),
        [score_sort_key(), "doc"],
        k,
        per=["query_id"],
    )
    return fetch_by_bounded_keys(
        index.documents, top_docs, "doc", query_terms.count * k
    )


def _compute_scores_by_id(index: TextIndex, query_terms: QueryTerms) -> DataFrame:
    indexed_terms = index.known(query_terms)
    # Each window partition contains only the distinct terms of one query.
    terms_with_norm = indexed_terms.rows.selectExpr(
        "*", "sqrt(sum(boost * boost) OVER (PARTITION BY query_id)) AS norm"
    )
    hits = index.hits(replace(indexed_terms, rows=terms_with_norm))
    return hits.groupBy("query_id", *index.ids).agg(
        F.expr("sum(boost * weight) / max(norm) AS score")
    )


def expand_wildcard_terms(clauses: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Expand clauses containing `*` to the matching vocabulary terms. Patterns are lowercased but not stemmed."""
    patterns = clauses.filter(_WILDCARD).selectExpr(
        *_CLAUSE_COLUMNS, "lower(term) AS pattern"
    )
    return find_wildcard_matches(patterns, vocabulary).drop("pattern")


def expand_fuzzy_terms(
    clauses: DataFrame, vocabulary: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Expand fuzzy clauses to the vocabulary terms within the allowed edit distance of their stem."""
    stemmed_clauses = with_columns_once(
        clauses.filter(_FUZZY), word=analyzer.stem(F.lower("term"))
    )
    return find_fuzzy_matches(
        stemmed_clauses.select(*_CLAUSE_COLUMNS, "word", "edits"), vocabulary
    ).drop("word", "edits")


def expand_clause_terms(index: TextIndex, clauses: DataFrame) -> DataFrame:
    """Return one row per clause and matching indexed term."""
    vocabulary = index.terms.select("term", "df")
    exact_clauses = with_columns_once(
        clauses.filter(_EXACT), word=index.analyzer.stem(F.lower("term"))
    )
    expansions = run_concurrently(
        clauses.sparkSession,
        lambda: expand_wildcard_terms(clauses, vocabulary),
        lambda: expand_fuzzy_terms(clauses, vocabulary, index.analyzer).drop(
            "distance"
        ),
    )
    return union_by_name(
        [
            exact_clauses.selectExpr(*_CLAUSE_COLUMNS, "word AS term").join(
                vocabulary, "term"
            ),
            *expansions,
        ]
    )


def find_advanced_matches(index: TextIndex, clauses: DataFrame) -> DataFrame:
    """Return the documents that match each search, with their `clauses_met` count and `score`.

    A document must match all required clauses, no prohibited clause and at least one clause overall. A negative-only
    search matches every document that it does not exclude.
    """
    terms, searches = _parse_searches(index, clauses)
    negative_searches = searches.filter("only_prohibits").select("search_id")
    return union_by_name(
        [
            _score_matches(index, terms, searches),
            *_match_negative_only_searches(index, terms, negative_searches),
        ]
    )


def rank_advanced_matches(
    index: TextIndex, clauses: DataFrame, *columns: str
) -> DataFrame:
    """Like `find_advanced_matches` for an index keyed by `url`, with a `rank` by score and the document `columns`."""
    terms, searches = _parse_searches(index, clauses)
    documents = index.documents.select("url", *columns)
    negative_searches = searches.filter("only_prohibits")

    def rank_by_score() -> DataFrame:
        matches = _score_matches(index, terms, searches).drop("clauses_met")
        return lookup(rank_matches(matches, per="search_id"), documents, ["url"])

    def rank_by_url() -> DataFrame:
        hits = index.hits(
            replace(
                terms, rows=terms.rows.join(negative_searches, "search_id", "left_semi")
            )
        )
        exclusions = index.with_keys(hits.select("search_id", *index.ids))
        return rank_complements(
            documents, index.n_docs, negative_searches, exclusions
        ).withColumn("score", F.lit(0.0))

    return (
        rank_by_score()
        if negative_searches.isEmpty()
        else union_by_name(
            run_concurrently(clauses.sparkSession, rank_by_score, rank_by_url)
        )
    )


def _parse_searches(
    index: TextIndex, clauses: DataFrame
) -> tuple[QueryTerms, DataFrame]:
    """Return the expanded terms of all clauses and the matching rules of each search."""
    boost = F.expr("IF(presence <=> 'prohibited', 0, coalesce(boost, 1))")
    clauses = clauses.filter("term != ''").withColumn("boost", boost)
    terms = QueryTerms.of(expand_clause_terms(index, clauses))
    return terms, broadcast_if_small(_build_search_rules(clauses, terms.rows))


def _score_matches(
    index: TextIndex, terms: QueryTerms, searches: DataFrame
) -> DataFrame:
    """Score the matches of searches that have at least one non-prohibited clause."""
    negative_searches = searches.filter("only_prohibits").select("search_id")
    hits = index.hits(
        replace(
            terms, rows=terms.rows.join(negative_searches, "search_id", "left_anti")
        )
    )
    match_stats = hits.groupBy("search_id", *index.ids).agg(
        F.expr("size(collect_set(clause_id)) AS clauses_met"),
        F.expr(
            "size(collect_set(IF(presence = 'required', clause_id, NULL))) AS required_met"
        ),
        F.expr("any(presence <=> 'prohibited') AS barred"),
        F.expr("sum(boost * weight) AS total"),
    )
    matches = lookup(match_stats, searches, ["search_id"], "inner").filter(
        "required_met = required AND NOT barred"
    )
    score_expr = "coalesce(try_divide(total, norm), 0) AS score"
    return index.with_keys(
        matches.selectExpr("search_id", *index.ids, "clauses_met", score_expr)
    )


def _build_search_rules(clauses: DataFrame, terms: DataFrame) -> DataFrame:
    boosts = terms.groupBy("search_id", "term").agg(F.expr("sum(boost) AS boost"))
    norms = boosts.groupBy("search_id").agg(F.expr("sqrt(sum(boost * boost)) AS norm"))
    rules = clauses.groupBy("search_id").agg(
        F.expr("count_if(presence <=> 'required') AS required"),
        F.expr("every(presence <=> 'prohibited') AS only_prohibits"),
    )
    return rules.join(norms, "search_id", "left")


def _match_negative_only_searches(
    index: TextIndex, terms: QueryTerms, searches: DataFrame
) -> Iterator[DataFrame]:
    """Yield the matches of negative-only searches, one batch of searches at a time.

    Each document is joined once to the searches that exclude it. The others are exploded only after that shuffle.
    """
    while batch_ids := [
        row.search_id for row in searches.orderBy("search_id").take(SEARCHES_PER_PASS)
    ]:
        searches = searches.filter(F.col("search_id") > batch_ids[-1])
        hits = index.hits(
            replace(terms, rows=terms.rows.filter(F.col("search_id").isin(batch_ids)))
        )
        exclusions = hits.groupBy(*index.ids).agg(
            F.expr("collect_set(search_id) AS barring")
        )
        matching_search_ids = F.array_except(
            F.lit(batch_ids).cast("ARRAY<BIGINT>"), or_empty("barring")
        )
        documents = index.documents.join(exclusions, list(index.ids), "left")
        yield documents.select(
            F.explode(matching_search_ids).alias("search_id"), *index.keys
        ).selectExpr("*", "0 AS clauses_met", "0D AS score")
