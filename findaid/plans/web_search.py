"""Jobs for the web profile: tokens with digits and inner punctuation, ranking of all matches, and advanced search.

The search jobs accept `index_dir`, the directory where `web_index_build` stored an index. If it is omitted, they
build a temporary index of the listings for the current run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findaid.operators import catalog
from findaid.operators.ordering import with_row_number
from findaid.plans.catalog import unified_catalog
from findaid.search import web
from findaid.search.analyzer import Analyzer
from findaid.search.index import (
    QueryTerms,
    TextIndex,
    build_index,
    build_session_index,
    open_index,
    build_vocabulary,
)
from findaid.search.keyword import create_query_table
from findaid.session import run_concurrently
from findaid.sources.exports import write_json_lines
from findaid.sources.tables import read_table
from findaid.sources.workspace import resolve_output_dir

INDEX_FOLDER = "web_index"


def web_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each listing's description with the web analyzer."""
    listings = read_table(spark, data_dir, "listings").select("row_id", "description")
    return (
        Analyzer.load(spark, data_dir, "web")
        .with_tokens(listings, "description")
        .drop("description")
    )


def web_index_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and store the weighted index of listing descriptions, and return its postings."""
    path = f"{resolve_output_dir(spark, target)}/{INDEX_FOLDER}"
    index = build_index(
        _load_documents(spark, data_dir, "name"),
        ["url"],
        Analyzer.load(spark, data_dir, "web"),
        path,
    )
    return index.postings.select("term", "url", "tf", "weight")


def web_search_publish(
    spark: SparkSession, data_dir: str, target: str | None = None, query: str = "bottle"
) -> DataFrame:
    """Publish the documents, index and completions from the raw responses, and rank all matches for `query`."""
    output_dir = resolve_output_dir(spark, target)
    crawled_catalog = catalog.build_crawled_catalog(unified_catalog(spark, data_dir))
    documents = crawled_catalog.select("url", "name", "description").filter(
        "description IS NOT NULL"
    )
    index = build_index(
        documents,
        ["url"],
        Analyzer.load(spark, data_dir, "web"),
        f"{output_dir}/{INDEX_FOLDER}",
    )
    descriptions = index.documents.select("url", "description")
    query_terms = web.extract_plain_query_terms(
        create_query_table(spark, query), index.analyzer
    )
    matches, *_ = run_concurrently(
        spark,
        lambda: web.rank_matches(
            web.score_plain_queries(index, query_terms), per="query_id"
        ),
        lambda: write_json_lines(descriptions, output_dir, "documents"),
        lambda: write_json_lines(
            index.terms.select("term", "df"), output_dir, "completions"
        ),
    )
    return matches.join(descriptions, "url").select(
        "url", "rank", "score", "description"
    )


def completion_terms(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    typed: str | None = None,
) -> DataFrame:
    """Rank indexed terms by descending document frequency within each prefix of one, two and three characters.

    If `typed` is given, rank only the terms with that prefix.
    """
    terms = _get_vocabulary(spark, data_dir, index_dir)
    prefix = F.expr(
        "explode(transform(sequence(1, least(length(term), 3)), width -> left(term, width)))"
    )
    if typed is not None:
        terms = terms.filter(terms.term.startswith(typed.lower()))
        prefix = F.lit(typed.lower())
    return with_row_number(
        terms.select(prefix.alias("prefix"), "term", "df"),
        [F.desc("df"), "term"],
        per=["prefix"],
    )


def web_rank(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Rank all matching listings for every plain query."""
    scores = web.score_plain_queries(
        *_prepare_plain_queries(spark, data_dir, index_dir)
    )
    return web.rank_matches(scores, per="query_id").select(
        "query_id", "url", "rank", "score"
    )


def web_result_pages(
    spark: SparkSession, data_dir: str, index_dir: str | None = None, limit: int = 10
) -> DataFrame:
    """Return the first page of results for every plain query, with each result's stored name and description.

    Only the row groups containing these results are read from the index, which is built first if none is given.
    """
    if not index_dir:
        web_index_build(spark, data_dir, index_dir := resolve_output_dir(spark, None))
    first_page = web.get_first_page(
        *_prepare_plain_queries(spark, data_dir, index_dir), limit
    )
    return first_page.select("query_id", "rank", "url", "score", "name", "description")


def search_wildcard(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Expand every clause with a `*` wildcard to the indexed terms it matches."""
    terms = web.expand_wildcard_terms(
        read_table(spark, data_dir, "search_clauses"),
        _get_vocabulary(spark, data_dir, index_dir),
    )
    return terms.selectExpr("clause_id", "term AS matched_term", "search_id", "df")


def search_fuzzy(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Expand every fuzzy clause to the indexed terms within the allowed edit distance of its stem."""
    clauses = read_table(spark, data_dir, "search_clauses")
    terms = web.expand_fuzzy_terms(
        clauses, _get_vocabulary(spark, data_dir, index_dir), Analyzer("web")
    )
    return terms.selectExpr(
        "clause_id", "term AS matched_term", "search_id", "distance", "df"
    )


def search_presence(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Find the listings that satisfy each advanced search's required, optional and prohibited clauses."""
    matches = web.find_advanced_matches(
        _get_or_build_index(spark, data_dir, index_dir),
        read_table(spark, data_dir, "search_clauses"),
    )
    return matches.drop("score")


def search_boost(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Run the advanced searches and rank the matching listings by their boosted weights."""
    clauses = read_table(spark, data_dir, "search_clauses")
    matches = web.rank_advanced_matches(
        _get_or_build_index(spark, data_dir, index_dir), clauses, "name"
    )
    return matches.select("search_id", "url", "rank", "score", "name")


def _load_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return catalog.get_search_documents(
        read_table(spark, data_dir, "listings"), *columns
    )


def _get_or_build_index(
    spark: SparkSession, data_dir: str, index_dir: str | None
) -> TextIndex:
    if index_dir:
        return open_index(spark, f"{index_dir}/{INDEX_FOLDER}")
    return build_session_index(
        _load_documents(spark, data_dir, "name"),
        ["url"],
        Analyzer.load(spark, data_dir, "web"),
    )


def _prepare_plain_queries(
    spark: SparkSession, data_dir: str, index_dir: str | None
) -> tuple[TextIndex, QueryTerms]:
    """Return an index and the terms of the plain queries. An index built for this run contains only those terms."""
    stored_index = (
        _get_or_build_index(spark, data_dir, index_dir) if index_dir else None
    )
    analyzer = (
        stored_index.analyzer if stored_index else Analyzer.load(spark, data_dir, "web")
    )
    query_terms = web.extract_plain_query_terms(
        read_table(spark, data_dir, "keyword_queries"), analyzer
    )
    return (
        stored_index
        or build_session_index(
            _load_documents(spark, data_dir), ["url"], analyzer, query_terms.terms
        ),
        query_terms,
    )


def _get_vocabulary(
    spark: SparkSession, data_dir: str, index_dir: str | None
) -> DataFrame:
    if index_dir:
        return _get_or_build_index(spark, data_dir, index_dir).terms.select(
            "term", "df"
        )
    return build_vocabulary(
        _load_documents(spark, data_dir), Analyzer.load(spark, data_dir, "web")
    )
