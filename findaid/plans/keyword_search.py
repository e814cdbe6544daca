"""Search jobs for the keyword profile: accent folding, Porter stemming and top-10 results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findaid.functions.text import porter_stem
from findaid.operators import sketches
from findaid.operators.catalog import deduplicate_listings
from findaid.operators.relational import repartition_if_small
from findaid.plans.providers import thing_details_text
from findaid.search import keyword
from findaid.search.analyzer import Analyzer
from findaid.search.index import (
    QueryTerms,
    TextIndex,
    build_index,
    build_session_index,
    open_index,
    build_vocabulary,
)
from findaid.search.refresh import DailyIndex
from findaid.sources.snapshots import filter_by_snapshot_date
from findaid.sources.tables import read_table
from findaid.sources.workspace import resolve_output_dir

INDEX_FOLDER = "keyword_index"


def search_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the READMEs, repository descriptions and pattern notes from all snapshots into one corpus."""
    repos, patterns = (
        read_table(spark, data_dir, table)
        for table in ("repo_snapshots", "pattern_snapshots")
    )
    return keyword.build_snapshot_corpus(repos, patterns)


def keyword_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each listing's description with the keyword index's analyzer."""
    listings = read_table(spark, data_dir, "listings").select("row_id", "description")
    return (
        Analyzer.load(spark, data_dir)
        .with_tokens(listings, "description")
        .drop("description")
    )


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every token in the descriptions with its count and the stem under which it is indexed."""
    descriptions = repartition_if_small(
        read_table(spark, data_dir, "listings").select("description")
    )
    token_counts = (
        Analyzer.load(spark, data_dir)
        .each_token(descriptions, "description")
        .groupBy("token")
        .count()
    )
    return token_counts.select(
        "token", porter_stem("token").alias("stem"), F.expr("count AS occurrences")
    )


def approx_frequent_words(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find frequent README tokens as stop word candidates, without counting the full vocabulary."""
    readmes = repartition_if_small(
        read_table(spark, data_dir, "repo_snapshots").select("readme")
    )
    tokens = Analyzer.load(spark, data_dir).each_token(readmes, "readme")
    return sketches.find_frequent_items(tokens, "token", min_share).toDF(
        "token", "occurrences", "total_tokens"
    )


def snapshot_keyword_search(
    spark: SparkSession,
    data_dir: str,
    query: str = "hat",
    day: date | None = None,
    include_things: bool = False,
) -> DataFrame:
    """Search the latest snapshots, or those for `day`, and return the top 10 documents."""
    corpus = _load_daily_corpus(spark, data_dir, day, include_things)
    top_results = keyword.search_corpus_once(
        corpus, Analyzer.load(spark, data_dir), query
    )
    return top_results.selectExpr("rank", *keyword.CORPUS_KEYS, "description", "score")


def keyword_index_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and store an index of the latest snapshots for later queries, and return its postings."""
    index = _build_snapshot_index(spark, data_dir, target)
    return index.postings_with_df.selectExpr(
        "term", "field", "row_id", "tf", "dl", "df"
    )


def keyword_index_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the term and corpus statistics used for keyword scoring on the latest snapshots."""
    documents = repartition_if_small(
        _load_daily_corpus(spark, data_dir).select("description")
    )
    index = build_session_index(documents, [], Analyzer.load(spark, data_dir))
    return index.terms.select(
        "*",
        index.analyzer.idf(index.n_docs).alias("idf"),
        F.lit(index.n_docs).cast("long").alias("n_docs"),
        F.lit(index.avgdl).alias("avgdl"),
    )


def keyword_index_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update a stored README index to the latest snapshot in daily increments, and return its journal."""
    index = DailyIndex(
        spark,
        f"{resolve_output_dir(spark, target)}/readme_index",
        Analyzer.load(spark, data_dir),
        "readme",
    )
    index.catch_up(read_table(spark, data_dir, "repo_snapshots"))
    return index.journal()


def keyword_search_batch(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Return the top 10 listings for each keyword query from a single stored index.

    Uses the index in `index_dir` if set; otherwise builds one from the latest snapshots under `target`.
    """
    if index_dir:
        index = open_index(spark, f"{index_dir}/{INDEX_FOLDER}")
    else:
        index = _build_snapshot_index(spark, data_dir, target)
    top_results = keyword.get_top_listings(
        index, _load_saved_queries(spark, data_dir, index.analyzer)
    )
    return top_results.selectExpr("query_id", "rank", *keyword.CORPUS_KEYS, "score")


def keyword_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all matching documents in the latest snapshots for each keyword query, for ranking analysis."""
    analyzer = Analyzer.load(spark, data_dir)
    query_terms = _load_saved_queries(spark, data_dir, analyzer)
    index = build_session_index(
        repartition_if_small(_load_daily_corpus(spark, data_dir)),
        keyword.CORPUS_KEYS,
        analyzer,
        query_terms.terms,
    )
    return keyword.scores(index, query_terms)


def search_stored_index(
    spark: SparkSession, data_dir: str, query: str = "hat", limit: int = 10
) -> DataFrame:
    """Run one query against the index that `keyword_index_build` stored in `data_dir`, returning URLs and text."""
    return _search_stored_index(
        keyword.create_query_table(spark, query), data_dir, limit
    ).drop("query_id")


def stored_index_search(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Return the top 10 documents for each keyword query, using only a stored index.

    Uses the index in `index_dir` if set, in which case `data_dir` needs no snapshots; otherwise builds one in `target`.
    """
    if not index_dir:
        _build_snapshot_index(
            spark, data_dir, index_dir := resolve_output_dir(spark, target)
        )
    return _search_stored_index(
        read_table(spark, data_dir, "keyword_queries"), index_dir
    )


def document_keyword_search(
    spark: SparkSession,
    data_dir: str,
    query: str = "anea thble erwh",
    stop_words: str = "the and of to a in is",
) -> DataFrame:
    """Search the `documents` table in any language, with no stemming and custom space-separated stop words."""
    documents = repartition_if_small(
        read_table(spark, data_dir, "documents").withColumnRenamed(
            "text", "description"
        )
    )
    analyzer = Analyzer("keyword", stop_words.split(), stemming=False)
    query_terms = keyword.extract_query_terms(
        keyword.create_query_table(spark, query), analyzer
    )
    index = build_session_index(documents, ["doc_id"], analyzer, query_terms.terms)
    return keyword.get_top_documents(index, query_terms).select(
        "rank", "doc_id", "score"
    )


def thing_section_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 things for each keyword query, matching on their instructions and other sections."""
    sections = thing_details_text(spark, data_dir)
    documents = sections.selectExpr(
        "thing_id", "seq", "regexp_replace(details_text, '</?h2>', ' ') AS description"
    )
    analyzer = Analyzer.load(spark, data_dir)
    query_terms = _load_saved_queries(spark, data_dir, analyzer)
    index = build_session_index(
        documents, ["thing_id", "seq"], analyzer, query_terms.terms
    )
    return keyword.get_top_documents(index, query_terms).select(
        "query_id", "rank", "thing_id", "seq", "score"
    )


def search_tag_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most common tags across all matches of each keyword query, for faceted search."""
    listings = deduplicate_listings(
        read_table(spark, data_dir, "listings"), "description", "tags"
    )
    return keyword.compute_tag_facets(
        listings,
        Analyzer.load(spark, data_dir),
        read_table(spark, data_dir, "keyword_queries"),
    )


def query_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the query terms that appear in no listing, each with a suggested spelling correction."""
    analyzer = Analyzer.load(spark, data_dir)
    vocabulary = build_vocabulary(
        deduplicate_listings(read_table(spark, data_dir, "listings"), "description"),
        analyzer,
    )
    return keyword.find_unknown_terms(
        vocabulary, analyzer, read_table(spark, data_dir, "keyword_queries")
    )


def _search_stored_index(
    queries: DataFrame, index_dir: str, limit: int = 10
) -> DataFrame:
    index = open_index(queries.sparkSession, f"{index_dir}/{INDEX_FOLDER}")
    top_results = keyword.get_top_texts(
        index,
        index.documents,
        keyword.extract_query_terms(queries, index.analyzer),
        limit,
    )
    return top_results.select("query_id", "rank", *index.keys, "description", "score")


def _load_saved_queries(
    spark: SparkSession, data_dir: str, analyzer: Analyzer
) -> QueryTerms:
    return keyword.extract_query_terms(
        read_table(spark, data_dir, "keyword_queries"), analyzer
    )


def _load_daily_corpus(
    spark: SparkSession,
    data_dir: str,
    day: date | None = None,
    include_things: bool = False,
) -> DataFrame:
    tables = [
        "repo_snapshots",
        "pattern_snapshots",
        *(["thing_snapshots"] if include_things else []),
    ]
    return keyword.build_snapshot_corpus(
        *(
            filter_by_snapshot_date(read_table(spark, data_dir, table), day)
            for table in tables
        )
    )


def _build_snapshot_index(
    spark: SparkSession, data_dir: str, target: str | None
) -> TextIndex:
    path = f"{resolve_output_dir(spark, target)}/{INDEX_FOLDER}"
    return build_index(
        _load_daily_corpus(spark, data_dir),
        keyword.CORPUS_KEYS,
        Analyzer.load(spark, data_dir),
        path,
    )
