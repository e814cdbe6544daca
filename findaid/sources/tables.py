"""Input table schemas and readers. Each table is a file or (partitioned) directory at `<data_dir>/<name>.parquet`."""

import logging

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from findaid.sources import files

logger = logging.getLogger(__name__)

SCHEMAS = {
    "responses": """
        seq BIGINT, provider STRING, kind STRING, request_key STRING, url STRING, facet STRING, after_cursor STRING,
        status_code INT, fetched_at TIMESTAMP, body STRING""",
    "crawl_facets": """
        facet STRING, provider STRING, base_url STRING, params ARRAY<STRUCT<name STRING, value STRING>>,
        max_pages INT""",
    "listings": """
        row_id BIGINT, provider STRING, url STRING, name STRING, description STRING, stargazer_count BIGINT,
        fork_count BIGINT, license STRING, tags ARRAY<STRING>""",
    "repo_snapshots": """
        row_id BIGINT, snapshot_date DATE, url STRING, description STRING, readme STRING, stargazer_count BIGINT,
        fork_count BIGINT, issues BIGINT, pull_requests BIGINT, updated_at TIMESTAMP,
        funding_links ARRAY<STRUCT<platform STRING, url STRING>>, topics ARRAY<STRING>""",
    "pattern_snapshots": """
        row_id BIGINT, snapshot_date DATE, pattern_id BIGINT, permalink STRING, name STRING, notes STRING,
        pattern_categories ARRAY<STRUCT<name STRING>>, pattern_attributes ARRAY<STRUCT<permalink STRING>>""",
    "thing_snapshots": """
        row_id BIGINT, snapshot_date DATE, thing_id BIGINT, url STRING, public_url STRING, name STRING,
        like_count BIGINT, tags ARRAY<STRING>""",
    "listing_labels": "label_id BIGINT, url STRING, is_assistive BOOLEAN, holdout BOOLEAN",
    "keyword_queries": "query_id BIGINT, query_text STRING",
    "search_clauses": "clause_id BIGINT, search_id BIGINT, term STRING, presence STRING, boost DOUBLE, edits INT",
    "stop_words": "word STRING",
    "recorded_answers": "answer_id BIGINT, provider STRING, request_key STRING, status_code INT, body STRING",
    "recorded_patterns": "pattern_id BIGINT, record STRING",
    "documents": "doc_id BIGINT, text STRING",
}

MAX_STOP_WORDS = 50_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name` under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Columns missing from a file are read as null."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stop_words(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """Read the stop words in `data_dir`, falling back to Spark's English list if the table doesn't exist.

    The list is shipped to every task and stored with every index, so its size is capped.
    """
    if not files.exists(spark, table_path(data_dir, "stop_words")):
        logger.info("%s has no stop words; using Spark's English list", data_dir)
        return tuple(sorted(StopWordsRemover.loadDefaultStopWords("english")))
    words = read_table(spark, data_dir, "stop_words").take(MAX_STOP_WORDS + 1)
    if len(words) > MAX_STOP_WORDS:
        raise ValueError(f"A stop list can hold at most {MAX_STOP_WORDS} words.")
    return tuple(sorted({row.word for row in words if row.word is not None}))
