"""Input tables for the corpus jobs. Each is stored at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from findaid.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with all of its columns, including any not listed in `SCHEMAS`."""
    return spark.read.parquet(table_path(data_dir, name))
