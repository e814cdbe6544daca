"""Corpus preprocessing pipeline: toxicity filtering, near-deduplication, secret redaction, mixing and tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory and `docs` is the previous stage's output.
Every stage except the last preserves its input columns. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findaid.llm import jobs
from findaid.llm.columns import unique_column_name
from findaid.llm.near_duplicates import drop_near_duplicates
from findaid.llm.secret_scan import redact_secrets
from findaid.llm.tables import read_corpus_table
from findaid.llm.unigram import encode_and_verify
from findaid.operators.relational import repartition_if_small
from findaid.sources.workspace import resolve_output_dir, short_lived_checkpoints


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that score as toxic. Null text is scored as empty text, and duplicate rows get the same result."""
    score_col = unique_column_name(docs, "score")
    docs = repartition_if_small(docs)
    scored = jobs.toxicity_model(docs, sf_dir).with_scores(docs, score_col)
    return scored.filter(F.col(score_col) < jobs.TOXIC_FROM).drop(score_col)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Rows with no words or a null id are not deduplicated."""
    return drop_near_duplicates(docs)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars` for redacted rows. No rows are dropped."""
    return redact_secrets(docs, length="n_chars" if "n_chars" in docs.columns else None)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in mixture order, each sampled zero, one or two times. Texts with no words do not contribute."""
    return jobs.standard_mix(docs).apply(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into `(doc_id, ids, n_tokens, round_trip)`. Null or empty text produces no token ids."""
    return encode_and_verify(docs, jobs.piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("secrets", blank_secrets),
    ("mixing", mix_sources),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on `documents`. Each stage's output is written as Parquet under `target` and read by the next."""
    output_dir = resolve_output_dir(spark, target)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with short_lived_checkpoints(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{output_dir}/{name}", mode="overwrite")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
