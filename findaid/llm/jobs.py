"""Jobs that run the corpus operators on a data directory."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from findaid.llm import exact_search, mixing
from findaid.llm.language_id import LanguageProfiles
from findaid.llm.main_text import with_main_text
from findaid.llm.near_duplicates import DedupConfig, near_duplicate_groups
from findaid.llm.neighbor_graph import TARGET_RECALL, NeighborGraph
from findaid.llm.periodic_runs import RunRule, with_runs
from findaid.llm.prefix_trie import PrefixTrie
from findaid.llm.quality import QualityModel
from findaid.llm.secret_scan import BASE_RULES, with_secret_spans
from findaid.llm.supervision import held_out
from findaid.llm.tables import read_corpus_table
from findaid.llm.text_encoder import TextEncoder
from findaid.llm.token_files import TokenFiles
from findaid.llm.toxicity import ToxicityModel
from findaid.llm.unigram import UnigramModel, encode_and_verify
from findaid.llm.vectors import filter_finite_vectors
from findaid.operators.relational import repartition_if_small
from findaid.sources import files
from findaid.sources.tables import table_path
from findaid.sources.workspace import resolve_output_dir

logger = logging.getLogger(__name__)

# Vocabulary files in the directory set by the TOKENIZER_DIR environment variable.
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Minimum scores for classifying a text as toxic or as high quality.
TOXIC_FROM, GOOD_FROM = 0.3, 0.5
# Each pair is (number of folds, fold held out from training).
TOXICITY_FOLDS = (4, 2)
QUALITY_FOLDS = (3, 1)
LANGUAGE_FOLDS = (5, 0)


def packed_token_ids(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Write the documents as bit-packed token files, and read back each document's offset, length and checksum."""
    encoder = TextEncoder.from_file(tokenizer or _vocabulary_file(WORD_TOKENIZER))
    docs = read_corpus_table(spark, data_dir, "documents")
    return TokenFiles.write(
        docs, encoder, end_id, f"{resolve_output_dir(spark, target)}/tokens"
    ).checksums()


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = with_main_text(
        repartition_if_small(
            read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
        )
    )
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def sentence_pieces(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids, and verify that they decode to the original text."""
    return encode_and_verify(_read_texts(spark, data_dir), piece_model(model))


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = TOXIC_FROM
) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels."""
    docs = _read_texts(spark, data_dir)
    return _to_predictions(
        toxicity_model(docs, data_dir).with_scores(docs), TOXICITY_FOLDS, threshold
    )


def duplicate_groups(
    spark: SparkSession, data_dir: str, percent: int = DedupConfig.percent
) -> DataFrame:
    """Assign every document to a near-duplicate group, and flag the one to keep in each group."""
    return near_duplicate_groups(
        _read_texts(spark, data_dir), DedupConfig(percent=percent)
    ).drop("n_rows")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights, and return the number of words allocated from each document."""
    allocations = standard_mix(
        repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
    ).taken()
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def highest_inner_products(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the exact top-k inner products for vectors whose id is a multiple of `query_every`.

    Components are first quantized in steps of 1/256.
    """
    vectors = exact_search.quantize(
        filter_finite_vectors(read_corpus_table(spark, data_dir, "embeddings")), 256
    )
    return exact_search.top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def nearest_neighbors(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    query_every: int = 50,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Find approximate nearest neighbors by cosine distance for vectors whose id is a multiple of `query_every`.

    The beam width is increased until the search reaches `recall` against brute force on a sample of those queries.
    """
    graph, queries = _graph_and_queries(spark, data_dir, query_every)
    return graph.search(queries, k, graph.sufficient_beam(queries, k, recall))


def neighbor_recall(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    query_every: int = 50,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Measure the graph search's recall@k for each query of `nearest_neighbors`."""
    graph, queries = _graph_and_queries(spark, data_dir, query_every)
    return graph.recall(queries, k, graph.sufficient_beam(queries, k, recall))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets detected in every document, with counts and a digest of the base rule matches."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return with_secret_spans(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = GOOD_FROM
) -> DataFrame:
    """Score every document for quality, holding out a third of the labels."""
    docs = _read_texts(spark, data_dir)
    model = QualityModel.fit(
        docs, _training_labels(spark, data_dir, "quality", QUALITY_FOLDS)
    )
    return _to_predictions(model.with_scores(docs), QUALITY_FOLDS, threshold)


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every distinct conversation prefix, with the number of conversations sharing it and the bytes saved."""
    return PrefixTrie.build(read_corpus_table(spark, data_dir, "conversations")).nodes


def repeated_runs(
    spark: SparkSession,
    data_dir: str,
    min_words: int = RunRule.min_words,
    min_repeats: int = RunRule.min_repeats,
) -> DataFrame:
    """Find runs of repeated words in every document, and return its text with the repeats removed."""
    return with_runs(
        _read_texts(spark, data_dir), RunRule(min_words, min_repeats)
    ).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a fifth of the labels."""
    docs = repartition_if_small(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    )
    profiles = LanguageProfiles.fit(docs.filter(~held_out(*LANGUAGE_FOLDS)))
    predicted = profiles.with_languages(docs.drop("lang"))
    return predicted.select(
        "doc_id", held_out(*LANGUAGE_FOLDS).alias("held_out"), "lang_pred", "score"
    )


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on `docs` using the labels in `data_dir`, excluding the held-out fold."""
    return ToxicityModel.fit(
        docs, _training_labels(docs.sparkSession, data_dir, "toxic", TOXICITY_FOLDS)
    )


def standard_mix(docs: DataFrame) -> mixing.Mix:
    """Plan a mix 1.5 times the corpus size, with round-robin source weights of 3, 1 and 2, and at most two passes."""
    return mixing.plan_mix(
        docs, mixing.round_robin_weights(3, 1, 2), share=1.5, max_passes=2
    )


def piece_model(path: str | None = None) -> UnigramModel:
    """Load the unigram model from `path`, defaulting to `PIECE_MODEL`."""
    return UnigramModel.from_file(path or _vocabulary_file(PIECE_MODEL))


def _vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _graph_and_queries(
    spark: SparkSession, data_dir: str, query_every: int
) -> tuple[NeighborGraph, DataFrame]:
    vectors = filter_finite_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    return NeighborGraph.build(vectors), vectors.filter(
        F.col("vec_id") % query_every == 0
    )


def _training_labels(
    spark: SparkSession, data_dir: str, column: str, folds: tuple[int, int]
) -> DataFrame:
    if not files.exists(spark, table_path(data_dir, "labels")):
        logger.warning("%s has no labels to learn from", data_dir)
        return spark.range(0).selectExpr("id AS doc_id", "0 AS label")
    labels = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", F.col(column).alias("label")
    )
    return labels.filter(~held_out(*folds))


def _to_predictions(
    scored: DataFrame, folds: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        held_out(*folds).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
