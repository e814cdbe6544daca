"""Machine learning jobs for catalog discovery: similarity, classification, tagging and clustering."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findaid.functions.lists import tag_set
from findaid.learning import classifier, themes, vectors
from findaid.learning.neighbors import top_k_neighbors, nearest_neighbors
from findaid.learning.tagging import TagModel, with_words
from findaid.operators.catalog import deduplicate_listings
from findaid.search.analyzer import Analyzer
from findaid.search.index import TextIndex, build_session_index
from findaid.session import run_concurrently
from findaid.sources import files
from findaid.sources.exports import write_table
from findaid.sources.tables import read_table
from findaid.sources.workspace import checkpoint, resolve_output_dir

logger = logging.getLogger(__name__)


def related_listings(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Find each listing's nearest neighbors by cosine similarity of their TF-IDF description vectors."""
    neighbors = nearest_neighbors(
        vectors.listing_vectors(_build_description_index(spark, data_dir)), limit
    )
    return neighbors.withColumnsRenamed({"id": "url", "neighbor": "related_url"})


def related_terms(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Find terms that occur in similar contexts, for query expansion. Duplicate descriptions count once."""
    descriptions = (
        deduplicate_listings(read_table(spark, data_dir, "listings"), "description")
        .select("description")
        .distinct()
    )
    tokens = Analyzer.load(spark, data_dir).with_tokens(descriptions, "description")
    neighbors = top_k_neighbors(vectors.word_vectors(tokens), limit)
    return neighbors.withColumnsRenamed({"id": "term", "neighbor": "related_term"})


def assistive_classifier(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train a classifier on curator labels to identify assistive listings, and score the whole catalog.

    The model and its test set metrics are saved under `target`.
    """
    folder = f"{resolve_output_dir(spark, target)}/assistive_classifier"
    listings = deduplicate_listings(
        read_table(spark, data_dir, "listings"), "name", "description", "tags"
    )
    labeled = classifier.with_latest_labels(
        classifier.with_feature_tokens(listings),
        read_table(spark, data_dir, "listing_labels"),
    )
    examples = checkpoint(labeled.select("url", "subset", "label", "clues"))
    classifier.train(examples.filter("subset = 'train'")).write().overwrite().save(
        f"{folder}/model"
    )
    # Score with the saved model, as later runs do. This also avoids serializing the training summary into tasks.
    scored = classifier.score(PipelineModel.load(f"{folder}/model"), examples).drop(
        "clues"
    )
    _write_quality_report(
        spark, folder, classifier.quality(scored.filter("subset = 'test'"))
    )
    return scored


def tag_suggestions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Suggest three tags for each untagged listing and each listing in the held-out test set.

    The model and its evaluation metrics are saved under `target`.
    """
    folder = f"{resolve_output_dir(spark, target)}/tag_suggestions"
    listings = deduplicate_listings(
        read_table(spark, data_dir, "listings"), "name", "description", "tags"
    )
    held_out = (
        read_table(spark, data_dir, "listing_labels")
        .filter("holdout")
        .select("url", "holdout")
        .distinct()
    )
    subset_expr = "CASE WHEN size(tags) = 0 THEN 'untagged' WHEN holdout THEN 'test' ELSE 'train' END AS subset"
    tokenized = (
        with_words(listings)
        .withColumn("tags", tag_set("tags"))
        .join(held_out, "url", "left")
    )
    examples = checkpoint(tokenized.selectExpr("url", "words", "tags", subset_expr))

    model = TagModel.train(examples.filter("subset = 'train'"), f"{folder}/model")
    inference_set = examples.filter("subset != 'train'")
    suggestions = checkpoint(
        model.suggest(inference_set).join(inference_set.select("url", "subset"), "url")
    )
    _write_quality_report(
        spark, folder, model.quality(suggestions, examples.filter("subset = 'test'"))
    )
    return suggestions.select("url", "rank", "subset", "tag")


def listing_themes(
    spark: SparkSession, data_dir: str, target: str | None = None, count: int = 12
) -> DataFrame:
    """Cluster the listings into themes based on their descriptions.

    The model and each theme's ten highest-weighted terms are saved under `target`.
    """
    folder = f"{resolve_output_dir(spark, target)}/listing_themes"
    assignments, centroids = themes.train(
        vectors.tfidf_weights(_build_description_index(spark, data_dir)), count
    )
    assignments, *_ = run_concurrently(
        spark,
        lambda: checkpoint(assignments),
        lambda: write_table(centroids, folder, "model"),
        lambda: write_table(themes.top_terms(centroids), folder, "terms"),
    )
    # Small enough to broadcast: one row per theme.
    theme_sizes = F.broadcast(
        assignments.groupBy("theme").agg(F.expr("count(*) AS theme_size"))
    )
    return assignments.join(theme_sizes, "theme").select("url", "theme", "theme_size")


def _build_description_index(spark: SparkSession, data_dir: str) -> TextIndex:
    listings = deduplicate_listings(
        read_table(spark, data_dir, "listings"), "description"
    )
    return build_session_index(listings, ["url"], Analyzer.load(spark, data_dir))


def _write_quality_report(
    spark: SparkSession, folder: str, quality: dict[str, float | None]
) -> None:
    logger.info("Held-out quality of %s: %s", folder, quality)
    files.write_json(spark, f"{folder}/quality.json", quality)
