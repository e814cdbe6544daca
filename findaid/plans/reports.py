"""Summary reports on the catalog."""

from pyspark.sql import DataFrame, SparkSession

from findaid.operators import reports
from findaid.operators.catalog import (
    TAG_INPUT,
    extract_crawled_tags,
    deduplicate_listings,
)
from findaid.operators.providers import extract_repo_nodes
from findaid.sources.endpoints import REPO_SEARCH
from findaid.sources.responses import read_current_responses
from findaid.sources.tables import read_table
from findaid.sources.workspace import checkpoint


def host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per URL host, including duplicates, to show the catalog's sources."""
    return reports.count_hosts(read_table(spark, data_dir, "listings"))


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each tag's occurrences, case-insensitively, and the providers that use it."""
    return reports.count_tags(read_table(spark, data_dir, "listings"))


def top_tags(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Rank the most frequent tags in the current crawl, reading directly from its responses."""
    return reports.get_top_tags(
        extract_crawled_tags(
            checkpoint(read_current_responses(spark, data_dir, *TAG_INPUT))
        ),
        limit,
    )


def topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topics of crawled repositories to suggest further searches."""
    return reports.count_topics(
        extract_repo_nodes(
            read_current_responses(
                spark, data_dir, REPO_SEARCH.only("repo_id", "topics")
            )
        )
    )


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tag pairs that co-occur in at least two listings and compute their lift."""
    return reports.compute_tag_affinities(
        deduplicate_listings(read_table(spark, data_dir, "listings"), "tags")
    )


def license_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each provider's deduplicated listings by license, using `(none)` for a missing license."""
    listings = read_table(spark, data_dir, "listings")
    return reports.compute_license_shares(
        deduplicate_listings(listings, "provider", "license", "stargazer_count")
    )
