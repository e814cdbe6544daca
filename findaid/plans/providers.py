"""Jobs that build the provider tables from the latest usable response to each request."""

from pyspark.sql import DataFrame, SparkSession

from findaid.operators import providers
from findaid.operators.relational import last_per_key
from findaid.sources.endpoints import (
    PATTERN_DETAIL,
    PATTERN_SEARCH,
    REPO_SEARCH,
    THING_DETAIL,
    THING_SEARCH,
)
from findaid.sources.exports import write_table
from findaid.sources.responses import (
    get_current_responses_with_errors,
    read_current_responses,
)
from findaid.sources.tables import read_table
from findaid.sources.workspace import resolve_output_dir


def flatten_pattern_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the current pattern search pages into one row per hit, with its saved search and page number."""
    endpoint = PATTERN_SEARCH.only("pattern_id", "permalink", "name")
    return providers.extract_pattern_hits(
        read_current_responses(spark, data_dir, endpoint), "facet", "page"
    )


def flatten_pattern_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the current pattern detail responses, including patterns that no longer appear in any search."""
    endpoint = PATTERN_DETAIL.only(
        "pattern_id", "permalink", "name", "notes", "categories", "attributes"
    )
    return providers.extract_pattern_details(
        read_current_responses(spark, data_dir, endpoint)
    )


def flatten_thing_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the current thing search pages into hits with tag names and slugs, including hits without details."""
    endpoint = THING_SEARCH.only(
        "thing_id", "url", "public_url", "name", "like_count", "tags", "tag_slugs"
    )
    return providers.extract_thing_hits(
        read_current_responses(spark, data_dir, endpoint), "facet"
    )


def repo_compact(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Flatten the current repository search pages into one row per hit, quarantining malformed responses."""
    responses, errors = get_current_responses_with_errors(
        read_table(spark, data_dir, "responses"), *providers.REPO_TABLE_INPUT
    )
    write_table(errors, resolve_output_dir(spark, target), "broken/repos")
    return providers.build_repo_table(responses)


def pattern_compact(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Enrich each current pattern hit with its URL and its detail's notes and tags, quarantining malformed responses."""
    responses, errors = get_current_responses_with_errors(
        read_table(spark, data_dir, "responses"), *providers.PATTERN_TABLE_INPUT
    )
    write_table(errors, resolve_output_dir(spark, target), "broken/patterns")
    return providers.build_pattern_table(responses)


def thing_compact(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Enrich each current thing detail with its latest search hit's like count, quarantining malformed responses."""
    responses, errors = get_current_responses_with_errors(
        read_table(spark, data_dir, "responses"), *providers.THING_TABLE_INPUT
    )
    write_table(errors, resolve_output_dir(spark, target), "broken/things")
    return providers.build_thing_table(responses)


def thing_details_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each thing's instructions, print settings and other sections into one searchable text column."""
    return providers.build_section_texts(
        read_current_responses(spark, data_dir, *providers.SECTION_TEXT_INPUT)
    )


def thing_files_and_ancestors(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each thing's files and remix ancestors, without decoding its large display fields."""
    responses = read_current_responses(
        spark,
        data_dir,
        THING_DETAIL.only("thing_id", "public_url", "files", "ancestors"),
    )
    details = providers.extract_thing_details(responses).drop("pos")
    return write_table(
        details, resolve_output_dir(spark, target), "thing_files_and_ancestors"
    )


def repo_languages_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the programming languages from each repository's latest search hit as a non-null array."""
    nodes = providers.extract_repo_nodes(
        read_current_responses(
            spark, data_dir, REPO_SEARCH.only("repo_id", "url", "languages")
        )
    )
    latest_repos = last_per_key(
        nodes.filter("repo_id IS NOT NULL"), ["repo_id"], providers.ARRIVAL_ORDER
    )
    return write_table(
        latest_repos.drop(*providers.ARRIVAL_ORDER),
        resolve_output_dir(spark, target),
        "repo_languages",
    )
