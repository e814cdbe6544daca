"""Jobs that build, upsert, validate and export the catalog."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findaid.functions.lists import pattern_tags
from findaid.functions.urls import last_segment, pattern_url
from findaid.operators import catalog, reports
from findaid.operators.catalog import Finalizer, Provider
from findaid.operators.relational import first_per_key, union_by_name
from findaid.plans.publishing import publish_catalog, publish_listings
from findaid.search import web
from findaid.search.analyzer import Analyzer
from findaid.search.index import build_session_index
from findaid.search.keyword import SCORE_SORT_KEY
from findaid.session import run_concurrently
from findaid.sources.exports import read_json_lines, write_json_lines, write_table
from findaid.sources.responses import read_current_responses
from findaid.sources.store import Store, Table
from findaid.sources.tables import read_table
from findaid.sources.workspace import checkpoint, resolve_output_dir

CATALOG = Table("catalog")

_COMBINED = "provider row_id snapshot_date url name description stargazer_count like_count tags".split()


def unified_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the current listings of all providers into a common schema, without deduplicating."""
    return catalog.union_listings(
        checkpoint(read_current_responses(spark, data_dir, *catalog.LISTING_INPUT))
    )


def catalog_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and export a catalog with one row per URL from the raw responses of all providers.

    Writes the export, its schema, the host and tag reports, the malformed responses and the `listings` table to
    `target`, so it can be used as the data directory for report, search and model jobs.
    """
    return publish_catalog(
        read_table(spark, data_dir, "responses"), resolve_output_dir(spark, target)
    )


def catalog_handoff(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a new crawl to the `listings` table, then run the host and tag reports and the web search on it.

    The `job` column is `hosts`, `tags` or `search`. There is one `search` row per query, with its result count and
    top result.
    """
    listings = publish_listings(
        read_table(spark, data_dir, "responses"), resolve_output_dir(spark, target)
    )
    queries = read_table(spark, data_dir, "keyword_queries")
    analyzer = Analyzer.load(spark, data_dir, "web")
    query_terms = web.extract_plain_query_terms(queries, analyzer)
    scores = web.score_plain_queries(
        build_session_index(
            catalog.get_search_documents(listings), ["url"], analyzer, query_terms.terms
        ),
        query_terms,
    )
    top_results = queries.join(
        first_per_key(scores, ["query_id"], [SCORE_SORT_KEY, "url"], total="count(*)"),
        "query_id",
        "left",
    )
    job_results = [
        reports.count_hosts(listings).selectExpr(
            "'hosts' AS job", "host AS subject", "listing_rows AS total"
        ),
        reports.count_tags(listings).selectExpr(
            "'tags' AS job", "tag AS subject", "occurrences AS total"
        ),
        top_results.selectExpr(
            "'search' AS job",
            "string(query_id) AS subject",
            "total",
            "url AS best_url",
            "score AS best_score",
        ),
    ]
    return union_by_name(job_results).fillna(0, ["total"])


def catalog_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the current crawl into the stored catalog, seeded from `listings`, and return each row with its action.

    A crawl revisits most URLs, so the upsert rewrites the whole catalog and then switches readers to the new version.
    """
    store = Store(spark, f"{resolve_output_dir(spark, target)}/stored_catalog")
    if CATALOG not in store:
        with store.change() as transaction:
            transaction.replace(
                CATALOG,
                catalog.deduplicate_listings(
                    read_table(spark, data_dir, "listings"), *catalog.VALUES
                ),
            )
    crawled = catalog.build_crawled_catalog(unified_catalog(spark, data_dir))
    with store.change() as transaction:
        return transaction.replace(
            CATALOG, catalog.merge_catalogs(store.read(CATALOG), crawled)
        )


def catalog_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the first listing per URL as gzip JSON Lines with a schema file, then read it back and verify it."""
    output_dir = resolve_output_dir(spark, target)
    columns = [column for column in catalog.VALUES if column != "provider"]
    write_json_lines(
        catalog.deduplicate_listings(read_table(spark, data_dir, "listings"), *columns),
        output_dir,
        "catalog",
    )
    return read_json_lines(spark, output_dir, "catalog", verify=True)


def export_search_documents(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the URL and description of every searchable listing as JSON records, for a search page to load."""
    output_dir = resolve_output_dir(spark, target)
    write_json_lines(
        catalog.get_search_documents(read_table(spark, data_dir, "listings")),
        output_dir,
        "documents",
    )
    return read_json_lines(spark, output_dir, "documents")


def catalog_validate(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export valid listings as search documents and quarantine the rest with a rejection reason."""
    output_dir = resolve_output_dir(spark, target)
    listings = read_table(spark, data_dir, "listings")
    validated = checkpoint(catalog.validate_listings(listings))
    valid_count, quarantine, total_count = run_concurrently(
        spark,
        lambda: write_json_lines(
            validated.filter("reason IS NULL").select("url", "description"),
            output_dir,
            "documents",
        ),
        lambda: write_table(
            validated.filter("reason IS NOT NULL").drop("description"),
            output_dir,
            "quarantine",
        ),
        listings.count,
    )
    if valid_count + (invalid_count := quarantine.count()) != total_count:
        raise RuntimeError(
            f"{valid_count} passing and {invalid_count} failing rows don't add up to the {total_count} listings."
        )
    return quarantine


def combine_providers(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    providers: Mapping[str, Provider] | None = None,
    finalizers: Sequence[Finalizer] | None = None,
) -> DataFrame:
    """Union all provider tables by column name and pass the result to the finalizers.

    By default the providers are `snapshot_providers`, and the finalizers write the host and tag reports.
    """
    if finalizers is None:
        output_dir = resolve_output_dir(spark, target)
        finalizers = [
            lambda listings: write_table(
                reports.count_hosts(listings), output_dir, "reports/hosts"
            ),
            lambda listings: write_table(
                reports.get_top_tags(listings), output_dir, "reports/top_tags"
            ),
        ]
    sources = snapshot_providers(spark, data_dir) if providers is None else providers
    return catalog.combine_sources(sources, finalizers, leading_columns=_COMBINED)


def snapshot_providers(
    spark: SparkSession, data_dir: str, curated: DataFrame | None = None
) -> dict[str, Provider]:
    """Return a provider per snapshot table, plus one for curated listings that is skipped if there are none."""

    def read_repos() -> DataFrame:
        repos = read_table(spark, data_dir, "repo_snapshots").withColumn(
            "name", last_segment("url")
        )
        return repos.selectExpr(
            "row_id",
            "snapshot_date",
            "url",
            "name",
            "description",
            "stargazer_count",
            "topics AS tags",
        )

    def read_things() -> DataFrame:
        things = read_table(spark, data_dir, "thing_snapshots")
        return things.selectExpr(
            "row_id", "snapshot_date", "public_url AS url", "name", "like_count", "tags"
        )

    def read_patterns() -> DataFrame:
        return read_table(spark, data_dir, "pattern_snapshots").select(
            "row_id",
            "snapshot_date",
            pattern_url("permalink").alias("url"),
            "name",
            F.expr("notes AS description"),
            pattern_tags(
                "pattern_categories.name", "pattern_attributes.permalink"
            ).alias("tags"),
        )

    return {
        "repos": read_repos,
        "things": read_things,
        "patterns": read_patterns,
        "curated": lambda: curated,
    }
