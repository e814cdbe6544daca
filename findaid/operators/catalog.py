"""Build the catalog: listings from all providers in a common schema, keyed by public URL."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findaid.functions.urls import last_segment
from findaid.operators import providers
from findaid.operators.providers import ARRIVAL_ORDER
from findaid.operators.relational import first_per_key, lookup, union_by_name
from findaid.sources.endpoints import (
    PATTERN_DETAIL,
    PATTERN_SEARCH,
    REPO_SEARCH,
    THING_DETAIL,
)
from findaid.sources.responses import filter_by_provider
from findaid.sources.workspace import checkpoint

# The non-key columns of a listing.
VALUES = [
    "provider",
    "name",
    "description",
    "stargazer_count",
    "fork_count",
    "license",
    "tags",
]
STACK_ORDER = ["provider_rank", *ARRIVAL_ORDER]

# Fields that must be decoded in the current responses for `union_listings` and `extract_crawled_tags`, respectively.
LISTING_INPUT = (
    REPO_SEARCH.only(
        "url", "description", "stargazer_count", "fork_count", "license", "topics"
    ),
    THING_DETAIL.only(
        "thing_id", "public_url", "name", "description", "license", "tags"
    ),
    *providers.PATTERN_TABLE_INPUT,
)
TAG_INPUT = (
    REPO_SEARCH.only("topics"),
    THING_DETAIL.only("thing_id", "tags"),
    PATTERN_SEARCH.only("pattern_id"),
    PATTERN_DETAIL.only("pattern_id", "categories", "attributes"),
)

Provider = Callable[[], DataFrame | None]
Finalizer = Callable[[DataFrame], object]


def repo_listings(current: DataFrame) -> DataFrame:
    """Build repository listings, using the last URL segment as the name and topics as tags."""
    return (
        providers.extract_repo_nodes(current)
        .withColumn("name", last_segment("url"))
        .withColumnRenamed("topics", "tags")
    )


def thing_listings(current: DataFrame) -> DataFrame:
    """Build thing listings, using the public URL rather than the API URL."""
    return (
        providers.extract_thing_details(current)
        .withColumnRenamed("public_url", "url")
        .drop("thing_id")
    )


def pattern_listings(current: DataFrame) -> DataFrame:
    """Build pattern listings, using notes as the description."""
    return providers.build_pattern_table(current).selectExpr(
        *ARRIVAL_ORDER, "name", "url", "notes AS description", "tags"
    )


# Ordered by precedence: when several providers list the same URL, the first is kept.
LISTINGS = {
    "repos": repo_listings,
    "things": thing_listings,
    "patterns": pattern_listings,
}


def union_listings(current: DataFrame) -> DataFrame:
    """Union all providers' listings without deduplicating. The `STACK_ORDER` columns define row precedence."""
    combined = union_by_name(
        build_listings(filter_by_provider(current, name)).selectExpr(
            "*", f"'{name}' AS provider", f"{rank} AS provider_rank"
        )
        for rank, (name, build_listings) in enumerate(LISTINGS.items())
    )
    return combined.select(*STACK_ORDER, "url", *VALUES)


def to_listings_table(all_listings: DataFrame) -> DataFrame:
    """Convert `union_listings` output to the `listings` schema. `row_id` increases in `STACK_ORDER`, with gaps."""
    ordered = all_listings.repartitionByRange(*STACK_ORDER).sortWithinPartitions(
        *STACK_ORDER
    )
    return ordered.selectExpr(
        "monotonically_increasing_id() AS row_id", "provider", "url", *VALUES[1:]
    )


def build_crawled_catalog(all_listings: DataFrame) -> DataFrame:
    """Deduplicate `union_listings` output by URL, taking all values from the first row."""
    deduplicated = first_per_key(
        all_listings.filter("url IS NOT NULL"), ["url"], STACK_ORDER
    )
    return deduplicated.selectExpr("url", *VALUES)


def extract_crawled_tags(current: DataFrame) -> DataFrame:
    """Return only the `tags` column of `union_listings`, without requiring descriptions to be decoded."""
    topics = providers.extract_repo_nodes(current).selectExpr("topics AS tags")
    return union_by_name(
        [
            topics,
            providers.extract_thing_details(current),
            providers.enrich_pattern_hits(current),
        ]
    ).select("tags")


def deduplicate_listings(listings: DataFrame, *columns: str) -> DataFrame:
    """Return `url` and `columns` from the row with the lowest `row_id` per URL. Only those columns are shuffled."""
    projected = listings.filter("url IS NOT NULL").selectExpr(
        "url", "row_id AS _order", *columns
    )
    return first_per_key(projected, ["url"], ["_order"]).drop("_order")


def get_search_documents(listings: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated listings with a non-null description. Empty descriptions are kept."""
    return deduplicate_listings(listings, "description", *columns).filter(
        "description IS NOT NULL"
    )


def validate_listings(listings: DataFrame) -> DataFrame:
    """Label each row with the `reason` it is excluded from the search documents, or null if it is included.

    Duplicate rows also get the ID of the retained row and a `conflicts` flag for differing values. Rows are compared
    by hash, so only one side of the join carries the text columns.
    """
    hashed = listings.withColumn(
        "digest", F.expr(f"unhex(sha2(to_json(struct({', '.join(VALUES)})), 256))")
    )
    deduplicated = deduplicate_listings(
        hashed, "row_id AS first_row_id", "digest AS first_digest"
    )
    return lookup(hashed, deduplicated, ["url"]).selectExpr(
        "row_id",
        "provider",
        "url",
        """CASE WHEN url IS NULL THEN 'null_url' WHEN row_id > first_row_id THEN 'repeated_url'
                WHEN description IS NULL THEN 'null_description' END AS reason""",
        "IF(row_id > first_row_id, first_row_id, NULL) AS kept_row_id",
        "IF(row_id > first_row_id, digest != first_digest, NULL) AS conflicts",
        "description",
    )


def merge_catalogs(stored: DataFrame, crawled: DataFrame) -> DataFrame:
    """Upsert `crawled` into `stored` by URL, replacing entire rows and recording the `action` for each."""
    values_expr = f"struct({', '.join(VALUES)})"
    old = stored.selectExpr("url", f"{values_expr} AS old")
    new = crawled.selectExpr("url", f"{values_expr} AS new")
    action_expr = """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept'
                     WHEN old <=> new THEN 'unchanged' ELSE 'updated' END AS action"""
    merged = old.join(new, "url", "full").selectExpr(
        "url", action_expr, "coalesce(new, old) AS merged"
    )
    return merged.selectExpr("url", "action", "merged.*")


def combine_sources(
    sources: Mapping[str, Provider],
    finalizers: Sequence[Finalizer] = (),
    leading_columns: Sequence[str] = (),
) -> DataFrame:
    """Union user-supplied providers' DataFrames, tagged by provider name, and pass the result to each finalizer.

    Providers that return None are skipped. With multiple finalizers, the union is checkpointed so they all see the
    same rows. Any `leading_columns` present in the result are moved to the front.
    """
    source_dfs = {
        name: df for name, source in sources.items() if (df := source()) is not None
    }
    if not source_dfs:
        raise ValueError("No provider has returned a table.")
    combined = union_by_name(
        df.withColumn("provider", F.lit(name)) for name, df in source_dfs.items()
    )
    column_order = dict.fromkeys([*leading_columns, *combined.columns])
    combined = combined.select(
        [column for column in column_order if column in combined.columns]
    )
    if len(finalizers) > 1:
        combined = checkpoint(combined)
    for finalize in finalizers:
        finalize(combined)
    return combined
