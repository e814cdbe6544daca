"""Write a crawl's listings, catalog export and reports to its output directory."""

from pyspark.sql import DataFrame

from findaid.operators import catalog, reports
from findaid.session import run_concurrently
from findaid.sources.endpoints import ENDPOINTS, THING_SEARCH
from findaid.sources.exports import read_json_lines, write_json_lines, write_table
from findaid.sources.responses import (
    get_current_responses_with_errors,
    find_decode_errors,
)
from findaid.sources.workspace import checkpoint

# The catalog doesn't use thing searches, but they are included so their malformed responses are quarantined too.
PUBLISH_INPUT = (*catalog.LISTING_INPUT, THING_SEARCH.only("thing_id"))


def publish_listings(responses: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the `listings` table, so listing jobs can use `output_dir` as their data directory."""
    return _write_listings(
        _union_listings_and_write_broken(
            *get_current_responses_with_errors(responses, *PUBLISH_INPUT), output_dir
        ),
        output_dir,
    )


def publish_catalog(responses: DataFrame, output_dir: str) -> DataFrame:
    """Write the `publish_listings` output, reports and catalog (one row per URL), then read back the catalog."""
    return publish_decoded(
        *get_current_responses_with_errors(responses, *PUBLISH_INPUT), output_dir
    )


def publish_decoded(
    decoded_responses: DataFrame, errors: DataFrame, output_dir: str
) -> DataFrame:
    """Like `publish_catalog`, but takes `get_current_responses_with_errors` output covering at least `PUBLISH_INPUT`."""
    listings = _union_listings_and_write_broken(decoded_responses, errors, output_dir)
    run_concurrently(
        decoded_responses.sparkSession,
        lambda: write_json_lines(
            catalog.build_crawled_catalog(listings), output_dir, "catalog"
        ),
        lambda: _write_listings(listings, output_dir),
        lambda: write_table(reports.count_hosts(listings), output_dir, "reports/hosts"),
        lambda: write_table(
            reports.get_top_tags(listings), output_dir, "reports/top_tags"
        ),
    )
    return read_json_lines(decoded_responses.sparkSession, output_dir, "catalog")


def write_schema_mismatches(responses: DataFrame, output_dir: str) -> DataFrame:
    """Check every declared field of all usable responses and write schema mismatches to `broken/records`."""
    return write_table(
        find_decode_errors(responses, *ENDPOINTS)
        .filter("path IS NOT NULL")
        .drop("body"),
        output_dir,
        "broken/records",
    )


def _union_listings_and_write_broken(
    decoded_responses: DataFrame, errors: DataFrame, output_dir: str
) -> DataFrame:
    return run_concurrently(
        decoded_responses.sparkSession,
        lambda: checkpoint(catalog.union_listings(decoded_responses)),
        lambda: write_table(errors, output_dir, "broken/catalog"),
    )[0]


def _write_listings(listings: DataFrame, output_dir: str) -> DataFrame:
    return write_table(
        catalog.to_listings_table(listings), output_dir, "listings.parquet"
    )
