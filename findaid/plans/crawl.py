"""Jobs that plan a crawl, send its requests and audit its coverage."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findaid.operators import audits, catalog, frontier, providers
from findaid.operators.frontier import THINGS_PER_PAGE
from findaid.operators.moving_frontier import IncrementalFrontier
from findaid.operators.ordering import with_row_number
from findaid.operators.relational import concat_lists, lookup, union_by_name
from findaid.plans.publishing import PUBLISH_INPUT, publish_decoded
from findaid.session import run_concurrently
from findaid.sources import fetcher, files, recordings
from findaid.sources.endpoints import (
    PATTERN_SEARCH,
    REPO_SEARCH,
    THING_SEARCH,
    Endpoint,
    merge_endpoint_columns,
)
from findaid.sources.exports import write_table
from findaid.sources.responses import (
    REQUEST_KEY_COLUMNS,
    find_other_kind_responses,
    get_current_responses_with_errors,
    get_current_responses,
    decode_responses_with_errors,
    decode_usable_pages,
    select_endpoint_pages,
    read_current_responses,
    usable,
    without_copies,
)
from findaid.sources.tables import read_table, table_path
from findaid.sources.workspace import (
    AppendOnlyCheckpoint,
    checkpoint,
    resolve_output_dir,
    short_lived_checkpoints,
)

logger = logging.getLogger(__name__)


def first_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL and key of the first request for each saved search."""
    return frontier.plan_first_pages(read_table(spark, data_dir, "crawl_facets"))


def pattern_page_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages after the first for each pattern search, flagging those already fetched."""
    responses = checkpoint(
        read_current_responses(spark, data_dir, PATTERN_SEARCH.only("pattern_id"))
    )
    return _with_landed_flag(
        frontier.plan_remaining_pattern_pages(responses),
        responses,
        data_dir,
        PATTERN_SEARCH,
    )


def thing_page_fanout(
    spark: SparkSession, data_dir: str, per_page: int = THINGS_PER_PAGE
) -> DataFrame:
    """List all pages of each thing search, flagging those already fetched."""
    responses = checkpoint(
        read_current_responses(spark, data_dir, THING_SEARCH.only("thing_id"))
    )
    pages = frontier.plan_thing_pages(
        read_table(spark, data_dir, "crawl_facets"), responses, per_page
    )
    return _with_landed_flag(pages, responses, data_dir, THING_SEARCH)


def repo_cursor_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next pagination cursors for unfinished repository searches."""
    responses = read_current_responses(spark, data_dir, REPO_SEARCH.only("repo_id"))
    return frontier.get_next_cursors(
        read_table(spark, data_dir, "crawl_facets"), responses
    ).drop("base_url")


def pattern_first_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate search hits by pattern, keeping the first in discovery order."""
    columns = ["pattern_id", "permalink", "name"]
    hits = frontier.get_first_pattern_hits(
        read_current_responses(spark, data_dir, PATTERN_SEARCH.only(*columns))
    )
    return hits.selectExpr(*columns, "facet", "page", "seq", "pos", "hits")


def pattern_batch_members(
    spark: SparkSession, data_dir: str, batch_size: int = 20
) -> DataFrame:
    """Deduplicate patterns by permalink, number them in discovery order and assign them to detail batches."""
    responses = read_current_responses(
        spark, data_dir, PATTERN_SEARCH.only("pattern_id", "permalink")
    )
    hits = frontier.get_first_pattern_hits(responses, "permalink").select(
        "permalink", "pattern_id", *frontier.DISCOVERY_ORDER
    )
    return frontier.assign_batches(hits, frontier.DISCOVERY_ORDER, batch_size).drop(
        *frontier.DISCOVERY_ORDER
    )


def pattern_detail_batches(
    spark: SparkSession, data_dir: str, batch_size: int = 20
) -> DataFrame:
    """Build one detail request per batch from `pattern_batch_members`."""
    return frontier.build_detail_requests(
        pattern_batch_members(spark, data_dir, batch_size)
    )


def pattern_first_batches(
    spark: SparkSession, data_dir: str, batch_size: int = 50, budget: int = 3
) -> DataFrame:
    """Build up to `budget` detail requests for the earliest discovered patterns, keeping only full batches."""
    hits = frontier.get_first_pattern_hits(
        read_current_responses(spark, data_dir, PATTERN_SEARCH.only("pattern_id"))
    )
    requests = frontier.build_detail_requests(
        frontier.assign_batches(hits, frontier.DISCOVERY_ORDER, batch_size, budget)
    )
    return requests.filter(requests.id_count == batch_size).drop("id_count")


def pending_thing_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find things that appear in search results but whose details have not been fetched."""
    return frontier.plan_missing_thing_details(
        read_current_responses(spark, data_dir, *frontier.THING_INPUT)
    )


def crawl_resume_plan(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    per_page: int = THINGS_PER_PAGE,
) -> DataFrame:
    """Write the pending requests of an interrupted crawl, partitioned by provider and without credentials."""
    pending = _get_pending_requests(
        read_table(spark, data_dir, "responses"), data_dir, per_page
    )
    return write_table(
        pending, resolve_output_dir(spark, target), "requests", "provider"
    ).select(*REQUEST_KEY_COLUMNS, "stage")


def fetch_pending_requests(
    spark: SparkSession,
    data_dir: str,
    connect: Callable[[], fetcher.Client] | None = None,
    policies: Mapping[str, fetcher.RateLimitPolicy] | None = None,
    log_dir: str | None = None,
    per_page: int = THINGS_PER_PAGE,
) -> DataFrame:
    """Run one crawl round: send the pending requests, append the responses to the log and return them.

    If `log_dir` is set, responses are appended to a continuation log there. If `connect` is omitted, responses are
    replayed from the recordings in `data_dir` and are not appended to that directory's own log.
    """
    log_dir = log_dir or (data_dir if connect else resolve_output_dir(spark, None))
    log = _read_full_log(spark, data_dir, log_dir)
    connection = _create_connection(spark, data_dir, connect, policies)
    last_seq = _last_seq(log)
    fetcher.fetch_into_log(
        _get_pending_requests(log, data_dir, per_page),
        connection,
        table_path(log_dir, "responses"),
        last_seq,
    )
    return _read_full_log(spark, data_dir, log_dir).filter(F.col("seq") > last_seq)


def crawl_to_catalog(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    connect: Callable[[], fetcher.Client] | None = None,
    policies: Mapping[str, fetcher.RateLimitPolicy] | None = None,
    per_page: int = THINGS_PER_PAGE,
) -> DataFrame:
    """Crawl until the frontier is empty, build the catalog, and return the added and updated rows.

    Attempts are appended to a continuation log in `target`, so an interrupted run can resume. Each request is sent in
    only one round per run; requests that never succeed are written to `unanswered`. If `connect` is omitted,
    responses are replayed from the recordings in `data_dir`.

    Each body is decoded once for both planning and publishing. Each round is planned from the previous one's responses.
    """
    output_dir = resolve_output_dir(spark, target)
    log = _read_full_log(spark, data_dir, output_dir)
    endpoints = merge_endpoint_columns(*frontier.PLAN_INPUT, *PUBLISH_INPUT)
    connection = _create_connection(spark, data_dir, connect, policies)
    last_seq = _last_seq(log)
    is_resumed = _has_log_continuation(spark, data_dir, output_dir)
    baseline_seq = (
        _last_seq(read_table(spark, data_dir, "responses")) if is_resumed else last_seq
    )
    responses, errors = get_current_responses_with_errors(log, *endpoints)
    baseline_responses = responses.filter(F.col("seq") <= baseline_seq)
    crawl_frontier = IncrementalFrontier(
        read_table(spark, data_dir, "crawl_facets"), responses, per_page
    )
    new_responses = AppendOnlyCheckpoint(responses.limit(0))
    all_errors = AppendOnlyCheckpoint(errors)
    while True:
        with short_lived_checkpoints(spark):
            previous_seq = last_seq
            last_seq = fetcher.fetch_into_log(
                crawl_frontier.requests,
                connection,
                table_path(output_dir, "responses"),
                previous_seq,
            )
            if last_seq == previous_seq:
                break
            logger.info(
                "A round of the crawl made %d attempts", last_seq - previous_seq
            )
            attempts = read_table(spark, output_dir, "responses").filter(
                F.col("seq") > previous_seq
            )
            # Retries stop at the first usable response, so each usable response is the latest for its request.
            round_responses, round_errors = decode_responses_with_errors(
                attempts, *endpoints
            )
            tasks = (
                partial(crawl_frontier.advance, round_responses),
                partial(new_responses.append, round_responses),
                partial(all_errors.append, round_errors),
            )
            run_concurrently(spark, *tasks)

    responses = responses.unionByName(new_responses.rows)
    get_pending = partial(
        frontier.pending_requests,
        read_table(spark, data_dir, "crawl_facets"),
        responses,
        per_page,
    )
    new_catalog, _ = run_concurrently(
        spark,
        lambda: publish_decoded(responses, all_errors.rows, output_dir),
        lambda: write_table(
            get_pending(crawl_frontier.undetailed), output_dir, "unanswered"
        ),
    )
    baseline_catalog = catalog.build_crawled_catalog(
        catalog.union_listings(baseline_responses)
    )
    changes = catalog.merge_catalogs(baseline_catalog, new_catalog).filter(
        "action != 'kept'"
    )
    return changes.selectExpr(
        "url", "IF(action = 'inserted', 'added', action) AS change", *catalog.VALUES
    )


def failed_request_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List requests whose latest attempt failed, when the failures began, and whether an older response is usable."""
    return audits.find_failure_streaks(read_table(spark, data_dir, "responses"))


def facet_hit_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the result IDs of each saved search into an ordered array.

    Each array must fit in one row; `facet_hits` returns the same IDs as numbered rows for searches of any size.
    """
    facets = read_table(spark, data_dir, "crawl_facets").select("facet", "provider")
    pages = _read_search_results(spark, data_dir).selectExpr(
        "*", "array_compact(records.item_id) AS item_ids"
    )
    ids_by_facet = concat_lists(
        pages.filter("size(item_ids) > 0"), facets.columns, "seq", "item_ids"
    )
    return facets.join(ids_by_facet, facets.columns, "left")


def facet_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result IDs of each saved search as rows, numbered from 1 in arrival order."""
    facets = read_table(spark, data_dir, "crawl_facets").select("facet", "provider")
    hits = providers.extract_search_items(
        lookup(_read_search_results(spark, data_dir), facets, facets.columns, "inner"),
        "facet",
    )
    return with_row_number(
        hits, providers.ARRIVAL_ORDER, per=["facet"], name="place"
    ).select("facet", "provider", "place", "item_id")


def facet_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each saved search's coverage of its reported total, and the results unique to that search."""
    return audits.compute_search_coverage(
        read_table(spark, data_dir, "crawl_facets"),
        _read_search_results(spark, data_dir),
    )


def repo_url_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repositories whose URL changed, which would be duplicated in a catalog keyed by URL."""
    pages = decode_usable_pages(
        read_table(spark, data_dir, "responses"), REPO_SEARCH.only("repo_id", "url")
    )
    return audits.find_url_changes(without_copies(pages))


def cursor_chain_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each repository search's stored pages by following its cursors; pages after a gap stay unnumbered."""
    return audits.assign_page_numbers(
        select_endpoint_pages(
            read_current_responses(spark, data_dir, REPO_SEARCH.only("repo_id")),
            REPO_SEARCH,
        )
    )


def _read_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return providers.normalize_search_results(
        read_current_responses(spark, data_dir, *providers.SEARCH_RESULT_INPUT)
    )


def _with_landed_flag(
    requests: DataFrame, responses: DataFrame, data_dir: str, endpoint: Endpoint
) -> DataFrame:
    request_keys = requests.select(
        F.lit(endpoint.provider).alias("provider"), "request_key"
    )
    other_responses = find_other_kind_responses(
        read_table(requests.sparkSession, data_dir, "responses"), request_keys, endpoint
    )
    fetched = union_by_name(
        df.select("request_key", "seq") for df in (responses, usable(other_responses))
    )
    return frontier.with_landed_flag(requests, fetched)


def _get_pending_requests(log: DataFrame, data_dir: str, per_page: int) -> DataFrame:
    responses = checkpoint(get_current_responses(log, *frontier.PLAN_INPUT))
    return frontier.pending_requests(
        read_table(log.sparkSession, data_dir, "crawl_facets"), responses, per_page
    )


def _read_full_log(spark: SparkSession, data_dir: str, log_dir: str) -> DataFrame:
    """Read the response log in `data_dir`, unioned with the continuation log in `log_dir` if one exists."""
    log = read_table(spark, data_dir, "responses")
    has_continuation = _has_log_continuation(spark, data_dir, log_dir)
    return (
        log.unionByName(read_table(spark, log_dir, "responses"))
        if has_continuation
        else log
    )


def _has_log_continuation(spark: SparkSession, data_dir: str, log_dir: str) -> bool:
    path = table_path(log_dir, "responses")
    return path != table_path(data_dir, "responses") and files.exists(spark, path)


def _last_seq(log: DataFrame) -> int:
    return log.selectExpr("coalesce(max(seq), 0)").first()[0]


def _create_connection(
    spark: SparkSession,
    data_dir: str,
    connect: Callable[[], fetcher.Client] | None,
    policies: Mapping[str, fetcher.RateLimitPolicy] | None,
) -> fetcher.Connection:
    return (
        fetcher.Connection(connect, policies or {})
        if connect
        else recordings.create_replay_connection(spark, data_dir)
    )
