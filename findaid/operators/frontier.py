"""Plan the crawl frontier: the requests to fetch next, given the saved searches and current responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findaid.functions.urls import (
    pattern_details_url,
    strip_query,
    with_query,
    strip_credentials,
)
from findaid.operators.ordering import Order, with_row_number, top_k
from findaid.operators.providers import (
    ARRIVAL_ORDER,
    extract_pattern_details,
    extract_pattern_hits,
    extract_thing_hits,
)
from findaid.operators.relational import (
    explode_range,
    first_per_key,
    lookup,
    union_by_name,
)
from findaid.sources.endpoints import (
    PATTERN_DETAIL,
    PATTERN_SEARCH,
    REPO_SEARCH,
    THING_DETAIL,
    THING_SEARCH,
)
from findaid.sources.responses import (
    REQUEST_KEY_COLUMNS,
    filter_by_provider,
    select_endpoint_pages,
)

THINGS_PER_PAGE = 30
DEFAULT_REPO_PAGES = 20
PATTERNS_PER_REQUEST = 50

# The order in which the crawler discovers pattern hits: all first pages are requested before any later page.
DISCOVERY_ORDER = ["later_page", *ARRIVAL_ORDER]

# Fields that must be decoded in the current responses.
THING_INPUT = (THING_SEARCH.only("thing_id", "url"), THING_DETAIL.only("thing_id"))
PLAN_INPUT = (
    REPO_SEARCH.only("repo_id"),
    PATTERN_SEARCH.only("pattern_id"),
    PATTERN_DETAIL.only("pattern_id"),
    *THING_INPUT,
)


def plan_first_pages(facets: DataFrame) -> DataFrame:
    """Plan each saved search's first request. Repository searches share a URL and are keyed by facet and cursor."""
    requests = facets.select(
        "facet", "provider", with_query("base_url", "params").alias("url")
    )
    return requests.selectExpr(
        "*", "IF(provider = 'repos', concat(facet, '-None'), url) AS request_key"
    )


def plan_remaining_pattern_pages(current: DataFrame) -> DataFrame:
    """Plan requests from page 2 onward for each pattern search, using the page count from its first page."""
    first_pages = (
        select_endpoint_pages(current, PATTERN_SEARCH)
        .filter("page = 1")
        .select("seq", "facet", "request_key", "page_count")
    )
    return explode_range(first_pages, "2", "page_count", "page").selectExpr(
        "seq AS first_seq",
        "page",
        "facet",
        "concat(request_key, '&page=', page) AS request_key",
    )


def plan_thing_pages(
    facets: DataFrame,
    current: DataFrame,
    per_page: int = THINGS_PER_PAGE,
    answered_only: bool = False,
) -> DataFrame:
    """Plan all pages of each thing search, using `max_pages` if set, or else the total reported on its first page.

    With `answered_only=True`, include only searches whose first page is in `current`.
    """

    def build_request_key_expr(page_expr: str) -> str:
        return f"concat(base_url, '?per_page={per_page}&page=', {page_expr}, '&type=thing') AS request_key"

    searches = facets.filter("provider = 'things'").selectExpr(
        "facet", "base_url", "max_pages", build_request_key_expr("1")
    )
    totals = select_endpoint_pages(current, THING_SEARCH).select(
        "request_key", "reported"
    )
    searches_with_totals = lookup(
        searches, totals, ["request_key"], "inner" if answered_only else "left"
    )
    last_page = f"coalesce(max_pages, greatest(reported, 0) div {per_page} + 1)"
    return explode_range(searches_with_totals, "1", last_page, "page").selectExpr(
        "facet", "page", build_request_key_expr("page")
    )


def with_landed_flag(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Flag requests as `landed` if they appear in `responses`, which must be a single provider's usable responses."""
    joined = lookup(
        requests,
        responses.groupBy("request_key").agg(F.expr("max(seq) AS answer")),
        ["request_key"],
    )
    return joined.selectExpr(*requests.columns, "answer IS NOT NULL AS landed")


def get_next_cursors(
    facets: DataFrame, current: DataFrame, default_limit: int = DEFAULT_REPO_PAGES
) -> DataFrame:
    """Return pagination cursors that have not been followed yet, for repository searches below their page limit."""
    return find_unfollowed_cursors(
        facets, select_endpoint_pages(current, REPO_SEARCH), default_limit
    )


def find_unfollowed_cursors(
    facets: DataFrame, pages: DataFrame, default_limit: int = DEFAULT_REPO_PAGES
) -> DataFrame:
    """Like `get_next_cursors`, but takes all pages `(facet, after_cursor, next_cursor)` of the searches to check."""
    pages = pages.filter("facet IS NOT NULL")
    searches_below_limit = (
        pages.groupBy("facet")
        .agg(F.expr("count(*) AS pages_landed"))
        .join(facets.select("facet", "base_url", "max_pages"), "facet", "left")
        .filter(f"pages_landed < coalesce(max_pages, {default_limit})")
    )
    unpivot_expr = (
        "stack(2, next_cursor, false, after_cursor, true) AS (cursor, followed)"
    )
    cursors = (
        pages.selectExpr("facet", unpivot_expr)
        .filter("cursor IS NOT NULL")
        .groupBy("facet", "cursor")
    )
    unfollowed = cursors.agg(F.expr("any(followed) AS followed")).filter("NOT followed")
    return lookup(unfollowed, searches_below_limit, ["facet"], "inner").selectExpr(
        "facet",
        "cursor AS next_cursor",
        "concat(facet, '-', cursor) AS request_key",
        "pages_landed",
        "base_url",
    )


def get_first_pattern_hits(current: DataFrame, key: str = "pattern_id") -> DataFrame:
    """Return the first hit in `DISCOVERY_ORDER` for each non-null `key`, with its total hit count in `hits`."""
    hits = extract_pattern_hits(
        current, "facet", "page", F.expr("NOT page <=> 1 AS later_page")
    )
    return first_per_key(
        hits.filter(f"{key} IS NOT NULL"), [key], DISCOVERY_ORDER, hits="count(*)"
    )


def assign_batches(
    df: DataFrame, order_by: Order, batch_size: int, max_batches: int | None = None
) -> DataFrame:
    """Assign zero-based batch numbers in `order_by` order. With `max_batches`, a top-k replaces the full sort."""
    ranked = (
        with_row_number(df, order_by)
        if max_batches is None
        else top_k(df, order_by, batch_size * max_batches)
    )
    return ranked.selectExpr("*", f"(rank - 1) div {batch_size} AS batch")


def build_detail_requests(batched: DataFrame) -> DataFrame:
    """Build one request per batch from `assign_batches`, listing its pattern IDs in rank order."""
    ids = F.expr("sort_array(collect_list(struct(rank, string(pattern_id) AS id))).id")
    return batched.groupBy("batch").agg(
        F.expr("int(count(*)) AS id_count"),
        pattern_details_url(ids).alias("request_key"),
    )


def find_patterns_without_details(current: DataFrame) -> DataFrame:
    """Return the `pattern_id` of each pattern that appears in search results but has no detail record."""
    details = extract_pattern_details(current).selectExpr("pattern_id", "true AS known")
    detail_counts = (
        union_by_name([extract_pattern_hits(current), details])
        .groupBy("pattern_id")
        .agg(F.expr("count(known) AS details"))
    )
    return detail_counts.filter("details = 0").select("pattern_id")


def plan_missing_thing_details(current: DataFrame) -> DataFrame:
    """Plan requests for discovered things that have no detail record. URL matching ignores the query string."""
    details = select_endpoint_pages(current, THING_DETAIL).selectExpr(
        "request_url AS url", "true AS known"
    )
    hits_and_details = union_by_name(
        [extract_thing_hits(current).filter("url IS NOT NULL"), details]
    )
    requests = hits_and_details.groupBy(strip_query("url").alias("request_key")).agg(
        F.expr("min(thing_id) AS thing_id"),
        F.expr("count(*) AS hits"),
        F.expr("min(seq) AS first_seq"),
        F.expr("count(known) AS details"),
    )
    return requests.filter("details = 0").drop("details")


def pending_requests(
    facets: DataFrame,
    current: DataFrame,
    per_page: int = THINGS_PER_PAGE,
    undetailed: DataFrame | None = None,
) -> DataFrame:
    """Return all providers' requests with no usable response yet, ready to fetch except for credentials.

    Duplicate requests are merged, keeping the earliest stage and the lowest facet. To avoid recomputing
    `find_patterns_without_details(current)`, pass its result as `undetailed` if it is already available.
    """
    repos, patterns, things = (
        filter_by_provider(current, provider)
        for provider in ("repos", "patterns", "things")
    )
    if undetailed is None:
        undetailed = find_patterns_without_details(patterns)
    first_pages = plan_first_pages(
        facets.withColumn("params", strip_credentials("params"))
    )
    follow_ups = plan_follow_up_requests(
        current,
        get_next_cursors(facets, repos),
        plan_thing_pages(facets, things, per_page),
        undetailed,
    )
    completed = current.selectExpr(*REQUEST_KEY_COLUMNS, "'landed' AS stage")
    return deduplicate_pending_requests(
        union_by_name(
            [
                completed,
                first_pages.selectExpr("*", "'first_page' AS stage"),
                follow_ups,
            ]
        )
    )


def plan_follow_up_requests(
    current: DataFrame,
    cursors: DataFrame,
    thing_pages: DataFrame,
    undetailed: DataFrame | None,
) -> DataFrame:
    """Union all candidate next-page and detail requests. Any `undetailed` patterns are batched by ascending ID."""
    candidates = [
        _label_requests(
            cursors,
            "repos",
            "next_page",
            "facet",
            "base_url AS url",
            "next_cursor AS after_cursor",
        ),
        _label_requests(
            plan_remaining_pattern_pages(filter_by_provider(current, "patterns")),
            "patterns",
            "next_page",
            "facet",
        ),
        _label_requests(thing_pages, "things", "next_page", "facet"),
        _label_requests(
            plan_missing_thing_details(filter_by_provider(current, "things")),
            "things",
            "detail",
        ),
    ]
    if undetailed is not None:
        batches = build_detail_requests(
            assign_batches(undetailed, ["pattern_id"], PATTERNS_PER_REQUEST)
        )
        candidates.append(_label_requests(batches, "patterns", "detail"))
    return union_by_name(candidates)


def deduplicate_pending_requests(candidates: DataFrame) -> DataFrame:
    """Return one fetch-ready row per request, excluding requests that have any row in the `landed` stage."""
    earliest_stage = "min_by(stage, array_position(array('landed', 'first_page', 'next_page', 'detail'), stage))"
    requests = first_per_key(
        candidates,
        REQUEST_KEY_COLUMNS,
        ["facet IS NULL", "facet", "after_cursor"],
        stage=earliest_stage,
    )
    return requests.filter("stage != 'landed'").withColumns(
        {
            "kind": F.expr("IF(stage = 'detail', 'detail', 'search')"),
            "url": F.expr("IF(provider = 'repos', url, request_key)"),
        }
    )


def _label_requests(
    requests: DataFrame, provider: str, stage: str, *columns: str
) -> DataFrame:
    return requests.selectExpr(
        f"'{provider}' AS provider", "request_key", f"'{stage}' AS stage", *columns
    )
