"""Decode the response log into typed pages and flat records.

A response is *usable* if its status is 200 and its entire body is a JSON object, and *corrupt* if it has status 200
with any other body. It is *current* if it has the highest `seq` among the usable responses to its request. Rows with
the same `seq` are duplicates.

The log is read once for any number of endpoints. This produces *decoded* responses: the request columns plus one
column per endpoint, which holds the page if the response came from that endpoint. Only the required fields are
shuffled, and refetches and duplicates are reduced map-side, so frequently polled requests don't cause skew.

The header columns determine how current responses are found. If most responses have been superseded by refetches, only
the latest per request is decoded, falling back to older ones if it is corrupt. That requires a second scan of the
bodies, so a log with few refetches is decoded in full instead. Both strategies return the same rows.

A *type mismatch* is a record, or a value in the record or its page, whose type differs from the schema. It is decoded
as null, and all other records keep their values and positions. Jobs quarantine mismatches and corrupt bodies in one
table: a corrupt response populates `body`, and a mismatch populates the columns from `findaid.functions.misfits`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from findaid.functions.json import from_json_object, had_misfits, is_json_object
from findaid.functions.misfits import find_type_mismatches
from findaid.operators.bitmaps import flag_membership_in_passes
from findaid.operators.ordering import top_k
from findaid.operators.relational import (
    ROW_BYTES,
    broadcast_below_limit,
    last_per_key,
    lookup,
    union_by_name,
    with_columns_once,
)
from findaid.sources.endpoints import Endpoint
from findaid.sources.tables import read_table
from findaid.sources.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    observe_metrics,
)

REQUEST_KEY_COLUMNS = ["provider", "request_key"]
# Above this many responses per request, selecting the latest before decoding is cheaper than decoding all of them.
ANSWERS_WORTH_PICKING = 4

# Number of older responses to try when the latest is corrupt. The limit grows by this factor in each further round.
_MAX_FALLBACKS = 4
# Rescanning the bodies costs about as much as decoding this fraction of them.
_SCAN_COST = 0.125
_HEADER_COLUMNS = [
    "seq",
    "provider",
    "kind",
    "request_key",
    "request_url",
    "facet",
    "after_cursor",
    "fetched_at",
]
_PROVENANCE_COLUMNS = ["seq", "provider", "kind", "request_key", "fetched_at"]
_TYPE_MISMATCH_FIELDS = {
    "pos": "INT",
    "path": "STRING",
    "expected": "STRING",
    "found": "STRING",
    "value": "STRING",
}
_MISMATCHED_ROW_COUNT_EXPR = "count_if(usable AND body IS NOT NULL)"


def is_usable() -> Column:
    """Return a non-null boolean column indicating whether a log row is usable."""
    return F.expr("status_code <=> 200") & is_json_object("body")


def verdict() -> Column:
    """Classify a log row as `ok`, `no_answer`, `bad_status` or `corrupt`."""
    status_error = F.expr(
        "CASE WHEN status_code IS NULL THEN 'no_answer' WHEN status_code != 200 THEN 'bad_status' END"
    )
    return F.coalesce(
        status_error, F.when(is_json_object("body"), "ok").otherwise("corrupt")
    )


def filter_status_ok(responses: DataFrame) -> DataFrame:
    """Return rows with status 200, regardless of body. The filter is pushed down to the file scan."""
    return responses.filter("status_code = 200")


def usable(responses: DataFrame) -> DataFrame:
    """Return usable rows without decoding or deduplicating them."""
    return filter_status_ok(responses).filter(is_json_object("body"))


def without_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows by `seq`."""
    return last_per_key(rows, ["seq"], ["seq"])


def filter_by_endpoints(responses: DataFrame, *endpoints: Endpoint) -> DataFrame:
    """Return rows from any of the given endpoints."""
    return responses.filter(_build_endpoint_filter(endpoints))


def filter_by_provider(responses: DataFrame, provider: str) -> DataFrame:
    """Return one provider's rows. Partition pruning applies if the table is partitioned by provider."""
    return responses.filter(F.col("provider") == provider)


def decode_usable_responses(responses: DataFrame, *endpoints: Endpoint) -> DataFrame:
    """Decode the endpoints' usable responses, including refetches and duplicates, without a shuffle."""
    return _select_usable_rows(
        _decode(filter_by_endpoints(responses, *endpoints), endpoints)
    )


def get_current_responses(responses: DataFrame, *endpoints: Endpoint) -> DataFrame:
    """Return the decoded current response for each request that the endpoints responded to."""
    candidates, response_count, request_count = _find_current_candidates(
        responses, endpoints
    )
    if response_count > request_count * ANSWERS_WORTH_PICKING:
        return _select_usable_rows(
            _decode_latest_with_fallback(
                candidates, response_count, endpoints, all_broken=False
            )
        )
    return last_per_key(
        _select_usable_rows(_decode(candidates, endpoints)),
        REQUEST_KEY_COLUMNS,
        ["seq"],
    )


def find_other_kind_responses(
    responses: DataFrame, requests: DataFrame, *endpoints: Endpoint
) -> DataFrame:
    """Return the status-200 rows for `requests` that the endpoints' providers logged under another kind.

    Matching keys are computed eagerly from the header columns. Bodies are read only if there is a match, which is rare.
    """
    other_responses = _filter_ok_by_providers(responses, endpoints).filter(
        f"NOT ({_build_endpoint_filter(endpoints)})"
    )
    overlapping_keys = (
        other_responses.select(*REQUEST_KEY_COLUMNS)
        .distinct()
        .join(requests, REQUEST_KEY_COLUMNS, "left_semi")
    )
    keys, metrics = checkpoint_with_metrics(overlapping_keys, bytes=ROW_BYTES)
    if not metrics["bytes"]:
        return other_responses.limit(0)
    return other_responses.join(
        broadcast_below_limit(keys, metrics["bytes"]), REQUEST_KEY_COLUMNS, "left_semi"
    )


def read_current_responses(
    spark: SparkSession, data_dir: str, *endpoints: Endpoint
) -> DataFrame:
    """Read the response log in `data_dir` and apply `get_current_responses`."""
    return get_current_responses(read_table(spark, data_dir, "responses"), *endpoints)


def decode_responses_with_errors(
    responses: DataFrame, *endpoints: Endpoint
) -> tuple[DataFrame, DataFrame]:
    """Eagerly compute the results of `decode_usable_responses` and `find_decode_errors` in one pass."""
    decoded, metrics = checkpoint_with_metrics(
        _decode(filter_by_endpoints(responses, *endpoints), endpoints),
        misfits=_MISMATCHED_ROW_COUNT_EXPR,
    )
    return _select_usable_rows(decoded), _extract_decode_errors(
        without_copies(_select_error_rows(decoded)), endpoints, metrics["misfits"] > 0
    )


def get_current_responses_with_errors(
    responses: DataFrame, *endpoints: Endpoint
) -> tuple[DataFrame, DataFrame]:
    """Eagerly compute the result of `get_current_responses` and a DataFrame of decode errors.

    The errors cover type mismatches in the current responses and all of the endpoints' corrupt responses. When the log
    is decoded in full, the checkpoint is partitioned by provider so that downstream filters can prune partitions.
    """
    candidates, response_count, request_count = _find_current_candidates(
        responses, endpoints
    )
    if response_count > request_count * ANSWERS_WORTH_PICKING:
        decoded = _decode_latest_with_fallback(
            candidates, response_count, endpoints, all_broken=True
        )
        return _select_usable_rows(decoded), _extract_decode_errors(
            _select_error_rows(decoded), endpoints
        )
    keyed_df = _decode(candidates, endpoints).selectExpr(
        "*", "IF(usable, NULL, seq) AS broken_seq"
    )
    decoded = last_per_key(
        keyed_df, [*REQUEST_KEY_COLUMNS, "broken_seq"], ["seq"]
    ).drop("broken_seq")
    decoded, observation = observe_metrics(decoded, misfits=_MISMATCHED_ROW_COUNT_EXPR)
    # The aggregation output is already sorted by provider, so the partitioned write needs no extra sort.
    decoded = checkpoint(decoded, "provider").select(*decoded.columns)
    return _select_usable_rows(decoded), _extract_decode_errors(
        _select_error_rows(decoded), endpoints, observation.get["misfits"] > 0
    )


def find_decode_errors(responses: DataFrame, *endpoints: Endpoint) -> DataFrame:
    """Return one row per corrupt response and per type mismatch for the endpoints, ignoring duplicate responses."""
    return _extract_decode_errors(
        without_copies(
            _select_error_rows(
                _decode(filter_by_endpoints(responses, *endpoints), endpoints)
            )
        ),
        endpoints,
    )


def select_endpoint_pages(decoded: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Select one endpoint's decoded responses, with its page columns and the `records` array."""
    return decoded.filter(f"{endpoint.name} IS NOT NULL").selectExpr(
        *_HEADER_COLUMNS, f"{endpoint.name}.*"
    )


def decode_usable_pages(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Decode an endpoint's usable pages, including refetches and duplicates."""
    return select_endpoint_pages(decode_usable_responses(responses, endpoint), endpoint)


def records(pages: DataFrame, *page_columns: Column | str) -> DataFrame:
    """Explode pages into one row per non-null record, with its page's `seq`, its position `pos` and `page_columns`."""
    exploded = pages.select(
        "seq", *page_columns, F.expr("posexplode(records) AS (pos, record)")
    )
    return exploded.filter("record IS NOT NULL").selectExpr(
        "* EXCEPT (record)", "record.*"
    )


def _build_endpoint_filter(endpoints: tuple[Endpoint, ...]) -> str:
    return " OR ".join(endpoint.condition for endpoint in endpoints)


def _filter_ok_by_providers(
    responses: DataFrame, endpoints: tuple[Endpoint, ...]
) -> DataFrame:
    return filter_status_ok(responses).filter(
        F.col("provider").isin(sorted({endpoint.provider for endpoint in endpoints}))
    )


def _find_current_candidates(
    responses: DataFrame, endpoints: tuple[Endpoint, ...]
) -> tuple[DataFrame, int, int]:
    """Return the rows that may be current for the endpoints' requests, their count, and the request count.

    This takes a single aggregation over the header columns. Responses from other endpoints are excluded unless they
    share a key with one of these requests.
    """
    requests = _filter_ok_by_providers(responses, endpoints).groupBy(
        *REQUEST_KEY_COLUMNS
    )
    requests = requests.agg(
        F.expr(f"count_if({_build_endpoint_filter(endpoints)}) AS own"),
        F.expr("count(*) AS answers"),
    )
    agg_exprs = ["count(*)", "coalesce(sum(answers), 0)", "count_if(answers > own)"]
    request_count, response_count, overlap_count = (
        requests.filter("own > 0").selectExpr(*agg_exprs).first()
    )
    candidates = filter_by_endpoints(filter_status_ok(responses), *endpoints)
    if overlap_count:
        candidates = candidates.unionByName(
            find_other_kind_responses(
                responses,
                candidates.select(*REQUEST_KEY_COLUMNS).distinct(),
                *endpoints,
            )
        )
    return candidates, response_count, request_count


def _decode_latest_with_fallback(
    rows: DataFrame, answers: int, endpoints: tuple[Endpoint, ...], all_broken: bool
) -> DataFrame:
    """Apply `_decode` to each request's latest response, falling back to older ones until one is usable.

    With `all_broken`, also return every corrupt response, found by validating superseded bodies without decoding them.
    """

    def decode_selected(selected_df: DataFrame, validate_unselected: bool) -> DataFrame:
        parts = flag_membership_in_passes(
            rows, selected_df.select("seq"), "picked", with_others=validate_unselected
        )
        decoded = (_decode(part, endpoints, "picked") for part in parts)
        return union_by_name(
            checkpoint(without_copies(part.filter("is_decoded OR NOT usable")))
            for part in decoded
        )

    headers = rows.select(*REQUEST_KEY_COLUMNS, "seq")
    latest_df = decode_selected(
        headers.groupBy(*REQUEST_KEY_COLUMNS).agg(F.expr("max(seq) AS seq")),
        validate_unselected=all_broken,
    )
    results = [latest_df if all_broken else latest_df.filter("usable")]
    fallback_limit = _MAX_FALLBACKS
    unresolved_df = latest_df.filter("is_decoded AND NOT usable").selectExpr(
        *REQUEST_KEY_COLUMNS, "seq AS oldest_tried"
    )
    while True:
        older_df = (
            lookup(headers, unresolved_df, REQUEST_KEY_COLUMNS, "inner")
            .filter("seq < oldest_tried")
            .distinct()
        )
        older_df, metrics = checkpoint_with_metrics(older_df, answers="count(*)")
        is_last_round = metrics["answers"] <= answers * _SCAN_COST
        if metrics["answers"]:
            fallback_df = decode_selected(
                (
                    older_df
                    if is_last_round
                    else top_k(
                        older_df,
                        [F.desc("seq")],
                        fallback_limit,
                        per=REQUEST_KEY_COLUMNS,
                    )
                ),
                validate_unselected=False,
            )
            results.append(
                last_per_key(fallback_df.filter("usable"), REQUEST_KEY_COLUMNS, ["seq"])
            )
        if is_last_round:
            return union_by_name(results)
        outcomes = fallback_df.groupBy(*REQUEST_KEY_COLUMNS).agg(
            F.expr("min(seq) AS oldest_tried"), F.expr("any(usable) AS settled")
        )
        unresolved_df = outcomes.filter("NOT settled")
        fallback_limit = fallback_limit * _MAX_FALLBACKS


def _decode(
    responses: DataFrame, endpoints: tuple[Endpoint, ...], wanted: str = "true"
) -> DataFrame:
    """Decode status-200 rows from the endpoints' providers into pages with a `usable` flag.

    `body` is kept only for rows with decode errors. Rows that fail the SQL predicate `wanted` are only validated, and
    have `is_decoded` set to false.
    """
    ok_df = _filter_ok_by_providers(responses, endpoints).withColumnRenamed(
        "url", "request_url"
    )
    parsed = {
        e.name: F.when(
            F.expr(f"{wanted} AND {e.condition}"), from_json_object(e.text, e.schema)
        )
        for e in endpoints
    }
    other_is_valid = F.expr(
        f"NOT ({wanted} AND ({_build_endpoint_filter(endpoints)}))"
    ) & is_json_object("body")
    is_valid = " OR ".join(
        ["other_is_valid", *(f"{name} IS NOT NULL" for name in parsed)]
    )
    has_errors = " OR ".join([f"NOT ({is_valid})", *map(had_misfits, parsed)])
    return with_columns_once(ok_df, **parsed, other_is_valid=other_is_valid).selectExpr(
        *_HEADER_COLUMNS,
        f"{wanted} AS is_decoded",
        f"{is_valid} AS usable",
        f"IF({has_errors}, body, NULL) AS body",
        *(
            f"IF({e.name} IS NULL, NULL, {e.page(e.name)}) AS {e.name}"
            for e in endpoints
        ),
    )


def _select_usable_rows(decoded: DataFrame) -> DataFrame:
    return decoded.filter("usable").drop("is_decoded", "usable", "body")


def _select_error_rows(decoded: DataFrame) -> DataFrame:
    return decoded.filter("NOT usable OR body IS NOT NULL").select(
        *_PROVENANCE_COLUMNS, "usable", "body"
    )


def _extract_decode_errors(
    error_df: DataFrame, endpoints: tuple[Endpoint, ...], has_mismatches: bool = True
) -> DataFrame:
    endpoint_errors = filter_by_endpoints(error_df, *endpoints)
    if not has_mismatches:
        return endpoint_errors.selectExpr(
            *_PROVENANCE_COLUMNS,
            "body",
            *(
                f"NULL::{data_type} AS {name}"
                for name, data_type in _TYPE_MISMATCH_FIELDS.items()
            ),
        )
    mismatch_arrays = (
        F.when(
            F.expr(f"usable AND {e.condition}"),
            find_type_mismatches("body", e.schema, 0 if e.is_one_record else None),
        )
        for e in endpoints
    )
    return endpoint_errors.select(
        *_PROVENANCE_COLUMNS,
        F.expr("IF(usable, NULL, body) AS body"),
        F.inline_outer(F.coalesce(*mismatch_arrays)),
    )
