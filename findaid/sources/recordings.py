"""Replay recorded provider responses to simulate a crawl offline.

Recordings can be as large as the log, so they are joined to the requests instead of being loaded into a client. They
are read once per crawl round, and recordings that the round doesn't request are filtered out before any shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findaid.operators.ordering import top_k
from findaid.operators.relational import bloom_prefilter
from findaid.sources.fetcher import (
    Response,
    Client,
    Connection,
    RateLimitPolicy,
    Request,
)
from findaid.sources.responses import REQUEST_KEY_COLUMNS
from findaid.sources.tables import read_table

_NOT_FOUND = {"status_code": 404, "body": None}
_PATTERN_DETAIL_FILTER = "provider = 'patterns' AND kind = 'detail'"
_PATTERN_IDS_EXPR = "split(substring_index(request_key, '=', -1), '[+]')"


def create_replay_connection(spark: SparkSession, data_dir: str) -> Connection:
    """Create an unthrottled connection that replays `recorded_answers` and `recorded_patterns` from `data_dir`.

    Each request replays its recorded attempts in order and then times out. Unrecorded requests return 404. A request
    for pattern details returns the records that exist for its ids.
    """
    policy = RateLimitPolicy(
        lanes=spark.sparkContext.defaultParallelism, pause=0, first_backoff=0
    )

    def join_recorded_attempts(requests: DataFrame) -> DataFrame:
        agg_exprs = (
            "count(*)",
            "collect_set(provider)",
            f"sum(size({_PATTERN_IDS_EXPR})) FILTER (WHERE {_PATTERN_DETAIL_FILTER})",
        )
        request_count, providers, id_count = requests.selectExpr(*agg_exprs).first()
        responses = read_table(spark, data_dir, "recorded_answers").filter(
            F.col("provider").isin(providers)
        )
        responses = bloom_prefilter(
            responses, requests.select(*REQUEST_KEY_COLUMNS), request_count
        )
        if id_count:
            patterns = read_table(spark, data_dir, "recorded_patterns")
            responses = responses.unionByName(
                _build_pattern_responses(requests, patterns, id_count)
            )
        attempts = top_k(
            responses, ["answer_id"], policy.max_attempts, per=REQUEST_KEY_COLUMNS
        ).groupBy(*REQUEST_KEY_COLUMNS)
        attempts = attempts.agg(
            F.expr(
                "sort_array(collect_list(struct(rank, status_code, body))) AS context"
            )
        )
        return requests.join(attempts, REQUEST_KEY_COLUMNS, "left")

    return Connection(
        _create_replay_client,
        defaultdict(lambda: policy),
        join_recorded_attempts,
        in_waves=False,
    )


def _build_pattern_responses(
    requests: DataFrame, patterns: DataFrame, id_count: int
) -> DataFrame:
    requested_ids = requests.filter(_PATTERN_DETAIL_FILTER).selectExpr(
        *REQUEST_KEY_COLUMNS, f"posexplode({_PATTERN_IDS_EXPR}) AS (place, id)"
    )
    requested_ids = requested_ids.withColumn(
        "pattern_id", F.col("id").try_cast("bigint")
    )
    records = requested_ids.join(
        bloom_prefilter(patterns, requested_ids.select("pattern_id"), id_count),
        "pattern_id",
        "left",
    )
    entries_expr = """sort_array(collect_list(struct(place, concat('"', id, '":', record) AS entry))).entry"""
    body = F.concat(
        F.lit('{"patterns":{'), F.array_join(F.expr(entries_expr), ","), F.lit("}}")
    )
    responses = records.groupBy(*REQUEST_KEY_COLUMNS).agg(body.alias("body"))
    return responses.selectExpr("*", "0L AS answer_id", "200 AS status_code")


def _create_replay_client() -> Client:
    current_request: Request | None = None
    attempts: Iterator[dict] = iter(())

    def replay_request(request: Request) -> Response:
        nonlocal current_request, attempts
        if request is not current_request:
            current_request, attempts = request, iter(request.context or [_NOT_FOUND])
        if (attempt := next(attempts, None)) is None or attempt["status_code"] is None:
            raise TimeoutError(request.request_key)
        return Response(attempt["status_code"], attempt["body"])

    return replay_request
