import json
from unittest.mock import patch

import pytest
from pyspark import TaskContext

from findaid.plain_sql import load_statement
from findaid.plans import crawl
from findaid.sources import fetcher
from findaid.sources.fetcher import (
    Response,
    Connection,
    RateLimitPolicy,
    Request,
    fetch_with_retries,
)
from findaid.sources.tables import read_table
from tests.support import make_response, rows, run_sql, write_tables


def test_fetch_applies_rate_limit_and_exponential_backoff():
    outcomes = {
        "a": [TimeoutError(), 429, 200],
        "b": [404],
        "c": [500, 503, 500],
        "d": [200],
    }

    def client(request):
        outcome = outcomes[request.request_key].pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        return Response(outcome, "{}")

    delays = []
    requests = [Request("things", "detail", key, key, None, None) for key in outcomes]
    policies = {"things": RateLimitPolicy(pause=0.5, max_attempts=3, first_backoff=2)}
    attempts = fetch_with_retries(requests, client, policies, sleep=delays.append)

    assert [attempt["status_code"] for attempt in attempts] == [
        None,
        429,
        200,
        404,
        500,
        503,
        500,
        200,
    ]
    assert delays == [0, 2, 4, 0.5, 0.5, 2, 4, 8]


def test_completed_batches_remain_in_log_when_later_batch_fails(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(fetcher, "REQUESTS_PER_WAVE", 20)
    log_path = tmp_path / "responses.parquet"
    columns = [
        "'things'",
        "'detail'",
        "string(id)",
        "string(id)",
        "string(NULL)",
        "string(NULL)",
    ]
    requests_df = spark.range(30).selectExpr(*columns).toDF(*fetcher.LOGGED_FIELDS)

    def connect():
        if log_path.exists():
            raise RuntimeError("The made-up provider has gone away.")
        return lambda request: Response(200, "{}")

    with pytest.raises(Exception, match="has gone away"):
        fetcher.fetch_into_log(
            requests_df,
            Connection(connect, {"things": RateLimitPolicy(pause=0)}),
            str(log_path),
            last_seq=100,
        )
    logged_seqs = [
        seq for (seq,) in rows(read_table(spark, str(tmp_path), "responses"), "seq")
    ]
    assert 0 < len(logged_seqs) < 30 and logged_seqs == list(
        range(101, 101 + len(logged_seqs))
    )


def test_repeated_fetches_complete_crawl(spark, tmp_path):
    def connect():
        # Fake providers: two pages of repositories, and one page of things with a single hit.
        def client(request):
            if request.provider == "repos":
                page_info = {
                    "hasNextPage": request.after_cursor is None,
                    "endCursor": "next",
                }
                return Response(
                    200, json.dumps({"data": {"search": {"pageInfo": page_info}}})
                )
            hit = {"id": 7, "url": "https://api.example/things/7"}
            return Response(
                200,
                json.dumps(
                    {"total": 1, "hits": [hit]} if request.kind == "search" else hit
                ),
            )

        return client

    first_page_params = {"per_page": "30", "page": "1", "type": "thing"}
    params = [
        {"name": name, "value": value} for name, value in first_page_params.items()
    ]
    facets = [
        {
            "facet": "topic:grip",
            "provider": "repos",
            "base_url": "https://api.example/graphql",
        },
        {
            "facet": "grip",
            "provider": "things",
            "base_url": "https://api.example/grip",
            "params": params,
        },
    ]
    data_dir = write_tables(
        tmp_path,
        crawl_facets=facets,
        responses=[make_response(10, "things detail", {})],
    )
    policies = {"things": RateLimitPolicy(lanes=2, pause=0)}
    sent_counts = [
        crawl.fetch_pending_requests(spark, data_dir, connect, policies).count()
        for _ in range(3)
    ]

    assert sent_counts == [2, 2, 0]
    responses_df = read_table(spark, data_dir, "responses")
    assert rows(responses_df, "seq") == [(seq,) for seq in range(10, 15)]
    assert rows(
        responses_df.filter("seq > 12"),
        "kind",
        "request_key",
        "url",
        "facet",
        "after_cursor",
    ) == [
        (
            "detail",
            "https://api.example/things/7",
            "https://api.example/things/7",
            None,
            None,
        ),
        (
            "search",
            "topic:grip-next",
            "https://api.example/graphql",
            "topic:grip",
            "next",
        ),
    ]


def test_resume_plan_overwrites_previous_plan_and_excludes_credentials(
    spark, odd_data, tmp_path
):
    # The token is a dummy test value.
    params = [{"name": "access_token", "value": "made-up-secret"}]
    facets = [
        {
            "facet": "hats",
            "provider": "patterns",
            "base_url": "https://api.example/search",
            "params": params,
        }
    ]
    data_dir = write_tables(tmp_path, crawl_facets=facets, responses=[])
    crawl.crawl_resume_plan(spark, odd_data, data_dir)
    crawl.crawl_resume_plan(spark, data_dir, data_dir)

    assert [
        partition_dir.name
        for partition_dir in (tmp_path / "requests").glob("provider=*")
    ] == ["provider=patterns"]
    [request] = spark.read.parquet(f"{data_dir}/requests").collect()
    assert "made-up-secret" not in str(request)


def test_only_valid_responses_and_non_retryable_errors_are_terminal():
    # The bodies are intentionally malformed.
    retryable = [(200, "{"), (200, "[]"), (200, None), (200, '{"a": NaN}')]
    retryable += [(203, "{}"), (429, "{}"), (504, ""), (None, None)]
    assert not any(fetcher.is_terminal_response(*response) for response in retryable)
    assert all(
        fetcher.is_terminal_response(*response)
        for response in [(200, '{"error": 1}'), (403, ""), (410, None)]
    )


def test_searches_differing_only_by_token_param_are_not_deduplicated(spark, tmp_path):
    # The access token is a dummy test value.
    secret = {"name": "access_token", "value": "made-up-secret"}
    facets = [
        {
            "facet": color,
            "provider": "patterns",
            "base_url": "u",
            "params": [secret, {"name": "token", "value": color}],
        }
        for color in ("red", "blue")
    ]
    data_dir = write_tables(tmp_path, crawl_facets=facets, responses=[])
    assert rows(crawl.crawl_resume_plan(spark, data_dir), "request_key") == [
        ("u?token=blue",),
        ("u?token=red",),
    ]

    write_tables(
        tmp_path,
        responses=[make_response(1, "patterns search", {}, request_key="u?token=red")],
    )

    def connect():
        return lambda request: Response(200, json.dumps({"saw": request.url}))

    fetched_df = crawl.fetch_pending_requests(spark, data_dir, connect)
    assert rows(fetched_df, "request_key", "url", "body") == [
        ("u?token=blue", "u?token=blue", '{"saw": "u?token=blue"}')
    ]


def test_requests_are_partitioned_and_batched_per_provider(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(fetcher, "REQUESTS_PER_WAVE", 2)
    provider_expr = "CASE WHEN id < 3 THEN 'a' WHEN id < 4 THEN 'b' ELSE 'wide' END"
    requests_df = (
        spark.range(12)
        .selectExpr(provider_expr, *["string(id)"] * 5)
        .toDF(*fetcher.LOGGED_FIELDS)
    )

    def connect():
        return lambda request: Response(
            200, json.dumps({"task": TaskContext.get().taskAttemptId()})
        )

    fetcher.fetch_into_log(
        requests_df,
        Connection(connect, {"wide": RateLimitPolicy(4, 0)}),
        f"{tmp_path}/responses.parquet",
        0,
    )
    tasks = rows(
        read_table(spark, str(tmp_path), "responses")
        .groupBy("provider", "body")
        .count()
    )
    assert len({task for _, task, _ in tasks}) == len(tasks)
    assert sorted(
        (provider, count) for provider, _, count in tasks if provider != "wide"
    ) == [("a", 1), ("a", 2), ("b", 1)]


def test_replayed_crawl_completes_and_rerun_retries_only_failed_requests(
    spark, tmp_path
):
    page_key = "t?per_page=2&page={}&type=thing".format
    attempts = {
        page_key(1): [
            (None, None),
            (200, "cut off on purpose"),
            (200, {"total": 2, "hits": [{"id": 1, "url": "t/1"}]}),
        ],
        page_key(2): [
            (200, {"hits": [{"id": 2, "url": "t/2"}, {"id": 3, "url": "t/3"}]}),
            (500, None),
        ],
        "t/1": [(429, {}), (200, {"id": 1, "public_url": "new"})],
        "t/2": [(403, {}), (200, {"id": 2, "public_url": "refused"})],
    }
    attempt_rows = [
        (key, status, json.dumps(body))
        for key in attempts
        for status, body in attempts[key]
    ]
    columns = ["answer_id", "provider", "request_key", "status_code", "body"]
    params = [
        {"name": name, "value": value}
        for name, value in {"per_page": "2", "page": "1", "type": "thing"}.items()
    ]
    data_dir = write_tables(
        tmp_path / "in",
        crawl_facets=[
            {"facet": name, "provider": "things", "base_url": "t", "params": params}
            for name in "ba"
        ],
        responses=[
            make_response(1, "things detail", {"id": 9, "public_url": "old"}),
            make_response(
                2,
                "patterns search",
                {"patterns": [{"id": 7, "permalink": "hat"}, {"id": 8}]},
            ),
        ],
        recorded_answers=[
            dict(zip(columns, (n, "things", *row), strict=True))
            for n, row in enumerate(attempt_rows)
        ][::-1],
        recorded_patterns=[
            {"pattern_id": 7, "record": '{"id": 7, "notes": "Warm"}'},
            {"pattern_id": 8},
        ],
    )
    hat_url = "https://www.patterns.example/library/hat"
    expected_catalog = [
        (hat_url, "updated", "Warm"),
        ("new", "added", None),
        ("old", "unchanged", None),
    ]
    completed_by_run = []
    for expected_calls in (1, 2):
        with patch.object(crawl, "_last_seq", wraps=crawl._last_seq) as last_seq_spy:
            catalog_df = crawl.crawl_to_catalog(
                spark, data_dir, str(tmp_path), per_page=2
            )
        assert last_seq_spy.call_count == expected_calls
        assert rows(catalog_df, "url", "change", "description") == expected_catalog
        responses_df = read_table(spark, str(tmp_path), "responses")
        completed_by_run.append(
            rows(responses_df.filter("request_key NOT IN ('t/2', 't/3')"))
        )

    assert completed_by_run[0] == completed_by_run[1]
    first_page_attempts = rows(
        responses_df.filter(responses_df.request_key == page_key(1)),
        "seq",
        "status_code",
        "facet",
    )
    assert first_page_attempts == [(4, None, "a"), (5, 200, "a"), (6, 200, "a")]
    assert rows(spark.read.parquet(f"{tmp_path}/unanswered"), "request_key") == [
        ("t/2",),
        ("t/3",),
    ]
    assert rows(
        responses_df.filter("request_key IN ('t/2', 't/3')"), "status_code"
    ) == [(403,), (403,), (404,), (404,)]


def test_recorded_responses_cover_all_planned_sample_requests(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    planned = run_sql(load_statement("crawl_resume_plan"), data_dir).to_pylist()
    sent = set(
        rows(crawl.fetch_pending_requests(spark, data_dir), "provider", "request_key")
    )
    assert sent == {(row["provider"], row["request_key"]) for row in planned}
