"""Tests for the incremental crawl frontier, checked against a full recompute from all responses."""

from pyspark.sql import functions as F

from findaid.operators import frontier
from findaid.operators.moving_frontier import IncrementalFrontier
from findaid.sources.responses import decode_responses_with_errors
from findaid.sources.tables import SCHEMAS, read_table
from tests.support import make_response, rows, count_scanned_rows, write_tables

PLANNED_REQUEST_COLUMNS = [
    "provider",
    "request_key",
    "kind",
    "stage",
    "url",
    "facet",
    "after_cursor",
]


def make_fake_response(provider, key, kind, stage, url, facet, cursor):
    """Build a response body that simulates endless or cyclic cursors, overlapping pages and missing details."""
    if provider == "repos":
        next_cursor = "a" if facet == "loop" and cursor == "aa" else f"{cursor or ''}a"
        return {
            "data": {
                "search": {"pageInfo": {"hasNextPage": True, "endCursor": next_cursor}}
            }
        }
    page = int(key.partition("&page=")[2][:1] or 1)
    if provider == "patterns" and kind == "search":
        return {
            "paginator": {"page": page, "page_count": 3},
            "patterns": [{"id": n * page} for n in range(45)],
        }
    if provider == "patterns":
        return {
            "patterns": {
                n: {"id": int(n)}
                for n in key.partition("=")[2].split("+")
                if int(n) % 7
            }
        }
    if kind == "search":
        return {
            "total": 70,
            "hits": [
                {"id": n, "url": f"t/{n}?from={page}"} for n in range(page, page + 3)
            ],
        }
    return None if key == "t/3" else {"id": 1}


def test_each_round_matches_full_recompute_without_rereading_old_responses(
    spark, tmp_path
):
    params = [
        {"name": name, "value": value}
        for name, value in [("per_page", "30"), ("page", "1"), ("type", "thing")]
    ]
    searches = [
        {"facet": "capped", "provider": "repos", "base_url": "r", "max_pages": 4},
        {"facet": "loop", "provider": "repos", "base_url": "r"},
        {"facet": "hats", "provider": "patterns", "base_url": "p?q"},
        {"facet": "grips", "provider": "things", "base_url": "t", "params": params},
    ]
    facets = read_table(
        spark, write_tables(tmp_path, crawl_facets=searches), "crawl_facets"
    )
    log = [
        make_response(
            0,
            "repos search",
            {},
            request_key="capped-lost",
            facet="capped",
            after_cursor="lost",
        ),
        make_response(1, "things detail", {"id": 4}, url="t/4?access_token=REDACTED"),
        make_response(2, "patterns detail", {"patterns": {"88": {"id": 88}}}),
    ]

    def write_and_decode(responses, name):
        df = read_table(
            spark,
            write_tables(tmp_path / f"{name}-{len(log)}", responses=responses),
            "responses",
        )
        return decode_responses_with_errors(df, *frontier.PLAN_INPUT)[0]

    def guard_against_reread(responses):
        """Return the responses and an end-of-round marker path. Reading them fails once the marker exists."""
        done_marker = tmp_path / f"over-{len(log)}"
        return (
            responses.filter(
                F.udf(lambda seq: 1 / (not done_marker.exists()) > 0, "boolean")("seq")
            ),
            done_marker,
        )

    initial_responses, done_marker = guard_against_reread(
        write_and_decode(log, "first")
    )
    incremental = IncrementalFrontier(facets, initial_responses)
    sent = set()
    rounds = 0
    while True:
        done_marker.touch()
        all_pending = rows(
            frontier.pending_requests(facets, write_and_decode(log, "all")),
            *PLANNED_REQUEST_COLUMNS,
        )
        expected = [request for request in all_pending if request[:2] not in sent]
        assert rows(incremental.requests, *PLANNED_REQUEST_COLUMNS) == expected
        assert rows(incremental.undetailed) == rows(
            frontier.find_patterns_without_details(write_and_decode(log, "patterns"))
        )
        if not expected:
            break
        log_offset, rounds = len(log), rounds + 1
        for provider, key, kind, stage, url, facet, cursor in expected:
            body = make_fake_response(provider, key, kind, stage, url, facet, cursor)
            request_fields = {
                "request_key": key,
                "url": url,
                "facet": facet,
                "after_cursor": cursor,
            }
            log.append(
                make_response(len(log), f"{provider} {kind}", body, **request_fields)
            )
            sent.add((provider, key))
        responses, done_marker = guard_against_reread(
            write_and_decode(log[log_offset:], "new")
        )
        incremental.advance(responses)
    assert rounds == 4 and ("things", "t/3") in sent and ("things", "t/4") not in sent


def test_next_requests_are_materialized_and_edge_case_urls_cause_no_duplicates_or_gaps(
    spark, tmp_path
):
    def write_and_decode(name, log):
        df = read_table(
            spark, write_tables(tmp_path / name, responses=log), "responses"
        )
        return decode_responses_with_errors(df, *frontier.PLAN_INPUT)[0]

    searches = [{"facet": "grips", "provider": "things", "base_url": "t"}]
    facets = read_table(
        spark, write_tables(tmp_path, crawl_facets=searches), "crawl_facets"
    )
    key_url_pairs = enumerate(
        [("t/1", "t/1"), ("other key", "t/2?v=1"), ("t/3", None), (None, "t/7")]
    )
    fetched = [
        make_response(seq, "things detail", {}, request_key=key, url=url)
        for seq, (key, url) in key_url_pairs
    ]
    incremental = IncrementalFrontier(facets, write_and_decode("known", fetched * 2))

    hits = [{"id": n, "url": f"t/{n}"} for n in (1, 2, 3, 4, 4, 7)] + [
        {"id": 5},
        {"url": "t/6"},
        None,
    ]
    incremental.advance(
        write_and_decode(
            "new", [make_response(9, "things search", {"hits": hits}, request_key="t")]
        )
    )
    assert [request.request_key for request in incremental.requests.collect()] == [
        "t/4"
    ]
    assert count_scanned_rows(incremental.requests) == 1

    for _ in range(2):
        incremental.advance(write_and_decode("none", []))
        assert rows(incremental.requests) == []


def test_pattern_details_update_backlog_without_ledger_lookup(
    spark, tmp_path, monkeypatch
):
    def write_and_decode(name, log):
        df = read_table(
            spark, write_tables(tmp_path / name, responses=log * 2), "responses"
        )
        return decode_responses_with_errors(df, *frontier.PLAN_INPUT)[0]

    def listed_spy(self, entry, *args):
        lookups.append(entry)
        return original(self, entry, *args)

    lookups = []
    original = IncrementalFrontier._listed
    monkeypatch.setattr(IncrementalFrontier, "_listed", listed_spy)
    facets = spark.createDataFrame([], SCHEMAS["crawl_facets"])
    # The duplicate and missing IDs are synthetic edge cases.
    hits = make_response(
        1,
        "patterns search",
        {"patterns": [{"id": n} for n in (1, 2, 2, 3, 4, None)] + [None]},
    )
    fetched = make_response(2, "patterns detail", {"patterns": {"1": {"id": 1}}})
    incremental = IncrementalFrontier(
        facets, write_and_decode("known", [hits, fetched])
    )

    details = {"a": {"id": 2}, "b": {"id": 2}, "c": {"id": 9}, "d": {}, "e": None}
    incremental.advance(
        write_and_decode(
            "new", [make_response(3, "patterns detail", {"patterns": details})]
        )
    )
    assert rows(incremental.undetailed) == [(3,), (4,)]
    assert [
        key.partition("=")[2] for (key,) in rows(incremental.requests, "request_key")
    ] == ["3+4"]
    assert lookups == ["repo_page", "request"]
