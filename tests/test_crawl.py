"""Test boundary conditions in crawl planning."""

from findaid.plans import crawl
from tests.support import configured, make_response, rows, write_tables


def repo_page(seq, facet, after_cursor, end_cursor, more=True):
    body = {
        "data": {"search": {"pageInfo": {"hasNextPage": more, "endCursor": end_cursor}}}
    }
    return make_response(
        seq,
        "repos search",
        body,
        facet=facet,
        after_cursor=after_cursor,
        request_key=f"{facet}-{after_cursor}",
    )


def test_pattern_searches_fan_out_from_page_two(spark, tmp_path):
    log = [
        make_response(n, "patterns search", {"paginator": {"page": 1, "page_count": n}})
        for n in (0, 1, 3)
    ]
    log.append(
        make_response(
            4, "patterns search", {"error": "try later"}, request_key="request 3&page=2"
        )
    )
    log.append(
        make_response(
            5, "patterns search", {}, request_key="request 3&page=3", status_code=203
        )
    )
    requests_df = crawl.pattern_page_fanout(
        spark, write_tables(tmp_path, responses=log)
    )
    assert rows(requests_df, "request_key", "landed") == [
        ("request 3&page=2", True),
        ("request 3&page=3", False),
    ]


def test_thing_fanout_adds_extra_page_when_last_page_is_full(spark, tmp_path):
    facets = [
        {"facet": str(total), "provider": "things", "base_url": str(total)}
        for total in (0, 59, 60)
    ]
    log = [
        make_response(
            total,
            "things search",
            {"total": total},
            request_key=f"{total}?per_page=30&page=1&type=thing",
        )
        for total in (0, 59, 60)
    ]
    requests_df = crawl.thing_page_fanout(
        spark, write_tables(tmp_path, responses=log, crawl_facets=facets)
    )
    assert rows(requests_df.groupBy("facet").count()) == [
        ("0", 1),
        ("59", 2),
        ("60", 3),
    ]


def test_cursor_pagination_stops_at_page_limit(spark, tmp_path):
    facets = [
        {"facet": f"limit {n}", "provider": "repos", "base_url": "u", "max_pages": n}
        for n in (1, 2)
    ]
    log = [repo_page(n, f"limit {n}", None, "next") for n in (1, 2)] + [
        repo_page(3, "done", None, "x", more=False)
    ]
    frontier_df = crawl.repo_cursor_frontier(
        spark, write_tables(tmp_path, responses=log, crawl_facets=facets)
    )
    assert rows(frontier_df) == [("limit 2", "next", "limit 2-next", 1)]


def test_request_budget_excludes_final_partial_batch(spark, tmp_path):
    ids = range(120, 0, -1)
    page = {
        "patterns": [
            {"id": pattern_id, "permalink": str(pattern_id)} for pattern_id in ids
        ]
    }
    data_dir = write_tables(
        tmp_path, responses=[make_response(1, "patterns search", page)]
    )
    keys = [
        "ids=" + "+".join(map(str, ids[start : start + 50])) for start in (0, 50, 100)
    ]

    with configured(spark, {"spark.findaid.patternDetails": "ids="}):
        all_batches_df = crawl.pattern_detail_batches(spark, data_dir, batch_size=50)
        assert rows(all_batches_df) == [
            (0, 50, keys[0]),
            (1, 50, keys[1]),
            (2, 20, keys[2]),
        ]
        assert rows(crawl.pattern_first_batches(spark, data_dir)) == [
            (0, keys[0]),
            (1, keys[1]),
        ]


def test_late_arriving_response_does_not_revert_url_change(spark, tmp_path):
    def make_repo_response(seq, hours, url):
        edges = [{"node": {"id": "R", "url": url}}]
        return make_response(
            seq, "repos search", {"data": {"search": {"edges": edges}}}, hours
        )

    log = [
        make_repo_response(1, 0, "old"),
        make_repo_response(2, 9, "new"),
        make_repo_response(3, 1, "old"),
    ]
    url_changes_df = crawl.repo_url_moves(
        spark, write_tables(tmp_path, responses=log * 2)
    )
    assert rows(url_changes_df, "old_url", "current_url", "sightings") == [
        ("old", "new", 2)
    ]
