"""Tests for the physical plan properties that determine performance at scale."""

import pytest

from findaid.operators import catalog, providers
from findaid.plans import crawl, keyword_search, reports, web_search
from findaid.plans.providers import flatten_pattern_hits, flatten_thing_hits
from findaid.sources.responses import (
    get_current_responses_with_errors,
    read_current_responses,
)
from findaid.sources.tables import read_table
from tests.support import (
    configured,
    physical_plan,
    make_response,
    rows,
    count_scanned_rows,
    count_shuffled_rows,
    write_tables,
)


def test_hits_and_details_share_one_filtered_scan(spark, tmp_path, odd_rows):
    responses_by_key = {row["request_key"]: row for row in odd_rows["responses"]}
    data_dir = write_tables(tmp_path, responses=list(responses_by_key.values()))
    things_df = providers.build_thing_table(
        read_current_responses(spark, data_dir, *providers.THING_TABLE_INPUT)
    )
    things_df.collect()
    assert physical_plan(things_df).count("FileScan") == 1
    assert "EqualTo(status_code,200)" in physical_plan(things_df)


@pytest.mark.parametrize(
    "job",
    [
        crawl.first_page_requests,
        keyword_search.search_corpus,
        keyword_search.keyword_tokens,
        web_search.web_tokens,
    ],
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, odd_data, job):
    plan = physical_plan(job(spark, odd_data))
    assert "Exchange" not in plan and "Python" not in plan


def test_provider_listings_scan_only_their_own_responses(spark, tmp_path):
    log = [
        make_response(n, "things detail", {"id": n, "public_url": f"t/{n}"})
        for n in range(100)
    ]
    log.append(
        make_response(
            100,
            "repos search",
            {"data": {"search": {"edges": [{"node": {"url": "r/a"}}]}}},
        )
    )
    responses = read_table(spark, write_tables(tmp_path, responses=log), "responses")
    listings_df = catalog.union_listings(
        get_current_responses_with_errors(responses, *catalog.LISTING_INPUT)[0]
    )
    assert len(listings_df.collect()) == len(log)
    assert count_scanned_rows(listings_df) == len(log)


def test_reports_prune_unused_columns(spark, odd_data):
    assert "ReadSchema: struct<url:string>" in physical_plan(
        reports.host_counts(spark, odd_data)
    )


def test_only_required_fields_are_decoded(spark, odd_data):
    plan = physical_plan(reports.topic_counts(spark, odd_data))
    assert (
        plan.count(
            "StructField(repositoryTopics,StructType(StructField(edges,ArrayType(StructType"
        )
        == 1
    )
    assert "stargazerCount" not in plan


@pytest.mark.parametrize(
    "job",
    [
        flatten_thing_hits,
        flatten_pattern_hits,
        crawl.pattern_first_hits,
        crawl.facet_hit_lists,
    ],
)
def test_search_response_jobs_push_down_kind_filter(spark, tmp_path, job):
    endpoints = ["things search", "things detail", "patterns search", "patterns detail"]
    data_dir = write_tables(
        tmp_path,
        responses=[make_response(*args, {}) for args in enumerate(endpoints)],
        crawl_facets=[],
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        [scan] = [
            line
            for line in physical_plan(job(spark, data_dir)).splitlines()
            if "body:string" in line
        ]
    assert "EqualTo(kind,search)" in scan.partition("PushedFilters")[2]


def test_request_key_shared_across_kinds_has_one_current_response(spark, tmp_path):
    first_page = {"paginator": {"page": 1, "page_count": 2}, "patterns": [{"id": 7}]}
    log = [
        make_response(seq, "patterns search", first_page, request_key=key)
        for seq, key in [(2, "a"), (3, "b"), (4, "c")]
    ]
    # The response body for "c" is deliberately truncated.
    details = [(5, "a", {}), (1, "b", {}), (6, "c", "{"), (7, "b&page=2", {})]
    log += [
        make_response(seq, "patterns detail", body, request_key=key)
        for seq, key, body in details
    ]
    data_dir = write_tables(tmp_path, responses=log)

    assert rows(flatten_pattern_hits(spark, data_dir), "seq") == [(3,), (4,)]
    requests = rows(crawl.pattern_page_fanout(spark, data_dir), "request_key", "landed")
    assert requests == [("b&page=2", True), ("c&page=2", False)]


def test_exclusion_only_search_results_are_not_shuffled(spark, tmp_path):
    listings = [
        {"row_id": n, "url": f"u{n}", "description": "cup" if n else "lid"}
        for n in range(200)
    ]
    clauses = [
        {"clause_id": n, "search_id": n, "term": "lid", "presence": "prohibited"}
        for n in range(50)
    ]
    data_dir = write_tables(
        tmp_path, listings=listings, search_clauses=clauses, stop_words=[]
    )
    results_df = web_search.search_presence(spark, data_dir)
    assert len(results_df.collect()) == 199 * 50
    assert count_shuffled_rows(results_df) <= 200 + 50
