"""Test selecting each request's current response before decoding. Truncated bodies are intentional."""

from dataclasses import replace
from random import Random

import pyarrow as pa
import pytest

from findaid.operators import bitmaps, providers
from findaid.plans import catalog, crawl
from findaid.sources import responses
from findaid.sources.endpoints import ENDPOINTS, THING_DETAIL
from findaid.sources.responses import (
    get_current_responses_with_errors,
    get_current_responses,
)
from findaid.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    physical_plan,
    make_response,
    rows,
    write_tables,
)

# An endpoint that fails the job if it decodes a stale body, marked by the string "replaced".
FAIL_ON_STALE_ENDPOINT = replace(
    THING_DETAIL.only("thing_id"),
    text="IF(contains(body, 'replaced'), raise_error('Decoded a replaced body'), body)",
)


def test_decodes_only_latest_response_with_limited_lookback_when_malformed(
    spark, tmp_path
):
    stale = {"id": 0, "name": "replaced"}
    fresh = {"id": 1}
    bodies = {f"polled {n}": [*[stale] * 99, fresh] for n in range(5)}
    bodies["once broken"] = [stale, "{", *[stale] * 97, fresh]
    bodies["now broken"] = [*[stale] * 95, *[{"id": 2}] * 3, fresh, "{"]
    bodies["long broken"] = [*[stale] * 279, *[{"id": 2}] * 14, fresh, *["{"] * 6]
    bodies["never good"] = ["{", None]
    log = [
        make_response(
            1_000 * key_index + attempt, "things detail", body, request_key=key
        )
        for key_index, key in enumerate(bodies)
        for attempt, body in enumerate(bodies[key])
    ]
    rate_limited = make_response(
        10_000, "things detail", stale, request_key="polled 0", status_code=429
    )
    responses_df = read_table(
        spark,
        write_tables(tmp_path, responses=[*log, *log[90:110], rate_limited]),
        "responses",
    )
    expected = [(row["seq"], 1) for row in log if row["body"] == '{"id": 1}']

    assert (
        rows(
            providers.extract_thing_details(
                get_current_responses(responses_df, FAIL_ON_STALE_ENDPOINT)
            ),
            "seq",
            "thing_id",
        )
        == expected
    )
    current_df, malformed_df = get_current_responses_with_errors(
        responses_df, FAIL_ON_STALE_ENDPOINT
    )
    assert (
        rows(providers.extract_thing_details(current_df), "seq", "thing_id") == expected
    )
    assert rows(malformed_df, "seq") == [
        (row["seq"],) for row in log if row["body"] in ("{", None)
    ]


def test_preselection_matches_decoding_all_responses(spark, odd_data, monkeypatch):
    monkeypatch.setattr(bitmaps, "WORDS_PER_PASS", 4)
    results = []
    for threshold in (10**9, 0):
        monkeypatch.setattr(responses, "ANSWERS_WORTH_PICKING", threshold)
        result_dfs = get_current_responses_with_errors(
            read_table(spark, odd_data, "responses"),
            *(e.only("item_id") for e in ENDPOINTS[1:]),
        )
        results.append([rows(df) for df in result_dfs])
    assert results[0] == results[1] and all(results[0])


@pytest.mark.parametrize("job", [catalog.catalog_build, crawl.pattern_first_hits])
def test_jobs_match_reference_sql_with_preselection(spark, odd_data, monkeypatch, job):
    monkeypatch.setattr(responses, "ANSWERS_WORTH_PICKING", 0)
    assert_matches_sql(job(spark, odd_data), job.__name__, odd_data)


def test_multi_pass_bitmap_flags_exact_membership_without_shuffle(spark, monkeypatch):
    monkeypatch.setattr(bitmaps, "WORDS_PER_PASS", 4)
    seqs = [-(2**63), *range(-200, 200), 2**63 - 1]
    selected_seqs = {seqs[0], *Random(1).sample(seqs, 80), seqs[-1]}
    df, selected_df = (
        spark.createDataFrame(pa.table({"seq": list(values)}))
        for values in (seqs, selected_seqs)
    )
    pass_dfs = list(bitmaps.flag_membership_in_passes(df, selected_df, "picked"))
    assert len(pass_dfs) == 3 and not any(
        "Exchange hash" in physical_plan(pass_df) for pass_df in pass_dfs
    )
    assert [row for pass_df in pass_dfs for row in rows(pass_df)] == [
        (seq, seq in selected_seqs) for seq in seqs
    ]
