import json
from collections import Counter, defaultdict
from datetime import datetime
from itertools import product
from random import Random

import pytest

from findaid.operators import audits
from findaid.plans import keyword_search, response_log
from findaid.sources import files
from findaid.sources.store import Store
from findaid.sources.tables import read_table
from findaid.sources.workspace import checkpoint
from tests.support import (
    assert_matches_sql,
    configured,
    list_data_files,
    make_response,
    rows,
    count_shuffled_rows,
    write_tables,
)


def write_landing_file(path, *records):
    path.parent.mkdir(exist_ok=True)
    lines = (
        (
            record
            if isinstance(record, str)
            else json.dumps(record, default=datetime.isoformat)
        )
        for record in records
    )
    path.write_text("\n".join(lines))


def test_ingest_loads_each_file_once_and_quarantines_invalid_responses(spark, tmp_path):
    valid = make_response(
        1,
        "things detail",
        '{"é": 1}',
        hours=1 / 3_600_000_000,
        url="https://api.example/1?a=b?c",
    )
    failures = [
        make_response(2, "repos search", "{}", status_code=203),
        make_response(3, "repos search", None, status_code=None),
    ]
    # Intentionally corrupted records.
    corrupted = [
        make_response(4, "repos search", "{} x"),
        '{"seq": 5, "bo',
        '{"status_code": 200, "body": "{}"}',
    ]
    write_landing_file(tmp_path / "in" / "1.json", valid, valid, *failures, *corrupted)
    initial_df = response_log.ingest_responses(
        spark, f"{tmp_path}/in", f"{tmp_path}/out"
    )

    assert rows(initial_df, "seq", "verdict", "copies", "body_bytes") == [
        (None, "unreadable", 1, None),
        (None, "unreadable", 1, 2),
        (1, "ok", 2, 9),
        (2, "bad_status", 1, 2),
        (3, "no_answer", 1, None),
        (4, "corrupt", 1, 4),
    ]
    [accepted] = initial_df.filter("seq = 1").toArrow().to_pylist()
    assert (accepted["fetched_at"], accepted["endpoint"]) == (
        valid["fetched_at"],
        "https://api.example/1",
    )
    written_files = list_data_files(tmp_path / "out")
    assert any(
        "zone=accepted/provider=things/kind=detail" in file for file in written_files
    )

    assert rows(
        response_log.ingest_responses(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    ) == rows(initial_df)
    assert list_data_files(tmp_path / "out") == written_files
    write_landing_file(tmp_path / "in" / "2.json", valid)
    updated_df = response_log.ingest_responses(
        spark, f"{tmp_path}/in", f"{tmp_path}/out"
    )
    assert rows(updated_df.filter("verdict = 'ok'"), "seq", "copies") == [(1, 3)]


def test_ingest_classifies_adversarial_bodies_correctly(spark, tmp_path):
    # These bodies are crafted to trigger JSON validation edge cases.
    valid = [
        '{"_end_of_text_":"x"}',
        '{"a":' + "[" * 1_100 + "]" * 1_100 + "}",
        '{"a":' + "1" * 1_200 + "}",
    ]
    malformed = ['{},{"_end_of_text_":true}]} <html>', '{}],"items":[{}']
    write_landing_file(
        tmp_path / "in" / "1.json",
        *(
            make_response(seq, "things detail", body)
            for seq, body in enumerate(valid + malformed)
        ),
    )
    verdicts = rows(
        response_log.ingest_responses(spark, f"{tmp_path}/in"), "seq", "verdict"
    )
    assert verdicts == list(enumerate(["ok"] * 3 + ["corrupt"] * 2))


def test_upsert_merges_only_days_with_new_responses(spark, tmp_path):
    def make_poll_response(seq, hours, **columns):
        return make_response(
            seq, "things detail", {"id": seq}, hours, request_key="polled", **columns
        )

    data_dir = write_tables(
        tmp_path, responses=[make_poll_response(1, 0), make_poll_response(2, 24)]
    )
    response_log.response_store_upsert(spark, data_dir, data_dir)
    write_tables(
        tmp_path,
        responses=[
            make_poll_response(3, 1),
            make_poll_response(4, 48, status_code=500),
        ],
    )
    latest_df = response_log.response_store_upsert(spark, data_dir, data_dir)

    assert rows(latest_df, "seq") == [(3,)]
    assert len(list((tmp_path / "response_store" / "manifests").glob("*.json"))) == 4


def test_upsert_interrupted_between_days_is_readable_and_resumable(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path,
        responses=[
            make_response(day, "things detail", {}, 24 * day) for day in range(3)
        ],
    )
    original_publish = files.publish_json

    def fail_after_first_manifest(session, path, manifest):
        if not path.endswith("/1.json"):
            raise OSError("The file system has gone away.")
        original_publish(session, path, manifest)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "publish_json", fail_after_first_manifest)
        response_log.response_store_upsert(spark, data_dir, data_dir)
    assert rows(
        Store(spark, f"{data_dir}/response_store").read(response_log.LATEST_RESPONSES),
        "seq",
    ) == [(0,)]
    assert rows(
        response_log.response_store_upsert(spark, data_dir, data_dir), "seq"
    ) == [(0,), (1,), (2,)]


def test_compacted_log_keeps_one_body_per_version(spark, tmp_path):
    responses = [
        make_response(seq, "things detail", {"v": v}, request_key="polled")
        for seq, v in enumerate([1, 1, 2, 1])
    ]
    data_dir = write_tables(tmp_path, responses=responses * 2)
    response_log.response_log_compact(spark, data_dir, data_dir)
    stored_rows = rows(
        spark.read.parquet(f"{data_dir}/compacted_log"), "version", "fetches", "body"
    )
    assert stored_rows == [(1, 2, '{"v": 1}'), (2, 1, '{"v": 2}'), (3, 1, '{"v": 1}')]


def test_refetches_are_deduplicated_before_shuffling_bodies(spark, tmp_path):
    responses = [
        make_response(seq, "things detail", {"v": seq // 1_000}, request_key="polled")
        for seq in range(3_000)
    ]
    responses_df = read_table(
        spark, write_tables(tmp_path, responses=responses), "responses"
    )
    versions_df = checkpoint(audits.get_body_versions(responses_df))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        compacted_df = audits.with_first_bodies(versions_df, 3, responses_df)
        assert sorted(row.first_seq for row in compacted_df.collect()) == [
            0,
            1_000,
            2_000,
        ]
    assert 3 <= count_shuffled_rows(compacted_df) < 100


def test_schema_inference_writes_one_file_per_endpoint(spark, odd_data, tmp_path):
    fields_df = response_log.payload_schema_infer(spark, odd_data, str(tmp_path))
    assert len(list_data_files(tmp_path / "payload_schemas")) == 5
    stored_df = spark.read.schema(fields_df.schema).json(f"{tmp_path}/payload_schemas")
    assert_matches_sql(
        stored_df.select(*fields_df.columns), "payload_schema_infer", odd_data
    )


def test_schema_inference_detects_types_of_edge_case_literals(spark, tmp_path):
    hits = r"""[1, "{\"text\": 1}", [{"nested": 1}], null,
        {"a\":" : "b\": ", "slash": "\\", "quoted": "12", "empty": "", "word": "null", "tiny": -1e-3, "none": null}]"""
    data_dir = write_tables(
        tmp_path, responses=[make_response(1, "things search", f'{{"hits": {hits}}}')]
    )
    field_types = dict(
        rows(response_log.payload_schema_infer(spark, data_dir), "field", "json_type")
    )
    string_fields = dict.fromkeys(['a":', "slash", "quoted", "empty", "word"], "string")
    assert field_types == {**string_fields, "tiny": "number", "none": "null"}


def test_size_quantiles_are_within_half_a_percentage_point(spark, tmp_path):
    rng = Random(1)
    sizes = {
        "search": [int(rng.paretovariate(2) * 300) for _ in range(20_000)],
        "detail": [9],
    }
    bodies = [(kind, "{}".ljust(size)) for kind in sizes for size in sizes[kind]] + [
        ("detail", "not usable")
    ]
    responses = [
        make_response(seq, f"things {kind}", body)
        for seq, (kind, body) in enumerate(bodies)
    ]
    data_dir = write_tables(tmp_path, responses=responses + responses[:1] * 9_000)
    result = response_log.approx_body_size_quantiles(spark, data_dir).collect()

    assert sorted((row.kind, row.percent) for row in result) == list(
        product(sorted(sizes), (50, 90, 99))
    )
    for row in result:
        group = sizes[row.kind]
        assert (row.response_count, row.max_bytes, row.size_bytes in group) == (
            len(group),
            max(group),
            True,
        )
        assert (
            100 * sum(size <= row.size_bytes for size in group) / len(group)
            >= row.percent - 0.5
        )
        assert (
            100 * sum(size < row.size_bytes for size in group) / len(group)
            <= row.percent + 0.5
        )


def test_crawl_reach_is_estimated_incrementally_without_earlier_responses(
    spark, tmp_path
):
    rng, items_by_day = Random(2), defaultdict(list)
    for day in range(2):
        pages = [[rng.randrange(40_000) for _ in range(100)] for _ in range(200)]
        items_by_day[day] = [item for page in pages for item in page]
        bodies = (
            {"hits": [None, {}, *({"id": item} for item in page)]} for page in pages
        )
        responses = [
            make_response(1000 * day + page_index, "things search", body, 24 * day)
            for page_index, body in enumerate(bodies)
        ]
        day_dir = write_tables(tmp_path / str(day), responses=responses * 2)
        reach_df = response_log.approx_crawl_reach(spark, day_dir, str(tmp_path))

    assert rows(reach_df, "provider", "hits") == [("things", 20_000)] * 2
    first, second = reach_df.orderBy("fetch_date").collect()
    exact_counts = [
        len(set(items))
        for items in (
            items_by_day[0],
            items_by_day[0],
            items_by_day[1],
            items_by_day[0] + items_by_day[1],
        )
    ]
    assert [
        first.day_items,
        first.total_items,
        second.day_items,
        second.total_items,
    ] == pytest.approx(exact_counts, rel=0.05)


def test_frequent_words_are_found_when_vocabulary_exceeds_sketch_size(spark, tmp_path):
    rng = Random(3)
    words = ["".join(letters) for letters in product("abcdefghijklmnopqrst", repeat=4)]
    tokens = rng.choices(
        words, [1 / rank**0.9 for rank in range(1, len(words) + 1)], k=300_000
    )
    readmes = [" The ".join(tokens[start::50]) for start in range(50)] + [
        None,
        "",
        "123",
    ]
    snapshots = [{"readme": text} for text in readmes]
    data_dir = write_tables(
        tmp_path, repo_snapshots=snapshots, stop_words=[{"word": "the"}]
    )
    frequent_words = keyword_search.approx_frequent_words(spark, data_dir).collect()
    exact_counts, total = Counter(tokens), len(tokens)

    assert {row.token for row in frequent_words} >= {
        word for word, count in exact_counts.items() if count >= 0.002 * total
    }
    for token, estimate, total_tokens in frequent_words:
        assert total_tokens == total
        assert (
            exact_counts[token] >= 0.001 * total >= abs(estimate - exact_counts[token])
        )


@pytest.mark.parametrize(
    "job",
    [
        response_log.approx_body_size_quantiles,
        response_log.approx_crawl_reach,
        keyword_search.approx_frequent_words,
    ],
)
def test_approximate_jobs_return_no_rows_for_empty_input(spark, empty_data, job):
    assert job(spark, empty_data).collect() == []
