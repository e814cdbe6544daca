import logging
from datetime import date
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from findaid.operators import relational
from findaid.plans import history, keyword_search, snapshots
from findaid.sources.snapshots import ROWS_PER_DAY, read_date_partition
from findaid.sources.tables import SCHEMAS, read_table
from tests.odd_tables import DAYS
from tests.support import (
    assert_matches_sql,
    list_data_files,
    make_response,
    rows,
    write_tables,
)

FIRST, SECOND = date(2026, 3, 1), date(2026, 3, 2)


def make_thing_page_response(seq, hours):
    return make_response(seq, "things search", {"hits": [{"id": seq}]}, hours)


def test_single_day_run_overwrites_only_its_partition(spark, tmp_path, caplog):
    data_dir = write_tables(
        tmp_path,
        responses=[make_thing_page_response(1, 0), make_thing_page_response(2, 24)],
    )
    snapshots.thing_snapshot_job(spark, data_dir, data_dir)
    write_tables(
        tmp_path,
        responses=[make_thing_page_response(3, 0), make_thing_page_response(4, 24)],
    )

    with caplog.at_level(logging.INFO, "findaid"):
        stored_df = snapshots.thing_snapshot_job(spark, data_dir, data_dir, SECOND)
    assert rows(stored_df, "snapshot_date", "thing_id") == [
        (FIRST, 1),
        (SECOND, 2),
        (SECOND, 4),
    ]
    assert f"Wrote 2 rows to {data_dir}/thing_snapshots.parquet" in caplog.messages


def test_snapshots_keep_funding_links_quarantine_corrupt_bodies_and_are_searchable(
    spark, tmp_path
):
    links = [{"platform": "CUSTOM", "url": "https://give.example"}]
    node = {
        "url": "https://code.example/a",
        "description": "Hats",
        "fundingLinks": links,
    }
    responses = [
        make_response(
            1, "repos search", {"data": {"search": {"edges": [{"node": node}]}}}
        ),
        # Intentionally truncated and duplicated.
        *[make_response(2, "repos search", '{"data": {')] * 2,
        make_response(3, "patterns search", {"patterns": [{"id": 7}]}),
        make_response(
            4,
            "patterns detail",
            {"patterns": {"7": {"id": 7, "permalink": "p", "notes": "a warm hat"}}},
        ),
    ]
    data_dir = write_tables(tmp_path, responses=responses, stop_words=[{"word": "a"}])
    snapshots.repo_snapshot_job(spark, data_dir, data_dir)
    snapshots.pattern_snapshot_job(spark, data_dir, data_dir)

    [repository] = read_table(spark, data_dir, "repo_snapshots").collect()
    assert [link.asDict() for link in repository.funding_links] == links
    assert rows(
        spark.read.parquet(f"{data_dir}/broken/repo_snapshots"), "seq", "body"
    ) == [(2, '{"data": {')]
    results_df = keyword_search.snapshot_keyword_search(spark, data_dir, "hat's", FIRST)
    assert rows(results_df, "rank", "field") == [
        (1, "description"),
        (2, "readme"),
        (3, "notes"),
    ]


def test_backfill_rewrites_only_partitions_with_late_responses(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        responses=[make_thing_page_response(1, 0), make_thing_page_response(2, 24)],
    )
    snapshots.thing_snapshot_job(spark, data_dir, data_dir)
    second_partition = tmp_path / "thing_snapshots.parquet" / f"snapshot_date={SECOND}"
    original_files = list_data_files(second_partition)
    write_tables(tmp_path, responses=[make_thing_page_response(3, 1)])

    report_df = snapshots.snapshot_backfill(spark, data_dir, data_dir)
    assert rows(report_df) == [(FIRST, 1, True, 1, 2), (SECOND, 0, False, 1, 1)]
    written_paths = set(tmp_path.rglob("*"))
    assert rows(snapshots.snapshot_backfill(spark, data_dir, data_dir)) == rows(
        report_df
    )
    assert set(tmp_path.rglob("*")) == written_paths
    assert rows(read_table(spark, data_dir, "thing_snapshots"), "thing_id") == [
        (1,),
        (2,),
        (3,),
    ]

    write_tables(tmp_path, responses=[make_thing_page_response(4, 2)])
    report_df = snapshots.snapshot_backfill(spark, data_dir, data_dir)
    assert rows(report_df) == [(FIRST, 2, True, 2, 3), (SECOND, 0, False, 1, 1)]
    assert list_data_files(second_partition) == original_files


@pytest.mark.parametrize("day", [None, SECOND])
def test_rerun_with_no_rows_clears_partition(spark, tmp_path, day):
    # The third body is intentionally truncated.
    responses = [
        make_thing_page_response(1, 0),
        make_thing_page_response(2, 24),
        make_response(3, "things search", "{", 24),
    ]
    faulty_dir = write_tables(tmp_path / "a", responses=responses)
    corrected_dir = write_tables(
        tmp_path / "b", responses=[make_response(2, "things search", {"hits": []}, 24)]
    )
    snapshots.thing_snapshot_job(spark, faulty_dir, str(tmp_path))

    assert rows(
        snapshots.thing_snapshot_job(spark, corrected_dir, str(tmp_path), day),
        "thing_id",
    ) == [(1,)]
    assert spark.read.parquet(f"{tmp_path}/broken/thing_snapshots").count() == 0


def test_row_ids_preserve_arrival_order_for_extreme_sequence_numbers(spark, tmp_path):
    seq_numbers = [-(2**62), 5, 2**47 + 9, 2**48 + 5, 2**63 - 1]
    data_dir = write_tables(
        tmp_path,
        responses=[
            *(make_thing_page_response(seq, 0) for seq in seq_numbers),
            make_thing_page_response(6, 24),
        ],
    )
    for day in (SECOND, FIRST):
        snapshots.thing_snapshot_job(spark, data_dir, data_dir, day)
    row_ids, thing_ids = zip(
        *rows(read_table(spark, data_dir, "thing_snapshots"), "row_id", "thing_id"),
        strict=True,
    )
    assert thing_ids == (*seq_numbers, 6) and len(set(row_ids)) == 6


def test_fields_are_preserved_under_schema_drift(spark, tmp_path):
    first_body = '{"hits": [{"name": "no id"}, {"id": 1, "Size": 0.0002, "a": 1, "a": "2", "parts": [1.50, {"b": null}]}]}'
    responses = [
        make_response(1, "things search", first_body),
        make_response(
            2,
            "things search",
            {"hits": [{"id": 1, "Size": "[1]", "new": True, "none": None}]},
            24,
        ),
        make_response(3, "patterns search", {"patterns": [{"id": 7}]}, 24),
        make_response(
            4,
            "patterns detail",
            {"patterns": {"8": {"id": 8}, "x": {"id": 7, "yarn": {}}}},
            24,
        ),
    ]
    data_dir = write_tables(tmp_path, responses=responses)
    snapshots.snapshot_all_fields(spark, data_dir, data_dir, FIRST)
    fields_df = snapshots.snapshot_all_fields(spark, data_dir, data_dir, SECOND)

    assert rows(fields_df.filter("field != 'id'")) == [
        ("patterns", 4, 1, "yarn", SECOND, 7, "object", None, None, "{}"),
        ("things", 1, 1, "Size", FIRST, 1, "number", None, 0.0002, None),
        ("things", 1, 1, "a", FIRST, 1, "string", "2", None, None),
        ("things", 1, 1, "parts", FIRST, 1, "array", None, None, '[1.50,{"b":null}]'),
        ("things", 2, 0, "Size", SECOND, 1, "string", "[1]", None, None),
        ("things", 2, 0, "new", SECOND, 1, "boolean", "true", None, None),
        ("things", 2, 0, "none", SECOND, 1, "null", None, None, None),
    ]


def test_full_records_need_one_scan_to_select_and_one_per_provider_to_write(
    spark, tmp_path, monkeypatch
):
    scans = []
    log_reads = []
    original_write = DataFrameWriter.parquet

    def record_scans_and_write(writer, *args, **kwargs):
        plan = writer._df._jdf.queryExecution().optimizedPlan().toString()
        scans.extend(
            line
            for line in plan.splitlines()
            if "Relation [" in line and "status_code" in line
        )
        log_reads.extend(
            path for path in writer._df.inputFiles() if "/responses.parquet" in path
        )
        original_write(writer, *args, **kwargs)

    # Synthetic data with intentional schema mismatches, truncated bodies and missing values.
    responses = [
        make_response(
            1,
            "patterns search",
            {"patterns": [{"id": 7}, {"id": 8}, {"id": 7}, {}, None]},
        ),
        make_response(
            2,
            "patterns detail",
            {"patterns": {"7": {"id": 7}, "8": {"id": 8}, "9": {"id": 9}}},
        ),
        make_response(
            3,
            "patterns detail",
            {"patterns": {"a": {"id": 7}, "b": None, "c": {"id": 7}, "d": {}}},
        ),
        make_response(4, "patterns detail", {"patterns": {"8": {"id": 8}}}, 24),
        make_response(5, "patterns search", "{"),
        make_response(6, "things search", {"hits": [{"id": 1}, "gone", {"id": 1}]}),
        make_response(7, "things search", None),
        make_response(None, "things search", {"hits": [{"id": 2}]}, 24),
    ]
    monkeypatch.setattr(DataFrameWriter, "parquet", record_scans_and_write)
    fields_df = snapshots.snapshot_all_fields(
        spark, write_tables(tmp_path, responses=responses * 2), str(tmp_path)
    )

    assert rows(fields_df, "seq", "pos", "item_id") == [
        (2, 1, 8),
        (3, 2, 7),
        (6, 0, 1),
        (6, 2, 1),
    ]
    for name, expected_errors in [
        ("pattern_records", [(5, None)]),
        ("thing_records", [(6, "$.hits[1]"), (7, None)]),
    ]:
        assert (
            rows(spark.read.parquet(f"{tmp_path}/broken/{name}"), "seq", "path")
            == expected_errors
        )
        stored_df = spark.read.parquet(f"{tmp_path}/{name}.parquet")
        assert [
            row[-1] % ROWS_PER_DAY for row in rows(stored_df, "seq", "pos", "row_id")
        ] == [1, 2]
    assert len(log_reads) == 1
    assert len(scans) - len(log_reads) == 3


def test_read_date_partition_skips_other_partitions(spark, odd_data, tmp_path):
    snapshots.snapshot_day_read(spark, odd_data, str(tmp_path))
    partition_df = read_date_partition(
        spark, f"{tmp_path}/repo_snapshot_archive", DAYS[1], SCHEMAS["repo_snapshots"]
    )
    assert all(f"snapshot_date={DAYS[1]}" in file for file in partition_df.inputFiles())
    assert set(rows(partition_df, "snapshot_date", "funding_links")) == {
        (DAYS[1], None)
    }


@pytest.mark.parametrize(
    "job", [history.repo_history_merge, keyword_search.keyword_index_refresh]
)
def test_restart_resumes_after_last_completed_day(spark, odd_rows, tmp_path, job):
    output_dir = tmp_path / "out"
    write_tables(tmp_path, stop_words=odd_rows["stop_words"])
    for days in (DAYS[:1], DAYS[1:]):
        new_rows = [
            row for row in odd_rows["repo_snapshots"] if row["snapshot_date"] in days
        ]
        write_tables(tmp_path, repo_snapshots=new_rows)
        job(spark, str(tmp_path), str(output_dir))
    written_files = list_data_files(output_dir)

    assert_matches_sql(
        job(spark, str(tmp_path), str(output_dir)), job.__name__, str(tmp_path)
    )
    assert list_data_files(output_dir) == written_files


@pytest.mark.parametrize("broadcast_bytes", [relational.BROADCAST_BYTES, -1])
def test_row_ids_are_sequential_within_each_day(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", broadcast_bytes)
    rng, responses = Random(3), []
    for seq in rng.sample(range(-(2**19), 2**20), 60):
        hits = rng.choices(
            [{"id": seq}, {"id": seq}, {"name": "no id"}, None], k=rng.randrange(6)
        )
        responses += [
            make_response(seq, "things search", {"hits": hits}, rng.choice([0, 24]))
        ] * rng.randint(1, 2)
    data_dir = write_tables(tmp_path, responses=responses)
    snapshots.thing_snapshot_job(spark, data_dir, data_dir)

    stored_rows = rows(
        spark.read.parquet(f"{data_dir}/thing_snapshots.parquet"),
        "snapshot_date",
        "seq",
        "pos",
        "row_id",
    )
    assert len(stored_rows) == sum(
        {page["seq"]: page["body"].count('"id"') for page in responses}.values()
    )
    for day in (FIRST, SECOND):
        row_numbers = [
            row[-1] - (day - date(1970, 1, 1)).days * ROWS_PER_DAY
            for row in stored_rows
            if row[0] == day
        ]
        assert row_numbers == list(range(1, len(row_numbers) + 1))


def test_readme_text_is_persisted_only_in_snapshot(spark, tmp_path, monkeypatch):
    def make_repo_page_response(seq):
        readmes = (Random(seq + pos / 8).randbytes(20_000).hex() for pos in range(5))
        edges = [
            {"node": {"url": "u", "object": {"text": readme}}} for readme in readmes
        ]
        return make_response(
            seq, "repos search", {"data": {"search": {"edges": edges}}}
        )

    def count_stored_bytes(directory):
        return sum(
            path.stat().st_size for path in (tmp_path / directory).rglob("part-*")
        )

    data_dir = write_tables(
        tmp_path / "log", responses=[make_repo_page_response(seq) for seq in range(10)]
    )
    monkeypatch.setattr(
        "findaid.sources.workspace.shared_folder",
        lambda spark: str(tmp_path / "shared"),
    )
    snapshots.repo_snapshot_job(spark, data_dir, str(tmp_path / "out"))
    assert 0 < count_stored_bytes("shared") < count_stored_bytes("out") / 50
