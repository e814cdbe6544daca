import gzip
import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from findaid.functions.json import from_json_object
from findaid.operators import catalog as catalog_operators
from findaid.operators.reports import SHORT_TAG_SET_SIZE
from findaid.plans import catalog, reports, web_search
from findaid.sources.exports import read_json_lines, write_json_lines
from findaid.sources.store import Store
from tests.support import assert_matches_sql, make_response, rows, write_tables


def listing(row_id, url, **values):
    return {"row_id": row_id, "provider": "things", "url": url, **values}


def thing(seq, url, **fields):
    return make_response(seq, "things detail", {"id": seq, "public_url": url, **fields})


def test_reports_count_duplicates_dropped_from_export(spark, tmp_path):
    duplicates = [
        thing(seq, "https://things.example/1", name=f"v{seq}", tags=[{"name": "Grip"}])
        for seq in (1, 2)
    ]
    # The error page is synthetic test data.
    data_dir = write_tables(
        tmp_path,
        responses=[
            *duplicates,
            make_response(3, "patterns detail", "<html>Busy</html>"),
        ],
    )

    assert rows(catalog.catalog_build(spark, data_dir, data_dir), "name", "tags") == [
        ("v1", ["Grip"])
    ]
    assert rows(spark.read.parquet(f"{data_dir}/reports/hosts")) == [
        ("things.example", 2)
    ]
    assert rows(spark.read.parquet(f"{data_dir}/reports/top_tags")) == [(1, "grip", 2)]
    assert rows(spark.read.parquet(f"{data_dir}/broken/catalog"), "seq") == [(3,)]


def test_reports_and_search_read_newly_built_catalog(spark, tmp_path):
    later_response = thing(2**48 + 1, "a", description="lid", tags=[{"name": "Grip"}])
    log = [later_response, thing(2, "a", description="cups"), thing(3, None)]
    catalog.catalog_build(
        spark, write_tables(tmp_path / "crawl", responses=log), f"{tmp_path}/site"
    )
    site_dir = write_tables(
        tmp_path / "site",
        keyword_queries=[{"query_id": 1, "query_text": "cup"}],
        stop_words=[],
    )

    assert rows(reports.tag_counts(spark, site_dir)) == [("grip", 1, 1)]
    assert rows(web_search.web_rank(spark, site_dir)) == [(1, "a", 1, 0.288)]


def test_export_is_lossless_and_overwrites_on_rerun(spark, odd_data, tmp_path):
    edge_cases = {
        "name": "",
        "description": 'a\r\n"b"\\\u2028\0😀',
        "stargazer_count": 2**62 + 1,
        "tags": [None, ""],
    }
    data_dir = write_tables(tmp_path, listings=[listing(1, "", **edge_cases)])
    expected = {"url": "", "fork_count": None, "license": None, **edge_cases}
    catalog.catalog_export(spark, odd_data, data_dir)

    assert [
        row.asDict()
        for row in catalog.catalog_export(spark, data_dir, data_dir).collect()
    ] == [expected]
    [part_file] = (tmp_path / "catalog").glob("*.json.gz")
    assert json.loads(gzip.decompress(part_file.read_bytes())) == expected
    schema = json.loads((tmp_path / "catalog.schema.json").read_text())
    assert {"name": "tags", "type": "array<string>"} in schema["fields"]

    part_file.unlink()
    with pytest.raises(ValueError, match="holds 0 rows, but 1 were written"):
        read_json_lines(spark, data_dir, "catalog", verify=True)


def test_text_over_default_parser_limit_round_trips_without_truncation(spark, tmp_path):
    body_expr = """concat('{"text": "', repeat('a', int(id)), '"}') AS body"""
    decoded_df = (
        spark.range(21_000_000, 21_000_001)
        .selectExpr(body_expr)
        .select(from_json_object("body", "text STRING").text)
    )
    write_json_lines(decoded_df.toDF("text"), str(tmp_path), "huge")
    assert rows(
        read_json_lines(spark, str(tmp_path), "huge").selectExpr("length(text) AS n")
    ) == [(21_000_000,)]


def test_validation_exports_exactly_the_search_documents(spark, odd_data, tmp_path):
    catalog.catalog_validate(spark, odd_data, str(tmp_path))
    assert_matches_sql(
        read_json_lines(spark, str(tmp_path), "documents"),
        "export_search_documents",
        odd_data,
    )


def test_upsert_is_idempotent_and_preserves_catalog_on_failure(
    spark, tmp_path, monkeypatch
):
    log = [thing(1, "b", name=""), thing(2, "c")]
    data_dir = write_tables(
        tmp_path, listings=[listing(1, "a"), listing(2, "b")], responses=log
    )
    assert rows(catalog.catalog_upsert(spark, data_dir, data_dir), "action") == [
        ("inserted",),
        ("kept",),
        ("updated",),
    ]
    rerun_rows = rows(catalog.catalog_upsert(spark, data_dir, data_dir))
    assert [row[:2] for row in rerun_rows] == [
        ("a", "kept"),
        ("b", "unchanged"),
        ("c", "unchanged"),
    ]

    failing_predicate = F.raise_error("url").isNull()
    monkeypatch.setattr(
        catalog_operators,
        "merge_catalogs",
        lambda stored_df, _: stored_df.filter(failing_predicate),
    )
    with pytest.raises(PySparkException):
        catalog.catalog_upsert(spark, data_dir, data_dir)
    assert (
        rows(Store(spark, f"{data_dir}/stored_catalog").read(catalog.CATALOG))
        == rerun_rows
    )


def test_custom_providers_are_unioned_by_name_and_passed_to_each_finalizer(spark):
    sources = {
        "shop": lambda: spark.sql("SELECT 'u' AS url, uuid() AS stamp"),
        "silent": lambda: None,
        "forum": lambda: spark.sql("SELECT 3 AS votes, 'v' AS url"),
    }
    finalizer_inputs = []
    finalizers = [lambda df: finalizer_inputs.append(rows(df))] * 2
    combined_df = catalog.combine_providers(
        spark, "", providers=sources, finalizers=finalizers
    )
    assert rows(combined_df, "provider", "url", "votes") == [
        ("forum", "v", 3),
        ("shop", "u", None),
    ]
    assert finalizer_inputs == [rows(combined_df)] * 2


def test_tag_pairs_are_complete_for_long_tag_lists(spark, tmp_path):
    common_tags = [f"tag {number}" for number in range(3 * SHORT_TAG_SET_SIZE)]
    tag_lists = [
        common_tags,
        common_tags[40:] + [f"rare {number}" for number in range(2_000)],
        common_tags[:3],
        common_tags[:3],
    ]
    data_dir = write_tables(
        tmp_path,
        listings=[listing(n, str(n), tags=tags) for n, tags in enumerate(tag_lists)],
    )
    assert_matches_sql(reports.tag_pairs(spark, data_dir), "tag_pairs", data_dir)


def test_handoff_reports_on_stored_crawl_and_overwrites_on_rerun(spark, tmp_path):
    def make_thing_response(seq, url, description, *tags, request_key=None):
        body = {
            "id": seq,
            "public_url": url,
            "description": description,
            "tags": [{"name": tag} for tag in tags],
        }
        return make_response(seq, "things detail", body, request_key=request_key or url)

    log = [
        make_thing_response(1, "https://a.example/1", "Jar", "Grip", "grip"),
        make_thing_response(2, "https://b.example/2", "Cups", "Aid"),
    ]
    queries = [
        {"query_id": 1, "query_text": "cup"},
        {"query_id": 2, "query_text": "spoon"},
    ]
    data_dir = write_tables(
        tmp_path / "in", responses=log, keyword_queries=queries, stop_words=[]
    )
    for _ in range(2):
        assert rows(catalog.catalog_handoff(spark, data_dir, str(tmp_path))) == [
            ("hosts", "a.example", 1, None, None),
            ("hosts", "b.example", 1, None, None),
            ("search", "1", 1, "https://b.example/2", 0.693),
            ("search", "2", 0, None, None),
            ("tags", "aid", 1, None, None),
            ("tags", "grip", 2, None, None),
        ]

    write_tables(
        tmp_path / "in",
        responses=[
            make_thing_response(
                3, "https://a.example/3", "Spoon", request_key="https://b.example/2"
            )
        ],
    )
    assert rows(catalog.catalog_handoff(spark, data_dir, str(tmp_path))) == [
        ("hosts", "a.example", 2, None, None),
        ("search", "1", 0, None, None),
        ("search", "2", 1, "https://a.example/3", 0.693),
        ("tags", "grip", 2, None, None),
    ]
