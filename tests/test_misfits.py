"""Tests that type mismatches leave the rest of a page intact. All response bodies are deliberately corrupted."""

import json
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from findaid.functions.json import from_json_object, had_misfits
from findaid.functions.misfits import find_type_mismatches
from findaid.plans import providers, response_log, snapshots
from findaid.sources.endpoints import ENDPOINTS
from findaid.streaming.catalog import stream_catalog_refresh
from tests.support import assert_matches_sql, make_response, rows, write_tables

MISMATCHED_VALUES = [
    "gone",
    "",
    '{"id": 7}',
    "[1]",
    'a "b": \\',
    3,
    2.5,
    10**30,
    True,
    [],
    [{"id": 8}],
    {},
    {"id": 9},
]
SCALARS = {
    "string": '{say "hi": \\é',
    "bigint": 2**40,
    "int": 3,
    "boolean": True,
    "timestamp": None,
}
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def generate_value(data_type, rng, corruption_rate=0.0):
    """Generate a value of `data_type`, randomly replacing parts with nulls or values of other types."""
    if rng.random() < corruption_rate and data_type.simpleString() not in (
        "string",
        "timestamp",
    ):
        return rng.choice([None, *MISMATCHED_VALUES])
    match data_type:
        case StructType(fields=fields):
            return {"data.search": 1} | {
                field.name: generate_value(field.dataType, rng, 0.1) for field in fields
            }
        case ArrayType(elementType=item_type):
            return [
                generate_value(item_type, rng, 0.25) for _ in range(rng.randrange(4))
            ]
        case MapType(valueType=item_type):
            return {
                key: generate_value(item_type, rng, 0.25)
                for key in rng.sample(["z", "7", "a.b", ""], 3)
            }
    return SCALARS[data_type.simpleString()]


def reference_decode(value, data_type, mismatches, path="$", pos=None):
    """Return the expected decoded value, appending any type mismatches to `mismatches`."""
    match value, data_type:
        case (None, _) | (_, StringType()):
            return (
                value if value is None or isinstance(value, str) else json.dumps(value)
            )
        case dict(), StructType(names=names):
            declared = (key for key in value if key in names)
            fields = {
                key: reference_decode(
                    value[key],
                    data_type[key].dataType,
                    mismatches,
                    f"{path}.{key}",
                    pos,
                )
                for key in declared
            }
            return dict.fromkeys(names) | fields
        case list(), ArrayType(elementType=item_type):
            return [
                reference_decode(
                    v, item_type, mismatches, f"{path}[{n}]", n if pos is None else pos
                )
                for n, v in enumerate(value)
            ]
        case dict(), MapType(valueType=item_type):
            positions = {key: n if pos is None else pos for n, key in enumerate(value)}
            return [
                (
                    key,
                    reference_decode(
                        value[key], item_type, mismatches, f"{path}.{key}", n
                    ),
                )
                for key, n in positions.items()
            ]
    expected = data_type.simpleString().partition("<")[0]
    if type(value) is type(SCALARS.get(expected)) and value < 2**63:
        return value
    text = value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))
    mismatches.append(
        {
            "pos": pos,
            "path": path,
            "expected": expected,
            "found": JSON_TYPES[type(value)],
            "value": text,
        }
    )
    return None


@pytest.mark.parametrize("endpoint", ENDPOINTS, ids=lambda endpoint: endpoint.name)
def test_decoding_nulls_only_mismatched_values_and_reports_each(spark, endpoint):
    schema = StructType.fromDDL(endpoint.schema)
    rng = Random(5)
    bodies = [generate_value(schema, rng) for _ in range(150)]
    df = spark.createDataFrame(
        pa.table({"body": [json.dumps(body, indent=1) for body in bodies]})
    )
    decoded_df = df.withColumn(
        "page", from_json_object("body", endpoint.schema)
    ).select(
        F.struct(*(F.col("page")[name].alias(name) for name in schema.names)).alias(
            "fields"
        ),
        F.expr(had_misfits("page")).alias("flagged"),
        find_type_mismatches("body", endpoint.schema).alias("found"),
    )
    for body, row in zip(bodies, decoded_df.toArrow().to_pylist(), strict=True):
        fields = reference_decode(body, schema, mismatches := [])
        assert row == {
            "fields": fields,
            "flagged": bool(mismatches),
            "found": mismatches,
        }


@pytest.fixture(scope="module")
def spoilt_log(tmp_path_factory):
    topics = {"edges": [7, {"node": {"topic": {"name": "aid"}}}]}
    nodes = [
        {"url": "r/a", "repositoryTopics": topics},
        {"url": "r/b", "forkCount": "2", "updatedAt": "soon"},
    ]
    zip_data = {
        "files": [{"url": "f1"}, "gone", {"url": "f2"}],
        "size": 12,
        "images": [{"url": "i1"}],
    }
    thing = {
        "id": 1,
        "public_url": "t/1",
        "zip_data": zip_data,
        "details_parts": ["", {"name": "Print"}],
    }
    log = [
        make_response(
            1,
            "repos search",
            {
                "data": {
                    "search": {"edges": [{"node": nodes[0]}, [], {"node": nodes[1]}]}
                }
            },
        ),
        make_response(
            2, "patterns search", {"patterns": [False, {"id": 5, "name": "Mitt"}]}
        ),
        make_response(
            3,
            "patterns detail",
            '{"patterns": {"4": "gone", "5": {"id": 5}, "4": {"id": 4}}}',
        ),
        make_response(
            4,
            "things search",
            {"total": "3", "hits": [{"id": 1}, '{"id": 9}', {"id": 2, "rating": 0.5}]},
        ),
        make_response(5, "things detail", thing),
        make_response(6, "things search", '{"hits": ['),
    ]
    return write_tables(tmp_path_factory.mktemp("spoilt"), responses=[*log, log[3]])


def test_valid_records_keep_their_positions(spark, spoilt_log):
    repos = rows(
        providers.repo_compact(spark, spoilt_log), "pos", "url", "fork_count", "topics"
    )
    assert repos == [(0, "r/a", None, ["aid"]), (2, "r/b", None, None)]
    assert rows(
        providers.flatten_pattern_hits(spark, spoilt_log), "pos", "pattern_id", "name"
    ) == [(1, 5, "Mitt")]
    assert rows(
        providers.flatten_pattern_details(spark, spoilt_log), "pos", "pattern_id"
    ) == [(1, 5), (2, 4)]
    assert rows(providers.flatten_thing_hits(spark, spoilt_log), "pos", "thing_id") == [
        (0, 1),
        (2, 2),
    ]
    assert rows(providers.thing_files_and_ancestors(spark, spoilt_log), "files") == [
        (["f1", "f2", "i1"],)
    ]
    assert rows(providers.thing_details_text(spark, spoilt_log), "details_text") == [
        ("<h2>Print</h2>\nPrint",)
    ]
    assert rows(stream_catalog_refresh(spark, spoilt_log), "url") == [
        ("r/a",),
        ("r/b",),
        ("t/1",),
    ]


def test_snapshot_keeps_positions_and_quarantines_mismatches_with_malformed_bodies(
    spark, spoilt_log, tmp_path
):
    fields = snapshots.snapshot_all_fields(spark, spoilt_log, str(tmp_path))
    assert rows(fields, "seq", "pos", "field", "number_value") == [
        (3, 1, "id", 5),
        (4, 0, "id", 1),
        (4, 2, "id", 2),
        (4, 2, "rating", 0.5),
    ]
    assert rows(
        spark.read.parquet(f"{tmp_path}/broken/thing_records"),
        "seq",
        "pos",
        "path",
        "value",
        "body",
    ) == [
        (4, None, "$.total", "3", None),
        (4, 1, "$.hits[1]", '{"id": 9}', None),
        (6, None, None, None, '{"hits": ['),
    ]


def test_provider_table_quarantines_mismatches_in_its_own_columns(
    spark, spoilt_log, tmp_path
):
    providers.repo_compact(spark, spoilt_log, str(tmp_path))
    assert rows(spark.read.parquet(f"{tmp_path}/broken/repos"), "pos", "value") == [
        (0, "7"),
        (1, "[]"),
        (2, "2"),
    ]


def test_quarantine_lists_each_mismatch_once(spark, spoilt_log):
    quarantine = response_log.quarantine_records(spark, spoilt_log)
    assert rows(quarantine, "seq", "pos", "path", "expected", "found", "value") == [
        (
            1,
            0,
            "$.data.search.edges[0].node.repositoryTopics.edges[0]",
            "struct",
            "number",
            "7",
        ),
        (1, 1, "$.data.search.edges[1]", "struct", "array", "[]"),
        (1, 2, "$.data.search.edges[2].node.forkCount", "bigint", "string", "2"),
        (1, 2, "$.data.search.edges[2].node.updatedAt", "timestamp", "string", "soon"),
        (2, 0, "$.patterns[0]", "struct", "boolean", "false"),
        (3, 0, "$.patterns.4", "struct", "string", "gone"),
        (4, None, "$.total", "bigint", "string", "3"),
        (4, 1, "$.hits[1]", "struct", "string", '{"id": 9}'),
        (5, 0, "$.details_parts[0]", "map", "string", ""),
        (5, 0, "$.zip_data.files[1]", "struct", "string", "gone"),
        (5, 0, "$.zip_data.size", "array", "number", "12"),
    ]
    assert_matches_sql(quarantine, "quarantine_records", spoilt_log)
