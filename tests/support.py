"""Test helpers to write input tables, run reference SQL on them, and compare results regardless of row order."""

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from findaid.plain_sql import load_statement
from findaid.sources.tables import SCHEMAS, table_path

NOON = datetime(2026, 3, 1, 12, tzinfo=UTC)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named input table. Omitted columns are null."""
    for name, table_rows in tables.items():
        table_dir = Path(table_path(str(data_dir), name))
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(table_rows, schema),
            table_dir / f"{uuid4().hex}.parquet",
        )
    return str(data_dir)


def make_response(
    seq: int, endpoint: str, body: object, hours: float = 0, **columns: object
) -> dict:
    """A good answer from an endpoint such as `things search`, fetched some hours after `NOON`."""
    provider, kind = endpoint.split()
    return {
        "seq": seq,
        "provider": provider,
        "kind": kind,
        "request_key": f"request {seq}",
        "url": f"https://api.example/{seq}",
        "status_code": 200,
        "fetched_at": NOON + timedelta(hours=hours),
        "body": json.dumps(body) if isinstance(body, dict) else body,
        **columns,
    }


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def physical_plan(result: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan once the result has been collected."""
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def sum_plan_metric(result: DataFrame, metric_name: str, node_prefix: str = "") -> int:
    """Sum a metric over the plan nodes whose names start with `node_prefix`. Collect the result first."""
    total = 0
    stack = [result._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            if node.metrics().contains(metric_name) and node.nodeName().startswith(
                node_prefix
            ):
                total += node.metrics().apply(metric_name).value()
            stack += [
                node.children().apply(index) for index in range(node.children().size())
            ]
    return total


def count_shuffled_rows(result: DataFrame) -> int:
    """Count the rows written by all shuffles. Collect the result first."""
    return sum_plan_metric(result, "shuffleRecordsWritten")


def count_scanned_rows(result: DataFrame) -> int:
    """Count the rows read by all Parquet scans, excluding skipped row groups. Collect the result first."""
    return sum_plan_metric(result, "numOutputRows", "Scan parquet")


def list_data_files(directory: Path) -> set[str]:
    """Return the relative paths of all data files under a directory. Every write generates new file names."""
    return {str(path.relative_to(directory)) for path in directory.rglob("part-*")}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in Path(data_dir).glob("*.parquet"):
            source = table / "**" / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        sorted(map(_parse_json_values, table.to_pylist()), key=_exact_values)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame, statement_name: str, data_dir: str) -> None:
    assert_same_rows(
        result.toArrow(), run_sql(load_statement(statement_name), data_dir)
    )


def rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples sorted by those columns."""
    selected_df = result.select(*columns) if columns else result
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def _parse_json_values(row: dict) -> dict:
    """Parse the row's `*_json` columns so that comparisons ignore JSON formatting."""
    return {
        name: json.loads(value) if value and name.endswith("_json") else value
        for name, value in row.items()
    }


def _exact_values(row: dict) -> list[str]:
    non_float_values = (value for value in row.values() if not isinstance(value, float))
    return [
        repr(value.timestamp() if isinstance(value, datetime) else value)
        for value in non_float_values
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
