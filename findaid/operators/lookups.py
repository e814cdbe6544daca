"""Key lookups that read a few rows of a large stored table without a full scan."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from findaid.functions.text import sql_in_list
from findaid.operators.relational import ROW_BYTES, broadcast_below_limit, lookup
from findaid.sources.workspace import checkpoint_with_metrics

# Maximum number of keys pushed down to the scan as literals. More keys would touch most of a table anyway.
MAX_PUSHED_KEYS = 10_000
# The minimum read size of a lookup. Smaller row groups would cost more in footers and seeks than they save.
ROW_GROUP_BYTES = 4 * 2**20


def get_lookup_write_options(*keys: str) -> dict[str, str]:
    """Return Parquet write options for a table that is sorted by its lookup keys.

    Parquet compares only the min and max of an IN list with a row group's statistics. A Bloom filter per row group
    checks each value individually, and is omitted where the row group's dictionary already does that.
    """
    bloom_options = {f"parquet.bloom.filter.enabled#{key}": "true" for key in keys}
    ndv_options = {f"parquet.bloom.filter.expected.ndv#{key}": "20000" for key in keys}
    return {"parquet.block.size": str(ROW_GROUP_BYTES), **bloom_options, **ndv_options}


def fetch_by_keys(table: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Inner join `table` with `wanted` on a string or integer `key`. `wanted` is materialized eagerly.

    If `wanted` is small, only the row groups that contain its keys are read, and `table` isn't shuffled.
    """
    wanted, metrics = checkpoint_with_metrics(
        wanted.filter(f"{key} IS NOT NULL"), rows="count(*)", bytes=ROW_BYTES
    )
    if metrics["rows"] <= MAX_PUSHED_KEYS:
        table = _filter_by_keys(
            table, key, {row[key] for row in wanted.select(key).collect()}
        )
    return lookup(
        table, broadcast_below_limit(wanted, metrics["bytes"]), [key], "inner"
    )


def fetch_by_bounded_keys(
    table: DataFrame, wanted: DataFrame, key: str, max_rows: int
) -> DataFrame:
    """Like `fetch_by_keys`, when `wanted` has at most `max_rows` rows. A small bound avoids the checkpoint."""
    if max_rows > MAX_PUSHED_KEYS:
        return fetch_by_keys(table, wanted, key)
    wanted_arrow = wanted.toArrow()
    filtered = _filter_by_keys(
        table, key, set(wanted_arrow[key].drop_null().to_pylist())
    )
    return lookup(
        filtered,
        broadcast_below_limit(
            table.sparkSession.createDataFrame(wanted_arrow), wanted_arrow.nbytes
        ),
        [key],
        "inner",
    )


def _filter_by_keys(table: DataFrame, key: str, values: set) -> DataFrame:
    if isinstance(table.schema[key].dataType, StringType) or not values:
        return table.filter(sql_in_list(key, values))
    return table.filter(f"{key} IN ({', '.join(map(str, sorted(values)))})")
