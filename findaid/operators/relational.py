"""Relational building blocks that tolerate heavily skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from findaid.functions.lists import or_empty
from findaid.sources import files
from findaid.sources.workspace import checkpoint_with_metrics

# The size limit for `broadcast_if_small`, measured as serialized JSON.
BROADCAST_BYTES = 32 * 2**20
ROW_BYTES = "coalesce(sum(octet_length(to_json(struct(*)))), 0)"

_RANGE_CHUNK = 10_000
_SPLIT_BYTES = 128 * 2**20
_BLOOM_FILTER_WORDS = BROADCAST_BYTES // 16


def _quote_columns(columns: Iterable[str]) -> list[str]:
    return [f"`{column}`" for column in columns]


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: str,
    order: Sequence[str],
    aggregates: dict[str, str],
) -> DataFrame:
    values = ", ".join(
        _quote_columns(column for column in rows.columns if column not in keys)
    )
    grouped = rows.groupBy(*keys).agg(
        F.expr(f"{agg_func}(struct({values}), struct({', '.join(order)})) AS _row"),
        *(F.expr(f"{sql} AS `{name}`") for name, sql in aggregates.items()),
    )
    row_columns = [
        f"`{column}`" if column in keys else f"_row.`{column}`"
        for column in rows.columns
        if column not in aggregates
    ]
    return grouped.selectExpr(*row_columns, *_quote_columns(aggregates))


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return each key's first row, ordered by the SQL expressions `order`, plus SQL aggregates over all its rows.

    This uses an aggregation rather than a window, so each task shuffles one row per key, however many it read.
    """
    return _deduplicate_by_key(rows, keys, "min_by", order, aggregates)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: str
) -> DataFrame:
    """Like `first_per_key`, but return the last row."""
    return _deduplicate_by_key(rows, keys, "max_by", order, aggregates)


def net_totals(rows: DataFrame, amount: str) -> DataFrame:
    """Sum the signed column `amount`, grouping by all other columns, and drop groups that sum to zero."""
    grouped = rows.groupBy(*(column for column in rows.columns if column != amount))
    return grouped.agg(F.sum(amount).alias(amount)).filter(f"`{amount}` != 0")


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that are evaluated only once per row.

    Catalyst inlines an expression into every downstream filter that references it, which would decode a body several
    times, and it evaluates an expression next to an explode once per element. Wrapping it in a generator prevents both.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def allow_skew_split(rows: DataFrame) -> DataFrame:
    """Return the same rows, forcing a new shuffle in the next join or aggregation.

    Adaptive execution splits a skewed join key across tasks only if both sides come directly from the join's own
    shuffles, and if no later step relies on the join's partitioning. Reusing a partitioning would prevent that.
    """
    return rows.selectExpr("inline(array(struct(*)))")


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join onto `rows` the columns that only `table` has. Shared columns keep the value from `rows`, even if null.

    `rows` may be arbitrarily skewed on the join key: see `allow_skew_split`.
    """
    new_columns = [column for column in table.columns if column not in rows.columns]
    return rows.join(
        allow_skew_split(table.selectExpr(*_quote_columns([*keys, *new_columns]))),
        list(keys),
        how,
    )


def broadcast_below_limit(rows: DataFrame, measured_bytes: int) -> DataFrame:
    """Add a broadcast hint if the measured size (`ROW_BYTES`) is within the limit; otherwise joins shuffle."""
    return F.broadcast(rows) if measured_bytes <= BROADCAST_BYTES else rows


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a join side that is usually small and broadcast it if it fits, to avoid shuffling the large side."""
    rows, metrics = checkpoint_with_metrics(rows, bytes=ROW_BYTES)
    return broadcast_below_limit(rows, metrics["bytes"])


def bloom_prefilter(rows: DataFrame, keys: DataFrame, count: int) -> DataFrame:
    """Drop most `rows` that have no match in `keys`, without shuffling them. `count` is the row count of `keys`.

    The keys are broadcast as a Bloom filter of at most `_BLOOM_FILTER_WORDS` words, with each key setting three bits
    of one word. An exact join must follow to remove false positives.
    """
    hash_expr = f"xxhash64({', '.join(_quote_columns(keys.columns))})"
    word_index = F.expr(
        f"pmod(shiftright({hash_expr}, 18), {min(count // 4 + 1, _BLOOM_FILTER_WORDS)})"
    )
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    might_contain = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(bit_mask) == bit_mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null and keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive work. Large scans are unchanged."""
    spark = rows.sparkSession
    paths = rows.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        0 < len(paths) < cores
        and sum(files.size(spark, path) for path in paths) < cores * _SPLIT_BYTES
    )
    return rows.repartition(cores) if is_small else rows


def explode_range(rows: DataFrame, first: str, last: str, name: str) -> DataFrame:
    """Repeat each row for every integer from the SQL expression `first` to `last`; an empty range drops the row.

    The range is generated in chunks, so a huge one never has to fit in a single array.
    """
    chunks = rows.filter(f"{first} <= {last}").selectExpr(
        "*",
        f"explode(sequence(bigint({first}), bigint({last}), {_RANGE_CHUNK})) AS _start",
    )
    explode_expr = f"explode(sequence(int(_start), int(least(_start + {_RANGE_CHUNK - 1}, {last})))) AS `{name}`"
    return chunks.selectExpr("* EXCEPT (_start)", explode_expr)


def concat_lists(
    rows: DataFrame, keys: Sequence[str], order: str, values: str
) -> DataFrame:
    """Concatenate each key's `values` arrays, sorted by `order`. For results that are inherently one array per key."""
    sorted_arrays = (
        f"sort_array(collect_list(struct(`{order}`, `{values}`))).`{values}`"
    )
    return rows.groupBy(*keys).agg(F.expr(f"flatten({sorted_arrays}) AS `{values}`"))


def fill_defaults(rows: DataFrame, *columns: str) -> DataFrame:
    """Replace nulls with an empty string in string columns, and with an empty array in array columns."""
    array_columns = [
        column
        for column in columns
        if isinstance(rows.schema[column].dataType, ArrayType)
    ]
    string_columns = [column for column in columns if column not in array_columns]
    return rows.fillna("", string_columns).withColumns(
        {column: or_empty(column) for column in array_columns}
    )
