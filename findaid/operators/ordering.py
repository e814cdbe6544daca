"""Ranks and running aggregates over groups of any size.

A window sends each group to one task, and an unpartitioned window sends all rows to one task. These operators
instead split the sorted rows into equal-sized ranges (slices), process each slice independently, and carry one
small aggregate per slice across the boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from findaid.operators.relational import broadcast_if_small
from findaid.sources.workspace import checkpoint

Order = Sequence[Column | str]

_SLICE_BITS = 18
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_PRECEDING_SLICES_WINDOW = (
    f"OVER (PARTITION BY _group ORDER BY _slice {_PRECEDING_ROWS_FRAME})"
)
_PRECEDING_IN_SLICE_WINDOW = (
    f"OVER (PARTITION BY _group, _slice ORDER BY _place {_PRECEDING_ROWS_FRAME})"
)


def with_offsets(
    df: DataFrame,
    per: Sequence[str],
    seq_column: str,
    size_expr: str,
    name: str = "offset",
) -> DataFrame:
    """Add the sum of the SQL expression `size_expr` over the group's rows that have a smaller `seq_column`.

    `seq_column` is a sequence number, unique within its group, so fixed ranges of it form slices of bounded size.
    Unlike `OrderedGroups`, this needs no sampling and no checkpoint. `df` is read twice.
    """
    # A nullable join key would add a filter to only one scan of `df`, preventing shuffle reuse between the two.
    sliced = df.withColumns(
        {
            "_group": F.struct(*per),
            "_slice": F.struct(F.shiftright(seq_column, _SLICE_BITS)),
        }
    )
    totals = sliced.groupBy("_group", "_slice").agg(
        F.expr(f"sum({size_expr}) AS _total")
    )
    carries = totals.selectExpr(
        "_group",
        "_slice",
        f"coalesce(sum(_total) {_PRECEDING_SLICES_WINDOW}, 0) AS _carry",
    )
    with_carries = sliced.withColumn("_place", F.col(seq_column)).join(
        carries, ["_group", "_slice"]
    )
    offset = F.expr(
        f"_carry + coalesce(sum({size_expr}) {_PRECEDING_IN_SLICE_WINDOW}, 0)"
    )
    return with_carries.select(*df.columns, offset.alias(name)).filter(
        F.col(seq_column).isNotNull()
    )


def top_k(df: DataFrame, order: Order, k: int, per: Sequence[str] = ()) -> DataFrame:
    """Return the top `k` rows, overall or per group, with a 1-based `rank`. Each task emits only its local top `k`."""
    rank = F.row_number().over(Window.partitionBy(*per).orderBy(*order))
    if per:
        return df.withColumn("rank", rank).filter(f"rank <= {int(k)}")
    return df.orderBy(*order).limit(k).withColumn("rank", rank)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows sorted within their groups and range-partitioned into slices, so that a large group spans many tasks."""

    sliced: DataFrame

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Order) -> Self:
        """Range-partition and sort `df`. Boundaries are sampled, so a checkpoint stops recomputation changing them."""
        partitioned = (
            df.repartitionByRange(*keys, *order)
            .sortWithinPartitions(*keys, *order)
            .selectExpr(
                "*",
                "spark_partition_id() AS _slice",
                "monotonically_increasing_id() AS _place",
            )
        )
        return cls(
            checkpoint(partitioned).withColumn(
                "_group", F.struct(*keys) if keys else F.expr("_slice >= 0")
            )
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far, without the internal helper columns."""
        return self.sliced.drop("_group", "_slice", "_place")

    def with_rank(self, name: str) -> Self:
        """Add a 1-based row number within each group."""
        spans = self.sliced.groupBy("_group", "_slice").agg(
            F.expr("min(_place) AS start"), F.expr("count(*) AS size")
        )
        shifts = spans.selectExpr(
            "_group",
            "_slice",
            f"coalesce(sum(size) {_PRECEDING_SLICES_WINDOW}, 0) - start + 1 AS _shift",
        )
        with_shifts = self.sliced.join(broadcast_if_small(shifts), ["_group", "_slice"])
        return replace(
            self,
            sliced=with_shifts.selectExpr(
                "* EXCEPT (_shift)", f"_place + _shift AS `{name}`"
            ),
        )

    def with_running_sum(self, name: str, value: str) -> Self:
        """Add the sum of the SQL expression `value` over the group's rows up to and including the current row."""
        with_carries = self._with_carries("sum({})", _carry=f"sum({value})")
        total = f"{value} + coalesce(sum({value}) {_PRECEDING_IN_SLICE_WINDOW}, 0) + coalesce(_carry, 0)"
        return replace(
            self,
            sliced=with_carries.selectExpr("* EXCEPT (_carry)", f"{total} AS `{name}`"),
        )

    def with_running_xor(self, **values: str) -> Self:
        """Like `with_running_sum`, but add a running bitwise XOR of each value, which can't overflow."""
        carry_exprs = {
            f"_carry_{name}": f"bit_xor({value})" for name, value in values.items()
        }
        totals = (
            f"({value}) ^ coalesce(bit_xor({value}) {_PRECEDING_IN_SLICE_WINDOW}, 0) ^ coalesce(_carry_{name}, 0) AS `{name}`"
            for name, value in values.items()
        )
        with_carries = self._with_carries("bit_xor({})", **carry_exprs)
        return replace(
            self, sliced=with_carries.selectExpr("*", *totals).drop(*carry_exprs)
        )

    def with_previous(self, name: str, value: str) -> Self:
        """Add the last non-null value of the SQL expression `value` in the group's preceding rows."""
        with_carries = self._with_carries(
            "last({}, true)",
            _carry=f"max_by({value}, IF({value} IS NULL, NULL, _place))",
        )
        previous = f"coalesce(last({value}, true) {_PRECEDING_IN_SLICE_WINDOW}, _carry)"
        return replace(
            self,
            sliced=with_carries.selectExpr(
                "* EXCEPT (_carry)", f"{previous} AS `{name}`"
            ),
        )

    def _with_carries(self, merge_template: str, **agg_exprs: str) -> DataFrame:
        """Add columns that merge per-slice SQL aggregates over the group's preceding slices using `merge_template`."""
        aggregates = (F.expr(sql).alias(name) for name, sql in agg_exprs.items())
        per_slice = self.sliced.groupBy("_group", "_slice").agg(*aggregates)
        merge_exprs = (
            f"{merge_template.format(name)} {_PRECEDING_SLICES_WINDOW} AS {name}"
            for name in agg_exprs
        )
        carries = per_slice.selectExpr("_group", "_slice", *merge_exprs).dropna(
            how="all", subset=list(agg_exprs)
        )
        # Only a slice's first group can start in an earlier slice, so the broadcast has at most one row per slice.
        return self.sliced.join(F.broadcast(carries), ["_group", "_slice"], "left")


def with_row_number(
    df: DataFrame, order: Order, per: Sequence[str] = (), name: str = "rank"
) -> DataFrame:
    """Add a 1-based row number, overall or within each group. `order` should leave no ties."""
    return OrderedGroups.of(df, per, order).with_rank(name).rows
