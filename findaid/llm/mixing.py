"""Weighted mixing of data sources with a low-discrepancy schedule.

A mix is a sequence of slots, each holding one fixed-size block of words. Slot `k` of `n` maps to the golden-ratio point
`k * step mod n` and is assigned to the source whose cumulative weight interval contains that point. Each source thus
gets exactly its quota of blocks, and roughly its share of any contiguous range of slots. A source's documents are
shuffled and concatenated once per epoch, then split into blocks; its `j`-th slot holds its `j`-th block.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findaid.llm.columns import unique_column_name, word_count
from findaid.operators.ordering import OrderedGroups, with_row_number
from findaid.operators.relational import broadcast_if_small
from findaid.session import run_concurrently
from findaid.sources.workspace import checkpoint

BLOCK_WORDS = 2048
# Per-source settings are sent to every task, so the number of sources is capped.
MAX_SOURCES = 200_000

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

# Distinguishes rows that share an id. Rows with the same content hash and `doc_id` are duplicates.
_CONTENT_HASH = "xxhash64(source, source IS NULL, text)"
_STEPS_TRIED = 64


@dataclass(frozen=True)
class Mix:
    """A plan for mixing sources.

    `documents` has one row `(row, doc_id, content, source, size, source_size, target)` per input row. `pieces` has one
    row `(slot, position, row, doc_id, content, epoch, first_word, n_words)` per sampled document span, where `position`
    is the word offset within the slot and `epoch` is the pass in which the span was sampled.
    """

    documents: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return `documents` with a `taken` column: the number of words sampled per document across all epochs."""
        totals = self.pieces.groupBy("row").agg(F.expr("sum(n_words) AS taken"))
        return (
            self.documents.join(totals, "row", "left")
            .fillna(0, ["taken"])
            .drop("row", "content")
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled `docs` in mix order, emitting the full row once for each epoch that samples from it."""
        epochs = self.pieces.groupBy("doc_id", "content", "epoch").agg(
            F.expr("min(struct(slot, position)) AS place")
        )
        plan_col = unique_column_name(docs, "plan")
        doc_positions = epochs.groupBy("doc_id", "content").agg(
            F.expr("collect_list(place) AS places")
        )
        plan = broadcast_if_small(doc_positions.select(F.struct("*").alias(plan_col)))
        joined = docs.join(
            plan,
            F.expr(
                f"doc_id <=> {plan_col}.doc_id AND {_CONTENT_HASH} = {plan_col}.content"
            ),
        )
        return (
            joined.withColumn(plan_col, F.explode(f"{plan_col}.places"))
            .orderBy(plan_col)
            .drop(plan_col)
        )


def round_robin_weights(*weights: float) -> Weights:
    """Return a function that assigns `weights` round-robin to sources, which are ordered by code point, null last."""
    return lambda sources: [
        weight for _, weight in zip(sources, cycle(weights), strict=False)
    ]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_passes: int = 1,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> Mix:
    """Plan a mix of `share` times the word count of `docs (doc_id, source, text)`, using at most `max_passes` epochs.

    Each source contributes its target, rounded to whole words. Null is treated as a source of its own, and sources
    missing from a weight mapping get weight 0. Null or empty texts have size 0 and are never sampled. Rows with null or
    duplicate ids are included. Long documents span multiple blocks. Other columns are ignored. The plan depends only on
    the rows and `seed`, not on row order or partitioning.
    """
    spark = docs.sparkSession
    doc_sizes = docs.select(
        "doc_id",
        F.expr(f"{_CONTENT_HASH} AS content"),
        "source",
        word_count().alias("size"),
    )
    doc_sizes = checkpoint(doc_sizes.withColumn("row", F.monotonically_increasing_id()))
    sources = _build_source_table(doc_sizes, weights, share, max_passes)
    source_lookup = F.broadcast(
        spark.createDataFrame(sources).withColumnRenamed("source", "listed")
    )
    joined = doc_sizes.join(source_lookup, F.expr("source <=> listed"))

    quotas = -(-sources["quota"].to_numpy() // block_words)
    slots, blocks = run_concurrently(
        spark,
        lambda: schedule(spark, quotas),
        lambda: _split_into_blocks(joined, block_words, seed),
    )
    spans = blocks.join(slots, ["source_number", "block"])
    return Mix(
        joined.select(
            "row", "doc_id", "content", "source", "size", "source_size", "target"
        ),
        spans.select(
            "slot",
            "position",
            "row",
            "doc_id",
            "content",
            "epoch",
            "first_word",
            "n_words",
        ),
    )


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], share: float, max_passes: int
) -> list[Fraction]:
    """Allocate targets by weight, capping each at `max_passes` times its source size and redistributing the excess."""
    if any(weight < 0 for weight in weights):
        raise ValueError("Weights can't be negative.")
    remaining_budget = Fraction(share) * sum(sizes)
    remaining_weight = sum(map(Fraction, weights))
    targets = [Fraction(0)] * len(sizes)
    active_sources = (source for source, weight in enumerate(weights) if weight)
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / Fraction(weights[source])
    ):
        weight = Fraction(weights[source])
        targets[source] = min(
            remaining_budget * weight / remaining_weight,
            Fraction(max_passes * sizes[source]),
        )
        remaining_budget = remaining_budget - targets[source]
        remaining_weight = remaining_weight - weight
    return targets


def schedule(spark: SparkSession, quotas: Sequence[int]) -> DataFrame:
    """Assign `quotas[i]` slots to source `i`, returning `(slot, source_number, block)`.

    `block` is the zero-based rank of the slot within its source.
    """
    cumulative_quotas = np.cumsum(quotas)
    n_slots = int(sum(quotas))

    @F.arrow_udf("INT")
    def lookup_source(points: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(cumulative_quotas, points.to_numpy(), "right"), pa.int32()
        )

    point = F.expr(
        f"bigint(CAST(id AS DECIMAL(19)) * {golden_step(n_slots)} % {max(n_slots, 1)})"
    )
    slots = checkpoint(
        spark.range(n_slots).select(
            F.col("id").alias("slot"), lookup_source(point).alias("source_number")
        )
    )
    return with_row_number(slots, ["slot"], per=["source_number"]).selectExpr(
        "slot", "source_number", "rank - 1 AS block"
    )


def golden_step(n_slots: int) -> int:
    """Return a step close to `n_slots` divided by the golden ratio, and coprime to `n_slots` so it visits every slot.

    Picks the nearby candidate with the smallest sum of partial quotients, which bounds the discrepancy of the sequence.
    """

    def sum_partial_quotients(step: int) -> int:
        total, dividend = 0, n_slots
        while step:
            total, dividend, step = total + dividend // step, step, dividend % step
        return total

    ideal_step = (math.isqrt(5 * n_slots * n_slots) - n_slots) // 2
    candidates = range(max(1, ideal_step - _STEPS_TRIED), ideal_step + _STEPS_TRIED)
    coprime_steps = (step for step in candidates if math.gcd(step, n_slots) == 1)
    return min(
        coprime_steps,
        key=lambda step: (sum_partial_quotients(step), abs(step - ideal_step)),
    )


def _build_source_table(
    doc_sizes: DataFrame, weights: Weights, share: float, max_passes: int
) -> pa.Table:
    totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"))
        .orderBy(F.asc_nulls_last("source"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"A mix can have at most {MAX_SOURCES} sources.")
    names = [row[0] for row in totals]
    sizes = [row[1] for row in totals]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = capped_targets(sizes, source_weights, share, max_passes)
    return pa.table(
        {
            "source": pa.array(names, pa.string()),
            "source_number": pa.array(range(len(names)), pa.int32()),
            "source_size": pa.array(sizes, pa.int64()),
            "target": pa.array(map(float, targets), pa.float64()),
            "quota": pa.array(map(round, targets), pa.int64()),
        }
    )


def _split_into_blocks(docs: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split the first `quota` words of each source's shuffled epochs into blocks. Large sources span multiple tasks."""
    epochs = docs.filter("size > 0 AND quota > 0").selectExpr(
        *("row", "doc_id", "content", "size", "source_number", "quota"),
        "explode(sequence(0, int((quota - 1) DIV source_size))) AS epoch",
    )
    sort_keys = [
        "epoch",
        F.xxhash64(F.lit(seed), "epoch", "doc_id", "content"),
        "doc_id",
        "row",
    ]
    cumulative = (
        OrderedGroups.of(epochs, ["source_number"], sort_keys)
        .with_running_sum("reach", "size")
        .rows
    )
    sampled = cumulative.selectExpr(
        "*", "reach - size AS start", "least(reach, quota) AS stop"
    ).filter("start < stop")
    spans = sampled.selectExpr(
        "*",
        f"explode(sequence(start DIV {block_words}, (stop - 1) DIV {block_words})) AS block",
    )
    start_expr = f"greatest(start, block * {block_words})"
    stop_expr = f"least(stop, (block + 1) * {block_words})"
    return spans.selectExpr(
        *("source_number", "block", "row", "doc_id", "content", "epoch"),
        f"{start_expr} - block * {block_words} AS position",
        f"{start_expr} - start AS first_word",
        f"{stop_expr} - {start_expr} AS n_words",
    )
