"""Detect consecutive word-for-word repetition in text, as seen in degenerate language model output.

A *run* is a maximal periodic sequence of words: it cannot be extended in either direction with the same smallest
period. Under one of two opposite word orderings, the longest Lyndon word at some of its positions is exactly one period
long (Bannai et al., "The 'Runs' Theorem", 2017). The Lyndon arrays for both orderings therefore give every run's period
and a Lyndon *root* inside it, and the root's longest common extensions to the left and right give the run's boundaries.
There is no limit on the period length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from findaid.llm.batches import (
    EncodedWords,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from findaid.llm.columns import unique_column_name
from findaid.llm.lyndon import lyndon_array
from findaid.llm.workers import map_text_batches

_RESULT_SCHEMA = (
    "runs ARRAY<STRUCT<start BIGINT, length BIGINT, period BIGINT>>, collapsed STRING"
)


@dataclass(frozen=True)
class RunRule:
    """Thresholds for reporting a run: at least `min_words` words and `min_repeats` periods.

    With `min_repeats >= 3`, a text of n words takes O(n log n) comparisons. With 2, the worst case is O(n^2).
    """

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("A run holds its period at least twice.")


def with_runs(
    docs: DataFrame,
    rule: RunRule = RunRule(),
    runs_col: str = "runs",
    collapsed_col: str = "collapsed",
) -> DataFrame:
    """Add columns for the runs in each full `text` and the text with repeats removed, overwriting existing columns.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. `runs_col` lists `(start, length, period)`
    in words, sorted by start and then period; runs may overlap or nest. `collapsed_col` drops every word that follows
    the first period within a run and joins the rest with single spaces. Null or blank text has no runs and collapses to
    an empty string. Rows are processed independently, so duplicates are preserved and there is no shuffle. Very long
    texts use about 100 bytes of memory per word.
    """
    result_col = unique_column_name(docs, "found")
    result_df = docs.withColumn(
        result_col,
        map_text_batches(lambda texts: find_runs(texts, rule), _RESULT_SCHEMA),
    )
    return result_df.withColumns(
        {
            runs_col: F.col(result_col)["runs"],
            collapsed_col: F.col(result_col)["collapsed"],
        }
    ).drop(result_col)


def most_repeated(runs: Column | str = "runs") -> Column:
    """Return the run with the highest exact length-to-period ratio, or null if there are none. Ties go to the first."""

    def pick_best(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_best)


def run_report(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Report the run count, the `most_repeated` run and two SHA-256 digests for each row of `docs (doc_id, text)`.

    One digest covers the runs, serialized as one `start,length,period` line each. The other covers the collapsed text.
    """
    lines_expr = "transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n'))"
    runs_df = with_runs(docs.select("doc_id", "text"), rule).withColumn(
        "top", most_repeated()
    )
    return runs_df.selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "top.*",
        "1000 * top.length div top.period AS exponent_milli",
        f"sha2(array_join({lines_expr}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def find_runs(texts: pa.Array, rule: RunRule) -> pa.StructArray:
    """Return the `runs` and the `collapsed` form of each text."""
    words = EncodedWords.of(texts)
    text_indices = parent_indices(words.counts)
    offsets = lengths_to_offsets(words.counts)
    # Give each text its own symbol range, below the previous text's, so no Lyndon word or run crosses a text boundary.
    symbol_bases = -text_indices * len(words.vocabulary)
    runs_by_order = [
        _rooted_runs(symbols, rule)
        for symbols in (symbol_bases + words.codes, symbol_bases - words.codes)
    ]
    starts, periods, lengths = np.unique(np.concatenate(runs_by_order), axis=0).T

    fields = [starts - offsets[text_indices[starts]], lengths, periods]
    runs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    runs = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(starts, offsets), pa.int32()), runs
    )

    start_counts, end_counts = (
        np.bincount(starts + shift, minlength=len(text_indices) + 1)
        for shift in (periods, lengths)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    kept_words = words.vocabulary.cast(pa.string()).take(words.codes[keep_mask])
    collapsed = pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(keep_mask)[offsets], pa.int32()), kept_words
    )
    return pa.StructArray.from_arrays(
        [runs, pc.binary_join(collapsed, " ")], ["runs", "collapsed"]
    )


def _rooted_runs(symbols: np.ndarray, rule: RunRule) -> np.ndarray:
    """Return `(start, period, length)` rows for the runs that have a Lyndon root under the ordering of `symbols`."""
    lyndon = np.append(lyndon_array(symbols), 0)
    # Regardless of alignment, a run with k repeats contains at least k - 1 consecutive roots.
    roots = np.arange(len(symbols))
    for repeat in range(1, rule.min_repeats - 1):
        roots = roots[lyndon[roots + repeat * lyndon[roots]] == lyndon[roots]]
    periods = lyndon[roots]

    # Extend only each run's first root to the right: the one whose left extension is shorter than a period.
    reversed_starts = len(symbols) - roots - periods
    left_lce = _common_extensions(
        symbols[::-1], reversed_starts, periods, np.minimum(periods, roots)
    )
    roots, periods, left_lce = (
        values[left_lce < periods] for values in (roots, periods, left_lce)
    )
    lengths = (
        left_lce
        + periods
        + _common_extensions(symbols, roots, periods, len(symbols) - roots - periods)
    )
    long_enough = lengths >= np.maximum(rule.min_words, rule.min_repeats * periods)
    return np.column_stack([roots - left_lce, periods, lengths])[long_enough]


def _common_extensions(
    symbols: np.ndarray, starts: np.ndarray, shifts: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the longest common extension (LCE) of each `start` and `start + shift`, capped at its limit.

    Each iteration compares one window for all extensions that still match, then doubles the window size.
    """
    matched = np.zeros(len(starts), np.int64)
    active = np.flatnonzero(limits)
    window = 1
    while len(active):
        widths = np.minimum(window, (limits - matched)[active])
        positions = concat_ranges((starts + matched)[active], widths)
        offsets = lengths_to_offsets(widths)[:-1]
        mismatches = np.flatnonzero(
            symbols[positions] != symbols[positions + np.repeat(shifts[active], widths)]
        )
        increments = np.minimum(
            np.append(mismatches, len(positions))[np.searchsorted(mismatches, offsets)]
            - offsets,
            widths,
        )
        matched[active] += increments
        active = active[(increments == window) & (matched < limits)[active]]
        window = 2 * window
    return matched
