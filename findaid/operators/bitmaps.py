"""Exact bitmap filtering of wide rows by integer ID, without shuffling the rows."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findaid.operators.ordering import with_row_number
from findaid.operators.relational import BROADCAST_BYTES
from findaid.sources.workspace import checkpoint_with_metrics

# Each bitmap word holds 64 consecutive IDs, so one broadcast covers over 100 million log rows.
WORDS_PER_PASS = BROADCAST_BYTES // 16


def flag_membership_in_passes(
    rows: DataFrame, ids: DataFrame, flag_col: str, with_others: bool = True
) -> Iterator[DataFrame]:
    """Yield `rows` in chunks, with `flag_col` marking those whose ID is in `ids`, a single-column integer DataFrame.

    The IDs are broadcast as a bitmap. An oversized bitmap is split into ID ranges, with one chunk per range; compute
    the chunks sequentially. The range filter is pushed down to the file scan, so a log appended in ID order is still
    read only once. With `with_others=False`, only matching rows are returned and the scan skips data outside the
    overall ID range.
    """
    [id_col] = ids.columns
    word_index = F.shiftright(id_col, 6).alias("_word")
    bit_mask = F.expr(f"shiftleft(1L, int({id_col} & 63))")
    bitmap = ids.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    bitmap, metrics = checkpoint_with_metrics(
        bitmap, words="count(*)", first="min(_word)", last="max(_word)"
    )
    min_word, max_word = (
        (-(2**57), 2**57 - 1)
        if with_others
        else (metrics["first"] or 0, metrics["last"] or 0)
    )
    boundaries = []
    if metrics["words"] > WORDS_PER_PASS:
        boundary_words = with_row_number(bitmap, ["_word"]).filter(
            f"rank % {WORDS_PER_PASS} = 0 AND rank < {metrics['words']}"
        )
        boundaries = sorted(row["_word"] for row in boundary_words.collect())
    for prev_end, end in pairwise([min_word - 1, *boundaries, max_word]):
        chunk = rows.filter(
            F.col(id_col).between(64 * (prev_end + 1), 64 * end + 63)
        ).select("*", word_index)
        joined = chunk.join(
            F.broadcast(bitmap.filter(F.col("_word").between(prev_end + 1, end))),
            "_word",
            "left",
        )
        flagged = joined.select(
            *rows.columns,
            (F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0).alias(flag_col),
        )
        yield flagged if with_others else flagged.filter(flag_col)
