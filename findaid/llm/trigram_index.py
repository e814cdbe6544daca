"""An inverted index from trigrams to documents, built entirely with DataFrame operations.

A posting is `(trigram, block, docs)`, where `docs` is a bitmap over a block of 64 consecutive document ids. This spreads
even a trigram found in every document across all tasks, and lets postings be intersected with bitwise AND.
Duplicate ids share a bit and null ids map to id 0, which can only add false positive candidates.
"""

import math
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from findaid.llm.trigram_query import Query

BLOCK = "shiftright(coalesce(bigint(doc_id), 0), 6)"
BIT = "shiftleft(1L, int(coalesce(bigint(doc_id), 0) & 63))"

_BRANCHING_FACTOR = 4


def postings(docs: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """Index `docs (doc_id, text)` by the given lowercase ASCII trigrams, or by all of them to support any rule."""
    pattern = (
        r"[\x00-\x7f]{3}"
        if trigrams is None
        else _build_trigram_regex(sorted(trigrams))
    )
    matches = F.array_distinct(
        F.regexp_extract_all("text", F.lit(f"(?i)(?=({pattern}))"), 1)
    )
    occurrences = docs.select(
        F.expr(f"{BLOCK} AS block"),
        F.expr(f"{BIT} AS bit"),
        F.explode(matches).alias("found"),
    )
    return occurrences.groupBy(F.lower("found").alias("trigram"), "block").agg(
        F.bit_or("bit").alias("docs")
    )


def candidates(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return `block` and one bitmap column of matching documents per query. Blocks with no matches are omitted."""
    trigrams = sorted(set().union(*(query.trigrams for query in queries.values())))
    postings_map = F.map_from_entries(F.collect_list(F.struct("trigram", "docs")))
    blocks = (
        index.filter(F.col("trigram").isin(trigrams))
        .groupBy("block")
        .agg(postings_map.alias("postings"))
    )

    def get_bitmap(trigram: str) -> Column:
        return F.coalesce(F.try_element_at("postings", F.lit(trigram)), F.lit(0))

    results = blocks.select(
        "block",
        *(query.evaluate(get_bitmap).alias(name) for name, query in queries.items()),
    )
    return results.filter(" OR ".join(f"`{name}` != 0" for name in queries))


def _build_trigram_regex(trigrams: list[str]) -> str:
    """Build a regex tree matching any of the sorted trigrams. A three-character lookahead prunes whole branches."""
    if not trigrams:
        return "(?!)"
    chars_by_position = (
        {rf"\x{ord(char):02x}" for char in position_chars}
        for position_chars in zip(*trigrams, strict=True)
    )
    char_classes = "".join(f"[{''.join(sorted(chars))}]" for chars in chars_by_position)
    if len(trigrams) == 1:
        return char_classes
    branch_size = math.ceil(len(trigrams) / _BRANCHING_FACTOR)
    branches = (
        _build_trigram_regex(trigrams[start : start + branch_size])
        for start in range(0, len(trigrams), branch_size)
    )
    return f"(?={char_classes})(?:{'|'.join(branches)})"
