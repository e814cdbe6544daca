"""Expand wildcard patterns and fuzzy query words to the vocabulary terms they match.

Both avoid a cross join of queries and terms. Each query yields short substrings, at least one of which must occur in
any matching term. An equi-join on the substrings finds the candidates, and only those are verified. There are no
false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from findaid.operators.relational import broadcast_if_small

ANCHOR_LENGTH = 3


def find_wildcard_matches(patterns: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join each row of `patterns` to every `vocabulary` row whose `term` fully matches its `pattern`.

    `*` matches any sequence of characters. All other characters match literally.
    """
    # Terms contain no spaces, so a space can mark their boundaries and make prefixes and suffixes selective.
    longest_literal = r"array_max(transform(split(' ' || pattern || ' ', '\\*'), run -> struct(length(run), run))).run"
    anchor = F.expr(f"left({longest_literal}, {ANCHOR_LENGTH})")
    anchored_patterns = broadcast_if_small(
        patterns.withColumns(
            {"_piece": anchor, "_regex": _wildcard_to_regex("pattern")}
        )
    )
    ngram_sizes = range(1, ANCHOR_LENGTH + 1)
    ngrams_expr = " || ".join(
        f"regexp_extract_all(' ' || term || ' ', '(?s)(?=(.{{{size}}}))')"
        for size in ngram_sizes
    )
    candidates = vocabulary.selectExpr(
        "*", f"explode(array_distinct({ngrams_expr})) AS _piece"
    ).join(anchored_patterns, "_piece")
    return candidates.filter("term RLIKE _regex").drop("_piece", "_regex")


def _wildcard_to_regex(pattern: str) -> Column:
    """Convert a wildcard pattern to a regex. Inner literals use atomic groups to avoid catastrophic backtracking."""
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    with_atomic_groups = F.regexp_replace(escaped, r"\*([^*]*)(?=\*)", "(?>.{0,}?$1)")
    return F.concat(
        F.lit(r"(?s)\A"),
        F.regexp_replace(with_atomic_groups, r"\*", ".*"),
        F.lit(r"\z"),
    )


def find_fuzzy_matches(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join each distinct row of `words` to every `vocabulary` row whose `term` is within `edits` of its `word`.

    When a word is split into `edits + 1` segments, any match contains one of them unchanged and only slightly shifted
    (Li et al., "Pass-Join: A Partition-based Method for Similarity Joins", 2011). Adds the Levenshtein `distance`.
    """
    max_term_length = vocabulary.selectExpr("coalesce(max(length(term)), 0)").scalar()
    words_with_bounds = words.withColumn("_longest", max_term_length).selectExpr(
        *words.columns,
        "length(word) AS size",
        "least(edits, length(word)) + 1 AS segments",
        "least(edits, greatest(length(word), _longest)) AS reach",
    )
    # For each possible match length, generate every segment at every position the edit budget allows. With as many
    # edits as characters, the first segment is empty and by itself matches all terms of those lengths.
    probes = (
        words_with_bounds.selectExpr(
            "*",
            "explode(sequence(greatest(size - reach, 0), size + reach)) AS term_length",
        )
        .selectExpr(
            "*", "explode(sequence(0, IF(segments > size, 0, segments - 1))) AS segment"
        )
        .selectExpr(
            "*",
            "explode(sequence(-segment, segment)) AS shift",
            "segment * size div segments AS offset",
        )
        .filter("abs(term_length - size - shift) <= reach - segment")
        .selectExpr(
            "*",
            "int(offset + shift) + 1 AS start",
            "int((segment + 1) * size div segments - offset) AS width",
        )
        .filter("start >= 1 AND start + width - 1 <= term_length")
        .selectExpr(
            *words.columns,
            "term_length",
            "start",
            "width",
            "substring(word, offset + 1, width) AS piece",
        )
    )
    probes = broadcast_if_small(probes)
    substring_ranges = probes.select("term_length", "start", "width").distinct()
    return (
        vocabulary.selectExpr("*", "length(term) AS term_length")
        .join(substring_ranges, "term_length")
        .selectExpr("*", "substring(term, start, width) AS piece")
        .join(probes, ["term_length", "start", "width", "piece"])
        .selectExpr(
            *words.columns, *vocabulary.columns, "levenshtein(word, term) AS distance"
        )
        .filter("distance <= edits")
        .distinct()
    )
