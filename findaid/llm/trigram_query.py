"""Convert a regular expression to a boolean trigram query that every match satisfies.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are lowercase ASCII, so one index
supports rules regardless of case. Unsupported syntax imposes no constraint, which can only add false positives.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from re import _constants as ops
from re import _parser

from pyspark.sql import Column

# Maximum number of exact strings tracked per pattern fragment, and maximum size of an expanded character class.
MAX_STRINGS = 32
MAX_CLASS_SIZE = 8

# Rules are analyzed in Python but run in Java, and the two interpret this syntax differently: nested or intersected
# character classes, `\v`, octal escapes, and the Unicode case and comments flags.
_JAVA_ONLY_SYNTAX = re.compile(r"\[[^\]]*\[|&&|\\[v0]|\(\?[a-zA-Z-]*[uUx]")


@dataclass(frozen=True)
class Query:
    """An AND or OR over `parts`, each a trigram or a subquery. An empty query imposes no constraint."""

    needs_all: bool = True
    parts: frozenset["Query | str"] = frozenset()

    def __bool__(self) -> bool:
        return bool(self.parts)

    @property
    def trigrams(self) -> set[str]:
        """All trigrams referenced by this query and its subqueries."""
        return set().union(
            *({part} if isinstance(part, str) else part.trigrams for part in self.parts)
        )

    def evaluate(self, get_bitmap: Callable[[str], Column]) -> Column:
        """Evaluate the query by combining the trigram bitmaps from `get_bitmap` with bitwise AND and OR."""
        parts = sorted(
            self.parts,
            key=lambda part: [part] if isinstance(part, str) else sorted(part.trigrams),
        )
        bitmaps = [
            get_bitmap(part) if isinstance(part, str) else part.evaluate(get_bitmap)
            for part in parts
        ]
        return reduce(
            lambda left, right: (
                left.bitwiseAND(right) if self.needs_all else left.bitwiseOR(right)
            ),
            bitmaps,
        )


def build_trigram_query(pattern: str) -> Query:
    """Build the trigram query that a text must satisfy to match `pattern`."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return Query()
    try:
        return _to_query(_analyze_sequence(_parser.parse(pattern)))
    except re.error:
        return Query()


def _and_query(parts: Iterable[Query | str]) -> Query:
    return Query(True, frozenset(part for part in parts if part))


def _or_query(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts)
    return Query(False, parts) if all(parts) else Query()


def _to_query(known: set[str] | Query) -> Query:
    """Convert a pattern fragment's set of exact matches to a query. Return an existing query unchanged."""
    if isinstance(known, Query):
        return known
    return _or_query(
        _and_query(string[i : i + 3] for i in range(len(string) - 2))
        for string in known
    )


def _analyze_sequence(items: Iterable[tuple]) -> set[str] | Query:
    constraints, strings = [], {""}
    for item in items:
        analysis = _analyze_item(*item)
        if isinstance(analysis, Query):
            constraints += [_to_query(strings), analysis]
            strings = {""}
        elif len(strings) * len(analysis) > MAX_STRINGS:
            constraints.append(_to_query(strings))
            strings = analysis
        else:
            strings = {prefix + suffix for prefix in strings for suffix in analysis}
    return _and_query([*constraints, _to_query(strings)]) if constraints else strings


def _analyze_item(opcode: object, argument: object) -> set[str] | Query:
    if opcode is ops.LITERAL:
        return _analyze_character_class([(opcode, argument)])
    if opcode is ops.IN:
        return _analyze_character_class(argument)
    if opcode in (ops.AT, ops.ASSERT, ops.ASSERT_NOT):
        return {""}
    if opcode is ops.SUBPATTERN:
        return _analyze_sequence(argument[-1])
    if opcode is ops.BRANCH:
        branches = [_analyze_sequence(branch) for branch in argument[1]]
        all_exact = all(isinstance(branch, set) for branch in branches)
        return (
            set().union(*branches) if all_exact else _or_query(map(_to_query, branches))
        )
    if opcode in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = argument
        if (min_repeats, max_repeats) == (0, 1) and isinstance(
            body_analysis := _analyze_sequence(body), set
        ):
            return body_analysis | {""}
        # Unroll at most three repetitions, since further ones produce no new trigrams.
        unrolled = _analyze_sequence(list(body) * min(min_repeats, 3))
        return unrolled if min_repeats == max_repeats <= 3 else _to_query(unrolled)
    return Query()


def _analyze_character_class(members: Iterable[tuple]) -> set[str] | Query:
    characters = set()
    for opcode, argument in members:
        if opcode not in (ops.LITERAL, ops.RANGE):
            return Query()
        first, last = argument if opcode is ops.RANGE else (argument, argument)
        if last > 127:
            return Query()
        characters |= {chr(code).lower() for code in range(first, last + 1)}
    return characters if len(characters) <= MAX_CLASS_SIZE else Query()
