"""Detect and redact credentials in text using only DataFrame operations.

Each rule's pattern is compiled to a Boolean trigram query. The index returns candidate documents, and the pattern runs
only on those. A rule with no required trigrams runs on every text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from findaid.llm import trigram_index
from findaid.llm.columns import unique_column_name
from findaid.llm.trigram_query import build_trigram_query
from findaid.operators.relational import broadcast_if_small, with_columns_once


@dataclass(frozen=True)
class Rule:
    """A detection rule. `pattern` is a Java regex that must not match the empty string.

    Matches are leftmost and non-overlapping. Those whose capture `group` is shorter than `min_length` are then dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus other publicly documented credential formats.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,31}-----)?",
    ),
    Rule("forge_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
)

REPLACEMENT = "[SECRET]"

_EMPTY_SPANS = "CAST(array() AS ARRAY<STRUCT<start BIGINT, rule INT, end BIGINT>>)"
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def with_secret_spans(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    output_col: str = "spans",
    index: DataFrame | None = None,
) -> DataFrame:
    """Add `output_col`, an array of `(kind, start, end)`, to `docs (doc_id, text)`, overwriting any existing column.

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start, then by rule order.
    Spans of different kinds may overlap. Every row is scanned in full and preserved, even with a null or duplicate id;
    null or empty text has no spans. `index` optionally supplies stored `trigram_index.postings` for the same documents.
    """
    queries = {
        f"rule_{rule_id}": query
        for rule_id, rule in enumerate(rules)
        if (query := build_trigram_query(rule.pattern))
    }
    hits_col = unique_column_name(docs, "hits")
    result_col = unique_column_name(docs, "found")
    df = docs
    if queries:
        if index is None:
            index = trigram_index.postings(
                docs, set().union(*(query.trigrams for query in queries.values()))
            )
        blocks = broadcast_if_small(
            trigram_index.candidates(index, queries).select(
                F.struct("*").alias(hits_col)
            )
        )
        df = docs.join(
            blocks, F.expr(trigram_index.BLOCK) == F.col(hits_col)["block"], "left"
        )

    spans = []
    for rule_id, rule in enumerate(rules):
        is_candidate = F.col("text").isNotNull()
        if f"rule_{rule_id}" in queries:
            is_candidate &= (
                F.col(hits_col)[f"rule_{rule_id}"].bitwiseAND(F.expr(trigram_index.BIT))
                != 0
            )
        is_match = is_candidate & F.col("text").rlike(rule.pattern)
        spans.append(
            F.when(is_match, _match_spans(rule, rule_id)).otherwise(
                F.expr(_EMPTY_SPANS)
            )
        )
    kinds = F.lit([rule.kind for rule in rules]).cast("ARRAY<STRING>")
    labelled_spans = F.transform(
        F.sort_array(F.concat(F.expr(_EMPTY_SPANS), *spans)),
        lambda span: F.struct(
            kinds[span.rule].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    return (
        with_columns_once(df, **{result_col: labelled_spans})
        .withColumn(output_col, F.col(result_col))
        .drop(hits_col, result_col)
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    replacement: str = REPLACEMENT,
    length: str | None = None,
) -> DataFrame:
    """Replace each secret in `text` with `replacement`, preserving all rows and columns.

    Overlapping spans are merged. Rows without secrets, including those with null text, are unchanged. If `length` names
    a column, it is set to the new number of code points in redacted rows.
    """
    spans_col = unique_column_name(docs, "spans")
    has_secrets = F.size(spans_col) > 0
    df = with_secret_spans(docs, rules, spans_col)
    df = df.withColumn(
        "text",
        F.when(has_secrets, _redact_spans(F.col(spans_col), replacement)).otherwise(
            F.col("text")
        ),
    )
    if length:
        df = df.withColumn(
            length, F.when(has_secrets, F.length("text")).otherwise(F.col(length))
        )
    return df.drop(spans_col)


def _match_spans(rule: Rule, rule_id: int) -> Column:
    """Return a rule's match spans, deriving offsets from a running sum of match lengths and the gaps between them."""
    pattern = F.lit(rule.pattern)

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.length(string).cast("bigint"))

    def build_spans(match_lengths: Column) -> Column:
        gap_lengths = F.slice(
            get_lengths(F.split("text", pattern)), 1, F.size(match_lengths)
        )
        ends = _prefix_scan(
            F.zip_with(gap_lengths, match_lengths, lambda gap, match: gap + match),
            lambda a, b: a + b,
        )
        group_lengths = (
            get_lengths(F.regexp_extract_all("text", pattern, rule.group))
            if rule.group
            else match_lengths
        )
        matches = F.arrays_zip(
            ends.alias("end"),
            match_lengths.alias("length"),
            group_lengths.alias("checked"),
        )
        matches = matches.cast(
            "ARRAY<STRUCT<end BIGINT, length BIGINT, checked BIGINT>>"
        )
        return F.transform(
            F.filter(matches, lambda match: match["checked"] >= rule.min_length),
            lambda match: F.struct(
                (match["end"] - match["length"]).alias("start"),
                F.lit(rule_id).alias("rule"),
                match["end"].alias("end"),
            ),
        )

    return _let(get_lengths(F.regexp_extract_all("text", pattern, 0)), build_spans)


def _redact_spans(spans: Column, replacement: str) -> Column:
    """Join the text between spans with `replacement`. Slicing as UTF-32 avoids scanning the text for each offset."""

    def join_gaps(utf32_text: Column) -> Column:
        gap_starts = F.array_prepend(
            _prefix_scan(spans["end"], F.greatest), F.lit(0).cast("bigint")
        )
        gap_ends = F.array_append(
            spans["start"], (F.length(utf32_text) / 4).cast("bigint")
        )

        def extract_gap(start: Column, stop: Column) -> Column:
            gap_bytes = F.substring(
                utf32_text,
                (4 * start + 1).cast("int"),
                (4 * (stop - start)).cast("int"),
            )
            return F.when(
                stop >= start,
                F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), gap_bytes), "UTF-32"),
            )

        return F.array_join(F.zip_with(gap_starts, gap_ends, extract_gap), replacement)

    return _let(F.encode(F.make_valid_utf8("text"), "UTF-32"), join_gaps)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's running sum or maximum with doubling strides; appending to an array would be quadratic."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.coalesce(combine(value, F.get(acc, i - stride)), value),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            scan_step,
        )

    return _let(values.cast("ARRAY<BIGINT>"), scan)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once no matter how often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
