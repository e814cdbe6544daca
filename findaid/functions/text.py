"""Tokenization, stemming and term counting.

Tokenization runs in the JVM. Spark has no stemmer, so stemming runs in Arrow UDFs, once per distinct token in each
batch. This keeps a document's terms in one row, avoiding a vocabulary join and a shuffle skewed by frequent words.
"""

import re
import unicodedata
from collections.abc import Collection
from functools import cache
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from findaid.functions.porter import stem

_WEB_SEPARATORS = r"\p{IsWhite_Space}\-"


@cache
def _build_accent_map() -> dict[str, str]:
    """Map accented lowercase letters to their a-z base letter using canonical decomposition (NFD)."""
    decomposed = {
        letter: unicodedata.normalize("NFD", letter)
        for letter in map(chr, range(0x80, 0x2200))
    }
    return {
        letter: parts[0]
        for letter, parts in decomposed.items()
        if parts[0] in ascii_lowercase
    }


def fold_accents(text: Column | str) -> Column:
    """Lowercase text and strip Latin accents. Letters with no decomposition, such as ß and ø, are preserved."""
    accent_map = _build_accent_map()
    lower = F.lower(text)
    folded = F.translate(
        F.regexp_replace(lower, r"\p{M}+", ""),
        "".join(accent_map),
        "".join(accent_map.values()),
    )
    return F.when(F.octet_length(text) == F.length(text), lower).otherwise(folded)


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract_all(text, F.lit(pattern), 0), F.array())


def keyword_tokens(text: Column | str) -> Column:
    """Extract a-z tokens after case and accent folding: `3D-printed café` gives d, printed, cafe."""
    return _extract_matches(fold_accents(text), "[a-z]+")


def split_web_tokens(text: Column | str) -> Column:
    """Lowercase text and split on whitespace and hyphens, preserving other punctuation."""
    return _extract_matches(F.lower(text), f"[^{_WEB_SEPARATORS}]+")


def web_tokens(text: Column | str) -> Column:
    """Return `split_web_tokens` trimmed to start and end in `[a-z0-9_]`: `3D-printed (v2.1)` gives 3d, printed, v2.1."""
    return _extract_matches(
        F.lower(text), f"[a-z0-9_](?:[^{_WEB_SEPARATORS}]*[a-z0-9_])?"
    )


def sql_in_list(value: str, words: Collection[str]) -> str:
    """Build an escaped `value IN (words)` SQL predicate. `Column.isin` would make several JVM calls per word."""
    escaped = (
        re.sub("[^a-z0-9]", lambda match: f"\\U{ord(match[0]):08X}", word)
        for word in sorted(words)
    )
    literals = ", ".join(f"'{word}'" for word in escaped)
    return f"({value} IN ({literals}))" if words else "false"


def remove_words(tokens: str, words: Collection[str]) -> Column:
    """Remove `words` from the array column `tokens`, preserving order."""
    return F.expr(f"filter({tokens}, token -> NOT {sql_in_list('token', words)})")


def porter_stem(token: Column | str) -> Column:
    """Return the Porter stem of a lowercase token."""

    @F.arrow_udf("string")
    def stem_tokens(tokens: pa.Array) -> pa.Array:
        words = tokens.dictionary_encode()
        return pa.array(
            [stem(word) for word in words.dictionary.to_pylist()], pa.string()
        ).take(words.indices)

    return stem_tokens(token)


def porter_stems(tokens: Column | str) -> Column:
    """Stem an array of lowercase tokens, preserving order. Null input returns an empty array."""

    @F.arrow_udf("array<string>")
    def stem_token_arrays(documents: pa.Array) -> pa.Array:
        words = pc.list_flatten(documents).dictionary_encode()
        stems = pa.array(
            [stem(word) for word in words.dictionary.to_pylist()], pa.string()
        ).take(words.indices)
        end_offsets = np.cumsum(pc.list_value_length(documents).fill_null(0).to_numpy())
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets).astype(np.int32), stems
        )

    return stem_token_arrays(tokens)


def term_counts(
    tokens: Column | str, stop_words: Collection[str] = (), stemming: bool = True
) -> Column:
    """Return term frequencies as an array of (term, tf) structs, after stop word removal and optional stemming."""
    stop_word_set = frozenset(stop_words)
    to_term = stem if stemming else str

    @F.arrow_udf("array<struct<term: string, tf: bigint>>")
    def count_terms(documents: pa.Array) -> pa.Array:
        words = pc.list_flatten(documents).dictionary_encode()
        word_terms = [
            None if word in stop_word_set else to_term(word)
            for word in words.dictionary.to_pylist()
        ]
        terms = pa.array(word_terms, pa.string()).dictionary_encode()
        term_ids = terms.indices.fill_null(-1).take(words.indices).to_numpy()
        vocab_size = max(len(terms.dictionary), 1)
        doc_term_ids = (
            pc.list_parent_indices(documents).to_numpy() * vocab_size + term_ids
        )
        doc_term_ids, counts = np.unique(
            doc_term_ids[term_ids >= 0], return_counts=True
        )
        entries = pa.StructArray.from_arrays(
            [terms.dictionary.take(doc_term_ids % vocab_size), counts], ["term", "tf"]
        )
        offsets = np.searchsorted(
            doc_term_ids // vocab_size, np.arange(len(documents) + 1)
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)

    return count_terms(tokens)


def total_count(terms: str) -> Column:
    """Sum the term frequencies in each row of a `term_counts` column."""
    return F.expr(f"aggregate({terms}.tf, 0L, (total, tf) -> total + tf)")
