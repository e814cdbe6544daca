"""Character n-gram counting within words.

A word is a run of letters and combining marks in any script, lowercased and padded with `_` on both sides. Its n-grams
are all substrings of 1 to `MAX_NGRAM_LENGTH` characters, except `_` alone. For example, "To!" yields t, o, _t, to, o_,
_to, to_ and _to_.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from findaid.llm.batches import byte_strings, lengths_to_offsets, run_starts

MAX_NGRAM_LENGTH = 5
# Number of characters processed at a time, regardless of text or word length.
WINDOW = 2**19

_WORD_BOUNDARY = ord("_")


@dataclass(frozen=True)
class GramCounts:
    """Sparse n-gram counts: `grams[codes[i]]` occurs `counts[i]` times in the group with id `owners[i]`."""

    owners: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    grams: pa.Array

    def __add__(self, other: Self) -> Self:
        encoded = pa.concat_arrays([self.grams, other.grams]).dictionary_encode()
        codes = encoded.indices.to_numpy()[
            np.concatenate([self.codes, len(self.grams) + other.codes])
        ]
        keys, inverse = np.unique(
            np.concatenate([self.owners, other.owners]) << 32 | codes,
            return_inverse=True,
        )
        counts = np.bincount(
            inverse, np.concatenate([self.counts, other.counts])
        ).astype(np.int64)
        return type(self)(keys >> 32, keys.astype(np.int32), counts, encoded.dictionary)

    def by_code_point(self) -> Self:
        """Return the same counts with `grams` sorted by code point. Counts from a single window are already sorted."""
        if not pc.any(pc.greater(self.grams[:-1], self.grams[1:])).as_py():
            return self
        order = pc.sort_indices(self.grams).to_numpy()
        return type(self)(
            self.owners,
            np.argsort(order)[self.codes],
            self.counts,
            self.grams.take(order),
        )


def gram_counts(texts: pa.Array, group_ids: np.ndarray) -> Iterator[GramCounts]:
    """Yield per-window partial counts that sum to each group's total counts. Null texts are treated as empty."""
    padded_texts = [
        f" {text.decode(errors='replace')}"
        for text in byte_strings(texts.fill_null(""))
    ]
    offsets = lengths_to_offsets(
        np.fromiter(map(len, padded_texts), np.int64, len(padded_texts))
    )
    joined = "".join([*padded_texts, " " * MAX_NGRAM_LENGTH])
    for start in range(0, max(offsets[-1], 1), WINDOW):
        char_groups = np.repeat(
            group_ids.astype(np.int64), np.diff(offsets.clip(start, start + WINDOW))
        )
        yield _window_counts(
            normalize_code_points(
                joined[start : start + len(char_groups) + MAX_NGRAM_LENGTH]
            ),
            char_groups,
        )


def normalize_code_points(text: str) -> np.ndarray:
    """Return the lowercased code points, with non-word characters replaced by `_`."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.int32)
    lookup = np.bincount(code_points)
    for code in np.flatnonzero(lookup).tolist():
        lookup[code] = (
            ord(chr(code).lower()[0])
            if unicodedata.category(chr(code))[0] in "LM"
            else _WORD_BOUNDARY
        )
    return lookup[code_points]


def _window_counts(code_points: np.ndarray, char_groups: np.ndarray) -> GramCounts:
    """Count the n-grams that start in one window. `char_groups` holds the group id of each start position.

    Only the longest n-gram at each position is counted directly; the others are its prefixes. Sorting makes n-grams
    with a common prefix adjacent, so the counts for each length are sums over runs of the next longer length.
    """
    longest_ids, prefix_codes, ngrams = _index_ngrams(code_points, len(char_groups))
    lengths = pc.if_else(
        pc.equal(ngrams, chr(_WORD_BOUNDARY)), 0, pc.utf8_length(ngrams)
    ).to_numpy()
    bits = len(ngrams).bit_length()
    # Use the smallest dtype that fits, since narrower keys sort faster.
    keys = (
        char_groups.astype(
            np.min_scalar_type(-(char_groups.max(initial=0) + 1 << bits))
        )
        << bits
    ) + longest_ids
    keys.sort()
    offsets = np.flatnonzero(run_starts(keys)).astype(np.int32)
    keys, results = keys.take(offsets), []
    group_ids = (keys >> bits).astype(np.int32)
    longest_ids = (keys & (1 << bits) - 1).astype(np.int32)
    for length in range(MAX_NGRAM_LENGTH, 0, -1):
        codes = prefix_codes[length - 1].take(longest_ids)
        starts = np.flatnonzero(run_starts(group_ids) | run_starts(codes))
        group_ids = group_ids[starts]
        longest_ids = longest_ids[starts]
        offsets = offsets[starts]
        codes = codes[starts]
        valid = np.flatnonzero(lengths.take(codes) == length)
        results.append(
            (
                group_ids[valid],
                codes[valid],
                np.diff(offsets, append=np.int32(len(char_groups)))[valid],
            )
        )
    group_ids, codes, counts = map(np.concatenate, zip(*results, strict=True))
    return GramCounts(
        group_ids.astype(np.int64), codes, counts.astype(np.int64), ngrams
    )


def _index_ngrams(
    code_points: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the id of the longest n-gram at each of the first `length` positions, plus the output of `_prefixes`.

    Ids are assigned in code point order.
    """
    in_use = np.zeros(max(code_points.max(), _WORD_BOUNDARY) + 1, bool)
    in_use[code_points] = in_use[_WORD_BOUNDARY] = True
    alphabet = pa.array(["", *map(chr, np.flatnonzero(in_use))])
    alphabet_index = np.cumsum(in_use, dtype=np.min_scalar_type(len(alphabet)))
    char_ids = _longest_ngrams(
        alphabet_index.take(code_points), alphabet_index[_WORD_BOUNDARY], length
    )
    unique_ngrams, longest_ids = _unique_ngrams(char_ids, len(alphabet))
    return longest_ids, *_prefixes(unique_ngrams, alphabet)


def _unique_ngrams(
    char_ids: np.ndarray, alphabet_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique columns of the `_longest_ngrams` matrix, and the inverse indices.

    Each n-gram is packed into an integer key, one character at a time. Only large alphabets need intermediate
    re-encoding to avoid overflow.
    """
    keys = char_ids[0].astype(np.int64)
    for row in char_ids[1:]:
        if keys.max(initial=0) >= np.iinfo(np.int64).max // alphabet_size:
            keys = (
                pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
            )
        keys *= alphabet_size
        keys += row
    encoded = pa.array(keys).dictionary_encode()
    keys = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int32)
    unique_indices[keys] = np.arange(len(keys), dtype=np.int32)
    unique_ngrams = char_ids.take(unique_indices, axis=1)
    order = np.lexsort(unique_ngrams[::-1])
    ranks = np.empty_like(unique_indices)
    ranks[order] = np.arange(len(order))
    return unique_ngrams.take(order, axis=1), ranks.take(keys)


def _longest_ngrams(char_ids: np.ndarray, boundary_id: int, length: int) -> np.ndarray:
    """Return the longest n-gram at each of the first `length` positions as a column, zero-padded past the word end."""
    rows = np.stack(
        [char_ids[offset : offset + length] for offset in range(MAX_NGRAM_LENGTH)]
    )
    rows[1] *= (rows[0] != boundary_id) | (rows[1] != boundary_id)
    for prev_row, row in pairwise(rows[1:]):
        row *= (prev_row != boundary_id) & (prev_row != 0)
    return rows


def _prefixes(char_ids: np.ndarray, alphabet: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the prefixes of sorted, unique `_longest_ngrams` columns, returning `(codes, grams)`.

    `grams[codes[n - 1, i]]` is the first `n` characters of column `i`, or all of them if it is shorter. `grams` is
    sorted in ascending order.
    """
    is_new = np.column_stack(list(accumulate(map(run_starts, char_ids), np.logical_or)))
    is_ngram = is_new & (char_ids.T > 0)
    ngram_ids = np.cumsum(is_ngram, dtype=np.int32).reshape(is_ngram.shape) - 1
    codes = np.maximum.accumulate(ngram_ids * is_new).T
    columns, last_offsets = np.divmod(np.flatnonzero(is_ngram), MAX_NGRAM_LENGTH)
    characters = (
        alphabet.take(row[columns] * (offset <= last_offsets))
        for offset, row in enumerate(char_ids)
    )
    return codes, pc.binary_join_element_wise(*characters, "")
