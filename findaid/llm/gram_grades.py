"""Toxicity features from hashed character n-grams, requiring neither whitespace nor a vocabulary.

An n-gram's *grade* is its toxic-to-clean frequency ratio, bucketed by powers of four. Words are split into short
*segments*, and each segment takes the maximum grade of the n-grams that start in it. An insult is therefore counted
about once, regardless of its position in a word or in a sentence written without spaces.

Texts are hashed into two folds, and each fold is graded using the counts of the other. This out-of-fold encoding keeps
a text's own label from leaking into its features, so a model trained on the grades generalizes to new texts.
"""

import base64
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from findaid.llm.batches import (
    CHUNK_BYTES,
    EncodedWords,
    byte_strings,
    lengths_to_offsets,
    parent_indices,
    string_hashes,
    text_chunks,
)
from findaid.llm.letter_grams import MAX_NGRAM_LENGTH, normalize_code_points

# Grade 0 indicates clean text. Grades 1 to 4 have toxic-to-clean ratios of at least 1, 4, 16 and 64.
GRADES = 5
SEGMENT_LENGTH = 12
# Number of characters hashed at a time, chosen so that the arrays fit in the CPU cache.
WINDOW = 2**14

_SLOT_BITS = 21
_SLOTS = 2**_SLOT_BITS
# 2^32 divided by the golden ratio (Fibonacci hashing).
_MULTIPLIER = np.uint32(0x9E3779B9)
_BITS = GRADES - 1
_GRADE_OF_BITS = np.array([bits.bit_count() for bits in range(2**_BITS)])


@dataclass(frozen=True)
class GramGrades:
    """Grade lookup table: `grades[slot, fold]` applies to n-grams that hash to `slot`, for texts in `fold`."""

    grades: np.ndarray

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> Self:
        """Compute grades from the n-gram counts of all `(text, label)` rows."""
        partial_counts = labelled_df.mapInArrow(_count_ngrams, "cell INT, uses BIGINT")
        totals = partial_counts.groupBy("cell").sum("uses").toArrow()
        counts = np.zeros((_SLOTS, 2, 2), np.float32)
        counts.reshape(-1)[totals[0].to_numpy()] = totals[1].to_numpy()
        clean, toxic = counts[..., 0], counts[..., 1]
        # Smooth by moving one count from toxic to clean, so that a single occurrence is never treated as evidence.
        ratios = (
            (toxic - 1)
            / (clean + 1)
            * (clean.sum(0, float) / (toxic.sum(0, float) + 1)).astype(np.float32)
        )
        return cls(
            np.searchsorted(
                4.0 ** np.arange(GRADES - 1), ratios[:, ::-1], "right"
            ).astype(np.int8)
        )

    def as_text(self) -> str:
        """Serialize the table to a compressed base64 string that can be stored in JSON."""
        return base64.b64encode(zlib.compress(self.grades.tobytes())).decode()

    @classmethod
    def from_text(cls, text: str) -> Self:
        """Deserialize the output of `as_text`."""
        return cls(
            np.frombuffer(zlib.decompress(base64.b64decode(text)), np.int8).reshape(
                _SLOTS, 2
            )
        )

    def stretches(self, texts: pa.Array, words: EncodedWords) -> np.ndarray:
        """Count the segments of each grade in the `words` of each complete text, as a `[text, grade]` matrix."""
        segment_words = [np.empty(0, np.int64)]
        segment_masks = [np.empty(0, np.uint8)]
        for word_indices, char_offsets, slots in _hash_ngrams(words.vocabulary):
            starts = np.flatnonzero(char_offsets % SEGMENT_LENGTH == 0)
            segment_words.append(word_indices[starts])
            segment_masks.append(
                np.bitwise_or.reduceat(
                    np.bitwise_or.reduce(self._bits.take(slots)), starts
                )
            )
        counts, masks = words.replaced(
            np.bincount(np.concatenate(segment_words)), np.concatenate(segment_masks)
        )
        fold_masks = (
            masks >> np.repeat(_assign_folds(texts) * _BITS, counts) & 2**_BITS - 1
        )
        cells = parent_indices(counts) * GRADES + _GRADE_OF_BITS[fold_masks]
        return np.bincount(cells, minlength=len(texts) * GRADES).reshape(
            len(texts), GRADES
        )

    @cached_property
    def _bits(self) -> np.ndarray:
        """Both grades of each slot packed into one byte, unary-encoded so that bitwise OR gives the maximum."""
        return ((1 << self.grades.astype(np.uint8)) - 1) @ np.uint8([1, 2**_BITS])


def _assign_folds(texts: pa.Array) -> np.ndarray:
    return (string_hashes(texts.fill_null("")) % 2).astype(np.int64)


def _hash_ngrams(
    vocabulary: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hash all n-grams in segment-aligned windows of about `WINDOW` characters.

    Each window yields every character's word index, its offset within the word, and `slots[size, position]`.
    N-grams that would extend past the end of their word map to slot 0.
    """
    bounds = lengths_to_offsets(pc.utf8_length(vocabulary).to_numpy() + 1)
    joined = b" ".join(
        [b"", *byte_strings(vocabulary), b" " * MAX_NGRAM_LENGTH]
    ).decode()
    start = 0
    while start < bounds[-1]:
        stop = min(start + WINDOW, bounds[-1])
        first, last = np.searchsorted(bounds, [start, stop], "right") - 1
        stop -= (stop - bounds[last]) % SEGMENT_LENGTH
        word_indices = first + parent_indices(
            np.diff(bounds[first : last + 2].clip(start, stop))
        )
        positions = np.arange(start, stop)
        code_points = normalize_code_points(
            joined[start : stop + MAX_NGRAM_LENGTH]
        ).astype(np.uint32)
        remaining = np.minimum(
            bounds[word_indices + 1] - positions, MAX_NGRAM_LENGTH
        ).astype(np.int8)
        hashes = np.zeros(len(positions), np.uint32)
        slots = np.empty((MAX_NGRAM_LENGTH, len(positions)), np.int64)
        for offset in range(MAX_NGRAM_LENGTH):
            hashes += code_points[offset : offset + len(positions)]
            hashes *= _MULTIPLIER
            slots[offset] = (hashes >> 32 - _SLOT_BITS) * (remaining >= offset)
        yield word_indices, (positions - bounds[word_indices]).astype(np.int32), slots
        start = stop


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-gram occurrences for each cell of the `[slot, fold, label]` table."""
    counts = np.zeros((4, _SLOTS), np.int64)
    for chunk in text_chunks(batches, 2 * CHUNK_BYTES):
        groups = 2 * _assign_folds(chunk["text"]) + chunk["label"].to_numpy()
        for group, group_counts in enumerate(counts):
            words = EncodedWords.of(chunk["text"].filter(groups == group))
            word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            for word_indices, _, slots in _hash_ngrams(words.vocabulary):
                np.add.at(
                    group_counts,
                    slots.ravel(),
                    np.tile(word_counts[word_indices], MAX_NGRAM_LENGTH),
                )
    counts[:, 0] = 0
    groups, slots = counts.nonzero()
    yield pa.record_batch(
        {"cell": (4 * slots + groups).astype(np.int32), "uses": counts[groups, slots]}
    )
