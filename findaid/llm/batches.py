"""Helpers for processing texts, words and lists in a task as flat arrays with offsets, avoiding per-value Python objects."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text processed per chunk. Temporary arrays use about 20 times as much memory.
CHUNK_BYTES = 2 * 2**20
# 2^64 divided by the golden ratio: the SplitMix64 increment, and a good odd multiplier.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def slices_within_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `budget`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def run_starts(ordered: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value in each run of equal values."""
    is_start = np.ones(len(ordered), bool)
    is_start[1:] = ordered[1:] != ordered[:-1]
    return is_start


def positions_in_runs(ordered: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of equal values."""
    indices = np.arange(len(ordered))
    return indices - np.maximum.accumulate(indices * run_starts(ordered))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def to_list_array(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from list lengths and flat values."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def flat_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lengths and flattened values of Arrow lists. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
    return lengths.astype(np.int64), pc.list_flatten(lists).to_numpy(
        zero_copy_only=False
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ngram_hashes(
    token_counts: np.ndarray, tokens: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram count per list and a hash of each n-gram, for consecutive lists of unsigned 64-bit tokens."""
    num_windows = max(len(tokens) - ngram_size + 1, 0)
    window_hashes = np.full(num_windows, ngram_size, np.uint64)
    for offset in range(ngram_size):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += tokens[offset : offset + num_windows]
    ngram_counts = np.maximum(token_counts - ngram_size + 1, 0)
    return ngram_counts, splitmix64(
        window_hashes[
            concat_ranges(lengths_to_offsets(token_counts)[:-1], ngram_counts)
        ]
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings(strings)), np.uint64, len(strings)
    )


def byte_strings(strings: pa.Array) -> np.ndarray:
    """Convert strings to UTF-8 `bytes` objects."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def text_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts that fit in `chunk_bytes`. An oversized text gets its own slice."""
    return slices_within_budget(
        pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False) + 1,
        chunk_bytes,
    )


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks whose `text` column is small enough to process at once."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `key` so that no group spans batches. Groups must be of bounded size."""
    carryover = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*carryover, batch])
        keys = combined[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield combined[:last_group_start]
        carryover = [combined[last_group_start:]]
    yield from carryover


def reduce_sorted_groups(
    batches: Iterable[pa.RecordBatch],
    reducer: Callable[[pa.RecordBatch], pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce sorted rows to one row per group. Groups can be any size, since only one row carries over between batches.

    `reducer` must reduce each group in a batch to at most one row with the same columns, and preserve group order.
    """
    carryover = []
    for batch in filter(len, batches):
        reduced = reducer(pa.concat_batches([*carryover, batch])).cast(batch.schema)
        if len(reduced) > 1:
            yield reduced[:-1]
        carryover = [reduced[-1:]] if len(reduced) else []
    yield from carryover


def batches_to_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row as a tuple, for operations that can't be vectorized."""
    for batch in batches:
        yield from zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            ),
            strict=True,
        )


def tuples_to_batches(
    rows: Iterator[tuple], schema: pa.Schema, batch_size: int = 10_000
) -> Iterator[pa.RecordBatch]:
    """Convert tuples to record batches; the inverse of `batches_to_tuples`."""
    while batch_rows := list(islice(rows, batch_size)):
        yield pa.record_batch(
            list(map(list, zip(*batch_rows, strict=True))), schema=schema
        )


@dataclass(frozen=True)
class EncodedWords:
    """The words in a batch of texts, dictionary-encoded against a batch-local vocabulary.

    Per-word results are computed once on `vocabulary` and looked up with `codes`. Text `i` has `counts[i]` words.
    """

    counts: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts on ASCII whitespace and encode the words. A null text has no words."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = cls.listed(word_lists)
        is_nonempty = words.codes != words.vocabulary.index("").as_py()
        return cls(
            np.diff(lengths_to_offsets(is_nonempty)[lengths_to_offsets(words.counts)]),
            words.codes[is_nonempty],
            words.vocabulary,
        )

    @classmethod
    def listed(cls, word_lists: pa.ListArray) -> Self:
        """Encode texts that are already split into words."""
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            word_lists.value_lengths().to_numpy().astype(np.int64),
            encoded.indices.to_numpy(),
            encoded.dictionary,
        )

    def totals(self, vocabulary_values: np.ndarray) -> np.ndarray:
        """Sum `vocabulary_values`, one integer per vocabulary entry, over the words of each text."""
        return np.diff(
            lengths_to_offsets(vocabulary_values[self.codes])[
                lengths_to_offsets(self.counts)
            ]
        )

    def replaced(
        self, lengths: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each word with its vocabulary entry's list; return the length per text and the flattened values."""
        return (
            self.totals(lengths),
            values[
                concat_ranges(
                    lengths_to_offsets(lengths)[self.codes], lengths[self.codes]
                )
            ],
        )
