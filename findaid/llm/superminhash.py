"""Shingle sets, SuperMinHash signatures (Ertl, 2017) and LSH band keys."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from findaid.llm.batches import (
    GOLDEN_GAMMA,
    EncodedWords,
    ngram_hashes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    slices_within_budget,
    splitmix64,
    string_hashes,
)

EMPTY_SLOT = np.iinfo(np.uint64).max

_HALF_WORD_BITS = np.uint64(32)
_PERMUTATION_BATCH_SIZE = 2**14


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle count per text and the 64-bit shingle hashes, sorted within each text.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than `shingle_words`
    words yields one shingle, and a text with no words yields none.
    """
    words = EncodedWords.of(pc.ascii_lower(texts))
    lengths = np.where(words.counts > 0, np.maximum(words.counts, shingle_words), 0)
    padded = np.zeros(lengths.sum(), np.uint64)
    padded[concat_ranges(lengths_to_offsets(lengths)[:-1], words.counts)] = (
        string_hashes(words.vocabulary)[words.codes]
    )
    counts, shingles = ngram_hashes(lengths, padded, shingle_words)
    for text_shingles in np.split(shingles, np.cumsum(counts)[:-1]):
        text_shingles.sort()
    text_indices = parent_indices(counts)
    is_first = run_starts(shingles) | run_starts(text_indices)
    return np.bincount(text_indices[is_first], minlength=len(texts)), shingles[is_first]


def compute_signatures(
    sizes: np.ndarray, elements: np.ndarray, num_slots: int
) -> np.ndarray:
    """Compute a signature of `num_slots` values per set concatenated in `elements`; all `EMPTY_SLOT` for an empty set.

    Each element seeds its own permutation of the slots and generates `rank + fraction` for the slot at each rank. Each
    slot keeps its minimum value. Later ranks always give larger values, so a signature is final as soon as all its
    slots are filled. The rank is stored in the upper 32 bits of a value.
    """
    signatures = np.full((len(sizes), num_slots), EMPTY_SLOT)
    slots, values = _draw_slots_and_values(elements, 0, num_slots)
    np.minimum.at(signatures.ravel(), parent_indices(sizes) * num_slots + slots, values)

    # Batch sets of similar size together, since they need a similar number of ranks.
    unfinished = np.flatnonzero((sizes > 0) & (signatures.max(axis=1) == EMPTY_SLOT))
    unfinished = unfinished[np.argsort(sizes[unfinished])]
    offsets = lengths_to_offsets(sizes)
    for batch_slice in slices_within_budget(sizes[unfinished], _PERMUTATION_BATCH_SIZE):
        set_ids = unfinished[batch_slice]
        positions = concat_ranges(offsets[set_ids], sizes[set_ids])
        signatures[set_ids] = _fill_empty_slots(
            signatures[set_ids],
            parent_indices(sizes[set_ids]),
            elements[positions],
            slots[positions],
        )
    return signatures


def compute_band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each band of `rows_per_band` signature values to a signed 64-bit key, salted to keep the bands distinct."""
    bands = signatures.reshape(
        len(signatures), signatures.shape[1] // rows_per_band, rows_per_band
    )
    keys = np.arange(bands.shape[1], dtype=np.uint64)
    for row in range(rows_per_band):
        keys = splitmix64(keys * GOLDEN_GAMMA + bands[:, :, row])
    return keys.view(np.int64)


def _draw_slots_and_values(
    elements: np.ndarray, rank: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Draw each element's pseudorandom position in `[rank, num_slots)` and its candidate value for that rank."""
    bits = splitmix64(elements + np.uint64((rank + 1) * int(GOLDEN_GAMMA) % 2**64))
    positions = rank + (
        (bits >> _HALF_WORD_BITS) * np.uint64(num_slots - rank) >> _HALF_WORD_BITS
    ).view(np.int64)
    return positions, bits & np.uint64(2**32 - 1) | np.uint64(rank << 32)


def _fill_empty_slots(
    signatures: np.ndarray,
    set_indices: np.ndarray,
    elements: np.ndarray,
    first_slots: np.ndarray,
) -> np.ndarray:
    """Continue each element's Fisher-Yates shuffle from rank 1 until its set's signature has no empty slots."""
    num_slots = signatures.shape[1]
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1)), len(elements)
    )
    offsets = np.arange(len(elements)) * num_slots
    permutations[offsets + first_slots] = 0
    for rank in range(1, num_slots):
        positions, values = _draw_slots_and_values(elements, rank, num_slots)
        slots = permutations[offsets + positions]
        permutations[offsets + positions] = permutations[offsets + rank]
        np.minimum.at(signatures.ravel(), set_indices * num_slots + slots, values)
        is_active = (signatures.max(axis=1) == EMPTY_SLOT)[set_indices]
        if not is_active.any():
            break
        set_indices = set_indices[is_active]
        elements = elements[is_active]
        offsets = offsets[is_active]
    return signatures
