"""A double-array trie (Aoe, 1989), with traversal vectorized across all start positions in a text."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from typing import Self

import numpy as np

_ROOT = 0
_ALPHABET = 256
# This byte never occurs in UTF-8, so no key contains it and no match spans it.
SEPARATOR = 0xFF


@dataclass(frozen=True)
class DoubleArray:
    """Byte `c` transitions state `s` to `t = base[s] + c` if `check[t] == s`. `value[t]` is -1 for non-terminal states."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, values: Mapping[bytes, int]) -> Self:
        """Build a trie from non-empty UTF-8 keys."""
        keys = sorted(values)
        base, check, value = {}, {}, {}
        occupied = bytearray(b"\x01" * _ALPHABET)
        stack = [(_ROOT, 0, keys)] if keys else []
        while stack:
            state, depth, subtree_keys = stack.pop()
            if len(subtree_keys[0]) == depth:
                value[state], subtree_keys = values[subtree_keys[0]], subtree_keys[1:]
            children = {
                byte: list(group)
                for byte, group in groupby(
                    subtree_keys, lambda key, index=depth: key[index]
                )
            }
            if children:
                base[state] = _allocate_base(occupied, list(children))
                for byte, group in children.items():
                    check[base[state] + byte] = state
                    stack.append((base[state] + byte, depth + 1, group))
        size = len(occupied) + _ALPHABET
        return cls(
            _to_dense_array(base, size, 0),
            _to_dense_array(check, size, -1),
            _to_dense_array(value, size, -1),
        )

    def matches(self, text: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield `(length, starts, values)` for the matching keys of each length. `text` must be bytes ending in `SEPARATOR`."""
        starts = np.arange(len(text), dtype=np.int32)
        states = np.full(len(text), _ROOT, np.int32)
        length = 0
        while len(starts):
            next_states = self.base[states] + text[starts + length]
            active_indices = np.flatnonzero(self.check[next_states] == states)
            starts = starts[active_indices]
            states = next_states[active_indices]
            length = length + 1
            values = self.value[states]
            match_indices = np.flatnonzero(values >= 0)
            yield length, starts[match_indices], values[match_indices]


def _allocate_base(occupied: bytearray, labels: list[int]) -> int:
    """Allocate the first base at which every label's slot is free. `labels` must be in ascending order."""
    slot = -1
    while True:
        slot = occupied.find(0, slot + 1)
        slot = len(occupied) if slot < 0 else slot
        occupied.extend(bytes(max(0, slot + _ALPHABET - len(occupied))))
        base = slot - labels[0]
        if not any(occupied[base + label] for label in labels):
            for label in labels:
                occupied[base + label] = 1
            return base


def _to_dense_array(entries: dict[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
