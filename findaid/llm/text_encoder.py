"""Encode text to token ids with a `tokenizers` model, caching the result for each word."""

from collections.abc import Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from findaid.llm.batches import EncodedWords, to_list_array, flat_lists, text_slices

# Maximum number of words cached per worker, at about 35 bytes each. Common words tend to be cached first; once the
# cache is full, other words are re-encoded on every call.
REMEMBERED_WORDS = 1_500_000

_BYTES_PER_CALL = 2**15
_WHITESPACE_PROBE = " One two,  three's\tfour\n5 .\r\n\x0b\x0cSix "


class TextEncoder:
    """Encodes whole texts without special tokens, padding or truncation.

    Broadcast the encoder so that each Python worker reuses the loaded tokenizer and word cache across tasks.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Create an encoder from a tokenizer JSON file on the submitting machine."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def __reduce__(self) -> tuple:
        return type(self), (self.definition,)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The lazily loaded tokenizer, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def vocabulary_size(self) -> int:
        """The highest token id plus one."""
        return max(self.tokenizer.get_vocab().values()) + 1

    @cached_property
    def drops_white_space(self) -> bool:
        """Whether whitespace only separates words, so that a text's token ids are the concatenation of its words' ids."""
        return np.array_equal(
            self._encode_each([_WHITESPACE_PROBE])[1],
            self._encode_each(_WHITESPACE_PROBE.split())[1],
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count per text and the flattened token ids. Null text has no tokens."""
        if not self.drops_white_space:
            return flat_lists(self._id_lists(texts.fill_null("")))
        words = EncodedWords.of(texts.cast(pa.string()))
        return words.replaced(*flat_lists(self._word_ids(words.vocabulary)))

    def _word_ids(self, vocabulary: pa.Array) -> pa.ListArray:
        vocab_indices = pc.index_in(self._words, value_set=vocabulary)
        cache_hits = vocab_indices.drop_null().to_numpy()
        cache_misses = np.flatnonzero(
            np.bincount(cache_hits, minlength=len(vocabulary)) == 0
        )
        new_words = vocabulary.take(cache_misses)
        new_ids = self._id_lists(new_words)
        ids = pa.concat_arrays([self._ids.filter(vocab_indices.is_valid()), new_ids])
        if remaining_capacity := REMEMBERED_WORDS - len(self._words):
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words[:remaining_capacity]]),
                pa.concat_arrays([self._ids, new_ids[:remaining_capacity]]),
            )
        return ids.take(np.argsort(np.concatenate([cache_hits, cache_misses])))

    def _id_lists(self, strings: pa.Array) -> pa.ListArray:
        batch_slices = text_slices(strings, _BYTES_PER_CALL)
        chunks = [
            to_list_array(
                *self._encode_each(
                    strings[batch_slice].to_numpy(zero_copy_only=False).tolist()
                )
            )
            for batch_slice in batch_slices
        ]
        return pa.concat_arrays(chunks) if chunks else self._ids[:0]

    def _encode_each(self, strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return np.fromiter(map(len, id_lists), np.int64), np.fromiter(
            chain.from_iterable(id_lists), np.uint32
        )
