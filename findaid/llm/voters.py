"""Lexicon and regex labeling functions (voters) for toxic text, and the feature extraction they rely on.

A stem is a prefix of a lowercased word with surrounding punctuation stripped. A stem with a trailing space matches a
whole word. A text's load is its hits per 100 words, smoothed by adding 100 words to stabilize short texts. Matches
inside words and in text without spaces are handled by the graded n-grams in `findaid.llm.gram_grades`.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from findaid.llm.batches import EncodedWords, to_list_array, flat_lists, parent_indices
from findaid.llm.gram_grades import GRADES, GramGrades
from findaid.llm.linear import SparseRows

# Abusive English words, by category.
WORD_LISTS = {
    "insults": "idiot idiots moron morons imbecile cretin loser losers jerk clown fool dumbass scumbag",
    "contempt": "stupid dumb pathetic worthless brainless despicable disgusting repulsive",
    "dehumanizing": "scum trash filth vermin subhuman",
    "profanity": "fuck fucking fucker shit bullshit bitch bastard asshole",
}
# RE2 patterns for abusive phrases, matched against lowercased text.
PATTERNS = {
    "name calling": r"\byou(?:'re| are)? (?:such |just |so )?(?:an? )?(?:idiot|moron|loser|stupid|pathetic|worthless)",
    "dismissal": r"\b(?:shut up|go to hell|get lost|drop dead|nobody likes you)\b",
    "threat": r"\b(?:kill yourself|i(?:'ll| will) (?:kill|hurt|beat) you|you (?:should|deserve to) die)\b",
    "masked profanity": r"\b(?:f\*+c?k|sh[*!1]t|b[*!1]tch|a\*\*hole)",
}

EVIDENCE_SCHEMA = "words BIGINT, stems ARRAY<INT>, stem_hits ARRAY<INT>, pattern_hits ARRAY<INT>, stretches ARRAY<BIGINT>"

_PUNCTUATION = string.punctuation + "«»‘’“”„…¡¿"
_SMOOTHING_WORDS = 100


@dataclass(frozen=True)
class Voter:
    """A labeling function that marks a text toxic when its stem and pattern hits reach `min_hits` and `min_load`.

    Spans graded at least `min_grade` also count as hits. With `claim=0`, it instead marks all other texts clean.
    """

    name: str
    stems: tuple[str, ...] = ()
    patterns: tuple[str, ...] = ()
    min_hits: int = 1
    min_load: float = 0.0
    claim: int = 1
    min_grade: int = GRADES


def to_whole_word_stems(words: str) -> tuple[str, ...]:
    """Convert whitespace-separated words to stems that match only the whole word."""
    return tuple(f"{word} " for word in words.split())


VOTERS = (
    *(
        Voter(name, stems=to_whole_word_stems(words))
        for name, words in WORD_LISTS.items()
    ),
    *(Voter(name, patterns=(pattern,)) for name, pattern in PATTERNS.items()),
)


def extract_word_stems(
    vocabulary: pa.Array, lengths: Sequence[int]
) -> Iterator[pa.Array]:
    """Yield one array of word stems per length, with null where a word is too short."""
    normalized = pc.utf8_trim(pc.utf8_lower(vocabulary.cast(pa.string())), _PUNCTUATION)
    normalized = pc.binary_join_element_wise(normalized, " ", "")
    word_lengths = pc.utf8_length(normalized)
    for length in lengths:
        yield pc.utf8_slice_codeunits(
            pc.if_else(pc.greater_equal(word_lengths, length), normalized, None),
            0,
            length,
        )


@dataclass(frozen=True)
class Evidence:
    """Features for a batch of texts: word counts, hits per stem and pattern, and span counts per grade."""

    words: np.ndarray
    stems: SparseRows
    patterns: np.ndarray
    stretches: np.ndarray

    @classmethod
    def from_arrow(cls, array: pa.StructArray | pa.ChunkedArray) -> Self:
        """Build an instance from an Arrow column matching `EVIDENCE_SCHEMA`."""
        words, stems, stem_hits, pattern_hits, span_counts = array.flatten()
        stems_per_text, stem_indices = flat_lists(stems)
        patterns_per_text, pattern_counts = flat_lists(pattern_hits)
        stem_counts = SparseRows(
            len(array),
            parent_indices(stems_per_text),
            stem_indices,
            flat_lists(stem_hits)[1],
        )
        pattern_counts = pattern_counts.reshape(
            len(array), patterns_per_text.max(initial=0)
        )
        return cls(
            words.to_numpy(),
            stem_counts,
            pattern_counts,
            flat_lists(span_counts)[1].reshape(len(array), GRADES),
        )

    @property
    def load_per_hit(self) -> np.ndarray:
        """The contribution of a single hit to each text's load."""
        return _SMOOTHING_WORDS / (self.words + _SMOOTHING_WORDS)


@dataclass(frozen=True)
class Cues:
    """The combined stems, patterns and n-grams to match, so each text is scanned once for all voters."""

    stems: tuple[str, ...]
    patterns: tuple[str, ...]
    grams: GramGrades

    @classmethod
    def of(
        cls, voters: Sequence[Voter], extra_stems: Sequence[str], grams: GramGrades
    ) -> Self:
        """Combine the voters' stems and patterns with `extra_stems` and `grams`."""
        stems = {stem for voter in voters for stem in voter.stems}.union(extra_stems)
        patterns = {pattern for voter in voters for pattern in voter.patterns}
        return cls(tuple(sorted(stems)), tuple(sorted(patterns)), grams)

    def find(self, texts: pa.Array) -> pa.StructArray:
        """Extract an `EVIDENCE_SCHEMA` struct from each full text. Nulls are treated as empty strings."""
        words = EncodedWords.of(texts)
        text_indices = parent_indices(words.counts)
        target_stems = pa.array(self.stems, pa.string())
        packed_keys = [np.empty(0, np.int64)]
        for stems in extract_word_stems(
            words.vocabulary, sorted(set(map(len, self.stems)))
        ):
            stem_indices = (
                pc.index_in(stems, value_set=target_stems)
                .fill_null(-1)
                .to_numpy()[words.codes]
            )
            hit_positions = np.flatnonzero(stem_indices >= 0)
            packed_keys.append(
                text_indices[hit_positions] << 32 | stem_indices[hit_positions]
            )
        unique_keys, stem_hits = np.unique(
            np.concatenate(packed_keys), return_counts=True
        )
        stems_per_text = np.bincount(unique_keys >> 32, minlength=len(texts))

        lowercased = pc.ascii_lower(texts.fill_null(""))
        pattern_hits = np.array(
            [
                pc.count_substring_regex(lowercased, pattern)
                for pattern in self.patterns
            ],
            np.int32,
        )
        span_counts = self.grams.stretches(texts, words)
        columns = {
            # Text without spaces has far more spans than words, so estimate its length from the span count.
            "words": pa.array(
                np.maximum(words.counts, span_counts.sum(axis=1) - words.counts)
            ),
            "stems": to_list_array(stems_per_text, unique_keys.astype(np.int32)),
            "stem_hits": to_list_array(stems_per_text, stem_hits.astype(np.int32)),
            "pattern_hits": to_list_array(
                np.full(len(texts), len(self.patterns)), pattern_hits.T.ravel()
            ),
            "stretches": to_list_array(
                np.full(len(texts), GRADES), span_counts.ravel()
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    def hits(self, evidence: Evidence, voters: Sequence[Voter]) -> np.ndarray:
        """Return a matrix of hit counts with one row per text and one column per voter."""
        columns = []
        for voter in voters:
            pattern_mask = np.isin(self.patterns, voter.patterns)[
                : evidence.patterns.shape[1]
            ]
            lexicon_hits = (
                evidence.stems.times(np.isin(self.stems, voter.stems))
                + evidence.patterns @ pattern_mask
            )
            # Lexicon words usually contain high-grade n-grams too, so take the maximum to avoid double counting.
            columns.append(
                np.maximum(
                    lexicon_hits, evidence.stretches[:, voter.min_grade :].sum(axis=1)
                )
            )
        return np.stack(columns, axis=1)

    def votes(self, evidence: Evidence, voters: Sequence[Voter]) -> np.ndarray:
        """Return a boolean matrix indicating which voters fire on each text."""
        hits = self.hits(evidence, voters)
        meets_thresholds = hits >= [voter.min_hits for voter in voters]
        meets_thresholds &= hits * evidence.load_per_hit[:, None] >= [
            voter.min_load for voter in voters
        ]
        return meets_thresholds == [bool(voter.claim) for voter in voters]
