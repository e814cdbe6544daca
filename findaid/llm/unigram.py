"""SentencePiece unigram tokenization (Kudo, 2018), which selects the segmentation with the highest total log score.

Spaces are replaced with the marker U+2581, and one marker is prepended to the text. Texts are not normalized.
Out-of-vocabulary characters and literal markers in the input fall back to byte pieces, so decoding reproduces
every text exactly.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from findaid.llm.batches import (
    EncodedWords,
    to_list_array,
    byte_strings,
    lengths_to_offsets,
    concat_ranges,
    slices_within_budget,
    text_slices,
)
from findaid.llm.double_array import SEPARATOR, DoubleArray
from findaid.llm.workers import broadcast_model, map_text_batches

SPACE_MARKER = "▁"
# Subtracted from the lowest piece score to score an out-of-vocabulary character.
FALLBACK_PENALTY = 10.0

_NO_PIECE = -1
_LATTICE_BYTES = 2**18
_MAX_CHARACTER_BYTES = 4
_DECODE_BATCH_SIZE = 2**19


@dataclass(frozen=True)
class UnigramModel:
    """A vocabulary of pieces with log scores. `trie` and `spellings` store the space marker as a plain space."""

    trie: DoubleArray
    scores: np.ndarray
    byte_ids: np.ndarray
    spelling_lengths: np.ndarray
    spellings: np.ndarray
    pieces_span_words: bool

    @classmethod
    def of(
        cls,
        pieces: Sequence[str | None],
        scores: Sequence[float],
        byte_ids: Sequence[int],
    ) -> Self:
        """Build a model from each id's piece and score, plus the 256 byte ids. Byte and control ids have no piece."""
        piece_to_id = {
            piece.replace(SPACE_MARKER, " ").encode(): piece_id
            for piece_id, piece in enumerate(pieces)
            if piece
        }
        piece_bytes = [
            (piece or "").replace(SPACE_MARKER, " ").encode() for piece in pieces
        ]
        for byte, piece_id in enumerate(byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        fallback_score = (
            min((scores[piece_id] for piece_id in piece_to_id.values()), default=0.0)
            - FALLBACK_PENALTY
        )
        return cls(
            trie=DoubleArray.of(piece_to_id),
            scores=np.array([*scores, fallback_score]),
            byte_ids=np.array(byte_ids, np.int32),
            spelling_lengths=np.array([len(piece) for piece in piece_bytes]),
            spellings=np.frombuffer(b"".join(piece_bytes), np.uint8),
            pieces_span_words=any(b" " in piece.lstrip(b" ") for piece in piece_to_id),
        )

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a SentencePiece model with byte fallback from a local file on the submitting machine.

        A BPE model stores integer ranks as scores instead of log probabilities. Its pieces are assigned Zipf
        log probabilities based on their order in the file.
        """
        processor = SentencePieceProcessor(model_file=path)
        piece_ids = range(processor.get_piece_size())
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError(f"{path} has no pieces for byte fallback.")
        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        pieces = [
            (
                None
                if any(check(piece_id) for check in reserved_checks)
                else processor.id_to_piece(piece_id)
            )
            for piece_id in piece_ids
        ]
        scores = np.array([processor.get_score(piece_id) for piece_id in piece_ids])
        if np.array_equal(scores, scores.round()):
            zipf_weights = 1 / np.arange(1, len(scores) + 1)
            # Round to float32, like the scores in a model file, so that sums are exact and equivalent paths tie.
            scores = (
                np.log(zipf_weights / zipf_weights.sum())
                .astype(np.float32)
                .astype(float)
            )
        return cls.of(pieces, scores, byte_ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids. A null or empty text produces an empty list."""
        chunks = [
            self._encode_chunk(texts[row_slice].cast(pa.string()).fill_null(""))
            for row_slice in text_slices(texts)
        ]
        return (
            pa.concat_arrays(chunks) if chunks else pa.array([], pa.list_(pa.int32()))
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to text. Control, null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        texts = []
        for row_slice in slices_within_budget(counts, _DECODE_BATCH_SIZE):
            ids = pc.list_flatten(id_lists[row_slice]).fill_null(_NO_PIECE).to_numpy()
            is_valid = (ids >= 0) & (ids < len(self.spelling_lengths))
            lengths = self.spelling_lengths[ids * is_valid] * is_valid
            text_bytes = self.spellings[
                concat_ranges(
                    lengths_to_offsets(self.spelling_lengths)[ids * is_valid], lengths
                )
            ].tobytes()
            offsets = lengths_to_offsets(lengths)[
                lengths_to_offsets(counts[row_slice])
            ].tolist()
            for start, stop in zip(offsets, offsets[1:], strict=False):
                texts.append(
                    text_bytes[start:stop].removeprefix(b" ").decode(errors="replace")
                )
        return pa.array(texts, pa.string())

    def _encode_chunk(self, texts: pa.Array) -> pa.ListArray:
        """Encode a chunk of texts. If no piece spans words, segmenting each word separately preserves the best path."""
        marked_texts = [b" " + text if text else b"" for text in byte_strings(texts)]
        separator = bytes([SEPARATOR])
        if not self.pieces_span_words:
            marked_texts = [
                text.replace(b" ", separator + b" ").replace(b" " + separator, b" ")
                for text in marked_texts
            ]
        words = EncodedWords.listed(
            pc.split_pattern(pa.array(marked_texts, pa.binary()), separator)
        )
        unique_words = byte_strings(words.vocabulary)
        segmentations = [
            self._segment(separator.join(unique_words[word_slice]) + separator)
            for word_slice in text_slices(words.vocabulary, _LATTICE_BYTES)
        ]
        return to_list_array(
            *words.replaced(*map(np.concatenate, zip(*segmentations, strict=True)))
        )

    def _segment(self, joined_words: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Segment `SEPARATOR`-terminated words and return the piece count per word and the flattened piece ids."""
        text = np.frombuffer(joined_words, np.uint8)
        ids_by_position = np.empty(len(text), np.int32)
        offset = 0
        window_size = _LATTICE_BYTES
        while offset < len(text):
            finalized_ids = self._settled_pieces(text[offset : offset + window_size])
            ids_by_position[offset : offset + len(finalized_ids)] = finalized_ids
            offset = offset + len(finalized_ids)
            window_size = _LATTICE_BYTES if len(finalized_ids) else 2 * window_size
        piece_starts = np.flatnonzero(ids_by_position != _NO_PIECE)
        return (
            np.diff(
                np.searchsorted(piece_starts, np.flatnonzero(text == SEPARATOR)),
                prepend=0,
            ),
            ids_by_position[piece_starts],
        )

    def _settled_pieces(self, window: np.ndarray) -> np.ndarray:
        """Return the piece id starting at each byte, for the prefix of `window` that later input cannot affect.

        A *cut* is a position that no lattice edge crosses. Every path passes through every cut, so the segments
        between cuts are solved independently.
        """
        text = np.append(window, np.uint8(SEPARATOR))
        starts, ends, piece_ids = self._lattice(text)
        is_cut = (
            np.cumsum(
                np.bincount(starts + 1, minlength=len(text))
                - np.bincount(ends, minlength=len(text))
            )
            == 0
        )
        last_cut = np.maximum.accumulate(np.arange(len(text)) * is_cut)
        lookahead_bytes = (
            0
            if window[-1] == SEPARATOR
            else max(self.spelling_lengths.max(), _MAX_CHARACTER_BYTES)
        )
        stop = last_cut[max(len(window) - lookahead_bytes, 0)]
        starts, ends, piece_ids = (
            values[starts < stop] for values in (starts, ends, piece_ids)
        )
        backpointers = self._viterbi(
            starts, ends, self.scores[piece_ids], starts - last_cut[starts], len(text)
        )

        ids_by_position = np.full(stop, _NO_PIECE, np.int32)
        edges = backpointers[is_cut & (backpointers >= 0)]
        while len(edges):
            edge_starts = starts[edges]
            ids_by_position[edge_starts] = piece_ids[edges]
            if len(fallback_edges := edges[piece_ids[edges] == _NO_PIECE]):
                fallback_positions = concat_ranges(
                    starts[fallback_edges],
                    ends[fallback_edges] - starts[fallback_edges],
                )
                ids_by_position[fallback_positions] = self.byte_ids[
                    text[fallback_positions]
                ]
            edges = backpointers[edge_starts[~is_cut[edge_starts]]]
        return ids_by_position

    @staticmethod
    def _viterbi(
        starts: np.ndarray,
        ends: np.ndarray,
        scores: np.ndarray,
        depths: np.ndarray,
        size: int,
    ) -> np.ndarray:
        """Return the last edge of the best path to each position, or -1 if there is none.

        Vectorized across segments: each step processes the edges that start at the same depth within their segment,
        and no two of those end at the same position. Ties favor the longer final piece.
        """
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        # Start all paths at a sentinel position, because a cut is also where the previous segment's paths end.
        starts = np.where(depths, starts, size)[order]
        ends = ends[order]
        scores = scores[order]
        best_scores = np.append(np.full(size, -np.inf), 0.0)
        backpointers = np.full(size, -1)
        edges_per_depth = np.bincount(depths)
        offsets = lengths_to_offsets(edges_per_depth[edges_per_depth > 0]).tolist()
        for start, stop in zip(offsets, offsets[1:], strict=False):
            candidate_scores = best_scores[starts[start:stop]] + scores[start:stop]
            edge_ends = ends[start:stop]
            improving_edges = (candidate_scores > best_scores[edge_ends]).nonzero()[0]
            improved_positions = edge_ends[improving_edges]
            best_scores[improved_positions], backpointers[improved_positions] = (
                candidate_scores[improving_edges],
                order[start + improving_edges],
            )
        return backpointers

    def _lattice(self, text: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the starts, ends and ids of the lattice edges: all matching pieces and out-of-vocabulary characters."""
        char_starts = np.flatnonzero((text & 0xC0) != 0x80)
        fallback_lengths = np.zeros(len(text), np.int64)
        fallback_lengths[char_starts] = np.diff(char_starts, append=len(text)) * (
            text[char_starts] != SEPARATOR
        )
        edges = []
        for length, starts, piece_ids in self.trie.matches(text):
            edges.append((starts, starts + length, piece_ids))
            fallback_lengths[starts[fallback_lengths[starts] == length]] = 0
        starts = np.flatnonzero(fallback_lengths)
        edges.append(
            (
                starts,
                starts + fallback_lengths[starts],
                np.full(len(starts), _NO_PIECE, np.int32),
            )
        )
        return tuple(map(np.concatenate, zip(*edges, strict=True)))


def encode_pieces(
    rows: DataFrame, model: UnigramModel, text: str = "text", output_col: str = "ids"
) -> DataFrame:
    """Encode the column `text` as piece ids in `output_col`, replacing any existing column of that name.

    Each row is encoded independently and in full, so duplicate rows get identical ids. A null or empty text produces an
    empty list. Text without spaces is processed in bounded windows. The exception is a run of continuously overlapping
    pieces, such as a repeated letter, where memory grows with the run length and each character takes one Python step.
    """
    model_broadcast = broadcast_model(rows.sparkSession, model)
    return rows.withColumn(
        output_col,
        map_text_batches(
            lambda texts: model_broadcast.value.encode(texts), "ARRAY<INT>", text
        ),
    )


def encode_and_verify(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Encode each row as in `encode_pieces` and check that decoding reproduces the text.

    Return `(doc_id, ids, n_tokens, round_trip)`. A null text is treated as empty. Other columns are ignored.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def encode_and_verify_batch(texts: pa.Array) -> pa.Array:
        ids = model_broadcast.value.encode(texts)
        round_trip_ok = pc.equal(model_broadcast.value.decode(ids), texts.fill_null(""))
        return pa.StructArray.from_arrays([ids, round_trip_ok], ["ids", "round_trip"])

    encoded = docs.select(
        "doc_id",
        map_text_batches(
            encode_and_verify_batch, "ids ARRAY<INT>, round_trip BOOLEAN"
        ).alias("coded"),
    )
    return encoded.selectExpr(
        "doc_id", "coded.ids", "bigint(size(coded.ids)) AS n_tokens", "coded.round_trip"
    )


def decode_pieces(
    rows: DataFrame, model: UnigramModel, ids: str = "ids", output_col: str = "text"
) -> DataFrame:
    """Decode the column `ids` to text in `output_col`. A null or empty list produces an empty string."""
    model_broadcast = broadcast_model(rows.sparkSession, model)

    @F.arrow_udf("STRING")
    def decode(id_lists: pa.Array) -> pa.Array:
        return model_broadcast.value.decode(id_lists)

    return rows.withColumn(output_col, decode(ids))
