import struct
from base64 import b64encode
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from findaid.llm import jobs, unigram
from findaid.llm.double_array import SEPARATOR, DoubleArray
from findaid.llm.unigram import SPACE_MARKER, UnigramModel, decode_pieces, encode_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_prose,
    vocabulary_path,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    """Encode a short length-delimited protobuf field."""
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def serialize_unigram_model(pieces: dict[str, float]) -> bytes:
    """Serialize a SentencePiece unigram model with byte fallback and no text or whitespace normalization."""
    typed_pieces = [
        ("<unk>", 0, 2),
        *((f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
        *((*p, 1) for p in pieces.items()),
    ]
    entries = b"".join(
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )
        for text, score, piece_type in typed_pieces
    )
    unigram_with_byte_fallback = b"\x18\x01\x98\x02\x01"
    preserve_whitespace = b"\x20\x00"
    return (
        entries
        + encode_protobuf_field(2, unigram_with_byte_fallback)
        + encode_protobuf_field(3, preserve_whitespace)
    )


@pytest.fixture(scope="module")
def model():
    return jobs.piece_model()


@given(st.sets(st.text("abé", min_size=1, max_size=4)), st.text("abé", max_size=12))
def test_trie_finds_all_key_occurrences(keys, text):
    values = {key.encode(): index for index, key in enumerate(keys)}
    text_bytes = text.encode()
    matches = DoubleArray.of(values).matches(
        np.array([*text_bytes, SEPARATOR], np.uint8)
    )
    actual = {
        (start, length, value)
        for length, *hits in matches
        for start, value in zip(*hits, strict=True)
    }
    offsets = range(len(text_bytes))
    assert actual == {
        (offset, len(key), values[key])
        for key in values
        for offset in offsets
        if text_bytes.startswith(key, offset)
    }


@pytest.mark.parametrize(
    "more", [{}, {f"a{SPACE_MARKER}k": -0.5, f".{SPACE_MARKER}": -0.25}]
)
def test_ids_match_sentencepiece_library(tmp_path, monkeypatch, more):
    source = SentencePieceProcessor(model_file=vocabulary_path(jobs.PIECE_MODEL))
    rng = Random(5)
    # Synthetic scores are multiples of 1/64, so they sum exactly in the library's single precision and often tie.
    piece_ids = range(259, source.get_piece_size())
    pieces = {
        source.id_to_piece(piece_id): -rng.randrange(64, 900) / 64
        for piece_id in piece_ids
    }
    (tmp_path / "unigram.model").write_bytes(serialize_unigram_model(pieces | more))
    reference = SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    model = UnigramModel.from_file(str(tmp_path / "unigram.model"))

    texts = [(text or "").replace(SPACE_MARKER, "") for text in EDGE_CASE_TEXTS] + [
        generate_prose(rng, n) for n in range(99)
    ]
    texts += [
        " " * 40 + "deep",
        "a" * 500,
        b64encode(rng.randbytes(6_000)).decode(),
        "語😀x" * 300,
    ]
    ids = model.encode(pa.array(texts))
    assert model.pieces_span_words == bool(more)
    assert ids.to_pylist() == reference.encode(texts)
    assert model.decode(ids).to_pylist() == reference.decode(ids.to_pylist()) == texts
    monkeypatch.setattr(unigram, "_LATTICE_BYTES", 101)
    assert model.encode(pa.array(texts)) == ids


def test_lattice_size_and_depth_are_bounded_for_text_without_spaces(model, monkeypatch):
    calls, viterbi = [], UnigramModel._viterbi
    monkeypatch.setattr(
        UnigramModel,
        "_viterbi",
        staticmethod(lambda *args: calls.append(args) or viterbi(*args)),
    )
    texts = pa.array([b64encode(Random(2).randbytes(1_500_000)).decode()])
    assert model.decode(model.encode(texts)) == texts
    assert all(
        size <= unigram._LATTICE_BYTES + 1 and depths.max(initial=0) < 100
        for *_, depths, size in calls
    )


def test_prefers_optimal_path_to_greedy_and_falls_back_to_bytes():
    pieces = {SPACE_MARKER: -1.0, "ab": -1.0, "abc": -3.0, "cd": -1.0, "d": -3.0}
    model = UnigramModel.of(
        [*pieces, *[None] * 256], [*pieces.values(), *[0.0] * 256], range(5, 261)
    )
    assert model.encode(pa.array(["abcd é"])).to_pylist() == [
        [0, 1, 3, 0, 5 + 0xC3, 5 + 0xA9]
    ]
    assert model.decode(
        pa.array([[0, 1, None, -4, 9_999, 5 + 0xC3], None])
    ).to_pylist() == ["ab�", ""]


@given(
    st.lists(
        st.text(
            st.one_of(
                st.characters(codec="utf-8"), st.sampled_from(f" {SPACE_MARKER}the\n")
            )
        ),
        max_size=4,
    )
)
def test_encode_decode_round_trip_is_lossless(model, texts):
    assert model.decode(model.encode(pa.array(texts, pa.string()))).to_pylist() == texts


def test_columns_are_encoded_and_decoded_in_place(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_prose(Random(1), 60_000),
        "語" * 20_000,
    ]
    encoded_df = encode_pieces(
        with_conflicting_columns(
            make_dataframe(spark, list(enumerate(texts))), "ids coded"
        ),
        model,
    )
    decoded = rows(decode_pieces(encoded_df, model), "doc_id", "text", "coded")
    assert decoded == [
        (doc_id, text or "", "mine") for doc_id, text in enumerate(texts)
    ]


def test_sentencepiece_library_decodes_job_output(spark, tmp_path):
    reference = SentencePieceProcessor(model_file=vocabulary_path(jobs.PIECE_MODEL))
    documents = [(None, "Hello  wörld\n"), (1, None), (2, "the"), (2, "the")]
    result = rows(
        jobs.sentence_pieces(spark, write_corpus(tmp_path, documents=documents))
    )
    assert [
        (doc_id, reference.decode(ids) or None) for doc_id, ids, *_ in result
    ] == documents
    assert [row[2:] for row in result[1:]] == [(0, True), (1, True), (1, True)]
    assert rows(jobs.sentence_pieces(spark, write_corpus(tmp_path, documents=[]))) == []
