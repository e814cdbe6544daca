import zlib
from itertools import accumulate, chain
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from findaid.llm import jobs, text_encoder
from findaid.llm.bit_packing import pack, unpack, width_for
from findaid.llm.text_encoder import TextEncoder
from findaid.llm.token_files import TokenFiles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_prose,
    vocabulary_path,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import configured, rows


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(vocabulary_path(jobs.WORD_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder.from_file(vocabulary_path(jobs.WORD_TOKENIZER))


def test_bit_width_is_smallest_that_fits_all_ids():
    assert [width_for(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="doesn't fit"):
        pack(np.array([8]), 3)


@given(st.data(), st.integers(1, 32))
def test_pack_writes_contiguous_bits_and_unpack_reads_any_range(data, width):
    values = data.draw(st.lists(st.integers(0, 2**width - 1), max_size=40))
    start = data.draw(st.integers(0, len(values)))
    stop = data.draw(st.integers(start, len(values)))
    packed = pack(np.array(values, np.uint32), width)

    stream = sum(value << index * width for index, value in enumerate(values))
    assert packed == stream.to_bytes((len(values) * width + 7) // 8, "little")
    assert unpack(packed, width, start, stop).tolist() == values[start:stop]


@given(
    st.lists(
        st.text(
            st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \n\t'sa.́Σ "))
        ),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    lengths, ids = encoder.encode(pa.array(texts, pa.string()))
    assert lengths.tolist() == [len(plain_ids(text)) for text in texts]
    assert ids.tolist() == [token_id for text in texts for token_id in plain_ids(text)]


@pytest.mark.parametrize("name", [jobs.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoding_handles_full_cache_and_significant_whitespace(name, monkeypatch):
    monkeypatch.setattr(text_encoder, "REMEMBERED_WORDS", 5)
    encoder = TextEncoder.from_file(vocabulary_path(name))
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    for text in EDGE_CASE_TEXTS * 2:
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert encoder.encode(pa.array([text], pa.string()))[1].tolist() == expected


def test_packed_token_ids_round_trips_documents_in_order(spark, tmp_path, plain_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(Random(1), 40_000),
        "x" * 20_000,
        *(generate_prose(Random(n), n) for n in range(60)),
    ]
    documents = [(7 * index - 30, text) for index, text in enumerate(texts)]
    data_dir = write_corpus(
        tmp_path, documents=Random(2).sample(documents, len(documents))
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = rows(jobs.packed_token_ids(spark, data_dir, data_dir))

    ids = [[*plain_ids(text), 1] for text in texts]
    offsets = [0, *accumulate(map(len, ids))]
    checksums = [zlib.crc32(np.array(doc_tokens, "<u4")) for doc_tokens in ids]
    assert result == [
        (doc_id, offsets[n], len(ids[n]), checksums[n])
        for n, (doc_id, _) in enumerate(documents)
    ]

    token_files = TokenFiles.open(spark, f"{data_dir}/tokens")
    sequence = list(chain(*ids))
    assert token_files.width == 16 and token_files.shards > 1
    payloads = [
        pq.read_table(file)["payload"].to_pylist()
        for file in sorted(tmp_path.glob("tokens/blocks/part-*"))
    ]
    assert b"".join(chain(*payloads)) == pack(np.array(sequence), 16)
    for start, stop in [
        (3, 4),
        (50, len(sequence) - 9),
        (9, 9),
        (len(sequence), len(sequence) + 5),
    ]:
        assert [
            token_id
            for _, chunk in rows(token_files.read_range(start, stop))
            for token_id in chunk
        ] == sequence[start:stop]


def test_write_keeps_null_and_duplicate_ids_despite_conflicting_columns(
    spark, tmp_path, encoder, plain_ids
):
    docs_df = with_conflicting_columns(
        make_dataframe(spark, [(2, "b c"), (None, "a"), (2, "b c"), (1, None)]),
        "shard offset start payload",
    )
    token_files = TokenFiles.write(
        docs_df, encoder, 70_000, str(tmp_path), block_tokens=2
    )
    ids_with_eos = {text: [*plain_ids(text), 70_000] for text in ("a", None, "b c")}
    assert token_files.width == 17
    expected = [
        (None, 0, ids_with_eos["a"]),
        (1, 2, ids_with_eos[None]),
        (2, 3, ids_with_eos["b c"]),
        (2, 6, ids_with_eos["b c"]),
    ]
    assert rows(token_files.documents()) == expected


def test_empty_table_produces_empty_sequence(spark, tmp_path):
    assert (
        rows(jobs.packed_token_ids(spark, write_corpus(tmp_path, documents=[]))) == []
    )
