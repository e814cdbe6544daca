"""Test the corpus pipeline end to end. All texts, including insults and credentials, are synthetic."""

from collections import Counter
from random import Random

import pyarrow as pa
import pytest

import corpus_pipeline
from findaid.llm import jobs
from findaid.llm.tables import SCHEMAS
from findaid.operators import relational
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows

CONFLICTING_COLUMNS = (
    "score _score label kept _group spans _spans block size row epoch _plan ids coded"
)


@pytest.mark.parametrize("broadcast_bytes", [relational.BROADCAST_BYTES, 0])
def test_each_stage_processes_previous_stage_output(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", broadcast_bytes)
    rng = Random(11)
    texts = dict(enumerate(generate_prose(rng, 120) for _ in range(200)))
    toxic_ids = set(range(0, 200, 8))
    for doc_id in toxic_ids:
        texts[doc_id] += " " + " ".join(
            rng.choices(["idiot", "grobnak", "grobnik"], k=4)
        )
    texts[1] += " password=made-up-value end"
    texts |= {
        300: texts[2],
        301: texts[3] + " more",
        **dict(enumerate(EDGE_CASE_TEXTS, 400)),
    }
    # The three sources are similar in size, so the mix downsamples the one with the lowest weight.
    texts |= {doc_id: generate_prose(rng, 10_000) for doc_id in (302, 303, 304)}
    documents = [
        (n, text, None, ["a", "b", None][n % 3], len(text or ""))
        for n, text in texts.items()
    ]
    documents += [documents[4], (None, "no id here", "en", "a", None)]
    docs_df = with_conflicting_columns(
        make_dataframe(spark, documents, SCHEMAS["documents"]), CONFLICTING_COLUMNS
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    data_dir = write_corpus(
        tmp_path,
        labels=[(doc_id, None, int(doc_id in toxic_ids)) for doc_id in range(150)],
    )

    encoded_df = corpus_pipeline.run(spark, data_dir, data_dir)
    *stage_dfs, _ = (
        spark.read.parquet(f"{data_dir}/{name}") for name, _ in corpus_pipeline.STAGES
    )
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs)
    filtered, deduplicated, redacted, mixed = map(rows, stage_dfs)

    assert filtered == [row for row in rows(docs_df) if row[0] not in toxic_ids]
    assert deduplicated == [
        row for row in dict.fromkeys(filtered) if row[0] not in (300, 301)
    ]
    redacted_text = texts[1].replace("password=made-up-value", "[SECRET]")
    assert redacted == [
        (
            (1, redacted_text, *row[2:4], len(redacted_text), *row[5:])
            if row[0] == 1
            else row
        )
        for row in deduplicated
    ]
    assert set(mixed) <= set(redacted) and set(Counter(mixed).values()) == {1, 2}
    assert len(set(mixed)) < len(redacted) - 3
    doc_ids, token_ids, _, round_trips = zip(*rows(encoded_df), strict=True)
    assert all(round_trips)
    decoded = jobs.piece_model().decode(pa.array(token_ids)).to_pylist()
    assert list(zip(doc_ids, decoded, strict=True)) == [row[:2] for row in mixed]


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert (
        rows(
            corpus_pipeline.run(spark, write_corpus(tmp_path, documents=[], labels=[]))
        )
        == []
    )
