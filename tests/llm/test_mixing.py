import math
from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from findaid.llm import jobs, mixing
from tests.llm.corpus import (
    make_dataframe,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows

SCHEMA = "doc_id BIGINT, source STRING, text STRING"


@given(st.lists(st.tuples(st.integers(0, 500), st.integers(1, 3)), max_size=8))
def test_capped_targets_match_iterative_redistribution(sources):
    capped = set()
    while True:
        remaining = 1.5 * sum(size for size, _ in sources) - sum(
            2 * sources[i][0] for i in capped
        )
        remaining_weight = sum(
            weight for i, (_, weight) in enumerate(sources) if i not in capped
        )
        targets = [
            2 * size if i in capped else remaining * weight / remaining_weight
            for i, (size, weight) in enumerate(sources)
        ]
        if not (
            over_cap := {
                i for i, (size, _) in enumerate(sources) if targets[i] > 2 * size
            }
        ):
            break
        capped |= over_cap
    result = mixing.capped_targets(
        [size for size, _ in sources], [weight for _, weight in sources], 1.5, 2
    )
    assert list(map(float, result)) == pytest.approx(targets)


@given(st.integers(0, 10**13))
def test_golden_step_is_coprime_with_slot_count(num_slots):
    assert math.gcd(mixing.golden_step(num_slots), num_slots) == 1


def test_schedule_interleaves_sources_in_proportion_to_quotas(spark):
    quotas = [5_000, 0, 3, 1_234, 2_000]
    slots, sources, blocks = np.array(rows(mixing.schedule(spark, quotas))).T
    assert slots.tolist() == list(range(sum(quotas)))
    for source, quota in enumerate(quotas):
        assert blocks[sources == source].tolist() == list(range(quota))
        assert (
            np.abs(
                np.cumsum(sources == source) - (slots + 1) * quota / len(slots)
            ).max()
            < 5
        )


def test_source_mix_job_matches_hand_computed_values(spark, tmp_path):
    sizes = {"B": [4, 6], "a": [50, 50], "é": [0], None: [30, 60]}
    documents = [
        (10 * n + m, "w\t" * size, None, s)
        for n, s in enumerate(sizes)
        for m, size in enumerate(sizes[s])
    ]
    result_df = jobs.source_mix(
        spark, write_corpus(tmp_path, documents=[*documents, (99, None, None, "a")])
    )

    # 300 words are split 3:1:2:3. Sources "B", "é" and null are capped at twice their size; "a" gets the remainder.
    expected = [
        (None, 90, 180.0, 180),
        ("B", 10, 20.0, 20),
        ("a", 100, 100.0, 100),
        ("é", 0, 0.0, 0),
    ]
    assert (
        rows(result_df.groupBy("source", "source_size", "target").sum("taken"))
        == expected
    )
    expected_per_doc = [
        (0, 4, 8),
        (1, 6, 12),
        (10, 50, 50),
        (11, 50, 50),
        (20, 0, 0),
        (30, 30, 60),
        (31, 60, 120),
        (99, 0, 0),
    ]
    assert rows(result_df, "doc_id", "size", "taken") == expected_per_doc


def test_mix_fills_blocks_and_is_deterministic(spark):
    rng = Random(1)
    documents = [
        (
            n,
            rng.choice(["hot", "hot", "b", "c"]),
            generate_prose(rng, rng.randint(0, 90)),
        )
        for n in range(300)
    ]
    documents.append((300, "b", generate_prose(rng, 5_000)))
    mix, reversed_mix = (
        mixing.plan_mix(
            make_dataframe(spark, input_rows, SCHEMA),
            {"hot": 1, "b": 2},
            share=1.0,
            max_passes=2,
            block_words=64,
        )
        for input_rows in (documents, documents[::-1])
    )
    chunks = rows(
        mix.pieces, "slot", "position", "n_words", "doc_id", "epoch", "first_word"
    )
    assert chunks == rows(
        reversed_mix.pieces,
        "slot",
        "position",
        "n_words",
        "doc_id",
        "epoch",
        "first_word",
    )

    block_sizes, doc_offsets = Counter(), Counter()
    for slot, position, num_words, doc_id, epoch, first_word in chunks:
        assert (position, first_word) == (block_sizes[slot], doc_offsets[doc_id, epoch])
        block_sizes[slot] += num_words
        doc_offsets[doc_id, epoch] += num_words
    assert (
        list(block_sizes) == list(range(len(block_sizes)))
        and sum(size != 64 for size in block_sizes.values()) <= 2
    )
    totals = rows(mix.taken().groupBy("source", "target").sum("taken"))
    assert all(
        abs(sampled - target) <= 0.5 for _, target, sampled in totals
    ) and totals[1] == ("c", 0.0, 0)
    mixed = mix.apply(make_dataframe(spark, documents, SCHEMA)).collect()
    assert [tuple(row) for row in mixed] == [
        documents[doc_id] for doc_id, _ in doc_offsets
    ]


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    documents = [(None, None, "a b"), (1, "s", "c"), (1, "s", "c"), (1, "s", "d e")]
    docs_df = with_conflicting_columns(
        make_dataframe(spark, documents, SCHEMA), "row size content epoch _plan"
    )
    mix = mixing.plan_mix(docs_df, mixing.round_robin_weights(1), share=2, max_passes=2)
    assert rows(mix.taken(), "doc_id", "taken") == [(None, 4), (1, 2), (1, 2), (1, 4)]
    assert Counter(rows(mix.apply(docs_df))) == Counter(
        (*row, *["mine"] * 5) for row in documents * 2
    )


def test_empty_table_returns_empty_mix(spark, tmp_path):
    assert rows(jobs.source_mix(spark, write_corpus(tmp_path, documents=[]))) == []


def test_sampled_word_counts_match_sequential_scan_of_shuffled_sources(spark):
    rng = Random(9)
    docs = [
        (doc_id, rng.choice("aaab"), generate_prose(rng, rng.randrange(90)))
        for doc_id in range(120)
    ]
    mix = mixing.plan_mix(
        make_dataframe(spark, docs, SCHEMA),
        {"a": 5, "b": 1},
        share=1.3,
        max_passes=2,
        block_words=64,
    )
    content_hash = "xxhash64(source, source IS NULL, text)"
    epoch_rows = make_dataframe(spark, docs, SCHEMA).selectExpr(
        "*", "explode(array(0, 1)) AS epoch"
    )
    epoch_rows = rows(
        epoch_rows.selectExpr(
            "epoch",
            f"xxhash64(0, epoch, doc_id, {content_hash}) AS lot",
            "doc_id",
            "source",
            "text",
        )
    )

    word_budget = Fraction(1.3) * sum(len(text.split()) for *_, text in docs)
    remaining = {"a": round(word_budget * 5 / 6), "b": round(word_budget / 6)}
    sampled = Counter()
    for *_, doc_id, source, text in epoch_rows:
        sampled[doc_id] += (num_words := min(remaining[source], len(text.split())))
        remaining[source] -= num_words
    assert rows(mix.taken(), "doc_id", "taken") == sorted(sampled.items())
