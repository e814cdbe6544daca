"""Test the burst trie against a reference dictionary of all prefixes. All chat turns are synthetic."""

import hashlib
from collections import Counter, defaultdict
from random import Random

import pytest

from findaid.llm import jobs, prefix_trie
from findaid.llm.prefix_trie import PrefixTrie
from findaid.llm.tables import SCHEMAS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows

COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_bytes ends_sha256".split()


def reference_prefix_rows(conversations: dict[int, list[tuple]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    leaf_counts = Counter()
    saved_bytes = Counter()
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[
                tuple((role or "", text or "") for role, text in turns[:depth])
            ].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not child_counts[prefix]
            saved_bytes[prefix[:depth]] += (
                (len(ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
            )
    return sorted(
        (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(ids),
            child_counts[prefix],
            leaf_counts[prefix],
            saved_bytes[prefix],
            hashlib.sha256(
                ",".join(
                    str(c) for c in ids if len(conversations[c]) == len(prefix)
                ).encode()
            ).hexdigest(),
        )
        for prefix, ids in ids_by_prefix.items()
    )


def make_turns_df(spark, conversations: dict[int, list[tuple]]):
    turn_rows = [
        (conv_id, 3 * i - 4, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    Random(0).shuffle(turn_rows)
    return make_dataframe(spark, turn_rows, SCHEMAS["conversations"])


def build_trie(spark, conversations: dict[int, list[tuple]], **options) -> PrefixTrie:
    conv_ids_df = make_dataframe(
        spark, [(conv_id,) for conv_id in conversations], "conv_id BIGINT"
    )
    return PrefixTrie.build(make_turns_df(spark, conversations), conv_ids_df, **options)


@pytest.mark.parametrize("capacity", [0, 9, 10_000])
def test_prefixes_match_reference_for_any_capacity(spark, capacity):
    rng = Random(capacity)
    turns = [("user", "hi"), ("user", "héllo"), ("bot", "hi"), ("use", "rhi")]
    ids = rng.sample(range(-3_000, 3_000), 150)
    conversations = {
        c: rng.choices(turns, [8, 2, 1, 1], k=rng.randrange(14)) for c in [*ids, 2**62]
    }
    trie = build_trie(spark, conversations, capacity=capacity)
    assert rows(trie.with_end_digests(), *COLUMNS) == reference_prefix_rows(
        conversations
    )


def test_containers_stay_within_capacity_with_skew_duplicates_and_long_conversation(
    spark, monkeypatch
):
    preamble = [("system", f"rule {i}") for i in range(70)]
    conversations = {c: [*preamble, ("user", f"question {c % 11}")] for c in range(40)}
    conversations |= {c: [("user", "ping"), ("bot", "pong")] for c in range(100, 2_600)}
    conversations[5_000] = [("user", f"line {i}") for i in range(300)]
    original_sweep = prefix_trie.sweep_containers

    def sweep_with_capacity_check(batches):
        batches = list(batches)
        container_sizes = Counter(
            container
            for batch in batches
            for container in batch["container"].to_pylist()
        )
        if max(container_sizes.values(), default=0) > 32:
            raise OverflowError("A container holds more than its capacity.")
        return original_sweep(iter(batches))

    monkeypatch.setattr(prefix_trie, "sweep_containers", sweep_with_capacity_check)
    monkeypatch.setattr("findaid.operators.relational.BROADCAST_BYTES", 0)
    assert rows(
        build_trie(spark, conversations, capacity=32).with_end_digests(), *COLUMNS
    ) == reference_prefix_rows(conversations)


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "word " * 400_000
    turns = [
        (1, None, None, None),
        (1, 0, "user", long_text),
        (1, 0, "user", long_text),
        (2, 7, "", ""),
        (2, 8, "user", long_text),
    ]
    turns += [
        (3, 1, "a", "x"),
        (3, 1, "b", "y"),
        (4, None, "b", "y"),
        (4, None, "a", "x"),
        (None, 0, "lost", ""),
    ]
    turns += [(5, i, "user", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    turns_df = with_conflicting_columns(
        make_dataframe(spark, turns, SCHEMAS["conversations"]),
        "depth size length node_id turn_id place",
    )
    expected = {
        1: [("", ""), ("user", long_text), ("user", long_text)],
        2: [("", ""), ("user", long_text)],
        **dict.fromkeys([3, 4], [("a", "x"), ("b", "y")]),
        5: [("user", text) for text in EDGE_CASE_TEXTS],
    }
    trie = PrefixTrie.build(turns_df)
    assert rows(trie.with_end_digests(), *COLUMNS) == reference_prefix_rows(expected)

    nodes = {node.node_id: node for node in trie.nodes.collect()}
    assert {c: nodes[node_id].depth for c, node_id in trie.ends.collect()} == {
        c: len(t) for c, t in expected.items()
    }
    for node in filter(lambda node: node.depth, nodes.values()):
        assert (nodes[node.parent_id].conv_id, nodes[node.parent_id].depth) == (
            node.parent_conv_id,
            node.depth - 1,
        )


def test_empty_conversations_produce_only_root_node(spark):
    assert rows(
        build_trie(spark, {9: [], 10: []}).with_end_digests(), *COLUMNS
    ) == reference_prefix_rows({9: [], 10: []})


def test_empty_table_has_no_nodes(spark, tmp_path):
    assert (
        jobs.conversation_prefixes(
            spark, write_corpus(tmp_path, conversations=[])
        ).count()
        == 0
    )
