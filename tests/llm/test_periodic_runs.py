"""Test Lyndon arrays and periodic runs against brute-force references. The repetitive texts are synthetic."""

import hashlib
import re
from fractions import Fraction
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from findaid.llm import jobs, lyndon
from findaid.llm.columns import WORD
from findaid.llm.periodic_runs import RunRule, find_runs, run_report, with_runs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows

# Repeat recursively over a three-word vocabulary so that runs overlap and nest.
REPETITIVE_TEXTS = st.recursive(
    st.sampled_from(["a ", "b ", "c\n"]),
    lambda inner: st.builds(
        lambda parts, repeats: "".join(parts) * repeats,
        st.lists(inner, max_size=3),
        st.integers(1, 5),
    ),
    max_leaves=6,
).map(lambda text: text[:400])


def brute_force_runs(
    text: str | None, rule: RunRule = RunRule()
) -> tuple[list[tuple], str]:
    words, periods = re.findall(WORD, text or ""), {}
    for period in range(1, len(words) // rule.min_repeats + 1):
        for is_match, positions in groupby(
            range(len(words) - period), lambda i, lag=period: words[i] == words[i + lag]
        ):
            positions = list(positions)
            if is_match and len(positions) + period >= max(
                rule.min_words, rule.min_repeats * period
            ):
                periods.setdefault((positions[0], len(positions) + period), period)
    runs = sorted(
        ((start, length, period) for (start, length), period in periods.items()),
        key=lambda run: run[::2],
    )
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return runs, " ".join(word for i, word in enumerate(words) if i not in dropped)


def expected_report(doc_id: int, text: str | None) -> tuple:
    runs, collapsed = brute_force_runs(text)
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    runs_csv = "".join("{},{},{}\n".format(*run) for run in runs)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        *(hashlib.sha256(part.encode()).hexdigest() for part in (runs_csv, collapsed)),
    )


def detect_runs(
    texts: list[str | None], rule: RunRule = RunRule()
) -> list[tuple[list[tuple], str]]:
    result = find_runs(pa.array(texts, pa.string()), rule).to_pylist()
    return [
        ([tuple(run.values()) for run in row["runs"]], row["collapsed"])
        for row in result
    ]


@settings(max_examples=500)
@given(
    st.lists(st.integers(-2, 1), max_size=40)
    | REPETITIVE_TEXTS.map(lambda text: list(map(ord, text.split()))[:60])
)
def test_lyndon_array_matches_brute_force(symbols):
    def is_lyndon(word):
        return all(word < word[shift:] + word[:shift] for shift in range(1, len(word)))

    lengths = [range(1, len(symbols) - start + 1) for start in range(len(symbols))]
    expected = [
        max(n for n in candidates if is_lyndon(symbols[start : start + n]))
        for start, candidates in enumerate(lengths)
    ]
    assert lyndon.lyndon_array(np.array(symbols, np.int64)).tolist() == expected


def test_lyndon_array_is_identical_with_list_and_array_storage(monkeypatch):
    symbols = np.random.default_rng(0).integers(3, size=5_000)
    list_result = lyndon.lyndon_array(symbols)
    monkeypatch.setattr(lyndon, "_LONGEST_LIST", 0)
    assert np.array_equal(lyndon.lyndon_array(symbols), list_result)


@settings(max_examples=400)
@given(
    st.lists(REPETITIVE_TEXTS | st.none(), max_size=4),
    st.builds(RunRule, st.integers(0, 8), st.integers(2, 5)),
)
def test_runs_match_brute_force(texts, rule):
    assert detect_runs(texts, rule) == [brute_force_runs(text, rule) for text in texts]


def test_runs_do_not_cross_text_boundaries():
    assert detect_runs(["a a a a", "a a a a", "", "a b a b a b", "a b"]) == [
        ([], text) for text in ["a a a a", "a a a a", "", "a b a b a b", "a b"]
    ]


def test_very_long_texts_and_periods():
    passage = " ".join(f"w{i}" for i in range(30_000))
    fibonacci = ["a ", "a b "]
    while len(fibonacci[-1]) < 200_000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    result = detect_runs(
        [
            "ha " * 200_000,
            f"start {f'{passage} ' * 4}w0 end",
            fibonacci[-1],
            "x" * 3_000_000,
        ]
    )
    assert result[:2] == [
        ([(0, 200_000, 1)], "ha"),
        ([(1, 120_001, 30_000)], f"start {passage} end"),
    ]
    # A Fibonacci word contains many cubes (three consecutive repeats) but no fourth power.
    assert result[2:] == [([], fibonacci[-1].strip()), ([], "x" * 3_000_000)]


def test_run_report_handles_edge_cases(spark):
    rng = Random(1)
    tied = "a b " * 6 + "stop " + "c " * 6
    almost_tied = " ".join(
        [*(f"p{n % 41}" for n in range(165)), *(f"q{n % 40}" for n in range(161))]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        tied,
        tied,
        almost_tied,
        ("go " * 6 + "on ") * 4,
        "A a A a A a",
    ]
    texts += [
        f"{generate_prose(rng, 30)} {f'{generate_prose(rng, size)} ' * rng.randrange(2, 8)}"
        for size in range(1, 12)
    ]
    docs = [*enumerate(texts), (7, tied)]
    assert rows(run_report(make_dataframe(spark, docs))) == sorted(
        expected_report(*doc) for doc in docs
    )


def test_with_runs_overwrites_output_columns_and_preserves_others(spark):
    docs_df = with_conflicting_columns(
        make_dataframe(spark, [(None, "so " * 7 + "on")]), "_found found start runs"
    )
    [row] = with_runs(docs_df).collect()
    assert tuple(row) == (
        None,
        "so " * 7 + "on",
        "mine",
        "mine",
        "mine",
        [(0, 7, 1)],
        "so on",
    )


def test_empty_table_has_no_runs(spark, tmp_path):
    assert jobs.repeated_runs(spark, write_corpus(tmp_path, documents=[])).count() == 0


def test_run_rule_rejects_min_repeats_below_two():
    with pytest.raises(ValueError, match="at least twice"):
        RunRule(min_repeats=1)
