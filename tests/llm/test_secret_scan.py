"""Test secret scanning and redaction. All credentials are synthetic."""

import hashlib
import re
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from findaid.llm import jobs, trigram_index
from findaid.llm.secret_scan import RULES, Rule, redact_secrets, with_secret_spans
from findaid.llm.trigram_query import build_trigram_query
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import physical_plan, rows

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2
FORGE = "ghp_" + "x" * 36
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_scan(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(span[2] for span in spans)
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(3)]
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def matches_query(query, text):
    matches = [
        part in text.lower() if isinstance(part, str) else matches_query(part, text)
        for part in query.parts
    ]
    return all(matches) if query.needs_all else any(matches)


def test_job_matches_reference_scan(spark, tmp_path):
    rng = Random(9)
    fragments = [
        *"Token PASSWD api_key ApiKey secret toKen ſecret AKIA abc 😀 é İ".split(),
        *":=\"' \n",
        "=",
        " = ",
    ]
    fragments += [HEX[:23], HEX[:12], ACCESS, ACCESS[:19], "abcdef"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token:token:abcdefgh",
        f"😀 token={HEX} " * 5_000,
        "f" * 300_000,
    ]
    documents = list(enumerate(texts, -200))
    findings_df = jobs.secret_findings(
        spark, write_corpus(tmp_path, documents=documents)
    )
    assert rows(findings_df) == [reference_scan(*document) for document in documents]
    assert rows(jobs.secret_findings(spark, write_corpus(tmp_path, documents=[]))) == []


def test_extra_rules_add_spans_and_preserve_base_findings(spark, tmp_path):
    text = f"token={FORGE}"
    findings_df = jobs.secret_findings(
        spark, write_corpus(tmp_path, documents=[(1, text)])
    )
    assert rows(findings_df) == [
        (*reference_scan(1, text)[:-1], "assign:0:46,forge_token:6:46")
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(findings_df)
    )


def test_queries_contain_required_trigrams():
    assert build_trigram_query("AKIA[A-Z0-9]{16,}").trigrams == {"aki", "kia"}
    assert build_trigram_query("a(bc|x)d.*(?:hey)+z?").trigrams == {
        "abc",
        "bcd",
        "axd",
        "hey",
    }
    assert [rule.kind for rule in RULES if not build_trigram_query(rule.pattern)] == [
        "hex"
    ]
    for pattern in (
        "abc|d",
        "(abc)?",
        "ab.cd",
        r"\p{L}abc",
        "[a[b]]abc",
        "(?iu)secret",
        "éèê",
    ):
        assert not build_trigram_query(pattern)


PATTERNS = st.recursive(
    st.sampled_from(["a", "bC", "abc", "cab", "[ab]", "[^a]", ".", "é"]),
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format,
            inner,
            st.sampled_from(["?", "{0,2}", "{1,2}", "{2}", "{4}"]),
        ),
    ),
    max_leaves=6,
)


@given(st.data(), PATTERNS)
def test_every_regex_match_satisfies_its_trigram_query(data, pattern):
    assert matches_query(
        build_trigram_query(pattern),
        data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcCé")),
    )


def test_full_index_prefilters_candidates_for_new_rules(spark):
    docs_df = make_dataframe(
        spark,
        [
            (0, "PIN 1234"),
            (1, "spin in 5"),
            (2, "nothing"),
            (63, "pin 77"),
            (64, None),
            (200, "pin"),
        ],
    )
    index = trigram_index.postings(docs_df)
    rule = Rule("pin", r"(?i)pin \d+")
    assert rows(
        trigram_index.candidates(index, {"pin": build_trigram_query(rule.pattern)})
    ) == [(0, 1 + 2 - 2**63)]
    spans_df = with_secret_spans(docs_df, [rule], index=index).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert rows(spans_df) == [(0, "pin", 0, 8), (63, "pin", 0, 6)]


@pytest.mark.parametrize("doc_id", [None, 5])
def test_redacts_secrets_in_every_row_and_preserves_other_data(spark, doc_id):
    cases = {
        f'😀 Token = "{HEX}"﻿ and {ACCESS}': '😀 [SECRET]"﻿ and [SECRET]',
        f"{HEX}﻿{HEX}": "[SECRET]﻿[SECRET]",
        f"secret={ACCESS}.{HEX}.x y": "[SECRET] y",
        "-----BEGIN PRIVATE KEY-----\nbWFkZSB1cA==\n-----END PRIVATE KEY-----\n": "[SECRET]\n",
    }
    input_rows = [(doc_id, text, -1) for text in [*cases, *cases, *EDGE_CASE_TEXTS]]
    docs_df = make_dataframe(spark, input_rows, "doc_id BIGINT, text STRING, n BIGINT")
    redacted_df = redact_secrets(
        with_conflicting_columns(docs_df, "block _spans _hits _found rule_0"),
        length="n",
    )
    expected = [
        (doc_id, cases[text], len(cases[text])) if text in cases else (doc_id, text, n)
        for _, text, n in input_rows
    ]
    assert sorted(rows(redacted_df), key=repr) == sorted(
        ((*row, *["mine"] * 5) for row in expected), key=repr
    )
