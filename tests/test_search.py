import re
from functools import cache
from itertools import product

import pyarrow as pa
import pytest

from findaid.operators import relational
from findaid.plans import keyword_search, web_search
from findaid.search import index as index_module
from findaid.search import keyword
from findaid.search.analyzer import Analyzer
from findaid.search.expansion import find_fuzzy_matches, find_wildcard_matches
from findaid.search.index import build_index, build_session_index, open_index
from findaid.search.refresh import DailyIndex
from findaid.sources.exports import read_json_lines
from findaid.sources.tables import read_table
from tests.odd_tables import DAYS
from tests.support import (
    assert_matches_sql,
    configured,
    physical_plan,
    make_response,
    rows,
    write_tables,
)


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def enumerate_words(alphabet, max_length):
    return [
        "".join(word)
        for length in range(1, max_length + 1)
        for word in product(alphabet, repeat=length)
    ]


@cache
def edit_distance(a, b):
    if not a or not b:
        return len(a) + len(b)
    return min(
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


def test_fuzzy_matching_agrees_with_brute_force(spark):
    terms = enumerate_words("ab😀", 5)
    words, edits = zip(
        *product(
            [*enumerate_words("ab", 4), "a😀bab😀a", "bbaab"], [1, 2, 3, 2**31 - 1]
        ),
        strict=True,
    )
    matches_df = find_fuzzy_matches(
        table(spark, word=words, edits=pa.array(edits, pa.int32())),
        table(spark, term=terms),
    )

    pairs = product(zip(words, edits, strict=True), terms)
    distances = [
        (word, max_edits, term, edit_distance(word, term))
        for (word, max_edits), term in pairs
    ]
    expected = [
        (word, max_edits, term, distance)
        for word, max_edits, term, distance in distances
        if distance <= max_edits
    ]
    assert sorted(map(tuple, matches_df.collect())) == sorted(expected)


def test_wildcard_matching_agrees_with_brute_force(spark):
    terms = [*enumerate_words("a.😀", 4), "50%", "a_b", "a\\b", "x?", "(a|b)", "a" * 60]
    patterns = [word for word in enumerate_words("a.*", 4) if "*" in word]
    patterns += [
        "5%*",
        "*%",
        "a_*",
        "*\\*",
        "*?",
        "(*|*)",
        "*😀",
        " *",
        "*a" * 25 + "*b",
    ]
    matches_df = find_wildcard_matches(
        table(spark, pattern=patterns), table(spark, term=terms)
    )

    def matches_pattern(pattern, term):
        literals = pattern.split("*")
        return term.endswith(literals[-1]) and re.fullmatch(
            ".*".join(map(re.escape, literals)), term
        )

    assert sorted(rows(matches_df, "pattern", "term")) == sorted(
        pair for pair in product(patterns, terms) if matches_pattern(*pair)
    )


def test_wildcard_matching_avoids_quadratic_time_on_long_terms(spark):
    matches_df = find_wildcard_matches(
        table(spark, pattern=["*z", "*y*"]), table(spark, term=["ab" * 500_000 + "z"])
    )
    assert rows(matches_df, "pattern") == [("*z",)]


def test_new_session_scores_only_from_rebuilt_index(spark, tmp_path):
    analyzer = Analyzer("keyword", ["the"])
    build_index(
        table(spark, id=[9], description=["an older hat"]),
        ["id"],
        analyzer,
        str(tmp_path),
    )
    texts = ["hat hat grip", None, "cup", "grip cup strap", "The Hats"]
    build_index(
        table(spark, id=[1, 2, 3, 4, 5], description=texts),
        ["id"],
        analyzer,
        str(tmp_path),
    )

    session = spark.newSession()
    index = open_index(session, str(tmp_path))
    scores_df = keyword.scores(
        index,
        keyword.extract_query_terms(
            keyword.create_query_table(session, "the HATS' hat"), index.analyzer
        ),
    )
    assert (index.n_docs, index.avgdl) == (5, 1.6)
    assert rows(index.documents, "id", "dl") == [(1, 3), (2, 0), (3, 1), (4, 3), (5, 1)]
    assert dict(rows(scores_df, "id", "score")) == pytest.approx(
        {1: 0.419543, 5: 0.449109}, abs=1e-6
    )
    assert physical_plan(scores_df).count("EqualTo(term,hat)") >= 2


def test_incremental_index_refresh_matches_full_rebuild(
    spark, odd_data, odd_rows, tmp_path
):
    daily_index = DailyIndex(spark, str(tmp_path), Analyzer(), "readme")
    daily_index.catch_up(read_table(spark, odd_data, "repo_snapshots"))
    rows_with_url = [
        row for row in odd_rows["repo_snapshots"] if row["url"] is not None
    ]
    latest_rows = [row for row in rows_with_url if row["snapshot_date"] == DAYS[-1]]
    texts = {
        row["url"]: row["readme"]
        for row in sorted(latest_rows, key=lambda row: row["row_id"])
    }
    rebuilt = build_session_index(
        table(spark, url=list(texts), description=list(texts.values())),
        ["url"],
        Analyzer(),
    )

    refreshed = daily_index.index()
    assert rows(refreshed.postings, *rebuilt.postings.columns) == rows(rebuilt.postings)
    assert rows(refreshed.terms) == rows(rebuilt.terms, "term", "df")
    assert rows(refreshed.documents, "url", "dl") == rows(rebuilt.documents)
    assert (refreshed.n_docs, refreshed.avgdl) == (rebuilt.n_docs, rebuilt.avgdl)
    with pytest.raises(ValueError, match="another analyzer"):
        DailyIndex(spark, str(tmp_path), Analyzer(stemming=False), "readme")


def test_published_index_serves_subsequent_searches(spark, tmp_path):
    texts = {"a": "Bottles", "b": "", "c": None}
    things = [
        {"id": 1, "public_url": url, "description": text} for url, text in texts.items()
    ]
    responses = [
        make_response(seq, "things detail", thing) for seq, thing in enumerate(things)
    ]
    queries = [{"query_id": 1, "query_text": "bottle"}]
    data_dir = write_tables(
        tmp_path, responses=responses, stop_words=[], keyword_queries=queries
    )

    assert (
        rows(web_search.web_search_publish(spark, data_dir, data_dir, query="cup"))
        == []
    )
    assert rows(read_json_lines(spark, data_dir, "documents")) == [
        ("a", "Bottles"),
        ("b", ""),
    ]
    assert rows(read_json_lines(spark, data_dir, "completions")) == [("bottl", 1)]
    assert rows(
        web_search.web_result_pages(spark, data_dir, data_dir), "url", "description"
    ) == [("a", "Bottles")]


def test_advanced_search_on_stored_index_without_broadcasts_or_pushdown(
    spark, odd_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(index_module, "MAX_PUSHED_TERMS", -1)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        web_search.web_index_build(spark, odd_data, str(tmp_path))
        assert_matches_sql(
            web_search.search_boost(spark, odd_data, str(tmp_path)),
            "search_boost",
            odd_data,
        )


def test_batch_search_uses_stored_index_without_source_snapshots(
    spark, odd_data, odd_rows, tmp_path
):
    queries_dir = write_tables(tmp_path, keyword_queries=odd_rows["keyword_queries"])
    keyword_search.keyword_index_build(spark, odd_data, f"{tmp_path}/built")
    results_df = keyword_search.keyword_search_batch(
        spark, queries_dir, index_dir=f"{tmp_path}/built"
    )
    assert_matches_sql(results_df, "keyword_search_batch", odd_data)


def test_scores_are_unchanged_when_terms_exceed_pushdown_limit(
    spark, odd_data, monkeypatch
):
    monkeypatch.setattr(index_module, "MAX_PUSHED_TERMS", 1)
    assert_matches_sql(
        keyword_search.keyword_scores(spark, odd_data), "keyword_scores", odd_data
    )


def test_autocomplete_with_default_stop_words(spark, tmp_path):
    texts = ["Therapy thread", "thread themselves", "therapist therapy", "cup"]
    listings = [
        {"row_id": row_id, "url": text, "description": text}
        for row_id, text in enumerate(texts)
    ]
    completions_df = web_search.completion_terms(
        spark, write_tables(tmp_path, listings=listings), typed="THE"
    )
    assert rows(completions_df, "rank", "prefix", "term", "df") == [
        (1, "the", "therapi", 2),
        (2, "the", "therapist", 1),
    ]


def test_snapshot_search_includes_things_when_enabled(spark, tmp_path):
    things = [
        {"row_id": 1, "snapshot_date": DAYS[0], "public_url": "t", "name": "Hat hook"}
    ]
    data_dir = write_tables(
        tmp_path,
        thing_snapshots=things,
        repo_snapshots=[],
        pattern_snapshots=[],
        stop_words=[],
    )
    results_df = keyword_search.snapshot_keyword_search(
        spark, data_dir, include_things=True
    )
    assert rows(results_df, "url", "field") == [("t", "name")]
