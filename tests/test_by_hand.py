"""Test jobs against hand-computed expected rows for a small synthetic crawl and catalog."""

from datetime import date
from math import log, log10, sqrt

import pytest
from pytest import approx

from findaid.plans import crawl, history, keyword_search, providers, reports, web_search
from tests.support import make_response, rows, write_tables

LIBRARY_URL = "https://www.patterns.example/library/"
DAY_1, DAY_2, DAY_5 = (date(2026, 2, day) for day in (1, 2, 5))


def table(columns, *values):
    return [dict(zip(columns.split(), row, strict=False)) for row in values]


def make_repo_edge(repo_id, *topics, **fields):
    edges = [{"node": {"topic": {"name": name}}} for name in topics]
    return {
        "node": {
            "id": repo_id,
            "url": f"code/{repo_id}",
            "repositoryTopics": {"edges": edges},
            **fields,
        }
    }


def repo_page(count, *edges):
    return {"data": {"search": {"repositoryCount": count, "edges": edges}}}


FULL_REPO = {
    "description": "",
    "object": {"text": "Read me"},
    "licenseInfo": {"name": "MIT"},
    "stargazerCount": 5,
    "forkCount": 0,
    "issues": {"totalCount": 2},
    "pullRequests": {"totalCount": 3},
    "languages": {"nodes": [{"name": "C"}]},
}
HAT_PATTERN = {
    "id": 7,
    "permalink": "other",
    "name": "Other",
    "notes": "Warm",
    "pattern_categories": [{"name": "Hat"}, None],
}
OPENER_THING = {
    "id": 1,
    "url": "api/1",
    "public_url": "things/1",
    "name": "Opener",
    "license": "CC",
    "tags": [{"name": "Grip", "tag": "grip"}],
    "zip_data": {
        "none": None,
        "files": [{"url": "b.stl"}, {"url": None}],
        "images": [{"url": "a.png"}],
    },
    "ancestors": [{"public_url": "things/0"}, None],
    "details_parts": [
        {
            "type": "t",
            "name": "Use",
            "text": "Twist",
            "gap": 0.0002,
            "more": {"n": [12345678.5, None]},
        },
        None,
    ],
}
LANGUAGES = {"nodes": [None, {"name": "Go"}, {"name": "Go"}]}
HITS = [
    {
        "id": 1,
        "url": "api/1",
        "like_count": 3,
        "tags": [{"name": "Jar Lid", "tag": "jar_lid"}],
    },
    {"url": "api/1", "like_count": 4},
    {"id": 3, "url": "api/2?x"},
    {"id": 2, "url": "api/2"},
]
RESPONSE_LOG = [
    make_response(
        1,
        "repos search",
        repo_page(9, make_repo_edge("gone", "old")),
        facet="r1",
        request_key="r1",
    ),
    make_response(
        2,
        "repos search",
        repo_page(4, {"node": None}, make_repo_edge("A", "Grip", "aid", **FULL_REPO)),
        facet="r1",
        request_key="r1",
    ),
    make_response(
        3,
        "repos search",
        repo_page(
            0, make_repo_edge("A", "aid"), make_repo_edge("B", languages=LANGUAGES)
        ),
        facet="r2",
    ),
    make_response(
        4,
        "patterns search",
        {"paginator": {"page": 2}, "patterns": [{"id": 7, "permalink": "late"}]},
        facet="p",
    ),
    make_response(
        5,
        "patterns search",
        {
            "paginator": {"page": 1, "results": 8},
            "patterns": [{}, {"id": 7, "permalink": "hat", "name": "Hat"}, {"id": 8}],
        },
        facet="p",
    ),
    make_response(
        6,
        "patterns detail",
        {
            "patterns": {
                "x": {
                    **HAT_PATTERN,
                    "pattern_attributes": [{"permalink": "one-handed"}],
                }
            }
        },
    ),
    make_response(7, "things search", {"total": 3, "hits": HITS}, facet="t"),
    make_response(
        8,
        "things detail",
        OPENER_THING,
        request_key="api/1",
        url="api/1?access_token=REDACTED",
    ),
    # These response bodies are intentionally truncated.
    make_response(9, "things detail", '{"id": ', request_key="api/1"),
    make_response(10, "things detail", None, request_key="api/1", status_code=None),
    make_response(11, "repos search", "{"),
    make_response(12, "patterns detail", "{"),
]
TABLES = {
    "responses": RESPONSE_LOG * 2,
    "crawl_facets": table(
        "facet provider",
        ("r1", "repos"),
        ("r2", "repos"),
        ("p", "patterns"),
        ("t", "things"),
        ("idle", "things"),
    ),
    "listings": table(
        "row_id provider url name description tags license stargazer_count",
        (1, "repos", "a", "A", "The cups cup", ["Grip", "grip", "jar"], "MIT", 5),
        (2, "repos", "b", "B", "cup lid", ["JAR", "grip", None], "", None),
        (3, "things", "c", "C", "lid hook", ["hook"], None, None),
        (4, "repos", "d", "D", None, None, "MIT", 2),
        (5, "things", "a", "later", "spoon", ["grip "], "CC", 9),
        (6, "things", None, None, None, ["jar"]),
    ),
    "repo_snapshots": table(
        "row_id snapshot_date url stargazer_count description readme",
        (1, DAY_1, "a", 1),
        (2, DAY_1, "a", 2),
        (3, DAY_2, "b", 9),
        (4, DAY_5, "a", 10, "cup", "cups and lids"),
        (5, DAY_5, "b", 8, "lid", None),
    ),
    "pattern_snapshots": table(
        "row_id snapshot_date pattern_id name notes",
        (1, DAY_1, 7, "Hat", None),
        (2, DAY_1, 8, "Mitt"),
        (3, DAY_2, 7, "Cap", ""),
        (4, DAY_5, 8, "Mitt"),
    ),
    "thing_snapshots": table(
        "row_id snapshot_date public_url like_count",
        (1, DAY_2, "c", 0),
        (2, DAY_5, "c", 1),
    ),
    "keyword_queries": table(
        "query_id query_text", (1, "cups lid lid"), (2, "the"), (3, "hok cup, zzzzzz")
    ),
    "search_clauses": table(
        "clause_id search_id term presence boost edits",
        (1, 1, "Cups", "required", 3.0),
        (2, 1, "l*", None, 4.0),
        (3, 2, "lit", "optional", None, 1),
        (4, 2, "hook", "prohibited"),
        (5, 3, "cup", "prohibited"),
    ),
    "stop_words": table("word", ("the",)),
    "documents": table(
        "doc_id text", (1, "Anéa, the anea"), (2, "erwh x y z"), (3, None)
    ),
}


def bm25(tf, dl, avgdl, df, n, log_fn=log10):
    return (
        log_fn(1 + (n - df + 0.5) / (df + 0.5))
        * tf
        * 2.2
        / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))
    )


# Web search BM25 weights at tf=1 and tf=2 for a term in two of the three listings; each listing has two terms.
ONCE, TWICE = (round(bm25(tf, 2, 2, 2, 3, log), 3) for tf in (1, 2))
# The latest snapshots total five documents and five terms; "cup" and "lid" each occur in documents of length 1 and 3.
ALONE = bm25(1, 1, 1, 2, 5)
OF_THREE = bm25(1, 3, 1, 2, 5)

EXPECTED = {
    providers.repo_compact: [
        (2, 1, "r1", "A", "code/A", "", "Read me", "MIT", 5, 0, 2, 3, ["Grip", "aid"]),
        (3, 0, "r2", "A", "code/A", None, "", *[None] * 5, ["aid"]),
        (3, 1, "r2", "B", "code/B", None, "", *[None] * 6),
    ],
    providers.pattern_compact: [
        (
            4,
            0,
            7,
            "late",
            f"{LIBRARY_URL}late",
            None,
            True,
            "Warm",
            ["Hat", "one handed"],
        ),
        (
            5,
            1,
            7,
            "hat",
            f"{LIBRARY_URL}hat",
            "Hat",
            True,
            "Warm",
            ["Hat", "one handed"],
        ),
        (5, 2, 8, None, None, None, False, None, None),
    ],
    providers.thing_compact: [
        (8, 1, "api/1", "things/1", "Opener", None, "CC", ["Grip"], 4)
    ],
    providers.flatten_pattern_hits: [
        (4, "p", 2, 0, 7, "late", None),
        (5, "p", 1, 1, 7, "hat", "Hat"),
        (5, "p", 1, 2, 8, None, None),
    ],
    providers.flatten_pattern_details: [
        (6, 0, 7, "other", "Other", "Warm", ["Hat"], ["one-handed"])
    ],
    providers.flatten_thing_hits: [
        (7, "t", 0, 1, "api/1", None, None, 3, ["Jar Lid"], ["jar_lid"]),
        (7, "t", 2, 3, "api/2?x", *[None] * 5),
        (7, "t", 3, 2, "api/2", *[None] * 5),
    ],
    providers.thing_details_text: [
        (8, 1, 1, '<h2>Use</h2>\nUse\nTwist\n0.0002\n{"n":[12345678.5,null]}')
    ],
    providers.thing_files_and_ancestors: [
        (8, 1, "things/1", ["b.stl", "a.png"], ["things/0"])
    ],
    providers.repo_languages_export: [
        ("A", "code/A", []),
        ("B", "code/B", ["Go", "Go"]),
    ],
    crawl.pattern_first_hits: [
        (7, "hat", "Hat", "p", 1, 5, 1, 2),
        (8, None, None, "p", 1, 5, 2, 1),
    ],
    crawl.pending_thing_details: [("api/2", 2, 2, 7)],
    crawl.facet_hit_lists: [
        ("idle", "things", None),
        ("p", "patterns", ["7", "7", "8"]),
        ("r1", "repos", ["A"]),
        ("r2", "repos", ["A", "B"]),
        ("t", "things", ["1", "3", "2"]),
    ],
    crawl.facet_hits: [
        *(("p", "patterns", position, item) for position, item in enumerate("778", 1)),
        *[("r1", "repos", 1, "A"), ("r2", "repos", 1, "A"), ("r2", "repos", 2, "B")],
        *(("t", "things", position, item) for position, item in enumerate("132", 1)),
    ],
    crawl.facet_coverage: [
        ("idle", "things", 0, None, 0, 0, None),
        ("p", "patterns", 2, 8, 2, 2, 0.25),
        ("r1", "repos", 1, 4, 1, 0, 0.25),
        ("r2", "repos", 1, 0, 2, 1, None),
        ("t", "things", 1, 3, 3, 3, 1.0),
    ],
    reports.tag_counts: [
        ("grip", 3, 1),
        ("grip ", 1, 1),
        ("hook", 1, 1),
        ("jar", 3, 2),
    ],
    reports.top_tags: [
        (1, "aid", 2),
        (2, "grip", 2),
        (3, "hat", 2),
        (4, "one handed", 2),
    ],
    reports.topic_counts: [("Grip", 1, 1), ("aid", 2, 1)],
    reports.tag_pairs: [("grip", "jar", 2, 2 * 3 / (2 * 2))],
    reports.license_mix: [
        ("repos", "(none)", 1, 1 / 3, None),
        ("repos", "MIT", 2, 2 / 3, 7),
        ("things", "(none)", 1, 1.0, None),
    ],
    history.snapshot_diff: [
        (DAY_2, 7, DAY_1, "edited", "name,notes"),
        (DAY_2, 8, DAY_1, "removed", None),
        (DAY_5, 7, DAY_2, "removed", None),
        (DAY_5, 8, DAY_2, "added", None),
    ],
    history.trending_listings: [
        ("repos", 1, "a", DAY_1, DAY_5, 8, 2.0),
        ("things", 1, "c", DAY_2, DAY_5, 1, 1 / 3),
    ],
    keyword_search.document_keyword_search: [
        (1, 1, approx(bm25(2, 2, 2, 1, 3))),
        (2, 2, approx(bm25(1, 4, 2, 1, 3))),
    ],
    keyword_search.keyword_search_batch: [
        (1, 1, "a", "readme", 4, approx(2 * OF_THREE)),
        (1, 2, "b", "description", 5, approx(ALONE)),
        (3, 1, "a", "description", 4, approx(ALONE)),
    ],
    keyword_search.stored_index_search: [
        (1, 1, "a", "description", 4, "cup", approx(2 * OF_THREE)),
        (1, 2, "a", "readme", 4, "cups and lids", approx(2 * OF_THREE)),
        (1, 3, "b", "description", 5, "lid", approx(ALONE)),
        (1, 4, "b", "readme", 5, None, approx(ALONE)),
        (3, 1, "a", "description", 4, "cup", approx(ALONE)),
        (3, 2, "a", "readme", 4, "cups and lids", approx(ALONE)),
    ],
    keyword_search.search_tag_facets: [
        *[(1, 1, "grip", 2, 3), (1, 2, "jar", 2, 3), (1, 3, "hook", 1, 3)],
        *[(3, 1, "grip", 2, 2), (3, 2, "jar", 2, 2)],
    ],
    keyword_search.query_gap_report: [
        ("hok", 1, "hook", 1, 1),
        ("zzzzzz", 1, None, None, None),
    ],
    web_search.web_rank: [
        (1, "a", 3, approx(TWICE / sqrt(5))),
        (1, "b", 1, approx(3 * ONCE / sqrt(5))),
        (1, "c", 2, approx(2 * ONCE / sqrt(5))),
    ],
    web_search.search_presence: [(1, "a", 1), (1, "b", 2), (2, "b", 1), (3, "c", 0)],
    web_search.search_boost: [
        (1, "a", 2, approx(3 * TWICE / 5), "A"),
        (1, "b", 1, approx(7 * ONCE / 5), "B"),
        (2, "b", 1, approx(ONCE), "B"),
        (3, "c", 1, 0.0, "C"),
    ],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by_hand"), **TABLES)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(spark, data_dir, job):
    assert rows(job(spark, data_dir)) == EXPECTED[job]


def test_backlog_reports_consecutive_failures(spark, data_dir):
    assert rows(
        crawl.failed_request_backlog(spark, data_dir).drop("failing_since")
    ) == [
        ("patterns", "request 12", 1, 12, 200, False),
        ("repos", "request 11", 1, 11, 200, False),
        ("things", "api/1", 2, 10, None, True),
    ]


@pytest.mark.parametrize(("name", "seq"), [("repo", 11), ("pattern", 12), ("thing", 9)])
def test_malformed_bodies_are_quarantined_once(spark, data_dir, tmp_path, name, seq):
    getattr(providers, f"{name}_compact")(spark, data_dir, str(tmp_path))
    assert rows(spark.read.parquet(f"{tmp_path}/broken/{name}s"), "seq", "body") == [
        (seq, RESPONSE_LOG[seq - 1]["body"])
    ]


def test_section_search_matches_text_but_not_markup_or_exponents(spark, tmp_path):
    queries = table("query_id query_text", (1, "using"), (2, "e h"))
    data_dir = write_tables(
        tmp_path, responses=RESPONSE_LOG, keyword_queries=queries, stop_words=[]
    )
    assert rows(keyword_search.thing_section_search(spark, data_dir)) == [
        (1, 1, 1, 8, approx(bm25(2, 5, 5, 1, 1)))
    ]


def test_stored_index_returns_text_in_new_session_without_source_tables(
    spark, data_dir, tmp_path
):
    keyword_search.keyword_index_build(spark, data_dir, str(tmp_path))
    index_dir = write_tables(tmp_path, keyword_queries=TABLES["keyword_queries"])
    batch_results_df = keyword_search.stored_index_search(
        spark.newSession(), index_dir, index_dir=index_dir
    )
    assert rows(batch_results_df) == EXPECTED[keyword_search.stored_index_search]
    ad_hoc_results_df = keyword_search.search_stored_index(spark, index_dir, "cup's")
    assert rows(ad_hoc_results_df, "description") == [("cup",), ("cups and lids",)]
