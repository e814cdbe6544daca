"""Tests for posting blocks, top-k pruning, key lookups, and ranking of exclusion-only queries."""

import math
from collections import Counter
from itertools import product
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from findaid.operators import lookups, relational
from findaid.plans import keyword_search, web_search
from findaid.search import complements, keyword, pruning
from findaid.search import index as index_module
from findaid.search.analyzer import Analyzer, bm25_impact
from findaid.search.blocks import build_posting_blocks, listing_fingerprint
from findaid.search.index import build_index, build_session_index
from findaid.sources.workspace import checkpoint
from tests.support import (
    assert_matches_sql,
    configured,
    sum_plan_metric,
    rows,
    count_scanned_rows,
    count_shuffled_rows,
    write_tables,
)

WORDS = ["".join(letters) for letters in product("bdfgklmn", "aeiou", "prstvz")]
COMMON, RARE = WORDS[0], WORDS[-1]
UNSTEMMED_ANALYZER = Analyzer("keyword", stemming=False)


@pytest.fixture(scope="module")
def corpus():
    """Generate Zipf-distributed texts with one hot URL (a third of the rows), some null URLs and many score ties."""
    rng = Random(7)
    weights = [1 / rank**1.5 for rank in range(1, len(WORDS) + 1)]
    docs = []
    for row_id in range(30_000):
        url = f"https://listings.example/{Random(row_id // 4).randbytes(12).hex()}"
        text = " ".join(rng.choices(WORDS, weights, k=rng.randrange(30))) + " tie" * (
            row_id % 100 == 0
        )
        url = rng.choices([url, "https://listings.example/hot", None], [19, 10, 1])[0]
        docs.append(
            {
                "url": url,
                "row_id": row_id,
                "description": "tie" if row_id % 500 == 0 else text,
            }
        )
    return docs


@pytest.fixture(scope="module")
def index(spark, corpus, tmp_path_factory):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lookups, "ROW_GROUP_BYTES", 2**14)
        corpus_df = spark.createDataFrame(pa.Table.from_pylist(corpus))
        return build_index(
            corpus_df,
            ["url", "row_id"],
            UNSTEMMED_ANALYZER,
            str(tmp_path_factory.mktemp("index")),
        )


def make_query_terms(spark, *texts):
    queries = pa.table({"query_id": range(len(texts)), "query_text": texts})
    return keyword.extract_query_terms(
        spark.createDataFrame(queries), UNSTEMMED_ANALYZER
    )


def reference_rankings(corpus, queries):
    """Yield all `(url, row_id, score)` matches for each query, sorted by descending BM25 score."""
    term_counts = [Counter(doc["description"].split()) for doc in corpus]
    doc_freq = Counter(word for words in term_counts for word in words)
    avgdl = sum(map(Counter.total, term_counts)) / len(corpus)
    for query in queries:
        idf = {
            word: math.log10(
                1 + (len(corpus) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5)
            )
            for word in query.split()
        }
        matches = []
        for doc, tf in zip(corpus, term_counts, strict=True):
            if matched_terms := idf.keys() & tf.keys():
                length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avgdl)
                matches.append(
                    (
                        doc["url"],
                        doc["row_id"],
                        sum(
                            idf[w] * tf[w] * 2.2 / (tf[w] + length_norm)
                            for w in matched_terms
                        ),
                    )
                )
        yield sorted(
            matches, key=lambda match: (-round(match[2], 6), match[0] or "", match[1])
        )


def test_posting_blocks_match_session_index_and_doc_ids_follow_key_order(
    spark, corpus, index
):
    session_index = build_session_index(
        spark.createDataFrame(pa.Table.from_pylist(corpus)),
        index.keys,
        UNSTEMMED_ANALYZER,
    )
    assert (
        index.postings.count() == session_index.postings.count()
        and index.postings.exceptAll(session_index.postings).isEmpty()
    )
    doc_ids = [row[-1] for row in rows(index.documents, "url", "row_id", "doc")]
    gaps = sum(
        next_id - prev_id != 1
        for prev_id, next_id in zip(doc_ids, doc_ids[1:], strict=False)
    )
    assert doc_ids == sorted(doc_ids) and gaps < len(index.documents.inputFiles())


def test_postings_shuffle_fewer_bytes_with_doc_ids_than_natural_keys(spark, index):
    postings_df = checkpoint(
        index.postings.join(
            index.documents.select("row_id", "doc", listing_fingerprint("url")),
            "row_id",
        )
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        keyed_df = postings_df.drop("doc", "mark").repartitionByRange(
            "term", *index.keys
        )
        blocks_df = build_posting_blocks(
            postings_df.drop(*index.keys), bm25_impact(index.avgdl)
        )
        shuffle_bytes = [
            len(df.toArrow()) and sum_plan_metric(df, "dataSize")
            for df in (keyed_df, blocks_df)
        ]
    assert shuffle_bytes[1] < 0.65 * shuffle_bytes[0]


@pytest.mark.parametrize(("k", "few"), [(10, True), (1, False), (300, True)])
def test_pruning_preserves_top_k_results(spark, corpus, index, monkeypatch, k, few):
    monkeypatch.setattr(keyword, "PAIRS_WORTH_PRUNING", 0)
    if not few:
        monkeypatch.setattr(relational, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(index_module, "MAX_PUSHED_TERMS", -1)
        monkeypatch.setattr(lookups, "MAX_PUSHED_KEYS", -1)
    rng = Random(k)
    queries = [
        COMMON,
        "tie",
        f"tie {COMMON}",
        f"{COMMON} {RARE}",
        "unknown",
        f"{RARE} unknown",
        " ".join(WORDS[:3]),
    ]
    queries += [" ".join(rng.sample(WORDS, rng.randint(1, 5))) for _ in range(8)]
    expected_documents, expected_listings = [], []
    for query_id, matches in enumerate(reference_rankings(corpus, queries)):
        best_row_id_by_url = {
            url: row_id for url, row_id, _ in reversed(matches) if url
        }
        for expected, candidates in [
            (expected_documents, matches),
            (
                expected_listings,
                [m for m in matches if best_row_id_by_url.get(m[0]) == m[1]],
            ),
        ]:
            expected += [
                (query_id, rank, *match[:2], pytest.approx(match[2]))
                for rank, match in enumerate(candidates[:k], 1)
            ]

    query_terms = make_query_terms(spark, *queries)
    columns = ["query_id", "rank", "url", "row_id", "score"]
    assert (
        rows(keyword.get_top_documents(index, query_terms, k), *columns)
        == expected_documents
    )
    assert (
        rows(keyword.get_top_listings(index, query_terms, k), *columns)
        == expected_listings
    )


@pytest.mark.parametrize("query", [COMMON, f"{COMMON} {RARE}"])
def test_pruning_skips_most_postings_of_common_term(spark, corpus, index, query):
    doc_freq = sum(COMMON in doc["description"] for doc in corpus)
    candidates_df = pruning.score_top_k_candidates(
        index, make_query_terms(spark, query), 10
    )
    assert doc_freq > 25_000 and 10 <= len(candidates_df.collect()) < doc_freq / 100
    assert sum_plan_metric(candidates_df, "numOutputRows", "Generate") < doc_freq / 4
    assert count_shuffled_rows(candidates_df) < doc_freq / 100


def test_key_lookup_skips_unrelated_row_groups(spark, corpus, index):
    paths = [path.removeprefix("file://") for path in index.documents.inputFiles()]
    assert sum(pq.ParquetFile(path).num_row_groups for path in paths) > 100
    urls = sorted({doc["url"] for doc in corpus if doc["url"]})[:-1:700]
    keys_df = spark.createDataFrame(pa.table({"url": [*urls, "absent", None]}))
    expected = sorted(
        (doc["row_id"], doc["description"]) for doc in corpus if doc["url"] in urls
    )
    for max_keys in (len(urls) + 2, 10**9):
        results_df = lookups.fetch_by_bounded_keys(
            index.documents, keys_df, "url", max_keys
        )
        assert (
            sorted((row.row_id, row.description) for row in results_df.collect())
            == expected
        )
        assert count_scanned_rows(results_df) < len(corpus) / 10


def test_result_page_scans_small_fraction_of_documents(
    spark, corpus, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookups, "ROW_GROUP_BYTES", 2**14)
    listings = [doc | {"url": f"u/{doc['row_id']}"} for doc in corpus]
    queries = [{"query_id": 1, "query_text": RARE}]
    data_dir = write_tables(
        tmp_path, listings=listings, keyword_queries=queries, stop_words=[]
    )
    page_df = web_search.web_result_pages(spark, data_dir)
    assert [RARE in row.description for row in page_df.collect()] == [True] * 10
    assert count_scanned_rows(page_df) < len(listings) / 10


@pytest.mark.parametrize(
    "job", [keyword_search.keyword_search_batch, keyword_search.stored_index_search]
)
def test_pruned_jobs_match_reference_sql(spark, odd_data, monkeypatch, job):
    monkeypatch.setattr(keyword, "PAIRS_WORTH_PRUNING", 0)
    assert_matches_sql(job(spark, odd_data), job.__name__, odd_data)


def test_exclusion_only_queries_are_ranked_without_shuffling_results(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(complements, "SHELF_SIZE", 64)
    rng, words = Random(2), ["cup", "lid", "jar"]
    # Any query that prohibits "lid" excludes the entire second bucket of documents.
    texts = {
        f"u{n:03}": words if 64 <= n < 128 else rng.sample(words, n % 20 == 0)
        for n in range(1_000)
    }
    listings = [
        {"row_id": n, "url": u, "name": u[1:], "description": " ".join(texts[u])}
        for n, u in enumerate(texts)
    ]
    prohibited_terms = [
        rng.sample([*words, "unknown"], rng.randint(1, 2)) for _ in range(60)
    ]
    clauses = [
        {
            "clause_id": 2 * search_id + position,
            "search_id": search_id,
            "term": term,
            "presence": "prohibited",
        }
        for search_id, terms in enumerate(prohibited_terms)
        for position, term in enumerate(terms)
    ]
    data_dir = write_tables(
        tmp_path, listings=listings, search_clauses=clauses, stop_words=[]
    )
    results_df = web_search.search_boost(spark, data_dir)
    expected = [
        (search_id, url, rank, 0.0, url[1:])
        for search_id, terms in enumerate(prohibited_terms)
        for rank, url in enumerate(
            (url for url, text in texts.items() if not set(terms) & set(text)), 1
        )
    ]
    assert sorted(map(tuple, results_df.collect())) == expected
    assert (
        count_shuffled_rows(results_df) + count_scanned_rows(results_df)
        < len(expected) / 3
    )
