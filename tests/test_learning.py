"""Tests for the ML jobs, checked against brute-force results and held-out data."""

import json
from collections import Counter, defaultdict
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from findaid.learning import all_pairs, classifier, neighbors, prefix_filter
from findaid.learning import vectors as sparse
from findaid.learning.tagging import TagModel, with_words
from findaid.learning.themes import assign_themes
from findaid.plain_sql import load_statement
from findaid.plans import discovery
from findaid.sources.tables import read_table
from findaid.sources.workspace import checkpoint
from tests.support import rows, run_sql, write_tables

# Synthetic words that stemming leaves unchanged. The first letter identifies the subject; z marks common words.
WORDS = {
    subject: [f"{subject}{a}{b}k" for a, b in product("aou", "bdgmnp")]
    for subject in "bcdfghjklmnpz"
}
SUBJECTS = "bcdfghjklmnp"


def generate_catalog():
    """Generate labeled listings for twelve subjects (the first six are assistive), plus edge cases."""
    rng = Random(4)
    listings, labels = [], []
    for i in range(660):
        subject = SUBJECTS[i % 12]
        words = rng.choices(WORDS[subject], k=rng.randint(2, 9)) + rng.choices(
            WORDS["z"], k=6
        )
        rng.shuffle(words)
        tags = [f"Tag {subject}", None, "common"][: rng.choice([0, 1, 2, 2, 2, 3])]
        listings.append({"url": f"u{i}", "description": " ".join(words), "tags": tags})
        is_assistive = (i % 12 < 6) != (rng.random() < 0.05)
        labels.append(
            {
                "url": f"u{i}",
                "is_assistive": is_assistive,
                "holdout": rng.random() < 0.25,
            }
        )
    listings += [{**listings[0], "url": f"copy {i}"} for i in range(30)]
    listings += [
        {"url": "bare"},
        {"url": "blank", "description": " "},
        {"url": "alone", "description": "unheard"},
    ]
    listings += [
        {"url": None, "description": "babk"},
        {"url": "u1", "description": "a later row"},
    ]
    labels.append({"url": "u2", "is_assistive": None, "holdout": False})
    labels.append({"url": "gone", "is_assistive": True, "holdout": True})
    return {
        "listings": [
            {"row_id": i, "provider": "things", **row} for i, row in enumerate(listings)
        ],
        "listing_labels": [{"label_id": i, **row} for i, row in enumerate(labels)],
        "stop_words": [{"word": "a"}],
    }


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("made_up"), **generate_catalog())


@pytest.fixture(params=["made up", "sample"])
def data_dir(request, made_up):
    return (
        made_up
        if request.param == "made up"
        else str(request.getfixturevalue("sample_root") / "sf0.01")
    )


def generate_sparse_catalog(data_dir, size):
    """Write listings for twelve subjects, each using 8 of its subject's 290 words so that every word is rare."""
    rng = Random(5)
    stems = ["".join(letters) for letters in product("aou", "bdgmnp", "aou", "bdgmnp")][
        :290
    ]
    texts = (
        " ".join(f"{SUBJECTS[n % 12]}{stem}k" for stem in rng.sample(stems, 8))
        for n in range(size)
    )
    listings = [
        {"row_id": n, "url": f"u{n}", "description": text}
        for n, text in enumerate(texts)
    ]
    return write_tables(data_dir, listings=listings, stop_words=[])


def reference_tfidf_vectors(data_dir):
    """Compute each URL's L2-normalized TF-IDF vector using plain SQL and dense matrices."""
    postings = run_sql(load_statement("listing_terms"), data_dir).to_pandas()
    counts = postings.pivot(index="url", columns="term", values="tf").fillna(0)
    weights = counts * np.log(len(counts) / (counts > 0).sum())
    weights = weights[weights.any(axis=1)]
    return weights.div(np.linalg.norm(weights, axis=1), axis=0)


def assert_near_optimal_neighbors(related_df, data_dir):
    vectors = reference_tfidf_vectors(data_dir)
    similarity = (vectors @ vectors.T) * (1 - np.eye(len(vectors)))
    matches_by_url = defaultdict(list)
    for url, rank, related_url, score in rows(
        related_df, "url", "rank", "related_url", "similarity"
    ):
        assert score == pytest.approx(similarity.at[url, related_url]) and score > 0
        matches_by_url[url].append((rank, related_url, score))
    for ranks, related_urls, scores in (
        zip(*matches, strict=True) for matches in matches_by_url.values()
    ):
        assert ranks == (1, 2, 3, 4, 5)[: len(set(related_urls))]
        assert list(scores) == sorted(scores, reverse=True)
    total_similarity = sum(
        score for matches in matches_by_url.values() for *_, score in matches
    )
    assert total_similarity >= 0.85 * np.sort(similarity.to_numpy())[:, -5:].sum()


def test_related_listings_are_near_optimal(spark, data_dir):
    assert_near_optimal_neighbors(discovery.related_listings(spark, data_dir), data_dir)


def test_neighbor_search_widens_until_quality_check_passes(
    spark, made_up, monkeypatch, caplog
):
    for setting in (
        "SINGLE_LEADS",
        "PAIRED_LEADS",
        "STRONGEST",
        "CANDIDATES_PER_NEIGHBOR",
    ):
        monkeypatch.setattr(neighbors, setting, 1)
    with caplog.at_level("INFO", "findaid"):
        assert_near_optimal_neighbors(
            discovery.related_listings(spark, made_up), made_up
        )
    assert "widening" in caplog.text


def test_stalled_neighbor_search_falls_back_to_exact_search(
    spark, made_up, monkeypatch, caplog
):
    original = neighbors._promising
    monkeypatch.setattr(
        neighbors, "_promising", lambda *args: original(*args).where("length(id) < 0")
    )
    assert_near_optimal_neighbors(discovery.related_listings(spark, made_up), made_up)
    assert "searching exactly" in caplog.text


def test_neighbor_search_scales_near_linearly_without_losing_quality(
    spark, tmp_path, monkeypatch
):
    compare = neighbors._compared
    pair_counts = Counter()
    for size in (400, 4_000):

        def compare_spy(candidates, vectors, size=size):
            candidates = checkpoint(candidates)
            pair_counts[size] += candidates.count()
            return compare(candidates, vectors)

        monkeypatch.setattr(neighbors, "_compared", compare_spy)
        data_dir = generate_sparse_catalog(tmp_path / str(size), size)
        assert_near_optimal_neighbors(
            discovery.related_listings(spark, data_dir), data_dir
        )
    assert pair_counts[4_000] / 4_000 <= 3 * pair_counts[400] / 400


def test_related_terms_share_their_subject(spark, made_up):
    pairs = rows(
        discovery.related_terms(spark, made_up).where("term NOT LIKE 'z%'"),
        "term",
        "related_term",
    )
    assert len({term for term, _ in pairs}) >= 0.9 * 12 * 18
    assert all(term != neighbor for term, neighbor in pairs)
    assert np.mean([term[0] == neighbor[0] for term, neighbor in pairs]) >= 0.9


def assert_exact_related_terms(spark, data_dir, monkeypatch):
    original, captured = sparse.word_vectors, []
    monkeypatch.setattr(
        sparse,
        "word_vectors",
        lambda texts: captured.append(original(texts)) or captured[0],
    )
    related = rows(
        discovery.related_terms(spark, data_dir),
        "term",
        "rank",
        "related_term",
        "similarity",
    )
    entries = (
        captured[0].parts.selectExpr("id", "explode(vector)").toArrow().to_pandas()
    )
    vectors = entries.pivot(index="id", columns="key", values="value").fillna(0)
    similarity = (vectors @ vectors.T).round(12) * (1 - np.eye(len(vectors)))
    assert related == [
        (term, rank, neighbor, pytest.approx(-value))
        for term, scores in similarity.iterrows()
        for rank, (neighbor, value) in enumerate(
            (-scores[scores > 0]).sort_values(kind="stable")[:5].items(), 1
        )
    ]


def test_related_terms_match_brute_force(spark, data_dir, monkeypatch):
    assert_exact_related_terms(spark, data_dir, monkeypatch)


def test_related_terms_are_exact_with_multiple_blocks_and_split_vectors(
    spark, made_up, monkeypatch
):
    monkeypatch.setattr(sparse, "FEATURES_PER_ROW", 16)
    for setting, value in {
        "BLOCK_VECTORS": 50,
        "_DENSE_SHARE": 0.01,
        "_DENSE_COLUMNS": 8,
    }.items():
        monkeypatch.setattr(all_pairs, setting, value)
    assert_exact_related_terms(spark, made_up, monkeypatch)


@pytest.fixture
def filtered(monkeypatch):
    """Force prefix filtering regardless of vector count and capture its result for each search."""
    results = []

    def candidates_spy(*args):
        results.append(prefix_filter.candidates(*args))
        return results[-1]

    monkeypatch.setattr(neighbors, "PRUNED_ABOVE", 0)
    monkeypatch.setattr(neighbors, "candidates", candidates_spy)
    return results


def test_pruned_related_terms_match_brute_force(spark, data_dir, monkeypatch, filtered):
    monkeypatch.setattr(neighbors, "MEETING_COST", 0.4)
    monkeypatch.setattr(prefix_filter, "ORDERED_FEATURES", 100)
    monkeypatch.setattr(all_pairs, "BLOCK_VECTORS", 400)
    assert_exact_related_terms(spark, data_dir, monkeypatch)
    assert filtered[0].meetings and filtered[0].crowded.count()


def test_candidate_pairs_scale_near_linearly_with_vocabulary_size(
    spark, monkeypatch, filtered
):
    monkeypatch.setattr(neighbors, "MEETING_COST", 2)
    for size in (1_000, 10_000):
        # All vectors share two low-weight features. Each also has some of its subject's 20 (50 vectors per subject).
        weights = spark.range(size).selectExpr(
            "id", "explode(sequence(-2, 19)) AS place"
        )
        weights = weights.where(
            "place < 0 OR pmod(hash(id, place), 3) = 0 OR place = id % 20"
        ).selectExpr(
            "id",
            "IF(place < 0, place, id DIV 50 * 20 + place) AS feature",
            "IF(place < 0, 0.2D, 1 + pmod(hash(place, id), 100) / 100D) AS weight",
            "true AS shared",
        )
        assert (
            neighbors.top_k_neighbors(sparse.unit_vectors(weights), 5).count()
            == 5 * size
        )
    small, large = filtered
    assert large.crowded.count() <= 10 and large.meetings <= 12 * small.meetings


def test_splitting_vectors_across_rows_preserves_similarities(
    spark, made_up, monkeypatch
):
    monkeypatch.setattr(sparse, "FEATURES_PER_ROW", 4)
    assert_near_optimal_neighbors(discovery.related_listings(spark, made_up), made_up)


def test_words_used_only_once_get_related_terms(spark, tmp_path):
    tables = generate_catalog()
    for row_id, word in enumerate(["quok", "wombat"], 10_000):
        tables["listings"].append(
            {
                "row_id": row_id,
                "url": word,
                "description": f"babk cabk {word} dabk fabk",
            }
        )
    related_df = discovery.related_terms(spark, write_tables(tmp_path, **tables)).where(
        "term = 'quok' AND rank = 1"
    )
    assert rows(related_df, "related_term", "similarity") == [
        ("wombat", pytest.approx(1))
    ]


def test_theme_cohesion_beats_random_baseline(spark, data_dir, tmp_path):
    assert_cohesive_themes(spark, data_dir, tmp_path)


def test_themes_are_found_with_only_rare_words(spark, tmp_path):
    assert_cohesive_themes(spark, generate_sparse_catalog(tmp_path, 2_400), tmp_path)
    centroids = spark.read.parquet(f"{tmp_path}/listing_themes/model")
    theme, term, _ = centroids.orderBy(centroids.weight.desc()).first()
    unseen_df = spark.createDataFrame(
        [("new", term, 1.0)], "url STRING, term STRING, weight DOUBLE"
    )
    assert rows(assign_themes(centroids, unseen_df)) == [("new", theme)]


def assert_cohesive_themes(spark, data_dir, tmp_path):
    themes = (
        discovery.listing_themes(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("url")
    )
    vectors = reference_tfidf_vectors(data_dir)

    assert sorted(themes.index) == sorted(vectors.index)
    assert set(themes.theme) == set(range(12))
    assert (themes.theme_size == themes.theme.map(Counter(themes.theme))).all()
    assert themes.theme.groupby(vectors.apply(tuple, axis=1)).nunique().max() == 1
    cohesion = np.linalg.norm(vectors.groupby(themes.theme).sum(), axis=1).sum()
    assert cohesion >= 1.2 * np.sqrt(
        np.linalg.norm(vectors.sum()) ** 2 + 11 * len(vectors)
    )
    assert spark.read.parquet(f"{tmp_path}/listing_themes/terms").count() == 120
    assert (tmp_path / "listing_themes" / "model").is_dir()


def test_classifier_meets_auc_threshold_on_held_out_listings(spark, data_dir, tmp_path):
    scored = discovery.assistive_classifier(spark, data_dir, str(tmp_path)).collect()
    expected_sql = """
        SELECT url, CASE holdout WHEN true THEN 'test' WHEN false THEN 'train' ELSE 'unlabeled' END, is_assistive
        FROM (SELECT DISTINCT url FROM listings WHERE url IS NOT NULL) LEFT JOIN (
            SELECT DISTINCT ON (url) * FROM listing_labels WHERE is_assistive IS NOT NULL ORDER BY label_id DESC
        ) USING (url)"""
    expected_labels = [
        tuple(row.values()) for row in run_sql(expected_sql, data_dir).to_pylist()
    ]
    assert Counter(row[:3] for row in scored) == Counter(expected_labels)
    assert all(
        0 <= row.probability <= 1 and row.predicted == (row.probability >= 0.5)
        for row in scored
    )

    positive_scores = [
        row.probability for row in scored if row.subset == "test" and row.label
    ]
    negative_scores = [
        row.probability for row in scored if row.subset == "test" and not row.label
    ]
    auc = np.mean(
        [(a > b) + (a == b) / 2 for a, b in product(positive_scores, negative_scores)]
    )
    assert auc >= 0.72
    metrics = json.loads(
        (tmp_path / "assistive_classifier" / "quality.json").read_text()
    )
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)

    model = PipelineModel.load(f"{tmp_path}/assistive_classifier/model")
    unseen_df = spark.sql(
        "SELECT 'Grip' AS name, string(NULL) AS description, array('new') AS tags"
    )
    assert (
        0
        < classifier.score(model, classifier.with_feature_tokens(unseen_df))
        .first()
        .probability
        < 1
    )


def test_tag_suggestions_beat_popularity_baseline(spark, data_dir, tmp_path):
    suggestions = discovery.tag_suggestions(spark, data_dir, str(tmp_path))
    listings = run_sql(load_statement("first_listings"), data_dir).to_pylist()
    tags = {
        row["url"]: {tag.lower() for tag in row["tags"] or [] if tag is not None}
        for row in listings
    }
    held_out = set(
        run_sql("SELECT url FROM listing_labels WHERE holdout", data_dir)[
            "url"
        ].to_pylist()
    )
    test_urls = {url for url in tags if tags[url] and url in held_out}
    tag_counts = Counter(tag for url in tags.keys() - test_urls for tag in tags[url])
    candidates = sorted(tag_counts, key=lambda tag: (-tag_counts[tag], tag))[:100]

    subsets = {
        url: "test" if url in test_urls else "untagged"
        for url in tags
        if url in test_urls or not tags[url]
    }
    expected_rows = [
        (url, subset, rank)
        for url, subset in sorted(subsets.items())
        for rank in (1, 2, 3)
    ]
    assert rows(suggestions, "url", "subset", "rank") == expected_rows
    suggested_pairs = set(rows(suggestions, "url", "tag"))
    assert len(suggested_pairs) == 3 * len(subsets) and {
        tag for _, tag in suggested_pairs
    } <= set(candidates)
    hits = len({url for url, tag in suggested_pairs if tag in tags[url]})
    assert hits >= 1.15 * sum(
        not tags[url].isdisjoint(candidates[:3]) for url in test_urls
    )
    assert json.loads((tmp_path / "tag_suggestions" / "quality.json").read_text())[
        "hit_rate"
    ] == hits / len(test_urls)

    unseen_df = with_words(
        spark.sql("SELECT 'u' AS url, 'Grip' AS name, string(NULL) AS description")
    )
    assert (
        TagModel.load(spark, f"{tmp_path}/tag_suggestions/model")
        .suggest(unseen_df)
        .count()
        == 3
    )


def test_held_out_labels_do_not_leak_into_classifier(spark, made_up, tmp_path):
    tables = generate_catalog()
    for label in tables["listing_labels"]:
        label["is_assistive"] = label["holdout"] or label["is_assistive"]
    relabeled_dir = write_tables(tmp_path, **tables)
    first, second = (
        discovery.assistive_classifier(spark, data_dir)
        for data_dir in (made_up, relabeled_dir)
    )
    assert dict(rows(first, "url", "probability")) == pytest.approx(
        dict(rows(second, "url", "probability"))
    )


def test_held_out_tags_do_not_leak_into_suggestions(spark, made_up, tmp_path):
    tables = generate_catalog()
    held_out = {label["url"] for label in tables["listing_labels"] if label["holdout"]}
    for listing in tables["listings"]:
        if listing["url"] in held_out and listing.get("tags"):
            listing["tags"] = ["tag b", "leaked"]
    first, second = (
        discovery.tag_suggestions(spark, path)
        for path in (made_up, write_tables(tmp_path, **tables))
    )
    assert rows(first) == rows(second)


def test_listings_with_no_shared_words_are_assigned_a_theme(spark, tmp_path):
    words = [word for subject in SUBJECTS for word in WORDS[subject]]
    listings = [
        {"row_id": i, "url": word, "description": word} for i, word in enumerate(words)
    ]
    data_dir = write_tables(tmp_path, listings=listings, stop_words=[])
    sizes = rows(discovery.listing_themes(spark, data_dir).groupBy("theme").count())
    assert [theme for theme, _ in sizes] == list(range(12)) and sum(
        size for _, size in sizes
    ) == len(words)


def test_no_theme_is_empty_given_enough_distinct_vectors(spark, tmp_path):
    texts = [*WORDS["b"][:12], "babk babk", "babk"]
    listings = [
        {"row_id": i, "url": f"u{i}", "description": text}
        for i, text in enumerate(texts)
    ]
    themes = discovery.listing_themes(
        spark, write_tables(tmp_path, listings=listings, stop_words=[])
    )
    assert rows(themes.select("theme", "theme_size").distinct(), "theme_size") == [
        (1,)
    ] * 11 + [(3,)]


def test_classifier_stays_accurate_when_vocabulary_exceeds_max_buckets(spark, tmp_path):
    tokens_expr = "array(concat('telling', id % 6), concat('rare', id), concat('rarer', id)) AS clues"
    examples = spark.range(3_000, numPartitions=2).selectExpr(
        "id", "id % 2 = 0 AS label", tokens_expr
    )
    classifier.train(examples.where("id < 2400"), max_buckets=512).save(
        f"{tmp_path}/model"
    )
    model = PipelineModel.load(f"{tmp_path}/model")
    assert model.stages[-1].numFeatures == 512
    assert (
        classifier.quality(classifier.score(model, examples.where("id >= 2400")))[
            "accuracy"
        ]
        >= 0.95
    )


def test_classifier_reaches_optimum_in_few_iterations_using_only_active_buckets(
    spark, tmp_path
):
    rare_expr = "transform(sequence(0, IF(id % 10 = 0, id, 1)), n -> concat('rare', id, '-', n))"
    tokens_expr = f"concat(array(concat('telling', id % 6), concat('idle', id % 11)), {rare_expr}) AS clues"
    examples = spark.range(330, numPartitions=1).selectExpr(
        "id", "(id % 2 = 0) != (id % 7 = 0) AS label", tokens_expr
    )
    fitted = classifier.train(examples.where("id < 300"))
    assert (
        fitted.stages[-1].numFeatures
        <= examples.selectExpr("explode(clues)").distinct().count()
    )
    assert fitted.stages[-1].summary.totalIterations <= 40

    fitted.save(f"{tmp_path}/model")
    model = PipelineModel.load(f"{tmp_path}/model")
    scored = rows(model.transform(examples), "id", "label", "normalized", "probability")
    labels = np.array([row[1] for row in scored])
    scores = np.array([row[3][1] for row in scored])
    features = np.array([row[2].toArray() for row in scored])
    residuals = (labels - scores)[:300]
    # At the optimum, the gradients of the loss and the prior cancel out for every bucket's weight.
    margins = (
        features @ (classifier.PRIOR_VARIANCE * residuals @ features[:300])
        + fitted.stages[-1].intercept
    )
    assert scores == pytest.approx(1 / (1 + np.exp(-margins)), abs=1e-3)


def test_classifier_trains_to_convergence(spark, made_up):
    labeled = classifier.with_latest_labels(
        *(read_table(spark, made_up, name) for name in ("listings", "listing_labels"))
    )
    model = classifier.train(
        checkpoint(classifier.with_feature_tokens(labeled.where("subset = 'train'")))
    )
    *_, previous_loss, final_loss = model.stages[-1].summary.objectiveHistory
    assert previous_loss - final_loss < 1e-6 * final_loss


@pytest.mark.parametrize(
    "job",
    [
        discovery.related_listings,
        discovery.related_terms,
        discovery.assistive_classifier,
        discovery.tag_suggestions,
        discovery.listing_themes,
    ],
)
def test_empty_catalog_returns_no_rows(spark, empty_data, job):
    assert job(spark, empty_data).collect() == []
