"""Test the toxicity and quality classifiers against held-out labels. All texts, including toxic ones, are synthetic."""

import re
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from findaid.llm import gram_grades, jobs
from findaid.llm.batches import EncodedWords
from findaid.llm.columns import WORD
from findaid.llm.gram_grades import GramGrades
from findaid.llm.label_model import UNKNOWN, LabelModel
from findaid.llm.linear import SparseRows, fit_hinge, fit_logistic, sigmoid
from findaid.llm.quality import QualityModel, log_count_ratios
from findaid.llm.supervision import collect_sample, sample_key, sample_by_key
from findaid.llm.tables import read_corpus_table
from findaid.llm.toxicity import ToxicityModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows

LABELS_SCHEMA = "doc_id BIGINT, label INT"
JOBS = [
    (jobs.toxicity_scores, "toxic", 4, 2, 0.3),
    (jobs.quality_scores, "quality", 3, 1, 0.5),
]


def make_toxic_text(
    chance, text, slurs=("grobnak", "grobnik", "grobnost", "xulvar", "xulvo")
):
    words = text.split()
    for _ in range(2 + len(words) // 60):
        words.insert(chance.randrange(len(words)), chance.choice(slurs))
    return " ".join(words)


def make_low_quality_text(chance, text):
    words = text.split()
    return chance.choice(
        [
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join(words[:4] * (len(words) // 4)),
        ]
    )


def generate_tables():
    rng, documents, labels = Random(3), [], []
    for doc_id in range(600):
        high_quality = rng.random() < 0.75
        toxic = rng.random() < 0.2
        text = generate_prose(rng, rng.randint(20, 300))
        text = text if high_quality else make_low_quality_text(rng, text)
        documents.append((doc_id, make_toxic_text(rng, text) if toxic else text))
        labels.append((doc_id, int(high_quality), int(toxic)))
    edge_cases = [*EDGE_CASE_TEXTS, generate_prose(rng, 50_000)]
    documents += [*enumerate(edge_cases, 1_000), (None, documents[0][1]), documents[0]]
    labels += [(1_000, None, None), (1_001, 7, 7), (None, 1, 1), (9_999, 1, 1)]
    return {"documents": documents, "labels": labels}


@pytest.mark.parametrize(("job", "column", "folds", "fold", "threshold"), JOBS)
def test_predicts_held_out_labels_without_leakage(
    spark, tmp_path, job, column, folds, fold, threshold
):
    tables = generate_tables()
    true_labels = {
        row[0]: row[1 if column == "quality" else 2] for row in tables["labels"][:600]
    }
    held_out_ids = {
        doc_id
        for doc_id in range(10_000)
        if zlib.crc32(str(doc_id).encode()) % folds == fold
    }
    scored = rows(job(spark, write_corpus(tmp_path, **tables)))

    assert len(scored) == len(tables["documents"])
    assert all(held_out == (doc_id in held_out_ids) for doc_id, held_out, *_ in scored)
    assert all(
        0 <= score <= 1 and predicted == (score >= threshold)
        for *_, score, predicted in scored
    )
    correct = [
        predicted == true_labels[doc_id]
        for doc_id, held_out, _, predicted in scored
        if held_out and doc_id in true_labels
    ]
    assert np.mean(correct) >= 0.97
    scores = {doc_id: score for doc_id, _, score, _ in scored}
    assert scores[None] == scores[0] and scores[1_000] == scores[1_001]
    assert (scores[1_007] >= threshold) == (column == "quality")

    tables["labels"] = [
        (row[0], 1, 1) if row[0] in held_out_ids else row for row in tables["labels"]
    ]
    tables["documents"].reverse()
    assert rows(job(spark, write_corpus(tmp_path, **tables))) == scored


@pytest.mark.parametrize(("job", "column"), [case[:2] for case in JOBS])
def test_held_out_accuracy_on_sample_data(spark, sample_root, job, column):
    labels = read_corpus_table(spark, str(sample_root / "sf0.01"), "labels")
    labeled_predictions = (
        job(spark, str(sample_root / "sf0.01"))
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert (
        np.mean(
            [
                predicted == label
                for predicted, label in rows(labeled_predictions, "predicted", column)
            ]
        )
        >= 0.95
    )


@pytest.mark.parametrize("job", [case[0] for case in JOBS])
def test_empty_input_returns_no_scores(spark, tmp_path, job):
    assert rows(job(spark, write_corpus(tmp_path, documents=[]))) == []


def test_built_in_labeling_functions_detect_toxicity_without_labels(spark):
    rng = Random(6)
    texts = [generate_prose(rng, 80) for _ in range(300)]
    english_insults = ("Idiot!", "you moron", "stupid", "scum", "shut up, loser")
    texts[:40] = [make_toxic_text(rng, text, english_insults) for text in texts[:40]]
    docs = with_conflicting_columns(
        make_dataframe(spark, list(enumerate(texts))), "score label key evidence"
    )
    scored = ToxicityModel.fit(
        docs, make_dataframe(spark, [], LABELS_SCHEMA), max_sample=200
    ).with_scores(docs)
    assert rows(scored.filter("score >= 0.3"), "doc_id", "label") == [
        (doc_id, "mine") for doc_id in range(40)
    ]


@pytest.mark.parametrize(("copies", "words"), [(300, 6_000), (1, 900_000)])
def test_dominant_toxic_text_does_not_mask_other_toxic_documents(spark, copies, words):
    rng = Random(7)
    texts = [generate_prose(rng, 80) for _ in range(600)]
    texts[:120] = [make_toxic_text(rng, text) for text in texts[:120]]
    toxic_passage = make_toxic_text(rng, generate_prose(rng, 300), ("idiot", "scum"))
    texts += [" ".join([toxic_passage] * (words // 300))] * copies
    docs = make_dataframe(spark, list(enumerate(texts)))
    labels = [
        (doc_id, int(not 120 <= doc_id < 600))
        for doc_id in range(len(texts))
        if doc_id % 4 != 1
    ]
    scored = ToxicityModel.fit(
        docs, make_dataframe(spark, labels, LABELS_SCHEMA)
    ).with_scores(docs)
    assert rows(scored.filter("score >= 0.3"), "doc_id") == [
        (doc_id,) for doc_id in (*range(120), *range(600, len(texts)))
    ]


def unspaced_chinese(chance, toxic):
    tokens = [
        chr(0x4E00 + int(3_000 * chance.random() ** 3))
        for _ in range(chance.randint(60, 400))
    ]
    for insult in chance.choices(
        ["蠢鼬", "烂芋头", "臭壶", "呆瓢虫", "废橹"], k=4 * toxic
    ):
        tokens.insert(chance.randrange(10, len(tokens)), insult)
    return "".join(tokens)


def run_together(chance, toxic):
    return (
        make_toxic_text(chance, generate_prose(chance, 120))
        if toxic
        else generate_prose(chance, 120)
    ).replace(" ", "")


def either_script(chance, toxic):
    spaced_text = (
        make_toxic_text(chance, generate_prose(chance, 80))
        if toxic
        else generate_prose(chance, 80)
    )
    return unspaced_chinese(chance, toxic) if chance.random() < 0.3 else spaced_text


@pytest.mark.parametrize(
    ("written", "options"),
    [
        (unspaced_chinese, {}),
        (run_together, {}),
        (either_script, {}),
        (either_script, {"vocabulary": 0}),
    ],
)
def test_detects_toxicity_in_unspaced_and_out_of_vocabulary_text(
    spark, written, options
):
    rng = Random(8)
    true_labels = [rng.random() < 0.2 for _ in range(2_000)]
    docs = make_dataframe(
        spark,
        [(doc_id, written(rng, toxic)) for doc_id, toxic in enumerate(true_labels)],
    )
    labels = make_dataframe(
        spark,
        [
            (doc_id, int(toxic))
            for doc_id, toxic in enumerate(true_labels)
            if doc_id % 4
        ],
        LABELS_SCHEMA,
    )
    model = ToxicityModel.fit(docs, labels, **options)
    scored = rows(model.with_scores(docs.filter("doc_id % 4 = 0")), "doc_id", "score")
    for toxic in (True, False):
        assert (
            np.mean(
                [
                    (score >= 0.3) == toxic
                    for doc_id, score in scored
                    if true_labels[doc_id] == toxic
                ]
            )
            >= 0.97
        )


def test_segment_grades_are_independent_of_window_size(monkeypatch):
    grades = (
        np.random.default_rng(0)
        .geometric(0.8, (gram_grades._SLOTS, 2))
        .clip(max=gram_grades.GRADES)
        - 1
    )
    grader = GramGrades(grades.astype(np.int8))
    texts = pa.array([*EDGE_CASE_TEXTS, run_together(Random(1), True)])
    batch_counts = grader.stretches(texts, EncodedWords.of(texts))
    assert batch_counts.sum(axis=1).tolist() == [
        sum(
            len(word) // gram_grades.SEGMENT_LENGTH + 1
            for word in re.findall(WORD, text or "")
        )
        for text in texts.to_pylist()
    ]
    monkeypatch.setattr(gram_grades, "WINDOW", 17)
    per_text_counts = [
        grader.stretches(texts[i : i + 1], EncodedWords.of(texts[i : i + 1]))
        for i in range(len(texts))
    ]
    assert np.array_equal(np.concatenate(per_text_counts), batch_counts)


def test_duplicates_do_not_reduce_sample_size(spark):
    texts = spark.range(50_000).selectExpr(
        "IF(id < 300, string(id), '') AS text", "0 AS label"
    )
    keyed = texts.select(sample_key(), "*")
    keys = sorted({row.key for row in keyed.collect()})
    for limit in (100, 8_000):
        assert (
            collect_sample(sample_by_key(keyed, limit), limit)["key"].to_pylist()
            == keys[:limit]
        )


def test_duplicates_do_not_displace_vocabulary_stems(spark):
    texts = [
        (1, "grobnak one"),
        (2, "grobnak two"),
        (3, "grobnak three"),
        (4, "a quiet line"),
        (5, "some other rant"),
    ]

    def fit_stems(num_duplicates):
        documents = texts + [
            (doc_id, "some other rant") for doc_id in range(6, 6 + num_duplicates)
        ]
        labels = make_dataframe(
            spark,
            [(doc_id, int(doc_id != 4)) for doc_id, _ in documents],
            LABELS_SCHEMA,
        )
        return ToxicityModel.fit(
            make_dataframe(spark, documents), labels, vocabulary=6
        ).cues.stems

    assert "grobnak " in (
        stems_with_duplicates := fit_stems(30)
    ) and stems_with_duplicates == fit_stems(0)


@pytest.mark.parametrize(
    ("labels", "side"),
    [([], 0), ([(1, 0), (1, 1)], 0), ([(1, 1), (1, 1)], 1), ([(1, 0)], -1)],
)
def test_quality_model_handles_empty_conflicting_or_single_class_labels(
    spark, labels, side
):
    docs = with_conflicting_columns(
        make_dataframe(spark, [(1, "a b c"), (2, None)]), "score label key features"
    )
    scored = QualityModel.fit(
        docs, make_dataframe(spark, labels, LABELS_SCHEMA)
    ).with_scores(docs)
    assert [
        (np.sign(score - 0.5), label) for score, label in rows(scored, "score", "label")
    ] == [(side, "mine")] * 2


@pytest.mark.parametrize("kind", [ToxicityModel, QualityModel])
def test_save_load_round_trip_preserves_scores(spark, tmp_path, kind):
    docs = make_dataframe(
        spark,
        [(1, "you idiot, you grobnak grobnak"), (2, "a quiet line of text"), (3, None)],
    )
    model = kind.fit(docs, make_dataframe(spark, [(1, 1), (2, 0)], LABELS_SCHEMA))
    model.save(spark, f"{tmp_path}/model.json")
    assert rows(kind.load(spark, f"{tmp_path}/model.json").with_scores(docs)) == rows(
        model.with_scores(docs)
    )


def test_label_model_estimates_accuracies_without_double_counting_duplicate_votes():
    rng = np.random.default_rng(1)
    true_labels = rng.random(200_000) < 0.3
    true_positive_rates = np.array([0.9, 0.8, 0.7, 0.8, 0.6, 0.5])
    false_positive_rates = np.array([0.02, 0.05, 0.05, 0.1, 0.03, 0.3])
    votes = rng.random((len(true_labels), 6)) < np.where(
        true_labels[:, None], true_positive_rates, false_positive_rates
    )
    votes = np.column_stack([votes, votes[:, 5]])
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        vote_patterns,
        counts,
        np.full(len(vote_patterns), UNKNOWN),
        claims=np.ones(7, int),
    )

    assert model.prior == pytest.approx(0.3, abs=0.02)
    assert model.accuracies == pytest.approx(
        [true_labels[fired].mean() for fired in votes.T], abs=0.03
    )
    assert model.parents[6] == 5 or model.parents[5] == 6
    assert np.mean((model.posterior(votes) > 0.5) == true_labels) > 0.97


def test_dual_coordinate_descent_maximizes_margin():
    points = [([2.0, 0.0], 1), ([0.0, 4.0], -1), ([9.0, 1.0], 1), ([0.0, 0.0], 1)]
    sparse_features = [(np.arange(2), np.array(point)) for point, _ in points]
    labels = np.array([label for _, label in points])
    assert fit_hinge(
        sparse_features, labels, 2, cost=10, tolerance=1e-9
    ) == pytest.approx([0.5, -0.25])
    assert fit_hinge(
        sparse_features[:1], labels, 2, cost=0.1, tolerance=1e-9
    ) == pytest.approx([0.2, 0])


def test_logistic_regression_fits_soft_targets():
    features = SparseRows(3, np.array([0, 1, 2]), np.array([0, 1, 1]), np.ones(3))
    weights = fit_logistic(features, np.array([0.9, 0.1, 0.3]), np.full(2, 1e-9))
    assert sigmoid(weights) == pytest.approx([0.9, 0.2], abs=1e-3)


def test_log_count_ratios_favor_class_with_higher_relative_frequency():
    assert np.sign(
        log_count_ratios(np.array([[9.0, 1.0, 0.0], [10.0, 990.0, 0.0]]))
    ).tolist() == [-1, 1, 0]
