"""Test the classifiers against references built on sets, loops and dense matrices. All texts are synthetic."""

import math
import string
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest

from findaid.llm.label_model import LabelModel
from findaid.llm.linear import SparseRows, fit_logistic
from findaid.llm.quality import COST, REPEAT_SHARES, SMOOTHING, QualityModel
from tests.llm.corpus import make_dataframe, generate_prose


def shape(word):
    stripped = word.strip(string.punctuation)
    trailing_punct = word[-1] if word[-1] in string.punctuation else ""
    length_buckets = min(len(stripped) + 3, 16) // 4, min(len(word) - len(stripped), 3)
    return (
        length_buckets,
        trailing_punct,
        stripped.isalpha(),
        stripped.islower(),
        stripped.isupper(),
    )


def ngrams(tokens, *sizes):
    return [
        tuple(tokens[i : i + size])
        for size in sizes
        for i in range(len(tokens) - size + 1)
    ]


def reference_features(text):
    """Return features keyed by name instead of hash, with each feature group L2-normalized."""
    words = text.split()
    trigrams = ngrams(text.lower().split(), 3)
    feature_groups = {
        "constant": {()},
        "marks": {
            (threshold, len(trigrams) - len(set(trigrams)) > threshold * len(trigrams))
            for threshold in REPEAT_SHARES
        },
        "shapes": set(ngrams([shape(word) for word in words], 1, 2, 3)),
        "words": set(ngrams([word.lower() for word in words], 1, 2)),
    }
    return {
        (group, feature): len(features) ** -0.5
        for group, features in feature_groups.items()
        for feature in features
    }


def reference_quality_scores(labelled, texts):
    """Score texts with a Naive Bayes SVM, solving the dual on the full kernel matrix by projected gradient descent."""
    counts = Counter(), Counter()
    for text, label in labelled:
        counts[label].update(reference_features(text).keys())
    totals = [count.total() + 1 for count in counts]

    def log_count_ratio(feature):
        negative, positive = (
            counts[label][feature] / totals[label] + 2 * SMOOTHING / sum(totals)
            for label in (0, 1)
        )
        return 1 if feature[0] == "constant" else math.log(positive / negative)

    def vectorize(text):
        return {
            feature: value * log_count_ratio(feature)
            for feature, value in reference_features(text).items()
        }

    def compute_kernel(vectors):
        return np.array(
            [
                [
                    sum(a[key] * b[key] for key in a.keys() & b.keys())
                    for b in train_vectors
                ]
                for a in vectors
            ]
        )

    train_vectors = [vectorize(text) for text, _ in labelled]
    signs = np.array([2 * label - 1 for _, label in labelled])
    hessian = compute_kernel(train_vectors) * np.outer(signs, signs)
    multipliers = np.zeros(len(train_vectors))
    step_size = 1 / np.linalg.norm(hessian, 2)
    for _ in range(20_000):
        multipliers = np.clip(
            multipliers - step_size * (hessian @ multipliers - 1), 0, COST
        )
    return 1 / (
        1 + np.exp(-3 * compute_kernel(map(vectorize, texts)) @ (multipliers * signs))
    )


def test_quality_scores_match_reference(spark):
    rng = Random(11)

    def generate_noisy_text(noise_rate):
        words = generate_prose(rng, rng.randint(20, 60)).split()
        return " ".join(
            f"{word.upper()}!!" if rng.random() < noise_rate else word for word in words
        )

    labelled = [(generate_noisy_text(0 if i % 2 else 0.4), i % 2) for i in range(80)]
    texts = [
        "",
        "one",
        "again and " * 30,
        *(generate_noisy_text(percent / 100) for percent in range(40)),
    ]
    train_df = make_dataframe(
        spark,
        [(n, *row) for n, row in enumerate(labelled)],
        "doc_id BIGINT, text STRING, label INT",
    )
    model = QualityModel.fit(train_df.drop("label"), train_df.drop("text"))
    scored_df = model.with_scores(
        make_dataframe(spark, list(enumerate(texts)), "doc_id BIGINT, text STRING")
    ).orderBy("doc_id")

    expected = reference_quality_scores(labelled, texts)
    assert ((expected > 0.2) & (expected < 0.8)).sum() >= 3
    # Coordinate descent stops at a gradient tolerance of 0.05, so scores can differ by 0.75 * 0.05.
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        expected.tolist(), abs=0.04
    )


def test_label_model_posteriors_match_empirical_conditional_frequencies():
    rng = np.random.default_rng(2)
    labels = (rng.random(3_000) < 0.3).astype(int)
    votes = rng.random((3_000, 4)) < np.where(
        labels[:, None], [0.8, 0.6, 0.5, 0.7], [0.1, 0.2, 0.15, 0.3]
    )
    votes[:, 3] = np.where(rng.random(3_000) < 0.7, votes[:, 1], votes[:, 3])
    model = LabelModel.fit(votes, np.ones(3_000), labels, np.ones(4, int))
    assert model.parents[3] == 1 or model.parents[1] == 3

    def estimate_joint(pattern, label):
        class_votes = votes[labels == label]
        joint_weight = len(class_votes)
        for voter, parent in enumerate(model.parents):
            matching_votes = (
                class_votes
                if parent < 0
                else class_votes[class_votes[:, parent] == pattern[parent]]
            )
            joint_weight *= np.mean(matching_votes[:, voter] == pattern[voter])
        return joint_weight

    vote_patterns = list(product([False, True], repeat=4))
    expected = [
        estimate_joint(pattern, 1)
        / (estimate_joint(pattern, 0) + estimate_joint(pattern, 1))
        for pattern in vote_patterns
    ]
    assert model.posterior(np.array(vote_patterns)).tolist() == pytest.approx(
        expected, abs=1e-3
    )


def test_logistic_weights_for_soft_labels_match_newtons_method():
    rng = np.random.default_rng(3)
    dense = rng.random((300, 12)) * (rng.random((300, 12)) < 0.3)
    targets = 1 / (1 + np.exp(-dense @ rng.normal(0, 3, 12)))
    penalties = np.repeat([2.0, 0.02], 6)
    expected = np.zeros(12)
    for _ in range(30):
        scores = 1 / (1 + np.exp(-dense @ expected))
        hessian = (dense.T * scores * (1 - scores)) @ dense + np.diag(penalties)
        expected -= np.linalg.solve(
            hessian, dense.T @ (scores - targets) + penalties * expected
        )

    sparse = SparseRows(300, *dense.nonzero(), dense[dense.nonzero()])
    assert fit_logistic(sparse, targets, penalties).tolist() == pytest.approx(
        expected.tolist(), abs=1e-3
    )
