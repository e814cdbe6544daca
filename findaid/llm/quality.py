"""Text quality scoring with a naive Bayes SVM, or NBSVM (Wang and Manning, "Baselines and Bigrams", 2012).

Each text has three groups of binary features: hashed word n-grams, hashed word shape n-grams, and repetition
indicators. Each feature is scaled by its log-count ratio between the two classes, and a linear model with hinge loss
is fitted to the scaled features.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findaid.llm.batches import (
    EncodedWords,
    to_list_array,
    distinct,
    ngram_hashes,
    parent_indices,
    string_hashes,
    text_chunks,
)
from findaid.llm.linear import fit_hinge, sigmoid
from findaid.llm.supervision import Labels, collect_sample, sample_key, sample_by_key
from findaid.llm.workers import broadcast_model, map_text_batches
from findaid.sources import files

# Maximum number of labelled rows used to fit the SVM.
MAX_SAMPLE = 8_000
COST = 1.0
SMOOTHING = 1.0
# Thresholds on the fraction of repeated word trigrams. Each yields one feature indicating whether a text exceeds it.
REPEAT_SHARES = np.array([0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])

# Feature group offsets, in order: bias term, repetition indicators, shape n-grams and word n-grams.
_CONSTANT, _MARKS, _SHAPES, _WORDS, _FEATURES = _VIEWS = np.cumsum(
    [0, 1, 2 * len(REPEAT_SHARES), 2**16, 2**18]
)
# Sigmoid slope. A text on the SVM margin scores about 0.95 or 0.05.
_SLOPE = 3.0


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per feature, premultiplied by the log-count ratio."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_sample: int = MAX_SAMPLE,
        cost: float = COST,
    ) -> Self:
        """Train on `docs (doc_id, text)` and `labels (doc_id, label)`, where 1 means good quality.

        Log-count ratios use all labelled documents. Null and conflicting labels are ignored. If only one class is
        present, every score is biased toward it. With no labels, every score is 0.5.
        """
        texts = Labels.of(labels).texts(docs)
        partial_counts = texts.mapInArrow(
            _class_counts, "feature BIGINT, bad BIGINT, good BIGINT"
        )
        totals = (
            partial_counts.groupBy("feature").agg(F.sum("bad"), F.sum("good")).toArrow()
        )
        counts = np.zeros((2, _FEATURES))
        counts[:, totals[0].to_numpy()] = totals[1].to_numpy(), totals[2].to_numpy()
        ratios = log_count_ratios(counts)
        ratios[_CONSTANT] = 1.0

        sample = sample_by_key(texts.select(sample_key(), "*"), max_sample)
        sample = sample.select(
            "key",
            "label",
            map_text_batches(_extract_feature_lists, "ARRAY<INT>").alias("features"),
        )
        sample = collect_sample(sample, max_sample)
        rows = []
        for feature_list in sample["features"]:
            features = feature_list.values.to_numpy()
            rows.append(
                (
                    features,
                    (
                        ratios[features]
                        * _normalization_factors(np.zeros_like(features), features)
                    ).astype(np.float32),
                )
            )
        return cls(
            ratios
            * fit_hinge(rows, 2.0 * sample["label"].to_numpy() - 1, _FEATURES, cost)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a JSON file."""
        files.write_json(spark, path, {"weights": self.weights.tolist()})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        return cls(np.array(files.read_json(spark, path)["weights"]))

    def with_scores(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a score from 0 to 1 for the full `text` as `output_col`, overwriting any existing column of that name.

        The score is a sigmoid of the margin, so 0.5 is the decision boundary. It depends only on the text, so
        duplicates get the same score. Null text is scored as an empty string.
        """
        weights = broadcast_model(docs.sparkSession, self.weights)

        def score_batch(texts: pa.Array) -> pa.Array:
            text_indices, features = _binary_features(texts)
            margins = np.bincount(
                text_indices,
                weights.value[features]
                * _normalization_factors(text_indices, features),
                len(texts),
            )
            return pa.array(sigmoid(_SLOPE * margins))

        return docs.withColumn(output_col, map_text_batches(score_batch, "DOUBLE"))


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in class 1 to class 0, from counts `[class, feature]`.

    Smoothing is proportional to class size, so an unseen feature favors neither class.
    """
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    frequencies = counts / class_totals + 2 * SMOOTHING / class_totals.sum()
    return np.log(frequencies[1] / frequencies[0])


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the bad and good texts that have each feature within a partition."""
    counts = np.zeros(2 * _FEATURES, np.int64)
    for chunk in text_chunks(batches):
        text_indices, features = _binary_features(chunk["text"])
        counts += np.bincount(
            chunk["label"].to_numpy()[text_indices] * _FEATURES + features,
            minlength=len(counts),
        )
    bad, good = counts.reshape(2, _FEATURES)
    seen = np.flatnonzero(bad + good)
    yield pa.record_batch({"feature": seen, "bad": bad[seen], "good": good[seen]})


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    text_indices, features = _binary_features(texts)
    return to_list_array(np.bincount(text_indices, minlength=len(texts)), features)


def _normalization_factors(
    text_indices: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Return factors that L2-normalize each feature group per text, so neither long texts nor large groups dominate."""
    group_ids = text_indices * len(_VIEWS) + np.searchsorted(_VIEWS, features, "right")
    return 1 / np.sqrt(np.bincount(group_ids)[group_ids])


def _binary_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) pairs in ascending order, as two arrays."""
    words = EncodedWords.of(texts)
    text_indices = np.arange(len(texts))
    word_hashes = string_hashes(pc.utf8_lower(words.vocabulary))[words.codes]
    shapes = _word_shapes(words.vocabulary)[words.codes]

    keys = [text_indices << 32 | _CONSTANT]
    for tokens, max_n, start, stop in (
        (shapes, 3, _SHAPES, _WORDS),
        (word_hashes, 2, _WORDS, _FEATURES),
    ):
        for n in range(1, max_n + 1):
            counts, hashes = ngram_hashes(words.counts, tokens, n)
            keys.append(
                parent_indices(counts) << 32
                | start + (hashes % np.uint64(stop - start)).astype(np.int64)
            )

    counts, hashes = ngram_hashes(words.counts, word_hashes, 3)
    unique_trigrams = distinct(
        parent_indices(counts) << 40 | (hashes >> np.uint64(24)).astype(np.int64)
    )
    repeat_counts = counts - np.bincount(unique_trigrams >> 40, minlength=len(texts))
    above_threshold = repeat_counts[:, None] > np.outer(counts, REPEAT_SHARES)
    keys.append(
        (
            text_indices[:, None] << 32
            | _MARKS + 2 * np.arange(len(REPEAT_SHARES)) + above_threshold
        ).ravel()
    )

    pairs = distinct(np.concatenate(keys))
    return pairs >> 32, pairs.astype(np.int32)


def _word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Encode each word's length bucket, case, character class and surrounding punctuation as an integer."""
    stripped = pc.ascii_trim(vocabulary, string.punctuation)
    last_chars = pc.utf8_slice_codeunits(vocabulary, -1).cast(pa.string())
    attributes = [
        np.minimum(pc.utf8_length(stripped).to_numpy() + 3, 16) // 4,
        np.minimum(
            pc.subtract(
                pc.binary_length(vocabulary), pc.binary_length(stripped)
            ).to_numpy(),
            3,
        ),
        pc.index_in(last_chars, value_set=pa.array(string.punctuation))
        .fill_null(-1)
        .to_numpy()
        + 1,
        *(
            predicate(stripped).to_numpy(zero_copy_only=False)
            for predicate in (pc.utf8_is_alpha, pc.utf8_is_lower, pc.utf8_is_upper)
        ),
    ]
    return sum(
        attribute.astype(np.uint64) << np.uint64(8 * i)
        for i, attribute in enumerate(attributes)
    )
