"""Toxicity scoring with weak supervision (Ratner et al., "Data Programming", 2016).

1. Voters (labeling functions) use built-in lexicons and patterns, plus lexicons mined from the available labels in any
   language. Mining covers word stems and hashed character n-grams at every position, which need no fixed vocabulary.
2. The voters are applied to every document, and a generative label model is fitted to the vote combination counts.
3. A logistic classifier is trained on the label model's posterior labels. It also includes features that no voter uses.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findaid.llm.batches import EncodedWords, distinct, parent_indices, text_chunks
from findaid.llm.gram_grades import GRADES, GramGrades
from findaid.llm.label_model import UNKNOWN, LabelModel
from findaid.llm.linear import SparseRows, fit_logistic, sigmoid
from findaid.llm.supervision import Labels, collect_sample, sample_key, sample_by_key
from findaid.llm.voters import (
    EVIDENCE_SCHEMA,
    VOTERS,
    Cues,
    Evidence,
    Voter,
    extract_word_stems,
)
from findaid.llm.workers import broadcast_model, map_text_batches
from findaid.session import run_concurrently
from findaid.sources import files
from findaid.sources.workspace import checkpoint, checkpoint_with_metrics

logger = logging.getLogger(__name__)

# Maximum number of rows sampled for lexicon mining, and separately for classifier training.
MAX_SAMPLE = 50_000
# Number of stems most indicative of toxicity that get their own weight, in addition to the n-gram weights.
VOCABULARY_SIZE = 4_000
STEM_LENGTHS = range(3, 9)
NUM_MINED_LEXICONS = 4
# Cap the number of voters because the counts of all vote combinations are collected to the driver.
MAX_VOTERS = 21

_ALL_WORDS = ""
_VOTER_PENALTY, _STEM_PENALTY = 0.02, 2.0
# Minimum gain for a mined stem, as a number of documents and as a fraction of the toxic documents.
_LEAST_GAIN, _LEAST_SHARE = 0.35, 0.002
# A grade covers thousands of n-grams, so it requires a higher gain than a single stem.
_MIN_GRADE_GAIN = 3.0
# Logit used when there is no training data.
_DEFAULT_MARGIN = -3.0


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity model consisting of voters, their fitted label model, and classifier weights."""

    cues: Cues
    voters: tuple[Voter, ...]
    label_model: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        voters: Sequence[Voter] = VOTERS,
        max_sample: int = MAX_SAMPLE,
        vocabulary: int = VOCABULARY_SIZE,
    ) -> Self:
        """Fit the model on `docs (doc_id, text)` and `labels (doc_id, label)`. Labels may be sparse or empty.

        Stem and n-gram counts cover all distinct labelled texts; vote counts cover all documents. The classifier has a
        weight for each voter, each n-gram grade and `vocabulary` stems, and is trained on at most `max_sample`
        distinct texts. Null and conflicting labels are ignored. Scores stay low if there is no evidence of toxicity,
        for example when the input is empty.
        """
        spark = docs.sparkSession
        valid_labels = Labels.of(labels)
        # Deduplicate so that the words of a heavily duplicated text don't make all other words look rare.
        labelled = checkpoint(valid_labels.texts(docs).distinct())
        stems_and_grades = run_concurrently(
            spark,
            lambda: _select_discriminative_stems(labelled, vocabulary),
            lambda: GramGrades.fit(labelled),
        )
        cues_broadcast = broadcast_model(
            spark, cues := Cues.of(voters, *stems_and_grades)
        )
        evidence = map_text_batches(
            lambda texts: cues_broadcast.value.find(texts), EVIDENCE_SCHEMA
        ).alias("evidence")
        evidence_df = docs.select("doc_id", sample_key(), evidence)
        evidence_df = checkpoint(
            evidence_df.join(valid_labels.rows, "doc_id", "left").drop("doc_id")
        )

        labelled_sample = collect_sample(
            sample_by_key(evidence_df.filter("label IS NOT NULL"), max_sample),
            max_sample,
        )
        voters = _build_voters(
            voters,
            *_mine_stems_and_grade(
                cues,
                Evidence.from_arrow(labelled_sample["evidence"]),
                labelled_sample["label"].to_numpy(),
            ),
        )
        label_model = _fit_label_model(evidence_df, cues, voters)
        for voter, accuracy in zip(voters, label_model.accuracies, strict=True):
            logger.info(
                "Voter '%s' has an estimated accuracy of %.3f", voter.name, accuracy
            )

        sample = collect_sample(sample_by_key(evidence_df, max_sample), max_sample)
        sample = Evidence.from_arrow(sample["evidence"])
        penalties = np.repeat(
            [_STEM_PENALTY, _VOTER_PENALTY], [len(cues.stems) + GRADES, len(voters) + 1]
        )
        posterior = label_model.posterior(cues.votes(sample, voters))
        weights = fit_logistic(
            _build_features(cues, voters, sample), posterior, penalties
        )
        if not len(posterior):
            weights[-1] = _DEFAULT_MARGIN
        return cls(cues, voters, label_model, weights)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as JSON, with the voters and their estimated accuracies in human-readable form."""
        label_model = {
            name: np.asarray(value).tolist()
            for name, value in vars(self.label_model).items()
        }
        cues = {**vars(self.cues), "grams": self.cues.grams.as_text()}
        payload = {
            "cues": cues,
            "voters": list(map(vars, self.voters)),
            "label_model": label_model,
        }
        files.write_json(spark, path, {**payload, "weights": self.weights.tolist()})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        payload = files.read_json(spark, path)
        label_model = LabelModel(
            **{name: np.array(value) for name, value in payload["label_model"].items()}
        )
        voters = tuple(Voter(**voter) for voter in payload["voters"])
        cues = Cues(
            **payload["cues"]
            | {"grams": GramGrades.from_text(payload["cues"]["grams"])}
        )
        return cls(cues, voters, label_model, np.array(payload["weights"]))

    def with_scores(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace `output_col` with the probability that `text` as a whole is toxic.

        The score depends only on the text, so duplicates get the same score. A null text is treated as empty. Text
        without spaces and very long words are covered in full by their n-grams.
        """
        model_broadcast = broadcast_model(docs.sparkSession, self)

        def score_batch(texts: pa.Array) -> pa.Array:
            model = model_broadcast.value
            features = _build_features(
                model.cues, model.voters, Evidence.from_arrow(model.cues.find(texts))
            )
            return pa.array(sigmoid(features.times(model.weights)))

        return docs.withColumn(output_col, map_text_batches(score_batch, "DOUBLE"))


def _build_features(
    cues: Cues, voters: Sequence[Voter], evidence: Evidence
) -> SparseRows:
    """Build log-scaled loads (weighted hit counts) per stem, n-gram grade and voter lexicon, plus an intercept."""
    stems = evidence.stems
    load_per_hit = evidence.load_per_hit
    hits = np.column_stack([evidence.stretches, cues.hits(evidence, voters)])
    dense = np.column_stack(
        [np.log1p(hits * load_per_hit[:, None]), np.ones(stems.count)]
    )
    rows, columns = dense.nonzero()
    return SparseRows(
        stems.count,
        np.concatenate([stems.rows, rows]),
        np.concatenate([stems.columns, len(cues.stems) + columns]),
        np.concatenate(
            [np.log1p(stems.values * load_per_hit[stems.rows]), dense[rows, columns]]
        ),
    )


def _select_discriminative_stems(labelled: DataFrame, vocabulary: int) -> list[str]:
    """Select the stems that best distinguish toxic texts, using counts over all labelled texts.

    Stems are ranked by their log toxic-to-clean rate ratio times the square root of their toxic document frequency, so
    high frequency alone is not enough to be selected.
    """
    partial_counts = labelled.mapInArrow(
        _count_stems, "stem STRING, texts BIGINT, toxic BIGINT, clean BIGINT"
    )
    counts = partial_counts.groupBy("stem").agg(
        *(F.sum(name).alias(name) for name in ("texts", "toxic", "clean"))
    )
    # No stem count can exceed the total word count, so the maxima are the `_ALL_WORDS` totals.
    counts, word_totals = checkpoint_with_metrics(
        counts.filter("toxic >= 2"), toxic="max(toxic)", clean="max(clean)"
    )
    if not word_totals["toxic"]:
        return []
    rate_ratio = (
        F.col("toxic")
        / word_totals["toxic"]
        / ((F.col("clean") + 1) / (word_totals["clean"] + 1))
    )
    ranked_stems = counts.filter(F.col("stem") != _ALL_WORDS).orderBy(
        F.desc(F.sqrt("texts") * F.log(rate_ratio)), "stem"
    )
    return [row.stem for row in ranked_stems.take(vocabulary)]


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each stem's toxic document frequency and its occurrence counts in toxic and clean texts, per chunk."""
    for chunk in text_chunks(batches, 4 * 2**20):
        words = EncodedWords.of(chunk["text"])
        doc_indices = parent_indices(words.counts)
        is_toxic = chunk["label"].to_numpy()[doc_indices] == 1
        toxic_codes = words.codes[is_toxic]
        toxic_doc_indices = doc_indices[is_toxic]
        toxic_counts = np.bincount(toxic_codes, minlength=len(words.vocabulary))
        clean_counts = (
            np.bincount(words.codes, minlength=len(words.vocabulary)) - toxic_counts
        )
        yield pa.record_batch(
            {
                "stem": [_ALL_WORDS],
                "texts": [0],
                "toxic": [toxic_counts.sum()],
                "clean": [clean_counts.sum()],
            }
        )
        for stems in extract_word_stems(words.vocabulary, STEM_LENGTHS):
            encoded = stems.dictionary_encode(null_encoding="encode")
            stem_ids = encoded.indices.to_numpy()
            num_stems = len(encoded.dictionary)
            doc_stem_ids = distinct(
                toxic_doc_indices << 32 | stem_ids[toxic_codes]
            ).astype(np.int32)
            columns = {
                "stem": encoded.dictionary,
                "texts": np.bincount(doc_stem_ids, minlength=num_stems),
                "toxic": np.bincount(stem_ids, toxic_counts, num_stems).astype(
                    np.int64
                ),
                "clean": np.bincount(stem_ids, clean_counts, num_stems).astype(
                    np.int64
                ),
            }
            yield pa.record_batch(columns).drop_null()


def _mine_stems_and_grade(
    cues: Cues, evidence: Evidence, labels: np.ndarray
) -> tuple[list[str], int]:
    """Greedily select stems that cover toxic texts and avoid clean ones, then choose a minimum n-gram grade.

    A text's contribution saturates with its load, so incidental words in a heavily duplicated toxic text gain little
    once its abusive words are selected. The grade targets texts that no selected stem covers, and is `GRADES` if no
    grade would help.
    """
    hits = evidence.stems
    loads = hits.values * evidence.load_per_hit[hits.rows]
    doc_weights = np.where(labels == 1, 1.0, -1.0)
    min_gain = max(_LEAST_GAIN, _LEAST_SHARE * (labels == 1).sum())
    # Among stems with identical occurrences, prefer the longest, which is least prone to false positives.
    length_bonus = np.array([len(stem) for stem in cues.stems]) * 1e-6
    selected_stems = []
    while len(loads):
        gains = (
            np.bincount(
                hits.columns,
                doc_weights[hits.rows] * -np.expm1(-loads),
                len(cues.stems),
            )
            + length_bonus
        )
        if gains[best := gains.argmax()] < min_gain:
            break
        selected_stems.append(stem := cues.stems[best])
        doc_weights[hits.rows[hits.columns == best]] *= np.exp(
            -loads[hits.columns == best]
        )
        length_bonus[
            [other.startswith(stem) or stem.startswith(other) for other in cues.stems]
        ] = -np.inf

    is_uncovered = hits.times(np.isin(cues.stems, selected_stems)) == 0
    cumulative_loads = (
        np.cumsum(evidence.stretches[:, ::-1], axis=1)[:, ::-1]
        * evidence.load_per_hit[:, None]
    )
    gains = doc_weights[is_uncovered] @ -np.expm1(-cumulative_loads[is_uncovered])
    return selected_stems, (
        int(gains.argmax()) if gains.max() >= max(min_gain, _MIN_GRADE_GAIN) else GRADES
    )


def _build_voters(
    base_voters: Sequence[Voter], mined_stems: Sequence[str], min_grade: int
) -> tuple[Voter, ...]:
    """Combine the base voters, round-robin lexicons of mined stems, and voters that threshold hit counts and loads."""
    mined_voters = [
        Voter(f"mined {index + 1}", tuple(mined_stems[index::NUM_MINED_LEXICONS]))
        for index in range(NUM_MINED_LEXICONS)
    ]
    stems = tuple(mined_stems) or tuple(
        stem for voter in base_voters if voter.claim for stem in voter.stems
    )
    positive_voters = [voter for voter in (*base_voters, *mined_voters) if voter.claim]
    voters = (
        *base_voters,
        *mined_voters[: len(mined_stems)],
        *([Voter("graded n-grams", min_grade=min_grade)] if min_grade < GRADES else []),
        Voter("repeated", stems, min_hits=2, min_grade=min_grade),
        *(
            Voter(f"load of {load}", stems, min_load=load, min_grade=min_grade)
            for load in (0.5, 1.0, 1.5)
        ),
        Voter(
            "no hit",
            stems=tuple(stem for voter in positive_voters for stem in voter.stems),
            patterns=tuple(
                pattern for voter in positive_voters for pattern in voter.patterns
            ),
            claim=0,
            min_grade=min_grade,
        ),
    )
    if len(voters) > MAX_VOTERS:
        raise ValueError(
            f"With those derived from them, there can be at most {MAX_VOTERS} voters."
        )
    return voters


def _fit_label_model(
    evidence_df: DataFrame, cues: Cues, voters: Sequence[Voter]
) -> LabelModel:
    voter_bits = 1 << np.arange(len(voters))

    @F.arrow_udf("BIGINT")
    def encode_votes(evidence: pa.Array) -> pa.Array:
        return pa.array(cues.votes(Evidence.from_arrow(evidence), voters) @ voter_bits)

    votes_df = evidence_df.select(
        encode_votes("evidence").alias("votes"),
        F.coalesce("label", F.lit(UNKNOWN)).alias("label"),
    )
    vote_counts = votes_df.groupBy("votes", "label").count().toArrow()
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("label", "ascending")])
    votes, labels, counts = (column.to_numpy() for column in vote_counts.columns)
    return LabelModel.fit(
        votes[:, None] & voter_bits > 0,
        counts,
        labels,
        np.array([voter.claim for voter in voters]),
    )
