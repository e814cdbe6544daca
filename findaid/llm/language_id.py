"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile lists the most frequent character n-grams, with ties broken by code point. The distance between a text and a
language is the sum of the rank differences of the n-grams in the text's profile (the "out-of-place" measure). An n-gram
missing from the language's profile gets the maximum penalty, which is the profile size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findaid.llm.batches import (
    lengths_to_offsets,
    parent_indices,
    positions_in_runs,
    text_chunks,
    text_slices,
)
from findaid.llm.columns import unique_column_name
from findaid.llm.letter_grams import WINDOW, GramCounts, gram_counts
from findaid.llm.workers import broadcast_model, map_text_batches
from findaid.operators.ordering import with_row_number
from findaid.sources import files
from findaid.sources.workspace import checkpoint_with_metrics

UNDETERMINED = "und"
# Default number of n-grams in a language profile and in a text profile.
LANGUAGE_SIZE, TEXT_SIZE = 1_000, 300
# Profiles are broadcast to every executor, so their total size is capped: 5,000 languages at the default size.
MAX_GRAMS = 5_000_000

# Maximum number of partial counts a task buffers before aggregating them.
_HELD_COUNTS = WINDOW // 2


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to `size` n-grams per language, in descending order of frequency."""

    profiles: dict[str, list[str]]
    size: int

    @classmethod
    def fit(cls, docs: DataFrame, size: int = LANGUAGE_SIZE) -> Self:
        """Fit profiles on the full `text` of every row with a non-null `lang`, including duplicate rows.

        Counts are pre-aggregated within each task and then grouped by language and n-gram, so language skew is not a
        problem. A language whose texts contain no words gets no profile, and empty input produces no profiles.
        """
        labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL").selectExpr(
            "string(lang) AS lang", "text"
        )
        partial_counts = labelled.mapInArrow(
            _counts_by_language, "lang STRING, gram STRING, uses BIGINT"
        )
        counts = partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
        top_ngrams = with_row_number(
            counts, [F.desc("uses"), "gram"], per=["lang"]
        ).filter(F.col("rank") <= size)
        top_ngrams, metrics = checkpoint_with_metrics(top_ngrams, grams="count(*)")
        if metrics["grams"] > MAX_GRAMS:
            raise ValueError(
                f"All profiles together can hold at most {MAX_GRAMS} n-grams; choose a smaller size."
            )
        profiles = top_ngrams.groupBy("lang").agg(
            F.expr("sort_array(collect_list(struct(rank, gram))).gram")
        )
        return cls(dict(sorted(profiles.collect())), size)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the profiles to a JSON file."""
        files.write_json(spark, path, vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load profiles written by `save`."""
        return cls(**files.read_json(spark, path))

    def with_languages(
        self,
        docs: DataFrame,
        text_size: int = TEXT_SIZE,
        language_col: str = "lang_pred",
        score_col: str = "score",
    ) -> DataFrame:
        """Add the predicted language and a score for each full `text`, replacing existing columns of the same names.

        The score is `1 - distance / max_distance`: 1 if every n-gram has the same rank in both profiles, and 0 if the
        profiles share no n-grams. Ties are broken by language name in code point order. A text that is null or has no
        letters gets `und` with score 0, as does every text if there are no profiles. The prediction depends only on
        the text, so duplicates get the same result.
        """
        arrays = {
            name: pa.array(self.profiles[name], pa.string())
            for name in sorted(self.profiles)
        }
        profiles = broadcast_model(docs.sparkSession, arrays)
        size = self.size

        def predict_batch(texts: pa.Array) -> pa.Array:
            chunks = (texts[span] for span in text_slices(texts, WINDOW))
            return pa.concat_arrays(
                [
                    _predict_languages(
                        chunk, profiles.value, size, min(text_size, size)
                    )
                    for chunk in chunks
                ]
            )

        temp_col = unique_column_name(docs, "found")
        scored = docs.withColumn(
            temp_col, map_text_batches(predict_batch, "language STRING, score DOUBLE")
        )
        return scored.withColumns(
            {
                language_col: F.col(temp_col)["language"],
                score_col: F.col(temp_col)["score"],
            }
        ).drop(temp_col)


def _counts_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts across adjacent windows, which share most n-grams, to return fewer rows to Spark."""
    buffer = []
    for counts in _counts_by_window(batches):
        if sum(map(len, buffer)) + len(counts) > _HELD_COUNTS:
            yield from _sum_count_batches(buffer)
            buffer = []
        if len(counts) > _HELD_COUNTS // 2:
            yield counts
        elif len(counts):
            buffer.append(counts)
    yield from _sum_count_batches(buffer)


def _sum_count_batches(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    if len(counts) < 2:
        return counts
    sums = (
        pa.Table.from_batches(counts)
        .group_by(["lang", "gram"], use_threads=False)
        .aggregate([("uses", "sum")])
    )
    return pa.table(
        {"lang": sums["lang"], "gram": sums["gram"], "uses": sums["uses_sum"]}
    ).to_batches()


def _counts_by_window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Texts in the same language share most n-grams, so sorting by language minimizes the rows per window.
        for chunk in text_chunks([batch.sort_by("lang")]):
            languages = chunk["lang"].dictionary_encode()
            texts, lang_ids, frequencies = _words_by_frequency(
                chunk["text"], languages.indices
            )
            for partial in gram_counts(texts, np.arange(len(texts))):
                counts = partial.counts * frequencies[partial.owners]
                entries = pa.table(
                    {
                        "owner": lang_ids[partial.owners],
                        "code": partial.codes,
                        "uses": counts,
                    }
                )
                sums = entries.group_by(["owner", "code"], use_threads=False).aggregate(
                    [("uses", "sum")]
                )
                lang_names = languages.dictionary.take(sums["owner"])
                ngrams = partial.grams.take(sums["code"])
                yield from pa.table(
                    {"lang": lang_names, "gram": ngrams, "uses": sums["uses_sum"]}
                ).to_batches()


def _words_by_frequency(
    texts: pa.Array, group_ids: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Join each group's distinct words into one text per frequency. Return the texts, group ids and frequencies.

    N-grams never span whitespace, so they only need to be extracted once per distinct word.
    """
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = pa.table(
        {
            "owner": group_ids.take(tokens.value_parent_indices()),
            "word": tokens.flatten(),
        }
    )
    counts = words.group_by(["owner", "word"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    grouped = (
        counts.group_by(["owner", "count_all"], use_threads=False)
        .aggregate([("word", "list")])
        .sort_by("owner")
    )
    joined = pc.binary_join(grouped["word_list"], " ").combine_chunks()
    return joined, grouped["owner"].to_numpy(), grouped["count_all"].to_numpy()


def _predict_languages(
    texts: pa.Array, profiles: dict[str, pa.Array], size: int, text_size: int
) -> pa.StructArray:
    text_ids, ngrams, ranks = _text_profiles(texts, text_size)
    max_distances = np.bincount(text_ids, minlength=len(texts)) * size
    best_distances = np.full(len(texts), np.inf)
    best_lang_ids = np.full(len(texts), len(profiles))
    has_letter = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    for lang_id, profile in enumerate(profiles.values()):
        lang_ranks = (
            pc.index_in(ngrams.dictionary, value_set=profile)
            .fill_null(-1)
            .to_numpy()[ngrams.indices.to_numpy()]
        )
        distances = np.bincount(
            text_ids,
            np.where(lang_ranks < 0, size, np.abs(lang_ranks - ranks)),
            len(texts),
        )
        is_closer = has_letter & (distances < best_distances)
        best_distances[is_closer], best_lang_ids[is_closer] = (
            distances[is_closer],
            lang_id,
        )
    scores = (max_distances - np.minimum(best_distances, max_distances)) / np.maximum(
        max_distances, 1
    )
    languages = pa.array([*profiles, UNDETERMINED]).take(best_lang_ids)
    return pa.StructArray.from_arrays([languages, scores], ["language", "score"])


def _text_profiles(
    texts: pa.Array, text_size: int
) -> tuple[np.ndarray, pa.DictionaryArray, np.ndarray]:
    """Return the profiles of all texts as parallel arrays of text index, n-gram and zero-based rank."""
    merged = _merge_counts(gram_counts(texts, np.arange(len(texts)))).by_code_point()
    count_radix = merged.counts.max(initial=0) + 1
    vocab_size = max(len(merged.grams), 1)
    # Pack text index, descending count and n-gram code into a single integer sort key.
    keys = np.sort(
        (merged.owners * count_radix + count_radix - 1 - merged.counts) * vocab_size
        + merged.codes
    )
    ngrams_per_text = np.bincount(merged.owners, minlength=len(texts))
    vocab = merged.grams
    del merged
    text_ids = parent_indices(ngrams_per_text.clip(max=max(text_size, 0)))
    ranks = positions_in_runs(text_ids)
    codes = keys[lengths_to_offsets(ngrams_per_text)[text_ids] + ranks] % vocab_size
    # Re-encode so that only n-grams present in a text profile are looked up for each language.
    encoded = pa.array(codes).dictionary_encode()
    return (
        text_ids,
        pa.DictionaryArray.from_arrays(encoded.indices, vocab.take(encoded.dictionary)),
        ranks,
    )


def _merge_counts(partials: Iterator[GramCounts]) -> GramCounts:
    """Merge partial counts in pairs of similar size, to avoid repeatedly re-merging the counts of a long text."""
    stack = []
    for partial in partials:
        while stack and len(stack[-1].counts) <= 2 * len(partial.counts):
            partial = stack.pop() + partial
        stack.append(partial)
    return reduce(add, reversed(stack))
