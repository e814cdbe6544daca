"""Test rank-order language profiles against a reference implementation and on held-out texts."""

import unicodedata
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from findaid.llm import jobs, language_id, letter_grams
from findaid.llm.language_id import LanguageProfiles
from findaid.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
# Synthetic languages, each defined by its syllables and word separator.
LANGUAGES = {
    "north": ("th en ing er ou sh".split(), " "),
    "south": ("ción la os ñe er ue".split(), " "),
    "east": (list("山川日月水火木金土人"), ""),
    "west": ("कि नो मा रे स्त".split(), " "),
}


def generate_text(language: str, rng: Random, num_words: int) -> str:
    syllables, separator = LANGUAGES[language]
    return separator.join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ).capitalize()


def reference_ngram_counts(text: str | None) -> Counter:
    normalized = "".join(
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in text or ""
    )
    words = [f"_{word}_" for word in normalized.split(" ") if word]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in range(1, 6)
        for i in range(len(word) - n + 1)
    )
    del counts["_"]
    return counts


def reference_profile(counts: Counter, size: int) -> list[str]:
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def reference_prediction(
    text: str | None, profiles: dict[str, list[str]], size: int, text_size: int
) -> tuple[str, float]:
    if not profiles or not any(map(str.isalpha, text or "")):
        return "und", 0.0
    text_profile = reference_profile(reference_ngram_counts(text), text_size)
    distance, language = min(
        (
            sum(
                abs(profile.index(ngram) - rank) if ngram in profile else size
                for rank, ngram in enumerate(text_profile)
            ),
            language,
        )
        for language, profile in profiles.items()
    )
    return language, pytest.approx(1 - distance / (size * len(text_profile)))


@given(
    st.lists(st.none() | st.text("aAbİ_ .é́山", max_size=30), max_size=5),
    st.integers(1, 40),
)
def test_ngram_counts_match_reference_for_any_window_size(texts, window):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(letter_grams, "WINDOW", window)
        result = language_id._merge_counts(
            letter_grams.gram_counts(
                pa.array(texts, pa.string()), np.arange(len(texts))
            )
        )
    entries = zip(
        result.owners.tolist(),
        result.grams.take(result.codes).to_pylist(),
        result.counts.tolist(),
        strict=True,
    )
    expected = [
        (text_index, *entry)
        for text_index, text in enumerate(texts)
        for entry in reference_ngram_counts(text).items()
    ]
    assert sorted(entries) == sorted(expected)


@pytest.mark.parametrize("window", [5_000, letter_grams.WINDOW])
def test_profiles_match_reference_for_large_alphabet(monkeypatch, window):
    monkeypatch.setattr(letter_grams, "WINDOW", window)
    letters = [chr(0x4E00 + offset) for offset in range(9_000)]
    texts = [
        "".join(letters),
        None,
        "",
        "_ 1",
        "".join(Random(5).choices([*letters[-3:], " "], k=2_000)),
    ] * 2
    text_indices, ngrams, ranks = language_id._text_profiles(pa.array(texts), 300)
    profiles = [reference_profile(reference_ngram_counts(text), 300) for text in texts]
    expected = [
        (text_index, *entry)
        for text_index, profile in enumerate(profiles)
        for entry in enumerate(profile)
    ]
    assert (
        list(
            zip(text_indices.tolist(), ranks.tolist(), ngrams.to_pylist(), strict=True)
        )
        == expected
    )


def count_ngrams_in_single_task(texts: list[str | None], batches: int) -> list[dict]:
    batch = pa.record_batch({"lang": ["north"] * len(texts), "text": texts})
    return [
        row
        for counts in language_id._counts_by_language(iter([batch] * batches))
        for row in counts.to_pylist()
    ]


def test_task_preaggregates_counts_across_windows():
    result = count_ngrams_in_single_task(["The thing", None, "", "12"], batches=20)
    assert sorted((row["gram"], row["uses"]) for row in result) == sorted(
        reference_ngram_counts("The thing " * 20).items()
    )


@pytest.mark.parametrize("held", [1, 100])
def test_task_preserves_counts_with_small_buffer(monkeypatch, held):
    monkeypatch.setattr(language_id, "_HELD_COUNTS", held)
    result = count_ngrams_in_single_task(["The thing"], batches=20)
    assert sum(
        (Counter({row["gram"]: row["uses"]}) for row in result), Counter()
    ) == reference_ngram_counts("The thing " * 20)


def test_profiles_and_scores_match_reference(spark, tmp_path):
    rng = Random(2)
    texts = [
        (generate_text(lang, rng, rng.randint(1, 40)), lang)
        for lang in [*LANGUAGES] * 12
    ]
    texts += [*texts[:4], *((text, "north") for text in EDGE_CASE_TEXTS)]
    texts += [("12 + 30", "digits"), ("\N{COMBINING ACUTE ACCENT}", None), ("ωψ", None)]
    docs_df = make_dataframe(
        spark, [(doc_id, *text) for doc_id, text in enumerate(texts)], LABELLED_SCHEMA
    )
    counts = defaultdict(Counter)
    for text, lang in texts:
        counts[lang] += reference_ngram_counts(text)
    expected = {lang: reference_profile(counts[lang], 120) for lang in LANGUAGES}

    LanguageProfiles.fit(
        with_conflicting_columns(docs_df, "gram uses rank"), size=120
    ).save(spark, f"{tmp_path}/profiles.json")
    model = LanguageProfiles.load(spark, f"{tmp_path}/profiles.json")
    assert model.profiles == expected
    predictions_df = model.with_languages(
        with_conflicting_columns(docs_df, "_found language score"), text_size=50
    )
    assert predictions_df.columns == [
        "doc_id",
        "text",
        "lang",
        "_found",
        "language",
        "score",
        "lang_pred",
    ]
    assert rows(predictions_df, "doc_id", "lang_pred", "score") == [
        (doc_id, *reference_prediction(text, expected, 120, 50))
        for doc_id, (text, _) in enumerate(texts)
    ]


def test_ties_break_alphabetically_and_long_texts_are_not_truncated(spark):
    rng = Random(3)
    north = generate_text("north", rng, 300)
    east = generate_text("east", rng, 300)
    model = LanguageProfiles.fit(
        make_dataframe(
            spark, [(1, north, "b"), (2, north, "a"), (3, east, "c")], LABELLED_SCHEMA
        )
    )
    docs_df = make_dataframe(
        spark, [(1, north), (2, f"{north} " * 300 + east * 3_000), (None, east)]
    )
    assert rows(model.with_languages(docs_df), "doc_id", "lang_pred") == [
        (None, "c"),
        (1, "a"),
        (2, "c"),
    ]


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rng = Random(4)
    held_out = [zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in range(120)]
    true_labels = [rng.choice(list(LANGUAGES)) for _ in held_out]
    docs = [
        (n, generate_text(lang, rng, 20), "secret" if held_out[n] else lang)
        for n, lang in enumerate(true_labels)
    ]
    result_df = jobs.document_languages(spark, write_corpus(tmp_path, documents=docs))
    assert rows(result_df, "doc_id", "held_out", "lang_pred") == list(
        zip(range(120), held_out, true_labels, strict=True)
    )


@pytest.mark.parametrize("docs", [[], [(1, "No label here", None)]])
def test_language_is_undetermined_without_labels(spark, tmp_path, docs):
    result_df = jobs.document_languages(spark, write_corpus(tmp_path, documents=docs))
    assert rows(result_df, "lang_pred", "score") == [("und", 0.0)] * len(docs)


def test_held_out_accuracy_on_sample_data(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    result_df = jobs.document_languages(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
    assert (
        result_df.filter("held_out").selectExpr("avg(int(lang = lang_pred))").first()[0]
        >= 0.98
    )
