from itertools import product

import pytest

from findaid.functions import porter
from findaid.plain_sql import load_statement
from tests.support import run_sql, write_tables

# Example words from Porter's paper, paired with their stems after all five steps.
PAPER_EXAMPLES = """
    caresses:caress ponies:poni ties:ti caress:caress cats:cat feed:feed agreed:agre plastered:plaster bled:bled
    motoring:motor sing:sing conflated:conflat troubled:troubl sized:size hopping:hop tanned:tan falling:fall
    hissing:hiss fizzed:fizz failing:fail filing:file happy:happi sky:sky relational:relat conditional:condit
    rational:ration digitizer:digit conformabli:conform vietnamization:vietnam decisiveness:decis hopefulness:hope
    sensibiliti:sensibl triplicate:triplic formative:form electrical:electr goodness:good revival:reviv
    airliner:airlin replacement:replac adoption:adopt communism:commun probate:probat rate:rate cease:ceas
    controll:control roll:roll generalizations:gener oscillators:oscil
"""


def test_stems_match_paper_examples():
    expected = dict(example.split(":") for example in PAPER_EXAMPLES.split())
    assert {word: porter.stem(word) for word in expected} == expected


@pytest.mark.parametrize(
    ("word", "expected"), [("possibly", "possibli"), ("archaeology", "archaeologi")]
)
def test_later_algorithm_revisions_are_not_applied(word, expected):
    assert porter.stem(word) == expected


@pytest.mark.parametrize(
    ("word", "expected"),
    [("as", "as"), ("3ds", "3d"), ("user's", "user'"), ("naïve", "naïv")],
)
def test_short_words_and_special_characters(word, expected):
    assert porter.stem(word) == expected


def test_matches_sql_stemmer_for_every_suffix(spark, tmp_path):
    roots = [
        "",
        "b",
        "y",
        "ay",
        "byy",
        "hop",
        "hopp",
        "fall",
        "tre",
        "bow",
        "adopt",
        "control",
        "sensib",
    ]
    suffixes = ["", "e", *porter.DOUBLE_SUFFIXES, *porter.DERIVATIONS, *porter.ENDINGS]
    words = {
        "".join(parts)
        for parts in product(
            roots, suffixes, ["", "s", "ies", "sses", "ed", "eed", "ing", "y"]
        )
    }
    data_dir = write_tables(
        tmp_path,
        listings=[{"row_id": 1, "description": " ".join(words)}],
        stop_words=[],
    )

    sql_stems = {
        row["token"]: row["stem"]
        for row in run_sql(load_statement("stem_vocabulary"), data_dir).to_pylist()
    }
    assert sql_stems == {word: porter.stem(word) for word in words if word}
