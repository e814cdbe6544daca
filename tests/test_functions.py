import json
import re
import unicodedata
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from urllib.parse import urlencode

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from findaid.functions import lists, text, times, urls
from findaid.functions.json import (
    from_json_object,
    is_json_object,
    json_skeleton,
    protect_numbers,
)
from findaid.functions.porter import stem


def evaluate(spark, column, values, data_type=None):
    """Evaluate a column expression over `values`, supplied as input column `x`."""
    table = pa.table({"x": pa.array(values, data_type)})
    return [row[0] for row in spark.createDataFrame(table).select(column).collect()]


def parses_as_object(body):
    try:
        return isinstance(
            json.loads(body, parse_constant=lambda name: json.loads("")), dict
        )
    except (TypeError, ValueError):
        return False


def test_only_well_formed_json_objects_are_valid(spark):
    # Intentionally corrupted: every truncation and single-character deletion of a synthetic body, plus edge cases.
    valid_body = '{"id": 1, "hits": [{"id": 2}, null], "other": {"list": [1.5e3, true, "]}\\""]}}'
    bodies = [valid_body[:end] for end in range(len(valid_body) + 1)] + [
        valid_body[:i] + valid_body[i + 1 :] for i in range(len(valid_body))
    ]
    bodies += [
        valid_body + suffix
        for suffix in (" x", "{}", ",{}", "]}", "]", ",", "\n", '],"more":[{}')
    ]
    bodies += [
        None,
        "null",
        "[]",
        "[{}]",
        '"{}"',
        "{'id': 1}",
        '{"id": NaN}',
        '{"a": "\n"}',
        '{"id": 1, "id": 2}',
    ]
    bodies += [
        '{},{"_end_of_text_":true}]} <html>',
        '{"_end_of_text_":"x"}',
        '{}],"items":[{}',
        '{"rejected": 1}',
    ]
    bodies += [
        '{"deep": ' + "[" * 1_100 + "]" * 1_100 + "}",
        '{"long": ' + "9" * 1_200 + "}",
    ]
    bodies += ['{"a": 01.5}', "{1.5: 2}"]
    expected = [parses_as_object(body) for body in bodies]

    assert evaluate(spark, is_json_object("x"), bodies) == expected
    assert evaluate(spark, is_json_object(protect_numbers("x")), bodies) == expected
    decoded = from_json_object("x", "id INT, hits ARRAY<STRUCT<id INT>>")
    assert evaluate(spark, decoded.isNotNull(), bodies) == expected


def test_type_mismatch_nulls_only_affected_field(spark):
    decoded = from_json_object("x", "id INT, name STRING")
    [value] = evaluate(spark, decoded, ['{"id": "seven", "name": "Grip"}'])
    assert (value.id, value.name) == (None, "Grip")


def test_large_texts_are_processed_without_truncation(spark):
    readme = 'Line "é"\n' * 200_000 + "." * 100_000 + " end"
    body = json.dumps({"text": readme, "after": 1})
    assert evaluate(spark, json_skeleton("x"), [body]) == ['{"text": "", "after": 1}']
    for tokenize in (text.keyword_tokens, text.web_tokens):
        [counts] = evaluate(
            spark,
            text.term_counts(tokenize(from_json_object("x", "text STRING")["text"])),
            [body],
        )
        assert {("line", 200_000), ("end", 1)} <= set(counts)


def test_url_parts(spark):
    input_urls = [
        "https://u@A.b:80/x y?q=/1",
        "//host#top",
        "a+b://h/x/",
        "plain",
        "1a://h",
        None,
    ]
    assert evaluate(spark, urls.url_host("x"), input_urls) == [
        "u@A.b:80",
        "host",
        "h",
        "",
        "",
        None,
    ]
    assert evaluate(spark, urls.last_segment("x"), input_urls) == [
        "1",
        "host#top",
        "",
        "plain",
        "h",
        None,
    ]
    assert evaluate(spark, urls.strip_query("x"), input_urls[:2]) == [
        "https://u@A.b:80/x y",
        "//host#top",
    ]


def test_strip_credentials_removes_only_access_token(spark):
    # The secret is a dummy test value.
    pairs = [
        {"name": name, "value": "made-up"}
        for name in ("access_token", "token", "Access_Token")
    ]
    params_type = pa.list_(pa.struct({"name": pa.string(), "value": pa.string()}))
    encoded = evaluate(
        spark, urls.encode_params(urls.strip_credentials("x")), [pairs], params_type
    )
    assert encoded == ["token=made-up&Access_Token=made-up"]


@settings(max_examples=10)
@given(st.lists(st.tuples(st.text(), st.text()), min_size=10))
def test_parameters_are_form_encoded(spark, pairs):
    pairs = [*pairs, ("*~ ", "%7E+é")]
    params = [{"name": name, "value": value} for name, value in pairs] + [
        None,
        {"name": "unset", "value": None},
    ]
    assert evaluate(spark, urls.encode_params("x"), [params]) == [urlencode(pairs)]


def test_pattern_tags_handles_null_inputs(spark):
    inputs = [
        (["Hat-Band"], ["one-handed", None]),
        (["Hat"], None),
        (None, ["a-b"]),
        ([None], []),
        (None, None),
    ]
    tags = evaluate(
        spark, lists.pattern_tags("x.a", "x.b"), [{"a": a, "b": b} for a, b in inputs]
    )
    assert tags == [["Hat-Band", "one handed"], ["Hat"], ["a b"], None, None]


def test_days_and_hours_are_utc(spark):
    midnight = datetime(1970, 1, 1, tzinfo=UTC)
    microsecond = timedelta(microseconds=1)
    timestamps = [
        midnight - microsecond,
        midnight,
        midnight + timedelta(days=1),
        midnight + timedelta(days=3) - microsecond,
    ]
    days = [timestamp.date() for timestamp in timestamps]

    assert evaluate(spark, times.utc_date("x"), timestamps) == days
    assert evaluate(spark, times.on_utc_date("x", date(1970, 1, 1)), timestamps) == [
        False,
        True,
        False,
        False,
    ]
    assert evaluate(spark, times.on_utc_date("x", days[1], days[3]), timestamps) == [
        False,
        True,
        False,
        True,
    ]
    assert evaluate(
        spark,
        F.unix_seconds(times.period_start("x", timedelta(hours=1))),
        timestamps[:2],
    ) == [-3600, 0]


def test_keyword_tokens_follow_canonical_decomposition(spark):
    unicode_3_2_chars = [
        c for c in map(chr, range(0x3100)) if unicodedata.ucd_3_2_0.category(c) != "Cn"
    ]
    texts = [f"a{character}Z" for character in unicode_3_2_chars] + [
        "3D-printed café Größe",
        "",
    ]

    def reference_tokenize(value):
        unaccented = "".join(
            c
            for c in unicodedata.normalize("NFD", value)
            if unicodedata.category(c)[0] != "M"
        )
        return re.findall("[a-z]+", unaccented.lower())

    assert evaluate(spark, text.keyword_tokens("x"), [*texts, None]) == [
        *map(reference_tokenize, texts),
        [],
    ]


def test_web_tokens_keep_digits_and_inner_characters(spark):
    texts = [
        "3D-printed\u00a0grip\u2003(v2.1)",
        "naïve café ... _a_ it's\x85x",
        "",
        None,
    ]
    expected = [
        ["3d", "printed", "grip", "v2.1"],
        ["naïve", "caf", "_a_", "it's", "x"],
        [],
        [],
    ]
    assert evaluate(spark, text.web_tokens("x"), texts) == expected


def test_sql_in_list_handles_special_characters_and_empty_list(spark):
    words = ["it's", "back\\slash", "${env:HOME}", "😀", "a\nb", "') OR true --"]
    assert evaluate(spark, F.expr(text.sql_in_list("x", words)), [*words, "other"]) == [
        True
    ] * len(words) + [False]
    assert evaluate(spark, F.expr(text.sql_in_list("x", [])), ["other"]) == [False]


@settings(max_examples=8)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(["hat", "hats", "the", "tray", "3d"])),
        min_size=1,
        max_size=30,
    )
)
def test_term_counts_match_python_counter(spark, documents):
    actual = evaluate(
        spark, text.term_counts("x", ["the"]), documents, pa.list_(pa.string())
    )
    expected = [
        Counter(stem(token) for token in tokens or [] if token != "the")
        for tokens in documents
    ]
    assert [sorted(map(tuple, entries)) for entries in actual] == [
        sorted(counts.items()) for counts in expected
    ]
