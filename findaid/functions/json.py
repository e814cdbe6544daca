"""Strict JSON parsing.

Spark's JSON functions ignore content after the first value, so they accept `{"a": 1} <html>`. To validate the entire
input, it is parsed as the first element of an array whose second element is a sentinel. The sentinel appears at
index 1 only if exactly one well-formed value precedes it. The array and sentinel use random field names, so the input
cannot spoof them. Validation and parsing happen in a single pass.

Spark also discards an entire array or map if one element has the wrong type. Input with any type mismatch is reparsed
element by element, so only the mismatched values are lost.
"""

from functools import cache
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# By default, the parser rejects strings longer than 20 million characters, numbers with more than 1,000
# digits and nesting deeper than 1,000 levels.
NO_LIMIT = 2**31 - 1

_ITEMS, _END, _REJECTED, _NUMBER, STRING_MARK = (f"_{uuid4().hex}" for _ in range(5))
_OPTIONS = f"""map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '{_REJECTED}',
    'maxStringLen', '{NO_LIMIT}', 'maxNumLen', '{NO_LIMIT}', 'maxNestingDepth', '{NO_LIMIT}', 'timeZone', 'UTC')"""
_CHARACTERS = r'(?:[^"\\]++|\\.)*+'


def _parse_with_sentinel(text: str, fields: str = "") -> str:
    schema = f"{_ITEMS} ARRAY<STRUCT<{_END} BOOLEAN{fields and ', '}{fields}>>, {_REJECTED} STRING"
    return from_valid_json(
        f"""concat('{{"{_ITEMS}":[', {text}, ',{{"{_END}":true}}]}}')""", schema
    )


def _is_valid_parse(parsed: str) -> str:
    return f"""coalesce(
        {parsed}.{_REJECTED} IS NULL AND size({parsed}.{_ITEMS}) = 2
        AND get({parsed}.{_ITEMS}, 0) IS NOT NULL AND get({parsed}.{_ITEMS}, 1).{_END}, false)"""


def _is_object(text: str) -> str:
    # Bind the parse result to a lambda variable via a single-element array so it is evaluated only once.
    return f"exists(array({_parse_with_sentinel(text)}), bare -> {_is_valid_parse('bare')})"


def is_json_object(text: str) -> Column:
    """Check whether column `text` contains exactly one valid JSON object and nothing else. False for null."""
    return F.expr(_is_object(text))


def from_json_object(text: str, fields: str) -> Column:
    """Parse column `text` into a struct with the DDL schema `fields`. Return null if `is_json_object` is false.

    A field or element with the wrong type is set to null in place and does not invalidate the input. Only malformed
    input and input with type mismatches is parsed more than once.
    """
    return F.expr(f"""
        transform(
            array({_parse_with_sentinel(text, fields)}),
            typed -> CASE WHEN {_is_valid_parse("typed")} THEN get(typed.{_ITEMS}, 0)
                          WHEN {_is_object(text)} THEN {_parse_lenient(text, fields)} END
        )[0]""")


def had_misfits(decoded: str) -> str:
    """Build a SQL predicate for whether a `from_json_object` result lost values to type mismatches. Never null."""
    return f"{decoded}.{_END} IS NOT NULL"


@cache
def _parse_lenient(text: str, fields: str) -> str:
    # The payload does not use the sentinel field, so reuse it to flag records parsed by this fallback.
    return _parse_by_element(
        mark_strings(text), StructType.fromDDL(fields), f"'{_END}', false, "
    )


def _parse_by_element(
    marked_json: str, data_type: DataType, leading_fields: str = ""
) -> str:
    """Build SQL to parse an object or array from `mark_strings`, first reading array and map elements as strings."""
    raw_type = _with_string_elements(data_type)
    unmarked, marked = (
        from_valid_json(text, raw_type.simpleString())
        for text in (unmark_strings(marked_json), marked_json)
    )
    if raw_type == data_type and not leading_fields:
        return unmarked
    if not isinstance(data_type, StructType):
        return _rebuild_value(unmarked, marked, data_type)
    fields = _rebuild_fields("read.plain", "read.texts", data_type)
    parsed_pair = f"named_struct('plain', {unmarked}, 'texts', {marked})"
    return f"transform(array({parsed_pair}), read -> named_struct({leading_fields}{fields}))[0]"


def _with_string_elements(data_type: DataType) -> DataType:
    """Replace the element types of the outermost arrays and maps with StringType, which accepts any JSON value."""
    match data_type:
        case StructType(fields=fields):
            return StructType(
                [
                    StructField(field.name, _with_string_elements(field.dataType))
                    for field in fields
                ]
            )
        case ArrayType():
            return ArrayType(StringType())
        case MapType():
            return MapType(StringType(), StringType())
    return data_type


def _rebuild_value(unmarked: str, marked: str, data_type: DataType) -> str:
    """Build SQL to reconstruct a `data_type` value from its unmarked and marked `_with_string_elements` versions."""
    if _with_string_elements(data_type) == data_type:
        return unmarked
    match data_type:
        case ArrayType(elementType=element_type):
            return f"transform({marked}, element -> {_parse_element(element_type)})"
        case MapType(valueType=element_type):
            return f"transform_values({marked}, (key, element) -> {_parse_element(element_type)})"
    return f"IF({unmarked} IS NULL, NULL, named_struct({_rebuild_fields(unmarked, marked, data_type)}))"


def _rebuild_fields(unmarked: str, marked: str, schema: StructType) -> str:
    return ", ".join(
        f"'{f.name}', {_rebuild_value(f'{unmarked}.{f.name}', f'{marked}.{f.name}', f.dataType)}"
        for f in schema
    )


def _parse_element(data_type: DataType) -> str:
    open_bracket = "[" if isinstance(data_type, ArrayType) else "{"
    return f"IF(startswith(element, '{open_bracket}'), {_parse_by_element('element', data_type)}, NULL)"


def mark_strings(text: str) -> str:
    """Build SQL to prefix every string value in valid JSON with `STRING_MARK`, leaving keys unchanged.

    Parsing as StringType strips the quotes, so an unmarked string could be mistaken for a value of another JSON type.
    """
    skip_pattern = rf'(?:[^"]++|"{_CHARACTERS}"(?=\s*:))*+'
    return rf"""regexp_replace({text}, r'\G({skip_pattern}")({_CHARACTERS}")', '$1{STRING_MARK}$2')"""


def unmark_strings(text: str) -> str:
    """Build SQL to undo `mark_strings`. Also works on fragments parsed as strings."""
    return f"replace({text}, '{STRING_MARK}', '')"


def from_valid_json(text: str, schema: str) -> str:
    """Build SQL to parse the expression `text` without size limits. The input is assumed to be valid JSON."""
    return f"from_json({text}, '{schema}', {_OPTIONS})"


def protect_numbers(text: str) -> str:
    """Build SQL to wrap JSON numbers with a fraction or exponent in marked strings. Malformed input stays malformed.

    Otherwise, parsing a value as a string would reformat its numbers, e.g. `0.0002` as `2.0E-4`.
    """
    skip_pattern = rf'(?:"{_CHARACTERS}"|-?\d++(?![.eE])|[^"\d-]++)*+'
    number_pattern = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*[,\]\x7d])"
    return rf"""regexp_replace({text}, r'\G({skip_pattern})({number_pattern})', '$1"{_NUMBER}<$2>{_NUMBER}"')"""


def restore_numbers(text: str) -> str:
    """Build SQL to restore the original number literals in a string parsed from `protect_numbers` output."""
    return f"""regexp_replace({text}, '"?{_NUMBER}<|>{_NUMBER}"?', '')"""


def json_skeleton(text: Column | str) -> Column:
    """Empty every string value in valid JSON, reducing its size while preserving all keys and types."""
    key_pattern = rf'("{_CHARACTERS}"\s*:\s*)'
    string_pattern = f'("){_CHARACTERS}(")'
    return F.regexp_replace(
        text, f"{key_pattern}(?:{string_pattern})?|{string_pattern}", "$1$2$3$4$5"
    )


def json_type(value: str) -> Column:
    """Infer the JSON type from the first character of a `json_skeleton` value parsed as a string."""
    return F.expr(
        f"""CASE coalesce(left({value}, 1), 'n')
        WHEN 'n' THEN 'null' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
        WHEN '' THEN 'string' WHEN '[' THEN 'array' WHEN '{{' THEN 'object' ELSE 'number' END"""
    )
