"""Detect JSON values that do not match their declared type and are therefore lost during parsing."""

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from findaid.functions.json import (
    STRING_MARK,
    from_valid_json,
    mark_strings,
    unmark_strings,
)

_CONTAINERS = {StructType: "struct", MapType: "map", ArrayType: "array"}


def find_type_mismatches(text: str, fields: str, pos: int | None = None) -> Column:
    """Return the values in `text`, a valid JSON object, that do not match the DDL schema `fields`, in document order.

    Each mismatch has a `path` (e.g. `$.hits[2].id`), the `expected` SQL type, the JSON type `found`, and a `value`
    (unquoted for strings, JSON text otherwise). `pos` defaults to the index in the outermost enclosing array or map.
    Null matches every type, and any value matches StringType. Children of a mismatched value are not checked.
    """
    types_by_path = dict(_declared_types(StructType.fromDDL(fields), "$"))
    type_entries = ", ".join(
        f"'{path}', '{name}'" for path, name in types_by_path.items()
    )
    actual_type = f"""CASE WHEN startswith(v.text, '{STRING_MARK}') THEN 'string' WHEN startswith(v.text, '[') THEN 'array'
        WHEN startswith(v.text, '{{') THEN 'object' WHEN v.text IN ('true', 'false') THEN 'boolean' ELSE 'number' END"""
    array_json = f"IF({actual_type} = 'string', to_json(array({unmark_strings('v.text')})), concat('[', v.text, ']'))"
    scalar_cases = "".join(
        f"WHEN '{name}' THEN {from_valid_json(array_json, f'ARRAY<{name}>')}[0] IS NOT NULL "
        for name in sorted(set(types_by_path.values()).difference(_CONTAINERS.values()))
    )
    type_matches = f"CASE v.expected {scalar_cases} WHEN 'array' THEN {actual_type} = 'array' ELSE {actual_type} = 'object' END"

    array_entries = f"""transform({from_valid_json("v.text", "ARRAY<STRING>")},
        (value, at) -> named_struct('key', string(at), 'value', value))"""
    object_entries = f"map_entries({from_valid_json('v.text', 'MAP<STRING, STRING>')})"
    # Replace dots with `@`, which no schema field name contains, so a dotted key is not mistaken for a nested field.
    path = "concat(v.place, '.', IF(v.expected = 'struct', replace(inner.key, '.', '@'), '*'))"
    children = f"""transform(
        CASE WHEN v.expected = 'array' THEN {array_entries} WHEN v.expected IN ('struct', 'map') THEN {object_entries} END,
        (inner, at) -> named_struct(
            'pos', coalesce(v.pos, IF(v.expected = 'struct', NULL, at)),
            'path', concat(v.path, IF(v.expected = 'array', concat('[', inner.key, ']'), concat('.', inner.key))),
            'place', {path}, 'expected', try_element_at(map({type_entries}), {path}), 'text', inner.value))"""
    declared_children = (
        f"filter({children}, one -> one.expected IS NOT NULL AND one.text IS NOT NULL)"
    )

    # Traverse breadth-first, replacing each matching value with its declared children until only mismatches remain.
    root = f"""named_struct(
        'pos', int({"NULL" if pos is None else pos}), 'path', '$', 'place', '$', 'expected', 'struct',
        'text', {mark_strings(text)})"""
    return F.expr(f"""aggregate(
        sequence(0, {max(path.count(".") for path in types_by_path)}),
        array({root})::ARRAY<STRUCT<pos INT, path STRING, place STRING, expected STRING, text STRING>>,
        (open, level) -> flatten(array_compact(transform(open, v -> IF({type_matches}, {declared_children}, array(v))))),
        open -> transform(open, v -> named_struct(
            'pos', v.pos, 'path', v.path, 'expected', v.expected, 'found', {actual_type},
            'value', {unmark_strings("v.text")})))""")


def _declared_types(data_type: DataType, path: str) -> Iterator[tuple[str, str]]:
    """Yield `(path, type name)` for every non-string type in the schema. `*` matches any array index or map key."""
    if not isinstance(data_type, StringType):
        yield path, _CONTAINERS.get(type(data_type)) or data_type.simpleString()
    match data_type:
        case StructType(fields=fields):
            for field in fields:
                yield from _declared_types(field.dataType, f"{path}.{field.name}")
        case ArrayType(elementType=element_type) | MapType(valueType=element_type):
            yield from _declared_types(element_type, f"{path}.*")
