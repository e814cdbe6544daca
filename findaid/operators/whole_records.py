"""Extract records as the provider's raw JSON, preserving every field whether or not a schema declares it."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from findaid.functions.json import (
    from_valid_json,
    json_skeleton,
    json_type,
    protect_numbers,
    restore_numbers,
)
from findaid.operators.relational import with_columns_once
from findaid.sources.endpoints import PATTERN_DETAIL, THING_SEARCH, Endpoint
from findaid.sources.responses import select_endpoint_pages, records


def _parse_body(schema: str) -> str:
    return from_valid_json(protect_numbers("body"), schema)


# Endpoints whose pages also include each record's raw JSON in `texts`.
PATTERNS = replace(
    PATTERN_DETAIL.only("item_id"),
    page_columns={
        "texts": f"map_values({_parse_body('patterns MAP<STRING, STRING>')}.patterns)"
    },
)
THINGS = replace(
    THING_SEARCH.only("item_id"),
    page_columns={"texts": f"{_parse_body('hits ARRAY<STRING>')}.hits"},
)


def extract_whole_records(
    decoded: DataFrame, endpoint: Endpoint, *page_columns: Column | str
) -> DataFrame:
    """Return `(seq, pos, item_id, json)` for every record of `PATTERNS` or `THINGS` that has an id.

    `json` is null for responses that were decoded in `outline` mode.
    """
    record_expr = (
        f"struct(bigint(r.item_id) AS item_id, {restore_numbers('text')} AS json)"
    )
    zipped = F.expr(f"zip_with(records, texts, (r, text) -> {record_expr})")
    pages = select_endpoint_pages(decoded, endpoint)
    if "texts" not in pages.columns:
        pages = pages.withColumn("texts", F.array().cast("ARRAY<STRING>"))
    return records(pages.withColumn("records", zipped), *page_columns).filter(
        "item_id IS NOT NULL"
    )


def explode_record_fields(df: DataFrame) -> DataFrame:
    """Explode the `json` object into one row per top-level `field`, with its type and its value in that type's column.

    For duplicate keys, the last occurrence is kept.
    """
    value_map, skeleton_map = (
        from_valid_json(text, "MAP<STRING, STRING>")
        for text in (protect_numbers("json"), "outline")
    )
    entry_lambda = "(pair, shape) -> struct(pair.key, pair.value, shape)"
    entries = F.expr(
        f"zip_with(map_entries({value_map}), map_values({skeleton_map}), {entry_lambda})"
    )
    with_entries = with_columns_once(
        df.withColumn("outline", json_skeleton("json")), entries=entries
    )
    sorted_entries = F.expr(
        "sort_array(transform(entries, (e, place) -> struct(e.key AS field, place, e.value, e.shape)))"
    )
    last_per_field = (
        "inline(filter(ordered, (e, at) -> NOT e.field <=> get(ordered, at + 1).field))"
    )
    passthrough_columns = [column for column in df.columns if column != "json"]
    fields = with_columns_once(with_entries, ordered=sorted_entries).selectExpr(
        *passthrough_columns, last_per_field
    )
    fields = fields.withColumns(
        {"json_type": json_type("shape"), "value": F.expr(restore_numbers("value"))}
    )
    return fields.selectExpr(
        *passthrough_columns,
        "field",
        "json_type",
        "IF(json_type IN ('string', 'boolean'), value, NULL) AS text_value",
        "IF(json_type = 'number', double(value), NULL) AS number_value",
        "IF(json_type IN ('array', 'object'), value, NULL) AS nested_json",
    )
