"""Schemas of each provider's response bodies.

An endpoint maps the flattened columns of its records to their source JSON fields. Catalyst doesn't prune fields
inside `from_json`, so jobs select the columns they need with `only`. For example, a job that only needs IDs never
parses or shuffles a README.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple, Self


class Field(NamedTuple):
    """A flattened column: the DDL of its source JSON field, and a SQL expression over the record `r` for its value."""

    declaration: str
    value: str


@dataclass(frozen=True)
class Endpoint:
    """The schema and column mapping for one of a provider's response types.

    `envelope` is the body's DDL, with a `{record}` placeholder for the record fields. `records` (the record array)
    and the values of `page_columns` are SQL expressions over the parsed body, `{body}`. `text` is the SQL expression
    for the JSON text to parse.
    """

    provider: str
    kind: str
    envelope: str
    records: str
    fields: Mapping[str, Field]
    page_columns: Mapping[str, str] = field(default_factory=dict)
    text: str = "body"

    def only(self, *columns: str) -> Self:
        """Return a copy of this endpoint with only the given record columns."""
        return replace(self, fields={column: self.fields[column] for column in columns})

    def outline(self, *columns: str) -> Self:
        """Like `only`, but drop the page columns and still validate bodies against the full schema."""
        return replace(self.only(*columns), envelope=self.schema, page_columns={})

    @property
    def name(self) -> str:
        """The name of the column that holds this endpoint's pages in the parsed responses."""
        return f"{self.provider}_{self.kind}"

    @property
    def condition(self) -> str:
        """The SQL predicate that selects this endpoint's rows from the response log."""
        return f"provider = '{self.provider}' AND kind = '{self.kind}'"

    @property
    def is_one_record(self) -> bool:
        """Whether the body is a single record rather than a wrapper around a list of records."""
        return self.records == "array({body})"

    @property
    def schema(self) -> str:
        """The DDL schema used to parse a response body."""
        declarations = dict.fromkeys(
            column.declaration for column in self.fields.values()
        )
        return self.envelope.format(record=", ".join(declarations))

    def page(self, body: str) -> str:
        """Build the SQL for a struct of the page columns and `records`, preserving the positions of null records."""
        record_fields = ", ".join(
            f"'{name}', {column.value}" for name, column in self.fields.items()
        )
        columns = {
            **self.page_columns,
            "records": f"transform({self.records}, r -> IF(r IS NULL, NULL, named_struct({record_fields})))",
        }
        return f"struct({', '.join(f'{value} AS {name}' for name, value in columns.items())})".format(
            body=body
        )


def _scalar_field(name: str, data_type: str = "STRING") -> Field:
    return Field(f"{name} {data_type}", f"r.{name}")


def _nested_field(name: str, subfield: str, data_type: str = "STRING") -> Field:
    return Field(f"{name} STRUCT<{subfield} {data_type}>", f"r.{name}.{subfield}")


def _compact_or_null(array_expr: str) -> str:
    return f"nullif(array_compact({array_expr}), array())"


def _array_field(name: str, subfield: str) -> Field:
    return Field(
        f"{name} ARRAY<STRUCT<{subfield} STRING>>",
        _compact_or_null(f"r.{name}.{subfield}"),
    )


def _struct_array_field(name: str, subfield: str) -> Field:
    declaration, array_expr = _array_field(name, subfield)
    return Field(
        declaration,
        f"transform({array_expr}, value -> named_struct('{subfield}', value))",
    )


_ID_AS_STRING = Field("id BIGINT", "CAST(r.id AS STRING)")
_THING_TAGS_DDL = "tags ARRAY<STRUCT<name STRING, tag STRING>>"
_THING_FIELDS = {
    "item_id": _ID_AS_STRING,
    "thing_id": _scalar_field("id", "BIGINT"),
    "url": _scalar_field("url"),
    "public_url": _scalar_field("public_url"),
    "name": _scalar_field("name"),
    "tags": Field(_THING_TAGS_DDL, _compact_or_null("r.tags.name")),
    "tag_slugs": Field(_THING_TAGS_DDL, _compact_or_null("r.tags.tag")),
}
_PATTERN_FIELDS = {
    "item_id": _ID_AS_STRING,
    "pattern_id": _scalar_field("id", "BIGINT"),
    "permalink": _scalar_field("permalink"),
    "name": _scalar_field("name"),
}

REPO_SEARCH = Endpoint(
    provider="repos",
    kind="search",
    envelope="""data STRUCT<search STRUCT<
        repositoryCount BIGINT, pageInfo STRUCT<hasNextPage BOOLEAN, endCursor STRING>,
        edges ARRAY<STRUCT<node STRUCT<{record}>>>>>""",
    records="{body}.data.search.edges.node",
    page_columns={
        "reported": "{body}.data.search.repositoryCount",
        "next_cursor": "IF({body}.data.search.pageInfo.hasNextPage, {body}.data.search.pageInfo.endCursor, NULL)",
    },
    fields={
        "item_id": _scalar_field("id"),
        "repo_id": _scalar_field("id"),
        "url": _scalar_field("url"),
        "description": _scalar_field("description"),
        "readme": _nested_field("object", "text"),
        "license": _nested_field("licenseInfo", "name"),
        "stargazer_count": _scalar_field("stargazerCount", "BIGINT"),
        "fork_count": _scalar_field("forkCount", "BIGINT"),
        "issues": _nested_field("issues", "totalCount", "BIGINT"),
        "pull_requests": _nested_field("pullRequests", "totalCount", "BIGINT"),
        "updated_at": _scalar_field("updatedAt", "TIMESTAMP"),
        "funding_links": _scalar_field(
            "fundingLinks", "ARRAY<STRUCT<platform STRING, url STRING>>"
        ),
        "topics": Field(
            "repositoryTopics STRUCT<edges ARRAY<STRUCT<node STRUCT<topic STRUCT<name STRING>>>>>",
            _compact_or_null("r.repositoryTopics.edges.node.topic.name"),
        ),
        "languages": Field(
            "languages STRUCT<nodes ARRAY<STRUCT<name STRING>>>",
            "coalesce(array_compact(r.languages.nodes.name), array())",
        ),
    },
)

PATTERN_SEARCH = Endpoint(
    provider="patterns",
    kind="search",
    envelope="paginator STRUCT<page INT, page_count INT, results BIGINT>, patterns ARRAY<STRUCT<{record}>>",
    records="{body}.patterns",
    page_columns={
        "reported": "{body}.paginator.results",
        "page": "{body}.paginator.page",
        "page_count": "{body}.paginator.page_count",
    },
    fields=_PATTERN_FIELDS,
)

PATTERN_DETAIL = Endpoint(
    provider="patterns",
    kind="detail",
    envelope="patterns MAP<STRING, STRUCT<{record}>>",
    records="map_values({body}.patterns)",
    fields={
        **_PATTERN_FIELDS,
        "notes": _scalar_field("notes"),
        "categories": _array_field("pattern_categories", "name"),
        "attributes": _array_field("pattern_attributes", "permalink"),
        "pattern_categories": _struct_array_field("pattern_categories", "name"),
        "pattern_attributes": _struct_array_field("pattern_attributes", "permalink"),
    },
)

THING_SEARCH = Endpoint(
    provider="things",
    kind="search",
    envelope="total BIGINT, hits ARRAY<STRUCT<{record}>>",
    records="{body}.hits",
    page_columns={"reported": "{body}.total"},
    fields={**_THING_FIELDS, "like_count": _scalar_field("like_count", "BIGINT")},
)

THING_DETAIL = Endpoint(
    provider="things",
    kind="detail",
    envelope="{record}",
    records="array({body})",
    fields={
        **_THING_FIELDS,
        "description": _scalar_field("description"),
        "license": _scalar_field("license"),
        "ancestors": _array_field("ancestors", "public_url"),
        "files": Field(
            "zip_data MAP<STRING, ARRAY<STRUCT<url STRING>>>",
            _compact_or_null("flatten(array_compact(map_values(r.zip_data))).url"),
        ),
        # A string map preserves all of a section's fields in order, with nested values as compact JSON text.
        "sections": Field(
            "details_parts ARRAY<MAP<STRING, STRING>>", "array_compact(r.details_parts)"
        ),
    },
)

SEARCH_ENDPOINTS = (REPO_SEARCH, PATTERN_SEARCH, THING_SEARCH)
ENDPOINTS = (*SEARCH_ENDPOINTS, PATTERN_DETAIL, THING_DETAIL)


def merge_endpoint_columns(*projections: Endpoint) -> tuple[Endpoint, ...]:
    """Deduplicate the endpoints, taking the union of their requested columns, so that each body is parsed once."""
    columns = (
        [
            name
            for projection in projections
            if projection.name == endpoint.name
            for name in projection.fields
        ]
        for endpoint in ENDPOINTS
    )
    return tuple(
        endpoint.only(*names)
        for endpoint, names in zip(ENDPOINTS, columns, strict=True)
        if names
    )
