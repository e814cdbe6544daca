"""Generate small input tables of edge cases. All data is synthetic, including the corrupted bodies and tokens.

Values have low cardinality so that duplicate keys and ties are common, and cursor and remix chains branch and cycle.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from functools import partial

PROVIDERS = ["repos", "patterns", "things"]
START = datetime(2026, 3, 1, 22, tzinfo=UTC)
DAYS = [date(2026, 2, day) for day in (20, 21, 25)]
WORDS = """hat Hats bottle bottles BOTTLE, grip grips easy_grip 3D-printed (v2.1) 50% café café naïve Größe the and
    it's tray adjustable wheelchair cup cups lid a b x y 手すり a😀b ab😀c back\\slash "quoted" relational sky""".split(
    " "
)
TAGS = ["Grip", "grip", "grip ", "easy-grip", "Übung", "点字", "😀", "Ａ", "", None]
URLS = [f"https://code.example/team/item-{number}" for number in range(25)]
URLS += [
    "https://u@A.b:80/x y",
    "//bare.example",
    "no-scheme/x",
    "https://a.b/x/",
    "git+ssh://h?q",
    "",
    None,
]
CURSORS = [None, "a", "b", "c", "d", "e", "f", "g"]
BROKEN_BODIES = [
    None,
    "",
    "null",
    "[]",
    '[{"id": 1}]',
    "<html>",
    '{"id": 1',
    '{"id": 1} x',
    "{}{}",
    "{'id': 1}",
    "7",
]
EMPTY_BODIES = [
    "{}",
    ' {"error": "try later"}\n',
    '{"data": {"search": null}, "hits": null, "patterns": null}',
]
THING_PAGE_URL = "https://api.things.example/search/{}?per_page=30&page={}&type=thing"


class EdgeCaseTableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def all(self) -> dict[str, list[dict]]:
        return {
            "responses": self.responses(),
            "crawl_facets": [
                self.facet(provider, index)
                for provider in PROVIDERS
                for index in range(1, 5)
            ],
            "listings": self.numbered("row_id", self.listing, 70),
            "repo_snapshots": self.numbered("row_id", self.repo_snapshot, 70),
            "pattern_snapshots": self.numbered("row_id", self.pattern_snapshot, 40),
            "thing_snapshots": self.numbered("row_id", self.thing_snapshot, 50),
            "listing_labels": self.numbered("label_id", self.label, 30),
            "keyword_queries": self.numbered(
                "query_id", lambda: {"query_text": self.query()}, 25
            ),
            "search_clauses": self.numbered("clause_id", self.clause, 50),
            "stop_words": [{"word": word} for word in ("the", "and", "a", "it's")],
            "documents": self.numbered("doc_id", self.document, 25),
        }

    def pick(self, *choices):
        return self.random.choice(choices)

    def maybe(self, value):
        return value if self.random.random() > 0.12 else None

    def some(self, factory, max_size=4):
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.random.randint(0, max_size))]
        )

    def number(self, max_value=9):
        return self.maybe(self.random.randint(0, max_value))

    def text(self, max_words=8):
        return self.maybe(
            " ".join(self.random.choices(WORDS, k=self.random.randint(0, max_words)))
        )

    def query(self):
        return self.pick(
            self.text(1),
            self.text(3),
            self.text(3),
            "botle hatt cap zzzzzz",
            "hat'); --",
        )

    def tags(self, *fields):
        return self.some(
            lambda: {field: self.pick(*TAGS) for field in fields} or self.pick(*TAGS)
        )

    def numbered(self, id_column, row_factory, count):
        return [
            {id_column: row_id, **row_factory()}
            for row_id in self.random.sample(range(-50, 2**40, 2**31), count)
        ]

    def responses(self):
        factories = [
            self.repo_search,
            self.pattern_search,
            self.pattern_detail,
            self.thing_search,
            self.thing_detail,
        ]
        rows = []
        for index in range(220):
            row = {
                "facet": None,
                "after_cursor": None,
                **self.pick(*factories, self.thing_detail)(),
            }
            body = json.dumps(row["body"], ensure_ascii=self.pick(True, False))
            delay = timedelta(
                minutes=30 * (index // 25), microseconds=self.pick(0, 0, 0, 1, -1)
            )
            row |= {
                "seq": 5_000_000_000 + 7 * index,
                "url": row["request_key"] + self.pick("", "?access_token=REDACTED"),
                "status_code": self.pick(*[200] * 20, 203, 429, 500, None),
                "fetched_at": START
                + delay
                - timedelta(hours=self.pick(*[0] * 12, 1, 2, 30)),
                "body": self.pick(
                    *[body] * 10, self.pick(*BROKEN_BODIES), self.pick(*EMPTY_BODIES)
                ),
            }
            rows += [row] * self.pick(1, 1, 1, 1, 2, 3)
        self.random.shuffle(rows)
        return rows

    def repo_search(self):
        facet = f"repos {self.pick(0, 1, 2, 3)}"
        cursor = self.pick(None, *CURSORS)
        search = {
            "repositoryCount": self.number(),
            "pageInfo": {
                "hasNextPage": self.pick(*[True] * 6, False, None),
                "endCursor": self.pick(*CURSORS),
            },
            "edges": self.some(lambda: {"node": self.maybe(self.repository())}),
        }
        return {
            "provider": "repos",
            "kind": "search",
            "request_key": f"{facet}-{cursor}{self.pick('', '', '', ' again')}",
            "facet": self.maybe(facet),
            "after_cursor": cursor,
            "body": {"data": {"search": search}},
        }

    def repository(self):
        return {
            "id": self.maybe(f"R_{self.number()}"),
            "url": self.pick(*URLS),
            "description": self.text(),
            "updatedAt": self.pick(
                "2026-01-02T03:04:05Z", "2026-01-02T03:04:05.123456+02:00", None
            ),
            "stargazerCount": self.number(2**40),
            "forkCount": self.number(),
            "issues": self.maybe({"totalCount": self.number()}),
            "pullRequests": self.maybe({"totalCount": self.number()}),
            "licenseInfo": self.maybe({"name": self.pick("Open", "", None)}),
            "languages": self.maybe({"nodes": self.tags("name")}),
            "fundingLinks": self.tags("platform", "url"),
            "object": self.maybe({"text": self.text()}),
            "repositoryTopics": {"edges": self.some(self.topic_edge)},
        }

    def topic_edge(self):
        return {"node": self.maybe({"topic": {"name": self.pick(*TAGS)}})}

    def pattern(self):
        return {
            "id": self.number(25),
            "permalink": self.maybe(f"p-{self.number(25)}"),
            "name": self.text(2),
        }

    def pattern_search(self):
        facet = f"patterns {self.pick(0, 1, 2, 3)}"
        page = self.pick(1, 1, 2, 3, None)
        paginator = {
            "page": page,
            "page_count": self.number(5),
            "results": self.number(),
        }
        return {
            "provider": "patterns",
            "kind": "search",
            "request_key": f"https://api.patterns.example/{facet}"
            + ("" if page == 1 else f"&page={page}"),
            "facet": self.maybe(facet),
            "body": {
                "paginator": self.maybe(paginator),
                "patterns": self.some(self.pattern, 8),
            },
        }

    def pattern_detail(self):
        def make_detail():
            array_fields = {
                "pattern_categories": self.tags("name"),
                "pattern_attributes": self.tags("permalink"),
            }
            return {
                **self.pattern(),
                **array_fields,
                "notes": self.text(),
                "Price": self.pick(1.5, "1.5", 2, True, [], {}),
            }

        return {
            "provider": "patterns",
            "kind": "detail",
            "request_key": f"https://api.patterns.example/patterns {self.random.randint(3, 12)}",
            "body": {
                "patterns": {key: self.maybe(make_detail()) for key in ("9", "10", "1")}
            },
        }

    def thing(self):
        return {
            "id": self.number(12),
            "url": self.maybe(
                f"https://api.things.example/{self.number(20)}{self.pick('', '', '?page=2')}"
            ),
            "public_url": self.pick(*URLS[14:]),
            "name": self.text(2),
            "tags": self.tags("name", "tag"),
        }

    def thing_search(self):
        facet = f"things {self.pick(0, 1, 2, 3)}"
        hits = self.some(lambda: {**self.thing(), "like_count": self.number()}, 8)
        return {
            "provider": "things",
            "kind": "search",
            "request_key": THING_PAGE_URL.format(facet, self.pick(1, 2, 3)),
            "facet": self.maybe(facet),
            "body": {"total": self.pick(None, -31, 0, 59, 60, 150), "hits": hits},
        }

    def thing_detail(self):
        def make_section():
            nested = self.pick([{"walls": 2, "b": "é/"}], True, 3, {}, None)
            fields = [
                ("type", "tips"),
                ("name", self.text(1)),
                ("text", self.text()),
                ("data", nested),
            ]
            return dict(self.random.sample(fields, self.random.randint(0, 4)))

        body = {
            **self.thing(),
            "description": self.text(),
            "license": self.pick("Open", None),
            "ancestors": self.some(lambda: {"public_url": self.pick(*URLS[10:])}, 3),
            "zip_data": self.maybe(
                {group: self.tags("url") for group in ("sources", "images", "files")}
            ),
            "details_parts": self.some(make_section),
        }
        key = f"https://api.things.example/{self.number(24)}"
        return {
            "provider": "things",
            "kind": "detail",
            "request_key": key,
            "body": body,
        }

    def facet(self, provider, index):
        pick_value = partial(self.pick, "a b", "*~-_.", "é&=+%7E", "😀", "", None)
        return {
            "facet": f"{provider} {index}",
            "provider": provider,
            "base_url": f"https://api.{provider}.example/search/{provider} {index}",
            "params": self.some(lambda: {"name": pick_value(), "value": pick_value()}),
            "max_pages": self.pick(None, None, None, 0, 2, 9),
        }

    def listing(self):
        return {
            "provider": self.pick("repos", "repos", "things"),
            "url": self.pick(*URLS),
            "name": self.pick("n", "n", "n", "", None),
            "description": self.pick("hat", self.text(), self.text(30)),
            "stargazer_count": self.pick(2**40, None),
            "fork_count": None,
            "license": self.pick("Open", "Open", "open", "(none)", "", None),
            "tags": self.pick(None, self.tags(), self.tags()),
        }

    def repo_snapshot(self):
        return {
            "snapshot_date": self.pick(*DAYS),
            "url": self.pick(*URLS[14:]),
            "description": self.pick(*["hat grip"] * 6, "", None),
            "readme": self.pick(
                *["The hats and cups"] * 5, self.text(), self.text(), "", None
            ),
            "stargazer_count": self.number(),
            "topics": self.pick(*[["a", None]] * 8, [None, "a"], [], None),
        }

    def pattern_snapshot(self):
        return {
            "snapshot_date": self.pick(*DAYS[:2], date(2026, 2, 23)),
            "pattern_id": self.number(),
            "permalink": self.pick("p", "p", "p", "q", None),
            "name": self.pick("n", "n", "n", "", None),
            "notes": self.pick("hat", "hat", self.text()),
            "pattern_categories": self.pick(
                None, [], [None], [{"name": None}], *[[{"name": "Hat"}]] * 4
            ),
            "pattern_attributes": self.pick(None, None, self.tags("permalink")),
        }

    def thing_snapshot(self):
        numeric_fields = {"thing_id": self.number(), "like_count": self.number()}
        return {
            "snapshot_date": self.pick(*DAYS),
            "public_url": self.pick(*URLS[20:]),
            "tags": self.tags(),
            **numeric_fields,
        }

    def label(self):
        is_assistive = self.pick(True, False, None)
        return {
            "url": self.pick(*URLS[:-1]),
            "is_assistive": is_assistive,
            "holdout": self.pick(True, False, False),
        }

    def clause(self):
        literal_terms = [
            "hat",
            "Bottles",
            "botle",
            "grip",
            "cup",
            "the",
            "a😁b",
            "x",
            "unknown",
            "",
            None,
        ]
        wildcard_terms = [
            "*",
            "bot*",
            "*p",
            "*r*p*",
            "e*_*",
            "5%*",
            "v2.*",
            "v?.*",
            "a**",
            "*😀*",
            "*\\*",
            "h*t*t",
        ]
        return {
            "search_id": self.random.randint(1, 30),
            "term": self.pick(*literal_terms, *literal_terms, *wildcard_terms),
            "presence": self.pick(
                "optional", "required", "prohibited", "Required", None
            ),
            "boost": self.pick(1.0, 2.5, 0.0, -1.0, None),
            "edits": self.pick(0, 0, 1, 2, 5, -1, None),
        }

    def document(self):
        words = self.random.choices(
            ["anea", "ÁNEA", "thble", "erwhßanea", "the", "other"],
            k=self.random.randint(0, 6),
        )
        return {"text": self.maybe(" ".join(words))}
