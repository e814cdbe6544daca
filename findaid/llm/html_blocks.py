"""Parse a web page into blocks of visible text, each with its tag path."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that structure body text, as opposed to page layout.
PROSE_TAGS = HEADINGS | frozenset(
    "p ul ol li dl dt dd blockquote pre table caption thead tbody tfoot tr td th figure figcaption hgroup".split()
)
LAYOUT_TAGS = frozenset(
    "div section article main header footer nav aside form fieldset address details summary dialog menu center".split()
)
# Elements whose content is never rendered as page text.
IGNORED_TAGS = frozenset(
    "script style title noscript template svg iframe object canvas audio video select textarea button".split()
)
LINE_BREAK_TAGS = frozenset({"br", "hr"})
# Inline elements, which are skipped if they are hidden or their class contains a token from ADVERT_NAMES.
INLINE_TAGS = frozenset("span a ins small label b i em strong sup sub".split())
ADVERT_NAMES = frozenset("ad ads advert adverts advertisement".split())

# For elements with optional end tags: start tag -> (open tags it implicitly closes, tags that bound the search scope).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PLACES = 5
_NUMBERS = re.compile(r"\d{2,}")
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
# Eight significant digits already exceed the maximum code point, so further digits can safely be dropped.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class TagPath:
    """A path from the root, shared by all elements that are reached through the same tags and names.

    `names` holds the last element's tokenized classes, id, role and itemprop. Table rows, cells and unnamed top-level
    layout elements are also distinguished by sibling index, because legacy pages do not name them.
    """

    parent: "TagPath | None"
    tag: str
    names: tuple[tuple[str, ...], ...] = ()
    hidden: bool = False
    depth: int = 0
    children: dict[tuple, "TagPath"] = field(default_factory=dict)
    elements: int = 0
    children_so_far: int = 0


@dataclass(frozen=True)
class Block:
    """The text between two block boundaries, with whitespace collapsed."""

    path: TagPath
    text: str
    linked_share: float


@dataclass(frozen=True)
class Page:
    """A parsed page: its title, its blocks in document order, and all tag paths with parents before children."""

    title: str
    blocks: list[Block]
    paths: list[TagPath]


def parse_page(html: str) -> Page:
    """Parse HTML leniently, like a browser, tolerating missing or unmatched end tags and a truncated final tag."""
    if truncated_tag := _MARKUP_START.search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    parser = _BlockParser()
    # HTMLParser raises on references with thousands of digits, and on `<![...`, which browsers treat as a comment.
    parser.feed(_LONG_REFERENCE.sub(r"&#\1", html).replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return Page(" ".join("".join(parser.title).split()), parser.blocks, parser.paths)


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.title: list[str] = []
        self.blocks: list[Block] = []
        self.paths = [TagPath(None, "body", elements=1)]
        self._open = self.paths[0]
        self._open_depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._linked = 0
        self._in_link = False
        # The element currently being skipped, if any, and the counts of open tags in its subtree.
        self._unseen_tag = ""
        self._unseen_tags: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen_tag:
            self._unseen_tags[tag] += 1
        elif tag in IGNORED_TAGS or (
            tag in INLINE_TAGS and attrs and _is_hidden_or_advert(dict(attrs))
        ):
            self._unseen_tag, self._unseen_tags = tag, Counter([tag])
        elif tag in PROSE_TAGS or tag in LAYOUT_TAGS:
            self.end_block()
            self._end_implied_by(tag)
            self._enter(tag, dict(attrs))
        elif tag in LINE_BREAK_TAGS:
            self.end_block()
        elif tag == "a":
            href = dict(attrs).get("href")
            self._in_link = href is not None and not (
                href.startswith("#") and self._open.tag in HEADINGS
            )

    def handle_endtag(self, tag: str) -> None:
        if self._unseen_tag:
            self._end_unseen(tag)
        elif tag in HEADINGS and self._open.tag in HEADINGS:
            self._leave(self._open.tag)
        elif self._open_depths.get(tag):
            self._leave(tag)
        elif tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if not self._unseen_tag:
            self._parts.append(data)
            self._linked += len(data.strip()) * self._in_link
        elif self._unseen_tag == "title":
            self.title.append(data)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(self._open, text, min(1.0, self._linked / len(text)))
            )
        self._parts, self._linked = [], 0

    def _end_unseen(self, tag: str) -> None:
        """Close a skipped element at its own end tag or, if that is missing, at the end of an enclosing block."""
        if self._unseen_tags[tag]:
            self._unseen_tags[tag] -= 1
            if not self._unseen_tags[self._unseen_tag]:
                self._unseen_tag = ""
        elif self._open_depths.get(tag):
            self._unseen_tag = ""
            self._leave(tag)

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        label = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        label = _NUMBERS.sub("", label)
        hidden = _is_hidden(attributes)
        use_position = tag in ("tr", "td") or (
            tag in LAYOUT_TAGS and not self._open.parent and not label.strip()
        )
        child_key = (
            tag,
            label,
            hidden,
            use_position and min(self._open.children_so_far, _PLACES),
        )
        if child_key not in self._open.children:
            names = tuple(filter(None, map(_split_name, label.split())))
            self.paths.append(
                TagPath(self._open, tag, names, hidden, self._open.depth + 1)
            )
            self._open.children[child_key] = self.paths[-1]
        self._open.children_so_far += 1
        self._open = self._open.children[child_key]
        self._open.elements, self._open.children_so_far = self._open.elements + 1, 0
        self._open_depths[tag].append(self._open.depth)

    def _leave(self, tag: str) -> None:
        self.end_block()
        self._in_link = False
        while True:
            closed_tag, self._open = self._open.tag, self._open.parent
            self._open_depths[closed_tag].pop()
            if closed_tag == tag:
                return

    def _end_implied_by(self, tag: str) -> None:
        if self._open.tag == "p":
            self._leave("p")
        tags_to_close, scope = _IMPLIED_END_TAGS.get(tag, ((), ()))
        ancestors = [
            (depths[-1], name)
            for name in (*tags_to_close, *scope)
            if (depths := self._open_depths[name])
        ]
        if ancestors and (innermost := max(ancestors)[1]) in tags_to_close:
            self._leave(innermost)


def _split_name(label: str) -> tuple[str, ...]:
    return tuple(word.lower() for word in _NAME_WORDS.findall(label))


def _is_hidden_or_advert(attributes: dict[str, str | None]) -> bool:
    return _is_hidden(attributes) or not ADVERT_NAMES.isdisjoint(
        _split_name(attributes.get("class") or "")
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return hidden or bool(_HIDING_STYLE.search(attributes.get("style") or ""))
