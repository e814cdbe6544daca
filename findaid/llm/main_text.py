"""Main text extraction from web pages by tag-path ratios (based on Wu et al., "Web News Extraction via Path Ratios").

An article's blocks share a few tag paths, which contain long, punctuated text. Text length and punctuation counts are
therefore aggregated per path, converted to ratios, smoothed over nearby paths, combined into one score and thresholded.
Selection is per path, so a one-word paragraph is kept along with the long paragraphs around it.

Markup hints give each path a prior that scales its ratios. Scores are compared relative to the best one, so a name
alone never removes text, and a misleading name on an element that wraps the whole article has no effect.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Set
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from findaid.llm.html_blocks import (
    ADVERT_NAMES,
    HEADINGS,
    LAYOUT_TAGS,
    PROSE_TAGS,
    Block,
    Page,
    TagPath,
    parse_page,
)
from findaid.llm.workers import map_text_batches

# Minimum score for a path to count as content, as a fraction of the best score.
THRESHOLD = 0.5
# Smoothing decay factors, applied when a ratio propagates into or out of a layout element, and into or out of an
# element that only wraps part of an `article`.
LAYOUT_DECAY, WRAPPER_DECAY = 0.3, 0.9
# Paths with a higher fraction of link text are treated as menus.
MAX_LINK_DENSITY = 0.6

# Priors for a name that identifies boilerplate (`page-footer`), and for a name that only contains a boilerplate
# keyword (`side-effects`), on a generic container and on a text section respectively.
NAMED_PRIOR = 0.01
MENTION_PRIOR = 0.3
SECTION_MENTION_PRIOR = 0.9
# Prior for a container of comments or notes after an article's last paragraph.
APPENDIX_PRIOR = 0.2
# Priors for paths outside the article: when one element contains both its headline and body, and when the page only
# has article tags.
OUTSIDE_HEADED_PRIOR, OUTSIDE_PRIOR = 1e-4, 0.02

# Tags that by definition contain no main text.
BOILERPLATE_TAGS = frozenset("nav aside footer dialog menu".split())
# Keywords in class names, ids and roles that indicate boilerplate.
BOILERPLATE_NAMES = ADVERT_NAMES | frozenset(
    """banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright foot footer hidden login masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies reply share side sidebar signup social sponsor sponsored subscribe topbar widget""".split()
)
# Prefixes of names that describe a state rather than the element itself, as in `has-sidebar`.
STATE_WORDS = frozenset("has with no".split())
ARTICLE_TAGS = frozenset({"article", "main"})

# Maximum length of a trailing comment list, as a multiple of the length of the preceding paragraphs.
_LONGEST_LIST = 4
_PUNCTUATION = re.compile("[.,;:!?…、。！，？،؟।]")


def with_main_text(
    pages: DataFrame,
    html_col: str = "html",
    output_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Extract the main text from `html_col` into `output_col`, replacing any existing column of that name.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. Each page is processed in full and independently, without a shuffle. Null or empty HTML, and pages
    containing only `BOILERPLATE_TAGS`, produce an empty string. Paths with tied scores are all kept.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(page.as_py() or "", threshold) for page in html_batch),
            pa.string(),
        )

    return pages.withColumn(
        output_col, map_text_batches(extract_batch, "STRING", html_col)
    )


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Extract the main text from a single HTML page."""
    page = parse_page(html)
    totals = _path_totals(page)
    headline, is_article_title = _find_headline(page)
    priors = _path_priors(page, totals, headline)
    ratios = {
        path: priors[path] * _ratios(path, *totals[path][:2])
        for path in totals
        if priors[path]
    }
    smoothed = _smooth_ratios(page.paths, ratios, priors)
    # Use the geometric mean so that the scale of each ratio doesn't matter.
    scores = {
        path: smoothed[path].prod() ** (1 / len(smoothed[path])) for path in ratios
    }
    min_score = threshold * max(scores.values(), default=0.0)
    selected = {
        path
        for path, score in scores.items()
        if score >= min_score and not _is_menu(*totals[path])
    }
    precedes_content = any(
        block is headline and following.path in selected
        for block, following in pairwise(page.blocks)
    )
    title = headline if is_article_title or precedes_content else None
    return "\n".join(
        block.text for block in page.blocks if block.path in selected or block is title
    )


def _path_totals(page: Page) -> dict[TagPath, list[float]]:
    """Return the non-link text length, non-link punctuation count and link text length for each path."""
    totals: dict[TagPath, list[float]] = defaultdict(lambda: [0.0, 0.0, 0.0])
    for block in page.blocks:
        sums = totals[block.path]
        sums[0] += len(block.text) * (1 - block.linked_share)
        sums[1] += len(_PUNCTUATION.findall(block.text)) * (1 - block.linked_share)
        sums[2] += len(block.text) * block.linked_share
    return totals


def _is_menu(length: float, punctuation: float, link_length: float) -> bool:
    return link_length > MAX_LINK_DENSITY * (length + link_length)


def _ratios(path: TagPath, length: float, punctuation: float) -> np.ndarray:
    """Return length and punctuation, in total and per container, since comments and teasers span many containers."""
    n_containers = (
        path.parent.elements if path.tag in PROSE_TAGS else path.elements**0.5
    )
    return np.array(
        [
            length,
            length / n_containers,
            punctuation + 1,
            (punctuation + 1) / n_containers,
        ]
    )


def _smooth_ratios(
    paths: list[TagPath],
    ratios: dict[TagPath, np.ndarray],
    priors: dict[TagPath, float],
) -> dict[TagPath, np.ndarray]:
    """Propagate ratios through the tree, decaying at each layout element, and keep the maximum for each path.

    Headings, lists and quotes inherit the ratios of sibling paragraphs, while adjacent containers don't. Propagating
    to a path with a lower prior scales the ratios down proportionally.
    """
    smoothed = {path: ratios.get(path, 0.0) for path in paths}
    decay, in_article = {}, {paths[0]: False}
    paths = [path for path in paths if priors[path]]
    for path in paths[1:]:
        in_article[path] = in_article[path.parent] or path.parent.tag == "article"
        is_wrapper = in_article[path] and path.tag in ("section", "div")
        decay[path] = (
            1.0
            if path.tag in PROSE_TAGS
            else WRAPPER_DECAY if is_wrapper else LAYOUT_DECAY
        )
    for path in reversed(paths[1:]):
        # A table inside an article is part of it, but an article inside a table cell doesn't extend to the next cell.
        up_factor = (LAYOUT_DECAY if path.tag == "td" else decay[path]) * min(
            1.0, priors[path.parent] / priors[path]
        )
        smoothed[path.parent] = np.maximum(
            smoothed[path.parent], up_factor * smoothed[path]
        )
    for path in paths[1:]:
        down_factor = decay[path] * min(1.0, priors[path] / priors[path.parent])
        smoothed[path] = np.maximum(smoothed[path], down_factor * smoothed[path.parent])
    return smoothed


def _find_headline(page: Page) -> tuple[Block | None, bool]:
    """Return the first `h1` outside boilerplate, and whether it is confirmed as the article title.

    A confirmed title takes precedence over earlier candidates.
    """
    in_article = _marked_subtrees(page, lambda path: path.tag in ARTICLE_TAGS)
    boilerplate = _marked_subtrees(
        page, lambda path: path.tag in BOILERPLATE_TAGS or path.hidden
    )
    in_header = _marked_subtrees(page, _is_header)
    fallback = None
    for block in page.blocks:
        if (
            block.path.tag != "h1"
            or _matching_names(block.path, {"hidden"})
            or block.path in boilerplate
        ):
            continue
        is_site_title = block.path not in in_article and (
            block.linked_share or block.path in in_header
        )
        if is_site_title:
            continue
        if block.path in in_article or page.title.startswith(block.text):
            return block, True
        fallback = fallback or block
    return fallback, False


def _marked_subtrees(page: Page, predicate: Callable[[TagPath], bool]) -> set[TagPath]:
    """Return the paths that match `predicate`, and all their descendants."""
    matched = set()
    for path in page.paths:
        if path.parent in matched or predicate(path):
            matched.add(path)
    return matched


def _is_header(path: TagPath) -> bool:
    words = {word for name in path.names for word in name}
    return (
        path.tag == "header"
        or "masthead" in words
        or {"header"} <= words <= {"header", "site", "banner"}
    )


def _matching_names(path: TagPath, keywords: Set[str]) -> list[tuple[str, ...]]:
    """Return the path's names that contain any of `keywords`, excluding names with a state prefix."""
    return [
        name
        for name in path.names
        if name[0] not in STATE_WORDS and not keywords.isdisjoint(name)
    ]


def _with_ancestors(paths: Iterable[TagPath | None]) -> dict[TagPath, None]:
    """Return an ordered set of the paths and their ancestors, walking from each path up to the root."""
    visited = {}
    for path in paths:
        while path and path not in visited:
            visited[path], path = None, path.parent
    return visited


def _path_priors(
    page: Page, totals: dict[TagPath, list[float]], headline: Block | None
) -> dict[TagPath, float]:
    """Compute a prior in [0, 1] for each path from markup hints. Hidden elements and `BOILERPLATE_TAGS` get 0."""
    headline_paths = _with_ancestors([headline.path] if headline else [])
    excluded = _marked_subtrees(
        page, lambda path: path.hidden or path.tag in BOILERPLATE_TAGS
    )
    lengths = _subtree_text_lengths(
        page, {path: totals[path][0] for path in totals if path not in excluded}
    )
    articles = [
        path
        for path in page.paths
        if path.tag in ARTICLE_TAGS and path.elements == 1 and lengths[path]
    ]
    headline_articles = [path for path in headline_paths if path.tag in ARTICLE_TAGS][
        :1
    ]
    in_article = _marked_subtrees(
        page, lambda path: path.tag in ARTICLE_TAGS or ("main",) in path.names
    )
    appendices = _find_appendices(page, lengths)

    def compute_name_priors(
        exempt_paths: Iterable[TagPath],
    ) -> dict[TagPath | None, float]:
        priors = {None: 1.0}
        for path in page.paths:
            prior = min(
                _own_prior(path, path in in_article),
                APPENDIX_PRIOR if path in appendices else 1.0,
            )
            priors[path] = (
                0.0
                if path in excluded
                else min(priors[path.parent], 1.0 if path in exempt_paths else prior)
            )
        return priors

    # Ignore the names on an article and its ancestors, since they describe the topic or the page as a whole.
    priors = compute_name_priors(headline_paths)
    best = max(
        articles, key=lambda path: priors[path.parent] * lengths[path], default=None
    )
    is_confident = best and not (
        headline_articles and lengths[headline_articles[0]] > 2 * lengths[best]
    )
    is_confident = is_confident and (
        priors[best.parent] > NAMED_PRIOR or 2 * lengths[best] > lengths[page.paths[0]]
    )
    wrappers = {
        path
        for path in page.paths
        if lengths[path] > 0.9 * lengths[page.paths[0]] and not (headline or articles)
    }
    priors = compute_name_priors(
        {*headline_paths, *_with_ancestors([best] if is_confident else []), *wrappers}
    )

    prose_paths = _with_ancestors(
        path
        for path in totals
        if priors[path] > NAMED_PRIOR and path.tag not in HEADINGS
    )
    roots = set(headline_articles) or {
        path for path in prose_paths if path.tag in ARTICLE_TAGS
    }
    outside_prior = (
        OUTSIDE_HEADED_PRIOR
        if headline_articles and headline_articles[0] in prose_paths
        else OUTSIDE_PRIOR
    )
    if not roots:
        roots, outside_prior = {
            next(
                (path for path in headline_paths if path in prose_paths), page.paths[0]
            )
        }, LAYOUT_DECAY
    content_paths = _marked_subtrees(page, roots.__contains__)
    return {
        path: priors[path] * (1.0 if path in content_paths else outside_prior)
        for path in page.paths
    }


def _own_prior(path: TagPath, in_article: bool) -> float:
    """Return the prior implied by an element's own tag and names.

    In a compound name, the last word identifies the element type and the others only qualify it.
    """
    matches = _matching_names(path, BOILERPLATE_NAMES)
    if path.tag == "form" or any(name[-1] in BOILERPLATE_NAMES for name in matches):
        return NAMED_PRIOR
    if not in_article and _is_header(path):
        return NAMED_PRIOR
    if not matches:
        return 1.0
    return SECTION_MENTION_PRIOR if in_article and _is_section(path) else MENTION_PRIOR


def _is_section(path: TagPath) -> bool:
    return path.tag == "section" or any(
        node.tag in HEADINGS for node in (path, *path.children.values())
    )


def _subtree_text_lengths(
    page: Page, lengths: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Return the total text length of each path's subtree, excluding headings."""
    subtree_lengths = {
        path: 0.0 if path.tag in HEADINGS else lengths.get(path, 0.0)
        for path in page.paths
    }
    for path in reversed(page.paths[1:]):
        subtree_lengths[path.parent] += subtree_lengths[path]
    return subtree_lengths


def _find_appendices(page: Page, lengths: dict[TagPath, float]) -> set[TagPath]:
    """Find named containers of plain comments or notes that start after their last sibling paragraph.

    Detection is language-independent. To avoid matching a final section or the body after a lead paragraph, a container
    must have no heading and be shorter than the paragraphs, unless it holds a list of repeated containers.
    """
    first_pos = {}
    last_pos = {block.path: position for position, block in enumerate(page.blocks)}
    for position, block in enumerate(page.blocks):
        path = block.path
        while path and path not in first_pos:
            first_pos[path], path = position, path.parent
    paragraphs = defaultdict(lambda: [0.0, 0])
    for path in filter(lambda path: path.tag == "p", last_pos):
        length, end = paragraphs[path.parent]
        paragraphs[path.parent] = [length + lengths[path], max(end, last_pos[path])]
    rich_content = _with_ancestors(
        path
        for path in page.paths
        if path.tag in ("pre", "table", "figure", "blockquote")
    )
    lists = _with_ancestors(
        path
        for path in first_pos
        if path.tag in LAYOUT_TAGS and path.elements > path.parent.elements
    )
    return {
        path
        for path in first_pos
        if path.tag == "div"
        and path.names
        and path not in rich_content
        and first_pos[path] > paragraphs[path.parent][1]
        if lengths[path]
        < paragraphs[path.parent][0]
        * (_LONGEST_LIST if path in lists else not _is_section(path))
    }
