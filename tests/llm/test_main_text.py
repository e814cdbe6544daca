"""Test main text extraction from HTML. All pages defined here are synthetic."""

import html
import re
import sys

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from findaid.llm import jobs
from findaid.llm.main_text import main_text, with_main_text
from tests.llm.corpus import make_dataframe, with_conflicting_columns, write_corpus
from tests.support import physical_plan, rows

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town was cut off. Boats, carts and ladders were lent out."
SECOND_PARAGRAPH = "Nobody was hurt; the mill, however, lost its wheel. Repairs will take until spring, the miller says."
BODY = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><h2>Damage</h2><p>Yes.</p><ul><li>a wheel<li>two sheds</ul><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = (
    f"Flood\n{FIRST_PARAGRAPH}\nDamage\nYes.\na wheel\ntwo sheds\n{SECOND_PARAGRAPH}"
)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}, with more.</a>' for n in range(30))
    + "</ul>"
)
USER_COMMENT = "I was there, and it was much worse than this says. Really, they should have built the dam years ago!"


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>The Paper</h1></header><nav>{MENU}</nav><article>{BODY}</article><footer>{USER_COMMENT}</footer>",
        f'<main><article>{BODY}<section id="comments">{f"<article><p>{USER_COMMENT}</article>" * 20}</section></article>',
        f'<div class="with-sidebar"><article>{BODY}</article><aside><p>{USER_COMMENT * 9}</p></aside></div>',
        f'<title>Flood | Paper</title><form><div class="cookieNotice"><p>{USER_COMMENT}</div><div class="c">{BODY}</form>',
        f'<article>{BODY}<div class="ad-slot">{USER_COMMENT}</div><form><p>{USER_COMMENT}<button>Go</button></form></article>',
        f'<article>{BODY}<p hidden>{USER_COMMENT}<div style="display: none"><p>{USER_COMMENT}</div></article>',
        f'<table><tr><td class="left">{MENU}<td class="right"><div>{BODY}</div></table>',
        f"<table><tr><td>The Paper, since 1901.<tr><td>{MENU}<td>{BODY}<td>Sale, today.<tr><td><p>Imprint.</table>",
        f"<div><p>Welcome, reader.</div><div>{BODY}</div><div><p>All rights reserved.</div>",
    ],
)
def test_removes_boilerplate_identified_by_markup(page):
    assert main_text(page) == ARTICLE


def test_ratios_identify_article_without_semantic_markup():
    comments = (
        f'<div class="x6"><div class="x7">Reader</div><p>{USER_COMMENT}</p></div>' * 4
    )
    page = f"""<div class="x1">{MENU}</div><div class="x2">Buy one, get two.</div><div class="x3">{BODY}</div>
        <div class="x4">{comments}</div><div class="x5"><p>All rights reserved.</p></div>"""
    assert main_text(page.replace(comments, comments[: len(comments) // 2])) == ARTICLE
    assert main_text(f"<title>Flood</title>{page}") == ARTICLE


@pytest.mark.parametrize("order", [(0, 1, 2, 3, 4), (4, 1, 2, 0, 3), (2, 3, 0, 1, 4)])
def test_threshold_filters_blocks_with_obfuscated_class_names(order):
    comments = (
        f'<div class="qz"><div class="vk">Reader</div><p>{USER_COMMENT[:40]}</p></div>'
        * 3
    )
    parts = [
        MENU,
        "Buy one, get two.",
        BODY.replace("h1", "h3"),
        comments,
        "<p>All rights reserved.</p>",
    ]
    page = "".join(f'<div class="{"wjxfm"[i] * 3}">{parts[i]}</div>' for i in order)
    assert main_text(page) == ARTICLE
    assert {"Buy one, get two.", "Reader", "All rights reserved."} < set(
        main_text(page, threshold=0).split("\n")
    )


@pytest.mark.parametrize(
    "page",
    [
        '<article class="post tag-cookies">{}</article>',
        '<div class="content-sidebar-wrap"><article>{}</article><div class="sidebar"><p>Also, read on.</div></div>',
        '<div class="content-sidebar-wrap"><div class="entry">{}</div></div>',
        '<div class="layout-sidebar"><main>{}</main></div>',
        "<form><article>{}</article></form>",
        "<form><div>{}</div></form>",
    ],
)
def test_keeps_article_despite_boilerplate_markers_on_it_or_its_ancestors(page):
    assert (
        main_text(f"<div>Welcome.</div>{page.format(BODY.replace('h1', 'h2'))}")
        == ARTICLE
    )
    title, body = BODY.split("</h1>")
    if "<article" in page:
        assert main_text(f"{title}</h1>{page.format(body)}") == ARTICLE


@pytest.mark.parametrize(
    "start",
    ['section id="side-effects"', 'section id="related-work"', 'div id="social-costs"'],
)
def test_keeps_intro_text_and_sections_with_boilerplate_keyword_in_id(start):
    section = f"<{start}><h2>More</h2><p>Few.</p></{start.split()[0]}>"
    page = f'<article><div class="intro">In short.</div>{BODY}{section}</article>'
    assert main_text(page) == f"In short.\n{ARTICLE}\nMore\nFew."


@pytest.mark.parametrize(
    "name", ["advert no-print", "comments has-replies", "layout-sidebar", "kommentare"]
)
@pytest.mark.parametrize(
    "inside",
    [
        USER_COMMENT,
        f"<p>{USER_COMMENT}",
        f"<h3>Meinungen</h3>{f'<div><p>{USER_COMMENT}</div>' * 5}",
    ],
)
def test_removes_boilerplate_at_end_of_article(name, inside):
    assert (
        main_text(f'<article>{BODY}<div class="{name}">{inside}</div></article>')
        == ARTICLE
    )


def test_extracts_article_blocks_from_sample_pages(sample_root):
    for page in pq.read_table(sample_root / "sf0.01" / "pages.parquet")[
        "html"
    ].to_pylist():
        blocks = re.split(
            "<(?:br|/?p|/?h1)>",
            page.partition("<article>")[2].partition("</article>")[0],
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        assert (
            main_text(page)
            == "\n".join(filter(None, texts))
            != main_text(page, threshold=0)
        )


def test_keeps_article_headings_lead_body_and_tables():
    table = "<table><tr><th>Year<th>Level<tr><td>1901<td>4 m</table>"
    page = f"""<article><header><h1><a href="/flood">Flood</a></h1><div class="by">Staff</div></header>
        <div class="lead"><p>In short.</div>
        <div class="body"><h2><a href="#d">Damage</a></h2><p>{SECOND_PARAGRAPH * 9}{table}</div>"""
    assert (
        main_text(page)
        == f"Flood\nIn short.\nDamage\n{SECOND_PARAGRAPH * 9}\nYear\nLevel\n1901\n4 m"
    )


def test_prefers_short_article_over_longer_surrounding_text():
    assert (
        main_text(
            f'<div class="k">{USER_COMMENT * 30}</div><article><h1>Hi</h1><p>Ok</article>'
        )
        == "Hi\nOk"
    )


def test_handles_entities_whitespace_and_malformed_markup():
    page = """<script>var end = "</p><p>no";</script><style>p{}</style><!-- <p>no --><![odd]><article>
        <p><b>A &amp;amp; B &lt;i&gt;&#233;&#x1F600;,
        \t un<i>brok</i>en&nbsp; <a href=x>link</a>.<br><p>Next</span></div>."""
    assert main_text(page) == "A &amp; B <i>é😀, unbroken link.\nNext."


def test_decodes_numeric_character_references_of_any_length():
    zeros, nines = "0" * 5_000, "9" * 5_000
    page = f'<p title="&#{nines};">&#{zeros}65; &#{nines}; &#{zeros}; &#{zeros}128512.'
    assert main_text(page) == "A \ufffd \ufffd 😀."


@pytest.mark.parametrize(
    "rest",
    ['<a href="/nex', "</art", "<!-- no", "<a " * 50_000],
    ids=lambda rest: rest[:5],
)
def test_drops_incomplete_tag_from_truncated_page(rest):
    assert main_text(f"<p>{FIRST_PARAGRAPH} 1 < 2 {rest}") == f"{FIRST_PARAGRAPH} 1 < 2"


def test_removes_inline_ads_and_hidden_elements():
    page = """<article><p>Up <span class="inline-ad">Buy <span>now</span>!</span>the<i aria-hidden="true">*</i> hill.
        <pre><span class="comment"># to do</span></pre></article>"""
    assert main_text(page) == "Up the hill.\n# to do"


@pytest.mark.parametrize(
    "unclosed", ["<span hidden>no", "<button><div>no</div>no", "<svg><g>no"]
)
def test_unclosed_skipped_element_ends_with_parent_block(unclosed):
    assert (
        main_text(
            f"<article><div><p>{FIRST_PARAGRAPH}{unclosed}</p><p>{SECOND_PARAGRAPH}</div></article>"
        )
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert main_text(f"<p>{FIRST_PARAGRAPH}" * 20_000) == "\n".join(
        [FIRST_PARAGRAPH] * 20_000
    )
    assert main_text("<div>" * 5_000 + FIRST_PARAGRAPH) == FIRST_PARAGRAPH


def count_executed_lines(page):
    line_count, previous_trace = 0, sys.gettrace()

    def count_event(*_):
        nonlocal line_count
        line_count += 1
        return count_event

    sys.settrace(count_event)
    try:
        main_text(page)
    finally:
        sys.settrace(previous_trace)
    return line_count


@pytest.mark.parametrize(
    ("start", "opened", "inside"),
    [
        ("", "<h1>x", ""),
        ("<nav>", "<div>", "<h1>x</h1>"),
        ("<li><ul>", "<div>", "<li></li>"),
    ],
)
def test_extraction_scales_linearly_with_unclosed_elements(start, opened, inside):
    small_cost, large_cost = (
        count_executed_lines(start + opened * depth + inside * depth)
        for depth in (200, 800)
    )
    assert large_cost < 5 * small_cost


TAGS = [
    f"<{slash}{tag}>" for slash in ("", "/") for tag in "p li td h1 a svg body".split()
]


@given(st.lists(st.sampled_from([*"<>&\"' /!-[a.", *TAGS])))
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


def test_job_returns_one_row_per_page(spark, tmp_path):
    pages = [
        (1, "u", "<p>😀."),
        (1, "u", "<p>😀."),
        (2, None, None),
        (None, "v", ""),
        (4, "w", f"<nav>{MENU}"),
    ]
    result_df = jobs.page_main_texts(spark, write_corpus(tmp_path, pages=pages))
    assert rows(result_df) == [
        (None, "v", "", 0),
        (1, "u", "😀.", 2),
        (1, "u", "😀.", 2),
        (2, None, "", 0),
        (4, "w", "", 0),
    ]
    assert rows(jobs.page_main_texts(spark, write_corpus(tmp_path, pages=[]))) == []


def test_with_main_text_overwrites_existing_column_without_shuffle(spark):
    pages_df = with_conflicting_columns(
        make_dataframe(spark, [("<p>a",)], "html STRING"), "text n_chars"
    )
    assert rows(with_main_text(pages_df)) == [("<p>a", "a", "mine")]
    assert "Exchange" not in physical_plan(
        with_main_text(spark.sql("SELECT '' AS html"))
    )
