"""Test article extraction across HTML layouts. All pages are synthetic."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, connect
from tests.llm.corpora import generate_text, table
from wardline.llm.main_text import (
    extract_main_text,
    find_dense_regions,
    extract_page_text,
    window_sums,
)
from wardline.llm.queries import page_articles

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 60)
ASIDE = generate_text(3, 12)
RANT = generate_text(4, 200)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}<p>Short.</p><p>{SECOND}</p><p>End.</p>"
ARTICLE_TEXT = f"Title\n{FIRST}\nShort.\n{SECOND}\nEnd."
MENU_HTML = "<ul>" + f"<li><a href='/x'>{ASIDE}</a>" * 8 + "</ul>"
LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{ASIDE}</footer>",
    "unnamed boxes": f"<div>{MENU_HTML}</div><div>{ASIDE}</div><div>{ARTICLE_HTML}</div><div><p>{ASIDE}</div><div>{ASIDE}</div>",
    "named boxes": f"<div id=cookieBar>{RANT}</div><div>{ARTICLE_HTML}</div><div class='user-comments'>{RANT}</div>",
    "unnamed comments": f"<div>{ARTICLE_HTML}</div><div>"
    + f"<div><p>Someone</p><p>{FIRST[:300]}</p></div>" * 9,
    "nested comments": f"<article>{ARTICLE_HTML}<article><p>Someone</p><p>{ASIDE}</p></article></article>",
    "wrapped paragraphs": "<div>"
    + "".join(f"<div><p>{line}</p></div>" for line in ARTICLE_TEXT.splitlines()),
    "sections": "<div><section>"
    + ARTICLE_HTML.replace("<p>End", "</section><section><p>End")
    + f"</div><div>{ASIDE}",
    "inset": "<div>"
    + ARTICLE_HTML.replace("<p>End", f"<div><p>{ASIDE}<p>Read on</div><p>End"),
    "line breaks": f"<div>{ASIDE}</div><div>{'<br><br>'.join(ARTICLE_TEXT.splitlines())}</div><div>{ASIDE}</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{ASIDE}</table>",
    "inside a form": f"<form><div>{ASIDE}</div><div>{ARTICLE_HTML}</div></form>",
    "beside a form": f"<div>{ARTICLE_HTML}<form><label>{RANT}</label><textarea>a <p>b</textarea></form></div>",
    "misleading wrappers": f"<body class=sidebar><div class=sidebar-wrap><main><div class=has-ads>{ARTICLE_HTML}</div></main>",
    "teasers": f"<article>{ARTICLE_HTML}</article><article><p>{ASIDE}</article><aside><article>{RANT}</article></aside>",
    "interrupted": "<article>"
    + ARTICLE_HTML.replace(
        "<p>End", f"<div class=ad>{ASIDE}</div>{MENU_HTML}<p hidden>x<p>End"
    ),
    "own header": f"<article><header><h1>Title</h1><p>By someone</header><div>{ARTICLE_HTML[14:]}</div></article>",
    "headline apart": f"<div>{ASIDE}</div><div><h1>Title</h1><div>{ARTICLE_HTML[14:]}</div></div>",
    "code": f"<title>T</title><style>p{{}}</style><SCRIPT>a='</p><!--'</SCRIPT ><!-- <p>{FIRST} --><svg/>{ARTICLE_HTML}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_regardless_of_html_formatting(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE_TEXT
    assert (
        extract_page_text(LAYOUTS[layout].replace("><", ">\n\n\n\n  <")) == ARTICLE_TEXT
    )


def test_finds_dense_region_boundaries_from_window_sums():
    sums = window_sums([9, 0, 0, 5, 60, 0, 70, 0, 0, 8], 2)
    assert sums == [9, 0, 5, 65, 60, 70, 70, 0, 8, 8]
    assert list(find_dense_regions(sums, 50)) == [(2, 7)]


def test_normalizes_html_entities_inline_markup_and_whitespace():
    page = "<p title='a>b'> un<b>bro</b>ken \n &lt;p&gt;&nbsp;&amp;amp; &#233;&#xE9; 1 < 2 <a href=x>link</a><br>next"
    assert extract_page_text(page) == "unbroken <p> &amp; éé 1 < 2 link\nnext"


@pytest.mark.parametrize(
    "piece",
    ["<a ", "<div>", "<!--", "<p><b>x", "<a b='", "</i>", "&#9", "<script ", "9"],
)
def test_parses_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    extract_page_text("&#" + piece * 30_000)
    assert time.process_time() - start_time < 10


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/='\" &#;!-x\n",
                "<p",
                "</p>",
                "<a",
                "<li>",
                "<main",
                "<article",
                "script",
            ]
        )
    )
)
def test_returns_trimmed_lines_for_arbitrary_markup(fragments):
    assert all(
        line and line == " ".join(line.split())
        for line in extract_page_text("".join(fragments)).splitlines()
    )


def test_extract_main_text_handles_edge_cases_and_empty_input(spark):
    long_text = generate_text(5, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{ASIDE}</nav>"),
        (4, ARTICLE_HTML),
        (4, ARTICLE_HTML),
        (None, long_text),
    ]
    pages = table(
        spark,
        [(*row, "old") for row in rows],
        "page_id BIGINT, html STRING, text STRING",
    )
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (4, ARTICLE_TEXT),
        (4, ARTICLE_TEXT),
        (None, long_text),
    ]
    assert_same_rows(
        extract_main_text(pages).select("page_id", "text").collect(), expected
    )
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_page_articles_match_article_element_text(spark, medium_tables):
    expected = []
    for page_id, url, page in (
        connect(medium_tables).sql("SELECT page_id, url, html FROM pages").fetchall()
    ):
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_articles(spark, medium_tables).collect(), expected)
