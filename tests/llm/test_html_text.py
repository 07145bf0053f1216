"""Main text of made-up pages, and of the pages table, whose articles are marked as such."""

from __future__ import annotations

import html
import re

import pytest

from playlake.llm import html_text, queries
from tests.conftest import data_dir

TEXT = "This sentence belongs to the article, and so does the rest of it. " * 3
CASES = {
    "nothing": (None, ""),
    "no markup": ("plain &lt;text&gt;  here", "plain <text> here"),
    "only scripts": ("<script>var a = '<p>x</p>';</script><style>p{}</style>", ""),
    "menu and footer": (f"<body><nav><a href=/>Home</a></nav><article><h1>T</h1><p>{TEXT}</p></article><footer>f</footer></body>", f"T\n\n{TEXT.strip()}"),
    "boxes by class": (
        f"<div class='page'><div class=\"side-bar sidebar\"><p>{TEXT * 4}</p></div><div><p>{TEXT}</p><p>b <b>c</b>d</p></div><div id=comments><p>{TEXT * 9}</p></div></div>",
        f"{TEXT.strip()}\n\nb cd"),
    "open paragraphs": (f"<main><p>{TEXT}<p>two<br>lines<ul><li>one<li>two</ul></main>", f"{TEXT.strip()}\n\ntwo lines\n\none\n\ntwo"),
    "cut off": (f"<article><p>{TEXT}</p><p>more <a href='x", f"{TEXT.strip()}\n\nmore"),
    "link list": (
        f"<div><p>{TEXT}</p><p>{TEXT}</p><ul><li><a href=1>One</a></li><li><a href=2>Two</a></li><li><a href=3>Three</a></li></ul></div>",
        f"{TEXT.strip()}\n\n{TEXT.strip()}"),
    "references": ("<p>a&nbsp;&amp;&#233;&eacute; &copy</p>", "a &éé ©"),
}

LINE = "A made-up line that fills the page with words, so that it is long enough. "
LONG, ITEM, MENU = (LINE * 4).strip(), LINE.strip(), "<div><a href=1>One</a> <a href=2>Two</a> <a href=3>Three</a></div>"
SPREAD = {
    "sections": ["<h1>Title</h1><p>By A. Writer</p>", f"<section><h2>First</h2>{f'<p>{LONG}</p>' * 3}</section>", f"<section>{f'<p>{LONG}</p>' * 4}</section>", "<p>End.</p>"],
    "list": [f"<p>{LONG}</p>" * 3, f"<ul>{f'<li>{ITEM}</li>' * 10}</ul>"],
    "table": [f"<div>{f'<p>{LONG}</p>' * 9}</div>", "<div><table><tr><th>Year</th><th>Sum</th></tr><tr><td>1999</td><td>7</td></tr></table></div>", f"<div><p>{ITEM}</p></div>"],
    "text between blocks": [f"{LONG}<br>{LONG}", f"<ul>{f'<li>{ITEM}</li>' * 10}</ul>", LONG],
}


@pytest.mark.parametrize("name", SPREAD)
def test_articles_in_several_containers(name):
    inner = "".join(SPREAD[name])
    want = [re.sub("<br>", " ", b).strip() for b in re.split(r"</?(?:h1|h2|p|section|div|ul|li|table|tr|th|td)>", inner)]
    page = f"<body><div>{MENU}<article>{inner}</article><div>Short line</div>{MENU}</div></body>"
    assert html_text.main_text(page) == "\n\n".join(b for b in want if b)


def test_text_in_several_boxes_without_an_article():
    first, second = f"<div>{f'<p>{LONG}</p>' * 3}</div>", f"<div>{f'<p>{LONG}</p>' * 4}</div>"
    assert html_text.main_text(f"<body>{MENU}{first}{MENU}{second}{MENU}</body>") == "\n\n".join([LONG] * 7)

ARTICLE = f"<article><p>{LONG}</p></article>"
OPEN = {
    "paragraph": f'<div><p class="notice">Notice<p>{LONG}</div>',
    "list item": f'<ul><li class="menu-item">A<li class="menu-item">B</ul>{ARTICLE}',
    "inside a box": f'<div><div><p class="notice">Notice</div>{ARTICLE}</div>',
    "definitions": f'<dl><dt class="ad">A<dd class="ad">B<dt>{LONG}</dl>',
    "rows": f'<table><tr class="ad"><td>A<td>B<tr><td>{LONG}</table>',
    "row groups": f'<table><thead class="header"><tr><th>A<tbody><tr><td>{LONG}</table>',
    "head": f"<html><head><title>T</title><meta charset=utf-8><body>{ARTICLE}",
    "inline end inside a menu": f"<b><nav>Menu</b> and more</nav>{ARTICLE}",
}


@pytest.mark.parametrize("name", OPEN)
def test_left_out_elements_without_end_tags(name):
    assert html_text.main_text(OPEN[name]) == LONG

NAMED = {
    "has a sidebar": f'<div class="content has-sidebar">{ARTICLE}<div class="left-sidebar"><p>{LONG}</div></div>',
    "with a header": f'<div id="page" class="with-header"><div class="site-header">Site</div><div><p>{LONG}</p></div></div>',
    "article in a widget": f'<div class="widget">{ARTICLE}</div><div class="widget">Other</div>',
    "text in a widget": f'<div class="widget"><p>{LONG}</p></div><div class="widget">Other</div>',
    "main in a header": f"<header><main><p>{LONG}</p></main></header>",
    "page in a form": f"<form><div class=menu-item>A</div><div><p>{LONG}</p></div></form>",
    "long discussion": f"{ARTICLE}<div id=comments>{f'<article><p>{LONG} {LONG}</p></article>' * 3}</div>",
    "other attributes": f'<div data-class="header"><p>{LONG}</p></div><div class="alert">Alert</div>',
}


@pytest.mark.parametrize("name", NAMED)
def test_names_of_elements(name):
    assert html_text.main_text(f"<body>{NAMED[name]}</body>") == LONG


TOPICS = {
    "related work": f'<section id="related-work"><h2>Related work</h2><p>{LONG}</p></section>',
    "social science": f'<div class="social-science"><p>{ITEM}</p></div>',
    "menu planning": f'<section class="menu-planning"><p>{ITEM}</p><p>{ITEM}</p></section>',
    "share prices": '<table class="share-prices"><tr><td>1999</td><td>7</td></tr></table>',
    "one link": '<p><a href="/x">A paragraph that is one link</a></p>',
    "byline": '<p>By <a href="/ann">Ann Writer</a></p>',
    "sources": '<h2>Sources</h2><ul><li><a href=1>First source</a></li><li><a href=2>Second source</a></li></ul>',
}
NO_TEXT = '<div class="share-buttons"><a href=1>Post</a></div><nav><a href=2>Next</a></nav><div class="ad-slot-2">Buy</div><section class="comments"><p>Reader</p></section>'


@pytest.mark.parametrize("name", TOPICS)
def test_articles_keep_topics_and_links(name):
    inner = f"<p>{LONG}</p>{TOPICS[name]}<p>{LONG}</p>"
    want = [re.sub("<[^>]*>", "", b).strip() for b in re.split(r"</?(?:h2|p|section|div|ul|li|table|tr|td)[^>]*>", inner)]
    assert html_text.main_text(f"<body>{MENU}<article>{inner}{NO_TEXT}</article>{MENU}</body>") == "\n\n".join(b for b in want if b)


@pytest.mark.parametrize("name", CASES)
def test_made_up_pages(name):
    page, want = CASES[name]
    assert html_text.main_text(page) == want


def test_deep_and_long_pages():
    assert html_text.main_text("<div>" * 50_000 + "x") == "x"
    assert len(html_text.main_text("<p>" + "word " * 400_000)) == 1_999_999


def test_frame_keeps_other_columns(spark):
    df = spark.createDataFrame([(1, None, "old"), (1, "<p>a</p>", "old"), (None, "", None)], "page_id long, html string, text string")
    assert sorted(map(str, map(tuple, html_text.extract_main_text(df).collect()))) == ["(1, '')", "(1, 'a')", "(None, '')"]
    assert html_text.extract_main_text(df.limit(0)).count() == 0


def test_pages_table(spark):
    pages = {r.page_id: r.html or "" for r in spark.read.parquet(f"{data_dir('odd')}/pages.parquet").collect()}
    for r in (rows := queries.page_texts(spark, data_dir("odd")).collect()):
        article = re.search(r"<article>(.*?)(?:</article>|$)", pages[r.page_id], re.S)
        blocks = re.split(r"</?(?:p|h1)>", article[1]) if article else []
        want = [re.sub(r"\s+", " ", html.unescape(re.sub("<[^>]*>", "", b))).strip() for b in blocks]
        assert r.text == "\n\n".join(b for b in want if b) and r.n_chars == len(r.text)
    assert len(rows) == len(pages)
