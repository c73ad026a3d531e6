"""Main text of made-up web pages."""

from __future__ import annotations

import time

import pytest

from keyflow.llm.extraction import extract_main_text, main_text, page_lines

STORY = ["A headline", "The first paragraph says & shows what happened, at some length.", "Short one.", "The last paragraph ends the story with a few more words."]
BLOCKS = "<h1>A headline</h1><p>The first <b>para</b>graph says &amp; shows\n what happened,<br>at some length.<p>Short one.</p><p>The last paragraph ends the story with a few more words.</p>"
MENU = "".join(f'<li><a href="/{i}">Section number {i}</a></li>' for i in range(9))


def text_of(html):
    return main_text(page_lines(html))


@pytest.mark.parametrize("html", [
    f"<html><head><title>A headline</title><style>p{{}}</style></head><body><nav><ul>{MENU}</ul></nav><article>{BLOCKS}</article><footer>&copy; All rights reserved</footer>",
    f'<body><header><h2>Site</h2></header><div class="cookie-notice">We use cookies, and much more than that.</div><main>{BLOCKS}<aside>Read on</aside></main><form>Name <input></form>',
    f'<div id="page"><ul>{MENU}</ul><div class="body">{BLOCKS}</div><div id="comments"><p>A reader says that this is a story of some length, too.</p></div></div>',
    f"<ul>{MENU}</ul><div>{BLOCKS}</div><ul>{MENU}</ul><p>Imprint</p>",
    f"<!-- <p>not this</p> --><article class='post'>{BLOCKS.replace('<p>Short', '<div class=ad><p>Buy now</div><p>Short')}<script>if (a < b) x = '</p>';</script>",
    f'<SECTION><ARTICLE title="a > b">{BLOCKS}<section class="comments"><article class="comment">I do not agree with any of this at all.</article></section></ARTICLE></SECTION>',
])
def test_only_the_story_is_kept(html):
    assert text_of(html) == "\n".join(STORY)


def test_short_and_plain_pages():
    assert text_of("<article><p>One</p></article><footer>A much longer line about the owner of this site</footer>") == "One"
    assert text_of("no markup, 1 < 2 &lt; 3") == "no markup, 1 < 2 < 3"
    assert text_of("<nav>Menu</nav>") == text_of("") == text_of("<p> &nbsp; </p>") == ""


def test_broken_markup_takes_linear_time():
    start = time.monotonic()
    for piece in ("<!--", '<a "', "</b", "<b>x", "<p>x</q>", "<script>", "<", "&", "<![CDATA[", "<a b='<"):
        text_of(piece * 100_000)
    assert time.monotonic() - start < 30


def test_odd_tables(spark):
    page, long = f"<article>{BLOCKS}</article>", "<p>" + "long text " * 200_000
    rows = [(1, "u", page, "x"), (1, "u", page, "x"), (2, None, None, None), (None, "v", "", "y"), (3, "w", long, "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(((r.page_id or 0, r.url, len(r.text), r.n_chars) for r in extract_main_text(pages).collect()), key=str)
    size = len("\n".join(STORY))
    assert got == sorted([(1, "u", size, size)] * 2 + [(2, None, 0, 0), (0, "v", 0, 0), (3, "w", 1_999_999, 1_999_999)], key=str)
    assert extract_main_text(pages.where("false")).count() == 0
