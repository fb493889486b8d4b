"""Main text of web pages with known articles. All pages and their texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from adcredit.llm.html_text import extract_text, main_text, page_texts
from tests.conftest import assert_same_rows

STORY = "The river rose again on Monday, and the council met to discuss the dam. Engineers said, after a long night, that it would hold."
REMARK = "I do not agree with this at all, and my neighbour said the same thing. The council never listens, honestly."

PAGES = {
    "tags say what parts are": (
        f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a='</p>';</script></head><body>"
        f"<header><h1>Town Paper</h1></header><nav><ul><li><a href='/'>Home</a></ul></nav><!-- ad <p>{REMARK}</p> -->"
        f"<article><header><h1>Dam holds</h1></header><p>{STORY}</p><form><p>{REMARK}</p></form><p>Short.</p></article>"
        f"<aside><p>{REMARK}</p></aside><footer>&copy; Town Paper</footer></body></html>",
        f"Dam holds {STORY} Short.",
    ),
    "classes say what parts are": (
        f"<body class='has-sidebar'><div class='cookie-notice'>{REMARK}</div><div class='story with-sidebar'><h1>Dam holds</h1><p>{STORY}"
        f"<div class='ad'>{REMARK}</div><p>{STORY}</div><div id='sideBar-1 commentsList'><p>{REMARK}</div><div class='x1'>© Town Paper</div>",
        f"Dam holds {STORY} {STORY}",
    ),
    "nothing but layout": (
        f"<table><tr><td><a>Home</a><td><a>Sport</a></table><div><h2>Dam</h2><p>{STORY}<p>{STORY}</div>"
        "<ul><li><a>Another story</a><li><a>One more story</a><li><a>A third story</a></ul>",
        f"Dam {STORY} {STORY}",
    ),
    "white space and references": ("<article><p>Caf&eacute;&nbsp;\n &amp; b<b>a</b>r<br>at &#49;&lt;2\t<p> x </article>", "Café & bar at 1<2 x"),
    "cut off inside a tag": (f"<article><p>{STORY}<p>Last word <a hre", f"{STORY} Last word"),
    "unclosed script": (f"<article><p>{STORY}</p><script>var a = '<p>no</p>'", STORY),
    "no tags": ("a line of text, 1 < 2", "a line of text, 1 < 2"),
    "no article": ("<nav>Home</nav><footer>End</footer>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_article_is_found(name):
    page, article = PAGES[name]
    assert main_text(page) == article


@pytest.mark.parametrize("piece", ["<", "<a ", "<!--", "&", "</", "<x>", "<li><x>", "<script", "<a '", '<b "\'', "<div>x "])
def test_odd_markup_takes_linear_time(piece):
    # Quadratic work on 100,000 pieces would take minutes.
    for page in (piece * 100_000, piece * 100_000 + ">"):
        assert isinstance(main_text(page), str)


def test_whole_tables(spark, data_root):
    rng = random.Random(2)
    long = " ".join(rng.choice(STORY.split()) for _ in range(200_000))
    rows = [(1, "kept", f"<article><p>{long}</p></article>", "old"), (1, None, None, None), (1, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, own string, html string, text string")
    assert_same_rows(extract_text(pages).select("page_id", "own", "text").collect(), [(1, "kept", long), (1, None, ""), (1, None, "")])
    assert extract_text(pages.limit(0)).count() == 0

    odd = str(data_root / "odd")
    texts = page_texts(spark, odd).collect()
    assert len(texts) == spark.read.parquet(f"{odd}/pages.parquet").count()
    assert all(r.n_chars == len(r.text) for r in texts)
