"""Main text of made-up web pages."""

import time

import pytest

from draftwise.llm.main_text import extract, main_text

LONG = "This paragraph of the article tells at some length what has happened, and goes on until it is long."
OTHER = "We would like to tell all visitors of this site about many other things that they did not ask for."


PAGES = {
    "marked article": (
        f"<html><head><title>T</title><script>x='</p>'</script></head><body class='has-sidebar'><nav><a>Home</a></nav><div class=ad>{OTHER}</div>"
        f"<article class='comments-open'><h1>Title &amp; more</h1><p><b>One\n  <i>t</i>wo.<br><p>{LONG}</p><div class='share-buttons'>Share</div>"
        f"<form>{OTHER}</form><!-- {OTHER} --><ul><li>a<li>b</ul><p>End.</article><footer>(c)</footer>",
        ["Title & more", "One two.", LONG, "a", "b", "End."],
    ),
    "unmarked": (
        f"<div><a href=/>Home</a> <a href=/x>News</a></div><div id=cookie-notice>{OTHER}</div><div><h1>Title</h1><p>{LONG}</p><p>Short.</p></div>"
        f"<div id=comments><ol><li>{OTHER}<li>{OTHER}</ol></div><aside>{OTHER}</aside>",
        ["Title", LONG, "Short."],
    ),
    "comments as articles": (f"<article><p>{LONG}</article><section class=comments-area><article class=comment>{OTHER}</article></section>", [LONG]),
    "header of the article": (f"<header><h1>Site</h1></header><article><header><h1>Title</h1></header>{LONG}</article>", ["Title", LONG]),
    "short page": ("<p>Hi</p>", ["Hi"]),
    "no markup": ("a\xa0 b &lt;p&gt;", ["a b <p>"]),
    "only a menu": ("<nav>Home</nav>", []),
    "open to the end": (f"<p>{LONG}<p class='x", [LONG]),
    "white space": (" \n", []),
}


@pytest.mark.parametrize("page, blocks", PAGES.values(), ids=PAGES)
def test_main_text(page, blocks):
    assert main_text(page) == "\n\n".join(blocks)


@pytest.mark.parametrize("part", ['<a "x" ', "<a b='", "<!--", "<script>", "<div>", "<p>", "<", "<li>", "<b><p>", "<x =", "</div", "<div class=ad><b>"])
def test_broken_pages_take_one_pass(part):
    start = time.process_time()
    main_text(part * 40_000)
    assert time.process_time() - start < 10


def test_every_page_gives_a_row(spark):
    rows = [(1, "u", "<p>😀é</p>", "x"), (1, "u", "<p>😀é</p>", "x"), (2, None, None, "x"), (None, "v", "", "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    found = sorted(map(tuple, extract(pages).collect()), key=str)
    assert found == [(1, "u", "😀é", 2), (1, "u", "😀é", 2), (2, None, "", 0), (None, "v", "", 0)]
    assert extract(pages.limit(0)).count() == 0
