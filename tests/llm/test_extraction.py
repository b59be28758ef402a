"""Main text of made-up pages, with and without a marked article."""

from __future__ import annotations

import itertools

from spendscope.llm import extraction

FRAME = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p><p>no";</script></head><body>
<header><h2>Site {0}</h2></header><nav><ul><li><a href=/>Home {0}</a></ul></nav><!-- <p>hidden</p> -->
<div class="cookie-notice">We use cookies {0}</div>{1}<div id="comments"><p>First {0}!</p></div>
<form><label>Mail</label><input name=q></form><footer>&copy; {0}</footer></body></html>"""


def test_marked_articles_are_kept_whole(spark):
    body = "<article><h1>A &amp; B</h1><p><b>One\n  two</b> th<i>ree</i><br>four<p>&lt;five&gt; &#233;&nbsp;x</article>"
    want = "A & B\n\nOne two three four\n\n<five> é x"
    rows = [(i, f"http://h.example/a/{i}", FRAME.format(i, body)) for i in range(6)]
    rows += [(6, None, FRAME.format(6, body)), (7, "http://alone.example", FRAME.format(7, body)), (8, "not a url", None), (9, "http://h.example/z", "")]
    rows += [(10, "http://h.example/a/3", "plain <b>text"), (11, "http://h.example/a/3", "<<a <p <!x> </ &bad; &#xZZ;")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' AS host", "'y' AS path", "'z' AS text")
    out = {r.page_id: r for r in extraction.extract_main_text(pages).collect()}
    assert len(out) == 12 and all(r.n_chars == len(r.text) for r in out.values())
    assert all(out[i].text == want for i in range(8))
    assert out[8].text == out[9].text == "" and out[10].text == "plain text"


def test_unmarked_pages_lose_shared_lines(spark):
    page = "<div>Welcome to our site</div><div>{0}</div><p>{1}</p><div>All rights reserved by us</div>"
    rows = [(i, f"http://h.example/n/{i}", page.format(f"Title {i}", f"Body of {i}")) for i in range(4)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        out = {r.page_id: r.text for r in extraction.extract_main_text(pages).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert out == {i: f"Title {i}\n\nBody of {i}" for i in range(4)}


def test_passages_that_articles_share_are_kept(spark):
    page = "<article><h1>{0}</h1><p>A passage that all quote</p><p>Body {0}</p></article>"
    rows = [(i, f"http://h.example/n/{i}", page.format(i)) for i in range(5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    out = {r.page_id: r.text for r in extraction.extract_main_text(pages).collect()}
    assert out == {i: f"{i}\n\nA passage that all quote\n\nBody {i}" for i in range(5)}


def test_unmarked_lines_go_at_the_edges_of_parts(spark):
    rows = [(i, f"http://h.example/n/{i}", f"<p>Welcome to our site</p><p>Body of {i}</p>") for i in range(8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    # Small parts are not joined, so some hold a single page.
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = {r.page_id: r.text for r in extraction.extract_main_text(pages).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert out == {i: f"Body of {i}" for i in range(8)}


def test_class_words_around_the_article_mark_nothing():
    for page in (
        '<body class="has-sidebar"><article><p>Text</p></article>',
        '<body><article class="post comments-open"><p>Text</p></article>',
        '<div class="with-sidebar"><main><p>Text</p></main><div class="sidebar">Links</div></div>',
        '<article><p>Text</p></article><div class="related"><article>Teaser</article></div>',
        '<p>Text of the page</p><div class="related"><article>Teaser</article></div>',
    ):
        assert extraction.own_text(extraction.page_lines(page), None) in ("Text", "Text of the page")


def test_longest_common_subsequence():
    for left in itertools.product("abc", repeat=4):
        for right in ("abca", "ccab", "b", "", "aabbcc"):
            found = sorted(extraction.shared_places(list(left), list(right)))
            best = max(
                n for n in range(5) for c in itertools.combinations(left, n) if c in set(itertools.combinations(right, n))
            )
            assert len(found) == best and tuple(left[i] for i in found) in set(itertools.combinations(right, best))


def test_empty_table(spark):
    assert extraction.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
