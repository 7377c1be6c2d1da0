"""Page text on made-up pages, and vector search against brute force."""

from __future__ import annotations

import time

import numpy as np
import pytest

from merchant_analytics.llm import page_text, vector_search

# A made-up page with everything that is no article text.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">Cookies!</div>
<article><header><h2>Fish &amp; chips</h2></header><p><b>One
 two&nbsp;three<br><p>Four <span class="ad">Buy</span>five <!-- no --><i>six</i>.</p><ul><li>a<li>b</ul><form>mail <input></form></article>
<aside>Side</aside><div id="comments"><p>First!</p></div><footer>&copy; me</footer></body></html>"""


def test_article_text():
    assert page_text.main_texts([PAGE]) == ["Fish & chips\nOne two three\nFour five six.\na\nb"]


def test_names_are_only_a_hint():
    body = "<h1>Title</h1><p>Long text of the article.</p>"
    comments = "<div id='comments'><article class='comment'><p>First!</p></article></div>"
    pages = [
        f"<div class='content has-sidebar'>{body}</div><div class='sidebar'>Side</div>",
        f"<div class='content-sidebar-wrap'><article>{body}</article><div class='widget'>Side</div></div>",
        f"<main><article class='post comments-open'>{body}</article>{comments}</main>",
    ]
    assert [page_text.main_texts([p]) for p in pages] == [["Title\nLong text of the article."]] * 3


def test_constant_slots_are_template():
    pages = [f"<body><div class='x'>Our motto</div><h1>Title {i}</h1><p>Text {i}</p><p>Same</p></body>" for i in range(6)]
    assert page_text.main_texts(pages) == [f"Title {i}\nText {i}\nSame" for i in range(6)]
    assert page_text.main_texts(pages[:1] * 6) == ["Our motto\nTitle 0\nText 0\nSame"] * 6


def test_equal_siblings_are_aligned():
    notice = "<div>We moved</div>"
    pages = [
        f"<body><div><div>Our site</div><div>Since 1990</div></div>{notice if i % 7 else ''}<div><h1>Title {i}</h1><p>Text {i}</p><p>Same</p></div><div><p>Imprint</p><p>Contact</p></div></body>"
        for i in range(12)
    ]
    assert page_text.main_texts(pages) == [f"Title {i}\nText {i}\nSame" for i in range(12)]


def test_odd_pages(spark):
    # Made-up damaged pages.
    odd = [None, "", "plain text", "<p>open", "a < b > c", "<div " * 50, "<div>" * 3000 + "deep", "<!-- never closed", "<script>x", "</p></div>end"]
    rows = [(i, None if i % 2 else "http://h/x", t) for i, t in enumerate(odd)]
    got = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in (0, 1, 2, 3, 6, 7, 8, 9)] == ["", "", "plain text", "open", "deep", "", "", "end"]
    assert page_text.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((3000, 32))
    vectors[100:180] = vectors[50]  # copies tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    # Made-up unusable vectors.
    rows += [(5000, None), (5050, [0.0] * 32), (5100, [float("nan")] * 32), (5150, [1.0]), (None, [1.0] * 32), (5200, [None] * 32)]
    got = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = {(r.query_id, r.rank): r for r in got}
    assert len(got) == 60 * 5 and max(r.vec_id for r in got) < 3000
    hits = 0
    for q in range(0, 3000, 50):
        cosines = unit @ unit[q]
        cosines[q] = -2
        best = set(np.argsort(-cosines, kind="stable")[:5].tolist())
        mine = [found[q, k] for k in range(1, 6)]
        hits += len(best & {r.vec_id for r in mine})
        assert all(r.score == pytest.approx(cosines[r.vec_id]) for r in mine)
        assert [(-r.score, r.vec_id) for r in mine] == sorted((-r.score, r.vec_id) for r in mine)
    assert [found[50, k].vec_id for k in range(1, 6)] == [100, 101, 102, 103, 104]
    assert hits >= 0.9 * 300
    assert vector_search.nearest(spark.createDataFrame(rows[:3], "vec_id long, embedding array<double>")).count() == 2
    assert vector_search.nearest(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_queries_taking_turns_find_the_same(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = spark.createDataFrame([(i, rng.standard_normal(8).tolist()) for i in range(400)], "vec_id long, embedding array<double>")
    found = lambda: sorted(map(tuple, vector_search.nearest(rows, query_every=10, probed=1.0).collect()))
    at_once = found()
    monkeypatch.setattr(vector_search, "ASKED", 7)
    assert len(at_once) == 200 and found() == at_once


def test_articles_of_unusual_pages():
    post = "<h1>Title</h1><p>A long text, which is what the page is about and what readers came for.</p><p>It goes on.</p>"
    pages = [
        f"<html><head><title>T</title><meta name='a'><body><div>{post}</div></body></html>",
        f"<body><form action='x'><input type='hidden'><div>{post}</div><footer>Us</footer></form></body>",
        f"<body><div class='wrap hidden sm:block'>{post}</div><div hidden>Gone</div><div style='color:red; display: none'>Gone</div></body>",
        f"<body><div>{post}</div><section><article><p>First!</p></article><article><p>Me too.</p></article></section></body>",
        f"<body><article><p>Read this next</p></article><div>{post}</div></body>",
        f"<body><article>{post}</article><div>Some of our other pages</div></body>",
    ]
    expected = "Title\nA long text, which is what the page is about and what readers came for.\nIt goes on."
    assert [page_text.main_texts([p]) for p in pages] == [[expected]] * len(pages)


def test_long_rows_of_siblings_are_aligned():
    rows = lambda i: "".join(f"<div id='part{k}'>Fixed {k}</div>" for k in range(i, 3000))
    pages = [f"<body>{rows(i)}<div id='post'>Text {i}</div></body>" for i in range(6)]
    started = time.monotonic()
    assert [t.split("\n")[-1] for t in page_text.main_texts(pages)] == [f"Text {i}" for i in range(6)]
    assert all(len(t.split("\n")) <= 6 for t in page_text.main_texts(pages))
    assert time.monotonic() - started < 10
