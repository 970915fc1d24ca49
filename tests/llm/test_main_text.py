"""Main text of small made-up pages."""

import random
import time

import pytest

from tickframe.llm import main_text as m

MENU = "home products prices news about us contact help imprint"
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><script>var t="</p>";</script>
<nav><ul><li><a href="/">Menu</a></li></ul></nav><div class="ad">Buy <b>now</b></div>{}<footer>&copy; x</footer></body></html>"""


def texts(spark, pages):
    rows = [(i, url, html, "n") for i, (url, html) in enumerate(pages)]
    found = m.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    got = {r.page_id: r.text for r in found.collect()}
    assert len(got) == len(pages)
    return [got[i] for i in range(len(pages))]


def test_article_of_the_markup(spark):
    body = "<article><h1>A &amp; B</h1><p><b>Un<i>even</i> <br>text &lt;p&gt;\n  here<p>next<aside>see also</aside><div class='comments'>me too</div> end</article>"
    assert texts(spark, [("http://a/1", PAGE.format(body)), ("http://a/2", None), ("no url", ""), (None, "plain a < b")]) == [
        "A & B Uneven text <p> here next end",
        "",
        "",
        "plain a < b",
    ]


def test_repeats_of_a_host_go_and_unique_runs_stay(spark):
    page = lambda text: PAGE.format(f"<div>{MENU}</div><div>{text}</div><div>back to top</div>")
    pages = [(f"http://a.example/{i}", page(f"story {i} about {w}")) for i, w in enumerate(["rain", "snow", "wind"])]
    pages += [("http://b.example/1", page("alone on its host"))]
    found = texts(spark, pages)
    assert found[:3] == ["story 0 about rain", "story 1 about snow", "story 2 about wind"]
    assert found[3] == f"{MENU} alone on its host back to top"


def test_marked_articles_are_sorted_too(spark, monkeypatch):
    # Made-up pages: two articles share a passage of ten words, and so does a page without markup.
    shared = "one two three four five six seven eight nine ten"
    bodies = [f"<article>rain {shared}</article>", f"<article>{shared} snow</article>", f"<p>wind {shared}</p>", "<article></article>"]
    pages = spark.createDataFrame([(i, f"http://a/{i}", b) for i, b in enumerate(bodies)], "page_id long, url string, html string")
    want = [(0, f"rain {shared}", 10), (1, f"{shared} snow", 10), (2, f"wind {shared}", 0), (3, "", 0)]
    for chars in (m.HOST_CHARS, 10):
        monkeypatch.setattr(m, "HOST_CHARS", chars)
        assert sorted((r.page_id, r.text, r.n_repeated) for r in m.extract_main_text(pages).collect()) == want


def test_long_and_empty_input(spark):
    assert len(texts(spark, [("http://a/1", "<p>" + "word " * 200_000), ("http://a/2", "<" * 50_000)])[0]) == 999_999
    assert m.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize(
    "body, text",
    [
        ("<p>a<p class='advert'>buy<p>b", "a b"),
        ("<ul><li>a<li class=comment>me <ul><li>too</ul> and<li>b</ul>", "a b"),
        ("<p>a <button>press</button> b</p>", "a b"),
        ("<p>a <span class='ad'>buy</span> b</p>", "a b"),
        ('<p title="5" tall">a</p><p data-x=\'">\' id=x>b</p>', "a b"),
        ("<div id=x><h2>a</h2></div><br/>b<img class=ad>c", "a b c"),
    ],
)
def test_every_element_counts(body, text):
    assert m.split_page(f"<body><article>{body}</article>")[0] == text


@pytest.mark.parametrize("part", ["<a ", "<a title='", '<p x="', "<!", "<!--", "<script ", "<div>", "</p>", "<p class=ad>", "&lt"])
def test_malformed_pages_take_linear_time(part):
    start = time.monotonic()
    m.split_page(part * 200_000)
    assert time.monotonic() - start < 20


def test_large_hosts_give_the_same_text(spark, monkeypatch):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(6)]
    block = lambda: "<p>" + " ".join(rng.choices(words, k=rng.randrange(1, 25))) + "</p>"
    pages = [(f"http://a/{i}", "".join(block() for _ in range(rng.randrange(4))) + "<nav>w1 w2 w3</nav>") for i in range(60)]
    pages += [pages[0], ("http://a/x", None), ("http://a/y", "<article>w1 w2</article>")]
    small = texts(spark, pages)
    monkeypatch.setattr(m, "HOST_CHARS", 10)
    assert texts(spark, pages) == small and any(small)
