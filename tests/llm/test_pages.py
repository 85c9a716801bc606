"""Page text against the articles that made-up pages are built from."""

from __future__ import annotations

import random

from strata.llm.pages import blocks_of, main_text, page_texts
from tests.llm.helpers import prose, words

SCHEMA = "page_id long, url string, html string, host string, wrapper string"

MARKED = """<!DOCTYPE html><html><head><title>t</title><script>var a = "</p>";</script></head><body>
<nav><ul><li>Home</li></ul></nav><div class="cookie-notice">We use cookies</div><article><header><h1>{0}</h1></header>
<p>{1} &amp; more<br>  here</p><div class="ad">{2}</div><p>{2}</article><aside>{2}</aside>
<section id="comments"><article><p>{1}</p><p>{1}</p></article></section><footer>{2}</footer></body></html>"""

PLAIN = """<html><body><div class="a1"><p>Welcome to this site</p></div><div class="b2"><h1>{0}</h1><p>{1} &amp; more<br>
here</p><p>{2}</p></div><div class="c3"><p>Legal matters</p></div><form>Name</form></body></html>"""


def test_articles_come_back_without_their_surroundings(spark):
    rng = random.Random(11)
    rows, want = [], {}
    for i in range(40):
        title, one, two = prose(rng, 5), prose(rng, 50), prose(rng, 30)
        host, page = ("marked", MARKED) if i % 2 else ("plain", PLAIN)
        rows.append((i, f"https://{host}.example.org/{i}", page.format(title, one, two), "h", None))
        want[i] = f"{title}\n{one} & more here\n{two}"
    rows += [(100, None, MARKED.format("A", "b", "c"), None, None), (101, "no url", None, None, None)]
    rows += [(102, "http://x.org", "", None, None), (103, "http://[bad", "<p>cut <b", None, None)]
    want |= {100: "A\nb & more here\nc", 101: "", 102: "", 103: "cut <b"}
    pages = spark.createDataFrame(rows, SCHEMA)
    found = {r["page_id"]: r for r in page_texts(pages).collect()}
    assert {k: r["text"] for k, r in found.items()} == want
    assert all(r["n_chars"] == len(r["text"]) for r in found.values())
    assert page_texts(pages.limit(0)).count() == 0


def test_names_of_what_holds_the_article_do_not_remove_it():
    comments = "<section id='comments'><article><p>A long remark by a reader of this page</p></article></section>"
    for page in (
        "<div class='content-sidebar-wrap'><main><p>One two</p></main><div class='sidebar'>x</div></div>",
        "<div class='content-sidebar-wrap'><article><p>One two</p></article></div>",
        "<article class='post category-social'><p>One two</p></article>" + comments,
        "<main><article class='post social'><p>One two</p><div class='share'>Send</div></article></main>",
        "<main><p>One two</p><div class='related'><article>x</article></div></main>",
    ):
        assert main_text(blocks_of(f"<body>{page}</body>")) == "One two"


def test_names_of_parts_of_an_article_do_not_remove_them():
    parts = "<h2 id='advertising-revenue'>One</h2><section id='related-work'><p>Two <span class='search'>three</span></p></section>"
    noise = "<div id='related-posts'>x</div><div class='share'>x</div><section id='comments'>x</section>"
    assert main_text(blocks_of(f"<body><article>{parts}{noise}</article></body>")) == "One\nTwo three"


def test_text_after_an_unclosed_drawing_stays():
    for drawing in ("<svg><path d='m'>", "<math><mi>x", "<svg><text>x</text></svg>", "<svg><foreignObject><div>x</div></foreignObject></svg>"):
        assert main_text(blocks_of(f"<article><p>One</p>{drawing}<p>Two</p><svg><text>x</text></svg></article>")) == "One\nTwo"


def texts_of(spark, pages):
    rows = [(i, f"https://{host}.example.org/{i}", html, None, None) for i, (host, html) in enumerate(pages)]
    return [r["text"] for r in page_texts(spark.createDataFrame(rows, SCHEMA)).orderBy("page_id").collect()]


def test_lists_that_all_pages_repeat_are_template(spark):
    rng = random.Random(13)
    texts = [prose(rng, 40) for _ in range(12)]
    menu = "<ul><li>Home</li><li>News</li><li>Help</li></ul>"
    inside = [("a", f"<body><article>{menu}<p>{t}</p></article></body>") for t in texts]
    beside = [("b", f"<body><div>{menu}<p>{t}</p></div></body>") for t in texts]
    assert texts_of(spark, inside + beside) == texts * 2


def test_headings_that_all_articles_share_stay(spark):
    rng = random.Random(18)
    texts = [prose(rng, 40) for _ in range(16)]
    recipe = "<h2>Ingredients</h2><p>{0}</p><h4>Our offers</h4><ul><li>Home</li></ul>"
    pages = [("g", f"<body><article>{recipe.format(t)}</article></body>") for t in texts[:8]]
    pages += [("h", f"<body><div>{recipe.format(t)}</div></body>") for t in texts[8:]]
    assert texts_of(spark, pages) == [f"Ingredients\n{t}" for t in texts]


def test_copies_of_a_page_and_rare_repetitions_are_no_template(spark):
    rng = random.Random(14)
    texts = [prose(rng, 40) for _ in range(20)]
    pages = [f"<body><div><p>{t}</p></div></body>" for t in texts]
    copied = "<body><div><p>Text</p><blockquote>Said once</blockquote></div></body>"
    quoting = [f"<body><div><p>{t}</p><h3>Method</h3></div></body>" for t in texts[:3]]
    found = texts_of(spark, [("c", p) for p in [copied] * 12 + pages + quoting])
    assert found == ["Text\nSaid once"] * 12 + texts + [f"{t}\nMethod" for t in texts[:3]]


def test_template_of_a_varied_host_is_found(spark):
    rng = random.Random(15)
    texts = [prose(rng, 30) for _ in range(60)]
    varied = ["".join(f"<p class='{a}{b}'>{w}</p>" for b, w in zip("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN", words(rng, 40, 10**9))) for a in map(chr, range(0x3B1, 0x3B1 + 60))]
    pages = [("d", f"<body><div>{v}<p>{t}</p>{'<h4>Send us news</h4>' * (i % 3 == 0)}</div></body>") for i, (t, v) in enumerate(zip(texts, varied))]
    assert not any("Send us news" in t for t in texts_of(spark, pages))


def test_text_in_an_element_with_a_noisy_name_stays_if_the_host_has_no_other(spark):
    rng = random.Random(16)
    texts = [prose(rng, 40) for _ in range(6)]
    assert texts_of(spark, [("e", f"<body><div class='content-sidebar-wrap'><p>{t}</p></div></body>") for t in texts]) == texts


def test_the_wrapper_chooses_among_articles_and_keeps_all_parts(spark):
    rng = random.Random(17)
    parts = [[prose(rng, n) for n in (40, 20, 30)] for _ in range(8)]
    report = ["".join(f"<article class='entry'><p>{p}</p></article>" for p in own) for own in parts]
    live = [("f", f"<body><div class='live'>{r}</div></body>") for r in report]
    # On one page a box that no other page has holds a longer article element.
    box = f"<div class='box'><article><p>{prose(rng, 200)}</p></article></div>"
    live[5] = ("f", f"<body><div class='live'>{report[5]}</div>{box}</body>")
    assert texts_of(spark, live) == ["\n".join(own) for own in parts]
