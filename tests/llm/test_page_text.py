import time

import pytest

from breachlake.llm.page_text import main_text, page_texts

LONG = "The council met on Tuesday, and after two hours of talks it agreed on the plan. Nobody objected; the mayor was pleased."
AROUND = """<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{margin:0}</style><script>var t="</p>";</script></head><body>
<header><h2>My site</h2></header><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News, and more.</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies, as all sites do. Please accept them, or leave.</p></div>
%s<aside><p>Also read this other story, which is long enough to look like text. It is not.</p></aside>
<section id="comments"><p>I disagree with all of this, strongly, and will say so at length. It is wrong!</p></section>
<form><p>Sign up, please.</p><input name="x"><textarea>a</textarea></form><div class="ad">Buy now, pay later.</div>
<footer>&copy; 2026 &middot; All rights, reserved.</footer></body></html>"""


@pytest.mark.parametrize("article,text", [
    (f"<article><h1>A plan</h1><p>{LONG}</p><p>Yes.</p></article>", f"A plan {LONG} Yes."),
    (f"<div class='post'><h1>A plan</h1>\n<p>{LONG}<br>{LONG}</p><ul><li>one</li><li>two</li></ul></div>", f"A plan {LONG} {LONG} one two"),
    (f"<article><h1>A</h1><p><b>{LONG}<br><p>{LONG}</p><p>No</article>", f"A {LONG} {LONG} No"),
    (f"<main><header><h1>A plan</h1></header><blockquote>{LONG}</blockquote><p>s&eacute;&#233; <i>un</i>do &lt;b&gt;\n\t x</p></main>", f"A plan {LONG} séé undo <b> x"),
    (f"<h1>A plan</h1><p>{LONG}</p><p>See <a href='x'>there</a>.</p>", f"A plan {LONG} See there."),
    (f"<article><h1>A plan</h1><div class='ad'>Buy.</div><div class='entry-content'><p>{LONG}</p><p>{LONG}</p></div></article>", f"A plan {LONG} {LONG}"),
    (f"<div class='post'><h1>A plan</h1><div class='share'>Share.</div><div><p>{LONG}</p><p>{LONG}</p></div></div>", f"A plan {LONG} {LONG}"),
    (f"<article><p>He said.</p><blockquote><p>{LONG * 20}</p></blockquote><p>{LONG}</p></article>", f"He said. {LONG * 20} {LONG}"),
    (f"<p>He said.</p><blockquote><p>{LONG * 20}</p></blockquote><p>{LONG}</p>", f"He said. {LONG * 20} {LONG}"),
    (f"<div><p>First, this.</p><section><p>{LONG * 20}</p></section><section><p>{LONG}</p></section></div>", f"First, this. {LONG * 20} {LONG}"),
    (f"<article><h1><a href='/x'>A plan</a></h1><p>{LONG}</p><p><a href='/y'>All of it</a></p><ul><li><a href='/z'>More news</a></li></ul></article><p>{LONG} Not this.</p>", f"A plan {LONG} All of it"),
    (f"<div class='post'><h1><a href='/x'>A plan</a></h1><p>{LONG}</p></div>", f"A plan {LONG}"),
    ("<article><h1>Short</h1><p>Tiny text.</p></article>", "Short Tiny text."),
])
def test_article_without_its_surroundings(article, text):
    assert main_text(AROUND % article) == text


@pytest.mark.parametrize("around", [
    "<div class='layout has-sidebar'>%s</div>", "<div class='page no-sidebar'><p>Welcome, all.</p>%s</div>", "<form id='aspnetForm'><div class='with-menu menu'>%s</div></form>",
])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_marked_element_around_the_page(around, tag):
    comments = f"<div id='comments'><article class='comment'><p>{LONG}</p></article><article><p>No!</p></article></div>"
    body = f"<nav><a href='/'>Home</a></nav><{tag}><h1>A plan</h1><p>{LONG * 12}</p><p>{LONG}</p></{tag}>{comments}<div class='sidebar'><p>Also, read this.</p></div>"
    assert main_text(around % body) == f"A plan {LONG * 12} {LONG}"


def test_many_comments_on_a_short_text():
    comments = "<section id='comments'>" + f"<article class='comment'><p>{LONG}</p></article><article><p>{LONG}</p></article>" * 20 + "</section>"
    for tag in ("article", "div"):
        assert main_text(f"<body><{tag}><h1>News</h1><p>It is open.</p></{tag}>{comments}</body>") == "News It is open."
    assert main_text(f"<article><h1>News</h1><div class='entry social'><p>{LONG * 9}</p></div></article>") == f"News {LONG * 9}"


def test_deep_nesting_takes_little_time():
    for inner in ("<div>", "<div class='menu'>", "<form>x.", "<nav>", "<p><table>"):
        began = time.monotonic()
        assert LONG in main_text(f"<article><p>{LONG}</p></article>" + inner * 50_000 + "</li></b></nav>" * 20_000)
        assert time.monotonic() - began < 2


def test_odd_pages(spark, stored):
    pages = [None, "", "plain words", "<p>cut off <b", "<p a='>' b=\">\">x</p>", "<script>never closed", "<p>" * 3000 + "deep", "a < b", "<!-- open"]
    data = stored(pages=([(i, None, p, "x") for i, p in enumerate(pages)] * 2, "page_id long, url string, html string, text string"))
    found = {r.page_id: (r.text, r.n_chars) for r in page_texts(spark, data).collect()}
    texts = ["", "", "plain words", "cut off", "x", "", "deep", "a < b", ""]
    assert found == {i: (t, len(t)) for i, t in enumerate(texts)}
    assert page_texts(spark, stored(pages=([], "page_id long, url string, html string"))).collect() == []
