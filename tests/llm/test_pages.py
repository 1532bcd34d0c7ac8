"""Main text of pages made up here, in the shapes that sites commonly have."""

import pytest

from shopframe.llm import pages

LONG = "The river rose overnight, and the town, which had seen floods before, moved its boats inland. "
AROUND = """
<header class="site"><a href="/">Daily Paper</a><p>News, every day, for everyone, since long ago, and ever after.</p></header>
<nav><ul><li><a href="/a">World</a><li><a href="/b">Sport, and more</a></ul></nav>
<div class="cookie-notice"><p>We use cookies, partners, pixels, and more, to make this site work, as you may know, for you.</p></div>
"""
AFTER = """
<aside class="sidebar"><p>Read also: ten boats, nine towns, eight rivers, seven floods, six bridges, five mills.</p></aside>
<form action="/join"><p>Your mail, please, so that we can write to you, daily, weekly, or never.</p><input name="m"></form>
<section id="comments"><h2>3 comments</h2><article class="comment"><p>{0}{0}{0}</p></article><div><p>{0}{0}</p></div></section>
<footer><p>&copy; Daily Paper, all rights, all wrongs, reserved, kept, and guarded.</p></footer>
<script>if (a < b) document.write("<p>{0}</p>")</script>
""".format(LONG)
WANTED = " ".join(f"High water {LONG} It fell & rose; 2 < 3. {LONG}".split())
BODY = f"<p>{LONG}<p>It <b>fell</b> &amp; <a href='/r'>rose</a>;\n 2 &lt; 3.</p><style>p {{ margin: 0 }}</style><p>{LONG}"


@pytest.mark.parametrize(
    "article",
    [
        f"<article><h1>High  water</h1><div class='ad'>Buy boats, now, cheap, here.</div>{BODY}</article>",
        f"<main><h1>High water</h1><article class='post with-sidebar'>{BODY}</article></main>",
        f"<div id='content'><h1>High water</h1>{BODY}<div class='share-buttons'>Share this, now.</div></div>",
        f"<div class='post'><h1>High water</h1><div class='post-text'>{BODY}</div></div>",
        f"<table><tr><td class='menu'><a href='/'>Home</a><td><h1>High water</h1>{BODY}</table>",
        f"<article><header class='entry-header'><h1>High water</h1></header>{BODY}<!-- <p>old</p> --><footer>By someone</footer></article>",
    ],
)
@pytest.mark.parametrize("frame", ["{}", "<form id='page'>{}</form>", "<div class='wrapper'><div>{}</div></div>"])
def test_article_without_its_surroundings(article, frame):
    html = f"<!DOCTYPE html><html><head><title>High water - Daily Paper</title><body>{AROUND}{frame.format(article)}{AFTER}"
    assert pages.main_text(html) == WANTED


def test_short_articles_stay_whole():
    page = "<body><nav><a href='/'>A, b, c</a></nav><div class='ad'>Boats, boats, boats, and more boats, for all.</div><article><h1>Hi</h1><p>Yes.</article>"
    assert pages.main_text(page) == "Hi Yes."


def test_odd_pages(spark):
    deep = "<div>" * 3000 + "deep" + "</div>" * 3000
    long = "<article>" + "<p>word, word</p>" * 20000
    rows = [
        (1, "u", None, "x"), (1, "u", None, "x"), (None, None, "", "x"), (2, "u", "plain &amp; simple\n text", "x"),
        (3, "u", "<nav><a href='/'>only a menu</a></nav>", "x"), (4, "u", deep, "x"), (5, "u", long, "x"),
        (6, "u", "<p>cut off <a hr", "x"), (7, "u", "</div></p><p>&#x110000;&nbsp;&bogus; &#233;</p>", "x"),
    ]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = [tuple(r) for r in pages.extract_text(table).collect()]
    assert got[:5] == [(1, "u", "", 0), (1, "u", "", 0), (None, None, "", 0), (2, "u", "plain & simple text", 19), (3, "u", "", 0)]
    assert got[5][2:] == ("deep", 4) and got[6][2] == " ".join(["word, word"] * 20000)
    assert got[7][2].startswith("cut off") and got[8][2] == "� &bogus; é"
    assert all(r[3] == len(r[2]) for r in got)
    assert pages.extract_text(table.limit(0)).count() == 0
