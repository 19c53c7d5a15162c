"""Main text of made-up web pages: what is kept, what is left out, and how the pages of a host agree."""

from __future__ import annotations

import html
import re

import pytest

from tests.conftest import data_dir
from tickerlake.llm import jobs
from tickerlake.llm.web_pages import Page, main_texts

AROUND = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="<p>no</p>";</script></head>
<body class="single-post has-sidebar"><header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies</div>%s<div id="comments"><p>First!</p></div><aside>More</aside>
<form><input><p>Search</p></form><footer>&copy; us</footer></body></html>"""


def text_of(page):
    return Page(page).text(Page(page).best_path())


@pytest.mark.parametrize(
    "body, text",
    [
        ("<article><header><h1>Head</h1></header><p>One\n  two<br>three<p>Fo<b>ur</b> &lt;b&gt; &eacute;</article>", "Head\n\nOne two three\n\nFour <b> é"),
        ('<div class="post-12 content"><ul><li>a<li>b</ul>loose <i>text</i><div class="ad">Buy</div></div>', "a\n\nb\n\nloose text"),
        ('<main><div title="a>b" class=text>x &amp; y</div><!-- <p>no</p> --><section class="newsletter">Join</section></main>', "x & y"),
        ('<article class="tag-cookies no-comments"><p>Kept</p><article class="comment">Nice</article></article>', "Kept"),
        ("<table><tr><td>one<td>two<tr><td>three</table>", "one\n\ntwo\n\nthree"),
        ("", ""),
    ],
)
def test_article_is_kept_and_the_rest_left_out(body, text):
    assert text_of(AROUND % body) == text


@pytest.mark.parametrize("page", [None, "", "   ", "<", "<p", "<script>x", "<!-- open", "</div></p>", "<nav><a>x</a></nav>"])
def test_pages_without_text(page):
    assert text_of(page) in ("", "<", "<p")


def test_broken_deep_and_long_markup():
    assert text_of("plain text &amp; more") == "plain text & more"
    assert text_of("<article><p>cut off he") == "cut off he"
    assert text_of('<p class="a>one<p>two') == "one\n\ntwo"
    assert text_of("<div>" * 20_000 + "deep") == "deep"
    assert text_of("<article>" + "<p>word</p>" * 50_000).count("word") == 50_000


def test_pages_of_a_host_agree_on_the_container(spark):
    def page(text, extra):
        return f'<div class="c1"><p>{text}</p></div><div class="c{extra}x"><p>{"Welcome to our site. " * 3}</p></div>'

    # The text of the last page is so short that alone it would not stand out.
    rows = [(i, f"https://Site.example/{i}", page("long " * 300, 2)) for i in range(5)] + [(5, "http://site.example:80/x?y", page("short", 2))]
    rows += [(6, "https://site.example/other", "<section>No such container</section>"), (7, None, "<p>no host</p>"), (8, "", None)]
    rows += [rows[0]]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' as host", "'y' as path", "1 as text")
    found = main_texts(table).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == 10 and texts[0] == ("long " * 300).strip()
    assert [texts[i] for i in (5, 6, 7, 8)] == ["short", "No such container", "no host", ""]
    assert all(r.n_chars == len(r.text) for r in found)
    assert main_texts(table.limit(0)).count() == 0


def test_articles_of_given_pages_are_whole(spark):
    pages = spark.read.parquet(f"{data_dir('odd')}/pages.parquet").collect()
    found = {(r.page_id, r.text) for r in jobs.page_texts(spark, data_dir("odd")).collect()}
    for row in pages:
        article = re.search("<article>(.*?)(</article>|$)", row.html or "", re.S)
        blocks = re.split("</?p>|</?h1>", re.sub("</?b>", "", article[1].replace("<br>", " "))) if article else []
        blocks = [" ".join(html.unescape(b).split()) for b in blocks]
        assert (row.page_id, "\n\n".join(b for b in blocks if b)) in found
