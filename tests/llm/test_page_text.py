"""Main texts of pages that the tests make up: clutter, broken markup and templates without telling names."""

from __future__ import annotations

import random
import time

import pytest

from odocheck.llm import page_text
from odocheck.llm.page_text import Page, best_element, scores, text_of


def alone(html: str) -> str:
    page = Page(html)
    return text_of(page, best_element(page, scores(page)))


@pytest.mark.parametrize("html,text", [
    ("", ""),
    ("just text &amp; &lt;p&gt; more", "just text & <p> more"),
    ("<div><script>if (a < b) { '</p>' }</script><style>p{}</style></div>", ""),
    ("<article><h1>Title</h1><p>One\n\t two&nbsp;three <b>four</b>five<br>six<p>Seven <script>x</script>eight", "Title\nOne two three fourfive six\nSeven eight"),
    ("<nav><a>Home</a></nav><div class='ad'>Buy<article><p>Said here</article><footer>End</footer>", "Said here"),
    ("<article><p>Before</p><!-- never closed <p>After</p>", "Before"),
    ("<article><p>Before</p><p class='cut", "Before"),
    ("<article><p>a&copy b &#x41;</p></article>", "a© b A"),
    ("<title>Name<body><main><p>Text of the page</p></main>", "Text of the page"),
])
def test_single_pages(html, text):
    assert alone(html) == text


def test_clutter_by_name():
    assert alone("""<html><body class="no-sidebar"><header><h1>The site</h1></header>
      <div id="cookie-notice">We use cookies, as all sites do, and tell you at length.</div>
      <div class="wrap"><div class="post"><header class="post-header"><h1>Title</h1><i>by me</i></header><p>First.</p>
      <div class="ad-slot">Buy now</div><ul><li>one</li><li>two</li></ul><form>Your name <input></form><p>Last.</p></div>
      <div class="comments"><article><p>A comment that is far longer than what it is about, as happens.</p></article></div></div>
      <aside>Elsewhere</aside><footer>&copy; us</footer></body></html>""") == "Title\nFirst.\none\ntwo\nLast."


def test_short_pages_follow_their_host(spark):
    rng = random.Random(2)

    def page(i: int, words: int) -> str:
        said = " ".join(rng.choice(["word", "other", "third"]) for _ in range(words))
        return f"<body><div class='u1'><p>Said by readers, {'at length, ' * 12}each time.</p></div><div class='u2 n{1000 + i}'><p>{said} {i}</p></div></body>"

    long, short = [page(i, 200) for i in range(9)], page(9, 2)
    rows = [(i, f"https://site.example/{i}", html, 1) for i, html in enumerate([*long, short])]
    rows += [(20, None, None, 1), (21, "no url", "", 1), (22, "https://me@other.example:80/", short, 1), (22, "https://me@other.example:80/", short, 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host int")
    got = page_text.main_texts(pages).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    assert all(texts[i] == long[i].split("<p>")[2].split("</p>")[0] for i in range(9))
    assert texts[9] == short.split("<p>")[2].split("</p>")[0]
    assert texts[20] == texts[21] == ""
    assert page_text.main_texts(pages.where("false")).collect() == []


def test_odd_markup_takes_time_in_proportion():
    start = time.time()
    for part in ('<a href="', "<!--", "<", "&#", "<script>", "</", "<a b='", "<div>", "</section><div>"):
        alone(part * 30_000)
    assert time.time() - start < 20
