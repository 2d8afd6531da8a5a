"""The main text of web pages, found with the help of the other pages of a host.

Pages of a host share a template.  On each page, the elements that could hold the
article are scored by the prose and the clutter in them.  A page votes for the path
of its best one: tags and classes from the top, without numbers.  Spark counts the
votes of a host.  Every page is then read again, and its text taken from the
element on the host's winning path, or on the next one if it has none there.  So a
page with little text or much clutter of its own follows the rest of its host.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odocheck.llm.tables import read_table, saved

#: Share of a host's votes that makes a path a winner beside the first one.
SHARE = 0.1
#: Share of the best element's prose that a smaller one within it must hold to replace it.
MOST = 0.8

#: Elements that may hold several lines of text.
CONTAINERS = set("html body main article section div header ul ol dl table tbody tr td th center details fieldset figure blockquote hgroup".split())
#: Elements that are a line of text of their own.
LINES = set("p h1 h2 h3 h4 h5 h6 li dt dd pre address figcaption caption summary hr thead tfoot".split())
#: Elements that may stand within a line, whose text is never shown or no part of it.
SKIPPED = set("script style noscript template iframe object svg canvas audio video select button textarea title".split())
#: Elements that are no part of an article, whatever they hold.
CLUTTER = SKIPPED | set("nav footer aside form menu search dialog".split())
#: Words in the class, id or role of an element that is no part of an article.
CLUTTER_WORDS = set(
    "ad ads adbox adslot advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar aside footer toolbar cookie cookies consent gdpr notice notification alert popup modal overlay "
    "newsletter subscribe subscription signup login search share sharing social related recommended recommendations pagination pager "
    "widget complementary contentinfo skip".split())
#: The same for what readers say below it.
COMMENT_WORDS = set("comment comments commentlist disqus respond reply replies discussion".split())
#: Words before one of the above that make it a remark on the layout.
LAYOUT_WORDS = {"no", "has", "with", "without"}
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")


# Each pattern always matches to the end of what it began, or of the page, so that reading takes time in proportion to the page.
_ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+"
TAG = re.compile(rf"<!---?>|<!--(?:.*?--!?>|.*)|<(/?)([A-Za-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.DOTALL)
ATTRIBUTE = re.compile(r"([^\s=/\"']++)(?:\s*+=\s*+(?:\"([^\"]*+)|'([^']*+)|([^\s\"']++)))?+")
#: Elements whose content is no markup.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>]|\Z)", re.IGNORECASE) for tag in ("script", "style", "textarea", "iframe", "noembed", "xmp")}


class Page:
    """The elements of a page that hold lines of text, and these lines in order.

    Elements have numbers, parents lower ones than their children; number 0 holds
    all others.  Missing and surplus end tags are fine.
    """

    def __init__(self, html: str) -> None:
        self.tags, self.kinds, self.parents, self.paths = [""], [""], [0], [b""]
        self.lines: list[tuple[int, str, int, bool]] = []  # element, text, characters in links, whether a heading
        self.open, self.times_open = [0], Counter()
        self.text: list[str] = []
        self.linked, self.in_link, self.heading = 0, False, False
        at = 0
        while found := TAG.search(html, at):
            self.add_text(html[at:found.start()])
            at, (end, tag) = found.end(), found.group(1, 2)
            if tag and end:
                self.end_tag(tag.lower())
            elif tag:
                tag = tag.lower()
                self.start_tag(tag, found.group(3))
                if tag in RAW:
                    close = RAW[tag].search(html, at)
                    at = close.start() if close else len(html)
        self.add_text(html[at:])
        self.end_line()

    def add_text(self, text: str) -> None:
        if text and self.tags[self.open[-1]] not in SKIPPED:
            self.text.append(unescape(text))
            if self.in_link:
                self.linked += len(text.strip())

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((self.open[-1], text, self.linked, self.heading))
        self.text, self.linked, self.heading = [], 0, False

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.in_link = True
        elif tag in LINES:
            self.end_line()
            self.heading = tag in ("h1", "h2", "h3", "h4", "h5", "h6")
        elif tag in CONTAINERS or tag in CLUTTER:
            if self.tags[self.open[-1]] == "title":
                self.close("title")
            if tag not in SKIPPED:
                self.end_line()
            above = self.open[-1]
            self.open.append(len(self.tags))
            self.times_open[tag] += 1
            given = {name.lower(): unescape(a or b or c) for name, a, b, c in ATTRIBUTE.findall(attributes)}
            names = sorted(re.sub("[0-9]{3,}", "#", given.get("class", "")).split())
            path = self.paths[above] + ".".join([tag, *names]).encode("utf-8", "replace")
            self.tags.append(tag)
            self.kinds.append(kind_of(tag, given))
            self.parents.append(above)
            self.paths.append(hashlib.blake2b(path, digest_size=8).digest())

    def end_tag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif tag in LINES:
            self.end_line()
        elif tag in SKIPPED:
            self.close(tag)
        elif tag in CONTAINERS or tag in CLUTTER:
            self.end_line()
            self.in_link = False
            self.close(tag)

    def close(self, tag: str) -> None:
        """Close the innermost open element of that tag, and all within it."""
        closed = ""
        while self.times_open[tag] and closed != tag:
            closed = self.tags[self.open.pop()]
            self.times_open[closed] -= 1


def kind_of(tag: str, attrs: dict[str, str]) -> str:
    """``clutter``, ``comments``, ``header`` or nothing in particular, by an element's tag and names."""
    if tag in ("html", "body"):
        return ""
    if tag in CLUTTER or "hidden" in attrs or re.search(r"display\s*:\s*none", attrs.get("style", "")):
        return "clutter"
    kind = "header" if tag == "header" else ""
    for name in [*attrs.get("class", "").split(), attrs.get("id", ""), attrs.get("role", "")]:
        words = [w.lower() for w in WORDS.findall(name)]
        if words and words[0] not in LAYOUT_WORDS:
            if COMMENT_WORDS.intersection(words):
                return "comments"
            if CLUTTER_WORDS.intersection(words):
                kind = "clutter"
            elif not kind and {"header", "masthead"}.intersection(words):
                kind = "header"
    return kind


def scores(page: Page) -> list[int]:
    """For each element the characters of its prose less those of its menus; 0 if it is no part of an article."""
    total = [0] * len(page.tags)
    for element, text, linked, _ in page.lines:
        total[element] += len(text) if 2 * linked < len(text) else -len(text)
    for e in range(len(total) - 1, 0, -1):
        if not page.kinds[e]:
            total[page.parents[e]] += total[e]
    within = [""] * len(total)  # an article may stand in what looks like clutter, but not among comments
    for e in range(1, len(total)):
        above, named = within[page.parents[e]], page.tags[e] in ("article", "main")
        within[e] = "comments" if above == "comments" else page.kinds[e] or ("" if named else above)
    return [0 if kind else n for n, kind in zip(total, within)]


def best_element(page: Page, total: list[int]) -> int | None:
    """The element that most likely is the article; None without prose."""
    most = max(total)
    if most <= 0:
        return None
    for tag in ("article", "main"):
        named = [e for e, n in enumerate(total) if page.tags[e] == tag and 2 * n >= most]
        if named:
            return max(named, key=lambda e: total[e])
    return max(e for e, n in enumerate(total) if n >= MOST * most)


def text_of(page: Page, element: int | None) -> str:
    """The lines of an element without the clutter in it; of a header in it the headings."""
    if element is None:
        return ""
    inside = [""] * len(page.tags)
    inside[element] = "all"
    for e in range(element + 1, len(inside)):
        above = inside[page.parents[e]]
        inside[e] = above if not page.kinds[e] else "headings" if above and page.kinds[e] == "header" else ""
    if page.tags[element] in ("", "html", "body"):
        inside = ["" if i == "headings" else i for i in inside]
    return "\n".join(text for e, text, _, heading in page.lines if inside[e] == "all" or (heading and inside[e]))


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = []
        for html in batch["html"]:
            page = Page(html.as_py() or "")
            best = best_element(page, scores(page))
            paths.append(None if best is None else page.paths[best])
        yield pa.record_batch([batch["host"], pa.array(paths, pa.binary())], ["host", "path"])


def winning_paths(pages: DataFrame) -> DataFrame:
    """Per ``host`` the paths with at least ``SHARE`` of the votes, and the first one in any case, by votes: ``winners``."""
    votes = saved(pages.select("host", "html").mapInArrow(_votes, "host string, path binary").where("path IS NOT NULL")
                  .groupBy("host", "path").agg(F.count("*").alias("n")), "path-votes")
    first = votes.groupBy("host").agg(F.sum("n").alias("all"), F.max(F.struct("n", "path"))["path"].alias("first"))
    return (votes.join(first, "host").where((F.col("n") >= SHARE * F.col("all")) | (F.col("path") == F.col("first")))
            .groupBy("host").agg(F.sort_array(F.collect_list(F.struct("n", "path")), asc=False)["path"].alias("winners")))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, winners in zip(batch["html"], batch["winners"]):
            page = Page(html.as_py() or "")
            total = scores(page)
            best: dict[bytes, int] = {}  # of the elements on a path
            for e, path in enumerate(page.paths):
                if total[e] > (total[best[path]] if path in best else 0):
                    best[path] = e
            chosen = next((best[path] for path in winners.as_py() or [] if path in best), None)
            texts.append(text_of(page, best_element(page, total) if chosen is None else chosen))
        yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """The article of every page as plain text.

    ``pages`` needs ``page_id`` (an integer), ``url`` and ``html``; other columns are
    ignored.  Returns one row per row: ``page_id``, ``url``, ``text`` and ``n_chars`` (its
    code points).  Menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and readers' comments are left out.  Character references are
    decoded, white space within a line of text is one space, and lines are joined
    by line feeds in the order of the page.  NULL or empty html, and a page without
    prose, give an empty text.  Pages without a host in their url count as one host.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host"))
    winners = saved(winning_paths(pages), "winning-paths")
    return (pages.join(winners, "host", "left").select("page_id", "url", "html", "winners")
            .mapInArrow(_texts, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long")))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(read_table(spark, tables_dir, "pages"))
