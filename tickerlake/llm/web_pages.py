"""Main text of web pages, from the container that the pages of a host agree on.

Pages of one host share a template.  Each page names the container that holds
most of its text, written as a path of tags and class names with digits
generalised.  Every page has one vote, and the path with most votes in its host
is used to extract all pages of the host, so a page whose own text would
mislead follows the others.  A page without that container, or without a host,
uses its own choice.

Menus, page headers, footers, sidebars, notices, adverts, forms and reader
comments are left out wherever they stand.  They are known by tag or by class
name.  A page that is null, empty or has no text gives an empty text; broken,
cut off or deeply nested markup is read as far as it goes.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from tickerlake.llm.frames import saved

# Share of a page's text that its main container must hold.
SHARE = 0.75

_UNSEEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|template|noscript|iframe|svg|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.S | re.I
)
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""")
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_CONTAINERS = {"div", "section", "article", "main", "td", "center"}
_BLOCKS = _CONTAINERS | set(
    "html body p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr th blockquote pre figure figcaption"
    " address details summary hgroup nav header footer aside form fieldset legend dialog menu select button object".split()
)
_LEFT_OUT = set("nav footer aside form fieldset dialog menu select button object".split())
# An open element of the second kind ends where one of the first kind begins.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Words in class names, ids and roles of parts that are not the article.
_BOILERPLATE = set(
    "nav navbar navigation navigate menu breadcrumb breadcrumbs pagination pager toolbar masthead banner footer sidebar aside"
    " widget complementary contentinfo cookie cookies consent gdpr notice notices notification alert popup modal overlay"
    " ad ads adv advert adverts advertisement advertisements advertising adsense adslot sponsor sponsored promo promotion"
    " newsletter subscribe subscription signup login search form share sharing social related recommended"
    " comment comments commentlist disqus reply replies respond".split()
)
_PAGE_HEADER = {"header", "topbar"}
_ARTICLE = {"article", "post", "entry", "story", "content", "main"}
# Names such as "has-sidebar" or "no-ads" describe the page, not the part.
_DESCRIBES = {"has", "with", "no", "without", "is", "not"}


class Page:
    """Text blocks of one page and the tree of container paths that they stand in.

    Containers with equal paths share a node.  Node 0 is the page itself, and a node comes after its parent.
    """

    def __init__(self, html: str | None):
        self.parents, self.labels, self.index = [-1], [""], {}
        self.plain = [0]  # characters outside links, directly in each node
        self.blocks: list[tuple[int, str]] = []
        self._read(_UNSEEN.sub(" ", html or ""))

    def _node(self, parent: int, label: str) -> int:
        node = self.index.setdefault((parent, label), len(self.parents))
        if node == len(self.parents):
            self.parents.append(parent)
            self.labels.append(label)
            self.plain.append(0)
        return node

    def _read(self, html: str) -> None:
        # Open elements as (tag, node, left out, inside an article).
        stack, tags, text, linked, in_link, at = [("", 0, False, False)], Counter(), [], 0, False, 0

        def add(piece: str) -> None:
            nonlocal linked
            if piece and not stack[-1][2]:
                text.append(unescape(piece) if "&" in piece else piece)
                linked += len(piece) if in_link else 0

        def end_block() -> None:
            nonlocal linked
            if text:
                if block := " ".join("".join(text).split()):
                    self.blocks.append((stack[-1][1], block))
                    self.plain[stack[-1][1]] += max(len(block) - linked, 0)
                text.clear()
                linked = 0

        def pop() -> None:
            tags[stack.pop()[0]] -= 1

        for match in _TAG.finditer(html):
            add(html[at : match.start()])
            at = match.end()
            closing, tag, attributes = match.group(1, 2, 3) if match.group(2) else match.group(4, 5, 6)
            tag = (tag or "").lower()
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                add(" ")
            elif tag == "hr":
                end_block()
            elif tag in _BLOCKS:
                end_block()
                if closing:
                    if tags[tag]:
                        while stack[-1][0] != tag:
                            pop()
                        pop()
                    continue
                if stack[-1][0] == "p":
                    pop()
                while stack[-1][0] in _ENDS.get(tag, ()):
                    pop()
                _, node, out, article = stack[-1]
                # Class names of the whole page tell which parts it has.
                names = _names(attributes) if attributes and tag not in ("html", "body") else []
                out = out or tag in _LEFT_OUT or (tag == "header" and not article) or _is_boilerplate(tag, names, article)
                article = article or tag in ("article", "main") or any(_ARTICLE & set(words) for words, _ in names)
                if tag in _CONTAINERS and not out:
                    classes = sorted({re.sub(r"\d+|>", "#", name) for _, name in names if name})
                    node = self._node(node, ".".join([tag, *classes]))
                stack.append((tag, node, out, article))
                tags[tag] += 1
        add(html[at:])
        end_block()

    def best_path(self) -> str:
        """Path of the deepest container with most of the page's text; empty if only the page itself has it."""
        inside = self.plain.copy()
        for node in range(len(inside) - 1, 0, -1):
            inside[self.parents[node]] += inside[node]
        best = 0
        for node in range(1, len(inside)):
            # Above half of the text, the containers that qualify lie within each other.
            whole = self.labels[best].split(".")[0] == "article"
            if self.parents[node] == best and not whole and inside[node] >= max(SHARE * inside[0], 1):
                best = node
        path = []
        while best:
            path.append(self.labels[best])
            best = self.parents[best]
        return ">".join(reversed(path))

    def text(self, path: str | None) -> str:
        """Blocks inside the containers at `path`, or at the page's own best path where that has none."""
        for steps in (path, self.best_path()):
            node = 0
            for label in (steps or "").split(">") if steps else []:
                node = self.index.get((node, label), -1)
            if node > 0 or steps == "":
                inside = [False] * len(self.parents)
                for i, parent in enumerate(self.parents):
                    inside[i] = i == node or (i > 0 and inside[parent])
                if found := [block for at, block in self.blocks if inside[at]]:
                    return "\n\n".join(found)
        return ""


def _names(attributes: str) -> list[tuple[list[str], str]]:
    """Words of each class name, id and role, and the name itself if it is a class name."""
    found = []
    for kind, value in _NAMES.findall(attributes):
        for name in value.strip("\"'").split():
            words = [w.lower() for w in _WORDS.findall(name)]
            found.append((words, name.lower() if kind.lower() == "class" else ""))
    return found


def _is_boilerplate(tag: str, names: list[tuple[list[str], str]], article: bool) -> bool:
    for words, _ in names:
        if _DESCRIBES & set(words):
            continue
        # An article's own class names often list its topics, so only a name that begins so counts there.
        told = words[:1] if tag in ("article", "main") else words
        if _BOILERPLATE & set(told) or (not article and _PAGE_HEADER & set(told) and not _ARTICLE & set(words)):
            return True
    return False


@pandas_udf(T.StringType())
def container_path(html: pd.Series) -> pd.Series:
    """The container that each page names as its main one."""
    return html.map(lambda page: Page(page).best_path())


@pandas_udf(T.StringType())
def text_at(html: pd.Series, path: pd.Series) -> pd.Series:
    """Main text of each page, read at the given container path."""
    return pd.Series([Page(page).text(where) for page, where in zip(html, path)], dtype=object)


def host_of(url: Column) -> Column:
    """Host part of a web address in lower case; null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path): the container that most pages of each host name; of equally many votes, the first path in text order."""
    votes = (
        pages.select(host_of(F.col("url")).alias("host"), container_path("html").alias("path"))
        .where(F.col("host").isNotNull() & (F.col("path") != ""))
        .groupBy("host", "path")
        .agg(F.count(F.lit(1)).alias("votes"))
    )
    ranked = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    return votes.withColumn("place", F.row_number().over(ranked)).where("place = 1").select("host", "path")


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page.

    Repeated rows and other columns do not matter.  The paths, one row for each
    host, are saved first: Spark then knows their size, and leaves the pages
    where they are if the paths are small enough to broadcast.
    """
    pages = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))
    found = pages.withColumn("host", host_of(F.col("url"))).join(saved(host_paths(pages), "host-paths"), "host", "left")
    return found.select("page_id", "url", text_at("html", "path").alias("text")).select(
        "*", F.length("text").cast("long").alias("n_chars")
    )
