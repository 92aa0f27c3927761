"""The main text of web pages.

Nearest-URL page differencing: pages of one host whose paths are close to each other come
from one template, so text lines that both have belong to the template.  Each page is
paired with its nearest neighbour by path, their lines are aligned by longest common
subsequence, and shared lines are deleted.  Markup confines this: what a page declares as
its article is kept whole, since authors repeat sentences too, and what it declares as menu,
footer, form, advert and the like is left out even where its words differ between pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.tables import corpus_table

# Elements that end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section table tbody td tfoot th thead tr ul".split()
)
# Elements that never hold main text.
LEFT_OUT = frozenset(
    "aside button footer form head iframe nav noscript object script select style svg template textarea title".split()
)
# Words in a class or id that mark such parts.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus menu "
    "nav navbar navigation newsletter notice popup promo related share sidebar social sponsor sponsored".split()
)
ARTICLES = frozenset(("article", "main"))
# Elements that the next one of their kind closes; a paragraph ends at any block.
UNCLOSED = frozenset("dd dt li p td th tr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Neighbours that share more than this part of their lines are copies and tell nothing.
COPY = 0.8


def _is_left_out(tag: str, attrs: dict[str, str | None], in_article: bool) -> bool:
    names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower()
    if tag in ("html", "body", "main"):
        return False
    if tag == "article":  # its class often lists topics, so only whole names count
        return not LEFT_OUT_NAMES.isdisjoint(names.split())
    if tag in LEFT_OUT or "hidden" in attrs or (tag == "header" and not in_article):
        return True
    names = re.sub(r"\b(?:has|no|with|without)[-_]\w+", "", names)
    return not LEFT_OUT_NAMES.isdisjoint(re.findall("[a-z]+", names))


class PageLines(HTMLParser):
    """Text lines of a page, each with whether it stands in a declared article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool]] = []
        self.open: list[tuple[str, bool]] = []  # open elements, and whether each is left out
        self.hidden = self.articles = 0
        self.text: list[str] = []

    def _end_block(self) -> None:
        line = " ".join("".join(self.text).split())
        if line:
            self.lines.append((line, self.articles > 0))
        self.text = []

    def _close(self, at: int) -> None:
        """Close the open element at this place and all inside it."""
        for tag, hide in self.open[at:]:
            self.hidden -= hide
            self.articles -= tag in ARTICLES
        del self.open[at:]

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self._end_block()
            if self.open and self.open[-1][0] in ("p", tag) and self.open[-1][0] in UNCLOSED:
                self._close(len(self.open) - 1)
        elif tag == "br":
            self.text.append(" ")
        if tag not in VOID:
            hide = _is_left_out(tag, dict(attrs), self.articles > 0)
            self.open.append((tag, hide))
            self.hidden += hide
            self.articles += tag in ARTICLES

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self._end_block()
        for at in reversed(range(len(self.open))):
            if self.open[at][0] == tag:
                self._close(at)
            elif tag in BLOCKS or self.open[at][0] not in BLOCKS:
                continue
            return

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_data(self, data):
        if not self.hidden:
            self.text.append(data)


def page_lines(html: str | None) -> list[tuple[str, bool]]:
    page = PageLines()
    page.feed(html or "")
    page.close()
    page._end_block()
    return page.lines


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of both."""
    in_both = set(a) & set(b)
    x, y = [i for i, line in enumerate(a) if line in in_both], [line for line in b if line in in_both]
    length = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
    for i in reversed(range(len(x))):
        for j in reversed(range(len(y))):
            same = a[x[i]] == y[j]
            length[i][j] = length[i + 1][j + 1] + 1 if same else max(length[i + 1][j], length[i][j + 1])
    found, i, j = set(), 0, 0
    while i < len(x) and j < len(y):
        if a[x[i]] == y[j]:
            found.add(x[i])
            i, j = i + 1, j + 1
        elif length[i + 1][j] >= length[i][j + 1]:
            i += 1
        else:
            j += 1
    return found


def _closeness(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def main_text(lines: list[tuple[str, bool]], neighbours: list[list[tuple[str, bool]]]) -> str:
    """Text of a page, given its neighbours' lines, nearest first."""
    if any(inside for _, inside in lines):
        lines = [line for line in lines if line[1]]
    own = [line for line, _ in lines]
    free = [line for line, inside in lines if not inside]
    for other in neighbours if free else []:
        theirs = [line for line, _ in other]
        if len(set(own) & set(theirs)) > COPY * min(len(set(own)), len(set(theirs)) or 1):
            continue
        shared = common_lines(own, theirs)
        return "\n".join(line for i, (line, inside) in enumerate(lines) if inside or i not in shared)
    return "\n".join(own)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` (empty if there is none) of every row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``.  A page without a neighbour on its host,
    or without a url, is judged by its markup alone.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before: tuple | None = None
        for batch in batches:
            parsed = [page_lines(html) for html in batch["html"]]
            pages = list(zip(batch["_host"], batch["_path"], parsed, strict=True))
            texts = []
            for i, (host, path, lines) in enumerate(pages):
                near = [p for p in (pages[i - 1] if i else before, pages[i + 1] if i + 1 < len(pages) else None) if p]
                near = [p for p in near if host and p[0] == host]
                near.sort(key=lambda p: -_closeness(p[1], path))
                texts.append(main_text(lines, [p[2] for p in near]))
            before = pages[-1] if pages else before
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})

    url = F.coalesce("url", F.lit(""))
    return (
        pages.select(
            "page_id",
            "url",
            "html",
            F.lower(F.regexp_extract(url, r"^[A-Za-z][^:/?#]*://([^/?#]*)", 1)).alias("_host"),
            F.regexp_extract(url, r"^[A-Za-z][^:/?#]*://[^/?#]*([^?#]*)", 1).alias("_path"),
        )
        .repartitionByRange("_host", "_path", "page_id")
        .sortWithinPartitions("_host", "_path", "page_id")
        .mapInPandas(extract, "page_id long, url string, text string")
    )


def page_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with its length."""
    return extract_text(corpus_table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
