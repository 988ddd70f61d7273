"""Main text of web pages: flat text blocks, classified by a decision tree.

A page is cut into blocks of text at block-level tags. Each block is described by its word count and
link density, those of its neighbours, and where the markup places it; a tree trained on a small
labelled table tells main text from menus, notices, adverts and the like.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.common import map_batches
from keyline.sources.tables import read_table

CONTAINERS = set("html body div section article main nav header footer aside form ul ol dl table figure details dialog menu fieldset".split())
BLOCKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption blockquote pre hr figcaption address summary legend".split())
UNREAD = set("script style noscript template title textarea select button svg iframe object canvas".split())
#: Of these, those that hold no blocks: one ends at the next block if its closing tag is missing.
UNCLOSED = set("title textarea select button svg canvas".split())
ASIDE = set("nav footer aside menu dialog".split())
#: What a page puts around its article, unless the article itself stands in it.
AROUND = set("form fieldset header".split())
#: Nouns in a class, id or role that name what isn't main text.
ASIDE_NAMES = set(
    """ad ads advert adverts advertisement advertising sponsor sponsors sponsored promo promotion banner cookie cookies consent notice alert
    popup modal overlay newsletter subscribe signup login comment comments commentlist reply replies respond disqus sidebar widget related
    recommended share sharing social menu nav navbar navigation breadcrumb breadcrumbs pager pagination toolbar footer copyright search
    contentinfo complementary""".split()
)
COMMENTS = set("comment comments reply replies".split())
#: Words that may follow such a noun without changing what it names.
STRUCTURE = set("area bar block body box button buttons container content form group icons inner item items left link links list panel posts right row section slot stories top bottom unit wrap wrapper".split())
NAME_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+|[0-9]+")


def named(names: str, nouns: set[str]) -> bool:
    """Whether one of the names means one of ``nouns``: ``cookie-notice`` and ``adSlot2`` do, ``has-sidebar`` and ``share-prices`` don't."""
    for name in names.split():
        parts = [part.lower() for part in NAME_PARTS.findall(name)]
        while len(parts) > 1 and (parts[-1] in STRUCTURE or parts[-1].isdigit()):
            parts.pop()
        if parts and parts[-1] in nouns and parts[0] not in ("has", "no", "with", "without"):
            return True
    return False


#: Labelled blocks: place (0 outside the page's article, 1 page without article element, 2 inside),
#: inside a menu, advert or the like (0 or 1), words, link density, words and link density of the
#: block before, of the block after, and whether it is main text.
LABELLED = [
    (2, 0, 8, 0.0, 6, 0.0, 60, 0.0, 1), (2, 0, 120, 0.0, 8, 0.0, 90, 0.0, 1), (2, 0, 1, 0.0, 40, 0.0, 55, 0.1, 1),
    (2, 0, 35, 0.3, 80, 0.0, 20, 0.0, 1), (2, 0, 60, 0.0, 70, 0.0, 9, 0.0, 1), (2, 0, 4, 1.0, 90, 0.0, 70, 0.0, 1),
    (2, 0, 400, 0.02, 12, 0.0, 1, 0.0, 1), (2, 0, 2, 0.0, 1, 1.0, 3, 0.0, 1), (2, 0, 15, 0.0, 0, 0.0, 0, 0.0, 1),
    (2, 0, 15, 1.0, 40, 0.0, 55, 0.1, 1), (2, 0, 2, 0.9, 60, 0.0, 80, 0.2, 1), (2, 0, 7, 0.0, 2, 1.0, 3, 1.0, 1),
    (2, 0, 3, 1.0, 3, 1.0, 2, 1.0, 0), (2, 0, 2, 1.0, 70, 0.0, 3, 1.0, 0), (2, 0, 4, 1.0, 3, 1.0, 60, 0.0, 0),
    (2, 0, 6, 0.9, 4, 1.0, 5, 1.0, 0), (2, 0, 12, 1.0, 90, 0.0, 10, 1.0, 0), (2, 0, 10, 1.0, 12, 1.0, 0, 0.0, 0),
    (2, 0, 6, 1.0, 50, 0.0, 12, 0.0, 1), (2, 0, 9, 0.9, 20, 0.0, 25, 0.0, 1), (2, 0, 5, 1.0, 3, 0.9, 90, 0.0, 0),
    (2, 0, 45, 0.2, 3, 1.0, 60, 0.0, 1), (2, 0, 30, 0.1, 60, 0.0, 3, 1.0, 1), (2, 0, 5, 1.0, 2, 1.0, 40, 0.0, 0),
    (2, 1, 12, 0.0, 80, 0.0, 60, 0.0, 0), (2, 1, 3, 1.0, 70, 0.0, 3, 1.0, 0), (2, 1, 45, 0.0, 200, 0.0, 30, 0.0, 0),
    (2, 1, 90, 0.1, 12, 0.5, 40, 0.0, 0), (2, 1, 5, 0.0, 5, 0.0, 60, 0.0, 0), (2, 1, 20, 0.4, 100, 0.0, 0, 0.0, 0),
    (0, 1, 1, 1.0, 0, 0.0, 1, 1.0, 0), (0, 1, 9, 0.0, 1, 1.0, 10, 0.0, 0), (0, 1, 14, 0.0, 90, 0.0, 0, 0.0, 0),
    (0, 1, 60, 0.0, 8, 0.0, 5, 1.0, 0), (0, 1, 130, 0.0, 50, 0.0, 70, 0.0, 0), (0, 0, 7, 0.0, 1, 1.0, 8, 0.0, 0),
    (0, 0, 70, 0.0, 90, 0.0, 12, 0.2, 0), (0, 0, 3, 1.0, 2, 1.0, 3, 1.0, 0), (0, 0, 25, 0.5, 6, 1.0, 80, 0.0, 0),
    (0, 0, 150, 0.0, 20, 0.0, 0, 0.0, 0), (0, 0, 12, 0.0, 60, 0.0, 14, 0.0, 0), (0, 0, 40, 0.0, 3, 0.0, 200, 0.0, 0),
    (0, 0, 5, 0.0, 2, 1.0, 90, 0.0, 0), (0, 0, 4, 0.0, 0, 0.0, 120, 0.0, 0), (0, 0, 9, 0.0, 60, 0.0, 45, 0.0, 0),
    (0, 0, 30, 0.0, 5, 0.0, 70, 0.0, 0), (0, 0, 8, 0.0, 3, 1.0, 30, 0.0, 0), (0, 0, 55, 0.0, 40, 0.0, 80, 0.1, 0),
    (1, 1, 2, 1.0, 1, 1.0, 2, 1.0, 0), (1, 1, 30, 0.0, 4, 1.0, 90, 0.0, 0), (1, 1, 100, 0.0, 80, 0.0, 10, 0.5, 0),
    (1, 1, 8, 0.0, 120, 0.0, 0, 0.0, 0), (1, 1, 55, 0.2, 60, 0.0, 40, 0.0, 0), (1, 1, 16, 0.0, 2, 1.0, 3, 1.0, 0),
    (1, 0, 90, 0.0, 7, 0.0, 110, 0.0, 1), (1, 0, 45, 0.1, 60, 0.0, 30, 0.0, 1), (1, 0, 25, 0.0, 50, 0.0, 3, 1.0, 1),
    (1, 0, 9, 0.0, 2, 1.0, 80, 0.0, 1), (1, 0, 5, 0.0, 90, 0.0, 70, 0.0, 1), (1, 0, 200, 0.0, 0, 0.0, 0, 0.0, 1),
    (1, 0, 6, 0.0, 45, 0.0, 95, 0.0, 1), (1, 0, 12, 0.0, 0, 0.0, 40, 0.0, 1), (1, 0, 30, 0.2, 3, 1.0, 35, 0.0, 1),
    (1, 0, 3, 1.0, 2, 1.0, 4, 1.0, 0), (1, 0, 10, 0.9, 60, 0.0, 8, 1.0, 0), (1, 0, 2, 0.0, 3, 1.0, 3, 1.0, 0),
    (1, 0, 30, 0.8, 5, 1.0, 80, 0.0, 0), (1, 0, 4, 0.0, 2, 1.0, 5, 0.0, 0), (1, 0, 6, 0.0, 5, 0.0, 4, 0.0, 0),
    (1, 0, 60, 0.7, 50, 0.6, 70, 0.8, 0), (1, 0, 3, 0.5, 100, 0.0, 2, 1.0, 0), (1, 0, 7, 0.0, 4, 1.0, 2, 1.0, 0),
]


class PageBlocks(HTMLParser):
    """Collects [text, linked characters, place, aside] for each block of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, bool, bool]] = []
        self.open: list[tuple[str, bool, int]] = [("", False, 0)]  # tag, inside an article, aside (1: if no article follows)
        self.places: dict[str, list[int]] = {tag: [] for tag in CONTAINERS}  # of each tag in ``open``
        self.parts: list[str] = []
        self.linked = self.links = 0
        self.unread: str | None = None
        self.own_aside = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.unread in UNCLOSED and tag in BLOCKS:
            self.unread = None
        if self.unread:
            return
        if tag in UNREAD:
            self.unread = tag
        elif tag == "a":
            self.links = 1
        elif tag == "br":
            self.parts.append(" ")
        elif tag in BLOCKS:
            self.end_block()
            marks = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            _, article, aside = self.open[-1]
            marked = tag not in ("html", "body", "main") and named(marks, COMMENTS if tag == "article" else ASIDE_NAMES)
            if tag in CONTAINERS:
                main = tag in ("article", "main")
                own = 2 if marked or tag in ASIDE else int(not article and (tag in AROUND or named(marks, {"header", "masthead"})))
                self.places[tag].append(len(self.open))
                self.open.append((tag, article or main, max(own, 0 if main and aside == 1 else aside)))
            else:
                self.own_aside = marked

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.parts.append(" ")

    def handle_endtag(self, tag: str) -> None:
        if self.unread:
            self.unread = None if tag == self.unread else self.unread
        elif tag == "a":
            self.links = 0
        elif tag in BLOCKS:
            self.end_block()
            if self.places.get(tag):
                i = self.places[tag][-1]
                for closed, *_ in self.open[i:]:
                    self.places[closed].pop()
                del self.open[i:]

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.parts.append(data)
            self.linked += self.links * len(data)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, article, aside = self.open[-1]
            self.blocks.append((text, min(self.linked, len(text)), article, aside > 0 or self.own_aside))
        self.parts, self.linked, self.own_aside = [], 0, False


def page_blocks(html: str | None) -> tuple[list[str], np.ndarray]:
    """The blocks of a page and their features, in the order of the labelled table."""
    parser = PageBlocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    texts = [b[0] for b in parser.blocks]
    has_article = any(b[2] for b in parser.blocks)
    own = np.array([(t.count(" ") + 1, linked / len(t)) for t, linked, *_ in parser.blocks]).reshape(-1, 2)
    edge = np.zeros((min(1, len(own)), 2))
    place = [(2 if article else 0 if has_article else 1, aside) for *_, article, aside in parser.blocks]
    return texts, np.hstack([np.array(place, float).reshape(-1, 2), own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])])


def grow_tree(rows: np.ndarray, least: int = 2) -> tuple | bool:
    """A decision tree from rows whose last column is the label: (column, bound, low side, high side)."""
    label = rows[:, -1]
    best = None
    for column in range(rows.shape[1] - 1) if 0 < label.mean() < 1 else ():
        values = np.unique(rows[:, column])
        for bound in (values[1:] + values[:-1]) / 2:
            low = label[rows[:, column] < bound]
            high = label[rows[:, column] >= bound]
            impurity = sum(len(side) * side.mean() * (1 - side.mean()) for side in (low, high))
            if min(len(low), len(high)) >= least and (best is None or impurity < best[0] - 1e-9):
                best = (impurity, column, bound)
    if best is None:
        return bool(label.mean() >= 0.5)
    _, column, bound = best
    below = rows[:, column] < bound
    return column, bound, grow_tree(rows[below], least), grow_tree(rows[~below], least)


def classify(tree: tuple | bool, row: np.ndarray) -> bool:
    while isinstance(tree, tuple):
        column, bound, low, high = tree
        tree = low if row[column] < bound else high
    return tree


def extract_main_text(df: DataFrame, id_col: str = "page_id", html_col: str = "html", labelled: list[tuple] = LABELLED) -> DataFrame:
    """For each row: (<id_col>, text), the main text of its whole page.

    Blocks are joined in page order by a line break; white space within a block becomes one space.
    A null or empty page, and one without main text, gives an empty text.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
    tree = grow_tree(np.array(labelled, float))

    def extractor():
        def extract(batch: dict) -> dict:
            out = []
            for html in batch["html"]:
                texts, features = page_blocks(html)
                out.append("\n".join(t for t, row in zip(texts, features, strict=True) if classify(tree, row)))
            return {"id": batch["id"], "text": out}

        return extract

    id_type = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, extractor, f"id {id_type}, text string").withColumnRenamed("id", id_col)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, with its URL and length."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    texts = extract_main_text(pages.select(F.struct("page_id", "url").alias("page"), "html"), "page")
    return texts.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
