"""Main text of web pages, from flat text blocks and a decision tree.

A page is cut into flat blocks: runs of text between block-level tags. What a
block is follows from its number of words, the share of them inside links, the
same two figures of the blocks before and after it, the longest plain text
nearby, and whether the innermost marked element around it is an article or
page furniture (menu, footer, advert, form, comments). A small decision tree
over these figures, learned from pages whose main text is known, says which
blocks belong to the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixcast.llm.text import prepare, release_memory

#: Elements that end one block of text and start another; all others run on within the text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
#: Block elements that never hold others of note; they may stay open in careless markup.
LEAF_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 hr li dd dt td th tr pre caption legend summary".split())
#: Elements whose text is not shown as text of the page.
UNSEEN_TAGS = frozenset("noscript template svg math select button object audio video canvas datalist".split())
#: Elements and ARIA roles that hold page furniture.
FURNITURE_TAGS = frozenset("nav footer aside dialog menu".split())
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar".split())
#: Words in class names and ids of page furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs byline comment comments consent cookie cookies "
    "disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice overlay pager pagination popup "
    "promo promotion recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe teaser toolbar widget".split()
)
#: Of these, the ones under which even an article is furniture.
READER_NAMES = frozenset("comment comments disqus replies reply respond".split())
#: First parts of class names that say what the rest of the page has, as in ``has-sidebar``.
STATE_PREFIXES = frozenset("has with no without is js".split())

_TAG = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(?:script|style|title|textarea|iframe|noframes|xmp)(?=[\s/>])(?:.*?</(?:script|style|title|textarea|iframe|noframes|xmp)(?=[\s/>])[^>]*(?:>|\Z)|.*\Z)"
    r"|(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<more>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z|[\"'][^>]*(?:>|\Z))"
    r"|[!?/][^>]*(?:>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

OPEN, ARTICLE, FURNITURE, LASTING = 0, 1, 2, 3


def _place(tag: str, attributes: str, around: int) -> int:
    """What an element makes of the text in it, given what is around it."""
    if around == LASTING:
        return around
    names: set[str] = set()
    roles: set[str] = set()
    if attributes and tag not in ("html", "body"):
        for kind, *values in _NAMES.findall(attributes):
            value = "".join(values)
            if kind.lower() == "role":
                roles |= set(value.lower().split())
            else:
                for name in value.split():
                    parts = [p.lower() for p in _PART.findall(name)]
                    if parts and parts[0] not in STATE_PREFIXES:
                        names.update(parts)
    if tag in FURNITURE_TAGS or roles & FURNITURE_ROLES or names & READER_NAMES:
        return LASTING
    if tag in ("article", "main") or "main" in roles:
        return ARTICLE
    if tag == "header":
        return around if around == ARTICLE else FURNITURE
    if tag == "form" or names & FURNITURE_NAMES:
        return FURNITURE
    return around


@dataclass
class Blocks:
    """The flat text blocks of one page, in page order."""

    texts: list[str]
    figures: np.ndarray


def blocks(html: str | None) -> Blocks:
    """Cut a page into text blocks, with the figures by which they are judged.

    References are decoded, white space becomes one space, and text that a page
    doesn't show (scripts, styles, comments) is left out. Unclosed and wrongly
    nested tags are closed by the nearest open element around them.
    """
    html = html or ""
    texts: list[str] = []
    counts: list[tuple[int, int, int]] = []
    held: list[str] = []
    linked = 0
    stack: list[tuple[str, int]] = []
    opened: dict[str, int] = {}
    place, unseen, link = OPEN, 0, -1

    def finish() -> None:
        nonlocal linked
        words = "".join(held).split()
        if words:
            texts.append(" ".join(words))
            counts.append((len(words), min(linked, len(words)), place))
        held.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw and not unseen:
            held.append(unescape(raw) if "&" in raw else raw)
            if link >= 0:
                linked += len(held[-1].split())

    at = 0
    for found in _TAG.finditer(html):
        add(html[at : found.start()])
        at = found.end()
        tag = (found["name"] or "").lower()
        if tag == "br":
            held.append(" ")
        elif tag == "a":
            link = -1 if found["end"] else len(stack)
        elif tag in BLOCK_TAGS or tag in UNSEEN_TAGS:
            if tag in BLOCK_TAGS:
                finish()
            if tag in LEAF_TAGS:
                continue
            if not found["end"]:
                stack.append((tag, place))
                opened[tag] = opened.get(tag, 0) + 1
                unseen += tag in UNSEEN_TAGS
                place = _place(tag, found["more"], place)
            elif opened.get(tag):
                closed = ""
                while closed != tag:
                    closed, place = stack.pop()
                    opened[closed] -= 1
                    unseen -= closed in UNSEEN_TAGS
                if len(stack) < link:
                    link = -1
    add(html[at:])
    finish()
    return Blocks(texts, _figures(np.array(counts, dtype=float).reshape(-1, 3)))


#: What the tree looks at, for each block.
FIGURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "plain_nearby", "in_article", "in_furniture")


def _figures(counts: np.ndarray) -> np.ndarray:
    words, links = counts[:, 0], counts[:, 1] / np.maximum(counts[:, 0], 1)
    plain = np.pad(counts[:, 0] - counts[:, 1], 3)
    nearby = np.max([plain[i : i + len(words)] for i in range(7)], axis=0) if len(words) else words
    before, after = (lambda x: np.concatenate([[0.0], x])[: len(x)]), (lambda x: np.concatenate([x[1:], [0.0]])[: len(x)])
    place = counts[:, 2]
    return np.column_stack(
        [words, links, before(words), before(links), after(words), after(links), nearby, place == ARTICLE, place >= FURNITURE]
    )


@dataclass
class Tree:
    """A binary decision tree: rows with ``figure <= cut`` go left."""

    share: float
    figure: int = -1
    cut: float = 0.0
    left: Tree | None = None
    right: Tree | None = None

    def predict(self, figures: np.ndarray) -> np.ndarray:
        """The share of article blocks in each row's leaf."""
        if self.left is None or self.right is None:
            return np.full(len(figures), self.share)
        low = figures[:, self.figure] <= self.cut
        out = np.empty(len(figures))
        out[low], out[~low] = self.left.predict(figures[low]), self.right.predict(figures[~low])
        return out


def grow(figures: np.ndarray, label: np.ndarray, depth: int = 6, least: int = 4) -> Tree:
    """Grow a tree by the splits that lower Gini impurity most; leaves hold ``least`` rows or more."""
    n, tree = len(label), Tree(float(label.mean()) if len(label) else 0.0)
    if depth == 0 or n < 2 * least or tree.share in (0.0, 1.0):
        return tree
    best = n * tree.share * (1 - tree.share) - 1e-9
    for figure in range(figures.shape[1]):
        order = np.argsort(figures[:, figure], kind="stable")
        values, hits = figures[order, figure], np.cumsum(label[order])
        size = np.arange(1, n)
        left, right = hits[:-1] / size, (hits[-1] - hits[:-1]) / (n - size)
        impurity = size * left * (1 - left) + (n - size) * right * (1 - right)
        impurity[(values[1:] == values[:-1]) | (size < least) | (n - size < least)] = np.inf
        i = int(np.argmin(impurity))
        if impurity[i] < best:
            best, tree.figure, tree.cut = impurity[i], figure, float(values[i] + values[i + 1]) / 2
    if tree.figure >= 0:
        low = figures[:, tree.figure] <= tree.cut
        tree.left, tree.right = grow(figures[low], label[low], depth - 1, least), grow(figures[~low], label[~low], depth - 1, least)
    return tree


def fit(pages: DataFrame, most: int = 5000) -> Tree:
    """Learn from pages (``html``, ``text``) whose main text is known, one block a line.

    A block is labelled as article text if it is one of the lines. The table is
    small and labelled by hand, so it is read on the driver: ``most`` pages at
    the most. Null pages count as empty; without any block the tree keeps nothing.
    """
    figures, label = [np.zeros((0, len(FIGURES)))], [np.zeros(0)]
    for row in pages.select("html", "text").limit(most).collect():
        found, lines = blocks(row["html"]), set((row["text"] or "").split("\n"))
        figures.append(found.figures)
        label.append(np.array([t in lines for t in found.texts], dtype=float))
    return grow(np.concatenate(figures), np.concatenate(label))


def extract(html: Column, pages: DataFrame, tree: Tree) -> Column:
    """The main text of a page: its article blocks in page order, one a line.

    Works on whole pages of any length, in time that grows with it. A null or
    empty page, and one without article text, gives an empty text. ``pages`` is
    the table that ``html`` is taken from.
    """
    prepare(pages.sparkSession)

    @F.pandas_udf("string")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            cut = [blocks(h) for h in batch]
            kept = iter(tree.predict(np.concatenate([b.figures for b in cut])) >= 0.5 if cut else [])
            yield pd.Series(["\n".join([t for t in b.texts if next(kept)]) for b in cut], dtype=object)
        release_memory()

    return main_text(html)
