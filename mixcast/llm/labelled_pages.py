"""A small table of pages whose main text is known, to learn main text extraction from.

The pages are made up: every way to hold an article meets every article below,
with furniture taken in turn, once marked by elements and class names as most
sites do and once in plain ``div`` elements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_LONG = (
    "The ferry left the harbour an hour late because the captain wanted to wait for the mail, and by the time it reached "
    "the outer islands the wind had turned and most of the passengers had gone below to sleep."
)
_LINKED = 'The committee published <a href="/r">its second report</a> in spring, which asks for smaller classes and longer breaks.'
_MIDDLE = "Two of the bridges were rebuilt with stone from the old quarry north of the town."
_SHORT = "Nobody had expected that."
_REMARK = "I took this ferry every summer as a child, and I can't remember a single crossing that left on time or arrived without a story to tell."
_NOTICE = "We count visits and keep you logged in with small files that stay on your device for up to a year."

#: Articles: a heading and paragraphs.
ARTICLES = (
    ("Late again", [_LONG, _LONG, _SHORT, _LONG]),
    ("What the report says about schools in the north", [_LINKED, _LONG, _MIDDLE, _LINKED]),
    ("Stone bridges", [_MIDDLE, _SHORT, "Why?", _LONG, "Yes.", _MIDDLE]),
    ("A note", [_SHORT]),
    ("Short lines", ["One.", "Two and three.", _SHORT, "Done."]),
    ("Sources", [_LONG, '<a href="/a">The first volume of the annals</a>', '<a href="/b">The second volume</a>', _MIDDLE]),
)

#: Ways to hold an article.
HOLDERS = (
    "<article><h1>{title}</h1>{body}</article>",
    "<article><header><h1>{title}</h1></header>{body}</article>",
    '<main id="top"><h2>{title}</h2>{body}</main>',
    '<div class="entry"><h1>{title}</h1>{body}</div>',
    "<table><tr><td><h1>{title}</h1>{body}</td></tr></table>",
    "<div><h1>{title}</h1><div>{body}</div></div>",
)

_LINKS = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in ("Home", "News", "Our work", "Shop", "Contact us"))
_STORIES = "".join(f'<li><a href="/{i}">{t}</a></li>' for i, t in enumerate(("Ten walks along the northern coast in autumn", "How the old mill was saved", "Letters")))

#: Page furniture: the element that marks it, and what it holds.
BEFORE = (
    ("nav", f"<ul>{_LINKS}</ul>"),
    ('div class="ad"', "Shoes for every road, now at half the price."),
    ("header", '<a href="/">The Island Paper</a><div>News since 1911</div>'),
    ('div id="cookie-notice"', f"{_NOTICE}<button>Accept</button>"),
    ('form class="search"', "<label>Search this site</label><input name=q>"),
)
AFTER = (
    ("footer", '&copy; 2020 The Island Paper. All rights reserved. <a href="/i">Imprint</a>'),
    ('section class="comments"', f"<h3>2 comments</h3><article><p>{_REMARK}</p></article><article><p>I agree.</p></article>"),
    ("aside", f"<h3>Most read</h3><ul>{_STORIES}</ul>"),
    ('div class="newsletter"', "Get our letter every Friday."),
    ('div class="sidebar"', f"<p>{_REMARK}</p><ul>{_STORIES}</ul>"),
)


def _furniture(parts: tuple[tuple[str, str], ...], first: int, marked: bool) -> str:
    """Three parts in turn. Without marks, only those remain that figures alone can tell from an article."""
    taken = [parts[(first + i) % len(parts)] for i in range(3)]
    if marked:
        return "".join(f"<{mark}>{inner}</{mark.split()[0]}>" for mark, inner in taken)
    return "".join(f"<div>{inner}</div>" for _, inner in taken if _REMARK not in inner and _NOTICE not in inner)


def labelled_pages(spark: SparkSession) -> DataFrame:
    """Pages (``html``) and their main text (``text``), one block a line."""
    from mixcast.llm.main_text import blocks

    rows = []
    for i, holder in enumerate(HOLDERS):
        for j, (title, paragraphs) in enumerate(ARTICLES):
            for marked in (True, False):
                body = holder.format(title=title, body="".join(f"<p>{p}</p>" for p in paragraphs))
                page = f"<html><body>{_furniture(BEFORE, i + j, marked)}{body}{_furniture(AFTER, i + 2 * j, marked)}</body></html>"
                rows.append((page, "\n".join(blocks(body).texts)))
    return spark.createDataFrame(rows, "html string, text string")
