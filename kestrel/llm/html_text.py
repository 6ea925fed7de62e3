"""Main text of web pages, by a decision tree over their text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SILENT = set("script style noscript template head title textarea select option button svg iframe object canvas".split())
BLOCKS = set("""address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3
    h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a start tag ends if they are still open, and those it does not look beyond.
_P_ENDS = BLOCKS - set("body caption html legend tbody td tfoot th thead tr".split())
_CELLS, _ROWS, _TABLE = ["td", "th"], ["td", "th", "tr"], ["table", "template"]
_P_SCOPE = "button caption object table td template th".split()
_ITEM_SCOPE = sorted((BLOCKS | set("button iframe object select template textarea".split())) - set("address dd div dt li p".split()))
ENDS = {
    "option": (["option"], ["select", "optgroup"]), "optgroup": (["option", "optgroup"], ["select"]),
    "li": (["li"], [*_ITEM_SCOPE, "dd", "dt"]), "dt": (["dt", "dd"], [*_ITEM_SCOPE, "li"]), "dd": (["dt", "dd"], [*_ITEM_SCOPE, "li"]),
    "td": (_CELLS, _TABLE), "th": (_CELLS, _TABLE), "tr": (_ROWS, _TABLE),
} | dict.fromkeys(["thead", "tbody", "tfoot"], ([*_ROWS, "thead", "tbody", "tfoot"], _TABLE))
#: Elements that go on after the end of a paragraph or item they were left open in.
FORMATS = set("a b big code em font i nobr s small strike strong tt u".split())
ASIDE = set("nav footer aside form fieldset dialog menu".split())
#: Words in a class, id or role that mark what stands beside the article.
ASIDE_NAMES = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|alert|popup|modal|newsletter
    |subscribe|signup|login|search|sidebar|menu|nav\w*|breadcrumbs?|footer|header|masthead|comments?|respond|replies|disqus|related|share|sharing
    |social|widgets?|pagination|pager|toolbar|contentinfo|complementary|hidden)(?:$|[\s_-])""", re.I | re.X)
SPACE = re.compile(r"\s+")
#: What may stand in a head; any other element ends it.
HEAD = set("base link meta noscript script style template title".split())

FEATURES = ["words", "link_share", "words_before", "link_share_before", "words_after", "link_share_after", "beside", "in_article"]


class Blocks(HTMLParser):
    """Flat text blocks of a page: ``found`` holds [text, words in links, beside the article, in an article].

    An element that its name or class puts beside the article, but that holds
    the start of the main text and half of the words that such elements leave,
    is a frame around it, such as a form or a layout with a sidebar.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.found: list[list] = []
        self.open: list[tuple[str, int]] = []  # tag, and the number of an element beside the article or 0
        self.asides: list[int] = []  # the open ones
        self.words = [0]  # in each element beside the article, numbered from 1
        self.framing: set[int] = set()  # those that hold a place where the main text may start
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # of each tag in ``open``
        self.silent = self.article = self.articles = self.links = 0
        self.text: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self.flush()
        words = sum(b[0].count(" ") + 1 for b in self.found if self.framing.issuperset(b[2]))
        frames = {a for a in self.framing if 2 * self.words[a] >= words}
        for block in self.found:
            block[2] = not frames.issuperset(block[2])

    def flush(self) -> None:
        text = SPACE.sub(" ", "".join(self.text)).strip()
        if text:
            self.found.append([text, self.linked, tuple(self.asides), self.article > 0])
            for aside in self.asides:
                self.words[aside] += text.count(" ") + 1
        self.text, self.linked = [], 0

    def count(self, tag: str, by: int) -> None:
        self.silent += by * (tag in SILENT)
        self.article += by * (tag in ("article", "main"))
        self.links += by * (tag == "a")

    def enter(self, tag: str, aside: int) -> None:
        self.places[tag].append(len(self.open))
        self.open.append((tag, aside))
        if aside:
            self.asides.append(aside)
        self.count(tag, 1)

    def leave(self, place: int) -> list[tuple[str, int]]:
        """End the open elements from ``place`` on, and return them."""
        ended = self.open[place:]
        del self.open[place:]
        for tag, aside in ended:
            self.places[tag].pop()
            self.count(tag, -1)
            if aside:
                self.asides.remove(aside)
        return ended

    def last(self, tags: list[str]) -> int:
        return max(self.places[t][-1] if self.places[t] else -1 for t in tags)

    def end_implied(self, tags: list[str], scope: list[str]) -> None:
        """End the outermost of ``tags`` that are open within ``scope``."""
        if self.last(tags) < 0:
            return
        bound = self.last(scope)
        inside = [p for t in tags for p in self.places[t][-1:] if p > bound]
        if inside:
            for tag, aside in self.leave(min(inside)):
                if tag in FORMATS and scope is not _TABLE:
                    self.enter(tag, aside)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag not in HEAD and self.places["head"] and not self.places["svg"]:  # its end tag was left out
            self.leave(self.places["head"][0])
        if tag in _P_ENDS:
            self.end_implied(["p"], _P_SCOPE)
        if tag in ENDS:
            self.end_implied(*ENDS[tag])
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        # a header inside an article holds its title
        beside = tag in ASIDE or tag == "header" and not self.article or tag not in ("html", "body", "article", "main") and bool(ASIDE_NAMES.search(named))
        if beside:
            self.words.append(0)
        self.enter(tag, len(self.words) - 1 if beside else 0)
        if tag in ("h1", "main") or tag == "article" and not self.articles:  # later articles may be comments
            self.framing |= {aside for name, aside in self.open if aside and (name == "form" or name not in ASIDE)}
        self.articles += tag in ("article", "main")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in BLOCKS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        if self.places[tag]:
            self.leave(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.text.append(data)
            self.linked += len(data.split()) if self.links else 0


def block_features(blocks: list[list]) -> np.ndarray:
    """A row of ``FEATURES`` for each block; beyond the ends of a page there is an empty block."""
    words = np.array([0] + [len(b[0].split()) for b in blocks] + [0], float)
    share = np.array([0] + [b[1] for b in blocks] + [0], float) / np.maximum(words, 1)
    place = np.array([b[2:] for b in blocks], float).reshape(-1, 2)
    return np.column_stack([words[1:-1], share[1:-1], words[:-2], share[:-2], words[2:], share[2:], place])


def fit_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6):
    """A decision tree by Gini impurity: (feature, limit, tree up to the limit, tree above it), or a label."""
    if depth == 0 or len(set(labels)) == 1:
        return bool(2 * labels.sum() > len(labels))
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(part.sum() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, feature, limit, low
    if best is None:
        return bool(2 * labels.sum() > len(labels))
    _, feature, limit, low = best
    return feature, limit, fit_tree(rows[low], labels[low], depth - 1), fit_tree(rows[~low], labels[~low], depth - 1)


def decide(tree, row: np.ndarray) -> bool:
    while not isinstance(tree, bool):
        feature, limit, low, high = tree
        tree = low if row[feature] <= limit else high
    return tree


_LONG = "main words of a paragraph that tells the story of the day at some length " * 3
_MENU = "<li><a>- Home</a></li><li><a>- News of today</a></li><li><a>- Sports</a></li>"

#: The labelled table, as pages: a block's first character tells whether it is main text (+) or not (-).
LABELLED_PAGES = [
    f"""<nav><ul>{_MENU}</ul></nav><div class="ad">- Buy this now and save a lot of money</div><article><h1>+ Title</h1><p>+ {_LONG}</p><p>+ Short.</p>
    <p>+ One more <a>linked</a> line.</p><p><a>+ See the source</a></p><p>+ {_LONG}</p><div class="comments"><p>- {_LONG}</p><p>- I agree.</p></div></article>
    <footer>- All rights reserved</footer>""",
    f"""<header><p>- The Daily Paper</p><ul>{_MENU}</ul></header><main><h2>+ Yes.</h2><p>+ No.</p><aside><p>- {_LONG}</p></aside><p>+ Well.</p><ul><li>+ one</li>
    <li>+ two things</li></ul><form><p>- Your name</p></form></main><div id="sidebar"><p>- {_LONG}</p><p><a>- More</a></p></div>""",
    f"""<div><a>- Home</a> <a>About us</a></div><div><a>- Archive</a></div><div>+ {_LONG}</div><div>+ {_LONG}</div><div>+ In short, it works.</div><div>+ {_LONG}</div>
    <div><a>- Next page</a></div><div><a>- Terms</a> <a>Privacy</a></div><div>- Copyright</div>""",
    f"""<div><a>- Start</a></div><h1>+ A title of some words</h1><p>+ {_LONG}</p><p>+ {_LONG}</p><div class="cookie-notice">- We use cookies on this site to make it better</div>
    <div><a>- Contact</a></div><div><a>- Imprint</a></div>""",
    "<article><h1>+ Ah.</h1><p>+ So.</p><p>+ It is so.</p><p>+ Of.</p><p>+ Now.</p><p><a>+ There</a></p><p>+ Here it is.</p><p>+ On.</p></article>",
    f"<article><p>+ Of.</p><p>+ {_LONG}</p><p>+ As.</p><p>+ {_LONG}</p><p>+ {_LONG}</p><p>+ In it.</p><p><a>+ All of this</a></p><p>+ {_LONG}</p></article>",
    "<article>" + "<p>+ Of.</p><p><a>+ On</a></p><p>+ In it.</p><p><a>+ All of this</a></p>" * 5 + "</article>",
    "<p>+ Text.</p>", "+ Two words.", "<p>+ Only a line of text.</p>", f"<p>+ {_LONG}</p>", "<p>+ First line here.</p><p>+ Second line here.</p>",
]


@lru_cache(1)
def block_tree():
    """The tree fitted to the labelled pages."""
    pages = [Blocks(page).found for page in LABELLED_PAGES]
    return fit_tree(np.vstack([block_features(p) for p in pages]), np.array([b[0][0] == "+" for p in pages for b in p]))


def main_text(html: str | None) -> str:
    """The page's main blocks in order, parted by an empty line."""
    blocks = Blocks(html or "").found
    tree = block_tree()
    return "\n\n".join(b[0] for b, row in zip(blocks, block_features(blocks)) if decide(tree, row))


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with text: the main text of html, without markup, menus, adverts and the like.

    Character references are decoded and white space within a block is one
    space.  Null html, and pages without main text, give an empty text.
    """

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None).astype(object)

    return pages.withColumn("text", text("html"))
