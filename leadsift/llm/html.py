"""Main text of web pages by boosted trees over the blocks of their element tree.

A page is read into its block elements. Trees score each block from what it and its subtree hold:
text and link density, words in its attributes and those of the blocks around it, depth, and its
share among its siblings. A block can
only be kept inside kept blocks, so the best consistent choice for the whole page is found from the
leaves up; no menu survives in an article, and no article without its frame.

The trees learn from layouts with known answers: texts of sampled pages are set into many frames,
with menus, sidebars, notices, adverts, comments and the like around and inside the article.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsift.llm.trees import BINS, BoostedTrees, boost

SAMPLE_PAGES = 200
LAYOUTS = 1000

#: Elements that start a block of their own; all others are part of the text around them.
BLOCKS = "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
#: Elements whose content is never text of the page.
HIDDEN = "annotation annotation-xml button canvas datalist iframe noscript object script select style svg template textarea title".split()
RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
VOID = {"hr"}
#: Hidden elements that end where another of their kind starts.
FLAT = {"button", "select"}
#: An element on the left ends where one on the right starts.
ENDED_BY = {"p": set(BLOCKS), "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr", "tbody"}, "th": {"td", "th", "tr", "tbody"}}
#: Parts of class, id and role names that pages use to name their blocks.
NAMES = "ad ads advert article author banner body breadcrumb byline comment comments consent content cookie copyright disclaimer entry foot footer form head header hero legal links login main masthead menu meta modal nav navbar navigation newsletter notice pagination pager popup post promo recommended related reply respond share sidebar signup social sponsor sponsored story subscribe tags teaser text toolbar top widget".split()

_TAG = re.compile(r"<!--|<[!?]|<(/?)([a-zA-Z][^\s/>]*)")
_ATTRIBUTES = re.compile(r"(?:[^>\"']+|\"[^\"]*\"|'[^']*')*+")
_ATTRIBUTE = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TAGS = {t: i for i, t in enumerate(BLOCKS)}
_NAMES = {t: i for i, t in enumerate(NAMES)}


def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """A share of one as a step from 0 to ``BINS`` - 1."""
    return np.minimum(part / whole * BINS, BINS - 1)


def tags_of(html: str) -> list[tuple[int, int, str, bool, str]]:
    """Start, end, name, whether it is an end tag, and attributes of each tag; comments and raw elements count whole, without a name.

    A tag ends at the first > outside quotes, or at the first > of all if a quote stays open. What never
    ends is text.
    """
    tags, at, last = [], 0, html.rfind(">")
    while tag := _TAG.search(html, at):
        name, closes, attributes, at = (tag[2] or "").lower(), bool(tag[1]), "", tag.end()
        if tag[0] == "<!--":
            end = html.find("-->", at)
            at = end + 3 if end >= 0 else len(html)
        elif at > last:
            continue
        elif name:
            at = _ATTRIBUTES.match(html, at).end()
            at = at if html[at : at + 1] == ">" else html.find(">", tag.end())
            attributes = html[tag.end() : at]
            at += 1
        else:
            at = html.find(">", at) + 1
        if name in RAW:
            if not closes:
                end = re.compile(f"</{name}\\b[^>]*>", re.I).search(html, at, last + 1)
                at = end.end() if end else len(html)
            name = ""
        tags.append((tag.start(), at, name, closes, attributes))
    return tags


def ended(tags: list[tuple[int, int, str, bool, str]]) -> set[int]:
    """Starts of the hidden elements that have an end tag."""
    begun: dict[str, list[int]] = {}
    found = set()
    for start, _, name, closes, attributes in tags:
        if name in HIDDEN:
            same = begun.setdefault(name, [])
            if closes:
                found.update(same[-1:])
                del same[-1:]
            elif not attributes.endswith("/"):
                if name in FLAT:
                    same.clear()
                same.append(start)
    return found


class Page:
    """Blocks of a page in order of their start, and its text with the block of each piece.

    A hidden element ends at its end tag or with the block around it; without an end tag it ends
    where the next block starts or ends, or at a hidden element that has one.
    """

    def __init__(self, html: str):
        self.tags, self.parents, self.names = ["body"], [-1], [()]
        self.pieces: list[tuple[int, str, bool]] = []
        # Open hidden elements with the blocks inside them, and whether one without an end tag is open.
        hidden: list[str] = []
        stack, link, loose, at = [0], False, False, 0
        tags = tags_of(html)
        whole = ended(tags)
        for start, end, name, closes, attributes in tags:
            if start > at and not hidden and not loose:
                self.pieces.append((stack[-1], html[at:start], link))
            at = end
            if name in HIDDEN:
                if closes and name in hidden:
                    del hidden[len(hidden) - 1 - hidden[::-1].index(name) :]
                elif start in whole:
                    hidden.append(name)
                    loose = False
                elif not closes and not attributes.endswith("/"):
                    loose = True
                continue
            if name == "a":
                link = not closes
            elif name == "br":
                self.pieces.append((stack[-1], " ", False))
            if name not in _TAGS:
                continue
            loose = False
            if hidden:
                if not closes:
                    hidden += [name] if name not in VOID else []
                    continue
                if name in hidden:
                    del hidden[len(hidden) - 1 - hidden[::-1].index(name) :]
                    continue
                if all(self.tags[i] != name for i in stack[1:]):
                    continue
                hidden.clear()
            if closes:
                same = [i for i in stack[1:] if self.tags[i] == name]
                if same:
                    del stack[stack.index(same[-1]) :]
            elif name != "body":
                while name in ENDED_BY.get(self.tags[stack[-1]], ()):
                    stack.pop()
                self.parents.append(stack[-1])
                self.tags.append(name)
                found = {n.lower() for a in _ATTRIBUTE.findall(attributes) for n in _NAME.findall(a)}
                self.names.append(tuple(_NAMES[n] for n in found if n in _NAMES))
                if name not in VOID:
                    stack.append(len(self.tags) - 1)
        if at < len(html) and not hidden and not loose:
            self.pieces.append((stack[-1], html[at:], link))

    def text(self, kept: np.ndarray) -> str:
        """Text of the kept blocks: white space becomes one space, and so does each block border."""
        parts, last = [], -1
        for block, piece, _ in self.pieces:
            if kept[block]:
                parts += [" ", piece] if block != last else [piece]
            last = block
        return " ".join(unescape("".join(parts)).split())

    def features(self) -> np.ndarray:
        """Integer features of each block."""
        n = len(self.tags)
        own = np.zeros((n, 4))  # letters, letters in links, sentence signs, elements
        for block, piece, link in self.pieces:
            size = len(piece) - piece.count(" ")
            own[block] += (size, size * link, piece.count(".") + piece.count(","), 0)
        own[:, 3] = 1
        total, parents = own.copy(), np.array(self.parents)
        depth, order, siblings = np.zeros(n, int), np.zeros(n, int), np.zeros(n + 1, int)
        for i in range(1, n):
            depth[i] = depth[parents[i]] + 1
            order[i] = siblings[parents[i]]
            siblings[parents[i]] += 1
        for i in range(n - 1, 0, -1):
            total[parents[i]] += total[i]
        among = np.maximum(siblings[parents], 1)
        letters = np.maximum(total[:, 0], 1)
        numbers = [
            np.log2(1 + total[:, 0]),
            np.log2(1 + own[:, 0]),
            np.log2(1 + total[:, 0] / total[:, 3]),
            share(total[:, 1], letters),
            share(total[:, 2] * 10, letters),
            share(total[:, 0], np.maximum(total[parents, 0], 1)),
            share(order, among),
            among,
            depth,
            np.log2(total[:, 3]),
        ]
        kinds = len(BLOCKS) + len(NAMES)
        x = np.zeros((n, len(numbers) + 2 * kinds), np.int64)
        x[:, : len(numbers)] = np.minimum(np.stack(numbers, 1), BINS - 1)
        x[np.arange(n), [len(numbers) + _TAGS[t] for t in self.tags]] = 1
        for i, names in enumerate(self.names):
            x[i, [len(numbers) + len(BLOCKS) + k for k in names]] = 1
        own, around = x[:, len(numbers) :][:, :kinds], x[:, len(numbers) + kinds :]
        for i in range(1, n):
            np.bitwise_or(own[parents[i]], around[parents[i]], out=around[i])
        return x


def decoded(parents: list[int], odds: np.ndarray) -> np.ndarray:
    """The likeliest choice of blocks in which every kept block lies inside kept blocks.

    A block's gain is its own log-odds plus the gains of those blocks inside that are worth
    keeping; it is kept if that is positive and the block around it is kept.
    """
    gain = odds.copy()
    for i in range(len(parents) - 1, 0, -1):
        gain[parents[i]] += max(gain[i], 0)
    kept = gain > 0
    for i in range(1, len(parents)):
        kept[i] &= kept[parents[i]]
    return kept


#: Frames of layouts: each is (opening tags, closing tags). Frames of articles, and of all that surrounds them.
ARTICLES = ["article", "main|article", "div content", "div main|div post", "section story", "main", "div entry-content", "div", "main|div", "div article-body", "div text", "article post|div content", "table|tr|td", "body"]
MENUS = ["nav|ul", "div menu|ul", "div navbar", "ul nav", "header|nav", "header", "div header", "footer|ul", "div links", "ol breadcrumb", "div pagination", "div share", "div tags", "div|ul", "aside|ul", "div related|ul"]
ASIDES = ["div ad", "aside", "div sidebar", "div cookie-notice", "div notice", "div banner", "footer", "div footer", "div promo", "div newsletter", "div related", "div widget", "div sponsored", "div legal", "div disclaimer", "header", "section teaser", "div ads", "div consent", "div advert", "form", "form search", "form newsletter", "div login|form"]
COMMENTS = ["section comments|div comment", "div comments|ul|li", "ol comments|li comment", "div respond|div reply", "div comment"]


def layout(draw: random.Random, texts: list[str]) -> tuple[str, str]:
    """A made-up page and the text of its article, from the given texts."""
    mark = "\x01"  # stands before the article's texts and tells them from the rest

    def framed(frame: str, inner: str) -> str:
        tags = [x.partition(" ")[::2] for x in frame.split("|") if x != "body"]
        naming = draw.choice(["class", "class", "id"])
        return "".join(f'<{t} {naming}="{c}">' if c else f"<{t}>" for t, c in tags) + inner + "".join(f"</{t}>" for t, _ in reversed(tags))

    def some(least: int, most: int) -> str:
        words = draw.choice(texts).split()
        at, n = draw.randrange(max(len(words), 1)), draw.randint(least, most)
        return " ".join(words[at : at + n]) or "text"

    def menu() -> str:
        frame = draw.choice(MENUS)
        item = "<li><a href='/x'>{}</a></li>" if frame.endswith(("ul", "breadcrumb", "ul nav")) else "<a href='/x'>{}</a> "
        return framed(frame, "".join(item.format(some(1, 4)) for _ in range(draw.randint(2, 9))))

    def beside() -> str:
        return framed(draw.choice(ASIDES), draw.choice(["{}", "<p>{}</p>", "<p>{}</p><a href='/x'>more</a>", "&copy; {}"]).format(some(2, 40)))

    def around(most: int) -> str:
        return "".join(draw.choice([menu, beside])() for _ in range(draw.randint(0, most)))

    parts = [f"<h{draw.randint(1, 2)}>{mark}{some(2, 12)}</h1>"] if draw.random() < 0.7 else []
    for _ in range(draw.choice([1, 1, 2, 3, 5, 8, 12])):
        kind = draw.choice(["<p>{}</p>"] * 8 + ["<p><b>{}<br>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote><p>{}</p></blockquote>", "<div>{}</div>", "<pre>{}</pre>", "<table><tr><td>{}</td></tr></table>"])
        parts.append(kind.format(mark + some(1, draw.choice([6, 30, 120]))))
        if draw.random() < 0.15:
            parts.append(draw.choice([menu, beside])())
    comments = "".join(framed(draw.choice(COMMENTS), f"<p>{some(3, 50)}</p>") for _ in range(draw.choice([0, 0, 1, 3])))
    inside = draw.random() < 0.5
    page = around(4) + framed(draw.choice(ARTICLES), "".join(parts) + comments * inside) + comments * (not inside) + around(3)
    return f"<html><body>{framed(draw.choice(['body', 'body', 'div', 'div top', 'form']), page)}</body></html>", mark


def train(texts: list[str], layouts: int = LAYOUTS) -> BoostedTrees:
    """Trees fitted to the blocks of made-up layouts: a block counts if it holds text of the article."""
    draw = random.Random(0)
    x, y = [], []
    for _ in range(layouts):
        html, mark = layout(draw, texts or ["text"])
        page = Page(html)
        wanted = np.zeros(len(page.tags), bool)
        for block, piece, _ in page.pieces:
            wanted[block] |= mark in piece
        for i in range(len(wanted) - 1, 0, -1):
            wanted[page.parents[i]] |= wanted[i]
        x.append(page.features())
        y.append(wanted)
    return boost(np.concatenate(x), np.concatenate(y).astype(float))


def sample_texts(pages: DataFrame, most: int = SAMPLE_PAGES) -> list[str]:
    """Texts of blocks of a bounded sample of pages, at most 200 words each, for layouts."""
    rows = pages.filter("html is not null").orderBy(F.xxhash64("page_id"), "page_id").limit(most).select(F.substring("html", 1, 100_000).alias("html")).toArrow()
    texts = []
    for html in rows["html"].to_pylist():
        page = Page(html)
        by_block: dict[int, list[str]] = {}
        for block, piece, _ in page.pieces:
            by_block.setdefault(block, []).append(piece)
        texts += [" ".join(words[:200]) for words in ("".join(x).replace("<", " ").split() for x in by_block.values()) if len(words) > 3]
    return sorted(texts)


def main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with the text of each page's article.

    Returns page_id, url, text and n_chars. A null or empty html, or a page without an article, gives
    an empty text; equal pages give equal texts; other columns are ignored.
    """
    trees = train(sample_texts(pages))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                read = [Page(html or "") for html in batch.column("html").to_pylist()]
                ends = np.cumsum([len(p.tags) for p in read])
                odds = np.split(trees.log_odds(np.concatenate([p.features() for p in read])), ends[:-1])
                texts = [p.text(decoded(p.parents, o)) for p, o in zip(read, odds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
