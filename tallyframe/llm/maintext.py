"""The main text of web pages, chosen by boosted trees over the nodes of the document tree.

Every element and every run of text gets features of its subtree (text density, share of links,
punctuation), its attributes' words, its depth and its siblings. The trees give the odds that a
node holds main text. Decoding goes over the whole tree: a node is kept only inside a kept parent,
and the kept nodes are the set with the highest summed odds, so no text survives inside a part that
was dropped.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.llm import boosting, spans

# Comments, tags and declarations. Where a tag never ends, because its quotes don't close, the rest of the
# page is read without regard to quotes, so that every character is looked at a few times at most.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(>?)|<[!?][^>]*(?:>|\Z)", re.S)
UNQUOTED = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)([^<>]*+)(>)|<[!?][^>]*(?:>|\Z)|</?[a-zA-Z][^<>]*+\Z", re.S)
ATTRIBUTE = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is never text of the page.
RAW = {"script", "style", "noscript", "template", "title", "textarea", "iframe", "svg", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q",
          "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements that end an open element of the same kind, unless one of these lies between.
SIBLINGS = {"li": {"ul", "ol"}, "option": {"select"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr"}, "th": {"tr"}}

# Kinds of elements and words of class, id and role attributes that are features, one bit each.
TAGS = [{"nav"}, {"header"}, {"footer"}, {"aside"}, {"article"}, {"main"}, {"section"}, {"div"}, {"p"}, {"ul", "ol", "dl"}, {"li", "dt", "dd"}, {"a"},
        {"h1"}, {"h2", "h3", "h4", "h5", "h6"}, {"table", "tr", "td", "th", "tbody", "thead"}, {"form", "fieldset"},
        {"input", "select", "button", "label", "option"}, {"blockquote", "pre", "figure", "figcaption"}, {"html", "body"}, {"head"}, {"#text"}]
WORDS = [
    {"nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager", "toc", "skip"},
    {"header", "masthead", "banner", "topbar", "top", "logo"},
    {"footer", "copyright", "bottom", "contentinfo", "legal"},
    {"sidebar", "aside", "complementary", "widget", "related", "rail", "recommended", "popular", "tags"},
    {"ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "promotion", "banner"},
    {"cookie", "cookies", "consent", "notice", "alert", "popup", "modal", "overlay", "newsletter", "gdpr", "privacy"},
    {"form", "search", "login", "signup", "subscribe", "contact", "share", "social"},
    {"comment", "comments", "commentlist", "disqus", "reply", "replies", "respond", "discussion", "reader"},
    {"article", "content", "main", "post", "entry", "story", "body", "text", "prose"},
]
_TAG_BITS = {tag: 1 << i for i, tags in enumerate(TAGS) for tag in tags}
_BITS = len(TAGS) + len(WORDS)


@lru_cache(maxsize=20_000)
def _word_bits(attributes: str) -> int:
    bits = 0
    for value in ATTRIBUTE.findall(attributes):
        for word in PART.findall("".join(value)):
            for i, words in enumerate(WORDS):
                if word.lower() in words:
                    bits |= 1 << len(TAGS) + i
    return bits


class Page:
    """The nodes of a page in document order, in parallel lists."""

    def __init__(self, html: str):
        self.parent, self.end, self.bits, self.above, self.depth, self.text, self.tag = [], [], [], [], [], [], []
        self._parse(html)

    def _add(self, tag: str, parent: int, bits: int, text: str = "") -> int:
        self.parent.append(parent)
        self.tag.append(tag)
        self.bits.append(bits)
        self.above.append(self.above[parent] | self.bits[parent] if parent >= 0 else 0)
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.text.append(text)
        self.end.append(len(self.parent))
        return len(self.parent) - 1

    def _parse(self, html: str) -> None:
        stack, opened = [self._add("#page", -1, 0)], {}

        def close(tag: str, barriers: set[str] | frozenset = frozenset()) -> None:
            if not opened.get(tag):
                return
            depth = len(stack) - 1
            while self.tag[stack[depth]] != tag:
                if self.tag[stack[depth]] in barriers:
                    return
                depth -= 1
            for node in stack[depth:]:
                self.end[node] = len(self.parent)
                opened[self.tag[node]] -= 1
            del stack[depth:]

        def text(a: int, b: int) -> None:
            if a < b:
                own = html[a:b]
                self._add("#text", stack[-1], _TAG_BITS["#text"], unescape(own) if "&" in own else own)

        at, markup = 0, MARKUP
        while found := markup.search(html, at):
            if found[4] == "":
                markup = UNQUOTED
                continue
            text(at, found.start())
            at = found.end()
            closing, tag, attributes = found[1], (found[2] or "").lower(), found[3]
            if not tag:
                continue
            if closing:
                close(tag)
                continue
            if tag not in INLINE and tag != "br":
                close("p")
            if tag in SIBLINGS:
                close(tag, SIBLINGS[tag])
            node = self._add(tag, stack[-1], _TAG_BITS.get(tag, 0) | _word_bits(attributes))
            if tag in RAW:
                stop = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(html, at)
                at = stop.end() if stop else len(html)
            elif tag not in VOID and not attributes.endswith("/"):
                stack.append(node)
                opened[tag] = opened.get(tag, 0) + 1
        text(at, len(html))
        for node in stack:
            self.end[node] = len(self.parent)


def features(pages: list[Page]) -> np.ndarray:
    """One row per node of all pages."""
    sizes = np.array([len(p.parent) for p in pages])
    base = np.repeat(np.cumsum(sizes) - sizes, sizes)
    flat = lambda name: np.array([x for p in pages for x in getattr(p, name)], dtype=np.int64)
    parent, end, bits, above, depth = (flat(n) for n in ("parent", "end", "bits", "above", "depth"))
    up, end = np.where(parent < 0, 0, parent) + base, end + base
    texts = [t for p in pages for t in p.text]
    length = np.array([len(t.strip()) if t else 0 for t in texts])
    marks = np.array([t.count(".") + t.count(",") if t else 0 for t in texts])
    linked = length * (above >> TAGS.index({"a"}) & 1)

    def below(own: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(own)])
        return sums[end] - sums[:-1]

    chars, nodes = below(length), end - np.arange(len(end))
    page = np.repeat(chars[np.cumsum(sizes) - sizes], sizes)
    own = np.arange(len(end))
    count = np.bincount(up[parent >= 0], minlength=len(end))
    order = np.lexsort((own, up))
    first = np.concatenate([[True], up[order][1:] != up[order][:-1]])
    place = np.empty(len(end), dtype=np.int64)
    place[order] = own - np.maximum.accumulate(np.where(first, own, 0))
    after = np.where((end < len(end)) & (up[np.minimum(end, len(end) - 1)] == up), chars[np.minimum(end, len(end) - 1)], 0)
    numbers = [np.log1p(chars), chars / nodes, below(linked) / (chars + 1), 100 * below(marks) / (chars + 20), chars / (page + 1), chars / (chars[up] + 1),
               depth, np.log1p(nodes), count, place, count[up] - place, np.log1p(after), np.log1p(chars[up]), below(linked)[up] / (chars[up] + 1)]
    shifts = np.arange(_BITS)
    return np.hstack([np.stack(numbers, axis=1), bits[:, None] >> shifts & 1, above[:, None] >> shifts & 1]).astype(np.float32)


def kept(page: Page, odds: list[float]) -> list[bool]:
    """The nodes to keep: none inside a dropped one, and the highest sum of log odds."""
    worth = list(odds)
    for node in range(len(worth) - 1, 0, -1):
        if worth[node] > 0:
            worth[page.parent[node]] += worth[node]
    keep = [worth[0] > 0]
    for node in range(1, len(worth)):
        keep.append(worth[node] > 0 and keep[page.parent[node]])
    return keep


def joined(page: Page, keep: list[bool]) -> str:
    """The kept text in page order: white space becomes one space, which also parts blocks."""
    parts, last = [], -1
    for node, (tag, text) in enumerate(zip(page.tag, page.text)):
        if tag == "#text":
            if keep[node]:
                parts.append(text)
        elif tag not in INLINE:
            parts.append(" ")
            last = max(last, page.end[node])
        if last == node + 1:
            parts.append(" ")
    return " ".join("".join(parts).split())


# --- training pages -------------------------------------------------------------------------------

# Ways to mark up the parts of a page: element and attribute; an empty attribute leaves the shape alone to tell.
LAYOUTS = {
    "nav": ["nav", "nav class=main-menu", "div class=navbar", "div id=navigation", "ul class=menu", "div class=breadcrumbs", "div role=navigation"],
    "header": ["header", "header class=site-header", "div id=header", "div class=masthead", "div class=top-banner"],
    "footer": ["footer", "footer class=site-footer", "div id=footer", "div class=copyright", "section class=bottom-links"],
    "side": ["aside", "aside class=sidebar", "div id=sidebar", "div class=widget", "section class=related-posts"],
    "ad": ["div class=ad", "div class=ads", "div id=advertisement", "section class=sponsored", "aside class=promo", "p class=advert"],
    "notice": ["div class=cookie-notice", "div id=consent", "section class=newsletter", "div class=alert", "div class=popup", "p class=notice"],
    "form": ["form", "form class=search", "div class=login-form", "form id=subscribe"],
    "comments": ["section id=comments", "div class=comments", "div id=disqus", "ol class=commentlist", "section class=discussion", "div class=reader-comments"],
    "article": ["article", "article class=post", "main", "div class=content", "div id=main-content", "div class=entry", "section class=story", "div", "main role=main"],
}
TRAINING_PAGES = 400


class _Layouts:
    """Draws pages of made-up words with the start of every piece of main text marked."""

    MARK = "\u0001"

    def __init__(self, seed: int):
        self.draw = random.Random(seed)

    def words(self, least: int, most: int, stops: bool = True) -> str:
        own = ["".join(self.draw.choices("aeinorstlu", k=self.draw.randint(1, 9))) for _ in range(self.draw.randint(least, most))]
        return " ".join(w + self.draw.choice([",", "."]) if stops and self.draw.random() < 0.12 else w for w in own)

    def links(self) -> str:
        item = self.draw.choice(["<li><a href=/x>{}</a></li>", "<a href=/x>{}</a> "])
        return "".join(item.format(self.words(1, 4, False)) for _ in range(self.draw.randint(2, 9)))

    def part(self, kind: str, inner: str) -> str:
        tag, _, attribute = self.draw.choice(LAYOUTS[kind]).partition(" ")
        return f"<{tag} {attribute}>{inner}</{tag}>"

    def paragraph(self, mark: str, least: int = 1, most: int = 150) -> str:
        text = self.words(least, most)
        if self.draw.random() < 0.2:
            text += f" <{(t := self.draw.choice(['b', 'i', 'a', 'em', 'span']))}>{mark}{self.words(1, 9)}</{t}>{mark} {self.words(1, 20)}"
        return f"<p>{mark}{text}" + self.draw.choice(["</p>", "</p>", "<br>", ""])

    def article(self) -> str:
        mark, out = self.MARK, []
        if self.draw.random() < 0.85:
            out.append(f"<h1>{mark}{self.words(1, 12)}</h1>")
        if self.draw.random() < 0.35:
            out.append(f"<p><b>{mark}{self.words(1, 200)}<br>")
        for _ in range(self.draw.choice([0, 1, 1, 2, 3, 5, 9, 14])):
            out.append(self.paragraph(mark))
            chance = self.draw.random()
            if chance < 0.06:
                out.append("<ul>" + "".join(f"<li>{mark}{self.words(2, 20)}</li>" for _ in range(4)) + "</ul>")
            elif chance < 0.1:
                out.append(f"<blockquote>{mark}{self.words(5, 50)}</blockquote>")
            elif chance < 0.15:
                out.append(f"<h2>{mark}{self.words(1, 8)}</h2>")
            elif chance < 0.18:
                out.append("<table>" + "".join(f"<tr><td>{mark}{self.words(1, 4)}</td><td>{mark}{self.words(1, 4)}</td></tr>" for _ in range(3)) + "</table>")
            elif chance < 0.25:
                out.append(self.other(self.draw.choice(["ad", "form", "side", "notice"])))
        if not out:
            out.append(self.paragraph(mark))
        return self.part("article", "".join(out))

    def other(self, kind: str) -> str:
        text = lambda: self.draw.choice([self.words(2, 60), f"<p>{self.words(2, 60)}</p>", f"<h3>{self.words(1, 5)}</h3><p>{self.words(2, 40)}</p>"])
        inner = {
            "nav": lambda: self.draw.choice(["<ul>{}</ul>", "{}"]).format(self.links()),
            "header": lambda: self.draw.choice(["", f"<h1>{self.words(1, 4)}</h1>", f"<p>{self.words(2, 12)}</p>"]) + self.links(),
            "footer": lambda: "&copy; " + self.words(2, 30) + self.draw.choice(["", self.links()]),
            "side": lambda: self.draw.choice([text(), f"<h3>{self.words(1, 4)}</h3><ul>{self.links()}</ul>"]),
            "ad": text, "notice": lambda: text() + self.draw.choice(["", "<button>ok</button>"]),
            "form": lambda: f"<label>{self.words(1, 5)}</label><input name=q><button>{self.words(1, 2)}</button>" + self.draw.choice(["", text()]),
            "comments": lambda: f"<h3>{self.words(1, 3)}</h3>" + "".join(
                self.draw.choice(["<div class=comment>{}</div>", "<li>{}</li>", "{}"]).format(f"<b>{self.words(1, 2)}</b>{self.paragraph('', 3, 90)}")
                for _ in range(self.draw.randint(1, 6))),
        }[kind]()
        return self.part(kind, inner)

    def page(self) -> str:
        pick = lambda kinds, chance: [self.other(k) for k in kinds if self.draw.random() < chance]
        body = [*pick(["notice", "header", "nav", "ad", "form"], 0.5), self.article(), *pick(["comments", "side", "ad", "form", "notice", "nav"], 0.35),
                *pick(["footer"], 0.8)]
        inner = "".join(body)
        if self.draw.random() < 0.4:
            inner = f"<div class={self.draw.choice(['wrapper', 'page', 'container'])}>{inner}</div>"
        return f"<html><head><title>{self.words(1, 9)}</title></head><body>{inner}" + self.draw.choice(["</body></html>", "</body></html>", ""])


def training_set(pages: int = TRAINING_PAGES, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the nodes of drawn pages; a node with main text in it has label 1."""
    layouts = _Layouts(seed)
    drawn = [Page(layouts.page()) for _ in range(pages)]
    labels = []
    for page in drawn:
        marked = np.concatenate([[0], np.cumsum([t.startswith(layouts.MARK) for t in page.text])])
        labels.append(marked[page.end] > marked[:-1])
        page.text = [t.removeprefix(layouts.MARK) for t in page.text]
    return features(drawn), np.concatenate(labels).astype(float)


def train(pages: int = TRAINING_PAGES) -> boosting.Model:
    """Trains the trees on drawn pages; equal in every run."""
    return boosting.fit(*training_set(pages))


def texts(model: boosting.Model, pages: list[str]) -> Iterator[str]:
    """The main text of each page; without any, an empty text."""
    parsed = [Page(html) for html in pages]
    odds, at = boosting.predict(model, features(parsed)).tolist(), 0
    for page in parsed:
        own, at = odds[at:at + len(page.parent)], at + len(page.parent)
        yield joined(page, kept(page, own))


def main_text(html: Column, model: boosting.Model) -> Column:
    """The main text of a page from its whole HTML; a null page gives an empty text."""

    @F.arrow_udf("string")
    def extracted(column: pa.Array) -> pa.Array:
        out: list[str] = []
        for _, _, raw, offsets in spans.text_blocks(column, 1 << 20):
            data, ends = raw.tobytes(), offsets.tolist()
            out.extend(texts(model, [data[a:b].decode() for a, b in zip(ends, ends[1:])]))
        return pa.array(out, pa.string())

    return extracted.asNondeterministic()(html)
