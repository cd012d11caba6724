"""Main text of web pages by a graphical model on the page's element tree.

Each block element is part of the page's frame, of its main text, or of what surrounds the
text, such as menus and adverts. What it looks like (tag, class names, length of its text,
share of links) speaks for one or another, and so does its parent's state. Messages passed
up and down the tree give the probability of every element's states given the whole page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from math import exp, log
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnscope.llm.text import slices

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|iframe|svg|title|textarea|select)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-z][^>]*(?:>|\Z)", re.I | re.S)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements that begin and end a block of text.
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                   "header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
# Elements that end an open element of the same group.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
ARTICLES = {"article", "main"}
WHOLE = {"html", "body", *ARTICLES}  # their class names tell of the page, not of a part
# Elements, and class names or ids, of parts that surround an article.
AROUND = frozenset("nav header footer aside form menu dialog button ad ads advert advertisement banner breadcrumb breadcrumbs comment comments comments-area "
                   "comment-list cookie cookies cookie-banner cookie-notice disclaimer newsletter notice pagination popup promo related related-posts "
                   "share share-buttons sidebar site-footer site-header social sponsor sponsored subscribe toolbar widget".split())
FRAME, TEXT, BESIDE = range(3)
# States that an element may have within one of each state: beside the text, nothing else begins.
WITHIN = ((FRAME, TEXT, BESIDE), (TEXT, BESIDE), (BESIDE,))


@dataclass
class Element:
    parent: int
    tag: str
    names: tuple[str, ...]
    size: int = 0
    linked: int = 0
    named: bool = False  # as a part of AROUND, and no article lies within

    def looks(self) -> list[str]:
        """What the model sees of the element. Parts that surround an article may have any size, so only their names count."""
        names = [f"name {n}" for n in self.names] + ([] if self.tag in ("div", "section") else [f"tag {self.tag}"])
        if self.named:
            return names
        length = next((n for n in (0, 20, 80, 300) if self.size <= n), 999)
        return [*names, f"size {length}", f"links {round(4 * self.linked / self.size) if self.size else 0}"]


def parse(html: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """Block elements, parents first, and the blocks of text in page order with the element each lies in."""
    elements, blocks = [Element(-1, "html", ())], []
    stack, open_, pieces, links = [0], Counter(["html"]), [], 0  # open elements, and how many there are of each tag

    def begin(tag: str, names: tuple[str, ...] = ()) -> None:
        elements.append(Element(stack[-1], tag, names))
        stack.append(len(elements) - 1)
        open_[tag] += 1

    def end() -> None:
        open_[elements[stack.pop()].tag] -= 1

    def close_block() -> None:
        nonlocal pieces
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                elements[stack[-1]].size += len(text)
                blocks.append((stack[-1], text))
            pieces = []
            if elements[stack[-1]].tag == "text":
                end()

    def add(text: str) -> None:
        if text:
            if elements[stack[-1]].tag in ("html", "body") and not text.isspace():
                begin("text")  # a block without an element of its own
            pieces.append(text)
            if links:
                elements[stack[-1]].linked += len(text)

    at = 0
    for m in MARKUP.finditer(html):
        add(html[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "a":
            links = 0 if m["end"] else 1
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCKS:
            close_block()
            links = 0
            if m["end"]:
                while len(stack) > 1 and open_[tag] > (tag == "html"):
                    found = elements[stack[-1]].tag == tag
                    end()
                    if found:
                        break
                continue
            while len(stack) > 1 and elements[stack[-1]].tag in CLOSES.get(tag, {"p"}):
                end()
            names = {n for x in NAMES.findall(m["rest"]) for n in "".join(x).lower().split()} if m["rest"] and tag not in WHOLE else ()
            begin(tag, tuple(sorted(names)))
            if tag == "hr":
                end()
    add(html[at:])
    close_block()
    holds = holding_article(elements)
    for e, article in zip(elements, holds):
        e.named = not article and bool(AROUND & {e.tag, *e.names})
    return elements, blocks


def holding_article(elements: list[Element]) -> list[bool]:
    """Whether each element is an article or has one within."""
    found = [e.tag in ARTICLES for e in elements]
    for i in range(len(elements) - 1, 0, -1):  # children come after their parents
        found[elements[i].parent] |= found[i]
    return found


def marked_states(elements: list[Element]) -> list[int] | None:
    """State of each element as the page's markup tells it; None if no article is marked."""
    holds = holding_article(elements)
    if not holds[0]:
        return None
    states = [FRAME]
    for e, article in zip(elements[1:], holds[1:]):
        above = states[e.parent]
        inside = e.tag in ARTICLES or above == TEXT
        states.append(BESIDE if above == BESIDE or e.named else TEXT if inside else FRAME if article else BESIDE)
    return states


# Elements counted before any page is seen, so that parts which no training page has are known too.
SEEN = Counter({(f"{kind} {word}", BESIDE): 200 for word in AROUND for kind in ("tag", "name")}) + Counter({
    ("tag html", FRAME): 50, ("tag body", FRAME): 50, ("tag article", TEXT): 50, ("tag main", TEXT): 50, ("tag h1", TEXT): 50, ("tag p", TEXT): 200, ("tag p", BESIDE): 20,
    ("tag text", TEXT): 20, ("tag text", BESIDE): 10, ("all", FRAME): 200, ("all", TEXT): 1000, ("all", BESIDE): 1000})


@dataclass
class TreeModel:
    """Chance of each look in each state, and of each state by the parent's."""
    looks: dict[str, tuple[float, ...]] = field(default_factory=dict)
    child: tuple[tuple[float, ...], ...] = ((0.4, 0.3, 0.3), (0.0, 0.9, 0.1), (0.0, 0.0, 1.0))

    @classmethod
    def counted(cls, n: Counter) -> TreeModel:
        """From how often each look, and each state below each other one, was seen."""
        n = n + SEEN
        looks = {x: tuple(log((n[x, s] + 0.5) / (n["all", s] + 1)) for s in range(3)) for x in {k for k, _ in n} if not x.startswith(("all", "under"))}
        child = []
        for above, allowed in enumerate(WITHIN):
            total = sum(n[f"under {above}", s] for s in allowed) + 1
            child.append(tuple(0.9 * (n[f"under {above}", s] + 1 / len(allowed)) / total + 0.1 / len(allowed) if s in allowed else 0.0 for s in range(3)))
        return cls(looks, tuple(child))

    def evidence(self, element: Element) -> list[float]:
        """How well each state explains the element's looks, 1 for the best."""
        sums = [sum(x) for x in zip((0.0, 0.0, 0.0), *(self.looks[x] for x in element.looks() if x in self.looks))]
        return [exp(max(-60.0, x - max(sums))) for x in sums]

    def marginals(self, elements: list[Element]) -> list[list[float]]:
        """Probability of each element's states, given the whole page.

        What lies in a part named as surrounding an article, such as readers' comments, can look
        like an article itself. So it takes its state from the part but says nothing about it.
        """
        own, up, silent = [self.evidence(e) for e in elements], [[1.0] * 3 for _ in elements], [False]
        silent += [False] * (len(elements) - 1)
        for i, e in enumerate(elements[1:], 1):
            silent[i] = elements[e.parent].named or silent[e.parent]
        for i in range(len(elements) - 1, 0, -1):
            if not silent[i]:
                up[i] = [sum(map(mul, row, own[i])) for row in self.child]
                both = list(map(mul, own[elements[i].parent], up[i]))
                top = max(both)
                own[elements[i].parent] = [max(x / top, 1e-200) for x in both]
        found = [_shares(map(mul, self.child[FRAME], own[0]))]
        for i, e in enumerate(elements[1:], 1):
            above = found[e.parent]
            if silent[i]:
                rows = [_shares(map(mul, row, own[i])) for row in self.child]
                found.append(_shares(sum(a * row[s] for a, row in zip(above, rows)) for s in range(3)))
            else:
                rest = [a / x for a, x in zip(above, up[i])]  # what the parent knows without this child
                found.append(_shares(own[i][s] * sum(r * row[s] for r, row in zip(rest, self.child)) for s in range(3)))
        return found


def _shares(values: Iterable[float]) -> list[float]:
    values = list(values)
    total = sum(values)
    return [x / total for x in values]


def train(pages: DataFrame, most: int = 5000, html_col: str = "html") -> TreeModel:
    """Count looks and parent-child states on at most `most` pages whose markup names the article."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for html in batch.column(0).to_pylist():
                elements, _ = parse(html)
                states = marked_states(elements) or []
                for e, state in zip(elements, states):
                    counts.update((x, state) for x in ["all", *e.looks()])
                    if e.parent >= 0:
                        counts[f"under {states[e.parent]}", state] += 1
        yield pa.record_batch([pa.array([k for k, _ in counts], pa.string()), pa.array([s for _, s in counts], pa.int32()), pa.array(list(counts.values()), pa.int64())], names=["look", "state", "n"])

    marked = pages.where(F.col(html_col).rlike("(?i)<(article|main)[ >]")).select(html_col, F.xxhash64(html_col).alias("place"))
    last = marked.select("place").orderBy("place").limit(most).agg(F.max("place")).first()[0]  # sorts hashes, not pages
    chosen = marked.where(F.col("place") <= F.lit(last)).limit(most).select(html_col)
    rows = chosen.mapInArrow(run, "look string, state int, n bigint").groupBy("look", "state").agg(F.sum("n").alias("n")).collect()
    return TreeModel.counted(Counter({(r.look, r.state): r.n for r in rows}))


def main_text(html: str | None, model: TreeModel) -> str:
    """Blocks that are more likely main text than not, one per line."""
    elements, blocks = parse(html or "")
    chance = model.marginals(elements)
    return "\n".join(text for i, text in blocks if chance[i][TEXT] >= 0.5)


def extract(pages: DataFrame, model: TreeModel, html_col: str = "html") -> DataFrame:
    """`pages` with text instead of the html column; pages without content, NULL ones too, get an empty text."""
    kept = pages.drop("text") if html_col != "text" else pages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html_col):
            texts = pa.array([main_text(x, model) for x in batch.column(html_col).to_pylist()], pa.string())
            rest = batch.drop_columns([html_col])
            yield pa.record_batch([*rest.columns, texts], names=[*rest.schema.names, "text"])

    return kept.mapInArrow(run, kept.drop(html_col).schema.add("text", "string"))


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract(pages, train(pages)).withColumn("n_chars", F.char_length("text").cast("bigint"))
