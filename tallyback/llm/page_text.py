"""Main text of web pages: blocks are labelled together, by a minimum cut.

A page is cut into blocks of text. A classifier gives each block a cost for being called
content and one for being called boilerplate; neighbouring blocks, and blocks of the same
parent, cost something if their labels differ. The cheapest labelling of the whole page is
a minimum cut between a source (content) and a sink (boilerplate), found by maximum flow.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyback.llm.texts import slices

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split())
SPACING = set("br td th img wbr".split())
#: Elements whose text is never shown as part of a page's prose.
UNREAD = set("script style head title noscript template textarea select button option svg math iframe object canvas audio video datalist".split())
#: Evidence for content (above 0) or boilerplate (below 0) of what is inside an element.
ELEMENTS = {"article": 4.0, "main": 3.0, "nav": -8.0, "footer": -8.0, "aside": -8.0, "form": -4.0, "menu": -8.0, "dialog": -8.0, "header": -6.0}
NAMED_PARTS = re.compile(
    r"(?<![a-z])(?<!has-)(?<!no-)(?<!with-)(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|breadcrumbs?|footer|sidebar|side|widget|cookies?|consent|gdpr|notices?|alert"
    r"|popup|modal|newsletter|subscribe|subscription|signup|login|search|share|sharing|social|related|recommended|comments?|disqus|replies|respond|pagination|masthead|copyright)(?![a-z])"
)
#: The same parts by other languages' names.
NAMED_PARTS_ABROAD = re.compile(r"(?<![a-z])(?:kommentare?|commentaires?|comentarios?|werbung|anzeigen?|publicit[eé]|publicidad|fu(?:ss|ß)zeile|pied-de-page|navigazione|navegacion)(?![a-z])")
COPYRIGHT = re.compile(r"(?:©|\(c\)|copyright\b)\W*(?:©\W*)?\d{4}\b", re.IGNORECASE)
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu"}
NAMED = -8.0
HEADING, PARAGRAPH, LINKS = 1.0, 1.0, -3.0
LENGTH, TYPICAL_WORDS = 0.6, 8
NEXT_TO, SAME_PARENT = 0.5, 0.5


class Blocks(HTMLParser):
    """Collects a page's elements and blocks of text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        #: Open elements: name, whether unread, whether in an article, number.
        self.open: list[tuple[str, bool, bool, int]] = [("", False, False, 0)]
        self.names: Counter[str] = Counter()
        #: All elements by number: parent's number, evidence of the element's kind, and of its names.
        self.elements: list[tuple[int, float, float]] = [(0, 0.0, 0.0)]
        #: Numbers of elements that begin an article.
        self.heads: list[int] = []
        self.parts: list[str] = []
        self.linked = self.size = 0
        #: Blocks: text, own evidence, parent's number, number of the element that they are in.
        self.found: list[tuple[str, float, int, int]] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            place = next(e for e in reversed(self.open) if e[0] not in INLINE)
            words = text.count(" ") + 1
            evidence = LENGTH * math.log(words / TYPICAL_WORDS) + NAMED * bool(COPYRIGHT.match(text))
            evidence += HEADING if re.fullmatch("h[1-6]", place[0]) else PARAGRAPH if place[0] in ("p", "pre", "blockquote") else 0
            evidence += LINKS * (2 * self.linked > self.size)
            parent = self.open[-2][3] if len(self.open) > 1 and place is self.open[-1] else place[3]
            self.found.append((text, evidence, parent, place[3]))
        self.parts, self.linked, self.size = [], 0, 0

    def close_to(self, name: str, barriers: tuple[str, ...] = ()) -> None:
        """Close the innermost open element of this name, and all inside it."""
        if self.names[name]:
            at = next(k for k in range(len(self.open) - 1, 0, -1) if self.open[k][0] == name or self.open[k][0] in barriers)
            if self.open[at][0] == name:
                self.names.subtract(e[0] for e in self.open[at:])
                del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in SPACING:
            self.parts.append(" ")
        if tag not in INLINE and tag not in SPACING:
            self.end_block()
            self.close_to("p", ("td", "th", "button"))
            if tag in ("li", "dt", "dd", "tr", "option"):
                self.close_to(tag, ("ul", "ol", "dl", "table", "select"))
        if tag in VOID:
            return
        values = {k: (v or "").lower() for k, v in attrs}
        _, unread, article, parent = self.open[-1]
        own, named = (0.0, ELEMENTS[tag]) if tag == "form" else (ELEMENTS.get(tag, 0.0), 0.0)
        if tag == "header" and article:
            own = 0.0
        names = f"{values.get('class', '')} {values.get('id', '')}".replace("_", "-")
        if tag not in ("html", "body", "article", "main") and (NAMED_PARTS.search(names) or NAMED_PARTS_ABROAD.search(names) or values.get("role") in ROLES):
            named = NAMED
        hidden = "hidden" in values or values.get("aria-hidden") == "true" or "display:none" in values.get("style", "").replace(" ", "")
        number = len(self.elements)
        self.elements.append((parent, own, named))
        if tag in ("h1", "main") or (tag == "article" and not NAMED_PARTS.search(names)):
            self.heads.append(number)
        self.names[tag] += 1
        self.open.append((tag, unread or hidden or tag in UNREAD, article or tag in ("article", "main"), number))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag not in SPACING:
            self.end_block()
        elif tag in SPACING:
            self.parts.append(" ")
        self.close_to(tag)

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.parts.append(data)
            self.size += len(data)
            self.linked += len(data) * (self.names["a"] > 0)

    def blocks(self) -> list[tuple[str, float, int]]:
        """All blocks as (text, evidence, parent), with the evidence of the elements around them.

        Names say little about an element that holds most of the page's text, unless the
        article begins elsewhere. Such a wrapper is judged by its kind alone.
        """
        sizes, heads = [0] * len(self.elements), [0] * len(self.elements)
        for text, _, _, element in self.found:
            sizes[element] += len(text)
        for element in self.heads:
            heads[element] += 1
        for element in range(len(self.elements) - 1, 0, -1):  # children come after their parents
            sizes[self.elements[element][0]] += sizes[element]
            heads[self.elements[element][0]] += heads[element]
        around = [0.0]
        for element, (parent, own, named) in enumerate(self.elements[1:], 1):
            wraps = 2 * sizes[element] > sizes[0] and (heads[element] or not heads[0])
            own, evidence = own if wraps else min(own, named) if named else own, around[parent]
            if own < 0:
                evidence = min(evidence, own)
            elif own:
                evidence = max(evidence, own) if evidence >= 0 else evidence + own
            around.append(evidence)
        return [(text, evidence + around[element], parent) for text, evidence, parent, element in self.found]


def content_side(evidence: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Labels of least total cost, True for content.

    evidence is a node's cost of being boilerplate less that of being content, and edges has
    what it costs to part two nodes. Flow runs from nodes with evidence left, along the
    shortest way, to nodes against them. What can't reach such a node any more is on the
    source's side of the cut.
    """
    left, ways = list(evidence), [{} for _ in evidence]
    for (a, b), cost in edges.items():
        ways[a][b] = ways[a].get(b, 0.0) + cost
        ways[b][a] = ways[b].get(a, 0.0) + cost
    side = [False] * len(left)
    for start in range(len(left)):
        while left[start] > 1e-12 and not side[start]:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                node = queue.popleft()
                for other, room in ways[node].items():
                    if room > 1e-12 and other not in came and not side[other]:
                        came[other] = node
                        if left[other] < -1e-12:
                            end = other
                            break
                        queue.append(other)
            if end is None:
                for node in came:
                    side[node] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            flow = min(left[start], -left[end], *(ways[b][a] for a, b in zip(path, path[1:], strict=False)))
            for a, b in zip(path, path[1:], strict=False):
                ways[b][a] -= flow
                ways[a][b] += flow
            left[start] -= flow
            left[end] += flow
    return side


def main_text(html: str | None) -> str:
    """The blocks of a page that are content, joined by empty lines."""
    parser = Blocks()
    parser.feed(re.sub(r"<[/!a-zA-Z][^<>]*\Z", "", html or ""))
    parser.close()
    parser.end_block()
    blocks = parser.blocks()
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for k, (_, _, parent) in enumerate(blocks):
        if k:
            edges[k - 1, k] = NEXT_TO
        if parent in last:
            pair = (last[parent], k)
            edges[pair] = edges.get(pair, 0.0) + SAME_PARENT
        last[parent] = k
    labels = content_side([e for _, e, _ in blocks], edges)
    return "\n\n".join(text for (text, *_), content in zip(blocks, labels, strict=True) if content)


def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in slices(batches, "html"):
        texts = [main_text(h) for h in piece["html"].to_numpy(zero_copy_only=False)]
        lengths = pa.array([len(t) for t in texts], pa.int64())
        yield pa.RecordBatch.from_arrays([piece["page_id"], piece["url"], pa.array(texts, pa.string()), lengths], ["page_id", "url", "text", "n_chars"])


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, main text and its length in characters, for each row of pages.

    Character references are decoded, and white space inside a block becomes one space. A
    page that is null, empty or without content has an empty text. Pages that break off or leave
    elements open are read as far as they go. Other columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_texts(spark.read.parquet(f"{sf_dir}/pages.parquet"))
