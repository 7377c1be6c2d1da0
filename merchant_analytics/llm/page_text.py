"""Main text of web pages by wrapper induction.

Pages of one host share a template.  The DOM trees of up to ``PEERS`` pages of
a host are aligned with the richest of them by simple tree matching.  An
aligned node with the same text in nearly all pages belongs to the template; a
slot whose text varies is content.  Menus, forms, adverts, comments and the
like are told by their tags and class names, since their text may vary too.
Names and forms are only a hint: a part that is or holds the article, or has
most of the page's text, stays whatever its name.  Article elements are one as
well, as teasers and comments may use them: they are the main text unless the
rest of the page, without its template, says far more.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchant_analytics.llm.shared import id_number, id_text, stored

#: Pages aligned at a time; the last group of a host may have twice as many.
PEERS = 64
#: Pages of a host that one task reads; hosts with more are split.
HOST_PAGES = 1024
#: A template text stands in at least this share of the aligned pages, and in so many different ones.
CONSTANT, LEAST_PAGES = 0.8, 5
#: Siblings of one kind are items of a list, not parts of a template, if they are paragraphs or the like or more than so many.
ITEMS, MOST_PARTS = set("p li dt dd tr".split()), 20
#: Longer rows of siblings are aligned by their names and order alone.
MOST_SIBLINGS = 60
#: So many times the text of the largest article element outside of all of them makes that the main text.
OUTWEIGHS = 2
#: Elements nested deeper are read but not aligned.
DEEPEST = 100

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>"']*(?:"[^"]*"[^>"']*|'[^']*'[^>"']*)*+)>|<[!?][^>]*>""", re.S)
NAMED = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
QUOTED = re.compile(r"""=\s*(?:"[^"]*"|'[^']*'|[^\s>]+)""")
HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=/]|$)", re.I)
UNSEEN = re.compile(r"""(?:^|\s)style\s*=\s*(?:"[^"]*|'[^']*|[^\s>]*)display\s*:\s*none""", re.I)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is text up to their own end tag.
RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in "script style noscript template textarea title iframe xmp svg".split()}
#: Elements that start and end a block of text.
BLOCK = set("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody tfoot thead tr ul".split())
#: Elements ended by the next one of these.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
#: Elements that are never article text.
CHROME = set("nav footer aside button select menu dialog search object audio video canvas head".split())
#: Elements that may stand in a page's head; any other one ends it.
HEAD = set("base link meta noscript script style template title".split())
#: Words in class names, ids and roles of parts that are no article text.
CHROME_NAMES = set(
    "ad ads advert advertisement advertising adverts sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs "
    "sidebar widget footer masthead cookie cookies consent gdpr notice notices popup modal overlay newsletter subscribe subscription signup login "
    "share sharing social related recommended recommendations comment comments reply replies respond disqus pagination pager complementary contentinfo".split()
)


class Node:
    __slots__ = ("label", "children", "texts")

    def __init__(self, label: str) -> None:
        self.label, self.children, self.texts = label, [], []


class Page:
    """A parsed page: its tree, and its blocks of text with the node they stand in."""

    def __init__(self, source: str) -> None:
        self.root = Node("")
        # Blocks of text with their node and the article or main element around, if any.
        self.blocks: list[tuple[Node, str, int]] = []
        # Blocks and words as read, each word with the part it stands in.
        self._read: list[tuple[Node, list[tuple[int, str]], int]] = []
        self._words: list[tuple[int, str]] = []
        # Parts: the part around, whether named like no article text, and article or main if it is one.
        self._parts: list[tuple[int, bool, str]] = [(0, False, "")]
        # Open elements: name, node, whether outside the article text, the outermost article or main around, part.
        self._open: list[tuple[str, Node, bool, int, int]] = [("", self.root, False, 0, 0)]
        at, end = 0, len(source)
        while at < end:
            m = TOKEN.search(source, at)
            if m is None:
                break
            self._say(source[at : m.start()])
            at = m.end()
            if name := m[2]:
                name = name.lower()
                if m[1]:
                    self._end(name)
                elif name in RAW:
                    close = RAW[name].search(source, at)
                    at = close.end() if close else end
                else:
                    self._start(name, m[3])
        self._say(source[at:])
        self._flush()
        self._choose()

    def main_blocks(self, dropped: set[int]) -> list[str]:
        """Texts without those of dropped nodes: the articles, unless the text around them outweighs each by far."""
        left = [b for b in self.blocks if id(b[0]) not in dropped]
        sizes: Counter[int] = Counter()
        for node, text, inside in left:
            sizes[inside] += len(text)
        largest = max((size for inside, size in sizes.items() if inside), default=0)
        if not any(inside for _, _, inside in self.blocks):
            return [text for _, text, _ in left]
        articles = sizes[0] <= OUTWEIGHS * largest or not largest
        return [text for _, text, inside in left if bool(inside) == articles]

    def _say(self, text: str) -> None:
        if text and not self._open[-1][2]:
            self._words.append((self._open[-1][4], text))

    def _flush(self) -> None:
        """End the block of text."""
        if self._words:
            self._read.append((self._open[-1][1], self._words, self._open[-1][3]))
            self._words = []

    def _choose(self) -> None:
        """Make the blocks of text, without the parts whose names tell that they are no article text."""
        sizes = [0] * len(self._parts)
        for _, words, _ in self._read:
            for part, text in words:
                sizes[part] += len(text) - text.count(" ")
        for i in range(len(sizes) - 1, 0, -1):
            sizes[self._parts[i][0]] += sizes[i]
        needed = {i for i, size in enumerate(sizes) if 2 * size > sizes[0]}
        for kind in ("article", "main"):
            at = max((i for i, part in enumerate(self._parts) if part[2] == kind), key=sizes.__getitem__, default=0)
            while at:
                needed.add(at)
                at = self._parts[at][0]
        gone = [False] * len(sizes)
        for i, (around, named, _) in enumerate(self._parts):
            gone[i] = gone[around] or named and i not in needed
        for node, words, inside in self._read:
            text = "".join([text for part, text in words if not gone[part]])
            text = " ".join((html.unescape(text) if "&" in text else text).split())
            if text:
                self.blocks.append((node, text, inside))
                node.texts.append(text)

    def _close(self, depth: int) -> None:
        """Close the elements from a depth on."""
        if any(x[0] in BLOCK for x in self._open[depth:]):
            self._flush()
        del self._open[depth:]

    def _end(self, name: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] == name:
                return self._close(depth)
            if name not in BLOCK and self._open[depth][0] in BLOCK:
                return None  # an inline end tag doesn't reach out of its block
        return None

    def _start(self, name: str, attributes: str) -> None:
        if name in VOID:
            if name == "hr":
                self._flush()
            elif name == "br":
                self._say(" ")
            return
        if self._open[-1][0] == "head" and name not in HEAD:
            self._close(len(self._open) - 1)
        block = name in BLOCK
        if block or name in ENDED_BY:
            self._flush() if block else self._say(" ")
            ended = ENDED_BY.get(name)
            for depth in range(len(self._open) - 1, 0, -1):
                other = self._open[depth][0]
                if other == "p" and block or ended and name in ENDED_BY.get(other, ()):
                    self._close(depth)
                    break
                if other in BLOCK and other != "p" and not (ended and other in ("td", "th")):
                    break
        _, parent, outside, inside, part = self._open[-1]
        named = " ".join(a or b or c for a, b, c in NAMED.findall(attributes)) if attributes else ""
        kind = name if name in ("article", "main") else "main" if named == "main" else ""
        if not outside:
            outside = name in CHROME or name == "header" and not inside or bool(attributes) and hidden(attributes)
            hint = name == "form"
            if named and name not in ("html", "body", "main"):
                words = {w.lower() for w in NAME_WORD.findall(named)}
                hint = hint or not words.isdisjoint(CHROME_NAMES) or "header" in words and not inside and name != "article"
            if not outside and (hint or kind):
                self._parts.append((part, hint, kind))
                part = len(self._parts) - 1
        if kind and not inside:
            inside = len(self._parts)
        node = parent
        if block and not outside and len(self._open) < DEEPEST:
            node = Node(f"{name} {named}")
            parent.children.append(node)
        self._open.append((name, node, outside, inside, part))


def hidden(attributes: str) -> bool:
    return bool(HIDDEN.search(QUOTED.sub("= ", attributes)) or UNSEEN.search(attributes))


def slots(node: Node) -> tuple[list[Node], list[Node]]:
    """Children that can be aligned, and items that repeat like the paragraphs of a text."""
    kinds = Counter(c.label for c in node.children)
    parts, items = [], []
    for c in node.children:
        count = kinds[c.label]
        (items if count > MOST_PARTS or count > 1 and c.label.split(" ", 1)[0] in ITEMS else parts).append(c)
    return parts, items


def with_items(node: Node) -> list[Node]:
    """A node and all nodes in its items, which are template or content together."""
    return [node, *(n for item in slots(node)[1] for n in _nodes(item))]


def match(one: Node, other: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the node pairs that keep order and ancestry and are most in number, and their score.

    A pair with the same text counts twice, so that equal siblings find their like.
    """
    if one.label != other.label:
        return 0, []
    rows, columns = slots(one)[0], slots(other)[0]
    if len(rows) > MOST_SIBLINGS and len(columns) > MOST_SIBLINGS:
        found = [match(a, b) for a, b in in_order(rows, columns)]
        return 1 + sum(score for score, _ in found), [(one, other), *(p for _, pairs in found for p in pairs)]
    best: list[tuple[int, list]] = [(0, [])] * (len(columns) + 1)
    for a in rows:
        line = [(0, [])]
        for j, b in enumerate(columns):
            found = max(best[j + 1], line[j], key=lambda x: x[0])
            if a.label == b.label:
                score, pairs = match(a, b)
                if best[j][0] + score > found[0]:
                    found = (best[j][0] + score, [*best[j][1], pairs])
            line.append(found)
        best = line
    same = bool(one.texts) and one.texts == other.texts
    return best[-1][0] + 1 + same, [(one, other), *(p for pairs in best[-1][1] for p in pairs)]


def in_order(rows: list[Node], columns: list[Node]) -> list[tuple[Node, Node]]:
    """The most pairs of equally named siblings, the n-th of a name with the n-th, that keep their order."""

    def numbered(nodes: list[Node]) -> dict[tuple[str, int], int]:
        seen: Counter[str] = Counter()
        places = {}
        for i, node in enumerate(nodes):
            places[node.label, seen[node.label]] = i
            seen[node.label] += 1
        return places

    there = numbered(columns)
    pairs = [(i, there[name]) for name, i in numbered(rows).items() if name in there]
    # The longest rising run of places: for each length the smallest last place, and the pair before each pair.
    ends: list[int] = []
    last: list[int] = []
    before = []
    for k, (_, j) in enumerate(pairs):
        at = bisect_left(ends, j)
        before.append(last[at - 1] if at else -1)
        ends[at : at + 1], last[at : at + 1] = [j], [k]
    k, chosen = last[-1] if last else -1, []
    while k >= 0:
        chosen.append((rows[pairs[k][0]], columns[pairs[k][1]]))
        k = before[k]
    return chosen[::-1]


def main_texts(sources: list[str]) -> list[str]:
    """Main text of pages of one host."""
    pages = [Page(s) for s in sources]
    dropped: set[int] = set()
    if len(pages) >= LEAST_PAGES:
        richest = max(pages, key=lambda p: sum(1 for _ in _nodes(p.root)))
        # Texts of a node alone, and together with its items.
        aligned: dict[tuple[int, bool], list[tuple[int, list[Node], tuple[str, ...]]]] = {}
        for k, page in enumerate(pages):
            for a, b in match(richest.root, page.root)[1]:
                for items, nodes in ((False, [b]), (True, with_items(b))):
                    if texts := tuple(t for n in nodes for t in n.texts):
                        aligned.setdefault((id(a), items), []).append((k, nodes, texts))
        # Copies of one page agree everywhere, which tells nothing about a template.
        different = set({tuple(t for _, t, inside in p.blocks if inside) or tuple(t for _, t, _ in p.blocks): k for k, p in enumerate(pages)}.values())
        for found in aligned.values():
            single = [texts for k, _, texts in found if k in different] if len(found) >= LEAST_PAGES else []
            text, count = Counter(single).most_common(1)[0] if single else ((), 0)
            if count >= max(LEAST_PAGES, CONSTANT * len(different)):
                dropped |= {id(n) for _, nodes, texts in found if texts == text for n in nodes}
    return ["\n".join(p.main_blocks(dropped)) for p in pages]


def _nodes(node: Node) -> Iterator[Node]:
    waiting = [node]
    while waiting:
        yield (node := waiting.pop())
        waiting.extend(node.children)


def host(url: str | None) -> str:
    try:
        return (urlsplit(url or "").hostname or "").removeprefix("www.")
    except ValueError:
        return ""


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page; blocks of text are lines.

    Null and empty pages have an empty text.  Pages without a host are aligned
    with each other, which finds no template.  Repeated rows are extracted
    each; other columns are ignored.  A host with more than ``HOST_PAGES`` pages
    is dealt to several tasks.
    """
    name = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), r"^[a-z]+://(?:[^/@]*@)?(?:www\.)?([^/:?#]*)", 1)
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"), name.alias("host"))
    counts = rows.groupBy("host").count().where(F.col("count") > HOST_PAGES)
    # As a stored table its size is known, so it is sent to every task if small and joined by a shuffle if not.
    large = stored(counts.select("host", F.ceil(F.col("count") / HOST_PAGES).alias("parts")), "large-hosts")
    part = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("parts", F.lit(1)))
    dealt = rows.join(large, "host", "left").withColumn("part", part).drop("parts")

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = pd.DataFrame()
        for frame in frames:
            waiting = pd.concat([waiting, frame], ignore_index=True)
            keys = waiting["host"] + " " + waiting["part"].astype(str)
            runs = [g for _, g in waiting.groupby(keys, sort=False)]
            for run in runs[:-1]:
                yield from texts(run)
            ready = max(0, len(runs[-1]) // PEERS - 1) * PEERS
            yield from texts(runs[-1][:ready])
            waiting = runs[-1][ready:]
        yield from texts(waiting)

    def texts(run: pd.DataFrame) -> Iterator[pd.DataFrame]:
        while len(run):
            size = PEERS if len(run) >= 2 * PEERS else len(run)
            some, run = run[:size], run[size:]
            yield pd.DataFrame({"page_id": some["page_id"], "url": some["url"], "text": main_texts(some["html"].tolist())})

    near = dealt.repartition("host", "part").sortWithinPartitions("host", "part", "page_id").withColumn("page_id", id_text("page_id"))
    return id_number(near.mapInPandas(read, "page_id string, url string, text string"), "page_id")
