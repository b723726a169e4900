"""The main text of web pages, by wrappers inferred for each host.

A page becomes a stream of tags and text slots: markup inside a line, scripts
and styles are no part of it. Pages of one host are filled into the same
templates, so their streams are aligned one after the other. Where they
differ, the mismatch becomes an optional part or a repeated group, and what
remains is a regular expression without unions: the host's wrapper. Headings,
paragraphs and lists in a row form one repeated group of optional blocks.

Streams are aligned in rounds of bounded groups, wrappers with wrappers, so a
host with a third of all pages is no larger a job than any other; streams
that many pages share enter once.

Each page is then matched with its host's wrapper, and what fills a slot on
all pages is summed up: how much text, how much of it in links, and whether it
is ever different. The slots of the article give the text. Left out are the
parts named or marked as menus, headers, footers, sidebars, notices, adverts,
forms and comments, lists of links, and text that is the same on many
different pages. Without an article element the article is the part of the
template that holds most of the text.

Pages without a host form a group. Null and empty pages have no text. Repeated
rows give the same text again; an empty table gives an empty result.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.storage import settled

#: Streams or wrappers that are aligned in one group.
ALIGNED_AT_ONCE = 64
#: A text must be the same on so many different pages to count as part of the template.
TEMPLATE_PAGES = 8
#: Parts in a row after which equal tags are taken as one repeated group.
LONGEST_ROW = 64

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)/?>"
    r"|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

# Tags inside a line of text.
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_BREAKS = set("br img input embed source track area col param meta link base".split())
# Blocks of running text.
_TEXT = set("p h1 h2 h3 h4 h5 h6 pre blockquote ul ol li dl dt dd figure figcaption hr address details summary #".split())
# What a start tag ends by itself if it is open.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_HOLDS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}

_LEFT_OUT_TAGS = set("nav footer aside form button menu dialog head".split())
_LEFT_OUT_NAMES = set(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner menu nav navbar navigation breadcrumb "
    "breadcrumbs footer contentinfo sidebar complementary widget cookie cookies consent notice notices alert popup modal "
    "newsletter subscribe subscription signup login search form comment comments respond replies disqus share sharing "
    "social related recommended".split()
)
_HEADERS = {"header", "masthead"}


def host_of(url: Column) -> Column:
    """The host in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")))


def _written(node: list) -> str:
    """A node as text, without its blocks."""
    bare = lambda n: [n[0], n[1], list(map(bare, n[2]))]
    return json.dumps(bare(node), ensure_ascii=False, separators=(",", ":"))


def _read(text: str) -> list:
    full = lambda n: [n[0], n[1], list(map(full, n[2])), []]
    return full(json.loads(text))


class Page:
    """A page's blocks of text and the tags around them.

    A node is ``[tag and names, mark, nodes below, blocks]``; the mark is
    ``1``, ``?``, ``+`` or ``*`` as in a regular expression.
    """

    def __init__(self, text: str):
        self.blocks: list[str] = []
        self.in_links: list[int] = []
        root = ["", "1", [], []]
        self.open, self.line, self.linked, self.links = [root], [], 0, 0
        at = 0
        for token in _TOKEN.finditer(text):
            if token.start() > at:
                self._text(text[at : token.start()])
            at = token.end()
            if token[3]:
                self._tag(token[3].lower(), bool(token[2]), token[4])
        # A tag that is cut off at the end is no text.
        rest = text[at:]
        cut = rest.rfind("<")
        self._text(rest[:cut] if cut >= 0 and re.match(r"[a-zA-Z/!?]", rest[cut + 1 :]) else rest)
        self._end_block()
        while len(self.open) > 1:
            self._close()
        root[2] = _row(root[2])
        self.slots = list(_slots(root))
        self.stream = _written(root)

    def _text(self, text: str) -> None:
        text = html.unescape(text)
        self.line.append(text)
        if self.links:
            self.linked += len(text.strip())

    def _end_block(self) -> None:
        text = " ".join("".join(self.line).split())
        if text:
            self.open[-1][2].append(["#", "1", [], [len(self.blocks)]])
            self.blocks.append(text)
            self.in_links.append(self.linked)
        self.line, self.linked = [], 0

    def _tag(self, tag: str, ends: bool, attributes: str) -> None:
        if tag in _INLINE:
            if tag == "a":
                self.links = 0 if ends else 1
            return
        if tag in _BREAKS:
            self.line.append(" ")
            return
        self._end_block()
        if ends:
            if any(node[0].split(".", 1)[0] == tag for node in self.open[1:]):
                while self._close() != tag:
                    pass
            return
        self._end_by(tag)
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)) if attributes else ""
        words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())
        self.open.append([".".join([tag, *dict.fromkeys(words)]), "1", [], []])
        if tag == "hr":
            self._close()

    def _end_by(self, tag: str) -> None:
        """Closes what the start of ``tag`` ends: a paragraph, or the last item of the same list or table."""
        names = [node[0].split(".", 1)[0] for node in self.open]
        over, within = _ENDS.get(tag, ()), _HOLDS.get(tag, ())
        first = len(names)
        for depth in range(len(names) - 1, 0, -1):
            if names[depth] in within:
                break
            if names[depth] in over or names[depth] == "p" and depth == len(names) - 1:
                first = depth
        while len(self.open) > first:
            self._close()

    def _close(self) -> str:
        node = self.open.pop()
        node[2] = _row(node[2])
        if node[2]:
            self.open[-1][2].append(node)
        return node[0].split(".", 1)[0]


def _slots(node: list) -> Iterator[list[int]]:
    """The blocks that fill each text slot, in the order of the slots."""
    if node[0] == "#":
        yield node[3]
    for below in node[2]:
        yield from _slots(below)


def _shape(node: list) -> tuple:
    return node[0], tuple(map(_shape, node[2]))


def _both(x: list, y: list, repeated: bool) -> list:
    """One node for two that are aligned, or that follow one another."""
    several = repeated or "+" in x[1] + y[1] or "*" in x[1] + y[1]
    absent = "?" in x[1] + y[1] or "*" in x[1] + y[1]
    mark = "*" if several and absent else "+" if several else "?" if absent else "1"
    return [x[0], mark, _aligned(x[2], y[2]), [*x[3], *y[3]]]


def _once_each(nodes: list[list]) -> list[list]:
    """A repeated group that holds each tag once, as an optional part."""
    found: dict[str, list] = {}
    for node in nodes:
        found[node[0]] = _both(found[node[0]], node, True) if node[0] in found else node
    return list(found.values())


def _row(nodes: list[list]) -> list[list]:
    """The nodes below a tag, with runs of text as one group each and repeated parts folded."""
    row: list[list] = []
    for node in nodes:
        if node[0].split(".", 1)[0] in _TEXT:
            if not row or row[-1][0] != "text":
                row.append(["text", "+", [], []])
            row[-1][2].append(node)
            continue
        row.append(node)
    for node in row:
        if node[0] == "text":
            node[2] = _once_each(node[2])
    folded: list[list] = []
    for node in row:
        folded.append(node)
        for size in range(1, min(4, len(folded) // 2) + 1):
            last, before = folded[-size:], folded[-2 * size : -size]
            if last[-1][0] == before[-1][0] and list(map(_shape, last)) == list(map(_shape, before)):
                folded[-2 * size :] = [_both(x, y, True) for x, y in zip(before, last)]
                break
    return folded if len(folded) <= LONGEST_ROW else _once_each(folded)


def _matches(xs: list[list], ys: list[list]) -> list[tuple[int | None, int | None]]:
    """The longest common subsequence of tags, with the mismatches between."""
    a, b = [x[0] for x in xs], [y[0] for y in ys]
    if a == b:
        return [(i, i) for i in range(len(a))]
    longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            longest[i][j] = longest[i + 1][j + 1] + 1 if a[i] == b[j] else max(longest[i + 1][j], longest[i][j + 1])
    i = j = 0
    found = []
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i] == b[j]:
            found.append((i, j))
            i, j = i + 1, j + 1
        elif j == len(b) or i < len(a) and longest[i + 1][j] >= longest[i][j + 1]:
            found.append((i, None))
            i += 1
        else:
            found.append((None, j))
            j += 1
    return found


def _aligned(xs: list[list], ys: list[list]) -> list[list]:
    """One row for two: what only one of them has is optional."""
    row = []
    for i, j in _matches(xs, ys):
        if i is None or j is None:
            node = ys[j] if i is None else xs[i]
            row.append([node[0], {"1": "?", "+": "*"}.get(node[1], node[1]), *node[2:]])
        else:
            row.append(_both(xs[i], ys[j], False))
    return row if len(row) <= LONGEST_ROW else _once_each(row)


def align(streams: list[str]) -> str:
    """The wrapper that fits all the streams or wrappers."""
    wrapper, *others = map(_read, sorted(streams))
    for other in others:
        wrapper = _both(wrapper, other, False)
    return _written(wrapper)


@lru_cache(maxsize=4096)
def slots_of(stream: str, wrapper: str) -> list[int]:
    """For each text slot of a page's stream the slot of the wrapper; -1 if there is none."""
    number, order, found = count(), {}, []

    def numbered(node: list) -> None:
        if node[0] == "#":
            order[id(node)] = next(number)
        for below in node[2]:
            numbered(below)

    def go(node: list, fits: list | None) -> None:
        if node[0] == "#":
            found.append(order[id(fits)] if fits else -1)
        pairs = _matches(node[2], fits[2]) if fits else [(i, None) for i in range(len(node[2]))]
        held = {i: j for i, j in pairs if i is not None}
        rest = {n[0]: n for n in fits[2]} if fits else {}
        for i, below in enumerate(node[2]):
            go(below, rest.get(below[0]) if held[i] is None else fits[2][held[i]])

    page, whole = json.loads(stream), json.loads(wrapper)
    numbered(whole)
    go(page, whole)
    return found


def _is_left_out(name: str, within: int, holds_article: bool) -> bool:
    """Whether a tag with these names is no part of an article; ``within`` is 0 outside main and article."""
    tag, *names = name.split(".")
    if tag in _LEFT_OUT_TAGS:
        return True
    if tag in ("", "html", "body", "main", "text") or holds_article:
        return False
    if tag == "article":
        return names[:1] != [] and names[0] in _LEFT_OUT_NAMES
    if not within and (tag in _HEADERS or _HEADERS & set(names)):
        return True
    return bool(_LEFT_OUT_NAMES & set(names))


@lru_cache(maxsize=4096)
def article_slots(wrapper: str, totals: tuple[tuple[int, int, int, bool], ...]) -> frozenset[int]:
    """The slots of a wrapper that hold the article.

    ``totals`` has per slot its number, characters, those in links, and
    whether it belongs to the template: the same text on many different pages.
    """
    sums = {slot: rest for slot, *rest in totals}
    number = count()
    kept: list[tuple[int, int]] = []
    levels = {"main": 1, "article": 2}

    def holds(node: list) -> bool:
        return node[0].split(".", 1)[0] in levels or any(map(holds, node[2]))

    def go(node: list, within: int, out: bool, in_list: bool, heading: bool) -> list[int]:
        """The slots below that may be text of the article."""
        tag = node[0].split(".", 1)[0]
        if tag == "#":
            slot = next(number)
            chars, linked, template = sums.get(slot, (0, 0, False))
            if out or template and not heading or in_list and linked > 0.8 * chars:
                return []
            kept.append((slot, within))
            return [slot]
        out = out or _is_left_out(node[0], within, tag not in levels and holds(node))
        within = max(within, levels.get(tag, 0))
        below = [go(n, within, out, in_list or tag in ("ul", "ol"), tag == "h1") for n in node[2]]
        parts.append((node, below))
        return [slot for slots in below for slot in slots]

    parts: list[tuple[list, list[list[int]]]] = []
    everything = go(json.loads(wrapper), 0, False, False, False)
    if deepest := max((within for _, within in kept), default=0):
        return frozenset(slot for slot, within in kept if within == deepest)
    # Down into the part that holds most of the text, as long as there is one.
    below = {id(node): slots for node, slots in parts}
    node, slots = parts[-1][0], everything
    size = lambda found: sum(sums.get(s, (0,))[0] for s in found)
    while node[2]:
        most, largest = max(zip(below[id(node)], node[2]), key=lambda x: size(x[0]))
        if largest[0] == "text" or largest[0].split(".", 1)[0] in _TEXT or 2 * size(most) <= size(slots):
            break
        node, slots = largest, most
    return frozenset(slots)


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = dict.fromkeys((host.as_py(), Page(text.as_py() or "").stream) for host, text in zip(*batch.columns))
        yield pa.RecordBatch.from_pylist(
            [{"host": host, "wrapper": stream} for host, stream in found],
            pa.schema([("host", pa.string()), ("wrapper", pa.string())]),
        )


def infer_wrappers(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``host, wrapper`` per host."""
    rows = pages.select(host_of(F.col(url_column)).alias("host"), F.col(html_column).cast("string").alias("html"))
    current = settled(rows.mapInArrow(_streams, "host string, wrapper string").distinct(), "page-streams")
    while True:
        most = current.groupBy("host").count().agg(F.max("count")).first()[0] or 0
        # Each round deals a host's wrappers into so many groups that each has about ALIGNED_AT_ONCE.
        groups = -(-most // ALIGNED_AT_ONCE)
        part = F.pmod(F.xxhash64("wrapper"), F.lit(max(groups, 1)))
        current = settled(
            current.groupBy("host", part.alias("part")).applyInArrow(
                lambda key, table: pa.table({"host": [key[0].as_py()], "wrapper": [align(table.column("wrapper").to_pylist())]}),
                "host string, wrapper string",
            ).distinct(),
            "page-wrappers",
        )
        if groups <= 1:
            return current


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums: dict[tuple[str, int], list[int]] = {}
        for host, text, wrapper in zip(*(batch.column(c).to_pylist() for c in ("host", "html", "wrapper"))):
            page = Page(text or "")
            seen = 1 << xxhash.xxh3_64_intdigest("\n".join(page.blocks)) % 63
            for slot, blocks in zip(slots_of(page.stream, wrapper), page.slots):
                for b in blocks:
                    digest = xxhash.xxh3_64_intdigest(page.blocks[b]) >> 1
                    total = sums.setdefault((host, slot), [0, 0, digest, digest, 0])
                    total[0] += len(page.blocks[b])
                    total[1] += page.in_links[b]
                    total[2], total[3] = min(total[2], digest), max(total[3], digest)
                    total[4] |= seen
        keys, values = list(sums), list(zip(*sums.values())) or [()] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.int32()), *(pa.array(v, pa.int64()) for v in values)],
            names=["host", "slot", "chars", "linked", "least", "greatest", "seen"],
        )


def extract_text(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """``id, url, text, n_chars`` of every page: its article, a line per block."""
    wrappers = infer_wrappers(pages, url_column, html_column).withColumnRenamed("host", "of")
    rows = pages.select(
        F.col(id_column).alias("id"),
        F.col(url_column).alias("url"),
        F.col(html_column).cast("string").alias("html"),
        host_of(F.col(url_column)).alias("host"),
    )
    matched = rows.select("host", "html").join(wrappers, F.col("host") == F.col("of")).select("host", "html", "wrapper")
    # Each page sets one bit of ``seen``, so it has no more bits than there are different pages.
    template = (F.min("least") == F.max("greatest")) & (F.bit_count(F.bit_or("seen")) >= TEMPLATE_PAGES)
    totals = (
        matched.mapInArrow(_totals, "host string, slot int, chars bigint, linked bigint, least bigint, greatest bigint, seen bigint")
        .groupBy("host", "slot")
        .agg(F.sum("chars").alias("chars"), F.sum("linked").alias("linked"), template.alias("template"))
        .groupBy("host")
        .agg(F.sort_array(F.collect_list(F.struct("slot", "chars", "linked", "template"))).alias("totals"))
    )
    known = settled(
        wrappers.join(totals, F.col("of") == F.col("host"), "left").select("of", "wrapper", "totals"), "page-templates"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, wrapper, sums in zip(*(batch.column(c).to_pylist() for c in ("html", "wrapper", "totals"))):
                page = Page(text or "")
                kept = article_slots(wrapper, tuple(tuple(s.values()) for s in sums or ()))
                held = sorted(
                    b for slot, blocks in zip(slots_of(page.stream, wrapper), page.slots) if slot in kept for b in blocks
                )
                texts.append("\n".join(page.blocks[b] for b in held))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["id", "url", "text", "n_chars"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.join(known, F.col("host") == F.col("of")).select("id", "url", "html", "wrapper", "totals")
    return found.mapInArrow(run, f"id {kind}, url string, text string, n_chars bigint")
