"""The main text of web pages, by wrapper induction over the pages of each host.

A page is parsed into an outline of its elements, in which siblings alike in tag and class are one node, and
into blocks of text, each at a node.  The most common outline of a host is its reference; the other outlines are
aligned with it by simple tree matching, so that a text's place means the same on all pages.
What the host's pages say at each place then tells template from content:

* a text that most pages have at the same place belongs to the template;
* outside an article or main element, so does a place whose texts keep coming back, or are mostly links;
* navigation, headers, footers, sidebars, notices, adverts, forms, comments and scripts, known by tag, class, id or
  role, are never content;
* where most of a page's text seems to be template, the page is one of many copies, and its text stays whole.

An outline that lacks the place of the reference's article is judged by its own pages.

Defined results: a NULL or empty page gives an empty text; equal rows give equal rows; pages without a
host count as one host; an empty table gives an empty result; other columns are not read.  Elements nested deeper
than DEEPEST count as part of the one at that depth; their text is kept.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.rows import stored
from shoplake.llm.textarrays import passes, small_batches
from shoplake.sources.tables import read_table

LEAST_PAGES = 10  # of a host, before a repeated text says anything
TEMPLATE_SHARE = 0.8  # of a host's pages that hold a template text
FRESH_SHARE = 0.2  # of the texts at a place that must be new for it to be content
DEEPEST = 100

BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre search section summary table tbody td tfoot th thead
    title tr ul""".split())
APART_TAGS = frozenset("""aside button datalist dialog footer form head header iframe menu nav noscript object script search select
    style svg template textarea title""".split())
MAIN_TAGS = ("article", "main")
APART_WORDS = frozenset("""ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs complementary consent
    contentinfo cookie cookies copyright footer gdpr header hidden masthead menu modal nav navbar navigation newsletter notice notices
    popup promo promoted search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
# Words that set an element apart even when it holds the page's only article elements.
REPLY_WORDS = frozenset("comment comments disqus discussion replies reply respond responses related recommended".split())

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element that ends open ones of these tags, up to the nearest of those.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "td": ({"td", "th"}, {"table"}),
         "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}), "body": ({"head"}, set())}
_WORD = re.compile("[a-z]+|[A-Z][a-z]*")
_BLOCKS = pa.list_(pa.struct([("slot", pa.int32()), ("text", pa.string()), ("linked", pa.int32())]))


class Page(HTMLParser):
    """A page's outline, as (parent, tag, class words) of every node, and its blocks, as (node, text, linked characters)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.outline: list[tuple[int, str, str]] = [(-1, "html", "")]
        self.blocks: list[tuple[int, str, int]] = []
        self._known: dict[tuple[int, str, str], int] = {}
        self._open = [("html", 0)]
        self._tags = Counter(["html"])
        self._pieces: list[str] = []
        self._linked, self._in_link = 0, False
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._pieces).split())
        if text:
            self.blocks.append((self._open[-1][1], text, min(self._linked, len(text))))
        self._pieces, self._linked = [], 0

    def _close_from(self, depth: int) -> None:
        self._end_block()
        for tag, _ in self._open[depth:]:
            self._tags[tag] -= 1
        del self._open[depth:]

    def _depth_of(self, tags: set[str], within: set[str] = frozenset()) -> int | None:
        """Depth of the innermost open element of ``tags``, unless one of ``within`` lies further in."""
        if any(self._tags[t] for t in tags):
            for depth in range(len(self._open) - 1, 0, -1):
                if self._open[depth][0] in tags:
                    return depth
                if self._open[depth][0] in within:
                    return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag == "a":
            self._in_link = True
        named = {k: v or "" for k, v in attrs}
        words = {w.lower() for k in ("class", "id", "role") for w in _WORD.findall(named.get(k, ""))}
        if "hidden" in named or "display:none" in named.get("style", "").replace(" ", ""):
            words.add("hidden")
        apart = tag in APART_TAGS or words & (APART_WORDS | REPLY_WORDS)
        if tag in _VOID or not (tag in BLOCK_TAGS or apart):
            if tag == "hr":
                self._end_block()
            elif tag in ("br", "wbr"):
                self._pieces.append(" " if tag == "br" else "")
            return
        self._end_block()
        if tag in BLOCK_TAGS and self._open[-1][0] == "p":
            self._close_from(len(self._open) - 1)
        if tag in _ENDS and (depth := self._depth_of(*_ENDS[tag])):
            self._close_from(depth)
        node = self._open[-1][1]
        if len(self._open) <= DEEPEST:
            key = node, tag, " ".join(sorted(words))
            node = self._known.setdefault(key, len(self.outline))
            if node == len(self.outline):
                self.outline.append(key)
        self._open.append((tag, node))
        self._tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if tag != "html" and (depth := self._depth_of({tag})):
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        self._pieces.append(data)
        if self._in_link:
            self._linked += len(data)


def _children(outline: list) -> list[list[int]]:
    below: list[list[int]] = [[] for _ in outline]
    for node, (parent, *_) in enumerate(outline[1:], 1):
        below[parent].append(node)
    return below


def aligned(outline: list, reference: list) -> dict[int, int]:
    """Nodes of ``outline`` and the nodes of ``reference`` that they match, by simple tree matching.

    Matched nodes have the same tag and matched parents, in the same order; equal class words count double."""
    below, below_ref = _children(outline), _children(reference)
    grids: dict[tuple[int, int], list[list[int]]] = {}

    def weight(a: int, b: int) -> int:
        if outline[a][1] != reference[b][1]:
            return 0
        grid = grids[a, b] = [[0] * (len(below_ref[b]) + 1)]
        for x in below[a]:
            row, above = [0], grid[-1]
            for j, y in enumerate(below_ref[b]):
                row.append(max(row[j], above[j + 1], above[j] + weight(x, y)))
            grid.append(row)
        return grid[-1][-1] + 1 + (outline[a][2] == reference[b][2])

    weight(0, 0)
    matches, todo = {}, [(0, 0)]
    while todo:
        a, b = todo.pop()
        matches[a] = b
        grid, i, j = grids[a, b], len(below[a]), len(below_ref[b])
        while i and j:
            if grid[i][j] == grid[i - 1][j]:
                i -= 1
            elif grid[i][j] == grid[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                todo.append((below[a][i], below_ref[b][j]))
    return matches


def _apart(outline: list) -> list[bool]:
    """For every node, whether it lies in an element that is never content."""
    mains = [tag in MAIN_TAGS and not set(words.split()) & REPLY_WORDS for _, tag, words in outline]
    held = list(map(int, mains))
    for node in range(len(outline) - 1, 0, -1):
        held[outline[node][0]] += held[node]
    apart, in_main = [False], [False]
    for node, (parent, tag, words) in enumerate(outline[1:], 1):
        named = set(words.split())
        # The words of an element around all articles, such as "with-sidebar", tell of its neighbours.
        around = tag in ("body", *MAIN_TAGS) or held[node] == held[0] > 0
        by_word = bool(named & REPLY_WORDS) or (not around and bool(named & (APART_WORDS - ({"header"} if in_main[parent] else set()))))
        by_tag = tag in APART_TAGS and not (tag == "header" and in_main[parent])
        apart.append(apart[parent] or by_word or by_tag)
        in_main.append(in_main[parent] or mains[node])
    return apart


def content_places(outline: list, slots: dict[int, tuple[int, int, int, int]]) -> tuple[list[bool], int]:
    """For every node, whether its texts are content; and the node of the article, or 0.

    ``slots`` has, for each node with text, how often a page has a text there, how many different texts there are, and the
    characters of these and of the links in them."""
    apart = _apart(outline)
    held = [0 if apart[n] else slots.get(n, (0, 0, 0, 0))[2] for n in range(len(outline))]
    for node in range(len(outline) - 1, 0, -1):
        held[outline[node][0]] += held[node]
    for tag in MAIN_TAGS:
        mains = [n for n, node in enumerate(outline) if node[1] == tag and not apart[n] and held[n]]
        if mains:
            article = max(mains, key=lambda n: (held[n], -n))
            inside = [False] * len(outline)
            for node in range(article, len(outline)):
                inside[node] = node == article or (node > 0 and inside[outline[node][0]])
            return [i and not a for i, a in zip(inside, apart)], article

    def varies(node: int) -> bool:
        times, texts, chars, linked = slots.get(node, (0, 0, 0, 0))
        return (times < LEAST_PAGES or texts >= FRESH_SHARE * times) and 2 * linked <= chars
    return [not a and varies(n) for n, a in enumerate(apart)], 0


def wrapper(outline: list, slots: dict, reference: list, reference_slots: dict) -> tuple[list[int], list[bool]]:
    """For every node of an outline, its place on the host's reference and whether its texts are content."""
    own, _ = content_places(outline, slots)
    if outline == reference:
        return list(range(len(outline))), own
    content, article = content_places(reference, reference_slots)
    matches = aligned(outline, reference)
    # Places that the reference lacks are numbered after its own.
    places = [matches.get(n, len(reference) + n) for n in range(len(outline))]
    if article and article not in matches.values():
        return places, own
    apart, found = _apart(outline), [content[0]]
    for node in range(1, len(outline)):
        added = found[outline[node][0]] if article else own[node]
        found.append((content[matches[node]] if node in matches else added) and not apart[node])
    return places, found


def parsed_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, host, outline, blocks) of every page; an outline is JSON text."""
    def parse(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in passes(batch.column(3)):
                data = texts.data.tobytes()
                found = [Page(data[b:e].decode()) for b, e in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())]
                outlines = pa.array([json.dumps(p.outline, separators=(",", ":")) for p in found])
                blocks = pa.array([[dict(zip(("slot", "text", "linked"), b)) for b in p.blocks] for p in found], _BLOCKS)
                carried = [batch.column(i).slice(texts.first_row, len(texts)) for i in range(3)]
                yield pa.RecordBatch.from_arrays([*carried, outlines, blocks], ["page_id", "url", "host", "outline", "blocks"])

    small_batches(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    return pages.select("page_id", "url", host.alias("host"), "html").mapInArrow(
        parse, "page_id bigint, url string, host string, outline string, blocks array<struct<slot int, text string, linked int>>")


def induced_wrappers(outlines: DataFrame) -> DataFrame:
    """(host, shape, places, content) for (host, shape, outline, pages, slots), each outline aligned with its host's most common one."""
    def induce(batches):
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                slots, reference_slots = ({s["slot"]: tuple(s.values())[1:] for s in r[c]} for c in ("slots", "reference_slots"))
                outline, reference = ([tuple(n) for n in json.loads(r[c])] for c in ("outline", "reference"))
                places, content = wrapper(outline, slots, reference, reference_slots)
                rows.append({"host": r["host"], "shape": r["shape"], "places": places, "content": content})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("host", pa.string()), ("shape", pa.int64()), ("places", pa.list_(pa.int32())),
                                                             ("content", pa.list_(pa.bool_()))]))

    best = F.max_by(F.struct("outline", "slots"), F.struct("pages", "outline"))
    references = outlines.groupBy("host").agg(best.alias("best")).select("host", F.col("best.outline").alias("reference"), F.col("best.slots").alias("reference_slots"))
    return outlines.join(references, "host").mapInArrow(induce, "host string, shape bigint, places array<int>, content array<boolean>")


def _characters(blocks: Column) -> Column:
    return F.aggregate(blocks, F.lit(0).cast("bigint"), lambda n, b: n + F.length(b["text"]))


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page of (page_id, url, html): its content blocks in order, one on a line."""
    parsed = stored(parsed_pages(pages).withColumn("shape", F.xxhash64("outline")), "parsed-pages")
    found = F.array_distinct(F.transform("blocks", lambda b: F.struct(
        b["slot"].alias("slot"), F.xxhash64(b["text"]).alias("said"), F.length(b["text"]).alias("chars"), b["linked"].alias("linked"))))
    said = stored(parsed.select("host", "shape", F.explode(found).alias("b")).groupBy("host", "shape", "b.slot", "b.said")
                  .agg(F.count("*").alias("pages"), F.max("b.chars").alias("chars"), F.max("b.linked").alias("linked")), "texts-by-place")
    slots = said.groupBy("host", "shape", "slot").agg(F.sum("pages").alias("times"), F.count("*").alias("texts"),
                                                     F.sum("chars").alias("chars"), F.sum("linked").alias("linked"))
    # One entry for each node of an outline.
    slots = slots.groupBy("host", "shape").agg(F.sort_array(F.collect_list(F.struct("slot", "times", "texts", "chars", "linked"))).alias("slots"))
    outlines = parsed.groupBy("host", "shape").agg(F.first("outline").alias("outline"), F.count("*").alias("pages"))
    outlines = stored(outlines.join(slots, ["host", "shape"], "left").withColumn("slots", F.coalesce("slots", F.array().cast(slots.schema["slots"].dataType))), "outlines")
    wrappers = stored(induced_wrappers(outlines), "wrappers")

    sizes = outlines.groupBy("host").agg(F.sum("pages").alias("all_pages")).filter(F.col("all_pages") >= LEAST_PAGES)
    places = said.join(wrappers, ["host", "shape"]).select("host", F.expr("places[slot]").alias("place"), "said", "pages")
    common = places.groupBy("host", "place", "said").agg(F.sum("pages").alias("pages")).filter("pages > 1").join(sizes, "host")
    # Fewer than two for each block that a page of the host has on average.
    template = (common.filter(F.col("pages") >= F.col("all_pages") * TEMPLATE_SHARE).groupBy("host")
                .agg(F.collect_list(F.xxhash64("place", "said")).alias("template")))

    # Stored, so that Spark knows its size and moves the pages only when it is too large to send around.
    verdicts = stored(wrappers.join(template, "host", "left"), "verdicts")
    rows = parsed.join(verdicts, ["host", "shape"])
    rows = rows.withColumn("content_blocks", F.filter("blocks", lambda b: F.get("content", b["slot"])))
    fresh = F.filter("content_blocks", lambda b: ~F.array_contains("template", F.xxhash64(F.get("places", b["slot"]), F.xxhash64(b["text"]))))
    rows = rows.withColumn("fresh", F.when(F.col("template").isNotNull(), fresh))
    is_copy = F.col("fresh").isNull() | (_characters(F.col("fresh")) * 2 < _characters(F.col("content_blocks")))
    kept = F.when(is_copy, F.col("content_blocks")).otherwise(F.col("fresh"))
    return rows.select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n").alias("text"))


def main_text_query(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of ``pages`` with its length in characters."""
    return main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
