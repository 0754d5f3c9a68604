"""Extract the main text of web pages, without what their site repeats on every page.

Pages are parsed into elements. The text of each element, inside the article too, is hashed, and Spark
counts for each host on how many different pages a hash occurs: what recurs across many of them is
the site's template and goes, together with menus, headers, footers, adverts, forms and comments,
which are known by their element names and attributes.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages of a host that must carry an element before it counts as template.
TEMPLATE_PAGES = 10
TEMPLATE_SHARE = 0.05

RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
DROPPED = RAW | set(
    "head nav header footer aside form button select option menu dialog svg canvas audio video object figure".split()
)
BLOCKS = set(
    "address article blockquote body caption center dd details dir div dl dt fieldset figcaption h1 h2 h3 h4 h5 h6 hr "
    "html legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that may be a recurring box inside an article. A heading, list item or table cell alone is
#: not: "Summary" or "yes" belongs to each article that says it.
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
BOXES = BLOCKS - HEADINGS - set("article caption dd dt legend li main summary tbody td tfoot th thead tr".split())
#: Elements that an opening one of the same kind closes, and where the search for them stops.
CLOSES = {
    "p": (BLOCKS - {"body", "html"}, {"article", "body", "div", "section", "td", "li", "main", "blockquote"}),
    "li": ({"li"}, {"ul", "ol", "menu"}), "td": ({"td", "th", "tr"}, {"table"}), "th": ({"td", "th", "tr"}, {"table"}),
    "tr": ({"tr"}, {"table"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
}
#: Words in class, id or role attributes that mark what is not the article.
CLUTTER = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|captcha|comments?|complementary|contentinfo|cookies?|"
    r"disqus|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|"
    r"related|replies|search|share|sharing|sidebar|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?:$|[\s_-])", re.IGNORECASE,
)
_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.DOTALL)
_MARKING = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


class Element:
    """An open or closed element: where its text blocks begin and end, and whether it is dropped."""

    __slots__ = ("name", "first", "last", "dropped")

    def __init__(self, name: str, first: int, dropped: bool):
        self.name, self.first, self.last, self.dropped = name, first, first, dropped


def parse(page: str) -> tuple[list[str], list[bool], list[Element], tuple[int, int] | None]:
    """Text blocks in page order, which of them are dropped, the elements, and the article's blocks."""
    blocks, dropped, elements = [""], [False], []
    stack: list[Element] = []
    article, end, size = None, 0, len(page)

    def text(piece: str) -> None:
        if piece:
            gone = bool(stack) and stack[-1].dropped
            if dropped[-1] != gone:
                block()
            blocks[-1] += html.unescape(piece)
            dropped[-1] = gone

    def block() -> None:
        if blocks[-1]:
            blocks.append("")
            dropped.append(bool(stack) and stack[-1].dropped)

    def close(depth: int) -> None:
        nonlocal article
        if any(e.name in BLOCKS or e.dropped for e in stack[depth:]):
            block()
        for element in stack[depth:]:
            element.last = len(blocks) - (not blocks[-1])
            if element.name in ("article", "main") and not element.dropped and (article is None or article[1] - article[0] < element.last - element.first):
                article = (element.first, element.last)
        del stack[depth:]

    while end < size:
        found = _TOKEN.search(page, end)
        if not found:
            text(page[end:])
            break
        text(page[end : found.start()])
        end = found.end()
        if not found[2]:
            continue
        name = found[2].lower()
        if found[1]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k].name == name), None)
            if depth is not None:
                close(depth)
            continue
        for opened, (closers, limits) in CLOSES.items():
            if name in closers:
                for k in range(len(stack) - 1, -1, -1):
                    if stack[k].name == opened:
                        close(k)
                        break
                    if stack[k].name in limits:
                        break
        if name in VOID:
            if name in BLOCKS:
                block()
            else:
                text(" " if name == "br" else "")
            continue
        inside = bool(stack) and stack[-1].dropped
        in_article = any(e.name in ("article", "main") for e in stack)
        marked = " ".join(next(filter(None, m), "") for m in _MARKING.findall(found[3]))
        gone = inside or (name in DROPPED and not (name == "header" and in_article) and name != "figure") or bool(
            marked and name not in ("body", "html", "article", "main") and CLUTTER.search(marked)
        )
        if name in BLOCKS or gone != inside:
            block()
        element = Element(name, len(blocks) - (not blocks[-1]), gone)
        elements.append(element)
        stack.append(element)
        if name in RAW:
            shut = re.compile(f"</{re.escape(name)}[^>]*>", re.IGNORECASE).search(page, end)
            end = shut.end() if shut else size
            close(len(stack) - 1)
    close(0)
    return blocks, dropped, elements, article


def _tidy(block: str) -> str:
    return " ".join(block.split())


def _text_hash(text: str) -> int:
    data = text.encode("utf-8", "replace")
    return crc32(data) << 32 | crc32(data, 0x5BD1E995)


def _subtrees(page: str) -> tuple[list[str], list[bool], dict[int, list[tuple[int, int]]], tuple[int, int] | None, list[Element]]:
    """Tidied blocks, what is dropped, the block ranges of elements by text hash, the article's, and all elements.

    Elements around the article have no hash, and inside it only ``BOXES`` have one.
    """
    blocks, dropped, elements, article = parse(page)
    blocks = [_tidy(b) for b in blocks]
    low, high = article or (0, 0)
    ranges: dict[int, list[tuple[int, int]]] = {}
    for e in elements:
        outside = e.last <= low or e.first >= high
        box = e.name in BOXES and (e.first > low or e.last < high)
        if e.last > e.first and (outside or box) and not e.dropped and e.name not in ("html", "body"):
            words = " ".join(filter(None, blocks[e.first : e.last]))
            if words:
                ranges.setdefault(_text_hash(f"{e.name}\n{words}"), []).append((e.first, e.last))
    return blocks, dropped, ranges, article, elements


def _body(blocks: list[str], article: tuple[int, int], elements: list[Element]) -> str:
    """The article's text without its headings."""
    headings = {k for e in elements if e.name in HEADINGS for k in range(e.first, e.last)}
    return "\n".join(blocks[k] for k in range(*article) if k not in headings)


def _host() -> F.Column:
    return F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))


def template_subtrees(pages: DataFrame) -> DataFrame:
    """(host, subtree): text hashes of elements that recur across many different pages of a host."""

    def list_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, subtrees, copies = [], [], []
            for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
                blocks, _, ranges, article, elements = _subtrees(page or "")
                low, high = article or (0, 0)
                whole = _text_hash("\n".join(blocks)) - (1 << 63)
                body = _text_hash(_body(blocks, (low, high), elements)) - (1 << 63)
                hosts += [host] * (len(ranges) + 1)
                subtrees += [x - (1 << 63) for x in (*ranges, 0)]
                copies += [*(body if any(low <= a and b <= high for a, b in places) else whole for places in ranges.values()), whole]
            columns = [pa.array(hosts, pa.string()), pa.array(subtrees, pa.int64()), pa.array(copies, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["host", "subtree", "copy"])

    # Copies of a page count once, and inside articles those of an article, under other headings too:
    # what only they share is their text, not a template.
    listed = pages.select(_host().alias("host"), "html").mapInArrow(list_subtrees, "host string, subtree long, copy long")
    counts = listed.groupBy("host", "subtree").agg(F.count_distinct("copy").alias("count"))
    whole = F.lit(-(1 << 63))
    pages_of = counts.where(F.col("subtree") == whole).select("host", F.col("count").alias("pages"))
    often = (F.col("count") >= TEMPLATE_PAGES) & (F.col("count") >= TEMPLATE_SHARE * F.col("pages"))
    return counts.where(F.col("subtree") != whole).join(pages_of, "host").where(often).select("host", "subtree")


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` plus ``text``, the article's blocks joined by line breaks; "" where there is none.

    White space inside a block becomes one blank. Pages with an ``article`` or ``main`` element give
    the largest one's text, others all text, in both cases without what is dropped. A null page has no text, a page
    without a host in its url shares the nameless host, and repeated rows are each extracted.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, template in zip(batch["html"].to_pylist(), batch["_template"].to_pylist(), strict=True):
                blocks, dropped, ranges, article, _ = _subtrees(page or "")
                low, high = article or (0, len(blocks))
                for subtree in template or ():
                    for first, last in ranges.get(subtree + (1 << 63), ()):
                        dropped[first:last] = [True] * (last - first)
                texts.append("\n".join(b for b, gone in zip(blocks[low:high], dropped[low:high], strict=True) if b and not gone))
            names = [n for n in batch.schema.names if n not in ("text", "_host", "_template")]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), pa.array(texts, pa.string())], [*names, "text"])

    pages = pages.drop("text")
    templates = template_subtrees(pages).groupBy(F.col("host").alias("_host")).agg(F.collect_set("subtree").alias("_template"))
    joined = pages.withColumn("_host", _host()).join(templates, "_host", "left")
    schema = pages.withColumn("text", F.lit("")).schema
    return joined.mapInArrow(extract, schema)
