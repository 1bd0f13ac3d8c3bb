"""Main text of web pages by site style trees.

The element trees of all pages of a host are merged; elements with the same
tags and classes on the way from the root are one node, and each text found there
is a leaf of it. A leaf spread evenly over the pages says nothing about any one of
them: the higher the entropy of its pages, the lower its importance. Such leaves
are removed from every page, inside articles too. Elements whose kind or name
marks them as navigation, adverts, notices, forms or comments go beforehand, as
their texts may differ on each page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.lineage import broadcast_if_small, durable, stored
from tunelake.llm.url_filter import url_host

# Quotes only enclose a value right after its equals sign; elsewhere they are plain characters.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|</?[a-zA-Z](?:[^>=]|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+(?:>|\Z)|[^<]+|<", re.DOTALL)
_HEADING = r"(^|/)h[1-6]( [^/]*)?$"
_TAG = re.compile(r"</?([a-zA-Z][^\s/>]*)")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)

# Elements whose text is never part of a page's prose.
HIDDEN = frozenset("script style head title button select textarea noscript template svg iframe object".split())
# Elements that are not the article, unless they hold it.
ASIDE = frozenset("nav header footer aside form dialog menu".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content runs to their own end tag, whatever it holds.
RAW = frozenset("script style textarea title".split())
# Elements that flow within a block; all others begin and end one.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
# Classes, ids and roles that mark what is not the article, unless it holds one. Only whole names
# count: "has-sidebar" or "no-header" may stand on the element around everything.
NOISE = frozenset("ad ads advert adverts advertisement banner sponsor sponsored promo cookie cookies consent notice notices popup "
                  "modal newsletter subscribe sidebar side menu nav navbar navigation breadcrumb breadcrumbs header footer masthead "
                  "comment comments respond disqus share sharing social related widget toolbar pagination cookie-notice cookie-banner "
                  "cookie-consent site-header site-footer main-navigation site-navigation nav-links comments-area comment-list "
                  "comment-respond disqus_thread share-buttons social-share related-posts newsletter-signup contentinfo "
                  "complementary".split())
_MAIN = frozenset(("article", "main"))
_CLOSED_BY = {"p": "p", "li": "li", "dt": "dt", "dd": "dd", "tr": "tr", "td": "td", "th": "th", "option": "option"}

#: A node must occur on this many pages of a host before its texts are judged.
MIN_PAGES = 10
#: Texts below this importance (from 0 for a text on every page that has the
#: node to 1 for a text on a single one) are removed.
MIN_IMPORTANCE = 0.3


def _noisy(tag: str, token: str) -> bool:
    if tag in ASIDE:
        return True
    if tag in _MAIN or tag in ("body", "html") or "=" not in token:
        return False
    return not NOISE.isdisjoint(" ".join(_classes(token)).lower().split())


def _classes(token: str) -> list[str]:
    return [a or b or c for a, b, c in _NAMES.findall(token)] if "=" in token else []


def page_blocks(page: str | None) -> list[tuple[str, bool, str]]:
    """(path in the element tree, whether inside an article, text) of the blocks
    of a page that no element marks as noise. A mark does not count on an element
    that holds an article or main element, other than comments in an article.
    Broken markup is read as far as it goes: missing end tags close with their
    parent."""
    blocks: list[tuple[tuple[int, ...], str, bool, str]] = []
    stack: list[tuple[str, bool, str]] = []
    # Text of the open block, by the marked elements around it.
    parts: dict[tuple[int, ...], list[str]] = {}
    marks: tuple[int, ...] = ()
    lifted: set[int] = set()
    silent = inside = marked = 0
    raw = None

    def flush() -> None:
        for around, pieces in parts.items():
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                blocks.append((around, "/".join(node for tag, _, node in stack if tag not in INLINE), inside > 0, text))
        parts.clear()

    def close(depth: int) -> None:
        nonlocal silent, inside, marks
        while len(stack) > depth:
            tag, noisy, _ = stack.pop()
            silent -= tag in HIDDEN
            inside -= tag in _MAIN
            marks = marks[:-1] if noisy else marks

    at, page = 0, page or ""
    while at < len(page):
        if raw:
            end = re.compile(f"</{raw}", re.IGNORECASE).search(page, at)
            at, raw = (end.start() if end else len(page)), None
            continue
        match = _TOKEN.match(page, at)
        token, at = (match.group(), match.end()) if match else (page[at], at + 1)
        name = _TAG.match(token) if token[0] == "<" else None
        if not name:
            if not silent and token[:2] not in ("<!", "<?"):
                parts.setdefault(marks, []).append(token)
            continue
        tag = name.group(1).lower()
        if tag not in INLINE and not silent:
            flush()
        elif tag == "br" and not silent:
            parts.setdefault(marks, []).append(" ")
        if token[1] == "/":
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                close(depth)
            continue
        if tag in VOID or token.endswith("/>"):
            continue
        if tag in _CLOSED_BY or tag not in INLINE:
            # A new block ends an open paragraph, a new item the one before it.
            ended = _CLOSED_BY.get(tag, "p")
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == ended:
                    close(i)
                    break
                if stack[i][0] not in INLINE:
                    break
        noisy = _noisy(tag, token)
        stack.append((tag, noisy, " ".join([tag, *_classes(token)])))
        if noisy:
            marked += 1
            marks = (*marks, marked)
        silent += tag in HIDDEN
        # An article within another is a comment on it: marks between the two stay.
        if tag in _MAIN and not silent and all(outer != "article" for outer, _, _ in stack[:-1]):
            lifted.update(marks)
        inside += tag in _MAIN
        raw = tag if tag in RAW else None
    if not silent:
        flush()
    return [(path, within, text) for around, path, within, text in blocks if lifted.issuperset(around)]


def extract_main_text(pages: DataFrame, min_pages: int = MIN_PAGES, min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every row of ``pages``
    (page_id, url, html).

    Blocks are joined by line feeds in page order. Pages with an article or main
    element keep only blocks within; others keep every block outside marked
    elements. Either loses the blocks of low importance in the host's merged
    tree; a heading goes only with the text below it, as many articles share
    headings like "References". Pages without a host belong to no site and lose none. Null and empty
    pages give an empty text. Other columns are ignored.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for page in batch.column("html"):
                blocks = page_blocks(page.as_py())
                marked = any(inside for _, inside, _ in blocks)
                found.append([{"path": path, "main": inside or not marked, "text": text} for path, inside, text in blocks])
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), batch.column("host"),
                 pa.array(found, pa.list_(pa.struct([("path", pa.string()), ("main", pa.bool_()), ("text", pa.string())])))],
                ["page_id", "url", "host", "blocks"])

    hosted = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), "html")
    types = ", ".join(f"{c} {hosted.schema[c].dataType.simpleString()}" for c in ("page_id", "url", "host"))
    parsed = stored(hosted.mapInArrow(parse, f"{types}, blocks array<struct<path:string,main:boolean,text:string>>"), "page-blocks")

    # The merged tree: on how many pages each node occurs, and each text there.
    # Pages with the same main text count once, or a page copied often would look like a template.
    leaf = lambda b: F.xxhash64(b["path"], b["text"])
    page = F.xxhash64(F.transform(F.filter("blocks", lambda b: b["main"]), lambda b: b["text"]))
    tree = parsed.where("host <> ''").select("host", page.alias("page"), F.explode(F.array_distinct(F.transform(
        "blocks", lambda b: F.struct(F.xxhash64(b["path"]).alias("node"), leaf(b).alias("leaf"))))).alias("b"))
    tree = tree.select("host", "page", "b.node", "b.leaf")
    nodes = tree.groupBy("host", "node").agg(F.countDistinct("page").alias("pages"))
    leaves = tree.groupBy("host", "node", "leaf").agg(F.countDistinct("page").alias("n"))
    # Texts on fewer pages are important in a node of any size.
    leaves = leaves.where(F.col("n") >= int(min_pages ** (1 - min_importance)))
    importance = 1 - F.log("n") / F.log("pages")
    dull = leaves.join(nodes, ["host", "node"]).where((F.col("pages") >= min_pages) & (importance < min_importance))
    template = broadcast_if_small(durable(dull.groupBy("host").agg(F.collect_set("leaf").alias("template"))))
    repeated = lambda b: F.coalesce(F.array_contains("template", leaf(b)), F.lit(False))
    heading = lambda b: F.coalesce(b["path"].rlike(_HEADING), F.lit(False))

    def keep(block: Column, place: Column) -> Column:
        below = F.get("blocks", place + 1)
        return block["main"] & (~repeated(block) | (heading(block) & (heading(below) | ~repeated(below))))

    kept = F.filter("blocks", keep)
    texts = parsed.join(template, "host", "left").select(
        "page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_main_text(spark.read.parquet(f"{tables}/pages.parquet"))
