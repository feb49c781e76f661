"""Main text of web pages by a style tree for each site.

The pages of a site are merged into one tree of elements. What a node holds tells
its importance: a node with the same text on all pages is part of the site's frame,
one whose text (content) and number of blocks (presentation) differ from page to
page is not. Both are measured by their entropy over the site's different pages. What
element and class names say is added as a weight. Branches of low importance are
cut from every page.

Names alone decide where a site has few pages. With more of them, entropy overrules
names that are vague: a notice repeated inside every article is cut, and a page-wide
form with ever new texts is kept. Only names that leave no doubt, such as 'nav' or
'comments', always count, as reader comments differ from page to page like articles do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsift.session import materialize

LEAST_IMPORTANCE = 0.5
#: What is assumed of a node of which only one page is known.
UNKNOWN = 0.6
#: The weight of names: certainly frame, vaguely so, beside an article, unknown, and part of an article.
FRAME, VAGUE, BESIDE, PLAIN, ARTICLE = range(5)
WEIGHTS = [-0.6, -0.3, -0.2, 0.0, 0.2]
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style noscript template textarea svg title".split())
FRAME_ELEMENTS = set("head nav footer aside menu dialog button select iframe object".split())
FRAME_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer login menu modal nav navbar"
    " navigation newsletter popup promo related replies reply search share sharing sidebar social sponsor sponsored subscribe widget".split()
)
VAGUE_NAMES = {"form", "header", "notice"}
ARTICLE_NAMES = {"article", "entry", "post"}
#: Elements that end when one of the same group begins, unless a list or table inside it is open.
GROUPS = {name: group for group in ({"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}) for name in group}
LISTS = {"ul", "ol", "dl", "table", "select"}
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)([^<>"']*+(?:"[^"<>]*+"[^<>"']*+|'[^'<>]*+'[^<>"']*+)*+)>|<(?=[!?/a-zA-Z])""")
TAG_NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)")
TAG_END = re.compile(r"""[>"']""")
NAMES = re.compile(r"\b(?:class|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


@lru_cache(100_000)
def _element(name: str, attributes: str) -> tuple[str, int]:
    """An element's label in the tree (its name and classes without numbers, which may be a page's own), and what its names say."""
    said = [w for m in NAMES.finditer(attributes) for w in (m[1] or m[2] or m[3] or "").lower().split()] if name not in ("html", "body") else []
    words = {part for w in said for part in re.split("[_-]+", w)}
    if name in FRAME_ELEMENTS or words & FRAME_NAMES:
        role = FRAME
    elif (name in VAGUE_NAMES or words & VAGUE_NAMES) and not words & ARTICLE_NAMES:
        role = VAGUE
    else:
        role = ARTICLE if name in ("article", "main") else PLAIN
    return ".".join([name, *(w for w in said if not re.search(r"\d", w))]), role


@lru_cache(100_000)
def _node(parent: int, label: str) -> int:
    return int.from_bytes(blake2b(label.encode(), digest_size=8, key=parent.to_bytes(8, "little", signed=True)).digest(), "little", signed=True)


def _tag_end(html: str, at: int, quotes: set[str]) -> int:
    """Where the tag that is open at `at` ends; `quotes` are the marks of which more follow."""
    while found := TAG_END.search(html, at):
        at = found.end()
        if found[0] == ">":
            return at
        if found[0] in quotes:
            end = html.find(found[0], at)
            if end < 0:
                quotes.discard(found[0])
            else:
                at = end + 1
    return len(html)


def page_blocks(html: str | None) -> list[tuple[int, int, str]]:
    """The text blocks of a page in order: the node each lies in, what the names around it say, and the text.

    Character references are decoded and white space is one blank. An end tag
    closes what was opened inside its element; one without a start is skipped. The
    time grows with the length of the page, whatever its markup.
    """
    html = html or ""
    names, nodes, roles = [""], [0], [PLAIN]
    counts: dict[str, int] = {}  # open elements of each name
    blocks: list[tuple[int, int, str]] = []
    parts: list[str] = []
    quotes, at = {'"', "'"}, 0

    def close() -> None:
        if text := " ".join(unescape("".join(parts)).split()):
            blocks.append((nodes[-1], roles[-1], text))
        parts.clear()

    def leave(group: set[str], until: set[str] = frozenset()) -> None:
        if not any(counts.get(n) for n in group):
            return
        k = len(names) - 1
        while names[k] not in group:
            if names[k] in until:
                return
            k -= 1
        for n in names[k:]:
            counts[n] -= 1
        del names[k:], nodes[k:], roles[k:]

    while tag := TAG.search(html, at):
        parts.append(html[at : tag.start()])
        at = tag.end()
        end, name, attributes = tag.groups()
        if name is None:  # a comment, a declaration, or a tag with marks in its attributes
            start = tag.start()
            if html.startswith("<!--", start):
                close_comment = html.find("-->", start + 4)
                at = close_comment + 3 if close_comment >= 0 else len(html)
                continue
            found = TAG_NAME.match(html, start)
            at = _tag_end(html, found.end() if found else start + 1, quotes)
            if not found:
                continue
            end, name, attributes = *found.groups(), html[found.end() : at - 1]
        name = name.lower()
        if name in RAW:
            if not end:
                close_tag = re.compile(rf"</{name}\s*>", re.I).search(html, at)
                at = close_tag.end() if close_tag else len(html)
            continue
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            continue
        close()
        if end:
            leave({name})
            continue
        leave({"p"})
        if name in GROUPS:
            leave(GROUPS[name], LISTS)
        if name in VOID:
            continue
        label, said = _element(name, attributes)
        role = roles[-1]
        if said == ARTICLE and role in (PLAIN, VAGUE):
            role = ARTICLE
        elif said == FRAME or said == VAGUE and role in (PLAIN, BESIDE):
            role = said
        names.append(name)
        nodes.append(_node(nodes[-1], label))
        roles.append(role)
        counts[name] = counts.get(name, 0) + 1
    parts.append(html[at:])
    close()
    if any(role == ARTICLE for _, role, _ in blocks):
        blocks = [(node, BESIDE if role == PLAIN else role, text) for node, role, text in blocks]
    return blocks


def _hash(*texts: str) -> int:
    return int.from_bytes(blake2b("\n".join(texts).encode(), digest_size=8).digest(), "little", signed=True)


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["key", "site", "page", "node", "role", "held", "size"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32()]
    for batch in batches:
        rows: list[tuple] = []
        for key, site, html in zip(*(batch.column(c).to_pylist() for c in ("key", "site", "html")), strict=True):
            held: dict[tuple[int, int], list[str]] = {}
            for node, role, text in page_blocks(html):
                held.setdefault((node, role), []).append(text)
            page = _hash(*(text for texts in held.values() for text in texts))
            rows += [(key, site, page, node, role, _hash(*texts), len(texts)) for (node, role), texts in held.items()]
        columns = list(zip(*rows, strict=True)) or [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [page_blocks(html) for html in batch.column("html").to_pylist()]
        nodes = pa.array([[node for node, _, _ in blocks] for blocks in found], pa.list_(pa.int64()))
        texts = pa.array([[text for _, _, text in blocks] for blocks in found], pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("page_id", "url", "key")), nodes, texts], ["page_id", "url", "key", "nodes", "texts"])


def _entropy(pages: DataFrame, what: str) -> DataFrame:
    """How evenly the pages with a node spread over the different values of `what`: 0 if all have the same, 1 if each has its own.

    The fewer pages there are, the nearer this is to `UNKNOWN`.
    """
    counts = pages.groupBy("site", "node", "role", what).agg(F.count("*").alias("n"))
    sums = counts.groupBy("site", "node", "role").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("weighted"))
    n = F.col("pages")
    entropy = F.when(n > 1, 1 - F.col("weighted") / n / F.log(n)).otherwise(0)
    return sums.select("site", "node", "role", (((n - 1) * entropy + 2 * UNKNOWN) / (n + 1)).alias(what))


def node_importance(trees: DataFrame) -> DataFrame:
    """(site, node, role, importance) over all different pages of `trees` (site, page, node, role, held, size)."""
    pages = trees.select("site", "page", "node", "role", "held", "size").distinct()
    both = _entropy(pages, "held").join(_entropy(pages, "size"), ["site", "node", "role"])
    by_name = F.get(F.array(*map(F.lit, WEIGHTS)), F.col("role"))
    return both.select("site", "node", "role", (0.6 * F.col("held") + 0.4 * F.col("size") + by_name).alias("importance"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row for each of `pages` (page_id, url, html): page_id, url, text and n_chars.

    The text has the blocks of all important nodes in page order, one to a line.
    It is empty if there are none, as for a null or empty page. Pages without a
    host in their url make up one site. Equal pages of a site count as one when
    nodes are weighed, and repeated rows give equal rows. Pages are parsed twice, so that only
    hashes of nodes are stored and the text of each page is shuffled once.
    """
    site = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://([^/?#]*)", 1))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    rows = rows.withColumn("key", F.xxhash64("page_id", "url", "html"))
    trees = rows.select("key", site.alias("site"), "html").mapInArrow(_trees, "key long, site string, page long, node long, role int, held long, size int")
    trees = materialize(trees, "trees")
    low = node_importance(trees).where(F.col("importance") < LEAST_IMPORTANCE).select("site", "node", "role")
    cut = trees.join(low, ["site", "node", "role"], "left_semi").groupBy("key").agg(F.collect_set("node").alias("cut"))

    found = rows.select("page_id", "url", "key", "html").mapInArrow(_blocks, "page_id long, url string, key long, nodes array<long>, texts array<string>")
    known = found.join(cut.hint("merge"), "key", "left")
    gone = F.coalesce("cut", F.array().cast("array<long>"))
    kept = F.filter("texts", lambda _, i: ~F.array_contains(gone, F.get("nodes", i)))
    return known.select("page_id", "url", F.array_join(kept, "\n").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
