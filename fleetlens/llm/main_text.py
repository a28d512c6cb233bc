"""Main text of web pages: semantic markup, and removal of each site's repeated template.

A page is parsed into blocks of text, each with the hash of the smallest element subtree around
it. Blocks inside navigation, forms, adverts and the like are dropped by their markup. If one
marked article holds most of a page's text, only blocks inside count; small articles, such as
teaser cards, don't displace the text around them. Subtrees that recur on many pages of the
same host are the site's template and go, inside articles too. If a larger subtree recurs, so do
those inside, so the smallest is enough. Spark counts them per host. Copies of a whole text
count once, so an article isn't taken for a template because its page was copied.

Pages are parsed twice, first for the hashes alone: that costs less than keeping all texts until
the templates are known.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import read_corpus
from fleetlens.llm.url_filter import host_of
from fleetlens.plans.workspace import materialize

#: A subtree is template from this many different pages of a host, and this share of them.
MIN_PAGES = 5
MIN_SHARE = 0.05

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_DROPPED = set(
    "aside button canvas dialog fieldset footer form head iframe math menu nav noscript object script select style svg "
    "template textarea title".split()
)
_ARTICLE = {"article", "main"}
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|menu|nav\w*|newsletter|notice|popup|"
    r"promo|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert"}


class _Element:
    __slots__ = ("tag", "dropped", "article", "blocks", "hash")

    def __init__(self, tag: str, dropped: bool, article: int, first: int):
        self.tag, self.dropped, self.article, self.blocks = tag, dropped, article, first
        self.hash = xxhash.xxh64(tag)


class PageBlocks(HTMLParser):
    """Collects ``blocks``: text, number of the outermost article around it (0 if none), and hash
    of the smallest subtree around it (none outside all elements)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int | None]] = []
        self.unnamed: list[int] = []
        self.articles = 0
        self.text: list[str] = []
        self.open = [_Element("", False, 0, 0)]
        self.feed(html)
        self.close()
        self._end_block()
        while len(self.open) > 1:
            self._close_element()

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            self.open[-1].hash.update(text)
            if not self.open[-1].dropped:
                self.unnamed.append(len(self.blocks))
                self.blocks.append((text, self.open[-1].article, None))

    def _close_element(self) -> None:
        element = self.open.pop()
        self.open[-1].hash.update(element.hash.digest())
        if element.tag not in _INLINE:
            name = element.hash.intdigest() - (1 << 63)
            while self.unnamed and self.unnamed[-1] >= element.blocks:
                k = self.unnamed.pop()
                self.blocks[k] = (*self.blocks[k][:2], name)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in _VOID and tag != "hr":
            return
        if tag not in _INLINE:
            self._end_block()
            closes = _CLOSES.get(tag, ())
            if self.open[-1].tag in closes:
                self._close_element()
            elif any(e.tag == "p" for e in self.open[-8:]):
                self.handle_endtag("p")
            if tag == "hr":
                return
        parent = self.open[-1]
        article = parent.article
        if tag in _ARTICLE and not article:
            self.articles += 1
            article = self.articles
        marks = dict(attrs)
        dropped = parent.dropped or tag in _DROPPED or (tag == "header" and not article)
        if not dropped and tag not in ("html", "body", *_ARTICLE):
            dropped = marks.get("role") in _ROLES or "hidden" in marks
            dropped |= any(_BOILERPLATE.search(marks.get(k) or "") is not None for k in ("class", "id"))
        if dropped != parent.dropped:
            self._end_block()
        self.open.append(_Element(tag, dropped, article, len(self.blocks)))

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self._end_block()
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                if self.open[k].dropped:
                    self._end_block()
                while len(self.open) > k:
                    self._close_element()
                return
            if tag in _INLINE and self.open[k].tag not in _INLINE:
                return

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def main_blocks(html: str) -> list[tuple[str, int | None]]:
    """Text and subtree of a page's blocks: those of its article if that has most of the text."""
    blocks = PageBlocks(html).blocks
    sizes = Counter()
    for text, article, _ in blocks:
        sizes[article] += len(text)
    marked = [a for a in sizes if a]
    if len(marked) == 1 and 2 * sizes[marked[0]] >= sizes.total():
        blocks = [b for b in blocks if b[1]]
    return [(text, subtree) for text, _, subtree in blocks]


def parse_pages(pages: DataFrame, with_text: bool) -> DataFrame:
    """``host, page`` (hash of its text) and ``subtrees`` (of its blocks); also ``page_id, url`` and
    ``texts`` (of its blocks) if asked for."""
    names = ["host", "page", "subtrees"] + ["page_id", "url", "texts"] * with_text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_blocks(html.as_py() or "") for html in batch["html"]]
            hashes = [xxhash.xxh64("\n".join(t for t, _ in blocks)).intdigest() - (1 << 63) for blocks in found]
            subtrees = pa.array([[subtree for _, subtree in blocks] for blocks in found], pa.list_(pa.int64()))
            columns = [batch["host"], pa.array(hashes, pa.int64()), subtrees]
            if with_text:
                texts = pa.array([[t for t, _ in blocks] for blocks in found], pa.list_(pa.string()))
                columns += [batch["page_id"], batch["url"], texts]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "host string, page long, subtrees array<bigint>" + ", page_id long, url string, texts array<string>" * with_text
    return pages.select(F.col("page_id").cast("long"), "url", "html", host_of(F.col("url")).alias("host")).mapInArrow(run, schema)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``).

    Blocks are joined by a line break. Null and empty pages give an empty text; repeated rows
    each give theirs. Pages without a host share a template count.
    """
    hashes = parse_pages(pages, with_text=False).select(F.coalesce("host", F.lit("")).alias("host"), "page", F.array_distinct("subtrees").alias("subtrees"))
    different = materialize(hashes.dropDuplicates(["host", "page"]), "pages")
    sizes = different.groupBy("host").agg(F.count("*").alias("pages"))
    each = different.select("host", "page", F.explode("subtrees").alias("subtree"))
    seen = each.groupBy("host", "subtree").agg(F.count("*").alias("n"))
    template = seen.filter(F.col("n") >= MIN_PAGES).join(sizes, "host").filter(F.col("n") >= MIN_SHARE * F.col("pages"))
    # Back to the pages that have template subtrees, by page.
    named = each.join(template, ["host", "subtree"], "left_semi")
    gone = named.groupBy("host", "page").agg(F.collect_set("subtree").alias("gone"))
    parsed = parse_pages(pages, with_text=True).withColumn("host", F.coalesce("host", F.lit("")))
    left = F.filter("texts", lambda _, i: ~F.coalesce(F.array_contains("gone", F.get("subtrees", i)), F.lit(False)))
    return parsed.join(gone, ["host", "page"], "left").select("page_id", "url", F.array_join(left, "\n").alias("text"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every one of the ``pages``, and its length."""
    texts = extract_main_text(read_corpus(spark, root, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
