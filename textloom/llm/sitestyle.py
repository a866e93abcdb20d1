"""Main text of web pages, cleaned by a style tree of each site.

The trees of a host's pages are laid over one another. A branch whose contents
and layout hardly vary between its pages, or which is mostly links, has little
importance and is removed from each page, besides what its tag or class marks
as menu, notice, advert and the like. A class alone does not remove what holds
the page's article or most of its text. Inside an article, links are no reason to
remove a branch, and a class must name nothing but noise.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from textloom.llm.tables import keep

#: Elements that never hold main text; header and footer may, inside the article.
NOISE_TAGS = frozenset("head title script style noscript template svg iframe object canvas nav aside footer form button select textarea dialog".split())
#: Words in a class or id that mark an element as something else than main text.
NOISE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion sidebar menu nav navbar navigation breadcrumb breadcrumbs "
    "cookie cookies consent gdpr notice banner popup modal overlay newsletter subscribe signup comment comments disqus replies "
    "share sharing social related recommended widget toolbar pagination footer masthead".split()
)
#: Words that can stand beside those in the class of something that is no main text, as in "comment-list".
PART_WORDS = frozenset("area articles bar block body box button buttons container form group icons inner item items links list outer panel posts row section slot stories thread unit wrap wrapper".split())
#: Words that do not mark an article's paragraphs, tables and the like, which may well be about them.
TOPIC_WORDS = frozenset("banner menu navigation promotion related share sharing social".split())
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 table tbody thead tr td th li dt dd blockquote pre span b i em strong".split())
#: Share of a page's text outside links that its articles must have to be taken for its main text.
ARTICLE_SHARE = 0.2
BLOCK_TAGS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag ends open elements of these kinds.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table article section div main body td th blockquote".split())
BRANCH_TAGS = frozenset("div section ul ol dl table header figure details".split())
#: Different pages of a host that must have a branch, and the importance below which it goes.
MIN_PAGES, MIN_IMPORTANCE = 8, 0.2


class _Element:
    __slots__ = ("tag", "path", "noise", "first_block", "children", "chars", "link_chars", "number", "hidden", "marked", "sure", "plain", "article", "main")

    def __init__(self, tag: str, path: str, noise: bool, first_block: int, number: int = 0, hidden: bool = False, marked: bool = False, sure: bool = False):
        self.tag, self.path, self.noise, self.first_block = tag, path, noise, first_block
        self.number, self.hidden, self.marked, self.sure = number, hidden, marked, sure
        self.plain, self.article, self.main = 0, (0, 0), False
        self.children: list[str] = []
        self.chars = self.link_chars = 0


def _marks_noise(tag: str, names: str, in_article: bool) -> bool:
    """Whether an element's class and id mark it as something else than main text."""
    if not in_article:
        return bool(_name_words(names) & NOISE_WORDS)
    marks = NOISE_WORDS - TOPIC_WORDS if tag in TEXT_TAGS else NOISE_WORDS
    return any(words & marks and words <= NOISE_WORDS | PART_WORDS for words in map(_name_words, names.split()))


def _name_words(names: str) -> set[str]:
    return set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", names).lower()))


class PageReader(HTMLParser):
    """Reads a page into text blocks and branches, with unclosed and stray tags as they come.

    ``blocks`` has [text, whether it is in an article, whether in main, characters outside links], and
    ``branches`` a tuple (path, first block, end block, layout, share of link text,
    which is 0 inside an article) for each element that a style tree can remove. Elements in ``dropped`` paths are left out.
    Elements whose number is in ``spared`` are not removed for their class or id.
    """

    def __init__(self, dropped: frozenset[int] = frozenset(), spared: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.dropped, self.spared = dropped, spared
        self.started = 0
        self.marked: list[_Element] = []
        self.open = [_Element("", "", False, 0)]
        self.blocks: list[list] = []
        self.branches: list[tuple[int, int, int, str, float]] = []
        self.parts: list[str] = []
        self.unlinked = 0
        self.within = {"article": 0, "main": 0, "a": 0}

    def read(self, html: str) -> PageReader:
        self.feed(html)
        self.close()
        self._end_block()
        while len(self.open) > 1:
            self._pop()
        return self

    def wrappers(self) -> frozenset[int]:
        """Numbers of the elements marked by class or id that hold the main element, the largest article or most text outside links.

        On a page with an article, much text does not save what its class names an advert or the like and nothing else.
        """
        page = self.open[0]
        has_article = page.article != (0, 0)
        return frozenset(e.number for e in self.marked if e.main or has_article and e.article == page.article or 2 * e.plain > page.plain and not (has_article and e.sure))

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            self.blocks.append([text, self.within["article"] > 0, self.within["main"] > 0, self.unlinked])
        self.unlinked = 0

    def _pop(self) -> None:
        element = self.open.pop()
        if element.tag in BLOCK_TAGS:
            self._end_block()
        if element.tag in self.within:
            self.within[element.tag] -= 1
        if element.tag in BRANCH_TAGS and not element.noise and len(self.blocks) > element.first_block:
            links = 0.0 if self.within["article"] else element.link_chars / max(element.chars, 1)
            self.branches.append((path_hash(element.path), element.first_block, len(self.blocks), " ".join(element.children), links))
        parent = self.open[-1]
        parent.chars += element.chars
        parent.link_chars += element.link_chars
        if element.tag == "article" and element.plain:
            element.article = max(element.article, (element.plain, -element.number))
        element.main |= element.tag == "main" and not element.hidden
        if element.marked:
            self.marked.append(element)
        parent.plain += element.plain
        parent.article = max(parent.article, element.article)
        parent.main |= element.main

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in ENDS.get(tag, ()):
                while len(self.open) > i:
                    self._pop()
            elif self.open[i].tag in SCOPES:
                break
        parent = self.open[-1]
        parent.children.append(tag)
        named = " ".join(v for k, v in attrs if k in ("class", "id") and v)
        words = _name_words(named)
        in_article = self.within["article"] or self.within["main"]
        hidden = parent.hidden or tag in NOISE_TAGS or (tag == "header" and not in_article)
        marked = tag not in ("html", "body", "article", "main") and _marks_noise(tag, named, self.within["article"] > 0)
        self.started += 1
        noise = parent.noise or hidden or (marked and self.started not in self.spared)
        path = f"{parent.path}/{tag}.{'.'.join(sorted(words))}"
        noise = noise or (tag in BRANCH_TAGS and bool(self.dropped) and path_hash(path) in self.dropped)
        if tag in self.within:
            self.within[tag] += 1
        self.open.append(_Element(tag, path, noise, len(self.blocks), self.started, hidden, marked, marked and _marks_noise(tag, named, True)))

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                while len(self.open) > i:
                    self._pop()
                return

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if not element.hidden and not self.within["a"]:
            element.plain += len(data.strip())
        if not element.noise:
            self.parts.append(data)
            self.unlinked += 0 if self.within["a"] else len(data.strip())
            element.chars += len(data)
            element.link_chars += len(data) * (self.within["a"] > 0)


def path_hash(path: str) -> int:
    return xxh64_intdigest(path) - (1 << 63)


def read_page(html: str | None, dropped: frozenset[int] = frozenset()) -> PageReader:
    """Read a page, and once more if a class or id would remove what holds its main text."""
    page = PageReader(dropped).read(html or "")
    spared = page.wrappers()
    return PageReader(dropped, spared).read(html or "") if spared else page


def main_text(html: str | None, dropped: frozenset[int] = frozenset()) -> str:
    """Text of the page's articles, or of its main element, or of all that is left; one line per block.

    Articles that have only a small part of the text, such as teasers beside a story, are not chosen.
    """
    blocks = read_page(html, dropped).blocks
    inside = [b for b in blocks if b[2]] or blocks
    articles = [b for b in blocks if b[1]]
    if articles and sum(b[3] for b in articles) >= ARTICLE_SHARE * sum(b[3] for b in inside):
        inside = articles
    return "\n".join(b[0] for b in inside)


def _branch_features(pages: DataFrame) -> DataFrame:
    """(host, path, page, kind, value, links, first): content and layout of each page's branches, as hashes.

    ``first`` is 1 for one branch of each path in a page and 0 for its others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, html in zip(batch["host"].to_pylist(), batch["html"]):
                page = read_page(html.as_py())
                whole = path_hash("\n".join(b[0] for b in page.blocks))
                seen: set[int] = set()
                for path, start, end, layout, links in page.branches:
                    first = int(path not in seen)
                    seen.add(path)
                    rows.append((host, path, whole, "content", path_hash("\n".join(b[0] for b in page.blocks[start:end])), links, first))
                    rows.append((host, path, whole, "layout", path_hash(layout), links, first))
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.float64(), pa.int64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 7, kinds)], ["host", "path", "page", "kind", "value", "links", "first"])

    known = pages.where("host is not null and html is not null").select("host", "html")
    return known.mapInArrow(run, "host string, path long, page long, kind string, value long, links double, first long")


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """(host, dropped): the paths of each host's branches that have little importance.

    Importance is the mean entropy of a branch's contents and layouts over the
    host's different pages, from 0 (always the same) to 1 (never), times the
    share of its text outside links.
    """
    features = _branch_features(pages).groupBy("host", "path", "kind", "value", "page").agg(F.avg("links").alias("links"), F.max("first").alias("first"))
    values = features.groupBy("host", "path", "kind", "value").agg(F.count("*").alias("n"), F.sum("links").alias("links"), F.sum("first").alias("first"))
    kinds = values.groupBy("host", "path", "kind").agg(F.sum("first").alias("pages"), F.sum("n").alias("found"), F.sum(F.col("n") * F.ln("n")).alias("spread"), F.sum("links").alias("links"))
    entropy = F.when(F.col("found") > 1, 1 - F.col("spread") / F.col("found") / F.ln("found")).otherwise(1.0)
    branches = kinds.groupBy("host", "path").agg(F.max("pages").alias("pages"), F.max(F.when(F.col("kind") == "content", entropy)).alias("content"), F.avg(entropy).alias("mean"), F.max(F.col("links") / F.col("found")).alias("links"))
    # contents that vary matter however fixed the layout is
    low = branches.where((F.col("pages") >= MIN_PAGES) & (F.greatest("content", "mean") * (1 - F.col("links")) < MIN_IMPORTANCE))
    return low.groupBy("host").agg(F.collect_set("path").alias("dropped"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page of ``pages`` (page_id, url, html).

    Returns per row: page_id, url, text and n_chars. White space within a
    block becomes one space, and blocks are joined by newlines. A null or
    empty html gives an empty text; a page without a host is cleaned by its
    own marks alone; repeated rows are each returned.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select("page_id", "url", "html", F.nullif(host, F.lit("")).alias("host"))
    low = keep(unimportant_branches(pages), "sitestyle").withColumnRenamed("host", "of")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), frozenset(dropped.as_py() or ())) for html, dropped in zip(batch["html"], batch["dropped"])]
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    joined = pages.join(low, F.col("host") == F.col("of"), "left").select(F.col("page_id").cast("long").alias("page_id"), "url", "html", "dropped")
    return joined.mapInArrow(run, "page_id long, url string, text string, n_chars long")
