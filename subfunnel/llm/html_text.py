"""Main text of web pages."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Collection, Iterator, Sequence
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subfunnel.llm.storage import stored, written

MIN_REPEATED_WORDS = 8
# Articles of a host that must share a passage before it can count as part of the site.
MIN_SITE_PAGES = 10
# Words are first counted by these many hash values, which bounds what is shuffled for a host with many articles.
WORD_HASHES = 4096

HIDDEN_TAGS = frozenset(("script", "style", "noscript", "template", "head", "title", "svg", "math", "iframe", "object", "canvas"))
PAGE_TAGS = frozenset(("nav", "footer", "aside", "form", "button", "select", "textarea", "menu", "dialog"))
BLOCK_TAGS = frozenset((
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "legend", "li", "main", "ol", "p", "pre", "section",
    "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"))
VOID_TAGS = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"))
# Words in a class, id or role that mark what stands around an article.
PAGE_WORDS = frozenset((
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent",
    "contentinfo", "cookie", "cookies", "disqus", "footer", "form", "gdpr", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "pagination", "popup", "promo", "related", "respond", "search", "share", "sharing", "sidebar", "signup", "social",
    "sponsor", "sponsored", "subscribe", "toolbar", "widget"))
# All that a page's head may hold; anything else starts the body, whose tag is optional.
HEAD_TAGS = frozenset(("base", "link", "meta", "noscript", "script", "style", "template", "title"))
# An open element ends where a sibling of these starts, unless a new list or table was opened in it.
ITEM_TAGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",), "option": ("option",)}
LIST_TAGS = frozenset(("ul", "ol", "menu", "dl", "table", "select"))
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SPACE = re.compile(r"\s+")
WORD_END = re.compile("[ \n]")
ARTICLE_TAG = r"(?i)<(article|main)[\s>/]"


def _is_page_name(name: str, in_article: bool) -> bool:
    """Whether a class, id or role marks what stands around an article; inside one all parts of the name must say so."""
    parts = [p.lower() for p in NAME_PARTS.findall(name)]
    return bool(parts) and PAGE_WORDS.issuperset(parts) if in_article else not PAGE_WORDS.isdisjoint(parts)


def _marks_page(tag: str, attributes: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether an element holds menus, notices, adverts, comments and the like, by its tag or its names."""
    if tag in PAGE_TAGS:
        return True
    if tag in ("html", "body", "article", "main"):
        return False
    for name, value in attributes:
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name in ("class", "id", "role") and value and any(_is_page_name(v, in_article) for v in value.split()):
            return True
    return False


class _Blocks(HTMLParser):
    """Text blocks of a page in order, each with whether it stands inside an article element."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[bool, str]] = []
        self.open: list[tuple[str, bool]] = []  # tag and whether it starts a part to skip
        self.skipping = self.articles = 0
        self.text: list[str] = []

    def end_block(self) -> None:
        if self.text:
            block = SPACE.sub(" ", "".join(self.text)).strip()
            if block:
                self.blocks.append((self.articles > 0, block))
            self.text = []

    def _end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self._close(1)

    def _end_sibling(self, tag: str) -> None:
        for depth, (name, _) in enumerate(reversed(self.open), 1):
            if name in ITEM_TAGS[tag]:
                self._close(depth)
            if name in ITEM_TAGS[tag] or name in LIST_TAGS:
                break

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_TAGS:
            self._end_head()
        if tag in BLOCK_TAGS or tag in PAGE_TAGS:
            self.end_block()
            if self.open and self.open[-1][0] == "p":  # a paragraph ends where the next block starts
                self._close(1)
        if tag in ITEM_TAGS:
            self._end_sibling(tag)
        if tag == "br":
            self.text.append(" ")
        if tag in VOID_TAGS:
            return
        page_header = tag == "header" and not self.articles
        skip = tag in HIDDEN_TAGS or page_header or _marks_page(tag, attributes, self.articles > 0)
        self.open.append((tag, skip))
        self.skipping += skip
        self.articles += tag in ("article", "main")

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS or tag in PAGE_TAGS:
            self.end_block()
        for depth, (name, _) in enumerate(reversed(self.open), 1):
            if name == tag:
                self._close(depth)
                break

    def _close(self, depth: int) -> None:
        for tag, skip in self.open[-depth:]:
            self.skipping -= skip
            self.articles -= tag in ("article", "main")
        del self.open[-depth:]

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self.skipping:
            self.text.append(data)


def page_blocks(html: str) -> list[str]:
    """Text blocks that may belong to the main text: those in article or main elements if there are any, else all."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    inside = [text for in_article, text in parser.blocks if in_article]
    return inside or [text for _, text in parser.blocks]


def _page_blocks(html: str) -> Column:
    @F.pandas_udf("array<string>")
    def blocks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([page_blocks(page) for page in pages], dtype=object)

    return blocks(html)


def unique_text(blocks: Sequence[str], starts: Sequence[int] | None, length: int) -> str:
    """Blocks joined by line breaks without the words that repeated runs of ``length`` words cover.

    A block keeps such words if at least half of it is the page's own: there they are a quotation.
    """
    if starts is None:
        return "\n".join(blocks)
    covered = {position + i for position in starts for i in range(length)}
    kept, at = [], 0
    for block in blocks:
        words = block.split(" ")
        own = [w for i, w in enumerate(words, at) if i not in covered]
        kept.append(block if 2 * len(own) >= len(words) else " ".join(own))
        at += len(words)
    return "\n".join(k for k in kept if k)


def _unique_text(length: int) -> Callable[..., Column]:
    @F.pandas_udf("string")
    def text(blocks: pd.Series, starts: pd.Series) -> pd.Series:
        return pd.Series([unique_text(b, s, length) for b, s in zip(blocks, starts)], dtype=object)

    return text


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))


def repeated_runs(words: DataFrame, length: int) -> DataFrame:
    """``(page_id, position)`` where a run of ``length`` words starts that a page of the host with another ``own`` has too.

    ``words(page_id, host, words, own)`` holds each page's words.  This is the suffix array of each host's pages, cut at depth
    ``length``: suffixes that agree so far are grouped rather than kept in order, which is all the question needs and
    spreads a host of any size over many tasks.
    """
    starts = F.sequence(F.lit(0), F.size("words") - length)
    suffixes = words.where(F.size("words") >= length).select(
        "page_id", "host", "own", F.explode(F.transform(starts, lambda i: F.struct(
            i.alias("position"), F.array_join(F.slice("words", i + 1, length), " ").alias("suffix")))).alias("s")).select("page_id", "host", "own", "s.*")
    shared = suffixes.groupBy("host", "suffix").agg(F.min("own").alias("a"), F.max("own").alias("b")).where("a < b")
    return suffixes.join(shared.select("host", "suffix"), ["host", "suffix"]).select("page_id", "position")


def _common_runs(words: Sequence[str], common: Collection[int], length: int) -> list[str]:
    """Distinct runs of ``length`` words whose hashes are all in ``common``."""
    often = {w for w in set(words) if zlib.crc32(w.encode()) % WORD_HASHES in common}
    runs, known = {}, 0
    for end, word in enumerate(words, 1):
        known = known + 1 if word in often else 0
        if known >= length:
            runs[" ".join(words[end - length : end])] = True
    return list(runs)


def _runs_of_common_words(length: int) -> Callable[..., Column]:
    @F.pandas_udf("array<string>")
    def runs(texts: pd.Series, common: pd.Series) -> pd.Series:
        return pd.Series([_common_runs(WORD_END.split(t), set(c), length) for t, c in zip(texts, common)], dtype=object)

    return runs


def site_runs(articles: DataFrame, length: int) -> DataFrame:
    """``(host, runs)``: the runs of ``length`` words that most of a host's ``articles(host, text, digest)`` have.

    Most are over half of the articles and also over half of those with different digests, ten at least.  These are the groups
    of suffixes that agree to depth ``length``, as in :func:`repeated_runs`.  They are built from depth one: each word of
    such a run, and so its hash, is itself in over half of the articles, so suffixes with a rarer one drop out before they
    are written out.  No host has more such hashes or runs than two average articles.
    """
    hosts = written(articles.groupBy("host").agg(F.count(F.lit(1)).alias("articles"), F.count_distinct("digest").alias("digests")).where(
        F.col("digests") >= MIN_SITE_PAGES))
    hashes = F.array_distinct(F.transform(F.split("text", WORD_END.pattern), lambda w: (F.crc32(w) % WORD_HASHES).cast("int")))
    words = articles.select("host", F.explode(hashes).alias("word")).groupBy("host", "word").agg(F.count(F.lit(1)).alias("times"))
    common = written(words.join(hosts, "host").where("2 * times > articles").groupBy("host").agg(F.collect_list("word").alias("words")))
    runs = articles.join(common, "host").select("host", "digest", F.explode(_runs_of_common_words(length)("text", "words")).alias("run"))
    counts = runs.groupBy("host", "run").agg(F.count(F.lit(1)).alias("times"), F.count_distinct("digest").alias("different")).where(
        F.col("different") >= MIN_SITE_PAGES)
    return written(counts.join(hosts, "host").where("2 * times > articles AND 2 * different > digests").groupBy("host").agg(
        F.collect_list("run").alias("runs")))


def without_site_runs(text: str, runs: Collection[str] | None, length: int) -> str:
    """An article without the words that ``runs`` cover, but whole if under half of it were left: then it is a copy."""
    if runs is None:
        return text
    words, runs = WORD_END.split(text), set(runs)
    starts = [i for i in range(len(words) - length + 1) if " ".join(words[i : i + length]) in runs]
    left = unique_text(text.split("\n"), starts, length)
    return left if 2 * len(WORD_END.split(left)) >= len(words) and left else text


def _without_site_runs(length: int) -> Callable[..., Column]:
    @F.pandas_udf("string")
    def text(texts: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([without_site_runs(t, r, length) for t, r in zip(texts, runs)], dtype=object)

    return text


def extract_main_text(pages: DataFrame, *, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                      min_repeated_words: int = MIN_REPEATED_WORDS) -> DataFrame:
    """Per row of ``pages``: ``page_id, url, text``, the article's blocks joined by line breaks, empty if there are none.

    Menus, page headers and footers, sidebars, notices, adverts, forms, comments, scripts and styles are known by their
    markup, and then by repetition.  Of a marked article, runs of ``min_repeated_words`` words or more go if over half of the
    host's different articles have them, ten at least; passages that fewer pages quote stay.  On pages without one,
    runs of ``min_repeated_words`` words or more that another such page of the host repeats are boilerplate and go, but for
    quotations inside longer blocks.  Pages with the same blocks, or with the same text left once all repeated runs are
    gone, are copies of one page and no sign of boilerplate to each other.  NULL pages give an empty text; pages with a
    NULL URL share one host.
    """
    columns = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.coalesce(html_column, F.lit("")).alias("html"))
    has_article = F.col("html").rlike(ARTICLE_TAG)
    marked = written(columns.where(has_article).select(
        "page_id", "url", _host(F.col("url")).alias("host"), F.array_join(_page_blocks("html"), "\n").alias("text")).withColumn("digest", F.xxhash64("text")))
    site = site_runs(marked.select("host", "text", "digest"), min_repeated_words)
    shared = marked.join(site, "host", "left")
    articles = shared.where("runs IS NULL").select("page_id", "url", "text").unionByName(
        shared.where("runs IS NOT NULL").select("page_id", "url", _without_site_runs(min_repeated_words)("text", "runs").alias("text")))
    others = stored(columns.where(~has_article).select("page_id", "url", _host(F.col("url")).alias("host"), _page_blocks("html").alias("blocks")))
    distinct = stored(others.select("host", "blocks").distinct().withColumn("page_id", F.monotonically_increasing_id()))
    words = distinct.withColumns({"words": F.split(F.array_join("blocks", " "), " "), "own": F.col("page_id")})

    def without_runs(words: DataFrame) -> DataFrame:
        repeated = repeated_runs(words, min_repeated_words).groupBy(F.col("page_id").alias("_page")).agg(F.collect_set("position").alias("starts"))
        return words.join(repeated, F.col("page_id") == F.col("_page"), "left").withColumn(
            "text", _unique_text(min_repeated_words)("blocks", "starts")).drop("_page", "starts")

    left = stored(without_runs(words).withColumn("own", F.xxhash64("text")).drop("text"))
    unique = without_runs(left).select("host", "blocks", "text")
    return articles.unionByName(others.join(unique, ["host", "blocks"]).select("page_id", "url", "text"))
