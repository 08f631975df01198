"""The main text of web pages.

A page that marks its article is read from there.  For the other pages, the
word streams of the pages of a host are concatenated and a suffix array finds
long runs of words that many pages share: menus, notices and other furniture.
These runs and repeated whole blocks are removed; phrases that articles have
in common remain.

Marked articles are compared only with each other, because they are mirrored
and quote common passages: they lose what most articles of the host carry.
For other pages the parts around the articles count too, as they show what the
furniture of a host looks like.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from firecube.llm.columns import stage

# Furniture is a run of this many words, far longer than a phrase, or whole
# blocks of this many words together.
RUN_WORDS = 16
BLOCK_WORDS = 4
# It stands on this share of the pages of a host, or on many pages, and never
# on fewer than the least.
HOST_SHARE = 0.3
MANY_PAGES = 100
LEAST_PAGES = 3
# Marked articles quote common passages; only what this share of them carries
# is furniture.
ARTICLE_SHARE = 0.5
# Above this many times MANY_PAGES, the pages needed grow with the host again.
LARGE_HOST = 1000
# Odd base of the polynomial hash of a run.
FACTOR = 0x9E3779B97F4A7C15
# What is judged together: the marked articles of a host, or its pages.
SCOPE = ["host", "articles", "needed", "parts"]
# Stands between the blocks of a token stream; pages cannot contain it.
BREAK = "\x00"
# Pages of a host that one suffix array holds; larger hosts are split by hash.
PAGES = 1000

RAW = "script|style|textarea|title|noscript|template|iframe|svg|select|button|object|canvas"
TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<[!?/][^>]*>", re.S | re.I)
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
                   "time tt u var wbr del".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ASIDE_TAGS = frozenset("nav footer aside form menu dialog".split())
MAIN_TAGS = frozenset(("article", "main"))
# Elements that may stay unclosed, and the tags that then end them.
_CELL = frozenset("td th tr tbody tfoot thead".split())
ENDED_BY = {
    "p": frozenset("address article aside blockquote details dialog div dl dt dd fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                   "header hr li main menu nav ol p pre search section table ul".split()),
    "li": frozenset(("li",)), "dt": frozenset(("dt", "dd")), "dd": frozenset(("dt", "dd")), "td": _CELL, "th": _CELL,
    "tr": _CELL - {"td", "th"}}
# Inside these, list items and cells belong to an inner list or table.
NESTS = frozenset("ul ol menu dl table".split())
# Names of classes, ids and roles that mark parts outside the article.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo "
    "consent cookie cookies discussion disqus footer masthead menu modal nav navbar navigation newsletter notice notices "
    "pagination popup promo promoted related reply replies respond search share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split())
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none", re.I)


def _is_aside(name: str, rest: str, in_article: bool) -> bool:
    if name in ASIDE_TAGS or name == "header" and not in_article:
        return True
    if not rest or name in MAIN_TAGS and not in_article or name in ("html", "body"):
        return False
    words = {w for m in _NAMES.finditer(rest) for w in re.split(r"[^a-z]+", m[1].lower())}
    return not words.isdisjoint(ASIDE_NAMES) or bool(_HIDDEN.search(rest))


def _ends(part: str, inner: list[str], name: str, close: bool) -> bool:
    """Whether a tag ends an outside ``part`` that may stay unclosed; keeps track of the elements open in it."""
    if close:
        if name in inner:
            while inner.pop() != name:
                pass
            return False
        # Any other closing tag of a block is that of the part or of its parent.
        return name == part or name not in INLINE and name not in VOID and name != "p"
    if name in ENDED_BY[part] and NESTS.isdisjoint(inner):
        return True
    if name not in VOID:
        inner.append(name)
    return False


def split_page(html: str) -> tuple[str | None, str, str]:
    """Text of the marked article (None without one), of the rest of the body, and of the parts outside any article.

    All keep a mark between blocks.  Tags may be unclosed or nested wrongly: an outside part ends with its own
    closing tag, with a tag that closes it implicitly, or with the page.
    """
    found: dict[str, list[str]] = {"article": [], "body": [], "aside": []}
    marked = False
    depth = 0  # open article elements
    skip, nested = "", 0  # the outside part being read, and open elements of the same name
    inner: list[str] = []  # open elements in an outside part that may stay unclosed
    at = 0

    def put(text: str) -> None:
        if text:
            found["aside" if skip else "article" if depth else "body"].append(text)

    for m in TAG.finditer(html):
        put(html[at:m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            put(f" {BREAK} ")
        if skip in ENDED_BY and _ends(skip, inner, name, bool(m["close"])):
            own = m["close"] and name == skip
            skip = ""
            if own:
                continue
        if skip in ENDED_BY:
            continue
        if skip:
            if name == skip and not m["rest"].endswith("/"):
                nested += -1 if m["close"] else 1
                if nested == 0:
                    skip = ""
        elif m["close"]:
            if name in MAIN_TAGS and depth:
                depth -= 1
        elif name not in VOID and _is_aside(name, m["rest"], depth > 0):
            skip, nested, inner = name, 1, []
        elif name in MAIN_TAGS:
            depth += 1
            marked = True
    put(html[at:])
    join = lambda kind: " ".join(unescape("".join(found[kind])).split())
    return join("article") if marked else None, join("body"), join("aside")


def suffix_array(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffix starts of a number sequence, and their ranks, by prefix doubling up to RUN_WORDS tokens."""
    rank = np.unique(tokens, return_inverse=True)[1].astype(np.int64)
    step = 1
    while step < RUN_WORDS:
        after = np.concatenate([rank[step:], np.full(min(step, len(rank)), -1)])
        rank = np.unique((rank + 1) * (len(rank) + 2) + after + 1, return_inverse=True)[1].astype(np.int64)
        step *= 2
    return np.argsort(rank, kind="stable"), rank


class Streams:
    """The words of several texts in one row, with the spans that can be furniture and a key for each.

    ``blocks`` are spans of whole blocks; a short block is taken together with those after it, up to BLOCK_WORDS words.
    ``runs`` are all spans of RUN_WORDS words inside a block.  Equal words have equal keys in every part of a host.
    """

    def __init__(self, texts: Iterable[str]):
        numbers = {BREAK: 0}
        rows = [np.fromiter((numbers.setdefault(t, len(numbers)) for t in (*text.split(), BREAK)), np.int64) for text in texts]
        stream = np.concatenate(rows)
        word = stream > 0
        self.words = stream[word]
        self.owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])[word]
        block = np.cumsum(~word)[word]
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        ends = np.append(starts[1:], len(block))[:len(starts)]
        last = np.searchsorted(ends, starts + BLOCK_WORDS)
        fits = last < len(ends)
        fits[fits] = self.owner[starts[fits]] == self.owner[starts[last[fits]]]
        self.blocks = starts[fits], ends[last[fits]]
        runs = np.flatnonzero(np.arange(len(block)) + RUN_WORDS <= np.repeat(ends, ends - starts))
        self.runs = runs, runs + RUN_WORDS
        hashes = pd.util.hash_array(np.array(list(numbers), dtype=object), categorize=False)[self.words]
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(FACTOR, len(hashes)), dtype=np.uint64)])

    def keys(self, spans: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """A 64-bit polynomial hash of the words of each span."""
        starts, ends = spans
        return ((self._sums[ends] - self._sums[starts]) * _powers(pow(FACTOR, -1, 1 << 64), len(self._sums))[starts]).view(np.int64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(max(n - 1, 0), base, np.uint64)]))[:n]


def pages_needed(n: Column, articles: Column) -> Column:
    """On how many different ones of ``n`` marked articles or whole pages of a host a span is furniture."""
    pages = F.greatest(F.least(HOST_SHARE * n, F.lit(MANY_PAGES)), n / LARGE_HOST)
    return F.ceil(F.greatest(F.lit(LEAST_PAGES), F.when(articles, ARTICLE_SHARE * n).otherwise(pages)))


def repeated_keys(texts: Iterable[str], page: np.ndarray, least: int) -> np.ndarray:
    """Keys of the spans that at least ``least`` different pages share; ``page`` numbers the page of each text."""
    streams = Streams(texts)
    if not len(streams.words):
        return np.zeros(0, np.int64)
    page = np.unique(page, return_inverse=True)[1]

    def shared(groups: np.ndarray, starts: np.ndarray) -> np.ndarray:
        first = np.unique(groups * len(page) + page[streams.owner[starts]])
        return (np.bincount(first // len(page)) >= least)[groups] if len(groups) else np.zeros(0, bool)

    block_keys = streams.keys(streams.blocks)
    blocks = block_keys[shared(np.unique(block_keys, return_inverse=True)[1], streams.blocks[0])]
    order, rank = suffix_array(streams.words)
    inside = np.zeros(len(order), bool)
    inside[streams.runs[0]] = True
    starts = order[inside[order]]
    starts = starts[shared(rank[starts], starts)]
    return np.unique(np.concatenate([blocks, streams.keys((starts, starts + RUN_WORDS))]))


def remove_furniture(text: str, keys: np.ndarray) -> str:
    """``text`` without its marks and the spans with one of the ``keys``."""
    words = [t for t in text.split() if t != BREAK]
    streams = Streams([text])
    covered = np.zeros(len(words) + 1, np.int64)
    for spans in (streams.blocks, streams.runs):
        hit = np.isin(streams.keys(spans), keys)
        np.add.at(covered, spans[0][hit], 1)
        np.add.at(covered, spans[1][hit], -1)
    return " ".join(w for w, c in zip(words, np.cumsum(covered)) if c == 0)


def find_candidates(part: pd.DataFrame) -> pd.DataFrame:
    """Keys that may be furniture of the host: a span on enough pages of a host is on its share of them in some part."""
    first = part.iloc[0]
    keys = repeated_keys(part["stream"], part["page"].to_numpy(), -(-first["needed"] // first["parts"]))
    return pd.DataFrame({"key": keys}).assign(**first[SCOPE])[[*SCOPE, "key"]]


def count_candidates(part: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
    """The different pages of a part that hold each candidate."""
    columns = [*SCOPE, "key", "page"]
    if part.empty or candidates.empty:
        return pd.DataFrame(columns=columns, dtype=object)
    streams = Streams(part["stream"])
    page = part["page"].to_numpy()
    found = [pd.DataFrame({"key": keys[hit], "page": page[streams.owner[spans[0][hit]]]}) for spans in (streams.blocks, streams.runs)
             for keys in [streams.keys(spans)] for hit in [np.isin(keys, candidates["key"])]]
    return pd.concat(found).drop_duplicates().assign(**candidates.iloc[0][SCOPE])[columns]


def clean_part(part: pd.DataFrame, furniture: pd.DataFrame) -> pd.DataFrame:
    """The pages of a part without the furniture of their host.

    A marked article that would lose most of its words is a version of others, and stays whole.
    """
    if part.empty:
        return pd.DataFrame(columns=["page_id", "url", "text"], dtype=object)
    keys = furniture["key"].to_numpy()
    texts = []
    for text, article in zip(part["text"], part["articles"]):
        whole = " ".join(t for t in text.split() if t != BREAK)
        rest = remove_furniture(text, keys)
        texts.append(whole if article and 2 * len(rest) < len(whole) else rest)
    return part.assign(text=texts)[["page_id", "url", "text"]]


def extract_text(pages: DataFrame, part_pages: int = PAGES) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html); NULL and empty pages give an empty text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                parts = [split_page(x or "") for x in rows.column(2).to_pylist()]
                hosts = [_host(u) for u in rows.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), rows.column(1), pa.array(hosts, pa.string()), pa.array([p[0] is not None for p in parts]),
                    pa.array([p[1] if p[0] is None else p[0] for p in parts]),
                    pa.array([p[2] if p[0] is None else f"{p[1]} {BREAK} {p[2]}" for p in parts])],
                    ["page_id", "url", "host", "marked", "text", "aside"])

    # Read again for every step: parsing is cheap, and a stored copy would be as large as the pages.
    split = pages.select("page_id", "url", "html").mapInArrow(
        read, "page_id bigint, url string, host string, marked boolean, text string, aside string")
    # Pages with the same text are copies and count once, so mirrored articles are not furniture.
    page = F.xxhash64("text").alias("page")
    around = F.when(F.col("marked"), F.col("aside")).otherwise(F.concat_ws(f" {BREAK} ", "text", "aside"))
    sizes = split.groupBy("host").agg(F.count(F.lit(1)).alias("all"), F.count_if("marked").alias("some"))
    scopes = sizes.select("host", F.explode(F.create_map(F.lit(True), "some", F.lit(False), F.when(F.col("some") < F.col("all"), F.col("all"))))
                          .alias("articles", "n")).where(F.col("n") >= LEAST_PAGES)
    needed = pages_needed(F.col("n"), F.col("articles"))
    # Few enough parts that a candidate is on two pages of one at least.
    parts = F.greatest(F.lit(1), F.least(F.ceil(F.col("n") / part_pages), F.floor(F.col("needed") / 2)))
    scopes = stage(scopes.withColumn("needed", needed).withColumn("parts", parts), "page-hosts")
    part = F.pmod(F.xxhash64("page_id", "url", "text"), "parts").alias("part")
    streams = (split.join(scopes, "host").where("marked or not articles")
               .select(*SCOPE, part, page, F.when(F.col("articles"), F.col("text")).otherwise(around).alias("stream")))

    def by_part(df: DataFrame) -> GroupedData:
        # Parts of a large host go to different tasks.
        return df.repartition("host", "articles", "part").groupBy("host", "articles", "part")

    def for_parts(keys: DataFrame) -> GroupedData:
        return by_part(keys.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))))

    key = "host string, articles boolean, needed bigint, parts bigint, key bigint"
    candidates = stage(by_part(streams).applyInPandas(find_candidates, key).distinct(), "furniture-candidates")
    open_ = streams.join(candidates.select("host", "articles").distinct(), ["host", "articles"], "left_semi")
    counts = by_part(open_).cogroup(for_parts(candidates)).applyInPandas(count_candidates, f"{key}, page bigint")
    furniture = stage(counts.groupBy(*SCOPE, "key").agg(F.count_distinct("page").alias("n"))
                      .where("n >= needed").drop("n", "needed"), "furniture")
    split = split.withColumnRenamed("marked", "articles").join(
        furniture.select("host", "articles", "parts").distinct(), ["host", "articles"], "left")
    judged = F.col("parts").isNotNull()
    cleaned = (by_part(split.where(judged).select("page_id", "url", "host", "articles", "text", part)).cogroup(for_parts(furniture))
               .applyInPandas(clean_part, "page_id bigint, url string, text string"))
    unmark = F.trim(F.regexp_replace("text", f"(?:{BREAK} ?)+", ""))
    return split.where(~judged).select("page_id", "url", unmark.alias("text")).unionByName(cleaned)


def _host(url: str | None) -> str:
    try:
        return urlsplit(url or "").netloc.lower()
    except ValueError:
        return ""


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))
