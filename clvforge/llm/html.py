"""Main text of web pages.

Template text is found by repetition within a host.  The words of a host's pages
are put in one row and its suffixes sorted, so that equal runs of words become
neighbours; runs that stand on half of the host's different pages are cut.
Quotations and copied passages stand on fewer pages and stay.

Markup tells where else the text of a page can't lie: if it declares an article,
outside of that, and otherwise in menus, adverts, forms and the like.

Any run of more than ``MIN_RUN`` words is the union of runs of that length, so the
suffixes are sorted to that depth.  Pages of a large host are dealt by a hash to
pieces of about ``PIECE_PAGES``, each sorted by itself.  Runs on a quarter of a
piece's pages are reported and their pages summed: with so many pages dealt by
chance, one that stands on half of the host is reported by every piece.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir

MIN_RUN = 6  # words of a repeated run; a shorter block counts as a whole, but in an article it may be a heading and stays
TEMPLATE_SHARE = 0.5  # of a host's different pages, and two at least, on which template text stands
ARTICLE_PAGES = 5  # on which it stands at least, to be cut from an article: on a small host, copied passages reach the share
PIECE_PAGES = 1024
BROADCAST_ROWS = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, so that multiplying by it loses no bits

# Elements whose text is never shown, that end with their own closing tag only.
_HIDDEN = "script|style|noscript|template|textarea|title|iframe|svg"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)

# Elements whose text stays in the block around them; all others start a new one.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup td th time tt u var wbr".split())
# Elements that must be closed, so their nesting can be trusted.
NESTED = frozenset("article main nav header footer aside form div section ul ol dl table button select figure menu dialog".split())
CHROME = frozenset("nav footer aside button select menu dialog".split())
ARTICLE = frozenset(["article", "main"])
# Words in class, id or role that mark an element as no part of the article.
CHROME_NAMES = re.compile(
    r"\b(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe"
    r"|sidebar|side-bar|menu|navbar|navigation|breadcrumbs?|pagination|toolbar|comments?|disqus|replies|respond"
    r"|share|sharing|social|related|recommended|search|login|complementary|contentinfo)\b",
    re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Names such as has-sidebar or share-enabled tell what a page can do, not what the element is.
_ABLE = re.compile(r"(?:has|with|without|no|is|show|hide)[-_]|.*[-_](?:enabled|disabled|on|off)$", re.I)

MAIN, OPEN, NAMED, ASIDE, FORM = "main", "open", "named", "aside", "form"


def _named_chrome(attributes: str, in_full: bool) -> bool:
    """Whether a name marks an element as no part of the article; with ``in_full``, only if it says nothing else."""
    names = " ".join("".join(found) for found in _NAMES.findall(attributes)).split()
    match = CHROME_NAMES.fullmatch if in_full else CHROME_NAMES.search
    return any(match(name.replace("_", " ")) for name in names if not _ABLE.match(name))


def blocks(page: str) -> list[tuple[str, str]]:
    """The (zone, text) of each block of a page in order; blank blocks are left out.

    Zones: ``main`` lies in an article, ``aside`` in a menu, advert or the like,
    ``named`` in an element that only its class, id or role calls one, and ``open``
    in none of these.  A form is no part of the text, unless it holds the
    article or all there is.  Unclosed and stray tags are borne.
    """
    out: list[tuple[str, str]] = []
    stack: list[tuple[str, str]] = []
    pieces: list[str] = []
    zone, at = OPEN, 0

    def close_block() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            out.append((zone, text))
        pieces.clear()

    for tag in _MARKUP.finditer(page):
        pieces.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name in ("br", "td", "th"):
                pieces.append(" ")
            continue
        close_block()
        if name not in NESTED:
            continue
        if tag[2]:
            if any(opened == name for opened, _ in stack):
                while stack.pop()[0] != name:
                    pass
        elif not tag[4].endswith("/"):
            inner = zone
            if zone == ASIDE or name in CHROME or (name == "header" and zone in (OPEN, FORM)):
                inner = ASIDE
            elif zone == NAMED or _named_chrome(tag[4], in_full=name in ARTICLE):
                inner = ASIDE if name == "form" else NAMED
            elif name in ARTICLE:
                inner = MAIN
            elif name == "form":
                inner = FORM if zone == OPEN else ASIDE
            stack.append((name, inner))
        zone = stack[-1][1] if stack else OPEN
    pieces.append(page[at:])
    close_block()
    form = ASIDE if any(zone in (MAIN, OPEN) for zone, _ in out) else OPEN
    return [(form if zone == FORM else zone, text) for zone, text in out]


def _split(pages: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Each page's blocks that may be its text, all others, and whether it declares an article."""
    for batch in pages:
        rows = []
        for page in batch.fillna(""):
            found = blocks(page)
            zones = {zone for zone, _ in found}
            text = next((zone for zone in (MAIN, OPEN, NAMED) if zone in zones), OPEN)
            rows.append(([b for zone, b in found if zone == text], [b for zone, b in found if zone != text], text == MAIN))
        yield pd.DataFrame(rows, columns=["body", "rest", "declared"])


def _numbered(texts: list[str]) -> np.ndarray:
    """The words of blocks as numbers above 0; zeros after each block keep runs from reaching into the next."""
    numbers: list[int] = []
    for text in texts:
        numbers += [crc32(word.encode()) or 1 for word in text.split(" ")]
        numbers += [0] * (MIN_RUN - 1)
    return np.array(numbers, np.uint32)


def _run_starts(words: np.ndarray, short_blocks: bool = True) -> np.ndarray:
    """Where runs of ``MIN_RUN`` words start, and with ``short_blocks`` also blocks of fewer words."""
    starts = np.zeros(len(words), bool)
    starts[: 1 - MIN_RUN] = words[MIN_RUN - 1 :] > 0
    starts &= words > 0
    if short_blocks:
        starts[:1] = True
        starts[1:] |= (words[1:] > 0) & (words[:-1] == 0)
    return np.flatnonzero(starts)


def _run_keys(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    keys = np.zeros(len(starts), np.uint64)
    for k in range(MIN_RUN):
        keys = (keys ^ (keys >> np.uint64(29))) * MIX + words[starts + k]
    return keys.view(np.int64)


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``words`` sorted by their first ``MIN_RUN`` words, and the rank of each; equal runs share one.

    Ranks of short runs are paired to ranks of runs up to twice as long.
    """
    rank, depth = np.unique(words, return_inverse=True)[1], 1
    while depth < MIN_RUN:
        step = min(depth, MIN_RUN - depth)
        ahead = np.append(rank[step:], np.zeros(step, rank.dtype))
        rank = np.unique(rank * (int(rank.max()) + 1) + ahead, return_inverse=True)[1]
        depth += step
    return np.argsort(rank, kind="stable"), rank


def _repeated_runs(piece: pd.DataFrame) -> pd.DataFrame:
    """Runs that stand on many pages of a piece of a host: host, need, run, n (pages)."""
    pages = [np.frombuffer(page, np.uint32) for page in piece["words"]]
    words, page = np.concatenate(pages), np.repeat(np.arange(len(pages)), [len(p) for p in pages])
    columns = {"host": piece["host"].iloc[0], "need": piece["need"].iloc[0]}
    if not len(words):
        return pd.DataFrame({**columns, "run": np.array([], np.int64), "n": np.array([], np.int64)})
    order, rank = suffix_order(words)
    is_start = np.zeros(len(words), bool)
    is_start[_run_starts(words)] = True
    order = order[is_start[order]]
    # neighbours of equal rank are one run, and those of one page stand together
    new_run = np.diff(rank[order], prepend=-1) != 0
    new_page = new_run | (np.diff(page[order], prepend=-1) != 0)
    first = np.flatnonzero(new_run)
    n = np.add.reduceat(new_page.astype(np.int64), first)
    many = n >= max(2, len(pages) * TEMPLATE_SHARE / 2)
    return pd.DataFrame({**columns, "run": _run_keys(words, order[first[many]]), "n": n[many]})


def _cut(texts: list[str], declared: bool, runs: np.ndarray | None) -> str:
    """Blocks without the words that ``runs`` cover, one a line."""
    if runs is None or not len(runs) or not len(texts):
        return "\n".join(texts)
    words = _numbered(texts)
    starts = _run_starts(words, short_blocks=not declared)
    hits = starts[np.isin(_run_keys(words, starts), runs)]
    if not len(hits):
        return "\n".join(texts)
    gone = np.zeros(len(words), bool)
    for k in range(MIN_RUN):
        gone[hits + k] = True
    kept, at = [], 0
    for text in texts:
        own = text.split(" ")
        kept.append(" ".join(word for word, cut in zip(own, gone[at : at + len(own)]) if not cut))
        at += len(own) + MIN_RUN - 1
    return "\n".join(filter(None, kept))


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """Write rows and read them back; a short list is broadcast when joined."""
    rows.write.parquet(path)
    stored = rows.sparkSession.read.parquet(path)
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored


def template_runs(parsed: DataFrame, root: str) -> DataFrame:
    """Runs of words that stand on ``TEMPLATE_SHARE`` of a host's different pages: host, run, n (pages).

    ``parsed`` has row, host, page (equal for copies), body, rest and declared.
    """
    different = parsed.groupBy("host", "page").agg(F.min("row").alias("first"), F.count("*").alias("copies"))
    copied = _stored(different.filter("copies > 1").select("host", "page", "first"), f"{root}/copied")
    need = F.greatest(F.lit(2), F.ceil(F.col("count") * TEMPLATE_SHARE))
    hosts = different.groupBy("host").count().filter("count > 1").select("host", need.alias("need"), F.ceil(F.col("count") / PIECE_PAGES).alias("pieces"))
    hosts = _stored(hosts, f"{root}/hosts")

    @F.pandas_udf("binary")
    def number(body: pd.Series, rest: pd.Series, declared: pd.Series) -> pd.Series:
        long_enough = lambda text: text.count(" ") >= MIN_RUN - 1
        return pd.Series([_numbered([*(filter(long_enough, b) if d else b), *r]).tobytes() for b, r, d in zip(body, rest, declared)])

    once = parsed.join(copied, ["host", "page"], "left").filter("first IS NULL OR first = row").join(hosts, "host")
    pieces = once.select("host", "need", F.pmod("page", "pieces").alias("piece"), number("body", "rest", "declared").alias("words"))
    runs = pieces.groupBy("host", "piece").applyInPandas(_repeated_runs, "host long, need long, run long, n long")
    return runs.groupBy("host", "run").agg(F.sum("n").alias("n"), F.first("need").alias("need")).filter("n >= need").select("host", "run", "n")


def extract(pages: DataFrame) -> DataFrame:
    """One row per page (page_id, url, html) with its main text, empty if there is none.

    Null html counts as empty.  Pages without a url form one host.  Copies of a
    page count as one page when repeats are looked for.
    """
    spark, root = pages.sparkSession, work_dir(pages.sparkSession, "pages")
    told = F.pandas_udf(_split, "body array<string>, rest array<string>, declared boolean").asNondeterministic()(F.col("html"))
    host = F.xxhash64(F.lower(F.coalesce(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1), F.lit(""))))
    parsed = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", host.alias("host"), told.alias("p"))
    parsed = parsed.select("row", "page_id", "url", "host", "p.*").withColumn("page", F.xxhash64("body", "rest"))
    # read twice, and most of what this job stores
    parsed.write.options(**{"compression": "zstd", "parquet.compression.codec.zstd.level": 6}).parquet(f"{root}/blocks")
    parsed = spark.read.parquet(f"{root}/blocks")

    template_runs(parsed, root).write.parquet(f"{root}/template")
    template = spark.read.parquet(f"{root}/template")
    # a host has at most twice as many of these runs as its average page has words
    in_article = F.when(F.col("n") >= ARTICLE_PAGES, F.col("run"))
    by_host = template.groupBy("host").agg(F.collect_list("run").alias("runs"), F.collect_list(in_article).alias("article_runs"))
    if template.count() <= BROADCAST_ROWS:
        by_host = F.broadcast(by_host)

    @F.pandas_udf("string")
    def left_over(body: pd.Series, declared: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([_cut(*row) for row in zip(body, declared, runs)], dtype=object)

    runs = F.when(F.col("declared"), F.col("article_runs")).otherwise(F.col("runs"))
    text = parsed.join(by_host, "host", "left").select("page_id", "url", left_over("body", "declared", runs).alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))
