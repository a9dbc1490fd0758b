"""Passages that stand earlier in the corpus, found by difference-cover anchors and removed.

A window of ``WINDOW`` words goes when the same words also start earlier: in a
document with a smaller doc_id or earlier in the same one.

1. Anchors of a few words are hashed only where the word's place in its document,
   modulo ``PERIOD``, is in ``COVER``.  Any two residues differ by the same amount
   from two members of the cover, so two equal windows always hold an equal anchor
   at the same offset, though under a third of all places is looked at.
2. Around anchors that occur more than once, whole windows are hashed, and every
   window but the earliest of its kind is marked.
3. The words under marked windows are cut.

Equal anchors or windows of one block of documents meet before the shuffle, so a
passage that very many documents share sends one row per block, not per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir
from .text import text_blocks

WINDOW = 20  # words
PERIOD = 13
COVER = (0, 1, 3, 9)  # their differences are all residues modulo PERIOD
ANCHOR = WINDOW - PERIOD + 1  # words; an anchor at any offset below PERIOD lies inside the window

BLOCK_CHARS = 1 << 21  # characters of the documents that are looked at together

FOUND = "one long, two long, met boolean, doc_id long, print long, start int, places int"


def _blend(a: np.ndarray, b: np.ndarray, odd: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A 64-bit hash of two arrays of hashes, in this order."""
    mixed = (a ^ (a >> np.uint64(29))) * np.uint64(odd) + b
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word (between ASCII white space) and the bounds of each text's words."""
    coded = [t.encode() for t in texts]
    data = np.frombuffer(b"\n".join(coded) + b"\n", np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    first = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    bounds = np.searchsorted(first, np.cumsum([0, *(len(c) + 1 for c in coded)]))
    if not len(first):
        return np.zeros(0, np.uint64), bounds
    sizes = np.diff(first, append=len(data))
    with np.errstate(over="ignore"):
        powers = np.full(sizes.max(), 0x100000001B3, np.uint64)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        place = np.arange(first[0], len(data)) - np.repeat(first, sizes)
        values = np.where(blank, 0, data + np.uint64(1))[first[0] :] * powers[place]
        summed = np.add.reduceat(values, first - first[0])
        return _blend(summed, summed >> np.uint64(7)), bounds


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of the run of ``length`` words that starts at each place, from runs of doubled length."""
    run, size, done, total = words, 1, 0, None
    with np.errstate(over="ignore"):
        while length:
            if length & 1:
                total = run if total is None else _blend(total[: max(0, len(run) - done)], run[done:])
                done += size
            length >>= 1
            if length:
                run = _blend(run[: max(0, len(run) - size)], run[size:])
                size *= 2
    return total


def _meet(one: np.ndarray, two: np.ndarray, doc: np.ndarray, start: np.ndarray, rows: pd.DataFrame, earliest_too: bool) -> pd.DataFrame:
    """Let equal hashes (one, two) of one block of documents meet.

    The earliest place of each hash is passed on for the whole corpus.  The
    others have been met already: they are joined to spans and passed on under
    hashes of their own, so that no hash gathers a row per document.  With
    ``earliest_too`` an earliest place counts as met if its hash occurs again.
    """
    ids, prints = rows["doc_id"].to_numpy(), rows["print"].to_numpy()
    rank = np.empty(len(rows), np.int64)
    rank[np.lexsort([prints, ids])] = np.arange(len(rows))
    order = np.lexsort([start, rank[doc], two, one])
    again = (np.diff(one[order]) == 0) & (np.diff(two[order]) == 0)
    later, met = np.zeros(len(order), bool), np.zeros(len(order), bool)
    later[order[1:]] = again
    if earliest_too:
        met[order[:-1]] = again
    # rows keep the order of the documents, in which they compress much better than in that of the hashes
    kept = pd.DataFrame({"one": one, "two": two, "met": met, "doc_id": ids[doc], "print": prints[doc], "start": start, "places": 1})[~later]
    at = np.unique((doc[later].astype(np.int64) << 32) + start[later])
    first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    doc, start = at[first] >> 32, at[first] & 0xFFFFFFFF
    with np.errstate(over="ignore"):
        own = _blend((prints[doc] ^ ids[doc]).view(np.uint64), start.view(np.uint64)).view(np.int64)
    spans = pd.DataFrame({"one": own, "two": ~own, "met": True, "doc_id": ids[doc], "print": prints[doc], "start": start, "places": np.diff(first, append=len(at))})
    return pd.concat([kept, spans], ignore_index=True)


def _in_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for a, b in text_blocks(batch["text"].tolist(), BLOCK_CHARS):
            yield batch.iloc[a:b]


def _anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The anchors at places in the cover."""
    for rows in _in_blocks(batches):
        words, bounds = word_hashes(rows["text"].tolist())
        sizes, hashes = np.diff(bounds), run_hashes(words, ANCHOR).view(np.int64)
        doc = np.repeat(np.arange(len(rows)), sizes)[: len(hashes)]
        start = np.arange(len(hashes)) - bounds[doc]
        at = np.flatnonzero(np.isin(start % PERIOD, COVER) & (start + ANCHOR <= sizes[doc]) & (sizes[doc] >= WINDOW))
        yield _meet(hashes[at], np.zeros(len(at), np.int64), doc[at], start[at], rows, earliest_too=True)


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The windows that hold an anchor listed in ``spans``."""
    for rows in _in_blocks(batches):
        rows = rows.drop_duplicates(["doc_id", "print"])
        words, bounds = word_hashes(rows["text"].tolist())
        near = np.zeros(len(words), bool)
        for spans, a, b in zip(rows["spans"], bounds[:-1], bounds[1:]):
            # a window holds an anchor if it starts less than PERIOD places before it
            near[a : max(a, b - WINDOW + 1)] = under(spans, b - a, before=PERIOD - 1)[: max(0, b - a - WINDOW + 1)]
        at = np.flatnonzero(near)
        doc = np.searchsorted(bounds, at, side="right") - 1
        front, back = run_hashes(words, WINDOW - ANCHOR), run_hashes(words, ANCHOR)
        front, back = front[at], back[at + WINDOW - ANCHOR]
        with np.errstate(over="ignore"):
            one, two = _blend(front, back).view(np.int64), _blend(back, front).view(np.int64)
        yield _meet(one, two, doc, at - bounds[doc], rows, earliest_too=False)


def under(spans: list[dict] | None, size: int, before: int = 0, after: int = 0) -> np.ndarray:
    """Which of ``size`` places lie in a span, or up to ``before`` places ahead of it or ``after`` behind."""
    edges = np.zeros(size + 1, np.int64)
    if spans is not None and len(spans):
        start = np.array([s["start"] for s in spans])
        end = start + np.array([s["places"] for s in spans])
        np.add.at(edges, np.maximum(0, start - before), 1)
        np.add.at(edges, np.minimum(size, end + after), -1)
    return np.cumsum(edges[:-1]) > 0


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in _in_blocks(batches):
        done = []
        for text, spans in zip(rows["text"], rows["spans"]):
            words = text.encode().split()
            gone = under(spans, len(words), after=WINDOW - 1)
            kept = [w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words
            done.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        n_words, n_removed, kept = zip(*done)
        yield pd.DataFrame({"doc_id": rows["id"], "n_words": n_words, "n_removed": n_removed, "kept": kept})


def _spans(found: DataFrame, which: str, name: str) -> DataFrame:
    """The places of ``found`` that ``which`` selects, as a list of spans for each document."""
    same = Window.partitionBy("one", "two")
    told = found.withColumns({"uses": F.count("*").over(same), "use": F.dense_rank().over(same.orderBy("doc_id", "print", "start"))})
    path = f"{work_dir(found.sparkSession, 'repeats')}/{name}"
    chosen = told.filter(f"met or {which}").groupBy("doc_id", "print")
    chosen.agg(F.collect_list(F.struct("start", "places")).alias("spans")).write.parquet(path)
    return found.sparkSession.read.parquet(path)


def cut_repeats(docs: DataFrame) -> DataFrame:
    """One row per document (doc_id, text): n_words, n_removed and the ``kept`` words, joined by single spaces.

    Null and blank texts have no words, and texts of fewer than ``WINDOW`` words
    lose none.  A null doc_id counts as larger than all others.  Of different
    texts with one doc_id, either may count as the earlier; equal rows count as
    one document and share their result.  Other columns are ignored.
    """
    last = F.lit((1 << 63) - 1)
    rows = docs.select(
        F.col("doc_id").cast("long").alias("id"), F.coalesce(F.col("doc_id").cast("long"), last).alias("doc_id"),
        F.xxhash64("text").alias("print"), F.coalesce("text", F.lit("")).alias("text"),
    )
    keyed = rows.select("doc_id", "print", "text")
    anchors = _spans(keyed.mapInPandas(_anchors, FOUND), "uses > 1", "anchors")
    windows = _spans(keyed.join(anchors, ["doc_id", "print"]).mapInPandas(_windows, FOUND), "use > 1", "windows")
    marked = rows.join(windows, ["doc_id", "print"], "left").select("id", "text", "spans")
    return marked.mapInPandas(_cut, "doc_id long, n_words long, n_removed long, kept string")
