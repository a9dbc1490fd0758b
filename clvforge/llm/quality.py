"""Quality rules: text statistics and repetition measured with a suffix array.

All words of a batch of texts are put in one row and their suffixes sorted by
prefix doubling.  The longest common prefix of neighbours in that order gives,
for every word, the longest passage starting there that occurs again in the
same text.  The union of these passages is the repeated part of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import SPACED_WORD, text_blocks

SYMBOLS = "[#*$%&|<>]"[1:-1]
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50  # of words in three-word windows that occur twice

MIN_PASSAGE = 8  # words; shorter repeats are ordinary language
MAX_COVERED = 0.3  # fraction of words inside repeated passages
MAX_LONGEST = 200  # words in one repeated passage

FIELDS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, covered_words long, longest_repeat long"


def repeat_lengths(tokens: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run of tokens from there that also starts elsewhere."""
    n = len(tokens)
    longest = np.zeros(n, np.int64)
    if n < 2:
        return longest
    ranks = [np.unique(tokens, return_inverse=True)[1].astype(np.int64)]
    # ranks[k] orders the suffixes by their first 2**k tokens
    while ranks[-1].max() < n - 1:
        half = 1 << (len(ranks) - 1)
        rest = np.zeros(n, np.int64)
        if half < n:
            rest[:-half] = ranks[-1][half:] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + rest, return_inverse=True)[1].astype(np.int64))
    order = np.empty(n, np.int64)
    order[ranks[-1]] = np.arange(n)
    left, right, common = order[:-1], order[1:], np.zeros(n - 1, np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        p, q = left + common, right + common
        inside = np.maximum(p, q) + (1 << k) <= n
        same = inside & (ranks[k][np.minimum(p, n - 1)] == ranks[k][np.minimum(q, n - 1)])
        common += same.astype(np.int64) << k
    longest[left] = common
    longest[right] = np.maximum(longest[right], common)
    return longest


def covered(lengths: np.ndarray) -> np.ndarray:
    """Whether each position lies in a span [i, i + lengths[i])."""
    at = np.arange(len(lengths))
    return np.maximum.accumulate(np.where(lengths > 0, at + lengths, 0)) > at if len(at) else np.zeros(0, bool)


def _duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if SPACED_WORD.search(line)]
    return len(lines) - len(set(lines))


def _numbered(words: list[list[str]], total: int) -> np.ndarray:
    """A number for each word; equal words share one only within their own text."""
    tokens, at, first = np.empty(total, np.int64), 0, 0
    for own in words:
        numbers: dict[str, int] = {}
        tokens[at : at + len(own)] = [numbers.setdefault(w, first + len(numbers)) for w in own]
        at, first = at + len(own), first + len(numbers)
    return tokens


def measure(texts: list[str]) -> pd.DataFrame:
    """The statistics in ``FIELDS`` of each text."""
    parts = []
    for start, end in text_blocks(texts):
        block = texts[start:end]
        words = [SPACED_WORD.findall(t) for t in block]
        sizes = np.array([len(w) for w in words], np.int64)
        tokens = _numbered(words, sizes.sum())
        lengths = repeat_lengths(tokens)
        passages = np.where(lengths >= MIN_PASSAGE, lengths, 0)
        edges = np.concatenate([[0], np.cumsum(sizes)])
        per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[edges])
        parts.append(
            pd.DataFrame(
                {
                    "n_words": sizes,
                    "word_chars": [sum(map(len, own)) for own in words],
                    "n_symbols": [sum(t.count(c) for c in SYMBOLS) for t in block],
                    "n_dup_lines": [_duplicate_lines(t) for t in block],
                    "n_repeat_words": per_text(covered(np.where(lengths >= 3, 3, 0))),
                    "covered_words": per_text(covered(passages)),
                    "longest_repeat": [passages[a:b].max(initial=0) for a, b in zip(edges[:-1], edges[1:])],
                }
            )
        )
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({f.split()[0]: [] for f in FIELDS.split(", ")}, dtype="int64")


def _measure(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in series:
        yield measure(batch.fillna("").tolist())


def assess(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with text statistics and the verdicts ``base_failed`` and ``kept``.

    A text fails the base rules with under ``MIN_WORDS`` words or when more than
    ``MAX_REPEAT_PERCENT`` percent of them stand in repeated three-word windows.
    Beyond that it is kept if repeated passages of at least ``MIN_PASSAGE``
    words cover no more than ``MAX_COVERED`` of it and none is longer than
    ``MAX_LONGEST`` words.  Null text has no words and fails.  Columns of
    ``docs`` with the names of the results are replaced.
    """
    # marked so that a later filter on the result doesn't measure twice
    told = docs.withColumn("_told", F.pandas_udf(_measure, FIELDS).asNondeterministic()(F.col(text)))
    told = told.withColumns({f.split()[0]: F.col(f"_told.{f.split()[0]}") for f in FIELDS.split(", ")}).drop("_told")
    failed: Column = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    fine = (F.col("covered_words") <= MAX_COVERED * F.col("n_words")) & (F.col("longest_repeat") <= MAX_LONGEST)
    return told.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & fine)
