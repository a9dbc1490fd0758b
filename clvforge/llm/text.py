"""Column helpers and word rules shared by the text operators."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()

# A word is a run of anything but ASCII white space.
SPACED_WORD = re.compile(r"[^\x20\x09-\x0D]+")

ASCII_LOWER = str.maketrans(UPPER, LOWER)

# The characters between words of ASCII letters, digits and any non-ASCII
# characters, after A-Z are lower-cased and before.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only.  Pure ASCII text takes the much faster ``lower``."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _between(text: Column, gap: str) -> Column:
    # only the first and last part can be empty
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), gap), "")


def alnum_words(text: Column) -> Column:
    """The lower-cased words of a text as an array; null text has none."""
    return _between(lower_ascii(text), GAP)


def count_alnum_words(text: Column) -> Column:
    """The number of ``alnum_words``, found without lower-casing."""
    return F.size(_between(text, ANY_CASE_GAP)).cast("long")


def told_apart(docs: DataFrame) -> DataFrame:
    """The documents (doc_id, text) with their id and a hash of their text as doc_id.

    So null and repeated ids don't mix different texts; equal rows share their results.
    """
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_id"), "text")


def in_fold(doc_id: Column, folds: int) -> Column:
    """Whether a document belongs to the held-out fold: crc32 of its id, as text, divides by ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0


def slices(batches: Iterator[pd.DataFrame], rows: int = 1000) -> Iterator[pd.DataFrame]:
    """The batches in pieces of at most ``rows`` rows, to bound what is worked on at once."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows]


def text_blocks(texts: list[str], max_chars: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Split a batch into runs [start, end) of about ``max_chars`` characters, one text at least."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > max_chars:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)
