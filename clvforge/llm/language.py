"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, everything but letters becomes a space, and n-grams of
one to three characters are hashed into a fixed number of buckets.  Training
counts buckets per language over all labelled rows: each task sums its own
rows into one vector per language, and Spark adds the vectors up, so only one
matrix of languages x buckets reaches the driver.  That matrix, of a size that
does not depend on the data, is broadcast; scoring gathers its rows in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import text_blocks

BUCKETS = 1 << 15
ORDERS = 3
CHUNK = 1 << 18  # characters handled at once
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _letters(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(_is_letter()[codes], codes, np.uint32(32))


def hashed_ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text number, bucket) of every n-gram of the texts, in bounded pieces.

    An n-gram is left out if it has no letter or two spaces in a row, so none
    reaches across two texts.  Texts above ``CHUNK`` characters come in slices
    that overlap by the length of an n-gram.
    """
    lowered = [t.lower() for t in texts]
    for start, end in text_blocks(lowered, CHUNK):
        joined = "  ".join(lowered[start:end]) + "  "
        owner = np.repeat(np.arange(start, end), [len(t) + 2 for t in lowered[start:end]])
        for at in range(0, len(joined), CHUNK):
            codes = _letters(joined[at : at + CHUNK + ORDERS - 1])
            space = codes == 32
            n = min(CHUNK, len(joined) - at)
            mixed = np.zeros(len(codes), np.uint32)
            valid, letter = np.ones(len(codes), bool), np.zeros(len(codes), bool)
            for order in range(ORDERS):
                # one more character to the right of every start position
                keep = len(codes) - order
                if keep <= 0:
                    break
                mixed, valid, letter = mixed[:keep], valid[:keep], letter[:keep]
                mixed = (mixed ^ codes[order:]) * np.uint32(0x01000193) + np.uint32(order + 1)
                if order:
                    valid = valid & ~(space[order:] & space[order - 1 : -1])
                letter = letter | ~space[order:]
                use = np.flatnonzero((valid & letter)[:n])
                h = mixed[use]
                yield owner[at + use], ((h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - 15)


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.5) -> tuple[list[str], np.ndarray]:
    """Learn (languages, log probabilities [bucket, language]) from labelled rows.

    Rows without a text or a language are ignored.  Every language counts as
    equally likely beforehand, so a frequent one doesn't draw short texts.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, rows in batch.groupby("lang"):
                total = sums.setdefault(name, np.zeros(BUCKETS, np.int64))
                for _, buckets in hashed_ngrams(rows["text"].tolist()):
                    total += np.bincount(buckets, minlength=BUCKETS)
        for name, total in sums.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": name, "bucket": seen, "n": total[seen]})

    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).na.drop()
    counts = rows.mapInPandas(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    matrix = np.full((BUCKETS, max(1, len(languages))), smoothing)
    for k, name in enumerate(languages):
        own = counts[counts["lang"] == name]
        matrix[own["bucket"], k] += own["n"]
    return languages, np.log(matrix / matrix.sum(axis=0)).astype(np.float32)


def predict(spark: SparkSession, model: tuple[list[str], np.ndarray], text: Column) -> Column:
    """A struct (lang_pred, score) per text; ``und`` with score 0 if it is null or has no letter.

    The score is the posterior probability of the predicted language.  A model
    that has seen no language answers ``und`` for every text.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def classify(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages, logs = shared.value
        for batch in series:
            texts = batch.fillna("").tolist()
            total, grams = np.zeros((len(texts), logs.shape[1])), np.zeros(len(texts), np.int64)
            for owner, buckets in hashed_ngrams(texts):
                if len(owner):
                    first = np.flatnonzero(np.diff(owner, prepend=-1))
                    total[owner[first]] += np.add.reduceat(logs[buckets], first, axis=0, dtype=np.float64)
                    grams[owner[first]] += np.diff(first, append=len(owner))
            best = total.argmax(axis=1)
            share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            known = (grams > 0) & bool(languages)
            names = np.array([*languages, UNKNOWN], object)
            yield pd.DataFrame({"lang_pred": names[np.where(known, best, len(languages))], "score": np.where(known, share, 0.0)})

    # marked so that a later filter on the result doesn't run the model twice
    return classify.asNondeterministic()(text)


def identify(docs: DataFrame, labelled: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score`` of a model learnt from ``labelled``.

    Columns of ``docs`` with those names are replaced.
    """
    model = train(labelled)
    told = docs.withColumn("_told", predict(docs.sparkSession, model, F.col(text)))
    return told.withColumns({"lang_pred": F.col("_told.lang_pred"), "score": F.col("_told.score")}).drop("_told")
