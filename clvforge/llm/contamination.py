"""Passages of benchmark items inside documents, by a prefix-filtered join.

A benchmark item is cut into windows of 13 consecutive words.  A document holds
a window only if it holds every word of it, so looking for the rarest one is
enough: words are ordered by how often the documents use them, each window is
joined on its rarest word alone, the word's place in the window says where the
window would have to start and end in the document, and only places that fit
are compared word by word.

Only DataFrame functions are used.  Windows are broadcast in slices of a
bounded number, each joined with all documents while their words are split, so
a large benchmark means more slices and not a larger broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir
from .text import alnum_words, count_alnum_words, told_apart

WINDOW = 13  # words
SLICE_WINDOWS = 200_000  # windows in one broadcast
MIN_PERCENT = 5  # of a document's words inside item windows, from which it counts as contaminated


def _words(docs: DataFrame) -> DataFrame:
    split = docs.select("doc_id", alnum_words(F.col("text")).alias("words"))
    return split.select("*", F.posexplode("words").alias("at", "word"))


def item_windows(benchmark: DataFrame, docs: DataFrame) -> DataFrame:
    """Each window of the items with its rarest word in ``docs``: item_id, words, rare, rare_at.

    An item of fewer than ``WINDOW`` words is one window, one without words none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), alnum_words(F.col("text")).alias("all")).filter(F.size("all") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("all") - WINDOW, F.lit(0)))
    windows = items.select("item_id", "all", F.explode(starts).alias("start")).select("item_id", F.slice("all", F.col("start") + 1, WINDOW).alias("words")).distinct()
    # how often the documents use the benchmark's words; a word they lack counts 0
    vocabulary = windows.select(F.explode("words").alias("word")).distinct()
    slices = -(-max(1, vocabulary.count()) // SLICE_WINDOWS)
    if slices == 1:
        vocabulary = F.broadcast(vocabulary)
    uses = _words(docs).select("word").join(vocabulary, "word").groupBy("word").agg(F.count("*").alias("uses"))
    spread = windows.select("item_id", "words", F.posexplode("words").alias("rare_at", "word")).join(uses, "word", "left")
    rarest = F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), F.col("word").alias("rare"), "rare_at"))
    return spread.groupBy("item_id", "words").agg(rarest.alias("r")).filter("r.uses > 0").select("item_id", "words", "r.rare", "r.rare_at")


def find_windows(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every occurrence of an item window in a document: doc_id, item_id, start, end (words, end excluded)."""
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "item-windows")
    item_windows(benchmark, docs).write.parquet(path)
    windows = spark.read.parquet(path)
    slices = -(-max(1, windows.count()) // SLICE_WINDOWS)
    start = F.col("at") - F.col("rare_at")
    end = start + F.size("window")
    hits = []
    for k in range(slices):
        part = windows.withColumnRenamed("words", "window")
        if slices > 1:
            part = part.filter(F.pmod(F.xxhash64("item_id", "window"), F.lit(slices)) == k)
        fits = (F.col("word") == F.col("rare")) & (start >= 0) & (end <= F.size("words"))
        same = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window")
        hits.append(_words(docs).join(F.broadcast(part), fits & same).select("doc_id", "item_id", start.alias("start"), end.alias("end")))
    return reduce(DataFrame.unionAll, hits)


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: how many of its words stand in item windows, and of which items.

    Null text has no words.  An item without an id marks words but isn't listed.
    A document is contaminated if at least ``MIN_PERCENT`` percent of its words are hit.
    Each row is judged by its own text, also if its id is null or another row has it too.
    """
    spark, path, docs = docs.sparkSession, work_dir(docs.sparkSession, "item-hits"), told_apart(docs)
    find_windows(docs, benchmark).distinct().write.parquet(path)
    hits = spark.read.parquet(path)
    spans = hits.groupBy("doc_id", "start").agg(F.max("end").alias("end"))
    before = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))))
    n_hit = spans.select("doc_id", fresh.alias("n")).groupBy("doc_id").agg(F.sum("n").alias("n_hit"))
    items = hits.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    joined = docs.select("doc_id", count_alnum_words(F.col("text")).alias("n_words")).join(n_hit.join(items, "doc_id"), "doc_id", "left")
    n = F.coalesce("n_hit", F.lit(0)).cast("long")
    listed = F.coalesce("items", F.array().cast("array<string>"))
    return joined.select(
        "doc_id.doc_id", "n_words", n.alias("n_hit"), F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.array_join(listed, ",").cast("binary"), 256).alias("items_sha256"),
        ((n > 0) & (100 * n >= MIN_PERCENT * F.col("n_words"))).alias("contaminated"),
    )
