"""License notices in documents, found by diagonal voting.

Every run of three words of a document is joined with the same runs of the
template notices.  A match at document word ``d`` and template word ``t`` votes
for the diagonal ``d - t``, the word at which the whole notice would start.
Votes are counted per diagonal and neighbouring diagonals are merged (a word put
in or left out moves the rest of a notice to the next one).  Votes only propose
a place: the words found there are compared with the template's, and those that
name a license must be the same.

Only DataFrame functions are used.  The templates are a fixed list, so their
side of the join is broadcast; document words are joined as they are split and
only matches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .text import alnum_words, count_alnum_words, told_apart

GRAM = 3  # words
MAX_SHIFT = 3  # words by which diagonals of one notice may differ
MIN_SIMILARITY = 0.85  # of a notice's words, by edit distance

# Words that tell licenses apart, so a notice that lacks one or has another is a different one.
NAMING = "mit apache gnu general lesser library affero free mozilla creative commons attribution sharealike noncommercial noderivatives noderivs domain 0 1 2 3 4".split()

# Phrases that name a license wherever their words stand side by side.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

# Usual notices of further licenses, found also when slightly changed.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("gpl", "licensed under the gnu general public license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial"),
    ("public-domain", "free and unencumbered software released into the public domain"),
    ("all-rights-reserved", "all rights reserved"),
]


def templates(spark: SparkSession) -> DataFrame:
    """The template notices: template, label, exact, words."""
    rows = [(label, text, True) for label, text in PHRASES] + [(label, text, False) for label, text in NOTICES]
    listed = F.array(*[F.struct(F.lit(k).alias("template"), F.lit(a).alias("label"), F.lit(b).alias("words"), F.lit(c).alias("exact")) for k, (a, b, c) in enumerate(rows)])
    return spark.range(1).select(F.inline(listed)).withColumn("words", F.split("words", " "))


def _grams(rows: DataFrame, at: str, gram: str) -> DataFrame:
    """One row per run of ``GRAM`` words, with its hash and its position."""
    spread = rows.select("*", F.posexplode("words").alias(at, "_word"))
    rest = [F.get("words", F.col(at) + k) for k in range(1, GRAM)]
    return spread.filter(F.col(at) <= F.size("words") - GRAM).withColumn(gram, F.xxhash64("_word", *rest)).drop("_word")


def find_places(docs: DataFrame) -> DataFrame:
    """Every verified notice: doc_id, label, exact, start (word, from 0), and as similarity the share of its words that are unchanged.

    ``docs`` needs doc_id and text; null text has no words.  Equal rows count once.
    """
    notes = templates(docs.sparkSession)
    wanted = _grams(notes, "t", "gram").select("template", "label", "exact", "t", "gram", F.col("words").alias("notice"))
    found = _grams(docs.select("doc_id", alnum_words(F.col("text")).alias("words")), "d", "gram").join(F.broadcast(wanted), "gram")
    start = F.greatest(F.col("d") - F.col("t"), F.lit(0))
    votes = found.select("doc_id", "template", "label", "exact", "notice", "t", (F.col("d") - F.col("t")).alias("diagonal"), F.slice("words", start + 1, F.size("notice") + MAX_SHIFT).alias("span"))
    diagonals = votes.groupBy("doc_id", "template", "diagonal").agg(
        F.collect_set("t").alias("matched"), *[F.first(c).alias(c) for c in ("label", "exact", "notice", "span")]
    )
    # a diagonal within MAX_SHIFT of the one before belongs to the same notice; exact phrases stand alone
    order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -1_000_000).over(order) > MAX_SHIFT)
    groups = diagonals.withColumn("apart", apart).withColumn("notice_no", F.sum(F.col("apart").cast("int")).over(order))
    # the notice starts on the diagonal of its first words
    first = F.struct(F.array_min("matched"), "diagonal", "label", "exact", "notice", "span")
    merged = groups.groupBy("doc_id", "template", "notice_no").agg(F.min(first).alias("m"), F.size(F.array_distinct(F.flatten(F.collect_list("matched")))).alias("matched"))
    # a changed word costs up to GRAM runs
    changes = F.floor(F.size("notice") * (1 - MIN_SIMILARITY) + 1e-9)
    proposed = merged.select("doc_id", "matched", "m.*").filter(F.col("matched") >= F.greatest(F.lit(1), F.size("notice") - GRAM + 1 - GRAM * changes))
    # each word as one letter, so that the edit distance counts words
    letters = lambda words: F.array_join(F.transform(words, lambda w: F.char(F.array_position("kinds", w) + 32)), "")
    names = F.array(*map(F.lit, NAMING))
    same_names = lambda span: F.array_sort(F.array_intersect(span, names)) == F.array_sort(F.array_intersect("notice", names))
    ends = F.sequence(F.greatest(F.lit(1), F.size("notice") - MAX_SHIFT), F.size("notice") + MAX_SHIFT)
    spans = F.filter(F.transform(ends, lambda n: F.slice("span", 1, n)), same_names)
    changed = F.array_min(F.transform(spans, lambda span: F.levenshtein(letters("notice"), letters(span))))
    exact = F.col("notice") == F.slice("span", F.lit(1), F.size("notice"))
    alike = F.when(F.col("exact"), F.when(exact, 1.0)).otherwise(1 - changed / F.size("notice"))
    return (
        proposed.withColumn("kinds", F.array_distinct(F.concat("notice", "span"))).withColumn("similarity", alike)
        .filter(F.col("exact") | (F.col("similarity") >= MIN_SIMILARITY)).filter(F.col("similarity").isNotNull())
        .select("doc_id", "label", "exact", F.greatest("diagonal", F.lit(0)).cast("long").alias("start"), "similarity")
    )


def scan(docs: DataFrame) -> DataFrame:
    """One row per document with its license labels and where the exact phrases stand.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the
    phrases in ``PHRASES``; ``labels`` adds the notices found by similarity and
    ``score`` is the similarity of the best one, 0 without any.  Each row is
    judged by its own text, also if its id is null or another row has it too.
    """
    docs = told_apart(docs)
    exact = lambda c: F.when(F.col("exact"), F.col(c))
    per_doc = find_places(docs).groupBy("doc_id").agg(
        F.count(exact("start")).alias("n_base"),
        F.min(exact("start")).alias("first_word"),
        F.max(exact("start")).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(exact("label"))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("similarity").alias("score"),
    )
    counted = docs.select("doc_id", count_alnum_words(F.col("text")).alias("n_words"))
    joined = counted.join(per_doc, "doc_id", "left").withColumn("doc_id", F.col("doc_id.doc_id"))
    return joined.na.fill({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
