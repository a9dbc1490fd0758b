"""Learnt models: held-out accuracy, probabilities that add up, and exact base scores."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from clvforge.llm import language, scoring
from clvforge.llm.text import in_fold
from clvforge.llm.trie import EliasFano, NgramTrie

from .samples import documents, odd_texts


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = in_fold(F.col("doc_id"), 5)
    told = language.identify(docs, docs.filter(~held_out)).filter(held_out & (F.length("text") > 50)).select("lang", "lang_pred").collect()
    assert np.mean([r.lang == r.lang_pred for r in told]) > 0.97


def test_texts_without_letters_and_models_without_languages(spark):
    docs = documents(spark, [None, "", "12 !?", "kalo"]).withColumn("lang", F.lit("xx"))
    assert [r.lang_pred for r in language.identify(docs, docs).orderBy("doc_id").collect()] == ["und", "und", "und", "xx"]
    assert {r.lang_pred for r in language.identify(docs, docs.limit(0)).collect()} == {"und"}


def test_sequences_find_what_they_hold():
    rng = np.random.default_rng(0)
    for universe, n in ((1000, 300), (100_000, 5000), (256, 200)):
        values = np.sort(rng.choice(universe, n, replace=False))
        expected = np.full(universe, -1)
        expected[values] = np.arange(n)
        assert (EliasFano(values, universe).find(np.arange(universe)) == expected).all()


def test_probabilities_add_up_after_every_context():
    text = np.random.default_rng(2).integers(0, 6, 500)
    pairs, n = np.unique(text[:-1] << 4 | text[1:], return_counts=True)
    trie = NgramTrie(np.bincount(text, minlength=16).astype(float), [(pairs, n.astype(float))], 4)
    for context in (-1, 0, 3, 9):
        rows = np.stack([np.full(16, context), np.arange(16)], axis=1)
        assert abs((10 ** trie.log10(rows)).sum() - 1) < 0.01


def test_base_score_is_exact(spark, monkeypatch):
    monkeypatch.setattr(scoring, "BLOCK_WORDS", 500)
    rows = scoring.score(documents(spark), F.col("doc_id") % 4 != 0).orderBy("doc_id").collect()
    texts = [scoring.words_of(t or "") for t in odd_texts()]
    seen = Counter(w for k, own in enumerate(texts) if k % 4 for w in own)
    n_texts = sum(1 for k in range(len(texts)) if k % 4)
    total, kinds = sum(seen.values()) + n_texts, len(seen) + 1
    rate = lambda n: math.log10((n + 0.1) / (total + 0.1 * (kinds + 1)))
    for row, own in zip(rows, texts):
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own) + 1, sum(w in seen for w in own) + 1, total)
        assert math.isclose(row.base_score, sum(rate(seen[w]) for w in own) + rate(n_texts), rel_tol=1e-9)
        assert row.score < 0


def test_scores_use_every_repeated_ngram(spark, monkeypatch):
    monkeypatch.setattr(scoring, "BLOCK_WORDS", 500)
    texts = [["<s>", *scoring.words_of(t or ""), "</s>"] for t in odd_texts()]
    learnt = [own for k, own in enumerate(texts) if k % 4]
    seen = Counter(tuple(own[i - k : i + 1]) for own in learnt for i in range(1, len(own)) for k in range(min(i, 2) + 1))
    after = {}
    for gram, n in seen.items():
        if len(gram) == 1 or n >= 2:
            after.setdefault(gram[:-1], {})[gram[-1]] = n

    def chance(context, word):
        known = after.get(context, {})
        shorter = chance(context[1:], word) if context else 1 / (len(known) + 1)
        return (known.get(word, 0) + len(known) * shorter) / (sum(known.values()) + len(known)) if known else shorter

    for row, own in zip(scoring.score(documents(spark), F.col("doc_id") % 4 != 0).orderBy("doc_id").collect(), texts):
        expected = sum(math.log10(chance(tuple(own[max(0, i - 2) : i]), own[i])) for i in range(1, len(own)))
        assert math.isclose(row.score, expected, rel_tol=1e-5)


def test_counts_travel_in_little_room():
    counts = np.random.default_rng(4).geometric(0.8, 10_000)
    counts[7] = 1 << 40
    for numbers, most in ((counts, 10_000), (np.minimum(counts, 9), 3_000), (counts[:0], 20)):
        data = scoring.packed(numbers)
        assert len(data) < most and (scoring.unpacked(data) == numbers).all()


def test_documents_without_words_have_scores(spark):
    rows = scoring.score(documents(spark, [None, "", " "]), F.lit(True)).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in rows] == [(1, 1, 3)] * 3
