"""Stages of the corpus pipeline on documents without usable ids or with columns named like a stage's own."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

from .samples import sentence


def test_null_and_repeated_ids(spark, tmp_path):
    a, b, c = (sentence(random.Random(k), 60) for k in range(3))
    docs = spark.createDataFrame([(1, a), (1, a), (None, b), (None, c), (None, a)], "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(a, 1), (b, None), (c, None)])
    spark.createDataFrame([("x", c)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.no_benchmark_text(spark, docs, str(tmp_path))
    assert sorted((r.text, r.doc_id or 0) for r in clean.collect()) == sorted([(a, 1), (a, 1), (b, 0), (a, 0)])


def test_columns_of_any_name_come_through(spark, tmp_path):
    spark.createDataFrame([("x", "words that no document has")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [sentence(random.Random(k), 80) for k in range(4)]
    names = ["kept", "n_words", "_row", "key", "doc", "told", "_told", "component_id", "score"]
    docs = spark.createDataFrame([(k, text, "en") for k, text in enumerate(texts)], "doc_id long, text string, lang string")
    docs = docs.withColumns({name: F.concat(F.lit(f"{name} "), "doc_id") for name in names})
    expected = sorted(map(tuple, docs.collect()))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == expected
