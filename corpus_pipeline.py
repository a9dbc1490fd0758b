"""Clean a corpus for language-model training, stage by stage.

Each stage takes the documents the one before has kept and is written as
Parquet before the next one reads it.  Stages carry a document whole, in one
column, so its own columns may have any names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvforge.llm import contamination, language, packing, quality, similar
from clvforge.llm.tokens import vocabulary_path
from clvforge.session import work_dir

MIN_LANGUAGE_SCORE = 0.5
BROADCAST_IDS = 1 << 20


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents (doc), stored with a key of their own (key), as doc_id may be null or repeated."""
    path = work_dir(docs.sparkSession, "keyed")
    docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("doc")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _by_key(keyed: DataFrame) -> DataFrame:
    return keyed.select(F.col("key").alias("doc_id"), "doc.text")


def _only(keyed: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents that ``rows`` (key) lists; a short list is broadcast."""
    path = work_dir(keyed.sparkSession, "kept-rows")
    rows.write.parquet(path)
    stored = keyed.sparkSession.read.parquet(path)
    return keyed.join(F.broadcast(stored) if stored.count() <= BROADCAST_IDS else stored, "key", "left_semi").select("doc.*")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is told with some certainty."""
    told = docs.select(F.struct("*").alias("doc"), language.predict(spark, language.train(docs), F.col("text")).alias("told"))
    return told.filter((F.col("told.lang_pred") != language.UNKNOWN) & (F.col("told.score") >= MIN_LANGUAGE_SCORE)).select("doc.*")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules."""
    return quality.assess(docs.select(F.struct("*").alias("doc"), "text")).filter("kept").select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least doc_id of every group of near-duplicates."""
    keyed = _keyed(docs)
    groups = similar.group_similar(_by_key(keyed)).select(F.col("doc_id").alias("key"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    first = groups.join(keyed.select("key", "doc.doc_id"), "key").groupBy("component_id").agg(F.min_by("key", order).alias("key"))
    return _only(keyed, first.select("key"))


def no_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that aren't contaminated with benchmark items."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    keyed = _keyed(docs)
    return _only(keyed, contamination.decontaminate(_by_key(keyed), benchmark).filter("not contaminated").select(F.col("doc_id").alias("key")))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(docs, vocabulary_path("word_bpe_49k.json"))


STAGES = [
    ("known_language", known_language),
    ("good_quality", good_quality),
    ("one_of_each_group", one_of_each_group),
    ("no_benchmark_text", no_benchmark_text),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs, root = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
