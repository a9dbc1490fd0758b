"""One entry point per text operator, taking ``(spark, data_dir)``.

``data_dir`` holds ``documents``, ``pages``, ``conversations``, ``embeddings`` and ``benchmark``
as ``<name>.parquet``.  Each function runs its operator over the whole table and
returns the full result.  Vocabulary files come from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from . import chat, contamination, html, language, licenses, packing, quality, repair, repeats, scoring, similar, tokenfile, whitening
from .text import in_fold
from .tokens import vocabulary_path

LANGUAGE_FOLDS = 5
SCORING_FOLDS = 10


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), LANGUAGE_FOLDS)
    told = language.identify(docs.select("doc_id", "text"), docs.filter(~held_out))
    return told.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html.extract(read(spark, data_dir, "pages"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids and read back where each one stands."""
    path = work_dir(spark, "tokens")
    tokenfile.write_tokens(read(spark, data_dir, "documents"), path, vocabulary_path("byte_bpe_50k.json"))
    return tokenfile.read_tokens(spark, path)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document."""
    return licenses.scan(read(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    told = quality.assess(read(spark, data_dir, "documents").select("doc_id", "text"))
    return told.select("doc_id", *counts, "base_failed", "kept", "covered_words", "longest_repeat")


def conversation_examples(conversations: DataFrame) -> DataFrame:
    """Write conversations as training examples and check what a reader gets back.

    Per conversation: its turns and their digest, the characters under the loss
    mask and their digest, and the size of the rendered text.
    """
    spark, path = conversations.sparkSession, work_dir(conversations.sparkSession, "chat")
    # an example repeats the one before it, which this compression makes small
    chat.expand(chat.render(conversations), unanswered=True).write.option("compression", "zstd").parquet(path)
    return chat.read_examples(spark.read.parquet(path))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which."""
    return contamination.decontaminate(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return similar.group_similar(read(spark, data_dir, "documents")).withColumnRenamed("n_runs", "n_shingles")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents, learnt from nine tenths of them."""
    docs, held_out = read(spark, data_dir, "documents"), in_fold(F.col("doc_id"), SCORING_FOLDS)
    return scoring.score(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack_documents(read(spark, data_dir, "documents"), vocabulary_path("word_bpe_49k.json"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings whitened: their first 32 uncorrelated components of variance one."""
    return whitening.whitened_components(read(spark, data_dir, "embeddings"))


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that stand earlier in the corpus: how much went and a digest of the rest."""
    return repeats.cut_repeats(read(spark, data_dir, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Repair the roles of all conversations and sum up each: its faults, the edits and a digest of what it says now.

    ``conversations`` (conv_id) lists those to report, as one may have lost all its turns.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    costs = {"K": 0, "D": repair.DELETE, "R": repair.REROLE, "I": repair.INSERT}

    def sum_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, told, audit, text, turn, initial = None, None, [], None, None, None
        row = lambda: [conv, *(told[c] for c in counts), "".join(audit), text.hexdigest()]
        for batch in batches:
            done = []
            for r in batch.itertuples(index=False):
                if told is None or r.conv_id != conv:
                    if told:
                        done.append(row())
                    conv, told, audit, text, turn, initial = r.conv_id, dict.fromkeys(counts, 0), [], hashlib.sha256(), None, None
                    opening = ""
                audit.append(r.edit)
                told["cost"] += costs[r.edit] + (repair.TRUNCATED if r.fault == "truncated" and r.edit != "D" else 0)
                if r.fault:
                    told[r.fault] += 1
                if r.edit != "I":
                    told["illegal"] += initial is not None and initial + r.role[:1] not in ("su", "ua", "au")
                    initial = r.role[:1]
                    if r.turn == r.turn:  # not null
                        told["gaps"] += max(0, int(r.turn - turn) - 1) if turn is not None else 0
                        turn = r.turn
                if r.edit != "D":
                    text.update(f"{opening}{r.new_role}:{r.text}".encode())
                    opening = "\n"
            yield pd.DataFrame(done, columns=columns)
        if told:
            yield pd.DataFrame([row()], columns=columns)

    columns = ["conv_id", *counts, "audit", "repaired_sha256"]
    schema = ", ".join(["conv_id long", *(f"{c} long" for c in counts), "audit string", "repaired_sha256 string"])
    repaired = repair.repair(turns).repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    summed = repaired.select("conv_id", "edit", "new_role", "turn", "role", "text", "fault").mapInPandas(sum_up, schema)
    empty = {**dict.fromkeys(counts, 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return conversations.select("conv_id").distinct().join(summed, "conv_id", "left").na.fill(empty)
