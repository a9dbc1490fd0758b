"""Language-model scores of documents from word n-grams of all training documents.

Every word of the training documents is known and every n-gram seen
``MIN_COUNT`` times counts, however large the corpus is.  No task and not the
driver holds the whole model:

1. The documents are stored in blocks, their words numbered within the block.
2. Each block lists its distinct n-grams, with their number of uses in training
   documents.  They are dealt to segments by their context, so a segment has all
   successors of a context and adds up the counts.  It answers every block for
   the n-grams that it listed.  Each order has a job of its own, whose shuffle
   files go before the next one starts.
3. The documents of each block are scored from the answers.

Probabilities are interpolated with those of the next shorter context, each
context giving way in proportion to its number of different successors.  Words
are told apart by 64-bit hashes.  Beside the score stands a plain
word-frequency score.
"""

from __future__ import annotations

import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shuffles_dropped, work_dir
from .similar import _ODD, _mix
from .text import ASCII_LOWER, SPACED_WORD

ORDER = 3  # words of the longest n-gram
MIN_COUNT = 2  # n-grams of several words seen less often are left to backing off
BLOCK_WORDS = 1 << 20
MIN_SEGMENTS = 64  # into which the n-grams of one order are dealt; more for many blocks
WORD_BITS = np.uint64(28)  # of an n-gram's key; the others tell its context, beside the segment

START, END = 0, 1  # numbers of the marks around a text
MARKS = ["\n", " "]  # what stands for them among the words, as no word has white space


def words_of(text: str) -> list[str]:
    return SPACED_WORD.findall(text.translate(ASCII_LOWER))


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0 in compressed form: as many bytes each as the largest takes, first the low bytes of all."""
    width = max(1, -(-int(np.max(numbers, initial=0)).bit_length() // 8))
    octets = np.ascontiguousarray(numbers, np.int64).view(np.uint8).reshape(-1, 8)
    return bytes([width]) + zlib.compress(octets[:, :width].T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    octets = np.frombuffer(zlib.decompress(data[1:]), np.uint8).reshape(data[0], -1).T
    return np.pad(octets, ((0, 0), (0, 8 - data[0]))).reshape(-1).view(np.int64)


def _store_blocks(docs: DataFrame, training: Column, path: str) -> None:
    """Write ``docs`` in rows of about ``BLOCK_WORDS`` words: the hashes of the distinct words and the texts as their numbers."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = (TaskContext.get().partitionId() << 32) + np.arange(1 << 20)

        def fresh() -> tuple:
            numbers = defaultdict(count().__next__)
            for mark in MARKS:
                numbers[mark]
            return numbers, array("i"), [], [], []

        def row(name: int) -> pd.DataFrame:
            words = pd.util.hash_array(np.array(list(numbers), object), categorize=False)
            texts = {"words": words.tobytes(), "symbols": packed(symbols)}
            texts |= {"doc_ids": np.array(ids, np.int64).tobytes(), "named": np.array(named, bool).tobytes(), "learnt": np.array(learnt, bool).tobytes()}
            return pd.DataFrame([{"block": name} | texts])

        done, (numbers, symbols, ids, named, learnt) = 0, fresh()
        for batch in batches:
            for doc_id, has_id, learn, text in zip(batch["doc_id"], batch["named"], batch["learnt"], batch["text"]):
                symbols.append(START)
                symbols.extend(map(numbers.__getitem__, words_of(text)))
                symbols.append(END)
                ids.append(doc_id), named.append(has_id), learnt.append(learn)
                if len(symbols) >= BLOCK_WORDS:
                    yield row(names[done])
                    done, (numbers, symbols, ids, named, learnt) = done + 1, fresh()
        if ids:
            yield row(names[done])

    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"), F.col("doc_id").isNotNull().alias("named"),
        F.coalesce(training, F.lit(False)).alias("learnt"), F.coalesce("text", F.lit("")).alias("text"),
    )
    schema = "block long, words binary, symbols binary, doc_ids binary, named binary, learnt binary"
    rows.mapInPandas(pack, schema).write.parquet(path)


class Block:
    """The texts of one stored block, and their n-grams in the order in which segments list them."""

    def __init__(self, words: bytes, symbols: bytes, segments: int):
        self.symbols, self.segments = unpacked(symbols), segments
        self.hashes = np.frombuffer(words, np.uint64)[self.symbols]
        starts = self.symbols == START
        self.text = np.cumsum(starts) - 1
        self.place = np.arange(len(starts)) - np.flatnonzero(starts)[self.text]

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The places of all n-grams' last words, which distinct n-gram ends there, and the keys and segments of these."""
        ends = np.flatnonzero(self.place >= max(1, order - 1))
        context, last = np.zeros(len(ends), np.uint64), self.hashes[ends]
        for back in range(order - 1, 0, -1):
            context = _mix(context * _ODD + self.hashes[ends - back])
        keys = context >> WORD_BITS << WORD_BITS | last >> np.uint64(64) - WORD_BITS if order > 1 else last
        keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
        segment = ((context if order > 1 else last)[first] % np.uint64(self.segments)).astype(np.uint16)
        listed = np.argsort(segment, kind="stable")
        place = np.empty(len(listed), np.int64)
        place[listed] = np.arange(len(listed))
        return ends, place[which], keys[listed], segment[listed]


def context_starts(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which of the listed n-grams are the first of their context; lists start at ``bounds``."""
    context = keys >> WORD_BITS
    starts = np.ones(len(keys), bool)
    starts[1:] = context[1:] != context[:-1]
    starts[bounds] = True
    return starts


def answers(order: int, keys: np.ndarray, n: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """What a segment says of the n-grams that blocks have listed, each block's from one of the ``bounds`` on.

    That is their count in training and, for n-grams of several words, two
    numbers for each context in a list: of its different successors and of all
    its uses.  The last result is how many different n-grams were seen.
    """
    found, where = np.unique(keys, return_inverse=True)
    seen = np.bincount(where, n, len(found)).astype(np.int64)
    if order == 1:
        return seen[where], seen[:0], seen[:0], np.count_nonzero(seen)
    seen[seen < MIN_COUNT] = 0
    first = np.flatnonzero(context_starts(found, np.array([0])))
    context = np.repeat(np.arange(len(first)), np.diff(first, append=len(found)))
    asked = context[where[context_starts(keys, bounds)]]
    return seen[where], np.add.reduceat(seen > 0, first, dtype=np.int64)[asked], np.add.reduceat(seen, first)[asked], np.count_nonzero(seen)


def score(docs: DataFrame, training: Column) -> DataFrame:
    """Score every document (doc_id, text) by a model of those for which ``training`` holds.

    A text is its words and one end token; null counts as empty.  Returns one
    row per row of ``docs``: doc_id, n_tokens, n_known (tokens met in training),
    train_tokens, base_score (log10 by word frequency, each count raised by 0.1)
    and score (log10 by the n-grams).
    """
    spark = docs.sparkSession
    blocks_path, answers_path = work_dir(spark, "text-blocks"), work_dir(spark, "ngram-answers")
    _store_blocks(docs, training, blocks_path)
    blocks = spark.read.parquet(blocks_path)
    segments = min(1 << 16, max(MIN_SEGMENTS, 1 << (blocks.count() // 2).bit_length()))

    def list_ngrams(order: int):
        def of_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    block = Block(row.words, row.symbols, segments)
                    ends, which, keys, segment = block.ngrams(order)
                    n = np.bincount(which, np.frombuffer(row.learnt, bool)[block.text[ends]], len(keys)).astype(np.int32)
                    own, first = np.unique(segment, return_index=True)
                    bounds = list(zip(first, [*first[1:], len(keys)]))
                    yield pd.DataFrame({"segment": own.astype(np.int32), "block": row.block, "keys": [keys[a:b].tobytes() for a, b in bounds], "n": [packed(n[a:b]) for a, b in bounds]})

        return of_blocks

    def answer(order: int):
        def for_segment(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            rows = pd.concat(list(batches), ignore_index=True)
            keys, n = np.frombuffer(b"".join(rows["keys"]), np.uint64), np.concatenate([unpacked(x) for x in rows["n"]])
            ends = np.cumsum(rows["keys"].map(len).to_numpy() // 8)
            bounds = np.concatenate([[0], ends[:-1]])
            told, successors, uses, kinds = answers(order, keys, n, bounds)
            of_context = np.cumsum(context_starts(keys, bounds))[ends[:-1] - 1] if order > 1 else np.zeros(len(ends) - 1, np.int64)
            split = lambda numbers, at: [packed(x) for x in np.split(numbers, at)]
            yield pd.DataFrame({
                "ngram": order, "segment": key[0], "block": rows["block"], "kinds": kinds, "seen": int(n.sum()),
                "told": split(told, ends[:-1]), "successors": split(successors, of_context), "uses": split(uses, of_context),
            })

        return for_segment

    schema = "ngram int, segment int, block long, kinds long, seen long, told binary, successors binary, uses binary"
    with shuffles_dropped(spark):
        for order in range(1, ORDER + 1):
            listed = blocks.select("block", "words", "symbols", "learnt").mapInPandas(list_ngrams(order), "segment int, block long, keys binary, n binary")
            listed.groupBy("segment").applyInPandas(answer(order), schema).write.mode("append").parquet(answers_path)
    told = spark.read.parquet(answers_path)
    singles = told.filter("ngram = 1").groupBy("segment").agg(F.max("kinds").alias("kinds"), F.max("seen").alias("seen"))
    kinds, train_tokens = singles.agg(F.coalesce(F.sum("kinds"), F.lit(0)), F.coalesce(F.sum("seen"), F.lit(0))).first()
    whole, unseen = train_tokens + 0.1 * (kinds + 1), max(kinds, 1)

    def rate(stored: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        row, told = stored.iloc[0], told.sort_values(["ngram", "segment"])
        block = Block(row["words"], row["symbols"], segments)
        for order in range(1, ORDER + 1):
            ends, which, keys, segment = block.ngrams(order)
            own = told[told["ngram"] == order]
            said, successors, uses = (np.concatenate([np.zeros(0, np.int64), *map(unpacked, own[c])]) for c in ("told", "successors", "uses"))
            if order == 1:
                tokens, n, p = ends, said[which], np.ones(len(block.symbols))
                p[ends] = (n + unseen / (kinds + 1)) / (train_tokens + unseen)
            else:
                context = np.cumsum(context_starts(keys, np.unique(segment, return_index=True)[1])) - 1
                whole_context = np.maximum(1, uses + successors)
                share = (said / whole_context[context]).astype(np.float32)
                give_way = np.where(uses > 0, successors / whole_context, 1.0).astype(np.float32)[context]
                p[ends] = share[which] + give_way[which] * p[ends]
        texts = block.text[tokens]
        return pd.DataFrame(
            {
                "doc_id": np.frombuffer(row["doc_ids"], np.int64),
                "named": np.frombuffer(row["named"], bool),
                "n_tokens": np.bincount(texts),
                "n_known": np.bincount(texts, n > 0).astype(np.int64),
                "base_score": np.bincount(texts, np.log10((n + 0.1) / whole)),
                "score": np.bincount(texts, np.log10(p[tokens])),
            }
        )

    schema = "doc_id long, named boolean, n_tokens long, n_known long, base_score double, score double"
    rated = blocks.groupBy("block").cogroup(told.select("block", "ngram", "segment", "told", "successors", "uses").groupBy("block")).applyInPandas(rate, schema)
    return rated.select(F.when(F.col("named"), F.col("doc_id")).alias("doc_id"), "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score")
