"""Token ids in compact binary blocks, written in document order and read back.

The file is a folder of Parquet parts whose rows are blocks of documents.  A
block lists the token ids it uses from most to least frequent and stores each
token as its rank in that list, in one to four bytes.  The byte lengths stand
apart, four to a control byte, so a reader finds all positions by table lookup
and never walks the data byte by byte.  Ranks belong to a block, so the corpus
is read and tokenized once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import slices
from .tokens import ID_BYTES, encoder, share_vocabulary

BLOCK_TOKENS = 1 << 20
BLOCK_SCHEMA = (
    "part int, tokens_before long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "ids_by_rank binary, control binary, data binary"
)

# For each control byte: which of the 4 x 4 bytes of four little-endian integers are stored.
STORED = np.array([[byte <= (control >> 2 * k & 3) for k in range(4) for byte in range(4)] for control in range(256)])


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Encode ids as (ids by rank, control bytes, data bytes)."""
    used, where, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(used), "<u4")
    rank[order] = np.arange(len(used))
    ranks = np.zeros(-(-len(ids) // 4) * 4, "<u4")
    ranks[: len(ids)] = rank[where]
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    control = (extra.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1).astype(np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 16)[STORED[control]]
    return used[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack(ids_by_rank: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ids that ``pack`` was given."""
    stored = STORED[np.frombuffer(control, np.uint8)]
    ranks = np.zeros(stored.shape, np.uint8)
    ranks[stored] = np.frombuffer(data, np.uint8)
    return np.frombuffer(ids_by_rank, "<u4")[ranks.reshape(-1).view("<u4")[:n]]


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Tokenize ``docs`` (doc_id, text) and write them to ``path`` in ascending doc_id order.

    Null text counts as empty; every document ends with ``end_id``.  Rows with
    a null doc_id come first.  Fails if the path exists.
    """
    vocabulary = share_vocabulary(docs.sparkSession, tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, encode, before = TaskContext.get().partitionId(), encoder(vocabulary.value).encode, 0
        doc_ids, texts, size = [], [], 0

        def block() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(texts), "<u4")
            row = [part, before, len(ids), doc_ids, [len(t) // ID_BYTES for t in texts], *pack(ids)]
            return pd.DataFrame({c.split()[0]: [v] for c, v in zip(BLOCK_SCHEMA.split(", "), row)})

        for some in slices(batches):
            for doc_id, ids in zip(some["doc_id"], encode(some["text"].fillna("").tolist())):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append(ids + end)
                size += len(texts[-1]) // ID_BYTES
                if size >= BLOCK_TOKENS:
                    yield block()
                    before, doc_ids, texts, size = before + size, [], [], 0
        if texts:
            yield block()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(blocks, BLOCK_SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per document of a token file: doc_id, start, n_tokens, ids_crc32 and, if asked for, ids.

    ``start`` counts the tokens of all documents before it, and the checksum
    runs over the ids as little-endian unsigned 32-bit integers.
    """
    stored = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # one total per written part, not per block or document
    sizes = {r["part"]: r["n"] for r in stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()}
    starts = dict(zip(sorted(sizes), np.cumsum([0, *(sizes[p] for p in sorted(sizes))]).tolist()))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = unpack(row.ids_by_rank, row.control, row.data, row.n_tokens)
                lengths = np.asarray(row.lengths, np.int64)
                edges = np.concatenate([[0], np.cumsum(lengths)])
                own = [ids[a:b] for a, b in zip(edges[:-1], edges[1:])]
                out = {
                    "doc_id": pd.array([None if pd.isna(d) else int(d) for d in row.doc_ids], "Int64"),
                    "start": starts[row.part] + row.tokens_before + edges[:-1],
                    "n_tokens": lengths,
                    "ids_crc32": [zlib.crc32(x.tobytes()) for x in own],
                }
                yield pd.DataFrame(out | ({"ids": own} if with_ids else {}))

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    return stored.mapInPandas(documents, schema)
