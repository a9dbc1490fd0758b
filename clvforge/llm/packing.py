"""Documents packed into training sequences of a fixed token budget by best fit.

Tokenizing gives one short row per piece of a document; only these rows are
dealt out for packing, in shares of a bounded size.  Within a share pieces come
from long to short and each goes to the open sequence it fills best.  Open
sequences stand in a bitset keyed by free space.  Their number is fixed: when a
new one is needed beyond it, the fullest closes.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .text import slices
from .tokens import ID_BYTES, encoder, share_vocabulary

SEQUENCE_TOKENS = 4096
OPEN_SEQUENCES = 1 << 16
SHARE_PIECES = 1 << 18  # pieces packed by one task


class BestFit:
    """Places pieces one at a time; never holds more than ``open_limit`` unfinished sequences."""

    def __init__(self, capacity: int, open_limit: int):
        self.capacity, self.open_limit = capacity, open_limit
        self._free = 0  # bit f is set while a sequence with f free tokens is open
        self._open: dict[int, list[int]] = defaultdict(list)
        self._count, self._next = 0, 0

    def _take(self, free: int) -> int:
        sequence = self._open[free].pop()
        if not self._open[free]:
            self._free &= ~(1 << free)
        self._count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The (sequence, offset) of a piece of at most ``capacity`` tokens."""
        fitting = self._free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self._count >= self.open_limit:
                self._take((self._free & -self._free).bit_length() - 1)
            free, sequence = self.capacity, self._next
            self._next += 1
        if left := free - length:
            self._open[left].append(sequence)
            self._free |= 1 << left
            self._count += 1
        return sequence, self.capacity - free


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut each document's ids, with ``end_id`` after them, into pieces of at most ``capacity`` tokens."""
    vocabulary = share_vocabulary(docs.sparkSession, tokenizer_path)
    end, step = end_id.to_bytes(ID_BYTES, "little"), capacity * ID_BYTES

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(vocabulary.value).encode
        for some in slices(batches):
            rows = []
            for doc_id, ids in zip(some["doc_id"].tolist(), encode(some["text"].fillna("").tolist())):
                ids += end
                for k, a in enumerate(range(0, len(ids), step)):
                    piece = ids[a : a + step]
                    rows.append((doc_id, k, k * capacity, len(piece) // ID_BYTES, zlib.crc32(piece)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, open_limit: int = OPEN_SEQUENCES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity`` tokens."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins, first = BestFit(capacity, open_limit), TaskContext.get().partitionId() << 32
        for batch in batches:
            placed = [bins.place(n) for n in batch["length"].tolist()]
            yield batch.assign(sequence_id=[first + s for s, _ in placed], offset=[o for _, o in placed])

    shares = -(-max(1, pieces.count()) // SHARE_PIECES)
    dealt = pieces.repartition(shares, F.xxhash64("doc_id", "piece")).sortWithinPartitions(F.desc("length"), "doc_id", "piece")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.mapInPandas(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of each document with its place in a packed sequence.

    Null text counts as empty and takes one token.  Pieces are written to the
    shared work folder first, so that no text is tokenized twice.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "pieces")
    token_pieces(docs, tokenizer_path, end_id, capacity).write.parquet(path)
    return pack_pieces(spark.read.parquet(path), capacity)
