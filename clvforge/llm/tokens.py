"""Tokenizing long columns of text with a vocabulary file of the ``tokenizers`` library.

Byte-level and word tokenizers never merge across white space, so a text's ids
are the ids of its space-separated pieces one after another.  Most pieces recur,
and each task keeps the ids of those it has met.  Only the vocabulary's special
strings may reach across; texts that hold one are encoded as a whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from .text import text_blocks

# Unicode white space, as the tokenizers' own patterns understand it.
_WS = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# A piece is a word with at most one space before it, or white space that no word takes.
_PIECE = re.compile(rf" ?[^{_WS}]+|[{_WS}]+(?![^{_WS}])|[{_WS}]+")
# In most texts every gap is one space or line end; these strings tell the others.
_OTHER_GAPS = ["  ", " \n", "\n ", "\n\n", "\0", *(c for c in map(chr, range(0x3001)) if re.match(f"[{_WS}]", c) and c not in " \n")]

CACHE_ENTRIES = 1_500_000  # pieces whose ids a Python worker remembers before it starts afresh
ID_BYTES = 4
MARKS = ".,;:!?"  # a token of their own behind a letter or digit at the end of a piece


def share_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Read a tokenizer file on the driver and send it to the executors, which may not see the path."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def vocabulary_path(file: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def _pieces(text: str) -> list[str]:
    """Cut a text where its tokens can't reach across; joined, the pieces give the text."""
    if any(map(text.__contains__, _OTHER_GAPS)):
        return _PIECE.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


class Encoder:
    """Turns texts into packed little-endian unsigned 32-bit ids."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> None:
        for at in range(0, len(pieces), 4096):
            part = pieces[at : at + 4096]
            # one call for all pieces; word_ids tells which piece a token belongs to
            got = self._tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(got.ids, "<u4").tobytes()
            ends = np.searchsorted(np.array(got.word_ids, np.int64), np.arange(len(part)), side="right") * ID_BYTES
            start = 0
            for piece, end in zip(part, ends.tolist()):
                self._known[piece] = ids[start:end]
                start = end

    def _learn_all(self, pieces: set[str]) -> None:
        """Learn new pieces; one that is a known word and a mark needs no tokenizing."""
        marked = [p for p in pieces if p[-1:] in MARKS and p[-2:-1].isalnum()]
        plain = pieces.difference(marked)
        plain.update(p[:-1] for p in marked)
        plain.update(MARKS)
        self._learn(list(filterfalse(self._known.__contains__, plain)))
        self._known.update((p, self._known[p[:-1]] + self._known[p[-1]]) for p in marked)

    def encode(self, texts: list[str]) -> list[bytes]:
        out: list[bytes] = []
        for start, end in text_blocks(texts):
            whole = {k: t for k, t in enumerate(texts[start:end]) if any(map(t.__contains__, self._special))}
            pieces = [[] if k in whole else _pieces(t) for k, t in enumerate(texts[start:end])]
            if len(self._known) > CACHE_ENTRIES:
                self._known.clear()
            self._learn_all(set(filterfalse(self._known.__contains__, chain.from_iterable(pieces))))
            found = [b"".join(map(self._known.__getitem__, own)) for own in pieces]
            for k, text in whole.items():
                found[k] = np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            out += found
        return out


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    """One encoder per worker process and vocabulary, with what it has learnt."""
    return Encoder(vocabulary)
