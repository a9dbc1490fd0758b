"""Removal of repeated passages against a search through all windows."""

import random
import re

import numpy as np
import pytest

from clvforge.llm import repeats

from .samples import documents, odd_texts, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(rows):
    """(n_words, kept text) of each (doc_id, text), ids unique."""
    first, told = {}, {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - repeats.WINDOW + 1):
            window = tuple(words[k : k + repeats.WINDOW])
            if first.setdefault(window, (doc_id, k)) != (doc_id, k):
                gone[k : k + repeats.WINDOW] = [True] * repeats.WINDOW
        told[doc_id] = (len(words), gone.count(True), " ".join(w for w, g in zip(words, gone) if not g))
    return told


def spliced_texts():
    """Texts made up of shared passages of 15 to 60 words at random offsets, with filling of their own."""
    rng = random.Random(11)
    passages = [sentence(rng, n) for n in (15, 19, 20, 21, 33, 60)]
    texts = [" ".join(part for _ in range(rng.randint(1, 5)) for part in (sentence(rng, rng.randint(0, 30)), rng.choice(passages))) for _ in range(60)]
    return texts + ["a b " * 40, "a b " * 15, "  " + passages[4] + "\n", None, ""]


@pytest.mark.parametrize("texts", [odd_texts(), spliced_texts()])
@pytest.mark.parametrize("block_chars", [repeats.BLOCK_CHARS, 500])
def test_cut_words_match_a_search_through_all_windows(spark, monkeypatch, texts, block_chars):
    monkeypatch.setattr(repeats, "BLOCK_CHARS", block_chars)
    rows = list(enumerate(texts))
    random.Random(2).shuffle(rows)
    rows.append((None, texts[6]))
    given = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.cut_repeats(given).collect()}
    assert got == by_hand(rows)


def test_any_two_places_share_an_aligned_anchor():
    cover = set(repeats.COVER)
    for i in range(repeats.PERIOD):
        for j in range(repeats.PERIOD):
            assert any((i + d) % repeats.PERIOD in cover and (j + d) % repeats.PERIOD in cover for d in range(repeats.PERIOD))


def test_run_hashes_tell_runs_apart():
    words, bounds = repeats.word_hashes(["x y x y x", "", "  yx y\tx", "é " * 3])
    assert np.diff(bounds).tolist() == [5, 0, 3, 3]
    for length in (1, 3, 4, 7, 12):
        runs = [tuple(words[k : k + length]) for k in range(len(words) - length + 1)]
        hashes = repeats.run_hashes(words, length).tolist()
        assert len(hashes) == len(runs)
        assert [hashes.index(h) for h in hashes] == [runs.index(r) for r in runs]


def test_repeated_rows_extra_columns_and_no_rows(spark):
    text = sentence(random.Random(5), 40)
    rows = [(1, text, 7), (1, text, 7), (2, text, 8)]
    got = repeats.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string, kept int"))
    assert sorted(r[:3] for r in got.collect()) == [(1, 40, 0), (1, 40, 0), (2, 40, 40)]
    assert repeats.cut_repeats(documents(spark, [])).count() == 0
