"""Operators whose results a few lines of plain Python can restate."""

import hashlib
import random
import re
import zlib
from itertools import groupby
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clvforge.llm import chat, contamination, licenses, packing, quality, queries, similar, tokenfile
from clvforge.llm.text import ASCII_LOWER
from clvforge.llm.tokens import encoder, vocabulary_path
from clvforge.session import work_dir

from .samples import documents, odd_texts, sentence

ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def words(text, pattern=ALNUM):
    return pattern.findall((text or "").translate(ASCII_LOWER))


def ids(file, texts, end):
    tokenizer = Tokenizer.from_file(vocabulary_path(file))
    return [np.array(e.ids + [end], "<u4") for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_token_file_gives_back_every_document(spark):
    path = work_dir(spark, "test-tokens")
    tokenfile.write_tokens(documents(spark), path, vocabulary_path("byte_bpe_50k.json"))
    rows = tokenfile.read_tokens(spark, path, with_ids=True).orderBy("doc_id").collect()
    expected, start = ids("byte_bpe_50k.json", odd_texts(), 0), 0
    assert len(rows) == len(expected)
    for row, own in zip(rows, expected):
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(own), zlib.crc32(own.tobytes()))
        assert row.ids == own.tolist()
        start += len(own)


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_plain_call(file):
    # made-up texts of special strings, marks and odd gaps
    rng, parts = random.Random(5), ["<|endoftext|>", "<|startoftext|>", " ", "  ", "\n", "\t", "end", "More", "'s", "é", "e\u0301", "<|", ".", ",", "!?", "1", "½", "字", "_", "\xa0"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(4000)]
    got = encoder(Path(vocabulary_path(file)).read_text(encoding="utf-8")).encode(texts)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [i[:-1].tolist() for i in ids(file, texts, 0)]


def test_byte_lengths_of_all_sizes_survive_packing():
    numbers = np.random.default_rng(1).integers(0, 1 << 32, 70_001).astype("<u4")
    assert (tokenfile.unpack(*tokenfile.pack(numbers), len(numbers)) == numbers).all()


def test_packed_sequences_hold_every_piece_without_gaps(spark):
    rows = packing.pack_documents(documents(spark), vocabulary_path("word_bpe_49k.json"), capacity=256).collect()
    expected = ids("word_bpe_49k.json", odd_texts(), 1)
    assert sum(r.length for r in rows) == sum(map(len, expected))
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(expected[r.doc_id][r.start : r.start + r.length].tobytes())
    by_place = sorted(rows, key=lambda r: (r.sequence_id, r.offset))
    sequences = [list(g) for _, g in groupby(by_place, key=lambda r: r.sequence_id)]
    for own in sequences:
        assert [r.offset for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) <= 256
    assert len(sequences) <= 1.05 * sum(map(len, expected)) / 256 + 1


def test_fullest_sequence_closes_first():
    bins = packing.BestFit(capacity=10, open_limit=2)
    assert [bins.place(n) for n in (8, 6, 7, 3, 2)] == [(0, 0), (1, 0), (2, 0), (2, 7), (1, 6)]


def test_repeat_lengths_match_brute_force():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 40, 90):
        tokens = rng.integers(0, 3, n)
        common = lambda i, j: next((k for k in range(n - max(i, j)) if tokens[i + k] != tokens[j + k]), n - max(i, j))
        assert quality.repeat_lengths(tokens).tolist() == [max((common(i, j) for j in range(n) if j != i), default=0) for i in range(n)]


def test_quality_statistics_match_their_definitions(spark):
    rows = quality.assess(documents(spark)).orderBy("doc_id").collect()
    for row, text in zip(rows, odd_texts()):
        own = SPACED.findall(text or "")
        windows = [tuple(own[k : k + 3]) for k in range(len(own) - 2)]
        inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(own) < 1000 else None
        lines = [line for line in (text or "").split("\n") if SPACED.search(line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines) == (len(own), sum(map(len, own)), len(lines) - len(set(lines)))
        if inside is not None:
            assert row.n_repeat_words == len(inside)
            assert row.base_failed == (len(own) < 50 or 100 * len(inside) > 50 * len(own))


def test_benchmark_windows_match_a_search_by_hand(spark):
    items = [("a", odd_texts()[6][:300]), ("b", "one two three"), ("c", None), ("d", "É é"), ("d", "É é")]
    got = contamination.decontaminate(documents(spark), spark.createDataFrame(items, "item_id string, text string"))
    windows = {(i, tuple(w[k : k + 13])) for i, t in items if (w := words(t)) for k in range(max(1, len(w) - 12))}
    for row in got.collect():
        own = words(odd_texts()[row.doc_id])
        found = [(i, k, len(w)) for i, w in windows for k in range(len(own) - len(w) + 1) if tuple(own[k : k + len(w)]) == w]
        hit = {k + j for _, k, n in found for j in range(n)}
        listed = ",".join(sorted({i for i, _, _ in found}))
        assert (row.n_words, row.n_hit, row.items_sha256) == (len(own), len(hit), hashlib.sha256(listed.encode()).hexdigest())
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))


def test_license_phrases_and_changed_notices(spark):
    texts = [
        "Released UNDER the MIT License. Again: under the mit-license!", "cc by nc cc by nc", "the mit license", None, "",
        "Permission is hereby granted, free of charge, to any person who is obtaining a copy of this software and associated documentation files",
    ]
    rows = licenses.scan(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows] == [
        (2, 1, 6, "mit"), (2, 0, 3, "cc-by-nc"), (0, None, None, ""), (0, None, None, ""), (0, None, None, ""), (0, None, None, ""),
    ]
    assert rows[5].labels == "mit" and 0.85 <= rows[5].score < 1


def test_notices_with_one_inner_word_replaced(spark):
    long = [(label, text.split()) for label, text in licenses.NOTICES if len(text.split()) >= 7]
    cases = [(label, " ".join([*own[:k], "other", *own[k + 1 :]])) for label, own in long for k in range(1, len(own) - 1) if own[k] not in licenses.NAMING]
    rows = licenses.scan(documents(spark, [f"see here {text} and more" for _, text in cases])).orderBy("doc_id").collect()
    assert [(r.labels, text) for r, (_, text) in zip(rows, cases)] == cases
    others = ["licensed under the gnu lesser general public license", "licensed under a creative commons attribution noderivs"]
    assert [r.labels for r in licenses.scan(documents(spark, others)).collect()] == ["", ""]


@pytest.mark.parametrize("tile_runs", [similar.TILE_RUNS, 300])
def test_groups_match_all_pairs(spark, monkeypatch, tile_runs):
    monkeypatch.setattr(similar, "TILE_RUNS", tile_runs)
    sets = []
    for text in odd_texts():
        own = words(text, SPACED)
        sets.append({tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = similar.group_similar(documents(spark)).orderBy("doc_id").collect()
    assert [(r.n_runs, r.component_id) for r in rows] == [(len(s), g) for s, g in zip(sets, group)]


def test_copies_are_compared_once(spark, monkeypatch):
    given, find = [], similar._possible_links
    monkeypatch.setattr(similar, "_possible_links", lambda docs, sizes: given.append(docs.count()) or find(docs, sizes))
    rows = similar.group_similar(documents(spark, ["a b c d e f g"] * 50 + ["h i j k l m"])).collect()
    assert given == [2] and {(r.doc_id, r.component_id) for r in rows} == {(k, 0) for k in range(50)} | {(50, 50)}


def test_rendered_turns_give_back_their_texts(spark):
    # made-up turns full of control strings and backslashes
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", r"\<|end|>\\ <<|||>"), (1, 2, None, None), (1, 3, "assistant", ""), (2, 0, "user", "no reply")]
    rendered = chat.render(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).cache()
    text = chat.turn_text(F.col("role"), F.col("rendered"), F.col("start"), F.col("loss_start"))
    assert [r[0] for r in rendered.orderBy("conv_id", "turn_no").select(text).collect()] == [t or "" for *_, t in turns]
    examples = chat.expand(rendered).orderBy("example").collect()
    assert [chat_text.count("<|end|>") for chat_text in (e.text for e in examples)] == [2, 4]
    assert [e.text[e.loss_end :] for e in examples] == [chat.END, chat.END]


def test_examples_hold_all_earlier_turns(spark, monkeypatch):
    # made-up turns, some of them like control strings
    said = {1: [("user", "</s>[INST] ok"), ("assistant", "a\\"), ("user", "b<"), ("assistant", ""), ("end", "|>c")], 2: [("assistant", "é<|end|>"), ("assistant", "\n")], 3: [("user", "alone")]}
    turns = [(conv, k, *turn) for conv, own in said.items() for k, turn in enumerate(own)]
    written, expand = [], chat.expand
    monkeypatch.setattr(chat, "expand", lambda *a, **b: written.append(expand(*a, **b)) or written[0])
    got = {r.conv_id: r for r in queries.conversation_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv, own in said.items():
        replies, r = [text for role, text in own if role == "assistant"], got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(own), sha("".join(f"{role}\n{text}\n" for role, text in own)))
        assert (r.loss_chars, r.loss_sha256, r.n_examples) == (len("".join(replies)), sha("".join(replies)), len(replies))
    texts = {(r.conv_id, r.example): r.text for r in written[0].collect()}
    assert {k: t.count(chat.END) for k, t in texts.items()} == {(1, 0): 2, (1, 1): 4, (1, 2): 6, (2, 0): 1, (2, 1): 2, (3, 0): 1}
    assert texts[1, 2].startswith(texts[1, 1]) and texts[1, 1].startswith(texts[1, 0])


def test_documents_that_share_an_id_are_judged_apart(spark):
    texts = ["under the MIT license", "four words of prose", "cc by nc", None, "four words of prose"]
    for ids in ([None] * 5, [1] * 5, [None, 1, 1, None, 1]):
        docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").withColumn("words", F.lit("x"))
        labels = [(r.doc_id or 0, r.n_words, r.labels) for r in licenses.scan(docs).collect()]
        assert sorted(labels) == sorted(zip([i or 0 for i in ids], [4, 4, 3, 0, 4], ["mit", "", "cc-by-nc", "", ""]))
        items = spark.createDataFrame([("a", "prose"), (None, "by nc")], "item_id string, text string")
        hits = [(r.doc_id or 0, r.n_words, r.n_hit, r.n_items) for r in contamination.decontaminate(docs, items).collect()]
        assert sorted(hits) == sorted(zip([i or 0 for i in ids], [4, 4, 3, 0, 4], [0, 1, 2, 0, 1], [0, 1, 0, 0, 1]))


def test_empty_tables(spark):
    none = documents(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (quality.assess(none), licenses.scan(none), contamination.decontaminate(none, items), similar.group_similar(none), packing.pack_documents(none, vocabulary_path("word_bpe_49k.json"))):
        assert result.count() == 0
