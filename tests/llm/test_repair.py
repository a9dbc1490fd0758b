"""Repaired conversations against a search through all edits."""

import hashlib
import random
import re
from itertools import product

import pytest

from clvforge.llm import queries, repair

COST = {"K": 0, "D": 3, "R": 2, "I": 2}


def cheapest(signs):
    """(cost, edits as text) by trying everything: every turn kept, deleted or given a role, and up to two inserted anywhere."""
    options = []
    for sign in signs:
        own = [("D", 3, "")]
        if sign != "-":
            more = int(sign.isupper())
            own += [("K", more, sign.lower()), ("R", 2 + more, "u"), ("R", 2 + more, "a")]
        options.append([(pre + e, cost + 2 * len(pre), roles + r) for pre, roles in (("", ""), ("I", "u"), ("I", "a")) for e, cost, r in own])
    found = []
    for steps in product(*options):
        for tail in ("", "u", "a", "ua"):
            roles = "".join(r for _, _, r in steps) + tail
            if re.fullmatch("(s?(ua)+)?", roles):
                found.append((sum(c for _, c, _ in steps) + 2 * len(tail), "".join(e for e, _, _ in steps) + "I" * len(tail)))
    return min(found)


def cost_of(signs, done):
    return sum(COST[c] for c in "".join(done) if c in COST) + sum(s.isupper() and "D" not in d for s, d in zip(signs, done))


def text_of(done):
    return re.sub("[ua]", "", "".join(done))


def test_edits_are_the_cheapest_and_then_the_least():
    rng = random.Random(3)
    cases = ["", "u", "a", "s", "x", "-", "uu", "aa", "us", "ss", "sU", "xx"] + ["".join(rng.choices("suaxSUAX-uaua", k=rng.randint(1, 4))) for _ in range(80)]
    for signs in cases:
        done = repair.edits(signs)
        assert (cost_of(signs, done), text_of(done)) == cheapest(signs), signs


def test_segments_give_the_edits_of_the_whole():
    import pandas as pd

    rng = random.Random(8)
    for _ in range(200):
        signs = "".join(rng.choices("suaxSUAX-uaua", k=rng.randint(3, 30)))
        cuts = sorted({0, len(signs), *rng.choices(range(len(signs)), k=3)})
        parts = [signs[a:b] for a, b in zip(cuts, cuts[1:])]
        table = pd.DataFrame({"conv_id": 1, "part": range(len(parts)), "moves": repair._moves(pd.Series(parts))})
        ends = repair._settle(table.sample(frac=1, random_state=1))
        joined = [e for p, s, e in zip(parts, ends["start"], ends["end"]) for e in repair.edits(p, s, e)]
        assert joined == repair.edits(signs)


# Made-up turns with every kind of fault.
TURNS = [
    (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 2, "user", " \t"), (1, 3, "user", "More?"), (1, 4, "assistant", "Cut of"),
    (2, None, "system", "Be kind."), (2, 0, "user", "A. \n"), (2, 1, "user", "B!"),
    (3, 0, None, None), (None, 5, "tool", "Done."), (4, 0, "assistant", "Alone."),
]


@pytest.mark.parametrize("partitions", ["1", "9"])
def test_every_turn_gets_its_edit(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        given = spark.createDataFrame([(*t, 1) for t in TURNS], "conv_id long, turn long, role string, text string, edit int")
        rows = repair.repair(given).orderBy("conv_id", "place", "step").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    told = lambda c: [(r.edit, r.fault, r.new_role, r.text) for r in rows if r.conv_id == c]
    assert told(1) == [
        ("K", None, "user", "Hi."), ("K", None, "assistant", "Hello."), ("D", "duplicate", None, "Hello."), ("D", "blank", None, " \t"),
        ("K", None, "user", "More?"), ("K", "truncated", "assistant", "Cut of"),
    ]
    assert told(2) == [("K", None, "system", "Be kind."), ("K", None, "user", "A. \n"), ("R", None, "assistant", "B!")]
    assert told(3) == [("D", "blank", None, "")]
    assert told(None) == [("D", None, None, "Done.")]
    assert told(4) == [("I", None, "user", ""), ("K", None, "assistant", "Alone.")]


def test_one_long_conversation_over_many_partitions(spark):
    rng = random.Random(6)
    turns = [(1, k, rng.choice(["user", "assistant", "user", "assistant", "system", "other"]), rng.choice(["", "Yes.", f"Number {k}.", f"Number {k}"])) for k in range(2000)]
    seen, signs = set(), ""
    for _, _, role, text in turns:
        sign = role[0] if role[0] in "sua" else "x"
        signs += "-" if not text or (role, text) in seen else sign if text.endswith(".") else sign.upper()
        seen.add((role, text))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = repair.repair(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).orderBy("place", "step").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len({r.place >> 33 for r in rows}) > 1
    assert "".join(r.edit for r in rows) == text_of(repair.edits(signs))


def test_no_turns(spark):
    assert repair.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_summary_of_each_conversation(spark):
    rows = [*TURNS, (1, 9, "user", "Gap?"), (1, 9, "user", "Gap?")]
    ids = spark.createDataFrame([(c,) for c in (1, 2, 3, 4, 5)], "conv_id long")
    turns = spark.createDataFrame([r for r in rows if r[0]], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: tuple(r[1:]) for r in queries.conversation_repairs(turns, ids).collect()}
    digest = lambda *parts: hashlib.sha256("\n".join(parts).encode()).hexdigest()
    kept = ["user:Hi.", "assistant:Hello.", "user:More?", "assistant:Cut of", "user:Gap?", "assistant:"]
    assert got == {
        1: (4, 1, 2, 1, 3, 12, "KKDDKKKDI", digest(*kept)),
        2: (0, 0, 0, 0, 1, 2, "KKR", digest("system:Be kind.", "user:A. \n", "assistant:B!")),
        3: (0, 1, 0, 0, 0, 3, "D", digest("")),
        4: (0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:Alone.")),
        5: (0, 0, 0, 0, 0, 0, "", digest("")),
    }
