"""Differences between two loads against a count of all rows."""

import random
from collections import Counter

import pytest

from clvforge.operators import differences


@pytest.mark.parametrize("parts", [1, differences.PARTS])
def test_differences_match_a_count_of_all_rows(spark, monkeypatch, parts):
    monkeypatch.setattr(differences, "PARTS", parts)
    rng = random.Random(1)
    row = lambda k: (k, rng.choice(["a", "A", "é", "é", " a", None]), rng.choice(["a", None]))
    old = [row(rng.randrange(60)) for _ in range(200)]
    new = rng.sample(old, 190) + [row(rng.randrange(50, 80)) for _ in range(15)]
    schema = "k long, v string, w string"
    got = differences.load_differences(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), "k").collect()
    before, after, old_keys, new_keys = Counter(old), Counter(new), {r[0] for r in old}, {r[0] for r in new}
    change = lambda k: "added" if k not in old_keys else "removed" if k not in new_keys else "changed"
    expected = {r: (before[r], after[r], change(r[0])) for r in before | after if before[r] != after[r]}
    assert len(got) == len(expected) and {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected


def test_equal_loads_and_no_rows(spark):
    table = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "k long, v string")
    assert differences.load_differences(table, table.orderBy("v"), "k").count() == 0
    assert differences.load_differences(table.limit(0), table.limit(0), "k").count() == 0
