"""Record linkage, groups, filling over partitions and the search for double-counted purchases."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clvforge.operators import filling
from clvforge.plans import overlap

SYLLABLES = "ba den fi gor hu jas kel mo nur pi quo rin sta tev wu zam".split()
SCHEMA = "registration_id string, full_name string, acquisition_channel string, state string, registration_date date"


def made_up_people(n):
    """Invented people, every tenth of whom registers again with a slip in the name or the state left out."""
    rng = random.Random(n)
    word = lambda: "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3))).title()
    rows, second = [], {}
    for k in range(n):
        name, channel, state = f"{word()} {word()}", rng.choice(["EMAIL", "DIRECT", "SOCIAL", None]), rng.choice(["CA", "TX", "NY", "FL", "WA"])
        day = dt.date(2020, 1, 1) + dt.timedelta(rng.randrange(1500))
        rows.append((f"{k:05}", name, channel, state, day))
        if k % 10 == 0:
            slip = rng.randrange(1, len(name) - 1)
            other = rng.choice([name[:slip] + name[slip + 1 :], " ".join(reversed(name.split())), name])
            rows.append((f"{k:05}x", other, channel, state if other != name else None, day + dt.timedelta(rng.randrange(20))))
            second[f"{k:05}x"] = f"{k:05}"
    return rows, second


def test_last_known_value_passes_over_partitions(spark):
    rng = random.Random(1)
    # nearly all rows are in one group, and values are rare
    rows = [(rng.choice(["A"] * 9 + ["B", None]), k, rng.randrange(1000) if rng.random() < 0.02 else None) for k in range(4000)]
    rng.shuffle(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table = spark.createDataFrame(rows, "kind string, k long, value long").repartition(6)
        got = {r.k: r.known for r in filling.with_last_known(table, "kind", ["k"], {"known": F.col("value")}).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    last, expected = {}, {}
    for kind, k, value in sorted(rows, key=lambda r: r[1]):
        last[kind] = value if value is not None else last.get(kind)
        expected[k] = last[kind]
    assert got == expected


def test_matches_equal_all_pairs_and_a_busy_customer_is_split(spark):
    rng = random.Random(2)
    day = lambda: dt.date(2024, 1, 1) + dt.timedelta(rng.randrange(40))
    money = lambda: Decimal(rng.randrange(-300, 3000)) / 100
    row = lambda k: (k, rng.choice([1, 1, 1, 2, None]), rng.choice([day(), day(), None]), rng.choice([money()] * 9 + [None]))
    log, feed = [row(k) for k in range(900)], [row(k) for k in range(200)]
    schema = "transaction_id long, customer_id long, transaction_date date, gross_amount decimal(18,2)"
    expected = {}
    for f, customer, date, amount in feed:
        near = [(abs((date - d).days), abs(amount - a), t, amount - a) for t, c, d, a in log if None not in (customer, date, amount, d, a) and c == customer and abs((date - d).days) <= 2 and abs(amount - a) < Decimal("0.50")]
        if near:
            apart, _, t, difference = min(near)
            expected[f] = (t, customer, apart, difference, len(near))
    result = overlap.double_counted_purchases(spark.createDataFrame(log, schema), spark.createDataFrame(feed, schema), 2, Decimal("0.50"))
    assert {r[0]: tuple(r)[1:] for r in result.collect()} == expected and len(expected) > 20
