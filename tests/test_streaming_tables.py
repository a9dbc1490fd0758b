"""Buying spells and margins: the same tables for any split of the input and after restarts."""

import datetime as dt
import random
from decimal import Decimal

import duckdb
import pytest

from clvforge import jobs
from clvforge.session import work_dir
from clvforge.sources import schemas
from clvforge.streaming import margin, spells, versions

DAY = dt.date(2024, 1, 1)


def purchases(rng, n):
    """Made-up purchases in the order of loading, dated at random, some of them sent twice."""
    rows = []
    for k in range(n):
        row = (k, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([DAY + dt.timedelta(rng.randrange(900))] * 9 + [None]), rng.choice([Decimal(rng.randrange(-500, 5000)) / 100, None]), "A", dt.datetime(2024, 1, 1) + dt.timedelta(hours=k))
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


@pytest.mark.parametrize("parts", [1, 4, 23])
def test_spells_do_not_depend_on_batches(spark, monkeypatch, parts):
    monkeypatch.setattr(versions, "COMPACT_EVERY", 5)
    rows, root = sorted(set(purchases(random.Random(3), 120)), key=lambda r: r[0]), work_dir(spark, "test-spells")
    random.Random(4).shuffle(rows)
    update = spells.SpellUpdate(f"{root}/out", gap_days=10)
    for k in range(parts):
        batch = spark.createDataFrame(rows[k::parts], schemas.PURCHASES)
        update(batch, k)
        if k % 3 == 1:
            update(batch, k)  # as after a stop before the batch was noted as done
    expected = []
    for customer in (1, 2, 3):
        own = sorted((r[2], r[3] or 0) for r in rows if r[1] == customer and r[2])
        runs = [[own[0]]]
        for one in own[1:]:
            if (one[0] - runs[-1][-1][0]).days > 10:
                runs.append([])
            runs[-1].append(one)
        expected += [(customer, run[0][0], run[-1][0], len(run), sum(a for _, a in run)) for run in runs]
    assert sorted(map(tuple, spells.current_spells(spark, f"{root}/out").collect())) == expected


def test_spells_of_the_sample(spark, sf001):
    got = jobs.streaming_buying_spells(spark, sf001)
    expected = duckdb.sql(f"""
        WITH kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at) AS rn FROM read_parquet('{sf001}/purchases.parquet')) p
                      WHERE rn = 1 AND customer_id IS NOT NULL AND transaction_date IS NOT NULL),
        marked AS (SELECT *, coalesce(transaction_date - lag(transaction_date) OVER w > 30, true) AS opens FROM kept WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_date)),
        numbered AS (SELECT *, sum(opens::int) OVER (PARTITION BY customer_id ORDER BY transaction_date) AS spell FROM marked)
        SELECT customer_id, min(transaction_date), max(transaction_date), count(*), coalesce(sum(gross_amount), 0) FROM numbered GROUP BY customer_id, spell
    """).fetchall()
    assert sorted(map(tuple, got.collect())) == sorted(expected)


@pytest.mark.parametrize("costs_first", [True, False])
def test_margins_with_either_stream_ahead(spark, costs_first):
    rng, root = random.Random(9), work_dir(spark, "test-margin")
    bought = purchases(rng, 60)
    money = lambda: rng.choice([Decimal(rng.randrange(900)) / 100] * 5 + [None])
    posted = [(k, money(), money(), DAY + dt.timedelta(30 * month)) for month in range(4) for k in rng.sample(range(70), 25)]

    def arrive(name, schema, rows):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{root}/{name}")

    def run():
        margin.start_purchase_margin(spark, f"{root}/bought", f"{root}/posted", f"{root}/out", f"{root}/state").awaitTermination()

    streams = [("bought", schemas.PURCHASES, bought), ("posted", schemas.PURCHASE_COSTS, posted)]
    for name, schema, rows in streams:
        arrive(name, schema, rows[:0])
    for name, schema, rows in streams[::-1] if costs_first else streams:
        for part in (rows[: len(rows) // 2], rows[len(rows) // 2 :]):
            arrive(name, schema, part)
            run()  # each run goes on where the one before has stopped
    latest = {k: (p, f) for k, p, f, _ in posted}
    expected = {}
    for k, customer, day, amount, _, _ in bought:
        p, f = latest.get(k, (None, None))
        expected[k] = (customer, day, amount, p, f, None if None in (amount, p, f) else amount - p - f)
    got = margin.current_margins(spark, f"{root}/out").collect()
    assert len(got) == len(expected) and {r[0]: tuple(r)[1:] for r in got} == expected
    assert {r.transaction_id for r in margin.costs_without_purchase(spark, f"{root}/out").collect()} == set(latest) - set(expected)
    waited = margin.current_margins(spark, f"{root}/out", now=dt.datetime(2024, 1, 2), wait_days=0).collect()
    assert {r[0] for r in waited} == {k for k in expected if k in latest or k <= 24}
