"""The survival curve equals a brute-force product-limit computation."""

import datetime as dt

import duckdb
import pytest

from clvforge import jobs
from clvforge.functions.sqltext import CLEAN_CTES
from clvforge.plans import cadence, segments


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_survival_matches_brute_force(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    con = duckdb.connect()
    for t in ("buyers", "purchases"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    # (churned, duration in whole 30-day months) per known buyer with a dated purchase.
    pairs = con.execute(f"""
        WITH {CLEAN_CTES.strip()}
        SELECT date_diff('day', last_purchase, (SELECT max(transaction_date) FROM P)) > 246 AS churned,
               CASE WHEN date_diff('day', last_purchase, (SELECT max(transaction_date) FROM P)) > 246
                    THEN date_diff('day', first_purchase, last_purchase) // 30
                    ELSE date_diff('day', first_purchase, (SELECT max(transaction_date) FROM P)) // 30 END AS duration
        FROM PROFILE WHERE customer_id IS NOT NULL AND last_purchase IS NOT NULL
    """).fetchall()
    expected = []
    survival = 1.0
    for t in range(max(d for _, d in pairs) + 1):
        at_risk = sum(1 for _, d in pairs if d >= t)
        events = sum(1 for c, d in pairs if c and d == t)
        censored = sum(1 for c, d in pairs if not c and d == t)
        if at_risk:
            survival *= 1 - events / at_risk
        expected.append((t, at_risk, events, censored, survival))
    got = sorted(tuple(r) for r in jobs.survival_curve(spark, folder).collect())
    assert [g[:4] for g in got] == [e[:4] for e in expected]
    assert [g[4] for g in got] == pytest.approx([e[4] for e in expected], rel=1e-9, abs=1e-12)


def test_purchases_without_a_customer_set_the_end_of_the_data(spark):
    rows = [(1, 7, dt.date(2023, 1, 1)), (2, 7, dt.date(2023, 3, 5)), (3, None, dt.date(2024, 1, 1)), (4, 8, dt.date(2023, 3, 5))]
    tx = spark.createDataFrame(rows, "transaction_id long, customer_id long, transaction_date date").selectExpr("*", "1.00 gross_amount", "'A' category")
    assert [tuple(r)[:4] for r in segments.survival_curve(tx).collect()] == [(0, 2, 1, 0), (1, 1, 0, 0), (2, 1, 1, 0)]
    assert {(r.first_month, r.censored) for r in cadence.repeat_within_90d(tx).collect()} == {(dt.date(2023, 1, 1), 0), (dt.date(2023, 3, 1), 0)}
