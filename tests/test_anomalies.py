"""Anomalous purchases equal a DuckDB statement of the same rule, z within rounding."""

import duckdb
import pytest

from clvforge import jobs
from clvforge.functions.sqltext import CLEAN_CTES


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.001"])
def test_anomalies_match_duckdb(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    con = duckdb.connect()
    for t in ("buyers", "purchases"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.execute(f"""
        WITH {CLEAN_CTES.strip()},
        S AS (SELECT category, avg(gross_amount) AS m, stddev_samp(gross_amount) AS sd
              FROM P WHERE gross_amount IS NOT NULL GROUP BY category)
        SELECT p.transaction_id, p.customer_id, p.category, p.gross_amount,
               (p.gross_amount - s.m) / s.sd AS z
        FROM P p JOIN S s ON p.category IS NOT DISTINCT FROM s.category
        WHERE p.gross_amount IS NOT NULL AND s.sd > 0 AND abs((p.gross_amount - s.m) / s.sd) > 4
    """).fetchall()
    got = jobs.anomalous_transactions(spark, folder).collect()
    exp = {r[0]: r for r in expected}
    out = {r["transaction_id"]: r for r in got}
    assert set(out) == set(exp)
    for tid, r in out.items():
        e = exp[tid]
        assert (r["customer_id"], r["category"], r["gross_amount"]) == (e[1], e[2], e[3])
        assert r["z"] == pytest.approx(float(e[4]), rel=1e-9, abs=1e-9)
