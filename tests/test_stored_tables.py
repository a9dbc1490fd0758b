"""The loading jobs store their tables, and a later load replaces only the months that changed."""

import datetime as dt
import tempfile
from decimal import Decimal
from pathlib import Path

from clvforge import jobs
from clvforge.sources import schemas
from clvforge.sources.tables import replace_changed_months


def _files(path):
    return {(p.parent.name, p.name) for p in Path(path).rglob("*.parquet")}


def test_only_changed_months_are_replaced(spark):
    path = tempfile.mkdtemp(prefix="months-test-") + "/purchases"
    at, day = dt.datetime(2024, 5, 1), lambda m: dt.date(2024, m, 3)
    rows = [(1, 1, day(1), Decimal("5.00"), "A", at), (2, 1, day(2), Decimal("6.00"), "A", at), (3, 1, None, None, None, at)]

    def load(current):
        replace_changed_months(spark.createDataFrame(current, schemas.PURCHASES), path)
        got = spark.read.schema(schemas.PURCHASES).parquet(path).select(schemas.PURCHASES.names).collect()
        assert sorted(map(tuple, got)) == sorted(current)
        return _files(path)

    first = load(rows)
    assert load(rows) == first
    rows[1] = (2, 1, day(2), Decimal("7.00"), "A", at)
    assert {month for month, _ in load(rows) ^ first} == {"purchase_month=2024-02-01"}
    rows[2] = (3, 1, None, Decimal("1.00"), None, at)
    load(rows)
    load(rows[:1])  # two months lose all their rows


def test_loading_jobs_return_what_they_stored(spark, sf0001):
    out = tempfile.mkdtemp(prefix="tables-test-")
    combined = jobs.load_transactions(spark, sf0001, out)
    parts = [spark.read.parquet(f"{out}/{name}").count() for name in ("purchases", "feed_purchases")]
    assert combined.count() == sum(parts) == spark.read.parquet(f"{out}/transactions").count()
    assert {"source_file", "line_no", "reason"} <= set(spark.read.parquet(f"{out}/feed_quarantine").columns)
