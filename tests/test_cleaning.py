"""Cleaning rules on made-up dirty rows, and cleaning laws on the sample tables."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from clvforge import jobs
from clvforge.operators import cleaning
from clvforge.sources import schemas

T = dt.datetime(2024, 1, 1)


def test_feed_parsing_and_quarantine(spark):
    # Made-up feed lines with formatting variants and defects.
    lines = [
        ("f1", 1, "1", "1", "2024-12-31", "1200.50", "Books", T),
        ("f2", 1, " 1", "001", "31/12/2024", "$1,200.50", " books\t", T + dt.timedelta(days=1)),
        ("f1", 2, "2", "", "2024-01-05", "10", "Home", T),
        ("f1", 3, "3", "2", "2024-02-30", "10", "Home", T),
        ("f1", 4, "4", "2", "2024-02-29", "NaN", "Home", T),
        ("f1", 5, "5", "2", "2024-02-29", "-5", " ", T),
        ("f1", 6, "6", "N/A", "2024-02-29", "5", "x", T),
        ("f1", 7, "7", "3", "2024-02-29", "1,20O.00", "x", T),
        ("f1", 8, "8", "3", "12-03-2024", "5", "x", T),
        ("f1", 9, "#REF!", "3", "2024-03-01", "5", "x", T),
        ("f1", 10, "10", "3", "2024-03-01", "-$1,000", None, T),
    ]
    feed = spark.createDataFrame(lines, schemas.PURCHASE_FEED)
    good, bad = cleaning.clean_purchase_feed(feed)
    got = {r["transaction_id"]: (r["customer_id"], r["transaction_date"], r["gross_amount"], r["category"], r["source_file"])
           for r in good.collect()}
    assert got == {
        1: (1, dt.date(2024, 12, 31), Decimal("1200.50"), "BOOKS", "f1"),
        5: (2, dt.date(2024, 2, 29), Decimal("-5.00"), "UNKNOWN", "f1"),
        10: (3, dt.date(2024, 3, 1), Decimal("-1000.00"), "UNKNOWN", "f1"),
    }
    reasons = {r["line_no"]: r["reason"] for r in bad.collect()}
    assert reasons == {
        2: "bad_customer_id", 3: "bad_transaction_date", 4: "bad_gross_amount", 6: "bad_customer_id",
        7: "bad_gross_amount", 8: "bad_transaction_date", 9: "bad_transaction_id",
    }


def test_clean_customer_master_laws(spark, sf001):
    raw = jobs.raw(spark, sf001, "buyers")
    clean = jobs.clean_customer_master(spark, sf001)
    assert clean.count() == raw.select("customer_id").distinct().count()
    assert clean.count() == clean.select("customer_id").distinct().count()
    channels = {r[0] for r in clean.select("acquisition_channel").distinct().collect()}
    assert all(c is None or (c == c.strip().upper() and "  " not in c and "\t" not in c) for c in channels)
    again = cleaning.clean_customer_master(clean)
    assert again.exceptAll(clean).count() == 0


def test_load_purchases_keeps_latest_version(spark, sf001):
    raw = jobs.raw(spark, sf001, "purchases")
    clean = jobs.load_purchases(spark, sf001)
    assert clean.count() == raw.select("transaction_id").distinct().count()
    latest = raw.groupBy("transaction_id").agg(F.max("loaded_at").alias("m"))
    assert clean.join(latest, "transaction_id").filter(F.col("loaded_at") != F.col("m")).count() == 0


def test_load_transactions_counts(spark, sf001):
    combined = jobs.load_transactions(spark, sf001)
    assert combined.count() == jobs.load_purchases(spark, sf001).count() + jobs.clean_purchase_feed(spark, sf001).count()
    assert combined.groupBy("source", "transaction_id").count().filter("count > 1").count() == 0


def test_history_current_rows_equal_clean_master(spark, sf001):
    hist = jobs.customer_master_history(spark, sf001)
    current = hist.filter("is_current").drop("valid_from", "valid_to", "is_current")
    clean = jobs.clean_customer_master(spark, sf001).drop("updated_at")
    assert current.exceptAll(clean).count() == 0 and clean.exceptAll(current).count() == 0
    overlaps = hist.filter(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))).count()
    assert overlaps == 0


def test_the_three_cleaning_steps_on_a_table_of_text(spark):
    # made-up lines with deliberately bad values
    rows = [
        (" 007 ", "$1,200.5", "31/01/2024", "  Home \t Goods"), ("7", "1200.50", "2024-01-31", "home goods"), ("8", "twelve", "2024-02-30", " "),
        ("x", "-3", "2024-01-01", None), (None, None, None, None), (None, None, None, None),
    ]
    raw = spark.createDataFrame(rows, "id string, amount string, day string, kind string")
    typed = cleaning.standardize_formats(raw, text_cols=["kind"], amount_cols=["amount"], date_cols=["day"], id_cols=["id"])
    first = (7, Decimal("1200.50"), dt.date(2024, 1, 31), "HOME GOODS")
    assert [tuple(r) for r in typed.collect()] == [first, first, (8, None, None, None), (None, Decimal(-3), dt.date(2024, 1, 1), None), (None,) * 4, (None,) * 4]
    assert cleaning.deduplicate(typed).count() == 4
    filled = cleaning.handle_missing(typed, required=["id"], defaults={"kind": "NONE"})
    assert [tuple(r) for r in filled.collect()] == [first, first, (8, None, None, "NONE")]
    assert sorted(map(tuple, cleaning.deduplicate(filled, ["id"]).collect())) == [first, (8, None, None, "NONE")]


def test_deduplicate_keeps_the_least_row_by_the_given_order(spark):
    rows = [(1, 5, "b"), (1, 3, "c"), (1, 3, "a"), (None, 2, "x"), (None, 1, "y")]
    table = spark.createDataFrame(rows, "k long, at long, v string")
    assert set(map(tuple, cleaning.deduplicate(table, ["k"], ["at", "v"]).collect())) == {(1, 3, "a"), (None, 1, "y")}


def test_no_task_deduplicates_more_purchases_than_its_share(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 100)
    # made-up purchases, each sent twice, the second time with another amount
    sent = spark.range(2000).selectExpr(
        "id % 1000 transaction_id", "id % 7 customer_id", "date'2024-01-01' transaction_date",
        "cast(id as decimal(18,2)) gross_amount", "'Books' category", "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(id) loaded_at",
    )
    rows = cleaning.load_purchases(sent).select("transaction_id", "gross_amount", F.spark_partition_id().alias("task")).collect()
    assert sorted((r.transaction_id, r.gross_amount) for r in rows) == [(k, k + 1000) for k in range(1000)]
    assert max(Counter(r.task for r in rows).values()) < 100
