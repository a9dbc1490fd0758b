"""Streaming jobs end with the tables their definitions give.

A stream cannot take back rows it has written, so the ingest keeps the first
arrival (smallest loaded_at) of each purchase; the expected tables are built
independently in DuckDB from the raw purchase log.
"""

import datetime as dt
import random

import duckdb
from pyspark.sql import functions as F

from clvforge import jobs
from clvforge.functions.sqltext import dimension
from clvforge.session import work_dir
from clvforge.streaming import alerts, sinks


def _first_arrivals_sql(folder):
    return f"""
    SELECT transaction_id, customer_id, transaction_date, gross_amount, {dimension('category')} AS category, loaded_at
    FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at) AS rn
          FROM read_parquet('{folder}/purchases.parquet')) p
    WHERE rn = 1
    """


def _sorted(rows):
    return sorted(map(tuple, rows), key=repr)


def test_stream_ingest_keeps_first_arrivals(spark, sf0001):
    expected = _sorted(duckdb.sql(_first_arrivals_sql(sf0001)).fetchall())
    streamed = jobs.streaming_purchase_ingest(spark, sf0001)
    cols = ["transaction_id", "customer_id", "transaction_date", "gross_amount", "category", "loaded_at"]
    assert _sorted(streamed.select(*cols).collect()) == expected


def test_stream_profile_over_first_arrivals(spark, sf0001):
    expected = _sorted(duckdb.sql(f"""
        SELECT customer_id, count(*), count(transaction_id), count(gross_amount), sum(gross_amount),
               min(transaction_date), max(transaction_date)
        FROM ({_first_arrivals_sql(sf0001)}) f GROUP BY customer_id
    """).fetchall())
    streamed = jobs.streaming_customer_profile(spark, sf0001)
    cols = ["customer_id", "n_rows", "n_tx", "n_amounts", "revenue", "first_purchase", "last_purchase"]
    assert _sorted(streamed.select(*cols).collect()) == expected


def test_resumed_churn_alerts_come_once(spark):
    """A stream that stops, shows its open alerts and goes on ends with one alert per silent spell."""
    root, day = work_dir(spark, "test-alerts"), dt.date(2020, 1, 1)
    rng, cycle, parts = random.Random(4), 30, []
    for part in range(3):  # each part is a later half-year
        parts.append([(c, day + dt.timedelta(days=182 * part + rng.randrange(182))) for c in range(20) for _ in range(rng.randrange(6))])
    seen = []
    for batch, rows in enumerate(parts):
        seen += rows
        bought = spark.createDataFrame(rows, "customer_id long, transaction_date date").select(
            F.lit(1).cast("long").alias("transaction_id"), "*", F.lit(1).cast("decimal(18,2)").alias("gross_amount"),
            F.lit("A").alias("category"), F.lit("2020-01-01").cast("timestamp_ntz").alias("loaded_at"),
        )
        sinks.write_batch(bought, f"{root}/in", batch)
        query = alerts.start_churn_alerts(spark, f"{root}/in", f"{root}/out", f"{root}/state", cycle, lateness_days=190)
        query.awaitTermination()
        got = alerts.current_alerts(spark, sinks.read_table(spark, f"{root}/in"), f"{root}/out", alerts.reached_watermark(query), cycle).collect()
        ref, expected = max(d for _, d in seen), []
        for c in range(20):
            days = sorted({d for own, d in seen if own == c})
            expected += [(c, d + dt.timedelta(days=cycle + 1), d) for d, after in zip(days, [*days[1:], ref]) if (after - d).days > cycle]
        assert sorted(map(tuple, got)) == sorted(expected)


def test_purchases_years_late_still_count_for_alerts(spark):
    root, day = work_dir(spark, "test-late-alerts"), dt.date
    # the second batch brings customer 3's only purchase and one that breaks customer 1's silence, both years late
    parts = [[(1, day(2021, 1, 1)), (1, day(2021, 6, 1)), (2, day(2024, 6, 1))], [(3, day(2021, 2, 1)), (1, day(2021, 3, 20)), (2, day(2024, 6, 2))], [(2, day(2024, 6, 9))]]
    for batch, rows in enumerate(parts):
        bought = spark.createDataFrame(rows, "customer_id long, transaction_date date").select(
            F.lit(1).cast("long").alias("transaction_id"), "*", F.lit(1).cast("decimal(18,2)").alias("gross_amount"),
            F.lit("A").alias("category"), F.lit("2020-01-01").cast("timestamp_ntz").alias("loaded_at"),
        )
        sinks.write_batch(bought, f"{root}/in", batch)
        query = alerts.start_churn_alerts(spark, f"{root}/in", f"{root}/out", f"{root}/state", 100)
        query.awaitTermination()
    got = alerts.current_alerts(spark, spark.read.parquet(f"{root}/in"), f"{root}/out", alerts.reached_watermark(query), 100).collect()
    after = lambda d: d + dt.timedelta(days=101)
    assert sorted(map(tuple, got)) == [(1, after(day(2021, 6, 1)), day(2021, 6, 1)), (3, after(day(2021, 2, 1)), day(2021, 2, 1))]


def test_alerts_need_no_python_per_customer(spark):
    root, day = work_dir(spark, "test-alert-sessions"), dt.date(2020, 1, 1)
    # customer 1 stays silent for exactly the cycle, customer 2 for a day more
    rows = [(1, day), (1, day + dt.timedelta(30)), (2, day), (2, day + dt.timedelta(31)), (3, day + dt.timedelta(400))]
    bought = spark.createDataFrame(rows, "customer_id long, transaction_date date").select(
        F.lit(1).cast("long").alias("transaction_id"), "*", F.lit(1).cast("decimal(18,2)").alias("gross_amount"),
        F.lit("A").alias("category"), F.lit("2020-01-01").cast("timestamp_ntz").alias("loaded_at"),
    )
    sinks.write_batch(bought, f"{root}/in", 0)
    query = alerts.start_churn_alerts(spark, f"{root}/in", f"{root}/out", f"{root}/state", 30, lateness_days=10)
    query.awaitTermination()
    assert "Python" not in query._jsq.explainInternal(False) and "Pandas" not in query._jsq.explainInternal(False)
    ends = [(1, day + dt.timedelta(30)), (2, day), (2, day + dt.timedelta(31))]
    written = sinks.read_table(spark, f"{root}/out").select("customer_id", "alert_date", "last_purchase").collect()
    assert sorted(map(tuple, written)) == [(c, d + dt.timedelta(31), d) for c, d in ends]
