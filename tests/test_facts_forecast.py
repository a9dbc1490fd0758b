"""The purchase fact table, the feed's change log, forecasts and channel confidence."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clvforge import jobs
from clvforge.operators import cleaning
from clvforge.plans import confidence, facts


def test_fact_table_orders_purchases_and_keeps_the_buyer_of_the_day(spark):
    day = dt.date
    bought = [
        ("LOG", 1, 7, day(2024, 1, 5), Decimal(10), "A"), ("FEED", 9, 7, day(2024, 1, 5), None, "A"), ("LOG", 2, 7, day(2024, 3, 1), Decimal(5), "B"),
        ("LOG", 3, 7, None, Decimal(1), "B"), ("LOG", 4, None, day(2024, 1, 1), Decimal(1), None), ("LOG", 5, 8, day(2024, 1, 1), Decimal(2), None),
    ]
    tx = spark.createDataFrame(bought, "source string, transaction_id long, customer_id long, transaction_date date, gross_amount decimal(18,2), category string")
    versions = [(7, "EMAIL", "TX", dt.datetime(2024, 1, 9)), (7, None, "CA", dt.datetime(2024, 3, 1, 12))]
    history = spark.createDataFrame(versions, "customer_id long, acquisition_channel string, state string, valid_from timestamp_ntz")
    got = {(r.source, r.transaction_id): tuple(r)[6:] for r in facts.purchase_fact_table(tx, history).collect()}
    assert got == {
        ("FEED", 9): ("EMAIL", "TX", 1, None, Decimal(0)), ("LOG", 1): ("EMAIL", "TX", 2, 0, Decimal(10)), ("LOG", 2): (None, "CA", 3, 56, Decimal(15)),
        ("LOG", 3): ("EMAIL", "TX", None, None, None), ("LOG", 4): (None,) * 5, ("LOG", 5): (None, None, 1, None, Decimal(2)),
    }


def test_change_log_names_changed_values_and_dropped_lines(spark):
    # made-up feed lines with deliberately bad values
    lines = [
        ("f", 1, "0012", "5", "2024-01-02", "$1,200.5", "toys"), ("f", 1, "0012", "5", "2024-01-02", "$1,200.5", "toys"),
        ("f", 2, "12", "5", "2024-01-02", "1200.50", "TOYS"), ("f", 3, "13", " ", "31/13/2023", "3.00", None),
    ]
    feed = spark.createDataFrame(lines, "source_file string, line_no long, transaction_id string, customer_id string, transaction_date string, gross_amount string, category string")
    got = {tuple(r)[1:] for r in cleaning.cleaning_change_log(feed.withColumn("received_at", F.lit("2024-01-03").cast("timestamp_ntz"))).collect()}
    assert got == {
        (1, "transaction_id", "reformatted", "0012", "12"), (1, "gross_amount", "reformatted", "$1,200.5", "1200.50"), (2, "*", "repeated", None, None),
        (3, "customer_id", "missing", " ", None), (3, "transaction_date", "rejected", "31/13/2023", None), (3, "category", "missing", None, "UNKNOWN"),
        (3, "*", "quarantined", None, None),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_same_month_a_year_before(spark, data_root, scale):
    got = jobs.category_revenue_forecast(spark, f"{data_root}/{scale}").toPandas()
    assert (got.groupby("category", dropna=False).size() == 24).all() and np.isfinite(got["forecast"]).all()
    tx = jobs.clean_tx(spark, f"{data_root}/{scale}").groupBy("category", F.trunc("transaction_date", "month").alias("month")).agg(F.sum("gross_amount").cast("double").alias("revenue")).toPandas()
    actual = {(c or "", m): v for c, m, v in tx.itertuples(index=False) if v == v}
    error = naive = 0.0
    for c, m, backtest, forecast in got.itertuples(index=False):
        if backtest:
            c, now = c if isinstance(c, str) else "", actual.get((c if isinstance(c, str) else "", m), 0.0)
            error += abs(forecast - now)
            naive += abs(actual.get((c, (pd.Timestamp(m) - pd.DateOffset(years=1)).date()), 0.0) - now)
    assert error < naive


def test_means_from_a_tail_and_the_rest_match_full_resampling():
    rng = np.random.default_rng(5)
    values = np.sort(rng.exponential(5000, 3000).astype(np.int64))[::-1].copy()
    values[0] = 4_000_000  # one account that moves the mean
    short = confidence.resampled_means(values[:200], 2800, values[200:].mean(), values[200:].var(), rng, 4000)
    full = rng.choice(values, (4000, len(values))).mean(axis=1)
    assert np.allclose(np.quantile(short, [0.025, 0.5, 0.975]), np.quantile(full, [0.025, 0.5, 0.975]), rtol=0.03)


def test_chances_of_the_best_channel_add_up(spark, sf0001):
    rows = jobs.channel_value_confidence(spark, sf0001).collect()
    assert abs(sum(r.prob_highest for r in rows) - 1) < 1e-9
    assert all(r.ci_low <= r.avg_value <= r.ci_high for r in rows)


def test_fact_table_is_the_same_for_customers_dealt_out_by_day(spark, sf0001):
    tx = cleaning.load_transactions(cleaning.load_purchases(jobs.raw(spark, sf0001, "purchases"), whole=True), cleaning.clean_purchase_feed(jobs.raw(spark, sf0001, "purchase_feed"))[0]).drop("loaded_at").persist()
    history = jobs.customer_master_history(spark, sf0001).persist()
    whole, by_day = (sorted(map(repr, facts.purchase_fact_table(tx, history, many).collect())) for many in (10**6, 5))
    assert whole == by_day and len(whole) == tx.count()
