"""Headline figures of the customer base and of the purchase log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exact import pct, round_double, round_money, round_ratio, sample_stddev_from_moments
from ..functions.sqltext import rr, with_clean
from ..operators.profile import customer_profile


def customer_overview(customers: DataFrame) -> DataFrame:
    """Size of the customer base and its sign-up window (one row)."""
    return customers.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_distinct("acquisition_channel").alias("total_channels"),
        F.count_distinct("state").alias("total_states"),
        F.min("registration_date").alias("earliest_signup"),
        F.max("registration_date").alias("latest_signup"),
    ).withColumn("signup_window_days", F.datediff("latest_signup", "earliest_signup").cast("bigint"))


def transaction_overview(tx: DataFrame) -> DataFrame:
    """Buyers, purchases, revenue and order-value statistics (one row).

    The standard deviation comes from exact count, sum and sum of squares, so
    only its final square root is floating point.
    """
    amt = F.col("gross_amount")
    moments = tx.agg(
        F.count_distinct("customer_id").alias("customers_with_transactions"),
        F.count("transaction_id").alias("total_transactions"),
        F.sum(amt).alias("_sum"),
        F.count(amt).alias("_n"),
        F.min(amt).alias("_min"),
        F.max(amt).alias("_max"),
        F.sum(amt * amt).alias("_sq"),
    )
    return moments.select(
        "customers_with_transactions",
        "total_transactions",
        round_money("_sum").alias("total_revenue"),
        round_ratio("_sum", "_n", 2).alias("avg_transaction_value"),
        round_money("_min").alias("min_transaction"),
        round_money("_max").alias("max_transaction"),
        round_double(sample_stddev_from_moments(F.col("_n"), F.col("_sum"), F.col("_sq")), 2).alias("stddev_transaction"),
    )


def share_of_total(grouped: DataFrame, part: str, places: int = 1, out: str | None = None) -> DataFrame:
    """Add ``100 x part / total of part`` over all rows of a small grouped table."""
    total = F.sum(part).over(Window.partitionBy())
    return grouped.withColumn(out or f"pct_{part}", pct(F.col(part), total, places))


def purchase_count_distribution(tx: DataFrame) -> DataFrame:
    """Histogram of purchases per buyer: how many customers made 1, 2, ... purchases."""
    hist = customer_profile(tx).groupBy(F.col("n_rows").alias("tx_count")).agg(F.count(F.lit(1)).alias("num_customers"))
    # One row per distinct purchase count: a small table.
    total = F.sum("num_customers").over(Window.partitionBy())
    return hist.select("tx_count", "num_customers", pct(F.col("num_customers"), total, 1).alias("pct_customers")).orderBy(
        "tx_count"
    )


# Reference SQL (DuckDB over the raw tables) stating what the analyses return.
CUSTOMER_OVERVIEW_SQL = with_clean("""
SELECT count(*) AS total_customers, count(DISTINCT acquisition_channel) AS total_channels,
       count(DISTINCT state) AS total_states, min(registration_date) AS earliest_signup,
       max(registration_date) AS latest_signup,
       CAST(date_diff('day', min(registration_date), max(registration_date)) AS BIGINT) AS signup_window_days
FROM C
""")

TRANSACTION_OVERVIEW_SQL = with_clean(f"""
SELECT count(DISTINCT customer_id) AS customers_with_transactions, count(transaction_id) AS total_transactions,
       CAST(round(sum(gross_amount), 2) AS DOUBLE) AS total_revenue,
       {rr('sum(gross_amount)', 'count(gross_amount)', 2, 2, 0)} AS avg_transaction_value,
       CAST(min(gross_amount) AS DOUBLE) AS min_transaction, CAST(max(gross_amount) AS DOUBLE) AS max_transaction,
       round(stddev_samp(CAST(gross_amount AS DOUBLE)), 2) AS stddev_transaction
FROM P
""")

PURCHASE_COUNT_DISTRIBUTION_SQL = with_clean(f"""
SELECT tx_count, num_customers, {rr('100 * num_customers', 'sum(num_customers) OVER ()', 1)} AS pct_customers
FROM (SELECT n_rows AS tx_count, count(*) AS num_customers FROM PROFILE GROUP BY n_rows) h
ORDER BY tx_count
""")
