"""Acquisition cost per channel and its comparison with customer value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import text
from ..functions.exact import pct, round_ratio
from ..functions.sqltext import dimension, rr, with_clean
from ..operators.profile import attach_one_row, customer_profile


def _spend(channel_spend: DataFrame) -> DataFrame:
    return channel_spend.withColumn("_channel_key", text.dimension("channel"))


def monthly_acquisition_cost(customers: DataFrame, channel_spend: DataFrame) -> DataFrame:
    """Sign-ups, spend and cost per acquired customer for each channel and month."""
    signups = (
        customers.filter(F.col("acquisition_channel").isNotNull() & F.col("registration_date").isNotNull())
        .groupBy(F.col("acquisition_channel").alias("_channel_key"), F.trunc("registration_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("signups"))
    )
    # channel_spend has one row per channel and month: a fixed, small table.
    out = _spend(channel_spend).join(signups, ["_channel_key", "month"], "left").fillna(0, ["signups"])
    return out.select(
        "channel",
        "month",
        F.col("signups").cast("bigint"),
        "spend",
        round_ratio("spend", "signups", 2).alias("cac"),
    ).orderBy("channel", "month")


def clv_to_cac_by_channel(customers: DataFrame, tx: DataFrame, channel_spend: DataFrame) -> DataFrame:
    """Acquisition cost per new customer against the value those customers bring."""
    spend = _spend(channel_spend)
    totals = spend.groupBy("channel", "_channel_key").agg(F.sum("spend").cast(T.DecimalType(28, 2)).alias("spend"))
    months = spend.select("_channel_key", "month").distinct()
    prof = customer_profile(tx).select("customer_id", "revenue")
    newcomers = (
        customers.filter(F.col("registration_date").isNotNull())
        .select("customer_id", F.col("acquisition_channel").alias("_channel_key"), F.trunc("registration_date", "month").alias("month"))
        .join(months, ["_channel_key", "month"], "inner")
        .join(prof, "customer_id", "left")
        .groupBy("_channel_key")
        .agg(F.count(F.lit(1)).alias("new_customers"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("_rev"))
    )
    out = totals.join(newcomers, "_channel_key", "left").fillna(0, ["new_customers"])
    new = F.col("new_customers")
    ok = new > 0
    return out.select(
        "channel",
        "spend",
        F.col("new_customers").cast("bigint"),
        F.when(ok, round_ratio("spend", new, 2)).alias("cac"),
        F.when(ok, round_ratio("_rev", new, 2)).alias("avg_clv"),
        # (revenue / new) / (spend / new) = revenue / spend, exactly.
        F.when(ok, round_ratio("_rev", "spend", 2)).alias("clv_to_cac"),
    ).orderBy("channel")


def _cohorts(customers: DataFrame, tx: DataFrame, channel_spend: DataFrame):
    """Spend per (channel, month), cohort sizes, and cohort revenue per month
    since sign-up (``_k``), counting purchases from the sign-up month on."""
    spend = (
        _spend(channel_spend)
        .filter(F.col("month").isNotNull())
        .groupBy("channel", "_channel_key", F.trunc("month", "month").alias("month"))
        .agg(F.sum("spend").cast(T.DecimalType(28, 2)).alias("spend"))
    )
    keys = spend.select("_channel_key", "month").distinct()
    # One row per (channel key, month): bounded by channels x months.
    members = (
        customers.filter(F.col("registration_date").isNotNull())
        .select("customer_id", F.col("acquisition_channel").alias("_channel_key"), F.trunc("registration_date", "month").alias("month"))
        .join(F.broadcast(keys), ["_channel_key", "month"], "inner")
    )
    sizes = members.groupBy("_channel_key", "month").agg(F.count(F.lit(1)).alias("new_customers"))
    # Purchases are reduced to one row per customer and month before they meet
    # the customers, so a customer with many purchases moves one row per month.
    monthly = (
        tx.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("customer_id", F.trunc("transaction_date", "month").alias("_tx_month"))
        .agg(F.sum("gross_amount").alias("_rev"))
    )
    offset = F.months_between(F.col("_tx_month"), F.col("month")).cast("int")
    by_offset = (
        members.join(monthly, "customer_id", "inner")
        .filter(F.col("_tx_month") >= F.col("month"))
        .groupBy("_channel_key", "month", offset.alias("_k"))
        .agg(F.sum("_rev").alias("_rev"))
    )
    return spend, sizes, by_offset


def channel_payback_months(customers: DataFrame, tx: DataFrame, channel_spend: DataFrame) -> DataFrame:
    """Months until a sign-up cohort's purchases cover what was spent to acquire it.

    A cohort is a channel and month of ``channel_spend``: the customers who
    registered through that channel in that month.  Their purchases from the
    sign-up month on are summed per month since sign-up (0 = the sign-up
    month); ``payback_months`` is the first month whose running revenue reaches
    the cohort's spend, NULL while it has not.  Purchases dated before
    registration are not counted.
    """
    spend, sizes, by_offset = _cohorts(customers, tx, channel_spend)
    # At most cohorts x months-since-sign-up rows from here on.
    running = by_offset.withColumn(
        "_cum",
        F.sum("_rev").over(Window.partitionBy("_channel_key", "month").orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)),
    )
    cohort = spend.join(running, ["_channel_key", "month"], "left")
    reached = F.when(F.col("_cum") >= F.col("spend"), F.col("_k"))
    per = cohort.groupBy("channel", "_channel_key", "month", "spend").agg(
        F.coalesce(F.sum("_rev"), F.lit(0).cast(T.DecimalType(28, 2))).alias("_total"),
        F.min(reached).alias("_first"),
    )
    out = per.join(sizes, ["_channel_key", "month"], "left")
    # Nothing to recover: a cohort that cost 0 or less pays back in its first month.
    payback = F.when(F.col("spend") <= F.lit(0), F.lit(0)).otherwise(F.col("_first"))
    return out.select(
        "channel",
        "month",
        "spend",
        F.coalesce(F.col("new_customers"), F.lit(0)).cast("bigint").alias("new_customers"),
        F.round(F.col("_total").cast(T.DecimalType(38, 6)), 2).cast("double").alias("revenue_to_date"),
        payback.cast("int").alias("payback_months"),
    ).orderBy("channel", "month")


def cohort_payback_curve(customers: DataFrame, tx: DataFrame, channel_spend: DataFrame) -> DataFrame:
    """Revenue recovered by each sign-up cohort, month by month since sign-up.

    One row per channel and month of ``channel_spend`` and per month since
    sign-up, from 0 up to the latest purchase month in ``tx`` (months without
    purchases included): that month's revenue, the running revenue and the
    share of the cohort's spend it has recovered (NULL when the spend is 0).
    """
    spend, sizes, by_offset = _cohorts(customers, tx, channel_spend)
    last = tx.filter(F.col("transaction_date").isNotNull()).agg(F.trunc(F.max("transaction_date"), "month").alias("_last"))
    span = F.months_between("_last", "month").cast("int")
    # The grid has one row per cohort and month: cohorts x months of data.
    grid = attach_one_row(spend, last).select(
        "channel", "_channel_key", "month", "spend",
        # A cohort after the latest purchase month has no months yet.
        F.explode(F.when(span >= 0, F.sequence(F.lit(0), span))).alias("_k"),
    )
    curve = grid.join(by_offset, ["_channel_key", "month", "_k"], "left").withColumn(
        "_rev", F.coalesce(F.col("_rev"), F.lit(0).cast(T.DecimalType(28, 2)))
    )
    upto = Window.partitionBy("_channel_key", "month").orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)
    curve = curve.withColumn("_cum", F.sum("_rev").over(upto))
    out = curve.join(sizes, ["_channel_key", "month"], "left")
    return out.select(
        "channel",
        "month",
        F.col("_k").alias("months_since_signup"),
        F.coalesce(F.col("new_customers"), F.lit(0)).cast("bigint").alias("new_customers"),
        "spend",
        F.round(F.col("_rev").cast(T.DecimalType(38, 6)), 2).cast("double").alias("revenue"),
        F.round(F.col("_cum").cast(T.DecimalType(38, 6)), 2).cast("double").alias("cumulative_revenue"),
        F.when(F.col("spend") != 0, pct(F.col("_cum"), F.col("spend"), 1)).alias("recovered_pct"),
    ).orderBy("channel", "month", "months_since_signup")


# Reference SQL (DuckDB over the raw tables) stating what the analysis returns.
MONTHLY_ACQUISITION_COST_SQL = with_clean(f"""
SELECT s.channel, s.month, CAST(count(c.customer_id) AS BIGINT) AS signups, s.spend,
       {rr('s.spend', 'count(c.customer_id)', 2, 2, 0)} AS cac
FROM channel_spend s
LEFT JOIN C c ON c.acquisition_channel = {dimension('s.channel')}
             AND date_trunc('month', c.registration_date) = date_trunc('month', s.month)
GROUP BY s.channel, s.month, s.spend
""")

CLV_TO_CAC_BY_CHANNEL_SQL = with_clean(f"""
SELECT t.channel, CAST(t.spend AS DECIMAL(28,2)) AS spend, CAST(coalesce(r.new_customers, 0) AS BIGINT) AS new_customers,
       {rr('t.spend', 'r.new_customers', 2, 2, 0)} AS cac,
       {rr('coalesce(r.rev, 0)', 'r.new_customers', 2, 2, 0)} AS avg_clv,
       CASE WHEN r.new_customers > 0 THEN {rr('coalesce(r.rev, 0)', 't.spend', 2, 2, 2)} END AS clv_to_cac
FROM (SELECT channel, sum(spend) AS spend FROM channel_spend GROUP BY 1) t
LEFT JOIN (
  SELECT n.channel, count(*) AS new_customers, sum(p.revenue) AS rev
  FROM (SELECT DISTINCT s.channel, c.customer_id
        FROM channel_spend s
        JOIN C c ON c.acquisition_channel = {dimension('s.channel')}
                AND date_trunc('month', c.registration_date) = date_trunc('month', s.month)) n
  LEFT JOIN PROFILE p ON p.customer_id = n.customer_id
  GROUP BY 1
) r ON r.channel = t.channel
""")

CHANNEL_PAYBACK_MONTHS_SQL = with_clean(f"""
SELECT s.channel, s.month, s.spend, CAST(coalesce(z.new_customers, 0) AS BIGINT) AS new_customers,
       CAST(round(coalesce(sum(r.rev), 0), 2) AS DOUBLE) AS revenue_to_date,
       CAST(CASE WHEN s.spend <= 0 THEN 0 ELSE min(CASE WHEN r.cum >= s.spend THEN r.k END) END AS INTEGER) AS payback_months
FROM S s
LEFT JOIN (SELECT ck, month, count(*) AS new_customers FROM N GROUP BY ALL) z ON z.ck = s.ck AND z.month = s.month
LEFT JOIN (
  SELECT ck, month, k, rev, sum(rev) OVER (PARTITION BY ck, month ORDER BY k) AS cum
  FROM (
    SELECT n.ck, n.month, CAST(date_diff('month', n.month, p.transaction_date) AS INTEGER) AS k, sum(p.gross_amount) AS rev
    FROM N n JOIN P p ON p.customer_id = n.customer_id
    WHERE p.transaction_date >= n.month
    GROUP BY ALL
  ) m
) r ON r.ck = s.ck AND r.month = s.month
GROUP BY s.channel, s.month, s.spend, z.new_customers
""", f"""
S AS (
  SELECT channel, {dimension('channel')} AS ck, date_trunc('month', month)::DATE AS month, CAST(sum(spend) AS DECIMAL(28,2)) AS spend
  FROM channel_spend WHERE month IS NOT NULL GROUP BY ALL
),
N AS (
  SELECT DISTINCT k.ck, k.month, c.customer_id
  FROM (SELECT DISTINCT ck, month FROM S) k
  JOIN C c ON c.acquisition_channel = k.ck AND date_trunc('month', c.registration_date) = k.month
)""")
