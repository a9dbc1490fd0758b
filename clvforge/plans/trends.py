"""Revenue and activity over calendar time: months, weeks, cohorts, load delays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.exact import pct, round_ratio
from ..functions.sqltext import rr, with_clean
from ..operators.profile import attach_one_row



def _MONTH(c):
    """First day of the month of a date column."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def _months_between(later, earlier):
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("bigint")


def monthly_revenue_trend(tx: DataFrame) -> DataFrame:
    """Revenue, purchases, buyers and average order value per calendar month."""
    dated = tx.filter(F.col("transaction_date").isNotNull())
    per = dated.groupBy(_MONTH("transaction_date").alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_id").alias("buyers"),
        F.sum("gross_amount").cast(T.DecimalType(28, 2)).alias("revenue"),
        F.count("gross_amount").alias("_n"),
    )
    return per.select(
        "month", "transactions", "buyers", "revenue", round_ratio("revenue", "_n", 2).alias("avg_order_value")
    ).orderBy("month")


def _dated_known(tx: DataFrame) -> DataFrame:
    return tx.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())


def new_vs_returning_revenue(tx: DataFrame) -> DataFrame:
    """Monthly buyers, purchases and revenue of new (first-month) and returning customers."""
    rows = _dated_known(tx)
    monthly = rows.groupBy("customer_id", _MONTH("transaction_date").alias("month")).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("gross_amount").alias("_rev")
    )
    first = monthly.groupBy("customer_id").agg(F.min("month").alias("_first"))
    typed = monthly.join(first, "customer_id").withColumn(
        "buyer_type", F.when(F.col("month") == F.col("_first"), "new").otherwise("returning")
    )
    return (
        typed.groupBy("month", "buyer_type")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.sum("_rows").alias("transactions"),
            F.sum("_rev").cast(T.DecimalType(28, 2)).alias("revenue"),
        )
        .orderBy("month", "buyer_type")
    )


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort buying in each later month, zeros included."""
    rows = _dated_known(tx)
    active = rows.select("customer_id", _MONTH("transaction_date").alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    counts = (
        active.join(first, "customer_id")
        .groupBy("cohort_month", _months_between(F.col("month"), F.col("cohort_month")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    last = active.agg(F.max("month").alias("_last"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    # One row per cohort month and offset: bounded by the months of data squared.
    grid = attach_one_row(sizes, last).select(
        "cohort_month",
        "cohort_size",
        F.explode(F.sequence(F.lit(0).cast("bigint"), _months_between(F.col("_last"), F.col("cohort_month")))).alias(
            "months_since"
        ),
    )
    out = grid.join(counts, ["cohort_month", "months_since"], "left").fillna(0, ["active_customers"])
    return out.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        F.col("active_customers").cast("bigint"),
        pct(F.col("active_customers"), F.col("cohort_size"), 1).alias("retention_pct"),
    ).orderBy("cohort_month", "months_since")


def customer_lifetime_curve(tx: DataFrame) -> DataFrame:
    """Mean cumulative spend by months since first purchase, over customers observed that long.

    Spend is first summed per (offset month, last observable offset), a table
    bounded by the months of data squared.  Each cell then contributes to the
    curve points k with offset <= k <= last observable offset, emitted by
    exploding that range, so every point is a plain grouped sum.
    """
    rows = _dated_known(tx)
    monthly = rows.groupBy("customer_id", _MONTH("transaction_date").alias("month")).agg(
        F.coalesce(F.sum("gross_amount"), F.lit(0)).alias("_spend")
    )
    last = monthly.agg(F.max("month").alias("_last"))
    first = attach_one_row(monthly.groupBy("customer_id").agg(F.min("month").alias("_first")), last)
    first = first.withColumn("_maxk", _months_between(F.col("_last"), F.col("_first")))
    per = monthly.join(first, "customer_id").withColumn("_j", _months_between(F.col("month"), F.col("_first")))
    cell = per.groupBy("_j", "_maxk").agg(F.sum("_spend").alias("_s"))
    observed = first.groupBy("_maxk").agg(F.count(F.lit(1)).alias("_c"))
    spend_k = (
        cell.filter(F.col("_j") <= F.col("_maxk"))
        .select(F.explode(F.sequence(F.col("_j"), F.col("_maxk"))).alias("k"), "_s")
        .groupBy("k")
        .agg(F.sum("_s").alias("_sum"))
    )
    obs_k = (
        observed.select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_maxk"))).alias("k"), "_c")
        .groupBy("k")
        .agg(F.sum("_c").alias("_obs"))
    )
    out = obs_k.join(spend_k, "k", "left")
    return out.select(
        F.col("k").alias("months_since"),
        F.col("_obs").cast("bigint").alias("customers_observed"),
        round_ratio(F.coalesce(F.col("_sum"), F.lit(0)), F.col("_obs"), 2).alias("avg_cumulative_spend"),
    ).orderBy("months_since")


def weekly_active_buyers(tx: DataFrame, trailing_weeks: int = 4) -> DataFrame:
    """Distinct buyers per Monday-starting week and over the trailing four weeks."""
    rows = _dated_known(tx)
    weeks = rows.select("customer_id", F.date_trunc("week", "transaction_date").cast("date").alias("week_start")).distinct()
    weekly = weeks.groupBy("week_start").agg(F.count(F.lit(1)).alias("active_buyers"))
    spread = weeks.select(
        "customer_id",
        F.explode(F.sequence(F.col("week_start"), F.date_add("week_start", 7 * (trailing_weeks - 1)), F.expr("INTERVAL 7 DAYS"))).alias(
            "week_start"
        ),
    ).distinct()
    trailing = spread.groupBy("week_start").agg(F.count(F.lit(1)).alias("active_buyers_4w"))
    bounds = weeks.agg(F.min("week_start").alias("_lo"), F.max("week_start").alias("_hi"))
    grid = bounds.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    out = grid.join(weekly, "week_start", "left").join(trailing, "week_start", "left").fillna(
        0, ["active_buyers", "active_buyers_4w"]
    )
    return out.select(
        "week_start", F.col("active_buyers").cast("bigint"), F.col("active_buyers_4w").cast("bigint")
    ).orderBy("week_start")


def late_arrivals(raw_purchases: DataFrame, late_after_days: int = 7) -> DataFrame:
    """How late purchase rows reach the log, per purchase month (every loaded row counts)."""
    rows = raw_purchases.filter(F.col("transaction_date").isNotNull())
    delay = F.datediff(F.to_date("loaded_at"), "transaction_date").cast("bigint")
    per = rows.select(_MONTH("transaction_date").alias("month"), delay.alias("d")).groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("d") > late_after_days, 1).otherwise(0)).cast("bigint").alias("late_rows"),
        F.max("d").alias("max_delay_days"),
    )
    return per.withColumn("late_pct", pct(F.col("late_rows"), F.col("rows"), 2)).orderBy("month")


def approx_distinct_buyers_daily(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per day (HyperLogLog++), with exact purchase counts."""
    rows = _dated_known(tx)
    return rows.groupBy("transaction_date").agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_buyers"),
        F.count(F.lit(1)).alias("transactions"),
    ).orderBy("transaction_date")


QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_order_value_quantiles(tx: DataFrame, probs=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate order-value quantiles per category (each value occurs in the data)."""
    rows = tx.filter(F.col("gross_amount").isNotNull())
    per = rows.groupBy("category").agg(
        F.percentile_approx("gross_amount", F.array(*[F.lit(p) for p in probs]), accuracy).alias("_v"),
        F.count(F.lit(1)).alias("orders"),
    )
    ps = F.array(*[F.lit(float(p)) for p in probs])
    return per.select(
        "category", F.explode(F.arrays_zip(ps.alias("q"), F.col("_v").alias("v"))).alias("_z"), "orders"
    ).select("category", F.col("_z.q").alias("quantile"), F.col("_z.v").cast(T.DecimalType(18, 2)).alias("value"), "orders").orderBy(
        "category", "quantile"
    )


# Reference SQL (DuckDB over the raw tables) stating what the analysis returns.
MONTHLY_REVENUE_TREND_SQL = with_clean(f"""
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(*) AS transactions,
       count(DISTINCT customer_id) AS buyers, CAST(sum(gross_amount) AS DECIMAL(28,2)) AS revenue,
       {rr('sum(gross_amount)', 'count(gross_amount)', 2, 2, 0)} AS avg_order_value
FROM P WHERE transaction_date IS NOT NULL GROUP BY 1 ORDER BY 1
""")

_ACTIVE_MONTHS = """
A AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month
  FROM P WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
),
F AS (SELECT customer_id, min(month) AS cohort_month FROM A GROUP BY 1)"""

COHORT_RETENTION_SQL = with_clean(f"""
SELECT g.cohort_month, CAST(g.months_since AS BIGINT) AS months_since, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(n.active, 0) AS BIGINT) AS active_customers,
       {rr('100 * coalesce(n.active, 0)', 'g.cohort_size', 1)} AS retention_pct
FROM (
  SELECT cohort_month, cohort_size,
         unnest(range(0, date_diff('month', cohort_month, (SELECT max(month) FROM A)) + 1)) AS months_since
  FROM (SELECT cohort_month, count(*) AS cohort_size FROM F GROUP BY 1) s
) g
LEFT JOIN (
  SELECT f.cohort_month, date_diff('month', f.cohort_month, a.month) AS months_since, count(*) AS active
  FROM A a JOIN F f ON a.customer_id = f.customer_id GROUP BY 1, 2
) n ON g.cohort_month = n.cohort_month AND g.months_since = n.months_since
""", _ACTIVE_MONTHS)

NEW_VS_RETURNING_REVENUE_SQL = with_clean("""
SELECT r.month, CASE WHEN r.month = f.first_month THEN 'new' ELSE 'returning' END AS buyer_type,
       CAST(count(DISTINCT r.customer_id) AS BIGINT) AS buyers, CAST(count(*) AS BIGINT) AS transactions,
       CAST(sum(r.gross_amount) AS DECIMAL(28,2)) AS revenue
FROM R r JOIN (SELECT customer_id, min(month) AS first_month FROM R GROUP BY 1) f ON r.customer_id = f.customer_id
GROUP BY 1, 2
""", """
R AS (
  SELECT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, gross_amount
  FROM P WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
)""")

WEEKLY_ACTIVE_BUYERS_SQL = with_clean("""
SELECT g.week_start,
       CAST(count(DISTINCT w.customer_id) FILTER (WHERE w.week = g.week_start) AS BIGINT) AS active_buyers,
       CAST(count(DISTINCT w.customer_id) AS BIGINT) AS active_buyers_4w
FROM (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week_start FROM W) g
LEFT JOIN W w ON w.week BETWEEN CAST(g.week_start - INTERVAL 21 DAY AS DATE) AND g.week_start
GROUP BY 1
""", """
W AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('week', transaction_date) AS DATE) AS week
  FROM P WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
)""")

LATE_ARRIVALS_SQL = f"""
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS "rows",
       CAST(count(*) FILTER (WHERE delay > 7) AS BIGINT) AS late_rows, CAST(max(delay) AS BIGINT) AS max_delay_days,
       {rr('100 * count(*) FILTER (WHERE delay > 7)', 'count(*)', 2)} AS late_pct
FROM (SELECT transaction_date, date_diff('day', transaction_date, CAST(loaded_at AS DATE)) AS delay
      FROM purchases WHERE transaction_date IS NOT NULL) d
GROUP BY 1
"""

CUSTOMER_LIFETIME_CURVE_SQL = with_clean(f"""
SELECT CAST(k AS BIGINT) AS months_since, CAST(count(*) AS BIGINT) AS customers_observed,
       {rr('sum(cum)', 'count(*)', 2, 2, 0)} AS avg_cumulative_spend
FROM (
  SELECT kf.k, kf.customer_id, coalesce(sum(m.spend), 0) AS cum
  FROM (
    SELECT k.k, f.customer_id, f.first_month
    FROM (SELECT unnest(range(0, (SELECT max(maxk) FROM F) + 1)) AS k) k JOIN F f ON f.maxk >= k.k
  ) kf
  LEFT JOIN M m ON m.customer_id = kf.customer_id AND date_diff('month', kf.first_month, m.month) <= kf.k
  GROUP BY 1, 2
) c
GROUP BY k
""", """
M AS (
  SELECT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
         coalesce(sum(gross_amount), 0) AS spend
  FROM P WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2
),
F AS (
  SELECT customer_id, min(month) AS first_month,
         date_diff('month', min(month), (SELECT max(month) FROM M)) AS maxk
  FROM M GROUP BY 1
)""")
