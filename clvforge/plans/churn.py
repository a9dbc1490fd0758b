"""Inactivity status, churn distribution and headline retention figures.

Idle time is measured to the latest purchase date in the whole transaction
table (``ref_date``), a one-row aggregate attached to every customer by
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exact import pct, round_ratio
from ..functions.sqltext import rr, with_clean
from ..operators.profile import attach_one_row, customer_profile, max_date

STATUSES = ("Active", "At Risk", "High Risk", "Churned")
DEFAULT_CYCLE_DAYS = 246


def churn_status_of(days: Column, cycle_days: int = DEFAULT_CYCLE_DAYS) -> Column:
    """'Churned' over 3 cycles idle, 'High Risk' over 2, 'At Risk' over 1, else 'Active'."""
    return (
        F.when(days > 3 * cycle_days, "Churned")
        .when(days > 2 * cycle_days, "High Risk")
        .when(days > cycle_days, "At Risk")
        .otherwise("Active")
    )


def classified_profile(tx: DataFrame, cycle_days: int = DEFAULT_CYCLE_DAYS, profile: DataFrame | None = None) -> DataFrame:
    """The customer profile with ``ref_date``, ``days_since_last_purchase`` and ``churn_status``."""
    prof = profile if profile is not None else customer_profile(tx)
    days = F.datediff("ref_date", "last_purchase").cast("bigint")
    return (
        attach_one_row(prof, max_date(tx))
        .withColumn("days_since_last_purchase", days)
        .withColumn("churn_status", churn_status_of(F.col("days_since_last_purchase"), cycle_days))
    )


def churn_status(customers: DataFrame, tx: DataFrame, cycle_days: int = DEFAULT_CYCLE_DAYS, profile=None) -> DataFrame:
    """Four-level inactivity status per known buyer."""
    cp = classified_profile(tx, cycle_days, profile)
    return (
        customers.join(cp, "customer_id", "inner")
        .select(
            "customer_id",
            "full_name",
            "acquisition_channel",
            F.col("last_purchase").alias("last_transaction_date"),
            "days_since_last_purchase",
            "churn_status",
        )
        .orderBy(F.col("days_since_last_purchase").desc_nulls_last(), "customer_id")
    )


def churn_distribution(tx: DataFrame, cycle_days: int = DEFAULT_CYCLE_DAYS, profile=None) -> DataFrame:
    """Buyers and share per churn status, over every customer_id of the transactions."""
    per = classified_profile(tx, cycle_days, profile).groupBy("churn_status").agg(F.count(F.lit(1)).alias("num_customers"))
    total = F.sum("num_customers").over(Window.partitionBy())
    return per.select("churn_status", "num_customers", pct(F.col("num_customers"), total, 1).alias("pct_customers")).orderBy(
        F.col("num_customers").desc(), "churn_status"
    )


def kpi_summary(
    customers: DataFrame,
    tx: DataFrame,
    cycle_days: int = DEFAULT_CYCLE_DAYS,
    weight: str = "rows",
    profile=None,
) -> DataFrame:
    """Known buyers, mean customer value, churn and retention rates (one row).

    A buyer is flagged when idle for more than ``cycle_days``.  With
    ``weight="rows"`` (the established report's definition) each buyer weighs
    as many purchases as it made; ``weight="customer"`` counts buyers once.
    """
    if weight not in ("rows", "customer"):
        raise ValueError("weight must be 'rows' or 'customer'")
    cp = classified_profile(tx, cycle_days, profile)
    known = customers.select("customer_id").join(cp, "customer_id", "inner")
    flag = F.when(F.col("days_since_last_purchase") > cycle_days, 1).otherwise(0)
    w = F.col("n_rows") if weight == "rows" else F.lit(1)
    agg = known.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.sum("revenue").alias("_rev"),
        F.sum(flag * w).alias("_flagged"),
        F.sum((1 - flag) * w).alias("_kept"),
        F.sum(w).alias("_weight"),
    )
    return agg.select(
        "total_customers",
        round_ratio("_rev", "total_customers", 0).alias("avg_clv"),
        pct(F.col("_flagged"), F.col("_weight"), 1).alias("churn_rate_pct"),
        pct(F.col("_kept"), F.col("_weight"), 1).alias("retention_rate_pct"),
    )


def kpi_summary_per_customer(customers: DataFrame, tx: DataFrame, cycle_days: int = DEFAULT_CYCLE_DAYS, profile=None):
    """Headline figures with churn counted once per customer."""
    return kpi_summary(customers, tx, cycle_days, weight="customer", profile=profile)


def churn_by_channel(customers: DataFrame, tx: DataFrame, cycle_days: int = DEFAULT_CYCLE_DAYS, profile=None) -> DataFrame:
    """Churn status counts and churned share per acquisition channel."""
    cp = classified_profile(tx, cycle_days, profile)
    joined = customers.select("customer_id", "acquisition_channel").join(cp, "customer_id", "inner")

    def n(status: str) -> Column:
        return F.sum(F.when(F.col("churn_status") == status, 1).otherwise(0)).cast("bigint")

    per = joined.groupBy("acquisition_channel").agg(
        n("Active").alias("active"),
        n("At Risk").alias("at_risk"),
        n("High Risk").alias("high_risk"),
        n("Churned").alias("churned"),
        F.count(F.lit(1)).alias("customers"),
    )
    return per.withColumn("churned_pct", pct(F.col("churned"), F.col("customers"), 1)).orderBy("acquisition_channel")


def revenue_at_risk(
    customers: DataFrame, tx: DataFrame, cycle_days: int = DEFAULT_CYCLE_DAYS, window_days: int = 365, profile=None
) -> DataFrame:
    """Last-year revenue of customers now 'At Risk' or 'High Risk', per channel and state."""
    cp = classified_profile(tx, cycle_days, profile).filter(F.col("churn_status").isin("At Risk", "High Risk"))
    risky = customers.select("customer_id", "acquisition_channel", "state").join(
        cp.select("customer_id", "ref_date"), "customer_id", "inner"
    )
    recent = (
        tx.select("customer_id", "transaction_date", "gross_amount")
        .join(risky.select("customer_id", "ref_date"), "customer_id", "inner")
        .filter(
            (F.col("transaction_date") >= F.date_sub("ref_date", window_days - 1))
            & (F.col("transaction_date") <= F.col("ref_date"))
        )
        .groupBy("customer_id")
        .agg(F.sum("gross_amount").alias("_rev"))
    )
    per_customer = risky.join(recent, "customer_id", "left")
    return (
        per_customer.groupBy("acquisition_channel", "state")
        .agg(
            F.count(F.lit(1)).alias("customers_at_risk"),
            F.coalesce(F.sum("_rev"), F.lit(0)).cast("decimal(28,2)").alias("revenue_at_risk"),
        )
        .orderBy(F.col("revenue_at_risk").desc(), "acquisition_channel", "state")
    )


# Reference SQL (DuckDB over the raw tables) stating what the analyses return.
_STATUS = """CASE WHEN d > 738 THEN 'Churned' WHEN d > 492 THEN 'High Risk' WHEN d > 246 THEN 'At Risk' ELSE 'Active' END"""
_CLASSIFIED = f"""
CL AS (
  SELECT p.*, CAST(date_diff('day', p.last_purchase, (SELECT max(transaction_date) FROM P)) AS BIGINT) AS d
  FROM PROFILE p
)"""

CHURN_STATUS_SQL = with_clean(f"""
SELECT c.customer_id, c.full_name, c.acquisition_channel, cl.last_purchase AS last_transaction_date,
       cl.d AS days_since_last_purchase, {_STATUS.replace('d >', 'cl.d >')} AS churn_status
FROM C c JOIN CL cl ON c.customer_id = cl.customer_id
ORDER BY days_since_last_purchase DESC NULLS LAST, c.customer_id
""", _CLASSIFIED)

CHURN_DISTRIBUTION_SQL = with_clean(f"""
SELECT churn_status, num_customers, {rr('100 * num_customers', 'sum(num_customers) OVER ()', 1)} AS pct_customers
FROM (SELECT {_STATUS} AS churn_status, count(*) AS num_customers FROM CL GROUP BY 1) s
ORDER BY num_customers DESC, churn_status
""", _CLASSIFIED)

KPI_SUMMARY_SQL = with_clean(f"""
SELECT count(*) AS total_customers, {rr('sum(cl.revenue)', 'count(*)', 0, 2, 0)} AS avg_clv,
       {rr('100 * sum(CASE WHEN cl.d > 246 THEN cl.n_rows ELSE 0 END)', 'sum(cl.n_rows)', 1)} AS churn_rate_pct,
       {rr('100 * sum(CASE WHEN cl.d > 246 THEN 0 ELSE cl.n_rows END)', 'sum(cl.n_rows)', 1)} AS retention_rate_pct
FROM C c JOIN CL cl ON c.customer_id = cl.customer_id
""", _CLASSIFIED)

KPI_SUMMARY_PER_CUSTOMER_SQL = with_clean(f"""
SELECT count(*) AS total_customers, {rr('sum(cl.revenue)', 'count(*)', 0, 2, 0)} AS avg_clv,
       {rr('100 * sum(CASE WHEN cl.d > 246 THEN 1 ELSE 0 END)', 'count(*)', 1)} AS churn_rate_pct,
       {rr('100 * sum(CASE WHEN cl.d > 246 THEN 0 ELSE 1 END)', 'count(*)', 1)} AS retention_rate_pct
FROM C c JOIN CL cl ON c.customer_id = cl.customer_id
""", _CLASSIFIED)

CHURN_BY_CHANNEL_SQL = with_clean(f"""
SELECT acquisition_channel,
       CAST(count(*) FILTER (WHERE s = 'Active') AS BIGINT) AS active,
       CAST(count(*) FILTER (WHERE s = 'At Risk') AS BIGINT) AS at_risk,
       CAST(count(*) FILTER (WHERE s = 'High Risk') AS BIGINT) AS high_risk,
       CAST(count(*) FILTER (WHERE s = 'Churned') AS BIGINT) AS churned,
       CAST(count(*) AS BIGINT) AS customers,
       {rr("100 * count(*) FILTER (WHERE s = 'Churned')", 'count(*)', 1)} AS churned_pct
FROM (SELECT c.acquisition_channel, {_STATUS.replace('d >', 'cl.d >')} AS s
      FROM C c JOIN CL cl ON c.customer_id = cl.customer_id) t
GROUP BY acquisition_channel
""", _CLASSIFIED)

REVENUE_AT_RISK_SQL = with_clean("""
SELECT c.acquisition_channel, c.state, CAST(count(DISTINCT cl.customer_id) AS BIGINT) AS customers_at_risk,
       CAST(coalesce(sum(w.gross_amount), 0) AS DECIMAL(28,2)) AS revenue_at_risk
FROM C c
JOIN CL cl ON c.customer_id = cl.customer_id AND cl.d > 246 AND cl.d <= 738
LEFT JOIN P w ON w.customer_id = cl.customer_id
             AND date_diff('day', w.transaction_date, (SELECT max(transaction_date) FROM P)) BETWEEN 0 AND 364
GROUP BY 1, 2
""", _CLASSIFIED)
