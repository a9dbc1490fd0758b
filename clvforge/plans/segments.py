"""Segment mixes, samples, migrations, survival and the wide customer view."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exact import pct, round_money
from ..functions.sqltext import rr
from ..operators.cleaning import CLEAN_CUSTOMER_MASTER_SQL
from ..operators.profile import PROFILE_COLUMNS, attach_one_row, max_date
from ..operators.ranking import SortKey, with_global_position
from . import churn, rfm, value


def segment_by_channel(customers: DataFrame, tx: DataFrame, as_of=None, rows_per_bucket=None) -> DataFrame:
    """Mix of RFM segments within each acquisition channel (scores rank all buyers)."""
    kw = {"rows_per_bucket": rows_per_bucket} if rows_per_bucket else {}
    scores = rfm.rfm_scores(tx, as_of, keep_exact=True, **kw)
    joined = customers.select("customer_id", "acquisition_channel").join(scores, "customer_id", "inner")
    per = joined.groupBy("acquisition_channel", "customer_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary_exact").alias("_rev")
    )
    channel_total = F.sum("customers").over(Window.partitionBy("acquisition_channel"))
    return per.select(
        "acquisition_channel",
        "customer_segment",
        "customers",
        pct(F.col("customers"), channel_total, 1).alias("share_pct"),
        round_money("_rev").alias("revenue"),
    ).orderBy("acquisition_channel", "customer_segment")


def sample_customers_by_segment(tx: DataFrame, as_of=None, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A stratified random sample: max(1, round(fraction x n)) customers of each segment.

    Customers are ordered within their segment by a seeded hash of their id,
    a fixed pseudo-random permutation, and the first are kept.  All segments
    stand in one distributed order, so no task sorts a whole segment.
    """
    key = F.xxhash64(F.lit(seed), F.col("customer_id"))
    scores = rfm.rfm_scores(tx, as_of).select("customer_id", "customer_segment").withColumn("_key", key)
    ranked, _ = with_global_position(scores, [SortKey("customer_segment"), SortKey("_key"), SortKey("customer_id")], "_at")
    # One row per segment: at most eight.
    sizes = ranked.groupBy("customer_segment").agg(F.count("*").alias("n"), F.min("_at").alias("first")).collect()
    chosen = F.lit(False)
    for segment, n, first in sizes:
        k = max(1, int(float(fraction) * n + 0.5))
        chosen = chosen | (F.col("customer_segment").eqNullSafe(F.lit(segment)) & F.col("_at").between(first, first + k - 1))
    return ranked.filter(chosen).select("customer_id", "customer_segment")


def rfm_segment_migration(tx: DataFrame, date_1="2024-12-31", date_2="2025-12-31") -> DataFrame:
    """How customers moved between RFM segments from ``date_1`` to ``date_2``.

    Each date scores the purchases dated on or before it, as of that date.
    Customers first scored at ``date_2`` come from 'NONE'.
    """
    d1 = dt.date.fromisoformat(date_1) if isinstance(date_1, str) else date_1
    d2 = dt.date.fromisoformat(date_2) if isinstance(date_2, str) else date_2
    if not d1 < d2:
        raise ValueError("date_1 must be before date_2")
    dated = tx.filter(F.col("transaction_date").isNotNull())
    before = rfm.rfm_scores(dated.filter(F.col("transaction_date") <= F.lit(d1)), as_of=d1).select(
        "customer_id", F.col("customer_segment").alias("from_segment")
    )
    after = rfm.rfm_scores(dated.filter(F.col("transaction_date") <= F.lit(d2)), as_of=d2).select(
        "customer_id", F.col("customer_segment").alias("to_segment")
    )
    a, b = after.alias("a"), before.alias("b")
    moved = a.join(b, F.col("a.customer_id").eqNullSafe(F.col("b.customer_id")), "left").select(
        F.coalesce(F.col("b.from_segment"), F.lit("NONE")).alias("from_segment"), F.col("a.to_segment").alias("to_segment")
    )
    return moved.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers")).orderBy(
        "from_segment", "to_segment"
    )


def survival_curve(tx: DataFrame, cycle_days: int = churn.DEFAULT_CYCLE_DAYS) -> DataFrame:
    """Kaplan-Meier survival by whole months (30 days) since first purchase.

    Customers idle for more than ``cycle_days`` at the last date of the data
    churned at their last purchase; the others are censored at that date.
    """
    rows = tx.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    per = attach_one_row(
        rows.groupBy("customer_id").agg(F.min("transaction_date").alias("_first"), F.max("transaction_date").alias("_last")),
        max_date(tx),  # purchases without a customer tell how far the data reaches, too
    )
    churned = F.datediff("ref_date", "_last") > cycle_days
    duration = F.floor(F.when(churned, F.datediff("_last", "_first")).otherwise(F.datediff("ref_date", "_first")) / 30)
    d = per.select(duration.cast("bigint").alias("t"), churned.alias("_churned"))
    per_t = d.groupBy("t").agg(
        F.sum(F.when(F.col("_churned"), 1).otherwise(0)).cast("bigint").alias("events"),
        F.sum(F.when(F.col("_churned"), 0).otherwise(1)).cast("bigint").alias("censored"),
        F.count(F.lit(1)).alias("_n"),
    )
    # One row per month of duration: bounded by the months of data.
    grid = per_t.agg(F.max("t").alias("_top")).select(F.explode(F.sequence(F.lit(0).cast("bigint"), "_top")).alias("month"))
    full = grid.join(per_t.withColumnRenamed("t", "month"), "month", "left").fillna(0, ["events", "censored", "_n"])
    later = Window.orderBy(F.col("month").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_risk = full.withColumn("at_risk", F.sum("_n").over(later).cast("bigint"))
    factor = F.when(F.col("at_risk") > 0, F.lit(1.0) - F.col("events") / F.col("at_risk")).otherwise(F.lit(1.0))
    return with_risk.withColumn("_f", factor).select(
        "month", "at_risk", "events", "censored", F.product("_f").over(upto).alias("survival")
    ).orderBy("month")


def customer_360(customers: DataFrame, tx: DataFrame, as_of=None, cycle_days: int = churn.DEFAULT_CYCLE_DAYS) -> DataFrame:
    """One wide row per customer: master data, history, value, RFM segment, churn status.

    All figures of a buyer come from one row of the scored profile, so the
    purchases are summed up once and joined with the customers once.
    """
    measures = rfm.rfm_measures(tx, as_of, keep=tuple(PROFILE_COLUMNS[1:]))
    buyers = churn.classified_profile(tx, cycle_days, profile=rfm.score_measures(measures))
    scores = [F.col(c) for c in ("r_score", "f_score", "m_score")]
    buyers = buyers.withColumn("customer_segment", rfm.segment_of(*scores))
    return customers.join(buyers, "customer_id", "left").select(
        "customer_id", "full_name", "acquisition_channel", "state", "registration_date", *value.value_columns(),
        value.estimated_value(min_days=value.MIN_LIFESPAN_DAYS).alias("estimated_clv_1yr"),
        *scores, "customer_segment", "churn_status",
    )


# Reference SQL (DuckDB over the raw tables) stating what the analysis returns.
SEGMENT_BY_CHANNEL_SQL = f"""
SELECT c.acquisition_channel, s.customer_segment, CAST(count(*) AS BIGINT) AS customers,
       {rr('100 * count(*)', 'sum(count(*)) OVER (PARTITION BY c.acquisition_channel)', 1)} AS share_pct,
       CAST(round(sum(CAST(s.monetary AS DECIMAL(28,2))), 2) AS DOUBLE) AS revenue
FROM ({rfm.RFM_SCORES_SQL}) s
JOIN ({CLEAN_CUSTOMER_MASTER_SQL}) c ON s.customer_id = c.customer_id
GROUP BY 1, 2
"""
