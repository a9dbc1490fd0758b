"""Recency / frequency / monetary scoring and segments.

Scores are exact quintiles (``NTILE(5)``) over all buyers, computed by the
distributed ranking in ``operators.ranking``: no step gathers the customer base
into one task.

The default scoring reproduces the established report, which has two logic
defects that callers should know about:

* recency is ranked ascending, so the *most recent* buyers get r = 1 although
  the segment labels treat a high score as good (``recent_is_high=True`` fixes
  this);
* the 'Cant Lose Them' rule comes after 'At Risk', which already covers all its
  cases, so it never matches (``specific_first=True`` tests it first).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exact import pct, round_money, round_ratio
from ..functions.sqltext import rr, with_clean
from ..operators.profile import attach_one_row, customer_profile, max_date
from ..operators.ranking import ROWS_PER_BUCKET, SortKey, with_ntiles

SEGMENTS = (
    "Champions",
    "Loyal Customers",
    "New Customers",
    "Promising",
    "At Risk",
    "Cant Lose Them",
    "Lost",
    "Need Attention",
)


LATEST = "latest"


def as_of_column(as_of) -> Column:
    """The scoring date: a date, an ISO date string, a Column, or today when None.

    ``"latest"`` is resolved by ``rfm_measures`` to the latest purchase date in
    the data, which makes scores reproducible.
    """
    if isinstance(as_of, Column):
        return as_of
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def segment_of(r: Column, f: Column, m: Column, specific_first: bool = False) -> Column:
    """The first segment rule that matches the three scores."""
    at_risk = (r <= 2) & (f >= 3) & (m >= 3)
    cant_lose = (r <= 2) & (f >= 4) & (m >= 4)
    first, second = (("Cant Lose Them", cant_lose), ("At Risk", at_risk)) if specific_first else (
        ("At Risk", at_risk),
        ("Cant Lose Them", cant_lose),
    )
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when((r >= 3) & (f >= 3), "Loyal Customers")
        .when((r >= 4) & (f <= 2), "New Customers")
        .when((r >= 3) & (f <= 2) & (m >= 3), "Promising")
        .when(first[1], first[0])
        .when(second[1], second[0])
        .when((r <= 2) & (f <= 2), "Lost")
        .otherwise("Need Attention")
    )


def rfm_measures(tx: DataFrame, as_of=None, profile: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per customer_id of ``tx``: recency_days, frequency, exact monetary value, and the profile's columns in ``keep``."""
    prof = profile if profile is not None else customer_profile(tx)
    if isinstance(as_of, str) and as_of == LATEST:
        prof = attach_one_row(prof, max_date(tx))
        as_of = F.col("ref_date")
    return prof.select(
        "customer_id",
        F.datediff(as_of_column(as_of), "last_purchase").cast("bigint").alias("recency_days"),
        F.col("n_tx").cast("bigint").alias("frequency"),
        F.col("revenue").alias("monetary_exact"),
        *keep,
    )


def score_measures(
    measures: DataFrame,
    recent_is_high: bool = False,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add r_score, f_score and m_score: quintiles over all rows of ``measures``.

    Ascending with NULLs first and ties broken by customer_id ascending; with
    ``recent_is_high`` recency is ranked descending so recent buyers score 5.
    """
    ident = SortKey("customer_id")
    specs = [
        ([SortKey("recency_days", descending=recent_is_high), ident], 5, "r_score"),
        ([SortKey("frequency"), ident], 5, "f_score"),
        ([SortKey("monetary_exact"), ident], 5, "m_score"),
    ]
    scored, _ = with_ntiles(measures, specs, rows_per_bucket)
    return scored


def rfm_scores(
    tx: DataFrame,
    as_of=None,
    recent_is_high: bool = False,
    specific_first: bool = False,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    keep_exact: bool = False,
    profile: DataFrame | None = None,
) -> DataFrame:
    """RFM scores and segment for every customer_id of ``tx`` (NULL id is one customer)."""
    scored = score_measures(rfm_measures(tx, as_of, profile), recent_is_high, rows_per_bucket)
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    cols = [
        "customer_id",
        "recency_days",
        "frequency",
        round_money("monetary_exact").alias("monetary"),
        "r_score",
        "f_score",
        "m_score",
        round_ratio(r + f + m, F.lit(3), 2).alias("rfm_avg_score"),
        segment_of(r, f, m, specific_first).alias("customer_segment"),
    ]
    if keep_exact:
        cols.append("monetary_exact")
    return scored.select(*cols)


def rfm_scores_corrected(tx: DataFrame, as_of=None, rows_per_bucket: int = ROWS_PER_BUCKET, **kw) -> DataFrame:
    """RFM scores with recent buyers scoring high and 'Cant Lose Them' reachable."""
    return rfm_scores(tx, as_of, recent_is_high=True, specific_first=True, rows_per_bucket=rows_per_bucket, **kw)


def summarize_segments(scores: DataFrame) -> DataFrame:
    """Size, revenue and mean behaviour per segment of a scored table (with ``monetary_exact``)."""
    per = scores.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("num_customers"),
        F.sum("monetary_exact").alias("_rev"),
        F.count("monetary_exact").alias("_n_rev"),
        F.sum("frequency").alias("_freq"),
        F.count("frequency").alias("_n_freq"),
        F.sum("recency_days").alias("_rec"),
        F.count("recency_days").alias("_n_rec"),
    )
    # At most eight segment rows.
    everyone = Window.partitionBy()
    return per.select(
        "customer_segment",
        "num_customers",
        pct(F.col("num_customers"), F.sum("num_customers").over(everyone), 1).alias("pct_customers"),
        round_money("_rev").alias("total_revenue"),
        pct(F.col("_rev"), F.sum("_rev").over(everyone), 1).alias("pct_revenue"),
        round_ratio("_rev", "_n_rev", 2).alias("avg_clv"),
        round_ratio("_freq", "_n_freq", 1).alias("avg_frequency"),
        round_ratio("_rec", "_n_rec", 0).alias("avg_recency_days"),
        F.col("_rev"),
    ).orderBy(F.col("_rev").desc_nulls_last(), "customer_segment").drop("_rev")


def rfm_segment_summary(tx: DataFrame, as_of=None, rows_per_bucket: int = ROWS_PER_BUCKET, **kw) -> DataFrame:
    """Size, revenue and average behaviour of each RFM segment."""
    return summarize_segments(rfm_scores(tx, as_of, rows_per_bucket=rows_per_bucket, keep_exact=True, **kw))


def rfm_segment_summary_corrected(tx: DataFrame, as_of=None, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Segment summary over the corrected scores."""
    return summarize_segments(rfm_scores_corrected(tx, as_of, rows_per_bucket=rows_per_bucket, keep_exact=True))


def approx_rfm_scores(tx: DataFrame, as_of=None, accuracy: int = 10000, profile=None) -> DataFrame:
    """RFM scores from approximate quintile cut points, for a cheap refresh.

    Cut points come from ``percentile_approx`` in one aggregate; a value's score
    is 1 plus the number of cut points below it, so equal values score alike
    and scores never fall as a measure grows.  NULL measures score 1.
    """
    m = rfm_measures(tx, as_of, profile)
    probs = F.array(*[F.lit(p) for p in (0.2, 0.4, 0.6, 0.8)])
    cuts = m.agg(
        F.percentile_approx("recency_days", probs, accuracy).alias("_cr"),
        F.percentile_approx("frequency", probs, accuracy).alias("_cf"),
        F.percentile_approx("monetary_exact", probs, accuracy).alias("_cm"),
    )
    joined = attach_one_row(m, cuts)

    def score(value: str, cut: str) -> Column:
        above = sum((F.when(F.col(value) > F.col(cut)[i], 1).otherwise(0) for i in range(4)), F.lit(0))
        return F.when(F.col(value).isNull(), F.lit(1)).otherwise(F.lit(1) + above).cast("bigint")

    scored = joined.select(
        "customer_id",
        score("recency_days", "_cr").alias("r_score"),
        score("frequency", "_cf").alias("f_score"),
        score("monetary_exact", "_cm").alias("m_score"),
    )
    return scored.withColumn("customer_segment", segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score")))


# Reference SQL (DuckDB over the raw tables) stating what the scores are, with
# as_of the latest purchase date in the data.
def _rfm_scores_sql(corrected: bool) -> str:
    recency_order = "recency_days DESC NULLS FIRST" if corrected else "recency_days ASC NULLS FIRST"
    cant_lose = "WHEN r_score <= 2 AND f_score >= 4 AND m_score >= 4 THEN 'Cant Lose Them'"
    at_risk = "WHEN r_score <= 2 AND f_score >= 3 AND m_score >= 3 THEN 'At Risk'"
    risk_rules = f"{cant_lose}\n            {at_risk}" if corrected else f"{at_risk}\n            {cant_lose}"
    return with_clean(f"""
SELECT customer_id, recency_days, frequency, CAST(round(revenue, 2) AS DOUBLE) AS monetary,
       r_score, f_score, m_score, {rr('r_score + f_score + m_score', '3', 2)} AS rfm_avg_score,
       CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
            WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal Customers'
            WHEN r_score >= 4 AND f_score <= 2 THEN 'New Customers'
            WHEN r_score >= 3 AND f_score <= 2 AND m_score >= 3 THEN 'Promising'
            {risk_rules}
            WHEN r_score <= 2 AND f_score <= 2 THEN 'Lost'
            ELSE 'Need Attention' END AS customer_segment
FROM (
  SELECT *, CAST(ntile(5) OVER (ORDER BY {recency_order}, customer_id ASC NULLS FIRST) AS BIGINT) AS r_score,
            CAST(ntile(5) OVER (ORDER BY frequency ASC NULLS FIRST, customer_id ASC NULLS FIRST) AS BIGINT) AS f_score,
            CAST(ntile(5) OVER (ORDER BY revenue ASC NULLS FIRST, customer_id ASC NULLS FIRST) AS BIGINT) AS m_score
  FROM (SELECT customer_id, CAST(date_diff('day', last_purchase, (SELECT max(transaction_date) FROM P)) AS BIGINT) AS recency_days,
               CAST(n_tx AS BIGINT) AS frequency, revenue FROM PROFILE) m
) s
""")


RFM_SCORES_SQL = _rfm_scores_sql(corrected=False)
RFM_SCORES_CORRECTED_SQL = _rfm_scores_sql(corrected=True)

def _segment_summary_sql(scores_sql: str) -> str:
    return f"""
SELECT customer_segment, CAST(count(*) AS BIGINT) AS num_customers,
       {rr('100 * count(*)', 'sum(count(*)) OVER ()', 1)} AS pct_customers,
       CAST(round(sum(monetary), 2) AS DOUBLE) AS total_revenue,
       {rr('100 * sum(monetary)', 'sum(sum(monetary)) OVER ()', 1, 2, 2)} AS pct_revenue,
       {rr('sum(monetary)', 'count(monetary)', 2, 2, 0)} AS avg_clv,
       {rr('sum(frequency)', 'count(frequency)', 1)} AS avg_frequency,
       {rr('sum(recency_days)', 'count(recency_days)', 0)} AS avg_recency_days
FROM ({scores_sql}) s
GROUP BY customer_segment
"""


RFM_SEGMENT_SUMMARY_SQL = _segment_summary_sql(RFM_SCORES_SQL)
RFM_SEGMENT_SUMMARY_CORRECTED_SQL = _segment_summary_sql(RFM_SCORES_CORRECTED_SQL)
