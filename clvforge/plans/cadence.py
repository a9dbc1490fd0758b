"""Purchase rhythm: gaps between purchases, trailing spend, returns after idle spells.

A customer's purchases in date order are needed here, but a window over all
rows of one customer would put a customer with a large share of all purchases
into one task.  These analyses window over ``daily_activity`` instead: one row
per customer and purchase day.  Several purchases on one day contribute gaps
of 0, counted from the day's row count, so the result is exactly that of a
window over individual rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.exact import pct, round_double, round_ratio, sample_stddev_from_moments
from ..functions.sqltext import rr, with_clean
from ..operators.profile import attach_one_row, daily_activity, max_date
from .breakdowns import exact_median

DEFAULT_CYCLE_DAYS = 246


def day_gaps(tx: DataFrame, known_ids_only: bool = False) -> DataFrame:
    """Per (customer_id, purchase day): ``gap`` in days since the customer's previous
    purchase day (NULL on the first), ``same_day_gaps`` (day_rows - 1 zero gaps)."""
    src = tx.filter(F.col("customer_id").isNotNull()) if known_ids_only else tx
    days = daily_activity(src)
    w = Window.partitionBy("customer_id").orderBy("transaction_date")
    return days.withColumn("gap", F.datediff("transaction_date", F.lag("transaction_date").over(w)).cast("bigint")).withColumn(
        "same_day_gaps", (F.col("day_rows") - 1).cast("bigint")
    )


def purchase_cadence(tx: DataFrame) -> DataFrame:
    """Pooled statistics of the days between consecutive purchases (one row)."""
    g = day_gaps(tx)
    gap = F.col("gap")
    z = F.col("same_day_gaps")
    moments = g.agg(
        (F.sum(F.when(gap.isNotNull(), 1).otherwise(0)) + F.sum(z)).alias("_n"),
        F.sum(gap).alias("_s1"),
        F.sum(gap * gap).alias("_s2"),
        F.min(F.least(gap, F.when(z > 0, F.lit(0)))).alias("_min"),
        F.max(gap).alias("_max"),
        F.sum(F.when(gap.between(0, 30), 1).otherwise(0) + z).alias("_u30"),
        F.sum(F.when(gap.between(31, 90), 1).otherwise(0)).alias("_u90"),
        F.sum(F.when(gap > 90, 1).otherwise(0)).alias("_o90"),
    )
    n = F.col("_n")
    has = n > 0
    s1 = F.coalesce(F.col("_s1"), F.lit(0))
    s2 = F.coalesce(F.col("_s2"), F.lit(0))
    return moments.select(
        F.when(has, round_ratio(s1, n, 0)).alias("avg_days_between_purchases"),
        F.when(has, F.col("_min")).cast("bigint").alias("min_days"),
        F.when(has, F.coalesce(F.col("_max"), F.lit(0))).cast("bigint").alias("max_days"),
        F.when(has, round_double(sample_stddev_from_moments(n, s1, s2), 0)).alias("stddev_days"),
        F.when(has, F.col("_u30")).cast("bigint").alias("gap_under_30d"),
        F.when(has, F.col("_u90")).cast("bigint").alias("gap_31_90d"),
        F.when(has, F.col("_o90")).cast("bigint").alias("gap_over_90d"),
    )


def _gap_values(g: DataFrame) -> DataFrame:
    """Each customer's individual gaps, as (customer_id, gap, multiplicity)."""
    spread = g.filter(F.col("gap").isNotNull()).select("customer_id", "gap", F.lit(1).cast("bigint").alias("_m"))
    zeros = g.filter(F.col("same_day_gaps") > 0).select(
        "customer_id", F.lit(0).cast("bigint").alias("gap"), F.col("same_day_gaps").alias("_m")
    )
    return spread.unionByName(zeros)


def weighted_median(values: DataFrame, group_cols: list[str], value_col: str, weight_col: str, out: str) -> DataFrame:
    """Middle value (or mean of the two middle values) per group, with multiplicities."""
    counted = values.groupBy(*group_cols, value_col).agg(F.sum(weight_col).alias("_c"))
    w = Window.partitionBy(*group_cols).orderBy(value_col)
    ranked = counted.select(
        *group_cols,
        value_col,
        "_c",
        F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_hi"),
        F.sum("_c").over(Window.partitionBy(*group_cols)).alias("_n"),
    )
    lo_pos = F.floor((F.col("_n") - 1) / 2)
    hi_pos = F.floor(F.col("_n") / 2)
    start = F.col("_hi") - F.col("_c")
    picked = ranked.select(
        *group_cols,
        F.when((start <= lo_pos) & (lo_pos < F.col("_hi")), F.col(value_col)).alias("_a"),
        F.when((start <= hi_pos) & (hi_pos < F.col("_hi")), F.col(value_col)).alias("_b"),
    )
    med = picked.groupBy(*group_cols).agg(F.max("_a").alias("_a"), F.max("_b").alias("_b"))
    return med.select(*group_cols, ((F.col("_a").cast("double") + F.col("_b").cast("double")) / 2).alias(out))


def customer_cadence(tx: DataFrame) -> DataFrame:
    """Each repeat buyer's own rhythm: gap count, mean and median gap, next due date."""
    g = day_gaps(tx, known_ids_only=True)
    per = g.groupBy("customer_id").agg(
        (F.sum("day_rows") - 1).cast("bigint").alias("gaps"),
        F.min("transaction_date").alias("_first"),
        F.max("transaction_date").alias("last_purchase"),
    ).filter(F.col("gaps") >= 1)
    span = F.datediff("last_purchase", "_first")
    med = weighted_median(_gap_values(g), ["customer_id"], "gap", "_m", "median_gap_days")
    out = per.join(med, "customer_id", "inner")
    mean = round_ratio(span, F.col("gaps"), 1)
    return out.select(
        "customer_id",
        "gaps",
        mean.alias("mean_gap_days"),
        "median_gap_days",
        "last_purchase",
        # from the published mean, so that readers can follow the date
        F.date_add("last_purchase", F.round(mean.cast("decimal(18,1)"), 0).cast("int")).alias("next_due_date"),
        span.alias("_span"),
    )


def customer_cadence_table(tx: DataFrame) -> DataFrame:
    """``customer_cadence`` with only its published columns."""
    return customer_cadence(tx).drop("_span")


def overdue_customers(customers: DataFrame, tx: DataFrame, factor: float = 2.0) -> DataFrame:
    """Known repeat buyers (two or more gaps) idle for at least ``factor`` x their mean gap."""
    cad = customer_cadence(tx).filter(F.col("gaps") >= 2)
    withref = attach_one_row(cad, max_date(tx))
    idle = F.datediff("ref_date", "last_purchase").cast("bigint")
    # days_idle / (span / gaps) = days_idle * gaps / span, exact.
    ratio = round_ratio(idle.cast(T.DecimalType(20, 0)) * F.col("gaps").cast(T.DecimalType(20, 0)), F.col("_span"), 2)
    scored = withref.select(
        "customer_id", "last_purchase", idle.alias("days_idle"), "mean_gap_days", ratio.alias("overdue_ratio")
    ).filter(F.col("overdue_ratio") >= F.lit(factor))
    return (
        customers.select("customer_id", "full_name", "acquisition_channel")
        .join(scored, "customer_id", "inner")
        .select("customer_id", "full_name", "acquisition_channel", "last_purchase", "days_idle", "mean_gap_days", "overdue_ratio")
        .orderBy(F.col("overdue_ratio").desc(), "customer_id")
    )


def reactivated_customers(tx: DataFrame, cycle_days: int = DEFAULT_CYCLE_DAYS) -> DataFrame:
    """Returns after an idle spell longer than ``cycle_days``, with the spend until the next return."""
    g = day_gaps(tx, known_ids_only=True)
    is_return = F.col("gap") > cycle_days
    w = Window.partitionBy("customer_id").orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, 0)
    seg = g.withColumn("_ret", F.when(is_return, 1).otherwise(0)).withColumn("_seg", F.sum("_ret").over(w))
    spells = seg.filter(F.col("_seg") > 0).groupBy("customer_id", "_seg").agg(
        F.min("transaction_date").alias("return_date"),
        F.max(F.when(F.col("_ret") == 1, F.col("gap"))).alias("idle_days"),
        F.sum("day_spend").cast(T.DecimalType(28, 2)).alias("spend_after"),
    )
    return spells.select("customer_id", "return_date", F.col("idle_days").cast("bigint"), "spend_after").orderBy(
        "customer_id", "return_date"
    )


def rolling_90d_spend(tx: DataFrame, days: int = 90) -> DataFrame:
    """For every purchase, the buyer's spend and purchases over the trailing ``days`` days."""
    daily = daily_activity(tx.filter(F.col("customer_id").isNotNull()))
    day_num = F.datediff("transaction_date", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("customer_id").orderBy(day_num).rangeBetween(-(days - 1), 0)
    trailing = daily.select(
        "customer_id",
        "transaction_date",
        F.sum("day_spend").over(w).cast(T.DecimalType(28, 2)).alias("spend_90d"),
        F.sum("day_rows").over(w).cast("bigint").alias("purchases_90d"),
    )
    rows = tx.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()).select(
        "transaction_id", "customer_id", "transaction_date"
    )
    return rows.join(trailing, ["customer_id", "transaction_date"], "inner").select(
        "transaction_id", "customer_id", "transaction_date", "spend_90d", "purchases_90d"
    )


def repeat_within_90d(tx: DataFrame, days: int = 90) -> DataFrame:
    """Share of each month's first-time buyers who buy again 1 to ``days`` days later."""
    daily = daily_activity(tx.filter(F.col("customer_id").isNotNull()))
    first = daily.groupBy("customer_id").agg(F.min("transaction_date").alias("_first"))
    repeat = (
        daily.join(first, "customer_id")
        .filter(
            (F.col("transaction_date") > F.col("_first")) & (F.col("transaction_date") <= F.date_add("_first", days))
        )
        .select("customer_id")
        .distinct()
        .withColumn("_rep", F.lit(1))
    )
    per = attach_one_row(first.join(repeat, "customer_id", "left"), max_date(tx))
    agg = per.groupBy(F.trunc("_first", "month").alias("first_month")).agg(
        F.count(F.lit(1)).alias("new_customers"),
        F.count("_rep").alias("repeaters"),
        F.sum(F.when(F.datediff("ref_date", "_first") < days, 1).otherwise(0)).cast("bigint").alias("censored"),
    )
    return agg.select(
        "first_month", "new_customers", "repeaters", pct(F.col("repeaters"), F.col("new_customers"), 1).alias("repeat_pct"),
        "censored",
    ).orderBy("first_month")


def category_transitions(tx: DataFrame) -> DataFrame:
    """How often a purchase in one category is followed by the same customer's next purchase in another.

    Purchases are ordered by date, then transaction_id.  Pairs inside one day
    come from a window over (customer, day); pairs across days link the last
    purchase of a day to the first of the customer's next purchase day, from a
    window over one row per customer and day.
    """
    rows = tx.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()).select(
        "customer_id", "transaction_date", "transaction_id", "category"
    )
    wd = Window.partitionBy("customer_id", "transaction_date").orderBy("transaction_id")
    within = rows.select(
        F.col("category").alias("from_category"), F.lead("category").over(wd).alias("to_category"),
        F.lead("transaction_id").over(wd).alias("_next"),
    ).filter(F.col("_next").isNotNull())
    ends = rows.groupBy("customer_id", "transaction_date").agg(
        F.min_by("category", "transaction_id").alias("_first_cat"),
        F.max_by("category", "transaction_id").alias("_last_cat"),
    )
    wc = Window.partitionBy("customer_id").orderBy("transaction_date")
    across = ends.select(
        F.col("_last_cat").alias("from_category"),
        F.lead("_first_cat").over(wc).alias("to_category"),
        F.lead("transaction_date").over(wc).alias("_next"),
    ).filter(F.col("_next").isNotNull())
    pairs = within.select("from_category", "to_category").unionByName(across.select("from_category", "to_category"))
    counts = pairs.groupBy("from_category", "to_category").agg(F.count(F.lit(1)).alias("transitions"))
    out_total = F.sum("transitions").over(Window.partitionBy("from_category"))
    return counts.withColumn("share_pct", pct(F.col("transitions"), out_total, 2)).orderBy(
        "from_category", F.col("transitions").desc(), "to_category"
    )


def first_category_value(tx: DataFrame) -> DataFrame:
    """Later value of customers by the category of their first purchase."""
    rows = tx.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    amount = F.coalesce(F.col("gross_amount"), F.lit(0).cast(T.DecimalType(18, 2)))
    per = rows.groupBy("customer_id").agg(
        F.min_by(F.struct("category", amount.alias("amt")), F.struct("transaction_date", "transaction_id")).alias("_f"),
        F.sum(amount).alias("_total"),
        F.count(F.lit(1)).alias("_rows"),
    )
    grouped = per.groupBy(F.col("_f.category").alias("first_category")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_total").alias("_t"),
        F.sum(F.col("_total") - F.col("_f.amt")).alias("_l"),
        F.sum("_rows").alias("_r"),
    )
    return grouped.select(
        "first_category",
        "customers",
        round_ratio("_t", "customers", 2).alias("avg_total_spend"),
        round_ratio("_l", "customers", 2).alias("avg_later_spend"),
        round_ratio("_r", "customers", 2).alias("avg_purchases"),
    ).orderBy(F.col("customers").desc(), "first_category")


# Reference SQL (DuckDB over the raw tables) stating what the analysis returns.
PURCHASE_CADENCE_SQL = with_clean(f"""
SELECT {rr('sum(gap)', 'count(gap)', 0)} AS avg_days_between_purchases,
       CAST(min(gap) AS BIGINT) AS min_days, CAST(max(gap) AS BIGINT) AS max_days,
       round(stddev_samp(gap), 0) AS stddev_days,
       CAST(sum(CASE WHEN gap <= 30 THEN 1 ELSE 0 END) AS BIGINT) AS gap_under_30d,
       CAST(sum(CASE WHEN gap > 30 AND gap <= 90 THEN 1 ELSE 0 END) AS BIGINT) AS gap_31_90d,
       CAST(sum(CASE WHEN gap > 90 THEN 1 ELSE 0 END) AS BIGINT) AS gap_over_90d
FROM (
  SELECT date_diff('day', lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date), transaction_date) AS gap
  FROM P WHERE transaction_date IS NOT NULL
) g WHERE gap IS NOT NULL
""")

_KNOWN_DATED = """
R AS (
  SELECT transaction_id, customer_id, transaction_date, gross_amount
  FROM P WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
)"""

REPEAT_WITHIN_90D_SQL = with_clean(f"""
SELECT CAST(date_trunc('month', first_date) AS DATE) AS first_month, CAST(count(*) AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE rep) AS BIGINT) AS repeaters,
       {rr('100 * count(*) FILTER (WHERE rep)', 'count(*)', 1)} AS repeat_pct,
       CAST(count(*) FILTER (WHERE date_diff('day', first_date, (SELECT max(transaction_date) FROM P)) < 90) AS BIGINT) AS censored
FROM (
  SELECT f.customer_id, f.first_date,
         bool_or(date_diff('day', f.first_date, r.transaction_date) BETWEEN 1 AND 90) AS rep
  FROM (SELECT customer_id, min(transaction_date) AS first_date FROM R GROUP BY 1) f
  JOIN R r ON r.customer_id = f.customer_id
  GROUP BY 1, 2
) x
GROUP BY 1
""", _KNOWN_DATED)

ROLLING_90D_SPEND_SQL = with_clean("""
SELECT a.transaction_id, a.customer_id, a.transaction_date,
       CAST(coalesce(sum(b.gross_amount), 0) AS DECIMAL(28,2)) AS spend_90d,
       CAST(count(*) AS BIGINT) AS purchases_90d
FROM R a JOIN R b
  ON b.customer_id = a.customer_id AND date_diff('day', b.transaction_date, a.transaction_date) BETWEEN 0 AND 89
GROUP BY 1, 2, 3
""", _KNOWN_DATED)

FIRST_CATEGORY_VALUE_SQL = with_clean(f"""
SELECT first_category, CAST(count(*) AS BIGINT) AS customers,
       {rr('sum(total)', 'count(*)', 2, 2, 0)} AS avg_total_spend,
       {rr('sum(later)', 'count(*)', 2, 2, 0)} AS avg_later_spend,
       {rr('sum(n)', 'count(*)', 2)} AS avg_purchases
FROM (
  SELECT customer_id, max(category) FILTER (WHERE rn = 1) AS first_category,
         sum(coalesce(gross_amount, 0)) AS total,
         sum(CASE WHEN rn > 1 THEN coalesce(gross_amount, 0) ELSE 0 END) AS later, count(*) AS n
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date, transaction_id) AS rn
        FROM P WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL) r
  GROUP BY 1
) c
GROUP BY 1
""")

CATEGORY_TRANSITIONS_SQL = with_clean(f"""
SELECT from_category, to_category, CAST(count(*) AS BIGINT) AS transitions,
       {rr('100 * count(*)', 'sum(count(*)) OVER (PARTITION BY from_category)', 2)} AS share_pct
FROM (
  SELECT category AS from_category,
         lead(category) OVER (PARTITION BY customer_id ORDER BY transaction_date, transaction_id) AS to_category,
         lead(transaction_id) OVER (PARTITION BY customer_id ORDER BY transaction_date, transaction_id) AS next_id
  FROM P WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
) t
WHERE next_id IS NOT NULL
GROUP BY 1, 2
""")

CUSTOMER_CADENCE_SQL = with_clean(f"""
SELECT customer_id, CAST(count(gap) AS BIGINT) AS gaps, {rr('sum(gap)', 'count(gap)', 1)} AS mean_gap_days,
       CAST(median(gap) AS DOUBLE) AS median_gap_days, max(transaction_date) AS last_purchase,
       CAST(max(transaction_date) + CAST(round(CAST({rr('sum(gap)', 'count(gap)', 1)} AS DECIMAL(18,1)), 0) AS INTEGER) AS DATE) AS next_due_date
FROM (
  SELECT customer_id, transaction_date,
         date_diff('day', lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date), transaction_date) AS gap
  FROM P WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
) g
GROUP BY customer_id
HAVING count(gap) > 0
""")

_GAPS = """
G AS (
  SELECT customer_id, transaction_date, gross_amount,
         date_diff('day', lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date), transaction_date) AS gap
  FROM P WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
)"""

OVERDUE_CUSTOMERS_SQL = with_clean(f"""
SELECT * FROM (
  SELECT g.customer_id, c.full_name, c.acquisition_channel, g.last_purchase,
         CAST(date_diff('day', g.last_purchase, (SELECT max(transaction_date) FROM P)) AS BIGINT) AS days_idle,
         {rr('g.span', 'g.gaps', 1)} AS mean_gap_days,
         {rr("date_diff('day', g.last_purchase, (SELECT max(transaction_date) FROM P)) * g.gaps", 'g.span', 2)} AS overdue_ratio
  FROM (SELECT customer_id, count(gap) AS gaps, sum(gap) AS span, max(transaction_date) AS last_purchase
        FROM G GROUP BY 1) g
  JOIN C c ON c.customer_id = g.customer_id
  WHERE g.gaps >= 2
) o
WHERE overdue_ratio >= 2
""", _GAPS)

REACTIVATED_CUSTOMERS_SQL = with_clean("""
SELECT r.customer_id, r.return_date, CAST(r.idle_days AS BIGINT) AS idle_days,
       CAST(coalesce(sum(x.gross_amount), 0) AS DECIMAL(28,2)) AS spend_after
FROM (
  SELECT customer_id, transaction_date AS return_date, gap AS idle_days,
         lead(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date) AS next_return
  FROM G WHERE gap > 246
) r
JOIN G x ON x.customer_id = r.customer_id AND x.transaction_date >= r.return_date
        AND (r.next_return IS NULL OR x.transaction_date < r.next_return)
GROUP BY 1, 2, 3
""", _GAPS)
