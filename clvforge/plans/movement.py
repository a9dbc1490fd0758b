"""How the customer base and the reported revenue moved from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.exact import pct
from ..functions.sqltext import rr, with_clean
from ..operators.cleaning import latest_version
from ..operators.profile import attach_one_row, max_date

MONEY_SUM = T.DecimalType(28, 2)
CYCLE_DAYS = 246


def customer_base_movement(tx: DataFrame, cycle_days: int = CYCLE_DAYS) -> DataFrame:
    """New, reactivated and lapsed customers of every month, with the active base before and after.

    A customer is active on a day if the latest purchase up to it is at most
    ``cycle_days`` old.  Each purchase day keeps its customer active at a few
    month ends, so the work grows with purchase days and not with customers
    times months.
    """
    days = tx.filter("customer_id IS NOT NULL AND transaction_date IS NOT NULL").select("customer_id", F.col("transaction_date").alias("day")).distinct()
    history = Window.partitionBy("customer_id").orderBy("day")
    spells = attach_one_row(days.select("*", F.lead("day").over(history).alias("next"), (F.row_number().over(history) == 1).alias("first")), max_date(tx))
    last = F.least(F.date_add("day", cycle_days), F.date_sub("next", 1), "ref_date")
    one_month = F.expr("INTERVAL 1 MONTH")
    months = spells.select("*", last.alias("last"), F.explode(F.sequence(F.trunc("day", "month"), F.trunc(last, "month"), one_month)).alias("month"))
    ended = months.filter(F.least(F.last_day("month"), "ref_date").between(F.col("day"), F.col("last")))
    new = F.col("first") & (F.col("month") == F.trunc("day", "month"))
    closing = ended.select("customer_id", "month", F.lit(0).alias("before"), F.lit(1).alias("after"), new.cast("int").alias("new"))
    # who is active at the end of a month opens the next one
    opening = ended.select("customer_id", F.add_months("month", 1).alias("month"), F.lit(1).alias("before"), F.lit(0).alias("after"), F.lit(0).alias("new"))
    # a customer's first month counts as new even if a later purchase of that month is the latest
    began = spells.filter("first").select("customer_id", F.trunc("day", "month").alias("month"), F.lit(0).alias("before"), F.lit(0).alias("after"), F.lit(1).alias("new"))
    each = closing.union(opening).union(began).groupBy("customer_id", "month").agg(*[F.max(c).alias(c) for c in ("before", "after", "new")])
    count = lambda condition: F.count(F.when(F.expr(condition), 1))
    moved = each.groupBy("month").agg(
        F.sum("before").alias("opening"),
        count("after = 1 AND before = 0 AND new = 1").alias("new_customers"),
        count("after = 1 AND before = 0 AND new = 0").alias("reactivated"),
        count("before = 1 AND after = 0").alias("lapsed"),
        F.sum("after").alias("closing"),
    )
    span = attach_one_row(days.agg(F.min("day").alias("start")), max_date(tx))
    calendar = span.select(F.explode(F.sequence(F.trunc("start", "month"), F.trunc("ref_date", "month"), one_month)).alias("month"))
    return calendar.join(moved, "month", "left").na.fill(0).select(
        "month", "opening", "new_customers", "reactivated", "lapsed", "closing", pct("lapsed", "opening", 2).alias("churn_rate_pct")
    )


def revenue_restatements(purchases: DataFrame) -> DataFrame:
    """How each month's revenue stood at every month-end closing that changed it.

    Takes the raw purchase log with all versions.  A version adds its purchase
    at the closing of the month that loaded it and takes the former one back, so
    only changes are summed and no closing is computed from the whole log.
    """
    closing = F.trunc("loaded_at", "month").alias("closing_month")
    versions = latest_version(purchases.select("transaction_id", "transaction_date", "gross_amount", "loaded_at", closing), ["transaction_id", "closing_month"], "loaded_at")
    value = lambda sign: F.struct(F.trunc("transaction_date", "month").alias("purchase_month"), F.coalesce("gross_amount", F.lit(0)).alias("amount"), F.lit(sign).alias("sign"))
    former = F.lag(value(-1)).over(Window.partitionBy("transaction_id").orderBy("closing_month"))
    signed = versions.select("closing_month", F.array(value(1), former).alias("both")).select("closing_month", F.inline("both"))
    changes = signed.filter("purchase_month IS NOT NULL").groupBy("purchase_month", "closing_month").agg(
        F.sum("sign").alias("added"), F.sum(F.col("amount") * F.col("sign")).cast(MONEY_SUM).alias("revenue_change")
    )
    # one row per pair of months from here on
    so_far = Window.partitionBy("purchase_month").orderBy("closing_month")
    return changes.filter("added <> 0 OR revenue_change <> 0").select(
        "purchase_month", "closing_month",
        F.sum("added").over(so_far).alias("transactions"),
        F.sum("revenue_change").over(so_far).cast(MONEY_SUM).alias("revenue"),
        "revenue_change",
    )


# Reference SQL (DuckDB over the raw tables): every month end and every closing by itself.
CUSTOMER_BASE_MOVEMENT_SQL = with_clean(f"""
SELECT month, opening, new_customers, reactivated, lapsed, closing, {rr('100 * lapsed', 'opening', 2)}
FROM (
  SELECT month, count(*) FILTER (was) AS opening,
         count(*) FILTER (now AND NOT was AND first_day >= month) AS new_customers,
         count(*) FILTER (now AND NOT was AND first_day < month) AS reactivated,
         count(*) FILTER (was AND NOT now) AS lapsed, count(*) FILTER (now) AS closing
  FROM (
    SELECT month, customer_id, min(d) AS first_day,
           coalesce(max(d) FILTER (d <= e) >= e - {CYCLE_DAYS}, false) AS now,
           coalesce(max(d) FILTER (d < month) >= month - 1 - {CYCLE_DAYS}, false) AS was
    FROM M, K GROUP BY month, customer_id, e
  ) a GROUP BY month
) s
""", """
K AS (SELECT DISTINCT customer_id, transaction_date AS d FROM P WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
M AS (
  SELECT CAST(m AS DATE) AS month, least(last_day(CAST(m AS DATE)), (SELECT max(transaction_date) FROM P)) AS e
  FROM (SELECT unnest(generate_series(date_trunc('month', (SELECT min(d) FROM K)), (SELECT max(transaction_date) FROM P), INTERVAL 1 MONTH)) AS m) g
)
""")

REVENUE_RESTATEMENTS_SQL = """
WITH L AS (SELECT DISTINCT CAST(date_trunc('month', loaded_at) AS DATE) AS closing FROM purchases),
V AS (
  SELECT closing, transaction_id, arg_max({'d': transaction_date, 'a': gross_amount}, loaded_at) AS v
  FROM L JOIN purchases ON loaded_at < closing + INTERVAL 1 MONTH GROUP BY closing, transaction_id
),
S AS (
  SELECT CAST(date_trunc('month', v.d) AS DATE) AS month, closing, count(*) AS n, sum(coalesce(v.a, 0)) AS revenue
  FROM V WHERE v.d IS NOT NULL GROUP BY ALL
),
G AS (
  SELECT m.month, L.closing, coalesce(n, 0) AS n, coalesce(revenue, 0) AS revenue
  FROM (SELECT DISTINCT month FROM S) m CROSS JOIN L LEFT JOIN S ON S.month = m.month AND S.closing = L.closing
)
SELECT month, closing, n, revenue, revenue - before FROM (
  SELECT *, lag(n, 1, 0) OVER w AS n_before, lag(revenue, 1, 0) OVER w AS before FROM G WINDOW w AS (PARTITION BY month ORDER BY closing)
) d WHERE n <> n_before OR revenue <> before
"""
