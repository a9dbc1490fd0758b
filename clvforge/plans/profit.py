"""Profit: what customers paid less the cost of the goods and of fulfilment.

Costs reach the books after the purchase and may be posted again; the latest
posting counts.  A purchase is costed when its amount and both costs are known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import text
from ..functions.exact import pct
from ..functions.sqltext import dimension, rr, with_clean
from ..operators.cleaning import dealt_by, latest_version

MONEY_SUM = T.DecimalType(28, 2)


def _sum_or_zero(amount) -> F.Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_SUM)


def purchase_profit(tx: DataFrame, costs: DataFrame) -> DataFrame:
    """Purchases of known customers: customer_id, transaction_date, gross_amount and profit (NULL if not costed)."""
    posted = latest_version(dealt_by(costs, "transaction_id"), "transaction_id", "posted_on")
    profit = F.col("gross_amount") - F.col("product_cost") - F.col("fulfilment_cost")
    known = tx.filter(F.col("customer_id").isNotNull()).join(posted, "transaction_id", "left")
    return known.select("customer_id", "transaction_date", "gross_amount", profit.alias("profit"))


def profit_clv(customers: DataFrame, tx: DataFrame, costs: DataFrame) -> DataFrame:
    """Lifetime profit and margin of every customer, with the purchases that have no known cost beside it."""
    costed = F.col("profit").isNotNull()
    per_customer = purchase_profit(tx, costs).groupBy("customer_id").agg(
        F.count("profit").alias("costed_transactions"),
        _sum_or_zero(F.when(costed, F.col("gross_amount"))).alias("costed_revenue"),
        _sum_or_zero("profit").alias("profit"),
        F.count(F.when(~costed, 1)).alias("uncosted_transactions"),
        _sum_or_zero(F.when(~costed, F.col("gross_amount"))).alias("uncosted_revenue"),
    )
    every = customers.select("customer_id").join(per_customer, "customer_id", "left").na.fill(0)
    margin = F.when(F.col("costed_revenue") > 0, pct("profit", "costed_revenue", 2))
    return every.select(
        "customer_id", "costed_transactions", "costed_revenue", "profit", margin.alias("margin_pct"),
        "uncosted_transactions", "uncosted_revenue",
    )


def channel_profit_and_loss(customers: DataFrame, tx: DataFrame, costs: DataFrame, channel_spend: DataFrame) -> DataFrame:
    """Revenue, gross profit, marketing spend and contribution of each acquisition channel per month.

    Purchases are summed per customer and month before the channel is joined,
    so a customer with very many purchases is one row per month there.
    """
    costed, month = F.col("profit").isNotNull(), F.trunc("transaction_date", "month").alias("month")
    monthly = purchase_profit(tx, costs).groupBy("customer_id", month).agg(
        F.sum("gross_amount").alias("revenue"),
        F.sum("profit").alias("gross_profit"),
        F.sum(F.when(~costed, F.col("gross_amount"))).alias("uncosted_revenue"),
    )
    earned = monthly.join(customers.select("customer_id", "acquisition_channel"), "customer_id").drop("customer_id")
    spent = channel_spend.select(text.dimension("channel").alias("acquisition_channel"), F.trunc("month", "month").alias("month"), "spend")
    out = earned.unionByName(spent, allowMissingColumns=True).groupBy("acquisition_channel", "month").agg(
        *[_sum_or_zero(c).alias(c) for c in ("revenue", "gross_profit", "uncosted_revenue")],
        F.sum("spend").cast(MONEY_SUM).alias("marketing_spend"),
    )
    return out.withColumn("contribution", (F.col("gross_profit") - F.col("marketing_spend")).cast(MONEY_SUM))


_COSTED = """
K AS (
  SELECT P.*, gross_amount - product_cost - fulfilment_cost AS profit
  FROM P LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY posted_on DESC) AS rn FROM purchase_costs
  ) c ON c.transaction_id = P.transaction_id AND rn = 1
)
"""

# Reference SQL (DuckDB over the raw tables).
PROFIT_CLV_SQL = with_clean(f"""
SELECT customer_id, n, costed, profit, CASE WHEN costed > 0 THEN {rr('100 * profit', 'costed', 2, 2, 2)} END, m, uncosted
FROM (
  SELECT C.customer_id, count(profit) AS n,
         coalesce(sum(gross_amount) FILTER (profit IS NOT NULL), 0) AS costed, coalesce(sum(profit), 0) AS profit,
         count(transaction_id) FILTER (profit IS NULL) AS m,
         coalesce(sum(gross_amount) FILTER (profit IS NULL), 0) AS uncosted
  FROM C LEFT JOIN K ON K.customer_id = C.customer_id GROUP BY C.customer_id
) s
""", _COSTED)

CHANNEL_PROFIT_AND_LOSS_SQL = with_clean(f"""
SELECT coalesce(e.channel, s.channel), coalesce(e.month, s.month), coalesce(revenue, 0), coalesce(profit, 0),
       coalesce(uncosted, 0), spend, coalesce(profit, 0) - spend
FROM (
  SELECT acquisition_channel AS channel, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
         sum(gross_amount) AS revenue, sum(profit) AS profit, sum(gross_amount) FILTER (profit IS NULL) AS uncosted
  FROM K JOIN C ON K.customer_id = C.customer_id GROUP BY ALL
) e FULL JOIN (
  SELECT {dimension('channel')} AS channel, CAST(date_trunc('month', month) AS DATE) AS month, sum(spend) AS spend
  FROM channel_spend GROUP BY ALL
) s ON e.channel IS NOT DISTINCT FROM s.channel AND e.month IS NOT DISTINCT FROM s.month
""", _COSTED)
