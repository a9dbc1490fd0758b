"""Complete costs of every purchase, with estimates where none were posted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.exact import round_ratio_dec
from ..functions.sqltext import rr, with_clean
from ..operators.cleaning import dealt_by, latest_version
from ..operators.filling import with_last_known

MONEY = T.DecimalType(28, 2)


def estimated_purchase_costs(tx: DataFrame, costs: DataFrame) -> DataFrame:
    """Product and fulfilment cost of every purchase, each with a flag that says whether it is an estimate.

    A missing cost is taken from the nearest earlier purchase of the category
    that has it posted: the fulfilment cost as it is, the product cost in
    proportion to the amounts paid.  Estimates are never passed on.  Purchases
    without a date neither give nor get estimates, and a cost stays null where
    nothing earlier is known or the purchase's own amount is null.
    """
    posted = latest_version(dealt_by(costs.select("transaction_id", "product_cost", "fulfilment_cost", "posted_on"), "transaction_id"), "transaction_id", "posted_on")
    rows = tx.select("transaction_id", "transaction_date", "category", "gross_amount").join(posted.drop("posted_on"), "transaction_id", "left")
    fair = F.col("product_cost").isNotNull() & (F.col("gross_amount") > 0)
    known = with_last_known(
        rows.filter(F.col("transaction_date").isNotNull()), "category", ["transaction_date", "transaction_id"],
        {"like": F.when(fair, F.struct("product_cost", "gross_amount")), "fulfilment_known": F.col("fulfilment_cost")},
    )
    undated = rows.filter(F.col("transaction_date").isNull())
    every = known.unionByName(undated, allowMissingColumns=True)
    in_proportion = round_ratio_dec(F.col("gross_amount") * F.col("like.product_cost"), "like.gross_amount", 2)
    product, fulfilment = F.coalesce("product_cost", in_proportion), F.coalesce("fulfilment_cost", "fulfilment_known")
    return every.select(
        "transaction_id",
        product.cast(MONEY).alias("product_cost"), (F.col("product_cost").isNull() & product.isNotNull()).alias("product_estimated"),
        fulfilment.cast(MONEY).alias("fulfilment_cost"), (F.col("fulfilment_cost").isNull() & fulfilment.isNotNull()).alias("fulfilment_estimated"),
    )


# One sorted pass per category, over all of its purchases.
ESTIMATED_PURCHASE_COSTS_SQL = with_clean(
    f"""
SELECT transaction_id,
       CAST(coalesce(product_cost, {rr('gross_amount * like_cost', 'like_amount', 2, 4, 2)}) AS DECIMAL(28,2)) AS product_cost,
       product_cost IS NULL AND gross_amount IS NOT NULL AND like_cost IS NOT NULL AS product_estimated,
       CAST(coalesce(fulfilment_cost, like_fulfilment) AS DECIMAL(28,2)) AS fulfilment_cost,
       fulfilment_cost IS NULL AND like_fulfilment IS NOT NULL AS fulfilment_estimated
FROM (
  SELECT *,
         CASE WHEN transaction_date IS NOT NULL THEN last_value(CASE WHEN gross_amount > 0 THEN product_cost END IGNORE NULLS) OVER w END AS like_cost,
         CASE WHEN transaction_date IS NOT NULL THEN last_value(CASE WHEN product_cost IS NOT NULL AND gross_amount > 0 THEN gross_amount END IGNORE NULLS) OVER w END AS like_amount,
         CASE WHEN transaction_date IS NOT NULL THEN last_value(fulfilment_cost IGNORE NULLS) OVER w END AS like_fulfilment
  FROM P LEFT JOIN POSTED USING (transaction_id)
  WINDOW w AS (PARTITION BY category, transaction_date IS NULL ORDER BY transaction_date, transaction_id ROWS UNBOUNDED PRECEDING)
) t
""",
    """
POSTED AS (
  SELECT transaction_id, product_cost, fulfilment_cost
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY posted_on DESC) AS rn FROM purchase_costs) c
  WHERE rn = 1
)
""",
)
