"""Category affinity: which product categories the same customers buy.

Pairs are counted over category *sets*, not over customers: each customer's
distinct categories become one sorted array (its size is bounded by the number
of categories, however many purchases the customer made), customers are
counted per distinct array, and the pairs of each distinct array are emitted
once, weighted by that count.  Work after the first aggregate therefore grows
with the variety of baskets, not with the number of customers or purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exact import pct, round_ratio
from ..functions.sqltext import rr, with_clean
from ..operators.profile import attach_one_row


def customer_baskets(tx: DataFrame) -> DataFrame:
    """The sorted distinct categories of every customer: customer_id, basket."""
    held = tx.filter(F.col("customer_id").isNotNull() & F.col("category").isNotNull()).select(
        "customer_id", "category"
    ).distinct()
    return held.groupBy("customer_id").agg(F.array_sort(F.collect_list("category")).alias("basket"))


def category_baskets(tx: DataFrame) -> DataFrame:
    """Distinct sorted category sets with the number of customers holding each."""
    return customer_baskets(tx).groupBy("basket").agg(F.count(F.lit(1)).alias("customers"))


def _basket_pairs(basket):
    """Every (a, b) with a before b in a sorted array of two or more values."""
    n = F.size(basket)
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda i: F.transform(
                F.slice(basket, i + 1, n), lambda b: F.struct(F.element_at(basket, i).alias("a"), b.alias("b"))
            ),
        )
    )


def category_affinity(tx: DataFrame) -> DataFrame:
    """One row per pair of categories bought by a common customer (a < b by code point).

    both_buyers: customers who bought both; support_pct: 100 x both / all
    customers with a category; confidence_a_to_b_pct: 100 x both / buyers(a);
    lift: both x N / (buyers(a) x buyers(b)).
    """
    baskets = category_baskets(tx)
    total = baskets.agg(F.sum("customers").alias("n_customers"))
    buyers = baskets.select(F.explode("basket").alias("category"), "customers").groupBy("category").agg(
        F.sum("customers").alias("buyers")
    )
    pairs = (
        baskets.filter(F.size("basket") >= 2)
        .select(F.explode(_basket_pairs(F.col("basket"))).alias("p"), "customers")
        .groupBy(F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b"))
        .agg(F.sum("customers").alias("both_buyers"))
    )
    a = buyers.select(F.col("category").alias("category_a"), F.col("buyers").alias("_buyers_a"))
    b = buyers.select(F.col("category").alias("category_b"), F.col("buyers").alias("_buyers_b"))
    joined = attach_one_row(pairs.join(a, "category_a").join(b, "category_b"), total)
    both = F.col("both_buyers")
    return joined.select(
        "category_a",
        "category_b",
        both.cast("bigint").alias("both_buyers"),
        pct(both, F.col("n_customers"), 2).alias("support_pct"),
        pct(both, F.col("_buyers_a"), 2).alias("confidence_a_to_b_pct"),
        round_ratio(both * F.col("n_customers"), F.col("_buyers_a") * F.col("_buyers_b"), 4).alias("lift"),
    )


def cross_sell_recommendations(customers: DataFrame, tx: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` categories to offer each known customer next.

    A category the customer lacks scores the greatest share of buyers of one of
    their categories, ``because_of``, who bought it too.  Customers with equal
    categories get equal offers, so these are worked out once per basket.
    """
    baskets = category_baskets(tx)
    pairs = baskets.filter(F.size("basket") >= 2).select(F.explode(_basket_pairs(F.col("basket"))).alias("p"), "customers")
    both_ways = F.array(F.struct(F.col("p.a").alias("a"), F.col("p.b").alias("c")), F.struct(F.col("p.b").alias("a"), F.col("p.a").alias("c")))
    both = pairs.select(F.inline(both_ways), "customers").groupBy("a", "c").agg(F.sum("customers").alias("both"))
    buyers = baskets.select(F.explode("basket").alias("a"), "customers").groupBy("a").agg(F.sum("customers").alias("buyers"))
    # 19 decimals tell all shares of fewer than a billion buyers apart
    exact = F.col("both").cast("decimal(18,0)") / F.col("buyers").cast("decimal(18,0)")
    shares = both.join(buyers, "a").select("a", "c", exact.alias("exact"), (F.col("both") / F.col("buyers")).alias("score"))

    offers = baskets.select("basket", F.explode("basket").alias("a")).join(shares, "a").filter(~F.array_contains("basket", F.col("c")))
    best = offers.groupBy("basket", "c").agg(F.min(F.struct((-F.col("exact")).alias("order"), "a", "score")).alias("best"))
    rank = F.row_number().over(Window.partitionBy("basket").orderBy("best.order", "c"))
    ranked = best.withColumn("rank", rank).filter(F.col("rank") <= k)
    per_basket = ranked.groupBy("basket").agg(
        F.collect_list(F.struct("rank", F.col("c").alias("category"), "best.score", F.col("best.a").alias("because_of"))).alias("offers")
    )
    known = customer_baskets(tx).join(customers.select("customer_id"), "customer_id")
    return known.join(per_basket, "basket").select("customer_id", F.inline("offers"))


CROSS_SELL_RECOMMENDATIONS_SQL = with_clean(
    """
SELECT customer_id, CAST(rank AS INT) AS rank, category, score, because_of FROM ranked WHERE rank <= 3
""",
    """
held AS (SELECT DISTINCT customer_id, category FROM P WHERE customer_id IS NOT NULL AND category IS NOT NULL),
b AS (SELECT category, count(*) AS buyers FROM held GROUP BY category),
shares AS (
  SELECT x.category AS a, y.category AS c, count(*) / any_value(b.buyers) AS score
  FROM held x JOIN held y ON x.customer_id = y.customer_id AND x.category <> y.category JOIN b ON b.category = x.category
  GROUP BY 1, 2
),
offers AS (
  SELECT h.customer_id, s.c AS category, s.score, s.a AS because_of,
         row_number() OVER (PARTITION BY h.customer_id, s.c ORDER BY s.score DESC, s.a) AS place
  FROM held h JOIN C ON C.customer_id = h.customer_id JOIN shares s ON s.a = h.category
  WHERE NOT EXISTS (SELECT 1 FROM held o WHERE o.customer_id = h.customer_id AND o.category = s.c)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, category) AS rank FROM offers WHERE place = 1
)
""",
)

CATEGORY_AFFINITY_SQL = with_clean(
    f"""
SELECT pairs.category_a, pairs.category_b, pairs.both_buyers,
       {rr('100 * both_buyers', 'n.n', 2)} AS support_pct,
       {rr('100 * both_buyers', 'ba.buyers', 2)} AS confidence_a_to_b_pct,
       {rr('both_buyers * n.n', 'ba.buyers * bb.buyers', 4)} AS lift
FROM pairs, n, b ba, b bb
WHERE ba.category = pairs.category_a AND bb.category = pairs.category_b
""",
    """
held AS (SELECT DISTINCT customer_id, category FROM P WHERE customer_id IS NOT NULL AND category IS NOT NULL),
n AS (SELECT count(DISTINCT customer_id) AS n FROM held),
b AS (SELECT category, count(*) AS buyers FROM held GROUP BY category),
pairs AS (
  SELECT x.category AS category_a, y.category AS category_b, CAST(count(*) AS BIGINT) AS both_buyers
  FROM held x JOIN held y ON x.customer_id = y.customer_id AND x.category < y.category
  GROUP BY 1, 2
)
""",
)
