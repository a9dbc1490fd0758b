"""Which mix of channel, state and category explains how revenue changed over a year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.exact import round_ratio_dec
from ..functions.sqltext import rr, with_clean

ATTRIBUTES = ["acquisition_channel", "state", "category"]
YEAR = 365
MONEY = T.DecimalType(28, 2)
EXACT = T.DecimalType(38, 4)


def revenue_change_drivers(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Segments whose revenue moved apart from the whole, each told at the level that shows it best.

    A segment fixes one, two or all of ``ATTRIBUTES``; null is a value too.  Its
    ``excess`` is the revenue of the last year less what it would be had the
    segment grown like the whole.  A segment is left out if one that fixes less
    or more of the same values has an excess of the same sign that is greater, or
    as great with fewer attributes.

    Purchases are summed per customer before the customer's channel and state
    are joined.  From there on only the combinations of values are left, and each
    is compared with the few segments that it lies in.
    """
    latest = tx.agg(F.max("transaction_date").alias("latest"))
    ago = F.datediff(latest.scalar(), "transaction_date")
    total = lambda low: F.coalesce(F.sum(F.when((F.col("ago") >= low) & (F.col("ago") < low + YEAR), F.col("gross_amount"))), F.lit(0)).cast(MONEY)
    bought = tx.withColumn("ago", ago).filter(F.col("ago") < 2 * YEAR).groupBy("customer_id", "category").agg(total(YEAR).alias("before"), total(0).alias("after"))
    sums = [F.sum(c).cast(MONEY).alias(c) for c in ("before", "after")]
    finest = bought.join(customers.select("customer_id", "acquisition_channel", "state"), "customer_id").groupBy(*ATTRIBUTES).agg(*sums)

    whole = finest.agg(F.sum("before").alias("b"), F.sum("after").alias("a")).select(F.when(F.col("b") > 0, F.struct("b", "a")).otherwise(F.expr("struct(1.00 b, 0.00 a)")).alias("w"))
    # bit k of a mask says that attribute k is fixed
    fixed = [F.when(F.col("mask").bitwiseAND(1 << k) > 0, F.col(c)).alias(c) for k, c in enumerate(ATTRIBUTES)]
    segments = finest.withColumn("mask", F.explode(F.array(*map(F.lit, range(1, 8))))).select("mask", *fixed, "before", "after").groupBy("mask", *ATTRIBUTES).agg(*sums)
    segments = segments.withColumn("w", whole.scalar())
    # times the revenue before of the whole, so that it stays exact
    exact = F.col("after").cast("decimal(19,2)") * F.col("w.b").cast("decimal(19,2)") - F.col("before").cast("decimal(19,2)") * F.col("w.a").cast("decimal(19,2)")
    segments = segments.withColumn("exact", exact.cast(EXACT)).filter("exact <> 0").withColumn("key", F.to_json(F.struct("mask", *ATTRIBUTES)))

    around = segments.withColumn("outer", F.explode(F.filter(F.array(*map(F.lit, range(1, 7))), lambda m: (m.bitwiseAND(F.col("mask")) == m) & (m != F.col("mask")))))
    outer_key = F.to_json(F.struct(F.col("outer").alias("mask"), *[F.when(F.col("outer").bitwiseAND(1 << k) > 0, F.col(c)).alias(c) for k, c in enumerate(ATTRIBUTES)]))
    pairs = around.select(F.col("key").alias("inner_key"), F.col("exact").alias("inner"), outer_key.alias("key")).join(segments.select("key", "exact"), "key")
    pairs = pairs.filter(F.signum("inner") == F.signum("exact"))
    beaten = pairs.select(F.when(F.abs("exact") >= F.abs("inner"), F.col("inner_key")).otherwise(F.col("key")).alias("key")).distinct()
    names = F.concat_ws(",", *[F.when(F.col("mask").bitwiseAND(1 << k) > 0, c) for k, c in enumerate(ATTRIBUTES)])
    return segments.join(beaten, "key", "left_anti").select(
        names.alias("attributes"), *ATTRIBUTES, F.col("before").alias("revenue_before"), F.col("after").alias("revenue_after"),
        round_ratio_dec("exact", "w.b", 2).cast(MONEY).alias("excess"),
    )


# Every segment against every other one.
REVENUE_CHANGE_DRIVERS_SQL = with_clean(
    f"""
SELECT attributes, acquisition_channel, state, category, revenue_before, revenue_after, CAST({rr('exact', 'tb', 2, 4, 2)} AS DECIMAL(28,2)) AS excess
FROM SCORED s
WHERE exact <> 0 AND NOT EXISTS (
  SELECT 1 FROM SCORED o
  WHERE o.g <> s.g AND sign(o.exact) = sign(s.exact) AND ((o.g & s.g) = o.g OR (o.g & s.g) = s.g)
    AND ((o.g & s.g & 4) = 0 OR o.acquisition_channel IS NOT DISTINCT FROM s.acquisition_channel)
    AND ((o.g & s.g & 2) = 0 OR o.state IS NOT DISTINCT FROM s.state)
    AND ((o.g & s.g & 1) = 0 OR o.category IS NOT DISTINCT FROM s.category)
    AND (abs(o.exact) > abs(s.exact) OR (abs(o.exact) = abs(s.exact) AND bit_count(o.g) < bit_count(s.g)))
)
""",
    """
YEARS AS (
  SELECT acquisition_channel, state, category, gross_amount, date_diff('day', transaction_date, (SELECT max(transaction_date) FROM P)) AS ago
  FROM P JOIN C USING (customer_id)
),
SEGMENTS AS (
  SELECT 7 - CAST(grouping(acquisition_channel, state, category) AS INT) AS g, acquisition_channel, state, category,
         coalesce(sum(gross_amount) FILTER (WHERE ago BETWEEN 365 AND 729), 0) AS revenue_before, coalesce(sum(gross_amount) FILTER (WHERE ago BETWEEN 0 AND 364), 0) AS revenue_after
  FROM YEARS WHERE ago < 730 GROUP BY CUBE (acquisition_channel, state, category)
),
WHOLE AS (
  SELECT CASE WHEN revenue_before > 0 THEN revenue_before ELSE 1 END AS tb, CASE WHEN revenue_before > 0 THEN revenue_after ELSE 0 END AS ta FROM SEGMENTS WHERE g = 0
),
SCORED AS (
  SELECT *, CAST(revenue_after AS DECIMAL(19,2)) * CAST(tb AS DECIMAL(19,2)) - CAST(revenue_before AS DECIMAL(19,2)) * CAST(ta AS DECIMAL(19,2)) AS exact,
         concat_ws(',', CASE WHEN g & 4 > 0 THEN 'acquisition_channel' END, CASE WHEN g & 2 > 0 THEN 'state' END, CASE WHEN g & 1 > 0 THEN 'category' END) AS attributes
  FROM SEGMENTS, WHOLE WHERE g > 0
)
""",
)
