"""The per-customer purchase summary and per-customer daily activity.

``customer_profile`` is the one shuffle most analyses share: a hash aggregate
by customer_id, combined on the map side, so one customer with a large share of
all purchases costs no more than any other key.

``daily_activity`` collapses a customer's purchases to one row per purchase
day.  Analyses that need a customer's purchases in date order (gaps between
purchases, trailing windows, returns after an idle spell) window over these
rows: a task then holds at most one row per calendar day of the customer's
history, however many purchases the customer made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.sqltext import with_clean

PROFILE_COLUMNS = ["customer_id", "n_rows", "n_tx", "n_amounts", "revenue", "first_purchase", "last_purchase"]


def profile_aggregates():
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.count("transaction_id").alias("n_tx"),
        F.count("gross_amount").alias("n_amounts"),
        F.sum("gross_amount").cast(T.DecimalType(28, 2)).alias("revenue"),
        F.min("transaction_date").alias("first_purchase"),
        F.max("transaction_date").alias("last_purchase"),
    ]


def customer_profile(tx: DataFrame) -> DataFrame:
    """One row per customer_id of ``tx`` (NULL id is one row): row, id and
    amount counts, exact revenue, first and last purchase date."""
    return tx.groupBy("customer_id").agg(*profile_aggregates())


def daily_activity(tx: DataFrame) -> DataFrame:
    """One row per (customer_id, purchase day) over dated rows: purchases that
    day, exact spend that day (NULL amounts ignored, 0 when none)."""
    dated = tx.filter(F.col("transaction_date").isNotNull())
    return dated.groupBy("customer_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("day_rows"),
        F.coalesce(F.sum("gross_amount"), F.lit(0)).cast(T.DecimalType(28, 2)).alias("day_spend"),
    )


def max_date(tx: DataFrame, col: str = "transaction_date") -> DataFrame:
    """One-row frame with the latest date of ``tx`` as ``ref_date``."""
    return tx.agg(F.max(col).alias("ref_date"))


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate (a global ``agg``) to every row.

    The aggregate becomes a single scalar subquery over a struct of its
    columns: Spark computes it once, before the outer plan runs, and every
    task reads the same value, so no join or broadcast is planned.
    """
    packed = one_row.select(F.struct(*[F.col(c) for c in one_row.columns]).alias("_one")).scalar()
    # Projected once as a struct so the subquery appears once in the plan.
    with_one = df.withColumn("_one_row", packed)
    return with_one.select(*[F.col(c) for c in df.columns], *[F.col("_one_row").getField(c).alias(c) for c in one_row.columns])


# Reference SQL (DuckDB over the raw tables) stating what the profile holds.
CUSTOMER_PROFILE_SQL = with_clean("""
SELECT customer_id, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_tx AS BIGINT) AS n_tx,
       CAST(n_amounts AS BIGINT) AS n_amounts, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       first_purchase, last_purchase
FROM PROFILE
""")
