"""The purchase fact table: each purchase with its buyer as of that day and its place in their history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A customer with more purchases than this is ordered day by day, not as a whole.
MANY_PURCHASES = 1_000_000


def _buyer_on_day(days: DataFrame, versions: DataFrame) -> DataFrame:
    """The version valid on each (customer_id, transaction_date), else the first one."""
    reached = F.to_date("valid_from") <= F.col("transaction_date")
    return days.join(versions, "customer_id", "left").groupBy("customer_id", "transaction_date", "n", "spend").agg(
        F.coalesce(F.max_by(F.when(reached, F.col("version")), F.when(reached, F.col("valid_from"))), F.min_by("version", "valid_from")).alias("buyer")
    )


def _day_starts(purchases: DataFrame, versions: DataFrame) -> DataFrame:
    """Per customer and day: the buyer, and the number, spend and last day of the purchases before that day."""
    days = purchases.filter(F.col("transaction_date").isNotNull()).groupBy("customer_id", "transaction_date").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("gross_amount"), F.lit(0)).cast("decimal(28,2)").alias("spend")
    )
    by_day = Window.partitionBy("customer_id").orderBy("transaction_date")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    return _buyer_on_day(days, versions).select(
        F.col("customer_id").alias("_id"), F.col("transaction_date").alias("_day"), F.col("buyer").alias("day_buyer"),
        F.sum("n").over(before).alias("n_before"), F.sum("spend").over(before).alias("spend_before"),
        F.lag("transaction_date").over(by_day).alias("day_before"),
    )


def purchase_fact_table(transactions: DataFrame, history: DataFrame, many: int = MANY_PURCHASES) -> DataFrame:
    """One row per purchase with channel and state at the time, and running figures per customer.

    Purchases are numbered per customer by date, source and id.  The versions of
    a customer's record stand among their purchases, so one shuffle serves the
    running figures and the buyer of the day.  Customers with more than ``many``
    purchases are dealt out by day, and each day starts from the figures of the
    days before it.
    """
    known = transactions.filter(F.col("customer_id").isNotNull())
    versions = history.select("customer_id", "valid_from", F.struct("acquisition_channel", "state").alias("version"))
    # one id per ``many`` purchases at most
    large = [r["customer_id"] for r in known.groupBy("customer_id").count().filter(F.col("count") > many).collect()]
    is_large = F.col("customer_id").isin(large)

    rows = known.withColumns({"slice": F.when(is_large, F.col("transaction_date")), "day": F.col("transaction_date")}).unionByName(
        versions.withColumn("day", F.to_date("valid_from")), allowMissingColumns=True
    )
    is_purchase = F.col("version").isNull()
    order = Window.partitionBy("customer_id", "slice").orderBy(
        F.col("day").asc_nulls_last(), is_purchase, "valid_from", "source", "transaction_id"
    )
    so_far, before = (order.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    first = F.first("version", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    reached = F.when(F.col("day").isNotNull(), F.last("version", ignorenulls=True).over(so_far))
    placed = rows.withColumns({
        "number": F.count("transaction_date").over(so_far), "spent": F.coalesce(F.sum("gross_amount").over(so_far), F.lit(0)),
        "previous": F.last("transaction_date", ignorenulls=True).over(before), "buyer": F.coalesce(reached, first),
    }).filter(is_purchase)

    # at most one row per day for each of the few large customers
    starts = F.broadcast(_day_starts(known.filter(is_large), versions.filter(is_large)))
    placed = placed.join(starts, (F.col("customer_id") == F.col("_id")) & (F.col("slice") == F.col("_day")), "left")
    buyer, dated = F.coalesce("day_buyer", "buyer"), F.col("transaction_date").isNotNull()
    facts = placed.select(
        "source", "transaction_id", "customer_id", "transaction_date", "gross_amount", "category",
        buyer["acquisition_channel"].alias("acquisition_channel"), buyer["state"].alias("state"),
        F.when(dated, F.coalesce("n_before", F.lit(0)) + F.col("number")).cast("bigint").alias("purchase_number"),
        F.datediff("transaction_date", F.coalesce("previous", "day_before")).cast("bigint").alias("days_since_previous"),
        F.when(dated, F.coalesce("spend_before", F.lit(0)) + F.col("spent")).cast("decimal(28,2)").alias("spend_to_date"),
    )
    nobody = transactions.filter(F.col("customer_id").isNull()).select("source", "transaction_id", "customer_id", "transaction_date", "gross_amount", "category")
    return facts.unionByName(nobody, allowMissingColumns=True)
