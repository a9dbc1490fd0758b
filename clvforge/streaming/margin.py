"""Margin of every purchase, from a stream of purchases and one of their costs.

Either stream may run ahead.  Both are read into one query, which keeps what is
known of each transaction: the purchase as it first came and its latest posted
costs.  Costs that come or change later, however late, replace the row.  Costs
whose purchase hasn't come are kept as well and can be listed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources import schemas
from .ingest import read_stream
from .versions import VersionedTable

WAIT_DAYS = 45  # for the costs of a purchase, before it is shown without

PURCHASE = T.StructType([schemas.PURCHASES[c] for c in ("customer_id", "transaction_date", "gross_amount", "loaded_at")])
COSTS = T.StructType([schemas.PURCHASE_COSTS[c] for c in ("product_cost", "fulfilment_cost", "posted_on")])
SCHEMA = T.StructType([schemas.PURCHASES["transaction_id"], T.StructField("purchase", PURCHASE), T.StructField("costs", COSTS)])


def _known(rows: DataFrame) -> DataFrame:
    """One row per transaction: the earliest purchase and the latest costs."""
    first = F.min_by("purchase", F.when(F.col("purchase").isNotNull(), F.col("purchase.loaded_at")))
    latest = F.max_by("costs", F.when(F.col("costs").isNotNull(), F.col("costs.posted_on")))
    return rows.groupBy("transaction_id").agg(first.alias("purchase"), latest.alias("costs"))


class MarginUpdate:
    """``foreachBatch`` handler replacing the transactions that a batch tells something new of."""

    def __init__(self, target: str):
        self.table = VersionedTable(target, "transaction_id", SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new = _known(batch)
        known = self.table.rows(batch.sparkSession, before=batch_id)
        touched = known.join(new.select("transaction_id"), "transaction_id", "left_semi")
        self.table.replace(_known(new.unionByName(touched)), known, batch_id)


def start_purchase_margin(
    spark: SparkSession, purchases: str, costs: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True
):
    """Start the query over both sources; returns the StreamingQuery."""
    none = lambda kind: F.lit(None).cast(kind)
    bought = read_stream(spark, purchases, schemas.PURCHASES, max_files_per_trigger)
    posted = read_stream(spark, costs, schemas.PURCHASE_COSTS, max_files_per_trigger)
    both = bought.select("transaction_id", F.struct(*PURCHASE.names).alias("purchase"), none(COSTS).alias("costs")).union(
        posted.select("transaction_id", none(PURCHASE).alias("purchase"), F.struct(*COSTS.names).alias("costs"))
    )
    writer = both.writeStream.foreachBatch(MarginUpdate(target)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _margin() -> Column:
    return (F.col("purchase.gross_amount") - F.col("costs.product_cost") - F.col("costs.fulfilment_cost")).cast("decimal(28,2)")


def current_margins(spark: SparkSession, target: str, now: dt.datetime | None = None, wait_days: int = WAIT_DAYS) -> DataFrame:
    """Every purchase with its costs and margin, null where they aren't known.

    With ``now``, purchases without costs are left out until they have waited
    ``wait_days`` since they were loaded; without it, the input has ended and
    nothing waits.
    """
    rows = VersionedTable(target, "transaction_id", SCHEMA).rows(spark).filter("purchase IS NOT NULL")
    if now is not None:
        due = F.lit(now - dt.timedelta(days=wait_days)).cast("timestamp_ntz")
        rows = rows.filter(F.col("costs").isNotNull() | (F.col("purchase.loaded_at") <= due))
    return rows.select(
        "transaction_id", "purchase.customer_id", "purchase.transaction_date", "purchase.gross_amount",
        "costs.product_cost", "costs.fulfilment_cost", _margin().alias("margin"),
    )


def costs_without_purchase(spark: SparkSession, target: str) -> DataFrame:
    """Posted costs whose purchase hasn't come."""
    rows = VersionedTable(target, "transaction_id", SCHEMA).rows(spark)
    return rows.filter("purchase IS NULL").select("transaction_id", "costs.*")
