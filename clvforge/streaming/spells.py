"""Buying spells: runs of a customer's purchases without a long gap, kept current as purchases are loaded.

A purchase may come at any time, however late, and extend a spell or join two.
Each batch takes the spells of its customers, adds its purchases as spells of one
day and joins what lies close enough.  Spells are never further apart than the
calendar allows, so a customer with very many purchases still has few of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .analytics import ingested_stream
from .versions import VersionedTable

GAP_DAYS = 30
SCHEMA = "customer_id bigint, spell_start date, spell_end date, transactions bigint, revenue decimal(28,2)"


def join_spells(spells: DataFrame, gap_days: int) -> DataFrame:
    """Join a customer's spells where one starts at most ``gap_days`` after another ends."""
    order = Window.partitionBy("customer_id").orderBy("spell_start", "spell_end")
    so_far = F.max("spell_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = so_far.isNull() | (F.datediff("spell_start", so_far) > gap_days)
    numbered = spells.withColumn("opens", opens.cast("int")).withColumn("spell", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("customer_id", "spell").agg(
        F.min("spell_start").alias("spell_start"), F.max("spell_end").alias("spell_end"),
        F.sum("transactions").alias("transactions"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
    ).drop("spell")


class SpellUpdate:
    """``foreachBatch`` handler replacing the spells of the customers in a batch."""

    def __init__(self, target: str, gap_days: int = GAP_DAYS):
        self.table, self.gap_days = VersionedTable(target, "customer_id", SCHEMA), gap_days

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        bought = batch.filter("customer_id IS NOT NULL AND transaction_date IS NOT NULL")
        days = bought.groupBy("customer_id", "transaction_date").agg(
            F.count("*").alias("transactions"), F.coalesce(F.sum("gross_amount"), F.lit(0)).cast("decimal(28,2)").alias("revenue")
        )
        days = days.select("customer_id", F.col("transaction_date").alias("spell_start"), F.col("transaction_date").alias("spell_end"), "transactions", "revenue")
        known = self.table.rows(batch.sparkSession, before=batch_id)
        touched = known.join(days.select("customer_id").distinct(), "customer_id", "left_semi")
        self.table.replace(join_spells(days.unionByName(touched), self.gap_days), known, batch_id)


def start_buying_spells(spark: SparkSession, ingest_table: str, target: str, checkpoint: str, gap_days: int = GAP_DAYS, available_now: bool = True):
    """Start the query over the ingested purchase table; returns the StreamingQuery."""
    writer = ingested_stream(spark, ingest_table).writeStream.foreachBatch(SpellUpdate(target, gap_days)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_spells(spark: SparkSession, target: str) -> DataFrame:
    return VersionedTable(target, "customer_id", SCHEMA).rows(spark)
