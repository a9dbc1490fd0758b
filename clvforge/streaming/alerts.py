"""Churn alerts raised as purchase time advances.

An alert fires the day a customer's silence first exceeds the churn cycle:
for a purchase date ``d`` with no purchase in ``(d, d + cycle_days]``, the
alert is dated ``d + cycle_days + 1``.

The stream groups each customer's purchases into sessions that end after
``cycle_days`` without a purchase, so the end of a session is the silence to
report.  Purchase time is the event time; a watermark ``lateness_days`` behind
the latest purchase date bounds how late a row may arrive.  A session times out
once the watermark has passed its end: no row still to come can fall inside the
silent spell, so the alert can be appended without ever being taken back.  The
state holds one row per open session, however many purchases it has, and lies on
the executors' disks, as there may be more customers than fit in memory.

When the input ends (an ``availableNow`` run), ``current_alerts`` adds the
decisions still open, taken as of the last purchase date in the data, to the
alerts written.  It reads only the tail of the ingested table that can still
hold open decisions, and writes nothing, so the stream can go on.

A purchase that arrives behind the watermark can't reach the stream's state.  The
ingested table keeps it, and ``current_alerts`` works out all alerts of its
customer anew, in place of those written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.profile import attach_one_row
from . import sinks
from .analytics import ingested_stream

DEFAULT_CYCLE_DAYS = 246
DEFAULT_LATENESS_DAYS = 366

ALERT_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("alert_date", T.DateType()),
    T.StructField("last_purchase", T.DateType()),
])
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class AlertSink:
    """``foreachBatch`` handler appending each batch's alerts exactly once."""

    def __init__(self, target: str):
        self.target = target

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, self.target, batch_id)


def start_churn_alerts(
    spark: SparkSession,
    ingest_table: str,
    target: str,
    checkpoint: str,
    cycle_days: int = DEFAULT_CYCLE_DAYS,
    lateness_days: int = DEFAULT_LATENESS_DAYS,
    available_now: bool = True,
):
    """Start the alert query over the ingested purchase table; returns the StreamingQuery."""
    rows = (
        ingested_stream(spark, ingest_table)
        .filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
        .select("customer_id", "transaction_date", F.col("transaction_date").cast("timestamp").alias("event_time"))
        .withWatermark("event_time", f"{int(lateness_days)} days")
    )
    # Purchases come on whole days; the half day keeps those cycle_days apart together, whatever the time zone does.
    spell = F.session_window("event_time", f"{int(cycle_days)} days 12 hours")
    ended = rows.groupBy("customer_id", spell).agg(F.max("transaction_date").alias("last_purchase"))
    alerts = ended.select("customer_id", F.date_add("last_purchase", int(cycle_days) + 1).alias("alert_date"), "last_purchase")
    writer = alerts.writeStream.outputMode("append").foreachBatch(AlertSink(target)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    # a query keeps the settings it is started with
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        return writer.start()
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)


def reached_watermark(query) -> dt.date | None:
    """The event-time watermark a finished query reached, as a date (None when none was set)."""
    for progress in reversed(query.recentProgress or []):
        mark = (progress.get("eventTime") or {}).get("watermark")
        if mark and not mark.startswith("1970-01-01T00:00:00"):
            return dt.datetime.fromisoformat(mark.replace("Z", "+00:00")).date()
    return None


def tail_alerts(ingested: DataFrame, watermark: dt.date | None, cycle_days: int = DEFAULT_CYCLE_DAYS, ref: DataFrame | None = None) -> DataFrame:
    """Alerts of the decisions a stream with this watermark still holds open, at the end of the input.

    Only purchase days from ``watermark - cycle_days - 1`` on can hold an open
    decision, so only that tail of the table is read (the filter reaches the
    Parquet scan).  ``ref`` holds the date up to which silence counts
    (``ref_date``): by default the latest purchase date of the table.
    """
    known = ingested.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    if ref is None:
        ref = known.agg(F.max("transaction_date").alias("ref_date"))
    if watermark is not None:
        known = known.filter(F.col("transaction_date") >= F.lit(watermark - dt.timedelta(days=cycle_days + 1)))
    days = known.select("customer_id", "transaction_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("transaction_date")
    nxt = F.lead("transaction_date").over(w)
    gap_end = F.coalesce(nxt, F.col("ref_date"))
    return (
        attach_one_row(days, ref)
        .withColumn("_silent", F.datediff(gap_end, F.col("transaction_date")))
        .filter(F.col("_silent") > cycle_days)
        .select(
            "customer_id",
            F.date_add("transaction_date", cycle_days + 1).alias("alert_date"),
            F.col("transaction_date").alias("last_purchase"),
        )
    )


def customers_with_late_rows(ingested: DataFrame, lateness_days: int = DEFAULT_LATENESS_DAYS) -> DataFrame:
    """Customers with a purchase dated over ``lateness_days`` before the latest one of earlier batches.

    The stream takes one or more of these batches at a time, so its watermark is
    never ahead of this, and every purchase it has dropped is found.
    """
    dated = ingested.filter(F.col("transaction_date").isNotNull())
    earlier = Window.orderBy(sinks.BATCH_COL).rowsBetween(Window.unboundedPreceding, -1)
    marks = dated.groupBy(sinks.BATCH_COL).agg(F.max("transaction_date").alias("newest")).select(sinks.BATCH_COL, F.max("newest").over(earlier).alias("mark"))
    late = dated.join(F.broadcast(marks), sinks.BATCH_COL).filter(F.datediff("mark", "transaction_date") >= lateness_days)
    return late.select("customer_id").distinct()


def current_alerts(
    spark: SparkSession, ingested: DataFrame, target: str, watermark: dt.date | None, cycle_days: int = DEFAULT_CYCLE_DAYS, lateness_days: int = DEFAULT_LATENESS_DAYS
) -> DataFrame:
    """The alerts as of the last purchase date: those written and those the stream still holds open.

    The open ones are worked out here and not written, so a stream that goes on
    later appends each of them once.  If ``ingested`` comes with the batch of
    each row, customers with purchases that the stream dropped as too late get
    their alerts from all of their purchases.
    """
    if sinks.BATCH_COL in ingested.columns:
        late = customers_with_late_rows(ingested, lateness_days)
        ref = ingested.agg(F.max("transaction_date").alias("ref_date"))
        anew = tail_alerts(ingested.join(late, "customer_id", "left_semi"), None, cycle_days, ref).select(*ALERT_SCHEMA.names)
        others = current_alerts(spark, ingested.drop(sinks.BATCH_COL), target, watermark, cycle_days)
        return others.join(late, "customer_id", "left_anti").unionByName(anew)
    tail = tail_alerts(ingested, watermark, cycle_days).select(*ALERT_SCHEMA.names)
    stored = T.StructType(ALERT_SCHEMA.fields + [T.StructField(sinks.BATCH_COL, T.LongType())])
    written = sinks.committed_before(spark, target, 1 << 62, stored)
    if written is None:
        return tail
    written = written.select(*ALERT_SCHEMA.names)
    return written.unionByName(tail.join(written, ["customer_id", "alert_date"], "left_anti"))
