"""Incremental analyses over the ingested purchase stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.profile import profile_aggregates
from ..session import path_exists
from . import sinks

INGESTED = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("gross_amount", T.DecimalType(18, 2)),
    T.StructField("category", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("batch_id", T.LongType()),
])


def ingested_stream(spark: SparkSession, ingest_table: str) -> DataFrame:
    """The ingested purchase table read as a stream of its new files."""
    return spark.readStream.schema(INGESTED).parquet(ingest_table)


class ProfileUpdate:
    """``foreachBatch`` handler writing the customers whose profile changed."""

    def __init__(self, target: str):
        self.target = target

    def __call__(self, updated: DataFrame, batch_id: int) -> None:
        sinks.write_batch(updated, self.target, batch_id)


def start_customer_profile(spark: SparkSession, ingest_table: str, target: str, checkpoint: str, available_now=True):
    """Maintain the customer profile with a stateful streaming aggregation.

    The state store keeps one aggregate row per customer; each trigger emits
    the customers it changed (update mode), and the sink records them by batch.
    ``current_profile`` reads the latest row per customer.
    """
    agg = ingested_stream(spark, ingest_table).groupBy("customer_id").agg(*profile_aggregates())
    writer = (
        agg.writeStream.outputMode("update").foreachBatch(ProfileUpdate(target)).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_profile(spark: SparkSession, target: str) -> DataFrame:
    """The current profile: for each customer, the row of the latest batch that changed it."""
    rows = spark.read.parquet(target)
    cols = ["n_rows", "n_tx", "n_amounts", "revenue", "first_purchase", "last_purchase"]
    latest = rows.groupBy("customer_id").agg(F.max_by(F.struct(*cols), F.col(sinks.BATCH_COL)).alias("_v"))
    return latest.select("customer_id", *[F.col(f"_v.{c}").alias(c) for c in cols])


class DailyRevenue:
    """``foreachBatch`` handler closing purchase days after their lateness window.

    A row is on time when loaded before ``transaction_date + 1 day + lateness``.
    Open days keep partial totals in a small state table (only days whose
    window is still open, so its size is bounded by the lateness).  When the
    batch's latest ``loaded_at`` passes a day's window, the day is written once.
    Too-late rows go to a side table.
    """

    def __init__(self, target: str, late_table: str, state: str, lateness_days: int = 7):
        self.target = target
        self.late_table = late_table
        self.state = state
        self.lateness_days = lateness_days

    def _deadline(self):
        return F.date_add("transaction_date", 1 + self.lateness_days).cast("timestamp_ntz")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.filter(F.col("transaction_date").isNotNull())
        on_time = F.col("loaded_at") < self._deadline()
        late = rows.filter(~on_time)
        sinks.write_batch(late.select("transaction_id", "transaction_date", "gross_amount", "loaded_at"), self.late_table, batch_id)
        fresh = rows.groupBy("transaction_date").agg(
            F.sum(F.when(on_time, 1).otherwise(0)).cast("bigint").alias("transactions"),
            F.sum(F.when(on_time, F.col("gross_amount"))).cast(T.DecimalType(28, 2)).alias("revenue"),
            F.sum(F.when(on_time, 0).otherwise(1)).cast("bigint").alias("late_rows"),
            F.max("loaded_at").alias("_clock"),
        )
        prior = self._read_state(spark, batch_id)
        if prior is not None:
            fresh = fresh.unionByName(prior)
        merged = fresh.groupBy("transaction_date").agg(
            F.sum("transactions").alias("transactions"),
            F.sum("revenue").cast(T.DecimalType(28, 2)).alias("revenue"),
            F.sum("late_rows").alias("late_rows"),
        ).persist()
        clock = rows.agg(F.max("loaded_at").alias("c")).first()["c"]
        state_clock = self._state_clock(spark, batch_id)
        if state_clock is not None and (clock is None or state_clock > clock):
            clock = state_clock
        if clock is None:
            closed = merged.limit(0)
            still_open = merged
        else:
            passed = F.lit(clock) >= self._deadline()
            closed = merged.filter(passed)
            still_open = merged.filter(~passed)
        sinks.write_batch(closed, self.target, batch_id)
        self._write_state(still_open, clock, batch_id)
        merged.unpersist()

    def _state_path(self, batch_id: int) -> str:
        return f"{self.state}/batch={int(batch_id)}"

    def _latest_state(self, spark: SparkSession, batch_id: int):
        if not path_exists(spark, self.state):
            return None
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.state)
        fs = root.getFileSystem(conf)
        done = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                b = int(name.split("=", 1)[1])
                if b < batch_id:
                    done.append(b)
        return max(done) if done else None

    def _read_state(self, spark: SparkSession, batch_id: int):
        b = self._latest_state(spark, batch_id)
        if b is None:
            return None
        return spark.read.parquet(self._state_path(b)).select("transaction_date", "transactions", "revenue", "late_rows", "_clock")

    def _state_clock(self, spark: SparkSession, batch_id: int):
        prior = self._read_state(spark, batch_id)
        if prior is None:
            return None
        return prior.agg(F.max("_clock").alias("c")).first()["c"]

    def _write_state(self, still_open: DataFrame, clock, batch_id: int) -> None:
        out = still_open.withColumn("_clock", F.lit(clock).cast("timestamp_ntz"))
        out.write.mode("overwrite").parquet(self._state_path(batch_id))

    def open_days(self, spark: SparkSession) -> DataFrame | None:
        """The days not closed yet, as they stand; they stay open for the next run."""
        b = self._latest_state(spark, 1 << 62)
        return None if b is None else spark.read.parquet(self._state_path(b)).drop("_clock")


def start_daily_revenue(
    spark: SparkSession, ingest_table: str, handler: DailyRevenue, checkpoint: str, available_now=True
):
    """Start the daily revenue query over the ingested purchase table."""
    writer = ingested_stream(spark, ingest_table).writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def daily_revenue_table(spark: SparkSession, target: str, open_days: DataFrame | None = None) -> DataFrame:
    """Closed days, each from the one batch that closed it, and the given open ones."""
    rows = spark.read.parquet(target).drop(sinks.BATCH_COL)
    if open_days is not None:
        rows = rows.unionByName(open_days)
    return rows.groupBy("transaction_date").agg(
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.sum("revenue").cast(T.DecimalType(28, 2)).alias("revenue"),
        F.sum("late_rows").cast("bigint").alias("late_rows"),
    )

