"""Incremental customer profile: merge each load day of purchases into a ledger of changes.

A batch is the purchase rows loaded on one day (its key is that day as
``yyyymmdd``); batches are committed in day order.  Rows that reach the log after
their day was merged go into the next batch, which takes the next day's key if no
later day has rows yet.  The table folder holds

* ``tx/since=<key>/`` -- the winning versions of every purchase in the batches
  that one run prepared, from the first of them on; needed when a later batch
  sends a purchase again;
* ``changes/since=<key>/`` -- what each purchase version in these batches adds to a
  customer and purchase date, or takes from it: rows, amounts and revenue, with signs;
* ``_commits/<key>`` -- an empty folder made last.  Batches without one don't
  count.  A restart prepares them anew, and a batch is only read from the latest
  run that prepared it, so nothing is counted twice.

A purchase that is sent again takes back its former version and adds the new
one.  Changes simply add up, and a customer's first and last purchase are the
ends of the dates that still have rows, so no batch reads or rewrites the
profile.  One job prepares all days that wait, however many, and each is then
committed by itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.cleaning import latest_version

BATCH = "batch"
STATE_COLUMNS = ["transaction_id", "customer_id", "transaction_date", "gross_amount", "loaded_at"]
STATE_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("gross_amount", T.DecimalType(18, 2)),
    T.StructField("loaded_at", T.TimestampNTZType()),
])
STORED_SCHEMA = T.StructType([*STATE_SCHEMA, T.StructField(BATCH, T.LongType()), T.StructField("since", T.LongType())])
CHANGES_SCHEMA = "customer_id bigint, transaction_date date, n_rows bigint, n_amounts bigint, revenue decimal(28,2), batch bigint, since bigint"


def load_day_key(col: str = "loaded_at"):
    """The batch key of a row: its load day as a ``yyyymmdd`` number."""
    return F.date_format(F.col(col), "yyyyMMdd").cast("bigint")


# --- commit log ------------------------------------------------------------------

def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_batches(spark: SparkSession, table: str) -> list[int]:
    """Keys of the merged batches, in order."""
    fs, commits = _fs_path(spark, f"{table}/_commits")
    if not fs.exists(commits):
        return []
    return sorted(int(s.getPath().getName()) for s in fs.listStatus(commits) if s.getPath().getName().isdigit())


def _mark_committed(spark: SparkSession, table: str, keys: list[int]) -> None:
    """Commit the batches ``keys`` one after another."""
    fs, commits = _fs_path(spark, f"{table}/_commits")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for key in keys:
        fs.mkdirs(path(commits, str(key)))  # an empty folder is made in one cheap step


def _committed(spark: SparkSession, path: str, schema: str | T.StructType, keys: list[int]) -> DataFrame:
    """The stored rows of the committed batches ``keys``."""
    if not keys:
        return spark.createDataFrame([], schema)
    fs, folder = _fs_path(spark, path)
    runs = sorted(int(s.getPath().getName().split("=")[1]) for s in fs.listStatus(folder) if "=" in s.getPath().getName())
    latest = F.array_max(F.filter(F.array(*map(F.lit, runs)), lambda since: since <= F.col(BATCH)))
    return spark.read.schema(schema).parquet(path).filter((F.col(BATCH) <= keys[-1]) & (F.col("since") == latest))


def current_profile(spark: SparkSession, table: str) -> DataFrame:
    """The profile as of the last committed batch (empty before the first)."""
    changes = _committed(spark, f"{table}/changes", CHANGES_SCHEMA, committed_batches(spark, table))
    days = changes.groupBy("customer_id", "transaction_date").agg(*[F.sum(c).alias(c) for c in ("n_rows", "n_amounts", "revenue")])
    return days.filter("n_rows > 0").groupBy("customer_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_rows").alias("n_tx"),
        F.sum("n_amounts").alias("n_amounts"),
        F.when(F.sum("n_amounts") > 0, F.sum("revenue")).cast(T.DecimalType(28, 2)).alias("revenue"),
        F.min("transaction_date").alias("first_purchase"),
        F.max("transaction_date").alias("last_purchase"),
    )


# --- the merge -----------------------------------------------------------------

def waiting_rows(spark: SparkSession, table: str, purchases: DataFrame) -> DataFrame:
    """The rows of ``purchases`` that no committed batch holds, each with its batch.

    The log grows in order of ``loaded_at``, so only the latest merged load day
    can have gained rows; these are compared with what was merged of that day.
    """
    rows, merged = purchases.select(*STATE_COLUMNS, load_day_key().alias(BATCH)), committed_batches(spark, table)
    if not merged:
        return rows
    stored = _committed(spark, f"{table}/tx", STORED_SCHEMA, merged).select("transaction_id", "loaded_at", load_day_key().alias("day"))
    latest = stored.agg(F.max("day")).first()[0] or 0
    known = stored.filter(F.col("day") == latest).groupBy(F.col("transaction_id").alias("known_id")).agg(F.max("loaded_at").alias("known_at"))
    same_day = rows.filter(F.col(BATCH) == latest)
    new = same_day.join(known, (F.col("transaction_id") == F.col("known_id")) & (F.col("loaded_at") <= F.col("known_at")), "left_anti")
    following = dt.datetime.strptime(str(merged[-1]), "%Y%m%d") + dt.timedelta(days=1)
    waiting = rows.filter(F.col(BATCH) > latest).unionByName(new)
    return waiting.withColumn(BATCH, F.greatest(BATCH, F.lit(int(following.strftime("%Y%m%d"))).cast("bigint")))


def pending_batches(spark: SparkSession, table: str, purchases: DataFrame) -> list[int]:
    """The batches of ``purchases`` that wait to be merged, in order.

    One number per load day reaches the driver: a decade of daily loads is a
    few thousand keys, whatever the volume of each day.
    """
    return sorted(r[BATCH] for r in waiting_rows(spark, table, purchases).select(BATCH).distinct().collect())


def prepare_batches(spark: SparkSession, table: str, purchases: DataFrame, first: int) -> None:
    """Write the purchase versions and the changes of every waiting batch, of which ``first`` is the earliest."""
    waiting = waiting_rows(spark, table, purchases)
    latest_version(waiting, ["transaction_id", BATCH], "loaded_at").write.mode("overwrite").parquet(f"{table}/tx/since={first}")

    new = spark.read.schema(T.StructType(STORED_SCHEMA.fields[:-1])).parquet(f"{table}/tx/since={first}")
    before = _committed(spark, f"{table}/tx", STORED_SCHEMA, committed_batches(spark, table))
    sent_before = before.drop("since").join(new.select("transaction_id"), "transaction_id", "left_semi")
    versions = new.unionByName(latest_version(sent_before, "transaction_id", "loaded_at"))

    values = ("customer_id", "transaction_date", "gross_amount")
    now = F.struct(*values, F.lit(1).alias("sign"))
    former = F.lag(F.struct(*values, F.lit(-1).alias("sign"))).over(Window.partitionBy("transaction_id").orderBy(BATCH))
    signed = versions.select(BATCH, F.array(now, former).alias("both")).filter(F.col(BATCH) >= first).select(BATCH, F.explode("both").alias("v")).filter("v is not null").select(BATCH, "v.*")
    # Readers add the changes up, so they are stored as they come and not moved once more.
    has_amount = F.col("gross_amount").isNotNull()
    changes = signed.select(
        BATCH, "customer_id", "transaction_date",
        F.col("sign").cast("bigint").alias("n_rows"),
        F.when(has_amount, F.col("sign")).otherwise(0).cast("bigint").alias("n_amounts"),
        F.when(has_amount, F.col("gross_amount") * F.col("sign")).otherwise(0).cast(T.DecimalType(28, 2)).alias("revenue"),
    )
    changes.write.mode("overwrite").parquet(f"{table}/changes/since={first}")


def merge_pending(spark: SparkSession, table: str, purchases: DataFrame, stop_after: int | None = None) -> list[int]:
    """Merge every load day not yet in the table, one commit per day, in day order.

    ``stop_after`` ends the run after that many commits; the next run goes on
    from there.  Returns the keys committed by this call.
    """
    pending = pending_batches(spark, table, purchases)
    if pending:
        prepare_batches(spark, table, purchases, pending[0])
    _mark_committed(spark, table, pending[:stop_after])
    return pending[:stop_after]
