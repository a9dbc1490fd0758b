"""Continuous ingestion of the purchase log and of uploaded feed files.

Each micro-batch keeps the first arrival of every transaction_id in the batch
and drops ids that earlier batches already wrote, so the output holds each id
once, with its earliest version, whatever the batch boundaries.  The written
table itself is the record of seen ids: it lives on shared storage, survives a
restart, and needs no unbounded in-memory state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text
from ..operators import cleaning
from ..sources import schemas
from . import sinks

PURCHASE_COLUMNS = ["transaction_id", "customer_id", "transaction_date", "gross_amount", "category", "loaded_at"]
FEED_COLUMNS = [
    "transaction_id", "customer_id", "transaction_date", "gross_amount", "category", "source_file", "line_no", "received_at",
]


def read_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of new Parquet files, read with a declared schema.

    ``source`` is a folder that receives files, or one ``.parquet`` file, which
    is then read as the only matching file of its folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if source.rstrip("/").endswith(".parquet") and not _is_dir(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def _first_arrivals(batch: DataFrame, key: str, order: list[str], cols: list[str]) -> DataFrame:
    rest = [c for c in cols if c != key]
    picked = batch.groupBy(key).agg(F.min_by(F.struct(*rest), F.struct(*order)).alias("_v"))
    return picked.select(key, *[F.col(f"_v.{c}").alias(c) for c in rest])


class PurchaseIngest:
    """``foreachBatch`` handler appending first arrivals of new purchases to ``target``."""

    def __init__(self, target: str):
        self.target = target

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(
            "transaction_id", "customer_id", "transaction_date", "gross_amount",
            text.dimension("category").alias("category"), "loaded_at",
        )
        first = _first_arrivals(rows, "transaction_id", ["loaded_at"], PURCHASE_COLUMNS)
        seen = sinks.committed_before(spark, self.target, batch_id)
        if seen is not None:
            first = first.join(seen.select("transaction_id"), "transaction_id", "left_anti")
        sinks.write_batch(first, self.target, batch_id)


def start_purchase_ingest(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger=None, available_now=True
):
    """Start the purchase-log ingestion query; returns the StreamingQuery."""
    stream = read_stream(spark, source, schemas.PURCHASES, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(PurchaseIngest(target)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


class FeedIngest:
    """``foreachBatch`` handler parsing feed lines: quarantine and typed purchases."""

    def __init__(self, target: str, quarantine: str):
        self.target = target
        self.quarantine = quarantine

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = cleaning.parse_feed_lines(batch)
        bad = cleaning.feed_quarantine(parsed)
        seen_bad = sinks.committed_before(spark, self.quarantine, batch_id)
        if seen_bad is not None:
            bad = bad.join(seen_bad.select("source_file", "line_no"), ["source_file", "line_no"], "left_anti")
        sinks.write_batch(bad, self.quarantine, batch_id)
        good = cleaning.feed_purchases(parsed)
        seen = sinks.committed_before(spark, self.target, batch_id)
        if seen is not None:
            good = good.join(seen.select("transaction_id"), "transaction_id", "left_anti")
        sinks.write_batch(good.select(*FEED_COLUMNS), self.target, batch_id)


def start_feed_ingest(
    spark: SparkSession, source: str, target: str, quarantine: str, checkpoint: str, max_files_per_trigger=None,
    available_now=True,
):
    """Start the feed ingestion query; returns the StreamingQuery."""
    stream = read_stream(spark, source, schemas.PURCHASE_FEED, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(FeedIngest(target, quarantine)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
