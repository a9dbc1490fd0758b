"""Exactly-once batch-partitioned table writes for ``foreachBatch`` sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists

BATCH_COL = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of the table at ``path``.

    Dynamic partition overwrite replaces only this batch's partition, so a
    re-run of the same batch after a failure does not duplicate rows.
    """
    (
        df.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COL)
        .parquet(path)
    )


def committed_before(spark: SparkSession, path: str, batch_id: int, schema=None) -> DataFrame | None:
    """Rows written by batches before ``batch_id`` (None when the table is new)."""
    if not path_exists(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.filter(F.col(BATCH_COL) < F.lit(int(batch_id)))


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path).drop(BATCH_COL)
