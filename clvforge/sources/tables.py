"""Readers for the raw inputs and writers for result tables.

Inputs are read with their declared schemas.  A source may be a directory of
Parquet files, a single Parquet file or a catalog table; ``read_input`` picks
the reader from the argument.  Column pruning and filters that callers apply
reach the Parquet scan, because nothing here forces a materialization.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists
from . import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read raw input ``name`` from a Parquet path or a catalog table, with its declared schema."""
    schema = schemas.RAW_SCHEMAS[name]
    if "/" in source or source.endswith(".parquet"):
        df = spark.read.schema(schema).parquet(source)
    else:
        df = spark.table(source)
    return conform(df, schema)


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the declared columns in order and cast them to the declared types."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from a folder of ``<name>.parquet`` tables."""
    return read_input(spark, table_path(data_dir, name), name)


def read_csv_input(spark: SparkSession, path: str, name: str, header: bool = True) -> DataFrame:
    """Read a raw input exported as CSV, typed by its declared schema (no inference)."""
    return spark.read.schema(schemas.RAW_SCHEMAS[name]).option("header", header).csv(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None, mode: str = "overwrite") -> None:
    """Write a result table.  With ``partition_by``, only the partitions
    present in ``df`` are replaced, whatever the session's setting."""
    writer = df.write.format(fmt).mode(mode)
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.save(path)


def gather_months(df: DataFrame, date: str = "transaction_date") -> DataFrame:
    """Bring the rows of a purchase month together; a month may be larger than one task should write, so rebalancing splits it."""
    return df.withColumn("purchase_month", F.trunc(date, "month")).hint("rebalance", "purchase_month").drop("purchase_month")


def replace_changed_months(df: DataFrame, path: str, date: str = "transaction_date", gathered: bool = False) -> None:
    """Write ``df`` by purchase month, replacing only the months whose rows differ from those stored.

    Months are compared by row count and a sum of row hashes.  A month that has
    lost all its rows can't be replaced by partition, so then the whole table
    is written anew; ``df`` must not read from ``path``.  Rows are moved so that
    a month gets few files, unless ``gathered`` says that they lie by month.
    """
    spark = df.sparkSession
    month = F.trunc(date, "month")
    by_month = df.withColumn("purchase_month", month)
    spread = lambda rows: rows if gathered else rows.hint("rebalance", "purchase_month")
    if not path_exists(spark, path):
        return write_table(spread(by_month), path, partition_by=["purchase_month"])

    def digest(rows: DataFrame, name: str) -> DataFrame:
        total = F.struct(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")))
        return rows.groupBy(month.alias("month")).agg(total.alias(name))

    stored = spark.read.schema(df.schema).parquet(path)
    now, before = digest(df, "now"), digest(stored, "before")
    both = now.join(before, now["month"].eqNullSafe(before["month"]), "full")
    # one row per month that differs
    changed = both.filter(~F.col("now").eqNullSafe(F.col("before"))).select(now["month"], F.col("now").isNull().alias("gone")).collect()
    if any(r["gone"] for r in changed):
        spread(by_month).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("purchase_month").parquet(path)
    elif changed:
        dated = F.col("purchase_month").isin([r["month"] for r in changed if r["month"] is not None])
        undated = F.col("purchase_month").isNull() & F.lit(any(r["month"] is None for r in changed))
        write_table(spread(by_month.filter(F.coalesce(dated, F.lit(False)) | undated)), path, partition_by=["purchase_month"])


def write_results(results: dict[str, DataFrame], out_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Write each named result table under ``out_dir`` for a BI tool; returns the paths."""
    paths = {}
    for name, df in results.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        write_table(df, path, fmt=fmt)
        paths[name] = path
    return paths
