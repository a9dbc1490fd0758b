"""Fill gaps from the latest known value, in an order that spans all partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir


def with_last_known(rows: DataFrame, group: str, order: list[str], values: dict[str, Column]) -> DataFrame:
    """Add, for each of ``values``, the latest one that isn't null, up to and with the row itself.

    Rows are taken by ``order`` within their ``group``; null is a group of its own.
    The rows are sorted over all partitions and stored, so a group that holds most
    of them is split by its order.  Each part is filled by itself, from what the
    parts before it hand on: one row per part and group.
    """
    spark, path = rows.sparkSession, work_dir(rows.sparkSession, "filling")
    keyed = rows.withColumns({f"_{name}": value for name, value in values.items()})
    ranged = keyed.repartitionByRange(group, *order)
    ranged.withColumn("_part", F.spark_partition_id()).write.parquet(path)
    stored = spark.read.parquet(path)

    place = F.struct(*order)
    latest = [F.max_by(f"_{name}", F.when(F.col(f"_{name}").isNotNull(), place)).alias(f"_{name}") for name in values]
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = stored.groupBy(group, "_part").agg(*latest).select(
        F.col(group).alias("_group"), F.col("_part").alias("_into"), *[F.last(f"_{name}", ignorenulls=True).over(before).alias(f"_{name}_before") for name in values],
    )
    within = Window.partitionBy("_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = stored.withColumns({name: F.last(f"_{name}", ignorenulls=True).over(within) for name in values})
    joined = filled.join(handed_on, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_into")), "left")
    return joined.select(*rows.columns, *[F.coalesce(name, f"_{name}_before").alias(name) for name in values])
