"""What has changed between two loads of one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 1 << 16


def load_differences(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Every distinct row that doesn't stand equally often in both loads, with ``old_count``, ``new_count`` and ``change``.

    ``change`` is ``added`` if the row's ``key`` isn't in the old load, ``removed``
    if it isn't in the new one, else ``changed``.  Null equals null, and text is
    compared exactly.

    Rows are dealt to ``PARTS`` parts by key.  A first pass sums up a digest of
    each part in both loads, whatever the order of its rows; only rows of parts
    whose digests differ are shuffled and compared.
    """
    columns = old.columns
    both = old.withColumns({"old_count": F.lit(1), "new_count": F.lit(0)}).unionByName(new.withColumns({"old_count": F.lit(0), "new_count": F.lit(1)}))
    both = both.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(PARTS)))
    # a hash passes over nulls, so where they stand is told apart
    digest = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    signed = F.col("old_count") - F.col("new_count")
    sums = [F.sum((signed * value).cast("decimal(20,0)")) for value in (digest, F.xxhash64(digest, F.lit(1)))]
    parts = both.groupBy("_part").agg(F.sum(signed).alias("rows"), sums[0].alias("one"), sums[1].alias("two"))
    changed = F.broadcast(parts.filter("rows <> 0 OR one <> 0 OR two <> 0").select("_part"))
    counted = both.join(changed, "_part", "left_semi").groupBy(*columns).agg(F.sum("old_count").alias("old_count"), F.sum("new_count").alias("new_count"))
    same_key = Window.partitionBy(key)
    change = F.when(F.sum("old_count").over(same_key) == 0, "added").when(F.sum("new_count").over(same_key) == 0, "removed").otherwise("changed")
    return counted.withColumn("change", change).filter("old_count <> new_count")
