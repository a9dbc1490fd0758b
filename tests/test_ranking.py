"""Distributed ranking equals Spark's single-partition windows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clvforge.operators import ranking as R


@pytest.fixture(scope="module")
def values(spark):
    rnd = random.Random(11)
    rows = [(i, rnd.choice([None, -3, 0, 1, 1, 2, 5, 8]), rnd.choice(["a", "b", None])) for i in range(2000)]
    return spark.createDataFrame(rows, "id long, v long, g string")


@pytest.mark.parametrize("rows_per_bucket", [1, 37, 10**9])
def test_position_matches_row_number(values, rows_per_bucket):
    keys = [R.SortKey("v", descending=True, nulls_last=True), R.SortKey("id")]
    out, n = R.with_global_position(values, keys, rows_per_bucket=rows_per_bucket)
    ref = values.withColumn("rp", F.row_number().over(Window.orderBy(F.col("v").desc_nulls_last(), "id")))
    assert n == 2000
    assert out.join(ref, "id").filter("position != rp").count() == 0


@pytest.mark.parametrize("n", [0, 1, 3, 4, 5, 6, 13])
def test_ntile_small_inputs(spark, n):
    df = spark.createDataFrame([(i, i % 3) for i in range(n)], "id long, v long")
    out, _ = R.with_ntiles(df, [([R.SortKey("v"), R.SortKey("id")], 5, "t")], rows_per_bucket=2)
    ref = df.withColumn("rt", F.ntile(5).over(Window.orderBy("v", "id")))
    assert out.join(ref, "id").filter("t != rt").count() == 0
    assert out.count() == n


def test_running_total_matches_range_frame(values):
    vals = values.filter("v is not null").groupBy("g", "v").agg(F.sum("v").alias("s"), F.count("*").alias("c"))
    got = R.descending_running_total(vals, "v", ["s", "c"], ["g"], rows_per_bucket=3)
    w = Window.partitionBy("g").orderBy(F.col("v").desc()).rangeBetween(Window.unboundedPreceding, 0)
    ref = vals.withColumn("rs", F.sum("s").over(w)).withColumn("rc", F.sum("c").over(w))
    joined = got.join(ref, [got.g.eqNullSafe(ref.g), got.v == ref.v])
    assert joined.count() == ref.count()
    assert joined.filter("cum_s != rs or cum_c != rc").count() == 0


def test_row_level_window_is_partitioned_by_bucket(values):
    out, _ = R.with_global_position(values, [R.SortKey("v"), R.SortKey("id")], rows_per_bucket=100)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_bucket" in plan


def test_tiles_need_no_window_over_the_table(values):
    out, _ = R.with_ntiles(values, [([R.SortKey("v"), R.SortKey("id")], 5, "t")], rows_per_bucket=100)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Exchange" not in plan
    ref = values.withColumn("rt", F.ntile(5).over(Window.orderBy("v", "id")))
    assert out.join(ref, "id").filter("t != rt").count() == 0
