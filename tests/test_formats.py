"""Formats learnt from text columns, against what the cleaning rules accept."""

import re

import pytest
from pyspark.sql import functions as F

from clvforge import jobs
from clvforge.operators import cleaning, formats


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_formats_cover_what_cleaning_accepts_and_nothing_else(spark, data_root, scale, tmp_path):
    found = jobs.feed_text_formats(spark, f"{data_root}/{scale}", str(tmp_path)).collect()
    lines = jobs.raw(spark, f"{data_root}/{scale}", "purchase_feed").dropDuplicates(["source_file", "line_no"])
    broken = spark.read.parquet(f"{tmp_path}/feed_format_breaks")
    assert broken.groupBy("source_file", "line_no", "column_name").count().filter("count > 1").isEmpty()
    for column, parse in (("transaction_date", cleaning.parse_date), ("gross_amount", cleaning.parse_amount)):
        own = [r for r in found if r.column_name == column]
        values = lines.select(formats.trimmed(F.col(column)).alias("v"), parse(column).isNotNull().alias("good")).filter("v IS NOT NULL").toPandas()
        known = values["v"].map(lambda v: any(re.fullmatch(r.format, v) for r in own))
        assert known[values["good"]].mean() >= 0.97
        impossible = values["v"].str.fullmatch(r"\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}")
        assert (~known[~values["good"] & ~impossible]).mean() >= 0.9
        assert {r.format: r.lines for r in own} == {r.format: int(values["v"].map(lambda v, f=r.format: bool(re.fullmatch(f, v))).sum()) for r in own}
        assert broken.filter(F.col("column_name") == column).count() == (~known).sum()
    for column in cleaning.FEED_VALUES:
        assert 1 <= sum(r.column_name == column for r in found) <= formats.MOST_FORMATS


def test_formats_come_from_the_values_alone(spark):
    # made-up values: part numbers, and times with placeholders among them
    rows = [(f"AB-{k}", f"{k % 24:02}:{k % 60:02}" if k % 50 else "??", None) for k in range(300)] + [(" \t", "12:61:00", "")]
    table = spark.createDataFrame(rows, "x string, y string, z string")
    learn = lambda df: {(r.column_name, r.format) for r in formats.learn_formats(df, ["x", "y", "z"]).collect()}
    assert learn(table) == {("x", "[A-Za-z]{2}-[0-9]{1,3}"), ("y", "[0-9]{2}:[0-9]{2}"), ("y", r"\?\?")}
    swapped = table.select(F.col("y").alias("x"), F.col("x").alias("y"), "z")
    assert learn(swapped) == {({"x": "y", "y": "x"}[c], f) for c, f in learn(table)}


def test_special_characters_and_no_rows(spark):
    values = ["a+b (1) [x] $5.0 \\ ^|*?{}", "é1 ñ"]
    table = spark.createDataFrame([(v,) for v in values], "v string")
    found = [r.format for r in formats.learn_formats(table, ["v"]).collect()]
    assert len(found) == 2 and all(any(re.fullmatch(f, v) for f in found) for v in values)
    assert formats.learn_formats(table.limit(0), ["v"]).count() == 0
    counted, broken = formats.compare_with_formats(table, ["v"], {"v": []})
    assert counted.count() == 0 and broken.count() == 2
