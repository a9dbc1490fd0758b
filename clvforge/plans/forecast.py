"""Monthly revenue forecast per product category, with a backtest on the last year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.profile import attach_one_row

LEVEL_MONTHS = 12  # the level is the median month of this many
SEASON_MONTHS = 36  # the seasons are learnt from this many
MAX_GROWTH = 1.5  # per year, up or down; a faster change isn't carried on


def _forecast(monthly: DataFrame, categories: DataFrame, last: str) -> DataFrame:
    """Forecast the 12 months after the month in column ``last`` from the months up to it."""
    age = F.months_between(last, "month").cast("int")  # 0 for the last month known
    known = monthly.withColumn("age", age).filter(F.col("age").between(0, SEASON_MONTHS - 1))
    # all categories share their seasons, since one month of one category says little
    whole = known.groupBy("month", F.floor(F.col("age") / 12).alias("year")).agg(F.sum("revenue").alias("total"))
    mean = whole.groupBy("year").agg(F.avg("total").alias("mean"))
    shares = whole.join(mean, "year").select("month", F.try_divide("total", "mean").alias("share"))
    season = shares.groupBy(F.month("month").alias("m")).agg(F.median("share").alias("s"))
    season = season.select("m", F.when(F.col("s") > 0, F.col("s")).otherwise(1.0).alias("season"))
    # growth from year to year, also shared by all categories
    typical = lambda year: F.median(F.when(F.col("year") == year, F.col("total")))
    growth = F.when((typical(0) > 0) & (typical(1) > 0), F.least(F.greatest(typical(0) / typical(1), F.lit(1 / MAX_GROWTH)), F.lit(MAX_GROWTH)))
    grown = whole.agg(F.coalesce(growth, F.lit(1.0)).alias("growth"))
    level = (
        known.filter(F.col("age") < LEVEL_MONTHS).join(season, F.month("month") == F.col("m"))
        .groupBy("category").agg(F.median(F.col("revenue") / F.col("season")).alias("level"))
    )
    ahead = categories.select("category", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("k"), F.col(last).alias("last"))
    ahead = ahead.select("category", F.add_months("last", F.col("k")).alias("month"))
    with_level = ahead.join(level.withColumnRenamed("category", "_c"), F.col("category").eqNullSafe(F.col("_c")), "left")
    joined = attach_one_row(with_level.join(season, F.month("month") == F.col("m"), "left"), grown)
    value = F.coalesce(F.col("level"), F.lit(0.0)) * F.coalesce(F.col("season"), F.lit(1.0)) * F.col("growth")
    return joined.select("category", "month", value.alias("forecast"))


def category_revenue_forecast(tx: DataFrame) -> DataFrame:
    """24 months per category: the last full year, forecast from before it, and the year to come.

    A forecast is the category's median month of a year, freed of seasons,
    times the season of the month ahead and a year's growth.  Medians keep single very large
    purchases from setting the level.  A category without known months gets 0.
    """
    dated = tx.filter(F.col("transaction_date").isNotNull())
    latest = dated.agg(F.max("transaction_date").alias("d"))
    # the month before the one that the day after the latest purchase falls in
    end = latest.select(F.add_months(F.trunc(F.date_add("d", 1), "month"), -1).alias("last"), F.add_months(F.trunc(F.date_add("d", 1), "month"), -13).alias("before"))
    sums = dated.groupBy("category", F.trunc("transaction_date", "month").alias("month")).agg(F.coalesce(F.sum("gross_amount"), F.lit(0)).cast("double").alias("revenue"))
    known = attach_one_row(sums, end).filter(F.col("month") <= F.col("last"))
    categories = known.groupBy("category", "last", "before").agg(F.min("month").alias("first"))
    every = categories.select("category", "last", "before", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    found = known.select(F.col("category").alias("_c"), F.col("month").alias("_m"), "revenue")
    filled = every.join(found, F.col("category").eqNullSafe(F.col("_c")) & (F.col("month") == F.col("_m")), "left").drop("_c", "_m").na.fill({"revenue": 0.0})
    parts = [_forecast(filled, categories, c).withColumn("is_backtest", F.lit(c == "before")) for c in ("before", "last")]
    return parts[0].unionByName(parts[1]).select("category", "month", "is_backtest", "forecast")
