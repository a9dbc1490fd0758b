"""How sure differences in customer value between acquisition channels are."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TAIL = 1000  # customers per channel that are resampled one by one
RESAMPLES = 4000

SCHEMA = "acquisition_channel string, customers bigint, avg_value double, ci_low double, ci_high double, prob_highest double"


def resampled_means(tail: np.ndarray, n_rest: int, mean: float, variance: float, rng: np.random.Generator, resamples: int) -> np.ndarray:
    """Means of random draws with replacement from ``tail`` and ``n_rest`` further values, as many as there are.

    ``tail`` is in cents.  The further values, of which there are many and none
    stands out, enter by their mean and variance.
    """
    n = len(tail) + n_rest
    from_tail = rng.binomial(n, len(tail) / n, resamples)
    sums = (rng.multinomial(from_tail, np.full(len(tail), 1 / len(tail))) @ tail).astype(float)
    rest = n - from_tail
    if n_rest:
        sums += rest * mean + np.sqrt(rest * variance) * rng.standard_normal(resamples)
    return sums / n


def channel_value_confidence(customers: DataFrame, tx: DataFrame, seed: int = 7, tail: int = TAIL, resamples: int = RESAMPLES) -> DataFrame:
    """Per channel, the average customer value, its 95% interval and the chance of being the highest.

    Both come from resampling the channel's customers.  The ``tail`` customers
    of greatest value, plus or minus, are drawn one by one, as a single large
    account can move the mean; the others are summed up by Spark as count, mean
    and variance.  So the driver gets a bounded number of rows per channel, and
    a channel of up to ``tail`` customers is resampled exactly.
    """
    spend = tx.groupBy("customer_id").agg(F.sum("gross_amount").alias("spend"))
    cents = (F.coalesce("spend", F.lit(0)) * 100).cast("bigint")
    values = customers.select("customer_id", "acquisition_channel").join(spend, "customer_id", "left").select("customer_id", "acquisition_channel", cents.alias("cents"))
    largest = Window.partitionBy("acquisition_channel").orderBy(F.desc(F.abs("cents")), "customer_id")
    # the bound on the row number cuts each task's rows before the shuffle
    top = values.withColumn("place", F.row_number().over(largest)).filter(F.col("place") <= tail).orderBy("acquisition_channel", "place").toPandas()
    both = values.groupBy("acquisition_channel").agg(
        F.count("*").alias("n"), F.sum("cents").alias("total"), F.sum(F.col("cents").cast("decimal(38,0)") * F.col("cents")).cast("decimal(38,0)").alias("squares")
    ).orderBy("acquisition_channel").collect()

    rng, rows, means = np.random.default_rng(seed), [], []
    for channel, n, total, squares in both:
        own = top["acquisition_channel"].isna() if channel is None else top["acquisition_channel"] == channel
        drawn = top.loc[own, "cents"].to_numpy(np.int64)
        n_rest = n - len(drawn)
        mean = (total - int(drawn.sum())) / n_rest if n_rest else 0.0
        variance = max(0.0, (int(squares) - sum(int(c) ** 2 for c in drawn)) / n_rest - mean**2) if n_rest else 0.0
        means.append(resampled_means(drawn, n_rest, mean, variance, rng, resamples) / 100)
        low, high = np.quantile(means[-1], [0.025, 0.975], method="inverted_cdf")
        rows.append([channel, n, total / n / 100, low, high])
    if not rows:
        return tx.sparkSession.createDataFrame([], SCHEMA)
    best = np.array(means) == np.max(means, axis=0)
    chance = (best / best.sum(axis=0)).mean(axis=1)
    return tx.sparkSession.createDataFrame([(*row[:2], *map(float, row[2:]), float(p)) for row, p in zip(rows, chance)], SCHEMA)
