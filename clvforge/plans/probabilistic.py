"""Probabilistic customer value: BG/NBD purchase counts and Gamma-Gamma spend.

The models are those of Fader, Hardie and Lee ("Counting your customers the
easy way", 2005) and Fader and Hardie ("The Gamma-Gamma model of monetary
value", 2013).  Time runs in weeks; a purchase is a purchase *day*, so several
purchases on one day count once, as the models assume.

Per customer: ``frequency`` (repeat purchase days), ``recency_weeks`` (first to
last purchase day), ``age_weeks`` (first purchase to the last purchase date of
the data) and ``avg_repeat_spend`` (mean spend of the repeat days).

Fitting is distributed.  Customers are reduced to their sufficient statistics,
and identical tuples are merged with a count, so the table the optimizer reads
is bounded by the variety of histories, not by the number of customers.  Each
optimizer step evaluates the log-likelihood at several parameter points in a
single Spark job (``mapInPandas`` partial sums per partition), and only those
few numbers per task reach the driver.  The optimizer is BFGS on log
parameters with finite-difference gradients: one job evaluates the full step and
its gradient, and only if that step is too long a second one tries shorter steps.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.special import hyp2f1, lgamma
from ..operators.profile import attach_one_row, daily_activity, max_date
from ..session import checkpoint_root

WEEK_DAYS = 7.0


# --- per-customer statistics --------------------------------------------------

def repeat_summary(tx: DataFrame, end: DataFrame | None = None) -> DataFrame:
    """Per known customer with a dated purchase: frequency, recency, age and repeat spend.

    Built from one row per (customer, purchase day), so a customer with many
    purchases costs one row per calendar day of history.  Age runs to the
    latest purchase date, or to ``ref_date`` of the one-row frame ``end``.
    """
    known = tx.filter(F.col("customer_id").isNotNull())
    days = daily_activity(known)
    per = days.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_days"),
        F.min("transaction_date").alias("first_purchase"),
        F.max("transaction_date").alias("last_purchase"),
        F.sum("day_spend").alias("_spend"),
        F.min_by("day_spend", "transaction_date").alias("_first_spend"),
    )
    per = attach_one_row(per, end if end is not None else max_date(known))
    frequency = (F.col("_days") - 1).cast("bigint")
    repeat_spend = (F.col("_spend") - F.col("_first_spend")).cast(T.DecimalType(28, 2))
    return per.select(
        "customer_id",
        frequency.alias("frequency"),
        F.datediff("last_purchase", "first_purchase").cast("bigint").alias("recency_days"),
        F.datediff("ref_date", "first_purchase").cast("bigint").alias("age_days"),
        F.when(frequency > 0, (repeat_spend / frequency).cast("double")).alias("avg_repeat_spend"),
    )


# --- likelihoods (numpy, evaluated inside tasks) -----------------------------

def bgnbd_loglik(params, pdf: pd.DataFrame) -> np.ndarray:
    """BG/NBD log-likelihood of each (frequency, recency, age) row; params = (r, alpha, a, b)."""
    r, alpha, a, b = params
    x = pdf["frequency"].to_numpy("float64")
    tx = pdf["recency_days"].to_numpy("float64") / WEEK_DAYS
    age = pdf["age_days"].to_numpy("float64") / WEEK_DAYS
    a1 = lgamma(r + x) - lgamma(r) + r * np.log(alpha)
    a2 = lgamma(a + b) + lgamma(b + x) - lgamma(b) - lgamma(a + b + x)
    a3 = -(r + x) * np.log(alpha + age)
    repeat = x > 0
    a4 = np.full_like(x, -np.inf)
    a4[repeat] = np.log(a) - np.log(b + x[repeat] - 1.0) - (r + x[repeat]) * np.log(alpha + tx[repeat])
    return a1 + a2 + np.logaddexp(a3, a4)


def gamma_gamma_loglik(params, pdf: pd.DataFrame) -> np.ndarray:
    """Gamma-Gamma log-likelihood of each (frequency, mean spend) row; params = (p, q, v)."""
    p, q, v = params
    x = pdf["frequency"].to_numpy("float64")
    m = pdf["avg_repeat_spend"].to_numpy("float64")
    px = p * x
    return (
        lgamma(px + q) - lgamma(px) - lgamma(q) + q * np.log(v)
        + (px - 1.0) * np.log(m) + px * np.log(x) - (px + q) * np.log(v + m * x)
    )


# --- distributed evaluation and the optimizer ---------------------------------

def loglik_at(stats: DataFrame, loglik: Callable, points: np.ndarray) -> np.ndarray:
    """Total log-likelihood of ``stats`` (weighted by its ``n`` column) at each parameter point, in one job."""
    pts = [tuple(float(v) for v in p) for p in np.atleast_2d(points)]

    def partial_sums(frames):
        acc = np.zeros(len(pts))
        for pdf in frames:
            if len(pdf) == 0:
                continue
            w = pdf["n"].to_numpy("float64")
            with np.errstate(all="ignore"):
                for i, p in enumerate(pts):
                    acc[i] += float(np.sum(w * loglik(p, pdf)))
        yield pd.DataFrame({"point": np.arange(len(pts), dtype="int64"), "ll": acc})

    # One row per (partition, point) reaches the driver: a few numbers per task.
    rows = stats.mapInPandas(partial_sums, "point long, ll double").collect()
    out = np.zeros(len(pts))
    for row in rows:
        out[int(row["point"])] += row["ll"]
    return np.where(np.isfinite(out), out, -np.inf)


def maximize(evaluate: Callable[[np.ndarray], np.ndarray], x0, max_iter: int = 200, tol: float = 1e-9) -> np.ndarray:
    """BFGS ascent of a smooth function given only a batch evaluator of points."""
    x = np.asarray(x0, dtype="float64")
    k = len(x)
    h = 1e-5
    shorter = 0.5 ** np.arange(1, 30)

    def value_and_grad(at):
        pts = [at] + [at + h * e for e in np.eye(k)] + [at - h * e for e in np.eye(k)]
        vals = evaluate(np.array(pts))
        with np.errstate(invalid="ignore"):  # points outside the model's range
            return vals[0], (vals[1:1 + k] - vals[1 + k:]) / (2 * h)

    fx, g = value_and_grad(x)
    hinv = np.eye(k)
    for _ in range(max_iter):
        d = hinv @ g
        if g @ d <= 0:
            hinv = np.eye(k)
            d = g
        # The full step is taken most of the time, so its gradient is evaluated along with it.
        s = 1.0
        f_new, g_new = value_and_grad(x + d)
        if not f_new >= fx + 1e-4 * (g @ d):
            trial = evaluate(np.array([x + s * d for s in shorter]))
            ok = np.where(trial >= fx + 1e-4 * shorter * (g @ d))[0]
            if len(ok) == 0:
                break
            s = shorter[ok[0]]
            f_new, g_new = value_and_grad(x + s * d)
        x_new = x + s * d
        sk, yk = x_new - x, g_new - g
        improved = f_new - fx
        x, fx, g = x_new, f_new, g_new
        if abs(improved) <= tol * (1.0 + abs(fx)) or np.max(np.abs(g)) < 1e-8:
            break
        sy = -(sk @ yk)
        if sy > 1e-12:
            rho = 1.0 / sy
            ident = np.eye(k)
            hinv = (ident + rho * np.outer(sk, yk)) @ hinv @ (ident + rho * np.outer(yk, sk)) + rho * np.outer(sk, sk)
    return x


def _fit(stats: DataFrame, loglik: Callable, k: int) -> np.ndarray:
    # A checkpoint's partitions follow the size of the statistics; those of a cached
    # shuffle don't, and each costs every optimizer step a task.
    checkpoint_root(stats.sparkSession)
    stats = stats.checkpoint().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = stats.agg(F.sum("n").alias("n")).first()["n"] or 0
        if total == 0:
            return np.full(k, np.nan)

        def mean_ll(log_points):
            return loglik_at(stats, loglik, np.exp(log_points)) / total

        return np.exp(maximize(mean_ll, np.zeros(k)))
    finally:
        stats.unpersist()


def fit_bgnbd(summary: DataFrame) -> dict:
    """Maximum-likelihood (r, alpha, a, b) over all customers of ``summary``."""
    stats = summary.groupBy("frequency", "recency_days", "age_days").agg(F.count(F.lit(1)).alias("n"))
    r, alpha, a, b = _fit(stats, bgnbd_loglik, 4)
    return {"r": r, "alpha": alpha, "a": a, "b": b}


def fit_gamma_gamma(summary: DataFrame) -> dict:
    """Maximum-likelihood (p, q, v) over repeat customers with positive mean repeat spend."""
    repeat = summary.filter((F.col("frequency") > 0) & (F.col("avg_repeat_spend") > 0))
    stats = repeat.groupBy("frequency", "avg_repeat_spend").agg(F.count(F.lit(1)).alias("n"))
    p, q, v = _fit(stats, gamma_gamma_loglik, 3)
    return {"p": p, "q": q, "v": v}


# --- predictions ---------------------------------------------------------------

def expected_purchases(bg: dict, x, tx_weeks, age_weeks, horizon_weeks) -> tuple[np.ndarray, np.ndarray]:
    """Expected purchase days in the next ``horizon_weeks`` and the probability of being alive."""
    r, alpha, a, b = bg["r"], bg["alpha"], bg["a"], bg["b"]
    x = np.asarray(x, dtype="float64")
    t = float(horizon_weeks)
    z = t / (alpha + age_weeks + t)
    with np.errstate(all="ignore"):
        log_odds = np.where(
            x > 0,
            np.log(a) - np.log(np.maximum(b + x - 1.0, 1e-300)) + (r + x) * (np.log(alpha + age_weeks) - np.log(alpha + tx_weeks)),
            -np.inf,
        )
        p_alive = 1.0 / (1.0 + np.exp(log_odds))
        # Euler's transformation keeps the series small for frequent buyers:
        # (1-z)^(r+x) * 2F1(r+x, b+x; a+b+x-1; z) = (1-z)^(a-1) * 2F1(a+b-1-r, a-1; a+b+x-1; z).
        tail = (1.0 - z) ** (a - 1.0) * hyp2f1(a + b - 1.0 - r, a - 1.0, a + b + x - 1.0, z)
        # Finite for every a != 1 (for a < 1 both factors are negative).
        expected = (a + b + x - 1.0) / (a - 1.0) * (1.0 - tail) * p_alive
    return expected, p_alive


def expected_spend(gg: dict, x, m) -> np.ndarray:
    """Expected mean spend per purchase day; the population mean where there is no repeat spend.

    The population mean exists only for q > 1; otherwise those customers get
    no expected spend (NULL) rather than an arbitrary figure.
    """
    p, q, v = gg["p"], gg["q"], gg["v"]
    x = np.asarray(x, dtype="float64")
    m = np.asarray(m, dtype="float64")
    population = p * v / (q - 1.0) if q > 1.0 else np.nan
    with np.errstate(all="ignore"):
        own = p * (v + x * m) / (p * x + q - 1.0)
    return np.where((x > 0) & (m > 0), own, population)


PREDICTION_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("frequency", T.LongType()),
    T.StructField("recency_weeks", T.DoubleType()),
    T.StructField("age_weeks", T.DoubleType()),
    T.StructField("avg_repeat_spend", T.DoubleType()),
    T.StructField("prob_alive", T.DoubleType()),
    T.StructField("expected_purchases", T.DoubleType()),
    T.StructField("expected_avg_spend", T.DoubleType()),
    T.StructField("predicted_clv", T.DoubleType()),
])


def predict(summary: DataFrame, bg: dict, gg: dict, horizon_days: int = 365) -> DataFrame:
    """Per-customer predictions over the horizon, computed partition by partition."""
    horizon_weeks = horizon_days / WEEK_DAYS
    names = [f.name for f in PREDICTION_SCHEMA.fields]

    def score(frames):
        for pdf in frames:
            x = pdf["frequency"].to_numpy("float64")
            tx = pdf["recency_days"].to_numpy("float64") / WEEK_DAYS
            age = pdf["age_days"].to_numpy("float64") / WEEK_DAYS
            m = pdf["avg_repeat_spend"].to_numpy("float64", na_value=np.nan)
            n, alive = expected_purchases(bg, x, tx, age, horizon_weeks)
            spend = expected_spend(gg, x, m)
            out = pd.DataFrame({
                "customer_id": pdf["customer_id"].astype("int64"),
                "frequency": pdf["frequency"].astype("int64"),
                "recency_weeks": tx,
                "age_weeks": age,
                "avg_repeat_spend": m,
                "prob_alive": alive,
                "expected_purchases": n,
                "expected_avg_spend": spend,
                "predicted_clv": n * spend,
            })
            yield out[names]

    cols = summary.select(
        "customer_id", "frequency", "recency_days", "age_days", F.col("avg_repeat_spend").cast("double")
    )
    return cols.mapInPandas(score, PREDICTION_SCHEMA)


def probabilistic_clv(tx: DataFrame, horizon_days: int = 365) -> DataFrame:
    """Expected purchase days, probability of being alive, expected spend and value over the horizon.

    Fits both models on the whole customer base, then scores every known
    buyer.  ``fitted_models`` returns the parameters alone.
    """
    # Fitting reads the summary many times and scoring once more; a reliable
    # checkpoint (in the session's shared checkpoint folder) computes it once
    # and survives the loss of the executors that hold it.
    summary = repeat_summary(tx).checkpoint()
    bg, gg = fitted_models(summary)
    return predict(summary, bg, gg, horizon_days)


DISCOUNTED_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("prob_alive", T.DoubleType()),
    T.StructField("expected_purchases", T.DoubleType()),
    T.StructField("expected_avg_spend", T.DoubleType()),
    T.StructField("projected_clv", T.DoubleType()),
    T.StructField("discounted_clv", T.DoubleType()),
])


def discounted_value(summary: DataFrame, bg: dict, gg: dict, years: int = 3, yearly_rate: float = 0.1) -> DataFrame:
    """Per-customer value over ``years``, each month's expected purchases
    discounted to today at ``yearly_rate`` a year.

    The expected purchases up to the end of month k come from the fitted
    purchase model; the difference between consecutive months is that month's
    expected purchases, valued at the expected spend per purchase and divided
    by ``(1 + yearly_rate) ^ (k / 12)``.  ``projected_clv`` is the same sum
    without discounting.
    """
    months = np.arange(1, 12 * years + 1, dtype="float64")
    horizon_weeks = months * (365.0 / 12.0) / WEEK_DAYS
    factors = (1.0 + yearly_rate) ** (-months / 12.0)
    names = [f.name for f in DISCOUNTED_SCHEMA.fields]

    def score(frames):
        for pdf in frames:
            x = pdf["frequency"].to_numpy("float64")
            tx = pdf["recency_days"].to_numpy("float64") / WEEK_DAYS
            age = pdf["age_days"].to_numpy("float64") / WEEK_DAYS
            m = pdf["avg_repeat_spend"].to_numpy("float64", na_value=np.nan)
            # Cumulative expected purchases at each month end: customers x months.
            cum = np.column_stack([expected_purchases(bg, x, tx, age, h)[0] for h in horizon_weeks]) if len(x) else np.empty((0, len(months)))
            alive = expected_purchases(bg, x, tx, age, 0.0)[1]
            per_month = np.diff(cum, axis=1, prepend=0.0)
            spend = expected_spend(gg, x, m)
            total = cum[:, -1] if len(x) else np.empty(0)
            out = pd.DataFrame({
                "customer_id": pdf["customer_id"].astype("int64"),
                "prob_alive": alive,
                "expected_purchases": total,
                "expected_avg_spend": spend,
                "projected_clv": total * spend,
                "discounted_clv": (per_month @ factors) * spend,
            })
            yield out[names]

    cols = summary.select(
        "customer_id", "frequency", "recency_days", "age_days", F.col("avg_repeat_spend").cast("double")
    )
    return cols.mapInPandas(score, DISCOUNTED_SCHEMA)


def discounted_clv(tx: DataFrame, years: int = 3, yearly_rate: float = 0.1) -> DataFrame:
    """Multi-year discounted value of every known buyer from the fitted models."""
    summary = repeat_summary(tx).checkpoint()
    bg, gg = fitted_models(summary)
    return discounted_value(summary, bg, gg, years, yearly_rate)


def calibration_holdout(tx: DataFrame, holdout_days: int = 365, top_frequency: int = 7) -> DataFrame:
    """Out-of-sample check of the fitted models.

    Purchases up to ``holdout_days`` before the latest purchase date form the
    calibration period; both models are fitted on it alone and predict the
    holdout period that follows.  For every calibration buyer the predicted
    purchase days and spend are set beside the actual ones, and the result is
    averaged per calibration repeat frequency (``top_frequency`` collects that
    many and more), with an all-buyers row whose bucket is NULL.
    """
    dated = tx.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    cut = max_date(dated).select(F.date_sub("ref_date", holdout_days).alias("ref_date"))
    marked = attach_one_row(dated, cut.select(F.col("ref_date").alias("_cut")))
    calibration = marked.filter(F.col("transaction_date") <= F.col("_cut")).drop("_cut")
    holdout = marked.filter(F.col("transaction_date") > F.col("_cut")).drop("_cut")
    summary = repeat_summary(calibration, end=cut).checkpoint()
    bg, gg = fitted_models(summary)
    predicted = predict(summary, bg, gg, holdout_days)
    actual = daily_activity(holdout).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_days"), F.sum("day_spend").alias("_spend")
    )
    rows = predicted.join(actual, "customer_id", "left").select(
        F.least(F.col("frequency"), F.lit(top_frequency)).alias("frequency_bucket"),
        F.coalesce(F.col("_days"), F.lit(0)).cast("double").alias("_actual_n"),
        F.coalesce(F.col("_spend"), F.lit(0)).cast("double").alias("_actual_spend"),
        "expected_purchases",
        "predicted_clv",
    )
    per = rows.rollup("frequency_bucket").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("_actual_n").alias("actual_purchases"),
        F.avg("expected_purchases").alias("predicted_purchases"),
        F.avg("_actual_spend").alias("actual_spend"),
        F.avg("predicted_clv").alias("predicted_spend"),
        F.grouping("frequency_bucket").alias("_total"),
    )
    return per.select(
        "frequency_bucket",
        F.col("customers").cast("bigint"),
        *[F.round(c, 4).alias(c) for c in ("actual_purchases", "predicted_purchases", "actual_spend", "predicted_spend")],
        "_total",
    ).orderBy("_total", "frequency_bucket").drop("_total")


def fitted_models(summary: DataFrame) -> tuple[dict, dict]:
    """The BG/NBD and Gamma-Gamma parameters fitted on ``summary``."""
    return fit_bgnbd(summary), fit_gamma_gamma(summary)
