"""Purchase-count and spend models: special functions, the per-customer
summary, parameter recovery on simulated customers and the prediction formula."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clvforge.functions.special import hyp2f1, lgamma
from clvforge.plans import probabilistic as P
from tests import edge_fixture as fx


def test_lgamma_matches_math():
    z = np.array([1e-3, 0.1, 0.49, 0.5, 1.0, 1.5, 2.0, 7.3, 50.0, 1234.5])
    expected = np.array([math.lgamma(v) for v in z])
    assert np.allclose(lgamma(z), expected, rtol=1e-12, atol=1e-12)


def test_hyp2f1_closed_forms():
    z = np.array([0.0, 0.1, 0.5, 0.9])
    # 2F1(1, 1; 2; z) = -ln(1 - z) / z
    expected = np.where(z > 0, -np.log1p(-z) / np.where(z > 0, z, 1.0), 1.0)
    assert np.allclose(hyp2f1(1.0, 1.0, 2.0, z), expected, rtol=1e-10)
    # 2F1(a, b; b; z) = (1 - z)^(-a)
    assert np.allclose(hyp2f1(2.5, 3.0, 3.0, z), (1.0 - z) ** -2.5, rtol=1e-10)


def test_repeat_summary_matches_brute_force(spark):
    got = {r["customer_id"]: r.asDict() for r in P.repeat_summary(fx.tx_df(spark)).collect()}
    rows = pd.DataFrame(fx.TX, columns=["tid", "cid", "date", "amount", "cat"])
    rows["date"] = pd.to_datetime(rows["date"])
    rows["amount"] = rows["amount"].astype(float)
    end = rows["date"].max()
    assert set(got) == set(rows["cid"])
    for cid, g in rows.groupby("cid"):
        days = g.groupby("date")["amount"].sum(min_count=0).fillna(0.0).sort_index()
        first, last = days.index.min(), days.index.max()
        freq = len(days) - 1
        r = got[cid]
        assert r["frequency"] == freq
        assert r["recency_days"] == (last - first).days
        assert r["age_days"] == (end - first).days
        if freq == 0:
            assert r["avg_repeat_spend"] is None
        else:
            assert r["avg_repeat_spend"] == pytest.approx(days.iloc[1:].sum() / freq)


def _simulate(n, r, alpha, a, b, p, q, v, seed=7):
    """Customers drawn from the models themselves (made-up parameters)."""
    rng = np.random.default_rng(seed)
    lam = rng.gamma(r, 1.0 / alpha, n)
    death = rng.beta(a, b, n)
    age = rng.uniform(26.0, 78.0, n)
    freq = np.zeros(n, dtype=np.int64)
    last = np.zeros(n)
    for i in range(n):
        t = 0.0
        while True:
            t += rng.exponential(1.0 / lam[i])
            if t > age[i]:
                break
            freq[i] += 1
            last[i] = t
            if rng.random() < death[i]:
                break
    nu = rng.gamma(q, 1.0 / v, n)
    spend = np.where(freq > 0, rng.gamma(p * np.maximum(freq, 1), 1.0 / (nu * np.maximum(freq, 1))), np.nan)
    return pd.DataFrame({
        "customer_id": np.arange(n, dtype=np.int64),
        "frequency": freq,
        "recency_days": np.round(last * 7).astype(np.int64),
        "age_days": np.round(age * 7).astype(np.int64),
        "avg_repeat_spend": spend,
    })


def test_fits_recover_simulated_parameters(spark):
    truth = dict(r=0.6, alpha=5.0, a=0.8, b=3.0, p=6.0, q=4.0, v=15.0)
    pdf = _simulate(6000, **truth)
    summary = spark.createDataFrame(pdf).repartition(4)
    bg = P.fit_bgnbd(summary)
    assert bg["r"] == pytest.approx(truth["r"], rel=0.2)
    assert bg["alpha"] == pytest.approx(truth["alpha"], rel=0.25)
    assert bg["a"] / (bg["a"] + bg["b"]) == pytest.approx(truth["a"] / (truth["a"] + truth["b"]), rel=0.25)
    gg = P.fit_gamma_gamma(summary)
    mean_spend = lambda d: d["p"] * d["v"] / (d["q"] - 1.0)
    assert mean_spend(gg) == pytest.approx(mean_spend(truth), rel=0.15)
    assert gg["p"] == pytest.approx(truth["p"], rel=0.3)
    # The fitted point is at least as likely as the true one.
    stats = summary.groupBy("frequency", "recency_days", "age_days").agg(F.count(F.lit(1)).alias("n"))
    ll_fit, ll_true = P.loglik_at(stats, P.bgnbd_loglik, np.array([
        [bg["r"], bg["alpha"], bg["a"], bg["b"]], [truth["r"], truth["alpha"], truth["a"], truth["b"]]
    ]))
    assert ll_fit >= ll_true - 1e-6


def test_distributed_loglik_equals_local_sum(spark):
    pdf = _simulate(500, 0.5, 4.0, 0.9, 2.5, 5.0, 3.0, 10.0, seed=3)
    stats = spark.createDataFrame(pdf).groupBy("frequency", "recency_days", "age_days").agg(F.count(F.lit(1)).alias("n"))
    point = np.array([0.5, 4.0, 0.9, 2.5])
    got = P.loglik_at(stats, P.bgnbd_loglik, point)[0]
    assert got == pytest.approx(float(np.sum(P.bgnbd_loglik(point, pdf))), rel=1e-12)


def test_full_steps_cost_the_optimizer_one_evaluation_each():
    calls = []

    def evaluate(points):
        calls.append(len(points))
        return -np.sum((points - np.array([0.3, -0.2])) ** 2, axis=1) / 2

    assert np.allclose(P.maximize(evaluate, np.zeros(2)), [0.3, -0.2], atol=1e-6)
    # the start, the step to the maximum and one that confirms it, each with its gradient
    assert len(calls) <= 3 and set(calls) == {5}


def test_fit_reads_statistics_in_few_partitions(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(P, "loglik_at", lambda stats, loglik, points: seen.append(stats.rdd.getNumPartitions()) or np.zeros(len(points)))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        P.fit_bgnbd(P.repeat_summary(fx.tx_df(spark)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert seen and max(seen) < 16


@pytest.mark.parametrize("a", [0.8, 1.3])
def test_expected_purchases_matches_direct_series(a):
    bg = dict(r=0.7, alpha=4.4, a=a, b=6.0)
    x = np.array([0.0, 1.0, 3.0, 12.0])
    tx = np.array([0.0, 10.0, 40.0, 50.0])
    age = np.full(4, 52.0)
    t = 52.0
    got, alive = P.expected_purchases(bg, x, tx, age, t)
    r, alpha, a, b = bg["r"], bg["alpha"], bg["a"], bg["b"]
    z = t / (alpha + age + t)
    direct = (a + b + x - 1) / (a - 1) * (
        1 - ((alpha + age) / (alpha + age + t)) ** (r + x) * hyp2f1(r + x, b + x, a + b + x - 1, z)
    )
    odds = np.where(x > 0, a / (b + x - 1) * ((alpha + age) / (alpha + tx)) ** (r + x), 0.0)
    assert np.allclose(alive, 1 / (1 + odds))
    assert np.allclose(got, direct / (1 + odds), rtol=1e-9)
    assert alive[0] == 1.0


def test_probabilistic_clv_scores_every_known_buyer(spark):
    out = P.probabilistic_clv(fx.tx_df(spark))
    assert sorted(r["customer_id"] for r in out.collect()) == sorted({c for _, c, *_ in fx.TX})
    assert out.filter(~F.col("prob_alive").between(0, 1)).count() == 0
    assert out.filter(F.col("expected_purchases") < 0).count() == 0


def test_predictions_complete_on_a_realistic_base(spark):
    pdf = _simulate(3000, 0.6, 5.0, 0.8, 3.0, 6.0, 4.0, 15.0, seed=11)
    summary = spark.createDataFrame(pdf)
    bg, gg = P.fit_bgnbd(summary), P.fit_gamma_gamma(summary)
    out = P.predict(summary, bg, gg).toPandas()
    assert len(out) == len(pdf)
    assert out[["prob_alive", "expected_purchases", "expected_avg_spend", "predicted_clv"]].notna().all().all()
    # Customers without repeats get the population mean spend.
    one_timers = out[out["frequency"] == 0]["expected_avg_spend"]
    assert np.allclose(one_timers, gg["p"] * gg["v"] / (gg["q"] - 1.0))


BG = {"r": 0.25, "alpha": 4.0, "a": 0.8, "b": 2.5}
GG = {"p": 6.0, "q": 4.0, "v": 15.0}


def test_discounted_value_without_discount_equals_the_horizon_prediction(spark):
    summary = P.repeat_summary(fx.tx_df(spark))
    flat = {r["customer_id"]: r for r in P.discounted_value(summary, BG, GG, years=3, yearly_rate=0.0).collect()}
    pred = {r["customer_id"]: r for r in P.predict(summary, BG, GG, horizon_days=3 * 365).collect()}
    assert set(flat) == set(pred)
    for cid, r in flat.items():
        assert math.isclose(r["expected_purchases"], pred[cid]["expected_purchases"], rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r["prob_alive"], pred[cid]["prob_alive"], rel_tol=1e-12)
        if pred[cid]["predicted_clv"] is not None and not math.isnan(pred[cid]["predicted_clv"]):
            assert math.isclose(r["projected_clv"], pred[cid]["predicted_clv"], rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(r["discounted_clv"], r["projected_clv"], rel_tol=1e-9, abs_tol=1e-9)


def test_discounted_value_matches_month_by_month_sum(spark):
    summary = P.repeat_summary(fx.tx_df(spark))
    got = {r["customer_id"]: r for r in P.discounted_value(summary, BG, GG, years=2, yearly_rate=0.12).collect()}
    for s in summary.collect():
        x, t_x, age = float(s["frequency"]), s["recency_days"] / P.WEEK_DAYS, s["age_days"] / P.WEEK_DAYS
        m = float(s["avg_repeat_spend"]) if s["avg_repeat_spend"] is not None else float("nan")
        spend = float(P.expected_spend(GG, np.array([x]), np.array([m]))[0])
        total, before = 0.0, 0.0
        for k in range(1, 25):
            upto = float(P.expected_purchases(BG, np.array([x]), t_x, age, k * 365.0 / 12.0 / P.WEEK_DAYS)[0][0])
            total += (upto - before) * spend / 1.12 ** (k / 12.0)
            before = upto
        r = got[s["customer_id"]]
        assert math.isclose(r["discounted_clv"], total, rel_tol=1e-9, abs_tol=1e-9)
        assert r["discounted_clv"] <= r["projected_clv"] + 1e-12


def test_calibration_holdout_counts_and_accuracy(spark, sf001):
    from clvforge import jobs

    tx = jobs.clean_tx(spark, sf001)
    got = {r["frequency_bucket"]: r for r in P.calibration_holdout(tx, holdout_days=365).collect()}
    pdf = tx.select("customer_id", "transaction_date").toPandas().dropna()
    pdf["transaction_date"] = pd.to_datetime(pdf["transaction_date"])
    cut = pdf["transaction_date"].max() - pd.Timedelta(days=365)
    cal = pdf[pdf["transaction_date"] <= cut]
    hold = pdf[pdf["transaction_date"] > cut]
    freq = (cal.groupby("customer_id")["transaction_date"].nunique() - 1).clip(upper=7)
    actual = hold.groupby("customer_id")["transaction_date"].nunique().reindex(freq.index, fill_value=0)
    assert got[None]["customers"] == len(freq)
    for bucket, members in freq.groupby(freq):
        assert got[bucket]["customers"] == len(members)
        assert math.isclose(got[bucket]["actual_purchases"], round(actual[members.index].mean(), 4), abs_tol=1e-4)
    # Held-out accuracy: purchases per buyer in the year after calibration.
    overall = got[None]
    assert abs(overall["predicted_purchases"] - overall["actual_purchases"]) <= 0.1 * overall["actual_purchases"]
