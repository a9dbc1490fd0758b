"""Golden results on the hand-made edge fixture."""

import datetime as dt

import pytest

from clvforge.plans import breakdowns, cadence, churn, concentration, overview, rfm, value

from .edge_fixture import AS_OF, customers_df, tx_df


@pytest.fixture(scope="module")
def frames(spark):
    return customers_df(spark), tx_df(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_customer_overview(frames):
    c, _ = frames
    assert rows(overview.customer_overview(c)) == [(9, 3, 3, dt.date(2021, 1, 1), dt.date(2024, 12, 1), 1430)]


def test_transaction_overview(frames):
    _, t = frames
    assert rows(overview.transaction_overview(t)) == [(9, 21, 6442.01, 322.10, 1.00, 900.00, 246.73)]


def test_purchase_count_distribution(frames):
    _, t = frames
    assert rows(overview.purchase_count_distribution(t)) == [(1, 3, 33.3), (2, 4, 44.4), (4, 1, 11.1), (6, 1, 11.1)]


def test_historical_clv_includes_non_buyers(frames):
    c, t = frames
    out = {r["customer_id"]: r for r in value.historical_clv(c, t).collect()}
    assert set(out) == set(range(1, 10))
    assert out[8]["total_transactions"] == 0 and out[8]["historical_clv"] is None
    assert out[1]["historical_clv"] == 3000.0 and out[1]["customer_lifespan_days"] == 242
    assert out[2]["avg_order_value"] == 1.01  # 1.005 rounds half away from zero


def test_estimated_clv_uses_rounded_order_value(frames):
    c, t = frames
    out = {r["customer_id"]: r for r in value.estimated_clv(c, t).collect()}
    assert 99 not in out and 8 not in out
    assert (out[1]["purchases_per_year"], out[1]["estimated_clv_1yr"]) == (9.05, 4524.79)
    assert (out[2]["purchases_per_year"], out[2]["estimated_clv_1yr"]) == (25.17, 25.42)
    assert (out[4]["purchases_per_year"], out[4]["estimated_clv_1yr"]) == (730.0, 36500.0)
    assert out[5]["customer_lifespan_days"] is None and out[5]["estimated_clv_1yr"] is None
    masked = {r["customer_id"]: r for r in value.estimated_clv_min_lifespan(c, t).collect()}
    assert masked[2]["estimated_clv_1yr"] is None and masked[3]["estimated_clv_1yr"] == 3650.0
    assert masked[2]["purchases_per_year"] == 25.17


def test_rfm_scores_and_segments(frames):
    _, t = frames
    out = {r["customer_id"]: r for r in rfm.rfm_scores(t, as_of=AS_OF, rows_per_bucket=2).collect()}
    expect = {
        1: (1, 5, 5, 3.67, "At Risk"), 2: (2, 2, 1, 1.67, "Lost"), 3: (3, 3, 3, 3.0, "Loyal Customers"),
        4: (3, 3, 2, 2.67, "Loyal Customers"), 5: (4, 1, 3, 2.67, "New Customers"), 6: (4, 4, 4, 4.0, "Champions"),
        7: (5, 4, 4, 4.33, "Champions"), 9: (1, 1, 1, 1.0, "Lost"), 99: (2, 2, 2, 2.0, "Lost"),
    }
    got = {k: (r["r_score"], r["f_score"], r["m_score"], r["rfm_avg_score"], r["customer_segment"]) for k, r in out.items()}
    assert got == expect


def test_rfm_corrected_segments(frames):
    _, t = frames
    out = {r["customer_id"]: r["customer_segment"] for r in rfm.rfm_scores_corrected(t, as_of=AS_OF).collect()}
    assert out == {
        1: "Champions", 2: "Need Attention", 3: "Loyal Customers", 4: "Need Attention", 5: "Lost",
        6: "Cant Lose Them", 7: "Cant Lose Them", 9: "New Customers", 99: "New Customers",
    }


def test_rfm_segment_summary(frames):
    _, t = frames
    assert rows(rfm.rfm_segment_summary(t, as_of=AS_OF)) == [
        ("At Risk", 1, 11.1, 3000.0, 46.6, 3000.0, 6.0, 0.0),
        ("Champions", 2, 22.2, 2100.0, 32.6, 1050.0, 3.0, 739.0),
        ("New Customers", 1, 11.1, 900.0, 14.0, 900.0, 1.0, 493.0),
        ("Loyal Customers", 2, 22.2, 400.0, 6.2, 200.0, 2.0, 370.0),
        ("Lost", 3, 33.3, 42.01, 0.7, 21.01, 1.3, 119.0),
    ]


def test_purchase_cadence(frames):
    _, t = frames
    assert rows(cadence.purchase_cadence(t)) == [(56.0, 0, 161, 52.0, 6, 2, 4)]


def test_churn_distribution_and_kpis(frames):
    c, t = frames
    assert sorted(rows(churn.churn_distribution(t))) == sorted(
        [("Active", 4, 44.4), ("At Risk", 2, 22.2), ("High Risk", 2, 22.2), ("Churned", 1, 11.1)]
    )
    assert rows(churn.kpi_summary(c, t)) == [(8, 800.0, 55.0, 45.0)]
    assert rows(churn.kpi_summary_per_customer(c, t)) == [(8, 800.0, 62.5, 37.5)]


def test_channel_state_category(frames):
    c, t = frames
    assert rows(breakdowns.clv_by_channel(c, t)) == [
        ("DIRECT", 2, 3002.01, 1501.01, 375.25, 4.0, 46.9),
        (None, 1, 1200.0, 1200.0, 300.0, 4.0, 18.7),
        ("SOCIAL", 2, 1800.0, 900.0, 600.0, 1.5, 28.1),
        ("EMAIL", 3, 400.0, 133.33, 100.0, 1.7, 6.2),
    ]
    assert rows(breakdowns.revenue_by_category(t)) == [
        ("ELECTRONICS", 4, 7, 3750.0, 535.71, 58.2),
        ("HOME", 4, 6, 1950.0, 325.0, 30.3),
        ("BOOKS", 5, 7, 702.01, 117.0, 10.9),
        (None, 1, 1, 40.0, 40.0, 0.6),
    ]
    assert rows(breakdowns.clv_by_state(c, t)) == [
        ("CA", 2, 3300.0, 1650.0, 51.5),
        (None, 1, 900.0, 900.0, 14.1),
        ("TX", 2, 1000.0, 500.0, 15.6),
        ("NY", 3, 1202.01, 400.67, 18.8),
    ]


def test_pareto_ties_pass_together(frames):
    _, t = frames
    assert rows(concentration.pareto_concentration(t, rows_per_bucket=2)) == [(2, 9, 22.2)]
