"""Analyses equal their DuckDB reference SQL on the sample tables."""

import decimal
import math

import duckdb
import pytest

from clvforge import jobs
from clvforge.operators import cleaning, profile
from clvforge.plans import acquisition, affinity, breakdowns, cadence, churn, concentration, costing, drivers, movement, overlap, overview, profit, quality, rfm, segments, trends, value

REFERENCE = {
    "customer_overview": overview.CUSTOMER_OVERVIEW_SQL,
    "transaction_overview": overview.TRANSACTION_OVERVIEW_SQL,
    "purchase_count_distribution": overview.PURCHASE_COUNT_DISTRIBUTION_SQL,
    "historical_clv": value.HISTORICAL_CLV_SQL,
    "estimated_clv": value.ESTIMATED_CLV_SQL,
    "churn_status": churn.CHURN_STATUS_SQL,
    "churn_distribution": churn.CHURN_DISTRIBUTION_SQL,
    "kpi_summary": churn.KPI_SUMMARY_SQL,
    "kpi_summary_per_customer": churn.KPI_SUMMARY_PER_CUSTOMER_SQL,
    "clv_by_channel": breakdowns.CLV_BY_CHANNEL_SQL,
    "clv_by_state": breakdowns.CLV_BY_STATE_SQL,
    "revenue_by_category": breakdowns.REVENUE_BY_CATEGORY_SQL,
    "refund_summary": breakdowns.REFUND_SUMMARY_SQL,
    "rfm_scores": rfm.RFM_SCORES_SQL,
    "monthly_revenue_trend": trends.MONTHLY_REVENUE_TREND_SQL,
    "category_affinity": affinity.CATEGORY_AFFINITY_SQL,
    "cross_sell_recommendations": affinity.CROSS_SELL_RECOMMENDATIONS_SQL,
    "estimated_clv_min_lifespan": value.ESTIMATED_CLV_MIN_LIFESPAN_SQL,
    "never_buyers_by_channel": breakdowns.NEVER_BUYERS_BY_CHANNEL_SQL,
    "yoy_category_growth": breakdowns.YOY_CATEGORY_GROWTH_SQL,
    "churn_by_channel": churn.CHURN_BY_CHANNEL_SQL,
    "cohort_retention": trends.COHORT_RETENTION_SQL,
    "new_vs_returning_revenue": trends.NEW_VS_RETURNING_REVENUE_SQL,
    "purchases_before_registration": quality.PURCHASES_BEFORE_REGISTRATION_SQL,
    "top_customers": concentration.TOP_CUSTOMERS_SQL,
    "rfm_segment_summary": rfm.RFM_SEGMENT_SUMMARY_SQL,
    "pareto_concentration": concentration.PARETO_CONCENTRATION_SQL,
    "purchase_cadence": cadence.PURCHASE_CADENCE_SQL,
    "spend_band_histogram": breakdowns.SPEND_BAND_HISTOGRAM_SQL,
    "clv_by_signup_cohort": breakdowns.CLV_BY_SIGNUP_COHORT_SQL,
    "channel_category_mix": breakdowns.CHANNEL_CATEGORY_MIX_SQL,
    "orphan_transactions": quality.ORPHAN_TRANSACTIONS_SQL,
    "weekly_active_buyers": trends.WEEKLY_ACTIVE_BUYERS_SQL,
    "repeat_within_90d": cadence.REPEAT_WITHIN_90D_SQL,
    "rolling_90d_spend": cadence.ROLLING_90D_SPEND_SQL,
    "revenue_deciles": concentration.REVENUE_DECILES_SQL,
    "pareto_curve": concentration.PARETO_CURVE_SQL,
    "top_customers_by_state": concentration.TOP_CUSTOMERS_BY_STATE_SQL,
    "revenue_cube_state_category": breakdowns.REVENUE_CUBE_STATE_CATEGORY_SQL,
    "late_arrivals": trends.LATE_ARRIVALS_SQL,
    "customer_lifetime_curve": trends.CUSTOMER_LIFETIME_CURVE_SQL,
    "first_category_value": cadence.FIRST_CATEGORY_VALUE_SQL,
    "category_transitions": cadence.CATEGORY_TRANSITIONS_SQL,
    "monthly_acquisition_cost": acquisition.MONTHLY_ACQUISITION_COST_SQL,
    "clv_to_cac_by_channel": acquisition.CLV_TO_CAC_BY_CHANNEL_SQL,
    "rfm_scores_corrected": rfm.RFM_SCORES_CORRECTED_SQL,
    "rfm_segment_summary_corrected": rfm.RFM_SEGMENT_SUMMARY_CORRECTED_SQL,
    "pareto_by_category": concentration.PARETO_BY_CATEGORY_SQL,
    "customer_profile": profile.CUSTOMER_PROFILE_SQL,
    "load_purchases": cleaning.LOAD_PURCHASES_SQL,
    "clean_customer_master": cleaning.CLEAN_CUSTOMER_MASTER_SQL,
    "revenue_at_risk": churn.REVENUE_AT_RISK_SQL,
    "revenue_pivot_category_year": breakdowns.REVENUE_PIVOT_CATEGORY_YEAR_SQL,
    "time_to_first_purchase": breakdowns.TIME_TO_FIRST_PURCHASE_SQL,
    "clv_percentiles": concentration.CLV_PERCENTILES_SQL,
    "customer_cadence": cadence.CUSTOMER_CADENCE_SQL,
    "segment_by_channel": segments.SEGMENT_BY_CHANNEL_SQL,
    "overdue_customers": cadence.OVERDUE_CUSTOMERS_SQL,
    "reactivated_customers": cadence.REACTIVATED_CUSTOMERS_SQL,
    "value_tiers": concentration.VALUE_TIERS_SQL,
    "value_tier_migration": concentration.VALUE_TIER_MIGRATION_SQL,
    "channel_payback_months": acquisition.CHANNEL_PAYBACK_MONTHS_SQL,
    "profit_clv": profit.PROFIT_CLV_SQL,
    "channel_profit_and_loss": profit.CHANNEL_PROFIT_AND_LOSS_SQL,
    "customer_base_movement": movement.CUSTOMER_BASE_MOVEMENT_SQL,
    "revenue_restatements": movement.REVENUE_RESTATEMENTS_SQL,
    "estimated_purchase_costs": costing.ESTIMATED_PURCHASE_COSTS_SQL,
    "revenue_change_drivers": drivers.REVENUE_CHANGE_DRIVERS_SQL,
    "double_counted_purchases": overlap.DOUBLE_COUNTED_PURCHASES_SQL,
}

TABLES = ["buyers", "purchases", "purchase_feed", "churn_outcomes", "channel_spend", "purchase_costs"]


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    if request.param == "odd":
        import os

        odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
        if not os.path.isdir(f"{data_root}/odd") and not os.path.isdir(odd):
            pytest.skip("no odd tables")
        return f"{data_root}/odd" if os.path.isdir(f"{data_root}/odd") else odd
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sql(spark, duck, folder, name):
    expected = _rows(duck.execute(REFERENCE[name]).fetchall())
    got = _rows(getattr(jobs, name)(spark, folder).collect())
    assert len(got) == len(expected)
    assert got == expected
