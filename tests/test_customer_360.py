"""The wide customer table agrees with the analyses that it gathers, from one join."""

import pytest

from clvforge import jobs
from clvforge.plans import rfm, segments, value


@pytest.fixture(scope="module")
def wide(spark, sf0001):
    return segments.customer_360(jobs.clean_customers(spark, sf0001), jobs.clean_tx(spark, sf0001), as_of=rfm.LATEST)


def test_purchases_and_customers_are_joined_once(wide):
    assert wide._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_figures_agree_with_the_single_analyses(spark, sf0001, wide):
    rows = {r.customer_id: r.asDict() for r in wide.collect()}
    assert len(rows) == jobs.clean_customers(spark, sf0001).count()
    analyses = [
        jobs.historical_clv(spark, sf0001), jobs.estimated_clv_min_lifespan(spark, sf0001).select("customer_id", "estimated_clv_1yr"),
        jobs.churn_status(spark, sf0001).select("customer_id", "churn_status"),
        jobs.rfm_scores(spark, sf0001).select("customer_id", "r_score", "f_score", "m_score", "customer_segment"),
    ]
    for analysis in analyses:
        told = {r.customer_id: r.asDict() for r in analysis.collect()}
        for customer, row in rows.items():
            own = told.get(customer, dict.fromkeys(analysis.columns[1:]))
            assert {c: row[c] for c in analysis.columns[1:]} == {c: own[c] for c in analysis.columns[1:]}
