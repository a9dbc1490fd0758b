"""Features of the predictive models."""

from clvforge import jobs


def test_scoring_reads_stored_features(spark, sf0001):
    """Fitting and scoring share one computation of the features, so scoring sums up no purchases again."""
    for scored in (jobs.next_year_spend_regression(spark, sf0001), jobs.churn_classifier(spark, sf0001)):
        plan = scored._jdf.queryExecution().executedPlan().toString()
        assert "Aggregate" not in plan and "FileScan" not in plan
        assert scored.count() > 0
