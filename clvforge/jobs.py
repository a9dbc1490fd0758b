"""Entry points: one function per analysis, taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``
(buyers, purchases, purchase_costs, purchase_feed, churn_outcomes, channel_spend).  Each job
reads what it needs with declared schemas, cleans it, runs the analysis and
returns the result DataFrame without collecting it.

RFM scoring needs a reference date.  Jobs score as of the latest purchase
date in the data (``as_of="latest"``) so results are reproducible; call the
``plans.rfm`` functions directly to score as of today or another date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .operators import cleaning, formats
from .operators.profile import customer_profile as _profile
from .plans import acquisition, breakdowns, cadence, churn, concentration, movement, overview, profit, quality, rfm, segments, trends, value
from .session import work_dir
from .sources.tables import gather_months, read_table, replace_changed_months, table_path, write_table

AS_OF = rfm.LATEST


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_customer_master(raw(spark, data_dir, "buyers"))


def clean_tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.load_purchases(raw(spark, data_dir, "purchases"))


# --- cleaning and loading ---------------------------------------------------

# These jobs write their table to ``out_dir`` and return it as stored.  Without
# ``out_dir`` they write to a fresh folder under the checkpoint folder.

def _store(df: DataFrame, name: str, out_dir: str | None, by_month: bool = False, gathered: bool = False) -> DataFrame:
    spark = df.sparkSession
    path = f"{out_dir or work_dir(spark, 'tables')}/{name}"
    if by_month:
        replace_changed_months(df, path, gathered=gathered)
    else:
        write_table(df, path)
    return spark.read.schema(df.schema).parquet(path).select(df.columns)


def clean_customer_master(spark, data_dir, out_dir=None):
    return _store(clean_customers(spark, data_dir), "customers", out_dir)


def load_purchases(spark, data_dir, out_dir=None):
    current = cleaning.load_purchases(raw(spark, data_dir, "purchases"), whole=True)
    return _store(current, "purchases", out_dir, by_month=True)


def clean_purchase_feed(spark, data_dir, out_dir=None):
    """The typed purchases; the lines that can't be used are written beside them, with the reason."""
    out_dir = out_dir or work_dir(spark, "tables")
    purchases, quarantine = cleaning.clean_purchase_feed(raw(spark, data_dir, "purchase_feed"))
    _store(quarantine, "feed_quarantine", out_dir)
    return _store(purchases, "feed_purchases", out_dir)


def purchase_feed_quarantine(spark, data_dir):
    _, quarantine = cleaning.clean_purchase_feed(raw(spark, data_dir, "purchase_feed"))
    return quarantine


def load_transactions(spark, data_dir, out_dir=None):
    out_dir = out_dir or work_dir(spark, "tables")
    log, feed = load_purchases(spark, data_dir, out_dir), clean_purchase_feed(spark, data_dir, out_dir)
    # the stored log lies by month already
    return _store(cleaning.load_transactions(log, gather_months(feed)), "transactions", out_dir, by_month=True, gathered=True)


def customer_profile(spark, data_dir):
    return _profile(clean_tx(spark, data_dir))


# --- overview, value, churn -------------------------------------------------

def customer_overview(spark, data_dir):
    return overview.customer_overview(clean_customers(spark, data_dir))


def transaction_overview(spark, data_dir):
    return overview.transaction_overview(clean_tx(spark, data_dir))


def purchase_count_distribution(spark, data_dir):
    return overview.purchase_count_distribution(clean_tx(spark, data_dir))


def historical_clv(spark, data_dir):
    return value.historical_clv(clean_customers(spark, data_dir), clean_tx(spark, data_dir))


def estimated_clv(spark, data_dir):
    return value.estimated_clv(clean_customers(spark, data_dir), clean_tx(spark, data_dir))


def estimated_clv_min_lifespan(spark, data_dir):
    return value.estimated_clv_min_lifespan(clean_customers(spark, data_dir), clean_tx(spark, data_dir))


def churn_status(spark, data_dir):
    return churn.churn_status(clean_customers(spark, data_dir), clean_tx(spark, data_dir))


def churn_distribution(spark, data_dir):
    return churn.churn_distribution(clean_tx(spark, data_dir))


def kpi_summary(spark, data_dir):
    return churn.kpi_summary(clean_customers(spark, data_dir), clean_tx(spark, data_dir))


def kpi_summary_per_customer(spark, data_dir):
    return churn.kpi_summary_per_customer(clean_customers(spark, data_dir), clean_tx(spark, data_dir))


def churn_by_channel(spark, data_dir):
    return churn.churn_by_channel(clean_customers(spark, data_dir), clean_tx(spark, data_dir))


def revenue_at_risk(spark, data_dir):
    return churn.revenue_at_risk(clean_customers(spark, data_dir), clean_tx(spark, data_dir))


# --- RFM --------------------------------------------------------------------

def rfm_scores(spark, data_dir):
    return rfm.rfm_scores(clean_tx(spark, data_dir), as_of=AS_OF)


def rfm_scores_corrected(spark, data_dir):
    return rfm.rfm_scores_corrected(clean_tx(spark, data_dir), as_of=AS_OF)


def rfm_segment_summary(spark, data_dir):
    return rfm.rfm_segment_summary(clean_tx(spark, data_dir), as_of=AS_OF)


def rfm_segment_summary_corrected(spark, data_dir):
    return rfm.rfm_segment_summary_corrected(clean_tx(spark, data_dir), as_of=AS_OF)


def approx_rfm_scores(spark, data_dir):
    return rfm.approx_rfm_scores(clean_tx(spark, data_dir), as_of=AS_OF)


# --- breakdowns -------------------------------------------------------------

def clv_by_channel(spark, data_dir):
    return breakdowns.clv_by_channel(clean_customers(spark, data_dir), clean_tx(spark, data_dir))


def clv_by_state(spark, data_dir):
    return breakdowns.clv_by_state(clean_customers(spark, data_dir), clean_tx(spark, data_dir))


def revenue_by_category(spark, data_dir):
    return breakdowns.revenue_by_category(clean_tx(spark, data_dir))


def channel_category_mix(spark, data_dir):
    return breakdowns.channel_category_mix(clean_customers(spark, data_dir), clean_tx(spark, data_dir))


def revenue_cube_state_category(spark, data_dir):
    return breakdowns.revenue_cube_state_category(clean_customers(spark, data_dir), clean_tx(spark, data_dir))


def refund_summary(spark, data_dir):
    return breakdowns.refund_summary(clean_tx(spark, data_dir))


def spend_band_histogram(spark, data_dir):
    return breakdowns.spend_band_histogram(clean_tx(spark, data_dir))


def revenue_pivot_category_year(spark, data_dir):
    return breakdowns.revenue_pivot_category_year(clean_tx(spark, data_dir))


def yoy_category_growth(spark, data_dir):
    return breakdowns.yoy_category_growth(clean_tx(spark, data_dir))


def never_buyers_by_channel(spark, data_dir):
    return breakdowns.never_buyers_by_channel(clean_customers(spark, data_dir), clean_tx(spark, data_dir))


def time_to_first_purchase(spark, data_dir):
    return breakdowns.time_to_first_purchase(clean_customers(spark, data_dir), clean_tx(spark, data_dir))


def clv_by_signup_cohort(spark, data_dir):
    return breakdowns.clv_by_signup_cohort(clean_customers(spark, data_dir), clean_tx(spark, data_dir))


# --- cadence ----------------------------------------------------------------

def purchase_cadence(spark, data_dir):
    return cadence.purchase_cadence(clean_tx(spark, data_dir))


def customer_cadence(spark, data_dir):
    return cadence.customer_cadence_table(clean_tx(spark, data_dir))


def overdue_customers(spark, data_dir):
    return cadence.overdue_customers(clean_customers(spark, data_dir), clean_tx(spark, data_dir))


def reactivated_customers(spark, data_dir):
    return cadence.reactivated_customers(clean_tx(spark, data_dir))


def rolling_90d_spend(spark, data_dir):
    return cadence.rolling_90d_spend(clean_tx(spark, data_dir))


def repeat_within_90d(spark, data_dir):
    return cadence.repeat_within_90d(clean_tx(spark, data_dir))


def category_transitions(spark, data_dir):
    return cadence.category_transitions(clean_tx(spark, data_dir))


def first_category_value(spark, data_dir):
    return cadence.first_category_value(clean_tx(spark, data_dir))


# --- concentration ----------------------------------------------------------

def pareto_curve(spark, data_dir):
    return concentration.pareto_curve(clean_tx(spark, data_dir))


def pareto_concentration(spark, data_dir):
    return concentration.pareto_concentration(clean_tx(spark, data_dir))


def pareto_by_category(spark, data_dir):
    return concentration.pareto_by_category(clean_tx(spark, data_dir))


def revenue_deciles(spark, data_dir):
    return concentration.revenue_deciles(clean_tx(spark, data_dir))


def revenue_gini(spark, data_dir):
    return concentration.revenue_gini(clean_tx(spark, data_dir))


def clv_percentiles(spark, data_dir):
    return concentration.clv_percentiles(clean_customers(spark, data_dir), clean_tx(spark, data_dir))


def value_tiers(spark, data_dir):
    return concentration.value_tiers(clean_customers(spark, data_dir), clean_tx(spark, data_dir))


def value_tier_migration(spark, data_dir):
    return concentration.value_tier_migration(clean_customers(spark, data_dir), clean_tx(spark, data_dir))


def top_customers(spark, data_dir):
    return concentration.top_customers(clean_customers(spark, data_dir), clean_tx(spark, data_dir))


def top_customers_by_state(spark, data_dir):
    return concentration.top_customers_by_state(clean_customers(spark, data_dir), clean_tx(spark, data_dir))


# --- trends -----------------------------------------------------------------

def monthly_revenue_trend(spark, data_dir):
    return trends.monthly_revenue_trend(clean_tx(spark, data_dir))


def new_vs_returning_revenue(spark, data_dir):
    return trends.new_vs_returning_revenue(clean_tx(spark, data_dir))


def cohort_retention(spark, data_dir):
    return trends.cohort_retention(clean_tx(spark, data_dir))


def customer_lifetime_curve(spark, data_dir):
    return trends.customer_lifetime_curve(clean_tx(spark, data_dir))


def weekly_active_buyers(spark, data_dir):
    return trends.weekly_active_buyers(clean_tx(spark, data_dir))


def late_arrivals(spark, data_dir):
    return trends.late_arrivals(raw(spark, data_dir, "purchases"))


def approx_distinct_buyers_daily(spark, data_dir):
    return trends.approx_distinct_buyers_daily(clean_tx(spark, data_dir))


def approx_order_value_quantiles(spark, data_dir):
    return trends.approx_order_value_quantiles(clean_tx(spark, data_dir))


# --- quality and acquisition ------------------------------------------------

def orphan_transactions(spark, data_dir):
    return quality.orphan_transactions(raw(spark, data_dir, "buyers"), clean_tx(spark, data_dir))


def purchases_before_registration(spark, data_dir):
    return quality.purchases_before_registration(clean_customers(spark, data_dir), clean_tx(spark, data_dir))


def anomalous_transactions(spark, data_dir):
    return quality.anomalous_transactions(clean_tx(spark, data_dir))


def data_quality_report(spark, data_dir, out_dir=None):
    inputs = [raw(spark, data_dir, name) for name in ("buyers", "purchases", "purchase_feed")]
    return _store(quality.data_quality_report(*inputs), "data_quality_report", out_dir)


def monthly_acquisition_cost(spark, data_dir):
    return acquisition.monthly_acquisition_cost(clean_customers(spark, data_dir), raw(spark, data_dir, "channel_spend"))


def clv_to_cac_by_channel(spark, data_dir):
    return acquisition.clv_to_cac_by_channel(
        clean_customers(spark, data_dir), clean_tx(spark, data_dir), raw(spark, data_dir, "channel_spend")
    )


def channel_payback_months(spark, data_dir):
    return acquisition.channel_payback_months(
        clean_customers(spark, data_dir), clean_tx(spark, data_dir), raw(spark, data_dir, "channel_spend")
    )


def cohort_payback_curve(spark, data_dir):
    return acquisition.cohort_payback_curve(
        clean_customers(spark, data_dir), clean_tx(spark, data_dir), raw(spark, data_dir, "channel_spend")
    )


# --- segments and the wide view ---------------------------------------------

def segment_by_channel(spark, data_dir):
    return segments.segment_by_channel(clean_customers(spark, data_dir), clean_tx(spark, data_dir), as_of=AS_OF)


def sample_customers_by_segment(spark, data_dir):
    return segments.sample_customers_by_segment(clean_tx(spark, data_dir), as_of=AS_OF)


def rfm_segment_migration(spark, data_dir):
    return segments.rfm_segment_migration(clean_tx(spark, data_dir))


def survival_curve(spark, data_dir):
    return segments.survival_curve(clean_tx(spark, data_dir))


def customer_360(spark, data_dir, out_dir=None):
    wide = segments.customer_360(clean_customers(spark, data_dir), clean_tx(spark, data_dir), as_of=AS_OF)
    return _store(wide, "customer_360", out_dir)


def customer_master_history(spark, data_dir):
    return cleaning.customer_master_history(raw(spark, data_dir, "buyers"))


# --- profit and movement ------------------------------------------------------

def profit_clv(spark, data_dir):
    return profit.profit_clv(clean_customers(spark, data_dir), clean_tx(spark, data_dir), raw(spark, data_dir, "purchase_costs"))


def channel_profit_and_loss(spark, data_dir):
    costs, spend = raw(spark, data_dir, "purchase_costs"), raw(spark, data_dir, "channel_spend")
    return profit.channel_profit_and_loss(clean_customers(spark, data_dir), clean_tx(spark, data_dir), costs, spend)


def customer_base_movement(spark, data_dir):
    return movement.customer_base_movement(clean_tx(spark, data_dir))


def revenue_restatements(spark, data_dir):
    return movement.revenue_restatements(raw(spark, data_dir, "purchases"))


# --- streaming --------------------------------------------------------------
# Each streaming job runs its query over the input as it stands
# (``availableNow``), in a fresh folder under the session's checkpoint root,
# and returns the resulting table.

def _run_purchase_ingest(spark, data_dir) -> str:
    from .session import work_dir
    from .streaming import ingest

    base = work_dir(spark, "purchase-ingest")
    target = f"{base}/transactions"
    q = ingest.start_purchase_ingest(spark, table_path(data_dir, "purchases"), target, f"{base}/_checkpoint")
    q.awaitTermination()
    return target


def streaming_purchase_ingest(spark, data_dir):
    from .streaming import sinks

    return sinks.read_table(spark, _run_purchase_ingest(spark, data_dir))


def streaming_feed_ingest(spark, data_dir):
    from .session import work_dir
    from .streaming import ingest, sinks

    base = work_dir(spark, "feed-ingest")
    q = ingest.start_feed_ingest(
        spark, table_path(data_dir, "purchase_feed"), f"{base}/purchases", f"{base}/quarantine", f"{base}/_checkpoint"
    )
    q.awaitTermination()
    return sinks.read_table(spark, f"{base}/purchases")


def streaming_customer_profile(spark, data_dir):
    from .session import work_dir
    from .streaming import analytics

    ingested = _run_purchase_ingest(spark, data_dir)
    base = work_dir(spark, "stream-profile")
    q = analytics.start_customer_profile(spark, ingested, f"{base}/profile", f"{base}/_checkpoint")
    q.awaitTermination()
    return analytics.current_profile(spark, f"{base}/profile")


def streaming_daily_revenue(spark, data_dir):
    from .session import work_dir
    from .streaming import analytics

    ingested = _run_purchase_ingest(spark, data_dir)
    base = work_dir(spark, "daily-revenue")
    handler = analytics.DailyRevenue(f"{base}/daily", f"{base}/too_late", f"{base}/_state")
    q = analytics.start_daily_revenue(spark, ingested, handler, f"{base}/_checkpoint")
    q.awaitTermination()
    return analytics.daily_revenue_table(spark, f"{base}/daily", handler.open_days(spark))


# --- models -----------------------------------------------------------------

def churn_classifier(spark, data_dir):
    from .plans import models

    return models.churn_classifier(raw(spark, data_dir, "churn_outcomes"), clean_customers(spark, data_dir), clean_tx(spark, data_dir))


def churn_classifier_evaluation(spark, data_dir):
    from .plans import models

    outcomes = raw(spark, data_dir, "churn_outcomes")
    customers = clean_customers(spark, data_dir)
    scored = models.churn_classifier(outcomes, customers, clean_tx(spark, data_dir))
    return models.classifier_evaluation(scored, outcomes, customers)


def next_year_spend_regression(spark, data_dir):
    from .plans import models

    return models.next_year_spend_regression(
        raw(spark, data_dir, "churn_outcomes"), clean_customers(spark, data_dir), clean_tx(spark, data_dir)
    )


def customer_kmeans_segments(spark, data_dir):
    from .plans import models

    return models.customer_kmeans_segments(rfm.rfm_scores(clean_tx(spark, data_dir), as_of=AS_OF, keep_exact=True))


# --- baskets ----------------------------------------------------------------

def category_affinity(spark, data_dir):
    from .plans import affinity

    return affinity.category_affinity(clean_tx(spark, data_dir))


def streaming_churn_alerts(spark, data_dir):
    from .session import work_dir
    from .streaming import alerts

    ingested = _run_purchase_ingest(spark, data_dir)
    base = work_dir(spark, "churn-alerts")
    q = alerts.start_churn_alerts(spark, ingested, f"{base}/alerts", f"{base}/_checkpoint")
    q.awaitTermination()
    return alerts.current_alerts(spark, spark.read.parquet(ingested), f"{base}/alerts", alerts.reached_watermark(q))


def probabilistic_clv(spark, data_dir):
    from .plans import probabilistic
    from .session import checkpoint_root

    checkpoint_root(spark)
    return probabilistic.probabilistic_clv(clean_tx(spark, data_dir))


def discounted_clv(spark, data_dir):
    from .plans import probabilistic
    from .session import checkpoint_root

    checkpoint_root(spark)
    return probabilistic.discounted_clv(clean_tx(spark, data_dir))


def probabilistic_clv_holdout(spark, data_dir):
    from .plans import probabilistic
    from .session import checkpoint_root

    checkpoint_root(spark)
    return probabilistic.calibration_holdout(clean_tx(spark, data_dir))


def incremental_profile_upsert(spark, data_dir):
    """Build the profile table from the purchase log, each load day as a commit of its own."""
    from .plans import incremental
    from .session import work_dir

    table = work_dir(spark, "profile-upsert")
    incremental.merge_pending(spark, table, raw(spark, data_dir, "purchases"))
    return incremental.current_profile(spark, table)


def clv_report(spark, data_dir):
    """The whole report from the raw inputs; returns the manifest of written tables."""
    from .plans import report
    from .session import checkpoint_root, work_dir

    checkpoint_root(spark)
    return report.run_report(
        spark,
        raw(spark, data_dir, "buyers"),
        raw(spark, data_dir, "purchases"),
        raw(spark, data_dir, "purchase_feed"),
        work_dir(spark, "clv-report"),
    )


def cross_sell_recommendations(spark, data_dir):
    from .plans import affinity

    return affinity.cross_sell_recommendations(clean_customers(spark, data_dir), clean_tx(spark, data_dir))


def category_revenue_forecast(spark, data_dir):
    from .plans import forecast

    return forecast.category_revenue_forecast(clean_tx(spark, data_dir))


def channel_value_confidence(spark, data_dir):
    from .plans import confidence

    return confidence.channel_value_confidence(clean_customers(spark, data_dir), clean_tx(spark, data_dir))


def cleaning_change_log(spark, data_dir, out_dir=None):
    """What cleaning the purchase feed changed and dropped, written as a table."""
    return _store(cleaning.cleaning_change_log(raw(spark, data_dir, "purchase_feed")), "feed_changes", out_dir)


def purchase_fact_table(spark, data_dir, out_dir=None):
    """The dashboard's purchase table, written beside the tables it is made from."""
    from .plans import facts

    out_dir = out_dir or work_dir(spark, "tables")
    transactions = load_transactions(spark, data_dir, out_dir).drop("loaded_at")
    return _store(facts.purchase_fact_table(transactions, customer_master_history(spark, data_dir)), "purchase_facts", out_dir)


def estimated_purchase_costs(spark, data_dir):
    """The costs of every purchase, estimated where none were posted."""
    from .plans import costing

    return costing.estimated_purchase_costs(clean_tx(spark, data_dir), raw(spark, data_dir, "purchase_costs"))


def double_counted_purchases(spark, data_dir):
    """Uploaded purchases that probably stand in the log as well."""
    from .plans import overlap

    uploaded, _ = cleaning.clean_purchase_feed(raw(spark, data_dir, "purchase_feed"))
    return overlap.double_counted_purchases(clean_tx(spark, data_dir), uploaded)


def feed_text_formats(spark, data_dir, out_dir=None):
    """The formats in which the uploaded files write each column; the values that break them are written beside the result."""
    out_dir, keys, columns = out_dir or work_dir(spark, "tables"), ["source_file", "line_no"], list(cleaning.FEED_VALUES)
    lines = raw(spark, data_dir, "purchase_feed").dropDuplicates(keys)
    learnt = {c: [] for c in columns}
    for row in formats.learn_formats(lines, columns).collect():
        learnt[row.column_name].append(row.format)
    found, broken = formats.compare_with_formats(lines, keys, learnt)
    _store(broken, "feed_format_breaks", out_dir)
    return _store(found, "feed_formats", out_dir)


def streaming_buying_spells(spark, data_dir):
    """Buying spells of every customer, kept over the stream of ingested purchases."""
    from .streaming import spells

    ingested, base = _run_purchase_ingest(spark, data_dir), work_dir(spark, "buying-spells")
    spells.start_buying_spells(spark, ingested, f"{base}/spells", f"{base}/_checkpoint").awaitTermination()
    return spells.current_spells(spark, f"{base}/spells")


def streaming_purchase_margin(spark, data_dir, out_dir=None):
    """Margin of every purchase from the streams of purchases and costs; costs without a purchase are written beside it."""
    from .streaming import margin

    base = work_dir(spark, "purchase-margin")
    sources = [table_path(data_dir, name) for name in ("purchases", "purchase_costs")]
    margin.start_purchase_margin(spark, *sources, f"{base}/known", f"{base}/_checkpoint").awaitTermination()
    _store(margin.costs_without_purchase(spark, f"{base}/known"), "costs_without_purchase", out_dir)
    return margin.current_margins(spark, f"{base}/known")


def revenue_change_drivers(spark, data_dir):
    """The mixes of channel, state and category that explain last year's change in revenue."""
    from .plans import drivers

    return drivers.revenue_change_drivers(clean_customers(spark, data_dir), clean_tx(spark, data_dir))
