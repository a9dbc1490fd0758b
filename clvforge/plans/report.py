"""The full customer-value report, from raw inputs to dashboard tables.

Cleaning runs once.  The clean customer table, the combined transaction table
(purchase log plus parsed feed, partitioned by purchase month) and the customer
profile are written first and read back, so every analysis starts from stored
tables instead of re-running the cleaning, and a lost executor costs at most
the analysis it was working on.  Each analysis then writes its own result
table under the output folder; the returned manifest lists them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators import cleaning
from ..operators.profile import customer_profile
from ..sources.tables import write_table
from . import breakdowns, cadence, churn, concentration, overview, rfm, segments, trends, value

Analysis = Callable[[DataFrame, DataFrame, DataFrame], DataFrame]

# Result tables of the report, each computed from (customers, transactions, profile).
ANALYSES: dict[str, Analysis] = {
    "customer_overview": lambda c, tx, p: overview.customer_overview(c),
    "transaction_overview": lambda c, tx, p: overview.transaction_overview(tx),
    "purchase_count_distribution": lambda c, tx, p: overview.purchase_count_distribution(tx),
    "historical_clv": lambda c, tx, p: value.historical_clv(c, tx, profile=p),
    "estimated_clv": lambda c, tx, p: value.estimated_clv(c, tx, profile=p),
    "rfm_scores": lambda c, tx, p: rfm.rfm_scores(tx, as_of=rfm.LATEST, profile=p),
    "rfm_segment_summary": lambda c, tx, p: rfm.rfm_segment_summary(tx, as_of=rfm.LATEST, profile=p),
    "rfm_scores_corrected": lambda c, tx, p: rfm.rfm_scores_corrected(tx, as_of=rfm.LATEST, profile=p),
    "churn_status": lambda c, tx, p: churn.churn_status(c, tx, profile=p),
    "churn_distribution": lambda c, tx, p: churn.churn_distribution(tx, profile=p),
    "kpi_summary": lambda c, tx, p: churn.kpi_summary(c, tx, profile=p),
    "kpi_summary_per_customer": lambda c, tx, p: churn.kpi_summary_per_customer(c, tx, profile=p),
    "churn_by_channel": lambda c, tx, p: churn.churn_by_channel(c, tx, profile=p),
    "clv_by_channel": lambda c, tx, p: breakdowns.clv_by_channel(c, tx, profile=p),
    "clv_by_state": lambda c, tx, p: breakdowns.clv_by_state(c, tx, profile=p),
    "revenue_by_category": lambda c, tx, p: breakdowns.revenue_by_category(tx),
    "refund_summary": lambda c, tx, p: breakdowns.refund_summary(tx),
    "purchase_cadence": lambda c, tx, p: cadence.purchase_cadence(tx),
    "pareto_concentration": lambda c, tx, p: concentration.pareto_concentration(tx),
    "revenue_deciles": lambda c, tx, p: concentration.revenue_deciles(tx),
    "top_customers": lambda c, tx, p: concentration.top_customers(c, tx),
    "monthly_revenue_trend": lambda c, tx, p: trends.monthly_revenue_trend(tx),
    "segment_by_channel": lambda c, tx, p: segments.segment_by_channel(c, tx, as_of=rfm.LATEST),
}

MANIFEST = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("path", T.StringType()),
])


def run_report(
    spark: SparkSession,
    buyers: DataFrame,
    purchases: DataFrame,
    feed: DataFrame,
    out_dir: str,
    analyses: dict[str, Analysis] | None = None,
) -> DataFrame:
    """Clean the raw inputs, run every analysis and write all tables under ``out_dir``.

    Returns one manifest row per written table: its name, row count and path.
    """
    out = out_dir.rstrip("/")
    written: dict[str, str] = {}

    def store(name: str, df: DataFrame, partition_by=None) -> DataFrame:
        path = f"{out}/{name}"
        write_table(df, path, partition_by=partition_by)
        written[name] = path
        return spark.read.parquet(path)

    customers = store("customers", cleaning.clean_customer_master(buyers))
    parsed, quarantine = cleaning.clean_purchase_feed(feed)
    store("feed_quarantine", quarantine)
    combined = cleaning.load_transactions(cleaning.load_purchases(purchases), parsed)
    # every analysis reads this table, so a month mustn't be a small file of every task
    by_month = cleaning.with_purchase_month(combined).hint("rebalance", "purchase_month")
    tx = store("transactions", by_month, partition_by=["purchase_month"])
    tx = tx.drop("purchase_month")
    profile = store("customer_profile", customer_profile(tx))
    for name, analysis in (analyses or ANALYSES).items():
        store(name, analysis(customers, tx, profile))
    # One count per written table, read from the stored files.
    manifest = [(name, spark.read.parquet(path).count(), path) for name, path in written.items()]
    return spark.createDataFrame(manifest, MANIFEST)
