"""The full report writes every table, and each equals the same analysis run
on its own over the combined transaction table."""

import tempfile

from clvforge.operators import cleaning
from clvforge.plans import report
from clvforge.sources.tables import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_report_tables_match_standalone_analyses(spark, sf0001):
    buyers = read_table(spark, sf0001, "buyers")
    purchases = read_table(spark, sf0001, "purchases")
    feed = read_table(spark, sf0001, "purchase_feed")
    out = tempfile.mkdtemp(prefix="clv-report-test-")
    manifest = {r["table_name"]: r for r in report.run_report(spark, buyers, purchases, feed, out).collect()}
    assert set(manifest) == {"customers", "feed_quarantine", "transactions", "customer_profile", *report.ANALYSES}

    customers = cleaning.clean_customer_master(buyers)
    parsed, quarantine = cleaning.clean_purchase_feed(feed)
    tx = cleaning.load_transactions(cleaning.load_purchases(purchases), parsed)
    assert manifest["transactions"]["rows"] == tx.count()
    assert manifest["feed_quarantine"]["rows"] == quarantine.count()
    for name in ("historical_clv", "rfm_scores", "churn_status", "kpi_summary", "clv_by_state", "monthly_revenue_trend"):
        expected = report.ANALYSES[name](customers, tx, None)
        stored = spark.read.parquet(manifest[name]["path"])
        assert _rows(stored) == _rows(expected), name
        assert manifest[name]["rows"] == len(_rows(expected))
    stored_tx = spark.read.parquet(manifest["transactions"]["path"])
    assert "purchase_month" in stored_tx.columns


def test_a_month_of_transactions_is_not_scattered_over_files(spark, sf0001, tmp_path):
    tables = [read_table(spark, sf0001, name) for name in ("buyers", "purchases", "purchase_feed")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        report.run_report(spark, *tables, str(tmp_path), {"customer_overview": report.ANALYSES["customer_overview"]})
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    months = list((tmp_path / "transactions").glob("purchase_month=*"))
    assert months and all(len(list(m.glob("*.parquet"))) == 1 for m in months)
