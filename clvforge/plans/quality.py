"""Data quality: defects of the raw inputs and purchases that need follow-up."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.exact import round_ratio
from ..functions.sqltext import with_clean
from ..operators import cleaning
from ..operators.profile import attach_one_row


def orphan_transactions(buyers: DataFrame, tx: DataFrame) -> DataFrame:
    """Clean purchases whose customer_id is NULL or has no row in the customer master."""
    known = buyers.select("customer_id").distinct()
    null_ids = tx.filter(F.col("customer_id").isNull()).withColumn("reason", F.lit("null_customer"))
    unknown = (
        tx.filter(F.col("customer_id").isNotNull())
        .join(known, "customer_id", "left_anti")
        .withColumn("reason", F.lit("unknown_customer"))
    )
    cols = ["transaction_id", "customer_id", "transaction_date", "gross_amount", "category", "loaded_at", "reason"]
    return null_ids.select(*cols).unionByName(unknown.select(*cols))


def purchases_before_registration(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Purchases dated before the buyer's registration date."""
    reg = customers.filter(F.col("registration_date").isNotNull()).select("customer_id", "registration_date")
    return (
        tx.select("transaction_id", "customer_id", "transaction_date")
        .join(reg, "customer_id", "inner")
        .filter(F.col("transaction_date") < F.col("registration_date"))
        .select(
            "transaction_id",
            "customer_id",
            "transaction_date",
            "registration_date",
            F.datediff("registration_date", "transaction_date").cast("bigint").alias("days_early"),
        )
    )


def anomalous_transactions(tx: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Purchases whose amount lies more than ``threshold`` standard deviations
    from their category's mean (sample standard deviation)."""
    rows = tx.filter(F.col("gross_amount").isNotNull())
    amt = F.col("gross_amount")
    stats = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(amt).alias("_s1"), F.sum(amt * amt).alias("_s2")
    )
    n = F.col("_n").cast("double")
    mean = F.col("_s1").cast("double") / n
    # n * s2 - s1^2 is exact in decimals; only the square root is floating point.
    var_num = (F.col("_n").cast("decimal(38,4)") * F.col("_s2") - F.col("_s1") * F.col("_s1")).cast("double")
    sd = F.when(F.col("_n") >= 2, F.sqrt(var_num / (n * (n - 1))))
    stats = stats.select("category", mean.alias("_mean"), sd.alias("_sd"))
    a, s = rows.alias("a"), stats.alias("s")
    joined = a.join(s, F.col("a.category").eqNullSafe(F.col("s.category")), "inner")
    z = (F.col("a.gross_amount").cast("double") - F.col("s._mean")) / F.col("s._sd")
    return (
        joined.filter(F.col("s._sd").isNotNull() & (F.col("s._sd") > 0))
        .select(
            F.col("a.transaction_id").alias("transaction_id"),
            F.col("a.customer_id").alias("customer_id"),
            F.col("a.category").alias("category"),
            F.col("a.gross_amount").alias("gross_amount"),
            z.alias("z"),
        )
        .filter(F.abs(F.col("z")) > F.lit(threshold))
    )


def _count_rows(df: DataFrame, table: str, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("bad_rows")).select(
        F.lit(table).alias("table_name"), F.lit(name).alias("check"), "bad_rows"
    )


def _blank(c: str) -> Column:
    return F.col(c).isNotNull() & (F.regexp_replace(F.col(c), r"\s+", "") == "")


def data_quality_report(buyers: DataFrame, purchases: DataFrame, feed: DataFrame) -> DataFrame:
    """Counts of each defect per raw input, with the share of that table's rows."""
    parts: list[DataFrame] = []

    def counts(df: DataFrame, table: str, checks: dict[str, Column]) -> DataFrame:
        agg = df.agg(*[F.sum(F.when(cond, 1).otherwise(0)).cast("bigint").alias(k) for k, cond in checks.items()])
        stack = ", ".join(f"'{k}', `{k}`" for k in checks)
        return agg.selectExpr(f"stack({len(checks)}, {stack}) as (check, bad_rows)").select(
            F.lit(table).alias("table_name"), "check", "bad_rows"
        )

    def rows_and_copies(df: DataFrame, table: str, key: str | None) -> list[DataFrame]:
        total = df.agg(F.count(F.lit(1)).alias("n"))
        distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("d"))
        out = [
            total.select(F.lit(table).alias("table_name"), F.lit("rows").alias("check"), F.col("n").alias("bad_rows")),
            attach_one_row(total, distinct_rows).select(
                F.lit(table).alias("table_name"), F.lit("exact_copies").alias("check"), (F.col("n") - F.col("d")).alias("bad_rows")
            ),
        ]
        if key:
            out.append(_count_rows(df.select(key).distinct(), table, "distinct_keys"))
        return out

    # Customer master.
    parts += rows_and_copies(buyers, "buyers", "customer_id")
    parts.append(
        counts(
            buyers,
            "buyers",
            {**{f"null_{c}": F.col(c).isNull() for c in buyers.columns},
             "blank_channel": _blank("acquisition_channel"),
             "blank_state": _blank("state")},
        )
    )
    # Purchase log.
    parts += rows_and_copies(purchases, "purchases", "transaction_id")
    versions = purchases.select("transaction_id", "loaded_at").distinct().agg(F.count(F.lit(1)).alias("v"))
    ids = purchases.select("transaction_id").distinct().agg(F.count(F.lit(1)).alias("i"))
    parts.append(
        attach_one_row(versions, ids).select(
            F.lit("purchases").alias("table_name"), F.lit("resent_versions").alias("check"), (F.col("v") - F.col("i")).alias("bad_rows")
        )
    )
    known = buyers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    customers = cleaning.clean_customer_master(buyers).select("customer_id", "registration_date")
    enriched = purchases.join(known, "customer_id", "left").join(customers, "customer_id", "left")
    # Late: loaded more than 7 days after the end of the purchase day.
    late_limit = F.date_add("transaction_date", 8).cast("timestamp_ntz")
    parts.append(
        counts(
            enriched,
            "purchases",
            {**{f"null_{c}": F.col(c).isNull() for c in purchases.columns},
             "negative_amount": F.col("gross_amount") < 0,
             "zero_amount": F.col("gross_amount") == 0,
             "unknown_customer": F.col("customer_id").isNotNull() & F.col("_known").isNull(),
             "before_registration": F.col("transaction_date") < F.col("registration_date"),
             "late_rows": F.col("loaded_at") > late_limit},
        )
    )
    # Text feed.
    parts += rows_and_copies(feed, "purchase_feed", None)
    quarantine = cleaning.feed_quarantine(cleaning.parse_feed_lines(feed))
    reasons = quarantine.groupBy(F.col("reason").alias("check")).agg(F.count(F.lit(1)).alias("bad_rows")).select(
        F.lit("purchase_feed").alias("table_name"), "check", "bad_rows"
    )
    parts.append(reasons)

    report = reduce(DataFrame.unionByName, parts)
    rows = report.filter(F.col("check") == "rows").select("table_name", F.col("bad_rows").alias("_rows"))
    return (
        report.join(F.broadcast(rows), "table_name")
        .select("table_name", "check", F.col("bad_rows").cast("bigint"), round_ratio("bad_rows", "_rows", 4).alias("share"))
        .orderBy("table_name", "check")
    )


# Reference SQL (DuckDB over the raw tables) stating what the analysis returns.
PURCHASES_BEFORE_REGISTRATION_SQL = with_clean("""
SELECT p.transaction_id, p.customer_id, p.transaction_date, c.registration_date,
       CAST(date_diff('day', p.transaction_date, c.registration_date) AS BIGINT) AS days_early
FROM P p JOIN C c ON p.customer_id = c.customer_id
WHERE c.registration_date IS NOT NULL AND p.transaction_date < c.registration_date
""")

ORPHAN_TRANSACTIONS_SQL = with_clean("""
SELECT p.transaction_id, p.customer_id, p.transaction_date, p.gross_amount, p.category, p.loaded_at,
       CASE WHEN p.customer_id IS NULL THEN 'null_customer' ELSE 'unknown_customer' END AS reason
FROM P p
WHERE p.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM buyers b WHERE b.customer_id = p.customer_id)
""")
