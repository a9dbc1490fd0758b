"""Customer value and revenue broken down by channel, state, category and time.

Purchases are aggregated per customer (the profile) before they meet the
customer table, so each join carries one row per customer.  Shares of a total
are taken over the small grouped result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.exact import money_sum, pct, round_money, round_ratio
from ..functions.sqltext import rr, with_clean
from ..operators.profile import customer_profile


def _everyone():
    """A window over all rows of a small grouped result."""
    return Window.partitionBy()


def _known_profile(customers: DataFrame, tx: DataFrame, dims: list[str], profile=None) -> DataFrame:
    prof = profile if profile is not None else customer_profile(tx)
    return customers.select("customer_id", *dims).join(prof, "customer_id", "inner")


def clv_by_channel(customers: DataFrame, tx: DataFrame, profile=None) -> DataFrame:
    """Buyers, revenue and value per acquisition channel (NULL is its own channel)."""
    per = _known_profile(customers, tx, ["acquisition_channel"], profile).groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.sum("revenue").alias("_rev"),
        F.sum("n_amounts").alias("_n_amt"),
        F.sum("n_tx").alias("_n_tx"),
    )
    avg = round_ratio("_rev", "total_customers", 2)
    return per.select(
        "acquisition_channel",
        "total_customers",
        round_money("_rev").alias("total_revenue"),
        avg.alias("avg_clv_per_customer"),
        round_ratio("_rev", "_n_amt", 2).alias("avg_transaction_value"),
        round_ratio("_n_tx", "total_customers", 1).alias("avg_transactions_per_customer"),
        pct(F.col("_rev"), F.sum("_rev").over(_everyone()), 1).alias("pct_total_revenue"),
        round_ratio("_rev", "total_customers", 6).alias("_sort"),
    ).orderBy(F.col("_sort").desc_nulls_last(), "acquisition_channel").drop("_sort")


def clv_by_state(customers: DataFrame, tx: DataFrame, profile=None) -> DataFrame:
    """Buyers, revenue and value per state (NULL is its own state)."""
    per = _known_profile(customers, tx, ["state"], profile).groupBy("state").agg(
        F.count(F.lit(1)).alias("total_customers"), F.sum("revenue").alias("_rev")
    )
    return per.select(
        "state",
        "total_customers",
        round_money("_rev").alias("total_revenue"),
        round_ratio("_rev", "total_customers", 2).alias("avg_clv_per_customer"),
        pct(F.col("_rev"), F.sum("_rev").over(_everyone()), 1).alias("pct_revenue"),
        round_ratio("_rev", "total_customers", 6).alias("_sort"),
    ).orderBy(F.col("_sort").desc_nulls_last(), "state").drop("_sort")


def revenue_by_category(tx: DataFrame) -> DataFrame:
    """Buyers, purchases and revenue per product category."""
    per = tx.groupBy("category").agg(
        F.count_distinct("customer_id").alias("unique_buyers"),
        F.count("transaction_id").alias("total_transactions"),
        F.sum("gross_amount").alias("_rev"),
        F.count("gross_amount").alias("_n"),
    )
    return per.select(
        "category",
        "unique_buyers",
        "total_transactions",
        round_money("_rev").alias("total_revenue"),
        round_ratio("_rev", "_n", 2).alias("avg_transaction_value"),
        pct(F.col("_rev"), F.sum("_rev").over(_everyone()), 1).alias("pct_revenue"),
        F.col("_rev"),
    ).orderBy(F.col("_rev").desc_nulls_last(), "category").drop("_rev")


def channel_category_mix(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Revenue mix of categories within each acquisition channel."""
    per_cust = tx.groupBy("customer_id", "category").agg(F.sum("gross_amount").alias("_rev"))
    joined = customers.select("customer_id", "acquisition_channel").join(per_cust, "customer_id", "inner")
    per = joined.groupBy("acquisition_channel", "category").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.coalesce(F.sum("_rev"), F.lit(0)).cast(T.DecimalType(28, 2)).alias("revenue"),
    )
    channel_total = F.sum("revenue").over(Window.partitionBy("acquisition_channel"))
    return per.withColumn("share_of_channel_pct", pct(F.col("revenue"), channel_total, 1)).orderBy(
        "acquisition_channel", F.col("revenue").desc(), "category"
    )


def revenue_cube_state_category(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Revenue and buyers by state and category, with state, category and grand subtotals."""
    joined = tx.select("customer_id", "category", "gross_amount").join(
        customers.select("customer_id", "state"), "customer_id", "inner"
    )
    cube = joined.cube("state", "category").agg(
        F.grouping_id("state", "category").alias("_gid"),
        F.count_distinct("customer_id").alias("buyers"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum("gross_amount").cast(T.DecimalType(28, 2)).alias("revenue"),
    )
    level = (
        F.when(F.col("_gid") == 0, "state_category")
        .when(F.col("_gid") == 1, "state")
        .when(F.col("_gid") == 2, "category")
        .otherwise("total")
    )
    return cube.select(level.alias("level"), "state", "category", "buyers", "transactions", "revenue").orderBy(
        "level", "state", "category"
    )


def refund_summary(tx: DataFrame) -> DataFrame:
    """Refund counts, values and rates per category."""
    amt = F.col("gross_amount")
    per = tx.groupBy("category").agg(
        F.sum(F.when(amt < 0, 1).otherwise(0)).cast("bigint").alias("refunds"),
        F.coalesce(F.sum(F.when(amt < 0, -amt)), F.lit(0)).cast(T.DecimalType(28, 2)).alias("refund_value"),
        F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0)).cast(T.DecimalType(28, 2)).alias("sales_value"),
        F.count(amt).alias("_n"),
    )
    return per.select(
        "category",
        "refunds",
        "refund_value",
        "sales_value",
        pct(F.col("refunds"), F.col("_n"), 2).alias("refund_rate_pct"),
        pct(F.col("refund_value"), F.col("sales_value"), 2).alias("value_rate_pct"),
    ).orderBy("category")


# Order-value bands: label and inclusive upper bound, in ascending order.
SPEND_BANDS = (("0-25", 25), ("25-50", 50), ("50-100", 100), ("100-250", 250), ("250-500", 500), ("500-1000", 1000))


def spend_band_of(amount: Column) -> Column:
    band = F.when(amount < 0, "refund").when(amount == 0, "zero")
    for label, upper in SPEND_BANDS:
        band = band.when(amount <= upper, label)
    return band.otherwise("1000+")


def spend_band_histogram(tx: DataFrame) -> DataFrame:
    """Orders and revenue per category and order-value band."""
    rows = tx.filter(F.col("gross_amount").isNotNull()).withColumn("band", spend_band_of(F.col("gross_amount")))
    return rows.groupBy("category", "band").agg(
        F.count(F.lit(1)).alias("orders"), money_sum("gross_amount").alias("revenue")
    ).orderBy("category", "band")


PIVOT_YEARS = tuple(range(2018, 2026))


def revenue_pivot_category_year(tx: DataFrame, years=PIVOT_YEARS) -> DataFrame:
    """Category-by-year revenue matrix: one column per year and a total."""
    year = F.year("transaction_date")
    cols = [
        F.sum(F.when(year == y, F.col("gross_amount"))).cast(T.DecimalType(28, 2)).alias(f"y{y}") for y in years
    ]
    return tx.groupBy("category").agg(*cols, money_sum("gross_amount").alias("total")).orderBy("category")


def yoy_category_growth(tx: DataFrame) -> DataFrame:
    """Revenue per category and year, with the previous year's and the growth."""
    per = (
        tx.filter(F.col("transaction_date").isNotNull())
        .groupBy("category", F.year("transaction_date").alias("year"))
        .agg(F.coalesce(F.sum("gross_amount"), F.lit(0)).cast(T.DecimalType(28, 2)).alias("revenue"))
    )
    cur = per.alias("cur")
    prev = per.select("category", (F.col("year") + 1).alias("year"), F.col("revenue").alias("prev_revenue")).alias("prev")
    joined = cur.join(
        prev, F.col("cur.category").eqNullSafe(F.col("prev.category")) & (F.col("cur.year") == F.col("prev.year")), "left"
    ).select(
        F.col("cur.category").alias("category"),
        F.col("cur.year").cast("int").alias("year"),
        F.col("cur.revenue").alias("revenue"),
        F.col("prev.prev_revenue").alias("prev_revenue"),
    )
    growth = round_ratio(
        (F.col("revenue") - F.col("prev_revenue")) * F.lit(100).cast(T.DecimalType(3, 0)), F.col("prev_revenue"), 1
    )
    return joined.withColumn("growth_pct", growth).orderBy("category", "year")


def never_buyers_by_channel(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Registered customers and those who never bought, per acquisition channel."""
    buyers = tx.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct().withColumn("_bought", F.lit(1))
    joined = customers.select("customer_id", "acquisition_channel").join(buyers, "customer_id", "left")
    per = joined.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("registered"),
        F.sum(F.when(F.col("_bought").isNull(), 1).otherwise(0)).cast("bigint").alias("never_bought"),
    )
    return per.withColumn("never_bought_pct", pct(F.col("never_bought"), F.col("registered"), 1)).orderBy(
        "acquisition_channel"
    )


def exact_median(values: DataFrame, group_cols: list[str], value_col: str, out: str) -> DataFrame:
    """Per group, the middle value (or the mean of the two middle values) of ``value_col``.

    Values are first counted per (group, value), so a group's window holds one
    row per distinct value; the running count locates the middle positions.
    """
    counted = values.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group_cols).orderBy(value_col)
    ranked = counted.select(
        *group_cols,
        value_col,
        "_c",
        (F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias("_hi"),
        F.sum("_c").over(Window.partitionBy(*group_cols)).alias("_n"),
    ).withColumn("_lo", F.col("_hi") - F.lit(1))
    # Middle positions (0-based): floor((n-1)/2) and floor(n/2).
    lo_pos = F.floor((F.col("_n") - 1) / 2)
    hi_pos = F.floor(F.col("_n") / 2)
    picked = ranked.select(
        *group_cols,
        F.when((F.col("_hi") - F.col("_c") <= lo_pos) & (lo_pos < F.col("_hi")), F.col(value_col)).alias("_a"),
        F.when((F.col("_hi") - F.col("_c") <= hi_pos) & (hi_pos < F.col("_hi")), F.col(value_col)).alias("_b"),
    )
    med = picked.groupBy(*group_cols).agg(F.max("_a").alias("_a"), F.max("_b").alias("_b"))
    return med.select(*group_cols, ((F.col("_a").cast("double") + F.col("_b").cast("double")) / 2).alias(out))


def time_to_first_purchase(customers: DataFrame, tx: DataFrame, profile=None) -> DataFrame:
    """Days from sign-up to first purchase, per acquisition channel."""
    prof = profile if profile is not None else customer_profile(tx)
    per = (
        customers.filter(F.col("registration_date").isNotNull())
        .select("customer_id", "acquisition_channel", "registration_date")
        .join(prof.filter(F.col("first_purchase").isNotNull()).select("customer_id", "first_purchase"), "customer_id")
        .select("acquisition_channel", F.datediff("first_purchase", "registration_date").cast("bigint").alias("d"))
    )
    stats = per.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.when(F.col("d") < 0, 1).otherwise(0)).cast("bigint").alias("negative_count"),
        F.sum("d").alias("_sum"),
        F.sum(F.when(F.col("d").between(0, 30), 1).otherwise(0)).alias("_within"),
    )
    med = exact_median(per, ["acquisition_channel"], "d", "median_days")
    return (
        stats.join(med, stats.acquisition_channel.eqNullSafe(med.acquisition_channel))
        .select(
            stats.acquisition_channel,
            "customers",
            "negative_count",
            round_ratio("_sum", "customers", 1).alias("mean_days"),
            "median_days",
            pct(F.col("_within"), F.col("customers"), 1).alias("within_30d_pct"),
        )
        .orderBy("acquisition_channel")
    )


def clv_by_signup_cohort(customers: DataFrame, tx: DataFrame, profile=None) -> DataFrame:
    """Customers, buyers and value per sign-up year, non-buyers included."""
    prof = profile if profile is not None else customer_profile(tx)
    joined = customers.select("customer_id", F.year("registration_date").cast("int").alias("signup_year")).join(
        prof.select("customer_id", "n_rows", "revenue"), "customer_id", "left"
    )
    per = joined.groupBy("signup_year").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("n_rows").alias("buyers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(T.DecimalType(28, 2)).alias("revenue"),
    )
    return per.select(
        "signup_year",
        "customers",
        "buyers",
        "revenue",
        round_ratio("revenue", "customers", 2).alias("avg_clv"),
        pct(F.col("buyers"), F.col("customers"), 1).alias("buyer_share_pct"),
    ).orderBy("signup_year")


# Reference SQL (DuckDB over the raw tables) stating what the analyses return.
CLV_BY_CHANNEL_SQL = with_clean(f"""
SELECT acquisition_channel, total_customers, CAST(round(rev, 2) AS DOUBLE) AS total_revenue,
       {rr('rev', 'total_customers', 2, 2, 0)} AS avg_clv_per_customer,
       {rr('rev', 'n_amt', 2, 2, 0)} AS avg_transaction_value,
       {rr('n_tx', 'total_customers', 1)} AS avg_transactions_per_customer,
       {rr('100 * rev', 'sum(rev) OVER ()', 1, 2, 2)} AS pct_total_revenue
FROM (SELECT c.acquisition_channel, count(*) AS total_customers, sum(p.revenue) AS rev,
             sum(p.n_amounts) AS n_amt, sum(p.n_tx) AS n_tx
      FROM C c JOIN PROFILE p ON c.customer_id = p.customer_id GROUP BY c.acquisition_channel) g
ORDER BY rev / total_customers DESC NULLS LAST, acquisition_channel
""")

CLV_BY_STATE_SQL = with_clean(f"""
SELECT state, total_customers, CAST(round(rev, 2) AS DOUBLE) AS total_revenue,
       {rr('rev', 'total_customers', 2, 2, 0)} AS avg_clv_per_customer,
       {rr('100 * rev', 'sum(rev) OVER ()', 1, 2, 2)} AS pct_revenue
FROM (SELECT c.state, count(*) AS total_customers, sum(p.revenue) AS rev
      FROM C c JOIN PROFILE p ON c.customer_id = p.customer_id GROUP BY c.state) g
ORDER BY rev / total_customers DESC NULLS LAST, state
""")

REVENUE_BY_CATEGORY_SQL = with_clean(f"""
SELECT category, unique_buyers, total_transactions, CAST(round(rev, 2) AS DOUBLE) AS total_revenue,
       {rr('rev', 'n', 2, 2, 0)} AS avg_transaction_value,
       {rr('100 * rev', 'sum(rev) OVER ()', 1, 2, 2)} AS pct_revenue
FROM (SELECT category, count(DISTINCT customer_id) AS unique_buyers, count(transaction_id) AS total_transactions,
             sum(gross_amount) AS rev, count(gross_amount) AS n FROM P GROUP BY category) g
ORDER BY rev DESC NULLS LAST, category
""")

REFUND_SUMMARY_SQL = with_clean(f"""
SELECT category, refunds, refund_value, sales_value,
       {rr('100 * refunds', 'n', 2)} AS refund_rate_pct,
       {rr('100 * refund_value', 'sales_value', 2, 2, 2)} AS value_rate_pct
FROM (SELECT category, CAST(sum(CASE WHEN gross_amount < 0 THEN 1 ELSE 0 END) AS BIGINT) AS refunds,
             CAST(coalesce(sum(CASE WHEN gross_amount < 0 THEN -gross_amount END), 0) AS DECIMAL(28,2)) AS refund_value,
             CAST(coalesce(sum(CASE WHEN gross_amount > 0 THEN gross_amount END), 0) AS DECIMAL(28,2)) AS sales_value,
             count(gross_amount) AS n
      FROM P GROUP BY category) g
ORDER BY category
""")

NEVER_BUYERS_BY_CHANNEL_SQL = with_clean(f"""
SELECT c.acquisition_channel, CAST(count(*) AS BIGINT) AS registered,
       CAST(count(*) FILTER (WHERE p.customer_id IS NULL) AS BIGINT) AS never_bought,
       {rr('100 * count(*) FILTER (WHERE p.customer_id IS NULL)', 'count(*)', 1)} AS never_bought_pct
FROM C c LEFT JOIN PROFILE p ON c.customer_id = p.customer_id
GROUP BY c.acquisition_channel
""")

YOY_CATEGORY_GROWTH_SQL = with_clean(f"""
SELECT y.category, y.year, y.revenue, prev.revenue AS prev_revenue,
       {rr('100 * (y.revenue - prev.revenue)', 'prev.revenue', 1, 2, 2)} AS growth_pct
FROM Y y LEFT JOIN Y prev ON y.category IS NOT DISTINCT FROM prev.category AND prev.year = y.year - 1
""", """
Y AS (
  SELECT category, CAST(year(transaction_date) AS INTEGER) AS year,
         CAST(coalesce(sum(gross_amount), 0) AS DECIMAL(28,2)) AS revenue
  FROM P WHERE transaction_date IS NOT NULL GROUP BY 1, 2
)""")

SPEND_BAND_HISTOGRAM_SQL = with_clean("""
SELECT category, band, CAST(count(*) AS BIGINT) AS orders, CAST(sum(gross_amount) AS DECIMAL(28,2)) AS revenue
FROM (
  SELECT category, gross_amount,
         CASE WHEN gross_amount < 0 THEN 'refund' WHEN gross_amount = 0 THEN 'zero'
              WHEN gross_amount <= 25 THEN '0-25' WHEN gross_amount <= 50 THEN '25-50'
              WHEN gross_amount <= 100 THEN '50-100' WHEN gross_amount <= 250 THEN '100-250'
              WHEN gross_amount <= 500 THEN '250-500' WHEN gross_amount <= 1000 THEN '500-1000'
              ELSE '1000+' END AS band
  FROM P WHERE gross_amount IS NOT NULL
) b
GROUP BY 1, 2
""")

CLV_BY_SIGNUP_COHORT_SQL = with_clean(f"""
SELECT CAST(year(c.registration_date) AS INTEGER) AS signup_year, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(p.customer_id) AS BIGINT) AS buyers,
       CAST(coalesce(sum(p.revenue), 0) AS DECIMAL(28,2)) AS revenue,
       {rr('coalesce(sum(p.revenue), 0)', 'count(*)', 2, 2, 0)} AS avg_clv,
       {rr('100 * count(p.customer_id)', 'count(*)', 1)} AS buyer_share_pct
FROM C c LEFT JOIN PROFILE p ON c.customer_id = p.customer_id
GROUP BY 1
""")

CHANNEL_CATEGORY_MIX_SQL = with_clean(f"""
SELECT c.acquisition_channel, p.category, CAST(count(DISTINCT p.customer_id) AS BIGINT) AS buyers,
       CAST(coalesce(sum(p.gross_amount), 0) AS DECIMAL(28,2)) AS revenue,
       {rr('100 * coalesce(sum(p.gross_amount), 0)',
           'sum(coalesce(sum(p.gross_amount), 0)) OVER (PARTITION BY c.acquisition_channel)', 1, 2, 2)} AS share_of_channel_pct
FROM P p JOIN C c ON p.customer_id = c.customer_id
GROUP BY 1, 2
""")

REVENUE_CUBE_STATE_CATEGORY_SQL = with_clean("""
SELECT CASE grouping(state, category) WHEN 0 THEN 'state_category' WHEN 1 THEN 'state'
                                      WHEN 2 THEN 'category' ELSE 'total' END AS level,
       state, category, CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers,
       CAST(count(*) AS BIGINT) AS transactions, CAST(sum(gross_amount) AS DECIMAL(28,2)) AS revenue
FROM (SELECT c.state, p.category, p.customer_id, p.gross_amount FROM P p JOIN C c ON p.customer_id = c.customer_id) j
GROUP BY CUBE (state, category)
""")

REVENUE_PIVOT_CATEGORY_YEAR_SQL = with_clean(
    "SELECT category, "
    + ", ".join(
        f"CAST(sum(gross_amount) FILTER (WHERE year(transaction_date) = {y}) AS DECIMAL(28,2)) AS y{y}" for y in range(2018, 2026)
    )
    + ", CAST(sum(gross_amount) AS DECIMAL(28,2)) AS total FROM P GROUP BY category"
)

TIME_TO_FIRST_PURCHASE_SQL = with_clean(f"""
SELECT acquisition_channel, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE d < 0) AS BIGINT) AS negative_count,
       {rr('sum(d)', 'count(*)', 1)} AS mean_days, CAST(median(d) AS DOUBLE) AS median_days,
       {rr('100 * count(*) FILTER (WHERE d BETWEEN 0 AND 30)', 'count(*)', 1)} AS within_30d_pct
FROM (
  SELECT c.acquisition_channel, date_diff('day', c.registration_date, p.first_purchase) AS d
  FROM C c JOIN PROFILE p ON c.customer_id = p.customer_id
  WHERE c.registration_date IS NOT NULL AND p.first_purchase IS NOT NULL
) t
GROUP BY 1
""")
