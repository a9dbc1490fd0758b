"""Revenue concentration: Pareto curve, deciles, Gini, percentiles, top customers.

Everything ordered over all buyers uses the distributed ranking of
``operators.ranking``.  Running revenue with ties included is computed over
distinct spend values (ties collapse into one row first), so the cumulative
share of every tied buyer is the same, as a ``RANGE`` frame gives.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.exact import pct, round_money
from ..functions.sqltext import rr, with_clean
from ..operators.profile import attach_one_row, customer_profile
from ..operators.ranking import ROWS_PER_BUCKET, SortKey, descending_running_total, ntile_of_position, with_global_position


def customer_spend(tx: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Exact spend per customer_id (NULL id is one customer), optionally within groups."""
    group_cols = list(group_cols or [])
    return tx.groupBy(*group_cols, "customer_id").agg(F.sum("gross_amount").cast(T.DecimalType(28, 2)).alias("spend"))


def cumulative_revenue(spend: DataFrame, group_cols: list[str] | None = None, rows_per_bucket: int = ROWS_PER_BUCKET):
    """Per customer: ``cum_spend`` = total spend of customers (in the same group)
    whose spend is at least theirs, ties included; and the group's ``total_spend``.

    NULL spend gets the total of all non-NULL spend.
    """
    group_cols = list(group_cols or [])
    values = (
        spend.filter(F.col("spend").isNotNull())
        .groupBy(*group_cols, "spend")
        .agg(F.sum("spend").alias("s"), F.count(F.lit(1)).alias("c"))
    )
    running = descending_running_total(values, "spend", ["s"], group_cols, rows_per_bucket)
    totals = spend.groupBy(*group_cols).agg(
        F.sum("spend").alias("total_spend"), F.count(F.lit(1)).alias("total_customers")
    )
    a = spend.alias("a")
    r = running.select(*group_cols, "spend", F.col("cum_s").alias("cum_spend")).alias("r")
    cond = [F.col(f"a.{g}").eqNullSafe(F.col(f"r.{g}")) for g in group_cols] + [F.col("a.spend") == F.col("r.spend")]
    joined = a.join(r, cond, "left").select(
        *[F.col(f"a.{g}").alias(g) for g in group_cols], F.col("a.customer_id"), F.col("a.spend"), F.col("r.cum_spend")
    )
    if group_cols:
        j = joined.alias("j")
        t = totals.alias("t")
        tcond = [F.col(f"j.{g}").eqNullSafe(F.col(f"t.{g}")) for g in group_cols]
        out = j.join(t, tcond, "inner").select(
            *[F.col(f"j.{g}").alias(g) for g in group_cols],
            "j.customer_id", "j.spend", "j.cum_spend", "t.total_spend", "t.total_customers",
        )
    else:
        out = attach_one_row(joined, totals)
    return out.withColumn("cum_spend", F.coalesce(F.col("cum_spend"), F.col("total_spend")))


def pareto_curve(tx: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Cumulative revenue and customer shares with buyers from largest to smallest spend."""
    cum = cumulative_revenue(customer_spend(tx), rows_per_bucket=rows_per_bucket)
    ranked, n = with_global_position(
        cum, [SortKey("spend", descending=True, nulls_last=True), SortKey("customer_id")], "position", rows_per_bucket
    )
    return ranked.select(
        "customer_id",
        round_money("spend").alias("total_spent"),
        pct(F.col("cum_spend"), F.col("total_spend"), 1).alias("cumulative_revenue_pct"),
        pct(F.col("position"), F.lit(n), 1).alias("cumulative_customer_pct"),
        "position",
    ).orderBy("position").drop("position")


def _concentration(cum: DataFrame, group_cols: list[str], revenue_pct: float) -> DataFrame:
    share = pct(F.col("cum_spend"), F.col("total_spend"), 1)
    within = F.when(share <= F.lit(revenue_pct), 1).otherwise(0)
    agg = cum.groupBy(*group_cols).agg(
        F.sum(within).cast("bigint").alias("customers_for_80pct_revenue"),
        F.count(F.lit(1)).alias("total_customers"),
    )
    return agg.withColumn(
        "pct_customers_for_80pct_revenue", pct(F.col("customers_for_80pct_revenue"), F.col("total_customers"), 1)
    )


def pareto_concentration(tx: DataFrame, revenue_pct: float = 80, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """How many top-spending buyers together hold ``revenue_pct`` percent of revenue (one row).

    A buyer counts when their rounded cumulative share is at most the line, so
    tied buyers pass or fail together and the buyer who crosses it does not.
    """
    cum = cumulative_revenue(customer_spend(tx), rows_per_bucket=rows_per_bucket)
    return _concentration(cum, [], revenue_pct)


def pareto_by_category(tx: DataFrame, revenue_pct: float = 80, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """``pareto_concentration`` computed separately within each category."""
    cum = cumulative_revenue(customer_spend(tx, ["category"]), ["category"], rows_per_bucket)
    return _concentration(cum, ["category"], revenue_pct).orderBy("category")


def revenue_deciles(tx: DataFrame, tiles: int = 10, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Revenue held by each tenth of buyers ranked by spend (larger tiles first)."""
    spend = customer_spend(tx)
    ranked, n = with_global_position(
        spend, [SortKey("spend", descending=True, nulls_last=True), SortKey("customer_id")], "position", rows_per_bucket
    )
    tiled = ranked.withColumn("decile", ntile_of_position("position", n, tiles))
    per = tiled.groupBy("decile").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("spend").alias("_rev"),
        F.min("spend").alias("_min"),
        F.max("spend").alias("_max"),
    )
    # At most ``tiles`` rows.
    total = F.sum("_rev").over(Window.partitionBy())
    return per.select(
        "decile",
        "customers",
        round_money("_rev").alias("revenue"),
        pct(F.col("_rev"), total, 1).alias("revenue_pct"),
        round_money("_min").alias("min_spent"),
        round_money("_max").alias("max_spent"),
    ).orderBy("decile")


def revenue_gini(tx: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Gini coefficient of spend across buyers (one row).

    With values sorted ascending, ``sum(i x s(i))`` is computed per distinct
    value: c tied buyers after a buyers with smaller spend occupy positions
    a+1..a+c, contributing ``s x (c x a + c(c+1)/2)``.  Ties do not change it.
    """
    spend = customer_spend(tx).filter(F.col("spend").isNotNull())
    values = spend.groupBy("spend").agg(F.count(F.lit(1)).alias("c"), F.sum("spend").alias("s"))
    running = descending_running_total(values, "spend", ["c"], None, rows_per_bucket)
    totals = values.agg(F.sum("c").alias("n"), F.sum("s").alias("total"))
    dec = T.DecimalType(38, 2)
    joined = attach_one_row(running, totals)
    smaller = (F.col("n") - F.col("cum_c")).cast(T.DecimalType(20, 0))
    c = F.col("c").cast(T.DecimalType(20, 0))
    positions = c * smaller + (c * (c + F.lit(1))) / F.lit(2)
    contrib = joined.select((F.col("spend").cast(dec) * positions.cast(T.DecimalType(38, 0))).alias("w"), "n", "total")
    agg = contrib.agg(F.sum("w").alias("w"), F.first("n").alias("n"), F.first("total").alias("total"))
    n = F.col("n").cast("double")
    tot = F.col("total")
    gini = (F.lit(2.0) * F.col("w").cast("double")) / (n * tot.cast("double")) - (n + 1) / n
    empty = spend.agg(F.count(F.lit(1)).alias("customers"), F.sum("spend").cast(T.DecimalType(28, 2)).alias("total_spend"))
    return attach_one_row(empty, agg.select(F.when((F.col("n") > 0) & (tot != 0), gini).alias("gini")))


PERCENTILES = (0.5, 0.75, 0.9, 0.95, 0.99)


def clv_percentiles(customers: DataFrame, tx: DataFrame, probs=PERCENTILES, rows_per_bucket: int = ROWS_PER_BUCKET):
    """Exact percentiles of historical customer value, by linear interpolation
    between closest ranks.  Only the needed positions are read back."""
    prof = customer_profile(tx)
    values = customers.select("customer_id").join(prof.select("customer_id", "revenue"), "customer_id").filter(
        F.col("revenue").isNotNull()
    )
    ranked, n = with_global_position(values, [SortKey("revenue"), SortKey("customer_id")], "position", rows_per_bucket)
    spark = tx.sparkSession
    if n == 0:
        return spark.createDataFrame([(float(p), None) for p in probs], "percentile double, value double")
    plan = []
    for p in probs:
        h = Decimal(str(p)) * (n - 1)
        lo = int(h)
        frac = h - lo
        hi = min(lo + 1, n - 1) if frac else lo
        plan.append((float(p), lo + 1, hi + 1, frac))
    needed = sorted({x for _, a, b, _ in plan for x in (a, b)})
    picked = ranked.filter(F.col("position").isin(needed)).select("position", "revenue")
    spec = spark.createDataFrame(
        [(p, a, b, f) for p, a, b, f in plan], "percentile double, lo long, hi long, frac decimal(38,18)"
    )
    lo_v = picked.select(F.col("position").alias("lo"), F.col("revenue").alias("v_lo"))
    hi_v = picked.select(F.col("position").alias("hi"), F.col("revenue").alias("v_hi"))
    joined = spec.join(F.broadcast(lo_v), "lo").join(F.broadcast(hi_v), "hi")
    exact = F.col("v_lo").cast(T.DecimalType(38, 6)) + F.col("frac").cast(T.DecimalType(38, 18)) * (
        F.col("v_hi") - F.col("v_lo")
    ).cast(T.DecimalType(38, 6))
    return joined.select("percentile", F.round(exact, 2).cast("double").alias("value")).orderBy("percentile")


# Value tiers as (name, share of top-ranked buyers in percent), innermost first;
# every buyer outside the last tier is in "rest".
VALUE_TIERS = (("top_1pct", 1), ("top_5pct", 5), ("top_20pct", 20))


def value_tiers(customers: DataFrame, tx: DataFrame, tiers=VALUE_TIERS, rows_per_bucket: int = ROWS_PER_BUCKET):
    """Registered buyers split into value tiers by exact rank of historical value.

    Buyers are ranked by spend (highest first, ties by customer_id).  With N
    buyers, a tier of ``p`` percent holds ranks up to ``ceil(N x p / 100)``
    that no inner tier took, so tier sizes come from exact positions, not from
    sampled quantiles.  Every tier appears, with 0 buyers when N is small.
    """
    rows = _value_rows(customers, tx).select("customer_id", "revenue")
    ranked, n = with_global_position(
        rows, [SortKey("revenue", descending=True), SortKey("customer_id")], "position", rows_per_bucket
    )
    label = _tier_label(F.col("position"), F.lit(n), tiers)
    per = ranked.groupBy(label.alias("tier")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("revenue").alias("_rev"),
        F.min("revenue").alias("_min"),
        F.max("revenue").alias("_max"),
    )
    spec = tx.sparkSession.createDataFrame(
        [(name, share, i) for i, (name, share) in enumerate([*tiers, ("rest", 100)])],
        "tier string, top_pct int, _order int",
    )
    # Both sides have one row per tier.
    out = spec.join(F.broadcast(per), "tier", "left")
    rev = F.coalesce(F.col("_rev"), F.lit(0).cast(T.DecimalType(28, 2)))
    total = F.sum(rev).over(Window.partitionBy())
    return out.select(
        "tier",
        "top_pct",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("customers"),
        round_money(rev).alias("revenue"),
        pct(rev, total, 1).alias("revenue_pct"),
        round_money("_min").alias("min_clv"),
        round_money("_max").alias("max_clv"),
        "_order",
    ).orderBy("_order").drop("_order")


def _tier_label(position, n, tiers=VALUE_TIERS):
    """The tier of a 1-based rank ``position`` among ``n`` buyers (both columns)."""
    label = F.lit("rest")
    for name, share in reversed(tiers):
        cut = F.floor((n * F.lit(share) + F.lit(99)) / F.lit(100))
        label = F.when(position <= cut, F.lit(name)).otherwise(label)
    return label


def value_tier_migration(customers: DataFrame, tx: DataFrame, tiers=VALUE_TIERS, rows_per_bucket: int = ROWS_PER_BUCKET):
    """How registered buyers move between value tiers from one calendar year to the next.

    Each year's buyers are tiered on that year's spend as ``value_tiers`` does
    on all-time spend.  Buyers of year Y are counted by their tier in Y and in
    Y + 1, with ``none`` for no purchase in that year (a buyer new in Y + 1
    comes from ``none``).  The last year has no following year and appears
    only as a ``to`` year.
    """
    known = customers.select("customer_id")
    dated = tx.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    yearly = (
        dated.join(known, "customer_id", "inner")
        .groupBy("customer_id", F.year("transaction_date").alias("year"))
        .agg(F.sum("gross_amount").alias("spend"))
        .filter(F.col("spend").isNotNull())
    )
    # One global order over (year, spend, customer_id); a year's ranks are the
    # global positions less the rows of earlier years.
    ranked, _ = with_global_position(
        yearly, [SortKey("year"), SortKey("spend", descending=True), SortKey("customer_id")], "position", rows_per_bucket
    )
    per_year = yearly.groupBy("year").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_year.select(
        "year", "_n", F.coalesce(F.sum("_n").over(Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before")
    )
    # One row per calendar year.
    tiered = ranked.join(F.broadcast(offsets), "year").select(
        "customer_id", "year", _tier_label(F.col("position") - F.col("_before"), F.col("_n"), tiers).alias("tier")
    )
    years = per_year.select("year")
    pairs = years.select(F.col("year").alias("from_year")).join(
        years.select(F.col("year").alias("to_year")), F.col("to_year") == F.col("from_year") + 1
    )
    frm = tiered.join(F.broadcast(pairs), F.col("year") == F.col("from_year")).select("customer_id", "from_year", "to_year", F.col("tier").alias("from_tier"))
    to = tiered.join(F.broadcast(pairs), F.col("year") == F.col("to_year")).select("customer_id", "from_year", "to_year", F.col("tier").alias("to_tier"))
    moves = frm.join(to, ["customer_id", "from_year", "to_year"], "full").select(
        "from_year", "to_year", F.coalesce("from_tier", F.lit("none")).alias("from_tier"), F.coalesce("to_tier", F.lit("none")).alias("to_tier")
    )
    order = {name: i for i, (name, _) in enumerate([*tiers, ("rest", 100), ("none", 0)])}
    rank_of = F.create_map(*[x for name, i in order.items() for x in (F.lit(name), F.lit(i))])
    return (
        moves.groupBy("from_year", "to_year", "from_tier", "to_tier")
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
        .orderBy("from_year", rank_of[F.col("from_tier")], rank_of[F.col("to_tier")])
    )


def _value_rows(customers: DataFrame, tx: DataFrame) -> DataFrame:
    prof = customer_profile(tx)
    return customers.join(prof, "customer_id", "inner").filter(F.col("revenue").isNotNull())


def top_customers(customers: DataFrame, tx: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest spend (ties by customer_id).

    ``orderBy(...).limit(k)`` plans as a take-ordered: each task keeps its own
    top ``k`` and only those rows move.
    """
    rows = _value_rows(customers, tx)
    top = rows.orderBy(F.col("revenue").desc(), F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(F.col("revenue").desc(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(w).cast("bigint").alias("rank"),
        "customer_id",
        "full_name",
        "acquisition_channel",
        "state",
        F.col("n_tx").cast("bigint").alias("total_transactions"),
        round_money("revenue").alias("historical_clv"),
    ).orderBy("rank")


def top_customers_by_state(customers: DataFrame, tx: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-value customers within each state.

    The filter on ``row_number() <= k`` lets Spark apply a per-task group
    limit before the shuffle, so a large state sends at most ``k`` rows per
    task, not all its customers.
    """
    rows = _value_rows(customers, tx)
    w = Window.partitionBy("state").orderBy(F.col("revenue").desc(), F.col("customer_id").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("bigint")).filter(F.col("rank") <= k)
    return ranked.select(
        "state", "rank", "customer_id", "full_name", round_money("revenue").alias("historical_clv")
    ).orderBy("state", "rank")


# Reference SQL (DuckDB over the raw tables) stating what the analysis returns.
TOP_CUSTOMERS_SQL = with_clean("""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY p.revenue DESC, c.customer_id) AS BIGINT) AS rank,
         c.customer_id, c.full_name, c.acquisition_channel, c.state,
         CAST(p.n_tx AS BIGINT) AS total_transactions, CAST(round(p.revenue, 2) AS DOUBLE) AS historical_clv
  FROM C c JOIN PROFILE p ON c.customer_id = p.customer_id
  WHERE p.revenue IS NOT NULL
) t WHERE rank <= 100
""")

PARETO_CONCENTRATION_SQL = with_clean(f"""
SELECT CAST(count(*) FILTER (WHERE cum_pct <= 80) AS BIGINT) AS customers_for_80pct_revenue,
       CAST(count(*) AS BIGINT) AS total_customers,
       {rr('100 * count(*) FILTER (WHERE cum_pct <= 80)', 'count(*)', 1)} AS pct_customers_for_80pct_revenue
FROM (
  SELECT {rr('100 * sum(s) OVER (ORDER BY s DESC NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)',
             'sum(s) OVER ()', 1, 2, 2)} AS cum_pct
  FROM (SELECT round(revenue, 2) AS s FROM PROFILE) p
) c
""")

REVENUE_DECILES_SQL = with_clean(f"""
SELECT CAST(decile AS BIGINT) AS decile, CAST(count(*) AS BIGINT) AS customers,
       CAST(round(sum(s), 2) AS DOUBLE) AS revenue,
       {rr('100 * sum(s)', 'sum(sum(s)) OVER ()', 1, 2, 2)} AS revenue_pct,
       CAST(min(s) AS DOUBLE) AS min_spent, CAST(max(s) AS DOUBLE) AS max_spent
FROM (
  SELECT s, ntile(10) OVER (ORDER BY s DESC NULLS LAST, customer_id ASC NULLS FIRST) AS decile
  FROM (SELECT customer_id, round(revenue, 2) AS s FROM PROFILE) p
) t
GROUP BY decile
""")

PARETO_CURVE_SQL = with_clean(f"""
SELECT customer_id, CAST(s AS DOUBLE) AS total_spent,
       {rr('100 * sum(s) OVER (ORDER BY s DESC NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)',
           'sum(s) OVER ()', 1, 2, 2)} AS cumulative_revenue_pct,
       {rr('100 * row_number() OVER (ORDER BY s DESC NULLS LAST, customer_id ASC NULLS FIRST)', 'count(*) OVER ()', 1)}
         AS cumulative_customer_pct
FROM (SELECT customer_id, round(revenue, 2) AS s FROM PROFILE) p
""")

TOP_CUSTOMERS_BY_STATE_SQL = with_clean("""
SELECT * FROM (
  SELECT c.state, CAST(row_number() OVER (PARTITION BY c.state ORDER BY p.revenue DESC, c.customer_id) AS BIGINT) AS rank,
         c.customer_id, c.full_name, CAST(round(p.revenue, 2) AS DOUBLE) AS historical_clv
  FROM C c JOIN PROFILE p ON c.customer_id = p.customer_id
  WHERE p.revenue IS NOT NULL
) t WHERE rank <= 10
""")

PARETO_BY_CATEGORY_SQL = with_clean(f"""
SELECT category, CAST(count(*) FILTER (WHERE cum_pct <= 80) AS BIGINT) AS customers_for_80pct_revenue,
       CAST(count(*) AS BIGINT) AS total_customers,
       {rr('100 * count(*) FILTER (WHERE cum_pct <= 80)', 'count(*)', 1)} AS pct_customers_for_80pct_revenue
FROM (
  SELECT category,
         {rr('100 * sum(s) OVER (PARTITION BY category ORDER BY s DESC NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)',
             'sum(s) OVER (PARTITION BY category)', 1, 2, 2)} AS cum_pct
  FROM (SELECT category, customer_id, round(sum(gross_amount), 2) AS s FROM P GROUP BY 1, 2) p
) c
GROUP BY category
""")

CLV_PERCENTILES_SQL = with_clean(f"""
SELECT CAST(q.p AS DOUBLE) AS percentile,
       {rr('lo.v + (q.p * (n.n - 1) - floor(q.p * (n.n - 1))) * (hi.v - lo.v)', '1', 2, 4, 0)} AS value
FROM (SELECT unnest([0.50, 0.75, 0.90, 0.95, 0.99]::DECIMAL(3,2)[]) AS p) q
CROSS JOIN (SELECT count(*) AS n FROM V) n
JOIN V lo ON lo.i = CAST(floor(q.p * (n.n - 1)) AS BIGINT)
JOIN V hi ON hi.i = CAST(ceil(q.p * (n.n - 1)) AS BIGINT)
""", """
V AS (
  SELECT p.revenue AS v, row_number() OVER (ORDER BY p.revenue) - 1 AS i
  FROM C c JOIN PROFILE p ON c.customer_id = p.customer_id WHERE p.revenue IS NOT NULL
)""")

VALUE_TIERS_SQL = with_clean(f"""
SELECT t.tier, t.top_pct, CAST(count(r.s) AS BIGINT) AS customers,
       CAST(round(coalesce(sum(r.s), 0), 2) AS DOUBLE) AS revenue,
       {rr('100 * coalesce(sum(r.s), 0)', 'sum(coalesce(sum(r.s), 0)) OVER ()', 1, 2, 2)} AS revenue_pct,
       CAST(round(min(r.s), 2) AS DOUBLE) AS min_clv, CAST(round(max(r.s), 2) AS DOUBLE) AS max_clv
FROM (VALUES ('top_1pct', 1), ('top_5pct', 5), ('top_20pct', 20), ('rest', 100)) t(tier, top_pct)
LEFT JOIN (
  SELECT s, CASE WHEN pos <= (n * 1 + 99) // 100 THEN 'top_1pct'
                 WHEN pos <= (n * 5 + 99) // 100 THEN 'top_5pct'
                 WHEN pos <= (n * 20 + 99) // 100 THEN 'top_20pct'
                 ELSE 'rest' END AS tier
  FROM (SELECT p.revenue AS s, row_number() OVER (ORDER BY p.revenue DESC, c.customer_id) AS pos, count(*) OVER () AS n
        FROM C c JOIN PROFILE p ON c.customer_id = p.customer_id WHERE p.revenue IS NOT NULL) v
) r ON r.tier = t.tier
GROUP BY t.tier, t.top_pct
""")

VALUE_TIER_MIGRATION_SQL = with_clean("""
SELECT coalesce(f.from_year, t.from_year) AS from_year, coalesce(f.to_year, t.to_year) AS to_year,
       coalesce(f.tier, 'none') AS from_tier, coalesce(t.tier, 'none') AS to_tier, CAST(count(*) AS BIGINT) AS customers
FROM (SELECT r.customer_id, y.from_year, y.to_year, r.tier FROM TIERED r JOIN YP y ON r.yr = y.from_year) f
FULL JOIN (SELECT r.customer_id, y.from_year, y.to_year, r.tier FROM TIERED r JOIN YP y ON r.yr = y.to_year) t
  ON f.customer_id = t.customer_id AND f.from_year = t.from_year AND f.to_year = t.to_year
GROUP BY ALL
""", """
Y AS (
  SELECT p.customer_id, year(p.transaction_date) AS yr, sum(p.gross_amount) AS s
  FROM P p JOIN C c ON c.customer_id = p.customer_id
  WHERE p.transaction_date IS NOT NULL
  GROUP BY ALL HAVING sum(p.gross_amount) IS NOT NULL
),
TIERED AS (
  SELECT customer_id, yr,
         CASE WHEN pos <= (n * 1 + 99) // 100 THEN 'top_1pct'
              WHEN pos <= (n * 5 + 99) // 100 THEN 'top_5pct'
              WHEN pos <= (n * 20 + 99) // 100 THEN 'top_20pct'
              ELSE 'rest' END AS tier
  FROM (SELECT *, row_number() OVER (PARTITION BY yr ORDER BY s DESC, customer_id) AS pos,
               count(*) OVER (PARTITION BY yr) AS n FROM Y) v
),
YP AS (
  SELECT a.yr AS from_year, b.yr AS to_year
  FROM (SELECT DISTINCT yr FROM Y) a JOIN (SELECT DISTINCT yr FROM Y) b ON b.yr = a.yr + 1
)""")
