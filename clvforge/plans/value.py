"""Customer value to date and projected one-year value."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.exact import round_money, round_ratio, round_ratio_dec
from ..functions.sqltext import rr, with_clean
from ..operators.profile import customer_profile


def value_columns() -> list[Column]:
    """Spend to date, order value and lifespan, from the columns of the customer profile."""
    return [
        F.coalesce(F.col("n_tx"), F.lit(0)).cast("bigint").alias("total_transactions"),
        round_money("revenue").alias("historical_clv"),
        round_ratio("revenue", "n_amounts", 2).alias("avg_order_value"),
        F.col("first_purchase"),
        F.col("last_purchase"),
        F.datediff("last_purchase", "first_purchase").cast("bigint").alias("customer_lifespan_days"),
    ]


def historical_clv(customers: DataFrame, tx: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """Spend to date for every customer, buyers or not.

    Purchases are aggregated per customer before the join, so the join sees one
    row per customer on each side; customers without purchases get 0
    transactions and NULL measures.  Purchases of unknown customers drop out.
    """
    prof = profile if profile is not None else customer_profile(tx)
    joined = customers.join(prof, "customer_id", "left")
    return joined.select(
        "customer_id", "full_name", "acquisition_channel", "state", *value_columns(), F.col("revenue").alias("_rev")
    ).orderBy(F.col("_rev").desc_nulls_last(), "customer_id").drop("_rev")


def _lifespan() -> Column:
    return F.nullif(F.datediff("last_purchase", "first_purchase"), F.lit(0)).cast("bigint")


def _yearly() -> Column:
    return F.col("n_tx").cast(T.DecimalType(20, 0)) * F.lit(365).cast(T.DecimalType(3, 0))


def estimated_value(horizon_years: float = 1, min_days: int | None = None) -> Column:
    """The projected value of ``estimated_clv``, from the columns of the customer profile."""
    horizon = F.lit(Decimal(str(horizon_years))).cast(T.DecimalType(20, 6))
    estimate = round_ratio(round_ratio_dec("revenue", "n_amounts", 2) * _yearly() * horizon, _lifespan(), 2)
    return estimate if min_days is None else F.when(_lifespan() >= F.lit(min_days), estimate)


def estimated_clv(
    customers: DataFrame,
    tx: DataFrame,
    horizon_years: float = 1,
    min_days: int | None = None,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Projected value: rounded average order value x yearly purchase rate x horizon.

    The rate is ``purchases x 365 / lifespan_days``, kept exact (the rounded
    ``purchases_per_year`` is for display only).  A lifespan of 0 days gives no
    rate.  With ``min_days``, the estimate (not the rate) is withheld for
    lifespans under ``min_days``.
    """
    prof = profile if profile is not None else customer_profile(tx)
    joined = customers.join(prof, "customer_id", "inner")
    return joined.select(
        "customer_id",
        "full_name",
        round_money("revenue").alias("historical_clv"),
        F.col("n_tx").cast("bigint").alias("total_transactions"),
        round_ratio("revenue", "n_amounts", 2).alias("avg_order_value"),
        _lifespan().alias("customer_lifespan_days"),
        round_ratio(_yearly(), _lifespan(), 2).alias("purchases_per_year"),
        estimated_value(horizon_years, min_days).alias("estimated_clv_1yr"),
    ).orderBy(F.col("estimated_clv_1yr").desc_nulls_last(), "customer_id")


MIN_LIFESPAN_DAYS = 30


def estimated_clv_min_lifespan(customers: DataFrame, tx: DataFrame, min_days: int = MIN_LIFESPAN_DAYS, horizon_years: float = 1, profile=None):
    """As ``estimated_clv``, with no estimate for customers with under ``min_days`` of history."""
    return estimated_clv(customers, tx, horizon_years=horizon_years, min_days=min_days, profile=profile)


# Reference SQL (DuckDB over the raw tables) stating what the analyses return.
HISTORICAL_CLV_SQL = with_clean(f"""
SELECT c.customer_id, c.full_name, c.acquisition_channel, c.state,
       CAST(coalesce(p.n_tx, 0) AS BIGINT) AS total_transactions,
       CAST(round(p.revenue, 2) AS DOUBLE) AS historical_clv,
       {rr('p.revenue', 'p.n_amounts', 2, 2, 0)} AS avg_order_value,
       p.first_purchase, p.last_purchase,
       CAST(date_diff('day', p.first_purchase, p.last_purchase) AS BIGINT) AS customer_lifespan_days
FROM C c LEFT JOIN PROFILE p ON c.customer_id = p.customer_id
ORDER BY p.revenue DESC NULLS LAST, c.customer_id
""")

_AOV_CENTS = "(CASE WHEN p.n_amounts > 0 THEN " + rr("p.revenue", "p.n_amounts", 2, 2, 0) + " END)"
_LIFE = "NULLIF(date_diff('day', p.first_purchase, p.last_purchase), 0)"

ESTIMATED_CLV_SQL = with_clean(f"""
SELECT c.customer_id, c.full_name, CAST(round(p.revenue, 2) AS DOUBLE) AS historical_clv,
       CAST(p.n_tx AS BIGINT) AS total_transactions,
       {rr('p.revenue', 'p.n_amounts', 2, 2, 0)} AS avg_order_value,
       CAST({_LIFE} AS BIGINT) AS customer_lifespan_days,
       {rr(f'p.n_tx * 365', _LIFE, 2)} AS purchases_per_year,
       {rr(f'{_AOV_CENTS} * p.n_tx * 365', _LIFE, 2, 2, 0)} AS estimated_clv_1yr
FROM C c JOIN PROFILE p ON c.customer_id = p.customer_id
ORDER BY estimated_clv_1yr DESC NULLS LAST, c.customer_id
""")

ESTIMATED_CLV_MIN_LIFESPAN_SQL = with_clean(f"""
SELECT c.customer_id, c.full_name, CAST(round(p.revenue, 2) AS DOUBLE) AS historical_clv,
       CAST(p.n_tx AS BIGINT) AS total_transactions,
       {rr('p.revenue', 'p.n_amounts', 2, 2, 0)} AS avg_order_value,
       CAST({_LIFE} AS BIGINT) AS customer_lifespan_days,
       {rr(f'p.n_tx * 365', _LIFE, 2)} AS purchases_per_year,
       CASE WHEN {_LIFE} >= 30 THEN {rr(f'{_AOV_CENTS} * p.n_tx * 365', _LIFE, 2, 2, 0)} END AS estimated_clv_1yr
FROM C c JOIN PROFILE p ON c.customer_id = p.customer_id
""")
