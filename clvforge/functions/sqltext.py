"""SQL text shared by the reference queries that test the analyses.

Each analysis module may define a ``*_SQL`` constant: DuckDB SQL over the raw
tables (registered as views under their names) that states what the analysis
returns.  The clean customer table ``C`` and transaction table ``P`` are
common table expressions defined here, and ``rr`` writes the same exact
half-away-from-zero ratio rounding that ``functions.exact`` uses.
"""

from __future__ import annotations


def squish(x: str) -> str:
    return f"NULLIF(regexp_replace(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'), '')"


def dimension(x: str) -> str:
    return f"upper({squish(x)})"


def rr(num: str, den: str, places: int, num_scale: int = 0, den_scale: int = 0) -> str:
    """``num / den`` rounded half away from zero to ``places``, as DOUBLE.

    ``num`` and ``den`` are exact values with ``num_scale`` / ``den_scale``
    decimal places; they are scaled to integers so the rounding is exact.
    """
    n = f"CAST(round(({num}) * {10 ** num_scale}) AS HUGEINT)"
    d = f"CAST(round(({den}) * {10 ** den_scale}) AS HUGEINT)"
    top = f"(2 * abs({n}) * {10 ** (den_scale + places)} + abs({d}) * {10 ** num_scale})"
    bottom = f"(2 * abs({d}) * {10 ** num_scale})"
    q = f"({top} // {bottom})"
    return (
        f"(CASE WHEN ({den}) IS NULL OR ({num}) IS NULL OR ({den}) = 0 THEN NULL "
        f"ELSE sign({n}) * sign({d}) * CAST({q} AS DOUBLE) / {10 ** places} END)"
    )


CLEAN_CTES = f"""
C AS (
  SELECT customer_id,
         {squish('nfc_normalize(full_name)')} AS full_name,
         {dimension('acquisition_channel')} AS acquisition_channel,
         {dimension('state')} AS state,
         registration_date, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn FROM buyers) b
  WHERE rn = 1
),
P AS (
  SELECT transaction_id, customer_id, transaction_date, gross_amount,
         {dimension('category')} AS category, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) AS rn FROM purchases) p
  WHERE rn = 1
),
PROFILE AS (
  SELECT customer_id, count(*) AS n_rows, count(transaction_id) AS n_tx, count(gross_amount) AS n_amounts,
         sum(gross_amount) AS revenue, min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase
  FROM P GROUP BY customer_id
)
"""


def with_clean(body: str, extra_ctes: str = "") -> str:
    """Prefix a query over C, P and PROFILE (and optional further CTEs) with their definitions."""
    extra = (",\n" + extra_ctes.strip()) if extra_ctes.strip() else ""
    return "WITH " + CLEAN_CTES.strip() + extra + "\n" + body.strip()
