"""Purchases that stand in both sources, the log and the uploaded files."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.sqltext import with_clean

WHAT = ["customer_id", "transaction_date", "gross_amount"]


def _cells(value: Column, low: Column, high: Column, width: Column) -> tuple[Column, Column]:
    """The cell of a value, and those that the range from ``low`` to ``high`` touches."""
    cell = lambda c: F.floor(c / width).cast("long")
    return cell(value), F.sequence(cell(low), cell(high))


def double_counted_purchases(log: DataFrame, feed: DataFrame, max_days: int = 3, max_difference: Decimal = Decimal("1.00")) -> DataFrame:
    """Uploaded purchases (``feed``) that a purchase of the ``log`` matches, with the closest one and the number of matches.

    Two purchases match if they have the same customer, lie at most ``max_days``
    apart and differ by less than ``max_difference`` in amount.  The closest is
    that with the fewest days apart, then the smallest difference in amount, then
    the smallest transaction_id.  Nothing matches a null.

    Days and amounts are cut into cells, and a purchase only meets those in the
    cells within its reach, so a customer with very many purchases is spread over
    many keys.  Purchases alike in customer, day and amount are compared once.
    """
    day, amount = F.unix_date("transaction_date"), F.col("gross_amount")
    reach = F.lit(max_difference).cast(T.DecimalType(18, 2))
    day_cell, days = _cells(day, day - max_days, day + max_days, F.lit(2 * max_days + 1))
    amount_cell, amounts = _cells(amount, amount - reach, amount + reach, 2 * reach)
    logged = log.na.drop(subset=WHAT).groupBy(*WHAT).agg(F.count("*").alias("n"), F.min("transaction_id").alias("log_transaction_id"))
    logged = logged.select("customer_id", F.struct("transaction_date", "gross_amount", "n", "log_transaction_id").alias("l"), day_cell.alias("day"), amount_cell.alias("amount"))
    wanted = feed.select(*WHAT).na.drop().distinct()
    wanted = wanted.select(*WHAT, F.explode(days).alias("day"), amounts.alias("amounts")).select(*WHAT, "day", F.explode("amounts").alias("amount"))

    apart = F.abs(F.datediff("transaction_date", "l.transaction_date")).cast("long")
    difference = (F.col("gross_amount") - F.col("l.gross_amount")).cast(T.DecimalType(28, 2))
    met = wanted.join(logged, ["customer_id", "day", "amount"]).filter((apart <= max_days) & (F.abs(difference) < reach))
    order = F.struct(apart.alias("days_apart"), F.abs(difference).alias("size"), F.col("l.log_transaction_id").alias("log_transaction_id"), difference.alias("amount_difference"))
    closest = met.groupBy(*WHAT).agg(F.min(order).alias("best"), F.sum("l.n").alias("matches"))
    return feed.select(F.col("transaction_id").alias("feed_transaction_id"), *WHAT).join(closest, WHAT).select(
        "feed_transaction_id", "best.log_transaction_id", "customer_id", "best.days_apart", "best.amount_difference", "matches",
    )


_TRIMMED = {c: f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')" for c in ("transaction_id", "customer_id", "transaction_date", "gross_amount")}
_FEED_ID = lambda c: f"CASE WHEN regexp_matches({_TRIMMED[c]}, '^[0-9]+$') THEN TRY_CAST({_TRIMMED[c]} AS BIGINT) END"

DOUBLE_COUNTED_PURCHASES_SQL = with_clean(
    """
SELECT f.transaction_id AS feed_transaction_id, arg_min(p.transaction_id, (abs(f.transaction_date - p.transaction_date), abs(f.gross_amount - p.gross_amount), p.transaction_id)) AS log_transaction_id,
       any_value(f.customer_id) AS customer_id, min(abs(f.transaction_date - p.transaction_date)) AS days_apart,
       arg_min(f.gross_amount - p.gross_amount, (abs(f.transaction_date - p.transaction_date), abs(f.gross_amount - p.gross_amount), p.transaction_id)) AS amount_difference,
       count(*) AS matches
FROM UPLOADED f JOIN P p ON f.customer_id = p.customer_id AND abs(f.transaction_date - p.transaction_date) <= 3 AND abs(f.gross_amount - p.gross_amount) < 1
GROUP BY f.transaction_id
""",
    f"""
UPLOADED AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, source_file, line_no) AS rn
    FROM (
      SELECT {_FEED_ID('transaction_id')} AS transaction_id, {_FEED_ID('customer_id')} AS customer_id,
             CASE WHEN regexp_matches({_TRIMMED['transaction_date']}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN CAST(try_strptime({_TRIMMED['transaction_date']}, '%Y-%m-%d') AS DATE)
                  WHEN regexp_matches({_TRIMMED['transaction_date']}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') THEN CAST(try_strptime({_TRIMMED['transaction_date']}, '%d/%m/%Y') AS DATE) END AS transaction_date,
             CASE WHEN regexp_matches({_TRIMMED['gross_amount']}, '^-?\\$?([0-9]+|[0-9]{{1,3}}(,[0-9]{{3}})+)(\\.[0-9]{{1,2}})?$')
                  THEN TRY_CAST(regexp_replace({_TRIMMED['gross_amount']}, '[$,]', '', 'g') AS DECIMAL(18,2)) END AS gross_amount,
             received_at, source_file, line_no
      FROM purchase_feed
    ) parsed
    WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND transaction_date IS NOT NULL AND gross_amount IS NOT NULL
  ) numbered WHERE rn = 1
)
""",
)
