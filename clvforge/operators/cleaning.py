"""Cleaning: from raw inputs to the clean customer and transaction tables.

Every "keep one version per key" step is an aggregate with ``max_by`` /
``min_by`` rather than a ``row_number`` window: the aggregate holds one row per
key, so a key with many versions takes no more memory than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import text
from ..functions.sqltext import with_clean

# Reasons a feed line goes to quarantine, in the order they are tested.
FEED_REASONS = ("bad_transaction_id", "bad_customer_id", "bad_transaction_date", "bad_gross_amount")

# Purchases, or their costs, among which one task looks for the latest versions; it holds them all in memory.
ROWS_PER_TASK = 500_000

_DIGITS = r"^[0-9]+$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DMY_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
# Optional minus, optional dollar sign, digits (plain, or grouped in thousands
# with commas), and optionally a point with one or two decimals.
_AMOUNT = r"^-?\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?$"


def dealt_by(df: DataFrame, key: str) -> DataFrame:
    """The rows of a raw table dealt out by ``key``, about ``ROWS_PER_TASK`` to a task and at least one task a core.

    For tables in which most keys have one row: combining those first within
    each file gains nothing, and takes memory in proportion to the file split.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK)), key)


def latest_version(df: DataFrame, key: str | list[str], order_col: str, whole: bool = False) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    ``whole`` is for callers that use every column: rows are then compared and
    moved as one value, with one copy of ``order_col``.

    Rows sharing the key and ``order_col`` must be identical copies, which the
    inputs promise, so the choice among them does not matter.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if whole:
        rest = F.struct(*[c for c in df.columns if c not in keys and c != order_col])
        latest = df.groupBy(*keys).agg(F.max(F.struct(order_col, rest.alias("rest"))).alias("latest"))
        return latest.select(*keys, *[F.col(f"latest.{c}" if c == order_col else f"latest.rest.{c}") for c in df.columns if c not in keys])
    # one aggregate per column, so that columns nobody asks for are never read
    return df.groupBy(*keys).agg(*[F.max_by(c, order_col).alias(c) for c in df.columns if c not in keys])


def clean_customer_master(buyers: DataFrame) -> DataFrame:
    """The customer table: one current, standardized record per customer_id.

    Takes the version with the latest ``updated_at``.  Names are trimmed, their
    white space collapsed and NFC-normalized, case kept.  Channel and state are
    squished and upper-cased; blanks become NULL.  A NULL customer_id fails the
    job, because every analysis joins on it.
    """
    checked = buyers.withColumn(
        "customer_id",
        F.when(F.col("customer_id").isNull(), F.raise_error(F.lit("buyers.customer_id is null")).cast("bigint"))
        .otherwise(F.col("customer_id")),
    )
    current = latest_version(checked, "customer_id", "updated_at")
    return current.select(
        "customer_id",
        text.person_name("full_name").alias("full_name"),
        text.dimension("acquisition_channel").alias("acquisition_channel"),
        text.dimension("state").alias("state"),
        "registration_date",
        "updated_at",
    )


def standardize_customer_rows(buyers: DataFrame) -> DataFrame:
    """Standardize every version row of the customer master, as the clean table does."""
    return buyers.select(
        "customer_id",
        text.person_name("full_name").alias("full_name"),
        text.dimension("acquisition_channel").alias("acquisition_channel"),
        text.dimension("state").alias("state"),
        "registration_date",
        "updated_at",
    )


def load_purchases(purchases: DataFrame, whole: bool = False) -> DataFrame:
    """The clean transaction log: one current version per transaction_id.

    Set ``whole`` if all columns are used, as ``latest_version`` says.

    The version with the latest ``loaded_at`` wins, so a re-sent purchase
    replaces its earlier version, corrected amount included; exact copies count
    once.  Category is squished and upper-cased (blank becomes NULL).  Rows
    with NULL customer, date, amount or category are kept, as are refunds and
    zero amounts.
    """
    current = latest_version(dealt_by(purchases, "transaction_id"), "transaction_id", "loaded_at", whole)
    return current.select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        "gross_amount",
        text.dimension("category").alias("category"),
        "loaded_at",
    )


def parse_id(c) -> Column:
    """An id typed as text: trimmed, all digits (leading zeros allowed), else NULL."""
    v = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^\s+|\s+$", "")
    return F.when(v.rlike(_DIGITS), v.try_cast("bigint"))


def parse_date(c) -> Column:
    """A real calendar date written yyyy-MM-dd or dd/MM/yyyy (after trimming), else NULL."""
    v = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^\s+|\s+$", "")
    return (
        F.when(v.rlike(_ISO_DATE), F.try_to_date(v, "yyyy-MM-dd"))
        .when(v.rlike(_DMY_DATE), F.try_to_date(v, "dd/MM/yyyy"))
    )


def parse_amount(c) -> Column:
    """An amount typed as text, to the cent: optional '-', optional '$', digits with
    optional thousands commas, optional one or two decimals; else NULL."""
    v = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^\s+|\s+$", "")
    digits = F.regexp_replace(v, r"[$,]", "")
    return F.when(v.rlike(_AMOUNT), digits.try_cast(T.DecimalType(18, 2)))


def standardize_formats(df: DataFrame, text_cols=(), amount_cols=(), date_cols=(), id_cols=()) -> DataFrame:
    """Parse and standardize columns typed as text; values that do not parse become NULL.

    ``text_cols`` are squished and upper-cased, ``amount_cols`` parsed to
    decimal(18,2), ``date_cols`` to dates, ``id_cols`` to bigint.
    """
    out = df
    for c in text_cols:
        out = out.withColumn(c, text.dimension(c))
    for c in amount_cols:
        out = out.withColumn(c, parse_amount(c))
    for c in date_cols:
        out = out.withColumn(c, parse_date(c))
    for c in id_cols:
        out = out.withColumn(c, parse_id(c))
    return out


def handle_missing(df: DataFrame, required=(), defaults: dict | None = None) -> DataFrame:
    """Drop rows lacking any ``required`` column and fill others from ``defaults``."""
    out = df.na.drop(subset=list(required)) if required else df
    if defaults:
        out = out.na.fill(defaults)
    return out


def deduplicate(df: DataFrame, keys=None, order_by: list[str] | None = None) -> DataFrame:
    """Drop exact copies, or keep one row per ``keys``: the smallest by ``order_by``."""
    if not keys:
        return df.dropDuplicates()
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) for c in (order_by or rest)])
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), order).alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in rest])


FEED_VALUES = ("transaction_id", "customer_id", "transaction_date", "gross_amount", "category")


def parse_feed_lines(feed: DataFrame, *more: Column) -> DataFrame:
    """Type every feed line and attach the first reason it cannot be used (NULL if none).

    ``more`` columns of the raw lines are handed on.
    """
    rows = feed.select(*more, "source_file", "line_no", *FEED_VALUES, "received_at")
    typed = standardize_formats(
        rows, text_cols=["category"], amount_cols=["gross_amount"], date_cols=["transaction_date"], id_cols=["transaction_id", "customer_id"]
    )
    parsed = handle_missing(typed, defaults={"category": "UNKNOWN"})
    reason = F.lit(None).cast("string")
    for name, c in reversed(list(zip(FEED_REASONS, ["transaction_id", "customer_id", "transaction_date", "gross_amount"]))):
        reason = F.when(F.col(c).isNull(), F.lit(name)).otherwise(reason)
    return parsed.withColumn("reason", reason)


def feed_quarantine(parsed: DataFrame, raw: DataFrame | None = None) -> DataFrame:
    """Unusable feed lines, once per (source_file, line_no), with the reason."""
    bad = parsed.filter(F.col("reason").isNotNull()).select("source_file", "line_no", "reason", "received_at")
    return deduplicate(bad, ["source_file", "line_no"])


def feed_purchases(parsed: DataFrame) -> DataFrame:
    """Usable feed lines, one per transaction_id: the earliest received, then the
    smallest source_file, then the smallest line_no."""
    good = parsed.filter(F.col("reason").isNull())
    kept = deduplicate(good, ["transaction_id"], ["received_at", "source_file", "line_no"])
    return kept.select(*FEED_VALUES, "source_file", "line_no", "received_at")


def clean_purchase_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed purchases from the raw text feed, and the quarantined lines.

    Returns ``(purchases, quarantine)``.  A line goes to quarantine when its
    transaction id, customer id, date or amount is missing or does not parse.
    Formatting variants of one purchase collapse to one row.
    """
    parsed = parse_feed_lines(feed)
    return feed_purchases(parsed), feed_quarantine(parsed)


def cleaning_change_log(feed: DataFrame) -> DataFrame:
    """Every value that cleaning the feed reformats, fills or rejects, and every line it drops.

    One row per line and column whose text is missing, can't be used or differs
    from its clean text (for a category, in more than case).  A dropped line has
    one more row under the column ``*``: it is quarantined, or repeats a
    purchase of which another line is kept.
    """
    lines = feed.dropDuplicates(["source_file", "line_no"])
    parsed = parse_feed_lines(lines, F.struct(*FEED_VALUES).alias("raw"))
    kept = feed_purchases(parsed.drop("raw")).select(F.col("source_file").alias("_file"), F.col("line_no").alias("_line"), F.lit(True).alias("kept"))
    both = parsed.join(kept, F.col("source_file").eqNullSafe(F.col("_file")) & F.col("line_no").eqNullSafe(F.col("_line")), "left")

    def entry(name: str) -> Column:
        raw, value = F.col(f"raw.{name}"), F.col(name).cast("string")
        compared = F.upper(raw) if name == "category" else raw
        change = (
            F.when(raw.isNull() | raw.rlike(r"^\s*$"), "missing").when(value.isNull(), "rejected").when(compared != value, "reformatted")
        )
        return F.struct(F.lit(name).alias("column_name"), change.alias("change"), raw.alias("raw_value"), value.alias("clean_value"))

    none = F.lit(None).cast("string")
    dropped = F.when(F.col("reason").isNotNull(), "quarantined").when(F.col("kept").isNull(), "repeated")
    line = F.struct(F.lit("*").alias("column_name"), dropped.alias("change"), none.alias("raw_value"), none.alias("clean_value"))
    entries = both.select("source_file", "line_no", F.inline(F.array(*[entry(c) for c in FEED_VALUES], line)))
    return entries.filter(F.col("change").isNotNull())


def load_transactions(log: DataFrame, feed: DataFrame) -> DataFrame:
    """The transaction table for all analyses: clean log rows tagged 'LOG' and
    parsed feed rows tagged 'FEED'.  A transaction_id present in both sources
    appears once per source; the feed's received_at becomes loaded_at."""
    cols = ["transaction_id", "customer_id", "transaction_date", "gross_amount", "category"]
    a = log.select(F.lit("LOG").alias("source"), *cols, "loaded_at")
    b = feed.select(F.lit("FEED").alias("source"), *cols, F.col("received_at").alias("loaded_at"))
    return a.unionByName(b)


def with_purchase_month(df: DataFrame) -> DataFrame:
    """Add the partition column ``purchase_month`` (first day of the purchase month)."""
    return df.withColumn("purchase_month", F.trunc("transaction_date", "month"))


HISTORY_VALUES = ("full_name", "acquisition_channel", "state", "registration_date")


def customer_master_history(buyers: DataFrame) -> DataFrame:
    """The full history of customer record changes, with validity intervals.

    Rows are standardized as in the clean customer table and exact repeats
    dropped.  Per customer, versions are ordered by updated_at, and a version
    whose values all equal the previous version's (NULL equal to NULL) is merged
    into it.  Each remaining version is valid from its updated_at until the
    next one's; the last is current.  A customer has few versions, so the
    per-customer window is small.
    """
    return customer_history_table(buyers).drop("seen_at")


def customer_history_table(buyers: DataFrame) -> DataFrame:
    """``customer_master_history`` in the form that later rows can be merged into.

    ``seen_at`` lists the updated_at of every version merged into a row.
    """
    return _history_from_standardized(_standardized_versions(buyers))


def merge_customer_history(history: DataFrame, new_buyers: DataFrame) -> DataFrame:
    """Merge new customer-master rows into a ``customer_history_table``.

    Customers without new rows keep their history rows as they are.  For the
    others, all old versions and the new rows are combined and the intervals
    rebuilt.  That closes the previous current row when a real change arrives,
    and splits a row when a late version falls between two equal ones.
    """
    touched = new_buyers.select("customer_id").distinct()
    keep = history.join(touched, "customer_id", "left_anti")
    old_versions = history.join(touched, "customer_id", "left_semi").select(
        "customer_id", *HISTORY_VALUES, F.explode("seen_at").alias("updated_at")
    )
    return keep.unionByName(_history_from_standardized(old_versions.unionByName(_standardized_versions(new_buyers))))


def _standardized_versions(buyers: DataFrame) -> DataFrame:
    return standardize_customer_rows(buyers).select("customer_id", *HISTORY_VALUES, "updated_at")


def _history_from_standardized(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy("customer_id").orderBy("updated_at")
    same = F.lit(True)
    for c in HISTORY_VALUES:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    # a first version has none before it to repeat, even if all its values are NULL
    changes = (~same | (F.row_number().over(w) == 1)).cast("int")
    numbered = rows.dropDuplicates().withColumn("_change", changes).withColumn("_version", F.sum("_change").over(w))
    merged = numbered.groupBy("customer_id", "_version", *HISTORY_VALUES).agg(
        F.min("updated_at").alias("valid_from"), F.array_sort(F.collect_list("updated_at")).alias("seen_at")
    )
    nxt = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    return merged.select("customer_id", *HISTORY_VALUES, "valid_from", nxt.alias("valid_to"), nxt.isNull().alias("is_current"), "seen_at")


# Reference SQL (DuckDB over the raw tables) stating what the clean tables hold.
CLEAN_CUSTOMER_MASTER_SQL = with_clean("""
SELECT customer_id, full_name, acquisition_channel, state, registration_date, updated_at FROM C
""")

LOAD_PURCHASES_SQL = with_clean("""
SELECT transaction_id, customer_id, transaction_date, gross_amount, category, loaded_at FROM P
""")
