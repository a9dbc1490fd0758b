"""Declared schemas of the raw inputs and of the clean tables the analyses use.

Reading with a declared schema (instead of inferring one) keeps the plan stable,
lets the Parquet reader skip schema merging, and makes a drifted file fail at
the scan instead of deep inside an analysis.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

# Raw customer master: one row per version of a customer record.
BUYERS = T.StructType([
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("full_name", T.StringType()),
    T.StructField("acquisition_channel", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("registration_date", T.DateType()),
    T.StructField("updated_at", T.TimestampNTZType(), False),
])

# Raw purchase log: every loaded version of every purchase.
PURCHASES = T.StructType([
    T.StructField("transaction_id", T.LongType(), False),
    T.StructField("customer_id", T.LongType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("gross_amount", MONEY),
    T.StructField("category", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType(), False),
])

# Raw lines of uploaded CSV files; every value is text as typed.
PURCHASE_FEED = T.StructType([
    T.StructField("source_file", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("transaction_date", T.StringType()),
    T.StructField("gross_amount", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType(), False),
])

# Outcome labels observed in the year after the purchase data ends.
CHURN_OUTCOMES = T.StructType([
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("cutoff_date", T.DateType(), False),
    T.StructField("churned_next_year", T.IntegerType(), False),
    T.StructField("next_year_spend", MONEY),
])

# Monthly marketing spend per acquisition channel.
CHANNEL_SPEND = T.StructType([
    T.StructField("channel", T.StringType(), False),
    T.StructField("month", T.DateType(), False),
    T.StructField("spend", MONEY),
])

# Costs of logged purchases, possibly posted more than once.
PURCHASE_COSTS = T.StructType([
    T.StructField("transaction_id", T.LongType(), False),
    T.StructField("product_cost", MONEY),
    T.StructField("fulfilment_cost", MONEY),
    T.StructField("posted_on", T.DateType(), False),
])

RAW_SCHEMAS = {
    "buyers": BUYERS,
    "purchases": PURCHASES,
    "purchase_feed": PURCHASE_FEED,
    "churn_outcomes": CHURN_OUTCOMES,
    "channel_spend": CHANNEL_SPEND,
    "purchase_costs": PURCHASE_COSTS,
}

# Clean customer table (one current record per customer).
CUSTOMERS = BUYERS

# Clean transaction table (one current version per purchase).
TRANSACTIONS = PURCHASES

PROFILE = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("n_rows", T.LongType(), False),
    T.StructField("n_tx", T.LongType(), False),
    T.StructField("n_amounts", T.LongType(), False),
    T.StructField("revenue", MONEY_SUM),
    T.StructField("first_purchase", T.DateType()),
    T.StructField("last_purchase", T.DateType()),
])


def ddl(schema: T.StructType) -> str:
    """Schema as a DDL string, for readers that take one."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
