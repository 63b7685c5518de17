"""Declared schemas of the raw sources and the column contracts of each layer."""

from __future__ import annotations

from pyspark.sql import types as T

# The transaction event as delivered (batch file and stream lines). Amount is
# read as text so that quoted numbers, "n/a" and three-decimal values survive
# until the quality rules have looked at them.
LOCATION = T.StructType([
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("coordinates", T.StringType()),
])
METADATA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("retry_flag", T.BooleanType()),
])
TRANSACTION = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("transaction_date", T.StringType()),
    T.StructField("transaction_time", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("merchant_subcategory", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("location", LOCATION),
    T.StructField("metadata", METADATA),
])
TRANSACTION_FIELDS = [f.name for f in TRANSACTION.fields]

CUSTOMER_COLUMNS = [
    "customer_id", "dob", "risk_score", "gender", "province",
    "income_band", "segment", "kyc_status",
]
ACCOUNT_COLUMNS = [
    "account_id", "customer_ref", "account_type", "account_status", "open_date",
    "product_tier", "digital_channel", "credit_limit", "current_balance",
    "last_activity_date",
]

# One raw line of an arriving transaction file, with where and when it landed.
STREAM_LINE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

SILVER_TRANSACTION_COLUMNS = [
    "transaction_id", "account_id", "transaction_date", "transaction_time",
    "transaction_type", "merchant_category", "merchant_subcategory", "amount",
    "currency", "channel", "ingestion_timestamp", "dq_flag", "province", "city",
    "coordinates", "device_id", "session_id", "retry_flag", "transaction_timestamp",
]
DIM_ACCOUNT_COLUMNS = [
    "account_sk", "account_id", "customer_id", "account_type", "account_status",
    "open_date", "product_tier", "digital_channel", "credit_limit",
    "current_balance", "last_activity_date",
]
DIM_CUSTOMER_COLUMNS = [
    "customer_sk", "customer_id", "gender", "province", "income_band", "segment",
    "risk_score", "kyc_status", "age_band",
]
FACT_COLUMNS = [
    "transaction_sk", "transaction_id", "account_sk", "customer_sk",
    "transaction_date", "transaction_timestamp", "transaction_type",
    "merchant_category", "merchant_subcategory", "amount", "currency", "channel",
    "province", "dq_flag", "ingestion_timestamp",
]
BALANCE_COLUMNS = [
    "account_id", "current_balance", "last_transaction_timestamp", "updated_at",
]
RECENT_COLUMNS = [
    "transaction_id", "account_id", "transaction_date", "transaction_time",
    "transaction_type", "merchant_category", "merchant_subcategory", "amount",
    "currency", "channel", "ingestion_timestamp", "province",
    "transaction_timestamp", "updated_at",
]
