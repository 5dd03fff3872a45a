"""Explicit schemas of the service's tables and of the topic message.

Reading with a fixed schema avoids inference passes over large inputs and keeps
types stable when a file happens to hold only NULLs in a column.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

TRANSACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("is_fraud", T.BooleanType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS_SCHEMA.fields]
USER_COLUMNS = [f.name for f in USERS_SCHEMA.fields]

# Records of the message topic as a consumer receives them.
EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Inserted transaction rows in commit order.
COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("insert_seq", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

# US dollars for one unit of a currency, from a day on.
RATES_SCHEMA = T.StructType(
    [
        T.StructField("currency", T.StringType()),
        T.StructField("rate_date", T.DateType()),
        T.StructField("rate_to_usd", T.DecimalType(18, 8)),
    ]
)

# Columns of the cleaned (silver) layer, in order.
SILVER_COLUMNS = [
    "user_id",
    "transaction_id",
    "amount",
    "currency",
    "category",
    "merchant",
    "status",
    "is_fraud",
    "created_at",
    "username",
    "country",
    "age",
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "amount_bucket",
    "processed_at",
]

_TX_FIELDS = {f.name: f for f in TRANSACTIONS_SCHEMA.fields}

SILVER_SCHEMA = T.StructType(
    [_TX_FIELDS[c] for c in ["user_id", *[c for c in TRANSACTION_COLUMNS if c != "user_id"]]]
    + [
        T.StructField("username", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("amount_bucket", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)

# Column checks of the database definition: maximum text lengths.
USER_TEXT_LIMITS = {"username": 50, "email": 100, "country": 50}
TRANSACTION_TEXT_LIMITS = {"currency": 3, "category": 50, "merchant": 100, "status": 20}

# Accepted values of the transaction status and of the amount bucket.
STATUS_VALUES = ["completed", "failed", "pending"]
