"""Small hand-written tables for the tests.

The users, transactions and messages here are made up for the tests; they
cover bucket edges, ties, rounding, orphans and dirty text.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cardlake.schemas import TRANSACTIONS_SCHEMA, USERS_SCHEMA

D = Decimal


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


GOLDEN_USERS = [
    ("U1", "ada", "ada@example.com", "Germany", 18, ts("2023-01-01 00:00:00")),
    ("U2", "bo", "bo@example.com", "USA", 90, ts("2023-01-01 00:00:00")),
    ("U3", "cy", "cy@example.com", "UK", 35, ts("2023-01-01 00:00:00")),
    ("U4", "di", "di@example.com", "France", 40, ts("2023-01-01 00:00:00")),
]

# 6 January 2024 is a Saturday.
GOLDEN_TRANSACTIONS = [
    ("T01", "U1", D("9.99"), "USD", "dining", "m", "completed", False, ts("2024-01-06 00:00:00")),
    ("T02", "U1", D("10.00"), "USD", "dining", "m", "failed", False, ts("2024-01-06 23:59:59.999999")),
    ("T03", "U1", D("49.99"), "EUR", "clothing", "m", "completed", False, ts("2024-01-07 12:00:00")),
    ("T04", "U1", D("50.00"), "EUR", "clothing", "m", "pending", False, ts("2024-01-08 00:00:00")),
    ("T05", "U2", D("199.99"), "USD", "travel", "m", "completed", False, ts("2024-01-08 09:00:00")),
    ("T06", "U2", D("200.00"), "USD", "travel", "m", "completed", False, ts("2024-01-08 09:00:00")),
    ("T07", "U2", D("999.99"), "USD", "travel", "m", "failed", True, ts("2024-01-08 09:30:00")),
    ("T08", "U2", D("1000.00"), "USD", "travel", "m", "completed", True, ts("2024-01-08 10:00:00")),
    ("T09", "U3", D("5000.00"), "GBP", "electronics", "m", "completed", True, ts("2024-01-08 11:00:00")),
    ("T10", "U1", D("0.00"), "USD", "dining", "m", "completed", False, ts("2024-01-08 12:00:00")),
    ("T11", "U1", D("-5.00"), "USD", "dining", "m", "completed", False, ts("2024-01-08 13:00:00")),
    ("T12", "U9", D("20.00"), "usd", " Dining ", "m", "REFUNDED", False, ts("2024-01-08 14:00:00")),
]


def golden_tables(spark):
    users = spark.createDataFrame(GOLDEN_USERS, USERS_SCHEMA)
    tx = spark.createDataFrame(GOLDEN_TRANSACTIONS, TRANSACTIONS_SCHEMA)
    return tx, users


def tx_frame(spark, rows):
    return spark.createDataFrame(rows, TRANSACTIONS_SCHEMA)


def users_frame(spark, rows):
    return spark.createDataFrame(rows, USERS_SCHEMA)
