"""Cleaning, enrichment and the two row-level layers built from the raw tables.

* ``silver_transactions``: the cleaned layer. One row per transaction id, valid
  amounts only, user attributes, time features, amount bucket, normalised text.
* ``stg_transactions``: the staging relation the marts read. Positive amounts
  joined to users, calendar features and the bucket, raw text, no dedup.

Joins to ``users`` are plain equi-joins. Spark broadcasts the user side when its
estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise
sort-merges; adaptive execution splits the partitions of very active users.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions import (
    amount_bucket,
    hour_of_day,
    iso_weekend,
    lower_trimmed,
    sunday_one_weekday,
    sunday_zero_weekday,
    truncate_ntz,
    upper_trimmed,
)
from cardlake.functions.calendar import wall_clock
from cardlake.schemas import SILVER_COLUMNS, TRANSACTION_COLUMNS
from cardlake.session import shared_root

USER_ATTRIBUTES = ["username", "country", "age"]

STG_COLUMNS = [
    "transaction_id",
    "user_id",
    "username",
    "country",
    "age",
    "amount",
    "currency",
    "category",
    "merchant",
    "status",
    "is_fraud",
    "created_at",
    "transaction_date",
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "amount_bucket",
]

KNOWN_USER_COLUMNS = [
    "transaction_id",
    "user_id",
    "username",
    "country",
    "amount",
    "currency",
    "category",
    "merchant",
    "status",
    "is_fraud",
    "created_at",
]


_COPY_ORDER = ["created_at"] + [c for c in TRANSACTION_COLUMNS if c not in ("transaction_id", "created_at")]


def kept_copy() -> Column:
    """The row as a struct ordered so that ``max`` picks the copy to keep: the
    latest ``created_at``, further ties going to the largest other columns."""
    return F.struct(*[F.col(c) for c in _COPY_ORDER])


def dedup_transactions(tx: DataFrame) -> DataFrame:
    """One row per ``transaction_id``, always a whole copy of one source row.

    The choice among conflicting copies is fixed (see ``kept_copy``), so a
    rebuild gives the same rows. Taking the max of a struct keeps the row whole
    and aggregates partially on the map side, so exact copies collapse before
    the shuffle.
    """
    return (
        tx.groupBy("transaction_id")
        .agg(F.max(kept_copy()).alias("_row"))
        .select("transaction_id", *[F.col(f"_row.{c}").alias(c) for c in _COPY_ORDER])
        .select(*TRANSACTION_COLUMNS)
    )


# So many hashes of repeated ids are sent to every task, some 30 MB.
SENT_HASHES = 1_000_000


def dedup_stored_transactions(tx: DataFrame) -> DataFrame:
    """The rows of ``dedup_transactions`` for a stored table, which is read more than once.

    Ids that repeat are looked for first, by hash, and at once. Only their rows are then
    shuffled whole; the others stay where they are read. If very many ids repeat, all rows
    are shuffled.
    """
    shared_root(tx.sparkSession)
    hashed = tx.withColumn("_hash", F.xxhash64("transaction_id"))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash").checkpoint()
    if repeated.count() > SENT_HASHES:
        return dedup_transactions(tx)
    single = hashed.join(F.broadcast(repeated), "_hash", "left_anti").select(*TRANSACTION_COLUMNS)
    return single.unionByName(dedup_transactions(hashed.join(F.broadcast(repeated), "_hash", "left_semi")))


def positive_amounts(tx: DataFrame) -> DataFrame:
    """Keep rows whose amount is above 0; NULL amounts drop out too."""
    return tx.where(F.col("amount") > 0)


def enrich_with_users(tx: DataFrame, users: DataFrame, attributes: list[str] | None = None) -> DataFrame:
    """Left equi-join on exact ``user_id``; rows with no user keep NULL attributes."""
    attributes = attributes or USER_ATTRIBUTES
    right = users.select("user_id", *attributes)
    return tx.join(right, on="user_id", how="left").select(*tx.columns, *attributes)


def join_known_users(tx: DataFrame, users: DataFrame, attributes: list[str] | None = None) -> DataFrame:
    """Inner equi-join on exact ``user_id``; transactions of unknown users drop out."""
    attributes = attributes or ["username", "country"]
    right = users.select("user_id", *attributes)
    return tx.join(right, on="user_id", how="inner").select(*tx.columns, *attributes)


def transactions_with_known_users(tx: DataFrame, users: DataFrame) -> DataFrame:
    """Known-user transactions with the user's name and country, in feed column order."""
    return join_known_users(tx, users, ["username", "country"]).select(*KNOWN_USER_COLUMNS)


def orphan_transactions(tx: DataFrame, users: DataFrame) -> DataFrame:
    """Transactions whose ``user_id`` matches no user, unchanged."""
    return tx.join(users.select("user_id"), on="user_id", how="left_anti").select(*tx.columns)


def normalize_strings(tx: DataFrame) -> DataFrame:
    """Lower-case category and status, upper-case currency, each stripped of
    outer U+0020 spaces only. Idempotent."""
    return tx.withColumns(
        {
            "category": lower_trimmed("category"),
            "status": lower_trimmed("status"),
            "currency": upper_trimmed("currency"),
        }
    )


def silver_time_features(tx: DataFrame) -> DataFrame:
    """Hour 0-23, weekday Sunday 1 to Saturday 7, weekend flag."""
    return tx.withColumns(
        {
            "hour_of_day": hour_of_day("created_at"),
            "day_of_week": sunday_one_weekday("created_at"),
            "is_weekend": iso_weekend("created_at"),
        }
    )


def staging_time_features(tx: DataFrame) -> DataFrame:
    """Day at midnight, hour, weekday Sunday 0 to Saturday 6, weekend flag never NULL."""
    return tx.withColumns(
        {
            "transaction_date": truncate_ntz("day", "created_at"),
            "hour_of_day": hour_of_day("created_at"),
            "day_of_week": sunday_zero_weekday("created_at"),
            "is_weekend": F.coalesce(iso_weekend("created_at"), F.lit(False)),
        }
    )


def with_amount_bucket(tx: DataFrame) -> DataFrame:
    return tx.withColumn("amount_bucket", amount_bucket("amount"))


def stamp_processed_at(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Add ``processed_at``: the given time, or the query's current time."""
    value: Column = F.lit(at.isoformat(sep=" ")).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn("processed_at", value)


def silver_transactions(
    tx: DataFrame,
    users: DataFrame,
    processed_at: dt.datetime | None = None,
    dedup: Callable[[DataFrame], DataFrame] = dedup_transactions,
) -> DataFrame:
    """The cleaned layer: dedup, valid amounts, user attributes, features, bucket,
    processing time and normalised text, in that order.

    The layer is stored by category, where an empty category cannot be told
    apart from NULL; an empty normalised category is therefore NULL here too,
    so the layer in memory and the layer read back hold the same rows. For a stored
    ``tx``, ``dedup_stored_transactions`` gives the same rows with less shuffling.
    """
    return (
        tx.transform(dedup)
        .transform(positive_amounts)
        .transform(lambda d: enrich_with_users(d, users))
        .transform(silver_time_features)
        .transform(with_amount_bucket)
        .transform(lambda d: stamp_processed_at(d, processed_at))
        .transform(normalize_strings)
        .withColumn("category", F.nullif(F.col("category"), F.lit("")))
        .select(*SILVER_COLUMNS)
    )


STG_CORE_COLUMNS = [c for c in STG_COLUMNS if c not in USER_ATTRIBUTES]


def stg_core(tx: DataFrame) -> DataFrame:
    """Staging without the user attributes: positive amounts, calendar features
    and bucket, one row per staged row.

    ``user_id`` is the key of the users table, so the left join of staging
    neither adds nor drops rows; aggregates that need no user attribute read
    this relation and skip a join as large as the transactions table.
    """
    return (
        tx.transform(positive_amounts)
        .transform(staging_time_features)
        .transform(with_amount_bucket)
        .select(*STG_CORE_COLUMNS)
    )


def stg_transactions(tx: DataFrame, users: DataFrame) -> DataFrame:
    """Staging: positive amounts joined to users, calendar features and bucket.

    Raw text is kept and repeated rows stay; the marts read this relation. Features come
    after the join, so that a join that shuffles doesn't move them.
    """
    return (
        tx.transform(positive_amounts)
        .transform(lambda d: enrich_with_users(d, users))
        .transform(staging_time_features)
        .transform(with_amount_bucket)
        .select(*STG_COLUMNS)
    )


def lookback_filter(
    tx: DataFrame, as_of: dt.datetime, hours: int, inclusive: bool = False
) -> DataFrame:
    """Rows with ``created_at`` after ``as_of`` minus ``hours`` (or at it, when
    inclusive). There is no upper bound: rows dated after ``as_of`` stay."""
    start = wall_clock(as_of - dt.timedelta(hours=hours))
    cond = F.col("created_at") >= start if inclusive else F.col("created_at") > start
    return tx.where(cond)


# Defaults of the transactions table for columns an insert leaves out.
TRANSACTION_DEFAULTS = {"currency": "USD", "status": "completed", "is_fraud": False}


def apply_defaults(df: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Give rows that omit columns the table's defaults, in the table's shape.

    Only absent columns are filled; a present column keeps its values, NULLs
    included. An absent id becomes a fresh random UUID and an absent time
    ``as_of`` (the current time when not given).
    """
    present = set(df.columns)
    fills: dict[str, Column] = {}
    if "transaction_id" not in present:
        fills["transaction_id"] = F.expr("uuid()")
    if "created_at" not in present:
        fills["created_at"] = wall_clock(as_of) if as_of is not None else F.localtimestamp()
    for name, value in TRANSACTION_DEFAULTS.items():
        if name not in present:
            fills[name] = F.lit(value)
    types = {
        "transaction_id": "string",
        "user_id": "string",
        "amount": "decimal(12,2)",
        "currency": "string",
        "category": "string",
        "merchant": "string",
        "status": "string",
        "is_fraud": "boolean",
        "created_at": "timestamp_ntz",
    }
    for name in types:
        if name not in present and name not in fills:
            fills[name] = F.lit(None)
    out = df.withColumns(fills) if fills else df
    return out.select(*[F.col(c).cast(types[c]).alias(c) for c in TRANSACTION_COLUMNS])


# DuckDB statements stating what each relation holds, over the tables registered
# as views under their own names (pay_transactions, pay_users). The tests run them
# next to the Spark operators.

STAGING_SQL = """
SELECT t.transaction_id, t.user_id, u.username, u.country, u.age, t.amount, t.currency,
       t.category, t.merchant, t.status, t.is_fraud, t.created_at,
       CAST(date_trunc('day', t.created_at) AS TIMESTAMP) AS transaction_date,
       CAST(hour(t.created_at) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(t.created_at) AS INTEGER) AS day_of_week,
       coalesce(dayofweek(t.created_at) IN (0, 6), false) AS is_weekend,
       CASE WHEN t.amount < 10 THEN 'micro' WHEN t.amount < 50 THEN 'small'
            WHEN t.amount < 200 THEN 'medium' WHEN t.amount < 1000 THEN 'large'
            ELSE 'whale' END AS amount_bucket
FROM pay_transactions t LEFT JOIN pay_users u ON t.user_id = u.user_id
WHERE t.amount > 0
"""

ENRICH_WITH_USERS_SQL = """
SELECT t.*, u.username, u.country, u.age
FROM pay_transactions t LEFT JOIN pay_users u ON t.user_id = u.user_id
"""

KNOWN_USER_TRANSACTIONS_SQL = """
SELECT t.transaction_id, t.user_id, u.username, u.country, t.amount, t.currency, t.category,
       t.merchant, t.status, t.is_fraud, t.created_at
FROM pay_transactions t JOIN pay_users u ON t.user_id = u.user_id
"""

ORPHAN_TRANSACTIONS_SQL = """
SELECT t.* FROM pay_transactions t
WHERE NOT EXISTS (SELECT 1 FROM pay_users u WHERE u.user_id = t.user_id)
"""

NORMALIZED_TRANSACTIONS_SQL = """
SELECT transaction_id, user_id, amount, upper(trim(currency, ' ')) AS currency,
       lower(trim(category, ' ')) AS category, merchant, lower(trim(status, ' ')) AS status,
       is_fraud, created_at
FROM pay_transactions
"""

RECENT_TRANSACTIONS_SQL = """
SELECT * FROM pay_transactions
WHERE created_at > TIMESTAMP '2026-03-03 00:00:00' - INTERVAL 24 HOUR
"""

# The copy kept per id: latest created_at, then the largest other columns, NULL
# below any value (the order of ``kept_copy``).
DEDUP_TRANSACTIONS_SQL = """
SELECT transaction_id, user_id, amount, currency, category, merchant, status, is_fraud, created_at
FROM pay_transactions
QUALIFY row_number() OVER (
  PARTITION BY transaction_id
  ORDER BY created_at DESC NULLS LAST, user_id DESC NULLS LAST, amount DESC NULLS LAST,
           currency DESC NULLS LAST, category DESC NULLS LAST, merchant DESC NULLS LAST,
           status DESC NULLS LAST, is_fraud DESC NULLS LAST) = 1
"""

SILVER_TRANSACTIONS_SQL = (
    "WITH d AS (" + DEDUP_TRANSACTIONS_SQL + """)
SELECT d.user_id, d.transaction_id, d.amount, upper(trim(d.currency, ' ')) AS currency,
       nullif(lower(trim(d.category, ' ')), '') AS category, d.merchant,
       lower(trim(d.status, ' ')) AS status, d.is_fraud, d.created_at,
       u.username, u.country, u.age,
       CAST(hour(d.created_at) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(d.created_at) + 1 AS INTEGER) AS day_of_week,
       dayofweek(d.created_at) IN (0, 6) AS is_weekend,
       CASE WHEN d.amount < 10 THEN 'micro' WHEN d.amount < 50 THEN 'small'
            WHEN d.amount < 200 THEN 'medium' WHEN d.amount < 1000 THEN 'large'
            ELSE 'whale' END AS amount_bucket,
       TIMESTAMP '2026-03-03 00:00:00' AS processed_at
FROM d LEFT JOIN pay_users u ON d.user_id = u.user_id
WHERE d.amount > 0
""")

SILVER_CATEGORY_SCAN_SQL = "SELECT * FROM (" + SILVER_TRANSACTIONS_SQL + ") WHERE category = 'dining'"
