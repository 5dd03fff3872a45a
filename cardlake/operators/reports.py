"""Operational reports over the raw transactions table and the cleaned layer.

The raw reports apply no dedup and no amount filter: failed, pending, repeated
and fraudulent rows count everywhere. Currencies are added together without
conversion, as the service does, but for ``currency_normalized_totals``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions import money_mean, money_sum, pct, round_half_up, truncate_ntz
from cardlake.functions.calendar import utc_instant
from cardlake.functions.money import exact_mean
from cardlake.operators.clean import (
    DEDUP_TRANSACTIONS_SQL,
    SILVER_TRANSACTIONS_SQL,
    join_known_users,
    kept_copy,
    lookback_filter,
    normalize_strings,
)
from cardlake.operators.ordered import with_global_ordinal


def total_transactions(tx: DataFrame) -> DataFrame:
    """One row: the number of rows, 0 for an empty table."""
    return tx.agg(F.count(F.lit(1)).alias("total_transactions"))


def category_totals(tx: DataFrame) -> DataFrame:
    """Per raw category: count, total and mean amount to cents; by count descending."""
    return (
        tx.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            money_sum("amount").alias("total_amount"),
            money_mean("amount").alias("avg_amount"),
        )
        .orderBy(F.desc("tx_count"), F.asc_nulls_first("category"))
    )


def fraud_stats(tx: DataFrame) -> DataFrame:
    """Per ``is_fraud`` value (NULL its own group): count, mean and largest amount."""
    return tx.groupBy("is_fraud").agg(
        F.count(F.lit(1)).alias("count"),
        money_mean("amount").alias("avg_amount"),
        F.max("amount").alias("max_amount"),
    )


def hourly_volume(tx: DataFrame, as_of: dt.datetime, hours: int = 24) -> DataFrame:
    """Per hour of the lookback (exclusive start, no upper bound): count and volume."""
    return (
        lookback_filter(tx, as_of, hours, inclusive=False)
        .groupBy(truncate_ntz("hour", "created_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("tx_count"), money_sum("amount").alias("volume"))
        .orderBy(F.desc("hour"))
    )


def hourly_category_summary(tx: DataFrame) -> DataFrame:
    """The hourly summary: per hour and raw category, count, total, the mean to
    6 places and the fraud count; newest hour first, busiest category first."""
    return (
        tx.groupBy(truncate_ntz("hour", "created_at").alias("hour"), "category")
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            money_sum("amount").alias("total_amount"),
            round_half_up(exact_mean("amount"), 6, 20).alias("avg_amount"),
            F.count_if(F.col("is_fraud")).alias("fraud_count"),
        )
        .orderBy(F.desc("hour"), F.desc("tx_count"), F.asc_nulls_first("category"))
    )


def category_bucket_profile(silver: DataFrame) -> DataFrame:
    """Profile of the cleaned layer per category and amount bucket."""
    return (
        silver.groupBy("category", "amount_bucket")
        .agg(
            F.count(F.lit(1)).alias("count"),
            money_mean("amount").alias("avg_amount"),
            F.count_if(F.col("is_fraud")).alias("fraud_count"),
        )
        .orderBy(F.asc_nulls_first("category"), F.asc_nulls_first("amount_bucket"))
    )


def known_among(candidates: DataFrame, users: DataFrame) -> tuple[int, int]:
    """(rows with a known user, all rows) among a candidate set, in one job. While
    the set is small by its row limit, Spark broadcasts it and the users table
    streams past; a set that grew is shuffled like any other table."""
    known = (
        candidates.select("user_id")
        .join(users.select("user_id"), "user_id", "inner")
        .select(F.lit(1).alias("_known"))
    )
    every = candidates.select(F.lit(0).alias("_known"))
    row = known.unionByName(every).agg(
        F.count_if(F.col("_known") == 1), F.count_if(F.col("_known") == 0)
    ).first()
    return int(row[0]), int(row[1])


LATEST_COLUMNS = [
    "transaction_id",
    "username",
    "amount",
    "currency",
    "category",
    "merchant",
    "is_fraud",
    "created_at",
]


def latest_transactions(tx: DataFrame, users: DataFrame, n: int = 10, overfetch: int = 4) -> DataFrame:
    """The ``n`` newest known-user transactions, ties broken by id.

    A distributed top-k takes the newest ``n * overfetch`` rows of the whole
    table (each task keeps only its own top rows, so nothing large moves);
    only those candidates are checked against the users table. Any known row
    outside the candidates sorts after all of them, so once the candidates hold
    ``n`` known rows the answer is exact; otherwise the fetch grows until it
    does or the table is exhausted.
    """
    order = [F.desc("created_at"), F.asc("transaction_id")]
    k = max(n * overfetch, n)
    while True:
        candidates = tx.orderBy(*order).limit(k)
        found, fetched = known_among(candidates, users)
        if found >= n or fetched < k:
            known = join_known_users(candidates, users, ["username"])
            return known.orderBy(*order).limit(n).select(*LATEST_COLUMNS)
        k *= 4


def top_spenders(tx: DataFrame, users: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` known users with the largest raw total.

    Transactions are summed per user first, so the join sees one row per user
    instead of every transaction; the user side is unique, so the result equals
    joining first.
    """
    per_user = tx.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("tx_count"), money_sum("amount").alias("total_spent")
    )
    return (
        per_user.join(users.select("user_id", "username", "country"), "user_id", "inner")
        .orderBy(F.desc_nulls_last("total_spent"), F.asc("user_id"))
        .limit(n)
        .select("username", "country", "tx_count", "total_spent")
    )


def currency_normalized_totals(tx: DataFrame, rates: DataFrame) -> DataFrame:
    """Per normalised category: rows, the total in US dollars and the rows with an
    amount but no rate. An amount takes the latest rate on or before its day.

    Rows are summed per category, currency and day first, so rates meet only these
    sums, and the exact total is rounded once.
    """
    daily = (
        normalize_strings(tx)
        .groupBy("category", "currency", F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count("amount").alias("amounts"), F.sum("amount").cast("decimal(21,2)").alias("amount"))
    )
    until = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    valid = rates.select(F.col("currency").alias("of"), "rate_date", until.alias("until"), F.col("rate_to_usd").cast("decimal(16,8)").alias("rate"))
    in_time = (F.col("day") >= F.col("rate_date")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    return (
        daily.join(valid, (F.col("currency") == F.col("of")) & in_time, "left")
        .groupBy("category")
        .agg(
            F.sum("rows").alias("tx_count"),
            F.round(F.sum(F.col("amount") * F.col("rate")), 2).cast("decimal(22,2)").alias("total_usd"),
            F.coalesce(F.sum(F.when(F.col("rate").isNull(), F.col("amounts"))), F.lit(0)).cast("bigint").alias("unconverted_count"),
        )
    )


# Rows before a transaction whose times tell when it should have come.
NEIGHBOURS = 11
# Rows whose neighbours one task looks at together.
COMMIT_BLOCK = 100_000


def late_transactions_report(commits: DataFrame) -> DataFrame:
    """Per day: rows, rows committed hours or days late, and the longest delay.

    A row's delay is the median time of the ``NEIGHBOURS`` rows committed just before
    it minus its own time, at least 0. Rows are numbered in commit order and split into
    blocks, each with the last rows of the block before, so no task sorts them all.
    """
    rows = with_global_ordinal(commits.select("insert_seq", "created_at"), [F.col("insert_seq")])
    block = F.floor(F.col("ordinal") / COMMIT_BLOCK)
    next_too = F.floor((F.col("ordinal") + NEIGHBOURS) / COMMIT_BLOCK)
    copies = rows.select("ordinal", "created_at", block.alias("home"), F.explode(F.array_distinct(F.array(block, next_too))).alias("block"))
    before = Window.partitionBy("block").orderBy("ordinal").rowsBetween(-NEIGHBOURS, -1)
    near = F.array_sort(F.collect_list(F.unix_micros(utc_instant("created_at"))).over(before))
    timed = copies.withColumn("near", near).where(F.col("block") == F.col("home"))
    median = F.get("near", F.floor((F.size("near") - 1) / 2).cast("int"))
    lag = F.greatest(F.coalesce(median - F.unix_micros(utc_instant("created_at")), F.lit(0)), F.lit(0))
    hour = 3_600_000_000
    return (
        timed.select(truncate_ntz("day", "created_at").alias("transaction_date"), lag.alias("lag"))
        .groupBy("transaction_date")
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.count_if((F.col("lag") >= hour) & (F.col("lag") < 24 * hour)).alias("late_hours_count"),
            F.count_if(F.col("lag") >= 24 * hour).alias("late_days_count"),
            F.floor(F.max("lag") / 1_000_000).cast("bigint").alias("max_lag_seconds"),
        )
    )


# DuckDB statements stating each report, over the tables registered as views under
# their own names. Means use integer cent arithmetic so that they round once.

TOTAL_TRANSACTIONS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_transactions FROM pay_transactions
"""

CATEGORY_TOTALS_SQL = """
WITH t AS (SELECT category, amount, CAST(amount * 100 AS BIGINT) AS cents FROM pay_transactions)
SELECT category, CAST(count(*) AS BIGINT) AS tx_count,
       CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount,
       CAST(sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents)) // (2 * count(cents))) / 100.0
            AS DECIMAL(16,2)) AS avg_amount
FROM t GROUP BY category ORDER BY tx_count DESC
"""

FRAUD_STATS_SQL = """
WITH t AS (SELECT is_fraud, amount, CAST(amount * 100 AS BIGINT) AS cents FROM pay_transactions)
SELECT is_fraud, CAST(count(*) AS BIGINT) AS count,
       CAST(sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents)) // (2 * count(cents))) / 100.0
            AS DECIMAL(16,2)) AS avg_amount,
       max(amount) AS max_amount
FROM t GROUP BY is_fraud
"""

HOURLY_VOLUME_SQL = """
SELECT CAST(date_trunc('hour', created_at) AS TIMESTAMP) AS hour,
       CAST(count(*) AS BIGINT) AS tx_count, CAST(sum(amount) AS DECIMAL(22,2)) AS volume
FROM pay_transactions
WHERE created_at > TIMESTAMP '2026-03-03 00:00:00' - INTERVAL 24 HOUR
GROUP BY 1 ORDER BY hour DESC
"""

HOURLY_CATEGORY_SUMMARY_SQL = """
WITH t AS (SELECT created_at, category, amount, is_fraud,
                  CAST(amount * 100 AS BIGINT) AS cents FROM pay_transactions)
SELECT CAST(date_trunc('hour', created_at) AS TIMESTAMP) AS hour, category,
       CAST(count(*) AS BIGINT) AS tx_count,
       CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount,
       CAST(CAST(sign(sum(cents)) * ((20000 * abs(sum(cents)) + count(cents)) // (2 * count(cents)))
                 AS DECIMAL(38,0)) / 1000000 AS DECIMAL(20,6)) AS avg_amount,
       CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_count
FROM t GROUP BY 1, 2 ORDER BY hour DESC, tx_count DESC
"""

LATEST_TRANSACTIONS_SQL = """
SELECT t.transaction_id, u.username, t.amount, t.currency, t.category, t.merchant, t.is_fraud,
       t.created_at
FROM pay_transactions t JOIN pay_users u ON t.user_id = u.user_id
ORDER BY t.created_at DESC, t.transaction_id ASC LIMIT 10
"""

TOP_SPENDERS_SQL = """
SELECT any_value(u.username) AS username, any_value(u.country) AS country,
       CAST(count(*) AS BIGINT) AS tx_count, CAST(sum(t.amount) AS DECIMAL(22,2)) AS total_spent
FROM pay_transactions t JOIN pay_users u ON t.user_id = u.user_id
GROUP BY t.user_id ORDER BY total_spent DESC NULLS LAST, t.user_id ASC LIMIT 5
"""



def silver_drop_report(tx: DataFrame) -> DataFrame:
    """Where every raw row goes in one cleaned-layer build.

    Four rows by reason: ``duplicate_id`` (rows beyond the first per id),
    ``null_amount``, ``non_positive_amount`` and ``kept``, which add up to the
    table's row count. The kept copy per id is the one the cleaned layer keeps
    (latest ``created_at``, then the other columns), and one shuffle on the id
    serves the whole report.
    """
    per_id = tx.groupBy("transaction_id").agg(
        F.max(kept_copy()).alias("_row"), F.count(F.lit(1)).alias("copies")
    )
    amount = F.col("_row.amount")
    totals = per_id.agg(
        F.sum(F.col("copies") - 1).alias("duplicate_id"),
        F.count_if(amount.isNull()).alias("null_amount"),
        F.count_if(amount <= 0).alias("non_positive_amount"),
        F.count_if(amount > 0).alias("kept"),
    )
    reasons = ["duplicate_id", "null_amount", "non_positive_amount", "kept"]
    return totals.select(
        *[F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias(r) for r in reasons]
    ).unpivot([], reasons, "reason", "row_count")


def merchant_fraud_rates(stg: DataFrame) -> DataFrame:
    """Per merchant (as stored) over the staged rows: volume, fraud count and
    fraud percentage, the most fraud-prone merchants first. A NULL merchant is
    its own group."""
    n = F.count(F.lit(1))
    fraud = F.count_if(F.col("is_fraud"))
    return (
        stg.groupBy("merchant")
        .agg(
            n.alias("tx_count"),
            money_sum("amount").alias("total_amount"),
            money_mean("amount").alias("avg_amount"),
            fraud.alias("fraud_count"),
            pct(fraud, n).alias("fraud_rate_pct"),
        )
        .orderBy(F.desc("fraud_rate_pct"), F.desc("tx_count"), F.asc_nulls_first("merchant"))
    )


MERCHANT_FRAUD_RATES_SQL = """
WITH s AS (SELECT merchant, amount, is_fraud, CAST(amount * 100 AS BIGINT) AS cents
           FROM pay_transactions WHERE amount > 0)
SELECT merchant, CAST(count(*) AS BIGINT) AS tx_count,
       CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount,
       CAST(sign(sum(cents)) * ((2 * abs(sum(cents)) + count(*)) // (2 * count(*))) / 100.0
            AS DECIMAL(16,2)) AS avg_amount,
       CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_count,
       CAST(((20000 * count(*) FILTER (WHERE is_fraud) + count(*)) // (2 * count(*))) / 100.0
            AS DECIMAL(7,2)) AS fraud_rate_pct
FROM s GROUP BY merchant
"""



# The cleaned layer's profile and drop report, stated over the cleaned rows.

CATEGORY_BUCKET_PROFILE_SQL = (
    "WITH s AS (" + SILVER_TRANSACTIONS_SQL + """)
SELECT category, amount_bucket, CAST(count(*) AS BIGINT) AS count,
       CAST(sign(sum(CAST(amount * 100 AS BIGINT))) * ((2 * abs(sum(CAST(amount * 100 AS BIGINT))) + count(*))
            // (2 * count(*))) / 100.0 AS DECIMAL(16,2)) AS avg_amount,
       CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_count
FROM s GROUP BY category, amount_bucket
""")

LAYER_ROW_COUNTS_SQL = (
    "SELECT 'bronze_users' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM pay_users "
    "UNION ALL SELECT 'bronze_transactions', CAST(count(*) AS BIGINT) FROM pay_transactions "
    "UNION ALL SELECT 'silver', CAST(count(*) AS BIGINT) FROM (" + SILVER_TRANSACTIONS_SQL + ")"
)

SILVER_DROP_REPORT_SQL = (
    "WITH d AS (" + DEDUP_TRANSACTIONS_SQL + """)
SELECT 'duplicate_id' AS reason,
       CAST((SELECT count(*) FROM pay_transactions) - (SELECT count(*) FROM d) AS BIGINT) AS row_count
UNION ALL SELECT 'null_amount', CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) FROM d
UNION ALL SELECT 'non_positive_amount', CAST(count(*) FILTER (WHERE amount <= 0) AS BIGINT) FROM d
UNION ALL SELECT 'kept', CAST(count(*) FILTER (WHERE amount > 0) AS BIGINT) FROM d
""")

CURRENCY_NORMALIZED_TOTALS_SQL = """
WITH t AS (
  SELECT lower(trim(category, ' ')) AS category, upper(trim(currency, ' ')) AS currency, amount,
         CAST(created_at AS DATE) AS day
  FROM pay_transactions)
SELECT t.category, count(*) AS tx_count,
       CAST(round(sum(t.amount * r.rate_to_usd), 2) AS DECIMAL(22,2)) AS total_usd,
       count(*) FILTER (WHERE t.amount IS NOT NULL AND r.rate_to_usd IS NULL) AS unconverted_count
FROM t ASOF LEFT JOIN pay_rates r ON t.currency = r.currency AND t.day >= r.rate_date
GROUP BY t.category
"""

LATE_TRANSACTIONS_REPORT_SQL = """
WITH n AS (
  SELECT created_at, list_sort(list(epoch_us(created_at)) OVER
           (ORDER BY insert_seq ROWS BETWEEN 11 PRECEDING AND 1 PRECEDING)) AS near
  FROM pay_commits),
l AS (SELECT created_at, greatest(coalesce(near[(len(near) + 1) // 2] - epoch_us(created_at), 0), 0) AS lag FROM n)
SELECT CAST(date_trunc('day', created_at) AS TIMESTAMP) AS transaction_date, count(*) AS tx_count,
       count(*) FILTER (WHERE lag >= 3600000000 AND lag < 86400000000) AS late_hours_count,
       count(*) FILTER (WHERE lag >= 86400000000) AS late_days_count,
       CAST(max(lag) // 1000000 AS BIGINT) AS max_lag_seconds
FROM l GROUP BY 1
"""
