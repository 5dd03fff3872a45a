"""The marts built on the staging relation: a daily summary and per-user metrics.

All money statistics are rounded once from exact decimal values (see
``cardlake.functions.money``). Every aggregate here combines partially on the
map side, so a very active user or a busy day shrinks to one row per task
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.money import exact_mean, money_mean, money_sum, pct, stddev_rounded, stddev_rounded_sql


def daily_summary(stg: DataFrame) -> DataFrame:
    """Per day, category and currency (raw text, NULL its own group): volume,
    amount statistics, fraud and failure counts and exact distinct users.

    Users are counted apart: in one aggregate, every statistic would be shuffled once
    per user of a group."""
    keys = ["transaction_date", "category", "currency"]
    tx_count = F.count(F.lit(1))
    fraud = F.count_if(F.col("is_fraud"))
    users = (
        stg.select(*[F.col(k).alias(f"_{k}") for k in keys], "user_id")
        .distinct()
        .groupBy(*[f"_{k}" for k in keys])
        .agg(F.count("user_id").alias("unique_users"))
    )
    same_group = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return (
        stg.groupBy(*keys)
        .agg(
            tx_count.alias("tx_count"),
            money_sum("amount").alias("total_amount"),
            money_mean("amount").alias("avg_amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            stddev_rounded("amount").alias("stddev_amount"),
            fraud.alias("fraud_count"),
            pct(fraud, tx_count).alias("fraud_rate_pct"),
            F.count_if(F.col("status") == F.lit("failed")).alias("failed_count"),
        )
        .join(users, same_group)
        .drop(*[f"_{k}" for k in keys])
        .orderBy(F.desc("transaction_date"), F.desc("total_amount"))
    )


def high_value_threshold(stg: DataFrame, k: float = 2.0) -> Column:
    """Mean plus ``k`` sample standard deviations of all staged amounts, as a
    scalar subquery over the whole input (NULL for fewer than two rows)."""
    return stg.select(
        (exact_mean("amount").cast("double") + F.lit(k) * F.stddev_samp("amount")).alias("threshold")
    ).scalar()


def user_metrics(stg: DataFrame, users: DataFrame | None = None, k: float = 2.0) -> DataFrame:
    """Per user: counts, spend statistics, fraud count, first and last activity,
    favourite category, weekend share and the high-value flag. Orphans are kept
    with NULL attributes; users without staged rows are absent.

    With ``users`` given, ``stg`` needs no user attributes: rows are aggregated
    per ``user_id`` first and the attributes join one row per user afterwards,
    so the join never sees individual transactions.
    """
    n = F.count(F.lit(1))
    threshold = high_value_threshold(stg, k)
    mean = exact_mean("amount")
    attributes = (
        []
        if users is not None
        else [F.any_value(c).alias(c) for c in ("username", "country", "age")]
    )
    per_user = stg.groupBy("user_id").agg(
        *attributes,
        n.alias("total_transactions"),
        money_sum("amount").alias("total_spent"),
        F.round(mean, 2).cast("decimal(16,2)").alias("avg_transaction"),
        F.max("amount").alias("max_transaction"),
        stddev_rounded("amount").alias("stddev_amount"),
        F.count_if(F.col("is_fraud")).alias("fraud_count"),
        F.min("created_at").alias("first_transaction_at"),
        F.max("created_at").alias("last_transaction_at"),
        F.mode("category", deterministic=True).alias("top_category"),
        pct(F.count_if(F.col("is_weekend")), n).alias("weekend_tx_pct"),
        mean.cast("double").alias("_mean"),
    )
    if users is not None:
        per_user = per_user.join(users.select("user_id", "username", "country", "age"), "user_id", "left")
    return (
        per_user.withColumn("is_high_value_user", F.coalesce(F.col("_mean") > threshold, F.lit(False)))
        .select(*USER_METRICS_COLUMNS)
        .orderBy(F.desc("total_spent"))
    )


USER_METRICS_COLUMNS = [
    "user_id",
    "username",
    "country",
    "age",
    "total_transactions",
    "total_spent",
    "avg_transaction",
    "max_transaction",
    "stddev_amount",
    "fraud_count",
    "first_transaction_at",
    "last_transaction_at",
    "top_category",
    "weekend_tx_pct",
    "is_high_value_user",
]


def user_top_category(stg: DataFrame) -> DataFrame:
    """Each user's most frequent raw category; ties go to the smallest in
    code-point order, NULL categories are ignored unless all are NULL."""
    counts = stg.groupBy("user_id", "category").agg(F.count(F.lit(1)).alias("n"))
    # min over (is NULL, -count, category): non-NULL first, most frequent, smallest.
    best = F.min(
        F.struct(
            F.col("category").isNull().alias("is_null"),
            (-F.col("n")).alias("neg_n"),
            F.col("category").alias("category"),
        )
    )
    return counts.groupBy("user_id").agg(best.alias("b")).select(
        "user_id",
        F.col("b.category").alias("top_category"),
        F.when(F.col("b.category").isNotNull(), -F.col("b.neg_n")).alias("category_count"),
    )


def high_value_users(stg: DataFrame, k: float = 2.0) -> DataFrame:
    """Users whose unrounded mean is strictly above the overall mean plus ``k``
    sample standard deviations; false when that threshold is NULL."""
    threshold = high_value_threshold(stg, k)
    return (
        stg.groupBy("user_id")
        .agg(exact_mean("amount").cast("double").alias("avg_amount"))
        .withColumn("threshold", threshold)
        .withColumn("is_high_value_user", F.coalesce(F.col("avg_amount") > F.col("threshold"), F.lit(False)))
        .orderBy(F.desc("avg_amount"))
    )


# DuckDB statements stating each mart, over the tables registered as views under
# their own names. Means and percentages use integer cent arithmetic so that they
# round once from the exact value: with c the sum in cents and n the count, the
# mean to cents is sign(c) * ((2|c| + n) div 2n) / 100.

_STG = "WITH stg AS (" + """
SELECT t.transaction_id, t.user_id, u.username, u.country, u.age, t.amount, t.currency,
       t.category, t.merchant, t.status, t.is_fraud, t.created_at,
       CAST(date_trunc('day', t.created_at) AS TIMESTAMP) AS transaction_date,
       coalesce(dayofweek(t.created_at) IN (0, 6), false) AS is_weekend,
       CAST(t.amount * 100 AS BIGINT) AS cents
FROM pay_transactions t LEFT JOIN pay_users u ON t.user_id = u.user_id
WHERE t.amount > 0
""" + ")"

DAILY_SUMMARY_SQL = _STG + """
SELECT transaction_date, category, currency,
       CAST(count(*) AS BIGINT) AS tx_count,
       CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount,
       CAST(sign(sum(cents)) * ((2 * abs(sum(cents)) + count(*)) // (2 * count(*))) / 100.0
            AS DECIMAL(16,2)) AS avg_amount,
       min(amount) AS min_amount, max(amount) AS max_amount,
       """ + stddev_rounded_sql("amount") + """ AS stddev_amount,
       CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_count,
       CAST(((20000 * count(*) FILTER (WHERE is_fraud) + count(*)) // (2 * count(*))) / 100.0
            AS DECIMAL(7,2)) AS fraud_rate_pct,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed_count,
       CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users
FROM stg GROUP BY transaction_date, category, currency
ORDER BY transaction_date DESC, total_amount DESC
"""

USER_TOP_CATEGORY_SQL = _STG + """,
counts AS (SELECT user_id, category, count(*) AS n FROM stg GROUP BY user_id, category),
ranked AS (
  SELECT user_id, category, n,
         row_number() OVER (PARTITION BY user_id
                            ORDER BY (category IS NULL), n DESC, category) AS rk
  FROM counts)
SELECT user_id, category AS top_category,
       CAST(CASE WHEN category IS NOT NULL THEN n END AS BIGINT) AS category_count
FROM ranked WHERE rk = 1
"""

HIGH_VALUE_USERS_SQL = _STG + """,
th AS (SELECT sum(cents) / 100.0 / count(*) + 2 * stddev_samp(amount) AS threshold FROM stg)
SELECT user_id, sum(cents) / 100.0 / count(*) AS avg_amount, any_value(th.threshold) AS threshold,
       coalesce(sum(cents) / 100.0 / count(*) > any_value(th.threshold), false) AS is_high_value_user
FROM stg CROSS JOIN th GROUP BY user_id ORDER BY avg_amount DESC
"""

USER_METRICS_SQL = _STG + """,
th AS (SELECT sum(cents) / 100.0 / count(*) + 2 * stddev_samp(amount) AS threshold FROM stg),
counts AS (SELECT user_id, category, count(*) AS n FROM stg
           WHERE category IS NOT NULL GROUP BY user_id, category),
top AS (SELECT user_id, category FROM (
          SELECT user_id, category,
                 row_number() OVER (PARTITION BY user_id ORDER BY n DESC, category) AS rk
          FROM counts) WHERE rk = 1),
agg AS (
  SELECT user_id, any_value(username) AS username, any_value(country) AS country,
         any_value(age) AS age, count(*) AS n, sum(amount) AS total, sum(cents) AS c,
         max(amount) AS max_transaction, """ + stddev_rounded_sql("amount") + """ AS stddev_amount,
         count(*) FILTER (WHERE is_fraud) AS fraud_count, min(created_at) AS first_transaction_at,
         max(created_at) AS last_transaction_at, count(*) FILTER (WHERE is_weekend) AS weekend
  FROM stg GROUP BY user_id)
SELECT a.user_id, a.username, a.country, a.age,
       CAST(a.n AS BIGINT) AS total_transactions,
       CAST(a.total AS DECIMAL(22,2)) AS total_spent,
       CAST(sign(a.c) * ((2 * abs(a.c) + a.n) // (2 * a.n)) / 100.0 AS DECIMAL(16,2))
         AS avg_transaction,
       a.max_transaction, a.stddev_amount,
       CAST(a.fraud_count AS BIGINT) AS fraud_count,
       a.first_transaction_at, a.last_transaction_at,
       top.category AS top_category,
       CAST(((20000 * a.weekend + a.n) // (2 * a.n)) / 100.0 AS DECIMAL(7,2)) AS weekend_tx_pct,
       coalesce(a.c / 100.0 / a.n > th.threshold, false) AS is_high_value_user
FROM agg a LEFT JOIN top ON a.user_id IS NOT DISTINCT FROM top.user_id CROSS JOIN th
ORDER BY total_spent DESC
"""


def user_daily_spend(stg: DataFrame) -> DataFrame:
    """Per user and day over the staged rows: count, spend and fraud count.

    A compact rollup (one row per active user-day) from which weekly or
    month-to-date spend per user is a sum over days, without rescanning the
    transactions. Partial aggregation keeps a very active user cheap.
    """
    return stg.groupBy("user_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("tx_count"),
        money_sum("amount").alias("total_amount"),
        F.count_if(F.col("is_fraud")).alias("fraud_count"),
    )


USER_DAILY_SPEND_SQL = """
SELECT user_id, CAST(date_trunc('day', created_at) AS TIMESTAMP) AS transaction_date,
       CAST(count(*) AS BIGINT) AS tx_count, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount,
       CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_count
FROM pay_transactions WHERE amount > 0 GROUP BY 1, 2
"""
