"""Data-quality checks.

Every check returns rows of ``(check_name, observed, threshold, passed)``, so
checks of any kind stack with ``unionByName`` into one report. Checks never
raise; ``assert_passed`` turns a report into an exception when a caller wants
the run to fail.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions import AMOUNT_BUCKET_LABELS, pct
from cardlake.operators.clean import STAGING_SQL, lookback_filter
from cardlake.operators.marts import DAILY_SUMMARY_SQL, USER_METRICS_SQL
from cardlake.schemas import (
    STATUS_VALUES,
    TRANSACTION_COLUMNS,
    TRANSACTION_TEXT_LIMITS,
    USER_COLUMNS,
    USER_TEXT_LIMITS,
)
from cardlake.session import shared_root

REPORT_COLUMNS = ["check_name", "observed", "threshold", "passed"]


class QualityCheckFailed(RuntimeError):
    """Raised by ``assert_passed`` with every failing check in the message."""


def check_row(agg_df: DataFrame, name: str, observed: Column, threshold: float, passed: Column) -> DataFrame:
    """Turn a one-row aggregate into a report row."""
    return agg_df.select(
        F.lit(name).alias("check_name"),
        observed.cast("double").alias("observed"),
        F.lit(float(threshold)).alias("threshold"),
        passed.alias("passed"),
    )


def check_unique(df: DataFrame, column: str, name: str) -> DataFrame:
    """Number of distinct non-NULL values held by more than one row."""
    dup_values = (
        df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    )
    observed = F.count(F.lit(1))
    return check_row(dup_values.agg(observed.alias("o")), name, F.col("o"), 0, F.col("o") == 0)


def check_not_null(df: DataFrame, columns: Sequence[str], relation: str) -> DataFrame:
    """NULL rows per column, all columns in one pass over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.unpivot([], list(columns), "column", "o")
    return stacked.select(
        F.concat(F.lit(f"not_null_{relation}_"), F.col("column")).alias("check_name"),
        F.col("o").cast("double").alias("observed"),
        F.lit(0.0).alias("threshold"),
        (F.col("o") == 0).alias("passed"),
    )


def check_accepted_values(df: DataFrame, column: str, values: Iterable[str], name: str) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact comparison)."""
    outside = F.when(~F.col(column).isin(list(values)), F.col(column))
    agg = df.agg(F.count_distinct(outside).alias("o"))
    return check_row(agg, name, F.col("o"), 0, F.col("o") == 0)


def check_columns(
    df: DataFrame,
    relation: str,
    not_null: Sequence[str] = (),
    accepted: dict[str, Sequence[str]] | None = None,
) -> DataFrame:
    """All not-null and accepted-values tests of one relation in a single
    aggregate pass (one scan however many columns are tested)."""
    named: list[tuple[str, Column]] = [
        (f"not_null_{relation}_{c}", F.count_if(F.col(c).isNull())) for c in not_null
    ]
    for c, values in (accepted or {}).items():
        outside = F.when(~F.col(c).isin(list(values)), F.col(c))
        named.append((f"accepted_values_{relation}_{c}", F.count_distinct(outside)))
    counts = df.agg(*[expr.cast("bigint").alias(name) for name, expr in named])
    stacked = counts.unpivot([], [name for name, _ in named], "check_name", "o")
    return stacked.select(
        "check_name",
        F.col("o").cast("double").alias("observed"),
        F.lit(0.0).alias("threshold"),
        (F.col("o") == 0).alias("passed"),
    )


def check_positive_amounts(tx: DataFrame) -> DataFrame:
    """Rows whose amount is 0 or less; NULL amounts are not counted."""
    agg = tx.agg(F.count_if(F.col("amount") <= 0).alias("o"))
    return check_row(agg, "positive_amounts", F.col("o"), 0, F.col("o") == 0)


def check_orphans(tx: DataFrame, users: DataFrame) -> DataFrame:
    """Transaction rows whose user does not exist.

    Rows are counted per ``user_id`` first (partially, before any shuffle), so
    the anti-join compares one row per distinct user instead of every row.
    """
    per_user = tx.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    orphans = per_user.join(users.select("user_id"), "user_id", "left_anti")
    agg = orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("o"))
    return check_row(agg, "orphans", F.col("o"), 0, F.col("o") == 0)


def check_fraud_rate(tx: DataFrame, max_pct: float = 10.0) -> DataFrame:
    """All-time fraud percentage rounded to 2 places; 0 for an empty table."""
    rate = F.coalesce(pct(F.count_if(F.col("is_fraud")), F.count(F.lit(1))), F.lit(0))
    agg = tx.agg(rate.alias("o"))
    return check_row(agg, "fraud_rate", F.col("o"), max_pct, F.col("o") <= F.lit(max_pct))


def check_freshness(tx: DataFrame, as_of: dt.datetime, hours: int = 25) -> DataFrame:
    """Rows at or after ``as_of`` minus ``hours``; fails when there are none."""
    agg = lookback_filter(tx.select("created_at"), as_of, hours, inclusive=True).agg(
        F.count(F.lit(1)).alias("o")
    )
    return check_row(agg, "data_available", F.col("o"), 1, F.col("o") >= 1)


def quality_gate(tx: DataFrame, users: DataFrame, max_fraud_pct: float = 10.0) -> DataFrame:
    """The three post-load rules, all evaluated and reported together. The two
    row-level rules share one pass over the transactions."""
    rate = F.coalesce(pct(F.count_if(F.col("is_fraud")), F.count(F.lit(1))), F.lit(0))
    one = tx.agg(F.count_if(F.col("amount") <= 0).alias("p"), rate.alias("f"))
    row_rules = one.select(
        F.explode(
            F.array(
                F.struct(
                    F.lit("positive_amounts").alias("check_name"),
                    F.col("p").cast("double").alias("observed"),
                    F.lit(0.0).alias("threshold"),
                    (F.col("p") == 0).alias("passed"),
                ),
                F.struct(
                    F.lit("fraud_rate").alias("check_name"),
                    F.col("f").cast("double").alias("observed"),
                    F.lit(float(max_fraud_pct)).alias("threshold"),
                    (F.col("f") <= F.lit(max_fraud_pct)).alias("passed"),
                ),
            )
        ).alias("r")
    ).select("r.*")
    return row_rules.unionByName(check_orphans(tx, users))


def duplicate_value_check(tx: DataFrame, users: DataFrame) -> DataFrame:
    """Uniqueness of transaction id, user id and email on the raw tables."""
    return (
        check_unique(tx, "transaction_id", "unique_transactions_transaction_id")
        .unionByName(check_unique(users, "user_id", "unique_users_user_id"))
        .unionByName(check_unique(users, "email", "unique_users_email"))
    )


def not_null_check(tx: DataFrame, users: DataFrame) -> DataFrame:
    """NULL counts for every column of the two raw tables."""
    return check_not_null(tx, TRANSACTION_COLUMNS, "transactions").unionByName(
        check_not_null(users, USER_COLUMNS, "users")
    )


def accepted_values_check(tx: DataFrame, stg: DataFrame) -> DataFrame:
    """Status and staged amount bucket hold only their listed values."""
    return check_accepted_values(
        tx, "status", STATUS_VALUES, "accepted_values_transactions_status"
    ).unionByName(
        check_accepted_values(
            stg, "amount_bucket", AMOUNT_BUCKET_LABELS, "accepted_values_stg_transactions_amount_bucket"
        )
    )


def column_test_suite(
    tx: DataFrame, users: DataFrame, stg: DataFrame, daily: DataFrame, user_mart: DataFrame
) -> DataFrame:
    """The twenty column tests over sources, staging and marts."""
    parts = [
        check_unique(tx, "transaction_id", "unique_transactions_transaction_id"),
        check_columns(tx, "transactions", ["transaction_id", "amount"], {"status": STATUS_VALUES}),
        check_unique(users, "user_id", "unique_users_user_id"),
        check_unique(users, "email", "unique_users_email"),
        check_columns(users, "users", ["user_id", "email"]),
        check_unique(stg, "transaction_id", "unique_stg_transactions_transaction_id"),
        check_columns(
            stg,
            "stg_transactions",
            ["transaction_id", "amount", "amount_bucket"],
            {"amount_bucket": AMOUNT_BUCKET_LABELS},
        ),
        check_columns(daily, "daily_summary", ["transaction_date", "tx_count", "fraud_rate_pct"]),
        check_unique(user_mart, "user_id", "unique_user_metrics_user_id"),
        check_columns(user_mart, "user_metrics", ["user_id", "total_transactions", "is_high_value_user"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def failures(report: DataFrame) -> list[str]:
    """Names of failing checks; the report is small (one row per check)."""
    return [r["check_name"] for r in report.where(~F.col("passed")).select("check_name").collect()]


def assert_passed(report: DataFrame) -> None:
    """Raise ``QualityCheckFailed`` naming every failing check."""
    failed = failures(report)
    if failed:
        raise QualityCheckFailed("failed checks: " + ", ".join(sorted(failed)))


def _duplicate_flag(df: DataFrame, column: str, flag: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` held by more than one row."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where("_n > 1")
        .select(F.col(column).alias(f"_{flag}_key"), F.lit(True).alias(flag))
    )


def _violations(rules: list[tuple[str, Column]]) -> Column:
    tagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return F.array_sort(F.array_distinct(F.array_compact(tagged)))


def _tag_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``_dup_<col>`` flag per column via a join to its repeated values.

    The repeated-value side is aggregated, so it holds one row per repeated
    value; NULL keys never match, so no task receives a NULL hot spot.
    """
    out = df
    for c in columns:
        flags = _duplicate_flag(df, c, f"_dup_{c}")
        out = out.join(flags, out[c] == flags[f"__dup_{c}_key"], "left").drop(f"__dup_{c}_key")
    return out


def validate_users_constraints(users: DataFrame) -> DataFrame:
    """Tag each user row with the sorted names of the table rules it breaks."""
    tagged = _tag_duplicates(users, ["user_id", "username", "email"])
    rules: list[tuple[str, Column]] = [
        ("user_id_null", F.col("user_id").isNull()),
        ("user_id_duplicate", F.col("_dup_user_id").isNotNull()),
        ("username_null", F.col("username").isNull()),
        ("username_too_long", F.char_length("username") > USER_TEXT_LIMITS["username"]),
        ("username_duplicate", F.col("_dup_username").isNotNull()),
        ("email_null", F.col("email").isNull()),
        ("email_too_long", F.char_length("email") > USER_TEXT_LIMITS["email"]),
        ("email_duplicate", F.col("_dup_email").isNotNull()),
        ("country_null", F.col("country").isNull()),
        ("country_too_long", F.char_length("country") > USER_TEXT_LIMITS["country"]),
        ("age_null", F.col("age").isNull()),
        ("age_out_of_range", ~F.col("age").between(18, 90)),
        ("created_at_null", F.col("created_at").isNull()),
    ]
    return tagged.select(*USER_COLUMNS, _violations(rules).alias("violations"))


def validate_transactions_constraints(tx: DataFrame, users: DataFrame) -> DataFrame:
    """Tag each transaction row with the sorted names of the table rules it breaks."""
    tagged = _tag_duplicates(tx, ["transaction_id"])
    # Unknown ids are found among distinct ids first; the rows then join that
    # (usually small) set. Both sides are checkpointed, as adaptive execution splits
    # a very active user's join partition only if it comes straight from a shuffle.
    shared_root(tx.sparkSession)
    tagged = tagged.checkpoint()
    unknown = (
        tx.select("user_id")
        .where(F.col("user_id").isNotNull())
        .distinct()
        .join(users.select("user_id"), "user_id", "left_anti")
        .select(F.col("user_id").alias("_unknown_user_id"))
        .checkpoint()
    )
    tagged = tagged.join(unknown, tagged["user_id"] == unknown["_unknown_user_id"], "left")
    rules: list[tuple[str, Column]] = [
        ("transaction_id_null", F.col("transaction_id").isNull()),
        ("transaction_id_duplicate", F.col("_dup_transaction_id").isNotNull()),
        ("user_id_null", F.col("user_id").isNull()),
        ("user_id_unknown", F.col("_unknown_user_id").isNotNull()),
        ("amount_null", F.col("amount").isNull()),
    ]
    for c in ["currency", "category", "merchant", "status"]:
        rules.append((f"{c}_null", F.col(c).isNull()))
        rules.append((f"{c}_too_long", F.char_length(c) > TRANSACTION_TEXT_LIMITS[c]))
    rules += [
        ("is_fraud_null", F.col("is_fraud").isNull()),
        ("created_at_null", F.col("created_at").isNull()),
    ]
    return tagged.select(*TRANSACTION_COLUMNS, _violations(rules).alias("violations"))


# DuckDB statements stating each check report, over the tables registered as views
# under their own names.

_STG_BUCKETS = """
SELECT t.transaction_id, t.amount,
       CASE WHEN t.amount < 10 THEN 'micro' WHEN t.amount < 50 THEN 'small'
            WHEN t.amount < 200 THEN 'medium' WHEN t.amount < 1000 THEN 'large'
            ELSE 'whale' END AS amount_bucket
FROM pay_transactions t LEFT JOIN pay_users u ON t.user_id = u.user_id
WHERE t.amount > 0
"""


def _sql_check(name: str, observed: str, threshold: float, passed: str, source: str) -> str:
    return (
        f"SELECT '{name}' AS check_name, CAST(({observed}) AS DOUBLE) AS observed, "
        f"CAST({threshold} AS DOUBLE) AS threshold, ({passed}) AS passed FROM ({source})"
    )


def _sql_unique(name: str, table: str, column: str) -> str:
    src = (
        f"SELECT count(*) AS o FROM (SELECT {column} FROM {table} WHERE {column} IS NOT NULL "
        f"GROUP BY {column} HAVING count(*) > 1)"
    )
    return _sql_check(name, "o", 0, "o = 0", src)


def _sql_not_null(relation: str, table: str, column: str) -> str:
    src = f"SELECT count(*) FILTER (WHERE {column} IS NULL) AS o FROM {table}"
    return _sql_check(f"not_null_{relation}_{column}", "o", 0, "o = 0", src)


def _sql_accepted(name: str, table: str, column: str, values: Sequence[str]) -> str:
    listed = ", ".join(f"'{v}'" for v in values)
    src = f"SELECT count(DISTINCT {column}) FILTER (WHERE {column} NOT IN ({listed})) AS o FROM {table}"
    return _sql_check(name, "o", 0, "o = 0", src)


POSITIVE_AMOUNT_CHECK_SQL = _sql_check(
    "positive_amounts", "o", 0, "o = 0", "SELECT count(*) FILTER (WHERE amount <= 0) AS o FROM pay_transactions"
)

ORPHAN_CHECK_SQL = _sql_check(
    "orphans",
    "o",
    0,
    "o = 0",
    "SELECT count(*) AS o FROM pay_transactions t "
    "WHERE NOT EXISTS (SELECT 1 FROM pay_users u WHERE u.user_id = t.user_id)",
)

FRAUD_RATE_CHECK_SQL = _sql_check(
    "fraud_rate",
    "o",
    10.0,
    "o <= 10",
    "SELECT coalesce(((20000 * count(*) FILTER (WHERE is_fraud) + count(*)) // nullif(2 * count(*), 0)) / 100.0, 0) "
    "AS o FROM pay_transactions",
)

FRESHNESS_CHECK_SQL = _sql_check(
    "data_available",
    "o",
    1,
    "o >= 1",
    "SELECT count(*) AS o FROM pay_transactions "
    "WHERE created_at >= TIMESTAMP '2026-03-03 00:00:00' - INTERVAL 25 HOUR",
)

QUALITY_GATE_SQL = " UNION ALL ".join([POSITIVE_AMOUNT_CHECK_SQL, ORPHAN_CHECK_SQL, FRAUD_RATE_CHECK_SQL])

DUPLICATE_VALUE_CHECK_SQL = " UNION ALL ".join(
    [
        _sql_unique("unique_transactions_transaction_id", "pay_transactions", "transaction_id"),
        _sql_unique("unique_users_user_id", "pay_users", "user_id"),
        _sql_unique("unique_users_email", "pay_users", "email"),
    ]
)

NOT_NULL_CHECK_SQL = " UNION ALL ".join(
    [_sql_not_null("transactions", "pay_transactions", c) for c in TRANSACTION_COLUMNS]
    + [_sql_not_null("users", "pay_users", c) for c in USER_COLUMNS]
)

ACCEPTED_VALUES_CHECK_SQL = " UNION ALL ".join(
    [
        _sql_accepted("accepted_values_transactions_status", "pay_transactions", "status", STATUS_VALUES),
        _sql_accepted(
            "accepted_values_stg_transactions_amount_bucket",
            f"({_STG_BUCKETS})",
            "amount_bucket",
            AMOUNT_BUCKET_LABELS,
        ),
    ]
)


def _sql_dup(table: str, column: str, alias: str) -> str:
    return (
        f"{alias} AS (SELECT {column} AS k FROM {table} WHERE {column} IS NOT NULL "
        f"GROUP BY {column} HAVING count(*) > 1)"
    )


def _sql_tags(rules: list[tuple[str, str]]) -> str:
    cases = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in rules)
    return f"list_sort(list_filter([{cases}], lambda x: x IS NOT NULL))"


VALIDATE_USERS_CONSTRAINTS_SQL = (
    "WITH "
    + ", ".join(
        [
            _sql_dup("pay_users", "user_id", "du"),
            _sql_dup("pay_users", "username", "dn"),
            _sql_dup("pay_users", "email", "de"),
        ]
    )
    + " SELECT u.user_id, u.username, u.email, u.country, u.age, u.created_at, "
    + _sql_tags(
        [
            ("user_id_null", "u.user_id IS NULL"),
            ("user_id_duplicate", "du.k IS NOT NULL"),
            ("username_null", "u.username IS NULL"),
            ("username_too_long", "length(u.username) > 50"),
            ("username_duplicate", "dn.k IS NOT NULL"),
            ("email_null", "u.email IS NULL"),
            ("email_too_long", "length(u.email) > 100"),
            ("email_duplicate", "de.k IS NOT NULL"),
            ("country_null", "u.country IS NULL"),
            ("country_too_long", "length(u.country) > 50"),
            ("age_null", "u.age IS NULL"),
            ("age_out_of_range", "NOT (u.age BETWEEN 18 AND 90)"),
            ("created_at_null", "u.created_at IS NULL"),
        ]
    )
    + " AS violations FROM pay_users u LEFT JOIN du ON u.user_id = du.k"
    " LEFT JOIN dn ON u.username = dn.k LEFT JOIN de ON u.email = de.k"
)

VALIDATE_TRANSACTIONS_CONSTRAINTS_SQL = (
    "WITH "
    + _sql_dup("pay_transactions", "transaction_id", "dt")
    + ", ku AS (SELECT DISTINCT user_id AS k FROM pay_users WHERE user_id IS NOT NULL)"
    + " SELECT t.*, "
    + _sql_tags(
        [
            ("transaction_id_null", "t.transaction_id IS NULL"),
            ("transaction_id_duplicate", "dt.k IS NOT NULL"),
            ("user_id_null", "t.user_id IS NULL"),
            ("user_id_unknown", "t.user_id IS NOT NULL AND ku.k IS NULL"),
            ("amount_null", "t.amount IS NULL"),
            ("currency_null", "t.currency IS NULL"),
            ("currency_too_long", "length(t.currency) > 3"),
            ("category_null", "t.category IS NULL"),
            ("category_too_long", "length(t.category) > 50"),
            ("merchant_null", "t.merchant IS NULL"),
            ("merchant_too_long", "length(t.merchant) > 100"),
            ("status_null", "t.status IS NULL"),
            ("status_too_long", "length(t.status) > 20"),
            ("is_fraud_null", "t.is_fraud IS NULL"),
            ("created_at_null", "t.created_at IS NULL"),
        ]
    )
    + " AS violations FROM pay_transactions t LEFT JOIN dt ON t.transaction_id = dt.k"
    " LEFT JOIN ku ON t.user_id = ku.k"
)


def _sql_suite() -> str:
    stg, daily, users_mart = f"({STAGING_SQL})", f"({DAILY_SUMMARY_SQL})", f"({USER_METRICS_SQL})"
    parts = [
        _sql_unique("unique_transactions_transaction_id", "pay_transactions", "transaction_id"),
        _sql_not_null("transactions", "pay_transactions", "transaction_id"),
        _sql_not_null("transactions", "pay_transactions", "amount"),
        _sql_accepted("accepted_values_transactions_status", "pay_transactions", "status", STATUS_VALUES),
        _sql_unique("unique_users_user_id", "pay_users", "user_id"),
        _sql_unique("unique_users_email", "pay_users", "email"),
        _sql_not_null("users", "pay_users", "user_id"),
        _sql_not_null("users", "pay_users", "email"),
        _sql_unique("unique_stg_transactions_transaction_id", stg, "transaction_id"),
        _sql_not_null("stg_transactions", stg, "transaction_id"),
        _sql_not_null("stg_transactions", stg, "amount"),
        _sql_not_null("stg_transactions", stg, "amount_bucket"),
        _sql_accepted("accepted_values_stg_transactions_amount_bucket", stg, "amount_bucket", AMOUNT_BUCKET_LABELS),
        _sql_not_null("daily_summary", daily, "transaction_date"),
        _sql_not_null("daily_summary", daily, "tx_count"),
        _sql_not_null("daily_summary", daily, "fraud_rate_pct"),
        _sql_unique("unique_user_metrics_user_id", users_mart, "user_id"),
        _sql_not_null("user_metrics", users_mart, "user_id"),
        _sql_not_null("user_metrics", users_mart, "total_transactions"),
        _sql_not_null("user_metrics", users_mart, "is_high_value_user"),
    ]
    return " UNION ALL ".join(parts)


COLUMN_TEST_SUITE_SQL = _sql_suite()
