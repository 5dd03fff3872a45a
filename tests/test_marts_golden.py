"""Marts and reports on hand-written rows with known answers."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from cardlake.operators import clean, marts, quality, reports
from tests.fixtures import golden_tables, ts, tx_frame


def _by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_amount_buckets_at_edges(spark):
    tx, users = golden_tables(spark)
    stg = clean.stg_transactions(tx, users)
    got = {r["transaction_id"]: r["amount_bucket"] for r in stg.collect()}
    assert got == {
        "T01": "micro", "T02": "small", "T03": "small", "T04": "medium", "T05": "medium",
        "T06": "large", "T07": "large", "T08": "whale", "T09": "whale", "T12": "small",
    }


def test_staging_calendar_features(spark):
    tx, users = golden_tables(spark)
    rows = _by(clean.stg_transactions(tx, users).collect(), "transaction_id")
    assert rows[("T01",)]["day_of_week"] == 6 and rows[("T01",)]["is_weekend"] is True
    assert rows[("T03",)]["day_of_week"] == 0 and rows[("T03",)]["is_weekend"] is True
    assert rows[("T04",)]["day_of_week"] == 1 and rows[("T04",)]["is_weekend"] is False
    assert rows[("T02",)]["transaction_date"] == ts("2024-01-06 00:00:00")
    assert rows[("T02",)]["hour_of_day"] == 23
    assert rows[("T12",)]["username"] is None and rows[("T12",)]["category"] == " Dining "


def test_daily_summary_golden(spark):
    tx, users = golden_tables(spark)
    rows = _by(marts.daily_summary(clean.stg_transactions(tx, users)).collect(), "transaction_date", "category", "currency")
    assert len(rows) == 6
    travel = rows[(ts("2024-01-08 00:00:00"), "travel", "USD")]
    assert (travel["tx_count"], travel["total_amount"], travel["avg_amount"]) == (4, D("2399.98"), D("600.00"))
    assert (travel["min_amount"], travel["max_amount"], travel["stddev_amount"]) == (D("199.99"), D("1000.00"), 461.88)
    assert (travel["fraud_count"], travel["fraud_rate_pct"], travel["failed_count"], travel["unique_users"]) == (2, D("50.00"), 1, 1)
    gbp = rows[(ts("2024-01-08 00:00:00"), "electronics", "GBP")]
    assert gbp["stddev_amount"] is None and gbp["fraud_rate_pct"] == D("100.00")
    dining = rows[(ts("2024-01-06 00:00:00"), "dining", "USD")]
    assert (dining["avg_amount"], dining["stddev_amount"], dining["failed_count"]) == (D("10.00"), 0.01, 1)
    assert (ts("2024-01-08 00:00:00"), " Dining ", "usd") in rows


def test_user_metrics_golden(spark):
    tx, users = golden_tables(spark)
    rows = _by(marts.user_metrics(clean.stg_transactions(tx, users)).collect(), "user_id")
    assert set(rows) == {("U1",), ("U2",), ("U3",), ("U9",)}
    u3, u2, u1, u9 = rows[("U3",)], rows[("U2",)], rows[("U1",)], rows[("U9",)]
    assert u3["is_high_value_user"] is True and u3["stddev_amount"] is None
    assert u2["is_high_value_user"] is False and u2["avg_transaction"] == D("600.00")
    assert u1["top_category"] == "clothing"
    assert u1["weekend_tx_pct"] == D("75.00") and u1["stddev_amount"] == 23.09
    assert u1["total_spent"] == D("119.98") and u1["avg_transaction"] == D("30.00")
    assert u9["username"] is None and u9["top_category"] == " Dining "


def test_top_category_ties_and_nulls(spark):
    rows = [
        ("A1", "U1", D("5.00"), "USD", "b", "m", "completed", False, ts("2024-01-01 00:00:00")),
        ("A2", "U1", D("5.00"), "USD", "a", "m", "completed", False, ts("2024-01-01 00:00:00")),
        ("A3", "U1", D("5.00"), "USD", None, "m", "completed", False, ts("2024-01-01 00:00:00")),
        ("A4", "U1", D("5.00"), "USD", None, "m", "completed", False, ts("2024-01-01 00:00:00")),
        ("A5", "U2", D("5.00"), "USD", None, "m", "completed", False, ts("2024-01-01 00:00:00")),
    ]
    stg = clean.stg_transactions(tx_frame(spark, rows), spark.createDataFrame([], "user_id string, username string, country string, age int"))
    got = {r["user_id"]: (r["top_category"], r["category_count"]) for r in marts.user_top_category(stg).collect()}
    assert got == {"U1": ("a", 1), "U2": (None, None)}
    modes = {r["user_id"]: r["top_category"] for r in marts.user_metrics(stg).collect()}
    assert modes == {"U1": "a", "U2": None}


def test_mean_rounds_once_from_exact_value(spark):
    # 10,000 rows of 1.01 and 10,001 rows of 1.00: the exact mean is 1.00499975.
    amounts = spark.range(20001).select(
        F.when(F.col("id") < 10000, F.lit(D("1.01"))).otherwise(F.lit(D("1.00"))).cast("decimal(12,2)").alias("amount"),
        F.lit("x").alias("category"),
    )
    row = reports.category_totals(amounts.withColumn("transaction_id", F.lit("t"))).first()
    assert row["avg_amount"] == D("1.00")


def test_stddev_exact_half_cent(spark):
    # Deviation of (1183.09, 1183.09, 1183.09, 74.48) is exactly 554.305.
    rows = [
        (f"S{i}", "U1", D(a), "USD", "c", "m", "completed", False, ts("2024-01-01 00:00:00"))
        for i, a in enumerate(["1183.09", "1183.09", "1183.09", "74.48"])
    ]
    stg = clean.stg_transactions(tx_frame(spark, rows), spark.createDataFrame([], "user_id string, username string, country string, age int"))
    assert marts.daily_summary(stg).first()["stddev_amount"] == 554.31


def test_quality_gate_golden(spark):
    tx, users = golden_tables(spark)
    got = {r["check_name"]: (r["observed"], r["passed"]) for r in quality.quality_gate(tx, users).collect()}
    assert got == {"positive_amounts": (2.0, False), "orphans": (1.0, False), "fraud_rate": (25.0, False)}


def test_column_test_suite_golden(spark):
    tx, users = golden_tables(spark)
    stg = clean.stg_transactions(tx, users)
    suite = quality.column_test_suite(tx, users, stg, marts.daily_summary(stg), marts.user_metrics(stg)).collect()
    assert len(suite) == 20
    failed = [r["check_name"] for r in suite if not r["passed"]]
    assert failed == ["accepted_values_transactions_status"]
