"""Dated snapshots and the cleaned layer: reruns, failures and pruning."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cardlake.operators import clean
from cardlake.schemas import TRANSACTIONS_SCHEMA
from cardlake.session import new_run_dir
from cardlake.sources import layers
from cardlake.sources.tables import read_transactions, read_users
from tests.plans import plan_text

DAY1, DAY2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)


@pytest.fixture()
def data(spark, data_root):
    d = os.path.join(data_root, "odd")
    return read_transactions(spark, d), read_users(spark, d)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_snapshot_round_trip_and_counts(spark, data):
    tx, users = data
    root = new_run_dir(spark, "test_snapshot")
    landed = {r["table_name"]: r["row_count"] for r in layers.bronze_snapshot(spark, {"pay_transactions": tx, "pay_users": users}, root, DAY2).collect()}
    assert landed == {"pay_transactions": tx.count(), "pay_users": users.count()}
    back = layers.bronze_read(spark, root, "pay_transactions", DAY2, TRANSACTIONS_SCHEMA)
    assert back.columns == tx.columns
    assert _same(back, tx)


def test_rerun_replaces_only_that_date(spark, data):
    tx, _ = data
    root = new_run_dir(spark, "test_rerun")
    layers.bronze_snapshot(spark, {"t": tx}, root, DAY1)
    layers.bronze_snapshot(spark, {"t": tx}, root, DAY2)
    smaller = tx.limit(10)
    layers.bronze_snapshot(spark, {"t": smaller}, root, DAY2)
    assert layers.bronze_read(spark, root, "t", DAY2, TRANSACTIONS_SCHEMA).count() == 10
    assert layers.bronze_read(spark, root, "t", DAY1, TRANSACTIONS_SCHEMA).count() == tx.count()


def test_failed_write_keeps_previous_snapshot(spark, data):
    tx, _ = data
    root = new_run_dir(spark, "test_failure")
    layers.bronze_snapshot(spark, {"t": tx}, root, DAY2)
    # A row-level failure in the middle of the write, made up for the test.
    broken = tx.withColumn("amount", F.when(F.col("transaction_id") > "8", F.raise_error(F.lit("boom"))).otherwise(F.col("amount")))
    with pytest.raises(Exception):
        layers.bronze_snapshot(spark, {"t": broken}, root, DAY2)
    assert _same(layers.bronze_read(spark, root, "t", DAY2, TRANSACTIONS_SCHEMA), tx)


def test_silver_layer_category_scan_prunes(spark, data):
    tx, users = data
    root = new_run_dir(spark, "test_silver")
    silver = clean.silver_transactions(tx, users, dt.datetime(2026, 3, 3))
    _, rows = layers.silver_write(silver, root)
    assert rows == silver.count()
    back = layers.silver_read(spark, root)
    assert back.columns == silver.columns
    scan = layers.silver_category_scan(spark, root, "dining")
    plan = plan_text(scan)
    assert "PartitionFilters: [isnotnull(category" in plan and "dining" in plan
    expected = silver.where(F.col("category") == "dining")
    assert _same(scan, expected)
    # Empty categories are stored in the default partition and read back as NULL.
    empties = silver.where(F.col("category") == "").count()
    assert back.where(F.col("category") == "").count() == 0
    assert back.where(F.col("category").isNull()).count() == empties + silver.where(F.col("category").isNull()).count()


def test_quarantine_split(spark, data):
    from cardlake.operators import quality

    tx, users = data
    tagged = quality.validate_transactions_constraints(tx, users)
    valid, quarantined = layers.write_with_quarantine(tagged, new_run_dir(spark, "test_quarantine"))
    assert valid.where(F.size("violations") > 0).count() == 0
    assert quarantined.where(F.size("violations") == 0).count() == 0
    assert quarantined.count() > 0
    assert _same(valid.unionByName(quarantined), tagged)
