"""Erasure of users from every stored relation."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cardlake.operators import marts
from cardlake.plans import erasure
from cardlake.schemas import TRANSACTIONS_SCHEMA
from cardlake.session import new_run_dir
from cardlake.sources import layers
from tests.plans import plan_text

AT = dt.datetime(2026, 3, 3)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _erase(spark, users, root):
    rows = erasure.erase_users(spark, users, f"{root}/bronze", f"{root}/silver", f"{root}/marts").collect()
    return {r["relation_name"]: (r["rows_removed"], r["row_count"]) for r in rows}


def test_few_requests_do_not_shuffle_stored_rows(spark, monkeypatch):
    ids = spark.range(50).select(F.col("id").cast("string").alias("user_id"))
    stored = spark.range(1000).select(F.col("id").cast("string").alias("user_id"))
    key = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        for most, join in ((50, "BroadcastHashJoin"), (49, "SortMergeJoin")):
            monkeypatch.setattr(erasure, "LISTED_IDS", most)
            erased, count = erasure.requested_ids(ids.unionByName(ids))
            left = stored.join(erased, "user_id", "left_anti")
            assert count == 50 and left.count() == 950
            assert join in plan_text(left, "simple")
    finally:
        spark.conf.set(key, old)


def test_files_without_the_user_stay(spark):
    root = new_run_dir(spark, "test_erasure_files")
    schema = TRANSACTIONS_SCHEMA
    rows = spark.range(90).select(
        F.floor(F.col("id") / 10).cast("string").alias("user_id"),
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields if f.name != "user_id"),
    )
    layers.write_version(rows.select(*schema.names).repartitionByRange(3, "user_id"), root)
    files = lambda: set(layers.read_latest(spark, root, schema).inputFiles())
    before = files()
    one = spark.createDataFrame([("1",)], "user_id string")
    assert erasure.erase_rows(spark, root, schema, one) == (10, 80)
    assert len(before) == 3 and len(before & files()) == 2
    two = spark.createDataFrame([("1",), ("8",)], "user_id string")
    assert erasure.erase_rows(spark, root, schema, two) == (10, 70)
    assert len(before & files()) == 1
    assert {r[0] for r in layers.read_latest(spark, root, schema).select("user_id").collect()} == set("0234567")
