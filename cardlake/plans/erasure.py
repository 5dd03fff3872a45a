"""Removes users and their transactions from everything that is stored about them.

Snapshots and the cleaned layer are changed file by file: files without a listed user
stay part of the new version as they are. The marts are then rebuilt from the newest
snapshots. Each relation changes over in one step once its new version is complete, so
all stay readable if the run fails, and carrying it out again finishes the work.

Versions from before the erasure still hold the users' rows; whoever keeps old versions
has to remove them.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.plans import batch
from cardlake.schemas import TRANSACTIONS_SCHEMA, USERS_SCHEMA
from cardlake.sources import fs, layers

# So many ids take some 100 MB. Up to that, tasks get the whole list, and the stored rows
# are searched where they are read, not shuffled to the ids.
LISTED_IDS = 1_000_000

REPORT_SCHEMA = "relation_name string, rows_removed long, row_count long"


def erase_rows(
    spark: SparkSession, location: str, schema: T.StructType, erased: DataFrame, partition_by: list[str] | None = None
) -> tuple[int, int]:
    """Removes the rows of the users in ``erased`` (``user_id``) from the table stored
    under ``location``; returns the rows removed and those left.

    Only files that hold such a row are written again. Without any, nothing is.
    """
    stored = layers.read_latest(spark, location, schema)
    total = stored.count()
    named = stored.select("user_id", F.input_file_name().alias("file")).join(erased, "user_id", "left_semi")
    # Spark names files as URLs but reads plain paths.
    touched = {unquote(r["file"]): r["count"] for r in named.groupBy("file").count().collect()}
    if not touched:
        return 0, total
    rows = spark.read.schema(schema).option("basePath", location).parquet(*touched).select(*schema.names)
    others = [f for f in map(unquote, stored.inputFiles()) if f not in touched]
    kept = rows.join(erased, "user_id", "left_anti").select(*schema.names)
    if partition_by:
        kept = kept.hint("rebalance", *partition_by)
    layers.write_version(kept, location, partition_by=partition_by, inherit=others)
    removed = sum(touched.values())
    return removed, total - removed


def requested_ids(users: DataFrame) -> tuple[DataFrame, int]:
    """The different ids in ``users``, and their number."""
    ids = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    count = ids.count()
    return F.broadcast(ids) if count <= LISTED_IDS else ids, count


def erase_users(spark: SparkSession, users: DataFrame, bronze_root: str, silver_root: str, marts_root: str) -> DataFrame:
    """Carries out erasure requests for the ids in ``users`` (``user_id``, compared exactly).

    Covers the snapshots of all dates, the cleaned layer, staging and both marts. Returns
    ``relation_name, rows_removed, row_count`` for the snapshots, staging and the marts.
    """
    erased, requests = requested_ids(users)
    report: dict[str, list[int]] = {}
    dates: list[str] = []
    for relation, table, schema in (
        ("bronze_users", batch.USERS, USERS_SCHEMA),
        ("bronze_transactions", batch.TRANSACTIONS, TRANSACTIONS_SCHEMA),
    ):
        dates = [d[5:] for d in fs.list_dirs(spark, f"{bronze_root}/{table}") if d.startswith("date=")]
        found = [erase_rows(spark, f"{bronze_root}/{table}/date={d}", schema, erased) for d in dates]
        report[relation] = [sum(x) for x in zip(*found, strict=True)]
    erase_rows(spark, silver_root, layers.SILVER_STORED_SCHEMA, erased, partition_by=["category"])

    names = ("stg_transactions", "daily_summary", "user_metrics")
    before = {name: spark.table(name).count() for name in names}
    tx, known = batch.read_snapshots(spark, bronze_root, dt.date.fromisoformat(max(dates)))
    if requests:
        batch.marts_refresh(spark, tx, known, marts_root)
    for name in names:
        after = spark.table(name).count()
        report[name] = [before[name] - after, after]
    return spark.createDataFrame([(name, *counts) for name, counts in report.items()], REPORT_SCHEMA)
