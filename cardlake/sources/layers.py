"""Dated raw snapshots, the cleaned layer and published tables, with atomic
replacement.

Every write goes to a new version folder ``v=<stamp>``. Spark's file committer
writes ``_SUCCESS`` into that folder only after the whole job committed, so a
reader takes the newest version that holds ``_SUCCESS``. A rerun therefore
replaces what readers see in one step, a failed or interrupted write leaves the
previous version readable, and other dates are never touched. A version that changes
few files can inherit the others from earlier ones. Superseded
versions stay in place for an operator's retention policy to remove.

Layout::

    <root>/<table>/date=<YYYY-MM-DD>/v=<stamp>/part-*.parquet   dated snapshots
    <root>/v=<stamp>/category=<value>/part-*.parquet            the cleaned layer
    <location>/inherited/v=<stamp>/part-*.parquet               names of inherited files
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.schemas import SILVER_COLUMNS, SILVER_SCHEMA
from cardlake.sources import fs


R = TypeVar("R")


def run_concurrently(tasks: list[Callable[[], R]]) -> list[R]:
    """Run independent Spark actions from separate threads, so their jobs share
    the cluster instead of queueing one after another. Results keep the order of
    ``tasks``; the first failure is raised."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


class NoCommittedVersion(FileNotFoundError):
    """Raised when a location holds no successfully committed version."""


def _new_version() -> str:
    return f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, location: str) -> str:
    """Path of the newest committed version under ``location``."""
    for name in reversed(fs.list_dirs(spark, location)):
        if name.startswith("v=") and fs.exists(spark, f"{location}/{name}/_SUCCESS"):
            return f"{location}/{name}"
    raise NoCommittedVersion(f"no committed version under {location}")


def _inherited(spark: SparkSession, version: str) -> list[str]:
    """Files of earlier versions that belong to this one."""
    listing = "/inherited/".join(version.rsplit("/", 1))
    return [r["file"] for r in spark.read.schema("file string").parquet(listing).collect()] if fs.exists(spark, listing) else []


def read_latest(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """The newest committed version under ``location``, with the columns of ``schema``."""
    path = latest_version(spark, location)
    older = _inherited(spark, path)
    if not older:
        return spark.read.schema(schema).parquet(path)
    # Seen from the location, versions are one more level of partitions.
    return spark.read.schema(schema).option("basePath", location).parquet(path, *older).select(*schema.names)


def write_version(
    df: DataFrame,
    location: str,
    partition_by: list[str] | None = None,
    sort_within: list[str] | None = None,
    inherit: list[str] | None = None,
) -> tuple[str, int]:
    """Write ``df`` as a new version under ``location``; returns (path, rows).

    The row count is observed on the write itself, so the data is computed once.
    ``sort_within`` orders rows inside each task's files (no shuffle), which
    gives tight Parquet row-group statistics on that column for later filters.
    ``inherit`` names files of earlier versions that stay part of the table as they are;
    they are listed before the version itself can be seen.
    """
    spark = df.sparkSession
    version = _new_version()
    path = f"{location.rstrip('/')}/{version}"
    if inherit:
        files = spark.createDataFrame([(f,) for f in inherit], "file string")
        files.coalesce(1).write.parquet(f"{location.rstrip('/')}/inherited/{version}")
    obs = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.parquet(path)
    except Exception:
        fs.delete_own(spark, path)
        raise
    return path, int(obs.get["rows"])


def snapshot_location(root: str, table: str, run_date: dt.date) -> str:
    return f"{root.rstrip('/')}/{table}/date={run_date.isoformat()}"


def bronze_snapshot(
    spark: SparkSession, tables: dict[str, DataFrame], root: str, run_date: dt.date
) -> DataFrame:
    """Land every row of each table unchanged as ``run_date``'s snapshot.

    Rows keep their values and multiplicity; within each file they are ordered
    by ``created_at`` so that lookback filters on a snapshot skip row groups.
    Returns one row per table: ``table_name, run_date, row_count``.
    """
    def land(name: str, df: DataFrame) -> tuple[str, dt.date, int]:
        order = ["created_at"] if "created_at" in df.columns else None
        _, count = write_version(df, snapshot_location(root, name, run_date), sort_within=order)
        return name, run_date, count

    rows = run_concurrently([lambda n=name, d=df: land(n, d) for name, df in tables.items()])
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("run_date", T.DateType()),
            T.StructField("row_count", T.LongType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def bronze_read(
    spark: SparkSession, root: str, table: str, run_date: dt.date, schema: T.StructType
) -> DataFrame:
    """Read ``run_date``'s snapshot of ``table`` only, with the source schema."""
    return read_latest(spark, snapshot_location(root, table, run_date), schema)


def silver_write(silver: DataFrame, root: str) -> tuple[str, int]:
    """Replace the cleaned layer as a whole, one folder per category.

    Rows are rebalanced by category first: each write task then holds one
    category, adaptive execution splits a large category into tasks of the
    advisory size and merges small ones, so files come out evenly sized and
    few, instead of every task writing a small file into every category. An
    empty or NULL category is stored in Spark's default partition and reads
    back as NULL.
    """
    return write_version(silver.hint("rebalance", "category"), root, partition_by=["category"])


SILVER_STORED_SCHEMA = T.StructType(
    [f for f in SILVER_SCHEMA.fields if f.name != "category"] + [T.StructField("category", T.StringType())]
)


def silver_read(spark: SparkSession, root: str) -> DataFrame:
    """The committed cleaned layer in its column order."""
    return read_latest(spark, root, SILVER_STORED_SCHEMA).select(*SILVER_COLUMNS)


def silver_category_scan(spark: SparkSession, root: str, category: str) -> DataFrame:
    """Rows of one normalised category; only that category's folder is read
    (the filter becomes a partition filter)."""
    return silver_read(spark, root).where(F.col("category") == F.lit(category))


def publish_table(df: DataFrame, location: str, view_name: str | None = None) -> tuple[DataFrame, int]:
    """Write ``df`` as a new version and register it under ``view_name``."""
    spark = df.sparkSession
    path, count = write_version(df, location)
    published = spark.read.schema(df.schema).parquet(path)
    if view_name:
        published.createOrReplaceTempView(view_name)
    return published, count


def write_with_quarantine(tagged: DataFrame, location: str) -> tuple[DataFrame, DataFrame]:
    """Write rows tagged with ``violations`` in one pass: rows without any go to
    the valid folder, the rest to the quarantine folder. Returns both, read back
    from the committed version."""
    spark = tagged.sparkSession
    flagged = tagged.withColumn("_valid", F.size("violations") == 0)
    path, _ = write_version(flagged, location, partition_by=["_valid"])
    schema = T.StructType(tagged.schema.fields + [T.StructField("_valid", T.BooleanType())])
    written = spark.read.schema(schema).parquet(path)
    cols = tagged.columns
    return written.where(F.col("_valid")).select(*cols), written.where(~F.col("_valid")).select(*cols)
