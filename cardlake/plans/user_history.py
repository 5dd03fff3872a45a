"""The history of user profiles, kept from their dated snapshots.

Each run date is stored in one write::

    <root>/date=<YYYY-MM-DD>/v=<stamp>/ended=false/   versions that hold on that date
    <root>/date=<YYYY-MM-DD>/v=<stamp>/ended=true/    versions that ended with it

A date reads the versions that held on the one before and never touches older ones. What
holds now is the newest date's first folder; the past is every date's second one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.schemas import USER_COLUMNS, USERS_SCHEMA
from cardlake.sources import fs, layers

HISTORY_SCHEMA = T.StructType(
    [*USERS_SCHEMA.fields, T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType())]
)


def _stored_dates(spark: SparkSession, root: str) -> dict[dt.date, str]:
    """Per run date in the history, the folder of its newest committed version."""
    found = {}
    for name in fs.list_dirs(spark, root):
        if name.startswith("date="):
            try:
                found[dt.date.fromisoformat(name[5:])] = layers.latest_version(spark, f"{root}/{name}")
            except layers.NoCommittedVersion:
                continue
    return found


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions of all users: ``valid_from`` is the first run date a version held on,
    ``valid_to`` the first one it no longer did (NULL: it still holds)."""
    dates = _stored_dates(spark, root)
    if not dates:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    stored = T.StructType([*HISTORY_SCHEMA.fields, T.StructField("date", T.DateType()), T.StructField("ended", T.BooleanType())])
    rows = spark.read.schema(stored).option("basePath", root).parquet(*dates.values())
    return rows.where(F.col("ended") | (F.col("date") == F.lit(max(dates)))).select(*HISTORY_SCHEMA.names)


def profiles_on(history: DataFrame, day: dt.date) -> DataFrame:
    """The profiles users had on ``day``."""
    held = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
    return history.where(held).select(*USER_COLUMNS)


def add_run_date(spark: SparkSession, snapshot: DataFrame, run_date: dt.date, root: str) -> bool:
    """Brings the history under ``root`` up to ``run_date``, whose users are ``snapshot``.

    A profile that is unchanged since the date before goes on; one that changed or is
    missing ends, and a user who returns starts anew. Profiles are compared by grouping on
    all columns, NULL equal to NULL. Returns False, and changes nothing, for a date that
    the history already holds; dates are added in order.
    """
    dates = _stored_dates(spark, root)
    if run_date in dates:
        return False
    if dates and run_date < max(dates):
        raise ValueError(f"the history already reaches {max(dates)}; {run_date} can't be added before it")
    held = read_history(spark, root).where(F.col("valid_to").isNull()).select(*USER_COLUMNS, "valid_from", F.lit(False).alias("seen"))
    seen = snapshot.select(*USER_COLUMNS, F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("seen"))
    merged = held.unionByName(seen).groupBy(*USER_COLUMNS).agg(F.min("valid_from").alias("since"), F.bool_or("seen").alias("seen"))
    versions = merged.select(
        *USER_COLUMNS,
        F.coalesce("since", F.lit(run_date)).alias("valid_from"),
        F.when(~F.col("seen"), F.lit(run_date)).alias("valid_to"),
        (~F.col("seen")).alias("ended"),
    )
    layers.write_version(versions, f"{root}/date={run_date.isoformat()}", partition_by=["ended"])
    return True
