"""The daily mart, kept up to date without rebuilding days that nothing arrived for."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.calendar import wall_clock
from cardlake.operators import clean, marts
from cardlake.schemas import TRANSACTIONS_SCHEMA
from cardlake.sources import day_table


def touched_days(arrived: DataFrame) -> list[str]:
    """Days (``YYYY-MM-DD``) for which ``arrived`` holds staged rows. There are as many
    as the arrivals span, not as they have rows."""
    days = clean.stg_core(arrived).select(F.date_format("transaction_date", "yyyy-MM-dd").alias("day")).distinct()
    return sorted(r["day"] for r in days.collect())


def within_days(days: list[str]) -> Column:
    """Rows created on one of ``days``. Neighbouring days form one range of times, which
    reaches the scan of a table."""
    ranges: list[list[dt.datetime]] = []
    for day in map(dt.datetime.fromisoformat, days):
        if ranges and ranges[-1][1] == day:
            ranges[-1][1] += dt.timedelta(days=1)
        else:
            ranges.append([day, day + dt.timedelta(days=1)])
    at = F.col("created_at")
    return reduce(lambda a, b: a | b, ((at >= wall_clock(a)) & (at < wall_clock(b)) for a, b in ranges), F.lit(False))


def update_daily_summary(spark: SparkSession, tx: DataFrame, root: str, arrived: DataFrame | None = None) -> list[str]:
    """Brings the daily summary stored under ``root`` up to date; returns the days rewritten.

    ``tx`` is the transactions table with everything that has arrived, ``arrived`` the part
    that is new since the last update (``None``: build all days). Only days with new staged
    rows are read and summarised again, from all their rows, so distinct users and
    deviations stay exact. Doing the same update again gives the same rows.
    """
    if arrived is None:
        day_table.replace_days(marts.daily_summary(clean.stg_core(tx)), "transaction_date", None, root)
        return sorted(day_table.read_manifest(spark, root))
    days = touched_days(arrived)
    if days:
        summary = marts.daily_summary(clean.stg_core(tx.where(within_days(days))))
        day_table.replace_days(summary, "transaction_date", days, root)
    return days


def read_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """The stored mart, with the columns of ``marts.daily_summary``."""
    schema = marts.daily_summary(clean.stg_core(spark.createDataFrame([], TRANSACTIONS_SCHEMA))).schema
    return day_table.read_days(spark, root, schema)
