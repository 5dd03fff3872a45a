"""Weekly retention of users, from the set of weeks in which each one paid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.calendar import truncate_ntz
from cardlake.functions.money import pct


def active_weeks(stg: DataFrame) -> DataFrame:
    """Per user, the Mondays (00:00) of all weeks with a staged row, in order.

    A user has one entry per week however often they pay, so sets are small and those
    of two periods merge into that of both.
    """
    day = truncate_ntz("day", "created_at")
    monday = F.weekday("created_at")
    week = (day - F.make_dt_interval(monday)).alias("week")
    return stg.where(F.col("created_at").isNotNull()).select("user_id", week).groupBy("user_id").agg(
        F.sort_array(F.collect_set("week")).alias("weeks")
    )


def user_retention(weeks: DataFrame) -> DataFrame:
    """Per cohort (users by their first week) and week since then in which any of them
    paid: the cohort's size, how many paid, and their share in percent."""
    first = F.element_at("weeks", 1)
    active = (
        weeks.select(first.alias("cohort_week"), F.explode("weeks").alias("week"))
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    sizes = weeks.groupBy(first.alias("cohort_week")).agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_week").select(
        "cohort_week",
        "weeks_since",
        "cohort_size",
        "active_users",
        pct(F.col("active_users"), F.col("cohort_size"), 5).alias("retention_pct"),
    )


USER_RETENTION_SQL = """
WITH w AS (
  SELECT DISTINCT user_id, date_trunc('week', created_at) AS week FROM pay_transactions WHERE amount > 0),
f AS (SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM w),
s AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM f GROUP BY 1)
SELECT CAST(cohort_week AS TIMESTAMP) AS cohort_week,
       CAST(date_diff('day', cohort_week, week) // 7 AS INT) AS weeks_since, cohort_size,
       count(*) AS active_users,
       CAST(round(CAST(100 * count(*) AS DECIMAL(20,6)) / cohort_size, 2) AS DECIMAL(5,2)) AS retention_pct
FROM f JOIN s USING (cohort_week) GROUP BY 1, 2, 3
"""
