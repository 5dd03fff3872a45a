"""How often and how much a user paid shortly before each transaction.

The answer for a window is a difference of two running totals: the user's total up
to the payment and the total up to the window's start. Both are read from one list of
events and readings in order of time, which is cut into time ranges; each range adds
what the ranges before it hold. So even one user's rows are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.operators.ordered import running_sums

WINDOWS = {"1h": "1 HOUR", "24h": "24 HOURS"}


def transaction_velocity(tx: DataFrame, windows: dict[str, str] = WINDOWS) -> DataFrame:
    """Per row of ``tx``: its id, user and time, and for each window ``tx_<name>`` and
    ``spend_<name>``: number and summed amount of the user's rows created before it, but
    not before the window's start.

    Rows at the same time don't count for each other. Repeated rows count each time, NULL
    amounts add nothing, and currencies are added as they are.
    """
    times = tx.groupBy("user_id", "created_at").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("spend")
    )
    nothing = F.lit(0).cast("long").alias("n"), F.lit(0).cast("decimal(22,2)").alias("spend")

    def reading(name: str, at: str):
        # Sorts before the events of its time, which it must not count.
        return F.struct(F.struct(F.expr(at).alias("time"), F.lit(0).alias("event")).alias("at"), F.lit(name).alias("reading"), *nothing)

    event = F.struct(F.struct(F.col("created_at").alias("time"), F.lit(1).alias("event")).alias("at"), F.lit("").alias("reading"), "n", "spend")
    starts = [reading(name, f"created_at - INTERVAL {length}") for name, length in windows.items()]
    listed = times.select("user_id", "created_at", F.explode(F.array(event, reading("now", "created_at"), *starts)).alias("x"))
    totals = running_sums(listed.select("user_id", "created_at", "x.*"), "at", ["user_id"], ["n", "spend"]).where("reading <> ''")

    def until(name: str, value: str):
        return F.max(F.when(F.col("reading") == name, F.col(value)))

    features = totals.groupBy("user_id", "created_at").agg(
        *(
            (until("now", value) - until(name, value)).cast(kind).alias(f"{column}_{name}")
            for name in windows
            for column, value, kind in (("tx", "n", "long"), ("spend", "spend", "decimal(22,2)"))
        )
    )
    return tx.select("transaction_id", "user_id", "created_at").join(features, ["user_id", "created_at"]).select(
        "transaction_id", "user_id", "created_at", *(c for c in features.columns if c not in ("user_id", "created_at"))
    )


TRANSACTION_VELOCITY_SQL = """
SELECT transaction_id, user_id, created_at,
       count(*) OVER hour AS tx_1h, CAST(coalesce(sum(amount) OVER hour, 0) AS DECIMAL(22,2)) AS spend_1h,
       count(*) OVER day AS tx_24h, CAST(coalesce(sum(amount) OVER day, 0) AS DECIMAL(22,2)) AS spend_24h
FROM pay_transactions
WINDOW hour AS (PARTITION BY user_id ORDER BY created_at
                RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       day AS (PARTITION BY user_id ORDER BY created_at
               RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""
