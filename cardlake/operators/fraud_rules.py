"""Alert rules by amount, set on past fraud labels and tested on later ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.calendar import wall_clock
from cardlake.operators import clean
from cardlake.operators.ordered import running_sums


def fraud_amount_rules(tx: DataFrame, set_before: dt.datetime) -> DataFrame:
    """Per category, the amount from which a transaction raises an alert.

    Labelled rows created before ``set_before`` set ``min_amount``: of their amounts, the
    one with the best balance (F1) between frauds caught and alerts raised, the larger one
    at a tie. All other rows test it: ``alert_count``, ``caught_count`` and ``fraud_count``.
    Categories without a past fraud have no rule.

    Rows are counted per category and amount first. Sums from the highest amount down then
    give the numbers of every possible rule at once.
    """
    rows = clean.normalize_strings(tx).where(F.col("amount").isNotNull() & F.col("is_fraud").isNotNull())
    past = F.coalesce(F.col("created_at") < wall_clock(set_before), F.lit(False))
    counts = {
        "past_alerts": past,
        "past_caught": past & F.col("is_fraud"),
        "alert_count": ~past,
        "caught_count": ~past & F.col("is_fraud"),
    }
    amounts = rows.groupBy("category", (-F.col("amount")).alias("descending")).agg(
        F.bool_or(past).alias("possible"), *[F.count_if(c).alias(name) for name, c in counts.items()]
    )
    rules = running_sums(amounts, "descending", ["category"], list(counts))
    frauds = rules.groupBy(F.col("category").alias("of")).agg(
        F.max("past_caught").alias("past_frauds"), F.max("caught_count").alias("fraud_count")
    )
    # 25 digits after the point tell any two ratios of counts below 10^12 apart.
    share = F.col("past_caught").cast("decimal(24,12)") / (F.col("past_alerts") + F.col("past_frauds")).cast("decimal(12,0)")
    known = rules.where("possible").join(frauds.where("past_frauds > 0"), F.col("category").eqNullSafe(F.col("of")))
    amount = (-F.col("descending")).cast("decimal(12,2)").alias("min_amount")
    best = F.max(F.struct(share.alias("share"), amount, "alert_count", "caught_count", "fraud_count")).alias("best")
    return known.groupBy("category").agg(best).select(
        "category", *[f"best.{c}" for c in ("min_amount", "alert_count", "caught_count", "fraud_count")]
    )


FRAUD_AMOUNT_RULES_SQL = f"""
WITH t AS (
  SELECT category, amount, is_fraud, coalesce(created_at < TIMESTAMP '2026-02-22', false) AS past
  FROM ({clean.NORMALIZED_TRANSACTIONS_SQL}) WHERE amount IS NOT NULL AND is_fraud IS NOT NULL),
c AS (SELECT DISTINCT category, amount FROM t WHERE past),
f AS (SELECT category, count(*) FILTER (WHERE past) AS past_frauds, count(*) FILTER (WHERE NOT past) AS fraud_count
      FROM t WHERE is_fraud GROUP BY category HAVING past_frauds > 0),
r AS (
  SELECT c.category, c.amount AS min_amount, f.past_frauds, f.fraud_count,
         count(*) FILTER (WHERE past) AS alerts, count(*) FILTER (WHERE past AND is_fraud) AS caught,
         count(*) FILTER (WHERE NOT past) AS alert_count, count(*) FILTER (WHERE NOT past AND is_fraud) AS caught_count
  FROM c JOIN f ON c.category IS NOT DISTINCT FROM f.category
  JOIN t ON t.category IS NOT DISTINCT FROM c.category AND t.amount >= c.amount GROUP BY ALL)
SELECT category, min_amount, alert_count, caught_count, fraud_count FROM r
QUALIFY row_number() OVER (PARTITION BY category ORDER BY 2 * caught / (alerts + past_frauds) DESC, min_amount DESC) = 1
"""
