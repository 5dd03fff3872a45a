"""Segments of users by how recently, how often and how much they paid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.operators import marts
from cardlake.operators.ordered import with_global_ordinal

# Each score and the measure it ranks.
SCORES = {"recency_score": "last_transaction_at", "frequency_score": "total_transactions", "spend_score": "total_spent"}


def user_segments(metrics: DataFrame, parts: int = 5) -> DataFrame:
    """Scores from 1 to ``parts`` for every row of the stored per-user mart ``metrics``.

    A score is 1 plus the whole part of ``parts * lower / users``, where ``lower`` counts
    the users whose measure is strictly lower. Equal measures share a score; a missing
    measure scores 1. A user reaches the next score exactly by exceeding the value at that
    part's place in sorted order, so one distributed sort finds the few values to compare
    with, and no user is ranked in a single task.
    """
    names = list(SCORES.values())
    users = metrics.count()
    kinds = {f.name: f.dataType for f in metrics.schema.fields}
    one = lambda place: F.struct(
        F.lit(place).alias("measure"),
        *[(F.col(c) if i == place else F.lit(None).cast(kinds[c])).alias(c) for i, c in enumerate(names)],
    )
    values = metrics.select(F.inline(F.array(*[one(i) for i in range(len(names))])))
    # Missing values come last, so each measure fills as many places as there are users.
    ranked = with_global_ordinal(values, [F.asc("measure"), *[F.asc_nulls_last(c) for c in names]])
    places = [i * users + -(-part * users // parts) for i in range(len(names)) for part in range(1, parts)]
    cuts = ranked.where(F.col("ordinal").isin(places)).agg(*[F.collect_list(c).alias(f"{c}_cuts") for c in names])
    exceeded = lambda c: F.size(F.filter(f"{c}_cuts", lambda cut: cut < F.col(c)))
    return metrics.crossJoin(F.broadcast(cuts)).select(
        "user_id", *names, *[(exceeded(c) + 1).alias(score) for score, c in SCORES.items()]
    )


USER_SEGMENTS_SQL = f"""
WITH m AS (SELECT user_id, last_transaction_at, total_transactions, total_spent FROM ({marts.USER_METRICS_SQL})),
n AS (SELECT *, count(*) OVER () AS users, rank() OVER (ORDER BY last_transaction_at) - 1 AS earlier,
             rank() OVER (ORDER BY total_transactions) - 1 AS rarer, rank() OVER (ORDER BY total_spent) - 1 AS poorer FROM m)
SELECT user_id, last_transaction_at, total_transactions, total_spent,
       CAST(1 + 5 * earlier // users AS INT) AS recency_score,
       CAST(1 + 5 * rarer // users AS INT) AS frequency_score,
       CAST(1 + 5 * poorer // users AS INT) AS spend_score
FROM n
"""
