"""Compares the messages of a topic with the transactions that they should carry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.streaming.feed import message_time_text

# Wide enough for amounts of any precision, which are compared by value.
AMOUNT = "decimal(38,12)"
_TEXTS = ("user_id", "username", "country", "currency", "category", "merchant", "status", "created_at")
_MESSAGE = T.StructType([T.StructField(c, T.StringType()) for c in ("transaction_id", *_TEXTS, "amount", "is_fraud")])


def audit_published_feed(candidates: DataFrame, messages: DataFrame) -> DataFrame:
    """Per transaction id that differs: ``missing_count``, expected messages that the
    topic lacks, and ``unexpected_count``, messages beyond the expected ones.

    ``candidates`` are the transactions to publish (as ``feed.feed_candidates`` gives
    them), ``messages`` the topic's records with ``key`` and ``value``. Messages are equal
    when all their fields are. Expected ones count up and published ones down, in one
    grouping: no join, and copies add up before any shuffle. A message without a readable
    id counts under its key.
    """
    expected = candidates.select(
        "transaction_id",
        *(c for c in _TEXTS if c != "created_at"),
        message_time_text("created_at").alias("created_at"),
        F.col("amount").cast(AMOUNT).alias("amount"),
        F.col("is_fraud").cast("string").alias("is_fraud"),
        F.lit(1).alias("sign"),
    )
    m = F.from_json(F.col("value").cast("string"), _MESSAGE)
    found = messages.select(m.alias("m"), F.col("key").cast("string").alias("key")).select(
        F.coalesce("m.transaction_id", "key").alias("transaction_id"),
        *(F.col(f"m.{c}").alias(c) for c in _TEXTS),
        F.col("m.amount").try_cast(AMOUNT).alias("amount"),
        F.col("m.is_fraud").alias("is_fraud"),
        F.lit(-1).alias("sign"),
    )
    both = expected.unionByName(found)
    balance = both.groupBy(*(c for c in both.columns if c != "sign")).agg(F.sum("sign").alias("n"))
    missing = F.sum(F.greatest("n", F.lit(0)))
    unexpected = F.sum(F.greatest(-F.col("n"), F.lit(0)))
    return (
        balance.where(F.col("n") != 0)
        .groupBy("transaction_id")
        .agg(missing.cast("long").alias("missing_count"), unexpected.cast("long").alias("unexpected_count"))
    )
