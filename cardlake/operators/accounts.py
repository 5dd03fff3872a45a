"""People who hold several accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions import lower_trimmed
from cardlake.operators.components import linked_groups
from cardlake.session import shared_root

IDENTIFIERS = ("email", "username")


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """Users that share an email or a username, directly or through other accounts:
    ``user_id``, ``group_id`` (the group's smallest user_id) and ``group_size``.

    Outer spaces and case don't count. Empty values link nobody, and an email never links
    to a username. Every holder of a shared value is linked to its first holder only, so
    a value that many accounts share gives as many links as it has holders.
    """
    shared_root(users.sparkSession)
    values = [F.struct(F.lit(c).alias("kind"), lower_trimmed(c).alias("value")) for c in IDENTIFIERS]
    held = users.select("user_id", F.inline(F.array(*values))).where(F.col("value") != "")
    first = held.groupBy("kind", "value").agg(F.min("user_id").alias("first"), F.max("user_id").alias("last"))
    shared = first.where(F.col("first") != F.col("last")).drop("last").checkpoint()
    groups = linked_groups(held.join(shared, ["kind", "value"]).select(F.col("user_id").alias("a"), F.col("first").alias("b")))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")).checkpoint()
    return groups.join(sizes, "group_id").select(F.col("node").alias("user_id"), "group_id", "group_size")


DUPLICATE_ACCOUNTS_SQL = """
WITH RECURSIVE v AS (
  SELECT user_id, 'email' AS kind, lower(trim(email, ' ')) AS value FROM pay_users
  UNION ALL SELECT user_id, 'username', lower(trim(username, ' ')) FROM pay_users),
links AS (
  SELECT DISTINCT a.user_id AS a, b.user_id AS b
  FROM v a JOIN v b USING (kind, value) WHERE value <> '' AND a.user_id <> b.user_id),
reach AS (
  SELECT a, b FROM links
  UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a)
SELECT a AS user_id, min(b) AS group_id, count(*) AS group_size FROM reach GROUP BY a
"""
