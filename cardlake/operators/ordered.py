"""Order-dependent computations without funnelling rows through one task.

A global row number or a running sum over a total order would naively be a
window with no partition, which moves every row into one task. Here the rows
are range-partitioned and sorted within each partition; per-partition totals
(one row per partition, so bounded by the partition count, not the data) give
each partition its starting offset, and the rows are finished inside their own
partitions. The partitioned intermediate is checkpointed to the shared
checkpoint folder so that the numbering stays fixed if a stage is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.session import shared_root


def with_global_ordinal(df: DataFrame, order: Sequence[Column], name: str = "ordinal") -> DataFrame:
    """Add ``name``: 1..N in the given order, which must be a total order."""
    shared_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_partition = ranged.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first_mid")
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_partition.select(
        "_pid", "_first_mid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_start") + F.col("_mid") - F.col("_first_mid") + F.lit(1))
        .drop("_pid", "_mid", "_first_mid", "_start")
    )


def running_sums(
    df: DataFrame, order_col: str, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Replace each value column by its running sum within the group, in
    ``order_col`` order (unique within a group), up to and including the row."""
    shared_root(df.sparkSession)
    ranged = df.repartitionByRange(order_col).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    local_w = (
        Window.partitionBy("_pid", *group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged.select(
        *[c for c in ranged.columns if c not in value_cols],
        *[F.sum(v).over(local_w).alias(v) for v in value_cols],
    )
    totals = ranged.groupBy("_pid", *group_cols).agg(*[F.sum(v).alias(v) for v in value_cols])
    carry_w = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        F.col("_pid").alias("_c_pid"),
        *[F.col(g).alias(f"_c_{g}") for g in group_cols],
        *[F.sum(v).over(carry_w).alias(f"_carry_{v}") for v in value_cols],
    )
    cond = local["_pid"] == carry["_c_pid"]
    for g in group_cols:
        cond = cond & local[g].eqNullSafe(carry[f"_c_{g}"])
    joined = local.join(carry, cond, "left")
    out = joined.select(
        *[c for c in local.columns if c not in value_cols and c != "_pid"],
        *[(F.col(v) + F.coalesce(F.col(f"_carry_{v}"), F.lit(0))).alias(v) for v in value_cols],
    )
    return out
