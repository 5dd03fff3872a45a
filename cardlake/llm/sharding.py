"""Consistent shards for documents by jump hashing.

A key's shard depends on the key and the number of shards alone. When a shard
is appended, a row either stays or moves to the new shard, and no ring table is
kept. The walk is that of the jump consistent hash: from bucket ``b`` the next
jump goes to ``floor((b + 1) / u)``, with ``u`` a uniform number that key and
``b`` determine; the last bucket below the shard count is the answer.

Only DataFrame functions run here: no Python touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.llm.tables import read_table

# Jumps grow about twofold each time, so walks of more steps than this are very
# rare; those go on for as many steps as there are shards.
USUAL_STEPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards`` - 1 of ``key``, of any type; NULL keys share one shard."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def step(state: Column, _: Column) -> Column:
        here = state["next"]
        uniform = (F.shiftrightunsigned(F.xxhash64(key, here), 11) + 1) / F.lit(float(2**53))
        jump = F.least(F.floor((here + 1) / uniform), F.lit(shards)).cast("long")
        more = here < shards
        return F.struct(
            F.when(more, here).otherwise(state["at"]).alias("at"),
            F.when(more, jump).otherwise(here).alias("next"),
        )

    def walk(state: Column, steps: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), state, step)

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    end = walk(start, min(shards, USUAL_STEPS))
    if shards > USUAL_STEPS:
        end = F.when(end["next"] < shards, walk(end, shards - USUAL_STEPS)).otherwise(end)
    return end["at"].cast("int")


def number_rows(rows: DataFrame, group: str, order: list[str], pieces: int) -> DataFrame:
    """Adds ``slot``, which counts the rows of each ``group`` from 0 without gaps.

    Each group is cut into ``pieces`` by a hash of the ordering columns; rows are
    numbered within a piece, and the sizes of the pieces before it are added. So
    no task sees a whole group, however few groups there are.
    """
    piece = F.pmod(F.xxhash64(*order), F.lit(pieces)).cast("int")
    cut = rows.withColumn("__piece", piece)
    sizes = cut.groupBy(group, "__piece").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(group).orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "__piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__before"))
    within = F.row_number().over(Window.partitionBy(group, "__piece").orderBy(*order))
    return (
        cut.withColumn("__within", within)
        .join(offsets, [group, "__piece"])
        .withColumn("slot", (F.col("__before") + F.col("__within") - 1).cast("long"))
        .drop("__piece", "__within", "__before")
    )


def shard_documents(docs: DataFrame, shards: int = 8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: id, size in bytes plus one, checksum, shard, slot in the shard, and
    the shard it would have if one more were appended.

    A NULL text has size 1 and checksum 0, as an empty one. Rows with one id
    share a shard and have slots of their own.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    key = F.col("doc_id")
    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).cast("long").alias("text_crc32"),
    )
    rows = rows.withColumn("shard", jump_shard(key, shards))
    pieces = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return number_rows(rows, "shard", ["doc_id", "text_crc32", "size"], pieces).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        jump_shard(key, shards + 1).alias("grown_shard"),
    )


def sharding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards, with their place if a ninth were added."""
    return shard_documents(read_table(spark, data_dir, "documents"))
