"""How many tokens a corpus holds under every context limit.

Documents are counted by their encoded length. From that exact histogram, sums
from the long end answer any question about lengths without another look at the
texts: documents and tokens in all, quantiles, and the tokens that remain when
every document is cut at a limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.llm.bpe import BytePairCodec, load_codec
from cardlake.llm.tables import keep, read_table

# Lengths summed together before the sums of such groups are summed.
LENGTHS_PER_GROUP = 1024


def token_lengths(docs: DataFrame, codec: BytePairCodec, text_column: str = "text") -> DataFrame:
    """``n_tokens`` of every row; NULL and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [len(ids) // 4 for ids in shared.value.encode(t or "" for t in batch.column(0).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], names=["n_tokens"])

    return docs.select(text_column).mapInArrow(measure, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per length that occurs in ``n_tokens``, with its suffix sums.

    * ``n_docs``: documents of this length
    * ``docs_from``, ``tokens_from``: documents at least this long, and their tokens
    * ``truncated_total``: tokens that remain if documents are cut at this length
    * ``quantile``: share of documents up to this length

    An empty input gives no rows; rows without a length are not counted.
    """
    counts = keep(
        lengths.where(F.col("n_tokens").isNotNull()).groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs")),
        "length-histogram",
    ).withColumn("group", F.floor(F.col("n_tokens") / LENGTHS_PER_GROUP))
    tokens = F.col("n_docs") * F.col("n_tokens")
    groups = counts.groupBy("group").agg(F.sum("n_docs").alias("docs"), F.sum(tokens).alias("tokens"))
    longer = Window.orderBy(F.desc("group")).rowsBetween(Window.unboundedPreceding, -1)
    later = groups.select(
        "group",
        F.coalesce(F.sum("docs").over(longer), F.lit(0)).alias("later_docs"),
        F.coalesce(F.sum("tokens").over(longer), F.lit(0)).alias("later_tokens"),
    )
    within = Window.partitionBy("group").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, 0)
    every = groups.agg(F.sum("docs").alias("all_docs"), F.sum("tokens").alias("all_tokens"))
    summed = (
        counts.withColumn("docs_within", F.sum("n_docs").over(within))
        .withColumn("tokens_within", F.sum(tokens).over(within))
        .join(later, "group")
        .join(F.broadcast(every))  # one row
    )
    docs_from = F.col("docs_within") + F.col("later_docs")
    tokens_from = F.col("tokens_within") + F.col("later_tokens")
    return summed.select(
        "n_tokens",
        "n_docs",
        docs_from.alias("docs_from"),
        tokens_from.alias("tokens_from"),
        (F.col("all_tokens") - tokens_from + docs_from * F.col("n_tokens")).alias("truncated_total"),
        ((F.col("all_docs") - docs_from + F.col("n_docs")) / F.col("all_docs")).alias("quantile"),
    )


def totals_at(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Per context limit: documents that are longer, and tokens if all are cut there."""
    spark = histogram.sparkSession
    wanted = spark.createDataFrame([(n,) for n in limits], "context_limit long")
    longer = F.col("n_tokens") > F.col("context_limit")
    return (
        histogram.join(F.broadcast(wanted))
        .groupBy("context_limit")
        .agg(
            F.coalesce(F.sum(F.when(longer, F.col("n_docs"))), F.lit(0)).alias("docs_cut"),
            F.sum(F.col("n_docs") * F.least("n_tokens", "context_limit")).alias("truncated_total"),
        )
    )


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact histogram of encoded lengths of all documents."""
    return length_histogram(token_lengths(read_table(spark, data_dir, "documents"), load_codec()))
