"""Publishes the feed page by page, with a log of positions as its only state.

A page is published first and its position stored after. A stop between the two leaves
the log behind the topic; the next run then publishes the same page under the same
number, and readers of a file topic take the newest attempt of each page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.sources import batches
from cardlake.sources.topic import TOPIC, FileTopic
from cardlake.streaming import feed

LOG_SCHEMA = T.StructType(
    [
        T.StructField("run", T.IntegerType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("message_count", T.LongType()),
        T.StructField("position_created_at", T.TimestampNTZType()),
        T.StructField("position_transaction_id", T.StringType()),
    ]
)


def read_log(spark: SparkSession, location: str) -> DataFrame:
    """The stored position of every published page."""
    return batches.read_batches(spark, location, LOG_SCHEMA)


def publish_pages(
    spark: SparkSession,
    tx: DataFrame,
    users: DataFrame,
    sink: FileTopic,
    log_location: str,
    limit: int = feed.PAGE_LIMIT,
    max_pages: int | None = None,
) -> None:
    """Continues after the last stored position, for ``max_pages`` pages or until caught up.

    A bounded run takes one page at a time from the table. An unbounded one cuts all that
    is left into pages at once and publishes them as a unit, so its time doesn't grow with
    the number of pages. Runs are numbered in the log; one with nothing to publish leaves
    no trace.
    """
    newest = batches.latest_batch(spark, log_location)
    last = spark.read.schema(LOG_SCHEMA).parquet(newest).orderBy(F.desc("page")).first() if newest else None
    run = last["run"] + 1 if last else 1
    published = 0
    while max_pages is None or published < max_pages:
        page = last["page"] + 1 if last else 1
        at = (last["position_created_at"], last["position_transaction_id"]) if last else (None, None)
        if max_pages is None:
            rows = feed.feed_candidates(tx.where(feed.after(*at)), users).persist()
        else:
            rows = feed.feed_extract_page(tx, users, *at, limit).persist()
        try:
            if rows.isEmpty():
                return
            messages = feed.encode_events(rows).select(F.lit(TOPIC).alias("topic"), "key", "value")
            batches.write_batch(messages, sink.path, page)
            if max_pages is None:
                paged = feed.assign_pages(rows, limit, first_page=page, each_copy=False)
            else:
                paged = rows.withColumns({"page": F.lit(page), "n": F.lit(1)})
            ends = paged.groupBy("page").agg(F.sum("n").alias("n"), F.max(feed.position()).alias("p"))
            log = ends.select(F.lit(run), F.col("page").cast("int"), "n", "p.created_at", "p.transaction_id").toDF(*LOG_SCHEMA.names)
            path = batches.write_batch(log, log_location, page)
        finally:
            rows.unpersist()
        if max_pages is None:
            return
        last = spark.read.schema(LOG_SCHEMA).parquet(path).first()
        published += 1
