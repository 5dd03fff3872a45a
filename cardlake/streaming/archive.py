"""A raw archive of the topic: every record as it came, by day, in few files.

Each micro-batch is written as it arrives, split by day. Compaction then rewrites the days
that new batches touched, and marks in the same commit up to which batch the compacted days
reach. Readers take the compacted days and the batches after that mark, so they see every
record once at any time, and a batch that is replayed after its compaction is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardlake.schemas import EVENTS_SCHEMA
from cardlake.sources import batches, day_table, fs
from cardlake.sources.topic import FileTopic, KafkaTopic, subscribe_events

ROWS_PER_FILE = 1_000_000


def start_archive(
    spark: SparkSession,
    source: KafkaTopic | FileTopic,
    root: str,
    available_now: bool = True,
    interval: str = "1 minute",
    compact_every: int = 60,
) -> StreamingQuery:
    """Archives the topic under ``root``, and compacts after every ``compact_every`` batches."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("day", day_table.day_of("timestamp"))
        batches.write_batch(dated, f"{root}/arrived", batch_id, partition_by=("day",))
        if (batch_id + 1) % compact_every == 0:
            compact_archive(batch.sparkSession, root)

    writer = subscribe_events(spark, source).writeStream.option("checkpointLocation", f"{root}/_checkpoint").foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _new_batches(spark: SparkSession, root: str, mark: int | None) -> dict[int, str]:
    return batches.committed_batches(spark, f"{root}/arrived", after=-1 if mark is None else mark)


def _read(spark: SparkSession, parent: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], EVENTS_SCHEMA).withColumn("file", F.lit(""))
    rows = spark.read.schema(EVENTS_SCHEMA).option("basePath", parent).parquet(*folders)
    return rows.select(*EVENTS_SCHEMA.names, F.col("_metadata.file_path").alias("file"))


def _read_parts(spark: SparkSession, root: str, compacted: list[str], arrived: list[str]) -> DataFrame:
    return _read(spark, f"{root}/days/data", compacted).unionByName(_read(spark, f"{root}/arrived", arrived))


def compact_archive(spark: SparkSession, root: str) -> list[str]:
    """Rewrites the days that batches since the last compaction touched, as one file per
    started million records; returns these days. Other days keep their files."""
    manifest, mark = day_table.read_marked(spark, f"{root}/days")
    new = _new_batches(spark, root, mark)
    touched = sorted({name[4:] for path in new.values() for name in fs.list_dirs(spark, path) if name.startswith("day=")})
    if touched:
        compacted = [manifest[day][0] for day in touched if day in manifest]
        rows = _read_parts(spark, root, compacted, list(new.values())).drop("file")
        day_table.replace_days(rows, "timestamp", touched, f"{root}/days", mark=max(new), rows_per_file=ROWS_PER_FILE)
    return touched


def _read_with_files(spark: SparkSession, root: str) -> DataFrame:
    manifest, mark = day_table.read_marked(spark, f"{root}/days")
    return _read_parts(spark, root, [path for path, _ in manifest.values()], list(_new_batches(spark, root, mark).values()))


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every record once, unchanged."""
    return _read_with_files(spark, root).drop("file")


def archive_days(spark: SparkSession, root: str) -> DataFrame:
    """Per day of the archive: records, bytes of their values, and files."""
    per_file = _read_with_files(spark, root).groupBy(F.to_date("timestamp").alias("archive_date"), "file").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.octet_length("value")).alias("bytes")
    )
    return per_file.groupBy("archive_date").agg(
        F.sum("records").alias("record_count"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.count(F.lit(1)).alias("file_count"),
    )
