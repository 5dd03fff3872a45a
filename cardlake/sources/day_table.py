"""A stored table that is replaced day by day.

Rows lie in one folder per day. A manifest names the folder that holds each day now::

    <root>/data/v=<stamp>/day=<YYYY-MM-DD>/part-*.parquet
    <root>/manifest/v=<stamp>/part-*.parquet          day, path, version, mark

An update writes the new rows of its days, then one manifest in which those days point
to them and all others stay as they are. Readers take the newest committed manifest, so
they see an update whole or not at all, and untouched days keep their files. An update can
leave a mark in the manifest: how much of its source the table holds from then on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.sources import fs, layers

NO_DAY = "none"
MANIFEST_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("day", "path", "version")] + [T.StructField("mark", T.LongType())]
)


def day_of(column: str) -> Column:
    """The stored day of a row, by its time in ``column``."""
    return F.coalesce(F.date_format(column, "yyyy-MM-dd"), F.lit(NO_DAY))


def read_marked(spark: SparkSession, root: str) -> tuple[dict[str, tuple[str, str]], int | None]:
    """The manifest and its mark, which belong together."""
    try:
        path = layers.latest_version(spark, f"{root}/manifest")
    except layers.NoCommittedVersion:
        return {}, None
    rows = spark.read.schema(MANIFEST_SCHEMA).parquet(path).collect()
    return {r["day"]: (r["path"], r["version"]) for r in rows}, rows[0]["mark"] if rows else None


def read_manifest(spark: SparkSession, root: str) -> dict[str, tuple[str, str]]:
    """Per stored day, the folder with its rows and the version that wrote it. Empty
    before the first update. A manifest has one row per day, so it is small."""
    return read_marked(spark, root)[0]


def in_few_files(rows: DataFrame, rows_per_file: int) -> DataFrame:
    """Lays out rows with a ``day`` so that each day is written as one file per started
    ``rows_per_file`` rows on average. The counts have one row per day."""
    files = rows.groupBy("day").agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("_files"))
    part = F.pmod(F.xxhash64(*rows.columns), F.col("_files"))
    return rows.join(F.broadcast(files), "day").repartition("day", part).select(*rows.columns)


def replace_days(
    rows: DataFrame,
    day_column: str,
    days: list[str] | None,
    root: str,
    mark: int | None = None,
    rows_per_file: int | None = None,
) -> str:
    """Stores ``rows`` as all rows of ``days`` (``YYYY-MM-DD``); returns the new version.

    Days without rows leave the table. ``None`` replaces the whole table. Rows without a
    day are kept under ``NO_DAY``. ``rows_per_file`` fixes the number of files of a day;
    without it, files have about the session's advisory size.
    """
    spark = rows.sparkSession
    dated = rows.withColumn("day", day_of(day_column))
    laid_out = in_few_files(dated, rows_per_file) if rows_per_file else dated.hint("rebalance", "day")
    path, _ = layers.write_version(laid_out, f"{root}/data", partition_by=["day"])
    version = path.rsplit("/", 1)[-1]
    manifest = {} if days is None else {d: entry for d, entry in read_manifest(spark, root).items() if d not in set(days)}
    for folder in fs.list_dirs(spark, path):
        if folder.startswith("day="):
            manifest[folder[4:]] = (f"{path}/{folder}", version)
    listed = spark.createDataFrame([(d, *entry, mark) for d, entry in manifest.items()], MANIFEST_SCHEMA)
    layers.write_version(listed.coalesce(1), f"{root}/manifest")
    return version


def read_days(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All stored rows, with the columns of ``schema``."""
    folders = [path for path, _ in read_manifest(spark, root).values()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
