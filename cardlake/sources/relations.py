"""Relations that SQL clients read by name, whichever session published them.

A relation is written as a new version, and a permanent view of the session catalog is
then pointed at it. With a metastore the names outlast the application, too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardlake.sources import layers


def publish_relation(df: DataFrame, name: str, location: str) -> tuple[DataFrame, int]:
    """Stores ``df`` under ``location`` and publishes it as ``name``, in place of what had
    that name; returns the stored rows and their number.

    The name changes over in one step, after the write. A temporary view of this session
    with the same name would hide the relation, and is dropped.
    """
    spark = df.sparkSession
    path, count = layers.write_version(df, location)
    spark.catalog.dropTempView(name)
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{path}`")
    return spark.read.schema(df.schema).parquet(path), count
