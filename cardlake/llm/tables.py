"""Reading the document tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.session import new_run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared location and read it back.

    A result that several later steps use is so computed once, its lineage is
    cut, and a lost executor costs none of it.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_key(id_column: str, text_column: str) -> Column:
    """Names a row by its id and text, so that rows sharing an id stay apart."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"))
