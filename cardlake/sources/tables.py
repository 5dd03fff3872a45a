"""Readers of the service's tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.schemas import COMMITS_SCHEMA, EVENTS_SCHEMA, RATES_SCHEMA, TRANSACTIONS_SCHEMA, USERS_SCHEMA

USERS_TABLE = "pay_users"
TRANSACTIONS_TABLE = "pay_transactions"
EVENTS_TABLE = "pay_events"
COMMITS_TABLE = "pay_commits"
RATES_TABLE = "pay_rates"

SCHEMAS = {
    USERS_TABLE: USERS_SCHEMA,
    TRANSACTIONS_TABLE: TRANSACTIONS_SCHEMA,
    EVENTS_TABLE: EVENTS_SCHEMA,
    COMMITS_TABLE: COMMITS_SCHEMA,
    RATES_TABLE: RATES_SCHEMA,
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table of ``data_dir`` (``<data_dir>/<table>.parquet``) with its schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, USERS_TABLE)


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRANSACTIONS_TABLE)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EVENTS_TABLE)


def stream_path(data_dir: str, name: str) -> str:
    """Path of a table for a file stream. A stream reads folders, and a pattern is
    taken for one whether the table is a single file or a folder of part files."""
    return f"{data_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"
