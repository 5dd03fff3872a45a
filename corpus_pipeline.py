"""Turns raw documents into token ids for training, stage by stage.

Each stage takes what the one before it kept, as a written table:

1. ``quality``: documents that are likely toxic or poor go.
2. ``near_duplicates``: of each group of near-identical documents one stays.
3. ``decontamination``: documents that hold a benchmark passage go.
4. ``secrets``: credentials that look live are masked in the text.
5. ``encoding``: texts become token ids.

``run`` applies them to the tables ``documents``, ``labels`` and ``benchmark`` of a
folder. Every stage keeps the columns of ``documents``; the last replaces ``text``
by ``ids``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.llm import bpe, decontamination, near_dedup, quality_classifier, secret_scan
from cardlake.llm.tables import keep, read_table


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality_classifier.keep_good(docs, read_table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.keep_clean(docs, read_table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return secret_scan.redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return bpe.encode_documents(docs, bpe.load_codec())


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontaminate),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``, each written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
