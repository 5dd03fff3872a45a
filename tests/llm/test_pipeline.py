import os

import corpus_pipeline
from cardlake.llm.bpe import load_codec
from cardlake.llm.tables import keep


def test_every_stage_keeps_its_contract(spark, data_root):
    for scale in ("sf0.001", "odd"):
        folder = os.path.join(data_root, scale)
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        columns, rows = docs.columns, docs.count()
        for name, stage in corpus_pipeline.STAGES:
            docs = keep(stage(spark, docs, folder), "test")
            assert 0 < docs.count() <= rows, name
            rows = docs.count()
            if name != "encoding":
                assert docs.columns == columns, name
        first = docs.where("ids is not null").first()
        assert "ids" in docs.columns and isinstance(load_codec().decode(first.ids), str)


def test_empty_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = keep(stage(spark, docs, sf0001), "test")
    assert docs.count() == 0


def test_columns_with_clashing_names(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(50)
    names = ["live", "ids", "spans", "row", "grade", "key", "kept", "owner", "component_id"]
    docs = docs.selectExpr("*", *(f"cast(doc_id as string) as {n}" for n in names))
    for name, stage in corpus_pipeline.STAGES:
        docs = keep(stage(spark, docs, sf0001), "test")
        for n in names:
            assert n == "ids" and name == "encoding" or docs.where(f"{n} <> doc_id").count() == 0, (name, n)
