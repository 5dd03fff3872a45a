from pyspark.sql import functions as F

from cardlake.llm.quality_classifier import document_grade, keep_good, score_documents, train


def test_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    graded = labels.select("doc_id", document_grade(F.col("quality"), F.col("toxic")).alias("grade"))
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(3))
    model = train(graded.where(fold > 0), docs)
    held_out = docs.join(graded.where(fold == 0), "doc_id")
    rows = score_documents(held_out, model).select("grade", "expected_grade", "tail_chances").collect()
    right = [(r.tail_chances[-1] >= 0.5) == (r.grade == 2) for r in rows]
    assert len(rows) > 1000 and sum(right) / len(right) > 0.97
    assert all(r.tail_chances[0] >= r.tail_chances[1] for r in rows)


def test_odd_rows(spark):
    texts = {i: f"plain good words {i}" if i % 2 else f"AWFUL!! NOISE!! {i}" for i in range(100)}
    texts |= {200: None, 201: "", 202: "plain " * 30000}
    docs = spark.createDataFrame([(i, t, "x") for i, t in [*texts.items()] * 2], "doc_id long, text string, expected_grade string")
    graded = [(i, i % 2, 0) for i in range(0, 80)]
    labels = spark.createDataFrame([*graded, (200, None, None), (300, 1, 0)], "doc_id long, quality int, toxic int")
    kept = keep_good(docs, labels)
    assert kept.schema == docs.schema
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i < 200) == sorted([*range(1, 100, 2)] * 2)
    assert keep_good(docs, labels.limit(0)).count() == docs.count()
    assert keep_good(docs.limit(0), labels).count() == 0


def test_one_grade_only(spark):
    docs = spark.createDataFrame([(i, f"made up words {i}") for i in range(30)], "doc_id long, text string")
    for quality, toxic, stay in ((0, 1, 0), (0, 0, 0), (1, 0, 30)):
        labels = spark.createDataFrame([(i, quality, toxic) for i in range(20)], "doc_id long, quality int, toxic int")
        assert keep_good(docs, labels).count() == stay
