from pyspark.sql import functions as F

from cardlake.llm.sharding import jump_shard, shard_documents


def test_rows_move_only_to_the_new_shard(spark):
    keys = spark.range(20000).select("id", *[jump_shard(F.col("id"), n).alias(f"s{n}") for n in (1, 7, 8, 9, 100)])
    rows = keys.collect()
    assert {r.s1 for r in rows} == {0}
    for old, new in ((7, 8), (8, 9)):
        moved = [r for r in rows if r[f"s{old}"] != r[f"s{new}"]]
        assert all(r[f"s{new}"] == old for r in moved)
        assert abs(len(moved) / len(rows) - 1 / new) < 0.02
    for n in (8, 100):
        sizes = [sum(r[f"s{n}"] == s for r in rows) for s in range(n)]
        assert min(sizes) > 0.6 * len(rows) / n and max(sizes) < 1.4 * len(rows) / n


def test_slots_sizes_and_odd_rows(spark):
    rows = [(i, "tëxt" * (i % 5), "own") for i in range(300)] + [(7, None, "own")] * 3 + [(None, "x", None), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    got = shard_documents(docs, shards=4).collect()
    assert len(got) == len(rows)
    for s in range(4):
        slots = sorted(r.slot for r in got if r.shard == s)
        assert slots == list(range(len(slots)))
    assert sorted(r["size"] for r in got) == sorted(len((t or "").encode()) + 1 for _, t, _ in rows)
    assert len({r.shard for r in got if r.doc_id == 7}) == 1
    assert all(r.text_crc32 == 0 for r in got if r["size"] == 1)
    assert shard_documents(docs.limit(0)).count() == 0
