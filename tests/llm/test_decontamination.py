"""The pattern search against a word-by-word search, on texts made up for the test."""

import random
import re

import pytest
from pyspark.sql import functions as F

from cardlake.llm.decontamination import find_contamination, keep_clean

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def slow_search(docs, benchmark, size):
    windows = {}
    for item, text in benchmark:
        w = words(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(item)
    for doc, text in docs:
        w, hit, items = words(text), set(), set()
        for i in range(len(w)):
            for n in range(1, size + 1):
                if i + n <= len(w) and (found := windows.get(tuple(w[i : i + n]))):
                    hit.update(range(i, i + n))
                    items |= found
        yield doc, len(w), len(hit), sorted(str(x) for x in items if x is not None)


def made_up_tables():
    r = random.Random(5)
    vocabulary = ["a", "of", "The", "Æther", "x9", "naïve", "longer-word", "word", "ha"]
    text = lambda n: r.choice([" ", "  ", ", "]).join(r.choice(vocabulary) for _ in range(n))
    benchmark = [(i, text(r.choice([1, 3, 4, 5, 9, 14]))) for i in range(12)]
    benchmark = [b for b in benchmark if len(words(b[1])) > 2] + [(90, None), (91, ""), (92, "?!"), (None, "solo item here now")]
    docs = [(i, text(r.randrange(0, 60))) for i in range(60)]
    docs += [(100 + i, text(5) + " " + (b[1] or "") + " " + text(3)) for i, b in enumerate(benchmark)]
    docs += [(200, None), (201, ""), (200, None), (None, "solo item here now"), (202, "x " * 5000 + benchmark[0][1])]
    return docs, benchmark


@pytest.mark.parametrize("pass_bytes", [8 << 20, 60])
def test_same_as_slow_search(spark, pass_bytes):
    docs, benchmark = made_up_tables()
    found = find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(benchmark, "item_id long, text string"),
        window_words=4,
        pass_bytes=pass_bytes,
    )
    got = sorted(((r.doc_id, r.n_words, r.n_hit, list(r["items"])) for r in found.collect()), key=str)
    expected = sorted(slow_search(docs, benchmark, 4), key=str)
    assert got == expected
    assert 0 < sum(r[2] > 0 for r in expected) < len(expected)


def test_clean_documents_stay(spark):
    docs, benchmark = made_up_tables()
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("items", F.lit("own column"))
    kept = keep_clean(frame, spark.createDataFrame(benchmark, "item_id long, text string"), window_words=4)
    assert kept.columns == frame.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted(
        (d for d, _, hit, _ in slow_search(docs, benchmark, 4) if not hit), key=str
    )


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(docs, none).first().n_hit == 0
    assert find_contamination(docs.limit(0), none).count() == 0
