"""Global numbering and running sums without a single-partition window."""

import random

from pyspark.sql import functions as F

from cardlake.operators.ordered import running_sums, with_global_ordinal


def test_global_ordinal_matches_sorted_position(spark, many_partitions):
    rng = random.Random(3)
    rows = [(rng.randint(0, 50), f"k{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(6)
    numbered = with_global_ordinal(df, [F.asc("a"), F.asc("b")])
    out = numbered.collect()
    expected = {r: i + 1 for i, r in enumerate(sorted(rows))}
    assert len(out) == len(rows)
    assert all(expected[(r["a"], r["b"])] == r["ordinal"] for r in out)


def test_running_sums_match_python(spark, many_partitions):
    rng = random.Random(5)
    rows = [(i, rng.choice(["x", "y", "z", None]), rng.randint(-5, 9)) for i in range(2000)]
    df = spark.createDataFrame(rows, "o long, g string, v long").repartition(5)
    out = {r["o"]: r["v"] for r in running_sums(df, "o", ["g"], ["v"]).collect()}
    acc = {}
    for o, g, v in rows:
        acc[g] = acc.get(g, 0) + v
        assert out[o] == acc[g]
    flat = {r["o"]: r["v"] for r in running_sums(df.drop("g"), "o", [], ["v"]).collect()}
    total = 0
    for o, _, v in rows:
        total += v
        assert flat[o] == total
