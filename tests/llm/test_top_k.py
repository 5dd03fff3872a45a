import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlake.llm.top_k import top_k


@pytest.mark.parametrize("scale", [64, 10**7])
def test_same_as_all_scores(spark, scale):
    r = np.random.default_rng(4)
    vectors = [(i, [float(x) for x in r.integers(-3, 4, 6) / 8]) for i in range(700)]
    odd = [(1000, None), (1001, [None] * 6), (1002, [float("nan")] * 6), (1003, []), (None, [1.0] * 6), (1020, [float("inf")] + [0.0] * 5)]
    frame = spark.createDataFrame([*vectors, *odd, vectors[0]], "vec_id long, embedding array<float>")
    got = top_k(frame, F.col("vec_id") % 20 == 0, k=7, scale=scale, tile_rows=32).collect()
    matrix = np.floor(np.array([v for _, v in vectors]) * scale).astype(np.int64)
    expected = []
    for q in range(0, 700, 20):
        scores = matrix @ matrix[q]
        order = sorted((i for i in range(700) if i != q), key=lambda i: (-scores[i], i))[:7]
        expected += [(q, n + 1, i, int(scores[i])) for n, i in enumerate(order)]
    assert sorted((x.query_id, x["rank"], x.vec_id, x.score) for x in got) == expected


def test_few_candidates(spark):
    frame = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.vec_id) for r in top_k(frame, F.col("vec_id") == 0).collect()] == [(0, 1)]
    assert top_k(frame.limit(0), F.col("vec_id") == 0).count() == 0


def test_large_components(spark):
    r = np.random.default_rng(6)
    sizes = [1.0, 3e8, 2.0**31, 1e18, -1e18, 3e38]
    vectors = [(i, [float(x) * sizes[i % 7 % 6] for x in r.integers(-3, 4, 4)]) for i in range(300)]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    got = top_k(frame, F.col("vec_id") % 20 == 0, k=5, tile_rows=64).collect()
    whole = [[math.floor(64 * x) for x in v] for _, v in vectors]
    expected = []
    for q in range(0, 300, 20):
        # A score beyond 64 bits counts as the nearest number that fits.
        scores = [min(max(sum(a * b for a, b in zip(whole[q], v, strict=True)), 1 - 2**63), 2**63 - 1) for v in whole]
        order = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:5]
        expected += [(q, n + 1, i, scores[i]) for n, i in enumerate(order)]
    assert sorted((x.query_id, x["rank"], x.vec_id, x.score) for x in got) == expected
