"""Periodic runs against trying every period at every word."""

import random

import numpy as np
import pytest

from cardlake.llm.periodic_runs import WaveletTree, find_runs, periodic_runs, report_runs


def plain_runs(words):
    """Start, length and period of every run, by extending each period on its own."""
    n, spans = len(words), {}
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(24, 3 * q):
                spans.setdefault((start, i + q), q)
    return sorted((a, b - a, q) for (a, b), q in spans.items())


def words_with_runs(r):
    """Made-up words in which some stretches repeat, also inside each other."""
    letters = [str(i) for i in range(r.choice([1, 2, 3, 40]))]
    words = []
    for _ in range(r.randrange(6)):
        part = r.choices(letters, k=r.randrange(1, 60))
        if r.random() < 0.4:
            part = part[:5] * r.randrange(1, 9) + part
        words += part * r.choice([1, 1, 3, 4, 7]) + part[: r.randrange(len(part) + 1)]
    return words


@pytest.mark.parametrize("seed", range(8))
def test_like_trying_every_period(seed):
    r = random.Random(seed)
    texts = [words_with_runs(r) for _ in range(60)]
    values = np.random.default_rng(1).integers(1, 2**63, 100).astype(np.uint64)
    hashes = np.array([values[int(w)] for t in texts for w in t], np.uint64)
    first = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    text, runs = find_runs(hashes, first)
    found = [[] for _ in texts]
    for t, run in zip(text.tolist(), runs.tolist(), strict=True):
        found[t].append(tuple(run))
    for words, own in zip(texts, found, strict=True):
        assert own == plain_runs(words), words


def test_wavelet_tree_successor():
    r = np.random.default_rng(2)
    values = r.permutation(500)
    tree = WaveletTree(values)
    low = r.integers(0, 500, 300)
    high, least = np.minimum(500, low + r.integers(0, 60, 300)), r.integers(0, 520, 300)
    expected = [min([v for v in values[i:j] if v >= x], default=-1) for i, j, x in zip(low, high, least, strict=True)]
    assert tree.successor(low, high, least).tolist() == expected


def test_nulls_spaces_and_repeated_rows(spark):
    loop = "so it goes on " * 10
    rows = [(1, None, "x"), (2, "", "x"), (3, f" \n{loop}\tthe end\x0b", "x"), (3, f" \n{loop}\tthe end\x0b", "x"), (None, "a b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()))
    repeated = (3, [(0, 40, 4)], "so it goes on the end")
    assert found == [(0, [], "a b"), (1, [], ""), (2, [], ""), repeated, repeated]
    assert periodic_runs(docs.limit(0)).collect() == []


def test_report(spark):
    # Two runs of ten periods each: the first one counts.
    text = " ".join(["a b c"] * 10 + ["x"] + ["d e f"] * 10)
    row, none = report_runs(spark.createDataFrame([(1, text), (2, "a")], "doc_id long, text string")).sort("doc_id").collect()
    assert row[1:6] == (2, 0, 30, 3, 10000)
    assert none[1:6] == (0, None, None, None, None)
    assert None not in none[6:]


def test_one_word_very_often(spark):
    docs = spark.createDataFrame([(1, "la " * 200_000)], "doc_id long, text string")
    assert [(tuple(r.runs[0]), r.collapsed) for r in periodic_runs(docs).collect()] == [((0, 200_000, 1), "la")]
