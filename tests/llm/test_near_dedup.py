"""Components against comparing all pairs, on texts made up for the test."""

import random

import pytest

from cardlake.llm import near_dedup
from cardlake.llm.components import connected_components


def made_up_texts():
    r = random.Random(6)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(3))
    texts = [None, "", " \n", "one", "ONE", "one two", "One two", "Émile a b c d", "émile a b c d"]
    for _ in range(12):
        base = [word() for _ in range(r.randrange(20, 120))]
        texts.append(" ".join(base))
        for _ in range(12):  # copies around the threshold
            copy = list(base)
            for _ in range(r.randrange(4)):
                copy[r.randrange(len(copy))] = word().upper()
            texts.append("  ".join(copy))
    return [*texts, *texts[20:25]]


def slow_components(rows, words, percent):
    def shingles(text):
        w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        return {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()

    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


@pytest.mark.parametrize("open_pairs", [4, -1])
def test_same_as_all_pairs(spark, monkeypatch, open_pairs):
    monkeypatch.setattr(near_dedup, "OPEN_PAIRS_PER_CLASS", open_pairs)
    rows = list(enumerate(made_up_texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs, 4).collect()}
    expected = slow_components(rows, 4, 80)
    assert got == expected
    assert 15 < sum(k for _, _, k in expected.values()) < len(rows) - 20


def test_rare_shingles_meet_in_every_similar_pair(spark):
    # A passage that all quote, with more or fewer words of their own around it.
    r = random.Random(8)
    passage = [f"said{i}" for i in range(80)]
    quotes = [" ".join([*passage, *(f"own{i}x{n}" for n in range(r.randrange(5, 40)))]) for i in range(60)]
    rows = list(enumerate([t for t in made_up_texts()[9:] if t] + quotes))
    texts = spark.createDataFrame(rows, "class long, text string")
    found = {(p.a, p.b) for p in near_dedup._rare_pairs(texts.select("class", texts["class"].alias("component")), texts, 4, 80).collect()}
    sets = [near_dedup.exact_set(t, 4) for _, t in rows]
    pairs = [(i, j) for i in range(len(sets)) for j in range(i + 1, len(sets))]
    similar = {(i, j) for i, j in pairs if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])}
    assert similar <= found
    first = len(rows) - len(quotes)
    assert {p for p in found if p[0] >= first} == {p for p in similar if p[0] >= first}


def test_odd_rows(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (2, "a b c d e f", "y"), (None, "a b c d e f", "z"), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    left = near_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id for r in left.collect()), key=str) == [1, 1, 3, None]
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    edges = spark.createDataFrame([*path, *star, (5, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {7: 7} | {i: 7 for i in range(200, 260)}


def test_posterior_limits_rise():
    limits = near_dedup.least_matches(80, 1e-7)
    assert limits == sorted(limits) and 8 < limits[0] < 0.8 * near_dedup.BATCH
