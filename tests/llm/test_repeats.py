"""Both ways to remove repeated passages against counting every window."""

import random
import time
from collections import Counter

import numpy as np
import pytest

from cardlake.llm import repeats, substring_dedup, suffix_array_dedup


def made_up_texts():
    r = random.Random(8)
    vocabulary = ["a", "bé", "of", "word", "and", "the", "x😀"]
    text = lambda n: "".join(r.choice(vocabulary) + r.choice([" ", " ", "  ", "\n"]) for _ in range(n))
    shared = text(60)
    texts = [text(r.randrange(120)) for _ in range(40)]
    texts += [text(r.randrange(30)) + shared[r.randrange(40) :] + text(r.randrange(30)) for _ in range(60)]
    # Passages around the width of the windows, each in two texts.
    for n in range(4, 9):
        words = " ".join(f"w{n}{i}" for i in range(n))
        texts += [f"p{n} {words} q{n}", f"r{n} {words} s{n}"]
    for n in range(36, 46):
        texts += [f"{n}<{chr(60 + n) * n}>", f"{n}({chr(60 + n) * n})"]
    return [*texts, *texts[:5], None, "", None, "same " * 900, "ab" * 700, "short"]


def slow_removal(texts, width):
    """Symbols left of each text, and how many went."""
    counts = Counter(tuple(t[i : i + width]) for t in texts for i in range(len(t) - width + 1))
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - width + 1):
            if counts[tuple(t[i : i + width])] > 1:
                gone[i : i + width] = [True] * width
        yield [s for s, g in zip(t, gone, strict=True) if not g], sum(gone)


@pytest.mark.parametrize("shared_runs", [2000, 3])
def test_words(spark, monkeypatch, shared_runs):
    monkeypatch.setattr(repeats, "SHARED_RUNS", shared_runs)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(docs, width=6).collect()}
    expected = list(slow_removal([(t or "").split() for t in texts], 6))
    assert len(got) == len(texts)
    for i, (left, removed) in enumerate(expected):
        assert (got[i].kept, got[i].n_removed) == (" ".join(left), removed), i
    assert 0 < sum(n for _, n in expected) < sum(len((t or "").split()) for t in texts)


@pytest.mark.parametrize("shared_runs", [2000, 3])
def test_bytes(spark, monkeypatch, shared_runs):
    monkeypatch.setattr(repeats, "SHARED_RUNS", shared_runs)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in suffix_array_dedup.remove_repeats(docs, width=40).collect()}
    for i, (left, removed) in enumerate(slow_removal([(t or "").encode() for t in texts], 40)):
        assert (bytes(got[i].kept), got[i].n_removed) == (bytes(left), removed), i


def test_repeated_ids_and_empty_table(spark):
    rows = [(1, "one two three four five six seven"), (1, "other words"), (None, "one two three four five six seven")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = substring_dedup.remove_repeats(docs, width=3).collect()
    assert sorted((str(r.doc_id), r.kept) for r in got) == [("1", ""), ("1", "other words"), ("None", "")]
    assert substring_dedup.remove_repeats(docs.limit(0)).count() == 0
    assert suffix_array_dedup.remove_repeats(docs.limit(0)).count() == 0


def test_maximal_repeats_have_all_occurrences():
    runs = [b"xabcabcy", b"zabcabcw", b"abc"]
    joined = b"\0".join(runs)
    order, groups, _ = suffix_array_dedup.maximal_repeats(runs, 3)
    found = {joined[order[i] : order[i] + n]: sorted(order[i:j].tolist()) for n, i, j in groups}
    assert found == {b"abcabc": [1, 10], b"abc": [1, 4, 10, 13, 18]}


def test_long_periodic_bytes_take_seconds():
    runs = [b"a" * 1_000_000, b"xy" * 100_000]
    began = time.process_time()
    marks = suffix_array_dedup.repeated_in_shard(runs, [1, 1], 200)
    assert all(m.all() for m in marks) and [len(m) for m in marks] == [999_801, 199_801]
    assert time.process_time() - began < 60


def test_automaton_counts():
    r = np.random.default_rng(2)
    text = r.integers(0, 3, 400).tolist()
    automaton = substring_dedup.SuffixAutomaton()
    for s in text:
        automaton.extend(s, 1)
    automaton.add_up()
    counts = Counter(tuple(text[i : i + 5]) for i in range(396))
    assert list(automaton.occurrences(text, 5))[4:] == [counts[tuple(text[i : i + 5])] for i in range(396)]
