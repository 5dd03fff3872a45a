"""Removes passages that occur more than once in a corpus, with suffix automata.

A passage repeats if a window of ``width`` words also starts anywhere else. The
reference for a document is the rest of the corpus, in shards that hold all runs
of words that could match each other (see ``repeats``). Each shard's task builds
one suffix automaton and streams the runs through it: the longest match at every
word, cut to the window's width, leads to the state that knows how often that
window occurs.

The shards reach only the tasks that need them, as sending each to every task
would grow with the square of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.repeats import KEYS, Windows, covered, repeated_spans, text_key
from cardlake.llm.tables import read_table

WIDTH = 35
GRAM = 10


class SuffixAutomaton:
    """All substrings of a sequence of symbols, with the number of their occurrences.

    States, by number: transitions, longest substring, suffix link and count.
    """

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.length = [0]
        self.link = [-1]
        self.count = [0]
        self.last = 0

    def extend(self, symbol: object, weight: int) -> None:
        following, length, link = self.next, self.length, self.link
        new, p = len(length), self.last
        following.append({})
        length.append(length[p] + 1)
        link.append(0)
        self.count.append(weight)
        while p >= 0 and symbol not in following[p]:
            following[p][symbol] = new
            p = link[p]
        if p >= 0:
            q = following[p][symbol]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(length)
                following.append(following[q].copy())
                length.append(length[p] + 1)
                link.append(link[q])
                self.count.append(0)
                while p >= 0 and following[p].get(symbol) == q:
                    following[p][symbol] = copy
                    p = link[p]
                link[q] = link[new] = copy
        self.last = new

    def add_up(self) -> None:
        """Passes counts on from each state to its suffixes; needed once, at the end."""
        for state in np.argsort(-np.array(self.length), kind="stable")[:-1].tolist():
            self.count[self.link[state]] += self.count[state]

    def occurrences(self, sequence: list, width: int) -> Iterator[int]:
        """How often the ``width`` symbols up to each symbol occur, where there are so many."""
        state = size = 0
        for symbol in sequence:
            while state and symbol not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if symbol in self.next[state]:
                state = self.next[state][symbol]
                size += 1
            if size >= width:
                size = width
                while self.length[self.link[state]] >= width:
                    state = self.link[state]
                yield self.count[state]
            else:
                yield 0


def repeated_in_shard(runs: list[bytes], copies: list[int], width: int) -> list[np.ndarray]:
    """For each run of words, which of its windows occur more than once in the shard."""
    automaton = SuffixAutomaton()
    words = [r.split(b" ") for r in runs]
    for i, (run, weight) in enumerate(zip(words, copies, strict=True)):
        for word in run:
            automaton.extend(word, weight)
        automaton.extend(i, 0)  # a number is no word, so no match crosses it
    automaton.add_up()
    return [np.array(list(automaton.occurrences(run, width))[width - 1 :]) > 1 for run in words]


def remove_repeats(docs: DataFrame, width: int = WIDTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left,
    joined by single spaces.

    Every word that a repeated window covers goes, its first occurrence too.
    NULL counts as empty text. Rows that repeat are all returned.
    """
    windows = Windows("words", width, min(GRAM, width))
    rows = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    found = repeated_spans(rows, windows, repeated_in_shard)
    kind = docs.schema[id_column].dataType.simpleString()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, whole, spans in zip(*(batch.column(c).to_pylist() for c in range(1, 4)), strict=True):
                words = (text or "").encode().split()
                gone = covered(len(words), bool(whole), spans, width) if whole or spans else None
                counts.append(len(words))
                removed.append(0 if gone is None else int(gone.sum()))
                left = words if gone is None else [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
                kept.append(b" ".join(left).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    joined = rows.select("doc_id", "text", *text_key("text")).join(found, KEYS, "left")
    return joined.select("doc_id", "text", "whole", "spans").mapInArrow(remove, f"doc_id {kind}, n_words long, n_removed long, kept string")


def substring_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that repeat."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
