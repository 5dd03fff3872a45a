"""Finds stretches of words that repeat with a fixed period, as in looping generated text.

A run is a longest stretch in which words ``period`` apart are equal, with the period
as small as possible and the stretch at least three periods long. They are found by
matching inside the text:

1. Words are ranked by the 8, 16, 32, ... words that start at them, until the ranks
   of a text all differ or cover it; their order is its suffix array. Texts whose
   8-word stretches all differ hold no run and are done at once.
2. A run contains an aligned block of a power of two words that occurs again one
   period later. The places of all occurrences of a block are one interval of the
   suffix array, and a wavelet tree over the array finds the next ones from a given
   place on. Short periods lie within a block's length, others within one block
   length after it.
3. Occurrences in such a window follow each other in equal steps. The first two, and
   the ends of the stretches that repeat with that step, give the candidate periods.
4. The ranks tell how far a candidate's equality reaches to both sides, which gives
   the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.tables import read_table
from cardlake.llm.text_arrays import NOT_SPACE, chunks, find_words, prefix_hash, span_hash, word_hashes

LEAST_WORDS = 24
LEAST_PERIODS = 3
# Words of the smallest block. A run of 24 words or more holds an aligned one that
# occurs again a period later.
BLOCK = 8


class WaveletTree:
    """Counts and selects among the numbers in any interval of an array, bit by bit."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(values.max()).bit_length())
        self.zeros: list[np.ndarray] = []  # per bit from the highest: how many zeros before each place
        for bit in range(self.bits - 1, -1, -1):
            one = (values >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate(([0], np.cumsum(~one))).astype(np.int32))
            values = np.concatenate((values[~one], values[one]))

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest number that is at least ``least`` among the places from ``low``
        to before ``high``, or -1; one answer per query."""
        smaller = np.zeros(len(low), np.int64)
        i, j = low.copy(), high.copy()
        for bit, zeros in zip(range(self.bits - 1, -1, -1), self.zeros, strict=True):
            one = (least >> bit & 1).astype(bool)
            zi, zj = zeros[i], zeros[j]
            smaller += np.where(one, zj - zi, 0)
            i, j = np.where(one, zeros[-1] + i - zi, zi), np.where(one, zeros[-1] + j - zj, zj)
        # The wanted number has as many smaller ones before it in the sorted interval.
        found = (smaller < high - low) & (least >> self.bits == 0)
        rank, value = np.where(found, smaller, 0), np.zeros(len(low), np.int64)
        i, j = low.copy(), high.copy()
        for bit, zeros in zip(range(self.bits - 1, -1, -1), self.zeros, strict=True):
            zi, zj = zeros[i], zeros[j]
            one = rank >= zj - zi
            rank -= np.where(one, zj - zi, 0)
            value |= one.astype(np.int64) << bit
            i, j = np.where(one, zeros[-1] + i - zi, zi), np.where(one, zeros[-1] + j - zj, zj)
        return np.where(found, value, -1)


class Matcher:
    """Ranks of the stretches of 8, 16, 32, ... words of several texts, text by text."""

    def __init__(self, symbols: np.ndarray, first: np.ndarray):
        """``first``: where each text begins, and the end of the last one."""
        count = len(symbols)
        self.symbols = symbols
        self.text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        self.begin, self.end = first[:-1][self.text], first[1:][self.text]
        places = np.arange(count)
        starts = np.minimum(places + BLOCK, count)
        key = span_hash(prefix_hash(symbols), places, starts)
        # Too close to its text's end to hold a block: alone with its rank.
        short = places + BLOCK > self.end
        key[short] = places[short]
        order = np.lexsort((key, self.text))
        self.ranks: list[np.ndarray] = []  # by level; level k is about 8 * 2**k words
        size, longest = BLOCK, int(np.diff(first).max())
        pair = (self.text[order], key[order])
        while True:
            new = np.ones(count, dtype=bool)
            new[1:] = (pair[0][1:] != pair[0][:-1]) | (pair[1][1:] != pair[1][:-1])
            rank = np.empty(count + 1, np.int32)
            rank[order], rank[count] = np.cumsum(new), 0
            self.ranks.append(rank)
            if new.all() or size >= longest:
                break
            after = np.where(places + size < self.end, rank[np.minimum(places + size, count)], 0)
            both = rank[:-1].astype(np.int64) * (count + 1) + after
            order = np.argsort(both, kind="stable")
            pair = (both[order], both[order])
            size *= 2
        self.order = order

    def _step(self, k: int, size: int, i: np.ndarray, j: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether the ``size`` words from ``i`` and from ``j`` exist and are equal."""
        fits = (i >= low) & (j + size <= high)
        rank = self.ranks[k] if k >= 0 else self.symbols
        last = len(self.symbols) - 1
        return fits & (rank[np.clip(i, 0, last)] == rank[np.clip(j, 0, last)])

    def stretch(self, i: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest stretch around ``i`` in which words ``distance`` apart are equal,
        given that those at ``i`` are."""
        low, high = self.begin[i], self.end[i]
        right, left = i.copy(), i.copy()
        levels = [(k, BLOCK << k) for k in range(len(self.ranks) - 1, -1, -1)] + [(-1, 1)] * (BLOCK - 1)
        for k, size in levels:
            going = self._step(k, size, right, right + distance, low, high)
            right += np.where(going, size, 0)
            going = self._step(k, size, left - size, left - size + distance, low, high)
            left -= np.where(going, size, 0)
        return left, right + distance

    def runs(self) -> np.ndarray:
        """Start, end and period of every run, in order, as places in all texts."""
        tree = WaveletTree(self.order)
        found = []
        for k, rank in enumerate(self.ranks):
            size = BLOCK << k
            x = np.arange(0, len(self.symbols), size)
            x = x[x + size <= self.end[x]]
            ordered = rank[self.order]
            low, high = (np.searchsorted(ordered, rank[x], side=side) for side in ("left", "right"))
            more = high - low > 1
            x, low, high = x[more], low[more], high[more]
            # Periods under 8 words lie within the smallest block's length.
            for near in [1, size] if k == 0 else [size]:
                found.append(self._candidates(tree, x, low, high, x + near, x + (size if near == 1 else 2 * size)))
        i, distance = (np.concatenate(parts) for parts in zip(*found, strict=True))
        start, end = self.stretch(i, distance)
        whole = (end - start >= LEAST_WORDS) & (end - start >= LEAST_PERIODS * distance)
        runs = np.unique(np.stack((start, end, distance), axis=1)[whole], axis=0)
        # The same stretch also repeats with multiples of its period.
        new = np.ones(len(runs), dtype=bool)
        new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
        return runs[new]

    def _candidates(self, tree: WaveletTree, x: np.ndarray, low: np.ndarray, high: np.ndarray, near: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Blocks and distances at which they may repeat, from occurrences in [near, far)."""
        one = tree.successor(low, high, near)
        hit = (one >= 0) & (one < far)
        x, low, high, far, one = x[hit], low[hit], high[hit], far[hit], one[hit]
        two = tree.successor(low, high, one + 1)
        hit = (two >= 0) & (two < far)
        step = (two - one)[hit]
        here, there = self.stretch(x[hit], step), self.stretch(one[hit], step)
        blocks, distances = [x, x[hit]], [one - x, (two - x)[hit]]
        for a, b in zip(here, there, strict=True):  # starts, then ends, of what repeats with the step
            fits = b > a
            blocks.append(x[hit][fits])
            distances.append((b - a)[fits])
        i, distance = np.concatenate(blocks), np.concatenate(distances)
        last = len(self.symbols) - 1
        same = self.symbols[i] == self.symbols[np.minimum(i + distance, last)]
        same &= i + distance < self.end[i]
        return i[same], distance[same]


def find_runs(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs in several texts: for each its text, and its start, length and period there.

    ``hashes`` are those of the texts' words; ``first`` tells where each text begins,
    with the end of the last one. Sorted by text, start and period.
    """
    nothing = np.zeros(0, np.int64), np.zeros((0, 3), np.int64)
    long = np.diff(first) >= LEAST_WORDS
    texts = np.flatnonzero(long)
    if not len(texts):
        return nothing
    hashes = hashes[np.repeat(long, np.diff(first))]
    at = np.concatenate(([0], np.cumsum(np.diff(first)[long])))
    # A text whose 8-word stretches all differ holds no run.
    matcher = _repeating(hashes, at)
    texts = texts[matcher]
    if not len(texts):
        return nothing
    keep = np.repeat(matcher, np.diff(at))
    at = np.concatenate(([0], np.cumsum(np.diff(at)[matcher])))
    runs = Matcher(hashes[keep], at).runs()
    text = np.searchsorted(at, runs[:, 0], side="right") - 1
    start = runs[:, 0] - at[text]
    order = np.lexsort((runs[:, 2], start, text))
    return texts[text][order], np.stack((start, runs[:, 1] - runs[:, 0], runs[:, 2]), axis=1)[order]


def _repeating(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which texts hold a stretch of 8 words twice."""
    places = np.arange(len(hashes) - BLOCK + 1)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    grams = span_hash(prefix_hash(hashes), places, places + BLOCK)
    inside = text[places] == text[places + BLOCK - 1]
    grams, text = grams[inside], text[places[inside]]
    order = np.argsort(grams + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    same = (grams[order][1:] == grams[order][:-1]) & (text[order][1:] == text[order][:-1])
    found = np.zeros(len(first) - 1, dtype=bool)
    found[text[order][1:][same]] = True
    return found


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: ``doc_id``, its ``runs`` (start, length, period in words, by start) and
    ``collapsed``, the text with each run cut to its first period.

    A word stays only if no run holds it after that run's first period; kept words are
    joined by single spaces. NULL and empty texts have no runs and an empty result.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    run_type = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in chunks(batch.column(1)):
                starts, ends, first = find_words(data, offsets, NOT_SPACE)
                text, runs = find_runs(word_hashes(data, starts, ends), first)
                raw = data.tobytes()
                cuts = np.searchsorted(text, np.arange(high - low + 1)).tolist()
                collapsed = []
                for i, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist(), strict=False)):
                    words = raw[a:b].split()
                    if cuts[i] < cuts[i + 1]:
                        change = np.zeros(len(words) + 1, np.int64)
                        start, length, period = runs[cuts[i] : cuts[i + 1]].T
                        np.add.at(change, start + period, 1)
                        np.add.at(change, start + length, -1)
                        words = [words[j] for j in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                    collapsed.append(b" ".join(words).decode())
                values = pa.StructArray.from_arrays([pa.array(runs[:, c]) for c in range(3)], fields=list(run_type))
                lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), values)
                yield pa.RecordBatch.from_arrays([batch.column(0)[low:high], lists, pa.array(collapsed, pa.string())], names=["doc_id", "runs", "collapsed"])

    return docs.select(docs[id_column].alias("doc_id"), docs[text_column]).mapInArrow(
        find, f"doc_id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    )


def strongest(runs: Column) -> Column:
    """The run with the most periods; ties go to the smaller start, then period. NULL without runs."""

    def compare(a: Column, b: Column) -> Column:
        ours, theirs = a["length"] * b["period"], b["length"] * a["period"]
        return (
            F.when(ours != theirs, F.when(ours > theirs, -1).otherwise(1))
            .when(a["start"] != b["start"], F.when(a["start"] < b["start"], -1).otherwise(1))
            .otherwise(F.when(a["period"] < b["period"], -1).when(a["period"] > b["period"], 1).otherwise(0))
        )

    return F.try_element_at(F.array_sort(runs, compare), F.lit(1))


def report_runs(docs: DataFrame) -> DataFrame:
    """Per document of ``doc_id`` and ``text``: ``n_runs``, the strongest run, and digests
    of the list of runs (a line ``start,length,period`` each) and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs).withColumn("best", strongest(F.col("runs")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col("best")[c].alias(c) for c in ("start", "length", "period")),
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def periodic_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The runs of every document."""
    return report_runs(read_table(spark, data_dir, "documents"))
