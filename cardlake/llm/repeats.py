"""Which windows of a corpus occur more than once, found shard by shard.

Comparing every document with every other one is out of the question at scale,
so equal windows are brought together by their content. Each window of ``width``
symbols (words or bytes) holds many short grams; the one with the smallest hash
is its anchor. Equal windows have equal anchors, and neighbouring windows mostly
share theirs, so a text falls into few runs of windows with one anchor.

1. Anchors are counted over all distinct texts. Most occur once, and their
   windows are settled.
2. Runs whose anchor repeats are cut out of the texts, equal runs are merged, and
   all runs of an anchor go to one shard.
3. In each shard a finder (a suffix automaton or a suffix array) marks the
   windows that occur twice or more.
4. An anchor that very many different runs share is no shard of its own: its
   windows are grouped one by one by their digest, which adds up before any
   shuffle, so no task gets them all.

Texts are named by two hashes (96 bits), so equal texts are worked on once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.tables import keep
from cardlake.llm.text_arrays import BYTE_VALUES, NOT_SPACE, chunks, find_words, prefix_hash, span_hash, word_hashes

# More different runs than this with one anchor are grouped window by window.
SHARED_RUNS = 2000
# Symbols that a finder gets at once, if no single anchor has more.
SHARD_SYMBOLS = {"words": 60_000, "bytes": 1_000_000}

# Marks for each run its repeated windows, given runs and how often each occurs.
Finder = Callable[[list[bytes], list[int], int], list[np.ndarray]]


@dataclass(frozen=True)
class Windows:
    """Windows of ``width`` symbols, with grams of ``gram`` symbols as anchors."""

    unit: str
    width: int
    gram: int

    def symbols(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash, start and end of every symbol, and the first symbol of each text."""
        if self.unit == "bytes":
            places = np.arange(len(data) + 1)
            return BYTE_VALUES[data], places[:-1], places[1:], offsets
        starts, ends, first = find_words(data, offsets, NOT_SPACE)
        return word_hashes(data, starts, ends), starts, ends, first

    def pieces(self, content: bytes) -> list[bytes] | bytes:
        return content if self.unit == "bytes" else content.split(b" ")

    def join(self, pieces: list[bytes] | bytes) -> bytes:
        return bytes(pieces) if self.unit == "bytes" else b" ".join(pieces)

    def anchors(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the gram at every symbol, and the anchor of the window that starts
        there; 0 where no window fits into its text."""
        count = len(hashes)
        if count < self.width:
            return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        at = np.arange(count - self.gram + 1)
        grams = span_hash(prefix_hash(hashes), at, at + self.gram) | np.uint64(1)
        anchor = rolling(np.minimum, grams, self.width - self.gram + 1)
        fits = np.zeros(count + 1, dtype=np.int64)
        long = np.diff(first) >= self.width
        np.add.at(fits, first[:-1][long], 1)
        np.add.at(fits, first[1:][long] - self.width + 1, -1)
        return grams, np.where(np.cumsum(fits)[: len(anchor)] > 0, anchor, np.uint64(0))

    def anchor_places(self, grams: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Every place whose gram is the anchor of a window around it."""
        around = self.width - self.gram
        padding = np.zeros(around, np.uint64)
        largest = rolling(np.maximum, np.concatenate((padding, anchor, padding)), around + 1)
        return np.flatnonzero(grams == largest)


def rolling(pick: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``size`` neighbours."""
    span = 1
    while 2 * span <= size:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = size - span
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def text_key(text: str) -> list[Column]:
    return [F.xxhash64(text).alias("key"), F.hash(text).alias("key_2")]


KEYS = ["key", "key_2"]


def _anchor_lists(docs: DataFrame, windows: Windows) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in chunks(batch.column(2)):
                hashes, _, _, first = windows.symbols(data, offsets)
                grams, anchor = windows.anchors(hashes, first)
                places = windows.anchor_places(grams, anchor) if len(anchor) else np.zeros(0, np.int64)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(places, first), pa.int32()), pa.array(grams[places].view(np.int64))
                )
                yield pa.RecordBatch.from_arrays([*(batch.column(c)[low:high] for c in (0, 1)), lists], names=[*KEYS, "anchors"])

    texts = docs.select(*text_key("text"), "text").where(F.octet_length("text") >= windows.width)
    lists = texts.mapInArrow(find, "key long, key_2 int, anchors array<long>").where(F.size("anchors") > 0)
    return lists.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("copies"), F.first("anchors").alias("anchors"))


def _cut_runs(texts: DataFrame, windows: Windows) -> DataFrame:
    """The runs of each text whose anchor is in its column ``wanted``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(4)
            for low, high, data, offsets in chunks(batch.column(3)):
                hashes, starts, ends, first = windows.symbols(data, offsets)
                _, anchor = windows.anchors(hashes, first)
                if not len(anchor):
                    continue
                wanted = lists[low:high].flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                opens = np.ones(len(anchor), dtype=bool)
                opens[1:] = anchor[1:] != anchor[:-1]
                opens[first[:-1][first[:-1] < len(anchor)]] = True
                begin = np.flatnonzero(opens)
                end = np.append(begin[1:], len(anchor))
                chosen = (anchor[begin] != 0) & np.isin(anchor[begin], wanted)
                begin, end = begin[chosen], end[chosen]
                text = np.searchsorted(first, begin, side="right") - 1
                raw = data.tobytes()
                content = [raw[i:j] for i, j in zip(starts[begin].tolist(), ends[end + windows.width - 2].tolist(), strict=True)]
                if windows.unit == "words":
                    content = [b" ".join(c.split()) for c in content]
                rows = pa.array(low + text)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c).take(rows) for c in range(3)),
                        pa.array((begin - first[text]).astype(np.int32)),
                        pa.array(anchor[begin].view(np.int64)),
                        pa.array([hashlib.blake2b(c, digest_size=16).digest() for c in content], pa.binary()),
                        pa.array(content, pa.binary()),
                    ],
                    names=[*KEYS, "copies", "start", "anchor", "digest", "content"],
                )

    return texts.select(*KEYS, "copies", "text", "wanted").mapInArrow(
        cut, "key long, key_2 int, copies long, start int, anchor long, digest binary, content binary"
    )


def _spans(marks: np.ndarray, width: int) -> list[dict[str, int]]:
    """Symbols that the marked windows cover, as spans in order."""
    change = np.flatnonzero(np.diff(np.concatenate(([0], marks, [0]))))
    return [{"begin": int(a), "end": int(b) + width - 1} for a, b in zip(change[::2], change[1::2], strict=True)]


SPANS = "anchor long, digest binary, spans array<struct<begin:int,end:int>>"


def _search_shards(runs: DataFrame, windows: Windows, finder: Finder) -> DataFrame:
    """Repeated windows of runs, by ``finder``; runs of one anchor come together."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        size = 0

        def found() -> pa.RecordBatch:
            marks = finder([r["content"] for r in held], [r["copies"] for r in held], windows.width)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([r["anchor"] for r in held], pa.int64()),
                    pa.array([r["digest"] for r in held], pa.binary()),
                    pa.array([_spans(m, windows.width) for m in marks], pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))),
                ],
                names=["anchor", "digest", "spans"],
            )

        for batch in batches:
            for row in batch.to_pylist():
                if size > SHARD_SYMBOLS[windows.unit] and row["anchor"] != held[-1]["anchor"]:
                    yield found()
                    held, size = [], 0
                held.append(row)
                size += len(row["content"]) if windows.unit == "bytes" else row["content"].count(b" ") + 1
        if held:
            yield found()

    ordered = runs.select("anchor", "digest", "content", "copies").repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(search, SPANS).where(F.size("spans") > 0)


def _search_windows(runs: DataFrame, windows: Windows) -> DataFrame:
    """Repeated windows of runs, each window grouped with its equals by digest."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pieces = windows.pieces(row["content"])
                count = len(pieces) - windows.width + 1
                digests = [
                    hashlib.blake2b(windows.join(pieces[i : i + windows.width]), digest_size=16).digest() for i in range(count)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["anchor"]] * count, pa.int64()),
                        pa.array([row["digest"]] * count, pa.binary()),
                        pa.array(range(count), pa.int32()),
                        pa.array(digests, pa.binary()),
                        pa.array([row["copies"]] * count, pa.int64()),
                    ],
                    names=["anchor", "digest", "begin", "window", "copies"],
                )

    single = runs.select("anchor", "digest", "content", "copies").mapInArrow(
        split, "anchor long, digest binary, begin int, window binary, copies long"
    )
    repeated = single.groupBy("window").agg(F.sum("copies").alias("n")).where(F.col("n") > 1).select("window")
    span = F.struct("begin", (F.col("begin") + windows.width).alias("end"))
    return single.join(repeated, "window").groupBy("anchor", "digest").agg(F.collect_list(span).alias("spans"))


def repeated_spans(docs: DataFrame, windows: Windows, finder: Finder) -> DataFrame:
    """Per distinct text with a repeated window: ``key, key_2``, ``whole`` (the text
    itself repeats) and ``spans`` of symbols that repeated windows cover.

    ``docs`` needs a column ``text``. Spans may touch and overlap.
    """
    name = f"repeats-{windows.unit}"
    lists = keep(_anchor_lists(docs, windows), f"{name}-anchors")
    counts = lists.select(F.explode("anchors").alias("anchor")).groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
    wanted = (
        lists.select(*KEYS, "copies", F.explode(F.array_distinct("anchors")).alias("anchor"))
        .join(counts.where(F.col("n") > 1).select("anchor"), "anchor")
        .groupBy(*KEYS, "copies")
        .agg(F.collect_list("anchor").alias("wanted"))
    )
    texts = docs.select(*text_key("text"), "text").where(F.octet_length("text") >= windows.width)
    runs = keep(_cut_runs(texts.join(wanted, KEYS), windows), f"{name}-runs")
    # Equal texts each gave their runs, so rows add up to the number of copies.
    distinct = keep(
        runs.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("copies"), F.first("content").alias("content")),
        f"{name}-distinct-runs",
    )
    shared = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("runs"))
    sized = distinct.join(shared, "anchor")
    # A run that is the only one of its anchor but has copies repeats whole.
    copied = (F.col("runs") == 1) & (F.col("copies") > 1)
    length = F.octet_length("content") if windows.unit == "bytes" else F.size(F.split(F.col("content").cast("string"), " "))
    whole = F.array(F.struct(F.lit(0).alias("begin"), length.cast("int").alias("end")))
    found = (
        _search_shards(sized.where(~copied & (F.col("runs") <= SHARED_RUNS)), windows, finder)
        .unionByName(_search_windows(sized.where(F.col("runs") > SHARED_RUNS), windows))
        .unionByName(sized.where(copied).select("anchor", "digest", whole.alias("spans")))
    )
    places = runs.select(*KEYS, "start", "anchor", "digest").distinct().join(found, ["anchor", "digest"])
    moved = F.transform("spans", lambda s: F.struct((s["begin"] + F.col("start")).alias("begin"), (s["end"] + F.col("start")).alias("end")))
    by_text = places.select(*KEYS, moved.alias("spans")).groupBy(*KEYS).agg(F.flatten(F.collect_list("spans")).alias("spans"))
    return (
        lists.where(F.col("copies") > 1)
        .select(*KEYS, F.lit(True).alias("whole"), F.array().cast("array<struct<begin:int,end:int>>").alias("spans"))
        .unionByName(by_text.select(*KEYS, F.lit(False).alias("whole"), "spans"))
        .groupBy(*KEYS)
        .agg(F.max("whole").alias("whole"), F.flatten(F.collect_list("spans")).alias("spans"))
    )


def covered(count: int, whole: bool, spans: list[dict[str, int]] | None, width: int) -> np.ndarray:
    """For each of ``count`` symbols of a text, whether a repeated window covers it."""
    if whole and count >= width:
        return np.ones(count, dtype=bool)
    change = np.zeros(count + 1, dtype=np.int64)
    for s in spans or []:
        change[s["begin"]] += 1
        change[s["end"]] -= 1
    return np.cumsum(change[:-1]) > 0
