"""Removes byte strings that occur more than once in a corpus, with suffix arrays.

The corpus is searched in shards that hold all runs of bytes that could match each
other (see ``repeats``). A shard's task sorts the suffixes of its runs and finds
the common prefix of each neighbouring pair. Scanning these lengths with a stack
visits the tree of common-prefix intervals: each interval is a string with all the
places where it occurs. One whose occurrences have different bytes before them
can't be extended to the left either, so it is a maximal repeat, and the maximal
repeats cover every repeated string.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.repeats import KEYS, Windows, covered, repeated_spans, text_key
from cardlake.llm.tables import read_table

WIDTH = 200
GRAM = 48
# Symbols packed into the first sort key: 7 of 9 bits each.
PACKED = 7


def suffix_array(symbols: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of all suffixes and the common prefix of each with the one before it.

    Ranks by the first 7, 14, 28, ... symbols are made until ``longest`` symbols
    decide or all suffixes differ; they give the common prefixes, too.
    """
    count = len(symbols)
    padded = np.concatenate((symbols.astype(np.int64), np.zeros(PACKED, np.int64)))
    key = np.zeros(count, dtype=np.int64)
    for i in range(PACKED):
        key = key << 9 | padded[i : i + count]
    size, levels = PACKED, []
    while True:
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.zeros(count + 1, dtype=np.int64)
        rank[order] = np.cumsum(np.concatenate(([1], ordered[1:] != ordered[:-1])))
        levels.append((size, rank))
        if size >= longest or rank.max() == count:
            break
        after = np.minimum(np.arange(count) + size, count)
        key = rank[:-1] * (count + 1) + rank[after]
        size *= 2
    common = np.zeros(count, dtype=np.int64)
    left, right = order[:-1], order[1:]
    for size, rank in reversed(levels):
        same = rank[np.minimum(left + common[1:], count)] == rank[np.minimum(right + common[1:], count)]
        common[1:] += np.where(same, size, 0)
    going = np.ones(count - 1, dtype=bool)
    for _ in range(PACKED - 1):
        going &= padded[np.minimum(left + common[1:], count)] == padded[np.minimum(right + common[1:], count)]
        common[1:] += going
    return order, common


class Repeats(NamedTuple):
    """Maximal repeats of joined runs. Each of ``groups`` is a length and a range of
    ``order``, which holds all places where the string occurs. ``longest``: for each
    place in ``order``, the length of the longest repeat there, or 0."""

    order: np.ndarray
    groups: list[tuple[int, int, int]]
    longest: np.ndarray


def maximal_repeats(runs: list[bytes], least: int) -> Repeats:
    """Every string of ``least`` bytes or more that occurs twice and can't be extended.

    Places count through the joined runs, with one separator after each.
    """
    sizes = np.array([len(r) + 1 for r in runs])
    ends = np.cumsum(sizes) - 1
    symbols = np.frombuffer(b"\0".join(runs) + b"\0", np.uint8).astype(np.int64) + 1
    symbols[ends] = 0
    rest = np.repeat(ends, sizes) - np.arange(len(symbols))
    order, common = suffix_array(symbols, int(sizes.max()))
    common[1:] = np.minimum(common[1:], np.minimum(rest[order[1:]], rest[order[:-1]]))
    # A run's first byte has nothing before it that could be shared.
    before = np.concatenate(([0], symbols[:-1]))
    before = np.where(before == 0, -1 - np.arange(len(symbols)), before)[order]
    joined = common >= least
    change = np.flatnonzero(np.diff(np.concatenate(([0], joined, [0]))))
    differs = np.concatenate(([0], np.cumsum(before[1:] != before[:-1])))
    found = Repeats(order, [], np.zeros(len(order), np.int64))
    for low, high in zip(change[::2].tolist(), change[1::2].tolist(), strict=True):
        if differs[high - 1] > differs[low - 1]:  # else nothing inside is left-diverse
            _intervals(common, differs, low - 1, high, found)
    return found


def _intervals(common: np.ndarray, differs: np.ndarray, low: int, high: int, found: Repeats) -> None:
    """Adds the left-diverse common-prefix intervals among the suffixes ``low`` to ``high`` - 1.

    Intervals close from the inside out, so the first one around a suffix is its
    longest repeat, and each suffix waits for that one alone.
    """
    stack: list[tuple[int, int]] = []
    waiting = [low]
    differs = differs[low:high].tolist()
    for i, length in enumerate([*common[low + 1 : high].tolist(), 0], low + 1):
        start = i - 1
        while stack and stack[-1][0] > length:
            size, start = stack.pop()
            if differs[i - 1 - low] > differs[start - low]:
                found.groups.append((size, start, i))
                while waiting and waiting[-1] >= start:
                    found.longest[waiting.pop()] = size
        if length and (not stack or stack[-1][0] < length):
            stack.append((length, start))
        waiting.append(i)


def repeated_in_shard(runs: list[bytes], copies: list[int], width: int) -> list[np.ndarray]:
    """For each run of bytes, which of its windows occur more than once in the shard.

    A run with several copies occurs elsewhere, whole.
    """
    sizes = [len(r) + 1 for r in runs]
    ends = np.cumsum(sizes)
    order, _, longest = maximal_repeats(runs, width)
    places, lengths = order[longest > 0], longest[longest > 0]
    whole = (np.array(copies) > 1) & (np.array(sizes) > width)
    places = np.concatenate((places, (ends - sizes)[whole]))
    lengths = np.concatenate((lengths, np.array(sizes)[whole] - 1))
    change = np.zeros(ends[-1] + 1, dtype=np.int64)
    np.add.at(change, places, 1)
    np.add.at(change, places + lengths - width + 1, -1)
    marks = np.cumsum(change) > 0
    return [marks[end - size : end - width] for end, size in zip(ends, sizes, strict=True)]


def remove_repeats(docs: DataFrame, width: int = WIDTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes) and ``kept``, the bytes left. A cut can fall inside a character.

    Every byte that a repeated string of ``width`` bytes covers goes, its first
    occurrence too. NULL counts as empty text. Rows that repeat are all returned.
    """
    windows = Windows("bytes", width, min(GRAM, width))
    rows = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    found = repeated_spans(rows, windows, repeated_in_shard)
    kind = docs.schema[id_column].dataType.simpleString()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for text, whole, spans in zip(*(batch.column(c).to_pylist() for c in range(1, 4)), strict=True):
                data = (text or "").encode()
                if not (whole or spans):
                    results.append((len(data), 0, 0, data))
                    continue
                gone = covered(len(data), bool(whole), spans, width)
                runs = int(np.count_nonzero(np.diff(np.concatenate(([0], gone))) == 1))
                results.append((len(data), int(gone.sum()), runs, np.frombuffer(data, np.uint8)[~gone].tobytes()))
            columns = zip(*results, strict=True) if results else [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    joined = rows.select("doc_id", "text", *text_key("text")).join(found, KEYS, "left")
    return joined.select("doc_id", "text", "whole", "spans").mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def suffix_array_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that repeat."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
