"""Benchmark passages in training documents, by Wu-Manber multi-pattern search.

Every run of ``window_words`` words of a benchmark item is a pattern; an item of
fewer words is one pattern. Texts and patterns are brought to one form (small
letters, single spaces between words), so that words are compared exactly.

The search looks at blocks of 8 bytes. A shift table tells from the block at the
end of the current position how far the next possible match is, and most of the
text is never looked at. Where the shift is zero, the block and the first bytes
of the position select the patterns that could stand there, and a direct
comparison decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.tables import read_table
from cardlake.llm.text_arrays import chunks

WINDOW_WORDS = 10
BLOCK = 8
TABLE_BITS = 20
# Cursors start this far apart in a text and move together.
LANE = 2048
# Benchmark text sent to every executor at once; a larger benchmark takes several passes.
PASS_BYTES = 8 << 20

# A-Z become a-z; every other ASCII character but letters and digits separates words.
FORM = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)
FIRST_FACTOR, LAST_FACTOR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def item_words(text: bytes) -> list[bytes]:
    return text.translate(FORM).split()


def _blocks(data: bytes) -> np.ndarray:
    """The 8 bytes from every position, as numbers; ``data`` needs 8 spare bytes at its end."""
    return np.ndarray((len(data) - BLOCK,), "<u8", data, strides=(1,))


class PatternGroup:
    """Search tables of patterns that are all at least ``length`` bytes long."""

    def __init__(self, patterns: dict[bytes, int]):
        self.length = min(map(len, patterns))
        self.block = min(BLOCK, self.length)
        self.mask = np.uint64(2 ** (8 * self.block) - 1)
        farthest = self.length - self.block
        self.shifts = np.full(1 << TABLE_BITS, farthest + 1, dtype=np.int32)
        keys: dict[int, list[tuple[bytes, int]]] = defaultdict(list)
        head = b"".join(p[: self.length] for p in patterns) + bytes(BLOCK)
        blocks = _blocks(head) & self.mask
        at = np.arange(len(patterns)) * self.length
        for place in range(farthest + 1):
            np.minimum.at(self.shifts, self.slot(blocks[at + place]), farthest - place)
        for key, pattern in zip(self.key(blocks[at], blocks[at + farthest]).tolist(), patterns.items(), strict=True):
            keys[key].append(pattern)
        self.buckets = dict(keys)
        self.keys = np.array(sorted(keys), dtype=np.uint64)

    @staticmethod
    def slot(block: np.ndarray) -> np.ndarray:
        return (block * FIRST_FACTOR >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    @staticmethod
    def key(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return first * FIRST_FACTOR ^ last * LAST_FACTOR

    def search(self, data: bytes) -> Iterator[tuple[int, int]]:
        """Start and pattern number of every occurrence in ``data``."""
        blocks, farthest = _blocks(data), self.length - self.block
        # A cursor stands on the last block of a pattern's first ``length`` bytes.
        cursor = np.arange(farthest, len(blocks), LANE)
        limit = np.minimum(cursor + LANE, len(blocks))
        cursor, limit = cursor[cursor < limit], limit[cursor < limit]
        while len(cursor):
            last = blocks[cursor] & self.mask
            shift = self.shifts[self.slot(last)]
            stop = shift == 0
            start = cursor[stop] - farthest
            key = self.key(blocks[start] & self.mask, last[stop])
            found = self.keys[np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)] == key
            for place, bucket in zip(start[found].tolist(), key[found].tolist(), strict=True):
                for pattern, number in self.buckets[bucket]:
                    if data.startswith(pattern, place):
                        yield place, number
            cursor = cursor + np.maximum(shift, 1)
            on = cursor < limit
            cursor, limit = cursor[on], limit[on]


class PatternSet:
    """Patterns of benchmark items, grouped by length so that short ones don't shorten
    the shifts of long ones."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window_words: int = WINDOW_WORDS):
        numbers: dict[bytes, int] = {}
        self.words: list[int] = []
        self.items: list[set[str | None]] = []
        for item, text in items:
            words = item_words(text)
            for i in range(max(1, len(words) - window_words + 1) if words else 0):
                window = words[i : i + window_words]
                n = numbers.setdefault(b" " + b" ".join(window) + b" ", len(numbers))
                if n == len(self.words):
                    self.words.append(len(window))
                    self.items.append(set())
                self.items[n].add(item)
        by_length = defaultdict(dict)
        for pattern, n in numbers.items():
            by_length[min(6, (len(pattern) - 1).bit_length())][pattern] = n
        self.groups = [PatternGroup(p) for p in by_length.values()]

    def hits(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, dict[int, set[str | None]]]:
        """For each text its number of words, and for each word of all texts whether a
        pattern covers it; for texts with hits, the items."""
        words = [t.translate(FORM).split() for t in texts]
        counts = np.array([len(w) for w in words], dtype=np.int64)
        lines = [b" " + b" ".join(w) + b" \n" for w in words]
        data = b"".join(lines) + bytes(BLOCK)
        found = [hit for group in self.groups for hit in group.search(data)]
        covered = np.zeros(int(counts.sum()) + 1, dtype=np.int64)
        items: dict[int, set[str | None]] = defaultdict(set)
        if found:
            line_at = np.concatenate(([0], np.cumsum([len(x) for x in lines])))
            before = np.concatenate(([0], np.cumsum(counts)))
            spaces = np.concatenate(([0], np.cumsum(np.frombuffer(data, np.uint8) == 0x20)))
            for place, number in found:
                text = int(np.searchsorted(line_at, place, side="right")) - 1
                word = before[text] + spaces[place] - spaces[line_at[text]]
                covered[word] += 1
                covered[word + self.words[number]] -= 1
                items[text] |= self.items[number]
        return counts, np.cumsum(covered)[:-1] > 0, items


def pattern_passes(benchmark: DataFrame, window_words: int, pass_bytes: int) -> Iterator[PatternSet]:
    """The benchmark's patterns, in sets made from at most ``pass_bytes`` of text or one item."""
    items, size = [], 0
    rows = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string"), "text")
    for item, text in rows.toLocalIterator():
        raw = text.encode()
        if items and size + len(raw) > pass_bytes:
            yield PatternSet(items, window_words)
            items, size = [], 0
        items.append((item, raw))
        size += len(raw)
    yield PatternSet(items, window_words)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, pass_bytes: int = PASS_BYTES
) -> DataFrame:
    """One row per document: ``doc_id``, ``row`` (see ``row_key``), ``n_words``,
    ``n_hit`` (words inside an occurrence) and ``items`` (ids as sorted strings).

    NULL and empty texts have no words, and such items no patterns. Items without
    an id mark words but are not listed. Rows that repeat are all returned.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    schema = f"doc_id {kind}, text_hash long, n_words long, hit array<int>, items array<string>"

    def scan(patterns: PatternSet) -> DataFrame:
        shared = spark.sparkContext.broadcast(patterns)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for low, high, data, offsets in chunks(batch.column(2)):
                    texts = [data[i:j].tobytes() for i, j in zip(offsets, offsets[1:], strict=False)]
                    counts, covered, items = shared.value.hits(texts)
                    ends = np.cumsum(counts)
                    hit = [np.flatnonzero(covered[e - n : e]) if i in items else [] for i, (n, e) in enumerate(zip(counts, ends, strict=True))]
                    names = [sorted(x for x in items.get(i, ()) if x is not None) for i in range(high - low)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            *(batch.column(c)[low:high] for c in (0, 1)),
                            pa.array(counts),
                            pa.array(hit, pa.list_(pa.int32())),
                            pa.array(names, pa.list_(pa.string())),
                        ],
                        names=["doc_id", "text_hash", "n_words", "hit", "items"],
                    )

        return rows.mapInArrow(search, schema)

    found = [scan(patterns) for patterns in pattern_passes(benchmark, window_words, pass_bytes)]
    first = found[0].withColumn("row", F.struct(F.col("doc_id").alias("id"), "text_hash"))
    if len(found) > 1:
        # Later passes only add to texts with hits there.
        more = [f.where(F.size("hit") > 0).withColumn("row", F.struct(F.col("doc_id").alias("id"), "text_hash")) for f in found[1:]]
        every = more[0]
        for f in more[1:]:
            every = every.unionByName(f)
        every = every.groupBy("row").agg(
            F.flatten(F.collect_set("hit")).alias("more_hit"), F.flatten(F.collect_set("items")).alias("more_items")
        )
        joined = first.join(every, "row", "left")
        first = joined.select(
            "doc_id",
            "row",
            "n_words",
            F.when(F.col("more_hit").isNull(), F.col("hit")).otherwise(F.array_union("hit", "more_hit")).alias("hit"),
            F.when(F.col("more_hit").isNull(), F.col("items"))
            .otherwise(F.array_sort(F.array_union("items", "more_items")))
            .alias("items"),
        )
    return first.select("doc_id", "row", "n_words", F.size("hit").cast("long").alias("n_hit"), "items")


def keep_clean(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """The documents that hold no benchmark passage; all others go whole.

    Documents are written between two passes, so a task holds the patterns of one.
    """

    def clean(docs: DataFrame, patterns: PatternSet) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(patterns)

        def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept = np.ones(batch.num_rows, dtype=bool)
                for low, _, data, offsets in chunks(batch.column("text")):
                    texts = [data[i:j].tobytes() for i, j in zip(offsets, offsets[1:], strict=False)]
                    kept[[low + i for i in shared.value.hits(texts)[2]]] = False
                yield batch.filter(pa.array(kept))

        return docs.mapInArrow(select, docs.schema)

    for i, patterns in enumerate(pattern_passes(benchmark, window_words, pass_bytes)):
        docs = clean(keep(docs, "clean-documents") if i else docs, patterns)
    return docs


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that a benchmark passage of ten words covers."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
