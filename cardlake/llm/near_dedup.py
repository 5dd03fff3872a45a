"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

A document is the set of its shingles, runs of ``shingle_words`` words. Documents
with equal sets form one class, and only classes are compared. Two classes are
candidates if they agree on a band of MinHash values. Their signatures are then
compared batch by batch: after each, the posterior distribution of the similarity
tells how likely it still is to reach the threshold, and pairs below the chosen
miss probability are dropped. The rest are compared on their full sets.

Groups of thousands of near copies share their bands. All pairs of such a group
are never made: its members are compared with one centre first, and then only
across the components that this leaves apart, where they share a rare shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.components import connected_components
from cardlake.llm.tables import keep, read_table
from cardlake.llm.text_arrays import NOT_SPACE, chunks, find_words, mix, word_hashes

SHINGLE_WORDS = 5
PERCENT = 80
# At similarity 0.8, no band of two documents agrees with probability (1 - 0.8^6)^48 = 5e-7.
BANDS, BAND_ROWS = 48, 6
BATCH = 32
MISS_PROBABILITY = 1e-7
# While open pairs outnumber classes by this factor, buckets get new centres, as long as
# that settles half of the pairs each time.
OPEN_PAIRS_PER_CLASS = 100

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_FACTORS = (mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct shingle, in order of both."""
    data = _LOWER[data]
    starts, ends, first = find_words(data, offsets, NOT_SPACE)
    words = word_hashes(data, starts, ends)
    counts = np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - first[text]
    # The number of words up to the shingle's end; a short text is one shingle.
    size = np.minimum(counts, shingle_words)[text]
    opens = place <= counts[text] - size
    at, size = np.flatnonzero(opens), size[opens]
    hashes = size.astype(np.uint64)
    for i in range(shingle_words):
        inside = size > i
        hashes[inside] = mix(hashes[inside] * np.uint64(0x9E3779B97F4A7C15) + words[at[inside] + i])
    text = text[at]
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash values of the sets that begin at ``starts``, one row per set."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(low * f, starts) for f in _FACTORS], axis=1)


def _describe(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per row its id, set size, set hashes, band keys and signature (a byte per value)."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in chunks(batch.column(1)):
                text, hashes = shingle_sets(data, offsets, shingle_words)
                sizes = np.bincount(text, minlength=high - low)
                filled = np.flatnonzero(sizes)
                sums = np.zeros((2, high - low), dtype=np.uint64)
                bands = np.zeros((len(filled), BANDS), dtype=np.uint64)
                marks = np.zeros((len(filled), BANDS * BAND_ROWS), dtype=np.uint8)
                if len(filled):
                    starts = np.searchsorted(text, filled)
                    sums[0, filled] = np.add.reduceat(hashes, starts)
                    sums[1, filled] = np.add.reduceat(mix(hashes), starts)
                    values = signatures(hashes, starts).astype(np.uint64)
                    bands += np.arange(1, BANDS + 1, dtype=np.uint64)
                    for i in range(BAND_ROWS):
                        bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + values[:, i::BAND_ROWS])
                    marks = (mix(values) & np.uint64(255)).astype(np.uint8)
                ends = np.cumsum(np.where(sizes > 0, BANDS, 0))
                signed = iter(marks)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[low:high],
                        pa.array(sizes, pa.int64()),
                        *(pa.array(s.view(np.int64)) for s in sums),
                        pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(bands.ravel().view(np.int64))),
                        pa.array([next(signed).tobytes() if n else None for n in sizes], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "set_1", "set_2", "bands", "signature"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {kind}, n_shingles long, set_1 long, set_2 long, bands array<long>, signature binary"
    )


def least_matches(percent: int, miss_probability: float) -> list[int]:
    """For each batch, how many values so far must match for a pair to go on.

    With ``m`` of ``n`` values equal and every similarity equally likely before,
    the posterior is proportional to p^m (1 - p)^(n - m). Bytes of different
    values agree once in 256.
    """
    similarity = (np.arange(20000) + 0.5) / 20000
    agree = similarity + (1 - similarity) / 256
    limits = []
    for n in range(BATCH, BANDS * BAND_ROWS + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(agree) + (n - m) * np.log1p(-agree)
            weight = np.exp(log - log.max())
            if weight[similarity >= percent / 100].sum() >= miss_probability * weight.sum():
                limits.append(m)
                break
    return limits


def _verify(pairs: DataFrame, classes: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of classes that are similar enough."""
    limits = least_matches(percent, MISS_PROBABILITY)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in (2, 3))
            alive, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, dtype=np.int64)
            for i, least in enumerate(limits):
                part = slice(i * BATCH, (i + 1) * BATCH)
                matches[alive] += (a[alive, part] == b[alive, part]).sum(axis=1)
                alive = alive[matches[alive] >= least]
            yield batch.select([0, 1]).take(pa.array(alive))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            last, last_set = None, set()
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                if x != last:
                    last, last_set = x, exact_set(x, shingle_words)
                other = exact_set(y, shingle_words)
                both = len(last_set & other)
                similar.append(100 * both >= percent * (len(last_set) + len(other) - both))
            yield batch.select([0, 1]).filter(pa.array(similar, pa.bool_()))

    kind = classes.schema["class"].dataType.simpleString()
    one = classes.select(F.col("class").alias("a"), F.col("n_shingles").alias("n_a"), F.col("signature").alias("s_a"))
    two = classes.select(F.col("class").alias("b"), F.col("n_shingles").alias("n_b"), F.col("signature").alias("s_b"))
    close = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    likely = pairs.join(one, "a").join(two, "b").where(close).select("a", "b", "s_a", "s_b").mapInArrow(compare, f"a {kind}, b {kind}")
    likely = keep(likely, "near-dedup-likely")
    full = likely.join(texts.select(F.col("class").alias("a"), F.col("text").alias("t_a")), "a")
    full = full.join(texts.select(F.col("class").alias("b"), F.col("text").alias("t_b")), "b")
    return keep(full.select("a", "b", "t_a", "t_b").mapInArrow(confirm, f"a {kind}, b {kind}"), "near-dedup-links")


def exact_set(text: str, shingle_words: int) -> set:
    words = text.encode().lower().split()
    return set(zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False))


def _centre_pairs(members: DataFrame, turn: int) -> DataFrame:
    """Each member of a bucket with the bucket's centre, which differs from turn to
    turn, unless both are in one component already."""
    rank = F.struct(F.lit(0) if turn == 0 else F.xxhash64("class", "bucket", F.lit(turn)), F.col("class").alias("id"), "component")
    centres = members.groupBy("bucket").agg(F.min(rank).alias("centre"))
    pair = members.join(centres, "bucket").where(F.col("component") != F.col("centre.component"))
    return pair.select(F.least("class", "centre.id").alias("a"), F.greatest("class", "centre.id").alias("b")).distinct()


def _apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members of the buckets that hold several components, with their component."""
    labels = connected_components(links)
    labelled = members.join(labels.withColumnRenamed("node", "class"), "class", "left").select(
        "bucket", "class", "n_shingles", F.coalesce("component", "class").alias("component")
    )
    labelled = keep(labelled, "near-dedup-members")
    several = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return labelled.join(several.where(F.col("low") != F.col("high")).select("bucket"), "bucket")


def _rare_pairs(apart: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Pairs of classes from different components that may still be similar enough.

    Each set is put in order of how many sets hold a shingle, rarest first. The first
    shingle that two similar sets share stands early in both, as all the others that
    they must share follow it. A passage that very many documents quote comes last in
    each, so sharing it alone makes no pair, however many they are.
    """
    kinds = ", ".join(f"{c} {apart.schema[c].dataType.simpleString()}" for c in ("class", "component"))

    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in chunks(batch.column(2)):
                text, hashes = shingle_sets(data, offsets, shingle_words)
                ends = pa.array(np.searchsorted(text, np.arange(high - low + 1)), pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.array(hashes.view(np.int64)))
                columns = [*(batch.column(c)[low:high] for c in (0, 1)), lists]
                yield pa.RecordBatch.from_arrays(columns, names=["class", "component", "shingles"])

    listed = texts.join(apart, "class").select("class", "component", "text").mapInArrow(list_shingles, f"{kinds}, shingles array<long>")
    sets = keep(listed.select("class", "component", "shingles", F.xxhash64("shingles").alias("set")), "near-dedup-shingles")
    held = sets.select("set", F.explode("shingles").alias("shingle"))
    holders = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") > 1)
    # Shingles of one set alone come first; they are only counted.
    shared = held.join(holders, "shingle").groupBy("set").agg(F.array_sort(F.collect_set(F.struct("holders", "shingle"))).alias("shared"))
    size = F.size("shingles")
    sized = sets.select("class", "component", "set", size.alias("n"), (size - F.ceil(size * percent / 100) + 1).cast("int").alias("early"))
    alone = F.col("n") - F.size("shared")
    early = F.slice("shared", F.lit(1), F.greatest(F.col("early") - alone, F.lit(0)))
    placed = sized.join(shared, "set").select("class", "component", "n", alone.alias("alone"), F.posexplode(early).alias("place", "at"))
    rare = keep(
        placed.select("class", "component", "n", (F.col("n") - F.col("alone") - F.col("place")).alias("rest"), F.col("at.shingle").alias("shingle")),
        "near-dedup-rare",
    )
    other = rare.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("class", "component", "n", "rest")))
    enough = F.least("rest", "other_rest") * (100 + percent) >= (F.col("n") + F.col("other_n")) * percent
    new = (F.col("class") < F.col("other_class")) & (F.col("component") != F.col("other_component"))
    met = rare.join(other, (rare["shingle"] == other["shingle"]) & enough & new)
    return met.select(F.col("class").alias("a"), F.col("other_class").alias("b")).distinct()


def _open_pairs(apart: DataFrame) -> int:
    sizes = apart.groupBy("bucket", "component").agg(F.count(F.lit(1)).cast("double").alias("n"))
    open_pairs = sizes.groupBy("bucket").agg(((F.sum("n") ** 2 - F.sum(F.col("n") ** 2)) / 2).alias("pairs"))
    return int(open_pairs.agg(F.coalesce(F.sum("pairs"), F.lit(0.0))).first()[0])


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if 100 * |A & B| >= ``percent`` * |A | B| for their sets of
    shingles, without regard to the case of A-Z. The component is named by its
    smallest id, and that document is kept. NULL, empty and blank texts link with
    nothing, and neither do rows without an id, whose component is NULL; all of
    these are kept. Rows that share an id count as linked.
    """
    described = keep(_describe(docs, shingle_words), "near-dedup-sets")
    sets = ["set_1", "set_2", "n_shingles"]
    linkable = described.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = keep(
        linkable.groupBy(*sets).agg(F.min("doc_id").alias("class"), F.first("bands").alias("bands"), F.first("signature").alias("signature")),
        "near-dedup-classes",
    )
    banded = classes.select("class", "n_shingles", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("bucket")
    members = keep(banded.join(shared, "bucket"), "near-dedup-members")
    compared = members.select("class").distinct()
    texts = keep(docs.select(F.col("doc_id").alias("class"), "text").join(compared, "class"), "near-dedup-texts")
    links = _verify(_centre_pairs(members.withColumn("component", F.col("class")), 0), classes, texts, shingle_words, percent)
    most = OPEN_PAIRS_PER_CLASS * compared.count()
    apart, turn, before = keep(_apart(members, links), "near-dedup-apart"), 1, None
    open_pairs = _open_pairs(apart)
    while open_pairs > most and (before is None or 2 * open_pairs <= before):
        links = links.union(_verify(_centre_pairs(apart, turn), classes, texts, shingle_words, percent))
        apart, turn, before = keep(_apart(members, links), "near-dedup-apart"), turn + 1, open_pairs
        open_pairs = _open_pairs(apart)
    if open_pairs:
        pairs = _rare_pairs(apart.select("class", "component").distinct(), texts, shingle_words, percent)
        links = links.union(_verify(pairs, classes, texts, shingle_words, percent))
    labels = connected_components(links).withColumnRenamed("node", "class")
    named = classes.select(*sets, "class").join(labels, "class", "left").select(*sets, F.coalesce("component", "class").alias("component"))
    alone = described.where((F.col("n_shingles") == 0) | F.col("doc_id").isNull())
    found = linkable.select("doc_id", *sets).join(named, sets).select("doc_id", "n_shingles", F.col("component").alias("component_id"))
    return found.union(alone.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with only the kept document of each component; see ``near_duplicates``."""
    gone = near_duplicates(docs.select("doc_id", "text"), shingle_words, percent).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def near_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, on shingles of four words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4)
