"""Byte-pair encoding and decoding by batched merge rounds in numpy.

The vocabulary is a public tokenizer's JSON file with byte-level tokens. Texts
are split into words; words not met before are merged together: their symbols
lie in one flat array, and each round looks up all new neighbour pairs in the
sorted pair keys by binary search, finds each word's lowest-ranked pair and
merges every occurrence of it. Words drop out when no pair is left. A task
remembers the words it has encoded, up to a fixed number.

Ids equal those of the tokenizers library for the same file, special tokens in
the text included; decoding gives the bytes back.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from cardlake.llm.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"

# How byte-level vocabularies split a text into words.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
WORDS = regex.compile(WORD_PATTERN)
# The characters of Unicode's White_Space, for the faster standard module.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACE_RUN = re.compile(f" (?:[{SPACES}]|$)")
JOINT = re.compile(f" [^{SPACES}]")
PIECES = re.compile(f" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
NO_PAIR = np.int32(2**31 - 1)
REMEMBERED_PIECES = 300_000
REMEMBERED_LENGTH = 64


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


# Texts looked at together; new words of a group are merged in one go.
GROUP_CHARS = 1 << 20


def text_groups(texts: Iterable[str]) -> Iterator[list[str]]:
    """The texts in order, in groups of about ``GROUP_CHARS`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def _plain_pieces(text: str) -> list[str]:
    # A single space before a word always belongs to the word, so most texts can
    # be cut at spaces.
    if SPACE_RUN.search(text):
        return PIECES.findall(text)
    first, *rest = text.split(" ")
    return [first, *[" " + p for p in rest]]


class BytePairCodec:
    """Encodes and decodes texts by one vocabulary. Pickles to a few megabytes."""

    def __init__(self, spec: dict):
        letters = byte_letters()
        byte_of = {c: b for b, c in enumerate(letters)}
        vocabulary = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocabulary.values(), *self.special.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in [*vocabulary.items(), *self.special.items()]:
            self.token_bytes[i] = bytes(byte_of[c] for c in token)
        self.first_ids = np.array([vocabulary[c] for c in letters], dtype=np.int32)
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], dtype=np.int64)
        merged = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int32)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks, self.merged = keys[order], order.astype(np.int32), merged
        self._start()

    def _start(self) -> None:
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._known: dict[str, bytes] = {t: np.array([i], "<u4").tobytes() for t, i in self.special.items()} | {"": b""}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k[0] != "_"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        with open(path, encoding="utf-8") as f:
            return cls(json.load(f))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NO_PAIR)

    def merge_words(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the bytes ``data``, cut into words at ``ends``, and for each id the
        place of its first byte. No word is empty."""
        symbols, places = self.first_ids[data], np.arange(len(data))
        done = [(symbols[:0], places[:0])]

        def ranked(at: np.ndarray) -> np.ndarray:
            """Rank of the pair that starts at each position."""
            return self._ranks(symbols[at], symbols[np.minimum(at + 1, len(symbols) - 1)])

        ranks = ranked(places) if len(data) else places
        while len(ends):
            ranks[ends - 1] = NO_PAIR
            sizes = np.diff(ends, prepend=0)
            lowest = np.minimum.reduceat(ranks, ends - sizes)
            open_words = lowest != NO_PAIR
            if not open_words.all():
                stays = np.repeat(open_words, sizes)
                done.append((symbols[~stays], places[~stays]))
                symbols, places, ranks = symbols[stays], places[stays], ranks[stays]
                sizes, lowest = sizes[open_words], lowest[open_words]
                ends = np.cumsum(sizes)
                if not len(ends):
                    break
            hits = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            # In a run such as "aaaa", occurrences overlap: every second one merges.
            opens = np.concatenate(([True], np.diff(hits) != 1))
            order = np.arange(len(hits))
            hits = hits[(order - np.maximum.accumulate(np.where(opens, order, 0))) % 2 == 0]
            symbols[hits] = self.merged[ranks[hits]]
            stays = np.ones(len(symbols), dtype=bool)
            stays[hits + 1] = False
            left = np.cumsum(stays)
            symbols, places, ranks, ends = symbols[stays], places[stays], ranks[stays], left[ends - 1]
            new = left[hits] - 1
            changed = np.concatenate((new, np.maximum(new - 1, 0)))
            ranks[changed] = ranked(changed)
        symbols, places = (np.concatenate(parts) for parts in zip(*done, strict=True))
        order = np.argsort(places)
        return symbols[order], places[order]

    def _pieces(self, text: str) -> list[str]:
        """The text in pieces that no word crosses, each with the space before it."""
        if self._special and self._special.search(text):
            parts = self._special.split(text)
            return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else _plain_pieces(part))]
        return _plain_pieces(text)

    def _encode_new(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of each piece; the words of all pieces are merged together."""
        # No word crosses into a piece that opens with a space and a word, so such
        # pieces can be cut into words as one text.
        joint = [p for p in pieces if JOINT.match(p)]
        apart = [p for p in pieces if not JOINT.match(p)]
        words = WORDS.findall("".join(joint))
        for p in apart:
            words += WORDS.findall(p)
        pieces = joint + apart
        data = np.frombuffer("".join(pieces).encode(), dtype=np.uint8)
        # Byte offset of each character, to turn lengths of strings into places.
        byte_at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        ids, places = self.merge_words(data, byte_at[np.cumsum(list(map(len, words)))])
        cuts = 4 * np.searchsorted(places, byte_at[np.cumsum(list(map(len, pieces)))])
        coded, cuts = ids.astype("<u4").tobytes(), cuts.tolist()
        return {p: coded[i:j] for p, i, j in zip(pieces, [0, *cuts], cuts, strict=False)}

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit integers."""
        for group in text_groups(texts):
            if len(self._known) > REMEMBERED_PIECES:
                self._start()
            known = self._known
            pieces = [self._pieces(t) for t in group]
            found = [list(map(known.get, ps)) for ps in pieces]
            partly = [None in ids for ids in found]
            new = {p for ps, ids, x in zip(pieces, found, partly, strict=True) if x for p, i in zip(ps, ids, strict=True) if i is None}
            fresh = self._encode_new(list(new)) if new else {}
            for ps, ids, x in zip(pieces, found, partly, strict=True):
                yield b"".join([fresh[p] if i is None else i for p, i in zip(ps, ids, strict=True)] if x else ids)
            known.update((p, i) for p, i in fresh.items() if len(p) <= REMEMBERED_LENGTH)

    def decode(self, ids: bytes) -> str:
        """Text of the ids; bytes that aren't UTF-8 become replacement characters."""
        table = self.token_bytes
        return b"".join([table[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


def load_codec(folder: str | None = None) -> BytePairCodec:
    """The codec of ``VOCABULARY_FILE`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return BytePairCodec.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def encode_documents(docs: DataFrame, codec: BytePairCodec, text_column: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (binary: little-endian unsigned 32-bit integers) in place
    of the text; a column so named is replaced. NULL and empty texts have no ids."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(codec)
    rest = [c for c in docs.columns if c not in (text_column, "ids")]
    schema = docs.select(*rest).schema.add("ids", "binary")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(text_column).to_pylist()]
            ids = pa.array(shared.value.encode(texts), pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), ids], names=[*rest, "ids"])

    return docs.mapInArrow(encode, schema)


def round_trip(docs: DataFrame, codec: BytePairCodec, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encodes and decodes every text: per row its number of tokens and digests of
    the ids and of the decoded text. NULL counts as empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(codec)
    kind = docs.schema[id_column].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for ids in codec.encode(t or "" for t in batch.column(1).to_pylist()):
                counts.append(len(ids) // 4)
                ids_sha.append(hashlib.sha256(ids).hexdigest())
                text_sha.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(id_column, text_column).mapInArrow(
        digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def bpe_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded with the 50k byte-level vocabulary."""
    return round_trip(read_table(spark, data_dir, "documents"), load_codec())
