"""Which tokens of two vocabularies stand for the same bytes of a text.

Both tokenizers cut a text's bytes into consecutive tokens, and neither lets a token
reach over a single space into the next word. So a block of texts is aligned word by
different word, and a text's links are those of its words. Each side is an incidence
matrix of tokens by bytes, held in compressed sparse rows; the row product of one with the transpose of the other links every pair of
tokens that share a byte. Bytes after which tokens of both sides end cut a text
into groups, and tokens by groups give two further matrices: in their product
each token is linked with all tokens of the other side in its group. A text whose
tokens never end together is a single group, so that product is kept in factors:
the two lists of tokens of every group.

How often an id pair is linked in the whole corpus is added up from one short list
per block, and comes back to the block as one list.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.llm.bpe import SPACE_RUN, SPACES, VOCABULARY_FILE, BytePairCodec
from cardlake.llm.tables import keep, read_table
from cardlake.llm.text_arrays import chunks

PIECE_FILE = "piece_bpe_32k.model"
# How byte-level vocabularies split a text into words; the same words as in ``bpe``.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
# Single spaces between other characters.
CUT = re.compile(f"(?<=[^{SPACES}]) (?=[^{SPACES}])")
# Words encoded as one text.
JOINT_WORDS = 2000
# Bytes of text aligned together; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20


class Rows(NamedTuple):
    """A sparse matrix of ones: the columns of row i are ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def spans(ends: np.ndarray) -> Rows:
    """One row per span of a line that is cut at ``ends``; its columns are the span's places."""
    starts = np.concatenate(([0], ends)).astype(np.int32)
    return Rows(starts, np.arange(starts[-1], dtype=np.int32))


def turned(matrix: Rows) -> Rows:
    """The transpose of a matrix of spans, in which every column has a single one."""
    sizes = np.diff(matrix.starts)
    return Rows(np.arange(len(matrix.columns) + 1, dtype=np.int32), np.repeat(np.arange(len(sizes), dtype=np.int32), sizes))


def product(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of everything above zero in ``left @ right``, row by row.

    Each row of the result gathers the rows of ``right`` that the columns of the
    row of ``left`` name. Gathered columns must ascend, as they do for spans, so
    that equal ones are neighbours and count once.
    """
    sizes = np.diff(right.starts)[left.columns]
    offsets = np.cumsum(sizes) - sizes
    gathered = np.repeat(right.starts[left.columns] - offsets, sizes) + np.arange(sizes.sum())
    column = right.columns[gathered]
    row = np.repeat(np.repeat(np.arange(len(left.starts) - 1, dtype=np.int32), np.diff(left.starts)), sizes)
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (column[1:] != column[:-1])
    return row[new], column[new]


class Aligner:
    """Encodes texts with a byte-level vocabulary (A) and with pieces (B).

    Strings of special tokens in a text are plain text to both. Travels to tasks as
    the contents of the two files.
    """

    def __init__(self, vocabulary: str, pieces: bytes):
        self.vocabulary, self.pieces = vocabulary, pieces

    def __getstate__(self) -> dict:
        return {"vocabulary": self.vocabulary, "pieces": self.pieces}

    @classmethod
    def from_folder(cls, folder: str | None = None) -> Aligner:
        """From ``VOCABULARY_FILE`` and ``PIECE_FILE`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
        folder = folder or os.environ["TOKENIZER_DIR"]
        with open(os.path.join(folder, VOCABULARY_FILE), encoding="utf-8") as a, open(os.path.join(folder, PIECE_FILE), "rb") as b:
            return cls(a.read(), b.read())

    @cached_property
    def codec(self) -> BytePairCodec:
        return BytePairCodec({**json.loads(self.vocabulary), "added_tokens": []})

    @cached_property
    def a_bytes(self) -> list[bytes]:
        return self.codec.token_bytes

    @cached_property
    def b_bytes(self) -> list[bytes]:
        model = self.piece_model
        found = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if "▁" in piece.lstrip("▁"):
                raise ValueError(f"piece {piece!r} reaches over a space")
            found.append(bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
        return found

    @cached_property
    def byte_model(self) -> tiktoken.Encoding:
        # Merging by ids gives the file's merges only if later merges have larger ids.
        if (np.diff(self.codec.merged) <= 0).any():
            raise ValueError("the vocabulary's ids don't follow the order of its merges")
        ranks = {b: i for i, b in enumerate(self.a_bytes) if b}
        return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def piece_model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.pieces)

    def encode_a(self, text: str) -> list[int]:
        try:
            return self.byte_model.encode_ordinary(text)
        except ValueError:  # very long runs of white space are too much for its word pattern
            return np.frombuffer(next(self.codec.encode([text])), "<u4").tolist()

    @cached_property
    def tables(self) -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For both sides and each id: bytes of the token, digits of the id and their number."""

        def table(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            names = np.array([str(i).encode() for i in range(len(tokens))])
            width = names.dtype.itemsize + 1  # room for the mark that follows
            digits = names.astype(f"S{width}").view(np.uint8).reshape(-1, width)
            return np.array([len(t) for t in tokens], np.int32), digits, np.char.str_len(names).astype(np.int64)

        return {"a": table(self.a_bytes), "b": table(self.b_bytes)}


class Words(NamedTuple):
    """Alignment of different words: ids of both sides and the rows and columns of their links;
    for each word, its number of tokens and groups, where its links end, and its spelled groups.

    ``sound`` is false for words that the bytes of their tokens don't give back.
    """

    a: np.ndarray
    b: np.ndarray
    links: tuple[np.ndarray, np.ndarray]
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    link_ends: np.ndarray
    names: list[bytes]
    sound: np.ndarray


def cut(text: str) -> list[str]:
    """The text with a space before it, cut before single spaces between other
    characters. Both tokenizers cut there, too, whatever stands around."""
    text = " " + text
    words = CUT.split(text) if SPACE_RUN.search(text) else text.split(" ")[1:]
    return [words[0], *[" " + w for w in words[1:]]] if words[0][:1] == " " else [" " + w for w in words]


def _encode(words: list[str], aligner: Aligner) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
    """Ids of all words in order, in lists by side, and which words are sound."""
    a, b, sound = [], [], np.ones(len(words), dtype=bool)
    low = 0
    while low < len(words):
        high = low + 1
        # White space at a word's end would run into the next word.
        while high < min(low + JOINT_WORDS, len(words)) and not words[high - 1][-1].isspace():
            high += 1
        parts = [(low, high)]
        while parts:
            i, j = parts.pop()
            text = "".join(words[i:j])
            found = aligner.encode_a(text), aligner.piece_model.encode(text[1:])
            tables = (aligner.a_bytes, aligner.b_bytes)
            if all(b"".join([t[x] for x in ids]) == text.encode() for t, ids in zip(tables, found, strict=True)):
                a.append(found[0])
                b.append(found[1])
            elif j - i == 1:
                sound[i] = False
            else:
                parts += [((i + j) // 2, j), (i, (i + j) // 2)]
        low = high
    return a, b, sound


def align(words: list[str], aligner: Aligner) -> Words:
    """Tokens, groups and links of every word; words open with a space.

    ``names`` spells a word's groups, as in ``1,2|7;3|8,9``: ids of A before the bar,
    of B after it.
    """
    a_lists, b_lists, sound = _encode(words, aligner)
    ids = {s: np.fromiter(chain.from_iterable(x), np.int32, sum(map(len, x))) for s, x in (("a", a_lists), ("b", b_lists))}
    word_ends = np.cumsum([len(w.encode()) if ok else 0 for w, ok in zip(words, sound.tolist(), strict=True)])
    stops = {s: np.cumsum(aligner.tables[s][0][ids[s]]) for s in "ab"}
    ends = {s: np.searchsorted(stops[s], word_ends, side="right") for s in "ab"}
    a_spans, b_spans = spans(stops["a"]), spans(stops["b"])
    links = product(a_spans, turned(b_spans))

    # A group ends where tokens of both sides end.
    closes = np.zeros(len(a_spans.columns) + 1, dtype=np.int8)
    closes[stops["a"]] += 1
    closes[stops["b"]] += 1
    last = {s: closes[stops[s]] == 2 for s in "ab"}
    group = {s: np.cumsum(last[s]) - last[s] for s in "ab"}
    in_group = {s: np.bincount(group[s], minlength=int(last["a"].sum())) for s in "ab"}

    # Spell each group's ids of A, then those of B.
    before = {"a": np.cumsum(in_group["b"]) - in_group["b"], "b": np.cumsum(in_group["a"])}
    width = max(aligner.tables[s][1].shape[1] for s in "ab")
    letters = np.zeros((len(ids["a"]) + len(ids["b"]), width), np.uint8)
    for s, mark in (("a", "|"), ("b", ";")):
        _, digits, sizes = aligner.tables[s]
        at = np.arange(len(ids[s])) + before[s][group[s]]
        letters[at, : digits.shape[1]] = digits[ids[s]]
        letters[at, sizes[ids[s]]] = np.where(last[s], ord(mark), ord(","))
    spelled = upto(np.count_nonzero(letters, axis=1))[np.concatenate(([0], ends["a"] + ends["b"]))].tolist()
    flat = letters[letters != 0].tobytes()
    names = [flat[i : max(i, j - 1)] for i, j in zip(spelled, spelled[1:], strict=False)]
    return Words(
        ids["a"], ids["b"], links, np.diff(ends["a"], prepend=0), np.diff(ends["b"], prepend=0),
        np.diff(upto(last["a"])[ends["a"]], prepend=0), np.searchsorted(links[0], ends["a"]), names, sound,
    )


def upto(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, 2, ... values."""
    return np.concatenate(([0], np.cumsum(values)))


DOC = "n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,n_pairs:bigint,groups_sha256:string"


def _aligned_blocks(docs: DataFrame, aligner: Aligner) -> DataFrame:
    """One row per block of texts: ``docs`` (a struct each), the id pairs linked in the
    block with their ``counts``, and for each text in turn the places of its own
    pairs in that list (``places``, as steps from one to the next) and how often it
    has each (``times``)."""
    shared = docs.sparkSession.sparkContext.broadcast(aligner)
    kind = docs.schema["doc_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared.value
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for low, high, _, _ in chunks(batch.column(1), BLOCK_BYTES):
                number: dict[str, int] = {}
                texts = [
                    [number.setdefault(w, len(number)) for w in cut(t)] if t else [] for t in batch.column(1)[low:high].to_pylist()
                ]
                words = align(list(number), aligner)
                if not words.sound.all():
                    texts = [t if words.sound[t].all() else [] for t in texts]
                n = high - low
                sizes = [len(t) for t in texts]
                ends = np.cumsum(sizes)
                word = np.fromiter(chain.from_iterable(texts), np.int64, ends[-1])

                # Texts by words times words by id pairs gives texts by id pairs.
                pair = words.a[words.links[0]].astype(np.int64) * len(aligner.b_bytes) + words.b[words.links[1]]
                pairs, place = np.unique(pair, return_inverse=True)
                n_links = np.diff(words.link_ends, prepend=0)
                many = n_links[word]
                at = np.repeat(words.link_ends[word] - np.cumsum(many), many) + np.arange(many.sum())
                own = np.repeat(np.repeat(np.arange(n), sizes), many) * max(1, len(pairs)) + place[at]
                own, times = np.unique(own, return_counts=True)
                owner, place = np.divmod(own, max(1, len(pairs)))
                counts = np.bincount(place, weights=times, minlength=len(pairs)).astype(np.int64)

                members = {"doc_id": batch.column(0)[low:high]}
                for name, each in (("n_a", words.n_a), ("n_b", words.n_b), ("n_groups", words.n_groups), ("n_links", n_links)):
                    members[name] = pa.array(np.diff(upto(each[word])[ends], prepend=0), pa.int64())
                members["n_pairs"] = pa.array(np.bincount(owner, minlength=n), pa.int64())
                members["groups_sha256"] = pa.array(
                    [hashlib.sha256(b";".join([words.names[w] for w in t])).hexdigest() if t else "" for t in texts], pa.string()
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block], pa.int64()),
                        pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), pa.StructArray.from_arrays(list(members.values()), names=list(members))),
                        pa.ListArray.from_arrays(pa.array([0, len(pairs)], pa.int32()), pa.array(pairs, pa.int64())),
                        pa.ListArray.from_arrays(pa.array([0, len(pairs)], pa.int32()), pa.array(counts, pa.int64())),
                        pa.array([np.diff(place, prepend=0).astype("<i4").tobytes()], pa.binary()),
                        pa.array([times.astype("<u4").tobytes()], pa.binary()),
                    ],
                    names=["block", "docs", "pairs", "counts", "places", "times"],
                )
                block += 1

    schema = f"block long, docs array<struct<doc_id:{kind.simpleString()},{DOC}>>, pairs array<long>, counts array<long>, places binary, times binary"
    return docs.mapInArrow(run, schema)


def align_documents(docs: DataFrame, aligner: Aligner, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: ``doc_id``, tokens of both sides (``n_a``, ``n_b``), ``n_groups``,
    ``n_links``, ``n_best`` (links whose id pair is the most frequent one of its B id
    in the corpus, ties included), ``count_sum`` (corpus counts added over the links)
    and ``groups_sha256`` (digest of the groups as ``align`` spells them, '' without tokens).

    Repeated rows count each time. Texts without tokens (see ``align``) have zeros.
    """
    rows = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    blocks = keep(_aligned_blocks(rows, aligner), "token-alignment")
    many = len(aligner.b_bytes)
    listed = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "x")).select(
        "block", "place", F.col("x.pairs").alias("pair"), F.col("x.counts").alias("n")
    )
    totals = listed.groupBy("pair").agg(F.sum("n").alias("total"))
    # A B id has at most as many pairs as A has ids.
    rivals = Window.partitionBy(F.col("pair") % many)
    # Written first, so that the join below can split pairs that every block has.
    totals = keep(totals.withColumn("best", F.col("total") == F.max("total").over(rivals)), "token-pairs")
    answers = (
        listed.join(totals, "pair")
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(F.struct("place", "total", "best"))).alias("x"))
        .select("block", F.col("x.total").alias("totals"), F.col("x.best").alias("bests"))
    )
    kind = rows.schema["doc_id"].dataType.simpleString()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                members = batch.column(0)[i].values
                sizes = members.field("n_pairs").to_numpy()
                best = total = np.zeros(len(sizes), np.int64)
                if sizes.any():
                    place = np.cumsum(np.frombuffer(batch.column(1)[i].as_py(), "<i4"))
                    times = np.frombuffer(batch.column(2)[i].as_py(), "<u4").astype(np.int64)
                    ends = np.cumsum(sizes)
                    values = (
                        batch.column(4)[i].values.to_numpy(zero_copy_only=False)[place] * times,
                        batch.column(3)[i].values.to_numpy()[place] * times,
                    )
                    best, total = (np.diff(np.concatenate(([0], np.cumsum(v)))[ends], prepend=0) for v in values)
                columns = {c: members.field(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
                columns |= {"n_best": pa.array(best, pa.int64()), "count_sum": pa.array(total, pa.int64())}
                columns["groups_sha256"] = members.field("groups_sha256")
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return (
        blocks.select("block", "docs", "places", "times")
        .join(answers, "block", "left")
        .select("docs", "places", "times", "totals", "bests")
        .mapInArrow(
            add_up,
            f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string",
        )
    )


def token_alignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document aligned between the 50k byte-level and the 32k piece vocabulary."""
    return align_documents(read_table(spark, data_dir, "documents"), Aligner.from_folder())
