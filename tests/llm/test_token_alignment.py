"""Token alignment against a plain walk over the bytes of every text."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from cardlake.llm.token_alignment import PIECE_FILE, Aligner, align_documents
from cardlake.llm.bpe import VOCABULARY_FILE, byte_letters


@pytest.fixture(scope="module")
def aligner():
    return Aligner.from_folder()


@pytest.fixture(scope="module")
def plain():
    """Tokens of a text on both sides as (id, bytes), by the two libraries."""
    folder = os.environ["TOKENIZER_DIR"]
    words = Tokenizer.from_file(os.path.join(folder, VOCABULARY_FILE))
    words.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))
    byte_of = {c: b for b, c in enumerate(byte_letters())}

    def piece_bytes(i):
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def tokens(text):
        whole = (" " + (text or "")).encode()
        encoded = words.encode(whole.decode(), add_special_tokens=False)
        a = [(i, bytes(byte_of[c] for c in words.id_to_token(i))) for i in encoded.ids]
        b = [(i, piece_bytes(i)) for i in pieces.encode(text or "")]
        if not text or any(b"".join(x for _, x in side) != whole for side in (a, b)):
            return [], []
        return a, b

    return tokens


def byte_spans(tokens):
    at, found = 0, []
    for i, data in tokens:
        found.append((i, at, at + len(data)))
        at += len(data)
    return found


def expected(rows, tokens):
    """One tuple per row, with every pair of tokens compared."""
    corpus, details = Counter(), []
    for doc_id, text in rows:
        a, b = (byte_spans(side) for side in tokens(text))
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        corpus.update(links)
        ends = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = [
            ",".join(str(x[0]) for x in a if low < x[2] <= high) + "|" + ",".join(str(y[0]) for y in b if low < y[2] <= high)
            for low, high in zip([0, *ends], ends, strict=False)
        ]
        details.append((doc_id, len(a), len(b), groups, links))
    highest = {}
    for (_, b), n in corpus.items():
        highest[b] = max(n, highest.get(b, 0))
    return sorted(
        (
            doc_id, n_a, n_b, len(groups), len(links), sum(corpus[x] == highest[x[1]] for x in links), sum(corpus[x] for x in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for doc_id, n_a, n_b, groups, links in details
    )


def odd_texts():
    r = random.Random(5)
    fixed = [None, "", " ", "  two  spaces ", "a<|endoftext|>b <s> </s> <0x41>", "a" * 700, " \n \n b", "▁ is a letter here", "\x00\x1c\x85", "same text", "same text"]
    pick = lambda: chr(r.choice([r.randrange(32, 127), r.randrange(0x300), r.randrange(0x2000, 0x2100), r.randrange(0x1F000, 0x1FFFF), 32]))
    return [*fixed, *("".join(pick() for _ in range(r.randrange(40))) for _ in range(150))]


def test_like_comparing_all_tokens(spark, aligner, plain):
    rows = list(enumerate(odd_texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, align_documents(docs, aligner).collect())) == expected(rows, plain)


def test_corpus(spark, sf0001, aligner, plain):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").where("length(text) < 1500")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    found = align_documents(docs, aligner).collect()
    assert sorted(map(tuple, found)) == expected(rows, plain)


def test_long_runs_of_spaces(aligner):
    text = " " * 300_000 + "x"
    assert aligner.encode_a(text)[-1] == aligner.encode_a(" x")[-1]


def test_empty_table_repeated_rows_and_other_columns(spark, aligner):
    docs = spark.createDataFrame([("k", "one two", 1), ("k", "one two", 1), (None, None, None)], "name string, body string, n_a long")
    rows = align_documents(docs, aligner, "name", "body").collect()
    assert sorted((r.doc_id or "", r.n_a, r.n_links, r.count_sum) for r in rows) == [("", 0, 0, 0), ("k", 2, 2, 4), ("k", 2, 2, 4)]
    assert align_documents(docs.limit(0), aligner, "name", "body").collect() == []
