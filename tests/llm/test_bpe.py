"""Ids and decoded texts against the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardlake.llm.bpe import VOCABULARY_FILE, encode_documents, load_codec, round_trip
from cardlake.llm.token_counts import length_histogram, token_lengths, totals_at


@pytest.fixture(scope="module")
def codec():
    return load_codec()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def odd_texts():
    r = random.Random(3)
    fixed = ["", " ", "  two  spaces ", "a<|endoftext|>b  <|endoftext|>", "a" * 5000, " \n \n b", "'s don't'LL we'll", "\x00\x1c\x85"]
    one_word = "".join(r.choice("abcde") for _ in range(20000))
    pick = lambda: chr(r.choice([r.randrange(32, 127), r.randrange(0x300), r.randrange(0x2000, 0x2100), r.randrange(0x1F000, 0x1FFFF), 32]))
    return [*fixed, one_word, *("".join(pick() for _ in range(60)) for _ in range(500))]


def test_same_ids_and_text_as_library(codec, library):
    texts = odd_texts()
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected, text[:80]
        assert codec.decode(ids) == library.decode(expected, skip_special_tokens=False) == text


def test_corpus_round_trip(spark, sf0001, codec, library):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in round_trip(docs, codec).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_nulls_repeats_and_other_columns(spark, codec):
    docs = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (None, "hello there", None)], "doc_id long, text string, n_tokens string")
    rows = encode_documents(docs, codec).collect()
    assert [(r.doc_id, r.n_tokens, len(r.ids)) for r in rows] == [(1, "x", 0), (1, "x", 0), (None, None, 8)]
    assert encode_documents(docs.limit(0), codec).count() == 0


def test_length_histogram(spark, codec, library):
    texts = [None, "", "one", "one", "a few more words here", "word " * 3000]
    lengths = token_lengths(spark.createDataFrame([(t,) for t in texts], "text string"), codec)
    sizes = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    histogram = length_histogram(lengths)
    got = {r.n_tokens: r for r in histogram.collect()}
    assert set(got) == set(sizes)
    for n, r in got.items():
        assert r.n_docs == sizes.count(n)
        assert r.docs_from == sum(s >= n for s in sizes)
        assert r.tokens_from == sum(s for s in sizes if s >= n)
        assert r.truncated_total == sum(min(s, n) for s in sizes)
        assert r["quantile"] == pytest.approx(sum(s <= n for s in sizes) / len(sizes))
    for r in totals_at(histogram, [0, 3, 2048, 10**6]).collect():
        assert r.truncated_total == sum(min(s, r.context_limit) for s in sizes)
        assert r.docs_cut == sum(s > r.context_limit for s in sizes)
    assert length_histogram(lengths.where(F.lit(False))).count() == 0
