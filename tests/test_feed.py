"""The producer side: cursor, pages, full drain, messages and publishing."""

import datetime as dt
import json
import os
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F
from cardlake.sources.tables import read_transactions, read_users
from cardlake.streaming import audit, feed


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    d = os.path.join(data_root, request.param)
    return read_transactions(spark, d), read_users(spark, d)


def _tied(tx):
    """Times cut to the hour, so many rows share a time and pages end in ties."""
    return tx.withColumn("created_at", F.date_trunc("hour", "created_at").cast("timestamp_ntz"))


def _sequential_pages(rows, limit):
    """Brute-force pager: repeat 'the limit earliest after the position, plus the
    rest of the last position's group' until a page is empty."""
    rows = sorted(rows, key=lambda r: (r["created_at"], r["transaction_id"]))
    pages, i = [], 0
    while i < len(rows):
        j = min(i + limit, len(rows))
        last = (rows[j - 1]["created_at"], rows[j - 1]["transaction_id"])
        while j < len(rows) and (rows[j]["created_at"], rows[j]["transaction_id"]) == last:
            j += 1
        pages.append(rows[i:j])
        i = j
    return pages


@pytest.mark.parametrize("limit,block", [(7, 64), (50, 2), (500, 1), (13, 3)])
def test_drain_equals_sequential_paging(spark, many_partitions, tables, limit, block):
    tx, users = tables
    tx = _tied(tx)
    drained = feed.assign_pages(feed.feed_candidates(tx, users), limit, block=block).collect()
    expected = _sequential_pages(feed.feed_candidates(tx, users).collect(), limit)
    got = {}
    for r in drained:
        got.setdefault(r["page"], []).append(r)
    assert sorted(got) == list(range(1, len(expected) + 1))
    for k, page in enumerate(expected, start=1):
        assert sorted((tuple(r[c] for c in feed.KNOWN_USER_COLUMNS) for r in got[k]), key=str) == sorted(
            (tuple(r[c] for c in feed.KNOWN_USER_COLUMNS) for r in page), key=str
        ), k


def test_paging_memory_does_not_grow_with_a_partition(spark, monkeypatch):
    """Pages continue across the batches in which a partition is read; none is joined to
    a whole partition in memory."""
    rows = spark.range(3000).select(
        (F.lit("2026-02-01").cast("timestamp") + F.make_dt_interval(secs=F.col("id") % 700)).cast("timestamp_ntz").alias("created_at"),
        (F.col("id") % 1400).cast("string").alias("transaction_id"),
    )

    def whole(*args, **kwargs):
        raise MemoryError("a whole partition was put together")

    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    spark.conf.set(key, "64")
    monkeypatch.setattr(feed, "pd", SimpleNamespace(DataFrame=pd.DataFrame, concat=whole))
    try:
        positions = feed.assign_pages(rows, 50, each_copy=False).collect()
        paged = feed.assign_pages(rows, 50).groupBy("page").count().collect()
    finally:
        spark.conf.set(key, old)
    expected = _sequential_pages(rows.collect(), 50)
    found = {}
    for r in positions:
        found[r["page"]] = found.get(r["page"], 0) + r["n"]
    assert found == dict(map(tuple, paged)) == {i: len(p) for i, p in enumerate(expected, start=1)}


def test_page_after_position_and_cursor(spark, tables):
    tx, users = tables
    tx = _tied(tx)
    cands = feed.feed_candidates(tx, users)
    pages = _sequential_pages(cands.collect(), 20)
    if len(pages) < 3:
        pytest.skip("too few rows")
    last = pages[0][-1]
    page = feed.feed_extract_page(tx, users, last["created_at"], last["transaction_id"], 20).collect()
    assert sorted(map(str, page)) == sorted(map(str, pages[1]))
    first = feed.feed_extract_page(tx, users, None, None, 20).collect()
    assert sorted(map(str, first)) == sorted(map(str, pages[0]))
    cursor = feed.feed_cursor(tx).first()
    newest = max((r["created_at"], r["transaction_id"]) for r in tx.collect())
    assert (cursor["cursor_created_at"], cursor["cursor_transaction_id"]) == newest
    empty = feed.feed_cursor(tx.limit(0)).first()
    assert empty["cursor_created_at"] is None and empty["cursor_transaction_id"] is None


def test_message_time_text(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 2, 1, 1, 20, 49, 987852),), (dt.datetime(2026, 2, 1, 1, 20, 49, 980000),), (dt.datetime(2026, 2, 1, 1, 20, 49),)],
        "t timestamp_ntz",
    )
    got = [r[0] for r in df.select(feed.message_time_text("t")).collect()]
    assert got == ["2026-02-01 01:20:49.987852", "2026-02-01 01:20:49.98", "2026-02-01 01:20:49"]


def test_transfer_tables_match_a_row_by_row_walk():
    import random

    import numpy as np

    rng = random.Random(4)
    for _ in range(200):
        limit = rng.randint(1, 12)
        counts = np.array([rng.choice([1, 1, 1, 2, 3]) for _ in range(rng.randint(0, 60))], dtype=np.int64)
        table = feed._transfer_table(counts, limit)
        for u in range(limit):
            state, closed = u, 0
            for n in counts:
                state += int(n)
                if state >= limit:
                    closed += 1
                    state = 0
            assert (table["exit_u"][u], table["closed"][u]) == (state, closed)
        if len(counts):
            entry = rng.randint(0, limit - 1)
            pages = feed._page_numbers(counts, limit, entry, 10)
            state, page = entry, 11
            for j, n in enumerate(counts):
                assert pages[j] == page
                state += int(n)
                if state >= limit:
                    page += 1
                    state = 0


def _same_messages(published, expected):
    got, want = (df.select("key", "value") for df in (published, expected))
    return got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_audit_finds_planted_faults(spark, tables):
    tx, users = tables
    rows = feed.feed_candidates(tx, users)
    assert audit.audit_published_feed(rows, feed.encode_events(rows)).count() == 0
    # The topic lacks one message, holds another three times and a third with another amount.
    ids = [r[0] for r in rows.groupBy("transaction_id").count().where("count = 1").orderBy("transaction_id").limit(3).collect()]
    own = F.col("transaction_id")
    changed = rows.withColumn("amount", F.when(own == ids[2], F.lit(-1.25).cast("decimal(12,2)")).otherwise(F.col("amount")))
    more = changed.where(own == ids[1])
    topic = feed.encode_events(changed.where(own != ids[0]).unionByName(more).unionByName(more))
    found = {tuple(r) for r in audit.audit_published_feed(rows, topic).collect()}
    assert found == {(ids[0], 1, 0), (ids[1], 0, 2), (ids[2], 1, 1)}
