"""Laws of the cleaning operators on the sample tables and on odd rows."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cardlake.operators import clean
from cardlake.schemas import TRANSACTION_COLUMNS
from cardlake.sources.tables import read_transactions, read_users
from tests.fixtures import ts, tx_frame
from tests.plans import plan_text

SCALES = ["sf0.001", "odd"]


@pytest.fixture(params=SCALES)
def tables(request, spark, data_root):
    d = os.path.join(data_root, request.param)
    return read_transactions(spark, d), read_users(spark, d)


def test_dedup_one_whole_copy_per_id(tables):
    tx, _ = tables
    out = clean.dedup_transactions(tx)
    assert out.count() == tx.select("transaction_id").distinct().count()
    assert out.columns == TRANSACTION_COLUMNS
    # Every returned row equals one source row whole.
    assert out.exceptAll(tx.distinct()).count() == 0


def test_dedup_is_deterministic(tables):
    tx, _ = tables
    a = clean.dedup_transactions(tx)
    b = clean.dedup_transactions(tx.repartition(7))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("sent", [clean.SENT_HASHES, 1])
def test_dedup_of_a_stored_table_gives_the_same_rows(spark, tmp_path, monkeypatch, sent):
    # Made-up rows: single ids, whole and differing copies, and rows without an id.
    row = lambda i, user, hour: (i, user, D("5.00"), "USD", "dining", "m", "completed", False, ts(f"2024-01-01 {hour}:00:00"))
    rows = [row("A", "U1", 10), row("B", "U1", 10), row("B", "U1", 10), row("C", "U1", 10), row("C", "U2", 11), row(None, "U1", 10), row(None, "U3", 12)]
    tx_frame(spark, rows).repartition(5).write.parquet(f"{tmp_path}/tx")
    tx = spark.read.parquet(f"{tmp_path}/tx")
    monkeypatch.setattr(clean, "SENT_HASHES", sent)
    out = clean.dedup_stored_transactions(tx)
    assert out.columns == TRANSACTION_COLUMNS
    got = sorted((r["transaction_id"] or "", r["user_id"]) for r in out.collect())
    assert got == [("", "U3"), ("A", "U1"), ("B", "U1"), ("C", "U2")]
    # Only with too many repeated ids are all rows shuffled whole.
    assert ("Union" in plan_text(out)) == (sent > 1)


def test_normalize_is_idempotent_and_keeps_rows(tables):
    tx, _ = tables
    once = clean.normalize_strings(tx)
    twice = clean.normalize_strings(once)
    assert once.count() == tx.count()
    assert once.exceptAll(twice).count() == 0


def test_normalize_strips_only_ascii_spaces(spark):
    rows = [
        ("A", "U", D("1.00"), " usd ", "\tGroceries", "m", " COMPLETED ", False, ts("2024-01-01 00:00:00")),
        ("B", "U", D("1.00"), "eur", " Dining", "m", "", False, ts("2024-01-01 00:00:00")),
        ("C", "U", D("1.00"), None, "  Travel  ", "m", None, False, ts("2024-01-01 00:00:00")),
        ("D", "U", D("1.00"), "gbp", "ÉLECTRONICS", "m", "Pending", False, ts("2024-01-01 00:00:00")),
    ]
    got = {r["transaction_id"]: (r["currency"], r["category"], r["status"]) for r in clean.normalize_strings(tx_frame(spark, rows)).collect()}
    assert got == {
        "A": ("USD", "\tgroceries", "completed"),
        "B": ("EUR", " dining", ""),
        "C": (None, "travel", None),
        "D": ("GBP", "électronics", "pending"),
    }


def test_enrich_keeps_every_row(tables):
    tx, users = tables
    out = clean.enrich_with_users(tx, users)
    assert out.count() == tx.count()
    orphans = clean.orphan_transactions(tx, users)
    assert out.where(F.col("username").isNull() & F.col("country").isNull() & F.col("age").isNull()).count() >= orphans.count()


def test_known_plus_orphans_is_everything(tables):
    tx, users = tables
    known = clean.transactions_with_known_users(tx, users)
    orphans = clean.orphan_transactions(tx, users)
    assert known.count() + orphans.count() == tx.count()
    assert known.select(*TRANSACTION_COLUMNS).unionByName(orphans).exceptAll(tx).count() == 0


def test_silver_rebuild_gives_same_rows(tables):
    tx, users = tables
    at = dt.datetime(2026, 3, 3)
    a = clean.silver_transactions(tx, users, at)
    b = clean.silver_transactions(tx.repartition(5), users, at)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.where(~(F.col("amount") > 0)).count() == 0
    assert a.count() == a.select("transaction_id").distinct().count()


def test_silver_drop_report_adds_up(spark, tables):
    from cardlake.operators.reports import silver_drop_report

    tx, users = tables
    got = {r["reason"]: r["row_count"] for r in silver_drop_report(tx).collect()}
    assert set(got) == {"duplicate_id", "null_amount", "non_positive_amount", "kept"}
    assert sum(got.values()) == tx.count()
    assert got["kept"] == clean.silver_transactions(tx, users).count()
    assert got["duplicate_id"] == tx.count() - tx.select("transaction_id").distinct().count()


def test_lookback_bounds(spark):
    as_of = dt.datetime(2026, 3, 3)
    rows = [
        (f"T{i}", "U", D("1.00"), "USD", "c", "m", "completed", False, t)
        for i, t in enumerate([as_of - dt.timedelta(hours=24), as_of - dt.timedelta(hours=23), as_of + dt.timedelta(days=1)])
    ]
    tx = tx_frame(spark, rows)
    assert clean.lookback_filter(tx, as_of, 24, inclusive=False).count() == 2
    assert clean.lookback_filter(tx, as_of, 24, inclusive=True).count() == 3


def test_apply_defaults_fills_only_absent_columns(spark):
    rows = [("T1", "U", D("1.00"), "c", "m", ts("2024-01-01 00:00:00")), ("T2", "U", None, None, None, ts("2024-01-01 00:00:00"))]
    partial = spark.createDataFrame(rows, "transaction_id string, user_id string, amount decimal(12,2), category string, merchant string, created_at timestamp_ntz")
    out = clean.apply_defaults(partial).collect()
    assert [(r["currency"], r["status"], r["is_fraud"]) for r in out] == [("USD", "completed", False)] * 2
    assert out[1]["amount"] is None
    present = spark.createDataFrame([("T1", None)], "transaction_id string, currency string")
    filled = clean.apply_defaults(present, dt.datetime(2026, 3, 3)).first()
    assert filled["currency"] is None and filled["status"] == "completed"
    assert filled["created_at"] == dt.datetime(2026, 3, 3)
    no_id = clean.apply_defaults(spark.createDataFrame([("U",), ("U",)], "user_id string")).collect()
    assert len({r["transaction_id"] for r in no_id}) == 2
