"""The stored daily mart after updates against one built at once."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cardlake.operators import clean, marts
from cardlake.plans import incremental
from cardlake.session import new_run_dir
from cardlake.sources import day_table, layers
from cardlake.sources.tables import read_transactions


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_update_equals_rebuild(spark, data_root, scale, monkeypatch):
    tx = read_transactions(spark, os.path.join(data_root, scale))
    late = (F.col("created_at") >= "2026-03-01") | ((F.col("created_at") >= "2026-02-26") & F.col("transaction_id").endswith("0"))
    root = new_run_dir(spark, "test_days")
    whole = marts.daily_summary(clean.stg_core(tx))
    stored = lambda: incremental.read_daily_summary(spark, root)

    incremental.update_daily_summary(spark, tx.where(~late), root)
    before = day_table.read_manifest(spark, root)
    assert _same(stored(), marts.daily_summary(clean.stg_core(tx.where(~late))))

    # An update that fails halfway leaves the mart as it was.
    write = layers.write_version

    def fail_at_manifest(df, location, *args, **kwargs):
        if location.endswith("manifest"):
            raise OSError
        return write(df, location, *args, **kwargs)

    monkeypatch.setattr(layers, "write_version", fail_at_manifest)
    with pytest.raises(OSError):
        incremental.update_daily_summary(spark, tx, root, tx.where(late))
    monkeypatch.undo()
    assert day_table.read_manifest(spark, root) == before

    for _ in range(2):
        days = incremental.update_daily_summary(spark, tx, root, tx.where(late))
        after = day_table.read_manifest(spark, root)
        assert _same(stored(), whole)
        assert days and {d for d in after if before.get(d) != after[d]} == set(days) < set(after)


def test_update_without_rows(spark, data_root):
    tx = read_transactions(spark, os.path.join(data_root, "sf0.001"))
    root = new_run_dir(spark, "test_no_days")
    assert incremental.read_daily_summary(spark, root).count() == 0
    incremental.update_daily_summary(spark, tx.limit(0), root)
    assert incremental.update_daily_summary(spark, tx, root, tx.limit(0)) == []
    assert incremental.read_daily_summary(spark, root).count() == 0


def test_days_become_ranges_of_time(spark):
    times = [dt.datetime(2026, 2, day, hour) for day in (1, 2, 3, 5, 6) for hour in (0, 23)]
    rows = spark.createDataFrame([(t,) for t in times], "created_at timestamp_ntz")
    found = rows.where(incremental.within_days(["2026-02-02", "2026-02-03", "2026-02-06"])).collect()
    assert {r[0].day for r in found} == {2, 3, 6} and len(found) == 6
