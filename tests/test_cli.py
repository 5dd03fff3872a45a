"""The command line runs the daily job and the consumer."""

import os

from cardlake.__main__ import main
from cardlake.session import new_run_dir


def test_daily_run_reports_gate_failures(spark, data_root, capsys):
    out = new_run_dir(spark, "test_cli")
    status = main(["daily-run", "--data-dir", os.path.join(data_root, "sf0.001"), "--out", out, "--run-date", "2026-03-03"])
    printed = capsys.readouterr().out
    assert "gate.orphans" in printed and "freshness.data_available" in printed
    assert status == 1


def test_consume_once(spark, data_root):
    out = new_run_dir(spark, "test_cli_consume")
    status = main(["consume", "--events", os.path.join(data_root, "sf0.001"), "--glob", "pay_events.parquet", "--out", out, "--once"])
    assert status == 0
    assert os.path.isdir(os.path.join(out.removeprefix("file:"), "category_stats"))
