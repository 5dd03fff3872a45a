"""Hand-worked answers for user segments and alert rules, on rows made up for the tests."""

import datetime as dt
from decimal import Decimal

from cardlake.operators.fraud_rules import fraud_amount_rules
from cardlake.operators.segments import user_segments
from tests.fixtures import ts, tx_frame

MART = "user_id string, last_transaction_at timestamp_ntz, total_transactions long, total_spent decimal(22,2)"


def test_scores_with_ties_and_missing_values(spark, many_partitions):
    at = [None, ts("2026-01-01"), ts("2026-01-02"), ts("2026-01-03"), ts("2026-01-04"), ts("2026-01-05")]
    counts = [1, 1, 1, 1, 7, 9]
    rows = [(f"u{i}", at[i], counts[i], Decimal(10 * i)) for i in range(6)]
    found = {r["user_id"]: tuple(r)[4:] for r in user_segments(spark.createDataFrame(rows, MART)).collect()}
    # 5 * lower / 6 for 0 to 5 lower users is 0, 0.8, 1.7, 2.5, 3.3 and 4.2.
    assert [found[f"u{i}"][2] for i in range(6)] == [1, 1, 2, 3, 4, 5]
    assert [found[f"u{i}"][1] for i in range(6)] == [1, 1, 1, 1, 4, 5]
    assert [found[f"u{i}"][0] for i in range(6)] == [1, 1, 1, 2, 3, 4]
    assert user_segments(spark.createDataFrame([], MART)).count() == 0


def _row(i, category, amount, fraud, day):
    amount = None if amount is None else Decimal(amount)
    return (f"t{i}", "u", amount, "USD", category, "m", "completed", fraud, day and dt.datetime(2026, 2, day))


def test_rule_is_set_on_past_rows_only(spark, many_partitions):
    past = [
        ("Travel", 10, False, 1),
        ("travel ", 20, True, 1),  # from 20 on: 2 of 3 alerts are right, both frauds caught: 4 / 5
        ("travel", 30, False, 2),
        ("travel", 40, True, 2),  # from 40 on: 1 alert, 1 of 2 caught: 2 / 3
        (None, 5, True, 3),
        (None, 6, True, 3),
        ("dining", 9, False, 3),  # no past fraud: no rule
        ("travel", None, True, 3),
        ("travel", 99, None, 3),
    ]
    later = [("travel", 25, False, 22), ("travel", 50, True, 23), ("travel", 1, True, 24), ("travel", 70, True, None), ("dining", 9, True, 25)]
    rows = [_row(i, *r) for i, r in enumerate(past + later)]
    found = {tuple(r) for r in fraud_amount_rules(tx_frame(spark, rows), dt.datetime(2026, 2, 22)).collect()}
    assert found == {("travel", Decimal(20), 3, 2, 3), (None, Decimal(5), 0, 0, 0)}
    untested = fraud_amount_rules(tx_frame(spark, rows[: len(past)]), dt.datetime(2026, 2, 22)).collect()
    assert {tuple(r)[:2] for r in untested} == {r[:2] for r in found}


def test_equal_rules_take_the_larger_amount(spark):
    # From 10 on, 2 of 4 alerts are right: 4 / 6. From 40 on, 1 of 1: 2 / 3.
    rows = [_row(i, "a", amount, fraud, 1) for i, (amount, fraud) in enumerate([(10, True), (20, False), (30, False), (40, True)])]
    found = fraud_amount_rules(tx_frame(spark, rows), dt.datetime(2026, 2, 22)).collect()
    assert [r["min_amount"] for r in found] == [Decimal(40)]
