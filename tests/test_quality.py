"""Every check has a passing and a failing case."""

import datetime as dt
from decimal import Decimal as D

import pytest

from cardlake.operators import quality
from tests.fixtures import ts, tx_frame, users_frame

AS_OF = dt.datetime(2026, 3, 3)


def _tx(spark, **change):
    base = dict(transaction_id="T1", user_id="U1", amount=D("5.00"), currency="USD", category="dining",
                merchant="m", status="completed", is_fraud=False, created_at=ts("2026-03-02 12:00:00"))
    rows = [tuple(base.values())]
    other = {**base, "transaction_id": "T2", **change}
    rows.append(tuple(other.values()))
    return tx_frame(spark, rows)


def _users(spark, email2="b@example.com", age2=30):
    return users_frame(spark, [
        ("U1", "ann", "a@example.com", "Spain", 30, ts("2025-01-01 00:00:00")),
        ("U2", "bob", email2, "Spain", age2, ts("2025-01-01 00:00:00")),
    ])


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]["observed"], rows[0]["passed"]


def test_positive_amounts(spark):
    assert _one(quality.check_positive_amounts(_tx(spark))) == (0.0, True)
    assert _one(quality.check_positive_amounts(_tx(spark, amount=None))) == (0.0, True)
    assert _one(quality.check_positive_amounts(_tx(spark, amount=D("0.00")))) == (1.0, False)


def test_orphans(spark):
    assert _one(quality.check_orphans(_tx(spark), _users(spark))) == (0.0, True)
    assert _one(quality.check_orphans(_tx(spark, user_id="U9"), _users(spark))) == (1.0, False)


def test_fraud_rate(spark):
    assert _one(quality.check_fraud_rate(_tx(spark))) == (0.0, True)
    assert _one(quality.check_fraud_rate(_tx(spark, is_fraud=True))) == (50.0, False)
    assert _one(quality.check_fraud_rate(_tx(spark).limit(0))) == (0.0, True)


def test_freshness(spark):
    assert _one(quality.check_freshness(_tx(spark), AS_OF)) == (2.0, True)
    old = _tx(spark, created_at=ts("2026-01-01 00:00:00")).where("transaction_id = 'T2'")
    assert _one(quality.check_freshness(old, AS_OF)) == (0.0, False)
    edge = _tx(spark, created_at=AS_OF - dt.timedelta(hours=25)).where("transaction_id = 'T2'")
    assert _one(quality.check_freshness(edge, AS_OF)) == (1.0, True)


def test_unique_not_null_accepted(spark):
    assert _one(quality.check_unique(_users(spark), "email", "u")) == (0.0, True)
    assert _one(quality.check_unique(_users(spark, email2="a@example.com"), "email", "u")) == (1.0, False)
    assert _one(quality.check_unique(_users(spark, email2="A@example.com"), "email", "u")) == (0.0, True)
    nn = {r["check_name"]: r["observed"] for r in quality.check_not_null(_users(spark, email2=None), ["email", "age"], "users").collect()}
    assert nn == {"not_null_users_email": 1.0, "not_null_users_age": 0.0}
    assert _one(quality.check_accepted_values(_tx(spark), "status", ["completed"], "a")) == (0.0, True)
    assert _one(quality.check_accepted_values(_tx(spark, status=" completed "), "status", ["completed"], "a")) == (1.0, False)
    assert _one(quality.check_accepted_values(_tx(spark, status=None), "status", ["completed"], "a")) == (0.0, True)


def test_assert_passed_names_every_failure(spark):
    report = quality.quality_gate(_tx(spark, amount=D("-1.00"), user_id="U9", is_fraud=True), _users(spark))
    with pytest.raises(quality.QualityCheckFailed) as err:
        quality.assert_passed(report)
    assert "fraud_rate" in str(err.value) and "orphans" in str(err.value) and "positive_amounts" in str(err.value)
    quality.assert_passed(quality.quality_gate(_tx(spark), _users(spark)))


def test_constraint_tags(spark):
    users = users_frame(spark, [
        ("U1", "x" * 51, "dup@example.com", "Spain", 17, ts("2025-01-01 00:00:00")),
        ("U2", "ok", "dup@example.com", None, 90, None),
        ("U3", "ok", None, "Ñ" * 50, None, ts("2025-01-01 00:00:00")),
    ])
    got = {r["user_id"]: r["violations"] for r in quality.validate_users_constraints(users).collect()}
    assert got == {
        "U1": ["age_out_of_range", "email_duplicate", "username_too_long"],
        "U2": ["country_null", "created_at_null", "email_duplicate", "username_duplicate"],
        "U3": ["age_null", "email_null", "username_duplicate"],
    }
    tx = _tx(spark, transaction_id="T1", user_id="U9", currency="USD ", amount=None)
    tags = [r["violations"] for r in quality.validate_transactions_constraints(tx, users).collect()]
    assert sorted(tags) == [
        ["amount_null", "currency_too_long", "transaction_id_duplicate", "user_id_unknown"],
        ["transaction_id_duplicate"],
    ]
