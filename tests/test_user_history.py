"""The history of user profiles against their snapshots. The users are made up for the tests."""

import datetime as dt

import pytest

from cardlake.plans import user_history
from cardlake.session import new_run_dir
from cardlake.sources import layers
from tests.fixtures import users_frame

DAYS = [dt.date(2026, 3, d) for d in (1, 2, 5, 6)]


def _user(name, country, age=None):
    return (name, name, f"{name}@example.com", country, age, None)


SNAPSHOTS = [
    [_user("same", "UK"), _user("moves", "UK"), _user("leaves", None), _user("returns", "UK", 30)],
    [_user("same", "UK"), _user("moves", "USA"), _user("leaves", None)],
    [_user("same", "UK"), _user("moves", "USA"), _user("returns", "UK", 30), _user("new", "UK")],
    [],
]


def test_history_holds_every_snapshot(spark, monkeypatch):
    root = new_run_dir(spark, "test_history")
    assert user_history.read_history(spark, root).count() == 0
    history = lambda: {(r["user_id"], r["country"], r["valid_from"], r["valid_to"]) for r in user_history.read_history(spark, root).collect()}
    for day, rows in zip(DAYS, SNAPSHOTS):
        before = history()
        with monkeypatch.context() as m:  # a write that fails leaves the history as it was
            m.setattr(layers, "write_version", lambda *a, **k: (_ for _ in ()).throw(OSError))
            with pytest.raises(OSError):
                user_history.add_run_date(spark, users_frame(spark, rows), day, root)
        assert history() == before
        assert user_history.add_run_date(spark, users_frame(spark, rows), day, root)
        after = history()
        assert not user_history.add_run_date(spark, users_frame(spark, rows), day, root)
        assert history() == after
    d1, d2, d3, d4 = DAYS
    assert history() == {
        ("same", "UK", d1, d4),
        ("moves", "UK", d1, d2),
        ("moves", "USA", d2, d4),
        ("leaves", None, d1, d3),
        ("returns", "UK", d1, d2),
        ("returns", "UK", d3, d4),
        ("new", "UK", d3, d4),
    }
    stored = user_history.read_history(spark, root)
    for day, rows in zip(DAYS, SNAPSHOTS):
        assert sorted(map(tuple, user_history.profiles_on(stored, day).collect())) == sorted(rows)
    with pytest.raises(ValueError):
        user_history.add_run_date(spark, users_frame(spark, []), dt.date(2026, 3, 3), root)
