"""Groups of linked accounts. The users are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from cardlake.operators.accounts import duplicate_accounts
from cardlake.operators.components import linked_groups
from tests.fixtures import users_frame


def _groups(links):
    """Smallest node per group, by merging groups one link at a time."""
    group = {n: {n} for link in links for n in link}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    return {n: min(g) for n, g in group.items() if len(g) > 1}


CHAIN = [(f"c{i:03}", f"c{i + 1:03}") for i in range(40)]
STAR = [("m", f"s{i}") for i in range(30)]
RANDOM = [tuple(random.Random(i).choices("abcdefghijklmnopqrstuvwxyz", k=2)) for i in range(14)]


@pytest.mark.parametrize("links", [CHAIN, random.Random(1).sample(CHAIN, 40) + STAR, RANDOM, [("a", "a")]], ids=["chain", "star", "random", "loop"])
def test_groups_equal_merging(spark, links):
    found = linked_groups(spark.createDataFrame(links, "a string, b string")).collect()
    assert dict(map(tuple, found)) == _groups(links) and len(found) == len(_groups(links))


def test_shared_identifiers(spark):
    users = [
        ("u3", "ann", " Ann@Example.com", None, None, None),
        ("u1", "bob", "ann@example.com ", None, None, None),
        ("u2", "BOB ", "other@example.com", None, None, None),
        ("u4", "ann@example.com", None, None, None, None),  # a username is no email
        ("u5", " ", "", None, None, None),
        ("u6", "", None, None, None, None),
        ("u7", "a b", "é@example.com", None, None, None),
        ("u8", "ab", "e@example.com", None, None, None),
    ]
    frame = users_frame(spark, users)
    expected = {("u1", "u1", 3), ("u2", "u1", 3), ("u3", "u1", 3)}
    assert {tuple(r) for r in duplicate_accounts(frame).collect()} == expected
    shouted = frame.withColumns({c: F.upper(c) for c in ("username", "email")})
    assert {tuple(r) for r in duplicate_accounts(shouted).collect()} == expected
    assert duplicate_accounts(frame.limit(0)).count() == 0
