"""Money aggregates equal exact rational arithmetic, rounded once half away
from zero, on many random small groups and on constructed half-cent cases."""

import math
import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from cardlake.functions.money import money_mean, pct, stddev_rounded


def _round_half_up(x: Fraction) -> Fraction:
    """Round to cents, half away from zero."""
    cents = abs(x) * 100
    whole = math.floor(cents)
    if cents - whole >= Fraction(1, 2):
        whole += 1
    return Fraction(whole if x >= 0 else -whole, 100)


def _stddev_cents(values: list[Fraction]) -> Fraction | None:
    n = len(values)
    if n < 2:
        return None
    mean = sum(values) / n
    var = sum((v - mean) ** 2 for v in values) / (n - 1)
    scaled = var * 10_000
    k = math.isqrt(scaled.numerator * scaled.denominator) // scaled.denominator
    while (k + 1) ** 2 <= scaled:
        k += 1
    while k**2 > scaled:
        k -= 1
    if Fraction(2 * k + 1, 2) ** 2 <= scaled:
        k += 1
    return Fraction(k, 100)


def _groups(seed: int = 11, count: int = 1500):
    rng = random.Random(seed)
    groups = []
    for g in range(count):
        n = rng.randint(1, 7)
        values = [Fraction(rng.randint(-50_000, 500_000), 100) for _ in range(n)]
        groups.append(values)
    # Constructed cases: exact half cents in the mean and in the deviation.
    groups.append([Fraction(101, 100)] * 3 + [Fraction(100, 100)] * 5)
    groups.append([Fraction(118309, 100)] * 3 + [Fraction(7448, 100)])
    groups.append([Fraction(-5, 100), Fraction(-10, 100)])
    groups.append([Fraction(1, 100), Fraction(2, 100)])
    return groups


def test_mean_pct_and_stddev_are_exact(spark):
    groups = _groups()
    rows = [(g, Decimal(v.numerator) / Decimal(v.denominator)) for g, vs in enumerate(groups) for v in vs]
    df = spark.createDataFrame(rows, "g int, amount decimal(12,2)")
    got = {
        r["g"]: r
        for r in df.groupBy("g")
        .agg(
            money_mean("amount").alias("mean"),
            stddev_rounded("amount").alias("sd"),
            pct(F.count_if(F.col("amount") > 0), F.count(F.lit(1))).alias("pos_pct"),
        )
        .collect()
    }
    for g, values in enumerate(groups):
        r = got[g]
        assert Fraction(r["mean"]) == _round_half_up(sum(values) / len(values)), (g, values)
        expected_sd = _stddev_cents(values)
        if expected_sd is None:
            assert r["sd"] is None
        else:
            assert round(r["sd"] * 100) == expected_sd * 100, (g, values, r["sd"], expected_sd)
        positives = sum(1 for v in values if v > 0)
        assert Fraction(r["pos_pct"]) == _round_half_up(Fraction(100 * positives, len(values)))
