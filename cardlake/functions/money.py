"""Exact money aggregates.

Amounts are ``decimal(12,2)``. Spark's decimal ``avg`` already rounds the mean to
a few places, so rounding that result again to cents can go wrong on a true mean
such as 1.00499975. These helpers divide the exact decimal sum by the count and
round once, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, places: int, precision: int) -> Column:
    """Round half away from zero and cast to ``decimal(precision, places)``."""
    return F.round(_col(c), places).cast(f"decimal({precision},{places})")


def exact_mean(c: str | Column) -> Column:
    """Unrounded mean of non-NULL values, computed as exact decimal sum over count."""
    col = _col(c)
    return F.try_divide(F.sum(col), F.count(col).cast("decimal(20,0)"))


def money_mean(c: str | Column, places: int = 2, precision: int = 16) -> Column:
    """Mean rounded once from the exact quotient, NULL when no value is present."""
    return round_half_up(exact_mean(c), places, precision)


def money_sum(c: str | Column) -> Column:
    """Sum of non-NULL amounts as ``decimal(22,2)``, NULL when none is present."""
    return F.sum(_col(c)).cast("decimal(22,2)")


def pct(matches: Column, total: Column, precision: int = 7) -> Column:
    """``100 * matches / total`` rounded half away from zero to 2 places.

    NULL when ``total`` is 0, instead of raising under ANSI mode.
    """
    numerator = matches.cast("decimal(20,0)") * F.lit(100)
    return round_half_up(F.try_divide(numerator, total.cast("decimal(20,0)")), 2, precision)


def stddev_rounded(c: str | Column) -> Column:
    """Sample standard deviation rounded half away from zero to cents from the
    exact value, as a double; NULL for fewer than two values.

    The double ``stddev_samp`` can sit a hair below an exact half cent (for
    example 554.305). With amounts as integer cents, ``n`` values, ``D = n*sum(c^2)
    - sum(c)^2`` and ``k`` the floor of the double estimate in cents, the exact
    deviation reaches ``k + 0.5`` cents iff ``4*D >= (2k+1)^2 * n*(n-1)``; that
    integer test decides the last digit. Should the integers overflow 38 digits,
    the double estimate is rounded instead.
    """
    col = _col(c)
    cents = (col * F.lit(100)).cast("decimal(38,0)")
    n = F.count(col).cast("decimal(38,0)")
    sum_c = F.sum(cents)
    sum_c2 = F.sum(cents * cents)
    d = F.try_subtract(F.try_multiply(n, sum_c2), F.try_multiply(sum_c, sum_c))
    sd = F.stddev_samp(col)
    k = F.floor(sd * F.lit(100)).cast("decimal(38,0)")
    two_k1 = k * F.lit(2) + F.lit(1)
    rhs = F.try_multiply(F.try_multiply(two_k1, two_k1), F.try_multiply(n, n - F.lit(1)))
    up = F.try_multiply(F.lit(4).cast("decimal(38,0)"), d) >= rhs
    exact = (k + F.when(up, F.lit(1)).otherwise(F.lit(0))).cast("double") / F.lit(100.0)
    return F.when(F.count(col) >= 2, F.coalesce(exact, F.round(sd, 2)))


def stddev_rounded_sql(column: str) -> str:
    """The same exact rounding as ``stddev_rounded``, as a DuckDB expression."""
    cents = f"CAST({column} * 100 AS HUGEINT)"
    n = f"CAST(count({column}) AS HUGEINT)"
    d = f"({n} * sum({cents} * {cents}) - sum({cents}) * sum({cents}))"
    k = f"CAST(floor(stddev_samp({column}) * 100) AS HUGEINT)"
    up = f"(4 * {d} >= (2 * {k} + 1) * (2 * {k} + 1) * {n} * ({n} - 1))"
    return (
        f"CASE WHEN count({column}) >= 2 THEN "
        f"CAST({k} + CASE WHEN {up} THEN 1 ELSE 0 END AS DOUBLE) / 100.0 END"
    )
