"""Calendar features of wall-clock timestamps (``timestamp_ntz``).

Everything here reads the wall-clock fields directly, so results do not depend
on the session time zone (``date_trunc`` would route through a zoned timestamp
and shift hours in zones with a half-hour offset).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate_ntz(unit: str, c: str | Column) -> Column:
    """Truncate a wall-clock timestamp to ``unit`` ('hour' or 'day')."""
    col = _col(c)
    hour = F.hour(col) if unit == "hour" else F.lit(0)
    if unit not in ("hour", "day"):
        raise ValueError(f"unsupported unit {unit!r}")
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), hour, F.lit(0), F.lit(0))


def utc_instant(c: str | Column) -> Column:
    """The wall-clock value read as a UTC instant (a zoned timestamp), for
    event-time operations such as watermarks that need one."""
    col = _col(c)
    seconds = F.second(col).cast("decimal(8,6)") + (
        F.date_format(col, "SSSSSS").cast("decimal(8,0)") / F.lit(1_000_000)
    ).cast("decimal(8,6)")
    return F.make_timestamp(
        F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.minute(col), seconds, F.lit("UTC")
    )


def hour_of_day(c: str | Column) -> Column:
    return F.hour(_col(c))


def sunday_one_weekday(c: str | Column) -> Column:
    """Day of week with Sunday = 1 through Saturday = 7."""
    return F.dayofweek(_col(c))


def sunday_zero_weekday(c: str | Column) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return F.dayofweek(_col(c)) - F.lit(1)


def iso_weekend(c: str | Column) -> Column:
    """True on Saturday and Sunday; NULL for a NULL time."""
    return F.dayofweek(_col(c)).isin(1, 7)


def wall_clock(value: dt.datetime) -> Column:
    """A wall-clock literal (``timestamp_ntz``) that no time zone shifts."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
