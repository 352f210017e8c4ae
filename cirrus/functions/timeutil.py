"""Lookback arithmetic on wall-clock timestamps.

Every lookback is ``ts >= as_of - interval`` with no upper bound, evaluated as
a literal bound so Catalyst folds it and pushes it into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The reporting cut-off used by the jobs when none is given: the end of the
# landed archive (readings span 2025-01-01 to 2025-07-01).
DEFAULT_AS_OF = "2025-07-01 00:00:00"


def to_datetime(as_of: str | dt.datetime) -> dt.datetime:
    if isinstance(as_of, dt.datetime):
        return as_of.replace(tzinfo=None)
    return dt.datetime.fromisoformat(str(as_of))


def since(as_of, *, hours: float = 0, days: float = 0) -> dt.datetime:
    """``as_of`` minus a fixed span."""
    return to_datetime(as_of) - dt.timedelta(hours=hours, days=days)


def months_before(as_of, months: int) -> dt.datetime:
    """``as_of`` minus whole calendar months, clamped to the month end."""
    t = to_datetime(as_of)
    y, m = divmod(t.year * 12 + (t.month - 1) - months, 12)
    month = m + 1
    nxt = dt.date(y + (month == 12), month % 12 + 1, 1)
    last_day = (nxt - dt.timedelta(days=1)).day
    return t.replace(year=y, month=month, day=min(t.day, last_day))


def week_start(as_of) -> dt.datetime:
    """Monday 00:00 of the calendar week holding ``as_of``."""
    t = to_datetime(as_of)
    d = t.date() - dt.timedelta(days=t.weekday())
    return dt.datetime(d.year, d.month, d.day)


def ts_lit(value: dt.datetime) -> Column:
    """A TIMESTAMP literal of wall-clock digits (session zone is UTC)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def at_or_after(col: Column | str, bound: dt.datetime) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c >= ts_lit(bound)


def hours_between(later: Column, earlier: Column) -> Column:
    """Exact difference of two timestamps in hours, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)
