"""Pieces shared by the observation analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.functions.timeutil import at_or_after, since

LOC = ["city", "state"]

# Order of a location's readings: time, then event id, then temperature (nulls first),
# which makes the order total up to exact repeated rows.
def reading_order() -> list[Column]:
    return [F.col("recorded_at").asc(), F.col("event_id").asc(),
            F.col("temperature_f").asc_nulls_first()]


def reading_sort_key() -> list[Column]:
    """The reading order as plain columns, compared as a struct (nulls first)."""
    return [F.col("recorded_at"), F.col("event_id"), F.col("temperature_f")]


# Time unit of the chunks that sequence operators partition a location's readings into.
DEFAULT_CHUNK = "hour"


def time_chunk(unit: str = DEFAULT_CHUNK, col: str = "recorded_at") -> Column:
    """The chunk of a reading: its time truncated to ``unit``."""
    return F.date_trunc(unit, F.col(col))


def lookback(df: DataFrame, as_of, *, hours: float = 0, days: float = 0,
             col: str = "recorded_at") -> DataFrame:
    """Rows with ``col >= as_of - span`` (no upper bound); pushed into the scan."""
    return df.filter(at_or_after(col, since(as_of, hours=hours, days=days)))


def location_label(city: Column | str = "city", state: Column | str = "state") -> Column:
    """``City, ST`` label used by charts."""
    return F.concat(F.col(city) if isinstance(city, str) else city, F.lit(", "),
                    F.col(state) if isinstance(state, str) else state)
