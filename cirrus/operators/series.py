"""Time-series views of each location's readings: change rates, gaps, staleness,
anomalies, exponential smoothing and the single-location chart series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.functions.numeric import exact_mean, r2
from cirrus.functions.pandas_tasks import local_smoothing, smoothing_carry
from cirrus.functions.sequences import with_neighbors
from cirrus.functions.timeutil import hours_between, since, to_datetime, ts_lit
from cirrus.operators.common import (DEFAULT_CHUNK, LOC, lookback, reading_order,
                                     reading_sort_key, time_chunk)

MICROS_PER_HOUR = 3_600_000_000


def temperature_change_rates(obs: DataFrame, as_of, hours: float = 48, min_rate: float = 2,
                             inclusive: bool = False, chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """Readings whose temperature moved faster than ``min_rate`` °F/hour since the previous one.

    The comparison is exact: ``|Δt| * 3.6e9 > min_rate * gap_µs`` in decimals.
    """
    picked = lookback(obs, as_of, hours=hours)
    rows = with_neighbors(picked, LOC, reading_order(), time_chunk(chunk),
                          ["temperature_f", "recorded_at"], nxt=False,
                          sort_key=reading_sort_key())
    delta = F.col("temperature_f") - F.col("prev_row.temperature_f")
    gap = (F.unix_micros("recorded_at") - F.unix_micros("prev_row.recorded_at")).cast("decimal(20,0)")
    scaled = delta * F.lit(MICROS_PER_HOUR).cast("decimal(10,0)")
    bound = F.lit(str(min_rate)).cast("decimal(12,4)") * gap
    over = F.abs(scaled) >= bound if inclusive else F.abs(scaled) > bound
    return (rows.filter(F.col("prev_row.temperature_f").isNotNull()
                        & F.col("temperature_f").isNotNull() & (gap > 0) & over)
                .select(*LOC, "recorded_at",
                        r2(F.col("temperature_f")).alias("current_temp"),
                        r2(F.col("prev_row.temperature_f")).alias("previous_temp"),
                        r2(F.try_divide(scaled, gap)).alias("temp_change_rate_per_hour")))


def location_series(obs: DataFrame, as_of, city: str, state: str, days: float = 7) -> DataFrame:
    """One location's readings in time order (the three-panel chart series)."""
    return (lookback(obs, as_of, days=days)
            .filter((F.col("city") == F.lit(city)) & (F.col("state") == F.lit(state)))
            .select("recorded_at", "temperature_f", "humidity", "wind_speed_mph",
                    "precipitation_inch", "summary")
            .orderBy("recorded_at"))


def reading_gaps(obs: DataFrame, as_of, days: float = 30, min_gap_hours: float = 2,
                 chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """Gaps longer than ``min_gap_hours`` between a location's consecutive distinct reading times."""
    times = lookback(obs, as_of, days=days).select(*LOC, "recorded_at").distinct()
    rows = with_neighbors(times, LOC, [F.col("recorded_at")],
                          time_chunk(chunk), ["recorded_at"], prev=False)
    gap_us = F.unix_micros("next_row.recorded_at") - F.unix_micros("recorded_at")
    return (rows.filter(F.col("next_row").isNotNull()
                        & (gap_us > F.lit(int(min_gap_hours * MICROS_PER_HOUR))))
                .select(*LOC, F.col("recorded_at").alias("gap_start"),
                        F.col("next_row.recorded_at").alias("gap_end"),
                        (gap_us / F.lit(float(MICROS_PER_HOUR))).alias("gap_hours")))


def stale_locations(obs: DataFrame, as_of, max_age_hours: float = 2) -> DataFrame:
    """Locations whose latest reading is older than ``max_age_hours`` before ``as_of``."""
    cutoff = since(as_of, hours=max_age_hours)
    return (obs.groupBy(*LOC).agg(F.max("recorded_at").alias("last_reading"))
               .filter(F.col("last_reading") < ts_lit(cutoff))
               .withColumn("hours_since",
                           hours_between(ts_lit(to_datetime(as_of)), F.col("last_reading"))))


def temperature_anomalies(obs: DataFrame, as_of, days: float = 30,
                          threshold: float = 3.0) -> DataFrame:
    """Readings more than ``threshold`` sample deviations from their location's mean.

    Per-location statistics are a partial aggregation; joining them back is
    left to adaptive execution, which broadcasts the one-row-per-location
    side when it is small and splits a skewed location otherwise.
    """
    rows = lookback(obs, as_of, days=days)
    stats = rows.groupBy(*LOC).agg(exact_mean("temperature_f").cast("double").alias("_mean"),
                                   F.stddev_samp("temperature_f").alias("_sd"))
    z = (F.col("temperature_f").cast("double") - F.col("_mean")) / F.col("_sd")
    return (rows.join(stats.filter(F.col("_sd") > 0), LOC, "inner")
                .filter(F.col("temperature_f").isNotNull()
                        & (F.abs(F.col("temperature_f").cast("double") - F.col("_mean"))
                           > F.lit(threshold) * F.col("_sd")))
                .select(*LOC, "event_id", "recorded_at", "temperature_f", z.alias("z_score")))


def smoothed_temperature(obs: DataFrame, as_of, days: float = 30, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed temperature per location, each value built from the previous one.

    The recurrence is evaluated as a parallel scan: rows are range-partitioned
    on (location, reading order), so a location with many readings spans many
    partitions of bounded size; each partition smooths its segments from zero
    in one sorted pass (``mapInPandas``); a table of one row per
    (partition, location) segment gives each segment the smoothed value
    carried in from earlier segments; and the carry is added back as
    ``carry * (1 - alpha) ** position``.  The first reading's smoothed value
    is its temperature.
    """
    rows = (lookback(obs, as_of, days=days).filter(F.col("temperature_f").isNotNull())
            .select(*LOC, "event_id", "recorded_at", "temperature_f"))
    order = [*LOC, "recorded_at", "event_id", "temperature_f"]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    local = ranged.mapInPandas(
        local_smoothing(alpha),
        "city string, state string, event_id string, recorded_at timestamp, "
        "temperature_f decimal(5,2), _pid int, _local double, _pos long")
    segments = (local.groupBy(*LOC, "_pid")
                     .agg(F.max_by("_local", "_pos").alias("_last_local"),
                          F.max("_pos").alias("_len"),
                          F.min_by("temperature_f", "_pos").cast("double").alias("_first_temp")))
    carries = segments.groupBy(*LOC).applyInPandas(
        smoothing_carry(alpha), "city string, state string, _pid int, _carry_in double")
    return (local.join(carries, [*LOC, "_pid"], "inner")
                 .select(*LOC, "event_id", "recorded_at", "temperature_f",
                         (F.col("_local") + F.pow(F.lit(1 - alpha), F.col("_pos"))
                          * F.col("_carry_in")).alias("smoothed")))
