"""Temperature trends: hourly, daily, weekly, monthly and smoothed views.

Each analysis is one filtered scan followed by a hash aggregation on
(location, time bucket); Spark aggregates partially before the shuffle, so a
location holding many readings costs one partial row per task, not a hot
partition.  Windows run only over the aggregated rows (a few per location).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cirrus.functions.dictionaries import region_of
from cirrus.functions.numeric import exact_mean, mean_double, r2
from cirrus.functions.timeutil import at_or_after, months_before, ts_lit, week_start
from cirrus.operators.common import LOC, lookback


def hourly_trends(obs: DataFrame, as_of, hours: float = 24,
                  null_deviation_as_zero: bool = False, decimal_mean: bool = False) -> DataFrame:
    """Temperature statistics per location and hour of the lookback.

    ``temp_variance`` is the sample standard deviation (NULL under two
    values, or 0 with ``null_deviation_as_zero`` for exports);
    ``decimal_mean`` keeps the mean as an exact decimal for fixed-point output.
    """
    dev = F.stddev_samp("temperature_f")
    if null_deviation_as_zero:
        dev = F.coalesce(dev, F.lit(0.0))
    mean = exact_mean("temperature_f") if decimal_mean else mean_double("temperature_f")
    return (lookback(obs, as_of, hours=hours)
            .groupBy(*LOC, F.date_trunc("hour", "recorded_at").alias("hour"))
            .agg(mean.alias("avg_temp"),
                 F.max("temperature_f").alias("max_temp"),
                 F.min("temperature_f").alias("min_temp"),
                 dev.alias("temp_variance"),
                 F.count(F.lit(1)).alias("sample_count")))


def daily_trends(obs: DataFrame, as_of, days: float = 30) -> DataFrame:
    """Temperature statistics per location and day, with the daily range."""
    return (lookback(obs, as_of, days=days)
            .groupBy(*LOC, F.date_trunc("day", "recorded_at").alias("day"))
            .agg(mean_double("temperature_f").alias("avg_temp"),
                 F.max("temperature_f").alias("max_temp"),
                 F.min("temperature_f").alias("min_temp"),
                 (F.max("temperature_f") - F.min("temperature_f")).alias("daily_range"),
                 F.count(F.lit(1)).alias("readings")))


def weekly_comparison(obs: DataFrame, as_of, rounded: bool = True) -> DataFrame:
    """This calendar week's mean temperature against last week's, per location.

    One scan with conditional aggregates replaces two grouped scans and a
    join.  ``rounded=False`` gives the chart variant: exact values named
    ``avg_temp_current`` / ``avg_temp_last`` and no trend label.
    """
    this_start = week_start(as_of)
    last_start = this_start - dt.timedelta(days=7)
    in_this = F.col("recorded_at") >= ts_lit(this_start)
    agg = (obs.filter(at_or_after("recorded_at", last_start))
              .groupBy(*LOC)
              .agg(F.count_if(in_this).alias("_n_this"),
                   F.count_if(~in_this).alias("_n_last"),
                   exact_mean(F.when(in_this, F.col("temperature_f"))).alias("_this"),
                   exact_mean(F.when(~in_this, F.col("temperature_f"))).alias("_last"))
              .filter((F.col("_n_this") > 0) & (F.col("_n_last") > 0)))
    this_m = F.col("_this").cast("decimal(30,18)")
    last_m = F.col("_last").cast("decimal(30,18)")
    change = this_m - last_m
    pct = F.try_divide((change * F.lit(100).cast("decimal(3,0)")).cast("decimal(24,12)"),
                       last_m.cast("decimal(22,12)"))
    if not rounded:
        return agg.select(*LOC,
                          this_m.cast("double").alias("avg_temp_current"),
                          last_m.cast("double").alias("avg_temp_last"),
                          change.cast("double").alias("temp_change"),
                          F.try_divide(change.cast("double") * 100, last_m.cast("double"))
                           .alias("percent_change"))
    trend = (F.when(this_m > last_m, F.lit("🔥 Warming"))
              .when(this_m < last_m, F.lit("❄️ Cooling"))
              .otherwise(F.lit("→ Stable")))
    return agg.select(*LOC,
                      r2(this_m).alias("current_week_avg"),
                      r2(last_m).alias("last_week_avg"),
                      r2(change).alias("temp_change"),
                      r2(pct).alias("percent_change"),
                      trend.alias("trend"))


def monthly_comparison(obs: DataFrame, as_of, months: int = 6) -> DataFrame:
    """Monthly statistics per location with the change from the previous month present."""
    monthly = (obs.filter(at_or_after("recorded_at", months_before(as_of, months)))
                  .groupBy(*LOC, F.date_trunc("month", "recorded_at").alias("month"))
                  .agg(exact_mean("temperature_f").alias("_mean"),
                       F.max("temperature_f").alias("_max"),
                       F.min("temperature_f").alias("_min"),
                       F.stddev_samp("temperature_f").alias("_sd")))
    w = Window.partitionBy(*LOC).orderBy("month")
    mean = F.col("_mean").cast("decimal(30,18)")
    return monthly.select(*LOC, "month",
                          r2(mean).alias("avg_temp"),
                          r2(F.col("_max")).alias("max_temp"),
                          r2(F.col("_min")).alias("min_temp"),
                          r2(F.col("_sd")).alias("variability"),
                          r2(mean - F.lag(mean).over(w)).alias("change_from_prev_month"))


def moving_average(obs: DataFrame, as_of, days: float = 30, window: int = 7) -> DataFrame:
    """Daily mean per location and the mean of the last ``window`` daily rows.

    Missing days are skipped (the frame counts rows), NULL daily means are
    ignored, and the trailing mean averages unrounded daily means.
    """
    daily = (lookback(obs, as_of, days=days)
             .groupBy(*LOC, F.date_trunc("day", "recorded_at").alias("day"))
             .agg(exact_mean("temperature_f").cast("decimal(24,18)").alias("_mean")))
    frame = Window.partitionBy(*LOC).orderBy("day").rowsBetween(-(window - 1), 0)
    trailing = F.try_divide(F.sum("_mean").over(frame),
                            F.count("_mean").over(frame).cast("decimal(18,0)"))
    return daily.select(*LOC, "day", r2(F.col("_mean")).alias("daily_avg_temp"),
                        r2(trailing).alias("moving_avg_7day"))


def hourly_climatology(obs: DataFrame, as_of, days: float = 30) -> DataFrame:
    """Mean temperature and humidity per location by local hour of day (the daily cycle)."""
    return (lookback(obs, as_of, days=days)
            .groupBy(*LOC, F.hour("recorded_at").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 mean_double("temperature_f").alias("avg_temp"),
                 mean_double("humidity", integral=True).alias("avg_humidity")))


def location_daily_profile(obs: DataFrame, as_of, days: float = 30) -> DataFrame:
    """One daily profile per location: temperature, humidity, wind, rain and dominant condition."""
    return (lookback(obs, as_of, days=days)
            .groupBy(*LOC, F.date_trunc("day", "recorded_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 mean_double("temperature_f").alias("avg_temp"),
                 F.min("temperature_f").alias("min_temp"),
                 F.max("temperature_f").alias("max_temp"),
                 mean_double("humidity", integral=True).alias("avg_humidity"),
                 F.max("wind_speed_mph").alias("max_wind"),
                 F.sum("precipitation_inch").alias("total_precip"),
                 F.mode("summary", deterministic=True).alias("dominant_summary")))


def regional_daily_trends(obs: DataFrame, as_of, days: float = 30,
                          regions: dict[str, list[str]] | None = None) -> DataFrame:
    """Daily temperature statistics per region; states without a region are dropped."""
    return (lookback(obs, as_of, days=days)
            .withColumn("region", region_of("state", regions))
            .filter(F.col("region").isNotNull())
            .groupBy("region", F.date_trunc("day", "recorded_at").alias("day"))
            .agg(F.count_distinct("city", "state").alias("locations"),
                 F.count(F.lit(1)).alias("readings"),
                 mean_double("temperature_f").alias("avg_temp"),
                 F.min("temperature_f").alias("min_temp"),
                 F.max("temperature_f").alias("max_temp")))
