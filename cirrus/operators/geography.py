"""Geography and correlation: per-state and per-region summaries, extremes, correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.functions.dictionaries import region_of
from cirrus.functions.numeric import exact_mean, r2, ratio
from cirrus.functions.timeutil import at_or_after, months_before
from cirrus.operators.common import LOC, lookback


def state_summary(obs: DataFrame, as_of, hours: float = 24) -> DataFrame:
    """Per-state statistics over readings (not over cities), r2."""
    return (lookback(obs, as_of, hours=hours)
            .groupBy("state")
            .agg(F.count_distinct("city").alias("cities_tracked"),
                 r2(exact_mean("temperature_f")).alias("avg_temp"),
                 r2(F.max("temperature_f")).alias("max_temp"),
                 r2(F.min("temperature_f")).alias("min_temp"),
                 r2(F.max("temperature_f") - F.min("temperature_f")).alias("temp_range"),
                 r2(exact_mean("humidity", integral=True)).alias("avg_humidity"),
                 r2(exact_mean("wind_speed_mph")).alias("avg_wind_speed")))


def temperature_extremes(obs: DataFrame, as_of, hours: float = 24, k: int = 5) -> DataFrame:
    """The k hottest and k coldest readings; ties at the cut go to the smaller event id."""
    rows = lookback(obs, as_of, hours=hours).filter(F.col("temperature_f").isNotNull())
    cols = [*LOC, "temperature_f", "humidity", "recorded_at"]
    hottest = (rows.orderBy(F.col("temperature_f").desc(), "event_id").limit(k)
                   .select(F.lit("Hottest").alias("category"), *cols))
    coldest = (rows.orderBy(F.col("temperature_f").asc(), "event_id").limit(k)
                   .select(F.lit("Coldest").alias("category"), *cols))
    return hottest.unionByName(coldest)


def regional_summary(obs: DataFrame, as_of, hours: float = 24,
                     regions: dict[str, list[str]] | None = None,
                     with_locations: bool = True) -> DataFrame:
    """Per-region statistics with the most common condition (ties to the smallest label)."""
    rows = (lookback(obs, as_of, hours=hours)
            .withColumn("region", region_of("state", regions))
            .filter(F.col("region").isNotNull()))
    aggs = [r2(exact_mean("temperature_f")).alias("avg_temp"),
            r2(F.max("temperature_f")).alias("max_temp"),
            r2(F.min("temperature_f")).alias("min_temp"),
            r2(exact_mean("humidity", integral=True)).alias("avg_humidity"),
            r2(exact_mean("wind_speed_mph")).alias("avg_wind_speed")]
    if with_locations:
        aggs = ([F.count_distinct("city", "state").alias("locations")] + aggs
                + [F.mode("summary", deterministic=True).alias("most_common_weather")])
    return rows.groupBy("region").agg(*aggs)


def temp_humidity_correlation(obs: DataFrame, as_of, days: float = 30,
                              min_samples: int = 20) -> DataFrame:
    """Pearson correlation of temperature and humidity per location (3 decimals).

    Centred moments are formed exactly from decimal sums, so a constant
    series gives exactly zero variance and a NULL correlation.
    """
    both = F.col("temperature_f").isNotNull() & F.col("humidity").isNotNull()
    # Operands are widened before summing so the sums keep 20 or more integer digits.
    x = F.when(both, F.col("temperature_f").cast("decimal(12,2)"))
    y = F.when(both, F.col("humidity").cast("decimal(12,0)"))
    agg = (lookback(obs, as_of, days=days).groupBy(*LOC)
           .agg(F.count(F.lit(1)).alias("sample_size"),
                F.count_if(both).alias("_n"),
                F.sum(x).cast("decimal(24,2)").alias("_sx"),
                F.sum(y).cast("decimal(24,0)").alias("_sy"),
                F.sum((x * x).cast("decimal(18,4)")).cast("decimal(26,4)").alias("_sxx"),
                F.sum((y * y).cast("decimal(18,0)")).cast("decimal(26,0)").alias("_syy"),
                F.sum((x * y).cast("decimal(18,2)")).cast("decimal(26,2)").alias("_sxy")))
    n = F.col("_n").cast("decimal(18,0)")
    cxx = (n * F.col("_sxx") - F.col("_sx") * F.col("_sx")).cast("double")
    cyy = (n * F.col("_syy") - F.col("_sy") * F.col("_sy")).cast("double")
    cxy = (n * F.col("_sxy") - F.col("_sx") * F.col("_sy")).cast("double")
    corr = F.when((F.col("_n") >= 2) & (cxx > 0) & (cyy > 0), cxy / F.sqrt(cxx * cyy))
    return (agg.filter(F.col("sample_size") >= min_samples)
               .select(*LOC, F.round(corr, 3).alias("temp_humidity_correlation"), "sample_size"))


def pressure_by_condition(obs: DataFrame, as_of, days: float = 30) -> DataFrame:
    """Surface pressure statistics per condition text across all locations, r2."""
    return (lookback(obs, as_of, days=days).groupBy("summary")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 r2(exact_mean("pressure_hpa")).alias("avg_pressure"),
                 r2(F.stddev_samp("pressure_hpa")).alias("pressure_stddev"),
                 r2(F.min("pressure_hpa")).alias("min_pressure"),
                 r2(F.max("pressure_hpa")).alias("max_pressure")))


def monthly_precipitation_by_state(obs: DataFrame, as_of, months: int = 6) -> DataFrame:
    """Monthly precipitation totals and rainy-reading shares per state."""
    return (obs.filter(at_or_after("recorded_at", months_before(as_of, months)))
            .groupBy("state", F.date_trunc("month", "recorded_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.sum("precipitation_inch").alias("total_precip"),
                 F.count_if(F.col("precipitation_inch") > 0).alias("rainy_readings"))
            .withColumn("rain_share", ratio(F.col("rainy_readings"), F.col("readings"))))

