"""Health and data-quality checks of the stored tables.

Each check is one scan: the several counts of a report are conditional
aggregates of a single pass, then turned into rows with ``unpivot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.functions.dictionaries import change_message, condition_label
from cirrus.operators.common import LOC

FORECAST_KEY = ["city", "state", "current_time", "forecast_hour"]


def system_health(obs: DataFrame) -> DataFrame:
    """Six health figures of the observation table as (metric, value) text rows.

    One pass: readings are first grouped per location (with its ``city, state``
    label), then a global aggregate over that small table gives every figure.
    """
    per_loc = (obs.groupBy(*LOC, F.concat_ws(", ", "city", "state").alias("_label"))
                  .agg(F.count(F.lit(1)).alias("_n"),
                       F.max("recorded_at").alias("_latest"),
                       F.min("recorded_at").alias("_oldest")))
    overall = per_loc.agg(F.count_distinct("_label").alias("_cities"),
                          F.sum("_n").alias("_rows"), F.max("_latest").alias("_latest"),
                          F.min("_oldest").alias("_oldest"),
                          F.try_divide(F.sum("_n").cast("decimal(20,0)"),
                                       F.count(F.lit(1)).cast("decimal(18,0)")).alias("_avg"))
    fmt = "yyyy-MM-dd HH:mm:ss"
    days = F.floor((F.unix_micros("_latest") - F.unix_micros("_oldest")) / F.lit(86_400_000_000))
    wide = overall.select(
        F.col("_cities").cast("string").alias("Total Cities Tracked"),
        F.coalesce(F.col("_rows"), F.lit(0)).cast("string").alias("Total Weather Readings"),
        F.date_format("_latest", fmt).alias("Latest Reading Time"),
        F.date_format("_oldest", fmt).alias("Oldest Reading Time"),
        days.cast("bigint").cast("string").alias("Data Coverage (Days)"),
        F.round(F.col("_avg"), 0).cast("bigint").cast("string").alias("Average Readings Per City"))
    return wide.unpivot([], wide.columns, "metric", "value")


def data_quality(obs: DataFrame) -> DataFrame:
    """Counts of null temperatures, null humidity, humidity out of range and repeated ids."""
    wide = obs.agg(
        F.count_if(F.col("temperature_f").isNull()).alias("Null Temperature Values"),
        F.count_if(F.col("humidity").isNull()).alias("Null Humidity Values"),
        F.count_if((F.col("humidity") > 100) | (F.col("humidity") < 0))
         .alias("Invalid Humidity Range (>100 or <0)"),
        (F.count(F.lit(1)) - F.count_distinct("event_id")).alias("Duplicate Event IDs"))
    return wide.unpivot([], wide.columns, "check_type", "count")


def weather_code_labels(obs: DataFrame) -> DataFrame:
    """Readings per (code, stored label), with the dictionary label and whether they agree."""
    return (obs.groupBy("weather_code", "summary").agg(F.count(F.lit(1)).alias("readings"))
               .withColumn("expected_summary", condition_label("weather_code"))
               .withColumn("matches", F.coalesce(F.col("summary") == F.col("expected_summary"),
                                                 F.lit(False)))
               .select("weather_code", "summary", "expected_summary", "matches", "readings"))


def duplicate_readings(obs: DataFrame) -> DataFrame:
    """Location-times stored under more than one event id."""
    return (obs.groupBy(*LOC, "recorded_at")
               .agg(F.count_distinct("event_id").alias("event_ids"),
                    F.count(F.lit(1)).alias("rows"),
                    F.min("temperature_f").alias("min_temp"),
                    F.max("temperature_f").alias("max_temp"))
               .filter(F.col("event_ids") >= 2))


def forecast_message_check(fc: DataFrame) -> DataFrame:
    """Stored forecasts whose change message differs from the one their codes and labels give."""
    expected = change_message(F.col("current_weather_code"), F.col("forecast_weather_code"),
                              F.col("current_summary"), F.col("forecast_summary"))
    return (fc.withColumn("expected_message", expected)
              .filter(~F.col("message").eqNullSafe(F.col("expected_message")))
              .select("event_id", *LOC, "current_time", "forecast_hour", "message",
                      "expected_message"))


def forecast_key_conflicts(fc: DataFrame) -> DataFrame:
    """Forecast keys held more than once: exact repeats versus conflicting versions."""
    value_cols = [c for c in fc.columns if c != "created_at"]
    return (fc.groupBy(*FORECAST_KEY)
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.count_distinct(F.struct(*value_cols))
                    .alias("versions"),
                   F.count_distinct("event_id").alias("event_ids"))
              .filter(F.col("rows") >= 2))
