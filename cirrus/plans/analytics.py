"""Analysis jobs over the stored observation and forecast tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cirrus.functions.timeutil import DEFAULT_AS_OF
from cirrus.operators import (approx, forecasts, geography, patterns, quality, series,
                              summaries, trends)
from cirrus.sources.sinks import run_folder, write_parquet
from cirrus.sources.tables import forecasts as read_forecasts
from cirrus.sources.tables import messages as read_messages
from cirrus.sources.tables import observations as read_observations


def _obs(spark, tables_dir):
    return read_observations(spark, tables_dir)


def _fc(spark, tables_dir):
    return read_forecasts(spark, tables_dir)


# Temperature trends

def run_hourly_trends(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                      hours: float = 24) -> DataFrame:
    return trends.hourly_trends(_obs(spark, tables_dir), as_of, hours)


def run_daily_trends(spark, tables_dir, as_of=DEFAULT_AS_OF, days: float = 30):
    return trends.daily_trends(_obs(spark, tables_dir), as_of, days)


def run_weekly_comparison(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return trends.weekly_comparison(_obs(spark, tables_dir), as_of)


def run_monthly_comparison(spark, tables_dir, as_of=DEFAULT_AS_OF, months: int = 6):
    return trends.monthly_comparison(_obs(spark, tables_dir), as_of, months)


def run_moving_average(spark, tables_dir, as_of=DEFAULT_AS_OF, days: float = 30):
    return trends.moving_average(_obs(spark, tables_dir), as_of, days)


def run_hourly_climatology(spark, tables_dir, as_of=DEFAULT_AS_OF, days: float = 30):
    return trends.hourly_climatology(_obs(spark, tables_dir), as_of, days)


def run_location_daily_profile(spark, tables_dir, as_of=DEFAULT_AS_OF, days: float = 30):
    return trends.location_daily_profile(_obs(spark, tables_dir), as_of, days)


def run_regional_daily_trends(spark, tables_dir, as_of=DEFAULT_AS_OF, days: float = 30):
    return trends.regional_daily_trends(_obs(spark, tables_dir), as_of, days)


# Weather patterns

def run_condition_distribution(spark, tables_dir, as_of=DEFAULT_AS_OF, days: float = 30):
    return patterns.condition_distribution(_obs(spark, tables_dir), as_of, days)


def run_condition_transitions(spark, tables_dir, as_of=DEFAULT_AS_OF, days: float = 30,
                              min_count: int = 2):
    return patterns.condition_transitions(_obs(spark, tables_dir), as_of, days, min_count)


def run_precipitation_patterns(spark, tables_dir, as_of=DEFAULT_AS_OF, days: float = 30):
    return patterns.precipitation_patterns(_obs(spark, tables_dir), as_of, days)


def run_wind_analysis(spark, tables_dir, as_of=DEFAULT_AS_OF, days: float = 7):
    return patterns.wind_analysis(_obs(spark, tables_dir), as_of, days)


def run_extreme_events(spark, tables_dir, as_of=DEFAULT_AS_OF, days: float = 30):
    return patterns.extreme_events(_obs(spark, tables_dir), as_of, days)


def run_condition_streaks(spark, tables_dir, as_of=DEFAULT_AS_OF, days: float = 30):
    return patterns.condition_streaks(_obs(spark, tables_dir), as_of, days)


def run_dry_spells(spark, tables_dir, as_of=DEFAULT_AS_OF, days: float = 30):
    return patterns.dry_spells(_obs(spark, tables_dir), as_of, days)


def run_condition_steady_state(spark, tables_dir, as_of=DEFAULT_AS_OF, days: float = 30):
    return patterns.condition_steady_state(_obs(spark, tables_dir), as_of, days)


# Forecast accuracy

def run_match_forecasts(spark, tables_dir, as_of=DEFAULT_AS_OF, days: float = 7):
    return forecasts.match_forecasts(_fc(spark, tables_dir), _obs(spark, tables_dir), as_of, days)


def run_forecast_accuracy(spark, tables_dir, as_of=DEFAULT_AS_OF, days: float = 7,
                          min_pairs: int = 1):
    return forecasts.forecast_accuracy(_fc(spark, tables_dir), _obs(spark, tables_dir), as_of,
                                       days, min_pairs)


def run_forecast_accuracy_by_hour(spark, tables_dir, as_of=DEFAULT_AS_OF, days: float = 14):
    return forecasts.forecast_accuracy_by_hour(_fc(spark, tables_dir), _obs(spark, tables_dir),
                                               as_of, days)


def run_forecast_best_worst(spark, tables_dir, as_of=DEFAULT_AS_OF, days: float = 7,
                            k: int = 10, min_pairs: int = 5):
    return forecasts.forecast_best_worst(_fc(spark, tables_dir), _obs(spark, tables_dir), as_of,
                                         days, k, min_pairs)


def run_forecast_bias_by_location(spark, tables_dir, as_of=DEFAULT_AS_OF, days: float = 7):
    return forecasts.forecast_bias_by_location(_fc(spark, tables_dir), _obs(spark, tables_dir),
                                               as_of, days)


def run_condition_confusion_matrix(spark, tables_dir, as_of=DEFAULT_AS_OF, days: float = 7):
    return forecasts.condition_confusion_matrix(_fc(spark, tables_dir), _obs(spark, tables_dir),
                                                as_of, days)


def run_forecast_error_by_condition(spark, tables_dir, as_of=DEFAULT_AS_OF, days: float = 7):
    return forecasts.forecast_error_by_condition(_fc(spark, tables_dir), _obs(spark, tables_dir),
                                                 as_of, days)


def run_forecast_coverage(spark, tables_dir, as_of=DEFAULT_AS_OF, days: float = 7):
    return forecasts.forecast_coverage(_fc(spark, tables_dir), _obs(spark, tables_dir), as_of,
                                       days)


def run_daily_forecast_accuracy(spark, tables_dir, as_of=DEFAULT_AS_OF, days: float = 30):
    return forecasts.daily_forecast_accuracy(_fc(spark, tables_dir), _obs(spark, tables_dir),
                                             as_of, days)


def run_forecast_skill(spark, tables_dir, as_of=DEFAULT_AS_OF, days: float = 7):
    return forecasts.forecast_skill(_fc(spark, tables_dir), _obs(spark, tables_dir), as_of, days)


def run_forecast_bias_correction(spark, tables_dir, as_of=DEFAULT_AS_OF, days: float = 7):
    return forecasts.forecast_bias_correction(_fc(spark, tables_dir), _obs(spark, tables_dir),
                                              as_of, days)


# Geography and correlation

def run_state_summary(spark, tables_dir, as_of=DEFAULT_AS_OF, hours: float = 24):
    return geography.state_summary(_obs(spark, tables_dir), as_of, hours)


def run_temperature_extremes(spark, tables_dir, as_of=DEFAULT_AS_OF, hours: float = 24,
                             k: int = 5):
    return geography.temperature_extremes(_obs(spark, tables_dir), as_of, hours, k)


def run_regional_summary(spark, tables_dir, as_of=DEFAULT_AS_OF, hours: float = 24):
    return geography.regional_summary(_obs(spark, tables_dir), as_of, hours)


def run_temp_humidity_correlation(spark, tables_dir, as_of=DEFAULT_AS_OF, days: float = 30,
                                  min_samples: int = 20):
    return geography.temp_humidity_correlation(_obs(spark, tables_dir), as_of, days, min_samples)


def run_pressure_by_condition(spark, tables_dir, as_of=DEFAULT_AS_OF, days: float = 30):
    return geography.pressure_by_condition(_obs(spark, tables_dir), as_of, days)


def run_monthly_precipitation_by_state(spark, tables_dir, as_of=DEFAULT_AS_OF, months: int = 6):
    return geography.monthly_precipitation_by_state(_obs(spark, tables_dir), as_of, months)


# Time series and health

def run_temperature_change_rates(spark, tables_dir, as_of=DEFAULT_AS_OF, hours: float = 48,
                                 min_rate: float = 2, inclusive: bool = False):
    return series.temperature_change_rates(_obs(spark, tables_dir), as_of, hours, min_rate,
                                           inclusive)


def run_location_series(spark, tables_dir, as_of=DEFAULT_AS_OF, city: str = "Vellmont Crossing",
                        state: str = "AZ", days: float = 7):
    return series.location_series(_obs(spark, tables_dir), as_of, city, state, days)


def run_reading_gaps(spark, tables_dir, as_of=DEFAULT_AS_OF, days: float = 30,
                     min_gap_hours: float = 2):
    return series.reading_gaps(_obs(spark, tables_dir), as_of, days, min_gap_hours)


def run_stale_locations(spark, tables_dir, as_of=DEFAULT_AS_OF, max_age_hours: float = 2):
    return series.stale_locations(_obs(spark, tables_dir), as_of, max_age_hours)


def run_temperature_anomalies(spark, tables_dir, as_of=DEFAULT_AS_OF, days: float = 30):
    return series.temperature_anomalies(_obs(spark, tables_dir), as_of, days)


def run_smoothed_temperature(spark, tables_dir, as_of=DEFAULT_AS_OF, days: float = 30,
                             alpha: float = 0.3):
    return series.smoothed_temperature(_obs(spark, tables_dir), as_of, days, alpha)


def run_system_health(spark, tables_dir):
    return quality.system_health(_obs(spark, tables_dir))


def run_data_quality(spark, tables_dir):
    return quality.data_quality(_obs(spark, tables_dir))


def run_weather_code_labels(spark, tables_dir):
    return quality.weather_code_labels(_obs(spark, tables_dir))


def run_duplicate_readings(spark, tables_dir):
    return quality.duplicate_readings(_obs(spark, tables_dir))


def run_forecast_message_check(spark, tables_dir):
    return quality.forecast_message_check(_fc(spark, tables_dir))


def run_forecast_key_conflicts(spark, tables_dir):
    return quality.forecast_key_conflicts(_fc(spark, tables_dir))


# Approximate sizing

def run_approx_temperature_quantiles(spark, tables_dir, as_of=DEFAULT_AS_OF, days: float = 30):
    return approx.approx_temperature_quantiles(_obs(spark, tables_dir), as_of, days)


def run_approx_daily_distinct_events(spark, tables_dir):
    return approx.approx_daily_distinct_events(_obs(spark, tables_dir))


def run_heavy_message_keys(spark, tables_dir, min_share: float = 0.05):
    return approx.heavy_message_keys(read_messages(spark, tables_dir), min_share)


# Summary tables

def weather_rollups(spark, tables_dir, out_dir: str | None = None):
    """Write hourly moments per location, and return the statistics of every place and period from them."""
    out_dir = out_dir or run_folder(spark, "hourly_moments")
    write_parquet(summaries.hourly_moments(_obs(spark, tables_dir)), out_dir)
    return summaries.roll_up(spark.read.parquet(out_dir))


def rolling_distinct_events(spark, tables_dir, out_dir: str | None = None):
    """Write one summary per day, and return distinct events and locations over ranges of days from them."""
    out_dir = out_dir or run_folder(spark, "daily_sketches")
    write_parquet(summaries.daily_sketches(_obs(spark, tables_dir)), out_dir)
    return summaries.rolling_distinct(spark.read.parquet(out_dir))


def run_hourly_temperature_series(spark, tables_dir):
    """Regular hourly temperatures of each location, with gaps interpolated."""
    return summaries.hourly_temperature_series(_obs(spark, tables_dir))


# Learned models

def run_condition_classifier(spark, tables_dir, as_of=DEFAULT_AS_OF, days: float = 30):
    from cirrus.operators import models
    return models.condition_classifier(_obs(spark, tables_dir), as_of, days)


def run_climate_clusters(spark, tables_dir, as_of=DEFAULT_AS_OF, months: int = 6, k: int = 4):
    from cirrus.operators import models
    return models.climate_clusters(_obs(spark, tables_dir), as_of, months, k)


def run_next_reading_temperature_model(spark, tables_dir, as_of=DEFAULT_AS_OF, days: float = 30):
    from cirrus.operators import models
    return models.next_reading_temperature_model(_obs(spark, tables_dir), as_of, days)
