"""Presentation order of each analysis, applied only where results are shown or exported.

Analyses return unordered DataFrames (a global sort is a full range shuffle
that downstream steps do not need); reports, exports and the command line
apply these orders, which end with key columns so equal sort values come
out in a stable order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(name: str) -> Column:
    return F.col(name)


def _loc() -> list[Column]:
    return [_c("city").asc(), _c("state").asc()]


def _orders() -> dict[str, list[Column]]:
    best_first = F.when(_c("performance").contains("Best"), 0).otherwise(1)
    signed_error = F.when(_c("performance").contains("Best"), _c("avg_error_f")).otherwise(
        -_c("avg_error_f"))
    return {
        "hourly_trends": [*_loc(), _c("hour").desc()],
        "daily_trends": [*_loc(), _c("day").desc()],
        "weekly_comparison": [F.abs(_c("temp_change")).desc_nulls_last(), *_loc()],
        "monthly_comparison": [*_loc(), _c("month").desc()],
        "condition_distribution": [*_loc(), _c("occurrence_count").desc(), _c("summary")],
        "condition_transitions": [*_loc(), _c("transition_count").desc(), _c("current_weather"),
                                  _c("next_weather")],
        "precipitation_patterns": [_c("total_precip").desc(), *_loc(), _c("day")],
        "wind_analysis": [_c("avg_wind_speed").desc(), *_loc()],
        "extreme_events": [_c("recorded_at").desc(), *_loc()],
        "match_forecasts": [*_loc(), _c("forecast_hour").desc()],
        "forecast_accuracy": [_c("avg_temp_error_f").asc(), *_loc()],
        "forecast_accuracy_by_hour": [_c("hour_of_day")],
        "forecast_best_worst": [best_first, signed_error, *_loc()],
        "forecast_skill": [_c("skill").desc_nulls_last(), *_loc()],
        "state_summary": [_c("avg_temp").desc_nulls_last(), _c("state")],
        "temperature_extremes": [_c("category").desc(),
                                 F.when(_c("category") == "Hottest", -_c("temperature_f"))
                                  .otherwise(_c("temperature_f")), *_loc()],
        "regional_summary": [_c("avg_temp").desc_nulls_last(), _c("region")],
        "temp_humidity_correlation": [F.abs(_c("temp_humidity_correlation")).desc_nulls_first(),
                                      *_loc()],
        "pressure_by_condition": [_c("avg_pressure").desc_nulls_last(), _c("summary")],
        "temperature_change_rates": [F.abs(_c("temp_change_rate_per_hour")).desc(), *_loc(),
                                     _c("recorded_at")],
        "moving_average": [*_loc(), _c("day").desc()],
        "location_series": [_c("recorded_at")],
        "top_location_trends": [_c("hour").desc(), *_loc()],
        "top_weekly_changes": [F.abs(_c("temp_change")).desc_nulls_last(), *_loc()],
        "weather_patterns": [*_loc(), _c("occurrence_count").desc(), _c("summary")],
        "regional_stats": [_c("avg_temp").desc_nulls_last(), _c("region")],
    }


def in_report_order(name: str, df: DataFrame) -> DataFrame:
    """``df`` sorted in the presentation order of analysis ``name`` (unchanged if it has none)."""
    order = _orders().get(name)
    if order is None:
        return df
    return df.orderBy(*order)
