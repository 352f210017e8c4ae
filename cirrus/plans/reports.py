"""Report and export jobs: chart datasets, the summary report, JSON and CSV exports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cirrus.functions.timeutil import DEFAULT_AS_OF
from cirrus.operators import forecasts, geography, patterns, reports, series, trends
from cirrus.operators.ordering import in_report_order
from cirrus.sources.sinks import (csv_text, read_csv_text, read_json, run_folder, write_csv,
                                  write_json)
from cirrus.sources.tables import forecasts as read_forecasts
from cirrus.sources.tables import observations as read_observations

log = logging.getLogger(__name__)

TRENDS_HEADER = ["City", "State", "Timestamp", "AvgTemp", "MaxTemp", "MinTemp", "TempVariance",
                 "SampleCount"]


def run_top_location_trends(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                            top_n: int = 10) -> DataFrame:
    hourly = trends.hourly_trends(read_observations(spark, tables_dir), as_of, 24)
    return reports.top_location_trends(hourly, top_n)


def run_top_weekly_changes(spark, tables_dir, as_of=DEFAULT_AS_OF, top_n: int = 20):
    weekly = trends.weekly_comparison(read_observations(spark, tables_dir), as_of, rounded=False)
    return reports.top_weekly_changes(weekly, top_n)


def run_condition_hierarchy(spark, tables_dir, as_of=DEFAULT_AS_OF, state: str = "CA"):
    dist = patterns.condition_distribution(read_observations(spark, tables_dir), as_of, 30)
    return reports.condition_hierarchy(dist, state)


def run_summary_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    obs = read_observations(spark, tables_dir)
    regional = geography.regional_summary(obs, as_of, 24)
    accuracy = forecasts.forecast_accuracy(read_forecasts(spark, tables_dir), obs, as_of, 7,
                                           min_pairs=3)
    return reports.summary_report(obs, regional, accuracy)


def trends_csv_rows(hourly_exact: DataFrame) -> DataFrame:
    """Hourly trends as the fixed-header CSV text columns (NULL numbers written 0.00)."""
    def fixed(c):
        return F.regexp_replace(F.format_number(
            F.coalesce(F.round(c.cast("decimal(38,10)"), 2), F.lit(0).cast("decimal(38,10)")), 2),
            ",", "")
    return hourly_exact.select(
        F.col("city").alias("City"), F.col("state").alias("State"),
        F.date_format("hour", "yyyy-MM-dd HH:mm:ss").alias("Timestamp"),
        fixed(F.col("avg_temp")).alias("AvgTemp"), fixed(F.col("max_temp")).alias("MaxTemp"),
        fixed(F.col("min_temp")).alias("MinTemp"), fixed(F.col("temp_variance")).alias("TempVariance"),
        F.col("sample_count").cast("string").alias("SampleCount"))


def export_trends_csv(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                      out_dir: str | None = None) -> DataFrame:
    """Write hourly trends as one CSV under the fixed header; return the data lines read back."""
    out_dir = out_dir or run_folder(spark, "hourly_trends_csv")
    hourly = trends.hourly_trends(read_observations(spark, tables_dir), as_of, 24,
                                  decimal_mean=True)
    write_csv(trends_csv_rows(in_report_order("hourly_trends", hourly)), out_dir)
    return read_csv_text(spark, out_dir, TRENDS_HEADER)


def export_results_json(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                        out_dir: str | None = None) -> DataFrame:
    """Write the extreme events of 30 days as JSON records and return them read back."""
    out_dir = out_dir or run_folder(spark, "extreme_events_json")
    result = patterns.extreme_events(read_observations(spark, tables_dir), as_of, 30)
    write_json(result, out_dir)
    return read_json(spark, out_dir, result.schema)


def export_results_csv(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                       out_dir: str | None = None) -> DataFrame:
    """Write the regional summary as CSV (skipped when empty); return the data lines read back."""
    out_dir = out_dir or run_folder(spark, "regional_summary_csv")
    result = geography.regional_summary(read_observations(spark, tables_dir), as_of, 24)
    if result.isEmpty():
        return spark.createDataFrame([], ", ".join(f"`{c}` STRING" for c in result.columns))
    write_csv(csv_text(in_report_order("regional_summary", result),
                       {c: 2 for c in ("avg_temp", "max_temp", "min_temp", "avg_humidity",
                                       "avg_wind_speed")}), out_dir)
    return read_csv_text(spark, out_dir, result.columns)


def _write_counted(df: DataFrame, name: str, writer) -> int:
    seen = Observation(name)
    writer(df.observe(seen, F.count(F.lit(1)).alias("rows")))
    return int(seen.get["rows"])


def export_analytics_datasets(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                              out_dir: str | None = None) -> DataFrame:
    """Compute seven analyses at one ``as_of``, write each as JSON records, report row counts.

    Hourly trends are also written as the fixed-header CSV.  A dataset that
    cannot be computed or written is reported ``failed`` with 0 rows and the
    others still run.  Row counts come from an ``observe`` metric of the
    write itself, not from a second pass.
    """
    out_dir = out_dir or run_folder(spark, "analytics_export")
    obs = read_observations(spark, tables_dir)
    fc = read_forecasts(spark, tables_dir)
    datasets = {
        "hourly_trends": lambda: trends.hourly_trends(obs, as_of, 24, null_deviation_as_zero=True),
        "weekly_comparison": lambda: trends.weekly_comparison(obs, as_of),
        "weather_patterns": lambda: patterns.condition_distribution(obs, as_of, 30),
        "extreme_events": lambda: patterns.extreme_events(obs, as_of, 30),
        "forecast_accuracy": lambda: forecasts.forecast_accuracy(fc, obs, as_of, 7, min_pairs=3),
        "regional_stats": lambda: geography.regional_summary(obs, as_of, 24),
        "temperature_change_rates": lambda: series.temperature_change_rates(obs, as_of, 48, 2,
                                                                            inclusive=True),
    }
    results = []
    for name, build in datasets.items():
        try:
            rows = _write_counted(in_report_order(name, build()), name,
                                  lambda d, n=name: write_json(d, f"{out_dir}/{n}"))
            if name == "hourly_trends":
                hourly = trends.hourly_trends(obs, as_of, 24, null_deviation_as_zero=True,
                                              decimal_mean=True)
                write_csv(trends_csv_rows(in_report_order("hourly_trends", hourly)),
                          f"{out_dir}/hourly_trends_csv")
            results.append((name, rows, "ok"))
        except Exception:
            log.exception("dataset %s failed", name)
            results.append((name, 0, "failed"))
    return spark.createDataFrame(results, "dataset STRING, rows BIGINT, status STRING")


def csv_report_export(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                      out_dir: str | None = None) -> DataFrame:
    """Compute five report datasets and write each non-empty one as a CSV with its header.

    The summary report is written beside them, under ``summary_report``.
    """
    out_dir = out_dir or run_folder(spark, "csv_reports")
    obs = read_observations(spark, tables_dir)
    fc = read_forecasts(spark, tables_dir)
    datasets = {
        "hourly_trends": trends.hourly_trends(obs, as_of, 24).drop("temp_variance"),
        "weekly_comparison": trends.weekly_comparison(obs, as_of, rounded=False),
        "regional_stats": geography.regional_summary(obs, as_of, 24, with_locations=False),
        "forecast_accuracy": forecasts.forecast_accuracy(fc, obs, as_of, 7, min_pairs=3),
        "weather_patterns": patterns.condition_distribution(obs, as_of, 30),
    }
    results = []
    for name, df in datasets.items():
        if df.isEmpty():
            results.append((name, 0, False))
            continue
        rows = _write_counted(in_report_order(name, df), name,
                              lambda d, n=name: write_csv(d, f"{out_dir}/{n}"))
        results.append((name, rows, rows > 0))
    write_csv(run_summary_report(spark, tables_dir, as_of), f"{out_dir}/summary_report")
    return spark.createDataFrame(results, "dataset STRING, rows BIGINT, written BOOLEAN")
