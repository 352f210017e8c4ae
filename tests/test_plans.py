"""Physical-plan checks: lookbacks reach the Parquet scan, checks scan once, no Python on hot paths."""

import pytest

from cirrus.plans import analytics as jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", [jobs.run_hourly_trends, jobs.run_daily_trends,
                                 jobs.run_condition_transitions, jobs.run_extreme_events,
                                 jobs.run_temperature_change_rates])
def test_lookback_is_pushed_into_the_scan(spark, sf001, job):
    text = _formatted(job(spark, sf001))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and all("GreaterThanOrEqual(recorded_at," in line for line in pushed)


def test_column_pruning(spark, sf001):
    text = _formatted(jobs.run_wind_analysis(spark, sf001))
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "wind_speed_mph" in schema and "summary" not in schema and "humidity" not in schema


@pytest.mark.parametrize("job", [jobs.run_data_quality, jobs.run_system_health,
                                 jobs.run_weekly_comparison])
def test_single_scan(spark, sf001, job):
    text = _formatted(job(spark, sf001))
    assert sum(1 for line in text.splitlines() if line.strip().startswith("(")
               and "Scan parquet" in line) == 1


@pytest.mark.parametrize("job", [jobs.run_hourly_trends, jobs.run_condition_streaks,
                                 jobs.run_forecast_accuracy, jobs.run_match_forecasts,
                                 jobs.run_temperature_change_rates, jobs.run_regional_summary])
def test_no_python_in_plan(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_forecast_pairs_do_not_fan_out_before_aggregation(spark, sf001):
    text = _formatted(jobs.run_forecast_accuracy(spark, sf001))
    # Both sides are collapsed to distinct values before the join.
    assert text.count("HashAggregate") >= 4


def test_written_tables_prune_dates(spark, sf001):
    import tempfile

    from cirrus.plans import ingest as ingest_jobs
    from cirrus.sources.tables import read_partitioned

    out = tempfile.mkdtemp(prefix="cirrus-layout-") + "/observations"
    table = ingest_jobs.upsert_observations(spark, sf001, out_dir=out)
    recent = read_partitioned(spark, out, "observations", since="2025-06-20 00:00:00")
    text = _formatted(recent)
    import re

    assert re.search(r"PartitionFilters: \[.*\(reading_date#\d+ >= 2025-06-20\)", text)
    assert recent.count() == table.filter("recorded_at >= '2025-06-20 00:00:00'").count()
