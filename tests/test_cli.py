"""The command-line runner lists jobs, passes parameters and writes results."""

import pytest

from cirrus import cli


def test_lists_jobs(capsys):
    cli.main(["--list"])
    names = capsys.readouterr().out.split()
    assert "hourly_trends" in names and "upsert_observations" in names and len(names) > 80


def test_runs_a_job_with_parameters(spark, sf001, tmp_path):
    out = str(tmp_path / "rates")
    cli.main(["temperature_change_rates", "--tables", sf001, "--param", "hours=72",
              "--param", "inclusive=true", "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["city", "state", "recorded_at", "current_temp", "previous_temp",
                               "temp_change_rate_per_hour"]
    assert written.count() > 0


def test_rejects_unknown_parameter(sf001):
    with pytest.raises(SystemExit):
        cli.main(["wind_analysis", "--tables", sf001, "--param", "nope=1"])
