"""Exports read back equal to what they wrote."""

from pyspark.sql import functions as F

from cirrus.plans import analytics as jobs
from cirrus.plans import reports


def test_json_round_trip(spark, sf001):
    back = reports.export_results_json(spark, sf001)
    direct = jobs.run_extreme_events(spark, sf001)
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0


def test_trends_csv(spark, sf001):
    lines = reports.export_trends_csv(spark, sf001)
    hourly = jobs.run_hourly_trends(spark, sf001)
    assert lines.count() == hourly.count()
    assert lines.filter(~F.col("AvgTemp").rlike(r"^-?\d+\.\d{2}$")).count() == 0
    assert lines.filter(~F.col("Timestamp").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")).count() == 0


def test_results_csv_and_empty_result(spark, sf001):
    lines = reports.export_results_csv(spark, sf001)
    assert lines.count() == jobs.run_regional_summary(spark, sf001).count()
    empty = reports.export_results_csv(spark, sf001, as_of="2030-01-01 00:00:00")
    assert empty.count() == 0


def test_export_jobs_report_counts(spark, sf001):
    summary = {r.dataset: (r.rows, r.status)
               for r in reports.export_analytics_datasets(spark, sf001).collect()}
    assert all(status == "ok" for _, status in summary.values())
    assert summary["hourly_trends"][0] == jobs.run_hourly_trends(spark, sf001).count()
    csvs = {r.dataset: r for r in reports.csv_report_export(spark, sf001).collect()}
    assert csvs["weather_patterns"].rows == jobs.run_condition_distribution(spark, sf001).count()


def test_csv_files_follow_report_order(spark, tmp_path):
    import csv
    import glob
    import os

    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = str(tmp_path / "trends")
    reports.export_trends_csv(spark, sf, out_dir=out)
    files = glob.glob(f"{out}/*.csv")
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "City,State,Timestamp,AvgTemp,MaxTemp,MinTemp,TempVariance,SampleCount"
    keys = [tuple(next(csv.reader([line]))[:3]) for line in lines[1:]]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1], [-ord(c) for c in k[2]]))


def test_export_job_continues_after_a_failed_dataset(spark, sf001, tmp_path):
    out = tmp_path / "export"
    (out / "weekly_comparison").mkdir(parents=True)
    (out / "weekly_comparison" / "taken.txt").write_text("an existing folder blocks this write")
    summary = {r.dataset: (r.rows, r.status)
               for r in reports.export_analytics_datasets(spark, sf001, out_dir=str(out)).collect()}
    assert summary["weekly_comparison"] == (0, "failed")
    assert all(status == "ok" for name, (_, status) in summary.items()
               if name != "weekly_comparison")
    assert len(summary) == 7


def test_csv_keeps_outer_spaces(spark, tmp_path):
    from cirrus.sources.sinks import read_csv_text, write_csv

    rows = [("Clear ", " Mesa"), ("Clear", "Mesa")]
    path = write_csv(spark.createDataFrame(rows, "summary string, city string"), str(tmp_path / "out"))
    assert sorted(map(tuple, read_csv_text(spark, path, ["summary", "city"]).collect())) == sorted(rows)
