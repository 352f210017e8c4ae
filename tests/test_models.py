"""Structural checks of the learned models on the sf0.01 tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cirrus.operators import models, patterns

from cirrus.plans import analytics as jobs
from cirrus.sources.tables import read_table


def test_condition_classifier_reports_held_out_quality(spark, sf001):
    rows = {r.summary: r for r in jobs.run_condition_classifier(spark, sf001).collect()}
    overall = rows.pop("__overall__")
    assert overall.support > 0 and 0.0 <= overall.precision <= 1.0
    assert sum(r.support for r in rows.values()) == overall.support


def test_climate_clusters_cover_every_location(spark, sf001):
    got = jobs.run_climate_clusters(spark, sf001, k=3).collect()
    locations = (read_table(spark, sf001, "current_weather")
                 .filter("recorded_at >= '2025-01-01'").select("city", "state").distinct().count())
    assert len(got) == locations
    assert {r.cluster for r in got} <= {0, 1, 2}


def test_next_reading_model_scores_held_out_readings(spark, sf001):
    row = jobs.run_next_reading_temperature_model(spark, sf001).first()
    assert row.test_readings > 0
    assert row.model_rmse > 0 and row.persistence_rmse > 0
    assert row.model_mae <= row.model_rmse + 1e-9


def test_steady_state_rows_are_known_conditions(spark, sf001):
    got = jobs.run_condition_steady_state(spark, sf001)
    known = read_table(spark, sf001, "current_weather").select("summary").distinct()
    assert got.join(known, "summary", "left_anti").count() == 0
    assert got.filter(F.col("stationary_share") > 1.0 + 1e-9).count() == 0


def test_a_condition_of_the_last_reading_only_keeps_a_small_share(spark):
    labels = ["Clear", "Overcast"] * 100 + ["Foggy"]
    rows = [("Ok", "AZ", dt.datetime(2025, 6, 10) + dt.timedelta(hours=i), f"e{i}", 70.0, label) for i, label in enumerate(labels)]
    obs = spark.createDataFrame(rows, "city string, state string, recorded_at timestamp, event_id string, temperature_f double, summary string")
    share = {r.summary: r.stationary_share for r in patterns.condition_steady_state(obs, "2025-07-01 00:00:00").collect()}
    assert share["Foggy"] < 0.02 and share["Clear"] == pytest.approx(0.5, abs=0.02)


def test_repeated_readings_do_not_give_the_next_one_away(spark):
    rows = [("Ok", "AZ", dt.datetime(2025, 6, 10) + dt.timedelta(hours=i), f"e{i}-{copy}", 70.0 + 3 * (i % 2), 50 if i % 3 else None)
            for i in range(480) for copy in (0, 1)]
    obs = spark.createDataFrame(rows, "city string, state string, recorded_at timestamp, event_id string, temperature_f double, humidity int")
    row = models.next_reading_temperature_model(obs, "2025-07-01 00:00:00").first()
    assert row.persistence_mae == pytest.approx(3.0) and row.test_readings == 144  # hours of 24 to 29 June
    assert row.model_mae < 0.5
