"""Tables and subscriptions that go on from run to run, on small message logs made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cirrus.operators import ingest, summaries
from cirrus.sources.tables import FORECAST_DDL, MESSAGE_DDL, OBSERVATION_DDL, read_table

START = dt.datetime(2025, 6, 1)


def reading(offset, event, hour, temp, city="Rome", minute=None, **more):
    """One message with an observation; it arrives ``offset`` (or ``minute``) minutes after the start."""
    value = {"event_id": event, "city": city, "state": "GA", "temperature_f": temp, "humidity": 40, "pressure_hpa": 1000, "wind_speed_mph": 3,
             "precipitation_inch": 0, "weather_code": 0, "summary": "Clear",
             "recorded_at": (START + dt.timedelta(hours=hour)).strftime("%Y-%m-%dT%H:%M:%SZ")} | more
    return ("weather.current", 0, offset, f"{city},GA", json.dumps(value), START + dt.timedelta(minutes=offset if minute is None else minute))


def forecast(offset, hour, temp, label="Clear", city="Rome", made=None):
    """One message with a forecast for ``hour``, made at ``made`` (or an hour before); it arrives ``offset`` minutes after the start."""
    at = lambda hours: (START + dt.timedelta(hours=hours)).strftime("%Y-%m-%dT%H:%M:%SZ")
    value = {"event_id": f"f{offset}", "city": city, "state": "GA", "current_time": at(hour - 1 if made is None else made), "forecast_hour": at(hour),
             "forecast_summary": label, "temperature_f": temp, "recorded_at": at(hour)}
    return ("weather.forecast_comparison", 0, offset, f"{city},GA", json.dumps(value), START + dt.timedelta(minutes=offset))


class Log:
    """A folder of tables whose message log grows file by file."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.files = spark, str(folder), 0
        for name, ddl in (("current_weather", OBSERVATION_DDL), ("forecast_comparison", FORECAST_DDL)):
            spark.createDataFrame([], ddl).write.parquet(f"{folder}/{name}.parquet")

    def add(self, *rows):
        self.files += 1
        (self.spark.createDataFrame(rows, MESSAGE_DDL).coalesce(1).write.mode("append").parquet(f"{self.folder}/weather_messages.parquet"))


@pytest.fixture
def log(spark, tmp_path):
    return Log(spark, tmp_path / "tables")


def files_of(folder):
    """Files of each date folder of the merged observation table."""
    return {p.name: {f.name for f in p.glob("*.parquet")} for p in (folder / "tables" / "current_weather").glob("stored_date=*")}


def test_measurements_are_rounded_once(spark):
    want = {70.12499999999999: "70.12", 3.0049999999999994: "3.00", -12.344999999999999: "-12.34", 70.125: "70.13", 1e-20: "0.00"}
    rows = [reading(i, f"e{i}", 0, t) for i, t in enumerate(want)]
    routed = ingest.route_messages(spark.createDataFrame(rows, MESSAGE_DDL))
    got = {r.offset: r.temperature_f for r in ingest.accepted_events(routed, "observation").collect()}
    assert got == {i: Decimal(t) for i, t in enumerate(want.values())}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rolling_distinct_counts_are_close(spark, scale):
    from tests.conftest import data_dir

    readings = read_table(spark, data_dir(scale), "current_weather")
    days = readings.select(F.to_date("recorded_at").alias("d"), "event_id", "city", "state").toPandas()
    got = summaries.rolling_distinct(summaries.daily_sketches(readings)).collect()
    assert len(got) == 4 * days.d.nunique()
    for r in got[::7]:
        last = r.day.date()
        own = days[(days.d <= last) & (days.d > last - dt.timedelta(days=r.range_days))]
        assert r.rows == len(own)
        assert abs(r.distinct_events / own.event_id.nunique() - 1) < 0.05
        assert abs(r.distinct_locations / len(own[["city", "state"]].drop_duplicates()) - 1) < 0.05
