"""Producer and consumer steps on small hand-built inputs, including malformed ones.

All responses, messages and names below are made up for the tests.
"""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from cirrus.operators import events, ingest
from cirrus.sources import documents
from cirrus.sources.tables import API_RESPONSE_DDL, CITY_LIST_DDL, MESSAGE_DDL

FETCHED = dt.datetime(2025, 6, 29, 12, 0, 0, 250000)


def _body(time="2025-06-29T05:00", hourly_times=("2025-06-29T05:00", "2025-06-29T06:00"),
          n_values=2, humidity=70, drop_hourly=False):
    cur = {"time": time, "temperature_2m": 76.8, "relative_humidity_2m": humidity,
           "surface_pressure": 921.9, "wind_speed_10m": 5.8, "precipitation": 0.0,
           "weather_code": 0}
    body = {"latitude": 1.0, "current": cur}
    if not drop_hourly:
        body["hourly"] = {"time": list(hourly_times),
                          "temperature_2m": [76.8, 91.7, 90.0][:n_values],
                          "relative_humidity_2m": [70, 48, 40][:n_values],
                          "surface_pressure": [921.9, 932.1, 930.0][:n_values],
                          "wind_speed_10m": [5.8, 7.4, 7.0][:n_values],
                          "precipitation": [0.0, None, 0.1][:n_values],
                          "weather_code": [0, 3, 3][:n_values]}
    return json.dumps(body)


def test_parse_and_derive(spark):
    rows = [
        (1, "Ok", "AZ", FETCHED, 200, _body()),
        (1, "Ok", "AZ", FETCHED, 200, _body()),  # exact repeat, counted once
        (1, "Down", "CA", FETCHED, 500, '{"error": true}'),
        (1, "Cut", "TX", FETCHED, 200, _body()[:40]),
        (1, "NoHourly", "WA", FETCHED, 200, _body(drop_hourly=True)),
        (1, "OnePoint", "OR", FETCHED, 200, _body(hourly_times=("2025-06-29T05:00",))),
        (1, "Typed", "NV", FETCHED, 200, _body(humidity="70")),
        (1, "BadTime", "UT", FETCHED, 200, _body(time="2025-06-29T05:00:00Z")),
        (1, "BadHour", "CO", FETCHED, 200, _body(hourly_times=("2025-06-29T05:00", "6 o'clock"))),
        (1, "Short", "NM", FETCHED, 200, _body(n_values=1)),
        (1, "Three", "ID", FETCHED, 200,
         _body(hourly_times=("2025-06-29T05:00", "2025-06-29T06:00", "2025-06-29T07:00"),
               n_values=3)),
    ]
    df = spark.createDataFrame(rows, API_RESPONSE_DDL)
    parsed = events.parse_responses(df)
    reasons = {r.city: r.reason for r in events.response_outcomes(df).collect()}
    assert reasons == {"Ok": None, "Down": "status", "Cut": "decode", "NoHourly": "hourly",
                       "OnePoint": "hourly", "Typed": "decode", "BadTime": None, "BadHour": None,
                       "Short": None, "Three": None}
    obs = {r.city: r for r in events.observation_events(parsed).collect()}
    assert set(obs) == {"Ok", "BadTime", "BadHour", "Short", "Three"}
    nanos = int(FETCHED.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000) * 1000
    assert obs["Ok"].event_id == f"evt-{nanos}-Ok-AZ"
    assert obs["Ok"].recorded_at == dt.datetime(2025, 6, 29, 5, 0)
    assert obs["BadTime"].recorded_at == FETCHED
    assert obs["Ok"].summary == "Clear"
    fc = {r.city: r for r in events.forecast_events(parsed).collect()}
    assert set(fc) == {"Ok", "BadTime", "Three"}
    assert fc["Ok"].forecast_hour == dt.datetime(2025, 6, 29, 6, 0)
    assert fc["Ok"].precipitation_inch == 0.0
    assert fc["Ok"].message == "Expect weather to change - Clear to Overcast"
    outcomes = events.poll_outcomes(parsed).collect()
    assert [(o.success, o.failed) for o in outcomes] == [(5, 5)]


def _msg(offset, value, topic="weather.current", ts=None, partition=0, key="Ok,AZ"):
    return (topic, partition, offset, key, value,
            ts or dt.datetime(2025, 6, 30, 0, 0, 0) + dt.timedelta(seconds=offset))


def _obs_value(**over):
    v = {"event_id": "evt-1-Ok-AZ", "city": "Ok", "state": "AZ", "temperature_f": 70.125,
         "humidity": 50, "pressure_hpa": 1000.005, "wind_speed_mph": 3.3,
         "precipitation_inch": 0.0005, "weather_code": 2, "summary": "Partly cloudy",
         "recorded_at": "2025-06-29T05:00:00Z"}
    v.update(over)
    return json.dumps({k: x for k, x in v.items() if x != "__drop__"})


def test_decode_validate_and_upsert(spark):
    rows = [
        _msg(1, _obs_value()),
        _msg(1, _obs_value()),  # redelivered copy
        _msg(2, _obs_value(temperature_f=71.0, city="OK", recorded_at="2025-06-29T04:00:00+02:00")),
        _msg(3, _obs_value(humidity="55")),
        _msg(4, _obs_value(humidity=0.5)),
        _msg(5, _obs_value()[:30]),
        _msg(6, None),
        _msg(7, _obs_value(event_id="evt-2-Ok-AZ", humidity=101)),
        _msg(8, _obs_value(event_id="evt-3-Ok-AZ", temperature_f=999.996)),
        _msg(9, _obs_value(event_id="evt-4-Ok-AZ", city="x" * 101)),
        _msg(10, _obs_value(event_id="evt-5-Ok-AZ", temperature_f=-1.005, humidity="__drop__",
                            summary=None, extra_field=1)),
        _msg(11, _obs_value(event_id="evt-6-Ok-AZ"), topic="Weather.Current"),
    ]
    msgs = spark.createDataFrame(rows, MESSAGE_DDL)
    routed = ingest.route_messages(msgs)
    assert routed.count() == 11
    assert {r.offset: r.route for r in routed.collect()}[11] == "skip"
    dec = ingest.decode_messages(routed, "observation")
    errors = {r.offset: r.error for r in dec.collect()}
    assert errors == {1: None, 2: None, 3: "decode", 4: "decode", 5: "decode", 6: "decode",
                      7: None, 8: None, 9: None, 10: None}
    d10 = [r for r in dec.collect() if r.offset == 10][0]
    assert d10.humidity == 0 and d10.summary == ""
    d2 = [r for r in dec.collect() if r.offset == 2][0]
    assert d2.recorded_at == dt.datetime(2025, 6, 29, 4, 0)
    val = {r.offset: r for r in ingest.validate_events(dec, "observation").collect()}
    assert val[1].accepted and val[1].temperature_f == Decimal("70.13")
    assert val[1].pressure_hpa == Decimal("1000.01") and val[1].precipitation_inch == Decimal("0.001")
    assert val[7].reason == "humidity" and val[8].reason == "overflow" and val[9].reason == "length"
    assert val[10].accepted and val[10].temperature_f == Decimal("-1.01")
    assert val[7].temperature_f is None
    table = {r.event_id: r for r in ingest.upsert_observations(
        ingest.accepted_events(routed, "observation")).collect()}
    assert set(table) == {"evt-1-Ok-AZ", "evt-5-Ok-AZ"}
    first = table["evt-1-Ok-AZ"]
    assert first.city == "Ok" and first.temperature_f == Decimal("71.00")
    assert first.recorded_at == dt.datetime(2025, 6, 29, 4, 0)
    rejected = ingest.rejected_messages(routed).collect()
    assert sorted((r.offset, r.stage, r.reason) for r in rejected) == [
        (3, "decode", "decode"), (4, "decode", "decode"), (5, "decode", "decode"),
        (6, "decode", "decode"), (7, "validate", "humidity"), (8, "validate", "overflow"),
        (9, "validate", "length")]


def test_upsert_is_independent_of_batches_and_replays(spark, sf001):
    from cirrus.sources.tables import read_table

    msgs = read_table(spark, sf001, "weather_messages")
    accepted = ingest.accepted_events(ingest.route_messages(msgs), "observation").cache()
    whole = ingest.upsert_observations(accepted)
    halves = accepted.randomSplit([0.5, 0.5], seed=3)
    replayed = halves[0].unionByName(halves[1]).unionByName(halves[0])
    again = ingest.upsert_observations(replayed)
    assert whole.exceptAll(again).count() == 0 and again.exceptAll(whole).count() == 0
    assert whole.count() == accepted.select("event_id").distinct().count()


def test_publish_round_trip(spark, sf001):
    from cirrus.plans import ingest as jobs
    from cirrus.sources.tables import read_table

    published = jobs.publish_weather_events(spark, sf001)
    envelope = published.select(
        "topic", F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), "key", "value",
        F.current_timestamp().alias("timestamp"))
    routed = ingest.route_messages(envelope)
    obs = ingest.decode_messages(routed, "observation")
    assert obs.filter(F.col("error").isNotNull()).count() == 0
    stored = read_table(spark, sf001, "current_weather").drop("created_at")
    fields = list(ingest.OBS_FIELDS)
    back = obs.select(*[F.col(c).cast(t) for c, t in zip(fields, [f.dataType for f in stored.schema])])
    stored_nz = stored.fillna({"temperature_f": 0, "humidity": 0})
    assert back.exceptAll(stored_nz.select(*fields)).count() == 0
    fc = ingest.decode_messages(routed, "forecast")
    assert fc.filter(F.col("error").isNotNull()).count() == 0
    assert fc.count() == read_table(spark, sf001, "forecast_comparison").count()


def test_city_lists_and_geocodes(spark):
    docs = [
        (1, dt.datetime(2024, 1, 1), json.dumps({"cities": [{"city": "A", "state": "AZ"},
                                                            {"city": " B ", "state": "ca"},
                                                            {"city": "A", "state": "AZ"},
                                                            {"city": "C"}]})),
        (2, dt.datetime(2024, 2, 1), json.dumps({"update_interval_minutes": 15,
                                                 "cities": [{"city": "A", "state": "NM"}]})),
        (3, dt.datetime(2024, 3, 1), '{"cities": ['),
    ]
    lists = spark.createDataFrame(docs, CITY_LIST_DDL)
    entries = [tuple(r) for r in documents.read_city_list(lists).orderBy("list_id", "position").collect()]
    assert entries == [(1, 0, "A", "AZ", 30), (1, 1, " B ", "ca", 30), (1, 2, "A", "AZ", 30),
                       (1, 3, "C", "", 30), (2, 0, "A", "NM", 15)]
    assert [r.list_id for r in documents.city_list_errors(lists).collect()] == [3]
    coll = documents.city_name_collisions(lists).collect()
    assert [(r.city, r.states, r.state_count) for r in coll] == [("A", ["AZ", "NM"], 2)]
    geo = spark.createDataFrame([
        ("A", 200, json.dumps({"results": [{"latitude": 1.0, "longitude": 2.0, "admin1": "Texas"}]}),
         dt.datetime(2024, 1, 1)),
        ("A", 200, json.dumps({"results": [{"latitude": 5.0, "longitude": 6.0}]}),
         dt.datetime(2024, 1, 2)),
        ("C", 500, "oops", dt.datetime(2024, 1, 1)),
        (" B ", 200, json.dumps({"results": []}), dt.datetime(2024, 1, 1)),
    ], "city string, status int, body string, fetched_at timestamp")
    resolved = documents.resolve_locations(documents.listed_locations(lists), geo)
    got = sorted(tuple(r) for r in resolved.collect())
    assert got == [("A", "AZ", 5.0, 6.0), ("A", "NM", 5.0, 6.0)]


def test_state_matched_geocoding_and_strict_responses(spark):
    geo = spark.createDataFrame([
        ("A", 200, json.dumps({"results": [
            {"latitude": 1.0, "longitude": 2.0, "admin1": "Texas", "country_code": "US"},
            {"latitude": 3.0, "longitude": 4.0, "admin1": "Arizona", "country_code": "CA"},
            {"latitude": 5.0, "longitude": 6.0, "admin1": "Arizona", "country_code": "US"}]}),
         dt.datetime(2024, 1, 1)),
    ], "city string, status int, body string, fetched_at timestamp")
    locs = spark.createDataFrame([("A", "AZ"), ("A", "NM")], "city string, state string")
    got = sorted(tuple(r) for r in documents.resolve_locations(locs, geo, match_state=True).collect())
    assert got == [("A", "AZ", 5.0, 6.0)]
    rows = [(1, "Ok", "AZ", FETCHED, 200, _body()),
            (1, "Gap", "AZ", FETCHED, 200, _body().replace('"temperature_2m": 76.8', '"temperature_2m": null'))]
    df = spark.createDataFrame(rows, API_RESPONSE_DDL)
    lenient = {r.city: r.reason for r in events.parse_responses(df).collect()}
    strict = {r.city: r.reason for r in events.parse_responses(df, strict=True).collect()}
    assert lenient == {"Ok": None, "Gap": None} and strict == {"Ok": None, "Gap": "missing"}


def test_label_and_message_helpers_and_csv_skip(spark, tmp_path):
    from cirrus.functions.dictionaries import describe_change, label_conditions
    from cirrus.plans import ingest as jobs
    from cirrus.sources.sinks import export_csv

    df = spark.createDataFrame([(0, 3), (99, 99), (7, 8)],
                               "current_weather_code int, forecast_weather_code int")
    labelled = label_conditions(label_conditions(df, "current_weather_code", "current_summary"),
                                "forecast_weather_code", "forecast_summary")
    rows = describe_change(labelled).orderBy("current_weather_code").collect()
    assert [r.message for r in rows] == ["Expect weather to change - Clear to Overcast",
                                         "Expect weather to change - Unknown to Unknown",
                                         "Expect conditions to continue"]
    assert export_csv(df.limit(0), str(tmp_path / "empty")) is False
    assert not (tmp_path / "empty").exists()
    assert export_csv(df, str(tmp_path / "full")) is True
    lines = spark.read.option("header", "true").csv(str(tmp_path / "full")).collect()
    assert len(lines) == 3
    docs = [(1, dt.datetime(2024, 1, 1), '{"cities": [')]
    lists = spark.createDataFrame(docs, CITY_LIST_DDL)
    assert documents.city_list_errors(lists).count() == 1
    assert callable(jobs.run_city_list_errors)


def test_merge_into_stored_table(spark):
    stored = spark.createDataFrame([
        ("e1", "Ok", "AZ", Decimal("10.00"), 50, Decimal("1000.00"), Decimal("1.00"), Decimal("0.000"),
         0, "Clear", dt.datetime(2025, 6, 1, 0, 0), dt.datetime(2025, 6, 1, 1, 0)),
        ("e1", "Ok", "AZ", Decimal("11.00"), 51, Decimal("1000.00"), Decimal("1.00"), Decimal("0.000"),
         0, "Clear", dt.datetime(2025, 6, 1, 0, 0), dt.datetime(2025, 6, 1, 2, 0)),
        ("e2", "Two", "TX", Decimal("20.00"), 60, Decimal("1000.00"), Decimal("1.00"), Decimal("0.000"),
         3, "Overcast", dt.datetime(2025, 6, 1, 0, 0), None),
    ], "event_id string, city string, state string, temperature_f decimal(5,2), humidity int, "
       "pressure_hpa decimal(7,2), wind_speed_mph decimal(6,2), precipitation_inch decimal(6,3), "
       "weather_code int, summary string, recorded_at timestamp, created_at timestamp")
    msgs = spark.createDataFrame([
        _msg(1, _obs_value(event_id="e2", city="TWO", temperature_f=21.0)),
        _msg(2, _obs_value(event_id="e3", city="New", temperature_f=30.0)),
    ], MESSAGE_DDL)
    accepted = ingest.accepted_events(ingest.route_messages(msgs), "observation")
    got = {r.event_id: r for r in ingest.merge_observation_changes(stored, accepted).collect()}
    assert set(got) == {"e1", "e2", "e3"}
    assert got["e1"].temperature_f == Decimal("11.00")
    assert got["e1"].created_at == dt.datetime(2025, 6, 1, 1, 0)
    assert got["e2"].city == "Two" and got["e2"].temperature_f == Decimal("21.00")
    assert got["e3"].city == "New" and got["e3"].created_at == dt.datetime(2025, 6, 30, 0, 0, 2)
