"""Property tests: encoding then decoding returns the event; upserts ignore batch splits and replays.

Event values are generated for the tests; they are not real readings.
"""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cirrus.operators import events, ingest

NAMES = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs", "Cc")),
                min_size=0, max_size=12)
TIMES = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 1, 1))


def _dec(scale, bound):
    return st.decimals(min_value=-bound, max_value=bound, places=scale, allow_nan=False,
                       allow_infinity=False)


EVENT = st.tuples(NAMES, NAMES, st.text(alphabet="ABCDEFGHIJKLMNOPQRSTUVWXYZ", max_size=2),
                  _dec(2, 999), st.integers(0, 100), _dec(2, 99999), _dec(2, 9999), _dec(3, 999),
                  st.integers(-5, 120), NAMES, TIMES)
SCHEMA = ("event_id string, city string, state string, temperature_f decimal(5,2), humidity int, "
          "pressure_hpa decimal(7,2), wind_speed_mph decimal(6,2), "
          "precipitation_inch decimal(6,3), weather_code int, summary string, recorded_at timestamp")
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])


@SETTINGS
@given(rows=st.lists(EVENT, min_size=1, max_size=8))
def test_encode_then_decode_returns_the_event(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    fields = list(ingest.OBS_FIELDS)
    msgs = events.encode_messages(df, events.OBSERVATION_TOPIC, fields)
    envelope = msgs.select("topic", F.lit(0).alias("partition"),
                           F.monotonically_increasing_id().alias("offset"), "key", "value",
                           F.lit(dt.datetime(2025, 1, 1)).alias("timestamp"))
    dec = ingest.decode_messages(ingest.route_messages(envelope), "observation")
    val = ingest.validate_events(dec, "observation")
    assert dec.filter(F.col("error").isNotNull()).count() == 0
    back = val.select(*fields).collect()
    expected = sorted(rows, key=repr)
    got = sorted((tuple(r) for r in back), key=repr)
    assert [tuple(r) for r in got] == [tuple(r) for r in expected]


@SETTINGS
@given(updates=st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["A", "B"]), _dec(2, 99),
                                  st.integers(0, 5)), min_size=1, max_size=12),
       split=st.integers(0, 12))
def test_upsert_ignores_batches_and_replays(spark, updates, split):
    rows = [("weather.current", 0, i, f"evt-{k}", c, "AZ", t, 50, t, t, Decimal("0.000"), 1, "x",
             dt.datetime(2025, 1, 1, 0, 0), dt.datetime(2025, 1, 1) + dt.timedelta(minutes=m, seconds=i))
            for i, (k, c, t, m) in enumerate(updates)]
    schema = ("topic string, partition int, offset bigint, event_id string, city string, "
              "state string, temperature_f decimal(5,2), humidity int, pressure_hpa decimal(7,2), "
              "wind_speed_mph decimal(6,2), precipitation_inch decimal(6,3), weather_code int, "
              "summary string, recorded_at timestamp, timestamp timestamp")
    df = spark.createDataFrame(rows, schema)
    whole = ingest.upsert_observations(df, keep_seq=True)
    first = ingest.upsert_observations(df.filter(F.col("offset") < split), keep_seq=True)
    rest = df.filter(F.col("offset") >= split).unionByName(df.filter(F.col("offset") < split))
    merged = ingest.upsert_observations(rest, keep_seq=True, base=first)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, merged.collect()))
