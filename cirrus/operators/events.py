"""Producer side: landed weather API responses to observation and forecast events.

Every step is a narrow projection over the responses (no shuffle except the
de-duplication of repeated landed rows), so the same functions serve a batch
table and a stream of landed responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.functions.dictionaries import change_message, condition_label
from cirrus.functions.jsonfmt import api_minute_time, rfc3339_text, with_json

MEASURES = ["temperature_2m", "relative_humidity_2m", "surface_pressure", "wind_speed_10m",
            "precipitation", "weather_code"]
RESPONSE_DDL = (
    "current STRUCT<time: STRING, temperature_2m: DOUBLE, relative_humidity_2m: INT, "
    "surface_pressure: DOUBLE, wind_speed_10m: DOUBLE, precipitation: DOUBLE, weather_code: INT>, "
    "hourly STRUCT<time: ARRAY<STRING>, temperature_2m: ARRAY<DOUBLE>, "
    "relative_humidity_2m: ARRAY<INT>, surface_pressure: ARRAY<DOUBLE>, "
    "wind_speed_10m: ARRAY<DOUBLE>, precipitation: ARRAY<DOUBLE>, weather_code: ARRAY<INT>>"
)
RESPONSE_KEY = ["poll_id", "city", "state", "fetched_at"]
OBSERVATION_TOPIC = "weather.current"
FORECAST_TOPIC = "weather.forecast_comparison"


def parse_responses(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Decode each distinct landed response and decide whether it is accepted.

    Adds ``resp`` (the decoded body), ``accepted`` and ``reason``: ``status``
    for a non-200 status, ``decode`` for a body that is not a JSON object of
    the documented shapes, ``hourly`` for fewer than two hourly times.  By
    default missing or null current values later read as 0; with ``strict``
    such a response is rejected with reason ``missing`` instead.
    """
    d = with_json(responses.dropDuplicates(), "body", RESPONSE_DDL, "resp")
    reason = (F.when(F.col("status") != 200, F.lit("status"))
               .when(~F.col("resp_ok"), F.lit("decode"))
               .when(F.coalesce(F.size(F.col("resp.hourly.time")), F.lit(-1)) < 2,
                     F.lit("hourly")))
    if strict:
        cur = F.col("resp.current")
        missing = F.lit(False)
        for m in ["time", *MEASURES]:
            missing = missing | cur.getField(m).isNull()
        reason = reason.when(missing, F.lit("missing"))
    return d.withColumn("reason", reason).drop("resp_ok").withColumn("accepted", F.col("reason").isNull())


def response_outcomes(responses: DataFrame) -> DataFrame:
    """One row per distinct response: its key, accepted and reason."""
    return parse_responses(responses).select(*RESPONSE_KEY, "accepted", "reason")


def _event_id(fetched_at: Column, city: Column, state: Column) -> Column:
    nanos = (F.unix_micros(fetched_at) * F.lit(1000)).cast("string")
    return F.concat(F.lit("evt-"), nanos, F.lit("-"), city, F.lit("-"), state)


def _zero(c: Column, kind: str = "double") -> Column:
    return F.coalesce(c, F.lit(0).cast(kind))


def observation_events(parsed: DataFrame) -> DataFrame:
    """One observation event per accepted response (11 event fields)."""
    cur = F.col("resp.current")
    code = _zero(cur.getField("weather_code"), "int")
    return (parsed.filter("accepted")
            .select(_event_id(F.col("fetched_at"), F.col("city"), F.col("state")).alias("event_id"),
                    "city", "state",
                    _zero(cur.getField("temperature_2m")).alias("temperature_f"),
                    _zero(cur.getField("relative_humidity_2m"), "int").alias("humidity"),
                    _zero(cur.getField("surface_pressure")).alias("pressure_hpa"),
                    _zero(cur.getField("wind_speed_10m")).alias("wind_speed_mph"),
                    _zero(cur.getField("precipitation")).alias("precipitation_inch"),
                    code.alias("weather_code"),
                    condition_label(code).alias("summary"),
                    F.coalesce(api_minute_time(cur.getField("time")), F.col("fetched_at"))
                     .alias("recorded_at")))


def forecast_events(parsed: DataFrame) -> DataFrame:
    """The next-hour forecast event of each accepted response that has one (16 fields).

    A forecast needs both hourly times readable and every hourly value
    array with at least two points; otherwise only the observation exists.
    """
    cur, hourly = F.col("resp.current"), F.col("resp.hourly")
    t0 = api_minute_time(F.get(hourly.getField("time"), 0))
    t1 = api_minute_time(F.get(hourly.getField("time"), 1))
    long_enough = F.lit(True)
    for m in MEASURES:
        long_enough = long_enough & (F.coalesce(F.size(hourly.getField(m)), F.lit(-1)) >= 2)
    cur_code = _zero(cur.getField("weather_code"), "int")
    fc_code = _zero(F.get(hourly.getField("weather_code"), 1), "int")
    cur_label, fc_label = condition_label(cur_code), condition_label(fc_code)

    def point(m: str, kind: str = "double") -> Column:
        return _zero(F.get(hourly.getField(m), 1), kind)

    return (parsed.filter(F.col("accepted") & t0.isNotNull() & t1.isNotNull() & long_enough)
            .select(_event_id(F.col("fetched_at"), F.col("city"), F.col("state")).alias("event_id"),
                    "city", "state",
                    F.coalesce(api_minute_time(cur.getField("time")), F.col("fetched_at"))
                     .alias("current_time"),
                    cur_code.alias("current_weather_code"), cur_label.alias("current_summary"),
                    t1.alias("forecast_hour"), fc_code.alias("forecast_weather_code"),
                    fc_label.alias("forecast_summary"),
                    point("temperature_2m").alias("temperature_f"),
                    point("relative_humidity_2m", "int").alias("humidity"),
                    point("surface_pressure").alias("pressure_hpa"),
                    point("wind_speed_10m").alias("wind_speed_mph"),
                    point("precipitation").alias("precipitation_inch"),
                    change_message(cur_code, fc_code, cur_label, fc_label).alias("message"),
                    F.col("fetched_at").alias("recorded_at")))


def poll_outcomes(parsed: DataFrame) -> DataFrame:
    """Per poll, locations with an accepted response (success) and the rest (failed)."""
    loc = F.struct("city", "state")
    return (parsed.groupBy("poll_id")
            .agg(F.count_distinct(F.when(F.col("accepted"), loc)).alias("success"),
                 F.count_distinct(loc).alias("_all"))
            .select("poll_id", "success", (F.col("_all") - F.col("success")).alias("failed")))


def encode_messages(events: DataFrame, topic: str, fields: list[str]) -> DataFrame:
    """Keyed JSON messages: ``topic``, ``key`` (``city,state``), ``event_id``, ``value``.

    Times are RFC 3339 text with a Z suffix, decimals stay exact JSON
    numbers and NULL fields are written as JSON null.
    """
    types = dict(events.dtypes)
    parts = [rfc3339_text(F.col(f)).alias(f) if types[f] == "timestamp" else F.col(f)
             for f in fields]
    return events.select(F.lit(topic).alias("topic"),
                         F.concat(F.col("city"), F.lit(","), F.col("state")).alias("key"),
                         "event_id",
                         F.to_json(F.struct(*parts), {"ignoreNullFields": "false"}).alias("value"))
