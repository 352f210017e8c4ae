"""Consumer side: message log to validated, upserted observation and forecast tables.

Steps: ``route_messages`` drops redelivered copies and sorts topics into
routes; ``decode_messages`` decodes the JSON values strictly;
``validate_events`` applies the stored tables' constraints; rejected
messages are collected by ``rejected_messages``; ``upsert_*`` resolve the
accepted events per key with ``min_by`` / ``max_by`` over the arrival order
``(timestamp, partition, offset)``.  The upserts are aggregations, so they
combine partially before the shuffle, do not depend on how the log was split
into batches, and absorb replays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cirrus.functions.jsonfmt import rfc3339_wall_clock, with_json
from cirrus.operators.events import FORECAST_TOPIC, OBSERVATION_TOPIC

MESSAGE_ID = ["topic", "partition", "offset"]
ARRIVAL = ["timestamp", "partition", "offset"]

OBS_FIELDS = {
    "event_id": "string", "city": "string", "state": "string", "temperature_f": "double",
    "humidity": "int", "pressure_hpa": "double", "wind_speed_mph": "double",
    "precipitation_inch": "double", "weather_code": "int", "summary": "string",
    "recorded_at": "time",
}
FC_FIELDS = {
    "event_id": "string", "city": "string", "state": "string", "current_time": "time",
    "current_weather_code": "int", "current_summary": "string", "forecast_hour": "time",
    "forecast_weather_code": "int", "forecast_summary": "string", "temperature_f": "double",
    "humidity": "int", "pressure_hpa": "double", "wind_speed_mph": "double",
    "precipitation_inch": "double", "message": "string", "recorded_at": "time",
}
FIELDS = {"observation": OBS_FIELDS, "forecast": FC_FIELDS}
TOPICS = {"observation": OBSERVATION_TOPIC, "forecast": FORECAST_TOPIC}

# Stored decimal types of the measurements, and text length limits, of both tables.
DECIMALS = {"temperature_f": (5, 2), "pressure_hpa": (7, 2), "wind_speed_mph": (6, 2),
            "precipitation_inch": (6, 3)}
LENGTHS = {
    "observation": {"event_id": 255, "city": 100, "state": 2, "summary": 100},
    "forecast": {"event_id": 255, "message": 255, "city": 100, "current_summary": 100,
                 "forecast_summary": 100, "state": 2},
}
ZERO_TIME = "0001-01-01 00:00:00"


def route_messages(msgs: DataFrame, distinct: bool = True) -> DataFrame:
    """Messages with ``route``: observation, forecast or skip (exact topic names).

    Redelivered copies share (topic, partition, offset) and every other
    column; ``distinct`` removes them with a whole-row hash aggregate.  The
    upserts pass ``distinct=False``: a copy carries the same arrival sequence
    and values, so it cannot change a first or last value, and skipping the
    de-duplication saves a full shuffle of the log.
    """
    route = (F.when(F.col("topic") == OBSERVATION_TOPIC, F.lit("observation"))
              .when(F.col("topic") == FORECAST_TOPIC, F.lit("forecast"))
              .otherwise(F.lit("skip")))
    return (msgs.distinct() if distinct else msgs).withColumn("route", route)


def _wire_ddl(fields: dict[str, str]) -> str:
    kinds = {"string": "STRING", "double": "DOUBLE", "int": "INT", "time": "STRING"}
    return ", ".join(f"`{name}` {kinds[kind]}" for name, kind in fields.items())


def _decoded_parts(routed: DataFrame, kind: str) -> DataFrame:
    """Routed messages of ``kind`` with the decoded struct ``_v``, typed fields and ``_bad``.

    ``_bad`` marks invalid or truncated JSON, a wrong JSON type, a
    non-finite number or a time that is not RFC 3339.  Typed fields apply
    the defaults for missing or null values (0, the empty string,
    0001-01-01); they are meaningful only where ``_bad`` is false.
    """
    fields = FIELDS[kind]
    d = with_json(routed.filter(F.col("route") == kind), "value", _wire_ddl(fields), "_v")
    typed, bad = {}, ~F.col("_v_ok")
    for name, k in fields.items():
        raw = F.col("_v").getField(name)
        if k == "time":
            t = rfc3339_wall_clock(raw)
            bad = bad | (raw.isNotNull() & t.isNull())
            typed[name] = F.coalesce(t, F.lit(ZERO_TIME).cast("timestamp"))
        elif k == "double":
            bad = bad | F.coalesce(F.isnan(raw) | (F.abs(raw) == float("inf")), F.lit(False))
            typed[name] = F.coalesce(raw, F.lit(0.0))
        elif k == "int":
            typed[name] = F.coalesce(raw, F.lit(0))
        else:
            typed[name] = F.coalesce(raw, F.lit(""))
    envelope = [c for c in routed.columns if c != "route"]
    return d.select(*envelope, *[e.alias(n) for n, e in typed.items()], bad.alias("_bad"))


def decode_messages(routed: DataFrame, kind: str) -> DataFrame:
    """Decode the routed messages of ``kind`` into typed fields plus ``error``.

    Missing or null fields become 0, the empty string or 0001-01-01; times
    keep their wall-clock digits.  A message that cannot be decoded gets
    ``error = 'decode'`` and NULL fields.  Envelope columns are kept.
    """
    parts = _decoded_parts(routed, kind)
    envelope = [c for c in routed.columns if c != "route"]
    return parts.select(*envelope,
                        *[F.when(~F.col("_bad"), F.col(n)).alias(n) for n in FIELDS[kind]],
                        F.when(F.col("_bad"), F.lit("decode")).alias("error"))


def _rounded(value: Column, precision: int, scale: int) -> Column:
    """Round half away from zero from the shortest decimal text; NULL if it does not fit."""
    text = value.cast("string")
    exact = text.try_cast("decimal(38,28)")
    return F.round(exact, scale).try_cast(f"decimal({precision},{scale})")


def validate_events(decoded: DataFrame, kind: str) -> DataFrame:
    """Apply the stored table's constraints to cleanly decoded events.

    ``reason`` is the first failing check: ``humidity`` (outside 0 to 100),
    ``overflow`` (a rounded measurement does not fit its decimal type) or
    ``length`` (text over its limit, in characters).  Accepted rows carry the
    rounded decimals; rejected rows carry NULL decimals.
    """
    return _constrained(decoded.filter(F.col("error").isNull()), kind)


def _constrained(events: DataFrame, kind: str) -> DataFrame:
    rounded = {c: _rounded(F.col(c), p, s) for c, (p, s) in DECIMALS.items()}
    overflow = F.lit(False)
    for c, r in rounded.items():
        overflow = overflow | r.isNull()
    too_long = F.lit(False)
    for c, limit in LENGTHS[kind].items():
        too_long = too_long | (F.char_length(F.col(c)) > limit)
    reason = (F.when((F.col("humidity") < 0) | (F.col("humidity") > 100), F.lit("humidity"))
               .when(overflow, F.lit("overflow"))
               .when(too_long, F.lit("length")))
    v = events.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    for c, r in rounded.items():
        v = v.withColumn(c, F.when(F.col("accepted"), r))
    return v


def validation_report(validated: DataFrame) -> DataFrame:
    return validated.select("partition", "offset", "event_id", "accepted", "reason",
                            *DECIMALS.keys())


def judged_events(routed: DataFrame, kind: str) -> DataFrame:
    """Every message of ``kind``, decoded and validated once.

    ``stage`` and ``reason`` tell why a message is rejected and are NULL for accepted ones, whose
    event fields carry the rounded decimals.
    """
    events = _constrained(_decoded_parts(routed, kind), kind)
    return (events.withColumn("reason", F.when(F.col("_bad"), F.lit("decode")).otherwise(F.col("reason")))
            .withColumn("stage", F.when(F.col("_bad"), F.lit("decode"))
                        .when(F.col("reason").isNotNull(), F.lit("validate")))
            .drop("_bad", "accepted"))


def rejects_of(judged: DataFrame) -> DataFrame:
    """Rejected messages with stage and reason; redelivered copies are listed once."""
    return (judged.filter(F.col("reason").isNotNull())
            .select(*MESSAGE_ID, "key", "value", "timestamp", "stage", "reason").distinct())


def accepted_of(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("reason").isNull()).drop("stage", "reason")


def rejected_messages(routed: DataFrame) -> DataFrame:
    """Every routed message that failed decoding or validation, with stage and reason."""
    return (rejects_of(judged_events(routed, "observation"))
            .unionByName(rejects_of(judged_events(routed, "forecast"))))


def accepted_events(routed: DataFrame, kind: str) -> DataFrame:
    """Accepted events of ``kind`` with rounded decimals and envelope columns."""
    return accepted_of(judged_events(routed, kind))


OBS_FIRST = ["city", "state"]
OBS_LAST = ["temperature_f", "humidity", "pressure_hpa", "wind_speed_mph", "precipitation_inch",
            "weather_code", "summary", "recorded_at"]
FC_KEY = ["city", "state", "current_time", "forecast_hour"]
FC_FIRST = ["event_id"]
FC_LAST = ["current_weather_code", "current_summary", "forecast_weather_code", "forecast_summary",
           "temperature_f", "humidity", "pressure_hpa", "wind_speed_mph", "precipitation_inch",
           "message", "recorded_at"]


def _resolve(rows: DataFrame, key: list[str], first: list[str], last: list[str]) -> DataFrame:
    """One row per key: ``first`` columns of the earliest arrival, ``last`` of the latest.

    Rows carry ``first_seq`` and ``last_seq`` (equal for a single event; a
    resolved snapshot row keeps both), which makes the merge associative:
    resolving a snapshot together with newer events equals resolving all
    events at once.
    """
    return (rows.groupBy(*key)
            .agg(F.min_by(F.struct(*first), "first_seq").alias("_f"),
                 F.max_by(F.struct(*last), "last_seq").alias("_l"),
                 F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"))
            .select(*key, *[F.col(f"_f.{c}").alias(c) for c in first],
                    *[F.col(f"_l.{c}").alias(c) for c in last], "first_seq", "last_seq"))


def arrival_seq() -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL])


def _as_changes(events: DataFrame, cols: list[str]) -> DataFrame:
    return events.select(*cols, arrival_seq().alias("first_seq"), arrival_seq().alias("last_seq"))


OBS_COLUMNS = ["event_id", *OBS_FIRST, *OBS_LAST]
FC_COLUMNS = ["event_id", "city", "state", "current_time", "current_weather_code",
              "current_summary", "forecast_hour", "forecast_weather_code", "forecast_summary",
              "temperature_f", "humidity", "pressure_hpa", "wind_speed_mph", "precipitation_inch",
              "message", "recorded_at"]


def upsert_observations(accepted_obs: DataFrame, keep_seq: bool = False,
                        base: DataFrame | None = None) -> DataFrame:
    """Observation table by ``event_id``: first city and state, last measurements and time.

    ``base`` is an earlier resolved table with its sequences (``keep_seq``),
    to which the events are applied.
    """
    rows = _as_changes(accepted_obs, OBS_COLUMNS)
    if base is not None:
        rows = rows.unionByName(base.select(*OBS_COLUMNS, "first_seq", "last_seq"))
    out = _resolve(rows, ["event_id"], OBS_FIRST, OBS_LAST)
    return out.select(*OBS_COLUMNS, *(["first_seq", "last_seq"] if keep_seq else []))


def upsert_forecasts(accepted_fc: DataFrame, keep_seq: bool = False,
                     base: DataFrame | None = None) -> DataFrame:
    """Forecast table by (city, state, current_time, forecast_hour): first event id, last values."""
    rows = _as_changes(accepted_fc, FC_COLUMNS)
    if base is not None:
        rows = rows.unionByName(base.select(*FC_COLUMNS, "first_seq", "last_seq"))
    out = _resolve(rows, FC_KEY, FC_FIRST, FC_LAST)
    return out.select(*FC_COLUMNS, *(["first_seq", "last_seq"] if keep_seq else []))


def merge_observation_changes(stored: DataFrame, accepted_obs: DataFrame) -> DataFrame:
    """Apply accepted observation messages to an existing observation table.

    Stored rows count as earlier than every message (ordered among
    themselves by ``created_at``, unknown load times first); a message's load
    time is its append time.  Per ``event_id`` the first city, state and
    load time are kept and the last measurements, condition and reading
    time win.
    """
    zero = F.lit(0).cast("bigint")
    old = stored.select("event_id", *OBS_FIRST, *OBS_LAST, "created_at",
                        F.struct(F.lit(0).alias("src"),
                                 F.coalesce(F.unix_micros("created_at"), zero).alias("t"),
                                 F.lit(0).alias("p"), zero.alias("o")).alias("_seq"))
    new = accepted_obs.select("event_id", *OBS_FIRST, *OBS_LAST,
                              F.col("timestamp").alias("created_at"),
                              F.struct(F.lit(1).alias("src"), F.unix_micros("timestamp").alias("t"),
                                       F.col("partition").alias("p"),
                                       F.col("offset").alias("o")).alias("_seq"))
    both = old.unionByName(new)
    return (both.groupBy("event_id")
            .agg(F.min_by(F.struct(*OBS_FIRST, "created_at"), "_seq").alias("_f"),
                 F.max_by(F.struct(*OBS_LAST), "_seq").alias("_l"))
            .select("event_id", *[F.col(f"_f.{c}").alias(c) for c in OBS_FIRST],
                    *[F.col(f"_l.{c}").alias(c) for c in OBS_LAST],
                    F.col("_f.created_at").alias("created_at")))


def lost_events(expected: DataFrame, stored: DataFrame, key: list[str], last: list[str]) -> DataFrame:
    """Expected rows that no stored row equals in ``key`` and ``last``, with ``status``.

    ``missing``: no stored row has the key; ``outdated``: some have, with other values.  A stored
    NULL equals nothing.  Repeated stored rows don't repeat a result row.
    """
    known = stored.select(*key).distinct().withColumn("_known", F.lit(True))
    return (expected.join(stored.select(*key, *last), [*key, *last], "left_anti").join(known, key, "left")
            .withColumn("status", F.when(F.col("_known"), "outdated").otherwise("missing")).drop("_known"))


def observation_history(accepted_obs: DataFrame) -> DataFrame:
    """Every version of each observation, with the time from and to which it held.

    A message starts a version when any value differs from the message before; redelivered copies count
    once.  ``valid_to`` is null for the version that holds now.
    """
    arrivals = Window.partitionBy("event_id").orderBy(*ARRIVAL)
    values = F.struct(*OBS_LAST)
    messages = (accepted_obs.dropDuplicates(MESSAGE_ID)
                .withColumns({"_first": F.first(F.struct(*OBS_FIRST)).over(arrivals), "_before": F.lag(values).over(arrivals)}))
    versions = messages.filter(F.col("_before").isNull() | (F.col("_before") != values))
    return versions.select("event_id", *[F.col(f"_first.{c}").alias(c) for c in OBS_FIRST],
                           F.row_number().over(arrivals).alias("version"), *OBS_LAST, F.col("timestamp").alias("valid_from"),
                           F.lead("timestamp").over(arrivals).alias("valid_to"))
