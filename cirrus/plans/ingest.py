"""Producer and consumer jobs over the landed documents and the message log."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.functions.timeutil import to_datetime
from cirrus.operators import events, ingest
from cirrus.sources import documents
from cirrus.sources.sinks import run_folder, write_parquet
from cirrus.sources.tables import (FORECAST_COLUMNS, OBSERVATION_COLUMNS, read_observations_since,
                                   read_partitioned, read_table, write_partitioned)


def _lists(spark, tables_dir):
    return read_table(spark, tables_dir, "city_lists")


def _routed(spark, tables_dir, distinct: bool = True):
    return ingest.route_messages(read_table(spark, tables_dir, "weather_messages"), distinct)


# Location lists and geocoding

def run_read_city_list(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Listed locations; documents that do not parse are written to ``out_dir`` with the reason."""
    lists = _lists(spark, tables_dir)
    write_parquet(documents.city_list_errors(lists), out_dir or run_folder(spark, "city_list_errors"))
    return documents.read_city_list(lists)


def run_city_list_errors(spark, tables_dir):
    """Uploaded location lists that do not parse, with the reason."""
    return documents.city_list_errors(read_table(spark, tables_dir, "city_list_uploads"))


def run_city_name_collisions(spark, tables_dir):
    return documents.city_name_collisions(_lists(spark, tables_dir))


def run_resolve_city_coordinates(spark, tables_dir):
    locations = documents.listed_locations(_lists(spark, tables_dir))
    resolved = documents.resolve_locations(locations,
                                           read_table(spark, tables_dir, "geocode_responses"))
    return documents.require_resolved(resolved)


def run_misplaced_locations(spark, tables_dir):
    """Listed locations whose weather is fetched for a place of the same name elsewhere."""
    return documents.misplaced_locations(documents.listed_locations(_lists(spark, tables_dir)),
                                         read_table(spark, tables_dir, "geocode_responses"), read_table(spark, tables_dir, "current_weather"))


def run_location_tracking_audit(spark, tables_dir):
    """Locations that are tracked without results or no longer listed."""
    return documents.location_tracking_audit(
        documents.listed_locations(_lists(spark, tables_dir)), read_table(spark, tables_dir, "geocode_responses"),
        events.response_outcomes(read_table(spark, tables_dir, "api_responses")), read_table(spark, tables_dir, "current_weather"))


# Weather responses to events

def _parsed(spark, tables_dir):
    return events.parse_responses(read_table(spark, tables_dir, "api_responses"))


def run_parse_weather_responses(spark, tables_dir):
    return events.response_outcomes(read_table(spark, tables_dir, "api_responses"))


def run_derive_observation_events(spark, tables_dir):
    return events.observation_events(_parsed(spark, tables_dir))


def run_derive_forecast_events(spark, tables_dir):
    return events.forecast_events(_parsed(spark, tables_dir))


def run_poll_outcomes(spark, tables_dir):
    return events.poll_outcomes(_parsed(spark, tables_dir))


def poll_weather_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Producer job: listed, geocoded locations' landed responses to keyed messages.

    Reads the location lists, keeps locations whose city name has a usable
    geocoding lookup, parses their landed responses, derives observation and
    forecast events and writes them as keyed JSON messages partitioned by
    topic, with the per-poll success and failure counts beside them.
    Returns the messages read back (topic, key, event_id, value).
    """
    out_dir = out_dir or run_folder(spark, "poll_weather_events")
    locations = documents.listed_locations(_lists(spark, tables_dir))
    polled = locations.join(documents.usable_geocodes(
        read_table(spark, tables_dir, "geocode_responses")).select("city"), "city", "left_semi")
    responses = read_table(spark, tables_dir, "api_responses").join(
        polled, ["city", "state"], "left_semi")
    # Both outputs read the parsed responses; keep them for the two writes of this run.
    parsed = events.parse_responses(responses).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        obs_msgs = events.encode_messages(events.observation_events(parsed),
                                          events.OBSERVATION_TOPIC, list(ingest.OBS_FIELDS))
        fc_msgs = events.encode_messages(events.forecast_events(parsed), events.FORECAST_TOPIC,
                                         list(ingest.FC_FIELDS))
        write_parquet(obs_msgs.unionByName(fc_msgs), f"{out_dir}/messages", ["topic"])
        write_parquet(events.poll_outcomes(parsed), f"{out_dir}/poll_outcomes")
    finally:
        parsed.unpersist()
    return (spark.read.parquet(f"{out_dir}/messages")
            .select("topic", "key", "event_id", "value"))


def publish_weather_events(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Encode stored rows of both tables as keyed messages on their topics, for replay.

    Writes the messages partitioned by topic and returns them read back.
    """
    out_dir = out_dir or run_folder(spark, "publish_weather_events")
    obs = read_table(spark, tables_dir, "current_weather")
    fc = read_table(spark, tables_dir, "forecast_comparison")
    obs_fields = [c for c in OBSERVATION_COLUMNS if c != "created_at"]
    fc_fields = [c for c in FORECAST_COLUMNS if c != "created_at"]
    msgs = (events.encode_messages(obs, events.OBSERVATION_TOPIC, obs_fields)
            .unionByName(events.encode_messages(fc, events.FORECAST_TOPIC, fc_fields))
            .select("topic", "key", "value"))
    write_parquet(msgs, out_dir, ["topic"])
    return spark.read.parquet(out_dir).select("topic", "key", "value")


# Message log to tables

def run_route_messages(spark, tables_dir):
    return _routed(spark, tables_dir).select("topic", "partition", "offset", "route")


def _decoded_view(df: DataFrame, kind: str) -> DataFrame:
    return df.select("partition", "offset", *ingest.FIELDS[kind].keys(), "error")


def run_decode_observation_messages(spark, tables_dir):
    return _decoded_view(ingest.decode_messages(_routed(spark, tables_dir), "observation"),
                         "observation")


def run_decode_forecast_messages(spark, tables_dir):
    return _decoded_view(ingest.decode_messages(_routed(spark, tables_dir), "forecast"), "forecast")


def run_validate_observations(spark, tables_dir):
    dec = ingest.decode_messages(_routed(spark, tables_dir), "observation")
    return ingest.validation_report(ingest.validate_events(dec, "observation"))


def run_validate_forecasts(spark, tables_dir):
    dec = ingest.decode_messages(_routed(spark, tables_dir), "forecast")
    return ingest.validation_report(ingest.validate_events(dec, "forecast"))


def quarantine_rejected_messages(spark: SparkSession, tables_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Write every rejected message of the two event topics to a rejects table and return it."""
    out_dir = out_dir or run_folder(spark, "rejected_messages")
    rejects = ingest.rejected_messages(_routed(spark, tables_dir)).select(
        "topic", "partition", "offset", "key", "value", "stage", "reason")
    write_parquet(rejects, out_dir)
    return spark.read.parquet(out_dir)


def upsert_observations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the observation table from the message log and write it by reading date.

    Returns the table read back (without the partition column).
    """
    out_dir = out_dir or run_folder(spark, "observations")
    table = ingest.upsert_observations(
        ingest.accepted_events(_routed(spark, tables_dir, distinct=False), "observation"))
    write_partitioned(table, out_dir, "observations")
    return read_partitioned(spark, out_dir, "observations")


def upsert_forecasts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the forecast table from the message log and write it by fetch date; return it read back."""
    out_dir = out_dir or run_folder(spark, "forecasts")
    table = ingest.upsert_forecasts(
        ingest.accepted_events(_routed(spark, tables_dir, distinct=False), "forecast"))
    write_partitioned(table, out_dir, "forecasts")
    return read_partitioned(spark, out_dir, "forecasts")


def observation_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of each observation with its period of validity, by reading date; return it read back."""
    out_dir = out_dir or run_folder(spark, "observation_history")
    accepted = ingest.accepted_events(_routed(spark, tables_dir, distinct=False), "observation")
    write_partitioned(ingest.observation_history(accepted), out_dir, "observations")
    return read_partitioned(spark, out_dir, "observations")


def run_merge_observation_changes(spark, tables_dir):
    stored = read_table(spark, tables_dir, "current_weather")
    accepted = ingest.accepted_events(_routed(spark, tables_dir, distinct=False), "observation")
    return ingest.merge_observation_changes(stored, accepted)


def run_lost_events(spark, tables_dir):
    """Events of the message log that the stored tables lack or hold with older values."""
    routed = _routed(spark, tables_dir, distinct=False)
    expected = {kind: ingest.accepted_events(routed, kind) for kind in ingest.FIELDS}
    lost = ingest.lost_events(ingest.upsert_observations(expected["observation"]), read_table(spark, tables_dir, "current_weather"),
                              ["event_id"], ingest.OBS_LAST).withColumn("table_name", F.lit("current_weather"))
    late = ingest.lost_events(ingest.upsert_forecasts(expected["forecast"]), read_table(spark, tables_dir, "forecast_comparison"),
                              ingest.FC_KEY, ingest.FC_LAST).withColumn("table_name", F.lit("forecast_comparison"))
    return lost.unionByName(late, allowMissingColumns=True).select(
        "table_name", "status", "event_id", "city", "state", "recorded_at", "current_time", "forecast_hour")


def run_read_observations_since(spark, tables_dir, since="2025-06-01 00:00:00"):
    return read_observations_since(spark, tables_dir, to_datetime(since))


def run_message_arrival_lag(spark, tables_dir, late_seconds: float = 3600):
    """Daily delivery delay of forecast messages (append time minus producer fetch time)."""
    dec = ingest.decode_messages(_routed(spark, tables_dir), "forecast").filter(
        F.col("error").isNull())
    lag = (F.unix_micros("timestamp") - F.unix_micros("recorded_at")) / F.lit(1e6)
    return (dec.withColumn("_lag", lag)
            .groupBy(F.date_trunc("day", "timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.avg("_lag").alias("avg_lag_seconds"),
                 F.max("_lag").alias("max_lag_seconds"),
                 F.count_if(F.col("_lag") > late_seconds).alias("late_messages")))
