"""Fixed schemas of the stored and landed tables, and their readers.

Every table is read with its declared schema (no inference), so a scan only
decodes the columns a plan selects and lookback filters reach the Parquet
reader as pushed filters.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.functions.timeutil import at_or_after, to_datetime
from cirrus.session import ensure_utc

OBSERVATION_DDL = (
    "event_id STRING, city STRING, state STRING, temperature_f DECIMAL(5,2), humidity INT, "
    "pressure_hpa DECIMAL(7,2), wind_speed_mph DECIMAL(6,2), precipitation_inch DECIMAL(6,3), "
    "weather_code INT, summary STRING, recorded_at TIMESTAMP, created_at TIMESTAMP"
)
FORECAST_DDL = (
    "event_id STRING, city STRING, state STRING, `current_time` TIMESTAMP, "
    "current_weather_code INT, current_summary STRING, forecast_hour TIMESTAMP, "
    "forecast_weather_code INT, forecast_summary STRING, temperature_f DECIMAL(5,2), "
    "humidity INT, pressure_hpa DECIMAL(7,2), wind_speed_mph DECIMAL(6,2), "
    "precipitation_inch DECIMAL(6,3), message STRING, recorded_at TIMESTAMP, created_at TIMESTAMP"
)
MESSAGE_DDL = (
    "topic STRING, `partition` INT, `offset` BIGINT, key STRING, value STRING, `timestamp` TIMESTAMP"
)
API_RESPONSE_DDL = (
    "poll_id BIGINT, city STRING, state STRING, fetched_at TIMESTAMP, status INT, body STRING"
)
GEOCODE_RESPONSE_DDL = "city STRING, status INT, body STRING, fetched_at TIMESTAMP"
CITY_LIST_DDL = "list_id BIGINT, loaded_at TIMESTAMP, body STRING"

SCHEMAS: dict[str, str] = {
    "current_weather": OBSERVATION_DDL,
    "forecast_comparison": FORECAST_DDL,
    "weather_messages": MESSAGE_DDL,
    "api_responses": API_RESPONSE_DDL,
    "geocode_responses": GEOCODE_RESPONSE_DDL,
    "city_lists": CITY_LIST_DDL,
    "city_list_uploads": CITY_LIST_DDL,
}


def ddl_columns(ddl: str) -> list[str]:
    """Column names of a DDL schema string, in order."""
    return [m.group(1) for m in re.finditer(r"(?:^|,)\s*`?(\w+)`?\s+[A-Z]", ddl)]


OBSERVATION_COLUMNS = ddl_columns(OBSERVATION_DDL)
FORECAST_COLUMNS = ddl_columns(FORECAST_DDL)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one stored or landed table with its fixed schema.

    Timestamps hold wall-clock digits stored as UTC, so the session zone is
    pinned to UTC first; hour and day buckets and lookback bounds depend on it.
    """
    ensure_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "current_weather")


def forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "forecast_comparison")


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_messages")


def read_observations_since(spark: SparkSession, tables_dir: str, since) -> DataFrame:
    """Stored observations with ``recorded_at >= since``, all twelve columns as stored.

    The bound is a literal, so it is pushed into the Parquet scan (row-group
    min/max skipping); rows are judged by their stored ``recorded_at`` only.
    """
    return observations(spark, tables_dir).filter(at_or_after("recorded_at", to_datetime(since)))


# Layout of the tables this library writes: one folder per reading date, files sorted by
# location and time inside each date, so a lookback prunes whole folders and a location
# filter skips row groups by their min/max statistics.
PARTITION_COLUMNS = {"observations": ("reading_date", "recorded_at"),
                     "forecasts": ("fetch_date", "recorded_at")}


def write_partitioned(df: DataFrame, path: str, kind: str, mode: str = "errorifexists") -> str:
    """Write a resolved observation or forecast table in the date-partitioned layout."""
    part, ts = PARTITION_COLUMNS[kind]
    # The rebalance hint groups rows by date for few files per date, while adaptive execution
    # splits a date larger than the advisory partition size into several tasks and merges
    # small ones, so a heavy date or location does not become one task.  Each task sorts by
    # date, location and time, so every file is ordered for min/max skipping.
    (df.withColumn(part, F.to_date(ts))
       .hint("rebalance", part)
       .sortWithinPartitions(part, "city", "state", ts)
       .write.mode(mode).partitionBy(part).parquet(path))
    return path


def read_partitioned(spark: SparkSession, path: str, kind: str, since=None) -> DataFrame:
    """Read a table written by ``write_partitioned``, optionally from ``since`` on.

    The bound on the timestamp is repeated on the date partition column, so
    Spark lists and reads only the folders of dates on or after it.
    """
    part, ts = PARTITION_COLUMNS[kind]
    df = spark.read.parquet(path)
    if since is not None:
        bound = to_datetime(since)
        df = df.filter((F.col(part) >= F.lit(bound.date())) & at_or_after(ts, bound))
    return df.drop(part)
