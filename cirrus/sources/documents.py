"""Location lists and geocoding lookups.

Both are landed JSON documents decoded with ``from_json``; the location list
expands with ``posexplode`` and geocoding becomes a join on the city name
with the chosen lookup of each name, instead of an HTTP call per city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.functions.dictionaries import state_name
from cirrus.functions.jsonfmt import with_json, with_json_type

DEFAULT_INTERVAL_MINUTES = 30
CITY_LIST_DDL = ("update_interval_minutes INT, "
                 "cities ARRAY<STRUCT<city: STRING, state: STRING>>")
GEOCODE_DDL = ("results ARRAY<STRUCT<id: BIGINT, name: STRING, latitude: DOUBLE, longitude: DOUBLE, "
               "elevation: DOUBLE, feature_code: STRING, country_code: STRING, admin1: STRING, "
               "timezone: STRING>>")


def _parsed_lists(city_lists: DataFrame) -> DataFrame:
    return with_json(city_lists, "body", CITY_LIST_DDL, "_doc")


def read_city_list(city_lists: DataFrame) -> DataFrame:
    """One row per listed entry: list_id, position, city, state, update_interval_minutes.

    Names are kept exactly as written; a missing field becomes the empty
    string and a missing or non-positive interval becomes 30 minutes.
    """
    docs = _parsed_lists(city_lists).filter("_doc_ok")
    interval = F.col("_doc.update_interval_minutes")
    docs = docs.withColumn(
        "update_interval_minutes",
        F.when(interval > 0, interval).otherwise(F.lit(DEFAULT_INTERVAL_MINUTES)))
    entries = docs.select("list_id", "update_interval_minutes",
                          F.posexplode(F.col("_doc.cities")).alias("position", "_e"))
    return entries.select("list_id", F.col("position").cast("int"),
                          F.coalesce(F.col("_e.city"), F.lit("")).alias("city"),
                          F.coalesce(F.col("_e.state"), F.lit("")).alias("state"),
                          "update_interval_minutes")


def city_list_errors(city_lists: DataFrame) -> DataFrame:
    """Location-list documents that ``read_city_list`` gives no rows for, with the reason.

    ``syntax``: the body is not exactly one JSON value.  ``type``: it is not an object, or a member
    has another type than expected (an interval beyond 32 bits included).  A body that is just
    ``null`` lists nothing and is no fault.
    """
    failed = _parsed_lists(city_lists).filter("not _doc_ok").select("list_id", "loaded_at", "body")
    return (with_json_type(failed, "body", "_type").filter("_type is null or _type <> 'VOID'")
            .select("list_id", "loaded_at", F.when(F.col("_type").isNull(), "syntax").otherwise("type").alias("reason")))


def listed_locations(city_lists: DataFrame) -> DataFrame:
    """Distinct (city, state) entries over all documents."""
    return read_city_list(city_lists).select("city", "state").distinct()


def city_name_collisions(city_lists: DataFrame) -> DataFrame:
    """City names listed under two or more states (name-only geocoding merges them)."""
    return (read_city_list(city_lists).groupBy("city")
            .agg(F.array_sort(F.collect_set("state")).alias("states"))
            .withColumn("state_count", F.size("states"))
            .filter(F.col("state_count") >= 2))


def _parsed_geocodes(geocodes: DataFrame) -> DataFrame:
    return (geocodes.filter(F.col("status") == 200)
            .transform(with_json, "body", GEOCODE_DDL, "_g")
            .filter(F.col("_g_ok") & (F.size(F.col("_g.results")) >= 1)))


def usable_geocodes(geocodes: DataFrame) -> DataFrame:
    """Per city name, the first candidate of the chosen lookup.

    Lookups with status 200 and at least one candidate are usable; the latest
    ``fetched_at`` wins, then the greatest body text.
    """
    first = F.get(F.col("_g.results"), 0)
    return (_parsed_geocodes(geocodes).groupBy("city")
            .agg(F.max_by(F.struct(first.getField("latitude").alias("latitude"),
                                   first.getField("longitude").alias("longitude")),
                          F.struct("fetched_at", "body")).alias("_best"))
            .select("city", F.col("_best.latitude").alias("latitude"),
                    F.col("_best.longitude").alias("longitude")))


def _state_matched_geocodes(locations: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Per location, the first candidate of the chosen lookup whose admin1 names its state."""
    chosen = (_parsed_geocodes(geocodes).groupBy("city")
              .agg(F.max_by(F.col("_g.results"), F.struct("fetched_at", "body")).alias("_results")))
    per_loc = locations.join(chosen, "city", "inner").withColumn("_name", state_name("state"))
    matching = F.filter("_results", lambda c: (c.getField("admin1") == F.col("_name"))
                        & (c.getField("country_code") == F.lit("US")))
    best = F.get(matching, 0)
    return (per_loc.filter(best.isNotNull())
            .select("city", "state", best.getField("latitude").alias("latitude"),
                    best.getField("longitude").alias("longitude")))


def resolve_locations(locations: DataFrame, geocodes: DataFrame,
                      match_state: bool = False) -> DataFrame:
    """Coordinates for each location from its city name's geocoding lookup.

    By default the first candidate is taken whatever its state, so cities
    sharing a name in two states get the same coordinates; with
    ``match_state`` the first US candidate whose admin1 is the location's
    state is taken instead.  Locations without a usable lookup are dropped.
    """
    if match_state:
        return _state_matched_geocodes(locations, geocodes)
    return locations.join(usable_geocodes(geocodes), "city", "inner").select(
        "city", "state", "latitude", "longitude")


def require_resolved(resolved: DataFrame) -> DataFrame:
    """Fail when no location resolved (a one-row probe, not a collect)."""
    if resolved.isEmpty():
        raise RuntimeError("no listed location could be geocoded")
    return resolved


def misplaced_locations(locations: DataFrame, geocodes: DataFrame, observations: DataFrame) -> DataFrame:
    """Locations whose first geocoding candidate lies in another state or country, with the readings affected.

    ``right_latitude`` and ``right_longitude`` are those of the first candidate in the location's own state,
    if there is one.  Only states with a known name are judged.
    """
    chosen = (_parsed_geocodes(geocodes).groupBy("city")
              .agg(F.max_by(F.col("_g.results"), F.struct("fetched_at", "body")).alias("_results")))
    inside = lambda c: F.coalesce((c.getField("country_code") == "US") & (c.getField("admin1") == F.col("_name")), F.lit(False))
    used, right = F.get("_results", 0), F.get(F.filter("_results", inside), 0)
    readings = observations.groupBy("city", "state").agg(F.count_distinct("event_id").alias("readings"))
    return (locations.withColumn("_name", state_name("state")).filter("_name is not null").join(chosen, "city").filter(~inside(used))
            .join(readings, ["city", "state"], "left")
            .select("city", "state", used.getField("latitude").alias("used_latitude"), used.getField("longitude").alias("used_longitude"),
                    right.getField("latitude").alias("right_latitude"), right.getField("longitude").alias("right_longitude"),
                    F.coalesce("readings", F.lit(0)).alias("readings")))


def location_tracking_audit(locations: DataFrame, geocodes: DataFrame, outcomes: DataFrame, observations: DataFrame) -> DataFrame:
    """How far the data of each listed, polled or stored location gets.

    ``outcomes`` has one row for each distinct weather response, with ``accepted``.  Each input is brought
    down to one row a location before they meet.
    """
    key = ["city", "state"]
    parts = [locations.select(*key).distinct().withColumn("listed", F.lit(True)),
             outcomes.groupBy(*key).agg(F.count("*").alias("responses"), F.count_if("accepted").alias("accepted")),
             observations.groupBy(*key).agg(F.count_distinct("event_id").alias("readings"), F.max("recorded_at").alias("last_reading"))]
    every = parts[0].join(parts[1], key, "full").join(parts[2], key, "full")
    found = every.join(usable_geocodes(geocodes).select("city", F.lit(True).alias("resolved")), "city", "left")
    known = lambda c, default: F.coalesce(c, F.lit(default)).alias(c)
    return found.select(*key, known("listed", False), known("resolved", False), known("responses", 0), known("accepted", 0),
                        known("readings", 0), "last_reading")
