"""Summary tables that answer later questions without reading the observations again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cirrus.functions.dictionaries import region_of
from cirrus.functions.numeric import mean_double
from cirrus.operators.common import LOC, location_label

PERIODS = ("hour", "day", "week", "month")
RANGES = (1, 7, 30, 180)
SKETCH_BITS = 14  # standard error of a distinct count: 0.8%


def hourly_moments(observations: DataFrame) -> DataFrame:
    """Counts, sums, squares and extremes of each location and hour, from which all coarser statistics follow."""
    exact = lambda c, scale: F.col(c).cast(f"decimal(18,{scale})")
    return observations.groupBy(*LOC, F.date_trunc("hour", "recorded_at").alias("hour")).agg(
        F.count("*").alias("readings"),
        F.count("temperature_f").alias("temp_n"), F.sum(exact("temperature_f", 2)).alias("temp_sum"),
        F.sum((F.col("temperature_f") * F.col("temperature_f")).cast("decimal(18,4)")).alias("temp_squares"),
        F.min("temperature_f").alias("min_temp"), F.max("temperature_f").alias("max_temp"),
        F.count("humidity").alias("humidity_n"), F.sum(exact("humidity", 0)).alias("humidity_sum"),
        F.count("wind_speed_mph").alias("wind_n"), F.sum(exact("wind_speed_mph", 2)).alias("wind_sum"),
        F.sum(exact("precipitation_inch", 3)).alias("precip_sum"))


def roll_up(moments: DataFrame) -> DataFrame:
    """Weather statistics of every place (location, state, region, all) and period (hour, day, week, month).

    ``moments`` is the table that ``hourly_moments`` gives; states without a region count for ``all`` only.
    """
    place = lambda level, name: F.struct(F.lit(level).alias("place_level"), name.alias("place"))
    places = F.array(place("location", location_label()), place("state", F.col("state")), place("region", region_of("state")),
                     place("all", F.lit("all")))
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.date_trunc(p, "hour").alias("period_start")) for p in PERIODS])
    spread = (moments.withColumn("p", F.explode(places)).filter("p.place is not null").withColumn("t", F.explode(periods)))
    sums = spread.groupBy("p.place_level", "p.place", "t.period", "t.period_start").agg(
        *[F.sum(c).alias(c) for c in moments.columns if c.endswith(("_n", "_sum", "_squares", "readings"))],
        F.min("min_temp").alias("min_temp"), F.max("max_temp").alias("max_temp"))
    n, total = F.col("temp_n").cast("decimal(13,0)"), F.col("temp_sum").cast("decimal(18,2)")
    # n * squares - sum ** 2 is exact, so a constant series has a deviation of 0.
    spread_sum = (n * F.col("temp_squares").cast("decimal(22,4)") - total * total).cast("double")
    deviation = F.when(n > 1, F.sqrt(spread_sum / (n.cast("double") * (n.cast("double") - 1))))
    mean = lambda c: F.try_divide(F.col(f"{c}_sum").cast("decimal(22,2)"), F.col(f"{c}_n").cast("decimal(13,0)")).cast("double")
    return sums.select("place_level", "place", "period", "period_start", "readings", mean("temp").alias("avg_temp"),
                       deviation.alias("stddev_temp"), "min_temp", "max_temp", mean("humidity").alias("avg_humidity"),
                       mean("wind").alias("avg_wind_speed"), F.col("precip_sum").cast("decimal(16,3)").alias("total_precip"))


def daily_sketches(observations: DataFrame) -> DataFrame:
    """Per day: its rows, and mergeable sketches of its distinct events and locations."""
    return observations.groupBy(F.date_trunc("day", "recorded_at").alias("day")).agg(
        F.count("*").alias("rows"), F.hll_sketch_agg("event_id", SKETCH_BITS).alias("events"),
        F.hll_sketch_agg(F.xxhash64(*LOC), SKETCH_BITS).alias("locations"))


def rolling_distinct(sketches: DataFrame, ranges: tuple[int, ...] = RANGES) -> DataFrame:
    """Rows and approximate distinct events and locations of the last days before each day, itself included.

    ``sketches`` has one row for each calendar day with readings, so one task can slide over all of them.
    """
    number = F.datediff("day", F.lit("1970-01-01"))
    out = []
    for days in ranges:
        last = Window.orderBy(number).rangeBetween(1 - days, 0)
        count = lambda sketch: F.hll_sketch_estimate(F.hll_union_agg(sketch).over(last))
        out.append(sketches.select("day", F.lit(days).alias("range_days"), F.sum("rows").over(last).alias("rows"),
                                   count("events").alias("distinct_events"), count("locations").alias("distinct_locations")))
    every = out[0]
    for more in out[1:]:
        every = every.union(more)
    return every


def hourly_temperature_series(observations: DataFrame) -> DataFrame:
    """Mean temperature of every hour of each location; hours without readings lie on the line between their neighbours.

    Readings without a temperature are left out, repeated ones count.  Windows go over hours, not readings.
    """
    hours = (observations.filter("temperature_f is not null").groupBy(*LOC, F.date_trunc("hour", "recorded_at").alias("start"))
             .agg(mean_double("temperature_f").alias("value")))
    after = Window.partitionBy(*LOC).orderBy("start")
    ends = hours.withColumns({"next": F.lead("start").over(after), "next_value": F.lead("value").over(after)})
    seconds = lambda c: F.unix_seconds(c)
    gap: Column = F.when(F.col("next").isNull(), 1).otherwise((seconds(F.col("next")) - seconds(F.col("start"))) / 3600).cast("int")
    steps = ends.withColumn("gap", gap).select("*", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)).alias("step"))
    between = F.col("value") + (F.col("next_value") - F.col("value")) * F.col("step") / F.col("gap")
    return steps.select(*LOC, F.timestamp_seconds(seconds(F.col("start")) + F.col("step") * 3600).alias("hour"),
                        F.when(F.col("step") == 0, F.col("value")).otherwise(between).alias("temperature"), (F.col("step") == 0).alias("observed"))
