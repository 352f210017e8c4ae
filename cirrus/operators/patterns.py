"""Weather patterns: condition shares, transitions, streaks, rain, wind and extremes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cirrus.functions.numeric import exact_mean, mean_double, percent, r2
from cirrus.functions.pandas_tasks import stationary_distribution
from cirrus.functions.sequences import with_neighbors, with_position
from cirrus.operators.common import (DEFAULT_CHUNK, LOC, lookback, reading_order,
                                     reading_sort_key, time_chunk)


def condition_distribution(obs: DataFrame, as_of, days: float = 30) -> DataFrame:
    """Each condition's share of its location's readings, with mean temperature and humidity."""
    per = (lookback(obs, as_of, days=days)
           .groupBy(*LOC, "summary")
           .agg(F.count(F.lit(1)).alias("occurrence_count"),
                mean_double("temperature_f").alias("avg_temp_during"),
                mean_double("humidity", integral=True).alias("avg_humidity")))
    total = F.sum("occurrence_count").over(Window.partitionBy(*LOC))
    return per.select(*LOC, "summary", "occurrence_count",
                      r2(percent(F.col("occurrence_count"), total)).alias("percentage"),
                      "avg_temp_during", "avg_humidity")


def condition_transitions(obs: DataFrame, as_of, days: float = 30,
                          min_count: int = 2, chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """Counts of consecutive condition pairs per location, with the earlier reading's mean temperature."""
    picked = lookback(obs, as_of, days=days)
    rows = with_neighbors(picked, LOC, reading_order(), time_chunk(chunk),
                          ["summary"], prev=False, sort_key=reading_sort_key())
    return (rows.filter(F.col("next_row").isNotNull())
                .groupBy(*LOC, F.col("summary").alias("current_weather"),
                         F.col("next_row.summary").alias("next_weather"))
                .agg(F.count(F.lit(1)).alias("transition_count"),
                     r2(exact_mean("temperature_f")).alias("avg_temp_at_transition"))
                .filter(F.col("transition_count") >= min_count))


def precipitation_patterns(obs: DataFrame, as_of, days: float = 30) -> DataFrame:
    """Daily precipitation per location for days with any, with the share of rainy readings."""
    return (lookback(obs, as_of, days=days)
            .groupBy(*LOC, F.date_trunc("day", "recorded_at").alias("day"))
            .agg(F.sum("precipitation_inch").alias("total_precip"),
                 mean_double("humidity", integral=True).alias("avg_humidity"),
                 F.count_if(F.col("precipitation_inch") > 0).alias("rainy_readings"),
                 F.count(F.lit(1)).alias("total_readings"))
            .filter(F.col("total_precip") > 0)
            .withColumn("rain_percentage",
                        r2(percent(F.col("rainy_readings"), F.col("total_readings")))))


def wind_analysis(obs: DataFrame, as_of, days: float = 7) -> DataFrame:
    """Wind statistics per location, classed by the unrounded mean speed."""
    agg = (lookback(obs, as_of, days=days)
           .groupBy(*LOC)
           .agg(exact_mean("wind_speed_mph").alias("_mean"),
                F.max("wind_speed_mph").alias("_max"),
                F.min("wind_speed_mph").alias("_min"),
                F.count(F.lit(1)).alias("readings")))
    mean = F.col("_mean")
    cls = (F.when(mean < 5, "Calm").when(mean < 15, "Moderate")
            .when(mean < 25, "Breezy").otherwise("Windy"))
    return agg.select(*LOC, r2(mean).alias("avg_wind_speed"), r2(F.col("_max")).alias("max_wind_speed"),
                      r2(F.col("_min")).alias("min_wind_speed"), cls.alias("wind_classification"),
                      "readings")


def extreme_rule():
    """The first matching extreme rule of a reading, NULL when none matches."""
    t, w, p = F.col("temperature_f"), F.col("wind_speed_mph"), F.col("precipitation_inch")
    return (F.when(t > 100, "Extreme Heat").when(t < 0, "Extreme Cold")
             .when(w > 40, "High Winds").when(p > 1, "Heavy Rain"))


def extreme_events(obs: DataFrame, as_of, days: float = 30) -> DataFrame:
    """Readings with extreme heat, cold, wind or rain, labelled by the first matching rule."""
    return (lookback(obs, as_of, days=days)
            .withColumn("event_type", extreme_rule())
            .filter(F.col("event_type").isNotNull())
            .select(*LOC, "recorded_at", "temperature_f", "humidity", "wind_speed_mph",
                    "precipitation_inch", "summary", "event_type"))


def condition_streaks(obs: DataFrame, as_of, days: float = 30,
                      chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """Longest run of consecutive readings with the same condition, per location and condition.

    Gaps and islands on positions: ``p`` is a reading's position among its
    location's readings and ``q`` its position among the location's readings
    of the same condition; ``p - q`` is constant exactly along a run.  Both
    positions come from chunked row numbers plus per-chunk count offsets, so
    no task holds a whole location.  The earliest run wins ties.
    """
    picked = lookback(obs, as_of, days=days)
    rows = picked.withColumn("_piece", time_chunk(chunk))
    order = reading_order()
    # One chunk column for both positions, so the second window reuses the first one's
    # partitioning (location and chunk) instead of shuffling again.
    with_p = with_position(rows, LOC, order, "_piece", "_p")
    with_q = with_position(with_p, [*LOC, "summary"], order, "_piece", "_q")
    runs = (with_q.groupBy(*LOC, "summary", (F.col("_p") - F.col("_q")).alias("_island"))
                  .agg(F.count(F.lit(1)).alias("_len"), F.min("_p").alias("_first"),
                       F.min("recorded_at").alias("_start_at"),
                       F.max("recorded_at").alias("_end_at")))
    best = (runs.groupBy(*LOC, "summary")
                .agg(F.max_by(F.struct("_len", "_start_at", "_end_at"),
                              F.struct(F.col("_len"), -F.col("_first"))).alias("_b")))
    return best.select(*LOC, "summary", F.col("_b._len").alias("longest_readings"),
                       F.col("_b._start_at").alias("start_at"), F.col("_b._end_at").alias("end_at"))


def dry_spells(obs: DataFrame, as_of, days: float = 30) -> DataFrame:
    """Longest run of consecutive dry calendar days per location (a day without readings ends it)."""
    daily = (lookback(obs, as_of, days=days)
             .groupBy(*LOC, F.to_date("recorded_at").alias("day"))
             .agg(F.count_if(F.col("precipitation_inch") > 0).alias("_wet")))
    dry = daily.filter(F.col("_wet") == 0)
    w = Window.partitionBy(*LOC).orderBy("day")
    islands = dry.withColumn("_island", F.date_sub("day", F.row_number().over(w)))
    spells = (islands.groupBy(*LOC, "_island")
                     .agg(F.count(F.lit(1)).alias("_len"), F.min("day").alias("_s"),
                          F.max("day").alias("_e")))
    best = (spells.groupBy(*LOC)
                  .agg(F.max_by(F.struct("_len", "_s", "_e"),
                                F.struct(F.col("_len"), F.datediff(F.lit("9999-12-31"), "_s")))
                       .alias("_b")))
    return best.select(*LOC, F.col("_b._len").alias("longest_days"),
                       F.col("_b._s").alias("start_day"), F.col("_b._e").alias("end_day"))


def condition_steady_state(obs: DataFrame, as_of, days: float = 30,
                           chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """Long-run share of each condition per location from its transition chain.

    Transition counts are aggregated in Spark (one row per location and
    condition pair); only that bounded matrix per location, at most the
    condition vocabulary squared, is solved for its stationary distribution
    with numpy inside ``applyInPandas``.  From a condition seen only in
    the last reading, the chain goes on as the location's readings do on the whole.
    """
    picked = lookback(obs, as_of, days=days)
    rows = with_neighbors(picked, LOC, reading_order(), time_chunk(chunk),
                          ["summary"], prev=False, sort_key=reading_sort_key())
    counts = (rows.filter(F.col("next_row").isNotNull())
                  .groupBy(*LOC, F.col("summary").alias("from_summary"),
                           F.col("next_row.summary").alias("to_summary"))
                  .agg(F.count(F.lit(1)).alias("transitions")))
    schema = ("city string, state string, summary string, stationary_share double, "
              "observed_transitions long")
    return counts.groupBy(*LOC).applyInPandas(stationary_distribution, schema)
