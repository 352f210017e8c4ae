"""Forecast accuracy: pairing next-hour forecasts with the observations of their hour.

A forecast pairs with every observation of the same location whose reading
time falls in the forecast hour, so pairs multiply within a location-hour.
The aggregate analyses therefore never materialise pairs: each side is first
collapsed to its distinct (location, hour, value, label) rows with a count,
the collapsed sides are joined, and every statistic is weighted by the
product of the counts.  This is exact, shuffles a fraction of the rows, and
bounds a hot location-hour by its number of distinct values.  The
observation side is also bounded below by the earliest selected forecast
hour (a scalar subquery evaluated at run time), since no earlier reading can
match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cirrus.functions.numeric import exact_mean, r2
from cirrus.operators.common import LOC, lookback

HOUR = "_hour"


def _selected_forecasts(fc: DataFrame, as_of, days: float | None) -> DataFrame:
    """Forecasts fetched within the lookback (all of them when ``days`` is None)."""
    picked = fc if days is None else lookback(fc, as_of, days=days)
    return picked.withColumn(HOUR, F.date_trunc("hour", "forecast_hour"))


def _candidate_observations(obs: DataFrame, fc_sel: DataFrame) -> DataFrame:
    earliest = fc_sel.select(F.min(HOUR)).scalar()
    return (obs.filter(F.col("recorded_at") >= earliest)
               .withColumn(HOUR, F.date_trunc("hour", "recorded_at")))


def match_forecasts(fc: DataFrame, obs: DataFrame, as_of, days: float = 7) -> DataFrame:
    """Every (forecast, observation) pair of a location and forecast hour, one row per pair.

    Forecasts without an observation keep one row with NULL actuals.
    """
    f = _selected_forecasts(fc, as_of, days)
    o = _candidate_observations(obs, f).select(
        *LOC, HOUR, F.col("temperature_f").alias("actual_temp"),
        F.col("summary").alias("actual_summary"))
    pairs = f.join(o, [*LOC, HOUR], "left")
    correct = F.coalesce(F.col("forecast_summary") == F.col("actual_summary"), F.lit(False))
    return pairs.select(
        *LOC, "forecast_hour", F.col("temperature_f").alias("forecast_temp"), "actual_temp",
        F.abs(F.col("temperature_f") - F.col("actual_temp")).alias("temp_error"),
        "forecast_summary", "actual_summary",
        F.when(correct, "Correct").otherwise("Incorrect").alias("condition_accuracy"))


def weighted_pairs(fc: DataFrame, obs: DataFrame, as_of, days: float = 7,
                   require_actual_temp: bool = True) -> DataFrame:
    """Matched pairs collapsed to distinct values with a ``weight`` (number of pairs).

    Columns: city, state, _hour, forecast_temp, forecast_summary, actual_temp,
    actual_summary, weight, temp_error, correct.
    """
    f_sel = _selected_forecasts(fc, as_of, days)
    f = (f_sel.groupBy(*LOC, HOUR, F.col("temperature_f").alias("forecast_temp"),
                       "forecast_summary")
              .agg(F.count(F.lit(1)).alias("_fw")))
    o = _candidate_observations(obs, f_sel)
    if require_actual_temp:
        o = o.filter(F.col("temperature_f").isNotNull())
    o = (o.groupBy(*LOC, HOUR, F.col("temperature_f").alias("actual_temp"),
                   F.col("summary").alias("actual_summary"))
          .agg(F.count(F.lit(1)).alias("_ow")))
    return (f.join(o, [*LOC, HOUR], "inner")
             .withColumn("weight", F.col("_fw") * F.col("_ow"))
             .withColumn("temp_error", F.abs(F.col("forecast_temp") - F.col("actual_temp")))
             .withColumn("correct", F.col("forecast_summary") == F.col("actual_summary"))
             .drop("_fw", "_ow"))


def _wsum(value) -> F.Column:
    """Weighted sum of a 2-decimal value, exact."""
    return F.sum(value * F.col("weight").cast("decimal(18,0)"))


def _wmean(value) -> F.Column:
    return F.try_divide(_wsum(value).cast("decimal(24,2)"),
                        F.sum("weight").cast("decimal(18,0)"))


def _hits_pct() -> F.Column:
    return F.try_divide(F.sum(F.when(F.col("correct"), F.col("weight")).otherwise(0))
                        .cast("decimal(20,0)") * F.lit(100).cast("decimal(3,0)"),
                        F.sum("weight").cast("decimal(18,0)"))


def _accuracy_stats(pairs: DataFrame, keys: list) -> DataFrame:
    return pairs.groupBy(*keys).agg(
        F.sum("weight").alias("_n"),
        _wmean(F.col("temp_error")).alias("_mean_err"),
        F.max("temp_error").alias("_max_err"),
        _hits_pct().alias("_hits"))


def forecast_accuracy(fc: DataFrame, obs: DataFrame, as_of, days: float = 7,
                      min_pairs: int = 1) -> DataFrame:
    """Per-location pair count, mean and max absolute error and condition hit rate (r2)."""
    return accuracy_of_pairs(weighted_pairs(fc, obs, as_of, days), min_pairs)


def accuracy_of_pairs(pairs: DataFrame, min_pairs: int = 1) -> DataFrame:
    """``forecast_accuracy`` of pairs that are counted by ``temp_error`` and ``correct`` in ``weight``."""
    stats = _accuracy_stats(pairs, LOC)
    return (stats.filter(F.col("_n") >= min_pairs)
                 .select(*LOC, F.col("_n").alias("total_forecasts"),
                         r2(F.col("_mean_err")).alias("avg_temp_error_f"),
                         r2(F.col("_max_err")).alias("max_temp_error_f"),
                         r2(F.col("_hits")).alias("condition_accuracy_pct")))


def forecast_accuracy_by_hour(fc: DataFrame, obs: DataFrame, as_of,
                              days: float = 14) -> DataFrame:
    """Error by local hour of the forecast across all locations: count, mean and sample deviation."""
    pairs = weighted_pairs(fc, obs, as_of, days).withColumn("hour_of_day", F.hour(HOUR))
    w = F.col("weight").cast("decimal(18,0)")
    e = F.col("temp_error")
    agg = pairs.groupBy("hour_of_day").agg(
        F.sum("weight").alias("forecast_count"),
        F.sum(e * w).cast("decimal(24,2)").alias("_s1"),
        F.sum(e * e * w).cast("decimal(26,4)").alias("_s2"))
    n = F.col("forecast_count").cast("decimal(18,0)")
    numer = (n * F.col("_s2") - F.col("_s1") * F.col("_s1")).cast("double")
    var = F.when(F.col("forecast_count") >= 2,
                 F.greatest(numer, F.lit(0.0))
                 / (F.col("forecast_count").cast("double") * (F.col("forecast_count") - 1)))
    return agg.select("hour_of_day", "forecast_count",
                      r2(F.try_divide(F.col("_s1"), n)).alias("avg_error_f"),
                      r2(F.sqrt(var)).alias("error_stddev"))


def forecast_best_worst(fc: DataFrame, obs: DataFrame, as_of, days: float = 7, k: int = 10,
                        min_pairs: int = 5) -> DataFrame:
    """The k locations with the lowest and the k with the highest mean error."""
    stats = (_accuracy_stats(weighted_pairs(fc, obs, as_of, days), LOC)
             .filter(F.col("_n") >= min_pairs))
    best = stats.orderBy(F.col("_mean_err").asc(), "city", "state").limit(k) \
        .withColumn("performance", F.lit("🎯 Best"))
    worst = stats.orderBy(F.col("_mean_err").desc(), "city", "state").limit(k) \
        .withColumn("performance", F.lit("❌ Worst"))
    return best.unionByName(worst).select(
        *LOC, r2(F.col("_mean_err")).alias("avg_error_f"),
        F.col("_n").alias("forecast_count"), "performance")


def forecast_bias_by_location(fc: DataFrame, obs: DataFrame, as_of,
                              days: float = 7) -> DataFrame:
    """Signed mean error (forecast minus actual) and mean absolute error per location."""
    pairs = weighted_pairs(fc, obs, as_of, days)
    return pairs.groupBy(*LOC).agg(
        F.sum("weight").alias("pairs"),
        _wmean(F.col("forecast_temp") - F.col("actual_temp")).cast("double").alias("bias"),
        _wmean(F.col("temp_error")).cast("double").alias("mean_abs_error"))


def condition_confusion_matrix(fc: DataFrame, obs: DataFrame, as_of,
                               days: float = 7) -> DataFrame:
    """Forecast condition against observed condition over all matched pairs."""
    pairs = weighted_pairs(fc, obs, as_of, days, require_actual_temp=False)
    counts = pairs.groupBy("forecast_summary", "actual_summary").agg(
        F.sum("weight").alias("pairs"))
    total = F.sum("pairs").over(Window.partitionBy("forecast_summary"))
    return counts.withColumn("share", F.col("pairs") / total)


def forecast_error_by_condition(fc: DataFrame, obs: DataFrame, as_of,
                                days: float = 7) -> DataFrame:
    """Error and hit rate per forecast condition."""
    stats = _accuracy_stats(weighted_pairs(fc, obs, as_of, days), ["forecast_summary"])
    return stats.select("forecast_summary", F.col("_n").alias("pairs"),
                        F.col("_mean_err").cast("double").alias("avg_error"),
                        F.col("_max_err").alias("max_error"),
                        F.col("_hits").cast("double").alias("accuracy_pct"))


def daily_forecast_accuracy(fc: DataFrame, obs: DataFrame, as_of,
                            days: float = 30) -> DataFrame:
    """Daily error and hit rate per location, by the day of the forecast hour."""
    pairs = weighted_pairs(fc, obs, as_of, days).withColumn("day", F.date_trunc("day", HOUR))
    stats = _accuracy_stats(pairs, [*LOC, "day"])
    return stats.select(*LOC, "day", F.col("_n").alias("pairs"),
                        F.col("_mean_err").cast("double").alias("avg_error"),
                        F.col("_hits").cast("double").alias("accuracy_pct"))


def forecast_coverage(fc: DataFrame, obs: DataFrame, as_of, days: float = 7) -> DataFrame:
    """Share of each location's recent forecasts with an observation in their hour."""
    f = _selected_forecasts(fc, as_of, days).select(*LOC, HOUR)
    observed = (_candidate_observations(obs, _selected_forecasts(fc, as_of, days))
                .select(*LOC, HOUR).distinct().withColumn("_seen", F.lit(1)))
    flagged = f.join(observed, [*LOC, HOUR], "left")
    return (flagged.groupBy(*LOC)
                   .agg(F.count(F.lit(1)).alias("forecasts"),
                        F.count("_seen").alias("matched"))
                   .withColumn("coverage", F.col("matched") / F.col("forecasts")))


def forecast_bias_correction(fc: DataFrame, obs: DataFrame, as_of, days: float = 7,
                             min_pairs: int = 3) -> DataFrame:
    """Least-squares line ``actual = intercept + slope * forecast`` per location.

    Sums of x, y, x², xy, y² are exact weighted decimals; the centred moments
    are formed exactly before a single conversion to double.
    """
    p = weighted_pairs(fc, obs, as_of, days)
    w = F.col("weight").cast("decimal(18,0)")
    x, y = F.col("forecast_temp"), F.col("actual_temp")
    agg = p.groupBy(*LOC).agg(
        F.sum("weight").alias("pairs"),
        F.count_distinct("forecast_temp").alias("_xs"),
        F.sum(x * w).cast("decimal(24,2)").alias("_sx"),
        F.sum(y * w).cast("decimal(24,2)").alias("_sy"),
        F.sum(x * x * w).cast("decimal(26,4)").alias("_sxx"),
        F.sum(x * y * w).cast("decimal(26,4)").alias("_sxy"),
        F.sum(y * y * w).cast("decimal(26,4)").alias("_syy"))
    n = F.col("pairs").cast("decimal(18,0)")
    cxx = (n * F.col("_sxx") - F.col("_sx") * F.col("_sx")).cast("double")
    cxy = (n * F.col("_sxy") - F.col("_sx") * F.col("_sy")).cast("double")
    cyy = (n * F.col("_syy") - F.col("_sy") * F.col("_sy")).cast("double")
    nd = F.col("pairs").cast("double")
    slope = cxy / cxx
    intercept = (F.col("_sy").cast("double") - slope * F.col("_sx").cast("double")) / nd
    ssr = F.greatest((cyy - cxy * cxy / cxx) / nd, F.lit(0.0))
    return (agg.filter((F.col("pairs") >= min_pairs) & (F.col("_xs") >= 2))
               .select(*LOC, "pairs", intercept.alias("intercept"), slope.alias("slope"),
                       F.sqrt(ssr / nd).alias("rmse")))


def forecast_skill(fc: DataFrame, obs: DataFrame, as_of, days: float = 7) -> DataFrame:
    """Forecast error against a persistence forecast ("the next hour stays as now"), per location.

    A forecast shares its event id with the observation of the same poll,
    read at the forecast's current time; that observation's temperature (the
    mean when the stored copy holds several such rows) is the persistence
    forecast.  Both are scored against
    every observation of the forecast hour with a temperature, as the
    accuracy analyses do.  ``skill`` is ``1 - forecast_mae / persistence_mae``
    (positive when the forecast beats persistence; NULL when persistence is
    exact).  Sides are collapsed to distinct values with counts before the
    hour join, and the observation scan for the persistence values is bounded
    below by the earliest selected current time.
    """
    f_sel = _selected_forecasts(fc, as_of, days)
    earliest_now = f_sel.select(F.min("current_time")).scalar()
    current = (obs.filter(F.col("recorded_at") >= earliest_now)
                  .groupBy("event_id", F.col("recorded_at").alias("current_time"))
                  .agg(exact_mean("temperature_f").cast("decimal(10,4)").alias("_persist")))
    f = (f_sel.join(current, ["event_id", "current_time"], "inner")
              .filter(F.col("_persist").isNotNull())
              .groupBy(*LOC, HOUR, F.col("temperature_f").alias("forecast_temp"), "_persist")
              .agg(F.count(F.lit(1)).alias("_fw")))
    o = (_candidate_observations(obs, f_sel).filter(F.col("temperature_f").isNotNull())
         .groupBy(*LOC, HOUR, F.col("temperature_f").alias("actual_temp"))
         .agg(F.count(F.lit(1)).alias("_ow")))
    pairs = f.join(o, [*LOC, HOUR], "inner").withColumn("weight", F.col("_fw") * F.col("_ow"))
    w = F.col("weight").cast("decimal(18,0)")
    n = F.sum("weight").cast("decimal(18,0)")
    fc_err = F.abs(F.col("forecast_temp") - F.col("actual_temp"))
    ps_err = F.abs(F.col("_persist") - F.col("actual_temp"))
    agg = pairs.groupBy(*LOC).agg(
        F.sum("weight").alias("pairs"),
        F.try_divide(F.sum(fc_err * w).cast("decimal(24,2)"), n).alias("_fmae"),
        F.try_divide(F.sum(ps_err * w).cast("decimal(26,4)"), n).alias("_pmae"))
    return agg.select(*LOC, "pairs", F.col("_fmae").cast("double").alias("forecast_mae"),
                      F.col("_pmae").cast("double").alias("persistence_mae"),
                      (F.lit(1.0) - F.try_divide(F.col("_fmae").cast("double"),
                                                 F.col("_pmae").cast("double"))).alias("skill"))
