"""Learned models over the stored observations, trained and scored with Spark ML.

All three fit distributed estimators (no driver-side training data) and
report held-out quality as a small DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.functions.sequences import with_neighbors
from cirrus.functions.timeutil import at_or_after, months_before, since, to_datetime
from cirrus.operators.common import DEFAULT_CHUNK, LOC, lookback, time_chunk

MEASURE_FEATURES = ["temperature_f", "humidity", "pressure_hpa", "wind_speed_mph",
                    "precipitation_inch"]


def condition_classifier(obs: DataFrame, as_of, days: float = 30, test_days: float = 7,
                         trees: int = 40, seed: int = 7) -> DataFrame:
    """Random-forest classifier of the condition label from the five measurements.

    Trained on the readings of the lookback before its last ``test_days``
    days and scored on those last days (a temporal hold-out, as a forecast
    would be used).  Rows with a missing measurement are not used.  Returns
    per-label held-out support, precision and recall, plus an
    ``__overall__`` row with the held-out accuracy.
    """
    rows = lookback(obs, as_of, days=days).dropna(subset=MEASURE_FEATURES)
    rows = rows.select("event_id", "summary",
                       *[F.col(c).cast("double").alias(c) for c in MEASURE_FEATURES],
                       at_or_after("recorded_at", since(as_of, days=test_days)).alias("_test"))
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="summary", outputCol="label", handleInvalid="keep"),
        VectorAssembler(inputCols=MEASURE_FEATURES, outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=8, seed=seed),
    ])
    model = pipe.fit(rows.filter(~F.col("_test")))
    scored = model.transform(rows.filter("_test"))
    hit = (F.col("prediction") == F.col("label")).cast("int")
    per_label = (scored.groupBy(F.col("label"))
                 .agg(F.count(F.lit(1)).alias("support"), F.sum(hit).alias("_tp")))
    predicted = scored.groupBy(F.col("prediction").alias("label")).agg(
        F.count(F.lit(1)).alias("_predicted"))
    labels = model.stages[0].labelsArray[0]
    names = F.try_element_at(F.array(*[F.lit(x) for x in labels]),
                         (F.col("label") + 1).cast("int"))
    stats = (per_label.join(predicted, "label", "left")
             .select(F.coalesce(names, F.lit("(unseen)")).alias("summary"), "support",
                     F.try_divide(F.col("_tp"), F.col("_predicted")).alias("precision"),
                     F.try_divide(F.col("_tp"), F.col("support")).alias("recall")))
    overall = scored.agg(F.lit("__overall__").alias("summary"),
                         F.count(F.lit(1)).alias("support"),
                         F.avg(hit.cast("double")).alias("precision"),
                         F.avg(hit.cast("double")).alias("recall"))
    return stats.unionByName(overall)


def climate_clusters(obs: DataFrame, as_of, months: int = 6, k: int = 4,
                     seed: int = 11) -> DataFrame:
    """K-means clusters of locations by monthly temperature, humidity and precipitation.

    Each location becomes one vector of monthly mean temperature, mean
    humidity and total precipitation (standardised); months without
    readings take the location's overall value.
    """
    start = months_before(as_of, months)
    month_starts = []
    m = dt.datetime(start.year, start.month, 1)
    end = to_datetime(as_of)
    while m < end:
        month_starts.append(m.strftime("%Y-%m"))
        m = dt.datetime(m.year + (m.month == 12), m.month % 12 + 1, 1)
    rows = obs.filter(at_or_after("recorded_at", start)).withColumn(
        "_month", F.date_format("recorded_at", "yyyy-MM"))
    overall = rows.groupBy(*LOC).agg(F.avg("temperature_f").alias("_t"),
                                     F.avg("humidity").alias("_h"),
                                     F.sum("precipitation_inch").alias("_p"),
                                     F.count(F.lit(1)).alias("readings"))
    monthly = (rows.groupBy(*LOC).pivot("_month", month_starts)
               .agg(F.avg("temperature_f").alias("t"), F.avg("humidity").alias("h"),
                    F.sum("precipitation_inch").cast("double").alias("p")))
    wide = monthly.join(overall, LOC, "inner")
    feats = []
    for mo in month_starts:
        for part, fallback in (("t", "_t"), ("h", "_h"), ("p", None)):
            name = f"{mo}_{part}"
            fill = F.col(fallback) if fallback else F.lit(0.0)
            wide = wide.withColumn(name, F.coalesce(F.col(name).cast("double"), fill.cast("double"),
                                                    F.lit(0.0)))
            feats.append(name)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=feats, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipe.fit(wide)
    return model.transform(wide).select(
        *LOC, "cluster", "readings", F.col("_t").cast("double").alias("mean_temp"),
        F.col("_h").cast("double").alias("mean_humidity"),
        F.col("_p").alias("total_precip"))


def next_reading_temperature_model(obs: DataFrame, as_of, days: float = 30,
                                   test_days: float = 7, chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """Linear model of a location's next temperature from its two latest readings.

    Readings of one location and time count as one, their mean, so a repeated row can't give the
    answer away.  Features: the two earlier temperatures, the previous humidity (its mean where
    unknown), hours since the previous reading and the hour of day.  Readings of the last
    ``test_days`` are held out; the result compares the model's held-out RMSE and MAE with the
    persistence forecast (next = previous).
    """
    times = (lookback(obs, as_of, days=days).groupBy(*LOC, "recorded_at")
             .agg(F.avg("temperature_f").cast("double").alias("temp"), F.avg("humidity").alias("humidity"))
             .filter("temp is not null"))
    order = [F.col("recorded_at")]
    once = (with_neighbors(times, LOC, order, time_chunk(chunk), ["temp", "humidity", "recorded_at"], nxt=False)
            .withColumnRenamed("prev_row", "last"))
    rows = with_neighbors(once, LOC, order, time_chunk(chunk), ["last"], nxt=False)
    gap = (F.unix_micros("recorded_at") - F.unix_micros("last.recorded_at")) / F.lit(3.6e9)
    data = (rows.filter("last is not null")
            .select(F.col("temp").alias("label"), F.col("last.temp").alias("prev_temp"),
                    F.coalesce("prev_row.last.temp", "last.temp").alias("earlier_temp"),
                    F.col("last.humidity").alias("prev_humidity"), gap.alias("gap_hours"),
                    F.hour("recorded_at").cast("double").alias("hour_of_day"),
                    at_or_after("recorded_at", since(as_of, days=test_days)).alias("_test")))
    known = Imputer(inputCols=["prev_humidity"], outputCols=["known_humidity"])
    assembler = VectorAssembler(inputCols=["prev_temp", "earlier_temp", "known_humidity", "gap_hours", "hour_of_day"],
                                outputCol="features")
    model = Pipeline(stages=[known, assembler, LinearRegression(regParam=0.01)]).fit(
        data.filter(~F.col("_test")))
    scored = model.transform(data.filter("_test"))
    err = F.col("prediction") - F.col("label")
    base = F.col("prev_temp") - F.col("label")
    return scored.agg(F.count(F.lit(1)).alias("test_readings"),
                      F.sqrt(F.avg(err * err)).alias("model_rmse"),
                      F.avg(F.abs(err)).alias("model_mae"),
                      F.sqrt(F.avg(base * base)).alias("persistence_rmse"),
                      F.avg(F.abs(base)).alias("persistence_mae"))
