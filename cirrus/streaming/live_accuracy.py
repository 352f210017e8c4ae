"""Forecast accuracy per location that a message stream keeps current by increments.

Two tables of counts are kept (see ``counts``):

* ``values``: forecasts and observations by location, hour, temperature and condition.  A corrected event adds 1
  to one count and takes 1 from another.
* ``errors``: pairs of a forecast and an observation by location, temperature error and whether the condition was right.

A batch joins only the values that it changes with the values of the same days, which gives the pairs that come in and
those that are taken back.  An observation that arrives days late therefore meets its forecasts, and no other day is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cirrus.operators import forecasts, ingest
from cirrus.operators.common import LOC
from cirrus.streaming.counts import Counts
from cirrus.streaming.moves import Moves

VALUES = "kind string, hour bigint, temperature string, summary string"
VALUE_DDL = f"city string, state string, {VALUES}"
ERROR_DDL = "city string, state string, temp_error decimal(6,2), correct boolean"
DAY = 86_400


def counted_events(messages: DataFrame) -> DataFrame:
    """The accepted forecasts and observations of some messages, with the values that count."""
    routed = ingest.route_messages(messages, distinct=False)

    def events(kind: str, key: list[str], hour: str, summary: str) -> DataFrame:
        return ingest.accepted_events(routed, kind).select(
            F.to_json(F.struct(F.lit(kind).alias("kind"), *key)).alias("event"), *LOC, *ingest.ARRIVAL,
            F.lit(kind).alias("kind"), F.unix_seconds(F.date_trunc("hour", hour)).alias("hour"),
            F.col("temperature_f").cast("string").alias("temperature"), F.col(summary).alias("summary"))

    return (events("observation", ["event_id"], "recorded_at", "summary")
            .unionByName(events("forecast", ingest.FC_KEY, "forecast_hour", "forecast_summary")))


def pair_changes(before: DataFrame, changed: DataFrame) -> DataFrame:
    """Changes of the pair counts when the counts ``before`` are changed by ``changed``."""
    def side(rows: DataFrame, kind: str) -> DataFrame:
        return rows.filter(F.col("kind") == kind).select(
            *LOC, "hour", F.col("temperature").cast("decimal(5,2)").alias(f"{kind}_temp"),
            F.col("summary").alias(f"{kind}_summary"), F.col("change").alias(f"{kind}_change"))

    at = [*LOC, "hour"]
    pairs = (side(changed, "forecast").join(side(before.unionByName(changed), "observation"), at)
             .unionByName(side(before, "forecast").join(side(changed, "observation"), at)))
    return pairs.select(*LOC, F.abs(F.col("forecast_temp") - F.col("observation_temp")).alias("temp_error"),
                        (F.col("forecast_summary") == F.col("observation_summary")).alias("correct"),
                        (F.col("forecast_change") * F.col("observation_change")).alias("change"))


class AccuracyBatch:
    """The ``foreachBatch`` function that saves the changed values of a batch, then the pairs that they change."""

    def __init__(self, out_dir: str, total_every: int):
        self.values = Counts(f"{out_dir}/values", f"{VALUE_DDL}, day bigint", "day", total_every)
        self.errors = Counts(f"{out_dir}/errors", ERROR_DDL, None, total_every)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.values.add(batch.withColumn("day", F.floor(F.col("hour") / DAY)), batch_id)
        changed = self.values.changed_by(spark, batch_id)
        # One number for each calendar day at most.
        days = [row.day for row in changed.select("day").distinct().collect()]
        before = self.values.left(spark, batch_id).filter(F.col("day").isin(days))
        self.errors.add(pair_changes(before, changed), batch_id)


def start_accuracy(messages: DataFrame, out_dir: str, *, available_now: bool = False, total_every: int = 48) -> StreamingQuery:
    """Keep the counts under ``out_dir`` current; a restart goes on where the last run ended."""
    moves, save = Moves(f"{out_dir}/events", VALUES, total_every), AccuracyBatch(out_dir, total_every)
    writer = (messages.writeStream.foreachBatch(lambda batch, i: save(moves.add(counted_events(batch), i), i))
              .option("checkpointLocation", f"{out_dir}/_checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def forecast_accuracy(spark: SparkSession, out_dir: str) -> DataFrame:
    """Pairs, temperature error and condition hit rate per location, from the counted errors alone."""
    return forecasts.accuracy_of_pairs(Counts(f"{out_dir}/errors", ERROR_DDL).left(spark).withColumnRenamed("change", "weight"))
