"""Hourly temperature statistics that a message stream keeps current by increments.

A reading can be corrected at any time and then move to another hour.  Means could take an old value back, but
extremes could not.  So the stream counts readings for each location, hour and temperature; a correction adds 1 to
one count and takes 1 from another, and all statistics follow from the counts that are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cirrus.operators import ingest
from cirrus.operators.common import LOC
from cirrus.streaming.counts import Counts
from cirrus.streaming.moves import Moves

VALUES = "hour bigint, temperature string"
COUNT_DDL = f"city string, state string, {VALUES}"


def counted_readings(messages: DataFrame) -> DataFrame:
    """The accepted readings of some messages, with the hour (in seconds) and temperature that count."""
    accepted = ingest.accepted_events(ingest.route_messages(messages, distinct=False), "observation")
    return accepted.select(F.col("event_id").alias("event"), *LOC, *ingest.ARRIVAL,
                           F.unix_seconds(F.date_trunc("hour", "recorded_at")).alias("hour"),
                           F.col("temperature_f").cast("string").alias("temperature"))


def start_hourly_counts(messages: DataFrame, out_dir: str, *, available_now: bool = False, total_every: int = 48) -> StreamingQuery:
    """Keep the counts under ``out_dir`` current; a restart goes on where the last run ended."""
    moves, counts = Moves(f"{out_dir}/events", VALUES, total_every), Counts(out_dir, COUNT_DDL, total_every=total_every)
    writer = (messages.writeStream.foreachBatch(lambda batch, i: counts.add(moves.add(counted_readings(batch), i), i))
              .option("checkpointLocation", f"{out_dir}/_checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def hourly_trends(spark: SparkSession, out_dir: str) -> DataFrame:
    """Readings and temperature statistics per location and hour, from the counts alone."""
    left = Counts(out_dir, COUNT_DDL).left(spark).withColumn("temperature", F.col("temperature").cast("decimal(5,2)"))
    known = F.when(F.col("temperature").isNotNull(), F.col("change"))
    total = F.sum((F.col("temperature") * F.col("change").cast("decimal(12,0)")).cast("decimal(18,2)")).cast("decimal(22,2)")
    return (left.groupBy(*LOC, F.timestamp_seconds("hour").alias("hour"))
            .agg(F.sum("change").alias("readings"), F.try_divide(total, F.sum(known).cast("decimal(13,0)")).cast("double").alias("avg_temp"),
                 F.max("temperature").alias("max_temp"), F.min("temperature").alias("min_temp")))
