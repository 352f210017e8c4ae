"""Where each event of a message stream counts, so that a corrected event can be taken back from its old place.

The earliest message of an event gives its place, the latest one its values, however late either arrives.

* ``<folder>/changes/batch=<id>``: the events of a batch; a repeated batch overwrites its own.
* ``<folder>/totals/v=<id>``: all events up to that batch, so that a reader needs few batches beside them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cirrus.operators.common import LOC
from cirrus.operators.ingest import ARRIVAL
from cirrus.streaming import ingest_stream as S

SEQUENCE = "struct<timestamp:timestamp,partition:int,offset:bigint>"


@dataclass(frozen=True)
class Moves:
    """Events under ``folder`` with the value columns and types of ``values``."""

    folder: str
    values: str
    total_every: int = 48

    def _read(self, spark: SparkSession, path: str, more: str = "") -> DataFrame:
        return S.read_written(spark, f"{self.folder}/{path}", "event string, place struct<city:string,state:string>, "
                              f"value struct<{self.values}>, first_seq {SEQUENCE}, last_seq {SEQUENCE}{more}")

    def _resolved(self, events: DataFrame) -> DataFrame:
        return events.groupBy("event").agg(
            F.min_by("place", "first_seq").alias("place"), F.max_by("value", "last_seq").alias("value"),
            F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"))

    def _before(self, spark: SparkSession, batch: int) -> DataFrame:
        """What the batches before ``batch`` brought, in one or more rows for each event."""
        changes = self._read(spark, "changes", ", batch bigint").filter(F.col("batch") < batch)
        totals = [v for v in S.completed_versions(spark, f"{self.folder}/totals") if v < batch]
        if totals:
            return (changes.filter(F.col("batch") > totals[-1]).drop("batch")
                    .unionByName(self._read(spark, f"totals/v={totals[-1]}")))
        return changes.drop("batch")

    def add(self, events: DataFrame, batch: int) -> DataFrame:
        """Save the events of a batch and return how they change the counts by place and values.

        ``events`` has the columns ``event``, those of the place and of ``values``, and the arrival.  In the
        result, ``change`` is 1 for what counts now and -1 for what is taken back.
        """
        spark = events.sparkSession
        names = StructType.fromDDL(self.values).fieldNames()
        arrival = F.struct(*ARRIVAL)
        rows = events.select("event", F.struct(*LOC).alias("place"), F.struct(*names).alias("value"),
                             arrival.alias("first_seq"), arrival.alias("last_seq"))
        self._resolved(rows).write.mode("overwrite").parquet(f"{self.folder}/changes/batch={batch}")
        if (batch + 1) % self.total_every == 0 and batch not in S.completed_versions(spark, f"{self.folder}/totals"):
            self._resolved(self._before(spark, batch + 1)).write.mode("overwrite").parquet(f"{self.folder}/totals/v={batch}")
        new = self._read(spark, f"changes/batch={batch}")
        known = self._resolved(self._before(spark, batch).join(new.select("event"), "event", "left_semi"))
        both = new.join(known.select("event", F.struct("*").alias("old")), "event", "left")
        place = F.when(F.col("old.first_seq") <= F.col("first_seq"), F.col("old.place")).otherwise(F.col("place"))
        value = F.when(F.col("old.last_seq") >= F.col("last_seq"), F.col("old.value")).otherwise(F.col("value"))
        before = F.when(F.col("old").isNotNull(), F.struct("old.place", "old.value"))
        moved = both.select(before.alias("before"), F.struct(place.alias("place"), value.alias("value")).alias("now"))
        return (moved.filter(~F.col("before").eqNullSafe(F.col("now")))
                .select(F.explode(F.array(F.struct(F.col("now").alias("at"), F.lit(1).cast("bigint").alias("change")),
                                          F.struct(F.col("before").alias("at"), F.lit(-1).cast("bigint").alias("change")))).alias("c"))
                .filter("c.at is not null").select("c.at.place.*", "c.at.value.*", "c.change"))
