"""Counts by key that a stream changes batch by batch.

* ``<folder>/changes/batch=<id>``: changes of the counts; a repeated batch overwrites its own.
* ``<folder>/totals/v=<id>``: all changes up to that batch, summed, so that a reader needs few batches beside them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.streaming import ingest_stream as S


@dataclass(frozen=True)
class Counts:
    """Counts under ``folder`` with the key columns and types of ``keys``; files are split by column ``split``, if given."""

    folder: str
    keys: str
    split: str | None = None
    total_every: int = 48

    def _read(self, spark: SparkSession, path: str, more: str = "") -> DataFrame:
        return S.read_written(spark, f"{self.folder}/{path}", f"{self.keys}, change bigint{more}")

    def _summed(self, changes: DataFrame) -> DataFrame:
        keys = [c for c in changes.columns if c != "change"]
        return changes.groupBy(*keys).agg(F.sum("change").alias("change")).filter("change <> 0")

    def _write(self, changes: DataFrame, path: str) -> None:
        summed = self._summed(changes)
        if self.split:
            summed.hint("rebalance", self.split).write.mode("overwrite").partitionBy(self.split).parquet(f"{self.folder}/{path}")
        else:
            summed.write.mode("overwrite").parquet(f"{self.folder}/{path}")

    def add(self, changes: DataFrame, batch: int) -> None:
        """Save the changes of a batch, and a total after every ``total_every`` batches."""
        spark = changes.sparkSession
        self._write(changes, f"changes/batch={batch}")
        if (batch + 1) % self.total_every == 0 and batch not in S.completed_versions(spark, f"{self.folder}/totals"):
            self._write(self.left(spark, batch + 1), f"totals/v={batch}")

    def changed_by(self, spark: SparkSession, batch: int) -> DataFrame:
        return self._read(spark, f"changes/batch={batch}")

    def left(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The counts that are not 0, after all batches or after those before one."""
        changes = self._read(spark, "changes", ", batch bigint")
        totals = S.completed_versions(spark, f"{self.folder}/totals")
        if before is not None:
            changes = changes.filter(F.col("batch") < before)
            totals = [v for v in totals if v < before]
        if totals:
            changes = changes.filter(F.col("batch") > totals[-1])
            return self._summed(changes.drop("batch").unionByName(self._read(spark, f"totals/v={totals[-1]}")))
        return self._summed(changes.drop("batch"))
