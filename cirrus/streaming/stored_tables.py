"""Both stored tables, written by date and merged with the stream only where events changed them.

A stored row stays in the folder of the date under which it was first written, even if its reading
time changes later.  A merge therefore rewrites the folders that hold a changed key, and those that
take in new rows; all other files stay as they are.

Every row keeps the arrival of the events that it was made from.  So each merge needs the change
batches since the last one only, whatever order events arrive in.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.operators import ingest
from cirrus.sources.tables import SCHEMAS, read_table
from cirrus.streaming import ingest_stream as S

TABLES = {
    "current_weather": ("observation", ingest.upsert_observations, ["event_id"], ingest.OBS_FIRST, ingest.OBS_LAST),
    "forecast_comparison": ("forecast", ingest.upsert_forecasts, ingest.FC_KEY, ingest.FC_FIRST, ingest.FC_LAST),
}
FOLDER = "stored_date"
SEQUENCE = "struct<timestamp:timestamp,partition:int,offset:bigint>"


def merge_resolved(stored: DataFrame, resolved: DataFrame, key: list[str], first: list[str], last: list[str]) -> DataFrame:
    """Stored rows with resolved events merged in, and new rows for keys that ``stored`` lacks.

    Both sides carry ``first_seq`` and ``last_seq``.  A stored row takes the ``last`` columns of later
    events, and the ``first`` columns only if it came from an event itself and an earlier one turns up.
    """
    new = resolved.select(*key, F.struct(*first).alias("_first"), F.struct(*last).alias("_last"),
                          F.col("first_seq").alias("_from"), F.col("last_seq").alias("_to"))
    added = F.col("_held").isNull()
    earlier = added | F.coalesce(F.col("_from") < F.col("first_seq"), F.lit(False))
    later = F.col("_to").isNotNull() & F.coalesce(F.col("_to") > F.col("last_seq"), F.lit(True))
    taken = ({c: F.when(earlier, F.col(f"_first.{c}")).otherwise(F.col(c)) for c in first}
             | {c: F.when(later, F.col(f"_last.{c}")).otherwise(F.col(c)) for c in last}
             | {"first_seq": F.when(earlier, F.col("_from")).otherwise(F.col("first_seq")),
                "last_seq": F.when(later, F.col("_to")).otherwise(F.col("last_seq")),
                FOLDER: F.when(added, F.to_date("_last.recorded_at")).otherwise(F.col(FOLDER))})
    both = stored.withColumn("_held", F.lit(True)).join(new, key, "full")
    return both.select(*[taken.get(c, F.col(c)).alias(c) for c in stored.columns])


def _write(rows: DataFrame, path: str) -> None:
    """Write rows by folder; of a table that exists, only the folders of these rows are replaced."""
    (rows.hint("rebalance", FOLDER).sortWithinPartitions(FOLDER, "city", "state", "recorded_at")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(FOLDER).parquet(path))


def _read(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(f"{SCHEMAS[name]}, first_seq {SEQUENCE}, last_seq {SEQUENCE}, {FOLDER} date").parquet(path)


def _last_batch(spark: SparkSession, stream_dir: str, kind: str) -> int | None:
    try:
        return S.changes(spark, stream_dir, kind).select(F.max("batch")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_changes(spark: SparkSession, tables_dir: str, stream_dir: str) -> None:
    """Merge the events that the stream has accepted since the last merge into both stored tables.

    The tables lie under ``<stream_dir>/tables``; the first merge writes those of ``tables_dir`` with all events
    so far.  Later on, changed folders are written aside first and then put in place, so a merge that was cut off is
    finished by the next one.
    """
    for name, (kind, upsert, key, first, last) in TABLES.items():
        table, steps = f"{stream_dir.rstrip('/')}/tables/{name}", f"{stream_dir.rstrip('/')}/merges/{name}"

        def done(batch: int) -> int:
            spark.range(1).write.mode("overwrite").parquet(f"{steps}/done/v={batch}")
            return batch

        def put_in_place(batch: int) -> int:
            _write(_read(spark, f"{steps}/aside/v={batch}", name), table)
            return done(batch)

        def news_of(batches: Column) -> DataFrame:
            return upsert(S.changes(spark, stream_dir, kind).filter(batches), keep_seq=True)

        since = max(S.completed_versions(spark, f"{steps}/done"), default=None)
        newest = _last_batch(spark, stream_dir, kind)
        if since is None:
            # If this merge is cut off, the next one repeats it with the same batches, so it fills the same folders.
            begun = S.completed_versions(spark, f"{steps}/begun")
            until = begun[0] if begun else -1 if newest is None else newest
            spark.range(1).write.mode("overwrite").parquet(f"{steps}/begun/v={until}")
            stored = (read_table(spark, tables_dir, name).withColumn(FOLDER, F.to_date("recorded_at"))
                      .withColumns({c: F.lit(None).cast(SEQUENCE) for c in ("first_seq", "last_seq")}))
            _write(stored if until < 0 else merge_resolved(stored, news_of(F.col("batch") <= until), key, first, last), table)
            since = done(until)
        for batch in S.completed_versions(spark, f"{steps}/aside"):
            if batch > since:
                since = put_in_place(batch)
        if newest is not None and newest > since:
            news = news_of(F.col("batch") > since)
            stored = _read(spark, table, name)
            held = stored.join(news.select(*key), key, "left_semi").select(FOLDER)
            added = news.join(stored.select(*key), key, "left_anti").select(F.to_date("recorded_at").alias(FOLDER))
            # One value for each calendar day at most.
            folders = [row[0] for row in held.union(added).distinct().collect()]
            _write(merge_resolved(stored.filter(F.col(FOLDER).isin(folders)), news, key, first, last), f"{steps}/aside/v={newest}")
            put_in_place(newest)


def stored_tables(spark: SparkSession, stream_dir: str) -> DataFrame:
    """The rows of both merged tables, without load times."""
    read = [_read(spark, f"{stream_dir.rstrip('/')}/tables/{name}", name).withColumn("table_name", F.lit(name)) for name in TABLES]
    both = read[0].unionByName(read[1], allowMissingColumns=True).drop("created_at", "first_seq", "last_seq", FOLDER)
    return both.select("table_name", *[c for c in both.columns if c != "table_name"])
