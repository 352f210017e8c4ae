"""Result sinks: JSON records, CSV with a header, and the run output folder.

Writes are distributed (one file per task) unless a single file is part of
the format's promise; an empty result is written as an empty dataset, never
as a literal ``null``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: the cluster's checkpoint folder; a local session may use its warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the output root."""
    return f"{output_root(spark)}/cirrus-runs/{job}/{uuid.uuid4().hex}"


def write_json(df: DataFrame, path: str) -> str:
    """Write rows as JSON records (one object per line); times keep microseconds."""
    (df.write.mode("errorifexists")
       .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
       .option("ignoreNullFields", "false")
       .json(path))
    return path


def read_json(spark: SparkSession, path: str, schema) -> DataFrame:
    return (spark.read.schema(schema)
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
            .json(path))


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def csv_text(df: DataFrame, decimals: dict[str, int] | None = None) -> DataFrame:
    """Render every column as CSV-ready text: numbers with fixed decimals, others as strings."""
    decimals = decimals or {}
    cols = []
    for name, kind in df.dtypes:
        c = F.col(name)
        if name in decimals:
            c = F.format_number(F.round(c.cast("decimal(38,10)"), decimals[name]), decimals[name])
            c = F.regexp_replace(c, ",", "")
        elif kind == "timestamp":
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        cols.append(c.cast("string").alias(name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Write CSV with a header of the column names (quoted when a value needs it)."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode("errorifexists").option("header", "true").option("quoteAll", "false")
        .option("escape", '"').option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    return path


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a written CSV back as text columns."""
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    return (spark.read.schema(schema).option("header", "true").option("escape", '"')
            .csv(path))


def export_csv(df: DataFrame, path: str) -> bool:
    """Write a non-empty result as one CSV with a header of its column names.

    An empty result writes nothing; returns whether a file was written.
    """
    if df.isEmpty():
        return False
    write_csv(df, path)
    return True


def write_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Publish ``topic, key, value`` rows to Kafka (needs the Kafka connector on the classpath)."""
    (messages.select("topic", "key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).save())
