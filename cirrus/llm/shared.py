"""What several operators of this subpackage share: words, batches of texts, saved results, components."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
# UTF-8 bytes from 0x80 on belong to non-ASCII characters, which all count as parts of words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))

SLICE_BYTES = 1 << 20


def words(text: bytes) -> list[bytes]:
    """Lower-cased words of a UTF-8 text: runs of letters, digits and non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


def texts_of(column: pa.Array) -> list[bytes]:
    """A string column as UTF-8 bytes; null counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a slice holds about ``SLICE_BYTES``, or one row if that is longer."""
    step = max(1, int(batch.num_rows * SLICE_BYTES / max(batch.nbytes, 1)))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def add_from_text(df: DataFrame, text_col: str, fields: list[tuple[str, str, pa.DataType]],
                  task: Callable[[], Callable[[list[bytes]], list[list]]]) -> DataFrame:
    """Add columns that Python computes from a text column, one Arrow slice at a time.

    ``fields`` lists name, SQL type and Arrow type of each new column; a column of ``df`` with
    such a name is replaced.  ``task`` runs once per Spark task and returns the function that
    turns the texts of a slice into one list of values per new column.
    """
    new = {name for name, _, _ in fields}
    kept = [c for c in df.columns if c not in new]
    at = kept.index(text_col) if text_col in kept else len(kept)
    source = df.select(*[f"`{c}`" for c in kept], *([] if text_col in kept else [F.col(text_col).alias("__text")]))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:len(kept)]]
                       + [f"`{name}` {kind}" for name, kind, _ in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = task()
        for batch in batches:
            for part in slices(batch):
                values = compute(texts_of(part.column(at)))
                yield pa.RecordBatch.from_arrays(
                    part.columns[:len(kept)] + [pa.array(v, t) for v, (_, _, t) in zip(values, fields)],
                    names=kept + [name for name, _, _ in fields])

    return source.mapInArrow(run, schema)


def shared_folder(spark: SparkSession) -> str:
    """A new folder for one intermediate table, on storage that all executors share.

    It lies under ``spark.checkpoint.dir``.  Without that setting only a local session may go
    on, with a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="cirrus-corpus-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/corpus/{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later jobs neither recompute it nor
    depend on the executors that made it."""
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """Connected components by distributed union-find: ``node, component`` for every linked node.

    ``edges`` has two columns of one ordered type, the ends of each link.  ``component`` is the
    smallest node reachable.  Each round hangs every node's larger neighbours, then its smaller
    ones, under the smallest neighbour; the links are a forest of depth one when nothing changes.
    """
    a, b = edges.columns
    links = saved(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                  .filter("node <> root").distinct())
    state = None
    while (now := checksum(links)) != state:
        state = now
        both = links.union(links.select(F.col("root"), F.col("node"))).toDF("node", "near")
        lowest = both.groupBy("node").agg(F.min("near").alias("low"))
        lowest = lowest.select("node", F.least("node", "low").alias("low"))
        large = (both.filter("near > node").join(lowest, "node")
                 .select(F.col("near").alias("node"), F.col("low").alias("root")).distinct())
        small = large.groupBy("node").agg(F.min("root").alias("low"))
        links = saved(large.join(small, "node")
                      .select(F.explode(F.array(F.struct("node", F.col("low").alias("root")),
                                                F.struct(F.col("root").alias("node"), F.col("low").alias("root"))))
                              .alias("l")).select("l.*").filter("node <> root").distinct())
    return links.select("node", F.col("root").alias("component"))


def checksum(df: DataFrame) -> tuple:
    """Number of rows and a sum of their hashes, to see whether a table has changed."""
    return tuple(df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())
