"""Ordered-sequence helpers that do not put a whole location in one task.

A location's readings form one ordered sequence, and a plain
``Window.partitionBy(location)`` would send all of them to one task: a
location holding a large share of the rows becomes one straggler.  These
helpers split each sequence into time chunks (by default the hour of the
reading), run the window inside ``(location, chunk)`` partitions, and stitch
chunk boundaries through a small per-chunk summary table whose window runs
over chunks, not rows.  The order columns must be sorted by the chunk first,
which holds when the chunk is a truncation of the leading order column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def with_neighbors(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   chunk: Column, fields: Sequence[str], *, prev: bool = True,
                   nxt: bool = True, sort_key: Sequence[Column] | None = None) -> DataFrame:
    """Add ``prev_row`` / ``next_row`` structs of ``fields`` from the adjacent rows.

    ``order`` is the window order (sort expressions); ``sort_key`` gives the
    same order as plain columns, compared as a struct with nulls first, and
    defaults to ``order`` when it holds only ascending plain columns.  A row
    without a predecessor (successor) gets a NULL struct.

    Only the window shuffles the full rows.  The first and last row of each
    chunk come from a separate partial aggregation of the input (one row per
    chunk and task leaves each map task), whose per-chunk result is stitched
    with a window over chunks and joined back.
    """
    sort_key = _cols(order) if sort_key is None else list(sort_key)
    payload = F.struct(*[F.col(f) for f in fields])
    d = df.withColumn(CHUNK, chunk).withColumn("_payload", payload)
    inner = Window.partitionBy(*keys, CHUNK).orderBy(*_cols(order))
    if prev:
        d = d.withColumn("_prev_in", F.lag("_payload").over(inner))
    if nxt:
        d = d.withColumn("_next_in", F.lead("_payload").over(inner))

    edges = (df.withColumn(CHUNK, chunk)
               .groupBy(*keys, CHUNK)
               .agg(F.min_by(payload, F.struct(*sort_key)).alias("_first"),
                    F.max_by(payload, F.struct(*sort_key)).alias("_last")))
    across = Window.partitionBy(*keys).orderBy(CHUNK)
    stitch = edges.select(*keys, CHUNK,
                          F.lag("_last").over(across).alias("_prev_chunk"),
                          F.lead("_first").over(across).alias("_next_chunk"))
    out = d.join(stitch, [*keys, CHUNK], "left")
    if prev:
        out = out.withColumn("prev_row", F.coalesce("_prev_in", "_prev_chunk"))
    if nxt:
        out = out.withColumn("next_row", F.coalesce("_next_in", "_next_chunk"))
    return out.drop("_payload", "_prev_in", "_next_in", "_prev_chunk", "_next_chunk", CHUNK)


def with_position(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  chunk: Column | str, out: str) -> DataFrame:
    """Add ``out``: the 1-based position of each row along ``order`` within ``keys``.

    The position is the row number inside the row's chunk plus the number of
    rows of the same keys in earlier chunks.  Those counts are a partially
    aggregated count per chunk (no ordering needed), accumulated by a window
    over the small per-chunk table; only the row-number window moves full rows.
    ``chunk`` may name an existing column, which is kept, so that successive
    calls over the same chunks share one partitioning.
    """
    name = chunk if isinstance(chunk, str) else CHUNK
    base = df if isinstance(chunk, str) else df.withColumn(CHUNK, chunk)
    inner = Window.partitionBy(*keys, name).orderBy(*_cols(order))
    d = base.withColumn("_rn", F.row_number().over(inner))
    counts = base.groupBy(*keys, name).agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*keys).orderBy(name)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*keys, name,
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out_df = (d.join(offsets, [*keys, name], "left")
               .withColumn(out, F.col("_rn") + F.col("_offset"))
               .drop("_rn", "_offset"))
    return out_df if isinstance(chunk, str) else out_df.drop(CHUNK)
