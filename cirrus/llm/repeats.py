"""Removal of long byte strings that an earlier document holds already.

Suffixes are compared where equal ones can meet.  Every window of ``least`` bytes is filed under
the smallest hash of its ``KEY`` -byte strings, so equal windows share a key wherever they stand;
neighbouring windows with one key form a piece.

1. Copies of whole texts are settled by digest.  Keys that only one text has are dropped; most are.
2. Pieces of the other keys are dealt out by key.  A piece that a task has met in a smaller
   document is settled at once, so a passage that a third of the corpus shares sends at most one
   piece from each task.
3. Each task orders the suffixes of its pieces (deep-shallow), and windows that are equal to one
   of a smaller document are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.llm.shared import slices, texts_of
from cirrus.llm.suffixes import order_suffixes

LEAST = 50
KEY = 20
CHUNK_BYTES = 4 << 20
REMEMBERED = 1_000_000


def pieces(text: bytes, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one key: first window, end of the windows, key."""
    n = len(text) - least + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    words = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    low = np.zeros(len(text) - KEY + 1, np.uint64)
    for at, factor in ((0, 0x9E3779B97F4A7C15), (8, 0xBF58476D1CE4E5B9), (KEY - 8, 0x94D049BB133111EB)):
        low += words[at:at + len(low)]
        low *= np.uint64(factor)
        low ^= low >> np.uint64(31)
    width, reach = least - KEY + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    first = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
    return first, np.append(first[1:], n), low[first]


def merged(spans: np.ndarray) -> np.ndarray:
    """Overlapping or adjacent spans (rows of start and end) as one."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    ends = np.maximum.accumulate(spans[:, 1])
    first = np.flatnonzero(np.append(True, spans[1:, 0] > ends[:-1]))
    return np.stack([spans[first, 0], ends[np.append(first[1:], len(spans)) - 1]], 1)


def short(keys: np.ndarray) -> np.ndarray:
    """The low half of each key.  Texts whose keys agree in it only by chance are told apart when their pieces are compared."""
    return keys.astype(np.uint32).view(np.int32)


def shared_keys(docs: DataFrame, least: int, parts: int) -> DataFrame:
    """The keys that another text has too, in short, for each text that has any: ``digest, keys``.

    A shared key comes back as a row of its own, so their number doesn't depend on that of the partitions.
    """
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [np.unique(pieces(t, least)[2]) for t in texts_of(part.column(1))]
                keys = np.concatenate(found)
                digests = np.repeat(part.column(0).to_numpy(), [len(f) for f in found])
                to = (keys >> np.uint64(32)).astype(np.int64) % parts
                order = np.argsort(to, kind="stable")
                cuts = np.searchsorted(to[order], np.arange(parts + 1))
                packed = [(p, keys[order[s:e]].tobytes(), digests[order[s:e]].tobytes())
                          for p, (s, e) in enumerate(zip(cuts, cuts[1:])) if s < e]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(list(zip(*packed)) or [[]] * 3, [pa.int64(), pa.binary(), pa.binary()])],
                    names=["part", "keys", "digests"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for batch in batches for r in zip(*(batch.column(c).to_pylist() for c in (1, 2)))]
        if not rows:
            return
        keys, digests = (np.frombuffer(b"".join(c), t) for c, t in zip(zip(*rows), ("<u8", "<i8")))
        order = np.lexsort((digests, keys))
        keys, digests = keys[order], digests[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        last = np.append(first[1:], len(keys)) - 1
        found = np.repeat(digests[first] != digests[last], last - first + 1)
        found &= np.append(True, (keys[1:] != keys[:-1]) | (digests[1:] != digests[:-1]))
        order = np.argsort(digests[found], kind="stable")
        keys, digests = keys[found][order], digests[found][order]
        for at in range(0, len(keys), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(digests[at:at + 100_000]), pa.array(short(keys[at:at + 100_000]))],
                                             names=["digest", "key"])

    return (docs.filter("id is not null").select("digest", "text").mapInArrow(file, "part bigint, keys binary, digests binary")
            .repartition(parts, "part").mapInArrow(compare, "digest bigint, key int")
            .repartition(parts, "digest").groupBy("digest").agg(F.collect_list("key").alias("keys")))


def cut_pieces(least: int):
    """Task that cuts the pieces of shared keys; a copy of an earlier text is settled whole."""
    schema = pa.schema([("key", pa.int32()), ("id", pa.int64()), ("digest", pa.int64()), ("start", pa.int64()),
                        ("end", pa.int64()), ("piece", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: dict[int, int] = {}
        for batch in batches:
            for part in slices(batch):
                rows = []
                for id_, digest, text, copy, shared in zip(*(part.column(c).to_pylist() for c in (0, 1)), texts_of(part.column(2)),
                                                           *(part.column(c).to_pylist() for c in (3, 4))):
                    if copy and len(text) >= least:
                        rows.append((id_ & 0xFFFF, id_, digest, 0, len(text), None))
                    if copy or not shared:
                        continue
                    first, end, key = pieces(text, least)
                    key = short(key)
                    own = np.flatnonzero(np.isin(key, np.array(shared, np.int32)))
                    settled = []
                    if len(met) > REMEMBERED:
                        met.clear()
                    for s, e, k in zip(first[own].tolist(), end[own].tolist(), key[own].tolist()):
                        piece = text[s:e + least - 1]
                        if met.get(piece, id_) < id_:
                            settled.append((s, e + least - 1))
                        else:
                            met[piece] = id_
                            rows.append((k, id_, digest, s, e + least - 1, piece))
                    if settled:
                        rows += [(id_ & 0xFFFF, id_, digest, s, e, None) for s, e in merged(np.array(settled)).tolist()]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [[]] * 6, schema)],
                                                 schema=schema)

    return run


def compare_pieces(least: int):
    """Task that finds the windows of its pieces that a smaller document has; pieces arrive by key."""
    def spans(rows: list[tuple]) -> pa.RecordBatch:
        out = [(r[1], r[2], r[3], r[4]) for r in rows if r[5] is None]
        rows = [r for r in rows if r[5] is not None]
        if rows:
            sizes = np.array([len(r[5]) for r in rows])
            data = np.frombuffer(b"".join([r[5] for r in rows]), np.uint8)
            count = sizes - least + 1
            row = np.repeat(np.arange(len(rows)), count)
            at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            order, head = order_suffixes(data, np.repeat(np.cumsum(sizes) - sizes, count) + at, least)
            ids = np.array([r[1] for r in rows])[row]
            heads = np.flatnonzero(head)
            lowest = np.repeat(np.minimum.reduceat(ids[order], heads), np.diff(np.append(heads, len(order))))
            repeated = np.zeros(len(order) + 2, bool)
            repeated[order + 1] = ids[order] > lowest
            new = np.append(True, row[1:] != row[:-1])
            firsts = np.flatnonzero(repeated[1:-1] & (~repeated[:-2] | new))
            lasts = np.flatnonzero(repeated[1:-1] & (~repeated[2:] | np.append(new[1:], True)))
            out += [(rows[r][1], rows[r][2], rows[r][3] + s, rows[r][3] + e + least)
                    for r, s, e in zip(row[firsts].tolist(), at[firsts].tolist(), at[lasts].tolist())]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (list(zip(*out)) or [[]] * 4)],
                                          names=["id", "digest", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > CHUNK_BYTES and row[0] != held[-1][0]:
                    yield spans(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[5] or b"")
        if held:
            yield spans(held)

    return run


def remove_repeats(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST) -> DataFrame:
    """Cut every byte that lies in a string of ``least`` bytes which a document with a smaller id holds too.

    Texts are taken as UTF-8 bytes and judged as given, not as cut.  Returns ``id_col``, ``n_bytes``,
    ``removed`` (spans of bytes, end exclusive) and ``kept``, the remaining bytes, one row per row
    of ``documents``.  Ids are integers; a row without one neither loses bytes nor costs others any.
    Rows with equal ids don't affect each other.  Null texts count as empty; texts shorter than
    ``least`` stay whole.
    """
    if least < KEY + 8:
        raise ValueError(f"least must be at least {KEY + 8}")
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    docs = documents.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.xxhash64(text).alias("digest"), text.alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Equal texts have equal digests: the first one stands for all, and only its pieces are compared.
    firsts = docs.groupBy("digest").agg(F.min("id").alias("first"))
    known = (docs.select("id", "digest").join(firsts, "digest").withColumn("copy", F.col("id") > F.col("first"))
             .join(shared_keys(docs, least, parts), "digest", "left")
             .select("id", "digest", "copy", F.when(~F.col("copy"), F.col("keys")).alias("keys")).dropDuplicates(["id", "digest"]))
    found = (docs.join(known, ["id", "digest"], "left").select("id", "digest", "text", "copy", "keys")
             .mapInArrow(cut_pieces(least), "key int, id bigint, digest bigint, start bigint, end bigint, piece binary")
             .repartition(parts, "key").sortWithinPartitions("key")
             .mapInArrow(compare_pieces(least), "id bigint, digest bigint, start bigint, end bigint"))
    spans = found.groupBy("id", "digest").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for part in slices(batch):
                texts, removed, kept = texts_of(part.column(1)), [], []
                for text, found in zip(texts, part.column(2).to_pylist()):
                    gone = merged(np.array([(f["start"], f["end"]) for f in found])).tolist() if found else []
                    removed.append([{"start": s, "end": e} for s, e in gone])
                    kept.append(b"".join([text[s:e] for s, e in zip([0, *(e for _, e in gone)], [*(s for s, _ in gone), len(text)])]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([len(t) for t in texts], pa.int64()),
                                                  pa.array(removed, span), pa.array(kept, pa.binary())],
                                                 names=["id", "n_bytes", "removed", "kept"])

    return (docs.join(spans, ["id", "digest"], "left").select("id", "text", "spans")
            .mapInArrow(cut, "id bigint, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary")
            .withColumnRenamed("id", id_col))
