"""Fuzzy removal of repeated lines.

Equal lines are one from the start.  Distinct lines get MinHash signatures of their character
shingles; lines that agree on a whole band of a signature are candidates, whose exact Jaccard
similarity decides.  Union-find joins similar lines, and the first line of each group stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from cirrus.llm.shared import add_from_text, components, saved

SHINGLE = 8
SIMILARITY = 0.8
BANDS = 8  # of ROWS hashes each: lines of similarity 0.8 share a band with probability 0.997
ROWS = 3
BLOCK_BYTES = 1 << 15
FEW = 8  # lines that are compared pair by pair


def band_keys(lines: list[bytes], shingle: int) -> np.ndarray:
    """Keys of the bands of each line's signature; a line shorter than a shingle is one shingle."""
    chars = np.frombuffer(b"".join(lines).decode().encode("utf-32-le"), "<u4").astype(np.uint64)
    sizes = np.array([len(line.decode()) for line in lines])
    hashes = np.zeros(len(chars) + shingle, np.uint64)
    padded = np.append(chars, np.zeros(2 * shingle, np.uint64))
    for i in range(shingle):
        hashes = hashes * np.uint64(0x100000001B3) + padded[i:i + len(hashes)]
    starts = np.cumsum(sizes) - sizes
    short = np.flatnonzero(sizes < shingle)
    for row in short:
        hashes[starts[row]] = hash_of(chars[starts[row]:starts[row] + sizes[row]])
    count = np.maximum(sizes - shingle + 1, 1)
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(starts, count)
    low = ((hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)[at]
    masks = np.random.default_rng(7).integers(0, 1 << 32, BANDS * ROWS, np.uint32)
    begin = np.cumsum(count) - count
    # The shingle nearest to a random mask is as good as drawn at random, the same for every line.
    signature = np.stack([np.minimum.reduceat(low ^ m, begin) for m in masks], 1).astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64)[None, :] + np.uint64(1)
    for r in range(ROWS):
        keys = (keys ^ signature[:, r::ROWS]) * np.uint64(0xBF58476D1CE4E5B9)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def blocks(lines: list[bytes]) -> Iterator[list[bytes]]:
    """Lines in blocks of about ``BLOCK_BYTES``, which fit a processor's cache, or one longer line."""
    block, size = [], 0
    for line in lines:
        if block and size + len(line) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(line)
        size += len(line)
    if block:
        yield block


def hash_of(chars: np.ndarray) -> np.uint64:
    total = np.zeros(1, np.uint64)
    for c in chars:
        total = total * np.uint64(0x100000001B3) + c + np.uint64(1)
    return total[0]


def shingles_of(line: str, shingle: int) -> np.ndarray:
    """Hashes of the distinct shingles of a line; a shorter line is one shingle."""
    chars = np.frombuffer(line.encode("utf-32-le"), "<u4").astype(np.uint64)
    if len(chars) <= shingle:
        return np.array([hash_of(chars)])
    count = len(chars) - shingle + 1
    hashes = np.zeros(count, np.uint64)
    for i in range(shingle):
        hashes = hashes * np.uint64(0x100000001B3) + chars[i:i + count] + np.uint64(1)
    hashes.sort()  # much faster than numpy's search for distinct values
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def in_both(one: np.ndarray, other: np.ndarray) -> int:
    """How many shingles two lines share."""
    every = np.concatenate([one, other])
    every.sort()
    return np.count_nonzero(every[1:] == every[:-1])


def similar_pairs(members: list[tuple[int, np.ndarray]], similarity: float) -> list[tuple[int, int]]:
    """Links that join all lines of one band whose Jaccard similarity suffices.

    Lines that are joined already aren't compared.  In a large band, the line nearest to the average is
    compared with all others first, which joins most variants of one line.  Each line that is left over is
    compared only with those that ``possible_matches`` finds and that are about as far from the first line:
    Jaccard distances obey the triangle inequality.  So no link between groups is missed, and variants with
    many changes of their own are hardly ever compared.
    """
    keys = [key for key, _ in members]
    sizes = np.array([len(own) for _, own in members])
    group = np.arange(len(members))
    links = []

    def join(line: int, others: np.ndarray, both: np.ndarray) -> None:
        for other in others[both >= similarity * (sizes[line] + sizes[others] - both)]:
            if group[other] != group[line]:
                links.append((keys[other], keys[line]))
                group[group == group[other]] = group[line]

    if len(members) <= FEW:
        for line, (_, own) in enumerate(members):
            for other in range(line):
                if group[other] != group[line]:
                    both = in_both(own, members[other][1])
                    join(line, np.array([other]), np.array([both]))
        return links

    _, ids, often = np.unique(np.concatenate([own for _, own in members]), return_inverse=True, return_counts=True)
    starts = np.cumsum(sizes) - sizes
    shingles = np.split(ids, starts[1:])

    def compare(line: int, others: np.ndarray) -> np.ndarray:
        own = np.zeros(len(often), bool)
        own[shingles[line]] = True
        begin = np.cumsum(sizes[others]) - sizes[others]
        both = np.add.reduceat(own[np.concatenate([shingles[other] for other in others])], begin, dtype=np.int64)
        join(line, others, both)
        return 1 - both / (sizes[line] + sizes[others] - both)

    usual = np.add.reduceat(often[ids], starts) / len(members)
    middle = int(np.argmax(usual / (sizes + sizes.mean() - usual)))
    others = np.delete(np.arange(len(members)), middle)
    distance = np.zeros(len(members))
    distance[others] = compare(middle, others)
    left = np.flatnonzero(group != group[middle])
    for line, others in possible_matches(left, ids, often, sizes, similarity):
        near = np.abs(distance[others] - distance[line]) < 1 - similarity + 1e-9
        others = others[near & (group[others] != group[line])]
        if len(others):
            compare(line, others)
    return links


def possible_matches(wanted: np.ndarray, ids: np.ndarray, often: np.ndarray, sizes: np.ndarray,
                     similarity: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each line ``wanted``, the lines that may be similar to it, judged by the rarest shingles of each.

    ``ids`` lists the shingles line by line, ``often`` tells how many lines have each.  If all lines put
    theirs in one order, two similar ones differ in so few that they share one of the first.  What comes
    before the first shared one is missing in the other line, which bounds their similarity.
    """
    line = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = np.lexsort((ids, often[ids], line))
    first = (place < (1 - similarity) * sizes[line] + 2) & (often[ids[order]] > 1)
    ids, line, place = ids[order][first], line[first], place[first]
    lines = np.searchsorted(line, np.arange(len(sizes) + 1))
    order = np.argsort(ids, kind="stable")
    having, at = line[order], place[order]
    begin = np.searchsorted(ids[order], np.arange(len(often) + 1))
    met = np.full(len(sizes), -1)
    for own in wanted:
        shared = slice(lines[own], lines[own + 1])
        spans = [slice(begin[i], begin[i + 1]) for i in ids[shared]]
        if spans:
            all_having = np.concatenate([having[s] for s in spans])
            met[all_having[::-1]] = np.arange(len(all_having))[::-1]  # the first shared shingle is written last
            others = np.flatnonzero(met >= 0)
            found = met[others]
            met[others] = -1
            here = np.repeat(place[shared], [s.stop - s.start for s in spans])[found]
            there = np.concatenate([at[s] for s in spans])[found]
            most = np.minimum(sizes[own] - here, sizes[others] - there)
            yield own, others[most >= similarity * (sizes[own] + sizes[others] - most)]


def group_lines(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                similarity: float = SIMILARITY) -> DataFrame:
    """Group the equal and similar lines of all documents; one row per line that isn't blank.

    Returns ``id_col``, ``line`` (its number, from 0), ``first_id`` and ``first_line``, the place of
    the group's first line by id and number, and ``kept``, whether it is that line.  Null and empty
    texts have no lines.  Of repeated rows with equal ids, each keeps the lines it would keep alone.
    """
    rows = (documents.select(F.col(f"`{id_col}`").alias("id"), F.posexplode(F.split(F.col(f"`{text_col}`"), "\n")).alias("line", "text"))
            .filter("text rlike '\\\\S'").withColumn("key", F.xxhash64("text")))
    distinct = rows.select("key", "text").dropDuplicates(["key"])

    def task():
        return lambda lines: [[keys for block in blocks(lines) for keys in band_keys(block, shingle).tolist()]]

    bands = add_from_text(distinct, "text", [("bands", "array<bigint>", pa.list_(pa.int64()))], task).select(
        "key", F.explode("bands").alias("band"))
    band = Window.partitionBy("band")
    members = {"low": F.min("key"), "high": F.max("key"), "lines": F.count("*"), "mix": F.bit_xor(F.xxhash64("key"))}
    shared = saved(bands.withColumns({name: value.over(band) for name, value in members.items()}).filter("low <> high"))
    # Similar lines share most of their bands: bands with the same lines are compared once.
    once = shared.filter("key = low").groupBy(*members).agg(F.min("band").alias("band")).select("band")
    shared = shared.join(once, "band", "left_semi").select("low", "band", "key")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(members):
            found = similar_pairs(members, similarity)
            return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

        first, band, members, made = None, None, [], {}
        for batch in batches:
            for low, own, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                if own != band:
                    if members:
                        yield links(members)
                    band, members = own, []
                if low != first:
                    first, made = low, {}
                if key not in made:
                    made[key] = shingles_of(text, shingle)
                members.append((key, made[key]))
        if members:
            yield links(members)

    # Bands with the same first line mostly share others too, whose shingles are made once.
    edges = (shared.join(distinct, "key").select("low", "band", "key", "text").repartition("low")
             .sortWithinPartitions("low", "band").mapInArrow(compare, "a bigint, b bigint"))
    groups = components(edges)
    places = (rows.select("id", "line", "key").join(groups, F.col("key") == F.col("node"), "left")
              .select("id", "line", F.coalesce("component", "key").alias("group")))
    firsts = places.groupBy("group").agg(F.min(F.struct("id", "line")).alias("first"))
    return places.join(firsts, "group").select(
        F.col("id").alias(id_col), "line", F.col("first.id").alias("first_id"), F.col("first.line").alias("first_line"),
        (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("line") == F.col("first.line"))).alias("kept"))


@F.pandas_udf(StringType())
def without_lines(texts: pd.Series, gone: pd.Series) -> pd.Series:
    """Texts without the lines of the given numbers; blank lines stay."""
    def cut(text, numbers):
        drop = set(numbers)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in drop)

    return pd.Series([t if t is None or g is None else cut(t, g) for t, g in zip(texts, gone)], dtype=object)


def drop_repeated_lines(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                        similarity: float = SIMILARITY) -> DataFrame:
    """Documents without the lines that repeat an earlier one; all columns stay.

    A document of which no word is left goes.  Documents that had no text to begin with, and rows
    without an id, stay as they are.
    """
    known = documents.filter(F.col(f"`{id_col}`").isNotNull())
    lines = group_lines(known, id_col=id_col, text_col=text_col, shingle=shingle, similarity=similarity)
    gone = saved(lines.filter("not kept").groupBy(id_col).agg(F.collect_set("line").alias("__gone")))
    text = F.col(f"`{text_col}`")
    cut = documents.join(gone, id_col, "left").withColumn(text_col, F.when(F.col("__gone").isNull(), text).otherwise(
        without_lines(text, F.col("__gone"))))
    return cut.filter(F.col("__gone").isNull() | text.rlike("\\S")).select(*[f"`{c}`" for c in documents.columns])
