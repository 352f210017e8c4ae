"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

Fingerprints meet at anchors, the words of a covering code.  The code is the product of two
Golay(23,12) codes and one Hamming(15,11) code over the first 61 bits.  All three are perfect:
every block of bits has exactly one anchor within the covering radius (3, 3 and 1), its home.
A fingerprint is copied to each anchor that its blocks reach within their radii plus the allowed
distance, about 150 anchors at distance 2.  Two fingerprints within that distance therefore meet
at the home of either one, where only residents and visitors are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.llm.shared import add_from_text, components, saved

SHINGLE = 3
MAX_BITS = 2
SEED = 42
# Length, covering radius and generator polynomial of each perfect code.
CODES = ((23, 3, 0b101011100011), (23, 3, 0b101011100011), (15, 1, 0b10011))


def fingerprint(text: bytes, shingle: int) -> int:
    """Each bit is the majority of that bit over the hashes of the text's word shingles."""
    import xxhash

    text = b" ".join(text.lower().split())
    if not text:
        return 0
    gaps = np.flatnonzero(np.frombuffer(text, np.uint8) == 32).tolist()
    starts, ends = [0] + [g + 1 for g in gaps], gaps + [len(text)]
    pieces = [text[s:e] for s, e in zip(starts, ends[shingle - 1:])] or [text]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), "<u8", len(pieces))
    ones = sum(np.unpackbits(hashes[i:i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
               for i in range(0, len(hashes), 4096))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def syndromes(blocks: np.ndarray, length: int, generator: int) -> np.ndarray:
    """Remainders of blocks of bits after division by the generator polynomial."""
    degree = generator.bit_length() - 1
    for bit in range(length - 1, degree - 1, -1):
        blocks = np.where(blocks >> bit & 1, blocks ^ (generator << (bit - degree)), blocks)
    return blocks


def error_patterns(length: int, radius: int, generator: int, max_bits: int) -> tuple:
    """Bit patterns that lead from a block to anchors, by syndrome and then by weight.

    Returns the syndromes of the low 12 bits and of the others, all patterns, their weights beyond the
    radius, where a syndrome's patterns begin, and how many lie within each excess.  The syndrome of a
    block is that of its low bits XOR that of the others.
    """
    degree = generator.bit_length() - 1
    low, high = (syndromes(part, length, generator) for part in (np.arange(1 << 12), np.arange(1 << length - 12) << 12))
    patterns = np.array([sum(1 << b for b in bits) for n in range(radius + max_bits + 1)
                         for bits in combinations(range(length), n)], np.int64)
    excess = np.maximum(np.bitwise_count(patterns).astype(np.int64) - radius, 0)
    of = syndromes(patterns, length, generator)
    order = np.lexsort((excess, of))
    patterns, excess, of = patterns[order], excess[order], of[order]
    count = np.stack([np.bincount(of[excess <= x], minlength=1 << degree) for x in range(max_bits + 1)], 1)
    return (low, high), patterns, excess, np.searchsorted(of, np.arange(1 << degree)), count


def anchors(fingerprints: np.ndarray, tables: list[tuple], max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All anchors in reach: row of the fingerprint, anchor, and whether it is the home."""
    row = np.arange(len(fingerprints))
    anchor, used, shift = np.zeros(len(row), np.int64), np.zeros(len(row), np.int64), 0
    for (length, _, _), ((low, high), patterns, excess, first, count) in zip(CODES, tables):
        block = fingerprints[row] >> shift & ((1 << length) - 1)
        syndrome = low[block & 4095] ^ high[block >> 12]
        n = count[syndrome, max_bits - used]
        at = np.repeat(first[syndrome] - np.cumsum(n) + n, n) + np.arange(n.sum())
        row, anchor, used = np.repeat(row, n), np.repeat(anchor, n), np.repeat(used, n) + excess[at]
        anchor |= (np.repeat(block, n) ^ patterns[at]) << shift
        shift += length
    return row, anchor, used == 0


def links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints that differ in at most ``max_bits`` bits.

    A fingerprint has at most 2,080 others within two bits, so the pairs grow with the table.
    """
    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = {code: error_patterns(*code, max_bits) for code in set(CODES)}
        tables = [made[code] for code in CODES]
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                own = batch.column(0).slice(start, 512).to_numpy()
                row, anchor, home = anchors(own, tables, max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(own[row]), pa.array(home)],
                                                 names=["anchor", "fingerprint", "home"])

    copies = fingerprints.mapInArrow(reach, "anchor bigint, fingerprint bigint, home boolean")
    residents = copies.filter("home").select("anchor", F.col("fingerprint").alias("a"))
    visitors = copies.select("anchor", F.col("fingerprint").alias("b"))
    return (visitors.join(residents.hint("shuffle_hash"), "anchor")
            .filter((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicates(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of documents whose fingerprints are linked, one row per row of ``documents``.

    Returns ``id_col``, ``fingerprint`` (bigint) and ``component_id``, the smallest id reachable
    over links of at most ``max_bits`` differing bits.  Texts of fewer words than a shingle are
    hashed whole; null, empty and blank texts have fingerprint 0 and are linked like others.  A
    row without an id takes part, but is never a component's name unless all ids there are null.
    """
    own = documents.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    rows = saved(add_from_text(own, "text", [("fingerprint", "bigint", pa.int64())], lambda: lambda texts: [
        [fingerprint(t, shingle) for t in texts]]).drop("text"))
    firsts = rows.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = components(links(firsts.select("fingerprint"), max_bits))
    classes = firsts.join(roots, firsts.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    named = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    return (rows.join(classes.join(named, "root").select("fingerprint", "component_id"), "fingerprint")
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))


def keep_first(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
               max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; all columns stay.

    Of rows with equal ids one stays.  Rows without an id stay out of the comparison and are kept.
    """
    known = documents.filter(F.col(f"`{id_col}`").isNotNull())
    groups = near_duplicates(known, id_col=id_col, text_col=text_col, shingle=shingle, max_bits=max_bits)
    firsts = groups.filter(F.col(id_col) == F.col("component_id")).select(id_col)
    return (known.join(firsts, id_col, "left_semi").dropDuplicates([id_col]).select(*[f"`{c}`" for c in documents.columns])
            .unionByName(documents.filter(F.col(f"`{id_col}`").isNull())))
