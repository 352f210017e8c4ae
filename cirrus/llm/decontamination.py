"""Removal of benchmark passages from training text.

The benchmark's word windows are hashed into a set that every task receives.  A task hashes each
run of words of its documents, looks the hashes up, and compares the words of every hit.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.llm.shared import add_from_text, words

WINDOW = 10
BLOCK_BYTES = 32 << 20
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
SPREAD = 0x9E3779B97F4A7C15


def window_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` word ids."""
    total = np.zeros(len(ids) - length + 1, np.uint64)
    for i in range(length):
        total = total * np.uint64(SPREAD) + ids[i:len(ids) - length + 1 + i]
        total ^= total >> np.uint64(29)
    return total


def build_index(items: list[tuple[str, str]], window: int) -> dict:
    """Word numbers, and for each window length the sorted window hashes and the items by window."""
    numbers: dict[bytes, int] = {}
    grams: dict[int, dict[tuple, set]] = {}
    for item, text in items:
        ws = words((text or "").encode())
        for w in ws:
            numbers.setdefault(w, len(numbers) + 1)
        n = min(window, len(ws))
        for i in range(len(ws) - n + 1 if n else 0):
            grams.setdefault(n, {}).setdefault(tuple(ws[i:i + n]), set()).add(item)
    hashes = {n: np.unique([window_hashes(np.array([numbers[w] for w in g], np.uint64), n)[0] for g in by])
              for n, by in grams.items()}
    return {"numbers": numbers, "grams": grams, "hashes": hashes}


def occurrences(ws: list[bytes], index: dict) -> tuple[list[int], set]:
    """Starts and ends (flattened, in word numbers) of the windows found, and their items."""
    ids = np.fromiter(map(index["numbers"].get, ws, repeat(0)), np.uint64, len(ws))
    gaps = np.concatenate([[0], np.cumsum(ids == 0)])
    found, items = [], set()
    for n, hashes in index["hashes"].items():
        if len(ws) < n:
            continue
        starts = np.flatnonzero(gaps[n:] == gaps[:-n])
        if not len(starts):
            continue
        own = window_hashes(ids, n)[starts]
        at = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
        for s in starts[hashes[at] == own].tolist():
            if hit := index["grams"][n].get(tuple(ws[s:s + n])):
                found.append((s, s + n))
                items |= hit
    return merge(found), items


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or adjacent spans as one."""
    out: list[tuple[int, int]] = []
    for s, e in sorted(spans):
        if out and s <= out[-1][1]:
            out[-1] = (out[-1][0], max(e, out[-1][1]))
        else:
            out.append((s, e))
    return out


def without_passages(text: bytes, index: dict) -> bytes:
    """The text without the words of any window, again and again until none is left."""
    while spans := occurrences(words(text), index)[0]:
        at = [m.span() for m in WORD.finditer(text)]
        pieces, end = [], 0
        for s, e in spans:
            pieces.append(text[end:at[s][0]])
            end = at[e - 1][1]
        text = b"".join(pieces) + text[end:]
    return text


def indexes(benchmark: DataFrame, item_col: str, text_col: str, window: int, block_bytes: int):
    """Broadcast one index per block of the benchmark; a block holds about ``block_bytes`` of text.

    The driver holds one block at a time, whatever the benchmark's size.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text")).filter(
        "text is not null").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    for k in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(build_index([(r.item, r.text) for r in rows], window))


def find_passages(documents: DataFrame, benchmark: DataFrame, *, text_col: str = "text", item_col: str = "item_id",
                  benchmark_text_col: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where benchmark passages stand in documents.

    A passage is ``window`` consecutive words of an item, or all words of a shorter item.  Adds
    ``n_words``, ``hits`` (merged spans in word numbers, end exclusive) and ``items`` (ids of the
    items found, as sorted strings).  Null or empty texts have no words and no hits; an empty
    benchmark finds nothing; repeated rows are judged each; columns with these names are replaced.
    """
    spans = "array<struct<s:int,e:int>>"
    arrow_spans = pa.list_(pa.struct([("s", pa.int32()), ("e", pa.int32())]))
    out = documents
    for block, index in enumerate(indexes(benchmark, item_col, benchmark_text_col, window, block_bytes)):
        def task(index=index):
            def compute(texts):
                found = [(len(ws), *occurrences(ws, index.value)) for ws in map(words, texts)]
                return [[f[0] for f in found], [[{"s": s, "e": e} for s, e in f[1]] for f in found],
                        [sorted(i for i in f[2] if i is not None) for f in found]]
            return compute

        hits, names = ("__hits", "__items") if block else ("hits", "items")
        out = add_from_text(out, text_col, [("n_words", "bigint", pa.int64()), (hits, spans, arrow_spans),
                                            (names, "array<string>", pa.list_(pa.string()))], task)
        if block:
            out = out.withColumns({"hits": join_spans(F.concat("hits", "__hits")),
                                   "items": F.array_sort(F.array_union("items", "__items"))}).drop(hits, names)
    new = ["n_words", "hits", "items"]
    return out.select(*[f"`{c}`" for c in documents.columns if c not in new], *new)


def join_spans(spans):
    """Merge overlapping or adjacent spans of an array column."""
    empty = F.array().cast("array<struct<s:int,e:int>>")
    last = lambda a: F.element_at(a, -1)
    return F.aggregate(F.array_sort(spans), empty, lambda a, x: F.when(
        (F.size(a) > 0) & (x.s <= F.get(a, F.size(a) - 1).e),
        F.concat(F.slice(a, 1, F.size(a) - 1),
                 F.array(F.struct(last(a).s.alias("s"), F.greatest(last(a).e, x.e).alias("e"))))
    ).otherwise(F.concat(a, F.array(x))))


def remove_passages(documents: DataFrame, benchmark: DataFrame, *, text_col: str = "text", item_col: str = "item_id",
                    benchmark_text_col: str = "text", window: int = WINDOW,
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents with every benchmark passage cut out of their text; all columns and rows stay.

    The cut takes the words of a passage and what stands between them.  Texts without a passage,
    null ones too, stay as they are.
    """
    order = documents.columns
    for index in indexes(benchmark, item_col, benchmark_text_col, window, block_bytes):
        def task(index=index):
            return lambda texts: [[without_passages(t, index.value).decode() for t in texts]]

        documents = add_from_text(documents, text_col, [("__clean", "string", pa.string())], task)
        documents = documents.withColumn(text_col, F.when(F.col(text_col).isNotNull(), F.col("__clean"))).drop("__clean")
    return documents.select(*[f"`{c}`" for c in order])
