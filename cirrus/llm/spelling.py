"""Spelling variants: words that one inserted, deleted or replaced letter turns into a more frequent word.

The words form a trie, kept as a distributed table of nodes with the letters that follow.  A frontier of
states (word, position, node, edits) goes down the trie level by level, one join each: a state without an
edit may take any letter, one with an edit only the word's own.  A state that ends on a word after one
edit has found a neighbour.

One edit leaves one half of a word as it is.  So each word starts at the node of its first half, where few
letters follow, and takes its edit in the second half; the same on reversed words finds edits in the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.llm.shared import saved, texts_of

LETTERS = "[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 5
LEAST_COUNT = 3
RATIO = 2
LONG = 48  # longer words are compared by hashes, not letter by letter


def words_of(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of Latin letters in every text, with A-Z in lower case: ``id_col, word``."""
    runs = F.regexp_extract_all(F.col(f"`{text_col}`"), F.lit(LETTERS), F.lit(0))
    return documents.select(F.col(f"`{id_col}`"), F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def trie_nodes(words: DataFrame) -> DataFrame:
    """Nodes from the middle of the words on: ``depth, node`` and ``next``, the letters that follow and whether a word ends there."""
    size = F.length("word")
    places = words.select("word", F.explode(F.sequence(F.lit(LEAST_LENGTH // 2), size - 1)).alias("depth"))
    edges = places.select("depth", F.expr("left(word, depth)").alias("node"), F.expr("substring(word, depth + 1, 1)").alias("letter"),
                          (F.length("word") == F.col("depth") + 1).alias("ends"))
    return (edges.groupBy("depth", "node", "letter").agg(F.bool_or("ends").alias("ends"))
            .groupBy("depth", "node").agg(F.collect_list(F.struct("letter", "ends")).alias("next")))


def neighbours_by_trie(words: DataFrame) -> DataFrame:
    """Pairs ``word, near``, where one letter of ``word`` from its middle on is replaced, or one is added there."""
    nodes = saved(trie_nodes(words))
    start = saved(words.select("word", F.floor(F.length("word") / 2).cast("int").alias("start")))
    first, deepest = start.agg(F.min("start"), F.max(F.length("word"))).first()
    if first is None:
        return words.select("word", F.col("word").alias("near")).limit(0)
    found, frontier = [], None
    for depth in range(first, deepest + 1):
        begins = start.filter(F.col("start") == depth).select(
            "word", F.lit(depth).alias("at"), F.expr(f"left(word, {depth})").alias("node"), F.lit(0).alias("edits"))
        states = begins if frontier is None else frontier.union(begins)
        own = F.expr("substring(word, at + 1, 1)")
        step = (states.join(nodes.filter(F.col("depth") == depth).select("node", "next"), "node")
                .select("word", "at", "node", "edits", own.alias("own"), F.inline("next")).filter("edits = 0 or letter = own"))
        same = F.col("letter") == F.col("own")
        taken = lambda edits: F.struct((F.col("at") + 1).alias("at"), edits.alias("edits"))
        added = F.struct("at", F.lit(1).alias("edits"))
        moves = (F.when(F.col("edits") == 1, F.array(taken(F.lit(1)))).when(F.col("own") == "", F.array(added))
                 .otherwise(F.array(taken(F.when(same, 0).otherwise(1)), added)))
        moved = saved(step.select("word", F.concat("node", "letter").alias("node"), "ends", F.explode(moves).alias("to"))
                      .select("word", "to.at", "node", "to.edits", "ends"))
        done = (F.col("edits") == 1) & (F.col("at") == F.length("word"))
        found.append(moved.filter(done & F.col("ends")).select("word", F.col("node").alias("near")))
        frontier = moved.filter(~done).select("word", "at", "node", "edits")
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    return pairs.filter("word <> near")


def deletion_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of a word as a whole (place -1) and without each of its letters, in time that grows with its length."""
    factor = 0x9E3779B97F4A7C15
    for batch in batches:
        for hash_, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
            letters = np.frombuffer(text.decode().encode("utf-32-le"), "<u4").astype(np.uint64)
            mixed = (letters + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed ^= mixed >> np.uint64(29)
            with np.errstate(over="ignore"):
                powers = np.append(np.uint64(1), np.cumprod(np.full(len(letters), factor, np.uint64)))
                here, moved = mixed * powers[:-1], mixed[1:] * powers[:-2]
            before = np.append(np.uint64(0), np.cumsum(here))
            after = np.append(np.cumsum(moved[::-1])[::-1], np.uint64(0))
            keys = np.append(before[-1], before[:-1] + after)
            for s in range(0, len(keys), 100_000):
                part = keys[s:s + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.view(np.int64)), pa.array(np.arange(s - 1, s - 1 + len(part)), pa.int32()),
                     pa.array(np.full(len(part), hash_, np.int64))], names=["key", "place", "hash"])


def neighbours_by_deletion(words: DataFrame) -> DataFrame:
    """Pairs ``word, near`` among very long words: equal but for one letter left out of one or of both."""
    own = saved(words.select(F.xxhash64("word").alias("hash"), "word"))
    keys = saved(own.mapInArrow(deletion_keys, "key bigint, place int, hash bigint"))
    other = keys.select("key", F.col("place").alias("other_place"), F.col("hash").alias("other"))
    replaced = keys.filter("place >= 0").join(other.withColumnRenamed("other_place", "place"), ["key", "place"])
    added = keys.filter("place = -1").join(other.filter("other_place >= 0"), "key")
    pairs = replaced.select("hash", "other").union(added.select("hash", "other")).filter("hash <> other").distinct()
    return (pairs.join(own, "hash").join(own.select(F.col("hash").alias("other"), F.col("word").alias("near")), "other")
            .filter(F.levenshtein("word", "near", 1) == 1).select("word", "near"))


def neighbours(words: DataFrame) -> DataFrame:
    """All pairs ``word, near`` of words that differ by one inserted, deleted or replaced code point, both ways round."""
    short = words.filter(F.length("word") <= LONG)
    backwards = neighbours_by_trie(short.select(F.reverse("word").alias("word")))
    # A word of LONG letters may have a neighbour with one more.
    long = neighbours_by_deletion(words.filter(F.length("word") >= LONG))
    found = neighbours_by_trie(short).union(backwards.select(F.reverse("word"), F.reverse("near"))).union(long)
    return saved(found.union(found.select("near", "word")).distinct())


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to: ``word, root``.

    ``forms`` has ``word, form`` without circles.  Every round doubles the steps taken.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        ahead = saved(roots.join(further, "root", "left"))
        if ahead.filter("beyond is not null").isEmpty():
            return roots
        roots = ahead.select("word", F.coalesce("beyond", "root").alias("root"))


def group_variants(words: DataFrame, *, word_col: str = "word", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                   ratio: int = RATIO) -> DataFrame:
    """Lead each word to the more frequent word that it is a variant of.

    ``words`` has one row for each occurrence.  Words of fewer than ``least_length`` (5 or more) code points
    or ``least_count`` occurrences are left out, null too.  ``form`` is the most frequent neighbour, of equal
    ones the first in code-point order, if it occurs ``ratio`` (2 or more) times as often; ``root`` is where
    following the forms ends, or the word itself.  Returns ``word, form, root, n, n_near, form_n``.
    """
    if least_length < LEAST_LENGTH or ratio < RATIO:
        raise ValueError(f"least_length must be at least {LEAST_LENGTH} and ratio at least {RATIO}")
    counted = saved(words.select(F.col(f"`{word_col}`").alias("word")).filter(F.length("word") >= least_length)
                    .groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count))
    near = (neighbours(counted.select("word")).join(counted.toDF("near", "near_n"), "near")
            .groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    form = F.when(-F.col("best.less") >= ratio * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n")))
    judged = saved(counted.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form.alias("to")))
    roots = follow_forms(judged.filter("to is not null").select("word", "to.form"))
    return judged.join(roots, "word", "left").select("word", "to.form", F.coalesce("root", "word").alias("root"), "n", "n_near", "to.form_n")
