"""Phrases whose words stand together more often than chance allows, mined from whole corpora.

Every word of a text begins a window of up to ``longest`` words.  Since each phrase at that place is a
beginning of the window, counts of windows give the counts of all phrases.  Each task counts its windows
in a HAT-trie: leading word ids lead through a shallow trie to hash containers, and a container that
grows too large bursts into one for each next word.  What outgrows the task's memory is spilled as
sorted runs of whole containers.  Spark deals the runs out by ranges of phrases, so that even the windows
of the most frequent word spread over many tasks, and each task merges the runs of its range.

Only frequent words and word pairs can be part of a frequent phrase.  Two passes count their hashes first,
and windows end where the text leaves them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cirrus.llm.shared import saved, slices, texts_of

LONGEST = 5
LEAST = 100
BURST = 1 << 14  # windows in a container
HELD = 600_000  # windows in a task's trie
SPILLED = 1 << 16  # windows that leave it at once
WORDS = 400_000  # words that a task numbers before it begins anew
KNOWN_BITS = 27
BLOCK = 1 << 18  # words whose windows are made at once
EDGE = b"\xff"  # stands between pieces; never part of UTF-8
SEPARATOR = b"\0"  # between the words of a window: less than every byte of a word
PIECES = bytes(10 if chr(b) in ".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def plain(word: bytes) -> bytes:
    """A word without the escapes that keep ``SEPARATOR`` out of it."""
    return word.replace(b"\1\1", b"\0").replace(b"\1\2", b"\1") if b"\1" in word else word


class Node(dict):
    """Inner node of the trie: word id to container or node below."""


class PhraseTrie:
    """Counts windows, byte strings of four bytes a word."""

    def __init__(self):
        self.root: dict = {}
        self.size = 0

    def add(self, counts: dict[bytes, int]) -> None:
        for window, n in counts.items():
            above, own, at = None, self.root, 0
            while type(own) is Node:
                word = window[at:at + 4]
                above, own, at = (own, word), own.get(word), at + 4
                if own is None:
                    own = above[0][word] = {}
            rest = window[at:]
            if rest in own:
                own[rest] += n
                continue
            own[rest] = n
            self.size += 1
            if len(own) > BURST and len(rest) > 4:
                burst = Node()
                for key, value in own.items():
                    burst.setdefault(key[:4], {})[key[4:]] = value
                if above:
                    above[0][above[1]] = burst
                else:
                    self.root = burst

    def containers(self) -> Iterator[tuple[bytes, dict]]:
        waiting = [(b"", self.root)]
        while waiting:
            before, own = waiting.pop()
            if type(own) is Node:
                waiting += [(before + word, below) for word, below in own.items()]
            elif own:
                yield before, own

    def spill(self, keep: int) -> Iterator[dict[bytes, int]]:
        """Take out whole containers, the largest first, until at most ``keep`` windows are left.

        They come a few at a time, so that what is taken out never needs as much memory again.
        """
        out: dict[bytes, int] = {}
        for before, own in sorted(self.containers(), key=lambda c: -len(c[1])):
            if self.size <= keep:
                break
            out.update((before + rest, n) for rest, n in own.items())
            self.size -= len(own)
            own.clear()
            if len(out) > SPILLED:
                yield out
                out = {}
        if out:
            yield out


@dataclass
class KnownHashes:
    """Bitmap of the hashes of frequent words, and of frequent pairs if ``pairs``; a false hit only costs time.

    Its size is fixed, whatever the corpus holds.
    """
    pairs: bool
    bits: np.ndarray

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes & np.uint64((1 << KNOWN_BITS) - 1)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class Words:
    """Numbers the words of texts as they come; 0 stands between pieces."""

    def __init__(self):
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.numbers[EDGE]
        self.texts, self.hashes = [EDGE], np.zeros(1, np.uint64)

    def read(self, langs: list[bytes], texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words of all texts one after another, and the id of the language of each."""
        import xxhash

        found, sizes, ids_of_langs = [], [], []
        for lang, text in zip(langs, texts):
            if b"\0" in text or b"\1" in text:
                text = text.replace(b"\1", b"\1\2").replace(b"\0", b"\1\1")
            own = text.translate(PIECES).replace(b"\n", b" \xff ").split()
            found += own
            found.append(EDGE)
            sizes.append(len(own) + 1)
            ids_of_langs.append(self.numbers[b"\xfe" + lang])
        ids = np.fromiter(map(self.numbers.__getitem__, found), np.int64, len(found))
        new = list(islice(self.numbers, len(self.texts), None))
        self.texts += [w.removeprefix(b"\xfe") for w in new]
        self.hashes = np.append(self.hashes, np.fromiter((xxhash.xxh64_intdigest(w) for w in new), np.uint64, len(new)))
        return ids, np.repeat(ids_of_langs, sizes)


def pair_hashes(ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hash of each word with the one after it."""
    own = hashes[ids]
    return own[:-1] << np.uint64(1) ^ own[1:]


def count_hashes(known):
    """Task that counts the hashes of words, or of pairs of known words: ``hash, n``."""
    def summed(hashes: np.ndarray, counts: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(hashes)
        hashes = hashes[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
        if counts is None:
            return hashes[first], np.diff(np.append(first, len(hashes)))
        return hashes[first], np.add.reduceat(counts[order], first) if len(first) else counts

    def rows(hashes: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(hashes), 100_000):
            part = slice(start, start + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(hashes[part].view(np.int64)), pa.array(counts[part].astype(np.int64))], names=["hash", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held = Words(), []
        for batch in batches:
            for part in slices(batch):
                ids, _ = words.read(texts_of(part.column(0)), texts_of(part.column(1)))
                if known:
                    inside = (ids != 0) & known.value.has(words.hashes[ids])
                    found = pair_hashes(ids, words.hashes)[inside[:-1] & inside[1:]]
                else:
                    found = words.hashes[ids[ids != 0]]
                held.append(summed(found, None))
                if sum(len(h) for h, _ in held) > 4 * HELD:
                    held = [summed(*map(np.concatenate, zip(*held)))]
                    if len(held[0][0]) > 2 * HELD:
                        yield from rows(*held.pop())
                if len(words.texts) > WORDS:
                    words = Words()
        if held:
            yield from rows(*summed(*map(np.concatenate, zip(*held))))

    return run


def windows(ids: np.ndarray, lang: np.ndarray, longest: int, hashes: np.ndarray, known: KnownHashes) -> np.ndarray:
    """One row for each word: language, the word and those after it, as ids; 0 from the window's end on."""
    n = len(ids) - longest
    inside = (ids != 0) & known.has(hashes[ids])
    follows = inside[:-1] & inside[1:]
    if known.pairs:
        follows &= known.has(pair_hashes(ids, hashes))
    rows = np.zeros((n, longest + 1), ">u4")
    rows[:, 0] = lang[:n]
    alive = inside[:n]
    for k in range(longest):
        rows[:, k + 1] = ids[k:n + k] * alive
        alive = alive & follows[k:n + k]
    return rows[ids[:n] != 0]


def count_windows(longest: int, known):
    """Task that turns texts into sorted runs of counted windows: ``phrase, n``."""
    width = 4 * (longest + 1)

    def sorted_runs(spilled: Iterator[dict[bytes, int]], words: list[bytes]) -> Iterator[pa.RecordBatch]:
        texts = pa.array(words, pa.binary())
        for counts in spilled:
            ids = np.frombuffer(b"".join(counts), ">u4").reshape(-1, longest + 1)
            numbers = np.fromiter(counts.values(), np.int64, len(counts))
            columns = [texts.take(pa.array(ids[:, k].astype(np.int64), mask=ids[:, k] == 0)) for k in range(longest + 1)]
            phrases = pc.binary_join_element_wise(*columns, pa.scalar(SEPARATOR, pa.binary()), null_handling="skip")
            order = pc.sort_indices(phrases)
            yield pa.RecordBatch.from_arrays([phrases.take(order), pa.array(numbers).take(order)], names=["phrase", "n"])

    def counted(rows: np.ndarray) -> dict[bytes, int]:
        """Windows of one word are most of them, and few different ones: they are counted by number."""
        more = rows[:, 2] != 0 if longest > 1 else np.zeros(len(rows), bool)
        data = rows[more].tobytes()
        counts = Counter([data[i:i + width] for i in range(0, len(data), width)])
        pairs, n = np.unique(rows[~more, 0].astype(np.int64) << 32 | rows[~more, 1], return_counts=True)
        single = np.zeros((len(pairs), longest + 1), ">u4")
        single[:, 0], single[:, 1] = pairs >> 32, pairs & 0xFFFFFFFF
        data = single.tobytes()
        counts.update(dict(zip([data[i:i + width] for i in range(0, len(data), width)], n.tolist())))
        return counts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, trie = Words(), PhraseTrie()
        for batch in batches:
            for part in slices(batch):
                ids, lang = words.read(texts_of(part.column(0)), texts_of(part.column(1)))
                ids = np.append(ids, np.zeros(longest, np.int64))
                for start in range(0, len(lang), BLOCK):
                    trie.add(counted(windows(ids[start:start + BLOCK + longest], lang[start:start + BLOCK], longest, words.hashes, known.value)))
                    if trie.size > HELD:
                        yield from sorted_runs(trie.spill(HELD // 2), words.texts)
                if len(words.texts) > WORDS:
                    yield from sorted_runs(trie.spill(0), words.texts)
                    words, trie = Words(), PhraseTrie()
        yield from sorted_runs(trie.spill(0), words.texts)

    return run


def merge_runs(least: int):
    """Task that merges sorted windows into counts of all phrases that begin them.

    A phrase that the task's first or last window begins may go on in another task, so it is
    returned whatever its count.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: list[bytes] = []
        counts: list[int] = []
        edge = None  # how many of the open words belong to the task's first window
        out: list[tuple[bytes, bytes, int, int]] = []

        def close(depth: int, last: bool = False) -> None:
            nonlocal edge
            while len(words) > depth:
                n = counts.pop()
                if last or n >= least or len(words) <= edge:
                    out.append((words[0], b" ".join(words[1:]), len(words) - 1, n))
                edge = min(edge, len(words) - 1)
                words.pop()
                if counts:
                    counts[-1] += n

        def batch_of(rows):
            lang, phrase, size, n = zip(*rows)
            lang, phrase = (pa.array(map(plain, texts), pa.binary()).cast(pa.string()) for texts in (lang, phrase))
            return pa.RecordBatch.from_arrays([lang, phrase, pa.array(size, pa.int32()), pa.array(n, pa.int64())],
                                              names=["lang", "phrase", "words", "n"])

        for batch in batches:
            for phrase, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = phrase.split(SEPARATOR)
                same = 0
                for a, b in zip(own, words):
                    if a != b:
                        break
                    same += 1
                if same < len(words):
                    close(same)
                words += own[same:]
                counts += [0] * (len(own) - same)
                counts[len(own) - 1] += n
                if edge is None:
                    edge = len(own)
            if len(out) > 50_000:
                yield batch_of(out)
                out.clear()
        close(0, last=True)
        if out:
            yield batch_of(out)

    return run


def known_hashes(documents: DataFrame, before: KnownHashes | None, least: int) -> KnownHashes:
    """The frequent words, or with them the frequent pairs of them; only the bitmap comes to the driver."""
    sent = documents.sparkSession.sparkContext.broadcast(before) if before else None
    frequent = (documents.select("lang", "text").mapInArrow(count_hashes(sent), "hash bigint, n bigint")
                .groupBy("hash").agg(F.sum("n").alias("n")).filter(F.col("n") >= least))
    place = F.col("hash").bitwiseAND((1 << KNOWN_BITS) - 1)
    parts = (frequent.groupBy(F.shiftright(place, 15).cast("int").alias("part"))
             .agg(F.bitmap_construct_agg(place.bitwiseAND((1 << 15) - 1)).alias("bits")).toLocalIterator())
    bits = before.bits.copy() if before else np.zeros(1 << KNOWN_BITS - 3, np.uint8)
    for row in parts:
        bits[row.part * 4096:(row.part + 1) * 4096] |= np.frombuffer(row.bits, np.uint8)
    return KnownHashes(before is not None, bits)


def count_phrases(documents: DataFrame, longest: int, least: int) -> DataFrame:
    """Phrases of up to ``longest`` words with at least ``least`` places: ``lang, phrase, words, n``.

    The row without words has the number of all words of the language.
    """
    known = known_hashes(documents, known_hashes(documents, None, least), least)
    sent = documents.sparkSession.sparkContext.broadcast(known)
    runs = saved(documents.select("lang", "text").mapInArrow(count_windows(longest, sent), "phrase binary, n bigint"))
    parts = (runs.repartitionByRange("phrase").sortWithinPartitions("phrase")
             .mapInArrow(merge_runs(least), "lang string, phrase string, words int, n bigint"))
    return saved(parts.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).filter(F.col("n") >= least))


def collocations(documents: DataFrame, *, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST,
                 least: int = LEAST) -> DataFrame:
    """Phrases of 2 to ``longest`` words with at least ``least`` places, scored per language.

    Words are runs without spaces and tabs, in lower case for A-Z; ``.,;:!?`` and line breaks end a
    piece, and phrases lie within pieces.  A phrase with ``a`` places is cut in two where that makes it
    least surprising: ``score`` is ``1000 * a * n / (l * r)``, rounded down, for ``n`` words in all and
    ``l`` and ``r`` places of the parts; of equal cuts the first counts.  A phrase that never stands
    outside a longer one of the result is left out.  Null texts are empty; a null language is ``und``.
    Repeated rows count as often as they occur.  Returns ``lang, phrase, a, l, r, n, score``.
    """
    texts = documents.select(F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und")).alias("lang"),
                             F.col(f"`{text_col}`").alias("text")).filter("text is not null")
    phrases = count_phrases(texts, longest, least)
    found = phrases.filter("words >= 2")
    inner = lambda part: found.filter("words >= 3").select("lang", part.alias("phrase"), "n")
    covered = inner(F.expr("substring(phrase, length(substring_index(phrase, ' ', 1)) + 2)")).union(
        inner(F.expr("substring_index(phrase, ' ', words - 1)"))).distinct()
    part = phrases.select("lang", "phrase", "n")
    cuts = (found.join(covered, ["lang", "phrase", "n"], "left_anti").withColumnRenamed("n", "a")
            .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
            .join(part.toDF("lang", "left", "l"), ["lang", "left"]).join(part.toDF("lang", "right", "r"), ["lang", "right"])
            .join(phrases.filter("words = 0").select("lang", F.col("n").alias("total")), "lang"))
    big = lambda c: f"cast({c} as decimal(19, 0))"
    score = F.expr(f"({big('1000 * a')} * {big('total')}) div ({big('l')} * {big('r')})")
    return (cuts.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
            .select("lang", "phrase", "a", "best.l", "best.r", F.col("total").alias("n"), "best.score"))


def top_per_language(phrases: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` phrases of highest score in each language, with their ``rank``."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit)
