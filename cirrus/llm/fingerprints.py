"""Document fingerprints by consistent weighted sampling.

A text is a set of words, each weighted by how often it occurs.  For every sample number, a word
draws two gamma variables ``r`` and ``c`` and a uniform ``b`` from its hash, rounds the log of its
weight down to a step ``r * (t - b)``, and gets the value ``ln c - r * (t - b + 1)``; the word with the
smallest value is the sample.  Two texts share a sample with a probability equal to their
generalised Jaccard similarity: shared weight over joint weight.

All of it is DataFrame functions, so nothing leaves the JVM.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
ROUND = 8  # samples that one row of a word draws
# Scripts without spaces between words: every character begins a word, of about the usual length.
SHORT = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}"
LONG = r"\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}"
SPACED = rf"(?:[A-Za-z0-9]++|[\p{{L}}\p{{M}}\p{{N}}&&[^{SHORT}{LONG}]]++)++"
WORD = rf"(?=({SPACED}|[{SHORT}]{{1,2}}|[{LONG}]{{1,4}}))(?:{SPACED}|.)"
TABLE_BITS = 12


def gamma_quantiles() -> np.ndarray:
    """Quantiles of the gamma distribution of shape 2 and scale 1, at the middles of equal steps."""
    wanted = (np.arange(1 << TABLE_BITS) + 0.5) / (1 << TABLE_BITS)
    x = np.full(len(wanted), 2.0)
    for _ in range(60):  # Newton's method on 1 - exp(-x) * (1 + x), held above zero
        x = np.maximum(x - (1 - np.exp(-x) * (1 + x) - wanted) / np.maximum(x * np.exp(-x), 1e-300), x / 4)
    return x


def weighted_words(documents: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """Frequency of each distinct word of each text; what is written without words counts as one word."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    found = documents.select(*keys, text.alias("__text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(1)).alias("__words"))
    words = F.when(F.size("__words") > 0, F.col("__words")).otherwise(F.array(F.regexp_replace("__text", r"\s+", "")))
    return (found.select(*keys, F.explode(words).alias("__word")).select(*keys, F.xxhash64("__word").alias("__word"))
            .groupBy(*keys, "__word").agg(F.count("*").alias("__weight")))


def fingerprints(documents: DataFrame, *, keys: list[str], text_col: str = "text", samples: int = SAMPLES) -> DataFrame:
    """Fingerprint of each text: ``keys`` and ``fingerprint``, an array of ``samples`` integers.

    ``keys`` name the columns that tell rows apart; rows with equal keys count as one text.  Null,
    empty and blank texts share one fingerprint.  If ``documents`` is partitioned by one of the keys
    already, its texts and words are not moved again.
    """
    quantiles = gamma_quantiles()
    size = len(quantiles)
    gammas, logs = F.lit(quantiles), F.lit(np.log(quantiles))
    small = F.lit(np.log(np.arange(1, size + 1)))
    weight = F.col("__weight")
    rounds = -(-samples // ROUND)
    drawn = (weighted_words(documents, keys, text_col)
             .withColumn("__log", F.when(weight <= size, F.get(small, (weight - 1).cast("int"))).otherwise(F.ln(weight)))
             .select(*keys, "__word", "__log", F.explode(F.array(*map(F.lit, range(rounds)))).alias("__round"))
             .select(*keys, "__round", "__log", *[F.xxhash64("__word", "__round", F.lit(i)).alias(f"__bits{i}") for i in range(ROUND)]))

    def value(bits: str) -> Column:
        r = F.get(gammas, F.col(bits).bitwiseAND(size - 1).cast("int"))
        c = F.get(logs, F.shiftrightunsigned(bits, TABLE_BITS).bitwiseAND(size - 1).cast("int"))
        b = F.shiftrightunsigned(bits, 2 * TABLE_BITS) / float(1 << 64 - 2 * TABLE_BITS)
        return c - r * (F.floor(F.col("__log") / r + b) - b + 1)

    least = drawn.groupBy(*keys, "__round").agg(*[F.min(value(f"__bits{i}")).alias(f"__least{i}") for i in range(ROUND)])
    return (least.select(*keys, F.struct("__round", F.array(*[F.hash(f"__least{i}") for i in range(ROUND)]).alias("values")).alias("__part"))
            .groupBy(*keys).agg(F.array_sort(F.collect_list("__part")).alias("__all"))
            .select(*keys, F.slice(F.flatten("__all.values"), 1, samples).alias("fingerprint")))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of equal samples of two fingerprints, an estimate of the texts' similarity."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x) / F.size(a)


def as_text(fingerprint: Column | str) -> Column:
    """A fingerprint as lowercase hexadecimal digits, eight for each sample."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x.cast("bigint").bitwiseAND(0xFFFFFFFF)), 8, "0")), ""))
