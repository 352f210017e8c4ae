"""Toxicity scores from a character n-gram classifier.

A text is the set of its character 3-, 4- and 5-grams, hashed into buckets.  Each bucket is scaled
by the log ratio of its smoothed frequencies in toxic and other texts (naive Bayes), and a logistic
regression on the scaled, length-normalised features gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.llm.shared import add_from_text

LONGEST = 5
SHORTEST = 3
BUCKET_BITS = 18
SAMPLE_PER_CLASS = 1200
STEPS = 120
BLOCK = 1 << 19  # buckets that the fit looks at together


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float


class Features:
    """Distinct n-gram buckets of a text; keeps its marks between texts."""

    def __init__(self):
        self.seen = np.zeros(1 << BUCKET_BITS, bool)

    def buckets(self, text: bytes) -> np.ndarray:
        plain = " " + " ".join(text.decode().lower().split()) + " "
        chars = np.frombuffer(plain.encode("utf-32-le"), "<u4").astype(np.uint64)
        grams = chars
        for n in range(2, min(LONGEST, len(chars)) + 1):
            grams = grams[:-1] * np.uint64(0x100000001B3) + chars[n - 1:]
            if n >= SHORTEST:
                self.seen[grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS)] = True
        found = np.flatnonzero(self.seen)
        self.seen[found] = False
        return found


class LabelledTexts:
    """Buckets of many texts one after another, summed block by block so that only the buckets take memory."""

    def __init__(self, bucket: np.ndarray, sizes: np.ndarray):
        self.bucket, self.sizes = bucket, sizes

    def blocks(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        ends = np.cumsum(self.sizes)
        first = 0
        while first < len(ends):
            start = ends[first] - self.sizes[first]
            last = max(first + 1, int(np.searchsorted(ends, start + BLOCK, "right")))
            yield slice(first, last), self.bucket[start:ends[last - 1]], self.sizes[first:last]
            first = last

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of the values of each text's buckets."""
        out = np.zeros(len(self.sizes))
        for texts, bucket, sizes in self.blocks():
            out[texts] = np.bincount(np.repeat(np.arange(len(sizes)), sizes), values[bucket], len(sizes))
        return out

    def per_bucket(self, values: np.ndarray) -> np.ndarray:
        """Sum of the values of the texts that have each bucket."""
        out = np.zeros(1 << BUCKET_BITS)
        for texts, bucket, sizes in self.blocks():
            out += np.bincount(bucket, np.repeat(values[texts], sizes), len(out))
        return out


def fit(texts: LabelledTexts, toxic: np.ndarray) -> ToxicityModel:
    """Naive Bayes ratios and logistic regression over the buckets of labelled texts.

    Without both classes there is nothing to tell apart, and every text scores the share of the
    class that there is, smoothed.
    """
    size = 1 << BUCKET_BITS
    bias = float(np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1)))
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(np.zeros(size, np.float32), bias)
    yes, no = (1 + texts.per_bucket((toxic == c).astype(float)) for c in (1, 0))
    ratio = np.log(yes / yes.sum()) - np.log(no / no.sum())
    length = np.sqrt(np.maximum(texts.sizes, 1))
    ratio /= np.sqrt(np.mean(texts.per_text(ratio ** 2) / length ** 2))
    # Both classes weigh the same, however rare toxic texts are.
    share = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (len(toxic) - toxic.sum()))
    # Adam on the mean log loss with a small ridge penalty.
    weights = np.zeros(size + 1)
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, STEPS + 1):
        margin = texts.per_text(ratio * weights[:-1]) / length + weights[-1]
        error = share * (1 / (1 + np.exp(-margin)) - toxic)
        slope = np.append(ratio * texts.per_bucket(error / length) + 1e-4 * weights[:-1], error.sum())
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope ** 2
        weights -= 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return ToxicityModel((weights[:-1] * ratio).astype(np.float32), float(weights[-1]))


def train(documents: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", sample_per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit the classifier on labelled documents.

    It learns from at most ``sample_per_class`` rows of each class, those with the smallest hashed
    ids, so the driver holds a bounded sample at any size.  Null labels and texts are left out.
    """
    known = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("toxic")).dropna()
    chosen = [known.filter(F.col("toxic") == c).orderBy(F.xxhash64("id"), "id").limit(sample_per_class) for c in (0, 1)]
    texts = documents.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).dropna()
    sample = texts.join(F.broadcast(chosen[0].union(chosen[1]).dropDuplicates(["id"])), "id")

    def task():
        features = Features()
        return lambda rows: [[features.buckets(t).astype(np.int32).tobytes() for t in rows]]

    rows = add_from_text(sample, "text", [("buckets", "binary", pa.binary())], task).select("id", "toxic", "buckets").toArrow()
    rows = rows.sort_by([("id", "ascending"), ("buckets", "ascending")])
    sizes = np.array([len(b.as_py()) // 4 for b in rows.column("buckets")], np.int64)
    bucket = np.frombuffer(b"".join(b.as_py() for b in rows.column("buckets")), np.int32)
    toxic = rows.column("toxic").to_numpy().astype(np.int64)
    del rows
    return fit(LabelledTexts(bucket, sizes), toxic)


def score(documents: DataFrame, model: ToxicityModel, *, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score_col``, from 0 to 1: how likely a whole text is toxic.  Null counts as empty."""
    def task():
        features = Features()

        def one(text: bytes) -> float:
            found = features.buckets(text)
            margin = float(model.weights[found].sum(dtype=np.float64)) / max(len(found), 1) ** 0.5 + model.bias
            return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))

        return lambda texts: [[one(t) for t in texts]]

    return add_from_text(documents, text_col, [(score_col, "double", pa.float64())], task)
