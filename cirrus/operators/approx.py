"""Approximate aggregates for sizing and skew detection.

These use Spark's mergeable sketches (quantile summaries, HyperLogLog++),
which aggregate partially on each task and merge after the shuffle, so their
cost and memory do not grow with a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.operators.common import LOC, lookback


def approx_temperature_quantiles(obs: DataFrame, as_of, days: float = 30,
                                 accuracy: int = 10_000) -> DataFrame:
    """10th, 50th and 90th temperature percentiles per location (rank error under 1/accuracy)."""
    rows = lookback(obs, as_of, days=days).filter(F.col("temperature_f").isNotNull())
    q = F.percentile_approx("temperature_f", [0.1, 0.5, 0.9], accuracy)
    return (rows.groupBy(*LOC)
                .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
                .select(*LOC, "readings", F.col("_q")[0].alias("p10"),
                        F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")))


def approx_daily_distinct_events(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows per day and an estimate of distinct event ids (relative standard deviation ``rsd``)."""
    return (obs.groupBy(F.date_trunc("day", "recorded_at").alias("day"))
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.approx_count_distinct("event_id", rsd).alias("distinct_events")))


def heavy_message_keys(msgs: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Message keys carrying at least ``min_share`` of the log.

    Counting per key is a partially aggregated group-by (one partial row per
    key and task, so a hot key is cheap); the total is a scalar subquery.
    The counts reported are exact, which satisfies any approximate bound.
    """
    total = msgs.select(F.count(F.lit(1))).scalar()
    counts = msgs.groupBy("key").agg(F.count(F.lit(1)).alias("count"))
    return counts.filter(F.col("count") >= F.lit(min_share) * total)
