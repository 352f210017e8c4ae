"""Brute-force checks of the sequential and approximate analyses."""

import math

from pyspark.sql import functions as F

from cirrus.plans import analytics as jobs
from cirrus.sources.tables import read_table


def _readings(spark, sf001, days=30):
    from cirrus.operators.common import lookback

    obs = read_table(spark, sf001, "current_weather")
    return lookback(obs, "2025-07-01 00:00:00", days=days).toPandas()


def test_smoothed_temperature_matches_sequential(spark, sf001):
    pdf = _readings(spark, sf001)
    pdf = pdf[pdf.temperature_f.notna()].copy()
    pdf["t"] = pdf.temperature_f.astype(float)
    pdf = pdf.sort_values(["city", "state", "recorded_at", "event_id", "t"], kind="mergesort")
    expected = []
    for _, g in pdf.groupby(["city", "state"], sort=False):
        level = None
        for t in g.t:
            level = t if level is None else 0.3 * t + 0.7 * level
            expected.append(level)
    pdf["expected"] = expected
    got = jobs.run_smoothed_temperature(spark, sf001).toPandas()
    got["t"] = got.temperature_f.astype(float)
    assert len(got) == len(pdf)
    keys = ["city", "state", "recorded_at", "event_id", "t"]
    exp = pdf.sort_values(keys + ["expected"]).expected.to_numpy()
    act = got.sort_values(keys + ["smoothed"]).smoothed.to_numpy()
    assert abs(exp - act).max() < 1e-9


def test_approx_quantiles_within_rank_bound(spark, sf001):
    pdf = _readings(spark, sf001)
    got = jobs.run_approx_temperature_quantiles(spark, sf001).toPandas()
    for r in got.itertuples():
        temps = sorted(pdf[(pdf.city == r.city) & (pdf.state == r.state)].temperature_f.dropna())
        n = len(temps)
        assert r.readings == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, t in enumerate(temps) if t == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
        assert r.p10 <= r.p50 <= r.p90


def test_distinct_events_and_heavy_keys(spark, sf001):
    obs = read_table(spark, sf001, "current_weather")
    exact = {r.day: r.n for r in obs.groupBy(F.date_trunc("day", "recorded_at").alias("day"))
             .agg(F.count_distinct("event_id").alias("n")).collect()}
    for r in jobs.run_approx_daily_distinct_events(spark, sf001).collect():
        assert abs(r.distinct_events - exact[r.day]) <= 0.05 * exact[r.day]
    msgs = read_table(spark, sf001, "weather_messages")
    n = msgs.count()
    counts = {r.key: r["count"] for r in msgs.groupBy("key").count().collect()}
    got = {r.key: r["count"] for r in jobs.run_heavy_message_keys(spark, sf001).collect()}
    assert {k for k, c in counts.items() if c >= 0.05 * n} <= set(got)
    assert all(counts[k] >= 0.04 * n and abs(c - counts[k]) <= 0.01 * n for k, c in got.items())


def test_steady_state_is_a_distribution(spark, sf001):
    got = jobs.run_condition_steady_state(spark, sf001).toPandas()
    sums = got.groupby(["city", "state"]).stationary_share.sum()
    assert ((sums - 1).abs() < 1e-9).all()
    assert (got.stationary_share >= 0).all()


def _skewed_rows(spark, n_hot=3000, n_cold=40):
    """Made-up readings: one location with most rows, others sparse, gaps and exact repeats."""
    import datetime as dt
    import random
    from decimal import Decimal

    rng = random.Random(5)
    rows = []
    base = dt.datetime(2025, 6, 1)
    for i in range(n_hot):
        t = base + dt.timedelta(minutes=7 * i + (600 if i > n_hot // 2 else 0))
        temp = None if i % 97 == 0 else Decimal(str(round(rng.uniform(-10, 110), 2)))
        rows.append((f"e{i:05d}", "Hot", "AZ", temp, t, ["Clear", "Overcast"][rng.random() < 0.3]))
        if i % 50 == 0:
            rows.append(rows[-1])
    for c in range(5):
        for i in range(n_cold):
            t = base + dt.timedelta(hours=5 * i + c)
            rows.append((f"c{c}-{i}", f"Cold{c}", "KS", Decimal(str(round(rng.uniform(0, 90), 2))),
                         t, "Clear"))
    return spark.createDataFrame(
        rows, "event_id string, city string, state string, temperature_f decimal(5,2), "
              "recorded_at timestamp, summary string")


def test_neighbors_across_tiny_chunks(spark):
    from pyspark.sql import functions as F

    from cirrus.functions.sequences import with_neighbors
    from cirrus.operators.common import LOC, reading_order, reading_sort_key

    df = _skewed_rows(spark)
    chunk = F.date_trunc("minute", "recorded_at")
    got = with_neighbors(df, LOC, reading_order(), chunk, ["event_id", "summary"],
                         sort_key=reading_sort_key()).select(
        "event_id", "city", "recorded_at", "temperature_f",
        F.col("prev_row.event_id").alias("p"), F.col("next_row.event_id").alias("n")).toPandas()
    pdf = df.toPandas()
    pdf["t"] = pdf.temperature_f.astype(float)
    pdf = pdf.sort_values(["city", "state", "recorded_at", "event_id", "t"], na_position="first",
                          kind="mergesort")
    pdf["p"] = pdf.groupby(["city", "state"]).event_id.shift(1)
    pdf["n"] = pdf.groupby(["city", "state"]).event_id.shift(-1)
    key = ["event_id", "recorded_at"]
    a = sorted(zip(pdf.event_id, pdf.p.fillna(""), pdf.n.fillna("")))
    b = sorted(zip(got.event_id, got.p.fillna(""), got.n.fillna("")))
    assert a == b


def test_smoothing_across_many_partitions(spark):
    from cirrus.operators.series import smoothed_temperature

    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = _skewed_rows(spark).withColumn("humidity", F.lit(50))
        got = smoothed_temperature(df, "2025-07-01 00:00:00", days=60).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    pdf = _skewed_rows(spark).toPandas()
    pdf = pdf[pdf.temperature_f.notna()].copy()
    pdf["t"] = pdf.temperature_f.astype(float)
    pdf = pdf.sort_values(["city", "state", "recorded_at", "event_id", "t"], kind="mergesort")
    expected = []
    for _, g in pdf.groupby(["city", "state"], sort=False):
        level = None
        for t in g.t:
            level = t if level is None else 0.3 * t + 0.7 * level
            expected.append(level)
    pdf["expected"] = expected
    got["t"] = got.temperature_f.astype(float)
    keys = ["city", "state", "recorded_at", "event_id", "t"]
    exp = pdf.sort_values(keys + ["expected"]).expected.to_numpy()
    act = got.sort_values(keys + ["smoothed"]).smoothed.to_numpy()
    assert len(exp) == len(act) and abs(exp - act).max() < 1e-9


def test_finer_chunks_give_the_same_results(spark, sf001):
    from cirrus.operators import patterns, series
    from cirrus.sources.tables import observations

    obs = observations(spark, sf001)
    as_of = "2025-07-01 00:00:00"
    hourly = [patterns.condition_transitions(obs, as_of, chunk="hour"),
              patterns.condition_streaks(obs, as_of, chunk="hour"),
              series.temperature_change_rates(obs, as_of, chunk="hour")]
    finer = [patterns.condition_transitions(obs, as_of, chunk="minute"),
             patterns.condition_streaks(obs, as_of, chunk="minute"),
             series.temperature_change_rates(obs, as_of, chunk="minute")]
    for a, b in zip(hourly, finer):
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
