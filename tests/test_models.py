"""Rate anomalies against a brute-force pandas version; the failure model's held-out quality."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from keyedstreams.operators import anomalies


def _brute_force_anomalies(path: str, threshold: float, min_scale: float) -> set:
    m = pd.read_parquet(path, columns=["stream_id", "partition", "offset", "ts"])
    m = m.drop_duplicates(["stream_id", "partition", "offset"])
    m["minute"] = m["ts"].dt.floor("min")
    flagged = set()
    for sid, g in m.groupby("stream_id"):
        counts = g.groupby("minute").size()
        grid = pd.date_range(counts.index.min(), counts.index.max(), freq="min")
        x = counts.reindex(grid, fill_value=0).to_numpy()
        med = np.quantile(x, 0.5, method="inverted_cdf")
        mad = np.quantile(np.abs(x - med), 0.5, method="inverted_cdf")
        scale = max(anomalies.MAD_TO_SIGMA * mad, min_scale)
        z = (x - med) / scale
        for t, zz, n in zip(grid, z, x):
            if abs(zz) > threshold:
                flagged.add((sid, t.tz_convert("UTC").tz_localize(None).isoformat(), int(n),
                             "burst" if zz > 0 else "outage"))
    return flagged


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("threshold", [2.0, 6.0])
def test_anomalies_match_brute_force(spark, data_root, folder, threshold):
    path = f"{data_root}/{folder}/stream_messages.parquet"
    got = {(r.stream_id, r.minute.isoformat(), r.messages, r.kind)
           for r in anomalies.throughput_anomalies(spark.read.parquet(path), threshold).collect()}
    assert got == _brute_force_anomalies(path, threshold, 1.0)


def test_minute_grid_counts_silence_as_zero(spark):
    # Made-up messages for the test: two minutes of traffic around three silent ones.
    rows = [("s", 0, i, f"2026-02-02 00:00:{i:02d}") for i in range(5)] + \
           [("s", 0, 10, "2026-02-02 00:04:00"), ("s", 0, 10, "2026-02-02 00:04:00")]
    df = spark.createDataFrame(rows, "stream_id string, partition int, offset int, t string") \
        .withColumn("ts", F.to_timestamp("t"))
    got = [r.messages for r in anomalies.minute_counts(df).orderBy("minute").collect()]
    assert got == [5, 0, 0, 0, 1]


def test_outage_of_a_slow_stream(spark):
    # Made-up messages for the test: about one in ten minutes for two days, with twelve hours missing.
    at = [10 * i + i * i % 7 for i in range(288) if not 100 <= i < 172]
    df = spark.createDataFrame([("s", 0, i, 60 * m) for i, m in enumerate(at)],
                               "stream_id string, partition int, offset int, t long") \
        .withColumn("ts", F.timestamp_seconds("t"))
    found = anomalies.bursts_and_outages(df).select(F.unix_seconds("minute"), "kind", "minutes").collect()
    assert [tuple(r) for r in found] == [(60 * (at[99] + 1), "outage", at[100] - at[99] - 1)]


def test_a_silence_is_one_row(spark):
    # Made-up messages for the test: two, a year apart.
    df = spark.createDataFrame([("s", 0, 0, 0), ("s", 0, 1, 365 * 86400)],
                               "stream_id string, partition int, offset int, t long").withColumn("ts", F.timestamp_seconds("t"))
    rows = anomalies.minute_runs(df).orderBy("at").collect()
    assert [(r.messages, r.minutes) for r in rows] == [(1, 1), (0, 365 * 1440 - 1), (1, 1)]
