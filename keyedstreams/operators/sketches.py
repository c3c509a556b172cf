"""Approximate reports that keep a fixed memory per group.

Distinct keys use Spark's HyperLogLog sketches and size percentiles its quantile
sketch; both are partial aggregates, so every task summarizes its own rows and only
sketches of bounded size are shuffled, however hot a stream is.  The sketch of an
hour with few keys takes a few bytes for each.

Heavy keys use the two-pass frequent-items method: every input partition
keeps a Misra-Gries summary of at most ``k`` counters, which is guaranteed to
hold every key with more than 1/(k+1) of that partition's rows.  A key with at
least ``phi`` of all rows has at least ``phi`` of some partition's rows, so the
union of the summaries (at most ``k`` keys per partition) holds every heavy
key.  A second pass counts only those candidates exactly.
"""

from __future__ import annotations

import math
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedstreams.functions.timeutil import floor_time
from keyedstreams.operators.positions import distinct_positions
from keyedstreams.operators.receipts import PERCENTILE_ACCURACY
from keyedstreams.session import load, run_dir

# Relative standard deviation of the distinct counts: 1% keeps almost every group
# within 5% of the exact count (five standard deviations).
DISTINCT_RSD = 0.01
# Candidate sets up to this many keys are broadcast to the counting pass;
# larger ones are joined with a shuffle instead.
BROADCAST_CANDIDATES = 200_000


def approx_distinct_keys(messages: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct keys and exact keyed messages per stream and UTC hour."""
    keyed = messages.where(F.col("key").isNotNull())
    # A sketch of 2^k registers deviates by about 1.04 / 2^(k/2); Spark takes 4 to 21.
    k = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    # Sketches leave out empty binaries, so keys are hashed first.
    keys = F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("key"), k))
    return keyed.groupBy("stream_id", floor_time("ts", 3600).alias("hour")).agg(
        keys.cast("bigint").alias("keys_estimate"), F.count(F.lit(1)).alias("messages"))


def approx_value_size_quantiles(messages: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Median, 95th and 99th percentile of value sizes per stream (distinct positions)."""
    sizes = (distinct_positions(messages, F.octet_length("value").cast("bigint").alias("size"))
             .where(F.col("size").isNotNull()))
    q = F.percentile_approx("size", [0.5, 0.95, 0.99], accuracy)
    return (sizes.groupBy("stream_id")
            .agg(F.count(F.lit(1)).alias("messages"), q.alias("q"), F.max("size").alias("max_bytes"))
            .select("stream_id", "messages", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99"), "max_bytes"))


def _misra_gries(k: int):
    """A ``mapInPandas`` function emitting one partition's Misra-Gries candidates."""
    def summarize(batches):
        counters = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["key"].map(bytes).value_counts()
            counters = counters.add(counts, fill_value=0)
            if len(counters) > k:
                # Subtract the (k+1)-th largest counter from all and keep the
                # positive ones: at most k counters remain.
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        if len(counters):
            yield pd.DataFrame({"key": list(counters.index)})
    return summarize


def approx_heavy_keys(messages: DataFrame, phi: float = 0.01) -> DataFrame:
    """Keys carrying at least ``phi`` of all rows (null keys count in the total only)."""
    k = math.ceil(2 / phi)
    keyed = messages.select("key").where(F.col("key").isNotNull())
    candidates = keyed.mapInPandas(_misra_gries(k), "key binary").distinct()
    spark = messages.sparkSession
    path = os.path.join(run_dir(spark, "heavy_keys"), "candidates")
    candidates.write.parquet(path)
    cand = spark.read.parquet(path)
    small = cand.count() <= BROADCAST_CANDIDATES
    n = messages.count()
    counted = keyed.join(F.broadcast(cand) if small else cand, "key", "left_semi") \
        .groupBy("key").agg(F.count(F.lit(1)).alias("count_estimate"))
    return (counted.where(F.col("count_estimate") >= F.lit(phi * n))
            .select("key", "count_estimate", (F.col("count_estimate") / F.lit(float(n))).alias("share")))


# ---------------------------------------------------------------- jobs

def run_approx_distinct_keys(spark: SparkSession, tables: str) -> DataFrame:
    return approx_distinct_keys(load(spark, tables, "stream_messages"))


def run_approx_value_size_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return approx_value_size_quantiles(load(spark, tables, "stream_messages"))


def run_approx_heavy_keys(spark: SparkSession, tables: str) -> DataFrame:
    return approx_heavy_keys(load(spark, tables, "stream_messages"))


# ---------------------------------------------------------------- exact counterparts (DuckDB)

EXACT_DISTINCT_KEYS_SQL = """
SELECT stream_id, date_trunc('hour', ts) AS hour, count(DISTINCT key) AS keys, count(*) AS messages
FROM stream_messages WHERE key IS NOT NULL GROUP BY ALL
"""

VALUE_SIZES_SQL = """
SELECT DISTINCT stream_id, "partition", "offset", octet_length(value) AS size
FROM stream_messages WHERE value IS NOT NULL
"""

KEY_COUNTS_SQL = """
SELECT key, count(*) AS n, (SELECT count(*) FROM stream_messages) AS total
FROM stream_messages WHERE key IS NOT NULL GROUP BY key
"""
