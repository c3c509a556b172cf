"""Reports over landed message logs: volume, keys, time, offsets and shape.

Every report first reduces the log to distinct positions, projecting only the
small derived columns it needs (lengths, flags, buckets) so the deduplicating
shuffle never moves payloads it does not use.  Aggregations are grouped on
(stream, ...) and rely on Spark's partial aggregation, so a hot stream or key
is pre-aggregated on every task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedstreams.functions import codec
from keyedstreams.functions.timeutil import (MICROS_PER_SECOND, floor_time, parse_interval_seconds,
                                             utc_day, whole_seconds_between)
from keyedstreams.operators.positions import POSITION, distinct_positions
from keyedstreams.operators.ranking import number_within, top_within
from keyedstreams.operators.sequences import consecutive_pairs
from keyedstreams.session import load

UTC = dt.timezone.utc


def partition_skew_report(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """How evenly each stream's messages spread over its partitions."""
    per_part = (distinct_positions(messages, F.lit(1).alias("one"))
                .groupBy("stream_id", "partition").agg(F.count(F.lit(1)).alias("n")))
    per_stream = per_part.groupBy("stream_id").agg(
        F.sum("n").alias("messages"), F.max("n").alias("max_n"), F.min("n").alias("min_n"),
        F.count(F.lit(1)).alias("used"))
    parts = F.coalesce(F.col("c.partitions"), F.col("s.used").cast("int"))
    return (per_stream.alias("s")
            .join(catalog.select("stream_id", "partitions").alias("c"), "stream_id", "left")
            .select("stream_id", parts.alias("partitions"), "messages",
                    F.col("max_n").alias("max_partition_messages"),
                    F.when(F.col("used") < parts, F.lit(0).cast("bigint"))
                    .otherwise(F.col("min_n")).alias("min_partition_messages"),
                    (F.col("max_n") / (F.col("messages") / parts)).alias("skew")))


def hot_keys_topk(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent keys of every stream and their share."""
    pos = distinct_positions(messages, "key")
    totals = pos.groupBy("stream_id").agg(F.count(F.lit(1)).alias("total"))
    counts = pos.where(F.col("key").isNotNull()).groupBy("stream_id", "key") \
        .agg(F.count(F.lit(1)).alias("messages"))
    top = top_within(counts, ["stream_id"], [F.desc("messages"), F.asc("key")], k, spread=["key"])
    return (top.join(totals, "stream_id")
            .select("stream_id", F.col("rank").cast("int").alias("rank"), "key", "messages",
                    (F.col("messages") / F.col("total")).alias("share")))


def throughput_per_minute(messages: DataFrame) -> DataFrame:
    """Messages, bytes and distinct keys per stream and UTC minute."""
    pos = distinct_positions(messages, floor_time("ts", 60).alias("minute"), "key",
                             (codec.byte_length("key") + codec.byte_length("value")).alias("b"))
    return pos.groupBy("stream_id", "minute").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("b").cast("bigint").alias("bytes"),
        F.count_distinct("key").alias("keys"))


def storage_usage_by_day(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored volume per compartment, stream and UTC publish day."""
    pos = distinct_positions(messages, utc_day("ts").alias("day"),
                             codec.byte_length("key").alias("kb"),
                             codec.byte_length("value").alias("vb"))
    usage = pos.groupBy("stream_id", "day").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("kb").cast("bigint").alias("key_bytes"),
        F.sum("vb").cast("bigint").alias("value_bytes"))
    return (usage.join(catalog.select("stream_id", "compartment_id"), "stream_id", "left")
            .select("compartment_id", "stream_id", "day", "messages", "key_bytes", "value_bytes"))


def key_first_last_seen(messages: DataFrame) -> DataFrame:
    """First and last publish time, count and partitions of every key."""
    pos = distinct_positions(messages, "key", "ts").where(F.col("key").isNotNull())
    return pos.groupBy("stream_id", "key").agg(
        F.count(F.lit(1)).alias("messages"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"), F.count_distinct("partition").cast("int").alias("partitions"))


def compact_latest_by_key(messages: DataFrame) -> DataFrame:
    """Latest message per (stream, key): largest ts, then offset, then partition.

    A single aggregate of the max of (ts, offset, partition, value), so every
    task keeps only its own latest row per key before the shuffle.  Copies of a
    position cannot change a maximum, so they need not be removed first.
    """
    latest = messages.where(F.col("key").isNotNull()).groupBy("stream_id", "key").agg(
        F.max(F.struct("ts", "offset", "partition", "value")).alias("m"))
    return latest.select("stream_id", "key", F.col("m.partition").alias("partition"),
                         F.col("m.offset").alias("offset"), F.col("m.ts").alias("ts"),
                         F.col("m.value").alias("value"))


def messages_for_key(messages: DataFrame, key: bytes = b"heartbeat") -> DataFrame:
    """History of one key in every stream, decoded, numbered in publish order."""
    hits = messages.where(F.col("key") == F.lit(bytearray(key)))
    pos = distinct_positions(hits, "ts", "value").withColumn("__t", F.unix_micros("ts"))
    numbered = number_within(pos, ["stream_id"], "__t", ["partition", "offset"], out="seq_in_key",
                             block=60 * MICROS_PER_SECOND)
    return numbered.select(*POSITION, "ts", codec.lenient_text("value").alias("value_text"),
                           "seq_in_key")


def replay_time_range(messages: DataFrame, start: dt.datetime | None = None,
                      end: dt.datetime | None = None) -> DataFrame:
    """Every distinct message published in [start, end)."""
    start = start or dt.datetime(2026, 2, 5, tzinfo=UTC)
    end = end or dt.datetime(2026, 2, 6, tzinfo=UTC)
    hits = messages.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))
    return distinct_positions(hits, "ts", "key", "value")


def silent_periods(messages: DataFrame, threshold: str = "15 minutes") -> DataFrame:
    """Gaps longer than ``threshold`` between consecutive publish times."""
    limit = int(parse_interval_seconds(threshold) * MICROS_PER_SECOND)
    t = messages.select("stream_id", F.unix_micros("ts").alias("t"))
    pairs = consecutive_pairs(t, ["stream_id"], "t", block=3600 * MICROS_PER_SECOND)
    return (pairs.where(F.col("next") - F.col("prev") > limit)
            .select("stream_id", F.timestamp_micros("prev").alias("silence_start"),
                    F.timestamp_micros("next").alias("silence_end"),
                    F.floor((F.col("next") - F.col("prev")) / MICROS_PER_SECOND).cast("bigint")
                    .alias("seconds")))


def key_partition_moves(messages: DataFrame) -> DataFrame:
    """Keys that went on in another partition, with the offsets on both sides.

    A stream's messages of one key are ordered by publish time, partition and
    offset.  Neighbours within an hour come from a window over that hour, those
    across hours from each hour's first and last message, so a very frequent key
    is never sorted in one task.  Copies of a position stand side by side in the
    same partition and report no move.
    """
    group = ["stream_id", "key"]
    m = messages.where(F.col("key").isNotNull()).select(
        *group, floor_time("ts", 3600).alias("hour"), F.struct("ts", "partition", "offset").alias("to"))
    inside = m.withColumn("from", F.lag("to").over(Window.partitionBy(*group, "hour").orderBy("to")))
    hours = m.groupBy(*group, "hour").agg(F.min("to").alias("to"), F.max("to").alias("last"))
    across = hours.withColumn("from", F.lag("last").over(Window.partitionBy(*group).orderBy("hour")))
    pairs = inside.select(*group, "from", "to").unionByName(across.select(*group, "from", "to"))
    return (pairs.where(F.col("from.partition") != F.col("to.partition"))
            .select(*group, F.col("from.partition").alias("from_partition"),
                    F.col("from.offset").alias("from_offset"), F.col("from.ts").alias("last_ts"),
                    F.col("to.partition").alias("to_partition"), F.col("to.offset").alias("to_offset"),
                    F.col("to.ts").alias("first_ts")))


def dedupe_redelivered(messages: DataFrame) -> DataFrame:
    """Positions landed more than once, with their copy count."""
    row = F.struct("ts", "key", "value", "landed_at")
    return (messages.groupBy(*POSITION)
            .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("lo"), F.max(row).alias("hi"))
            .where(F.col("copies") >= 2)
            .select(*POSITION, "copies", F.col("lo").eqNullSafe(F.col("hi")).alias("identical")))


def offset_gap_report(messages: DataFrame) -> DataFrame:
    """Runs of offsets missing between a partition's lowest and highest offset."""
    pairs = consecutive_pairs(messages, ["stream_id", "partition"], "offset", block=1 << 20)
    return (pairs.where(F.col("next") - F.col("prev") > 1)
            .select("stream_id", "partition", (F.col("prev") + 1).alias("gap_start"),
                    (F.col("next") - 1).alias("gap_end"),
                    (F.col("next") - F.col("prev") - 1).alias("missing")))


def partition_offset_bounds(messages: DataFrame) -> DataFrame:
    """Retained offset and time range of every partition."""
    pos = distinct_positions(messages, "ts")
    return pos.groupBy("stream_id", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))


def late_landing_report(messages: DataFrame, threshold: str = "1 hour") -> DataFrame:
    """How late messages landed after publication, per stream and UTC day."""
    limit = int(parse_interval_seconds(threshold) * MICROS_PER_SECOND)
    delay = F.unix_micros("landed_at") - F.unix_micros("ts")
    pos = distinct_positions(messages, utc_day("ts").alias("day"), delay.alias("d"))
    return pos.groupBy("stream_id", "day").agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("d") > limit, 1)).alias("late"),
        F.floor(F.max("d") / MICROS_PER_SECOND).cast("bigint").alias("max_delay_seconds"))


def message_shape_profile(messages: DataFrame) -> DataFrame:
    """Nulls, empty keys, sizes and multi-line values of each stream."""
    newline = F.lit(bytearray(b"\n"))
    pos = distinct_positions(
        messages,
        F.col("key").isNull().alias("nk"),
        (F.octet_length("key") == 0).alias("ek"),
        F.col("value").isNull().alias("nv"),
        F.coalesce(F.contains(F.col("value"), newline), F.lit(False)).alias("ml"),
        F.octet_length("value").cast("bigint").alias("vb"))
    return pos.groupBy("stream_id").agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("nk"), 1)).alias("null_keys"),
        F.count(F.when(F.col("ek"), 1)).alias("empty_keys"),
        F.count(F.when(F.col("nv"), 1)).alias("null_values"),
        F.count(F.when(F.col("ml"), 1)).alias("multi_line_values"),
        F.max("vb").alias("max_value_bytes"), F.avg("vb").alias("avg_value_bytes"))


def key_partition_spread(messages: DataFrame) -> DataFrame:
    """Keys found in more than one partition of a stream."""
    pos = distinct_positions(messages, "key").where(F.col("key").isNotNull())
    return (pos.groupBy("stream_id", "key")
            .agg(F.count_distinct("partition").cast("int").alias("partitions"),
                 F.count(F.lit(1)).alias("messages"))
            .where(F.col("partitions") >= 2))


def micro_batch(messages: DataFrame, interval: str = "10 seconds") -> DataFrame:
    """Size and offset range of each stream's epoch-aligned publish-time batches."""
    secs = parse_interval_seconds(interval)
    pos = distinct_positions(messages, floor_time("ts", secs).alias("batch_start"),
                             codec.byte_length("value").alias("vb"))
    return pos.groupBy("stream_id", "batch_start").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("vb").cast("bigint").alias("bytes"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"))


def preview_batches(messages: DataFrame, n: int = 10, interval: str = "10 seconds") -> DataFrame:
    """First ``n`` messages of every batch, by partition then offset, rendered."""
    secs = parse_interval_seconds(interval)
    pos = distinct_positions(messages, floor_time("ts", secs).alias("batch_start"), "key", "value")
    w = Window.partitionBy("stream_id", "batch_start").orderBy("partition", "offset")
    head = pos.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return head.select("stream_id", "batch_start", F.col("rank").cast("int").alias("rank"),
                       "partition", "offset",
                       codec.render(codec.lenient_text("key"), codec.lenient_text("value"))
                       .alias("line"))


# ---------------------------------------------------------------- jobs over a table folder

def _messages(spark, tables):
    return load(spark, tables, "stream_messages")


def _catalog(spark, tables):
    return load(spark, tables, "stream_catalog")


def run_partition_skew_report(spark: SparkSession, tables: str) -> DataFrame:
    return partition_skew_report(_messages(spark, tables), _catalog(spark, tables))


def run_hot_keys_topk(spark: SparkSession, tables: str) -> DataFrame:
    return hot_keys_topk(_messages(spark, tables))


def run_throughput_per_minute(spark: SparkSession, tables: str) -> DataFrame:
    return throughput_per_minute(_messages(spark, tables))


def run_storage_usage_by_day(spark: SparkSession, tables: str) -> DataFrame:
    return storage_usage_by_day(_messages(spark, tables), _catalog(spark, tables))


def run_key_first_last_seen(spark: SparkSession, tables: str) -> DataFrame:
    return key_first_last_seen(_messages(spark, tables))


def run_compact_latest_by_key(spark: SparkSession, tables: str) -> DataFrame:
    return compact_latest_by_key(_messages(spark, tables))


def run_messages_for_key(spark: SparkSession, tables: str) -> DataFrame:
    return messages_for_key(_messages(spark, tables))


def run_replay_time_range(spark: SparkSession, tables: str) -> DataFrame:
    return replay_time_range(_messages(spark, tables))


def run_silent_periods(spark: SparkSession, tables: str) -> DataFrame:
    return silent_periods(_messages(spark, tables))


def run_key_partition_moves(spark: SparkSession, tables: str) -> DataFrame:
    return key_partition_moves(_messages(spark, tables))


def run_dedupe_redelivered(spark: SparkSession, tables: str) -> DataFrame:
    return dedupe_redelivered(_messages(spark, tables))


def run_offset_gap_report(spark: SparkSession, tables: str) -> DataFrame:
    return offset_gap_report(_messages(spark, tables))


def run_partition_offset_bounds(spark: SparkSession, tables: str) -> DataFrame:
    return partition_offset_bounds(_messages(spark, tables))


def run_late_landing_report(spark: SparkSession, tables: str) -> DataFrame:
    return late_landing_report(_messages(spark, tables))


def run_message_shape_profile(spark: SparkSession, tables: str) -> DataFrame:
    return message_shape_profile(_messages(spark, tables))


def run_key_partition_spread(spark: SparkSession, tables: str) -> DataFrame:
    return key_partition_spread(_messages(spark, tables))


def run_micro_batch(spark: SparkSession, tables: str) -> DataFrame:
    return micro_batch(_messages(spark, tables))


def run_preview_batches(spark: SparkSession, tables: str) -> DataFrame:
    return preview_batches(_messages(spark, tables))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DISTINCT = "SELECT DISTINCT * FROM stream_messages"

PARTITION_SKEW_REPORT_SQL = f"""
WITH m AS ({_DISTINCT}),
pp AS (SELECT stream_id, "partition", count(*) AS n FROM m GROUP BY ALL),
ps AS (SELECT stream_id, sum(n) AS messages, max(n) AS mx, min(n) AS mn, count(*) AS used
       FROM pp GROUP BY ALL)
SELECT ps.stream_id, CAST(coalesce(c.partitions, ps.used) AS INTEGER) AS partitions,
       CAST(ps.messages AS BIGINT) AS messages, mx AS max_partition_messages,
       CASE WHEN used < coalesce(c.partitions, ps.used) THEN 0 ELSE mn END AS min_partition_messages,
       mx / (ps.messages / coalesce(c.partitions, ps.used)) AS skew
FROM ps LEFT JOIN stream_catalog c USING (stream_id)
"""

HOT_KEYS_TOPK_SQL = f"""
WITH m AS ({_DISTINCT}),
t AS (SELECT stream_id, count(*) AS total FROM m GROUP BY ALL),
k AS (SELECT stream_id, key, count(*) AS messages FROM m WHERE key IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY stream_id ORDER BY messages DESC, key) AS rank
      FROM k)
SELECT r.stream_id, CAST(rank AS INTEGER) AS rank, key, messages, messages / total AS share
FROM r JOIN t USING (stream_id) WHERE rank <= 10
"""

_MINUTE = "time_bucket(INTERVAL 1 minute, ts)"

THROUGHPUT_PER_MINUTE_SQL = f"""
WITH m AS ({_DISTINCT})
SELECT stream_id, {_MINUTE} AS minute, count(*) AS messages,
       CAST(sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS BIGINT) AS bytes,
       count(DISTINCT key) AS keys
FROM m GROUP BY ALL
"""

STORAGE_USAGE_BY_DAY_SQL = f"""
WITH m AS ({_DISTINCT})
SELECT c.compartment_id, m.stream_id, CAST(timezone('UTC', m.ts) AS DATE) AS day, count(*) AS messages,
       CAST(sum(coalesce(octet_length(key), 0)) AS BIGINT) AS key_bytes,
       CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS value_bytes
FROM m LEFT JOIN stream_catalog c USING (stream_id)
GROUP BY ALL
"""

KEY_FIRST_LAST_SEEN_SQL = f"""
WITH m AS ({_DISTINCT})
SELECT stream_id, key, count(*) AS messages, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(count(DISTINCT "partition") AS INTEGER) AS partitions
FROM m WHERE key IS NOT NULL GROUP BY ALL
"""

COMPACT_LATEST_BY_KEY_SQL = f"""
WITH m AS ({_DISTINCT}),
r AS (SELECT *, row_number() OVER (PARTITION BY stream_id, key
                                   ORDER BY ts DESC, "offset" DESC, "partition" DESC) AS rn
      FROM m WHERE key IS NOT NULL)
SELECT stream_id, key, "partition", "offset", ts, value FROM r WHERE rn = 1
"""

REPLAY_TIME_RANGE_SQL = f"""
SELECT DISTINCT stream_id, "partition", "offset", ts, key, value FROM stream_messages
WHERE ts >= TIMESTAMPTZ '2026-02-05 00:00:00+00' AND ts < TIMESTAMPTZ '2026-02-06 00:00:00+00'
"""

SILENT_PERIODS_SQL = """
WITH t AS (SELECT DISTINCT stream_id, ts FROM stream_messages),
p AS (SELECT stream_id, lag(ts) OVER (PARTITION BY stream_id ORDER BY ts) AS prev, ts AS next FROM t)
SELECT stream_id, prev AS silence_start, next AS silence_end,
       CAST(floor((epoch_us(next) - epoch_us(prev)) / 1000000) AS BIGINT) AS seconds
FROM p WHERE prev IS NOT NULL AND epoch_us(next) - epoch_us(prev) > 900000000
"""

KEY_PARTITION_MOVES_SQL = """
WITH m AS (SELECT DISTINCT stream_id, key, "partition", "offset", ts FROM stream_messages WHERE key IS NOT NULL),
p AS (SELECT stream_id, key, lag("partition") OVER w AS from_partition, lag("offset") OVER w AS from_offset,
             lag(ts) OVER w AS last_ts, "partition" AS to_partition, "offset" AS to_offset, ts AS first_ts
      FROM m WINDOW w AS (PARTITION BY stream_id, key ORDER BY ts, "partition", "offset"))
SELECT * FROM p WHERE from_partition <> to_partition
"""

DEDUPE_REDELIVERED_SQL = """
SELECT stream_id, "partition", "offset", count(*) AS copies,
       count(DISTINCT (ts, key, value, landed_at)) = 1 AS identical
FROM stream_messages GROUP BY ALL HAVING count(*) >= 2
"""

OFFSET_GAP_REPORT_SQL = """
WITH o AS (SELECT DISTINCT stream_id, "partition", "offset" FROM stream_messages),
p AS (SELECT *, lead("offset") OVER (PARTITION BY stream_id, "partition" ORDER BY "offset") AS nxt
      FROM o)
SELECT stream_id, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end,
       nxt - "offset" - 1 AS missing
FROM p WHERE nxt - "offset" > 1
"""

PARTITION_OFFSET_BOUNDS_SQL = f"""
WITH m AS ({_DISTINCT})
SELECT stream_id, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS messages, min(ts) AS first_ts, max(ts) AS last_ts
FROM m GROUP BY ALL
"""

LATE_LANDING_REPORT_SQL = f"""
WITH m AS ({_DISTINCT})
SELECT stream_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS messages,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(ts) > 3600000000) AS late,
       CAST(floor(max(epoch_us(landed_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM m GROUP BY ALL
"""

MESSAGE_SHAPE_PROFILE_SQL = f"""
WITH m AS ({_DISTINCT})
SELECT stream_id, count(*) AS messages,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE octet_length(key) = 0) AS empty_keys,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE regexp_matches(hex(value), '^(?:..)*0A')) AS multi_line_values,
       CAST(max(octet_length(value)) AS BIGINT) AS max_value_bytes,
       avg(octet_length(value)) AS avg_value_bytes
FROM m GROUP BY ALL
"""

KEY_PARTITION_SPREAD_SQL = f"""
WITH m AS ({_DISTINCT})
SELECT stream_id, key, CAST(count(DISTINCT "partition") AS INTEGER) AS partitions,
       count(*) AS messages
FROM m WHERE key IS NOT NULL GROUP BY ALL HAVING count(DISTINCT "partition") >= 2
"""

MICRO_BATCH_SQL = f"""
WITH m AS ({_DISTINCT})
SELECT stream_id, time_bucket(INTERVAL 10 second, ts) AS batch_start, count(*) AS messages,
       CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS bytes,
       min("offset") AS min_offset, max("offset") AS max_offset
FROM m GROUP BY ALL
"""
