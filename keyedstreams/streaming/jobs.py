"""Streaming jobs that follow a landed message table.

Every job reads the table with the file stream source, keeps its progress in
a checkpoint of its own (one checkpoint is one consumer) and writes through an
exactly-once sink: Spark's file sink, whose commit log makes a replayed batch
invisible twice, or ``foreachBatch`` into a folder per batch id that a replay
overwrites.  Jobs are run as catch-up runs (``run_to_end``); the same queries
run continuously with a processing-time trigger (``start_continuous``).

Repeated positions are removed against the runs of offsets that have landed
(``landing``), not with streaming state: copies of a position may arrive in any
later batch, and state would have to hold every position ever seen.  Results that
later batches change are kept in tables of hash buckets (``bucket_table``).
"""

from __future__ import annotations

import math
import os
import sys
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedstreams.functions import codec
from keyedstreams.functions.timeutil import MICROS_PER_SECOND, floor_time, parse_interval_seconds
from keyedstreams.operators.positions import POSITION
from keyedstreams.operators.runs import merge_runs
from keyedstreams.session import run_dir
from keyedstreams.sources.tables import follow_table
from keyedstreams.streaming.bucket_table import BucketTable
from keyedstreams.streaming.landing import MESSAGE_COLUMNS, land, landed
from keyedstreams.streaming.runner import batch_log_writer, latest_per_key, run_batches, run_to_end


def _dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    base = run_dir(spark, job)
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def _follow(spark: SparkSession, tables: str, max_files: int | None = None) -> DataFrame:
    return follow_table(spark, tables, "stream_messages", max_files)


def _read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    return spark.read.schema(like.schema).parquet(path)


# ---------------------------------------------------------------- plain scans

def stream_scan(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Copy every arriving row unchanged to ``out``; returns what has been copied."""
    rows = stream.select(*MESSAGE_COLUMNS)
    run_to_end(rows, checkpoint, path=out, name=None)
    return _read_back(spark, out, rows)


def land_message_log(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Ingest arriving rows into a table partitioned by day and partition, each position once."""
    land(stream, table, checkpoint, ("day", "partition"))
    return landed(stream, table).select(*MESSAGE_COLUMNS, "day")


# ---------------------------------------------------------------- rendering consumers

def start_receiver(stream: DataFrame, out: str, checkpoint: str, group: str = "receiver",
                   interval_seconds: int = 10, show: int = 10, every: str | None = None):
    """Render each distinct position once and print the first ``show`` lines of each batch.

    ``group`` names the consumer group; its progress is ``checkpoint``, so a new
    group starts at the oldest retained message and a restarted one resumes after
    its last committed batch.  Each micro-batch is written to its own folder below
    ``out``.  The preview goes to standard error, in position order; ``show = 0``
    turns it off.  With ``every`` (such as '10 seconds') the receiver goes on
    following the stream and its running query is returned.
    """
    write = batch_log_writer(out)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(*POSITION, floor_time("ts", interval_seconds).alias("batch_start"),
                             codec.render(codec.lenient_text("key"), codec.lenient_text("value")).alias("line"))
        write(lines, batch_id)
        if show:
            written = batch.sparkSession.read.parquet(f"{out}/batch_id={int(batch_id)}")
            for row in written.orderBy(*POSITION).limit(show).collect():
                print(row["line"], file=sys.stderr)

    return land(stream, f"{checkpoint}-distinct", checkpoint, then=deliver, every=every, name=group)


def receiver(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str,
             group: str = "receiver", interval_seconds: int = 10, show: int = 10) -> DataFrame:
    """Run the receiver until it has caught up; returns all delivered lines.

    ``shown`` marks the first ``show`` rows of every (stream, time batch) in
    partition, then offset order.
    """
    start_receiver(stream, out, checkpoint, group, interval_seconds, show)
    w = Window.partitionBy("stream_id", "batch_start").orderBy("partition", "offset")
    delivered = spark.read.parquet(out).drop("batch_id")
    return delivered.select(*POSITION, "batch_start", "line",
                            (F.row_number().over(w) <= show).alias("shown"))


def stream_lines_to_files(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str,
                          null_token: str = "None") -> DataFrame:
    """Write each distinct position as 'key: value' text, one folder of files per batch."""
    write = batch_log_writer(out, "text")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        write(batch.select(codec.render(codec.lenient_text("key"), codec.lenient_text("value"), null_token)), batch_id)

    land(stream, f"{checkpoint}-distinct", checkpoint, then=deliver)
    return spark.read.text(out).select(F.col("value").alias("line"))


def streaming_quarantine_invalid(spark: SparkSession, stream: DataFrame, out: str,
                                 checkpoint: str) -> DataFrame:
    """Decode valid UTF-8 messages; divert the others with their raw bytes to quarantine."""
    bad = (F.coalesce(~codec.utf8_valid("key"), F.lit(False))
           | F.coalesce(~codec.utf8_valid("value"), F.lit(False)))
    decoded_log, quarantine_log = os.path.join(out, "decoded"), os.path.join(out, "quarantine")
    write_decoded, write_quarantine = batch_log_writer(decoded_log), batch_log_writer(quarantine_log)

    def split(batch: DataFrame, batch_id: int) -> None:
        write_decoded(batch.where(~bad).select(
            *POSITION, codec.strict_text("key").alias("key"), codec.strict_text("value").alias("value")),
            batch_id)
        write_quarantine(batch.where(bad).select(*MESSAGE_COLUMNS), batch_id)

    land(stream, f"{checkpoint}-distinct", checkpoint, then=split)
    decoded = spark.read.schema("stream_id string, partition int, offset bigint, key string, "
                                "value string, batch_id bigint").parquet(decoded_log)
    quarantined = spark.read.schema("stream_id string, partition int, offset bigint, "
                                    "batch_id bigint").parquet(quarantine_log)
    return (decoded.select(*POSITION, "key", "value", F.lit(False).alias("quarantined"))
            .unionByName(quarantined.select(*POSITION, F.lit(None).cast("string").alias("key"),
                                            F.lit(None).cast("string").alias("value"),
                                            F.lit(True).alias("quarantined"))))


# ---------------------------------------------------------------- keyed state and windows

def _latest_values(rows: DataFrame, group: list[str]) -> DataFrame:
    """The latest message of every group: by ts, then offset, then partition.

    Two different rows at the same position (a corrupt copy) are ordered by
    their value, a null value first, so the choice never depends on batching.
    """
    order = F.struct("ts", "offset", "partition", F.col("value").isNotNull(),
                     F.coalesce("value", F.lit(b"")))
    latest = F.max_by(F.struct("partition", "offset", "ts", "value"), order).alias("v")
    return rows.groupBy(*group).agg(latest).select(*group, "v.*")


def value_table(spark: SparkSession, folder: str) -> BucketTable:
    """The keyed table of ``upsert_latest_values``: latest row per (stream, key)."""
    return BucketTable(spark, folder, "stream_id string, key binary, partition int, offset bigint, "
                       "ts timestamp, value binary", ["stream_id", "key"], _latest_values)


def upsert_latest_values(spark: SparkSession, stream: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """Keep the latest message of every (stream, key), merging each micro-batch into a keyed table.

    A late or replayed row never replaces a newer one, whatever the batching.
    """
    table = value_table(spark, folder)
    columns = ["stream_id", "key", "partition", "offset", "ts", "value"]
    run_batches(stream.where(F.col("key").isNotNull()).select(*columns), checkpoint, table.merge)
    return table.read()


def _add_up(rows: DataFrame, group: list[str]) -> DataFrame:
    return rows.groupBy(*group).agg(F.sum("messages").alias("messages"), F.sum("bytes").alias("bytes"))


def sliding_window_rates(spark: SparkSession, stream: DataFrame, folder: str, checkpoint: str,
                         length: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Messages and value bytes per stream over sliding windows, late rows included.

    Totals are a keyed table that each batch adds to: no window is ever closed, so
    they would otherwise stay in streaming state for good.
    """
    totals = BucketTable(spark, folder, "stream_id string, window_start timestamp, messages bigint, bytes bigint",
                         ["stream_id", "window_start"], _add_up)

    # Rows are added up in slices that no window cuts, before each slice is put into several windows.
    width = math.gcd(*(round(parse_interval_seconds(t) * MICROS_PER_SECOND) for t in (length, slide)))

    def add(batch: DataFrame, batch_id: int) -> None:
        slices = batch.groupBy("stream_id", F.window("ts", f"{width} microseconds").start.alias("slice")).agg(
            F.count(F.lit(1)).alias("messages"), F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"))
        totals.merge(slices.select("stream_id", F.window("slice", length, slide).start.alias("window_start"),
                                   "messages", "bytes"), batch_id)

    land(stream.select(*POSITION, "ts", codec.byte_length("value").alias("size")), None, checkpoint, then=add)
    return totals.read()


def windowed_counts_watermark(spark: SparkSession, stream: DataFrame, log: str, checkpoint: str,
                              window: str = "1 minute", lateness: str = "10 minutes") -> DataFrame:
    """Messages per stream and event-time window; rows later than the watermark are dropped.

    The watermark trails the largest ``ts`` seen by ``lateness``.  Both the
    deduplication (whose key includes ``ts``) and the window counts drop
    their state once the watermark passes it, so state stays bounded.
    """
    counts = (stream.withWatermark("ts", lateness)
              .dropDuplicates([*POSITION, "ts"])
              .groupBy("stream_id", F.window("ts", window).alias("w"))
              .agg(F.count(F.lit(1)).alias("messages"))
              .select("stream_id", F.col("w.start").alias("minute"), "messages"))
    run_to_end(counts, checkpoint, foreach_batch=batch_log_writer(log), mode="update")
    return latest_per_key(spark.read.parquet(log), ["stream_id", "minute"])


def key_session_windows(spark: SparkSession, stream: DataFrame, folder: str, checkpoint: str,
                        gap: str = "5 minutes") -> DataFrame:
    """Activity sessions of every (stream, key), split by ``gap`` of silence.

    A message ``gap`` or more after the one before starts a new session.  A session
    ends ``gap`` after its last message.  Late messages can join stored sessions; each
    batch rewrites only the buckets of the keys it holds.
    """
    micros = round(parse_interval_seconds(gap) * MICROS_PER_SECOND)
    key = ["stream_id", "key"]
    sessions = BucketTable(spark, folder, "stream_id string, key binary, first bigint, last bigint, n bigint",
                           key, lambda rows, group: merge_runs(rows, group, micros))

    def join(batch: DataFrame, batch_id: int) -> None:
        at = F.unix_micros("ts")
        # A busy key is first cut into days, so that no task sorts all of its messages.
        single = batch.where(F.col("key").isNotNull()).select(
            *key, "day", at.alias("first"), at.alias("last"), F.lit(1).cast("bigint").alias("n"))
        sessions.merge(merge_runs(single, [*key, "day"], micros).drop("day"), batch_id)

    land(stream, f"{checkpoint}-distinct", checkpoint, then=join)
    return sessions.read().select(*key, F.timestamp_micros("first").alias("session_start"),
                                  F.timestamp_micros(F.col("last") + micros).alias("session_end"),
                                  F.col("n").alias("messages"))


# ---------------------------------------------------------------- jobs over a table folder

def run_stream_scan(spark: SparkSession, tables: str) -> DataFrame:
    return stream_scan(spark, _follow(spark, tables), *_dirs(spark, "stream_scan"))


def run_land_message_log(spark: SparkSession, tables: str) -> DataFrame:
    return land_message_log(spark, _follow(spark, tables), *_dirs(spark, "land_message_log"))


def run_receiver_console_job(spark: SparkSession, tables: str) -> DataFrame:
    return receiver(spark, _follow(spark, tables), *_dirs(spark, "receiver"))


def run_stream_lines_to_files(spark: SparkSession, tables: str) -> DataFrame:
    return stream_lines_to_files(spark, _follow(spark, tables), *_dirs(spark, "stream_lines_to_files"))


def run_streaming_quarantine_invalid(spark: SparkSession, tables: str) -> DataFrame:
    return streaming_quarantine_invalid(spark, _follow(spark, tables), *_dirs(spark, "quarantine"))


def run_upsert_latest_values(spark: SparkSession, tables: str) -> DataFrame:
    return upsert_latest_values(spark, _follow(spark, tables), *_dirs(spark, "upsert_latest_values"))


def run_sliding_window_rates(spark: SparkSession, tables: str) -> DataFrame:
    return sliding_window_rates(spark, _follow(spark, tables), *_dirs(spark, "sliding_window_rates"))


def run_windowed_counts_watermark(spark: SparkSession, tables: str) -> DataFrame:
    return windowed_counts_watermark(spark, _follow(spark, tables), *_dirs(spark, "windowed_counts"))


def run_key_session_windows(spark: SparkSession, tables: str) -> DataFrame:
    return key_session_windows(spark, _follow(spark, tables), *_dirs(spark, "key_session_windows"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DISTINCT = 'SELECT DISTINCT * FROM stream_messages'

STREAM_SCAN_SQL = """
SELECT stream_id, "partition", "offset", ts, key, value, landed_at FROM stream_messages
"""

LAND_MESSAGE_LOG_SQL = f"""
SELECT stream_id, "partition", "offset", ts, key, value, landed_at,
       CAST(timezone('UTC', ts) AS DATE) AS day
FROM ({_DISTINCT})
"""

SLIDING_WINDOW_RATES_SQL = f"""
WITH m AS ({_DISTINCT}),
w AS (SELECT stream_id, time_bucket(INTERVAL 1 minute, ts) - INTERVAL (i) minute AS window_start,
             coalesce(octet_length(value), 0) AS b
      FROM m, range(5) r(i))
SELECT stream_id, window_start, count(*) AS messages, CAST(sum(b) AS BIGINT) AS bytes
FROM w GROUP BY ALL
"""

KEY_SESSION_WINDOWS_SQL = f"""
WITH m AS (SELECT stream_id, key, ts FROM ({_DISTINCT}) WHERE key IS NOT NULL),
o AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY stream_id, key ORDER BY ts) > ts - INTERVAL 5 minute
                     THEN 0 ELSE 1 END AS brk FROM m),
s AS (SELECT *, sum(brk) OVER (PARTITION BY stream_id, key ORDER BY ts
                                ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT stream_id, key, min(ts) AS session_start, max(ts) + INTERVAL 5 minute AS session_end,
       count(*) AS messages
FROM s GROUP BY stream_id, key, sid
"""

STREAMING_QUARANTINE_INVALID_SQL = f"""
WITH m AS ({_DISTINCT}),
f AS (SELECT *, (key IS NOT NULL AND try(decode(key)) IS NULL)
                 OR (value IS NOT NULL AND try(decode(value)) IS NULL) AS bad
      FROM m)
SELECT stream_id, "partition", "offset",
       CASE WHEN bad THEN NULL ELSE decode(key) END AS key,
       CASE WHEN bad THEN NULL ELSE decode(value) END AS value, bad AS quarantined
FROM f
"""

UPSERT_LATEST_VALUES_SQL = """
WITH m AS (SELECT *, (ts, "offset", "partition", value IS NOT NULL, coalesce(value, ''::BLOB)) AS o
           FROM stream_messages WHERE key IS NOT NULL)
SELECT stream_id, key, w.p AS "partition", w.o AS "offset", w.t AS ts, w.v AS value
FROM (SELECT stream_id, key, arg_max({'p': "partition", 'o': "offset", 't': ts, 'v': value}, o) AS w
      FROM m GROUP BY stream_id, key)
"""

LAG_MONITOR_STREAM_SQL = """
WITH c AS (SELECT stream_id, group_name, "partition", max_by(next_offset, (committed_at, next_offset)) AS next_offset
           FROM group_commits GROUP BY ALL),
e AS (SELECT stream_id, "partition", max("offset") + 1 AS end_offset FROM stream_messages GROUP BY ALL)
SELECT c.stream_id, c.group_name, c."partition", c.next_offset, e.end_offset,
       e.end_offset - c.next_offset AS lag
FROM c LEFT JOIN e USING (stream_id, "partition")
"""

RECOVER_SQL = STREAM_SCAN_SQL


# ---------------------------------------------------------------- lag and recovery

def lag_monitor_stream(spark: SparkSession, commits: DataFrame, messages: DataFrame, log: str,
                       checkpoint: str) -> DataFrame:
    """Latest commit of every (stream, group, partition), kept as streaming state, and its lag.

    The commit stream may arrive in any order: the state keeps the commit
    with the largest (committed_at, next_offset), so repeated or older
    commits change nothing.  The lag is taken against one above each
    partition's highest landed offset.
    """
    latest = (commits.groupBy("stream_id", "group_name", "partition")
              .agg(F.max(F.struct("committed_at", "next_offset")).alias("c"))
              .select("stream_id", "group_name", "partition", F.col("c.next_offset").alias("next_offset")))
    run_to_end(latest, checkpoint, foreach_batch=batch_log_writer(log), mode="update")
    state = latest_per_key(spark.read.parquet(log), ["stream_id", "group_name", "partition"])
    ends = messages.groupBy("stream_id", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    return (state.join(ends, ["stream_id", "partition"], "left")
            .select("stream_id", "group_name", "partition", "next_offset", "end_offset",
                    (F.col("end_offset") - F.col("next_offset")).alias("lag")))


def run_with_restarts(start, attempts: int = 3, pause_seconds: float = 5.0) -> None:
    """Run ``start()`` (which runs a query to its end) again after a failure.

    Each attempt resumes from the query's checkpoint; at most ``attempts``
    runs are made, with a pause after every failure.
    """
    for attempt in range(1, attempts + 1):
        try:
            start()
            return
        except Exception:
            if attempt == attempts:
                raise
            time.sleep(pause_seconds)


def recover(spark: SparkSession, stream_factory, out: str, checkpoint: str, fail_after_write: int = 1,
            attempts: int = 3, pause_seconds: float = 1.0) -> DataFrame:
    """Copy a stream to ``out`` and survive sink failures by restarting from the checkpoint.

    The sink writes each batch to ``out/batch_id=<id>`` with overwrite, so a
    batch replayed after a failure replaces its earlier copy.
    ``fail_after_write`` makes the sink fail that many times right after
    writing a batch and before the batch is recorded as done: a fault drill
    that shows the replay.
    """
    write = batch_log_writer(out)
    failures = {"left": int(fail_after_write)}

    def sink(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        if failures["left"] > 0:
            failures["left"] -= 1
            raise RuntimeError(f"sink failure after writing batch {batch_id}")

    def start():
        run_to_end(stream_factory().select(*MESSAGE_COLUMNS), checkpoint, foreach_batch=sink)

    run_with_restarts(start, attempts, pause_seconds)
    return spark.read.parquet(out).drop("batch_id")


def run_lag_monitor_stream(spark: SparkSession, tables: str) -> DataFrame:
    log, cp = _dirs(spark, "lag_monitor")
    return lag_monitor_stream(spark, follow_table(spark, tables, "group_commits"),
                              spark.read.parquet(os.path.join(tables, "stream_messages.parquet")), log, cp)


def run_recover(spark: SparkSession, tables: str, max_files: int = 1) -> DataFrame:
    """Copy the landed log, ``max_files`` files a batch, with a failure on the way."""
    return recover(spark, lambda: _follow(spark, tables, max_files=max_files), *_dirs(spark, "recover"))
