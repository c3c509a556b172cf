"""Streaming jobs: final results, restarts from the checkpoint and exactly-once output."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from keyedstreams.operators import codecs
from keyedstreams.sources.tables import follow_table
from keyedstreams.streaming import jobs
from tests.oracle import assert_same, spark_rows

CASES = [
    (jobs.run_stream_scan, jobs.STREAM_SCAN_SQL),
    (jobs.run_land_message_log, jobs.LAND_MESSAGE_LOG_SQL),
    (jobs.run_sliding_window_rates, jobs.SLIDING_WINDOW_RATES_SQL),
    (jobs.run_key_session_windows, jobs.KEY_SESSION_WINDOWS_SQL),
    (jobs.run_streaming_quarantine_invalid, jobs.STREAMING_QUARANTINE_INVALID_SQL),
    (jobs.run_upsert_latest_values, jobs.UPSERT_LATEST_VALUES_SQL),
    (jobs.run_lag_monitor_stream, jobs.LAG_MONITOR_STREAM_SQL),
    (jobs.run_recover, jobs.RECOVER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_streaming_final_result(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_receiver_delivers_each_position_once(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = jobs.run_receiver_console_job(spark, tables)
    expected = codecs.render_lines(spark.read.parquet(f"{tables}/stream_messages.parquet"))
    assert spark_rows(got.select(*jobs.POSITION, "line")) == spark_rows(expected)
    shown = got.groupBy("stream_id", "batch_start").agg(
        F.count(F.when(F.col("shown"), 1)).alias("s"), F.count(F.lit(1)).alias("n"))
    assert shown.where(F.col("s") != F.least(F.col("n"), F.lit(10))).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", [jobs.run_stream_lines_to_files, codecs.run_write_lines])
def test_lines_to_files_match_batch_render(spark, data_root, folder, job):
    tables = f"{data_root}/{folder}"
    got = sorted(r.line for r in job(spark, tables).collect())
    texts = codecs.render_lines(spark.read.parquet(f"{tables}/stream_messages.parquet"), "None")
    want = []
    for r in texts.collect():
        want.extend(r.line.replace("\r\n", "\n").replace("\r", "\n").split("\n"))
    assert got == sorted(want)


def test_windowed_counts_within_bounds(spark, data_root):
    tables = f"{data_root}/odd"
    got = {(r.stream_id, r.minute): r.messages for r in jobs.run_windowed_counts_watermark(spark, tables).collect()}
    m = spark.read.parquet(f"{tables}/stream_messages.parquet").dropDuplicates(jobs.POSITION)
    minute = F.window("ts", "1 minute").start.alias("minute")
    on_time = (F.unix_micros("landed_at") - F.unix_micros("ts")) <= 600_000_000
    bounds = m.groupBy("stream_id", minute).agg(
        F.count(F.lit(1)).alias("hi"), F.count(F.when(on_time, 1)).alias("lo")).collect()
    for r in bounds:
        n = got.get((r.stream_id, r.minute), 0)
        assert r.lo <= n <= r.hi
    assert set(got) <= {(r.stream_id, r.minute) for r in bounds}


def test_sliding_windows_over_several_batches_store_no_messages(spark, data_root):
    source, base = f"{data_root}/odd", tempfile.mkdtemp(prefix="ks-windows-")
    messages = spark.read.parquet(f"{source}/stream_messages.parquet")
    for part in [*messages.randomSplit([1.0] * 2, seed=2), messages.limit(500)]:     # copies in different batches
        part.coalesce(1).write.mode("append").parquet(f"{base}/stream_messages.parquet")
    run = lambda: jobs.sliding_window_rates(spark, follow_table(spark, base, "stream_messages", 1),
                                            f"{base}/totals", f"{base}/checkpoint")
    run()
    assert_same(run(), source, jobs.SLIDING_WINDOW_RATES_SQL)
    assert set(os.listdir(base)) == {"stream_messages.parquet", "totals", "checkpoint", "checkpoint-offsets"}


def test_rerun_from_checkpoint_adds_nothing(spark, data_root):
    tables = f"{data_root}/odd"
    base = tempfile.mkdtemp(prefix="ks-restart-")
    out, cp = os.path.join(base, "out"), os.path.join(base, "cp")
    first = jobs.stream_scan(spark, follow_table(spark, tables, "stream_messages"), out, cp).count()
    again = jobs.stream_scan(spark, follow_table(spark, tables, "stream_messages"), out, cp).count()
    assert first == again == spark.read.parquet(f"{tables}/stream_messages.parquet").count()
    table = os.path.join(base, "landed")
    lcp = os.path.join(base, "lcp")
    once = jobs.land_message_log(spark, follow_table(spark, tables, "stream_messages"), table, lcp).count()
    twice = jobs.land_message_log(spark, follow_table(spark, tables, "stream_messages"), table, lcp).count()
    assert once == twice


def test_landing_keeps_every_position_once_over_batches_out_of_order(spark, data_root):
    source = f"{data_root}/sf0.01"
    base = tempfile.mkdtemp(prefix="ks-batches-")
    messages = spark.read.parquet(f"{source}/stream_messages.parquet")
    followed = os.path.join(base, "tables", "stream_messages.parquet")
    # Latest arrivals first, and one slice a second time, so copies meet in different batches.
    slices = messages.randomSplit([1.0] * 3, seed=1)
    for part in [messages.orderBy("landed_at", ascending=False).limit(3000), *slices]:
        part.coalesce(1).write.mode("append").parquet(followed)
    follow = lambda: follow_table(spark, os.path.join(base, "tables"), "stream_messages", 1)
    table, checkpoint = os.path.join(base, "landed"), os.path.join(base, "checkpoint")
    jobs.land_message_log(spark, follow(), table, checkpoint)
    landed = jobs.land_message_log(spark, follow(), table, checkpoint)
    assert len({f.split("batch_id=")[1].split("/")[0] for f in landed.inputFiles()}) > 1
    assert_same(landed, source, jobs.LAND_MESSAGE_LOG_SQL)
