"""Landing positions once, tables of hash buckets, and receivers that go on following a stream."""

from __future__ import annotations

import os
import random
import time

import pytest
from pyspark.sql import functions as F

from keyedstreams.operators.positions import POSITION
from keyedstreams.operators.runs import merge_runs
from keyedstreams.session import run_dir
from keyedstreams.sources.tables import follow_table
from keyedstreams.streaming import jobs
from keyedstreams.streaming.bucket_table import BucketTable
from keyedstreams.streaming.landing import OFFSET_BITS, land, unseen
from keyedstreams.streaming.runner import batch_log_writer

RUN = "key string, first bigint, last bigint, n bigint"


def _runs_by_hand(values, gap):
    runs = []
    for v in sorted(values):
        if runs and v - runs[-1][1] < gap:
            runs[-1] = (runs[-1][0], v, runs[-1][2] + 1)
        else:
            runs.append((v, v, 1))
    return runs


@pytest.mark.parametrize("gap", [2, 5])
def test_runs_merged_in_any_batching_equal_one_pass(spark, gap):
    rng = random.Random(gap)
    values = {k: rng.sample(range(300), 120) for k in ("a", "b")}
    rows = [(k, v, v, 1) for k, vs in values.items() for v in vs]
    rng.shuffle(rows)
    table = BucketTable(spark, os.path.join(run_dir(spark, "runs"), "t"), RUN, ["key"],
                        lambda r, group: merge_runs(r, group, gap))
    for i in range(3):
        table.merge(spark.createDataFrame(rows[i::3], RUN), i)
    got = sorted(tuple(r) for r in table.read().select("key", "first", "last", "n").collect())
    assert got == sorted((k, *run) for k, vs in values.items() for run in _runs_by_hand(vs, gap))


def _total(rows, group):
    return rows.groupBy(*group).agg(F.sum("n").alias("n"))


def test_bucket_table_rewrites_only_touched_buckets_and_each_batch_counts_once(spark, monkeypatch):
    schema = "key string, n bigint"
    folder = os.path.join(run_dir(spark, "buckets"), "t")
    table = BucketTable(spark, folder, schema, ["key"], _total)
    batch = lambda *rows: spark.createDataFrame(list(rows), schema)
    content = lambda t=table: {r.key: r.n for r in t.read().collect()}

    assert content() == {}
    table.merge(batch(*[(str(i), 1) for i in range(50)], (None, 7)), 0)
    before = set(table.read().inputFiles())
    table.merge(batch(("3", 10)), 1)
    assert len(set(table.read().inputFiles()) - before) == 1
    table.merge(batch(("3", 10)), 1)                        # replayed
    assert content()["3"] == 11 and content()[None] == 7

    # A batch that fails after writing its rows and before its version changes nothing.
    failing = BucketTable(spark, folder, schema, ["key"], _total)
    monkeypatch.setattr(failing, "_write_version", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        failing.merge(batch(("3", 100)), 2)
    assert content()["3"] == 11
    BucketTable(spark, folder, schema, ["key"], _total).merge(batch(("3", 100)), 2)
    assert content()["3"] == 111
    table.merge(batch(), 3)                                 # nothing arrived
    assert content()["3"] == 111 and len(content()) == 51


def test_replaced_buckets_are_removed_one_batch_later(spark):
    folder = os.path.join(run_dir(spark, "buckets"), "t")
    table = BucketTable(spark, folder, "key string, n bigint", ["key"], _total)
    row = spark.createDataFrame([("a", 1)], "key string, n bigint")
    files = []
    for i in range(4):
        table.merge(row, i)
        files.append(table.read().inputFiles()[0].removeprefix("file://"))
    assert [os.path.exists(f) for f in files] == [False, False, True, True]
    assert table.read().first().n == 4


def test_unseen_equals_brute_force_with_gaps_copies_and_block_edges(spark):
    rng = random.Random(3)
    edge = 1 << OFFSET_BITS
    known = set(rng.sample(range(edge - 60, edge + 60), 50))
    arrived = [rng.randrange(edge - 70, edge + 70) for _ in range(200)]
    runs = [("s", 0, lo >> OFFSET_BITS, lo, hi, n) for block in (0, 1)
            for lo, hi, n in _runs_by_hand([v for v in known if v >> OFFSET_BITS == block], 2)]
    batch = spark.createDataFrame([("s", p, v) for v in arrived for p in (0, 1)],
                                  "stream_id string, partition int, offset bigint")
    got = unseen(batch, spark.createDataFrame(runs, "stream_id string, partition int, block bigint, "
                                                    "first bigint, last bigint, n bigint")).collect()
    want = [(0, v) for v in set(arrived) - known] + [(1, v) for v in set(arrived)]
    assert sorted((r.partition, r.offset) for r in got) == sorted(want)


@pytest.mark.parametrize("fail_in", ["then", "offsets"])
def test_positions_passed_on_without_a_table_come_once_across_failures(spark, data_root, monkeypatch, fail_in):
    messages = spark.read.parquet(f"{data_root}/odd/stream_messages.parquet").select(*POSITION, "value")
    base = run_dir(spark, "pass-on-test")
    source, out, checkpoint = (os.path.join(base, n) for n in ("stream_messages.parquet", "out", "checkpoint"))
    for part in [*messages.randomSplit([1.0] * 2, seed=5), messages.limit(500), messages.limit(0)]:
        part.coalesce(1).write.mode("append").parquet(source)
    write, failures = batch_log_writer(out), [1]

    def fail_once(batch_id):
        if batch_id == 1 and failures:
            failures.pop()
            raise RuntimeError("made up for this test")

    def then(rows, batch_id):
        write(rows, batch_id)
        if fail_in == "then":
            fail_once(batch_id)

    def merge(table, rows, batch_id, merged=BucketTable.merge):
        merged(table, rows, batch_id)
        if fail_in == "offsets":
            fail_once(batch_id)

    monkeypatch.setattr(BucketTable, "merge", merge)
    run = lambda: land(follow_table(spark, base, "stream_messages", 1), None, checkpoint, then=then,
                       only=F.col("value").isNotNull())
    with pytest.raises(Exception, match="made up"):
        run()
    run()
    want = messages.where("value IS NOT NULL").distinct()
    got = spark.read.parquet(out).drop("batch_id")
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0
    assert {r[0] for r in spark.read.parquet(out).select("batch_id").distinct().collect()} >= {0, 1}


def test_running_receiver_delivers_what_lands_later_once(spark, data_root):
    messages = spark.read.parquet(f"{data_root}/odd/stream_messages.parquet")
    base = run_dir(spark, "receiver-test")
    source = os.path.join(base, "stream_messages.parquet")
    first, later = messages.randomSplit([0.5, 0.5], seed=4)
    first.coalesce(1).write.parquet(source)
    out, checkpoint = os.path.join(base, "out"), os.path.join(base, "checkpoint")
    start = lambda: jobs.start_receiver(follow_table(spark, base, "stream_messages"), out, checkpoint,
                                        every="1 second", show=1)
    delivered = lambda: spark.read.parquet(out).select(*POSITION)

    query = start()
    try:
        query.processAllAvailable()
        assert delivered().count() == first.select(*POSITION).distinct().count()
        later.unionByName(first.limit(500)).coalesce(1).write.mode("append").parquet(source)
        time.sleep(1)
        query.processAllAvailable()
    finally:
        query.stop()
    everything = messages.select(*POSITION).distinct()
    assert delivered().count() == everything.count() == delivered().distinct().count()
    query = start()                                         # a restart delivers nothing again
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert delivered().count() == everything.count()
