"""Units of a stream table: few, however many streams there are, and each expires as a whole."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keyedstreams.operators import tables as T
from keyedstreams.plans import commands

STREAMS = 60


@pytest.fixture
def store(spark):
    """Sixty made-up streams with a message on each of two days; odd ones keep theirs for 48 hours."""
    made = T.StreamStore.fresh(spark, "units_test")
    streams = spark.range(STREAMS).select(F.format_string("s%02d", "id").alias("stream_id"), F.col("id").alias("n"))
    made.register(streams.selectExpr(
        "stream_id", "concat('name-', n) AS stream_name", "'c' AS compartment_id", "1 AS partitions",
        "int(24 + 24 * (n % 2)) AS retention_hours", "'ACTIVE' AS lifecycle_state", "timestamp_seconds(n) AS created_at",
        "CAST(NULL AS STRING) AS messages_endpoint"))
    made.land(streams.join(spark.range(2)).selectExpr(
        "stream_id", "0 AS partition", "id AS offset", "timestamp_seconds(86400 * id) AS ts",
        "CAST(NULL AS BINARY) AS key", "encode('v', 'UTF-8') AS value"))
    return made


def _left(store):
    return sorted((r.stream_id, r.offset) for r in store.messages().collect())


def test_units_do_not_grow_with_streams(store):
    assert store.units().count() <= 2 * 2 * T.STREAM_BUCKETS and len(_left(store)) == 2 * STREAMS


def test_expiry_goes_by_the_present_retention(store):
    # s01 was stored with 48 hours and now keeps its messages for 24.
    now = store.catalog().where("stream_id = 's01'").withColumn("retention_hours", F.lit(24))
    store.register(now)
    T.expire_messages(store, dt.datetime.fromtimestamp(2 * 86400 + 1))
    kept = [f"s{n:02d}" for n in range(STREAMS)]
    assert _left(store) == sorted([(s, 1) for s in kept] + [(s, 0) for s in kept[3::2]])
    assert {r.next_offset for r in store.next_offsets().collect()} == {2}


def test_dropping_a_stream_leaves_its_neighbours(store):
    store.drop_streams(["s07", "nowhere"])
    assert _left(store) == [(f"s{n:02d}", o) for n in range(STREAMS) if n != 7 for o in range(2)]
    assert [r.stream_id for r in store.next_offsets().where("next_offset = 0").collect()] == ["s07"]


def test_deleting_by_name_leaves_its_neighbours(store):
    assert [r.stream_id for r in commands.delete_streams(store, ["name-5", "no such name"]).collect()] == ["s05"]
    assert {s for s, _ in _left(store)} == {f"s{n:02d}" for n in range(STREAMS) if n != 5}


def _made_up_lines(spark):
    return spark.range(STREAMS).selectExpr("id AS seq", "timestamp_seconds(id) AS ts", "concat('new-', id) AS stream_name",
                                           "concat('k:', id) AS line")


def test_lines_of_many_streams_are_read_back(spark):
    store = T.StreamStore.fresh(spark, "read_back_test")
    commands.produce(store, _made_up_lines(spark)).collect()
    assert store.units().count() <= T.STREAM_BUCKETS
    assert sorted(r.seq for r in commands.read_back_as_stream(store, "read_back_test").collect()) == [*range(STREAMS)]


def test_producing_again_stores_nothing_twice(spark, store):
    for _ in range(2):
        rows = commands.produce(store, _made_up_lines(spark)).collect()
        assert sorted((r.seq, r.offset) for r in rows) == [(n, 0) for n in range(STREAMS)]
    assert store.units().count() <= 4 * T.STREAM_BUCKETS and store.messages().count() == 3 * STREAMS
