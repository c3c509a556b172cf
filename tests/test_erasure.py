"""Erasing keys: what is left, offsets afterwards, and failures halfway."""

from __future__ import annotations

import glob

import pytest

from keyedstreams.operators import tables
from keyedstreams.operators.erasure import erase_keys, erased_messages
from keyedstreams.operators.tables import StreamStore

ROWS = [("a", 0, 0, 0, "x"), ("a", 0, 1, 0, "X"), ("a", 0, 2, 1, "x"), ("a", 1, 0, 0, None),
        ("b", 0, 0, 0, "x"), ("b", 0, 1, 2, "x"), ("c", 0, 0, 0, ""), ("c", 0, 0, 0, "")]


@pytest.fixture
def store(spark):
    made = StreamStore.fresh(spark, "erase_test")
    log = spark.createDataFrame(ROWS, "stream_id string, partition int, offset bigint, d int, k string")
    made.land(log.selectExpr("stream_id", "partition", "offset", "timestamp_seconds(d * 86400) AS ts",
                             "encode(k, 'UTF-8') AS key", "encode('secret', 'UTF-8') AS value"))
    return made


def _left(store):
    return sorted((r.stream_id, r.partition, r.offset) for r in store.messages().collect())


def _ends(store):
    return sorted((r.stream_id, r.partition, r.next_offset) for r in store.next_offsets().collect())


def test_erases_exact_keys_and_keeps_offsets(spark, store):
    ends = _ends(store)
    for _ in range(2):
        erase_keys(store, ["x", "x", "nowhere"])
        assert _left(store) == [("a", 0, 1), ("a", 1, 0), ("c", 0, 0)]
        assert _ends(store) == ends
        assert {r.stream_id: r.erased for r in erased_messages(store).collect()} == {"a": 2, "b": 2}
    erase_keys(store, [""])
    assert _left(store) == [("a", 0, 1), ("a", 1, 0)]
    erase_keys(store, [])
    entries = spark.createDataFrame([("b", 50, "new")], "stream_id string, seq bigint, value string").selectExpr(
        "stream_id", "seq", "timestamp_seconds(0) AS ts", "CAST(NULL AS BINARY) AS key", "encode(value, 'UTF-8') AS value")
    assert [r.offset for r in tables.publish(store, entries).collect()] == [2]


def test_erased_messages_are_in_no_file(spark, store):
    erase_keys(store, ["x"])
    location = spark.sql(f"DESCRIBE DATABASE `{store.db}`").where("info_name = 'Location'").first().info_value
    files = glob.glob(f"{location.removeprefix('file:')}/messages/**/*.parquet", recursive=True)
    # Read without the catalog: the files themselves.
    keys = [r.key for f in files for r in spark.read.parquet(f).collect()]
    assert len(keys) == 3 and b"x" not in keys


@pytest.mark.parametrize("step", ["drop_units", "_insert", "_log_batch"])
def test_failure_halfway_is_completed_before_anything_else(spark, store, monkeypatch, step):
    def fail(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as m:
        m.setattr(store, step, fail)
        with pytest.raises(OSError):
            erase_keys(store, ["x"])
    erase_keys(store, ["x"])
    assert _left(store) == [("a", 0, 1), ("a", 1, 0), ("c", 0, 0)]
    assert {r.stream_id: r.erased for r in erased_messages(store).collect()} == {"a": 2, "b": 2}
