"""Publishing that fails halfway: every offset once, without gaps, and every line once."""

import datetime as dt

import pytest

from keyedstreams.operators import tables as T
from keyedstreams.session import run_dir
from keyedstreams.streaming import publishing

LINES = "seq long, ts timestamp, stream_name string, line string"


def made_up_lines(seqs, day=2):
    return [(i, dt.datetime(2026, 2, day, 1), ["a", "b", None][i % 3], f"k{i % 4}:v{i}") for i in seqs]


def dense(rows):
    parts = {}
    for r in rows:
        parts.setdefault((r["stream_id"], r["partition"]), []).append(r["offset"])
    return all(sorted(o) == list(range(len(o))) for o in parts.values())


@pytest.mark.parametrize("step", ["_insert", "record_ends", "_log_batch"])
def test_offsets_stay_dense_after_a_failure(spark, monkeypatch, step):
    store = T.StreamStore.fresh(spark, "crash")
    batch = lambda seqs, day: T.producer_entries(spark.createDataFrame(made_up_lines(seqs, day), LINES)).drop(
        "stream_name").selectExpr("*", "'s' AS stream_id")
    T.publish(store, batch(range(5), 2))
    original = getattr(T.StreamStore, step)

    def fail(self, *args):
        if step == "record_ends":       # fails between storing rows and recording their ends
            raise RuntimeError("made-up failure")
        original(self, *args)
        raise RuntimeError("made-up failure")

    monkeypatch.setattr(T.StreamStore, step, fail)
    with pytest.raises(RuntimeError):
        T.publish(store, batch(range(5, 10), 3))
    monkeypatch.setattr(T.StreamStore, step, original)
    T.publish(store, batch(range(10, 15), 4))
    rows = store.messages().collect()
    assert sorted(r["seq"] for r in rows) == list(range(15)) and dense(rows)


def test_stream_of_lines_is_published_once(spark, tmp_path, monkeypatch):
    store, out = T.StreamStore.fresh(spark, "lines"), run_dir(spark, "lines")
    source = str(tmp_path / "lines")
    odd = [(90, dt.datetime(2026, 2, 2), "a", None), (91, dt.datetime(2026, 2, 2), "a", ""),
           (92, dt.datetime(2026, 2, 2), "a", "no key")]
    add = lambda rows: spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(source)
    run = lambda: publishing.publish_lines(
        store, spark.readStream.schema(LINES).option("maxFilesPerTrigger", 1).parquet(source), out)
    add(made_up_lines(range(10)) + made_up_lines(range(3)) + odd)
    add(made_up_lines(range(8, 20)))
    original = publishing.batch_log_writer

    def failing_writer(log):
        def write(batch, batch_id):
            if batch_id == 1:
                raise RuntimeError("made-up failure after publishing")
            original(log)(batch, batch_id)
        return write

    monkeypatch.setattr(publishing, "batch_log_writer", failing_writer)
    with pytest.raises(Exception):
        run()
    monkeypatch.setattr(publishing, "batch_log_writer", original)
    add(made_up_lines(range(15, 30)))
    run()
    rows = run().collect()
    assert sorted(r["seq"] for r in rows) == [*range(30), 92]
    assert dense(rows) and store.messages().count() == 31
    assert len({r["stream_id"] for r in rows}) == 3 and all(r["new_stream"] for r in rows)
    assert {r["key"] for r in rows if r["seq"] == 92} == {None}
    assert all(r["stream_name"] == ["a", "b", "StreamTest"][r["seq"] % 3] for r in rows if r["seq"] < 30)
