"""Remote services that fail now and then: reading as a group and sending once."""

import datetime as dt
import functools
import json

import pandas as pd
import pytest
from pyspark import TaskContext

from keyedstreams.sources import remote, remote_stream
from keyedstreams.sources.remote import _fetch
from keyedstreams.streaming import remote_group


class UnsteadyClient:
    """A made-up service that fails its first requests."""

    def __init__(self, failures: int):
        self.failures, self.cursors = failures, []

    def get_messages(self, stream_id, partition, offset, limit):
        self.cursors.append(offset)
        if len(self.cursors) <= self.failures:
            raise ConnectionError("try again")
        return [{"offset": offset + i} for i in range(limit)]


def test_failed_request_is_repeated_at_its_cursor():
    client = UnsteadyClient(failures=2)
    page = _fetch(client, "s", 0, 40, 2, pause_seconds=0)
    assert [m["offset"] for m in page] == [40, 41]
    assert client.cursors == [40, 40, 40]


def test_lasting_failure_is_raised():
    client = UnsteadyClient(failures=9)
    with pytest.raises(ConnectionError):
        _fetch(client, "s", 0, 0, 2, attempts=3, pause_seconds=0)
    assert len(client.cursors) == 3


class ListClient:
    """A made-up service over a list of messages in a file, which grows; every third request fails at first."""

    def __init__(self, path):
        self.messages, self.requests = [json.loads(line) for line in open(path)], 0

    def partition_bounds(self):
        parts = {(m[0], m[1]) for m in self.messages}
        offsets = {p: [m[2] for m in self.messages if (m[0], m[1]) == p] for p in parts}
        return [[*p, min(o), max(o) + 1] for p, o in offsets.items()]

    def get_messages(self, stream_id, partition, offset, limit):
        self.requests += 1
        if self.requests % 3 == 1:
            raise ConnectionError("try again")
        found = sorted(m[2:] for m in self.messages if m[:2] == [stream_id, partition] and m[2] >= offset)
        return [{"offset": o, "ts": dt.datetime(2026, 1, 1), "key": None, "value": v.encode()} for o, v in found[:limit]]


def append(path, rows):
    with open(path, "a") as f:
        f.writelines(json.dumps(r) + "\n" for r in rows)


def received(frame):
    return sorted((r["stream_id"], r["partition"], r["offset"], r["line"]) for r in frame.collect())


def test_group_goes_on_after_failures_and_resets(spark, tmp_path, monkeypatch):
    path, state = str(tmp_path / "log"), str(tmp_path / "state")
    append(path, [["a", 0, o, f"m{o}"] for o in range(7, 30)] + [["b", 1, o, "x"] for o in (0, 5)])
    commits = spark.createDataFrame([("a", "g", None, 0, 10, dt.datetime(2026, 1, 1))], remote_group.COMMITS)
    receive = lambda: remote_group.receive_remote(spark, functools.partial(ListClient, path), commits, state, "g", 4,
                                                  pause_seconds=0)
    # The first run fails after its lines are written and before the group's commit.
    commit = remote_group.group_commit
    monkeypatch.setattr(remote_group, "group_commit", lambda *a: 1 / 0)
    with pytest.raises(Exception):
        receive()
    monkeypatch.setattr(remote_group, "group_commit", commit)
    append(path, [["a", 0, 30, "late"]])
    first = received(receive())
    want = [("a", 0, o, f"null: m{o}") for o in range(10, 30)] + [("a", 0, 30, "null: late"),
                                                                 ("b", 1, 0, "null: x"), ("b", 1, 5, "null: x")]
    assert first == want
    assert received(receive()) == []
    append(path, [["a", 0, 31, "new"], ["c", 0, 3, "other"]])
    assert received(receive()) == [("a", 0, 31, "null: new"), ("c", 0, 3, "null: other")]
    # A later commit moves the group back.
    commits = spark.createDataFrame([("a", "g", None, 0, 29, dt.datetime(2100, 1, 1))], remote_group.COMMITS)
    assert [r[2] for r in received(receive())] == [29, 30, 31]


class CountingClient:
    """A made-up service that writes down what it stores and can fail after storing it."""

    def __init__(self, path, fail_at=None):
        self.path, self.fail_at = path, fail_at

    def put_messages(self, stream_id, entries):
        append(self.path, [e["seq"] for e in entries])
        if self.fail_at in [e["seq"] for e in entries]:
            raise ConnectionError("answer lost")
        return [{"partition": 0, "offset": e["seq"], "error": None, "error_message": None} for e in entries]


def test_retried_task_sends_nothing_again(tmp_path):
    stored, log = str(tmp_path / "stored"), str(tmp_path / "sent")
    entries = pd.DataFrame({"stream_id": "s/1", "seq": range(10), "key_b64": None, "value_b64": "eA=="})
    with pytest.raises(ConnectionError):
        list(remote._send(lambda: CountingClient(stored, fail_at=5), 3, log)(iter([entries])))
    answered = pd.concat(remote._send(lambda: CountingClient(stored), 3, log)(iter([entries])))
    assert sorted(json.loads(line) for line in open(stored)) == list(range(10))
    # The batch whose answer was lost has no receipts; all others have theirs.
    assert sorted(answered["seq"]) == [0, 1, 2, 6, 7, 8, 9] and list(answered["offset"]) == list(answered["seq"])


def test_a_request_takes_one_record(tmp_path):
    stored, log = str(tmp_path / "stored"), tmp_path / "sent"
    entries = pd.DataFrame({"stream_id": ["b", "a"] * 6, "seq": range(12), "key_b64": None, "value_b64": "eA=="})
    list(remote._send(lambda: CountingClient(stored), 2, str(log))(iter([entries])))
    assert [json.loads(line) for line in open(stored)] == [*range(1, 12, 2), *range(0, 12, 2)]
    # Three requests for each of the two streams, and a record of its last answers.
    assert len([f for f in log.rglob("*") if f.is_file()]) == 2 * (3 + 1)


class SteadyClient:
    """A made-up service with one message in each partition."""

    def get_messages(self, stream_id, partition, offset, limit):
        return [] if offset else [{"offset": 0, "ts": dt.datetime(2026, 1, 1), "key": None, "value": b"v"}]


def test_readers_of_many_partitions_share_tasks(spark, tmp_path):
    readers = spark.range(300).selectExpr("'s' AS stream_id", "int(id) AS partition")
    got = remote.remote_scan(spark, readers, SteadyClient, str(tmp_path))
    assert sorted(r.partition for r in got.collect()) == [*range(300)]
    assert len(got.inputFiles()) <= remote.LEAST_TASKS


def test_short_backlogs_share_tasks_and_long_ones_are_cut():
    backlog = [("s", p, 5, 15) for p in range(1000)] + [("long", 0, 0, 500_000)]
    tasks = remote_stream.share_out(backlog)
    assert len(tasks) <= remote.LEAST_TASKS
    offsets = {}
    for stream_id, partition, begin, end in (r for t in tasks for r in t.ranges):
        assert offsets.get((stream_id, partition), begin) == begin
        offsets[stream_id, partition] = end
    assert offsets == {(s, p): end for s, p, _, end in backlog}


class TaskClient:
    """A made-up service whose partitions hold one message each: the number of the task that asks."""

    def get_messages(self, stream_id, partition, offset, limit):
        task = TaskContext.get().partitionId()
        return [] if offset else [{"offset": 0, "ts": dt.datetime(2026, 1, 1), "key": None, "value": b"%d" % task}]


def test_partitions_of_a_stream_are_read_by_different_tasks(spark, tmp_path):
    readers = spark.range(400).selectExpr("concat('s', id div 4) AS stream_id", "int(id % 4) AS partition")
    got = remote.remote_scan(spark, readers, TaskClient, str(tmp_path)).collect()
    assert len(got) == 400 and len({(r.stream_id, bytes(r.value)) for r in got}) == 400
