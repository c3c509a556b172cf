"""Consumer groups that go on where their last run stopped."""

import datetime as dt
import random
import re
import tempfile

import pytest

from keyedstreams.operators import groups, repartition
from keyedstreams.operators.siblings import enrich_from_siblings


def test_second_run_delivers_nothing_and_erases_nothing(spark, odd):
    messages = spark.read.parquet(f"{odd}/stream_messages.parquet")
    commits = spark.read.parquet(f"{odd}/group_commits.parquet")
    out = tempfile.mkdtemp(prefix="ks-consume-")
    first = groups.consume_and_commit(spark, messages, commits, out)
    delivered = first.count()
    assert delivered > 0
    mine = spark.read.parquet(f"{out}/group_commits")
    second = groups.consume_and_commit(spark, messages, commits.unionByName(mine.drop("run")), out)
    assert second.count() == 0
    assert first.count() == delivered


def test_failed_run_leaves_each_position_once(spark, odd, tmp_path, monkeypatch):
    messages = spark.read.parquet(f"{odd}/stream_messages.parquet")
    commits = spark.read.parquet(f"{odd}/group_commits.parquet")
    commit = groups.group_commit
    monkeypatch.setattr(groups, "group_commit", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        groups.consume_and_commit(spark, messages, commits, str(tmp_path))
    monkeypatch.setattr(groups, "group_commit", commit)
    groups.consume_and_commit(spark, messages, commits, str(tmp_path))
    assert groups.consume_and_commit(spark, messages, commits, str(tmp_path)).count() == 0
    lines = spark.read.parquet(f"{tmp_path}/lines")
    want = groups.consume(messages, commits).where("NOT quarantined").count()
    assert lines.count() == lines.select(*groups.POSITION).distinct().count() == want


def test_second_reset_moves_nothing_and_others_stay(spark, odd, tmp_path):
    messages = spark.read.parquet(f"{odd}/stream_messages.parquet")
    commits = spark.read.parquet(f"{odd}/group_commits.parquet")
    first = groups.commit_reset(messages, commits, str(tmp_path))
    assert first.where("read_again > 0").count() > 0
    after = commits.unionByName(spark.read.parquet(f"{tmp_path}/group_commits"))
    again = groups.reset_group_to_time(messages, after)
    assert again.where("read_again + skipped > 0 OR old_next_offset <> new_next_offset").count() == 0
    others = "group_name <> 'DefaultGroup'"
    assert groups.current_group_offsets(after.where(others)).exceptAll(
        groups.current_group_offsets(commits.where(others))).count() == 0


@pytest.mark.parametrize("partitions", [1, 3])
def test_no_group_skips_an_unread_message_after_repartitioning(spark, odd, tmp_path, partitions):
    messages = spark.read.parquet(f"{odd}/stream_messages.parquet")
    commits = spark.read.parquet(f"{odd}/group_commits.parquet")
    copy = repartition.repartition_streams(messages, commits, str(tmp_path), partitions).collect()
    repartition.repartition_streams(messages, commits, str(tmp_path), partitions)
    assert spark.read.parquet(f"{tmp_path}/messages").count() == len(copy)
    at = {(r["stream_id"], r["group_name"], r["partition"]): r["next_offset"]
          for r in groups.current_group_offsets(commits).collect()}
    got = {(r["stream_id"], r["group_name"], r["partition"]): r["next_offset"]
           for r in spark.read.parquet(f"{tmp_path}/group_commits").collect()}
    streams = {r["stream_id"] for r in copy}
    want = {}
    for stream, group in {k[:2] for k in at if k[0] in streams}:
        for p in range(partitions):
            rows = [r for r in copy if r["stream_id"] == stream and r["new_partition"] == p]
            unread = [r["new_offset"] for r in rows if r["offset"] >= at.get((stream, group, r["partition"]), 0)]
            want[stream, group, p] = min(unread, default=len(rows))
    assert got == want


@pytest.mark.parametrize("busy", [0, 10_000])
@pytest.mark.parametrize("slice_micros", [3, 10, 1000])
def test_siblings_across_slices(spark, slice_micros, busy):
    rnd = random.Random(slice_micros)
    start = dt.datetime(2026, 2, 2)
    catalog = [(s, "c1" if s < "d" else "c2") for s in "abcde"]
    rows = [(rnd.choice("aaabcdef"), 0, i, start + dt.timedelta(microseconds=rnd.randint(0, 40)),
             rnd.choice([b"k", b"k", b"K", b"", None]), rnd.choice([b"%d" % i, None])) for i in range(150)]
    found = enrich_from_siblings(
        spark.createDataFrame(rows + rows[:20], "stream_id string, partition int, offset long, ts timestamp, "
                              "key binary, value binary"),
        spark.createDataFrame(catalog, "stream_id string, compartment_id string"), slice_micros, busy).collect()
    got = {r["offset"]: (r["other_stream_id"], r["other_offset"]) for r in found}
    assert len(found) == len(got)
    home = dict(catalog)
    want = {}
    for s, _, o, ts, key, _ in rows:
        if s in home and key is not None:
            best = max(((t, z, p) for z, _, p, t, k, _ in rows
                        if k == key and z != s and home.get(z) == home[s] and t < ts), default=(None, None, None))
            want[o] = best[1:]
    assert got == want
    for r in found:
        assert (r["ts"], r["key"], r["value"]) == rows[r["offset"]][3:]
        assert (r["other_ts"], r["other_value"]) == (
            (None, None) if r["other_offset"] is None else rows[r["other_offset"]][3::2])


def test_siblings_shuffle_each_value_once(spark, odd, capsys):
    enrich_from_siblings(*[spark.read.parquet(f"{odd}/{t}.parquet") for t in ("stream_messages", "stream_catalog")]
                         ).explain("formatted")
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[.*\bvalue#", capsys.readouterr().out)) == 1
