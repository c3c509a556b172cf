"""Jobs whose text decoding or open choices DuckDB cannot state, against pandas brute force."""

from __future__ import annotations

import pandas as pd
import pytest

from keyedstreams.operators import codecs, groups, reports

POS = ["stream_id", "partition", "offset"]


def _messages(data_root, folder):
    m = pd.read_parquet(f"{data_root}/{folder}/stream_messages.parquet")
    return m.drop_duplicates(POS)


def _lenient(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _is_surrogate_case(b):
    return b is not None and b"\xed" in bytes(b)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_text(spark, data_root, folder):
    m = _messages(data_root, folder)
    got = {tuple(r[c] for c in POS): r for r in codecs.run_decode_text(spark, f"{data_root}/{folder}").collect()}
    assert len(got) == len(m)
    for row in m.itertuples(index=False):
        g = got[(row.stream_id, row.partition, row.offset)]
        for part in ("key", "value"):
            raw = getattr(row, part)
            if not _is_surrogate_case(raw):
                assert getattr(g, part) == _lenient(raw)
        valid = all(b is None or _utf8_ok(b) for b in (row.key, row.value))
        assert g.valid == valid


def _utf8_ok(b):
    try:
        bytes(b).decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_messages_for_key(spark, data_root, folder):
    m = _messages(data_root, folder)
    hits = m[m["key"].map(lambda b: b is not None and bytes(b) == b"heartbeat")].copy()
    hits = hits.sort_values(["stream_id", "ts", "partition", "offset"])
    hits["seq_in_key"] = hits.groupby("stream_id").cumcount() + 1
    want = sorted((r.stream_id, r.partition, r.offset, _lenient(r.value), r.seq_in_key)
                  for r in hits.itertuples(index=False) if not _is_surrogate_case(r.value))
    got = reports.run_messages_for_key(spark, f"{data_root}/{folder}").collect()
    assert len(got) == len(hits)
    got = sorted((r.stream_id, r.partition, r.offset, r.value_text, r.seq_in_key) for r in got)
    surrogate = {(r.stream_id, r.partition, r.offset) for r in hits.itertuples(index=False)
                 if _is_surrogate_case(r.value)}
    assert [g for g in got if g[:3] not in surrogate] == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_preview_batches(spark, data_root, folder):
    m = _messages(data_root, folder)
    m["batch_start"] = m["ts"].dt.floor("10s").dt.tz_convert("UTC").dt.tz_localize(None)
    m = m.sort_values(["stream_id", "batch_start", "partition", "offset"])
    m["rank"] = m.groupby(["stream_id", "batch_start"]).cumcount() + 1
    head = m[m["rank"] <= 10]
    want = sorted((r.stream_id, r.batch_start.to_pydatetime(), r.rank, r.partition, r.offset)
                  for r in head.itertuples(index=False))
    got = _rows(reports.run_preview_batches(spark, f"{data_root}/{folder}"),
                ["stream_id", "batch_start", "rank", "partition", "offset"])
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("limit", [1, 10, 1000])
def test_fetch_page_invariants(spark, data_root, folder, limit):
    tables = f"{data_root}/{folder}"
    m = _messages(data_root, folder)
    c = pd.read_parquet(f"{tables}/group_commits.parquet")
    c = c[c["group_name"] == groups.DEFAULT_GROUP].sort_values(["committed_at", "next_offset"])
    start = c.groupby(["stream_id", "partition"])["next_offset"].last()
    m = m.join(start.rename("start"), on=["stream_id", "partition"])
    unread = m[m["start"].isna() | (m["offset"] >= m["start"])]
    page = groups.fetch_page(spark.read.parquet(f"{tables}/stream_messages.parquet"),
                             spark.read.parquet(f"{tables}/group_commits.parquet"), limit=limit)
    got = pd.DataFrame(page.collect(), columns=page.columns)
    per_stream = got.groupby("stream_id").size()
    want_sizes = unread.groupby("stream_id").size().clip(upper=limit)
    assert per_stream.sort_index().to_dict() == want_sizes.sort_index().to_dict()
    for (sid, part), g in got.groupby(["stream_id", "partition"]):
        offsets = sorted(unread[(unread["stream_id"] == sid) & (unread["partition"] == part)]["offset"])
        assert sorted(g["offset"]) == offsets[:len(g)]
        assert set(g["next_offset"]) == {max(g["offset"]) + 1}
