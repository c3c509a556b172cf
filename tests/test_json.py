"""Strict JSON reading, the typed table and the field report, against values judged by hand and brute force."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest

from keyedstreams.functions.json_objects import read_object
from keyedstreams.operators import json_fields
from keyedstreams.session import run_dir
from keyedstreams.sources.tables import follow_table
from keyedstreams.streaming import json_table

# Made-up messages, many of them damaged on purpose: value, reason, and the typed columns.
OK = None
MESSAGES = [
    (b'{"order":"A","qty":5,"sku":"s","note":"n"}', OK, ("A", 5, "s", "n")),
    (b' \t\r\n{"order":" A ","extra":[1]}\n', OK, (" A ", None, None, None)),
    (b'{"order":null,"qty":-9223372036854775808}', OK, (None, -(1 << 63), None, None)),
    (b'{"qty":"5","qty":6,"Qty":"x"}', OK, (None, 6, None, None)),
    (b'{"order":"\\ud83d\\ude00\\ud800"}', OK, ("\U0001f600�", None, None, None)),
    (b'{}', OK, (None,) * 4),
    (b'{"qty":9223372036854775808}', "mismatch", (None,) * 4),
    (b'{"qty":5.0}', "mismatch", (None,) * 4),
    (b'{"qty":5e0}', "mismatch", (None,) * 4),
    (b'{"qty":true}', "mismatch", (None,) * 4),
    (b'{"order":7,"qty":1}', "mismatch", (None,) * 4),
    (b'{"qty":' + b"9" * 6000 + b"}", "mismatch", (None,) * 4),
    (b'{"qty":05}', "malformed", (None,) * 4),
    (b'{"order":"A"} x', "malformed", (None,) * 4),
    (b'{"order":"A"}{}', "malformed", (None,) * 4),
    (b"{'order':'A'}", "malformed", (None,) * 4),
    (b'{"order":NaN}', "malformed", (None,) * 4),
    (b'{"order":"\xff"}', "malformed", (None,) * 4),
    (b'{"order":"a\nb"}', "malformed", (None,) * 4),
    (b'{', "malformed", (None,) * 4),
]
IGNORED = [None, b"", b"  ", b"[{}]", b'"{}"', b"\x0b{}", b"\xef\xbb\xbf{}", b"plain {}"]
SCHEMA = "stream_id string, partition int, offset bigint, ts timestamp, key binary, value binary, landed_at timestamp"


def _messages(spark, values):
    return spark.createDataFrame([("s", 0, i, v) for i, v in enumerate(values)],
                                 "stream_id string, partition int, offset bigint, value binary") \
        .selectExpr("*", "CAST(NULL AS BINARY) AS key", "timestamp_seconds(offset) AS ts",
                    "timestamp_seconds(offset) AS landed_at").to(
            spark.createDataFrame([], SCHEMA).schema)


def test_typed_table_and_quarantine(spark):
    base = run_dir(spark, "json-test")
    rows = _messages(spark, [m[0] for m in MESSAGES] + IGNORED)
    for part in (rows, rows.where("offset < 9")):           # the second file repeats positions
        part.coalesce(1).write.mode("append").parquet(f"{base}/stream_messages.parquet")
    out = os.path.join(base, "out")
    run = lambda: json_table.json_to_table(spark, follow_table(spark, base, "stream_messages", 1), out,
                                           os.path.join(base, "checkpoint"))
    run()
    got = {r.offset: (r.reason, (r.order, r.qty, r.sku, r.note)) for r in run().collect()}
    assert run().count() == len(MESSAGES)
    assert got == {i: m[1:] for i, m in enumerate(MESSAGES)}
    kept = {r.offset: bytes(r.value) for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert kept == {i: m[0] for i, m in enumerate(MESSAGES) if m[1]}
    # The log is not copied on the way: besides the result there are only the checkpoint and the offsets.
    assert set(os.listdir(base.removeprefix("file:"))) == {"stream_messages.parquet", "out", "checkpoint",
                                                           "checkpoint-offsets"}


def test_schema_is_checked(spark):
    rows = _messages(spark, [b'{"a":1.5,"b":false}'])
    row = json_table.parse_messages(rows, "a double, b boolean").first()
    assert (row.a, row.b, row.reason) == (1.5, False, None)
    for schema in ("a date", "offset bigint"):
        with pytest.raises(ValueError):
            json_table.parse_messages(rows, schema)


def test_field_report_by_hand(spark):
    rows = _messages(spark, [b'{"a":{"b/c":1,"~":[{"x":1}]},"":2.0}', b'{"a":"t","a":null}', b'{"a":}', None, b"{}"])
    got = {(r.field, r.type): (r.messages, r.json_messages) for r in json_fields.json_field_report(rows).collect()}
    assert got == {("/a", "object"): (1, 3), ("/a/b~1c", "integer"): (1, 3), ("/a/~0", "array"): (1, 3),
                   ("/", "number"): (1, 3), ("/a", "null"): (1, 3)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_over_tables_equal_brute_force(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    messages = spark.read.parquet(f"{tables}/stream_messages.parquet").dropDuplicates(["stream_id", "partition", "offset"])
    counts, whole, opened = Counter(), Counter(), 0
    for r in messages.where("value IS NOT NULL").collect():
        value = bytes(r.value)
        if not value.lstrip(b" \t\r\n").startswith(b"{"):
            continue
        opened += 1
        try:
            members = json.loads(value.decode())
        except ValueError:
            assert read_object(value) is None
            continue
        whole[r.stream_id] += 1
        for name in members:
            counts[r.stream_id, f"/{name}"] += 1
    report = Counter()
    for r in json_fields.run_json_field_report(spark, tables).collect():
        assert r.json_messages == whole[r.stream_id] and r.first_ts <= r.last_ts
        if r.field.count("/") == 1:
            report[r.stream_id, r.field] += r.messages
    assert report == counts and counts
    table = json_table.run_json_to_table(spark, tables)
    assert table.count() == opened
    assert table.where("reason = 'malformed'").count() == opened - sum(whole.values())
