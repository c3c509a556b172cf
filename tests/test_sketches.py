"""Approximate reports stay within their promised error of the exact answers."""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest

from keyedstreams.operators import sketches
from tests.oracle import duck


def _by_stream(rows):
    out = defaultdict(list)
    for stream, v in rows:
        out[stream].append(v)
    return {s: sorted(v) for s, v in out.items()}


def _rank_ok(sorted_vals, got, q, tol=0.01):
    n = len(sorted_vals)
    lo = bisect.bisect_left(sorted_vals, got)
    hi = bisect.bisect_right(sorted_vals, got)
    assert hi > lo, f"{got} does not occur"
    # Some rank of the returned value lies within q*n +/- tol*n.
    assert lo <= q * n + tol * n + 1 and hi >= q * n - tol * n - 1, (got, q, lo, hi, n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_keys_error(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = {(r.stream_id, r.hour.isoformat()): (r.keys_estimate, r.messages)
           for r in sketches.run_approx_distinct_keys(spark, tables).collect()}
    _, exact = duck(tables, sketches.EXACT_DISTINCT_KEYS_SQL)
    assert len(got) == len(exact)
    errors = []
    for stream, hour, keys, messages in exact:
        est, n = got[(stream, hour.replace(tzinfo=None).isoformat())]
        assert n == messages
        errors.append(abs(est - keys) / keys)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_value_size_quantiles_rank_error(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    _, rows = duck(tables, sketches.VALUE_SIZES_SQL)
    sizes = _by_stream((r[0], r[3]) for r in rows)
    got = sketches.run_approx_value_size_quantiles(spark, tables).collect()
    assert {r.stream_id for r in got} == set(sizes)
    for r in got:
        vals = sizes[r.stream_id]
        assert r.messages == len(vals) and r.max_bytes == vals[-1]
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            _rank_ok(vals, v, q)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("phi", [0.01, 0.002])
def test_heavy_keys_bounds(spark, data_root, folder, phi):
    tables = f"{data_root}/{folder}"
    _, rows = duck(tables, sketches.KEY_COUNTS_SQL)
    counts = {bytes(k): n for k, n, _ in rows}
    total = rows[0][2]
    got = {bytes(r.key): r for r in sketches.approx_heavy_keys(
        spark.read.parquet(f"{tables}/stream_messages.parquet"), phi).collect()}
    for key, n in counts.items():
        if n >= phi * total:
            assert key in got, key
        if n < 0.5 * phi * total:
            assert key not in got, key
    for key, r in got.items():
        assert counts[key] <= r.count_estimate <= counts[key] + 0.001 * total
        assert r.share == pytest.approx(r.count_estimate / total)


def test_misra_gries_keeps_frequent_items():
    import pandas as pd
    # Made-up keys for the test: one frequent key hidden among many rare ones.
    keys = [b"hot"] * 300 + [f"k{i}".encode() for i in range(2000)] + [b"warm"] * 150
    batches = [pd.DataFrame({"key": keys[i:i + 97]}) for i in range(0, len(keys), 97)]
    out = list(sketches._misra_gries(20)(iter(batches)))
    kept = set(out[0]["key"]) if out else set()
    assert {b"hot", b"warm"} <= kept and len(kept) <= 20


def test_few_keys_are_counted_exactly(spark):
    rows = spark.range(2000).selectExpr("concat('s', id % 200) AS stream_id", "timestamp_seconds(0) AS ts",
                                        "encode(IF(id < 200, '', string(id)), 'UTF-8') AS key")
    assert {r.keys_estimate for r in sketches.approx_distinct_keys(rows).collect()} == {10}
