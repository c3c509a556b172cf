"""Hilbert-curve shards: the curve itself, equal runs without gaps, narrow value ranges."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from keyedstreams.llm import curve_shards

SCHEMA = "doc_id long, text string, lang string, source string, size int, shard string"


def make_docs(spark, n=600):
    rnd = random.Random(5)
    rows = [(i, "ab é " * int(1.1 ** rnd.randint(0, 60)), rnd.choice(["de", "en", "fr", None]),
             "src0" if i % 3 else f"src{rnd.randint(1, 40)}", 7, "x") for i in range(n)]
    # Odd texts, and a row that is there twice.
    rows += [(n, None, None, None, 0, None), (n + 1, "", "en", "", 1, ""), (5, "twice", "en", "src1", 1, "")] + \
            [(5, "twice", "en", "src1", 1, "")]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_neighbours(spark, axes, bits):
    cells = spark.range(1 << axes * bits).select(*[
        F.expr(f"int(shiftright(id, {bits * i}) & {(1 << bits) - 1})").alias(f"a{i}") for i in range(axes)])
    path = [tuple(r)[:-1] for r in cells.withColumn(
        "place", curve_shards.curve_index([F.col(f"a{i}") for i in range(axes)], bits)).orderBy("place").collect()]
    assert len(set(path)) == 1 << axes * bits
    assert all(sum(abs(p - q) for p, q in zip(a, b)) == 1 for a, b in zip(path, path[1:]))


@pytest.mark.parametrize("block_rows", [4, 1 << 16])
def test_shards_are_equal_runs(spark, block_rows):
    rows, docs = make_docs(spark)
    got = curve_shards.shard_documents(docs, shards=7, block_rows=block_rows).collect()
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == sorted(
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    slots = [sorted(r["slot"] for r in got if r["shard"] == s) for s in range(7)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    in_order = sorted(got, key=lambda r: (r["shard"], r["slot"]))
    assert [r["curve"] for r in in_order] == sorted(r["curve"] for r in got)


def test_fewer_rows_than_shards_and_none(spark):
    _, docs = make_docs(spark, 0)
    got = curve_shards.shard_documents(docs, shards=40).collect()
    assert len({r["shard"] for r in got}) == len(got) == 4 and {r["slot"] for r in got} == {0}
    assert curve_shards.shard_documents(docs.where("false")).count() == 0


def test_written_shards_prune_by_every_column(spark, tmp_path):
    rows, docs = make_docs(spark, 3000)
    curve_shards.write_shards(docs.drop("shard"), str(tmp_path / "out"), shards=32)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(map(repr, back.select("doc_id", "text", "lang", "source", "size").collect())) == sorted(
        map(repr, docs.drop("shard").collect()))
    ends = back.withColumn("n", F.length("text")).groupBy("shard").agg(
        *[f(c).alias(f"{f.__name__}_{c}") for c in ("lang", "source", "n") for f in (F.min, F.max)]).collect()
    # Shards in another order than the curve's hold nearly all values of two of the three columns.
    for column, value in [("lang", "fr"), ("source", "src25"), ("n", 1000)]:
        read = [r for r in ends if r[f"min_{column}"] is not None
                and r[f"min_{column}"] <= value <= r[f"max_{column}"]]
        assert len(read) <= 24, column
