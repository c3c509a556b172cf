"""Erasing everything published under given keys, as privacy requests demand."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedstreams.operators.positions import POSITION
from keyedstreams.operators.tables import UNIT, UNIT_SCHEMA, StreamStore
from keyedstreams.session import load, run_dir

COUNTS = f"stream_id string, {UNIT_SCHEMA}, erased bigint"


def erase_keys(store: StreamStore, keys: Iterable[str]) -> None:
    """Erase every stored message whose key is one of these texts, byte for byte, in all streams.

    Only the units of the table that hold such a message are written again.  The
    others keep their positions, and the next free offset of each partition stays,
    so that nothing takes an erased position.  Running this again, also after a
    failure halfway, ends in the same table.

    The staged copies by which named batches can be published again are no part of
    the table and are not changed; remove those folders once no job repeats its batches.
    """
    spark = store.spark
    store.finish_batches()
    listed = spark.createDataFrame([(bytearray(k.encode("utf-8")),) for k in sorted(set(keys))], "key binary")
    # The list comes from the caller's memory, so it is small enough for every task.
    erased = store.placed().join(F.broadcast(listed), "key", "left_semi")
    work = run_dir(spark, "erasure")
    erased.groupBy("stream_id", *UNIT).agg(F.count(F.lit(1)).alias("erased")).write.parquet(f"{work}/counts")
    counts = spark.read.schema(COUNTS).parquet(f"{work}/counts")
    if counts.isEmpty():
        return
    kept = (store.placed().join(F.broadcast(counts.select(*UNIT).distinct()), UNIT, "left_semi")
            .join(F.broadcast(listed), "key", "left_anti"))
    store.rewrite_units(counts, kept, work, "erase")


def erased_messages(store: StreamStore) -> DataFrame:
    """How many messages each stream lost to erasures so far.  The keys are not recorded."""
    counts = [f"{path}/counts" for path in store.rewrites("erase")]
    log = store.spark.read.schema(COUNTS).parquet(*counts) if counts else store.spark.createDataFrame([], COUNTS)
    return log.groupBy("stream_id").agg(F.sum("erased").alias("erased"))


def run_erase_keys(spark: SparkSession, tables: str, keys: Iterable[str] = ("heartbeat",)) -> DataFrame:
    """Store the message log, erase the keys, and return what is left."""
    store = StreamStore.fresh(spark, "erase")
    store.land(load(spark, tables, "stream_messages"))
    erase_keys(store, keys)
    return store.messages().select(*POSITION, "ts", "key", "value")


ERASE_KEYS_SQL = """
SELECT DISTINCT stream_id, "partition", "offset", ts, key, value FROM stream_messages
WHERE key IS DISTINCT FROM encode('heartbeat')
"""
