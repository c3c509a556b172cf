"""The produce command as a streaming job: publish 'key:value' lines as they arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedstreams.functions import codec
from keyedstreams.operators import tables as T
from keyedstreams.plans.commands import _seed_ends, store_with_catalog
from keyedstreams.session import finished, load, run_dir
from keyedstreams.sources.tables import follow_table
from keyedstreams.streaming.runner import batch_log_writer, run_to_end

RECEIPTS = ("seq bigint, stream_name string, stream_id string, new_stream boolean, partition int, offset bigint, "
            "key binary, value binary, report string")


def publish_lines(store: T.StreamStore, lines: DataFrame, out: str, partitions: int = 1) -> DataFrame:
    """Publish the stream ``lines`` (seq, ts, stream_name, line) to ``store`` batch by batch.

    Streams are found by name or created once.  Offsets go on from where the store's
    partitions end, in ``seq`` order within a batch.  A line that arrives again, in the same
    batch or a later one, is published once.  Progress lies in ``out/checkpoint``, the receipt
    of each published line in ``out/receipts``: running the job again after a failure goes on
    without publishing or reporting anything twice.  Returns all receipts.
    """
    spark = store.spark
    known = os.path.join(out, "known-streams")
    if not finished(spark, known):
        store.catalog().select("stream_id").write.mode("overwrite").parquet(known)
    write = batch_log_writer(os.path.join(out, "receipts"))

    def deliver(batch: DataFrame, batch_id: int) -> None:
        here = store.refreshed(batch.sparkSession)
        entries = T.producer_entries(batch)
        names = T.get_or_create_stream(here, entries, partitions).select("stream_name", "stream_id")
        stored = T.publish(here, entries.join(names, "stream_name").drop("stream_name"), f"{out}#{int(batch_id)}")
        old = here.spark.read.parquet(known).withColumn("old", F.lit(True))
        streams = here.catalog().select("stream_id", "stream_name").join(old, "stream_id", "left")
        write(stored.join(streams, "stream_id").select(
            "seq", "stream_name", "stream_id", F.col("old").isNull().alias("new_stream"), "partition", "offset",
            "key", "value", codec.receipt_report("partition", "offset", F.lit(None), F.lit(None)).alias("report")),
            batch_id)

    run_to_end(lines, os.path.join(out, "checkpoint"), foreach_batch=deliver)
    store.refreshed()
    return spark.read.schema(f"{RECEIPTS}, batch_id bigint").parquet(os.path.join(out, "receipts")).drop("batch_id")


def run_publish_stream(spark: SparkSession, tables: str, max_files: int | None = None) -> DataFrame:
    """Publish the producer lines of a folder after the messages its log already holds."""
    store = store_with_catalog(spark, tables, "publish_stream")
    _seed_ends(store, load(spark, tables, "stream_messages"))
    lines = follow_table(spark, tables, "producer_lines", max_files)
    return publish_lines(store, lines, run_dir(spark, "publish_stream")).drop("report")
