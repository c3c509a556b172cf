"""Landing arriving messages in a table that holds each position once.

Copies of a position may arrive in any later batch.  What has landed is remembered
as runs of consecutive offsets: a partition without gaps is a few rows, however
long it is.  A batch compares its offsets with these runs and never reads the
messages of earlier batches.  Jobs that keep results only need no table of messages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedstreams.functions.timeutil import utc_day
from keyedstreams.operators.positions import POSITION
from keyedstreams.operators.runs import merge_runs
from keyedstreams.session import finished
from keyedstreams.streaming.bucket_table import BucketTable
from keyedstreams.streaming.runner import run_batches

MESSAGE_COLUMNS = ["stream_id", "partition", "offset", "ts", "key", "value", "landed_at"]
OFFSET_BITS = 20        # offsets of a partition that one task handles: about a million
BLOCK = ["stream_id", "partition", "block"]


def _block():
    return F.shiftright("offset", OFFSET_BITS).alias("block")


def _landed_offsets(spark: SparkSession, folder: str) -> BucketTable:
    """Runs of the offsets that have landed; those of a long partition lie in many blocks."""
    return BucketTable(spark, folder, "stream_id string, partition int, block bigint, first bigint, "
                       "last bigint, n bigint", BLOCK, lambda rows, group: merge_runs(rows, group, gap=2))


def unseen(batch: DataFrame, runs: DataFrame) -> DataFrame:
    """One row of each position of ``batch`` that none of the ``runs`` covers."""
    arrived = batch.select("*", _block(), F.lit(None).cast("bigint").alias("__last"))
    known = runs.select(*BLOCK, F.col("first").alias("offset"), F.col("last").alias("__last"))
    order = Window.partitionBy(*BLOCK).orderBy("offset", F.col("__last").isNull())
    return (arrived.unionByName(known, allowMissingColumns=True)
            .withColumn("__covered", F.max("__last").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("__before", F.lag("offset").over(order))
            .where(F.col("__last").isNull()
                   & F.coalesce(F.col("__covered") < F.col("offset"), F.lit(True))
                   & F.coalesce(F.col("__before") < F.col("offset"), F.lit(True)))
            .select(*batch.columns))


def _as_runs(rows: DataFrame) -> DataFrame:
    return rows.select("stream_id", "partition", _block(), F.col("offset").alias("first"),
                       F.col("offset").alias("last"), F.lit(1).cast("bigint").alias("n"))


def land(stream: DataFrame, table: str | None, checkpoint: str, folders: tuple[str, ...] = ("day",),
         then: Callable[[DataFrame, int], None] | None = None, every: str | None = None,
         name: str | None = None, only: Column | None = None):
    """Append each position of ``stream`` that ``table`` does not hold yet.

    Each batch has a folder of its own: a replay of an unfinished one replaces it, a
    finished one is left as it is.  Rows are grouped by day, partition and offset
    block, which gives few files and splits a busy day over tasks.  ``then(rows,
    batch_id)`` receives what each batch added.  After a failure it may receive the
    last batch again, with the same rows.

    Without a ``table`` no messages are stored, and ``then`` must be given.  It receives
    the new positions with the columns of ``stream``, of which there need be no others than
    the position; if ``only`` is given, those that fulfil it.  It should read them once,
    since each reading goes back to the stream's source.

    Runs until the stream has caught up; with ``every`` (such as '10 seconds') it
    goes on following the stream and the running query is returned.
    """
    spark = stream.sparkSession
    rows = stream if table is None else stream.select(*MESSAGE_COLUMNS, utc_day("ts").alias("day"))
    schema = _ddl(rows)
    offsets = _landed_offsets(spark, f"{checkpoint}-offsets")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        home = f"{table}/batch_id={int(batch_id)}"
        if not finished(spark, home):
            (unseen(batch, offsets.read(batch_id - 1))
             .repartition("day", "partition", F.shiftright("offset", OFFSET_BITS))
             .write.mode("overwrite").partitionBy(*folders).parquet(home))
        added = spark.read.schema(schema).parquet(home)
        offsets.merge(_as_runs(added), batch_id)
        if then is not None:
            then(added, batch_id)

    def pass_on(batch: DataFrame, batch_id: int) -> None:
        # The runs that the batch before left don't change, so a replay finds the same rows.
        then(unseen(batch if only is None else batch.where(only), offsets.read(batch_id - 1)), batch_id)
        offsets.merge(_as_runs(batch), batch_id)

    return run_batches(rows, checkpoint, pass_on if table is None else deliver, every, name)


def landed(stream: DataFrame, table: str) -> DataFrame:
    """What ``land`` has stored in ``table`` from ``stream``."""
    rows = stream.select(*MESSAGE_COLUMNS, utc_day("ts").alias("day"))
    return stream.sparkSession.read.schema(f"{_ddl(rows)}, batch_id bigint").parquet(table).drop("batch_id")


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
