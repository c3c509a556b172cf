"""Running a streaming query to the end of its currently available input.

Jobs that follow a table as a stream are also run as finite catch-up runs:
``trigger(availableNow=True)`` processes everything available when the query
starts, in as many micro-batches as the source's rate limits ask for, then
stops.  Progress lives in the checkpoint, so running the same query again
with the same checkpoint continues where the last run stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_to_end(stream: DataFrame, checkpoint: str, *, path: str | None = None,
               fmt: str = "parquet", mode: str = "append",
               foreach_batch: Callable[[DataFrame, int], None] | None = None,
               name: str | None = None, processing_time: str | None = None,
               partition_by: list[str] | None = None) -> None:
    """Start ``stream`` with an available-now trigger and wait until it has caught up.

    Either ``path`` (a file sink of ``fmt``) or ``foreach_batch`` receives the
    output.  ``processing_time`` is ignored in a catch-up run; it is the
    interval the same query uses when it runs continuously (see
    ``start_continuous``).
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(fmt).option("path", path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_continuous(stream: DataFrame, checkpoint: str, interval: str, *, path: str | None = None,
                     fmt: str = "parquet", mode: str = "append",
                     foreach_batch: Callable[[DataFrame, int], None] | None = None,
                     name: str | None = None):
    """Start ``stream`` with a processing-time trigger of ``interval`` and return the query."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(fmt).option("path", path)
    return writer.trigger(processingTime=interval).start()


def run_batches(stream: DataFrame, checkpoint: str, deliver: Callable[[DataFrame, int], None],
                every: str | None = None, name: str | None = None):
    """Give each micro-batch to ``deliver`` until the stream has caught up.

    With ``every`` the query goes on at that interval and is returned.
    """
    if every:
        return start_continuous(stream, checkpoint, every, foreach_batch=deliver, name=name)
    return run_to_end(stream, checkpoint, foreach_batch=deliver, name=name)


def batch_log_writer(log: str, fmt: str = "parquet"):
    """A ``foreachBatch`` function writing each micro-batch to ``log/batch_id=<id>``.

    The folder of a batch is overwritten when the batch is replayed after a
    failure, so a replay leaves exactly one copy of the batch's rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{log}/batch_id={int(batch_id)}")
    return write


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the row written by the latest batch of an update log."""
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    last = F.max_by(F.struct(*values), "batch_id").alias("__v")
    return log.groupBy(*keys).agg(last).select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])
