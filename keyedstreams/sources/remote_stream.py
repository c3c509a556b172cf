"""Remote streams as a streaming source: ``spark.readStream`` over a service's client.

The client (see ``sources.remote``) also offers ``partition_bounds()``: a list of
(stream_id, partition, oldest retained offset, next free offset).  Each micro-batch
reads from where the last one ended up to the bounds at its start.  Progress is the
query's checkpoint, as for any source, and a batch that is replayed reads exactly the
same offsets again.  Executors page through the service themselves; a partition with
a long backlog is cut into offset ranges that are read in parallel, and short ranges
share a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from keyedstreams.sources.remote import LEAST_TASKS, SCAN_SCHEMA, read_ranges

FORMAT = "remote_streams"
RANGE_OFFSETS = 100_000     # offsets that one task reads
LEAST_OFFSETS = 1_000       # that are worth a task


class OffsetRanges(InputPartition):
    """What one task reads: (stream_id, partition, start, end), without the offset ``end``."""

    def __init__(self, ranges: list[tuple[str, int, int, int]]):
        self.ranges = ranges


def share_out(backlog: list[tuple[str, int, int, int]]) -> list[OffsetRanges]:
    """Cut long ranges and join short ones, so that all tasks have about as many offsets."""
    total = sum(stop - begin for _, _, begin, stop in backlog)
    size = min(RANGE_OFFSETS, max(LEAST_OFFSETS, -(-total // LEAST_TASKS)))
    tasks, free = [], 0
    for stream_id, partition, begin, stop in backlog:
        while begin < stop:
            if free == 0:
                tasks.append(OffsetRanges([]))
                free = size
            end = min(begin + free, stop)
            tasks[-1].ranges.append((stream_id, partition, begin, end))
            free -= end - begin
            begin = end
    return tasks


class RemoteStreamReader(DataSourceStreamReader):
    """Offsets are ``{stream_id: {partition: next offset}}``; partitions it doesn't name start at their oldest."""

    def __init__(self, client_factory: Callable, starts: dict, limit: int, attempts: int, pause_seconds: float):
        self.client_factory, self.starts = client_factory, starts
        self.limit, self.attempts, self.pause_seconds = limit, attempts, pause_seconds

    def initialOffset(self) -> dict:
        return self.starts

    def latestOffset(self) -> dict:
        latest: dict = {}
        for stream_id, partition, _, end in self.client_factory().partition_bounds():
            latest.setdefault(stream_id, {})[str(partition)] = int(end)
        return latest

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        oldest = {(s, str(p)): int(first) for s, p, first, _ in self.client_factory().partition_bounds()}
        return share_out([
            (stream_id, partition,
             max(start.get(stream_id, {}).get(str(partition), 0), oldest.get((stream_id, str(partition)), 0)), stop)
            for partition, stream_id, stop in sorted((int(p), s, stop) for s, parts in end.items()
                                                     for p, stop in parts.items())])

    def read(self, partition: OffsetRanges) -> Iterator[pa.RecordBatch]:
        return read_ranges(self.client_factory(), partition.ranges, self.limit, self.attempts, self.pause_seconds)


def follow_remote(spark: SparkSession, client_factory: Callable, starts: dict | None = None, limit: int = 10,
                  attempts: int = 3, pause_seconds: float = 1.0) -> DataFrame:
    """A streaming DataFrame of a service's messages, columns as in ``SCAN_SCHEMA``.

    ``starts`` says where a new query begins; one with a checkpoint goes on from there.
    At most ``limit`` messages are asked for in a request.  A failed request is repeated
    at its cursor, ``attempts`` times in all, before the task fails.
    """
    class RemoteStreams(DataSource):
        @classmethod
        def name(cls) -> str:
            return FORMAT

        def schema(self) -> str:
            return SCAN_SCHEMA

        def streamReader(self, schema) -> DataSourceStreamReader:
            return RemoteStreamReader(client_factory, starts or {}, limit, attempts, pause_seconds)

    spark.dataSource.register(RemoteStreams)
    return spark.readStream.format(FORMAT).load()
