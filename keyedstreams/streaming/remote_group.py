"""Receiving remote streams as a consumer group: resume at its commits, deliver lines, commit."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedstreams.functions import codec
from keyedstreams.operators.groups import (COMMIT_COLUMNS, DEFAULT_GROUP, PART, group_commit, group_offsets,
                                           next_commit_time)
from keyedstreams.operators.positions import POSITION
from keyedstreams.session import finished
from keyedstreams.sources.remote import _read_or_empty
from keyedstreams.sources.remote_stream import follow_remote
from keyedstreams.streaming.runner import batch_log_writer, run_to_end

COMMITS = ("stream_id string, group_name string, instance_name string, partition int, next_offset bigint, "
           "committed_at timestamp")
LINES = "stream_id string, partition int, offset bigint, line string"


def receive_remote(spark: SparkSession, client_factory: Callable, commits: DataFrame, state: str,
                   group: str = DEFAULT_GROUP, limit: int = 10, pause_seconds: float = 1.0) -> DataFrame:
    """Deliver every message that ``group`` hasn't read yet as a 'key: value' line, then commit.

    ``commits`` is the commit history so far, to which the commits below ``state`` are added.
    A run starts at the group's latest commits, or at a partition's oldest message, and ends
    when it has caught up.  Lines and commits of a batch lie in folders of their own that a
    replay replaces, so a run that failed is finished by the next one without repeating or
    losing a line.  A reset of the group between runs takes effect.  Returns the run's lines.
    """
    done = 0
    while finished(spark, f"{state}/done/run={done}"):
        done += 1
    run = f"run={done}"
    history = commits.select(*COMMIT_COLUMNS)
    for earlier in range(done):
        history = history.unionByName(_read_or_empty(spark, f"{state}/commits/run={earlier}", COMMITS)
                                      .select(*COMMIT_COLUMNS))
    # A failed run's own commits don't count: it reads its first batch again from where it began.
    resumed = finished(spark, f"{state}/starts/{run}")
    if not resumed:
        group_offsets(history, group).write.mode("overwrite").parquet(f"{state}/starts/{run}")
    starts: dict = {}
    for r in spark.read.parquet(f"{state}/starts/{run}").collect():     # one row per stream partition
        starts.setdefault(r["stream_id"], {})[str(r["partition"])] = r["next_offset"]
    when = next_commit_time(history, group, dt.datetime.now(dt.timezone.utc))
    write_lines = batch_log_writer(f"{state}/lines/{run}")
    write_commits = batch_log_writer(f"{state}/commits/{run}")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        write_lines(batch.select(*POSITION, codec.render(codec.lenient_text("key"), codec.lenient_text("value"))
                                 .alias("line")), batch_id)
        delivered = spark.read.schema(LINES).parquet(f"{state}/lines/{run}/batch_id={int(batch_id)}")
        ends = delivered.groupBy(*PART).agg((F.max("offset") + 1).alias("next_offset"))
        write_commits(group_commit(ends, group, when + dt.timedelta(microseconds=int(batch_id))), batch_id)

    # A resumed query first finishes what the failed one began and stops; then it catches up.
    for _ in range(2 if resumed else 1):
        run_to_end(follow_remote(spark, client_factory, starts, limit, pause_seconds=pause_seconds),
                   os.path.join(state, "checkpoints", run), foreach_batch=deliver)
    spark.range(0).write.mode("overwrite").parquet(f"{state}/done/{run}")
    return _read_or_empty(spark, f"{state}/lines/{run}", LINES).select(*POSITION, "line")
