"""Giving streams more partitions: copy their messages in order and carry consumer groups over."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedstreams.functions.routing import route_partition
from keyedstreams.operators.groups import PART, TRIPLE, current_group_offsets, oldest_at_or_above
from keyedstreams.operators.positions import POSITION, distinct_positions
from keyedstreams.operators.ranking import number_within
from keyedstreams.session import finished, load, run_dir

PARTITIONS = 16
HOUR = 3_600_000_000        # microseconds numbered together
NEW_PART = ["stream_id", "new_partition"]


def renumber(messages: DataFrame, partitions: int = PARTITIONS) -> DataFrame:
    """Each distinct position with its place in a stream of ``partitions`` partitions.

    Equal keys of a stream share a partition; messages without a key are spread by their
    position.  New offsets count from 0 in order of publish time, then old partition, then
    old offset.  They are numbered hour by hour, so a busy partition is spread over tasks.
    """
    rows = distinct_positions(messages, "ts", "key", "value").withColumn(
        "new_partition", route_partition("key", F.concat_ws(":", "partition", "offset"), partitions))
    numbered = number_within(rows.withColumn("micros", F.unix_micros("ts")), NEW_PART, "micros",
                             ["partition", "offset"], out="place", block=HOUR)
    return numbered.select(*POSITION, "ts", "key", "value", "new_partition", (F.col("place") - 1).alias("new_offset"))


def translate_progress(moved: DataFrame, commits: DataFrame, partitions: int = PARTITIONS) -> DataFrame:
    """Next offset of every group (with a commit in the old stream) in every new partition.

    It is the lowest new offset that the group hasn't read, so none is skipped, or one above
    the highest.  ``moved`` is the result of :func:`renumber`.  For each pair of an old and a new
    partition, whole blocks of old offsets are summed up first; only the block that holds a
    group's position is looked at message by message.
    """
    pair = (F.col("partition") * partitions + F.col("new_partition")).alias("partition")
    places = moved.select("stream_id", pair, "offset", F.col("new_offset").alias("ts"))
    current = current_group_offsets(commits).select(*TRIPLE, "next_offset")
    starts = current.withColumn("new_partition", F.explode(F.sequence(F.lit(0), F.lit(partitions - 1)))).select(
        "stream_id", "group_name", pair, "next_offset")
    known = oldest_at_or_above(places, starts, ["group_name"]).select(*TRIPLE, "oldest", F.lit(True).alias("known"))
    firsts = places.groupBy(*PART).agg(F.min("ts").alias("first"))
    groups = commits.select("stream_id", "group_name").distinct()
    unread = groups.join(firsts, "stream_id").join(known, TRIPLE, "left").select(
        "stream_id", "group_name", (F.col("partition") % partitions).alias("new_partition"),
        F.when(F.col("known"), F.col("oldest")).otherwise(F.col("first")).alias("at"))
    lowest = unread.groupBy("group_name", *NEW_PART).agg(F.min("at").alias("at"))
    ends = moved.groupBy(*NEW_PART).agg(F.count(F.lit(1)).alias("end"))
    streams = moved.select("stream_id").distinct().withColumn(
        "new_partition", F.explode(F.sequence(F.lit(0), F.lit(partitions - 1))))
    return (groups.join(streams, "stream_id").join(lowest, ["group_name", *NEW_PART], "left").join(ends, NEW_PART, "left")
            .select("stream_id", "group_name", "new_partition",
                    F.coalesce("at", "end", F.lit(0)).cast("long").alias("next_offset")))


def repartition_streams(messages: DataFrame, commits: DataFrame, out: str, partitions: int = PARTITIONS) -> DataFrame:
    """Copy all streams to ``out/messages`` with ``partitions`` partitions and commit the groups' new offsets.

    Messages are written once, one folder a new partition; a rerun after a failure keeps a finished
    copy and replaces an unfinished one, and then writes ``out/group_commits``.  Returns the copy.
    """
    spark = messages.sparkSession
    table = os.path.join(out, "messages")
    if not finished(spark, table):
        (renumber(messages, partitions).repartition("new_partition", "stream_id", F.shiftright("new_offset", 20))
         .sortWithinPartitions("new_partition", "stream_id", "new_offset")
         .write.mode("overwrite").partitionBy("new_partition").parquet(table))
    copy = spark.read.parquet(table)
    (translate_progress(copy, commits, partitions)
     .select("stream_id", "group_name", F.lit(None).cast("string").alias("instance_name"),
             F.col("new_partition").alias("partition"), "next_offset",
             F.lit(dt.datetime.now(dt.timezone.utc)).alias("committed_at"))
     .write.mode("overwrite").parquet(os.path.join(out, "group_commits")))
    return copy.select(*POSITION, "ts", "key", "value", "new_partition", "new_offset")


def run_repartition_streams(spark: SparkSession, tables: str) -> DataFrame:
    return repartition_streams(load(spark, tables, "stream_messages"), load(spark, tables, "group_commits"),
                               run_dir(spark, "repartition"))


REPARTITION_STREAMS_SQL = """
WITH m AS (SELECT DISTINCT stream_id, "partition", "offset", ts, key, value FROM stream_messages),
r AS (SELECT *, CAST(('0x' || substr(md5(coalesce(key, encode("partition" || ':' || "offset"))), 1, 8)) AS BIGINT) % 16
             AS new_partition FROM m)
SELECT stream_id, "partition", "offset", ts, key, value, CAST(new_partition AS INT) AS new_partition,
       row_number() OVER (PARTITION BY stream_id, new_partition ORDER BY ts, "partition", "offset") - 1 AS new_offset
FROM r
"""
