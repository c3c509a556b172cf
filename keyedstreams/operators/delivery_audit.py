"""What each consumer group did with its messages: read them in time, again, or never.

A commit stands for reading all offsets between the group's position before it and
its own; a group that was reset reads some offsets several times.  A message could
be read until its stream's retention had passed.

Reads are cut into blocks of offsets, by which they meet their messages in an
ordinary join.  So a long partition is spread over many tasks, and the reads of a
message are counted in the task that joined them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedstreams.functions.timeutil import MICROS_PER_SECOND
from keyedstreams.operators.positions import distinct_positions
from keyedstreams.operators.tables import DEFAULT_RETENTION_HOURS, default_as_of
from keyedstreams.session import load

BLOCK = 1024                    # offsets
PART = ["stream_id", "partition"]


def _block(offset):
    return F.floor(offset / F.lit(BLOCK))


def committed_reads(commits: DataFrame, bounds: DataFrame) -> DataFrame:
    """Offsets ``lo`` up to, but without, ``hi`` that each commit read, one row per block of offsets.

    The first commit of a group in a partition read from the oldest message.  A commit
    that did not move forward read nothing.  ``bounds`` holds the ``oldest`` and
    ``newest`` offset of every partition, so that a position far outside the log costs nothing.
    """
    history = Window.partitionBy(*PART, "group_name").orderBy("committed_at", "next_offset")
    return (commits.withColumn("before", F.lag("next_offset").over(history)).join(bounds, PART)
            .select(*PART, "group_name", "committed_at", F.greatest("before", "oldest").alias("lo"),
                    F.least("next_offset", F.col("newest") + 1).alias("hi"))
            .where("lo < hi")
            .withColumn("block", F.explode(F.sequence(_block(F.col("lo")), _block(F.col("hi") - 1)))))


def group_delivery_audit(messages: DataFrame, commits: DataFrame, catalog: DataFrame, as_of) -> DataFrame:
    """Per stream and group: messages read in time, read again, lost unread by ``as_of``, or still waiting.

    ``longest_wait_seconds`` is the longest time from publishing to the first read; a
    read dated before its message counts as 0.  Groups are those with any commit in the stream.
    """
    hours = F.coalesce("retention_hours", F.lit(DEFAULT_RETENTION_HOURS))
    log = (distinct_positions(messages, "ts").join(catalog.select("stream_id", "retention_hours"), "stream_id", "left")
           .select(*PART, "offset", "ts", (F.col("ts") + F.make_interval(hours=hours)).alias("kept_until"))
           .withColumn("expired", (F.col("kept_until") < F.lit(as_of)).cast("bigint")))
    bounds = messages.groupBy(*PART).agg(F.min("offset").alias("oldest"), F.max("offset").alias("newest"))
    wait = F.greatest(F.unix_micros("first_read") - F.unix_micros("ts"), F.lit(0)) / MICROS_PER_SECOND

    read = (log.withColumn("block", _block(F.col("offset")))
            .join(committed_reads(commits, bounds), [*PART, "block"])
            .where("offset >= lo AND offset < hi AND committed_at <= kept_until")
            .groupBy(*PART, "block", "group_name", "offset", "ts", "expired")
            .agg(F.min("committed_at").alias("first_read"), F.count(F.lit(1)).alias("times"))
            .groupBy("stream_id", "group_name")
            .agg(F.count(F.lit(1)).alias("read"), F.count_if(F.col("times") > 1).alias("read_again"),
                 F.sum("expired").alias("read_expired"), F.max(wait).alias("longest_wait_seconds")))
    totals = log.groupBy("stream_id").agg(F.count(F.lit(1)).alias("messages"), F.sum("expired").alias("expired"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    lost = count("expired") - count("read_expired")
    return (commits.select("stream_id", "group_name").distinct()
            .join(totals, "stream_id", "left").join(read, ["stream_id", "group_name"], "left")
            .select("stream_id", "group_name", count("messages").alias("messages"), count("read").alias("read"),
                    count("read_again").alias("read_again"), lost.alias("lost"),
                    (count("messages") - count("read") - lost).alias("waiting"), "longest_wait_seconds"))


def run_group_delivery_audit(spark: SparkSession, tables: str) -> DataFrame:
    messages = load(spark, tables, "stream_messages")
    return group_delivery_audit(messages, load(spark, tables, "group_commits"),
                                load(spark, tables, "stream_catalog"), default_as_of(messages))


GROUP_DELIVERY_AUDIT_SQL = """
WITH m AS (SELECT DISTINCT stream_id, "partition", "offset", ts,
                  ts + to_hours(coalesce(retention_hours, 24)) AS kept_until
           FROM stream_messages LEFT JOIN stream_catalog USING (stream_id)),
c AS (SELECT *, coalesce(lag(next_offset) OVER (PARTITION BY stream_id, group_name, "partition"
                                                ORDER BY committed_at, next_offset), 0) AS before
      FROM group_commits),
g AS (SELECT DISTINCT stream_id, group_name FROM group_commits),
r AS (SELECT g.stream_id, g.group_name, m."partition", m."offset", any_value(m.ts) AS ts,
             any_value(kept_until) AS kept_until, count(c.committed_at) AS times, min(c.committed_at) AS first_read
      FROM g LEFT JOIN m USING (stream_id)
      LEFT JOIN c ON c.stream_id = g.stream_id AND c.group_name = g.group_name AND c."partition" = m."partition"
           AND m."offset" >= c.before AND m."offset" < c.next_offset AND c.committed_at <= m.kept_until
      GROUP BY ALL)
SELECT stream_id, group_name, count("offset") AS messages, count(*) FILTER (times > 0) AS read,
       count(*) FILTER (times > 1) AS read_again,
       count("offset") FILTER (times = 0 AND kept_until < (SELECT max(ts) FROM stream_messages)) AS lost,
       count("offset") FILTER (times = 0 AND kept_until >= (SELECT max(ts) FROM stream_messages)) AS waiting,
       max(greatest(epoch_us(first_read) - epoch_us(ts), 0)) FILTER (times > 0) / 1000000 AS longest_wait_seconds
FROM r GROUP BY stream_id, group_name
"""
