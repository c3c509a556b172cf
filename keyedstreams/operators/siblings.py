"""Joining streams by key and time: a message's latest predecessor in a sibling stream.

A window over all messages of a key would put a hot key into one task.  The messages of
busy keys are cut into slices of time, and each slice gets the two messages that matter of
all earlier ones: the last one, and the last one of any other stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedstreams.operators.positions import POSITION, distinct_positions
from keyedstreams.session import load

HOUR = 3_600_000_000        # microseconds of a slice
BUSY = 10_000               # messages of a key that one task takes without slices
KEY_GROUPS = 1 << 18        # keys are counted in so many groups, however many there are
MOST_BUSY = 10_000          # groups that are cut into slices, at most
KEY = ["compartment_id", "key"]
ORDER = ["micros", "stream_id", "partition", "offset"]


def _busy_groups(keyed: DataFrame, busy: int) -> DataFrame:
    """The largest groups of keys, by hash, with more than ``busy`` messages.

    A key in none of them has few messages, or at most one of ``MOST_BUSY`` equal parts of all.
    """
    return (keyed.groupBy("key_group").count().where(F.col("count") > busy)
            .orderBy(F.desc("count"), "key_group").limit(MOST_BUSY).select("key_group", F.lit(True).alias("busy")))


def _carried(rows: DataFrame) -> DataFrame:
    """For each slice of a key, the last message of all earlier slices and the last one of another stream."""
    last = rows.groupBy(*KEY, "slice", "stream_id").agg(F.max("message").alias("message"))
    latest = Window.partitionBy(*KEY, "slice").orderBy(F.desc("message"))
    ends = (last.withColumn("rank", F.row_number().over(latest)).where("rank <= 2").groupBy(*KEY, "slice")
            .agg(F.max("message").alias("first"), F.max(F.when(F.col("rank") == 2, F.col("message"))).alias("second")))
    # A slice with one stream takes its second message from the nearest slice with another stream.
    along = Window.partitionBy(*KEY).orderBy("slice")
    before = F.lag("first").over(along)
    ends = ends.withColumn("other", F.coalesce("second", F.when(before["stream_id"] != F.col("first.stream_id"), before)))
    ends = ends.withColumn("other", F.last("other", ignorenulls=True).over(along))
    return (ends.withColumn("both", F.array(F.lag("first").over(along), F.lag("other").over(along)))
            .select(*KEY, "slice", F.explode("both").alias("message")).where("message IS NOT NULL"))


def enrich_from_siblings(messages: DataFrame, catalog: DataFrame, slice_micros: int = HOUR,
                         busy: int = BUSY) -> DataFrame:
    """Each keyed message with the latest earlier one of its key in another stream of its compartment.

    Earlier means a smaller ``ts``; of several at the same time the one with the largest
    stream_id, partition and offset counts.  Keys are compared as bytes.  Messages without a
    key, or of a stream that isn't in ``catalog``, are left out; repeated positions count once.
    Keys with more than ``busy`` messages are spread over tasks by ``slice_micros`` of time.
    """
    streams = catalog.select("stream_id", "compartment_id").dropDuplicates(["stream_id"])
    keyed = messages.where(F.col("key").isNotNull()).withColumn(
        "key_group", F.pmod(F.xxhash64("key"), F.lit(KEY_GROUPS)).cast("int"))
    message = F.struct(*ORDER, "value").alias("message")
    rows = (keyed.join(F.broadcast(_busy_groups(keyed, busy)), "key_group", "left").join(streams, "stream_id")
            .withColumn("micros", F.unix_micros("ts"))
            .withColumn("slice", F.when(F.col("busy"), F.floor(F.col("micros") / slice_micros)))
            .select(*KEY, "slice", *ORDER, "value"))
    carried = _carried(rows.where("slice IS NOT NULL").select(*KEY, "slice", "stream_id", message))
    both = (rows.withColumn("carried", F.lit(False))
            .unionByName(carried.select(*KEY, "slice", "message.*", F.lit(True).alias("carried"))))
    # All that follows works on one key and slice, so the messages are shuffled once.
    by = [*KEY, "slice"]
    both = distinct_positions(both.repartition(*by), *by, "micros", "value", "carried", within=[*by, "micros"])
    order = Window.partitionBy(*by).orderBy(*ORDER)
    turn = F.when(F.col("before.stream_id") != F.col("stream_id"), F.col("before"))
    # other: the last message before this one, in order, of another stream than this one's.
    pairs = (both.select(*by, *ORDER, "carried", message).withColumn("before", F.lag("message").over(order))
             .withColumn("other", F.last(turn, ignorenulls=True).over(order))
             .select(*by, *ORDER, "carried", F.struct("message", "other").alias("pair")))
    earlier = Window.partitionBy(*by).orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    found = (pairs.withColumn("last", F.max("pair").over(earlier)).where(~F.col("carried"))
             .withColumn("found", F.when(F.col("last.message.stream_id") != F.col("stream_id"), F.col("last.message"))
                         .otherwise(F.col("last.other"))))
    return found.select(*POSITION, F.timestamp_micros("micros").alias("ts"), "key", "pair.message.value",
                        *[F.col(f"found.{c}").alias(f"other_{c}") for c in POSITION],
                        F.timestamp_micros("found.micros").alias("other_ts"), F.col("found.value").alias("other_value"))


def run_enrich_from_sibling_streams(spark: SparkSession, tables: str) -> DataFrame:
    return enrich_from_siblings(load(spark, tables, "stream_messages"), load(spark, tables, "stream_catalog"))


ENRICH_FROM_SIBLING_STREAMS_SQL = """
WITH m AS (SELECT DISTINCT m.stream_id, m."partition", m."offset", m.ts, m.key, m.value, c.compartment_id
           FROM stream_messages m JOIN stream_catalog c USING (stream_id) WHERE m.key IS NOT NULL)
SELECT a.stream_id, a."partition", a."offset", a.ts, a.key, a.value, o.stream_id AS other_stream_id,
       o."partition" AS other_partition, o."offset" AS other_offset, o.ts AS other_ts, o.value AS other_value
FROM m a LEFT JOIN (
    SELECT a.stream_id AS s, a."partition" AS p, a."offset" AS f,
           arg_max(b, (b.ts, b.stream_id, b."partition", b."offset")) AS b
    FROM m a JOIN m b ON a.compartment_id = b.compartment_id AND a.key = b.key
                     AND a.stream_id <> b.stream_id AND b.ts < a.ts
    GROUP BY ALL) x ON x.s = a.stream_id AND x.p = a."partition" AND x.f = a."offset"
LEFT JOIN m o ON o.stream_id = x.b.stream_id AND o."partition" = x.b."partition" AND o."offset" = x.b."offset"
"""
