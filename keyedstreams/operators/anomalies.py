"""Per-minute publish rate anomalies.

Each stream is judged minute by minute from its first to its last published
minute.  Silent minutes count as 0, so an outage is visible; they are kept as one row
for each silence, since most minutes of most streams are silent.  A stream's normal rate is the median of its minute
counts and its spread the median absolute deviation (MAD), both robust to
the anomalies being looked for; a minute is flagged when its robust z-score
``(messages - median) / (1.4826 * MAD)`` is beyond ``threshold``.  The spread
is floored at ``min_scale`` so a stream with a perfectly steady rate does
not flag a difference of one message.

In a slow stream no single minute is unusual, however long it stays silent.
So each silence is also judged as a whole, against the number of messages that
the stream's mean rate leads to expect in that time.

Medians come from how many minutes have each count, a partial aggregate: a hot
stream is summarized on every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedstreams.functions.timeutil import MICROS_PER_SECOND
from keyedstreams.operators.positions import distinct_positions
from keyedstreams.operators.sequences import consecutive_pairs
from keyedstreams.session import load

MAD_TO_SIGMA = 1.4826


def _minute():
    """The minute of a publish time, counted from the epoch."""
    return F.floor(F.unix_micros("ts") / (60 * MICROS_PER_SECOND))


def minute_runs(messages: DataFrame) -> DataFrame:
    """Messages per stream and minute; minutes without any are one row for each silence.

    ``at`` is the first minute, counted from the epoch, and ``minutes`` how many follow
    each other with the same number of ``messages``: one, unless it is 0.
    """
    counts = (distinct_positions(messages, _minute().alias("at"))
              .groupBy("stream_id", "at").agg(F.count(F.lit(1)).alias("messages")))
    silent = consecutive_pairs(counts, ["stream_id"], "at", block=24 * 60).where("next - prev > 1").select(
        "stream_id", (F.col("prev") + 1).alias("at"), F.lit(0).cast("bigint").alias("messages"),
        (F.col("next") - F.col("prev") - 1).alias("minutes"))
    return counts.withColumn("minutes", F.lit(1).cast("bigint")).unionByName(silent)


def each_minute(runs: DataFrame) -> DataFrame:
    """A row for every minute of the ``runs``, with its time as ``minute``."""
    at = F.explode(F.sequence("at", F.col("at") + F.col("minutes") - 1))
    return runs.withColumn("at", at).withColumn("minute", F.timestamp_seconds(F.col("at") * 60)).drop("at", "minutes")


def minute_counts(messages: DataFrame) -> DataFrame:
    """Messages per stream and minute on a dense grid (0 for silent minutes)."""
    return each_minute(minute_runs(messages)).select("stream_id", "minute", "messages")


def stream_medians(runs: DataFrame, value: str, out: str) -> DataFrame:
    """The lower median of ``value`` over all minutes of each stream."""
    # A stream has few different values, however long it is.
    values = runs.groupBy("stream_id", value).agg(F.sum("minutes").alias("n"))
    stream = Window.partitionBy("stream_id")
    return (values.withColumn("upto", F.sum("n").over(stream.orderBy(value))).withColumn("all", F.sum("n").over(stream))
            .where(2 * F.col("upto") >= F.col("all"))
            .groupBy("stream_id").agg(F.min(value).cast("double").alias(out)))


def throughput_anomalies(messages: DataFrame, threshold: float = 6.0, min_scale: float = 1.0) -> DataFrame:
    """Minutes whose count departs from the stream's normal rate: 'burst' or 'outage'."""
    runs = minute_runs(messages)
    dev = (runs.join(stream_medians(runs, "messages", "median"), "stream_id")
           .withColumn("dev", F.abs(F.col("messages") - F.col("median"))))
    scale = F.greatest(F.lit(MAD_TO_SIGMA) * F.col("mad"), F.lit(min_scale))
    scored = (dev.join(stream_medians(dev, "dev", "mad"), "stream_id")
              .withColumn("scale", scale)
              .withColumn("z", (F.col("messages") - F.col("median")) / F.col("scale")))
    kind = F.when(F.col("z") > threshold, "burst").when(F.col("z") < -threshold, "outage")
    return (each_minute(scored.withColumn("kind", kind).where(F.col("kind").isNotNull()))
            .select("stream_id", "minute", "messages", F.col("median").alias("baseline"),
                    "scale", "z", "kind"))


def unusual_silences(messages: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Runs of minutes without a message that are too long for the stream's mean rate.

    One row per silence: its first minute, its length in ``minutes``, and as
    ``baseline`` the messages expected in that time.  Their Poisson spread is the
    root of that number.
    """
    at = distinct_positions(messages, _minute().alias("at"))
    rate = at.groupBy("stream_id").agg(
        (F.count(F.lit(1)) / (F.max("at") - F.min("at") + 1)).alias("rate"))
    silent = (consecutive_pairs(at, ["stream_id"], "at", block=24 * 60)
              .withColumn("minutes", F.col("next") - F.col("prev") - 1).where("minutes > 0"))
    return (silent.join(rate, "stream_id").withColumn("baseline", F.col("rate") * F.col("minutes"))
            .withColumn("scale", F.sqrt("baseline")).where(F.col("scale") > threshold)
            .select("stream_id", F.timestamp_seconds((F.col("prev") + 1) * 60).alias("minute"),
                    F.lit(0).cast("bigint").alias("messages"), "baseline", "scale",
                    (-F.col("scale")).alias("z"), F.lit("outage").alias("kind"), "minutes"))


def bursts_and_outages(messages: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Unusual minutes, and unusual silences that do not begin with one."""
    minutes = throughput_anomalies(messages, threshold).withColumn("minutes", F.lit(1).cast("bigint"))
    silences = unusual_silences(messages, threshold)
    return minutes.unionByName(silences.join(minutes, ["stream_id", "minute"], "left_anti"))


def run_throughput_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    return bursts_and_outages(load(spark, tables, "stream_messages"))
