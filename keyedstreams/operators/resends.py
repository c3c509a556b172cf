"""Deciding what to do about publishes that failed or were never answered."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedstreams.functions import codec
from keyedstreams.operators.positions import POSITION, distinct_positions
from keyedstreams.session import load, run_dir

PASSING = ("Throttled", "InternalServerError")      # errors that another try can cure


def _content(key: Column, value: Column) -> Column:
    """Digest of a key and a value in base64, without white space and padding; null differs from empty."""
    def bare(text: Column) -> Column:
        return F.coalesce(F.concat(F.lit("="), F.regexp_replace(text, r"[\s=]+", "")), F.lit(""))
    return F.sha2(F.concat(bare(key), F.lit(" "), bare(value)), 256)


def failed_puts(entries: DataFrame, receipts: DataFrame, messages: DataFrame) -> DataFrame:
    """Every entry without a successful receipt, and whether to resend or reject it, or that it has landed.

    Errors that pass (throttling, a fault of the service) call for a resend, others for a
    rejection.  An entry without any answer has landed if its stream holds a message with its
    key and value, published at or after it was sent, at a position that no successful receipt
    of the stream names; the earliest such message is given.  Else it is to be resent.

    Contents are compared by digest.  Entries and messages of one digest are walked through once
    in order of time, so many equal messages are never paired with many equal entries.
    """
    answers = receipts.select("seq", "partition", "offset", "error").distinct()
    good = codec.receipt_ok("error")
    claimed = entries.select("seq", "stream_id").join(answers.where(good), "seq").select(*POSITION).distinct()
    per_entry = answers.groupBy("seq").agg(F.max(good).alias("ok"), F.max("error").alias("error"))
    failed = (entries.join(per_entry, "seq", "left").where(~F.coalesce("ok", F.lit(False)))
              .select("seq", "stream_id", "sent_at", "key_b64", "value_b64", "error", F.col("ok").isNotNull().alias("answered")))

    by = ["stream_id", "content"]
    lost = failed.where(~F.col("answered")).select(
        "seq", "stream_id", F.col("sent_at").alias("ts"), _content(F.col("key_b64"), F.col("value_b64")).alias("content"))
    landed = distinct_positions(messages, "ts", _content(F.base64("key"), F.base64("value")).alias("content"))
    landed = landed.join(lost.select(*by).distinct(), by, "left_semi").join(claimed, POSITION, "left_anti")
    place = F.struct("partition", "offset")
    events = (landed.select(*by, "ts", "partition", "offset", F.lit(None).cast("long").alias("seq"), place.alias("found"))
              .unionByName(lost.withColumn("found", F.lit(None).cast("struct<partition:int,offset:bigint>")),
                           allowMissingColumns=True))
    # From late to early: the last message passed is the first one at or after an entry.
    back = Window.partitionBy(*by).orderBy(F.desc("ts"), F.col("seq").isNotNull(), F.desc("partition"), F.desc("offset"))
    matched = (events.withColumn("found", F.last("found", ignorenulls=True).over(back))
               .where(F.col("seq").isNotNull()).select("seq", "found"))
    action = (F.when(F.col("answered"), F.when(F.col("error").isin(*PASSING), "resend").otherwise("reject"))
              .when(F.col("found").isNotNull(), "landed").otherwise("resend"))
    return failed.join(matched, "seq", "left").select(
        "seq", "stream_id", action.alias("action"), F.col("found.partition").alias("partition"),
        F.col("found.offset").alias("offset"), "key_b64", "value_b64", "error")


def handle_failed_puts(entries: DataFrame, receipts: DataFrame, messages: DataFrame, out: str) -> DataFrame:
    """Write what :func:`failed_puts` decides: ``out/resend`` in seq order per stream, and ``out/quarantine``.

    ``resend`` has the columns of sent entries and can be published as it is.  ``quarantine``
    keeps the rejected entries with their error.  Returns the decisions.
    """
    spark = entries.sparkSession
    failed_puts(entries, receipts, messages).write.mode("overwrite").parquet(os.path.join(out, "decisions"))
    decided = spark.read.parquet(os.path.join(out, "decisions"))
    (decided.where("action = 'resend'").select("seq", "stream_id", "key_b64", "value_b64")
     .repartition("stream_id").sortWithinPartitions("stream_id", "seq")
     .write.mode("overwrite").parquet(os.path.join(out, "resend")))
    (decided.where("action = 'reject'").select("seq", "stream_id", "key_b64", "value_b64", "error")
     .write.mode("overwrite").parquet(os.path.join(out, "quarantine")))
    return decided.select("seq", "stream_id", "action", "partition", "offset")


def run_resend_failed_puts(spark: SparkSession, tables: str) -> DataFrame:
    return handle_failed_puts(*[load(spark, tables, t) for t in ("put_entries", "put_receipts", "stream_messages")],
                              run_dir(spark, "resend"))


RESEND_FAILED_PUTS_SQL = r"""
WITH r AS (SELECT seq, bool_or(error IS NULL OR error = '') AS ok, max(error) AS error FROM put_receipts GROUP BY seq),
f AS (SELECT e.*, r.seq IS NOT NULL AS answered, r.error FROM put_entries e LEFT JOIN r USING (seq)
      WHERE NOT coalesce(r.ok, false)),
claimed AS (SELECT DISTINCT e.stream_id, p."partition", p."offset" FROM put_receipts p JOIN put_entries e USING (seq)
            WHERE p.error IS NULL OR p.error = ''),
m AS (SELECT DISTINCT stream_id, "partition", "offset", ts, replace(base64(key), '=', '') AS k,
             replace(base64(value), '=', '') AS v
      FROM stream_messages ANTI JOIN claimed USING (stream_id, "partition", "offset")),
l AS (SELECT f.seq, min((m.ts, m."partition", m."offset")) AS at
      FROM f JOIN m ON f.stream_id = m.stream_id AND m.ts >= f.sent_at
        AND regexp_replace(f.key_b64, '[\s=]', '', 'g') IS NOT DISTINCT FROM m.k
        AND regexp_replace(f.value_b64, '[\s=]', '', 'g') IS NOT DISTINCT FROM m.v
      WHERE NOT f.answered GROUP BY f.seq)
SELECT f.seq, f.stream_id,
       CASE WHEN answered AND error IN ('Throttled', 'InternalServerError') THEN 'resend' WHEN answered THEN 'reject'
            WHEN l.seq IS NOT NULL THEN 'landed' ELSE 'resend' END AS action,
       l.at[2] AS "partition", l.at[3] AS "offset"
FROM f LEFT JOIN l USING (seq)
"""
