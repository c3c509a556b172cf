"""Producer-line parsing, wire encoding and decoding, and text rendering.

These are the per-message steps of the produce and consume commands, written
as projections and filters over whole DataFrames.  Each works unchanged on a
streaming DataFrame, except where a step writes a table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedstreams.functions import codec
from keyedstreams.operators.positions import POSITION, distinct_positions
from keyedstreams.session import load, run_dir

DEFAULT_STREAM = "StreamTest"


# ---------------------------------------------------------------- producer side

def skip_empty(lines: DataFrame) -> DataFrame:
    """Drop null and empty lines; white space and a lone ':' are kept."""
    return lines.where(codec.non_empty("line"))


def parse_keyed_lines(lines: DataFrame) -> DataFrame:
    """Split each line at its first ':' into ``key`` and ``value`` (untrimmed)."""
    return lines.select("seq", codec.line_key("line").alias("key"),
                        codec.line_value("line").alias("value"))


def build_put_requests(lines: DataFrame) -> DataFrame:
    """Wire entries of the produce command: one per distinct non-empty line."""
    entries = skip_empty(lines).dropDuplicates(["seq"])
    return entries.select(
        "seq",
        F.coalesce("stream_name", F.lit(DEFAULT_STREAM)).alias("stream_name"),
        codec.b64_encode(codec.utf8_bytes(codec.line_key("line"))).alias("key_b64"),
        codec.b64_encode(codec.utf8_bytes(codec.line_value("line"))).alias("value_b64"))


def encode_wire(messages: DataFrame) -> DataFrame:
    """Unbroken standard base64 of each distinct position's key and value."""
    return distinct_positions(messages, "key", "value").select(
        *POSITION, codec.b64_encode("key").alias("key_b64"),
        codec.b64_encode("value").alias("value_b64"))


# ---------------------------------------------------------------- decoding wire entries

def _part_reason(col: str):
    """Reject reason of one wire part: alphabet, length, utf8, or null if accepted."""
    reason = codec.b64_reject_reason(col)
    return F.when(reason.isNotNull(), reason).when(
        F.col(col).isNotNull() & ~codec.utf8_valid(codec.b64_decode(col)), F.lit("utf8"))


def _part_text(col: str):
    return F.when(_part_reason(col).isNull(), codec.strict_text(codec.b64_decode(col)))


def decode_wire_or_null(wire: DataFrame) -> DataFrame:
    """Decode both parts; a part that is not strict base64 of UTF-8 becomes null."""
    rejected = _part_reason("key_b64").isNotNull() | _part_reason("value_b64").isNotNull()
    return wire.select("seq", _part_text("key_b64").alias("key"),
                       _part_text("value_b64").alias("value"), rejected.alias("rejected"))


def wire_rejections(wire: DataFrame) -> DataFrame:
    """One row per rejected (seq, part) with the reason, for a quarantine table."""
    parts = F.array(
        F.struct(F.lit("key").alias("part"), _part_reason("key_b64").alias("reason")),
        F.struct(F.lit("value").alias("part"), _part_reason("value_b64").alias("reason")))
    return (wire.select("seq", "stream_id", F.inline(parts))
            .where(F.col("reason").isNotNull()))


def decode_wire(wire: DataFrame, on_error: str = "fail",
                quarantine_path: str | None = None) -> DataFrame:
    """Strictly decode wire entries.

    ``on_error='fail'``: the result raises when it meets a rejected entry.
    ``on_error='quarantine'``: rejected entries are written, with their raw
    wire text and reasons, to ``quarantine_path`` and left out of the result.
    """
    reason_k, reason_v = _part_reason("key_b64"), _part_reason("value_b64")
    flagged = wire.withColumn("__bad", reason_k.isNotNull() | reason_v.isNotNull())
    if on_error == "fail":
        checked = flagged.where(
            F.when(F.col("__bad"), F.raise_error(F.concat(
                F.lit("entry is not strict base64 of UTF-8: seq "), F.col("seq").cast("string"))))
            .otherwise(F.lit(True)))
    elif on_error == "quarantine":
        if quarantine_path is None:
            raise ValueError("quarantine needs a quarantine_path")
        (flagged.where("__bad")
         .select("seq", "stream_id", "key_b64", "value_b64",
                 reason_k.alias("key_reason"), reason_v.alias("value_reason"))
         .write.mode("append").parquet(quarantine_path))
        checked = flagged.where(~F.col("__bad"))
    else:
        raise ValueError(f"unknown on_error {on_error!r}")
    return checked.select("seq", "stream_id",
                          codec.strict_text(codec.b64_decode("key_b64")).alias("key"),
                          codec.strict_text(codec.b64_decode("value_b64")).alias("value"))


# ---------------------------------------------------------------- decoding message bytes

def decode_text(messages: DataFrame) -> DataFrame:
    """Lenient UTF-8 text of each distinct position's key and value."""
    valid = (F.coalesce(codec.utf8_valid("key"), F.lit(True))
             & F.coalesce(codec.utf8_valid("value"), F.lit(True)))
    return distinct_positions(messages, "key", "value").select(
        *POSITION, codec.lenient_text("key").alias("key"),
        codec.lenient_text("value").alias("value"), valid.alias("valid"))


def render_lines(messages: DataFrame, null_token: str = "null") -> DataFrame:
    """'key: value' text of each distinct position, position columns kept."""
    return distinct_positions(messages, "key", "value").select(
        *POSITION, codec.render(codec.lenient_text("key"), codec.lenient_text("value"),
                                null_token).alias("line"))


def write_lines(messages: DataFrame, out: str, null_token: str = "None") -> None:
    """Write each distinct position as 'key: value' to a folder of text files."""
    render_lines(messages, null_token).select(F.col("line").alias("value")).write.text(out)


def malformed_utf8_report(messages: DataFrame) -> DataFrame:
    """Per stream, how many keys and values strict UTF-8 consumers would reject."""
    bad_k = F.coalesce(~codec.utf8_valid("key"), F.lit(False))
    bad_v = F.coalesce(~codec.utf8_valid("value"), F.lit(False))
    flags = distinct_positions(messages, bad_k.alias("bad_k"), bad_v.alias("bad_v"))
    first_bad = F.min(F.when(F.col("bad_k") | F.col("bad_v"), F.struct("partition", "offset")))
    agg = flags.groupBy("stream_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("bad_k"), 1)).alias("bad_keys"),
        F.count(F.when(F.col("bad_v"), 1)).alias("bad_values"),
        first_bad.alias("fb"))
    return agg.select("stream_id", "messages", "bad_keys", "bad_values",
                      F.col("fb.partition").alias("first_bad_offset_partition"),
                      F.col("fb.offset").alias("first_bad_offset"))


def publish_receipts(receipts: DataFrame) -> DataFrame:
    """Report line and success flag of each distinct receipt."""
    return receipts.dropDuplicates(["seq"]).select(
        "seq", codec.receipt_ok("error").alias("ok"),
        codec.receipt_report("partition", "offset", "error", "error_message").alias("report"))


# ---------------------------------------------------------------- jobs over a table folder

def run_skip_empty(spark: SparkSession, tables: str) -> DataFrame:
    return skip_empty(load(spark, tables, "producer_lines")).select("seq", "ts", "stream_name", "line")


def run_parse_keyed_lines(spark: SparkSession, tables: str) -> DataFrame:
    return parse_keyed_lines(load(spark, tables, "producer_lines"))


def run_encode_wire(spark: SparkSession, tables: str) -> DataFrame:
    return encode_wire(load(spark, tables, "stream_messages"))


def run_build_put_requests(spark: SparkSession, tables: str) -> DataFrame:
    return build_put_requests(load(spark, tables, "producer_lines"))


def run_decode_wire(spark: SparkSession, tables: str) -> DataFrame:
    """Strict decode that diverts rejected entries to a quarantine table."""
    quarantine = os.path.join(run_dir(spark, "decode_wire"), "quarantine")
    return decode_wire(load(spark, tables, "put_entries"), on_error="quarantine",
                       quarantine_path=quarantine)


def run_decode_wire_or_null(spark: SparkSession, tables: str) -> DataFrame:
    return decode_wire_or_null(load(spark, tables, "put_entries"))


def run_wire_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Write the rejected wire parts to a quarantine table and read it back."""
    path = os.path.join(run_dir(spark, "wire_quarantine"), "quarantine")
    wire_rejections(load(spark, tables, "put_entries")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_decode_text(spark: SparkSession, tables: str) -> DataFrame:
    return decode_text(load(spark, tables, "stream_messages"))


def run_render_lines(spark: SparkSession, tables: str) -> DataFrame:
    return render_lines(load(spark, tables, "stream_messages"))


def run_write_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Write the text files, then read them back as lines."""
    out = os.path.join(run_dir(spark, "write_lines"), "text")
    write_lines(load(spark, tables, "stream_messages"), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def run_malformed_utf8_report(spark: SparkSession, tables: str) -> DataFrame:
    return malformed_utf8_report(load(spark, tables, "stream_messages"))


def run_publish_receipts(spark: SparkSession, tables: str) -> DataFrame:
    return publish_receipts(load(spark, tables, "put_receipts"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

SKIP_EMPTY_SQL = """
SELECT seq, ts, stream_name, line FROM producer_lines
WHERE line IS NOT NULL AND length(line) > 0
"""

PARSE_KEYED_LINES_SQL = """
SELECT seq,
       CASE WHEN strpos(line, ':') > 0 THEN substr(line, 1, strpos(line, ':') - 1) END AS key,
       substr(line, strpos(line, ':') + 1) AS value
FROM producer_lines
"""

ENCODE_WIRE_SQL = """
SELECT DISTINCT stream_id, "partition", "offset", to_base64(key) AS key_b64,
       to_base64(value) AS value_b64
FROM stream_messages
"""

BUILD_PUT_REQUESTS_SQL = """
SELECT DISTINCT seq, coalesce(stream_name, 'StreamTest') AS stream_name,
       CASE WHEN strpos(line, ':') > 0
            THEN to_base64(encode(substr(line, 1, strpos(line, ':') - 1))) END AS key_b64,
       to_base64(encode(substr(line, strpos(line, ':') + 1))) AS value_b64
FROM producer_lines
WHERE line IS NOT NULL AND length(line) > 0
"""

# Strict base64: the alphabet, at most two '=' at the end, and a valid length.
_STRICT_B64 = """
CASE WHEN {c} IS NULL THEN NULL
     WHEN NOT regexp_full_match({c}, '[A-Za-z0-9+/]*={{0,2}}') THEN 'bad'
     WHEN {c} LIKE '%=' AND length({c}) % 4 <> 0 THEN 'bad'
     WHEN {c} NOT LIKE '%=' AND length({c}) % 4 = 1 THEN 'bad'
     WHEN try(decode(from_base64(rpad({c}, CAST(ceil(length({c}) / 4.0) * 4 AS INTEGER), '='))))
          IS NULL THEN 'bad'
END"""

_DECODE_B64 = "decode(from_base64(rpad({c}, CAST(ceil(length({c}) / 4.0) * 4 AS INTEGER), '=')))"

DECODE_WIRE_SQL = f"""
SELECT seq, stream_id, {_DECODE_B64.format(c='key_b64')} AS key,
       {_DECODE_B64.format(c='value_b64')} AS value
FROM put_entries
WHERE ({_STRICT_B64.format(c='key_b64')}) IS NULL AND ({_STRICT_B64.format(c='value_b64')}) IS NULL
"""

DECODE_WIRE_OR_NULL_SQL = f"""
SELECT seq,
       CASE WHEN ({_STRICT_B64.format(c='key_b64')}) IS NULL
            THEN try({_DECODE_B64.format(c='key_b64')}) END AS key,
       CASE WHEN ({_STRICT_B64.format(c='value_b64')}) IS NULL
            THEN try({_DECODE_B64.format(c='value_b64')}) END AS value,
       ({_STRICT_B64.format(c='key_b64')}) IS NOT NULL
         OR ({_STRICT_B64.format(c='value_b64')}) IS NOT NULL AS rejected
FROM put_entries
"""

_REASON = """
CASE WHEN NOT regexp_full_match({c}, '[A-Za-z0-9+/]*=*') THEN 'alphabet'
     WHEN length({c}) - length(rtrim({c}, '=')) > 2 THEN 'length'
     WHEN {c} LIKE '%=' AND length({c}) % 4 <> 0 THEN 'length'
     WHEN {c} NOT LIKE '%=' AND length({c}) % 4 = 1 THEN 'length'
     WHEN try(decode(from_base64(rpad({c}, CAST(ceil(length({c}) / 4.0) * 4 AS INTEGER), '='))))
          IS NULL THEN 'utf8'
END"""

WIRE_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT seq, stream_id, 'key' AS part, {_REASON.format(c='key_b64')} AS reason
  FROM put_entries WHERE key_b64 IS NOT NULL
  UNION ALL
  SELECT seq, stream_id, 'value' AS part, {_REASON.format(c='value_b64')} AS reason
  FROM put_entries WHERE value_b64 IS NOT NULL)
WHERE reason IS NOT NULL
"""

MALFORMED_UTF8_REPORT_SQL = """
WITH p AS (
  SELECT DISTINCT stream_id, "partition", "offset",
         key IS NOT NULL AND try(decode(key)) IS NULL AS bad_k,
         value IS NOT NULL AND try(decode(value)) IS NULL AS bad_v
  FROM stream_messages)
SELECT stream_id, count(*) AS messages,
       count(*) FILTER (WHERE bad_k) AS bad_keys,
       count(*) FILTER (WHERE bad_v) AS bad_values,
       CAST(min(struct_pack(p := "partition", o := "offset")) FILTER (WHERE bad_k OR bad_v)
            AS STRUCT(p INTEGER, o BIGINT)).p AS first_bad_offset_partition,
       (min(struct_pack(p := "partition", o := "offset")) FILTER (WHERE bad_k OR bad_v)).o
            AS first_bad_offset
FROM p GROUP BY stream_id
"""

PUBLISH_RECEIPTS_SQL = """
SELECT DISTINCT seq,
       error IS NULL OR error = '' AS ok,
       CASE WHEN error IS NULL OR error = ''
            THEN 'Published message to partition ' || coalesce(CAST("partition" AS VARCHAR), 'None')
                 || ' , offset ' || coalesce(CAST("offset" AS VARCHAR), 'None')
            ELSE 'Error (' || error || ') : ' || coalesce(error_message, 'None') END AS report
FROM put_receipts
"""
