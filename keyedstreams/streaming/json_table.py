"""Parsing arriving JSON messages into a typed table, with a quarantine for those that don't fit."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyedstreams.functions.json_objects import Number, opens_object, plain_text, read_object
from keyedstreams.operators.positions import POSITION
from keyedstreams.session import run_dir
from keyedstreams.sources.tables import follow_table
from keyedstreams.streaming.landing import land
from keyedstreams.streaming.runner import batch_log_writer

ORDERS = "order string, qty bigint, sku string, note string"
MALFORMED, MISMATCH = "malformed", "mismatch"
ABOUT = [*POSITION, "ts"]


class Mismatch(ValueError):
    """A member has another type than the schema says."""


def _text(value):
    if type(value) is not str:
        raise Mismatch
    return plain_text(value)


def _long(value):
    number = value.as_long() if isinstance(value, Number) else None
    if number is None:
        raise Mismatch
    return number


def _double(value):
    if not isinstance(value, Number):
        raise Mismatch
    return float(value)


def _boolean(value):
    if not isinstance(value, bool):
        raise Mismatch
    return value


READERS = {"string": _text, "bigint": _long, "double": _double, "boolean": _boolean}


def typed_members(value: bytes, types: dict[str, str]) -> dict:
    """The members named in ``types``, or the ``reason`` why the message doesn't fit."""
    message = read_object(value)
    if message is None:
        return {"reason": MALFORMED}
    try:
        return {name: READERS[kind](message[name]) for name, kind in types.items() if message.get(name) is not None}
    except Mismatch:
        return {"reason": MISMATCH}


def parse_messages(messages: DataFrame, schema: str) -> DataFrame:
    """Position, ts, value, the columns of ``schema`` and ``reason`` of every message that opens an object."""
    types = {f.name: f.dataType.simpleString() for f in StructType.fromDDL(schema)}
    if unknown := set(types.values()) - set(READERS):
        raise ValueError(f"types must be among {sorted(READERS)}, not {sorted(unknown)}")
    if taken := {n.lower() for n in types} & {*ABOUT, "value", "reason", "batch_id"}:
        raise ValueError(f"these columns are taken: {sorted(taken)}")
    names = [*types, "reason"]

    @F.pandas_udf(f"{schema}, reason string")
    def parse(values: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in values:
            rows = [typed_members(v, types) for v in batch]
            yield pd.DataFrame({n: pd.Series([r.get(n) for r in rows], dtype=object) for n in names})

    return (messages.where(opens_object(F.col("value")))
            .select(*ABOUT, "value", parse("value").alias("parsed")).select(*ABOUT, "value", "parsed.*"))


def json_to_table(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str,
                  schema: str = ORDERS) -> DataFrame:
    """Write each arriving JSON object once: to ``out/table`` typed, or to ``out/quarantine`` as it came.

    ``schema`` names the members to keep, of type string, bigint, double or boolean.
    A missing or null member gives null; others are dropped.  Messages whose value
    doesn't open an object are ignored.  Returns both folders' rows, with the
    ``reason`` of the quarantined ones: 'malformed' (not UTF-8, or not exactly one JSON
    object) or 'mismatch' (a member has another type).
    """
    table, quarantine = os.path.join(out, "table"), os.path.join(out, "quarantine")
    write_table, write_quarantine = batch_log_writer(table), batch_log_writer(quarantine)

    def split(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_messages(batch, schema).persist()
        write_table(parsed.where("reason IS NULL").drop("value", "reason"), batch_id)
        write_quarantine(parsed.where("reason IS NOT NULL").select(*ABOUT, "value", "reason"), batch_id)
        parsed.unpersist()

    land(stream.select(*ABOUT, "value"), None, checkpoint, then=split, only=opens_object(F.col("value")))
    about = "stream_id string, partition int, offset bigint, ts timestamp"
    typed = spark.read.schema(f"{about}, {schema}, batch_id bigint").parquet(table).drop("batch_id")
    odd = spark.read.schema(f"{about}, reason string, batch_id bigint").parquet(quarantine).drop("batch_id")
    return (typed.withColumn("reason", F.lit(None).cast("string"))
            .unionByName(odd, allowMissingColumns=True))


def run_json_to_table(spark: SparkSession, tables: str, max_files: int | None = None) -> DataFrame:
    base = run_dir(spark, "json-table")
    return json_to_table(spark, follow_table(spark, tables, "stream_messages", max_files),
                         os.path.join(base, "out"), os.path.join(base, "checkpoint"))
