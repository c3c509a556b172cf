"""Which fields the JSON messages of each stream hold, to define tables and notice format changes."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from keyedstreams.functions.json_objects import Number, opens_object, plain_text, read_object
from keyedstreams.operators.positions import distinct_positions
from keyedstreams.session import load

FIELDS = ArrayType(StructType([StructField("field", StringType()), StructField("type", StringType())]))
TYPE_NAMES = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}


def type_name(value) -> str:
    """The JSON type of a parsed value; numbers without fraction and exponent are integers."""
    if isinstance(value, Number):
        return "integer" if value.is_integer else "number"
    return TYPE_NAMES[type(value)]


def fields(message: dict) -> set[tuple[str, str]]:
    """JSON Pointer and type of every member, also inside nested objects, and of the message itself ('')."""
    found, open_objects = {("", "object")}, [("", message)]
    while open_objects:
        place, members = open_objects.pop()
        for name, value in members.items():
            pointer = f"{place}/{name.replace('~', '~0').replace('/', '~1')}"
            found.add((plain_text(pointer), type_name(value)))
            if isinstance(value, dict):
                open_objects.append((pointer, value))
    return found


@F.pandas_udf(FIELDS)
def _fields_of(values: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in values:
        parsed = (read_object(v) for v in batch)
        yield pd.Series([None if p is None else [{"field": f, "type": t} for f, t in fields(p)] for p in parsed],
                        dtype=object)


def json_field_report(messages: DataFrame) -> DataFrame:
    """Messages with each field in each type, and when it first and last appeared.

    Values that are not valid UTF-8 or not exactly one JSON object are left out.
    ``json_messages`` counts all messages of the stream that are not.
    """
    objects = distinct_positions(messages.where(opens_object(F.col("value"))), "ts", "value")
    found = (objects.select("stream_id", "ts", F.explode(_fields_of("value")).alias("f"))
             .groupBy("stream_id", "f.field", "f.type")
             .agg(F.count(F.lit(1)).alias("messages"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    whole = F.max(F.when(F.col("field") == "", F.col("messages"))).over(Window.partitionBy("stream_id"))
    return found.withColumn("json_messages", whole).where(F.col("field") != "")


def run_json_field_report(spark: SparkSession, tables: str) -> DataFrame:
    return json_field_report(load(spark, tables, "stream_messages"))
