"""Following a Parquet table of landed messages as a stream.

A landed table is a folder of Parquet files that grows by new files; the file
stream source picks up files it has not yet processed and records them in the
query's checkpoint, so each consumer (one checkpoint) sees every file once.
A table stored as a single Parquet file is followed through its folder with a
file-name filter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables: str, name: str) -> str:
    return os.path.join(tables, f"{name}.parquet")


def follow_table(spark: SparkSession, tables: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over table ``name`` of a folder of Parquet tables.

    ``max_files_per_trigger`` caps how many new files one micro-batch takes,
    which bounds batch size when a backlog is caught up.
    """
    path = table_path(tables, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
