"""Loading documents, materializing intermediate tables and keeping rows by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedstreams.session import load, run_dir

# White space as every operator of this package defines it, and what lies between.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return load(spark, tables, "documents")


def materialize(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as a Parquet table in the shared folder and read it back.

    This cuts the lineage, so a lost executor never makes earlier steps run
    again, and later steps read only the columns they need.
    """
    path = f"{run_dir(frame.sparkSession, name)}/rows"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def keep_ids(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id (null included) is in ``kept``."""
    ids = kept.select(F.col("doc_id").alias("_kept_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_kept_id"]), "left_semi")
