"""Exact deduplication of documents by content hash, verified on the bytes.

Texts are equal when they are identical after deleting white space.  Documents
are grouped by the 128-bit MD5 of that normalised text.  A hash alone could
join different texts, so each group also keeps its smallest and its largest
text: only if the two are the same bytes are all texts of the group the same.
Minimum and maximum are combined on the map side, so a text that a third of
all documents share costs one row per task.  The verdicts then go back to the
documents of groups of two or more, by hash and a part of the group, so that the
documents of a large group are spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedstreams.llm.tables import SPACES, documents, keep_ids, materialize

PARTS = 256                     # into which the documents of a group are divided by their ids


def group_copies(docs: DataFrame, digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per row of ``docs``: the group of equal texts it belongs to.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (lowercase hex of
    the normalised text).  Of equal texts the row with the most code points in
    its original text stays, then the one with the smallest doc_id.  A null text
    counts as empty, and all empty texts are equal.  Rows that repeat a doc_id
    are counted one by one and share its verdict.  An empty table gives no rows.
    ``digest`` maps a text to its grouping hash; if different texts turn out to share
    one, all are grouped by SHA-256 instead, so any digest gives the same result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # UTF8_BINARY text compares by bytes, in min and max as in equality.
    rows = docs.select("doc_id", F.length(text).cast("long").alias("n_chars"),
                       F.translate(text, SPACES, "").alias("bare"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part"))
    rows = rows.withColumn("digest", digest(F.col("bare")))
    groups = materialize(rows.groupBy("digest").agg(
        (F.min("bare") == F.max("bare")).alias("same_bytes"), F.count(F.lit(1)).alias("group_size"),
        F.min(F.struct((-F.col("n_chars")).alias("order"), "doc_id"))["doc_id"].alias("keep_id"),
        F.collect_set("part").alias("parts")).where("group_size > 1"), "equal-texts")
    if not groups.where("NOT same_bytes").isEmpty():
        return group_copies(docs, lambda bare: F.sha2(bare, 256))

    # A group has a row for each part that holds documents of it: never more than it has documents.
    verdicts = groups.select("digest", F.explode("parts").alias("part"), "group_size", "keep_id")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (rows.select("doc_id", "digest", "part", F.sha2("bare", 256).alias("text_sha256"))
            .join(verdicts, ["digest", "part"], "left")
            .select("doc_id", keep_id.alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that :func:`group_copies` does not keep.

    Of rows that repeat a doc_id with the same text one stays.  Only such rows, found by their
    ids, are shuffled whole.
    """
    again = materialize(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    kept = group_copies(docs).where("kept").select("doc_id").distinct()
    if again.isEmpty():
        return keep_ids(docs, kept)
    once = kept.join(again, kept["doc_id"].eqNullSafe(again["doc_id"]), "left_anti")
    return keep_ids(docs, once).unionByName(
        keep_ids(keep_ids(docs, again), kept).dropDuplicates(["doc_id", "text"]))


def run_exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Group all documents by their text, white space aside, and choose the row that stays."""
    return group_copies(documents(spark, tables))
