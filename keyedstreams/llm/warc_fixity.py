"""Auditing replicas of WARC archives with Merkle trees over their records.

Each archive file has a tree: its leaves are the hashes of its records in file order, and
each node above hashes an ordered range of up to 16 nodes, with the offsets it spans.  Two
replicas with equal roots are equal.  Where roots differ, only the children of differing
nodes are compared, level by level, down to the damaged records.

Archives are stored uncompressed and hashed as stored, so a damaged byte spoils only its own
record and can't keep the rest of a file from being read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedstreams.llm.tables import materialize

FANOUT_BITS = 4
START = "WARC/1.0\r\n"
END = "\r\n\r\n"


def write_archive(pages: DataFrame, folder: str, files: int | None = None, key: str = "page_id") -> None:
    """Write ``pages`` (``key``, url, html) as WARC resource records.

    Without ``files``, each partition of ``pages`` becomes a file in the order it is read, and
    nothing is shuffled.  With it, a page's file and its place there depend only on ``key``, so
    two writes of the same pages give equal archives however they are partitioned.  A null url
    or html is written as empty.
    """
    body = F.coalesce("html", F.lit(""))
    header = F.concat(
        F.lit(f"{START}WARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col(key).cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"))
    if files:
        pages = pages.repartition(files, key).sortWithinPartitions(key, "url", "html")
    (pages.select(F.concat(header, F.lit(END), body).alias("value"))
     .write.option("lineSep", END).option("compression", "none").text(folder))


def record_hashes(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One row for each record: file, place (from 0), offset and length in bytes, record_id, hash.

    ``name`` is a pattern whose first group is the part of a file's path that its replicas
    share.  Records are split where the next one starts, so damaged lengths don't hide the
    records behind them; a body that itself contains a record's start counts as two.
    """
    lines = spark.read.option("lineSep", END + START).text(folder)
    # As bytes: damaged text need not be valid UTF-8, and must not be repaired before it is hashed.
    stored = F.col("value").cast("binary")
    first = F.when(F.substring(stored, 1, len(START)) == F.lit(START.encode()), len(START)).otherwise(0)
    last = F.when(F.substring(stored, -len(END), len(END)) == F.lit(END.encode()), len(END)).otherwise(0)
    rows = lines.select(
        F.regexp_extract(F.col("_metadata.file_path"), name, 1).alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"),
        F.octet_length("value").cast("long").alias("length"),
        F.regexp_extract("value", r"WARC-Record-ID: <([^>\r\n]*)>", 1).alias("record_id"),
        F.sha2(F.substring(stored, first + 1, F.octet_length("value") - first - last), 256).alias("hash"))
    in_file = Window.partitionBy("file").orderBy("block", "row")
    before = F.coalesce(F.sum(F.col("length") + len(END + START)).over(in_file.rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    return rows.select("file", (F.row_number().over(in_file) - 1).cast("long").alias("place"),
                       before.alias("offset"), "length", "record_id", "hash")


def _parents(nodes: DataFrame) -> DataFrame:
    """The level above ``nodes``: each node hashes its up to 16 children in order."""
    children = F.sort_array(F.collect_list(F.struct("place", "hash")))
    return nodes.groupBy("file", F.shiftright("place", FANOUT_BITS).alias("place")).agg(
        F.sha2(F.array_join(F.transform(children, lambda c: c["hash"]), ""), 256).alias("hash"),
        F.min("offset").alias("offset"), F.sum("length").alias("length"))


def merkle_levels(records: DataFrame) -> list[DataFrame]:
    """The tree of each file: records first, roots last."""
    longest = records.agg(F.max("place")).first()[0] or 0
    levels = [records.select("file", "place", "offset", "length", "hash")]
    while longest:
        levels.append(materialize(_parents(levels[-1]), "merkle-level"))
        longest >>= FANOUT_BITS
    return levels


def inventory(spark: SparkSession, folder: str, name: str = r"([^/]+)$") -> DataFrame:
    """The :func:`record_hashes` of an archive as a stored table, which can stand for it in later audits."""
    return materialize(record_hashes(spark, folder, name), "archive-records")


def audit(spark: SparkSession, original: str, replica: str, name: str = r"([^/]+)$") -> DataFrame:
    """Locate what differs between the archives in two folders, as :func:`compare` reports it."""
    return compare(inventory(spark, original, name), inventory(spark, replica, name))


def compare(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Locate what differs between two archives, each given by its :func:`inventory`.

    Returns file, record_id, offset and length (in the original, or in the replica for a
    record that only it has), original_hash, replica_hash and status: damaged (a record of
    this id has other bytes), missing, extra, or moved (its place among the records that both
    files hold has changed; it isn't moved if only others before it are missing).  Equal
    records are told apart by their order, so a lost copy is missing.  Equal archives give no
    rows, and so do empty ones.
    """
    our_levels, their_levels = merkle_levels(ours), merkle_levels(theirs)
    # A lower tree than the other has its root repeated above it.
    while len(our_levels) != len(their_levels):
        short = min(our_levels, their_levels, key=len)
        short.append(_parents(short[-1]))
    suspects = None
    for one, other in zip(reversed(our_levels), reversed(their_levels)):
        if suspects is not None:
            parent = [F.col("file"), F.shiftright("place", FANOUT_BITS).alias("parent")]
            below = suspects.withColumnRenamed("place", "parent")
            one, other = (x.select("*", parent[1]).join(below, ["file", "parent"], "left_semi") for x in (one, other))
        suspects = materialize(
            one.select("file", "place", F.col("hash").alias("ours")).join(
                other.select("file", "place", F.col("hash").alias("theirs")), ["file", "place"], "full")
            .where(~F.col("ours").eqNullSafe(F.col("theirs"))).select("file", "place"), "differing-nodes")

    def differing(records: DataFrame, side: str) -> DataFrame:
        """Records at differing places, those of equal bytes numbered in order."""
        copy = F.row_number().over(Window.partitionBy("file", "hash").orderBy("place")).alias("copy")
        return records.join(suspects, ["file", "place"], "left_semi").select(
            "file", "hash", copy, *[F.col(c).alias(f"{side}_{c}") for c in ("record_id", "place", "offset", "length")])

    paired = materialize(differing(ours, "original").join(differing(theirs, "replica"), ["file", "hash", "copy"], "full"),
                         "differing-records")

    def either(column: str) -> Column:
        return F.coalesce(f"original_{column}", f"replica_{column}").alias(column)

    held = paired.where("original_place IS NOT NULL AND replica_place IS NOT NULL")
    order = [F.row_number().over(Window.partitionBy("file").orderBy(f"{side}_place")) for side in ("original", "replica")]
    moved = held.withColumn("changed", order[0] != order[1]).where("changed").select(
        "file", either("record_id"), either("offset"), either("length"), F.col("hash").alias("original_hash"),
        F.col("hash").alias("replica_hash"), F.lit("moved").alias("status"))

    def alone(side: str, other: str) -> DataFrame:
        return paired.where(f"{other}_place IS NULL").select(
            "file", F.col(f"{side}_record_id").alias("record_id"), F.col("hash").alias(f"{side}_hash"),
            f"{side}_offset", f"{side}_length")

    status = (F.when(F.col("replica_hash").isNull(), "missing").when(F.col("original_hash").isNull(), "extra")
              .otherwise("damaged"))
    return (alone("original", "replica").join(alone("replica", "original"), ["file", "record_id"], "full")
            .select("file", "record_id", either("offset"), either("length"), "original_hash", "replica_hash",
                    status.alias("status"))).unionByName(moved)
