"""Shards in the order of a Hilbert curve over document metadata, for pruning by several columns.

Sorting by one column lets a reader skip files by that column alone.  Here each
metadata column is cut into ranges of about equal share, a Hilbert curve runs
through the grid of ranges, and documents are laid out in its order.  Neighbours
on the curve are neighbours in every column, so each run of documents, and each
file, covers a small span of all of them.

A cell of the grid may hold a third of all documents.  Documents are therefore
numbered in blocks of bounded size, whose starts are running totals over small
tables of counts; no cell and no shard is ever sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedstreams.llm.tables import documents, materialize

SHARDS = 40
DIMENSIONS = ("lang", "source", "size")
BITS = 5                    # 32 ranges of each column
BLOCK_ROWS = 1 << 16        # documents numbered together
FILE_ROWS = 1 << 20         # documents of one written file, at most
ROW_BYTES = 16              # what a document takes beside its text


def curve_index(axes: Sequence[Column], bits: int) -> Column:
    """Place on the Hilbert curve of the cell with these integer coordinates of ``bits`` bits each.

    From the highest bit down, each axis either flips or swaps the lower bits of the
    first one, which undoes the curve's rotations; a Gray code then gives the order
    of the cells at each level.
    """
    last = len(axes) - 1
    levels = F.array(*[F.lit(1 << b) for b in range(bits - 1, 0, -1)])
    steps = F.array(*[F.struct(F.lit(1 << b).alias("bit"), F.lit(axis).alias("axis"))
                      for b in range(bits - 1, 0, -1) for axis in range(len(axes))])

    def turn(x: Column, step: Column) -> Column:
        first, own, lower = F.get(x, F.lit(0)), F.get(x, step["axis"]), step["bit"] - 1
        is_set = own.bitwiseAND(step["bit"]) != 0
        swap = F.when(is_set, F.lit(0)).otherwise(first.bitwiseXOR(own).bitwiseAND(lower))
        return F.transform(x, lambda v, i: F.when(
            i == 0, v.bitwiseXOR(F.when(is_set, lower).otherwise(swap))).when(
            i == step["axis"], v.bitwiseXOR(swap)).otherwise(v))

    turned = F.aggregate(steps, F.array(*[a.cast("int") for a in axes]), turn)
    gray = F.transform(turned, lambda _, i: F.aggregate(
        F.slice(turned, F.lit(1), i + 1), F.lit(0), lambda total, v: total.bitwiseXOR(v)))
    flip = F.aggregate(levels, F.lit(0), lambda total, bit: total.bitwiseXOR(
        F.when(F.get(gray, F.lit(last)).bitwiseAND(bit) != 0, bit - 1).otherwise(F.lit(0))))
    digits = F.array(*[F.struct(F.lit(b).alias("bit"), F.lit(axis).alias("axis"))
                       for b in range(bits - 1, -1, -1) for axis in range(len(axes))])
    return F.aggregate(digits, F.lit(0).cast("long"), lambda index, d: index * 2 + F.call_function(
        "shiftright", F.get(gray, d["axis"]).bitwiseXOR(flip), d["bit"]).bitwiseAND(F.lit(1)))


def _range_of(rows: DataFrame, column: str, bits: int) -> Column:
    """The number, below 2^bits, of the range that a value lies in; null lies in the first.

    Ranges hold about equal shares of the rows, but equal values always share one.  Running
    totals are taken over each part of the sorted distinct values, then over the parts; only
    the least value of each range goes to the driver.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = materialize(rows.groupBy(F.col(column).alias("value")).count().repartitionByRange(parts, "value")
                         .withColumn("part", F.spark_partition_id()), "shard-values")
    totals = values.groupBy("part").agg(F.sum("count").alias("n"))
    before = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"),
                           F.sum("n").over(Window.partitionBy()).alias("total"))
    upto = F.sum("count").over(Window.partitionBy("part").orderBy("value"))
    ranked = values.withColumn("upto", upto).join(before, "part").withColumn("range", F.expr(
        f"(before + upto - count) * {1 << bits} div total"))
    starts = ranked.where("value IS NOT NULL AND range > 0").groupBy("range").agg(F.min("value").alias("value"))
    edges = [F.coalesce((F.col(column) >= F.lit(r["value"])).cast("int"), F.lit(0)) for r in starts.collect()]
    return sum(edges, F.lit(0))


def shard_documents(docs: DataFrame, shards: int = SHARDS, dimensions: Sequence[str] = DIMENSIONS,
                    bits: int = BITS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Place every row of ``docs`` in a shard: runs of equal length along the curve.

    Returns doc_id, size (UTF-8 bytes of the text and 16 more), text_crc32, the
    ``dimensions``, curve (place of the row's cell), shard (from 0) and slot (place in
    the shard, from 0 without gaps).  Row counts of shards differ by one at most.
    ``dimensions`` are columns of ``docs`` that can be sorted, or ``size``.  A null text
    counts as empty, a null dimension comes before all values.  Within a cell rows are
    ordered by a hash, so the same rows get the same places again.  Rows that repeat a
    doc_id have places of their own.  An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    own = [c for c in dimensions if c != "size"]
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), *own), "shard-metadata")
    rows = rows.withColumn("_cell", sum((_range_of(rows, c, bits) * (1 << bits * i)
                                         for i, c in enumerate(dimensions)), F.lit(0)))
    rows = rows.withColumn("_order", F.xxhash64("doc_id", "text_crc32", "size"))

    # A grid of three columns has 32,768 cells: a bounded table, ordered in one task and broadcast.
    axes = [F.call_function("shiftright", F.col("_cell"), F.lit(bits * i)).bitwiseAND(F.lit((1 << bits) - 1))
            for i in range(len(dimensions))]
    cells = rows.groupBy("_cell").agg(F.count(F.lit(1)).alias("_n")).withColumn("curve", curve_index(axes, bits))
    along = Window.orderBy("curve")
    cells = cells.select("_cell", "curve", F.ceil(F.col("_n") / block_rows).alias("_blocks"),
                         (F.sum("_n").over(along) - F.col("_n")).alias("_cell_start"))
    rows = rows.join(F.broadcast(cells), "_cell").withColumn("_block", F.pmod("_order", "_blocks"))
    blocks = rows.groupBy("_cell", "_block").agg(F.count(F.lit(1)).alias("_n"))
    within = Window.partitionBy("_cell").orderBy("_block")
    blocks = blocks.select("_cell", "_block", (F.sum("_n").over(within) - F.col("_n")).alias("_block_start"))
    in_block = Window.partitionBy("_cell", "_block").orderBy("_order", "doc_id", "text_crc32", "size")
    placed = (rows.withColumn("_i", F.row_number().over(in_block) - 1).join(blocks, ["_cell", "_block"])
              .withColumn("_place", F.col("_cell_start") + F.col("_block_start") + F.col("_i")))
    total = rows.count()
    return placed.withColumn("shard", F.expr(f"int(_place * {int(shards)} div {max(total, 1)})")).select(
        "doc_id", "size", "text_crc32", *own, "curve", "shard",
        (F.col("_place") - F.expr(f"(shard * {total}L + {int(shards) - 1}) div {int(shards)}")).alias("slot"))


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS, dimensions: Sequence[str] = DIMENSIONS,
                 file_rows: int = FILE_ROWS) -> None:
    """Write ``docs`` with all its columns to ``folder``, partitioned by shard and in curve order.

    A file holds up to ``file_rows`` neighbours, so its Parquet statistics are narrow in
    every dimension and filters on any of them skip most files.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    # Repeated rows have several places and share the first, so none is multiplied.
    places = (shard_documents(docs, shards, dimensions).groupBy("doc_id", "text_crc32")
              .agg(F.min(F.struct("shard", "slot")).alias("_place"))
              .select(F.col("doc_id").alias("_id"), F.col("text_crc32").alias("_crc"), "_place"))
    joined = docs.join(places, docs["doc_id"].eqNullSafe(places["_id"]) & (F.crc32(text) == places["_crc"]))
    rows = joined.select(*[docs[c] for c in docs.columns], F.col("_place.shard").alias("shard"),
                         F.col("_place.slot").alias("_slot"))
    (rows.repartition("shard", F.floor(F.col("_slot") / file_rows)).sortWithinPartitions("shard", "_slot")
     .drop("_slot").write.partitionBy("shard").parquet(folder))


def run_document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Shard all documents so that shards have equal numbers of rows ('rows'); a new shard would move many."""
    return shard_documents(documents(spark, tables)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve")
