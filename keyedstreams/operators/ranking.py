"""Dense numbering within groups that scales with skewed groups.

``row_number()`` over ``Window.partitionBy(group)`` puts a whole group into
one task, which breaks down when one stream or partition holds a large share
of all rows.  Here the order key, an integer, is cut into fixed-width blocks:
rows are numbered inside each (group, block), which spreads a large group over
many tasks, and each block's start is the running total of the block sizes
before it, computed over the small table of block counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def number_within(df: DataFrame, group: list[str], order: str, ties: list[str] | None = None,
                  out: str = "rank", block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: 1, 2, ... within ``group`` in (``order``, ``ties``) order.

    ``order`` must be an integer column (a sequence number, offset or
    microsecond time) and (order, ties) must be unique within a group.
    """
    ties = ties or []
    blk = "__block"
    with_blk = df.withColumn(blk, F.floor(F.col(order) / F.lit(block)))
    local = with_blk.withColumn(
        "__local", F.row_number().over(Window.partitionBy(*group, blk).orderBy(order, *ties)))
    counts = with_blk.groupBy(*group, blk).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*group, blk, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__base"))
    return (local.join(starts, on=[*group, blk], how="inner")
            .withColumn(out, (F.col("__base") + F.col("__local")).cast("bigint"))
            .drop(blk, "__local", "__base"))


# Buckets a group is split into before its top rows are taken.
TOP_BUCKETS = 64


def top_within(df: DataFrame, group: list[str], order: list, k: int, out: str = "rank",
               spread: list[str] | None = None, buckets: int = TOP_BUCKETS) -> DataFrame:
    """The first ``k`` rows of every group in ``order`` order, with their rank in ``out``.

    A window over a whole group sorts it in one task.  Here each group is
    first cut into ``buckets`` by a hash of the ``spread`` columns, the first
    ``k`` rows of each bucket are kept (in parallel), and only those at most
    ``buckets * k`` candidates per group are ranked together.  The global
    first ``k`` are always among the candidates, so the result is exact.
    ``order`` must be a total order within a group.
    """
    spread = spread or [c for c in df.columns if c not in group]
    b = "__bucket"
    local = Window.partitionBy(*group, b).orderBy(*order)
    cand = (df.withColumn(b, F.pmod(F.xxhash64(*spread), F.lit(buckets)))
            .withColumn("__r", F.row_number().over(local)).where(F.col("__r") <= k)
            .drop(b, "__r"))
    ranked = cand.withColumn(out, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col(out) <= k)
