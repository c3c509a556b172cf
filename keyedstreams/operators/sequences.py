"""Consecutive values within groups, spread over many tasks.

``lag()`` over ``Window.partitionBy(group)`` sorts a whole group in one task.
For gap and silence reports we only need each value's predecessor, so the
integer order key is cut into blocks: predecessors inside a block come from a
window over (group, block), and the predecessor of a block's first value is
the last value of the nearest earlier non-empty block, found over the small
table of per-block bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_pairs(values: DataFrame, group: list[str], order: str, block: int) -> DataFrame:
    """Every pair of consecutive distinct ``order`` values within ``group``.

    Returns ``group`` columns plus ``prev`` and ``next`` (integers, prev < next).
    """
    blk = "__block"
    v = values.select(*group, F.col(order).alias("__v")).distinct() \
        .withColumn(blk, F.floor(F.col("__v") / F.lit(block)))
    inner = (v.withColumn("prev", F.lag("__v").over(Window.partitionBy(*group, blk).orderBy("__v")))
             .where(F.col("prev").isNotNull())
             .select(*group, "prev", F.col("__v").alias("next")))
    bounds = v.groupBy(*group, blk).agg(F.min("__v").alias("lo"), F.max("__v").alias("hi"))
    across = (bounds.withColumn("prev", F.lag("hi").over(Window.partitionBy(*group).orderBy(blk)))
              .where(F.col("prev").isNotNull())
              .select(*group, "prev", F.col("lo").alias("next")))
    return inner.unionByName(across)
