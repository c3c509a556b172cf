"""Runs: stretches of values that lie close together, kept as (first, last, n).

Consecutive offsets and sessions of activity are both runs.  Runs can be merged
with runs found later, in any order, so a table of them can be kept up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_runs(rows: DataFrame, group: list[str], gap: int) -> DataFrame:
    """Join the runs of each ``group`` that start less than ``gap`` after an earlier one's last value.

    ``first`` and ``last`` are integers and ``n`` adds up.  A single value is a run
    with ``first = last``.  Runs may overlap.
    """
    order = Window.partitionBy(*group).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") - F.col("__reached") >= F.lit(gap), F.lit(True))
    return (rows.withColumn("__reached", reached).withColumn("__begins", begins.cast("int"))
            .withColumn("__run", F.sum("__begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*group, "__run")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
            .drop("__run"))
