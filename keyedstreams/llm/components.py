"""Connected components of a table of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedstreams.llm.tables import materialize


def connect(links: DataFrame) -> DataFrame:
    """id and component (the smallest reachable id) of every id in ``links`` (a, b).

    Each step links the neighbours of an id to its smallest neighbour: first those
    larger than the id, then the others.  This keeps the components and, in a number
    of steps that grows with the logarithm of the largest one, turns each into a star
    around its smallest id.  The smallest neighbour is an aggregate that is joined back,
    so an id with very many links is combined on the map side and split like any skewed
    join key.
    """
    edges = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to")).distinct(), "component-edges")
    seen = None
    while True:
        summary = tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "to"))).first())
        if summary == seen:
            return edges.select("id", F.col("to").alias("component")).union(
                edges.select(F.col("to").alias("id"), F.col("to").alias("component")).distinct())
        seen = summary
        both = edges.union(edges.select(F.col("to").alias("id"), F.col("id").alias("to")))
        least = both.groupBy("id").agg(F.least("id", F.min("to")).alias("least"))
        large = (both.join(least, "id").where("to > id").select(F.col("to").alias("id"), F.col("least").alias("to"))
                 .where("id <> to").distinct())
        least = large.groupBy("id").agg(F.min("to").alias("least"))
        small = large.join(least, "id")
        edges = materialize(small.select(F.col("to").alias("id"), F.col("least").alias("to"))
                            .union(small.select("id", F.col("least").alias("to")))
                            .where("id <> to").distinct(), "component-edges")
