"""Mixing sources to target weights with nested hash thresholds, without sorting.

Every document has a fixed position on a hash line.  A source's budget is a
threshold on that line: documents below it are in the mix.  To find it, words
are summed per source and hash bucket; whole buckets are taken while they fit,
and only the bucket on the boundary is looked at again, in finer buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedstreams.llm.tables import WORD, documents, keep_ids, materialize

LINE_BITS = 48      # positions on the hash line
STEP_BITS = 12      # buckets per refinement: 4096
REFINEMENTS = 2     # the finest bucket is 2^-24 of a source
FILL_PASSES = 3     # passes that fill what a large boundary document leaves open


def source_targets(sized: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Words to take of each source: one row per source_key, with source_size and target.

    Sources in code point order (null last) weigh ``weights``, repeated as often as
    needed, and share ``share`` times all words.  No target exceeds ``most`` times
    its source; what is over is shared among the others by weight, again and again.
    That ends at the level where sum(min(most * size, level * weight)) is the
    budget, which running totals over the sources, fullest first, give directly.
    The windows below see one row per source, never documents.
    """
    sources = sized.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    all_rows = Window.partitionBy(F.lit(1))
    filled = Window.orderBy(F.col("limit") / F.col("weight"), "source_key").rowsBetween(
        Window.unboundedPreceding, -1)
    level = (F.col("budget") - F.col("limits_before")) / (F.col("weights") - F.col("weights_before"))
    return (sources.withColumn("weight", weight)
            .withColumn("limit", F.col("source_size") * F.lit(float(most)))
            .withColumn("budget", F.sum("source_size").over(all_rows) * F.lit(float(share)))
            .withColumn("weights", F.sum("weight").over(all_rows))
            .withColumn("limits_before", F.coalesce(F.sum("limit").over(filled), F.lit(0.0)))
            .withColumn("weights_before", F.coalesce(F.sum("weight").over(filled), F.lit(0.0)))
            # The first source whose limit its level does not reach sets the level; later ones give less.
            .withColumn("level", level)
            .withColumn("open_level", F.max(F.when(F.col("level") * F.col("weight") < F.col("limit"),
                                                   F.col("level"))).over(all_rows))
            .select("source_key", "source_size",
                    F.least("limit", F.coalesce(F.col("open_level") * F.col("weight"), F.col("limit")))
                    .alias("target")))


def _cut(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source_key the threshold ``cut`` below which ``rows`` fill the budget ``open``.

    ``rows`` has source_key, place and size; ``budgets`` has source_key and open.  The result
    has the budget as ``room`` and what is left of it as ``open``.  It is a written table, so
    joins with all documents know how small it is and leave a hot source where it lies.
    """
    cuts = budgets.select("source_key", "open", F.col("open").alias("room"), F.lit(0).cast("long").alias("cut"))
    for step in range(1, REFINEMENTS + 1):
        width = 1 << (LINE_BITS - STEP_BITS * step)
        bucket = F.floor((F.col("place") - F.col("cut")) / width)
        histogram = (rows.join(cuts, "source_key")
                     .where((F.col("place") >= F.col("cut")) & (bucket < (1 << STEP_BITS)))
                     .groupBy("source_key", bucket.alias("bucket")).agg(F.sum("size").alias("words")))
        upto = Window.partitionBy("source_key").orderBy("bucket")
        # The first bucket that no longer fits is the boundary; without one all buckets fit.
        full = (histogram.withColumn("total", F.sum("words").over(upto))
                .join(cuts.select("source_key", "open"), "source_key")
                .groupBy("source_key").agg(
                    F.min(F.when(F.col("total") > F.col("open"), F.col("bucket"))).alias("boundary"),
                    F.max(F.when(F.col("total") <= F.col("open"), F.col("total"))).alias("taken")))
        cuts = materialize(
            cuts.join(full, "source_key", "left").select(
                "source_key", (F.col("open") - F.coalesce("taken", F.lit(0))).alias("open"), "room",
                (F.col("cut") + F.coalesce("boundary", F.lit(1 << STEP_BITS)) * width)
                .cast("long").alias("cut")), "mix-cuts")
    return cuts


def mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
        most: float = 2.0, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, size (words), source_size, target (of its source), copies and
    taken (size times copies).  A source's documents are taken in whole rounds while
    the target allows, then by threshold; no document is taken more than ``most``
    times, rounded up.  A source's total misses its target by less than a document.
    The hash of doc_id and ``seed`` alone decides, so reruns agree.  A null source is
    a source of its own; null or blank texts have size 0 and cost nothing.  Rows that
    repeat a doc_id are taken together.  An empty table gives no rows.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit(seed)), 64 - LINE_BITS)
    sized = materialize(docs.select(
        "doc_id", "source",
        F.when(F.col("source").isNull(), "null").otherwise(F.concat(F.lit("="), "source")).alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        place.alias("place")), "mix-sizes")
    targets = materialize(source_targets(sized, weights, share, most)
                          .withColumn("rounds", F.coalesce(F.floor(F.try_divide("target", "source_size")),
                                                           F.lit(0))), "mix-targets")
    budgets = targets.select("source_key", (F.col("target") - F.col("rounds") * F.col("source_size")).alias("open"))
    rows = sized.select("source_key", "place", "size")
    chosen = F.lit(False)
    rest, cuts = rows, []
    for turn in range(FILL_PASSES):
        # Later passes fill the gap with documents that fit in it.
        budgets = _cut(rest, budgets)
        cuts.append(budgets.select("source_key", F.col("room").alias(f"room{turn}"), F.col("cut").alias(f"cut{turn}")))
        rest = (rest.join(budgets, "source_key")
                .where((F.col("place") >= F.col("cut")) & (F.col("size") <= F.col("open")))
                .select("source_key", "place", "size"))
    mixed = sized.join(targets, "source_key")
    fits = F.lit(True)
    for turn, limits in enumerate(cuts):
        mixed = mixed.join(limits, "source_key")
        if turn:
            fits = fits & (F.col("size") <= F.col(f"room{turn}"))
        chosen = chosen | (fits & (F.col("place") < F.col(f"cut{turn}")))
    copies = (F.col("rounds") + chosen.cast("long")).cast("long")
    return mixed.select("doc_id", "size", "source_size", "target", copies.alias("copies"),
                        (F.col("size") * copies).alias("taken"))


def keep_mixed(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 0.9) -> DataFrame:
    """The rows of ``docs`` that a mix without repeats takes."""
    return keep_ids(docs, mix(docs, weights, share, most=1.0).where("copies > 0"))


def run_source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Mix all documents to 150% of their words, sources weighing 3, 1, 2, repeating."""
    return mix(documents(spark, tables)).drop("copies")
