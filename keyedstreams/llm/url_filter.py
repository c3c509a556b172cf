"""Filtering pages by listed URLs: a blocked Bloom filter before an exact hash join.

A listed entry is a canonical URL prefix: a host, which also stands for its
subdomains, and the beginning of a path.  Most pages match no entry.  A blocked
Bloom filter, which reads one 64-byte block for each lookup, drops nearly all of
their keys where the pages are read; the few that pass are joined with the list
itself, which removes the false positives.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedstreams.session import load

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Host and path beginning, with the verdict for what they cover.
ENTRIES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
           ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

WORDS_PER_BLOCK = 8             # of 64 bits: one cache line
BITS_PER_KEY = 16
MAX_FILTER_BYTES = 32 << 20     # larger lists get more false positives, not a larger filter
# One odd multiplier for each word of a block: multiples of 2^64 over the golden ratio.
MULTIPLIERS = np.arange(1, 2 * WORDS_PER_BLOCK, 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def canonical(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of ``url``; both empty for null or without ``://``."""
    pattern = "://([^/?#]*)([^?#]*)"
    part = lambda n: F.coalesce(F.regexp_extract(url, pattern, n), F.lit(""))
    return F.translate(part(1), CAPITALS, CAPITALS.lower()), part(2)


def block_and_bits(hashes: np.ndarray, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """For each hash its block, and one bit for each word of the block."""
    h = hashes.astype(np.int64).view(np.uint64)
    bits = np.uint64(1) << ((h[:, None] * MULTIPLIERS) >> np.uint64(58))
    return (h & np.uint64(n_blocks - 1)).astype(np.int64), bits


def build_filter(keys: DataFrame) -> np.ndarray:
    """A blocked Bloom filter of the column ``key_hash``: n_blocks x 8 words of 64 bits.

    Each task folds its keys into a filter and sends on only the blocks it touched, so
    the driver receives no more than the filter's own bounded size from each of them.
    """
    wanted = max(1, keys.count() * BITS_PER_KEY // (64 * WORDS_PER_BLOCK))
    n_blocks = min(1 << (wanted - 1).bit_length(), MAX_FILTER_BYTES // (8 * WORDS_PER_BLOCK))

    def fold(batches):
        mine: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, bits in zip(*block_and_bits(batch["key_hash"].to_numpy(), n_blocks)):
                mine[block] = mine.get(block, np.uint64(0)) | bits
        if mine:
            yield pd.DataFrame({"block": list(mine), "bits": [x.view(np.int64).tolist() for x in mine.values()]})

    words = F.array(*[F.bit_or(F.col("bits")[i]) for i in range(WORDS_PER_BLOCK)])
    found = (keys.select("key_hash").mapInPandas(fold, "block long, bits array<long>")
             .groupBy("block").agg(words.alias("bits")).collect())
    table = np.zeros((n_blocks, WORDS_PER_BLOCK), dtype=np.uint64)
    for row in found:
        table[row["block"]] = np.array(row["bits"], dtype=np.int64).view(np.uint64)
    return table


def filter_pages(pages: DataFrame, entries: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Judge each row of ``pages`` (page_id, url) by ``entries`` (host, path, verdict).

    An entry covers its host and all subdomains where the page's path begins with the
    entry's; the longest entry wins, and of equally long ones the last in code point
    order.  Returns page_id, host, path, rule (host and path of the entry, or null) and
    verdict (``otherwise`` without a rule).  A null url, or one without ``://``, has an
    empty host and path and no rule.  Repeated rows are judged alike, one result row
    for each.  Empty tables of pages or entries are fine.
    """
    spark = pages.sparkSession
    key = F.xxhash64("entry_host", "entry_path")
    listed = entries.select(F.col("host").alias("entry_host"), F.col("path").alias("entry_path"),
                            F.col("verdict").alias("listed_verdict")).dropna().dropDuplicates()
    shape = listed.agg(F.max(F.size(F.split("entry_host", r"\."))).alias("labels"),
                       F.max(F.length("entry_path")).alias("longest"),
                       F.collect_set(F.length("entry_path")).alias("lengths")).first()
    bloom = spark.sparkContext.broadcast(build_filter(listed.select(key.alias("key_hash"))))

    @F.pandas_udf("boolean")
    def may_be_listed(hashes: pd.Series) -> pd.Series:
        blocks, bits = block_and_bits(hashes.to_numpy(), len(bloom.value))
        return pd.Series(((bloom.value[blocks] & bits) == bits).all(axis=1))

    host, path = canonical(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    # The keys under which an entry could cover a page: endings of its host, of no more
    # labels than any entry has, with beginnings of its path as long as some entry's.
    labels = F.split("host", r"\.")
    ending = F.explode(F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(shape["labels"] or 1))),
                                   lambda n: F.array_join(F.slice(F.reverse(labels), F.lit(1), n), "\n")))
    ending_of = F.array_join(F.reverse(F.split("ending", "\n")), ".")
    hits = (judged.select("host", "path").distinct().select("*", ending.alias("ending"))
            .select("host", "path", ending_of.alias("entry_host"),
                    F.explode(F.array(*[F.lit(n) for n in sorted(shape["lengths"])]).cast("array<int>")).alias("n"))
            .where(F.length("path") >= F.col("n"))
            .select("host", "path", "entry_host", F.expr("left(path, n)").alias("entry_path"))
            .where(may_be_listed(key))
            .join(listed, ["entry_host", "entry_path"]))
    rule = F.concat("entry_host", "entry_path")
    best = hits.groupBy("host", "path").agg(
        F.max(F.struct(F.length(rule).alias("length"), rule.alias("rule"), "listed_verdict")).alias("best"))
    return judged.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.listed_verdict", F.lit(otherwise)).alias("verdict"))


def run_page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every crawled page by the listed hosts and paths."""
    entries = spark.createDataFrame(ENTRIES, "host string, path string, verdict string")
    return filter_pages(load(spark, tables, "pages"), entries)
