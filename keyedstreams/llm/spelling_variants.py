"""Spelling variants: words one edit apart from a much more frequent word.

Comparing all words with each other grows with their square.  Instead, each word
is looked up by two of its letter pairs.  Order all pairs from rare to frequent and
call a word's five rarest the prefix.  Some two of them don't overlap, and one edit
cannot destroy both, so of two near words, the one whose prefix ends first has an
undamaged pair that also lies in the other's prefix.  A small dynamic program picks
the two non-overlapping pairs that promise the shortest lists; they alone search the
others' prefixes.  One edit moves a pair by one place at most, and only if it lies
before the pair and changes the length; whatever lies on the pair's other side is
unchanged.  So a lookup asks for a length and for the whole undamaged side, which
leaves few words to compare however often a pair occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedstreams.llm.tables import materialize

LEAST_LETTERS = 7
LEAST_COUNT = 2
TIMES = 10          # how much more frequent the form must be
PREFIX = 5          # rarest pairs of a word; three guarantee two without overlap, more leave a choice
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GRAM_SCHEMA = "word string, n long, size int, last int, gram int, place int, pivot boolean"
# How much longer a near word can be when the edit lies on either side of a pair.
LONGER = (-1, 0, 1)


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """word and n: how often each run of Latin letters occurs in all whole texts, A-Z lower-cased."""
    runs = F.regexp_extract_all("text", F.lit(r"[A-Za-zÀ-ÿ]{%d,}" % least_letters), F.lit(0))
    return (docs.select(F.explode(runs).alias("word")).groupBy(F.translate("word", UPPER, LOWER).alias("word"))
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count))


def pick_pivots(grams: list[tuple[int, float]]) -> tuple[int, int]:
    """Places of the two pairs without overlap that cost least; ``grams`` are (place, cost) by place."""
    best = None
    cheapest = []                       # (cost, place) of the cheapest pair up to each place
    done = 0
    for place, cost in grams:
        while done < len(cheapest) and cheapest[done][1] <= place - 2:
            done += 1
        if done:
            left = min(cheapest[:done])
            best = min(best or (float("inf"),), (left[0] + cost, left[1], place))
        cheapest.append((cost, place))
    return best[1:]


def lookup_cost(count: int, place: int, size: int) -> float:
    """About how many words share a pair of ``count`` words and all letters on one side of it.

    Each further letter is taken to leave a sixth of the words.
    """
    return count * (6.0 ** -place + 6.0 ** (place + 2 - size))


def _index(order: dict[str, int], counts: list[int]):
    """A ``mapInPandas`` function giving each word's prefix pairs and which of them are its pivots."""
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"], batch["n"]):
                grams = [(i, order[word[i:i + 2]]) for i in range(len(word) - 1)]
                last = sorted(g for _, g in grams)[:PREFIX][-1]
                prefix = [(i, g) for i, g in grams if g <= last]
                pivots = pick_pivots([(i, lookup_cost(counts[g], i, len(word))) for i, g in prefix])
                rows += [(word, n, len(word), last, g, i, i in pivots) for i, g in prefix]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in GRAM_SCHEMA.split(", ")])
    return index


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of ``words`` (word, n; each word once, of 4 letters or more) that one edit separates.

    Returns word, n, near and near_n, each pair in both directions.
    """
    pairs = words.select(F.explode(F.expr(
        "transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")).alias("gram"))
    # Pairs of 90 letters: 8,100 at most.
    counts = sorted((r["count"], r["gram"]) for r in pairs.groupBy("gram").count().collect())
    order = {gram: i for i, (_, gram) in enumerate(counts)}
    grams = materialize(words.mapInPandas(_index(order, [n for n, _ in counts]), GRAM_SCHEMA), "word-grams")
    # A pair with all that precedes it is unchanged, or with all that follows it.
    sides = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), text.alias("text")) for name, text in (
        ("before", F.expr("left(word, place + 2)")), ("after", F.expr("substring(word, place + 1)")))])).alias("side")
    key = F.xxhash64("side.name", "side.text", "size").alias("key")
    held = grams.select("word", "n", "last", "size", sides)
    seek = (grams.where("pivot").select("word", "n", "last", "size", sides)
            .withColumn("size", F.explode(F.array(*[F.col("size") + F.lit(d) for d in LONGER]))))
    found = (seek.select("word", "n", "last", key)
             .join(held.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("last").alias("near_last"),
                               key), "key")
             .where("struct(last, word) < struct(near_last, near)")
             .where(F.levenshtein("word", "near", 1) == 1)
             .select("word", "n", "near", "near_n").distinct())
    return found.unionByName(found.select(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                          F.col("word").alias("near"), F.col("n").alias("near_n")))


def _roots(links: DataFrame) -> DataFrame:
    """word and root of every word in ``links`` (word, form): where following forms ends.

    Each step doubles the distance, and a form is ``TIMES`` as frequent as its word, so
    a few steps reach the end however large the corpus is.
    """
    roots = materialize(links.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = materialize(roots.join(onward, "root", "left").select(
            "word", F.coalesce("onward", "root").alias("root")), "word-roots")


def group_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """For each of ``words`` (word, n) the more frequent word it is a variant of.

    Returns word, n, n_near (words one inserted, deleted or replaced code point away),
    form (the most frequent of them, then the first in code-point order, if at least
    ``times`` as frequent; else null), form_n, and root (where following forms ends; the
    word itself without a form).  No words give no rows.
    """
    words = materialize(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.order") >= times * F.col("n")
    forms = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.order")).alias("form_n")), "word-forms")
    roots = _roots(forms.where("form IS NOT NULL"))
    return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
