"""Exact similarity join of documents by the Jaccard similarity of their word shingles.

Every set lists its shingles rarest first.  Similar sets share one near the front, so
an index over the fronts finds all candidates; shingles common to many documents stand
last and are hardly ever indexed.  Two relations between sets save most comparisons:

* Position.  A list of the index is ordered by where its shingle stands in each set.
  The further back it stands in two sets, the less they can still share, so whole
  blocks of a list are skipped without looking at their members.
* Similarity.  The first set of a list, which has the fewest rare shingles, is compared
  with the others.  Sets linked to it have its answer for reachability: they are one
  component, and only blocks of different components still have to be compared.

So a large group of near copies costs about a row for each member, not for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedstreams.llm.components import connect
from keyedstreams.llm.tables import documents, keep_ids, materialize
from keyedstreams.llm.text_arrays import LOWER, Piece, find_words, mix64, pieces, shingles, tidy, word_hashes

COUNTED_TOGETHER = 1 << 22      # shingles counted at once in a task
MOST_COMMON = 1 << 18           # shingles with a known frequency: 4 MB for each worker
BROADCAST_IDS = 1 << 20         # 16 MB


def _sets(texts: pa.Array, k: int) -> Iterator[tuple[slice, list[np.ndarray]]]:
    """Shingle sets of a batch of texts, A-Z in lower case, a piece at a time."""
    for piece in pieces(texts):
        lower = Piece(piece.rows, LOWER[piece.data], piece.starts)
        words = find_words(lower)
        yield piece.rows, shingles(word_hashes(lower.data, words), words.first, k)


def common_shingles(docs: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles, sorted by hash, and in how many documents they were counted.

    Counts leave out what a task saw only once in some millions of shingles.  They only
    decide the order within sets: any order gives the same links.
    """
    def count(batches):
        held, size = [], 0

        def flush():
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_pydict({"shingle": keys[counts > 1].view(np.int64), "n": counts[counts > 1]})

        for batch in tidy(batches):
            for _, sets in _sets(batch["text"], k):
                held += sets
                size += sum(map(len, sets))
                if size > COUNTED_TOGETHER:
                    yield flush()
                    held, size = [], 0
        if size:
            yield flush()

    rows = (docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
            .where("n > 3").orderBy(F.desc("n"), "shingle").limit(MOST_COMMON).toPandas())
    keys = rows["shingle"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], rows["n"].to_numpy(dtype=np.int64)[order]


def _parity(shingles: np.ndarray) -> np.ndarray:
    """For each hash value, as bits of 64-bit words, whether an odd number of shingles has it."""
    values = max(64, 1 << len(shingles).bit_length())
    odd = np.bincount((shingles & np.uint64(values - 1)).view(np.int64), minlength=values) & 1
    return np.packbits(odd).view(np.int64)


def _apart(one: Column, other: Column) -> Column:
    """In how many hash values two parities differ: at most the shingles that only one set has.

    Folding the longer parity in half gives that for half as many values.  Sets that differ
    more in size than that get 0, which rules out nothing.
    """
    def half(parity: Column) -> Column:
        middle = (F.size(parity) / 2).cast("int")
        return F.zip_with(F.slice(parity, F.lit(1), middle), F.slice(parity, middle + 1, middle),
                          lambda p, q: p.bitwiseXOR(q))

    def count(p: Column, q: Column) -> Column:
        return F.aggregate(F.zip_with(p, q, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0),
                           lambda total, bits: total + bits)

    return (F.when(F.size(one) == F.size(other), count(one, other))
            .when(F.size(one) == 2 * F.size(other), count(half(one), other))
            .when(2 * F.size(one) == F.size(other), count(one, half(other))).otherwise(0))


def describe_sets(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """doc_id, n (set size), same (128-bit hash of the set), front (its rarest shingles in
    order), and parity: for each hash value, whether an odd number of shingles has it.  There are
    one or two values for each shingle, a power of two, so two parities can be brought to one length."""
    known = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, k))

    def run(batches):
        keys, counts = known.value
        for batch in tidy(batches):
            for rows, sets in _sets(batch["text"], k):
                sizes = np.array([len(s) for s in sets])
                front = []
                for s in sets:
                    if len(keys):
                        at = np.minimum(np.searchsorted(keys, s), len(keys) - 1)
                        s = s[np.lexsort((s, np.where(keys[at] == s, counts[at], 0)))]
                    front.append(s[:len(s) - (percent * len(s) + 99) // 100 + 1].view(np.int64))
                same = [mix64(s).sum(dtype=np.uint64).tobytes() + mix64(~s).sum(dtype=np.uint64).tobytes()
                        for s in sets]
                parity = [_parity(s) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][rows], pa.array(sizes), pa.array(same, pa.binary()),
                     pa.array(front, pa.list_(pa.int64())), pa.array(parity, pa.list_(pa.int64()))],
                    ["doc_id", "n", "same", "front", "parity"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, same binary, front array<long>, parity array<long>")


def _can_link(percent: int, n1: Column, at1: Column, n2: Column, at2: Column) -> Column:
    """Whether sets of n1 and n2 shingles whose first common one stands at at1 and at2 can still be similar.

    They need to share percent / (100 + percent) of n1 + n2 shingles, all from there on.
    """
    need = percent * (n1 + n2)
    return ((100 + percent) * (n1 - at1) >= need) & ((100 + percent) * (n2 - at2) >= need)


def _links(docs: DataFrame, described: DataFrame, pairs: DataFrame, k: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole sets are similar enough."""
    # Each differing parity takes at least one shingle that only one of the sets has.  That
    # rules out nearly all pairs that share little, before any whole set is read.
    for x in "ab":
        pairs = pairs.join(described.select(F.col("doc_id").alias(x), F.col("n").alias(f"n_{x}"),
                                            F.col("parity").alias(f"parity_{x}")), x)
    apart = _apart(F.col("parity_a"), F.col("parity_b"))
    pairs = materialize(pairs.where((100 + percent) * apart <= (100 - percent) * (F.col("n_a") + F.col("n_b")))
                        .select("a", "b"), "join-pairs")
    # Ids of a checked size go to where the texts are; more of them meet the texts in a shuffle.
    ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("_id")).distinct(), "join-ids")
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids

    def run(batches):
        for batch in tidy(batches):
            for rows, sets in _sets(batch["text"], k):
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][rows], pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    ["id", "shingles"])

    sets = materialize(docs.select("doc_id", "text").join(ids, F.col("doc_id") == F.col("_id"), "left_semi")
                       .mapInArrow(run, "id long, shingles array<long>"), "join-sets")
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return both.where((100 + percent) * shared >= percent * (F.size("x") + F.size("y"))).select("a", "b")


def join_similar(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of k-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links reach.
    Words are split at ASCII white space and compared with A-Z in lower case.  A text with
    fewer than k words has its whole sequence as its only shingle; a null or blank text has
    none and is linked with nothing.  doc_id is a whole number; rows without one have no
    component.  Rows that repeat a doc_id count as that document.  No links are lost, but
    for collisions of 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = materialize(describe_sets(docs, k, percent), "join-fronts")
    # Equal sets are one set from here on: the one with the smallest doc_id.
    classes = materialize(described.where("n > 0 and doc_id is not null").groupBy("same", "n")
                          .agg(F.min("doc_id").alias("id")), "join-classes")
    fronts = described.join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    index = fronts.select(F.col("doc_id").alias("id"), "n", F.posexplode("front").alias("at", "shingle"))
    # A running first value and the next row: a list of any length streams through.
    in_list = Window.partitionBy("shingle").orderBy("at", "id")
    lists = materialize(
        index.withColumn("head", F.first(F.struct("id", "n", "at")).over(in_list))
        .withColumn("following", F.lead("id").over(in_list))
        .where((F.col("id") != F.col("head.id")) | F.col("following").isNotNull()).drop("following"), "join-lists")

    def pair(x: str, y: str) -> list[Column]:
        return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]

    with_head = materialize(
        lists.where((F.col("id") != F.col("head.id")) & _can_link(
            percent, F.col("n"), F.col("at"), F.col("head.n"), F.col("head.at")))
        .select(*pair("id", "head.id")).distinct(), "join-pairs")
    links = materialize(_links(docs, described, with_head, k, percent), "join-links")

    # Blocks: the members of one component in a list.  Only lists with several are left.
    known = connect(links)
    labelled = lists.drop("head").join(known, "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    mixed = labelled.groupBy("shingle").agg((F.min("component") < F.max("component")).alias("mixed")).where("mixed")
    labelled = materialize(labelled.join(mixed.select("shingle"), "shingle", "left_semi"), "join-blocks")
    blocks = labelled.groupBy("shingle", "component").agg(
        F.min("at").alias("at"), F.min("n").alias("least_n"), F.max("n").alias("most_n"))

    def named(frame: DataFrame, suffix: str) -> DataFrame:
        return frame.select("shingle", *[F.col(c).alias(c + suffix) for c in frame.columns if c != "shingle"])

    def room(one: str, other: str) -> Column:
        """Whether some sizes of the two blocks leave enough after the first block's best position."""
        return ((100 + percent) * (F.col("most_n" + one) - F.col("at" + one))
                >= percent * (F.col("most_n" + one) + F.col("least_n" + other)))

    meeting = (named(blocks, "1").join(named(blocks, "2"), "shingle")
               .where((F.col("component1") < F.col("component2")) & room("1", "2") & room("2", "1"))
               .select("shingle", "component1", "component2"))
    across = (meeting.join(named(labelled, "1"), ["shingle", "component1"])
              .join(named(labelled, "2"), ["shingle", "component2"])
              .where(_can_link(percent, F.col("n1"), F.col("at1"), F.col("n2"), F.col("at2")))
              .select(*pair("id1", "id2")).distinct().join(with_head, ["a", "b"], "left_anti"))
    more = _links(docs, described, across, k, percent)
    final = connect(links.union(more))

    by_set = classes.join(final, "id", "left").select("same", "n", F.coalesce("component", "id").alias("component_id"))
    return described.join(by_set, ["same", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def drop_near_copies(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest doc_id."""
    return keep_ids(docs, join_similar(docs, k, percent).where("component_id <=> doc_id"))


def run_similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Components of documents that share 90% of their three-word shingles."""
    return join_similar(documents(spark, tables), k=3, percent=90)
