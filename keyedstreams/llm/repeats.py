"""Finding repeated byte strings across a corpus with an enhanced suffix array, in parts.

A suffix array of the whole corpus would sort every position.  Instead, positions that could
begin a repeat are first brought together:

1. Each string of ``least`` bytes has an anchor, the 20 bytes in it with the lowest hash.
   Equal strings have equal anchors, so they meet when their anchors are grouped.  One row
   stands for all neighbouring strings with the same anchor: about one row for 40 bytes.
2. Where the stretch of text around an anchor was seen before in full, it is a repeat.  Most
   copied text is settled here, without its bytes.
3. Stretches that share an anchor but differ, at the edges of copied passages, get a suffix
   array with common prefix lengths.  One scan with a stack yields its intervals: strings
   with all their occurrences.  Intervals that the same byte precedes everywhere are part of
   a longer repeat and are passed over.

An anchor in the middle of a passage that very many documents share has very many such
stretches.  Beyond ``TOGETHER`` of them, their strings are grouped one by one by hash, which
spreads them over tasks and gives the same result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedstreams.llm.tables import documents, materialize
from keyedstreams.llm.text_arrays import BYTE_VALUES, GOLDEN, Piece, mix64, pieces, powers

ANCHOR = 20                 # bytes
TOGETHER = 10_000           # stretches around one anchor in one suffix array: about ARRAY_BYTES
HELD = 1 << 19              # rows compared within a task before they are sent on
ARRAY_BYTES = 1 << 20       # of text in one suffix array, or a single anchor's
BLOCK = 1 << 20             # bytes of a long text looked at together

ROWS = "anchor long, stretch long, doc_id long, spot long"


def _hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of data[begin:end] for arrays of bounds."""
    n = len(data) + 1
    sums = np.zeros(n, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(GOLDEN, n - 1), out=sums[1:])
    return mix64((sums[end] - sums[begin]) * powers(pow(GOLDEN, -1, 2**64), n)[begin] + (end - begin).astype(np.uint64))


def stretches(piece: Piece, least: int) -> tuple[np.ndarray, ...]:
    """The anchors of a piece: anchor hash, stretch hash, text number, first byte and length.

    A stretch holds the neighbouring strings of ``least`` bytes that share an anchor.
    """
    data, n = piece.data, len(piece.data)
    none = np.zeros(0, dtype=np.int64)
    if n < least:
        return none.view(np.uint64), none.view(np.uint64), none, none, none
    at = np.arange(n - ANCHOR + 1)
    anchors = _hashes(data, at, at + ANCHOR)
    # The lowest hash in each window; its low bits carry the place, so ties go to the left.
    lowest = (anchors & np.uint64(2**64 - 2**32)) | at.astype(np.uint64)
    width, places = 1, least - ANCHOR + 1
    while 2 * width <= places:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if places > width:
        lowest = np.minimum(lowest[:-(places - width)], lowest[places - width:])
    lowest = (lowest & np.uint64(2**32 - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(piece.starts) - 1), np.diff(piece.starts))[:len(lowest)]
    inside = np.arange(len(lowest)) + least <= piece.starts[1:][text]
    text = np.where(inside, text, -1)
    change = np.flatnonzero((np.diff(lowest, prepend=-1) != 0) | (np.diff(text, prepend=-2) != 0))
    last = np.append(change[1:], len(lowest)) - 1
    change, last = change[inside[change]], last[inside[change]]
    return (anchors[lowest[change]], _hashes(data, change, last + least), text[change],
            change - piece.starts[text[change]], last + least - change)


def _blocks(piece: Piece, least: int):
    """A piece, cut into overlapping blocks if it is one very long text; with each block's first byte."""
    if len(piece.data) <= 2 * BLOCK:
        yield 0, piece
        return
    for i in range(0, len(piece.data) - least + 1, BLOCK):
        data = piece.data[i:i + BLOCK + least - 1]
        yield i, Piece(piece.rows, data, np.array([0, len(data)]))


def _send(anchor, stretch, doc, start, size) -> pa.RecordBatch:
    """Rows for grouping.  Of equal stretches in a task only the first is sent; the others are
    known to be repeats and are sent as covered runs of bytes, without a stretch hash."""
    order = np.lexsort((start, doc, stretch, anchor))
    # A row that occurs twice has its stretches twice; they are one occurrence.
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.any([np.diff(x[order]) != 0 for x in (anchor, stretch, doc, start)], axis=0)
    order = order[new]
    anchor, stretch, doc, start, size = (x[order] for x in (anchor, stretch, doc, start, size))
    again = np.zeros(len(anchor), dtype=bool)
    again[1:] = (anchor[1:] == anchor[:-1]) & (stretch[1:] == stretch[:-1])
    d, s, e = merge_runs(doc[again], start[again], start[again] + size[again])
    none = np.zeros(len(d), dtype=np.int64)
    new = ~again
    spot = np.concatenate([start[new] << 32 | size[new], s << 32 | (e - s)])
    key = np.concatenate([anchor[new].view(np.int64), mix64((d ^ s << 32).view(np.uint64)).view(np.int64)])
    seen = pa.array(np.concatenate([stretch[new].view(np.int64), none]),
                    mask=np.arange(len(spot)) >= new.sum())
    return pa.RecordBatch.from_arrays([pa.array(key), seen, pa.array(np.concatenate([doc[new], d])), pa.array(spot)],
                                      ["anchor", "stretch", "doc_id", "spot"])


def merge_runs(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join runs of bytes of the same document that overlap or touch."""
    if not len(doc):
        return doc, start, end
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    # With documents side by side on one line, one running maximum serves them all.
    line = np.cumsum(np.diff(doc, prepend=doc[0]) != 0) << 32
    reach = np.maximum.accumulate(line + end)
    new = np.append(True, (line + start)[1:] > reach[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc)) - 1
    return doc[first], start[first], reach[last] - line[last]


def common_prefix_intervals(text: np.ndarray, begin: np.ndarray, end: np.ndarray, least: int):
    """Repeated strings of ``least`` bytes or more within the parts text[begin:end].

    Yields (length, positions in text) for each maximal repeat.  Positions are all its
    occurrences; strings never run over the end of a part.
    """
    n = np.maximum(end - begin - least + 1, 0)
    at = np.repeat(begin - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())
    room, before = np.repeat(end, n) - at, 256 + np.arange(len(at))
    inner = at > np.repeat(begin, n)
    before[inner] = text[at[inner] - 1]
    # The array needs only positions whose next bytes come again behind another byte.
    keys = _hashes(text, at, at + least)
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1])) if len(at) else at
    if not len(first):
        return
    sizes = np.diff(np.append(first, len(at)))
    lowest, highest = (f.reduceat(before[order], first) for f in (np.minimum, np.maximum))
    order = order[np.repeat(lowest != highest, sizes)]
    if not len(order):
        return
    at, room, before = at[order], room[order], before[order]
    width = -(-int(room.max()) // 8) * 8
    suffixes = np.append(text, np.zeros(width, dtype=np.uint8))[at[:, None] + np.arange(width)]
    order = np.lexsort(suffixes.view(">u8").astype(np.uint64).T[::-1])
    at, room, before, suffixes = at[order], room[order], before[order], suffixes[order]
    differs = suffixes[1:] != suffixes[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
    common = np.minimum(common, np.minimum(room[1:], room[:-1]))
    # Scan with a stack of open intervals: (common length, first member).
    stack: list[tuple[int, int]] = []
    for k, length in enumerate([*common.tolist(), 0], start=1):
        begins = k - 1
        while stack and stack[-1][0] > length:
            found, begins = stack.pop()
            if (before[begins + 1:k] != before[begins]).any():
                yield found, at[begins:k]
        if length >= least and (not stack or stack[-1][0] < length):
            stack.append((length, begins))


def _seen_before(rows: DataFrame) -> DataFrame:
    """Bring equal anchors together: adds ``again`` (an equal stretch comes earlier) and ``unclear``
    (first of its kind, but others share the anchor).  Streams through groups of any size."""
    by_anchor = Window.partitionBy("anchor")
    in_order = by_anchor.orderBy("stretch", "doc_id", "spot")
    # A row that occurs twice has its stretches twice; they are one occurrence.
    place = F.struct("stretch", "doc_id", "spot")
    once = rows.withColumn("same", F.lag(place).over(in_order).eqNullSafe(place)).where("not same").drop("same")
    marked = once.withColumn("again", F.col("stretch").isNull() | F.coalesce(
        F.lag("stretch").over(in_order) == F.col("stretch"), F.lit(False)))
    order = by_anchor.orderBy("again", "stretch", "doc_id", "spot")
    return marked.withColumn("unclear", ~F.col("again") & (
        F.lag("stretch").over(order).isNotNull() | ~F.coalesce(F.lead("again").over(order), F.lit(True))))


def repeated_runs(docs: DataFrame, least: int = 100) -> DataFrame:
    """Runs of bytes that an earlier equal string of ``least`` bytes or more covers.

    Returns doc_id, start and length in UTF-8 bytes; runs may overlap.  Earlier means in a
    document with a smaller doc_id, or before in the same one.  Texts don't run into each
    other.  Null, empty and short texts have no repeats; rows without a doc_id are left out,
    and rows that repeat one must not differ.  An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")

    def anchors(batches):
        held, size = [], 0
        for batch in batches:
            for whole in pieces(batch["text"]):
                ids = batch["doc_id"][whole.rows].to_numpy()
                for offset, piece in _blocks(whole, least):
                    anchor, stretch, text, start, length = stretches(piece, least)
                    held.append((anchor, stretch, ids[text], start + offset, length))
                    size += len(anchor)
                if size > HELD:
                    yield _send(*map(np.concatenate, zip(*held)))
                    held, size = [], 0
        if size:
            yield _send(*map(np.concatenate, zip(*held)))

    found = materialize(_seen_before(docs.mapInArrow(anchors, ROWS)).where("again or unclear")
                        .select("anchor", "doc_id", "spot", "again"), "repeat-stretches")
    covered = found.where("again").select("doc_id", "spot")
    unclear = found.where("not again")
    crowd = unclear.groupBy("anchor").count().where(F.col("count") > TOGETHER).select("anchor", F.lit(True).alias("crowd"))
    wanted = materialize(unclear.join(crowd, "anchor", "left").groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_list(F.struct("anchor", "spot", F.coalesce("crowd", F.lit(False)).alias("crowd"))).alias("spots")),
        "repeat-spots")
    texts = docs.join(wanted, F.col("doc_id") == F.col("_id")).drop("_id")

    def bytes_of(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                text = (batch["text"][i].as_py() or "").encode()
                spots = batch["spots"][i].values
                spot = spots.field("spot").to_numpy()
                parts = [text[s >> 32:(s >> 32) + (s & 0xFFFFFFFF)] for s in spot.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [spots.field("anchor"), spots.field("crowd"), pa.array(np.repeat(batch["doc_id"][i].as_py(), len(spot))),
                     pa.array(spot >> 32), pa.array(parts, pa.binary())], ["anchor", "crowd", "doc_id", "start", "bytes"])

    parts = materialize(texts.mapInArrow(bytes_of, "anchor long, crowd boolean, doc_id long, start long, bytes binary"),
                        "repeat-texts")

    def scan(doc, start, data):
        """Repeats among the parts of some anchors, but for the first occurrence of each."""
        end = np.cumsum([len(d) for d in data])
        begin = np.append(0, end[:-1])
        doc, start = np.array(doc), np.array(start)
        runs = []
        for length, at in common_prefix_intervals(np.frombuffer(b"".join(data), dtype=np.uint8), begin, end, least):
            part = np.searchsorted(end, at, side="right")
            d, s = doc[part], start[part] + at - begin[part]
            order = np.lexsort((s, d))[1:]
            # One stretch of text can be among the parts of two anchors: it doesn't repeat itself.
            order = order[(d[order] != d.min()) | (s[order] != s[d == d.min()].min())]
            runs.append((d[order], s[order], s[order] + length))
        d, s, e = merge_runs(*map(np.concatenate, zip(*runs))) if runs else 3 * [np.zeros(0, dtype=np.int64)]
        return pa.RecordBatch.from_pydict({"doc_id": d, "spot": s << 32 | (e - s)})

    def arrays(batches):
        doc, start, data, size, previous = [], [], [], 0, None
        for batch in batches:
            for anchor, d, s, b in zip(*(batch[c].to_pylist() for c in ("anchor", "doc_id", "start", "bytes"))):
                if anchor != previous and size > ARRAY_BYTES:
                    yield scan(doc, start, data)
                    doc, start, data, size = [], [], [], 0
                previous = anchor
                doc.append(d), start.append(s), data.append(b)
                size += len(b)
        if data:
            yield scan(doc, start, data)

    def strings(batches):
        for batch in batches:
            held = []
            for doc, first, data in zip(*(batch[c].to_pylist() for c in ("doc_id", "start", "bytes"))):
                at = np.arange(len(data) - least + 1)
                keys = _hashes(np.frombuffer(data, dtype=np.uint8), at, at + least)
                held.append((keys, keys, np.full(len(at), doc), at + first, np.full(len(at), least)))
            if held:
                yield _send(*map(np.concatenate, zip(*held)))

    at_edges = (parts.where("not crowd").repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(arrays, "doc_id long, spot long"))
    in_crowds = _seen_before(parts.where("crowd").mapInArrow(strings, ROWS)).where("again").select("doc_id", "spot")
    return covered.union(at_edges).union(in_crowds).select(
        "doc_id", F.shiftright("spot", 32).alias("start"), F.col("spot").bitwiseAND(0xFFFFFFFF).alias("length"))


def remove_repeats(docs: DataFrame, least: int = 100) -> DataFrame:
    """What is left of each text without the runs that :func:`repeated_runs` finds.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs that don't touch) and kept, the
    remaining bytes.  These need not be valid UTF-8.
    """
    runs = materialize(repeated_runs(docs, least).groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_list(F.struct("start", "length")).alias("runs")), "repeat-runs")
    both = docs.select("doc_id", "text").join(runs, F.col("doc_id") == F.col("_id"), "left")

    def cut(batches):
        for batch in batches:
            rows = []
            for text, runs in zip(batch["text"], batch["runs"]):
                data = (text.as_py() or "").encode()
                kept, spans, removed = [], 0, 0
                if runs.is_valid:
                    start, length = (runs.values.field(f).to_numpy() for f in ("start", "length"))
                    _, start, end = merge_runs(np.zeros(len(start), dtype=np.int64), start, start + length)
                    spans, removed = len(start), int((end - start).sum())
                    bounds = [0, *np.stack([start, end], axis=1).ravel().tolist(), len(data)]
                    kept = [data[a:b] for a, b in zip(bounds[::2], bounds[1::2])]
                rows.append((len(data), removed, spans, b"".join(kept) if kept else data))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.array(c, t) for c, t in zip(zip(*rows), (*3 * [pa.int64()], pa.binary()))]],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return both.select("doc_id", "text", "runs").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def run_repeat_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Remove every repeated string of 100 bytes or more from all documents; digests of the rest."""
    return remove_repeats(documents(spark, tables)).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
