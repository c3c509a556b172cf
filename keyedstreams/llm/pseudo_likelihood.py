"""Scoring documents by masked pseudo-likelihood with a small bidirectional network.

The network predicts each word from five words on both sides.  A document's score is the
sum of the log-probabilities of all its words, each given its neighbours: text like the
corpus scores high for each word, noise and foreign matter score low.

All words are counted in a table, and texts are stored once as numbers of words by falling
frequency.  The network predicts the 15 most frequent words themselves.  The next 32,768 it
predicts in three parts: a group of 1,024 words, one of 32 rows in it, and a word of the row.
For still rarer words it predicts only that one stands there.  Which one it is follows from
how often each stands near the same neighbours elsewhere in the corpus.  Those counts come
from grouping all rarer words, so they grow with the corpus and never pass through one
machine.  A word's own occurrence doesn't count as evidence for it, so unique junk scores low.

Tasks train the network on their own texts, and the means of their weights start the next
round.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedstreams.llm.tables import documents, materialize
from keyedstreams.llm.text_arrays import find_words, pieces, word_hashes

TOP = 15                        # words that the network predicts at once
ROW = 32                        # words in a row, and rows in a group
GROUPS = 32                     # at most 60, so that numbers of words fit into 16 bits
OWN_INPUT = 4096                # words that the network tells apart as neighbours; others count by group
WINDOW = 5                      # words on each side
HIDDEN = 16                     # the last one is always 1
BATCH = 8192                    # words in one training step, fewer in small corpora
ROUNDS = 4
ROUND_WORDS = 4_000_000         # smaller corpora are read again in each round
REPEAT_WORDS = 1_000_000        # and still smaller ones twice; more would learn single texts by heart
TASK_WORDS = 2_000_000          # least words that a task trains on, where there are as many
NEAR = (-2, -1, 1, 2)           # neighbours by which rarer words are counted
HELD = 1 << 20                  # rows counted together within a task
SENT = 1 << 16                  # rows in a batch that leaves a task
SLICES = 8                      # of the weights, each added up in one task
RATE = 0.2


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs: word (its hash) and n."""
    def merged(held):
        words, at = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
        return words, np.bincount(at, np.concatenate([n for _, n in held])).astype(np.int64)

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for piece in pieces(batch["text"]):
                held.append(np.unique(word_hashes(piece.data, find_words(piece)).view(np.int64), return_counts=True))
                size += len(held[-1][0])
                if size > HELD:
                    held = [merged(held)]
                    size = len(held[0][0])
                    if size > HELD // 2:
                        yield pa.RecordBatch.from_arrays([*map(pa.array, held[0])], ["word", "n"])
                        held, size = [], 0
        if size:
            yield pa.RecordBatch.from_arrays([*map(pa.array, merged(held))], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """Numbers of words, most frequent first; ``rare`` stands for all others, ``edge`` for none."""

    def __init__(self, words: np.ndarray, groups: int):
        self.order = np.argsort(words)
        self.words = words[self.order]
        self.rare = TOP + groups * ROW * ROW
        self.edge = self.rare + 1
        number = np.arange(self.edge + 1)
        self.inputs = np.where(number < OWN_INPUT, number, OWN_INPUT + (number - TOP) // ROW**2)
        self.inputs[[self.rare, self.edge]] = self.inputs[self.rare - 1] + [1, 2]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.full(len(hashes), self.rare, dtype=np.uint16)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.order[at], self.rare).astype(np.uint16)


def _binary(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """Parts of an array, from ``first[i]`` up to ``first[i + 1]``, as a binary column."""
    ends = (first * values.itemsize).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(ends), pa.py_buffer(values)]
                                 ).cast(pa.binary())


def _values(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``_binary``."""
    column = column.cast(pa.large_binary())
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data[ends[0]:ends[-1]].view(kind), (ends - ends[0]) // np.dtype(kind).itemsize


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each document's words as 16-bit numbers with edges behind them, and the hashes of its rarer words."""
    def run(batches):
        for batch in batches:
            for piece in pieces(batch["text"]):
                words = find_words(piece)
                hashes = word_hashes(piece.data, words).view(np.int64)
                numbers = vocabulary.numbers(hashes)
                text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
                first = words.first + WINDOW * np.arange(len(words.first))
                line = np.full(first[-1], vocabulary.edge, dtype=np.uint16)
                line[np.arange(len(hashes)) + WINDOW * text] = numbers
                rare = numbers == vocabulary.rare
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][piece.rows], _binary(line, first),
                     _binary(hashes[rare], np.append(0, np.cumsum(rare))[words.first])], ["doc_id", "line", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    lines = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, line binary, rare binary")
    return materialize(lines.withColumn("row", F.monotonically_increasing_id()), "word-numbers")


def read_line(batch: pa.RecordBatch, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The words of a batch of encoded documents in one line, and where each document begins on it."""
    line, first = _values(batch["line"], np.uint16)
    return np.concatenate([np.full(WINDOW, vocabulary.edge, dtype=np.uint16), line]), first + WINDOW


class Network(NamedTuple):
    """Weights; those of one neighbour, output or row of outputs lie together."""

    near: np.ndarray            # input x hidden
    near_gate: np.ndarray       # (left, right) x hidden
    top: np.ndarray             # output x hidden: the most frequent words, the groups, and any rarer word
    row: np.ndarray             # the row in a group, from hidden values that each group weighs its own way
    row_gate: np.ndarray
    row_bias: np.ndarray        # by frequency, never changed
    word: np.ndarray            # the word in a row, likewise
    word_gate: np.ndarray
    word_bias: np.ndarray


def start_weights(counts: np.ndarray, n_inputs: int) -> Network:
    """Weights that give each word its frequency, whatever stands around it."""
    random = np.random.default_rng(0)
    some = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
    words = counts[TOP:-1].reshape(-1, ROW, ROW) + 0.5
    log = lambda x: np.log(x).astype(np.float32)
    groups = len(words)
    top = some(TOP + groups + 1, HIDDEN)
    top[:, -1] = log(np.concatenate([counts[:TOP] + 0.5, words.sum(axis=(1, 2)), counts[-1:] + 0.5]))
    return Network(
        some(n_inputs, HIDDEN), 1 + 3 * some(2, HIDDEN), top,
        some(ROW, HIDDEN), 1 + some(groups, HIDDEN), log(words.sum(axis=2)),
        some(ROW, HIDDEN), 1 + some(groups * ROW, HIDDEN), log(words.reshape(-1, ROW)))


def _five(x: np.ndarray, twice: int) -> np.ndarray:
    """Sums of each five neighbouring rows, the first (0) or last (-1) of them counted twice."""
    two = x[:-1] + x[1:]
    size = len(x) - 4
    return two[:size] + two[2:2 + size] + 2 * x[4:] if twice else 2 * x[:size] + two[1:1 + size] + two[3:3 + size]


def _sums(x: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` numbers the sum of the rows of ``x`` that have it in ``rows``."""
    cells = (rows * x.shape[1])[:, None] + np.arange(x.shape[1])
    return np.bincount(cells.ravel(), x.ravel(), n * x.shape[1]).reshape(n, -1).astype(np.float32)


def _choose(scores: np.ndarray, chosen: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of the chosen output in each row; to learn, also the slopes of its negative by the scores."""
    every = np.arange(len(scores))
    np.clip(scores, -80, 80, out=scores)            # no sum of their powers overflows or is 0
    log_p = scores[every, chosen]
    np.exp(scores, out=scores)
    sums = scores @ np.ones(scores.shape[1], dtype=np.float32)
    log_p -= np.log(sums)
    if learn:
        scores *= (1 / sums)[:, None]
        scores[every, chosen] -= 1
    return log_p, scores


def predict(net: Network, vocabulary: Vocabulary, line: np.ndarray, learn: bool = False):
    """Log-probabilities of the words on ``line`` but for the outer ``WINDOW`` places; 0 at edges.

    With ``learn`` the slopes of their negative mean by each kind of weights instead.
    """
    n = len(line) - 2 * WINDOW
    inputs = vocabulary.inputs[line]
    sides = net.near[inputs]
    # The words right beside a place count twice.
    left, right = _five(sides[:n + WINDOW - 1], -1), _five(sides[WINDOW + 1:], 0)
    inner = left * net.near_gate[0] + right * net.near_gate[1]
    words = line[WINDOW:WINDOW + n]
    real = np.flatnonzero(words != vocabulary.edge)
    words = words[real].astype(np.int64)
    hidden = np.tanh(inner[real])
    hidden[:, -1] = 1
    upper = np.where(words < TOP, words, TOP + (words - TOP) // ROW**2)
    log_p, errors = _choose(hidden @ net.top.T, upper, learn)
    slopes = {}
    if learn:
        slopes["top"] = errors.T @ hidden
        back = errors @ net.top
    lower = np.flatnonzero((words >= TOP) & (words < vocabulary.rare))
    place = words[lower] - TOP
    own = hidden[lower]
    for part, unit, chosen in (("row", place // ROW**2, place // ROW % ROW), ("word", place // ROW, place % ROW)):
        weights, gates = getattr(net, part), getattr(net, f"{part}_gate")
        gate = gates[unit]
        gated = own * gate
        part_log_p, errors = _choose(gated @ weights.T + getattr(net, f"{part}_bias")[unit], chosen, learn)
        log_p[lower] += part_log_p
        if learn:
            slopes[part] = errors.T @ gated
            down = errors @ weights
            slopes[f"{part}_gate"] = _sums(down * own, unit, len(gates))
            back[lower] += down * gate
    if not learn:
        every = np.zeros(n, dtype=np.float32)
        every[real] = log_p
        return every
    # The same sums the other way: each word gets the slopes of those it helped to predict.
    inner = np.zeros((len(line) + 2 * WINDOW, HIDDEN), dtype=np.float32)
    inner[2 * WINDOW + real] = back * (1 - hidden**2)
    own = inner[2 * WINDOW:2 * WINDOW + n]
    slopes["near_gate"] = np.stack([np.einsum("ij,ij->j", own, side) for side in (left, right)])
    size = len(line)
    beside = (_five(inner[WINDOW + 1:], 0)[:size] * net.near_gate[0]
              + _five(inner[:size + WINDOW - 1], -1) * net.near_gate[1])
    slopes["near"] = _sums(beside, inputs, len(net.near))
    return {name: slope / max(len(words), 1) for name, slope in slopes.items()}


def _steps(line: np.ndarray, size: int):
    """``line`` in parts of ``size`` words, each with its neighbours."""
    for i in range(WINDOW, len(line) - WINDOW, size):
        yield line[i - WINDOW:min(i + size, len(line) - WINDOW) + WINDOW]


def descend(net: Network, squares: Network, slopes: dict) -> None:
    """One step against the slopes, shorter for weights that have moved much (Adagrad by rows)."""
    for name, slope in slopes.items():
        moved = getattr(squares, name)
        moved += np.einsum("ij,ij->i", slope, slope)[:, None] / slope.shape[1]
        getattr(net, name)[:] -= RATE * slope / (np.sqrt(moved) + 1e-6)


def train(lines: DataFrame, vocabulary: Vocabulary, counts: np.ndarray) -> Network:
    """Fit the network to all encoded documents; ``counts`` are those of its words and of all rarer ones."""
    net = start_weights(counts, int(vocabulary.inputs.max()) + 1)
    total = int(counts.sum())
    parts = int(np.clip(total // ROUND_WORDS, 1, ROUNDS))
    size = int(np.clip(total // 100, 128, BATCH))
    repeats = int(np.clip(REPEAT_WORDS // max(total, 1), 1, 2))
    tasks = max(1, total // parts // TASK_WORDS)
    cuts = np.cumsum([w.size for w in net])[:-1]

    def fit(batches):
        own = Network(*(w.copy() for w in net))
        squares = Network(*(np.zeros((len(w), 1), dtype=np.float32) for w in net))
        # The mean over the steps doesn't favour the texts read last.
        sums, steps, seen = [np.zeros_like(w) for w in net], 0, 0
        for batch in batches:
            line, _ = read_line(batch, vocabulary)
            for _ in range(repeats):
                for part in _steps(line, size):
                    n = int((part[WINDOW:-WINDOW] != vocabulary.edge).sum())
                    if n:
                        descend(own, squares, predict(own, vocabulary, part, learn=True))
                        steps, seen = steps + 1, seen + n
                        for w, added in zip(own, sums):
                            added += w
        if seen:
            weighed = np.concatenate([w.ravel() for w in sums]) * np.float32(seen / steps)
            yield from rows({i: (part, seen) for i, part in enumerate(np.array_split(weighed, SLICES))})

    def rows(sums):
        for i, (total, seen) in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([i]), pa.array([total.astype(np.float32).tobytes()], pa.binary()), pa.array([seen])],
                ["slice", "total", "seen"])

    def add(batches):
        sums = {}
        for batch in batches:
            for i, t, s in zip(*(batch[c] for c in ("slice", "total", "seen"))):
                total, seen = sums.get(i.as_py(), (0, 0))
                sums[i.as_py()] = total + np.frombuffer(t.as_py(), np.float32).astype(np.float64), seen + s.as_py()
        yield from rows(sums)

    shape = "slice long, total binary, seen long"
    for turn in range(ROUNDS):
        share = lines.where(F.col("row") % parts == turn % parts).select("line").coalesce(tasks)
        # One row for each slice reaches the driver, however many tasks there are.
        sums = share.mapInArrow(fit, shape).repartition("slice").mapInArrow(add, shape).collect()
        if sums:
            mean = np.concatenate([np.frombuffer(r["total"], np.float32) / np.float32(r["seen"])
                                   for r in sorted(sums, key=lambda r: r["slice"])])
            net = Network(*(w.reshape(old.shape) for w, old in zip(np.split(mean, cuts), net)))
    return net


def rare_words(lines: DataFrame, vocabulary: Vocabulary, n_rare: int, n_distinct: int) -> DataFrame:
    """For each encoded document (``row``) the summed log-probabilities of which rarer words it has.

    A word's probability is half its frequency among rarer words, half its mean share of those
    beside each of its neighbours, all without the occurrence itself.
    """
    def occurrences(batches):
        for batch in batches:
            line, first = read_line(batch, vocabulary)
            place = np.flatnonzero(line == vocabulary.rare)
            near = sum(line[place + o].astype(np.int64) << 16 * i for i, o in enumerate(NEAR))
            row = batch["row"].to_numpy()[np.searchsorted(first, place, side="right") - 1]
            found = pa.RecordBatch.from_arrays(
                [*map(pa.array, (_values(batch["rare"], np.int64)[0], near, row))], ["word", "near", "row"])
            yield from (found.slice(i, SENT) for i in range(0, len(place), SENT))

    def beside(batches):
        total = np.zeros(len(NEAR) << 16, dtype=np.int64)
        for batch in batches:
            line, _ = read_line(batch, vocabulary)
            place = np.flatnonzero(line == vocabulary.rare)
            for i, o in enumerate(NEAR):
                total[i << 16:i + 1 << 16] += np.bincount(line[place + o], minlength=1 << 16)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"near": found, "n": total[found]})

    # At most one row for each neighbour and place.
    found = (lines.select("line").mapInArrow(beside, "near long, n long")
             .groupBy("near").agg(F.sum("n").alias("n")).toArrow())
    totals = np.zeros(len(NEAR) << 16)
    totals[found["near"].to_numpy()] = found["n"].to_numpy()

    def judge(word, near, row):
        """Log-probabilities of all occurrences of some words."""
        group = np.cumsum(np.diff(word, prepend=word[0]) != 0)
        frequency = (np.bincount(group)[group] - 0.5) / (n_rare + 0.5 * n_distinct)
        share = np.zeros(len(word))
        for i in range(len(NEAR)):
            neighbour = near >> 16 * i & 0xFFFF
            _, at, n = np.unique(group << 16 | neighbour, return_inverse=True, return_counts=True)
            share += (n[at] - 1) / np.maximum(totals[neighbour + (i << 16)] - 1, 1)
        judged = pa.RecordBatch.from_pydict({"row": row, "log_p": np.log(0.5 * frequency + 0.5 * share / len(NEAR))})
        yield from (judged.slice(i, SENT) for i in range(0, len(row), SENT))

    def run(batches):
        held, size = [], 0
        for batch in batches:
            held.append([batch[c].to_numpy() for c in ("word", "near", "row")])
            size += batch.num_rows
            if size > HELD:
                rows = [*map(np.concatenate, zip(*held))]
                # The last word may go on in the next batch.
                whole = int(np.searchsorted(rows[0], rows[0][-1]))
                if whole:
                    yield from judge(*(x[:whole] for x in rows))
                held, size = [[x[whole:] for x in rows]], size - whole
        if size:
            yield from judge(*map(np.concatenate, zip(*held)))

    return (lines.select("line", "rare", "row").mapInArrow(occurrences, "word long, near long, row long")
            .repartition("word").sortWithinPartitions("word").mapInArrow(run, "row long, log_p double")
            .groupBy("row").agg(F.sum("log_p").alias("rare_log_p")))


def score(docs: DataFrame, groups: int = GROUPS) -> DataFrame:
    """Train on all of ``docs`` and score each of them.

    The network predicts the ``groups`` * 1,024 + 15 most frequent words themselves.
    Returns doc_id, n_tokens, log_likelihood (the sum over all words) and mean_log_likelihood
    (for each word; null for texts without words, whose sum is 0).  A null text counts as
    empty.  Repeated rows count as often as they occur and get the same score each, but for
    rounding.  An empty table gives no rows.
    """
    counted = materialize(word_counts(docs), "word-counts")
    n_words = TOP + groups * ROW**2
    frequent = counted.orderBy(F.desc("n"), "word").limit(n_words).toArrow()
    n_all, n_distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    counts = np.zeros(n_words + 1)
    counts[:len(frequent)] = frequent["n"].to_numpy()
    counts[-1] = n_all - counts.sum()
    vocabulary = Vocabulary(frequent["word"].to_numpy(), groups)
    lines = encode(docs, vocabulary)
    net = train(lines, vocabulary, counts)

    def run(batches):
        for batch in batches:
            line, first = read_line(batch, vocabulary)
            total = np.zeros(len(line) - WINDOW + 1)
            for i, part in enumerate(_steps(line, BATCH)):
                log_p = predict(net, vocabulary, part)
                total[i * BATCH + 1:i * BATCH + 1 + len(log_p)] = log_p
            total = np.cumsum(total)[first - WINDOW]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row"], pa.array(np.diff(first) - WINDOW), pa.array(np.diff(total))],
                ["doc_id", "row", "n_tokens", "log_p"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    known = lines.select("doc_id", "row", "line").mapInArrow(
        run, f"doc_id {kind}, row long, n_tokens long, log_p double")
    rare = rare_words(lines, vocabulary, int(counts[-1]), n_distinct - len(frequent) + 1)
    total = F.col("log_p") + F.coalesce("rare_log_p", F.lit(0.0))
    return known.join(rare, "row", "left").select(
        "doc_id", "n_tokens", total.alias("log_likelihood"),
        F.when(F.col("n_tokens") > 0, total / F.col("n_tokens")).alias("mean_log_likelihood"))


def run_pseudo_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents by how well their words are predicted from both sides."""
    return score(documents(spark, tables))
