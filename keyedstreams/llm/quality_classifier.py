"""A quality classifier on document statistics: random Fourier features, ridge, isotonic scores.

Cosines of random projections approximate a Gaussian kernel over the statistics, so a
linear fit in them is a kernel fit.  Ridge regression needs only the sums of the normal
equations, which tasks add up over their rows; no row leaves its task.  A rising step
function, fitted to binned scores, then turns raw scores into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedstreams.llm.tables import documents, keep_ids, materialize
from keyedstreams.llm.text_arrays import Piece, find_words, pieces, shingles, tidy, word_hashes
from keyedstreams.session import load

N_STATISTICS = 12
N_COSINES = 256
KERNEL_WIDTH = 3.0      # in standard deviations of the statistics
RIDGE = 1e-3            # per training row
N_BINS = 1000           # of raw scores, for calibration
ADDERS = 32             # tasks that add up what all others have summed
GOOD_FROM = 0.3


def statistics(piece: Piece) -> np.ndarray:
    """One row of N_STATISTICS numbers for each text, all finite; 0 for a text without words."""
    words = find_words(piece)
    hashes = word_hashes(piece.data, words)
    n_words = np.diff(words.first)

    def count(chars: str | np.ndarray) -> np.ndarray:
        flags = np.isin(np.arange(256), list(chars.encode())) if isinstance(chars, str) else chars
        return np.diff(np.append(0, np.cumsum(flags[piece.data]))[piece.starts])

    code = np.arange(256)
    starts_char = (code < 0x80) | (code >= 0xC0)
    capitals, small = (code >= 65) & (code <= 90), (code >= 97) & (code <= 122)
    spaces = count(" \t\n\x0b\x0c\r")
    chars = count(starts_char)
    per_word = lambda x: x / np.maximum(n_words, 1)
    distinct = np.array([len(s) for s in shingles(hashes, words.first, 1)])
    phrases = np.array([len(s) for s in shingles(hashes, words.first, 3)])
    return np.stack([
        np.log1p(n_words), per_word(chars - spaces), np.sqrt(per_word(count("#*$%&|<>"))), per_word(count("!")),
        count(capitals) / np.maximum(count(capitals | small), 1), np.sqrt(per_word(count(".?"))),
        per_word(count(",")), count("0123456789") / np.maximum(chars, 1), per_word(distinct),
        per_word(phrases), np.sqrt(per_word(count("\n"))), count(code >= 0xC0) / np.maximum(chars, 1),
    ], axis=1).astype(np.float32) * (n_words > 0)[:, None]


def describe(docs: DataFrame) -> DataFrame:
    """doc_id and x, the statistics of each whole text (null: empty)."""
    def run(batches):
        for batch in tidy(batches):
            for piece in pieces(batch["text"]):
                x = statistics(piece)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][piece.rows],
                     pa.FixedSizeListArray.from_arrays(x.ravel(), N_STATISTICS).cast(pa.list_(pa.float32()))],
                    ["doc_id", "x"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, x array<float>")


@dataclass
class Model:
    """What scoring needs: a few thousand numbers, whatever the corpus size."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.zeros(N_COSINES + 1))
    steps: np.ndarray = field(default_factory=lambda: np.full(N_BINS, 0.5))

    def cosines(self, x: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(0)
        directions = random.normal(0, 1 / KERNEL_WIDTH, (N_STATISTICS, N_COSINES))
        turns = random.uniform(0, 2 * np.pi, N_COSINES)
        scaled = np.clip((x - self.mean) / self.spread, -8, 8)
        return np.hstack([np.cos(scaled @ directions + turns) * np.sqrt(2 / N_COSINES), np.ones((len(x), 1))])

    def bins(self, x: np.ndarray) -> np.ndarray:
        """Which bin the raw score falls in, -0.5 to 1.5 over all bins."""
        raw = self.cosines(x) @ self.weights
        return np.clip((raw + 0.5) / 2 * N_BINS, 0, N_BINS - 1).astype(int)

    def score(self, x: np.ndarray) -> np.ndarray:
        return self.steps[self.bins(x)]


def rows_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, N_STATISTICS).astype(float)


def rising(good: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The rising step function nearest to good / total, by pooling neighbours that fall.

    Bins without rows take the value of the nearest lower bin that has some.
    """
    blocks: list[list[float]] = []       # good, total, number of bins
    for g, t in zip(good, total):
        blocks.append([g, t, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            g, t, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + g, blocks[-1][1] + t, blocks[-1][2] + n]
    return np.concatenate([np.full(n, g / t if t else 0.5) for g, t, n in blocks])


def fit(described: DataFrame, labels: DataFrame) -> Model:
    """Fit on the rows of ``described`` that ``labels`` (doc_id, quality 0 or 1) covers."""
    moments = described.select(*[F.col("x")[i].alias(f"x{i}") for i in range(N_STATISTICS)]).agg(
        *[f(f"x{i}") for f in (F.avg, F.stddev_pop) for i in range(N_STATISTICS)]).first()
    moments = np.array([m or 0.0 for m in moments]).reshape(2, N_STATISTICS)
    model = Model(moments[0], np.maximum(moments[1], 1e-3))
    train = materialize(described.join(labels.select("doc_id", F.col("quality").cast("double").alias("y")).dropna(),
                                       "doc_id").select("x", "y"), "labelled-statistics")
    width = N_COSINES + 2

    def sums(batches):
        total = np.zeros((width, width))
        for batch in tidy(batches):
            rows = np.hstack([model.cosines(rows_of(batch["x"])), batch["y"].to_numpy()[:, None]])
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    def add(batches):
        total = np.zeros(width * width)
        for batch in tidy(batches):
            for part in batch["sums"]:
                total += np.frombuffer(part.as_py())
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    parts = train.mapInArrow(sums, "sums binary").repartition(ADDERS).mapInArrow(add, "sums binary")
    total = sum((np.frombuffer(r["sums"]).reshape(width, width) for r in parts.toLocalIterator()),
                np.zeros((width, width)))
    n_rows = total[-2, -2]      # the constant times itself
    if not n_rows:
        return model
    model.weights = np.linalg.solve(total[:-1, :-1] + RIDGE * n_rows / N_COSINES * np.eye(width - 1), total[:-1, -1])

    def binned(batches):
        for batch in tidy(batches):
            yield pa.RecordBatch.from_pydict({"bin": model.bins(rows_of(batch["x"])), "y": batch["y"]})

    good, rows = np.zeros(N_BINS), np.zeros(N_BINS)
    for r in (train.mapInArrow(binned, "bin long, y double").groupBy("bin")
              .agg(F.sum("y").alias("good"), F.count("y").alias("n")).collect()):
        good[r["bin"]], rows[r["bin"]] = r["good"], r["n"]
    model.steps = rising(good, rows)
    return model


def held_out(doc_id) -> F.Column:
    """Whether a document is kept from training: a fixed fifth of all, by checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score each document's quality, learning from ``labels`` outside the held-out fifth.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.3 on).
    Only statistics of the text are inputs.  Null and blank texts all get the score of a
    text without words.  Repeated rows get the same score each.  Without any labels all
    scores are 0.5; an empty table gives no rows.
    """
    described = materialize(describe(docs), "document-statistics")
    model = fit(described, labels.where(~held_out("doc_id")))

    def run(batches):
        for batch in tidy(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(rows_of(batch["x"])))],
                                             ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = described.mapInArrow(run, f"doc_id {kind}, score double")
    return scored.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`classify` predicts to be good."""
    return keep_ids(docs, classify(docs, labels).where("predicted = 1"))


def run_quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score the quality of all documents."""
    return classify(documents(spark, tables), load(spark, tables, "labels"))
