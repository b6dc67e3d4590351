"""Scoring text quality with a model learned from preference pairs.

Each pair sets a good text against a bad one, and a score is a weighted sum of
plain features of the text. A pair costs the exponential of the bad text's
score less the good one's, so the mean cost of all pairs is a product: the mean
over the bad texts times the mean over the good ones. One pass over the
labelled texts thus weighs every pair of them. What is made least is the logarithm of one
plus that mean. The threshold between good and bad is the quantile of the
scores at the share of bad texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speechframes.llm.batches import portions
from speechframes.llm.hashing import text_bytes, word_hashes
from speechframes.llm.text import written

PENALTY = 1e-3
STEPS = 50
# Once a step promises to lower the cost by less than this, it is the last.
LEAST_GAIN = 1e-8
# Texts between two neighbouring ranks that the threshold can tell apart: one in so many.
RANKS = 100_000

HELD_OUT_PARTS, HELD_OUT_PART = 3, 1

# Groups of characters whose share of a text is a feature.
CLASSES = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", ".,;:", "!?", "|", "#$%&*+/<=>@^_~\\",
           "\"'()-[]{}`", "\n", " \t"]


def features(column: pa.Array) -> np.ndarray:
    """Features of each text: shares of character groups, of repeated words, mean word length, and the length."""
    data, offsets = text_bytes(column)
    length = np.maximum(np.diff(offsets), 1)

    def count(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

    shares = []
    for group in CLASSES:
        table = np.zeros(256, bool)
        table[list(group.encode())] = True
        shares.append(count(table[data], offsets) / length)
    words, bounds = word_hashes(column)
    n_words = np.maximum(np.diff(bounds), 1)
    repeats = np.zeros(len(words), bool)
    repeats[1:] = words[1:] == words[:-1]
    shares.append(count(repeats, bounds) / n_words)
    rates = np.stack(shares, axis=1)
    sizes = np.stack([np.log1p(length / n_words), np.log1p(np.diff(offsets))], axis=1)
    return np.concatenate([rates, np.sqrt(rates), sizes], axis=1)


@dataclass(frozen=True)
class Ranker:
    """Centre and weights of the features, and the threshold on their weighted sum."""

    centre: np.ndarray
    weights: np.ndarray
    threshold: float

    def raw(self, x: np.ndarray) -> np.ndarray:
        """The weighted sums less the threshold."""
        return (x - self.centre) @ self.weights - self.threshold

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1, from 0.5 on for texts above the threshold."""
        return 1 / (1 + np.exp(-np.clip(self.raw(x), -500, 500)))


# Sums over the good and over the bad texts of a matrix made from their features.
Summed = Callable[[Callable[[np.ndarray, bool], np.ndarray]], tuple[np.ndarray, np.ndarray]]


def _with_ones(x: np.ndarray) -> np.ndarray:
    return np.concatenate([np.ones((len(x), 1)), x], axis=1)


def _squares(x: np.ndarray, good: bool) -> np.ndarray:
    """Number of rows, their sum and the sum of their squares, as rows of a matrix."""
    return np.stack([np.full(x.shape[1], len(x)), x.sum(axis=0), np.square(x).sum(axis=0)])


def _learned(summed: Summed, threshold: Callable[[Ranker, float, int], float], width: int) -> Ranker:
    """Newton's method on the cost of all pairs; each step is one pass over the labelled texts."""
    better, worse = summed(_squares)
    if not better[0, 0] or not worse[0, 0]:
        return Ranker(np.zeros(width), np.zeros(width), 0.0)
    n, total, squares = better + worse
    centre = total / n
    spread = np.sqrt(np.maximum(squares / n - centre**2, 0)) + 1e-9

    def cost(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The cost with its slope and curvature."""
        def products(x: np.ndarray, good: bool) -> np.ndarray:
            z = (x - centre) / spread
            rows = _with_ones(z)
            return (rows * np.exp(np.clip(z @ (-w if good else w), -300, 300))[:, None]).T @ rows

        level, slope, curve = 0.0, np.zeros(width), np.zeros((width, width))
        for sums, count, sign in zip(summed(products), (better[0, 0], worse[0, 0]), (-1, 1), strict=True):
            mean = sums[0, 1:] / sums[0, 0]
            level += np.log(sums[0, 0] / count)
            slope += sign * mean
            curve += sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)
        share = 1 / (1 + np.exp(-level))
        return (np.logaddexp(0, level) + PENALTY / 2 * w @ w, share * slope + PENALTY * w,
                share * curve + share * (1 - share) * np.outer(slope, slope) + PENALTY * np.eye(width))

    w = np.zeros(width)
    value, slope, curve = cost(w)
    for _ in range(STEPS):
        step = np.linalg.solve(curve, slope)
        gain = slope @ step
        if gain < LEAST_GAIN:
            w = w - step
            break
        new = cost(w - step)
        while not new[0] <= value - gain / 1e4 and np.abs(step).max() > 1e-9:
            step = step / 2
            gain /= 2
            new = cost(w - step)
        w, (value, slope, curve) = w - step, new
    # Rounded, so that the order in which tasks add up doesn't show.
    ranker = Ranker(centre.round(12), (w / spread).round(9), 0.0)
    return Ranker(ranker.centre, ranker.weights, threshold(ranker, worse[0, 0], n[0]))


def fit(x: np.ndarray, good: np.ndarray) -> Ranker:
    """Learn from labelled features held in memory. Unless both labels occur, every score is 0.5."""
    def threshold(ranker: Ranker, worse: float, n: float) -> float:
        ranked = np.sort(ranker.raw(x))
        return float(ranked[int(worse) - 1:int(worse) + 1].mean())

    return _learned(lambda part: (part(x[good], True), part(x[~good], False)), threshold, x.shape[1])


def held_out(id_col: Column) -> Column:
    """Whether a document's label is kept for testing: a third of them, by a checksum of the id."""
    return F.crc32(id_col.cast("string")) % HELD_OUT_PARTS == HELD_OUT_PART


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> Ranker:
    """Learn from all labelled documents that aren't held out. Only sums over them reach the driver."""
    known = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(F.col(id_col)))
             .groupBy(F.col(id_col).alias("known")).agg((F.max(label_col) == 1).alias("good")))
    width = 2 * (len(CLASSES) + 1) + 2

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches):
            yield pa.RecordBatch.from_pydict({"id": part.column("id"), "x": list(features(part.column("text")))})

    # The join moves a few numbers for each text, not the text.
    texts = docs.where(~held_out(F.col(id_col))).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = written(texts.mapInArrow(described, f"id {docs.schema[id_col].dataType.simpleString()}, x array<double>")
                   .join(known, F.col("id") == F.col("known")).select("x", "good"), "labelled-features")

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)

    def summed(part: Callable[[np.ndarray, bool], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = [part(np.zeros((0, width)), good) for good in (True, False)]
            for batch in batches:
                x, good = matrix(batch.column("x")), batch.column("good").to_numpy(zero_copy_only=False).astype(bool)
                totals = [totals[0] + part(x[good], True), totals[1] + part(x[~good], False)]
            values = np.concatenate([t.ravel() for t in totals])
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(values)), "value": values.astype(float)})

        sums = np.zeros((2, *part(np.zeros((0, width)), True).shape))
        for r in rows.mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).collect():
            sums.flat[r["at"]] = r["value"]
        return sums[0], sums[1]

    def threshold(ranker: Ranker, worse: float, n: float) -> float:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_pydict({"raw": ranker.raw(matrix(batch.column("x")))})

        # Half a rank less, as a share times n can come out above the rank itself.
        ranks = [float((worse - 0.5) / n), float((worse + 0.5) / n)]
        return float(np.mean(rows.mapInArrow(run, "raw double").agg(F.percentile_approx("raw", ranks, RANKS)).first()[0]))

    return _learned(summed, threshold, width)


def score_quality(docs: DataFrame, ranker: Ranker, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The score of each text: one row per input row with the id, ``held_out``, ``score`` and ``predicted`` (1: good).

    Null texts count as empty, and empty texts get a score like any other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches):
            yield pa.RecordBatch.from_pydict({"id": part.column("id"),
                                              "score": ranker.scores(features(part.column("text")))})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = rows.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_col), F.coalesce(held_out(F.col("id")), F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, ranker: Ranker, text_col: str = "text") -> DataFrame:
    """The documents whose text scores as good, unchanged."""
    schema = docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, text_col):
            yield part.filter(pa.array(ranker.scores(features(part.column(text_col))) >= 0.5))

    return docs.mapInArrow(run, schema)
