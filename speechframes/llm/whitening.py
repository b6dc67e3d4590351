"""Whitening of embeddings: centred, turned to the principal components and scaled to unit variance.

Vectors become whole numbers first, so the covariance of all of them is exact, however the rows are
divided. Its eigenvectors are computed in single precision and then corrected by matrix
products in higher precision: each step measures how far the vectors are from being orthogonal and from
diagonalising the covariance, and removes most of both errors. Components whose eigenvalues are too
close to be told apart by a step are separated by a small eigenproblem of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechframes.llm.vectors import matrix, usable, width

SCALE = 64
SHIFT = 1_000_000
COMPONENTS = 32
# Rows multiplied at once: with entries below 2**20, such products are exact in double precision.
EXACT_ROWS, EXACT_ENTRY = 4_096, 2**20
STEPS = 30
# Shares of the variance closer than this can't be told apart in extended precision.
NEAREST = 1e-16
# Share of the variance below which a component has none.
NO_VARIANCE = 1e-15


def _refined(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """One correction of eigenvectors ``x``: eigenvalues, new vectors, which neighbours are too close, and its size."""
    r = np.eye(len(a), dtype=a.dtype) - x.T @ x
    s = x.T @ a @ x
    values = np.diag(s) / (1 - np.diag(r))
    off = s - np.diag(np.diag(s))
    limit = 2 * (np.sqrt((off**2).sum()) + np.sqrt((a**2).sum()) * np.sqrt((r**2).sum()))
    gaps = values[None, :] - values[:, None]
    close = np.abs(gaps) <= max(limit, NEAREST)
    step = np.where(close, r / 2, (s + values[None, :] * r) / np.where(close, 1, gaps))
    return values, x + x @ step, close, float(np.abs(step).max(initial=0))


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors (columns) of a symmetric matrix, in extended precision."""
    a = a.astype(np.longdouble)
    if not len(a):
        return np.zeros(0, np.longdouble), a
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    before = np.inf
    for _ in range(STEPS):
        values, x, close, size = _refined(a, x)
        order = np.argsort(-values, kind="stable")
        values, x, close = values[order], x[:, order], close[np.ix_(order, order)]
        borders = np.flatnonzero(~np.diag(close, 1)) + 1
        for some in np.split(np.arange(len(a)), borders):
            if len(some) > 1:
                part = x[:, some]
                middle = values[some].mean()
                inner = part.T @ (a @ part - middle * part)
                turn = np.linalg.eigh(((inner + inner.T) / 2).astype(np.float64))[1][:, ::-1]
                x[:, some] = part @ turn.astype(np.longdouble)
        if size < 1e-17 or size >= before and size < 1e-12:
            break
        before = size
    for _ in range(2):  # makes the vectors orthogonal again where a small eigenproblem has turned them
        x = x @ (3 * np.eye(len(a), dtype=a.dtype) - x.T @ x) / 2
    values = (x * (a @ x)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


@dataclass
class Whitening:
    """What whitening needs to know of all vectors.

    ``n`` vectors; ``centre``, whole numbers near the mean; ``rest``, the sum of what the vectors have above it; the
    ``components`` (columns), their ``variances`` and shares of the total variance (``explained``).
    """

    n: int
    centre: np.ndarray
    rest: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Whole-number vectors on the components, each with unit variance; NaN for components without variance."""
        centred = (x - self.centre) - self.rest.astype(np.float64) / max(self.n, 1)
        has = self.variances > 0
        out = np.full((len(x), len(has)), np.nan)
        out[:, has] = centred @ self.components[:, has] / np.sqrt(self.variances[has])
        return out

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The squared distance of each vector, times ``n``, from the sum of all; null beyond 64 bits."""
        y = x - self.centre
        if self.n * float(np.abs(y).max(initial=0)) + float(np.abs(self.rest).max(initial=0)) < 2**31 / max(
                1, len(self.centre)) ** 0.5:
            return ((self.n * y - self.rest.astype(np.int64)) ** 2).sum(axis=1).tolist()
        exact = ((self.n * y.astype(object) - self.rest) ** 2).sum(axis=1)
        return [int(v) if v < 2**63 else None for v in exact]


def _integers(column: pa.Array, dims: int) -> np.ndarray:
    x = np.floor(matrix(column, dims) * SCALE)
    if np.abs(x).max(initial=0) >= 2**53:
        raise ValueError("the entries of a vector are too large to be whole numbers")
    return x.astype(np.int64) + SHIFT


def _products(y: np.ndarray) -> np.ndarray:
    """Sum of the outer products of whole-number rows, as exact integers."""
    if np.abs(y).max(initial=0) >= EXACT_ENTRY:
        return y.astype(object).T @ y.astype(object)
    total = np.zeros((y.shape[1], y.shape[1]), object)
    for begin in range(0, len(y), EXACT_ROWS):
        part = y[begin:begin + EXACT_ROWS].astype(np.float64)
        total += (part.T @ part).astype(np.int64)
    return total


def _summed(vectors: DataFrame, part, dims: int, kind: str) -> np.ndarray:
    """The sum of ``part`` (a matrix of ``dims`` columns for some vectors) over all vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                new = part(batch["vector"])
                total = new if total is None else total + new
        if total is not None:
            values = total.ravel().tolist()
            yield pa.RecordBatch.from_pydict({
                "at": np.arange(len(values)),
                "value": values if kind == "double" else pa.array(map(Decimal, values), pa.decimal128(38, 0))})

    sums = vectors.mapInArrow(run, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(len(sums), np.float64 if kind == "double" else object)
    for r in sums:
        out[r.at] = r.value if kind == "double" else int(r.value)
    return out.reshape(-1, dims)


def _vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col(vector_col).cast("array<double>")
    return rows.select(F.col(id_col).alias("id"), vector.alias("vector")).where(usable(F.col("vector")))


def fit_whitening(rows: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Learn the whitening from all vectors.

    Vectors that are null, or hold an entry that is null or not finite, are left out; shorter ones count as ending
    in zeros. Two passes over the rows: their sum, then their products around the mean. Only matrices of the
    vectors' length reach the driver.
    """
    vectors = _vectors(rows, vector_col, vector_col).select("vector")
    dims = width(vectors, "vector")

    def ones_and_sums(column: pa.Array) -> np.ndarray:
        x = _integers(column, dims)
        return np.concatenate([[len(x)], x.sum(axis=0)]).astype(object)[None, :]

    sums = _summed(vectors, ones_and_sums, dims + 1, "decimal(38,0)") if dims else np.zeros((0, 1), object)
    if not len(sums):
        empty = np.zeros(0)
        return Whitening(0, empty, empty, np.zeros((0, 0)), empty, empty)
    n, total = sums[0, 0], sums[0, 1:]
    centre = np.array([(2 * s + n) // (2 * n) for s in total], np.int64)
    rest = total - n * centre.astype(object)
    products = _summed(vectors, lambda column: _products(_integers(column, dims) - centre), dims, "decimal(38,0)")
    spread = n * products - np.outer(rest, rest)  # the covariance times the square of n, exact
    trace = int(np.trace(spread))
    if not trace:
        none = np.zeros(min(components, dims))
        return Whitening(n, centre, rest, np.zeros((dims, len(none))), none, none)
    share = np.array([[np.longdouble(str(v)) for v in row] for row in spread]) / np.longdouble(str(trace))
    values, vectors_ = eigenvectors(share)
    values = np.where(values > NO_VARIANCE, values, 0)[:components].astype(np.float64)
    return Whitening(n, centre, rest, vectors_[:, :components].astype(np.float64),
                     values * (trace / n**2), values)


def identity_error(rows: DataFrame, model: Whitening, vector_col: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity: its largest difference.

    Components without variance are left out; without any other, 0.
    """
    has = model.variances > 0
    if not has.any():
        return 0.0
    dims = len(model.centre)

    def products(column: pa.Array) -> np.ndarray:
        z = model.whiten(_integers(column, dims))[:, has]
        return z.T @ z

    found = _summed(_vectors(rows, vector_col, vector_col), products, int(has.sum()), "double") / model.n
    return float(np.abs(found - np.eye(len(found))).max())


def whiten(rows: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every vector on the components: the id, ``deviation`` and ``whitened``, an array of double.

    ``deviation`` is the squared length of n times the vector less the sum of all vectors, an exact whole number (null
    beyond 64 bits). An entry of ``whitened`` is null where the component has no variance. Vectors that are null or hold
    an entry that is null or not finite have no row; repeated rows have one each.
    """
    dims = len(model.centre)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _integers(batch["vector"], dims)
            z = model.whiten(x)
            values = pa.array(z.ravel(), from_pandas=True)
            offsets = np.arange(len(x) + 1, dtype=np.int32) * z.shape[1]
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "deviation": pa.array(model.deviations(x), pa.int64()),
                                              "whitened": pa.ListArray.from_arrays(offsets, values)})

    kind = rows.schema[id_col].dataType.simpleString()
    return _vectors(rows, id_col, vector_col).mapInArrow(
        run, f"id {kind}, deviation long, whitened array<double>").withColumnRenamed("id", id_col)
