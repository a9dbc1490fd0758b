"""Whitening of embeddings: uncorrelated components of variance one.

The covariance is taken over all vectors at once.  Every entry becomes a whole
number of steps of 1/64, so counts, sums and the scatter around the mean are
exact integers, whatever the order in which tasks are summed.  The small matrix
that is left is factorised by Cholesky with pivoting, which also finds its rank,
and the triangular factor is made orthogonal column by column by Jacobi
rotations.  The lengths of the rotated columns give the eigenvalues and their
directions the components, without ever forming products of the factor, so small
eigenvalues keep their digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_dir

STEPS = 64  # whole steps per unit
OFFSET = 1_000_000  # added to every whole number of steps
MAX_LONG = (1 << 63) - 1

BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the vectors it was fitted on."""

    n: int
    sums: list[int]  # of each dimension
    components: np.ndarray  # one unit vector per column, by falling eigenvalue
    eigenvalues: np.ndarray
    total: float  # variance over all dimensions

    @property
    def centre(self) -> np.ndarray:
        """The whole part of each dimension's mean."""
        return np.array([s // self.n for s in self.sums], np.int64)

    def apply(self, steps: np.ndarray) -> np.ndarray:
        """The whitened components of vectors of whole numbers, one vector per row."""
        rest = np.array([s % self.n / self.n for s in self.sums])
        return ((steps - self.centre) - rest) @ self.components / np.sqrt(self.eigenvalues)

    def deviations(self, steps: np.ndarray) -> list[int]:
        """The exact sum over dimensions of (n * entry - sum)**2 of each vector."""
        rest = np.array([s % self.n for s in self.sums], np.int64)
        apart = steps - self.centre
        wide = (int(np.abs(apart).max(initial=0)) + 1) * self.n
        if len(rest) * wide * wide > MAX_LONG:
            apart, rest = apart.astype(object), rest.astype(object)
        return ((self.n * apart - rest) ** 2).sum(axis=1).tolist()


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor L with L @ L.T = ``scatter``, its rows in the given order and as many columns as its rank.

    At each step the dimension with the most variance left comes next.  What is
    left below the rounding error of the whole counts as nothing.
    """
    left, columns = np.diag(scatter).copy(), []
    least = len(left) * np.finfo(float).eps * left.max(initial=0)
    for _ in range(len(left)):
        pivot = int(np.argmax(left))
        if left[pivot] <= least:
            break
        earlier = np.array(columns).reshape(-1, len(left))
        column = (scatter[:, pivot] - earlier[:, pivot] @ earlier) / np.sqrt(left[pivot])
        column[left == -np.inf] = 0
        columns.append(column)
        left = np.where(left == -np.inf, left, left - column**2)
        left[pivot] = -np.inf
    return np.array(columns).reshape(-1, len(left)).T


def jacobi(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared column lengths and unit columns of ``factor`` once rotations have made its columns orthogonal.

    A sweep rotates every pair of columns once, half of the columns with the
    other half at a time.
    """
    columns = factor.T.copy()
    n = len(columns)
    ring = np.arange(n + n % 2)
    for _ in range(60):
        turned = 0.0
        for _ in range(len(ring) - 1):
            a, b = ring[: len(ring) // 2], ring[::-1][: len(ring) // 2]
            real = (a < n) & (b < n)  # an odd number of columns leaves one without a partner
            a, b = a[real], b[real]
            p, q = columns[a], columns[b]
            pp, qq, pq = ((x * y).sum(axis=1) for x, y in ((p, p), (q, q), (p, q)))
            turned = max(turned, float(np.max(np.abs(pq) / np.sqrt(pp * qq), initial=0)))
            with np.errstate(divide="ignore", over="ignore"):
                slope = (qq - pp) / (2 * pq)
                tangent = np.where(pq == 0, 0, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)))
            cosine = 1 / np.hypot(1, tangent)
            sine = cosine * tangent
            columns[a] = cosine[:, None] * p - sine[:, None] * q
            columns[b] = sine[:, None] * p + cosine[:, None] * q
            ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])
        if turned < 1e-15 * max(1, len(factor)):
            break
    else:
        raise ArithmeticError("the rotations did not make the columns orthogonal")
    squares = (columns**2).sum(axis=1)
    order = np.argsort(-squares, kind="stable")
    return squares[order], (columns[order] / np.sqrt(squares[order])[:, None]).T


def usable(vector: Column) -> Column:
    """Whether a vector has entries, and none of them is null, infinite or not a number."""
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, fine), F.lit(False))


def _steps(vectors: pd.Series) -> np.ndarray:
    scaled = np.floor(np.stack(vectors.to_list()).astype(np.float64) * STEPS)
    if np.abs(scaled).max(initial=0) >= 1 << 53:
        raise ValueError("an entry is too large to be told apart from its neighbours in steps of 1/64")
    return scaled.astype(np.int64) + OFFSET


def _in_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK_ROWS):
            yield batch.iloc[at : at + BLOCK_ROWS]


def _totals(vectors: DataFrame, measure: Callable[[pd.Series], np.ndarray]) -> dict[int, int]:
    """Exact sums of what ``measure`` returns per block of vectors, by place in its result.

    Tasks send one row per place, so the driver gets as many rows as the result has places.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for block in _in_blocks(batches):
            total = total + measure(block["vector"]).astype(object)
        if not isinstance(total, int):
            # two halves, as a sum over all tasks may pass the range of a long
            yield pd.DataFrame({"place": range(len(total)), "high": [int(t) >> 31 for t in total], "low": [int(t) & 0x7FFFFFFF for t in total]})

    parts = vectors.mapInPandas(add, "place int, high long, low long").groupBy("place").agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
    return {r.place: (r.high << 31) + r.low for r in parts.collect()}


def fit(vectors: DataFrame, most: int | None = None) -> Whitening | None:
    """Fit on all rows of ``vectors`` (vector), which must be usable and equally long.

    Returns up to ``most`` components, and none for directions in which the
    vectors don't vary.  Without rows there is nothing to fit: None.
    """
    sums = _totals(vectors, lambda v: np.append(_steps(v).sum(axis=0), len(v)))
    if not sums:
        return None
    size, n = len(sums) - 1, sums[len(sums) - 1]
    sums = [sums[k] for k in range(size)]
    centre = np.array([s // n for s in sums], np.int64)

    def scatter(block: pd.Series) -> np.ndarray:
        apart = _steps(block) - centre
        if len(apart) * int(np.abs(apart).max()) ** 2 < 1 << 53:
            apart = apart.astype(float)  # still exact, and much faster
        else:
            apart = apart.astype(object)
        return (apart.T @ apart)[np.triu_indices(size)]

    found = _totals(vectors, scatter)
    rest = [s % n for s in sums]
    covariance = np.zeros((size, size))
    for place, (i, j) in enumerate(zip(*np.triu_indices(size))):
        covariance[i, j] = covariance[j, i] = (n * found[place] - rest[i] * rest[j]) / n**2
    eigenvalues, components = jacobi(pivoted_cholesky(covariance))
    return Whitening(n, sums, components[:, :most], eigenvalues[:most], float(np.trace(covariance)))


def whiten(embeddings: DataFrame, most: int = 32, key: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, Whitening | None]:
    """Whiten all usable vectors: one row each with its key, ``whitened`` and ``deviation``, and the fit.

    Rows whose vector is null, empty or holds null or non-finite entries are
    left out; repeated rows stay.  All other vectors must be equally long, or an
    error says so.  ``deviation``, the exact squared distance from the mean in
    units of steps / n, is null where it doesn't fit a long.  If the vectors
    don't vary there are no components and ``whitened`` is empty.
    """
    good = embeddings.filter(usable(F.col(vector))).select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    lengths = good.agg(F.min(F.size("vector")).alias("least"), F.max(F.size("vector")).alias("most")).first()
    if lengths.least != lengths.most:
        raise ValueError(f"vectors of {lengths.least} to {lengths.most} entries can't be whitened together")
    model = fit(good.select("vector"), most)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _in_blocks(batches):
            steps = _steps(block["vector"])
            apart = pd.array([d if d <= MAX_LONG else None for d in model.deviations(steps)], "Int64")
            yield pd.DataFrame({key: block["key"], "deviation": apart, "whitened": list(model.apply(steps))})

    kind = embeddings.schema[key].dataType.simpleString()
    return good.mapInPandas(project, f"{key} {kind}, deviation long, whitened array<double>"), model


def identity_error(whitened: DataFrame) -> float:
    """The largest entry of the covariance of ``whitened`` less the identity, without its sign."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for batch in filter(len, batches):
            w = np.column_stack([np.stack(batch["whitened"].to_list()), np.ones(len(batch))])
            total = total + w.T @ w
        if not isinstance(total, float):
            yield pd.DataFrame({"place": range(total.size), "total": total.ravel()})

    rows = whitened.select("whitened").mapInPandas(add, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).collect()
    if not rows:
        return 0.0
    size = int(len(rows) ** 0.5)
    total = np.zeros(size * size)
    for r in rows:
        total[r.place] = r.total
    total = total.reshape(size, size) / total[-1]
    covariance = total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1])
    return float(np.abs(covariance - np.eye(size - 1)).max(initial=0))


def whitened_components(embeddings: DataFrame, most: int = 32) -> DataFrame:
    """One row per usable vector and component: vec_id, component (from 1), n, deviation, whitened, explained, identity_error.

    ``explained`` is the component's share of the total variance.  The whitened
    vectors are stored once, and the identity error is measured on them.
    """
    spark, path = embeddings.sparkSession, work_dir(embeddings.sparkSession, "whitened")
    rows, model = whiten(embeddings, most)
    rows.write.parquet(path)
    stored = spark.read.parquet(path)
    shares = [] if model is None else [float(e / model.total) for e in model.eigenvalues]
    error = identity_error(stored)
    spread = stored.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.element_at(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("place") + 1)
    return spread.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"),
    )
