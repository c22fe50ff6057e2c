"""Whitening of integer vectors by pivoted Cholesky factors and one-sided Jacobi rotations.

The scatter of the centred vectors is summed over partitions. Its Cholesky factor, with the largest remaining
diagonal entry as the next pivot, is triangular; Jacobi rotations act directly on the factor's columns until they are
orthogonal. Their squared lengths are then the eigenvalues of the scatter and their directions the components, so
no matrix is multiplied again and small eigenvalues keep their relative precision.

Vectors are centred before they are multiplied: first on the whole number next to the mean, which is exact, and then
by the fraction that is left. Components without spread have no whitened value, so there may be fewer than asked for;
a table of no vectors, or of equal ones, has none at all. Repeated rows count as often as they occur.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.llm.vectors import matrix

#: Share of the largest diagonal entry under which what remains of the scatter is rounding.
NO_SPREAD = 1e-13
MAX_SWEEPS = 60
#: Rows that are multiplied at once.
ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """Number of vectors, their sums, and components (rows) by falling variance."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def centre(self) -> np.ndarray:
        """The whole number next to the mean of each dimension."""
        return np.array([(2 * total + self.n) // (2 * self.n) for total in self.sums], np.int64)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        centre = self.centre
        left = np.array([total - self.n * int(middle) for total, middle in zip(self.sums, centre, strict=True)], float) / self.n
        return ((vectors - centre) - left) @ self.components.T / np.sqrt(self.variances)


def products(rows: DataFrame, column: str, centre: np.ndarray) -> np.ndarray:
    """Sum over all rows of (vector - centre) times its transpose."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                centred = (matrix(batch.column(column).slice(start, ROWS)) - centre).astype(float)
                total = total + centred.T @ centred
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"row": np.arange(len(total), dtype=np.int32), "sums": [*total]})

    # Entry by entry, so that Spark adds up the tasks' matrices wherever they lie.
    parts = rows.select(column).mapInArrow(run, "row int, sums array<double>").select("row", F.posexplode("sums").alias("at", "x"))
    cells = parts.groupBy("row", "at").agg(F.sum("x").alias("x")).collect()
    size = math.isqrt(len(cells))
    total = np.zeros((size, size))
    for row, at, x in cells:
        total[row, at] = x
    return total


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor L (rows in the scatter's order, one column per pivot) with L times its transpose equal to the scatter."""
    left, columns = np.diag(scatter).astype(float).copy(), []
    least = NO_SPREAD * max(left.max(initial=0), 0)
    while len(columns) < len(scatter) and left.max() > least:
        pivot = int(left.argmax())
        column = scatter[:, pivot] - sum((own * own[pivot] for own in columns), np.zeros(len(scatter)))
        column /= math.sqrt(left[pivot])
        column[left == -np.inf] = 0  # rows that were pivots stay triangular
        columns.append(column)
        left -= column ** 2
        left[pivot] = -np.inf
    return np.array(columns).reshape(-1, len(scatter)).T


def jacobi(factor: np.ndarray) -> np.ndarray:
    """The factor after rotations of pairs of columns that make all of them orthogonal."""
    columns = factor.copy()
    n = columns.shape[1]
    players = np.arange(n + n % 2)  # a column of its own for an odd number sits out
    for _ in range(MAX_SWEEPS):
        worst = 0.0
        for _ in range(len(players) - 1):  # every column meets every other once
            left, right = players[:len(players) // 2], players[len(players) // 2:][::-1]
            paired = (left < n) & (right < n)
            p, q = left[paired], right[paired]
            x, y = columns[:, p], columns[:, q]
            a, b, both = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            scale = np.sqrt(a * b)
            turning = np.abs(both) > 1e-16 * scale
            worst = max(worst, float((np.abs(both[turning]) / scale[turning]).max(initial=0)))
            zeta = (b - a) / np.where(turning, 2 * both, 1)
            tangent = np.where(turning, np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.sqrt(1 + zeta ** 2)), 0)
            cosine = 1 / np.sqrt(1 + tangent ** 2)
            columns[:, p], columns[:, q] = cosine * (x - tangent * y), cosine * (y + tangent * x)
            players = np.concatenate([players[:1], players[-1:], players[1:-1]])
        if worst < 1e-15:
            break
    return columns


def fit(rows: DataFrame, column: str, most: int) -> Whitening | None:
    """Up to `most` components of the integer vectors in `column`, all of one length; None if there are no rows."""
    sums = (rows.select(F.posexplode(column).alias("at", "x")).groupBy("at")
            .agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("total"), F.count("*").alias("n")).orderBy("at").collect())
    if not sums:
        return None
    n, totals = sums[0].n, [int(row.total) for row in sums]
    model = Whitening(n, totals, np.zeros((0, len(totals))), np.zeros(0), 0.0)
    left = np.array([total - n * int(middle) for total, middle in zip(totals, model.centre, strict=True)], float)
    scatter = products(rows, column, model.centre) - np.outer(left, left) / n
    rotated = jacobi(pivoted_cholesky(scatter))
    lengths = np.sqrt((rotated ** 2).sum(axis=0))
    order = [at for at in np.argsort(-lengths, kind="stable")[:most] if lengths[at] > 0]
    return Whitening(n, totals, (rotated[:, order] / lengths[order]).T, lengths[order] ** 2 / n, float(np.trace(scatter)) / n)


def whiten(rows: DataFrame, column: str, model: Whitening, key: str = "vec_id") -> DataFrame:
    """Key, `whitened` (a value per component) and `deviation`: the squared length of n * vector - sums, exactly."""
    centre = model.centre
    left = [total - model.n * int(middle) for total, middle in zip(model.sums, centre, strict=True)]
    constant, n = sum(x * x for x in left), model.n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(column))
            centred = vectors - centre
            farthest = int(np.abs(centred).max(initial=0)) * centred.shape[1]
            centred = centred.astype(np.int64 if farthest * max(farthest, n) < 1 << 62 else object)
            squares, mixed = (centred * centred).sum(axis=1), centred @ np.array(left, centred.dtype)
            exact = [Decimal(n * n * int(a) - 2 * n * int(b) + constant) for a, b in zip(squares, mixed, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array([*model.apply(vectors)], pa.list_(pa.float64())),
                                              pa.array(exact, pa.decimal128(38, 0))], names=[key, "whitened", "deviation"])

    kind = dict(rows.dtypes)[key]
    return rows.select(key, column).mapInArrow(run, f"{key} {kind}, whitened array<double>, deviation decimal(38,0)")


def identity_error(whitened: DataFrame, model: Whitening) -> float:
    """Largest entry, without sign, of the whitened vectors' covariance minus the identity."""
    size = len(model.variances)
    return float(np.abs(products(whitened, "whitened", np.zeros(size)) / model.n - np.eye(size)).max()) if size else 0.0
