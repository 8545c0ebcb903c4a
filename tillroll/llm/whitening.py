"""Whitening of embeddings through the singular values of their centred rows.

Whitened vectors have no correlation between their components and the same
spread in each, which makes distances comparable across directions.

1. Tasks turn blocks of centred rows into triangles by QR decomposition. A
   triangle has the same inner products as its rows, so triangles are stacked
   and decomposed again until one is left, of the size of one vector squared.
2. Householder reflections make that triangle bidiagonal.
3. The differential qd algorithm with shifts (dqds) finds its singular values,
   small ones as accurately as large ones.
4. Twisted factorisations give the direction that belongs to each of the
   largest ones. Where singular values are nearly equal, directions are
   separated by inverse iteration.

The covariance itself is never formed, so nothing is lost by squaring.

Vectors are compared and summed in fixed point: an entry counts as the number
of whole ``1/steps`` in it. The fit uses every distinct vector once, so that
copies don't bend the directions.

Vectors that are null, empty, or hold null or non-finite entries, or entries of
2^40 or more, take no part. Of several lengths, the commonest counts (the
longer of equally common ones), and other vectors take no part. Directions in
which the vectors don't differ can't be whitened and are left out, so a table
of equal vectors has none. Extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize

EPS = np.finfo(float).eps
#: Tasks that stack the triangles of all blocks before the last one does.
STACKS = 32


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: subtract ``sums / n``, then multiply by ``directions`` over the square roots of ``variances``."""

    n: int
    sums: list[int]
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float

    def apply(self, rows: np.ndarray) -> np.ndarray:
        centred = rows - np.array([s / self.n for s in self.sums])
        return centred @ self.directions / np.sqrt(self.variances)


def bidiagonalise(triangle: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right-hand rotation of a square matrix, by Householder reflections."""
    a, size = triangle.copy(), len(triangle)
    right = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        length = np.linalg.norm(x)
        if length == 0:
            return None
        v = x / length
        v[0] += math.copysign(1, v[0])
        return v / np.linalg.norm(v)

    for i in range(size):
        if (v := reflector(a[i:, i])) is not None:
            a[i:, i:] -= 2 * np.outer(v, v @ a[i:, i:])
        if i < size - 2 and (v := reflector(a[i, i + 1 :])) is not None:
            a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ v, v)
            right[:, i + 1 :] -= 2 * np.outer(right[:, i + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _shifted(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One qd transform; also the pivots, which are all positive as long as the shift is below every squared singular value."""
    d, new_q, new_e, pivots = q[0] - shift, [], [], []
    for i in range(len(e)):
        pivots.append(d)
        new_q.append(d + e[i])
        ratio = q[i + 1] / new_q[i]
        new_e.append(e[i] * ratio)
        d = d * ratio - shift
    return [*new_q, d], new_e, [*pivots, d]


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix without zeros on its diagonal, largest first."""
    q, e = (diagonal**2).tolist(), (upper**2).tolist()
    found, moved = [], 0.0
    while q:
        if len(q) == 1 or e[-1] <= EPS**2 * (moved + q[-1]):
            found.append(moved + q.pop())
            if e:
                e.pop()
            if len(q) > 1 and q[0] * 1.5 < q[-1]:  # the small end must be last
                q.reverse()
                e.reverse()
            continue
        # without a shift, the inverses of the pivots add up to the inverse's trace: 1 / sum is below every value left
        q, e, pivots = _shifted(q, e, 0.0)
        shift = 1 / sum(1 / max(p, 1e-300) for p in pivots)
        while shift > 0:
            next_q, next_e, pivots = _shifted(q, e, shift)
            if min(pivots) >= 0 and next_q[-1] >= 0:
                q, e, moved = next_q, next_e, moved + shift
                break
            shift = shift * 0.9 if shift > EPS * (moved + q[-1]) else 0.0
    return np.sort(found)[::-1]


class Twisted:
    """``B'B - value`` for an upper bidiagonal ``B``, factored from both ends towards the row where the ends meet best."""

    def __init__(self, diagonal: np.ndarray, upper: np.ndarray, value: float):
        size, tiny = len(diagonal), 1e-300 + EPS**2 * value
        safe = lambda x: x if abs(x) > tiny else math.copysign(tiny, x)
        d, low = (diagonal**2).tolist(), (upper / diagonal[:-1]).tolist()
        self.down, self.up = [0.0] * (size - 1), [0.0] * (size - 1)
        self.pivot_down, self.pivot_up = [0.0] * size, [0.0] * size
        s, p = [-value] * size, [d[-1] - value] * size
        for i in range(size - 1):
            self.pivot_down[i] = safe(s[i] + d[i])
            self.down[i] = d[i] * low[i] / self.pivot_down[i]
            s[i + 1] = self.down[i] * low[i] * s[i] - value
        for i in range(size - 2, -1, -1):
            self.pivot_up[i + 1] = safe(d[i] * low[i] ** 2 + p[i + 1])
            ratio = d[i] / self.pivot_up[i + 1]
            self.up[i] = low[i] * ratio
            p[i] = p[i + 1] * ratio - value
        middle = [s[i] + p[i] + value for i in range(size)]
        self.at = min(range(size), key=lambda i: abs(middle[i]))
        self.middle = safe(middle[self.at])

    def outward(self, z: np.ndarray) -> np.ndarray:
        """Solve with the transposed factor, from the meeting row towards both ends."""
        for i in range(self.at - 1, -1, -1):
            z[i] -= self.down[i] * z[i + 1]
        for i in range(self.at, len(z) - 1):
            z[i + 1] -= self.up[i] * z[i]
        return z / np.linalg.norm(z)

    def direction(self) -> np.ndarray:
        start = np.zeros(len(self.pivot_up))
        start[self.at] = 1
        return self.outward(start)

    def solve(self, b: np.ndarray) -> np.ndarray:
        y = b.copy()
        for i in range(self.at):
            y[i + 1] -= self.down[i] * y[i]
        for i in range(len(y) - 1, self.at, -1):
            y[i - 1] -= self.up[i - 1] * y[i]
        pivots = np.array([*self.pivot_down[: self.at], self.middle, *self.pivot_up[self.at + 1 :]])
        return self.outward(y / pivots)


def directions_of(triangle: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values, and unit directions of the largest ones that aren't zero, as columns."""
    size = len(triangle)
    scale = np.abs(triangle).max(initial=0)
    if scale == 0:
        return np.zeros(size), np.zeros((size, 0))
    diagonal, upper, right = bidiagonalise(triangle / scale)
    floor = EPS**2 * np.abs(diagonal).max()  # far below what the first decomposition can tell from zero
    diagonal = np.where(np.abs(diagonal) > floor, diagonal, max(floor, 1e-150))
    values = squared_singular_values(diagonal, upper)
    rng, found = np.random.default_rng(1), []
    for k in range(min(components, size)):
        if values[k] <= (size * EPS) ** 2 * values[0]:
            break
        near = [found[j] for j in range(k) if values[j] - values[k] < 1e-3 * values[0]]
        z = Twisted(diagonal, upper, values[k]).direction()
        if near:
            # a little beside the value, where no pivot vanishes
            twisted = Twisted(diagonal, upper, values[k] * (1 + 256 * EPS))
            basis = np.stack(near)
            z -= basis.T @ (basis @ z)
            if np.linalg.norm(z) < 0.1:
                z = rng.normal(size=size)
            for _ in range(4):
                z = twisted.solve(z / np.linalg.norm(z))
                for _ in range(2):
                    z -= basis.T @ (basis @ z)
                    z /= np.linalg.norm(z)
        found.append(z)
    vectors = right @ np.stack(found, axis=1)
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), range(vectors.shape[1])])
    return values * scale**2, vectors * signs


def fixed_point(vector: Column, steps: int) -> Column:
    """Whole ``1/steps`` in each entry, or null if the vector can't take part."""
    small = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float(2**40)))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("long"))
    return F.when((F.size(vector) > 0) & small, whole)


def _stack(frames: Iterator[pd.DataFrame], size: int, mean: np.ndarray) -> Iterator[pd.DataFrame]:
    triangle = np.zeros((0, size))
    for frame in frames:
        if len(frame):
            rows = np.stack(frame["row"].to_numpy()) - mean
            triangle = np.linalg.qr(np.concatenate([triangle, rows]), mode="r")
    if len(triangle):
        yield pd.DataFrame({"row": list(triangle)})


def triangle_of(rows: DataFrame, size: int, mean: np.ndarray) -> np.ndarray:
    """Upper triangle with the inner products of all centred ``row`` values."""
    done = rows.mapInPandas(lambda frames: _stack(frames, size, mean), "row array<double>")
    for tasks in (STACKS, 1):
        done = done.repartition(tasks).mapInPandas(lambda frames: _stack(frames, size, 0.0), "row array<double>")
    found = np.array([r.row for r in done.collect()]).reshape(-1, size)  # at most one row an entry of the vectors
    return np.linalg.qr(np.concatenate([found, np.zeros((size, size))]), mode="r")


def fit_whitening(fit: DataFrame, components: int) -> Whitening | None:
    """The whitening of distinct fixed-point vectors of one length in column ``x``; None if there are none."""

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                sums = np.stack(frame["x"].to_numpy()).sum(axis=0)
                yield pd.DataFrame({"at": range(-1, len(sums)), "total": [len(frame), *sums.tolist()]})

    totals = fit.select("x").mapInPandas(add, "at int, total long").groupBy("at").agg(F.sum("total").alias("total"))
    found = {r["at"]: r["total"] for r in totals.collect()}  # one row an entry of the vectors
    if not found:
        return None
    n, sums = found[-1], [found[i] for i in range(len(found) - 1)]
    mean = np.array([s / n for s in sums])
    triangle = triangle_of(fit.select(F.col("x").cast("array<double>").alias("row")), len(sums), mean)
    values, vectors = directions_of(triangle, components)
    return Whitening(n, sums, values[: vectors.shape[1]] / n, vectors, float(values.sum()) / n)


def fixed_point_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", steps: int = 256
) -> tuple[DataFrame, DataFrame]:
    """(vec_id, x) of all vectors that take part, and the distinct ``x`` among them, written once for several uses."""
    rows = vectors.select(F.col(vec_id).alias("vec_id"), fixed_point(F.col(vector), steps).alias("x")).where(F.col("x").isNotNull())
    distinct = materialize(rows.select("x").distinct(), "distinct-vectors")
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return rows, distinct
    usual = F.size("x") == lengths["size"]
    return rows.where(usual), distinct.where(usual)


def whiten(rows: DataFrame, model: Whitening, column: str = "whitened") -> DataFrame:
    """``rows`` with the whitened vector of their ``x``, strongest direction first."""

    @F.pandas_udf("array<double>")
    def apply(x: pd.Series) -> pd.Series:
        return pd.Series(list(model.apply(np.stack(x.to_numpy())))) if len(x) else pd.Series([], dtype=object)

    return rows.withColumn(column, apply("x"))


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened fit vectors and the identity."""
    k = len(model.variances)

    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                w = model.apply(np.stack(frame["x"].to_numpy()))
                yield pd.DataFrame({"at": range(k * k), "total": (w.T @ w).ravel()})

    totals = fit.select("x").mapInPandas(products, "at int, total double").groupBy("at").agg(F.sum("total").alias("total"))
    covariance = np.zeros(k * k)
    for r in totals.collect():  # one row a pair of components
        covariance[r["at"]] = r["total"] / model.n
    return float(np.abs(covariance.reshape(k, k) - np.eye(k)).max(initial=0))
