"""Decorrelated, unit-variance coordinates of embedding vectors.

Covariances come from squares alone.  Summed over all vectors, the square of a
centred dimension gives its variance, and the square of the sum of two centred
dimensions gives the variance of that sum; half of what the latter exceeds the
two single variances by is their covariance.  Vectors hold whole numbers, so
every sum is exact and large means cost no digits.  Only one total for each pair
of dimensions reaches the driver, where the matrix is put together and solved.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows that are squared at a time, and the largest entries whose squares then fit 64 bits.
BLOCK, SMALL = 4096, 2**23
#: Totals leave a task in two parts, as they may exceed 38 digits.
PART = 2**90


def usable(vector: Column) -> Column:
    """Whether a vector is there, and all of its entries are finite numbers."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad, F.lit(False))


def blocks(lists: pa.Array, length: int | None = None):
    """Places and entries of the vectors of equal length, some rows at a time."""
    lengths = np.array(lists.value_lengths().fill_null(-1))
    for d in np.unique(lengths) if length is None else [length]:
        rows = np.flatnonzero(lengths == d)
        for a in range(0, len(rows) if d > 0 else 0, BLOCK):
            part = rows[a:a + BLOCK]
            yield part, lists.take(pa.array(part)).flatten().to_numpy(zero_copy_only=False).reshape(-1, d)


def centred(x: np.ndarray, centre: list[int]):
    """Differences to ``centre``: 64-bit rows, then rows of Python integers where these could overflow."""
    fits = (np.abs(x - np.array(centre, float)) < SMALL).all(axis=1)
    yield fits, x[fits] - np.array(centre, np.int64)
    if not fits.all():
        yield ~fits, x[~fits].astype(object) - np.array(centre, object)


def totals(vectors: DataFrame, entries) -> DataFrame:
    """``length, entry, high, low, n``: exact sums over all vectors.

    ``entries(x)`` turns vectors of one length into the numbers to be summed.
    Each task adds up its rows first.
    """
    def add_up(batches):
        found: dict[int, list] = {}
        for batch in batches:
            for rows, x in blocks(batch["x"]):
                total = found.setdefault(x.shape[1], [0, 0])
                total[0] += len(rows)
                total[1] = total[1] + sum(e.astype(object) for e in entries(x))
        for d, (n, sums) in found.items():
            high, low = zip(*(divmod(int(s), PART) for s in sums))
            yield pa.record_batch([pa.array([v] * len(sums), pa.int64()) for v in (d, n)] + [
                pa.array(range(len(sums)), pa.int32()), *(pa.array(list(map(str, v))) for v in (high, low))],
                names=["length", "n", "entry", "high", "low"])

    parts = vectors.select("x").mapInArrow(add_up, "length long, n long, entry int, high string, low string")
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")]
    return parts.groupBy("length", "entry").agg(F.sum("n").alias("n"), *exact)


def collected(sums: DataFrame) -> list[int]:
    return [int(r.high) * PART + int(r.low) for r in sums.orderBy("entry").collect()]


def halves(x: np.ndarray):
    """Sums of the upper and lower 32 bits, which together cannot overflow."""
    yield (x >> 32).sum(axis=0).astype(object) << 32
    yield (x & 0xFFFFFFFF).sum(axis=0)


@dataclass
class Whitening:
    """Where the vectors lie, and the directions in which they vary most."""

    n: int
    sums: list[int]
    variances: np.ndarray  # of the components, falling
    components: np.ndarray  # unit vectors, one in each column
    total_variance: float

    @property
    def centre(self) -> list[int]:
        """Whole numbers next to the means."""
        return [s // self.n for s in self.sums]

    @property
    def varies(self) -> np.ndarray:
        """Components with more variance than rounding alone can give."""
        return self.variances > len(self.sums) * np.finfo(float).eps * self.total_variance


def covariance(n: int, rests: list[int], squares: list[int]) -> np.ndarray:
    """The matrix from squared sums around a whole number next to each mean.

    ``rests`` are the sums around those numbers.  n times a square total less the
    squared rest is the square total around the mean itself, times n.
    """
    d = len(rests)
    own = [n * q - r * r for q, r in zip(squares, rests)]
    matrix = np.diag([v / n**2 for v in own])
    for (i, j), q in zip(((i, j) for i in range(d) for j in range(i + 1, d)), squares[d:]):
        matrix[i, j] = matrix[j, i] = (n * q - (rests[i] + rests[j]) ** 2 - own[i] - own[j]) / (2 * n**2)
    return matrix


def fit(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Learn from all vectors in column ``x`` (whole numbers); None if there are none.

    Vectors of another length than most have no place among them and do not
    count; of equally common lengths the largest wins.
    """
    first = totals(vectors, halves)
    kind = first.where("entry = 0").orderBy(F.desc("n"), F.desc("length")).first()
    if kind is None:
        return None
    n, d = kind.n, kind.length
    sums = collected(first.where(F.col("length") == d))
    centre = [s // n for s in sums]

    def squares(x):
        for _, y in centred(x, centre):
            pairs = [((y[:, i:i + 1] + y[:, i + 1:]) ** 2).sum(axis=0) for i in range(d - 1)]
            yield np.concatenate([(y**2).sum(axis=0), *pairs])

    same = vectors.where(F.size("x") == d)
    matrix = covariance(n, [s - n * c for s, c in zip(sums, centre)], collected(totals(same, squares)))
    values, directions = np.linalg.eigh(matrix)
    keep = slice(None, -components - 1, -1)
    directions = directions[:, keep]
    # either sign is right: the largest entry is positive
    directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), range(directions.shape[1])])
    return Whitening(n, sums, np.maximum(values[keep], 0), directions, float(np.trace(matrix)))


def whiten(vectors: DataFrame, learned: Whitening) -> DataFrame:
    """Add ``deviation`` and ``whitened`` to vectors in column ``x``; those of another length are left out.

    ``deviation`` is the exact squared distance to the mean, times n squared
    (null beyond 38 digits).  ``whitened`` has one coordinate for each component,
    null for a component in which nothing varies.
    """
    n, centre = learned.n, learned.centre
    rests = [s - n * c for s, c in zip(learned.sums, centre)]
    varies = learned.varies
    scaled = learned.components / np.sqrt(np.where(varies, learned.variances, np.inf))

    def project(batches):
        for batch in batches:
            for rows, x in blocks(batch["x"], len(centre)):
                deviation, places = np.empty(len(rows), object), np.empty((len(rows), scaled.shape[1]))
                for which, y in centred(x, centre):
                    places[which] = (y.astype(float) - np.array(rests, float) / n) @ scaled
                    # (n y - r)^2, multiplied out so that only whole numbers without a bound are Python's
                    deviation[which] = (n**2 * (y**2).sum(axis=1).astype(object)
                                        - 2 * n * (y.astype(object) @ np.array(rests, object)) + sum(r * r for r in rests))
                yield pa.record_batch([
                    *batch.take(pa.array(rows)).columns,
                    pa.array([str(v) for v in deviation]),
                    pa.array([[v if ok else None for v, ok in zip(p, varies)] for p in places.tolist()],
                             pa.list_(pa.float64()))], [*batch.schema.names, "deviation", "whitened"])

    schema = T.StructType([*vectors.schema, T.StructField("deviation", T.StringType()),
                           T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    return vectors.mapInArrow(project, schema).withColumn("deviation", F.expr("try_cast(deviation as decimal(38,0))"))


def identity_error(whitened: DataFrame, learned: Whitening) -> float:
    """How far the covariance of all whitened vectors is from the identity at most, measured on them."""
    varying = [int(i) for i in np.flatnonzero(learned.varies)]
    pairs = [(i, j) for i in varying for j in varying if i <= j]
    if not pairs:
        return 0.0
    found = whitened.agg(*(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) for i, j in pairs)).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))
