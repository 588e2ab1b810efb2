"""Whitening of vectors: uncorrelated components of variance 1.

The covariance of all vectors is added up on the executors. Its components are
found by spectral divide and conquer: the polar decomposition of the covariance
minus a shift tells apart the directions above and below that shift, which
splits the space into two smaller problems, and so on down to single
directions. Each polar decomposition takes a few dynamically weighted Halley
steps built on QR decompositions (QDWH), so nothing is squared or inverted.
The vectors are then projected where they lie, with the components broadcast.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 8
SCALE, SHIFT = 1024, 100_000      # a number c becomes the whole number floor(1024 * c) + 100,000
EPS = float(np.finfo(float).eps)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: eigenvalues above 0 become 1, those below become -1."""
    n = len(a)
    x = a / max(float(np.linalg.norm(a)), 1e-300)
    low = EPS       # a lower bound of the smallest singular value, driven to 1
    for _ in range(30):
        gap = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + gap)
        first = root + np.sqrt(8 - 4 * gap + 8 * (2 - low**2) / (low**2 * root)) / 2
        second = (first - 1) ** 2 / 4
        third = first + second - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(third) * x, np.eye(n)]))
        after = second / third * x + (first - second / third) / np.sqrt(third) * (q[:n] @ q[n:].T)
        after = (after + after.T) / 2
        step = float(np.linalg.norm(after - x))
        x, low = after, min(1.0, low * (first + second * low**2) / (1 + third * low**2))
        if 1 - low < 10 * EPS and step < EPS ** (1 / 3):
            break
    return x


def split(a: np.ndarray) -> tuple[np.ndarray, int] | None:
    """``(basis, k)``: the first ``k`` columns span directions of ``a`` with larger eigenvalues than the others.

    None if all eigenvalues are equal up to rounding.
    """
    n, size = len(a), float(np.linalg.norm(a))
    diagonal = np.diag(a)
    middle = float(diagonal.mean())
    if np.linalg.norm(a - middle * np.eye(n)) <= 4 * n * EPS * size:
        return None
    random, best = np.random.default_rng(n), None
    spread = float(np.linalg.norm(a - middle * np.eye(n))) / np.sqrt(n)
    for shift in (float(np.median(diagonal)), middle, *(middle + spread * step for step in (0.1, -0.1, 0.3, -0.3, 0.6))):
        above = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        k = round(float(np.trace(above)))
        if not 0 < k < n:
            continue
        basis, _ = np.linalg.qr(above @ random.standard_normal((n, k)))
        basis, _ = np.linalg.qr(above @ basis, mode="complete")
        left = float(np.linalg.norm(basis[:, :k].T @ a @ basis[:, k:]))
        if best is None or left < best[0]:
            best = left, basis, k
        if left <= 10 * n * EPS * size:  # an eigenvalue too close to the shift leaves more
            break
    return None if best is None else best[1:]


def leading_components(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    count = min(count, len(a))
    parts = split(a) if len(a) > 1 and count else None
    if parts is None:
        return np.diag(a)[:count].copy(), np.eye(len(a))[:, :count]
    basis, k = parts
    upper, lower = basis[:, :k], basis[:, k:]
    values, vectors = leading_components(upper.T @ a @ upper, count)
    vectors = upper @ vectors
    if k < count:
        more, others = leading_components(lower.T @ a @ lower, count - k)
        values, vectors = np.append(values, more), np.hstack([vectors, lower @ others])
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def whole_numbers(column: pa.Array, width: int) -> np.ndarray:
    """Rows of whole numbers in steps of 1/1024; shorter rows continue with the number for 0."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(column), width))
    matrix[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(matrix * SCALE) + SHIFT


def added_up(vectors: DataFrame, parts: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum over all vectors of a small matrix per batch of them, one row of it to a reducing task."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + parts(whole_numbers(batch["vector"], width))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total), pa.list_(pa.float64()))],
                                             ["part", "sums"])

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, sums in zip(batch["part"].to_pylist(), batch["sums"], strict=True):
                totals[part] = totals.get(part, 0) + sums.values.to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()),
                                          pa.array(list(totals.values()), pa.list_(pa.float64()))], ["part", "sums"])

    schema = "part bigint, sums array<double>"
    table = (vectors.select("vector").mapInArrow(partial, schema).repartition("part").mapInArrow(reduced, schema)
             .toArrow().sort_by("part"))
    return np.array([s.values.to_numpy() for s in table["sums"]])


@dataclass
class Whitening:
    """What is needed to whiten vectors of one table."""

    count: int               # vectors it was fitted on
    sums: np.ndarray         # their sum per dimension
    variances: np.ndarray    # of the components, falling
    components: np.ndarray   # one column each
    explained: np.ndarray    # each component's share of the variance of all dimensions

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """``[vector, component]``: the whitened components of rows of whole numbers."""
        return (rows - self.sums / self.count) @ self.components / np.sqrt(self.variances)


def fit(vectors: DataFrame, count: int = COMPONENTS) -> Whitening:
    """Fit on all rows of ``vectors(vector)``; the driver holds one number per pair of dimensions.

    Components without variance are left out, since they can't be scaled to 1.
    """
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    if not width:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    sums, counts = added_up(vectors, lambda rows: np.stack([rows.sum(0), np.full(width, len(rows), float)]), width)
    n, mean = int(counts[0]), sums / counts[0]
    covariance = added_up(vectors, lambda rows: (rows - mean).T @ (rows - mean), width) / n
    values, components = leading_components((covariance + covariance.T) / 2, count)
    trace = float(np.trace(covariance))
    some = values > 1e-10 * trace
    return Whitening(n, sums, values[some], components[:, some], values[some] / (trace or 1))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    size = len(model.variances)
    if not size:
        return 0.0

    def moments(rows: np.ndarray) -> np.ndarray:
        white = model.apply(rows)
        return np.vstack([white.T @ white, white.sum(0)])

    found = added_up(vectors, moments, len(model.sums)) / model.count
    return float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(size)).max())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``(vec_id, component, deviation, whitened, explained)``: one row per vector and component, numbered from 1.

    ``deviation`` is the squared distance from the mean times the squared number
    of vectors, exact; null where that exceeds a 64-bit number.
    """
    size = len(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = whole_numbers(batch["vector"], len(model.sums))
            away = model.count * rows.astype(np.int64) - model.sums.astype(np.int64)
            fits = (away.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array((away * away).sum(1), mask=~fits)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(np.repeat(np.arange(len(rows)), size))),
                 pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(rows))),
                 deviation.take(pa.array(np.repeat(np.arange(len(rows)), size))),
                 pa.array(model.apply(rows).ravel()), pa.array(np.tile(model.explained, len(rows)))],
                ["vec_id", "component", "deviation", "whitened", "explained"])

    return vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "vector").mapInArrow(
        run, "vec_id bigint, component int, deviation bigint, whitened double, explained double")


def usable_vectors(table: DataFrame, column: str = "embedding") -> DataFrame:
    """``(vec_id, vector)`` of all rows but those whose vector is null, empty or holds a null or non-finite number.

    Rows that repeat an id or a vector all count.
    """
    sound = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(column) > 0)
    return table.filter(sound).select("vec_id", F.col(column).cast("array<double>").alias("vector"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 8 whitened components of every row of the ``embeddings`` table."""
    vectors = usable_vectors(spark.read.parquet(os.path.join(base_dir, "embeddings.parquet")))
    model = fit(vectors)
    return whiten(vectors, model).select(
        "vec_id", "component", F.lit(model.count).cast("bigint").alias("n"), "deviation", "whitened", "explained",
        F.lit(identity_error(vectors, model)).alias("identity_error"))
