"""Whitening embeddings: uncorrelated components with unit variance.

The covariance of two dimensions follows from variances alone, by polarisation:
2 cov(a, b) = var(a + b) - var(a) - var(b). So tasks only add up squares, of
every dimension and of every sum of two. Embeddings are read as fixed-point
numbers (1/256), all totals are whole numbers of any size, and the result
doesn't depend on how rows are spread over tasks. Only the matrix, of
dimensions by dimensions, reaches the driver, where its eigenvectors are found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.llm.running import written

FRACTION = 256
RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
ROWS_AT_ONCE = 4096


def fixed_point(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the embedding in whole 1/256ths, of vectors without missing or infinite entries."""
    entries = F.transform("embedding", lambda c: c.cast("double"))
    usable = F.forall("entries", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), entries.alias("entries")).where(usable)
        .select("vec_id", F.transform("entries", lambda c: F.floor(c * FRACTION)).alias("x"))
    )


def matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch, in pieces, with its vectors as the rows of a matrix."""
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS_AT_ONCE):
            piece = batch.slice(first, ROWS_AT_ONCE)
            yield piece, piece.column("x").flatten().to_numpy().reshape(piece.num_rows, -1)


def wide(values: np.ndarray, largest: int) -> np.ndarray:
    """The values as they are if results up to ``largest`` fit 64 bits, else as Python's unbounded integers."""
    return values if largest < 1 << 63 else values.astype(object)


def largest(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min()))


def exact_totals(fit: DataFrame, total, keys: str) -> dict[tuple[int, ...], int]:
    """Add up ``total`` (pairs of key and whole number of a matrix) over all rows; numbers travel in two halves."""
    names = keys.split()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for _, x in matrices(batches):
            places, values = total(x)
            sums = values.astype(object) if sums is None else sums + values
        if sums is not None:
            halves = [pa.array([int(v) >> 62 for v in sums], pa.decimal128(38, 0)),
                      pa.array([int(v) & ((1 << 62) - 1) for v in sums], pa.int64())]
            yield pa.record_batch([*(pa.array(p, pa.int32()) for p in places), *halves], [*names, "high", "low"])

    schema = ", ".join(f"{name} int" for name in names)
    sums = fit.mapInArrow(run, f"{schema}, high decimal(38,0), low long").groupBy(*names).agg(
        F.sum("high").alias("high"), F.sum(F.col("low").cast("decimal(38,0)")).alias("low"))
    return {tuple(row[name] for name in names): (int(row["high"]) << 62) + int(row["low"]) for row in sums.collect()}


def plain_sums(x: np.ndarray):
    return [np.arange(x.shape[1])], wide(x, largest(x) * len(x)).sum(axis=0)


def squared_sums(middle: np.ndarray):
    """Squares of every dimension, less its middle, and of the sums of every two."""

    def total(x: np.ndarray):
        y = wide(x, 2 * largest(x)) - middle
        y = wide(y, len(x) * (2 * largest(y)) ** 2)
        one, other = np.triu_indices(x.shape[1])
        values = []
        for a in range(x.shape[1]):
            both = y[:, a:] + y[:, a : a + 1]
            both[:, 0] = y[:, a]
            values.append((both * both).sum(axis=0))
        return [one, other], np.concatenate(values)

    return total


def covariance(fit: DataFrame, n: int, sums: np.ndarray, middle: np.ndarray) -> np.ndarray:
    """Covariance matrix (divisor ``n``) of the fit list, each entry rounded once from its exact value."""
    dimensions = len(sums)
    squares = exact_totals(fit, squared_sums(middle), "one other")
    rest = [int(s) - n * int(m) for s, m in zip(sums, middle)]  # what the whole-number middle leaves of the mean
    variance = {  # times n squared
        (a, b): n * q - (rest[a] if a == b else rest[a] + rest[b]) ** 2 for (a, b), q in squares.items()}
    result = np.zeros((dimensions, dimensions))
    for (a, b), v in variance.items():
        twice = 2 * v if a == b else v - variance[a, a] - variance[b, b]
        result[a, b] = result[b, a] = twice / (2 * n * n)
    return result


def project(x: np.ndarray, n: int, sums: np.ndarray, middle: np.ndarray, axes: np.ndarray) -> np.ndarray:
    rest = np.array([(int(s) - n * int(m)) / n for s, m in zip(sums, middle)])
    return ((wide(x, 2 * largest(x)) - middle).astype(float) - rest) @ axes


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Sum over dimensions of (n x - S) squared; null where 64 bits can't hold it."""
    away = wide(x, n * largest(x) + largest(sums)) * n - sums
    away = wide(away, x.shape[1] * largest(away) ** 2)
    return [int(v) if v < 1 << 63 else None for v in (away * away).sum(axis=1)]


def whiten(spark: SparkSession, vectors: DataFrame, components: int = 4) -> DataFrame:
    """Project every vector on the ``components`` directions of most variance, each scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``embedding``. Mean and covariance are those
    of the distinct vectors, so copies carry no weight. Returns for each vector
    and component ``whitened``, with ``explained`` (the component's share of
    all variance), ``n`` (distinct vectors), ``deviation`` (squared distance
    from the mean, times n squared and 256 squared) and ``identity_error`` (how far the whitened
    distinct vectors' covariance is from the identity, at most).

    A missing vector, or one with a missing or infinite entry, is left out, as
    are vectors without the most common number of dimensions. Repeated rows and
    rows without an id each have their own result. Where a component has no
    variance, ``whitened`` is null. An empty table gives an empty result.
    """
    x = fixed_point(vectors)
    fit = written(spark, x.select("x").distinct(), "distinct-vectors")
    common = fit.groupBy(F.size("x").alias("dimensions")).count().orderBy(F.desc("count"), F.desc("dimensions")).first()
    if not common or not common["dimensions"]:
        return spark.createDataFrame([], RESULT)
    dimensions, n = common
    fit, x = fit.where(F.size("x") == dimensions), x.where(F.size("x") == dimensions)
    totals = exact_totals(fit, plain_sums, "one")
    sums = [totals[d,] for d in range(dimensions)]
    middle = np.array([(2 * s + n) // (2 * n) for s in sums])
    sums = np.array(sums) if max(map(abs, sums)) < 1 << 63 else np.array(sums, dtype=object)

    matrix = covariance(fit, n, sums, middle)
    values, axes = np.linalg.eigh(matrix)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    axes = axes * np.where(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])] < 0, -1, 1)
    trace = float(np.trace(matrix))
    varied = values > trace * 1e-13
    axes = np.where(varied, axes / np.sqrt(np.where(varied, values, 1)), np.nan)
    explained = [float(v) / trace if trace else None for v in values]
    error = identity_error(fit, n, lambda rows: project(rows, n, sums, middle, axes[:, varied]))
    count = len(values)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in matrices(batches):
            each = pa.array(np.repeat(np.arange(len(rows)), count))
            size = len(each)
            yield pa.record_batch([
                batch.column("vec_id").take(each),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(size, n)),
                pa.array(deviations(rows, n, sums), pa.int64()).take(each),
                pa.array(project(rows, n, sums, middle, axes).ravel(), from_pandas=True),
                pa.array(explained * len(rows), pa.float64()),
                pa.array([error] * size, pa.float64()),
            ], [field.split()[0] for field in RESULT.split(", ")])

    return x.mapInArrow(run, RESULT)


def identity_error(fit: DataFrame, n: int, whitened) -> float | None:
    """Largest entry of the whitened fit list's covariance minus the identity; null if nothing varies."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for _, rows in matrices(batches):
            w = np.column_stack([np.ones(len(rows)), whitened(rows)])
            total = total + w.T @ w
        if np.ndim(total):
            one, other = np.indices(total.shape).reshape(2, -1)
            yield pa.record_batch([pa.array(one), pa.array(other), pa.array(total.ravel())], ["one", "other", "total"])

    sums = fit.mapInArrow(run, "one long, other long, total double").groupBy("one", "other").agg(F.sum("total").alias("total"))
    found = {(row["one"], row["other"]): row["total"] / n for row in sums.collect()}
    size = max(a for a, _ in found) + 1
    gaps = [found[a, b] - found[a, 0] * found[0, b] - (a == b) for a in range(1, size) for b in range(1, size)]
    return max(map(abs, gaps), default=None)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whiten(spark, spark.read.parquet(f"{folder}/embeddings.parquet"))
