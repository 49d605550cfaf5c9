"""Whitening of vectors by their leading principal components.

Spark sums up the vectors and then their covariance, which has a fixed size.
Its leading eigenvectors come from a contour integral: a quadrature of solves
with complex shifts filters a few directions down to those whose eigenvalues lie
in an interval, and a Rayleigh-Ritz step separates them.  Inertia counts set the
interval and prove that no eigenvalue in it was missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals.llm.text import stored
from vitals.llm.vector_search import matrix, whole_vectors

SHIFT = 100_000
NODES = 8
"""Quadrature points on half of the contour; the other half is their mirror image."""
ROUNDS = 40
NO_SPREAD = 1e-12
"""Components with less than this share of the largest eigenvalue have no spread to scale."""


def tridiagonal(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of
    the symmetric ``v``, by reflections."""
    a = v.copy()
    for k in range(len(a) - 2):
        x = a[k + 1 :, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(x)
        if length:
            x /= length
            a[k + 1 :] -= 2 * np.outer(x, x @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ x, x)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def above(bands: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the shifted matrix."""
    pivot, found = 1.0, 0
    for d, e in zip(bands[0], np.append(0.0, bands[1])):
        pivot = d - shift - e * e / pivot
        pivot = pivot or -np.finfo(float).tiny ** 0.5
        found += pivot > 0
    return found


def in_interval(v: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues of ``v`` between ``low`` and ``high``, falling, and
    their unit eigenvectors as columns."""
    d = len(v)
    size = min(d, 2 * count + 4)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((d, size)))[0]
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, shares = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (1 - nodes))
    for _ in range(ROUNDS):
        filtered = np.zeros((d, size))
        for turn, share in zip(turns, shares):
            solved = np.linalg.solve((centre + radius * turn) * np.eye(d) - v, basis.astype(complex))
            filtered += 0.5 * share * (radius * turn * solved).real
        frame = np.linalg.qr(filtered)[0]
        values, mixed = np.linalg.eigh(frame.T @ v @ frame)  # Rayleigh-Ritz in the few directions left
        basis, values = frame @ mixed[:, ::-1], values[::-1]
        inside = np.flatnonzero((values > low) & (values <= high))
        error = np.linalg.norm(v @ basis[:, inside] - basis[:, inside] * values[inside], axis=0).max(initial=0)
        if len(inside) == count and error <= 1e-14 * d * high:
            break
    if len(inside) != count:
        raise ArithmeticError(f"found {len(inside)} of {count} eigenvalues between {low} and {high}")
    return values[inside], basis[:, inside]


def leading(v: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``count`` eigenvalues of a covariance, falling, with their unit
    eigenvectors as columns; those without spread are left out."""
    top = float(np.trace(v))
    if not top > 0:
        return np.zeros(0), np.zeros((len(v), 0))
    bands = tridiagonal(v)

    def edge(wanted: Callable[[float], bool], low: float, high: float) -> tuple[float, float]:
        """Close in on where ``wanted`` stops to hold."""
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if wanted(middle) else (low, middle)
            if high - low < 1e-3 * high:
                break
        return low, high

    high = edge(lambda x: above(bands, x) > 0, 0.0, 1.001 * top)[1] * 1.001
    floor = NO_SPREAD * high
    wanted = min(count, above(bands, floor))
    low = floor if above(bands, floor) <= count else edge(lambda x: above(bands, x) >= wanted, floor, high)[0]
    values, vectors = in_interval(v, low, high, above(bands, low))
    return values[:wanted], vectors[:, :wanted]


def summed(rows: DataFrame, add: Callable[[np.ndarray], np.ndarray], size: int, kind: str) -> np.ndarray:
    """The sum over all vectors of ``add``, a flat array of ``size`` numbers.  Each
    task adds up its own vectors, and Spark the tasks, number by number."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((add(batch["v"]) for batch in batches), np.zeros(size, np.int64 if kind == "bigint" else float))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], names=["i", "x"])

    sums = rows.select("v").mapInArrow(part, f"i bigint, x {kind}").groupBy("i").agg(F.sum("x").alias("x")).toArrow()
    out = np.zeros(size, np.int64 if kind == "bigint" else float)
    out[sums["i"].to_numpy()] = sums["x"].to_numpy()
    return out


def squares(distance: np.ndarray) -> pa.Array:
    """Exact sum of squares of each row; null where it does not fit 64 bits."""
    if float(np.abs(distance).max(initial=0)) ** 2 * distance.shape[1] < 2**62:
        return pa.array((distance**2).sum(axis=1))
    exact = [sum(x * x for x in row) for row in distance.tolist()]
    return pa.array([x if x < 2**63 else None for x in exact], pa.int64())


WHITENED = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")


def whiten(embeddings: DataFrame, components: int = 8) -> DataFrame:
    """Project every usable vector on the leading components of all, each scaled
    to variance one.

    Entries become whole numbers, floor(1024 * c) + 100000.  Null vectors and
    those with a null or non-finite entry are left out; a shorter vector counts
    as ending in zeros.  Returns a row for each vector and component: ``n``
    (vectors), ``deviation`` (squared distance of n times the vector from the
    sum of all, null beyond 64 bits), the value, the component's share of all
    variance, and how far the covariance of the values is from the identity.
    Components without variance have no row, so a table of equal vectors, of one
    or of none gives an empty result.  Repeated rows and null ids count like any
    other rows; other columns are left out.
    """
    rows = stored(whole_vectors(embeddings, factor=1024), "whole-vectors")
    n, dims = rows.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    dims = dims or 0

    def whole(vectors: pa.Array) -> np.ndarray:
        return matrix(vectors, dims).astype(np.int64) + SHIFT

    total = summed(rows, lambda v: whole(v).sum(axis=0), dims, "bigint")

    def centred(vectors: pa.Array) -> np.ndarray:
        return (n * whole(vectors) - total) / n

    def products(x: np.ndarray) -> np.ndarray:
        return (x.T @ x).reshape(-1)

    covariance = summed(rows, lambda v: products(centred(v)), dims * dims, "double").reshape(dims, dims) / max(1, n)
    values, vectors = leading((covariance + covariance.T) / 2, components)
    k = len(values)
    if not k:
        return rows.sparkSession.createDataFrame([], WHITENED)
    scaled = vectors / np.sqrt(values)
    spread = summed(rows, lambda v: products(centred(v) @ scaled), k * k, "double").reshape(k, k) / n
    error, share = float(np.abs(spread - np.eye(k)).max()), values / np.trace(covariance)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.num_rows
            each = pa.array(np.repeat(np.arange(size), k))
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"].take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), size)), pa.array(np.full(size * k, n)),
                squares(n * whole(batch["v"]) - total).take(each), pa.array((centred(batch["v"]) @ scaled).reshape(-1)),
                pa.array(np.tile(share, size)), pa.array(np.full(size * k, error)),
            ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select("vec_id", "v").mapInArrow(project, WHITENED)


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings, whitened by their eight leading components."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
