"""Whitening of embeddings by an eigendecomposition that grows vector by vector.

Every task keeps the spectrum of the vectors it has seen.  A further vector
is a rank-one change of their scatter matrix: the new eigenvalues are the
roots of a secular equation, after deflating the directions it leaves alone.
The tasks' spectra are combined by rank-one changes as well.  What comes out
spans the leading directions; passes over all vectors then refine it by
Rayleigh-Ritz until the components are exact to double precision.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.sources.storage import reliable_checkpoint

#: Directions that a task keeps; vectors of at most so many dimensions lose nothing.
RANK = 64
EPS = np.finfo(float).eps


class Spectrum(NamedTuple):
    """Number of vectors, their mean, and eigenvalues (rising) and eigenvectors (columns) of their scatter matrix."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray


class Whitening(NamedTuple):
    """Number of distinct vectors, their exact sums, and the leading components with their variances."""

    n: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray
    total_variance: float
    identity_error: float


def secular_roots(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(z**2 / (d - x))`` for rising, distinct ``d``: the pole nearest to each, and the distance from it.

    All roots are sought at once.  A step solves the function's two-pole
    model around each root, or halves the root's bracket where the model
    leaves it.
    """
    square, n = z * z, len(d)
    right = np.append(d[1:], d[-1] + square.sum())
    half = (right - d) / 2
    nearer_left = 1 + (square / (d - (d + half)[:, None])).sum(1) >= 0
    nearer_left[-1] = True
    pole = np.where(nearer_left, np.arange(n), np.minimum(np.arange(n) + 1, n - 1))
    low, high = np.where(nearer_left, 0, -half), np.where(nearer_left, half, 0)
    high[-1] = 2 * half[-1]
    gaps, lower = d - d[pole][:, None], np.tri(n)
    to_left, to_right = d - d[pole], right - d[pole]
    at = (low + high) / 2
    for _ in range(100):
        near = 1 / (gaps - at[:, None])
        parts = square * near
        value = 1 + parts.sum(1)
        slopes = parts * near
        below = np.einsum("ij,ij->i", slopes, lower)
        above = slopes.sum(1) - below
        found = np.abs(value) <= EPS * n * (1 + np.abs(parts).sum(1))
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        left, beyond = to_left - at, to_right - at
        with np.errstate(all="ignore"):
            a, b, c = (left + beyond) * value - left * beyond * (below + above), left * beyond * value, value - left * below - beyond * above
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            # Beyond the last value there is one pole only.
            step[-1] = left[-1] + below[-1] * left[-1] ** 2 / (value[-1] - left[-1] * below[-1])
        after = at + step
        after = np.where((after > low) & (after < high), after, (low + high) / 2)
        found |= np.abs(after - at) <= 4 * EPS * np.abs(at)
        if found.all():
            break
        at = np.where(found, at, after)
    return pole, at


def _merge_equal(d: np.ndarray, z: np.ndarray, vectors: np.ndarray, least: float) -> None:
    """Rotate neighbours with almost equal values, in place, so that all but one of them are at right angles to the change."""
    for i in np.flatnonzero(np.diff(d) <= least):
        length = np.hypot(z[i], z[i + 1])
        if length:
            c, s = z[i + 1] / length, z[i] / length
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            z[i], z[i + 1] = 0, length


def add_direction(values: np.ndarray, vectors: np.ndarray, w: np.ndarray, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Spectrum of the matrix plus the outer product of ``w`` with itself, cut to its ``rank`` largest values."""
    z = vectors.T @ w
    rest = w - vectors @ z
    more = vectors.T @ rest
    z, rest = z + more, rest - vectors @ more
    beyond, size = np.linalg.norm(rest), np.linalg.norm(w)
    if len(values) < len(w) and beyond > 1e-12 * size:
        values, z = np.concatenate([[0.0], values]), np.concatenate([[beyond], z])
        vectors = np.column_stack([rest / beyond, vectors])
        order = np.argsort(values, kind="stable")
        values, z, vectors = values[order], z[order], vectors[:, order]
    if not size or not len(values):
        return values, vectors
    least = 8 * EPS * max(values[-1], size * size)
    if (np.diff(values) <= least).any():
        vectors = vectors.copy()
        _merge_equal(values, z, vectors, least)
    moved = np.abs(z) * size > least
    if moved.any():
        d = values[moved]
        pole, distance = secular_roots(d, z[moved])
        from_poles = (d[pole] - d[:, None]) + distance  # root j less value i
        gaps = (d - d[:, None])[~np.eye(len(d), dtype=bool)].reshape(len(d), -1)
        # The change whose exact roots these are; it keeps the new vectors at right angles.
        fitted = np.sqrt(np.abs(from_poles[:, -1] * (from_poles[:, :-1] / gaps).prod(1))) * np.sign(z[moved])
        turn = fitted[:, None] / from_poles
        turn /= np.linalg.norm(turn, axis=0)
        values, turned = values.copy(), vectors.copy()
        values[moved], turned[:, moved] = d[pole] + distance, vectors[:, moved] @ turn
        order = np.argsort(values, kind="stable")
        values, vectors = values[order], turned[:, order]
    return values[-rank:], vectors[:, -rank:]


def add_vector(seen: Spectrum, x: np.ndarray, rank: int) -> Spectrum:
    step = x - seen.mean
    n = seen.n + 1
    values, vectors = add_direction(seen.values, seen.vectors, step * np.sqrt(seen.n / n), rank)
    return Spectrum(n, seen.mean + step / n, values, vectors)


def combine(a: Spectrum, b: Spectrum, rank: int) -> Spectrum:
    """Spectrum of both sets of vectors: ``a`` changed by every direction of ``b`` and by the distance of the means."""
    n, step = a.n + b.n, b.mean - a.mean
    changes = [np.sqrt(max(v, 0)) * q for v, q in zip(b.values, b.vectors.T)] + [step * np.sqrt(a.n / n * b.n)]
    values, vectors = reduce(lambda at, w: add_direction(*at, w, rank), changes, (a.values, a.vectors))
    return Spectrum(n, a.mean + step * (b.n / n), values, vectors)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _gather(vectors: DataFrame, per_task: Callable, merge: Callable):
    """Run ``per_task`` over each partition's matrices and merge the results, in groups of bounded number, down to one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result = per_task(_matrix(b.column(0)) for b in batches if b.num_rows)
        if result is not None:
            yield pa.RecordBatch.from_pydict({"task": pa.array([TaskContext.get().partitionId()], pa.int32()), "result": [pickle.dumps(result)]})

    def merged(table: pa.Table) -> pa.Table:
        result = reduce(merge, map(pickle.loads, table.column("result").to_pylist()))
        return pa.table({"task": table.column("task")[:1], "result": [pickle.dumps(result)]})

    parts = vectors.mapInArrow(run, "task int, result binary")
    for groups in (1024, 32):
        parts = parts.groupBy(F.col("task") % groups).applyInArrow(merged, "task int, result binary")
    return reduce(merge, [pickle.loads(r.result) for r in parts.orderBy("task").collect()])


def _spectrum(vectors: DataFrame, rank: int) -> tuple[Spectrum, list[int]]:
    """The spectrum of all vectors and their exact sums, from one pass."""

    def per_task(matrices: Iterator[np.ndarray]) -> tuple[Spectrum, list[int]] | None:
        seen, sums = None, 0
        for x in matrices:
            # In halves of 32 bits no sum overflows.
            sums = sums + (x >> 32).sum(0).astype(object) * (1 << 32) + (x & 0xFFFFFFFF).sum(0).astype(object)
            for row in x.astype(float):
                none = Spectrum(1, row, np.zeros(0), np.zeros((len(row), 0)))
                seen = none if seen is None else add_vector(seen, row, rank)
        return seen and (seen, sums)

    return _gather(vectors, per_task, lambda a, b: (combine(a[0], b[0], rank), a[1] + b[1]))


def _covariance_times(vectors: DataFrame, mean: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, float]:
    """Scatter matrix times ``basis``, and the trace of the scatter matrix, from one pass over all vectors."""

    def per_task(matrices: Iterator[np.ndarray]) -> tuple[np.ndarray, float] | None:
        product, trace = None, 0.0
        for x in matrices:
            centred = x - mean
            part = centred.T @ (centred @ basis)
            product, trace = part if product is None else product + part, trace + float((centred * centred).sum())
        return None if product is None else (product, trace)

    return _gather(vectors, per_task, lambda a, b: (a[0] + b[0], a[1] + b[1]))


def _refine(vectors: DataFrame, start: Spectrum, mean: np.ndarray, n_components: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Leading eigenvalues and eigenvectors of the scatter matrix, and its trace, by Rayleigh-Ritz passes.

    The basis of a further pass holds the best vectors so far, what they
    miss, and their last change.  A basis of all dimensions needs one pass.
    """
    basis, kept, last = np.linalg.qr(start.vectors[:, ::-1])[0], 0, np.inf
    while True:
        product, trace = _covariance_times(vectors, mean, basis)
        small = basis.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        width = max(n_components, basis.shape[1] // 3)
        best = basis @ turn[:, :width]
        missing = product @ turn[:, :width] - best * values[:width]
        error = np.linalg.norm(missing[:, :n_components])
        if basis.shape[1] == len(mean) or error <= 1e-14 * values[0] or error > 0.9 * last and error <= 1e-10 * values[0]:
            return values[:n_components], best[:, :n_components], trace
        change = basis[:, kept:] @ turn[kept:, :width]
        scale = lambda m: m / np.maximum(np.linalg.norm(m, axis=0), np.finfo(float).tiny)
        basis = np.linalg.qr(np.column_stack([best, scale(missing), scale(change)]))[0]
        kept, last = width, error


def on_grid(embeddings: DataFrame, steps: int = 256) -> DataFrame:
    """vec_id and ``x``, the vector in whole steps (``floor(steps * entry)``), of the rows with a usable vector.

    Dropped are vectors that are null or empty, hold null or non-finite
    entries, or differ in length from the commonest length (the longer one
    of two equally common).
    """
    bad = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    usable = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where((F.size("embedding") > 0) & ~bad)
    lengths = usable.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else 0
    return usable.where(F.size("embedding") == length).select("vec_id", F.transform("embedding", lambda c: F.floor(c * steps)).alias("x"))


def fit(vectors: DataFrame, n_components: int = 4, rank: int = RANK) -> Whitening | None:
    """Mean and leading components of the distinct vectors ``x``; None if there are none.

    Components without variance are left out, so there can be fewer than
    ``n_components``, or none if all vectors are alike.
    """
    distinct = reliable_checkpoint(vectors.select("x").distinct())
    if distinct.isEmpty():
        return None
    spectrum, sums = _spectrum(distinct, max(rank, n_components))
    n, sums = spectrum.n, [int(s) for s in sums]
    mean = np.array([s / n for s in sums])
    if not len(spectrum.values):
        return Whitening(n, sums, np.zeros(0), np.zeros((len(mean), 0)), 0.0, 0.0)
    values, components, trace = _refine(distinct, spectrum, mean, n_components)
    real = values > len(mean) * EPS * trace
    variances, components = values[real] / n, components[:, real]
    scaled = components / np.sqrt(variances)
    white = scaled.T @ _covariance_times(distinct, mean, scaled)[0] / n
    return Whitening(n, sums, variances, components, trace / n, float(np.abs(white - np.eye(len(white))).max()))


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Exact ``sum((n * x - sums)**2)`` of each row; None where it is beyond 64 bits."""
    largest = float(n) * max(abs(float(x.max())), abs(float(x.min()))) + max(abs(float(s)) for s in sums)
    if largest * largest * x.shape[1] < 2**62:
        return ((n * x - np.array(sums)) ** 2).sum(1).tolist()
    exact = ((n * x.astype(object) - np.array(sums, object)) ** 2).sum(1)
    return [d if d < 2**63 else None for d in exact]


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """vec_id, ``whitened`` (one double per component) and ``deviation`` from the mean, exact in steps of 1/n, per row."""
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, whitened array<double>, deviation bigint"
    if model is None:
        return vectors.where("false").select("vec_id", F.array().cast("array<double>").alias("whitened"), F.lit(0).cast("long").alias("deviation"))
    mean = np.array([s / model.n for s in model.sums])
    scaled = model.components / np.sqrt(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("x"))
            white = (x - mean) @ scaled
            bounds = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.ListArray.from_arrays(bounds, white.ravel()), pa.array(deviations(x, model.n, model.sums), pa.int64())],
                ["vec_id", "whitened", "deviation"],
            )

    return vectors.select("vec_id", "x").mapInArrow(run, schema)


def whitened_components(embeddings: DataFrame, n_components: int = 4) -> DataFrame:
    """One row per usable vector and component: the whitened value beside the figures of the fit.

    ``embeddings`` holds vec_id and embedding; :func:`on_grid` says which
    rows are usable, and other columns don't count.  Repeated rows come back
    as often, but each distinct vector counts once in the fit.  An empty
    table, or one whose vectors are all alike, gives no rows.
    """
    vectors = on_grid(embeddings)
    model = fit(vectors, n_components)
    rows = whiten(vectors, model).select("vec_id", F.posexplode("whitened").alias("place", "whitened"), "deviation")
    shares = model.variances / model.total_variance if model and len(model.variances) else [0.0]
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*[F.lit(float(s)) for s in shares]), F.col("place")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )
