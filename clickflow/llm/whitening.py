"""Whitening of embedding vectors, from variances alone.

Vectors are put on a grid of 1/256, so that all sums are exact whole numbers.  For every
dimension and every pair of dimensions Spark adds up squares: the variance of a pair's sum,
less the variances of its two parts, is twice their covariance.  The principal components
of the matrix so put together turn vectors into coordinates with unit covariance.

The model is fitted to distinct vectors, so copies carry no weight.  Vectors that are null
or hold a null, NaN or infinite entry take no part; those of different lengths are spaces
of their own, each with its own model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.tables import stored

GRID = 256
_SUM = "dimension int, place int, high decimal(38,0), low decimal(38,0)"
_LIMB = 1 << 60
#: Whole numbers up to this size can be doubled, squared and added up a batch at a time in 64 bits.
_SMALL = 1 << 22
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double"


def on_grid(vectors: DataFrame) -> DataFrame:
    """``vec_id, x``: vectors of ``vec_id, embedding`` as whole multiples of 1/256, rounded down."""
    entries = F.col("embedding").cast("array<double>")
    bad = F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & ~bad).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(entries, lambda c: F.floor(c * GRID)).alias("x")
    )


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows of each vector length in column ``x``, and their places in the batch."""
    column = batch["x"]
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    entries, starts = column.flatten().to_numpy(zero_copy_only=False), np.cumsum(sizes) - sizes
    for dimension in np.unique(sizes[sizes > 0]):
        at = np.flatnonzero(sizes == dimension)
        yield at, entries[starts[at, None] + np.arange(dimension)]


def _summed(vectors: DataFrame, terms: Callable[[np.ndarray], np.ndarray]) -> dict[int, list[int]]:
    """Exact sums of ``terms`` over all vectors of each length.

    A task sends one row per term and length.  Sums travel in two parts, as they may have
    more digits than a decimal.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in _matrices(batch):
                totals[x.shape[1]] = totals.get(x.shape[1], 0) + terms(x).astype(object)
        for dimension, total in totals.items():
            high, low = zip(*(divmod(int(t), _LIMB) for t in total), strict=True)
            columns = [pa.array([dimension] * len(total), pa.int32()), pa.array(range(len(total)), pa.int32())]
            columns += [pa.array(part, pa.decimal128(38, 0)) for part in (high, low)]
            yield pa.RecordBatch.from_arrays(columns, ["dimension", "place", "high", "low"])

    added = vectors.select("x").mapInArrow(run, _SUM).groupBy("dimension", "place").agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
    sums: dict[int, list[int]] = {}
    for row in added.orderBy("dimension", "place").collect():  # as many rows as there are pairs of dimensions
        sums.setdefault(row.dimension, []).append(int(row.high) * _LIMB + int(row.low))
    return sums


@dataclass
class Whitening:
    """``components`` are columns, by falling ``variances``; all in grid units."""

    n: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean; the whole part is taken off first, so that no digit gets lost."""
        whole = [s // self.n for s in self.sums]
        rest = [(s % self.n) / self.n for s in self.sums]
        return _less(x, whole).astype(float) - rest

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """Coordinates of unit variance; NaN along components in which vectors don't differ."""
        scale = np.sqrt(np.where(self.variances > 0, self.variances, np.nan))
        return self.centred(x) @ self.components / scale

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum of ``(n*x - S)**2`` over all dimensions, exact; None if it takes over 64 bits."""
        exact = x.astype(object) * self.n - np.array(self.sums, object)
        return [int(d) if d < 1 << 63 else None for d in (exact * exact).sum(axis=1)]


def _less(x: np.ndarray, centre: list[int]) -> np.ndarray:
    """``x - centre``, exact: in 64 bits where the numbers are small, else in Python's."""
    if max(map(abs, centre)) < _SMALL and np.abs(x.astype(float)).max() < _SMALL:
        return x - np.array(centre, np.int64)
    return x.astype(object) - np.array(centre, object)


def fitted(x: DataFrame, keep: int = 4) -> dict[int, Whitening]:
    """A model for each vector length in ``x``, with ``keep`` components at most."""
    distinct = stored(x.select("x").distinct(), "distinct_vectors")
    first = _summed(distinct, lambda m: np.append(m.astype(object).sum(axis=0), len(m)))
    centres = {d: [s // sums[-1] for s in sums[:-1]] for d, sums in first.items()}

    def squares(m: np.ndarray) -> np.ndarray:
        """Sums of squares of each dimension, then of the sum of each pair of dimensions."""
        c = _less(m, centres[m.shape[1]])
        return np.concatenate([(c * c).sum(axis=0)] + [((c[:, i : i + 1] + c[:, i + 1 :]) ** 2).sum(axis=0) for i in range(c.shape[1] - 1)])

    models = {}
    for dimension, total in _summed(distinct, squares).items():
        *sums, n = first[dimension]
        off = [s - n * c for s, c in zip(sums, centres[dimension], strict=True)]  # what whole centres leave of the mean
        i, j = np.triu_indices(dimension, 1)
        # n * n times each variance, exact
        single = [n * q - o * o for q, o in zip(total, off, strict=False)]
        double = [n * q - (off[a] + off[b]) ** 2 for q, a, b in zip(total[dimension:], i, j, strict=True)]
        covariance = np.diag([v / (n * n) for v in single])
        covariance[i, j] = covariance[j, i] = [(v - single[a] - single[b]) / (2 * n * n) for v, a, b in zip(double, i, j, strict=True)]
        variances, components = np.linalg.eigh(covariance)
        trace = sum(single) / (n * n)
        variances = np.where(variances > trace * dimension * np.finfo(float).eps, variances, 0)
        top = np.argsort(-variances, kind="stable")[:keep]
        models[dimension] = Whitening(n, sums, variances[top], components[:, top], trace)
    return models


def whitened(x: DataFrame, models: dict[int, Whitening]) -> DataFrame:
    """``WHITENED`` rows, one for each vector of ``vec_id, x`` and component.

    ``whitened`` is null along components in which vectors don't differ; ``explained``
    is null if they don't differ at all.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, m in _matrices(batch):
                model = models[m.shape[1]]
                kept = len(model.variances)
                share = model.variances / model.total if model.total else np.full(kept, np.nan)
                repeated = [batch["vec_id"].take(pa.array(np.repeat(at, kept))), pa.array(np.tile(np.arange(1, kept + 1), len(at)), pa.int32())]
                repeated += [pa.array([model.n] * len(at) * kept, pa.int64()), pa.array(np.repeat(np.array(model.deviations(m), object), kept), pa.int64())]
                doubles = [pa.array(v, pa.float64(), from_pandas=True) for v in (model.whitened(m).ravel(), np.tile(share, len(at)))]
                yield pa.RecordBatch.from_arrays(repeated + doubles, [c.split()[0] for c in WHITENED.split(", ")])

    return x.select("vec_id", "x").mapInArrow(run, WHITENED)


def identity_error(x: DataFrame, models: dict[int, Whitening]) -> float | None:
    """How far the covariance of the distinct whitened vectors is from the identity, at most.

    None if no component has any variance.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, m in _matrices(batch):
                w = models[m.shape[1]].whitened(m)
                products = (w[:, :, None] * w[:, None, :]).sum(axis=0).ravel()
                columns = [pa.array([m.shape[1]] * len(products), pa.int32()), pa.array(range(len(products)), pa.int32()), pa.array(products)]
                yield pa.RecordBatch.from_arrays(columns, ["dimension", "place", "total"])

    distinct = x.select("x").distinct()
    totals = distinct.mapInArrow(run, "dimension int, place int, total double").groupBy("dimension", "place").agg(F.sum("total").alias("total"))
    errors = []
    for row in totals.collect():  # at most the square of the number of components
        model = models[row.dimension]
        kept = len(model.variances)
        errors.append(abs(row.total / model.n - (row.place % (kept + 1) == 0)))
    known = [e for e in errors if not np.isnan(e)]
    return float(max(known)) if known else None
