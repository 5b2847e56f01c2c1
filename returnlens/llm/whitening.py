"""Whitening of embeddings: projection on the principal components, each scaled to unit variance.

Vectors come as whole numbers (fixed point), so every sum is exact and no result depends on how rows
are dealt to tasks. The covariance is gathered from one small matrix per task. Its eigenvectors are
first computed in single precision, then corrected by matrix multiplications in extended precision
(Ogita and Aishima), which doubles their correct digits each time. Eigenvalues too close to be told
apart by that are separated by solving the small problem inside their own subspace.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnlens.llm.vectors import matrix, of_usual_length, summed_products

EXACT = 1 << 53  # whole numbers up to here are exact in double precision
ITERATIONS = 30  # far more than the doubling of digits needs
UNSURE = 1e8  # a gap between eigenvalues counts if it is so many times larger than rounding errors
FLAT = 1e-12  # share of the largest variance below which a component counts as having none


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: rows seen, their sums, unit components in columns, and variances."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        return [float(v / self.total_variance) for v in self.variances]


def exact_products(rows: np.ndarray) -> np.ndarray:
    """rows.T @ rows of whole numbers, exactly: in double precision over as many rows at a time as it
    holds without rounding."""
    peak = int(np.abs(rows).max())
    if peak * peak * len(rows) >= 1 << 62:
        raise ValueError("entries lie too far apart for exact sums: use a coarser fixed point")
    total = np.zeros((rows.shape[1],) * 2, np.int64)
    step = EXACT // max(1, peak * peak)
    if not step:
        return rows.T @ rows
    for at in range(0, len(rows), step):
        part = rows[at : at + step].astype(np.float64)
        total += (part.T @ part).astype(np.int64)
    return total


def refined_eigenvectors(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors in columns, to double precision."""
    a = symmetric.astype(np.longdouble)
    scale = np.abs(a).max() or np.longdouble(1)
    a = (a + a.T) / (2 * scale)
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    unit = np.eye(len(a), dtype=np.longdouble)
    norm = np.sqrt((a * a).sum())
    rounding = np.finfo(np.longdouble).eps * len(a) * norm * UNSURE
    before = np.inf
    for _ in range(ITERATIONS):
        residual = unit - x.T @ x
        projected = x.T @ a @ x
        values = np.diag(projected) / (1 - np.diag(residual))
        error = np.sqrt(((projected - np.diag(values)) ** 2).sum()) + norm * np.sqrt((residual**2).sum()) + rounding
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > 2 * error
        fix = np.where(apart, (projected + values[None, :] * residual) / np.where(apart, gaps, 1), residual / 2)
        x = x + x @ fix
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        ends = np.flatnonzero(np.append(-np.diff(values) > 2 * error, True)) + 1
        for start, end in zip(np.concatenate([[0], ends[:-1]]), ends, strict=True):
            if end - start > 1:  # a cluster: solve inside its subspace, around its mean
                own = x[:, start:end]
                inner = own.T @ (a - unit * values[start:end].mean()) @ own
                size = np.abs(inner).max()
                if size > np.finfo(np.longdouble).eps * 8:
                    turn = np.linalg.eigh((inner / size).astype(np.float64))[1][:, ::-1]
                    x[:, start:end] = own @ turn.astype(np.longdouble)
        change = np.abs(fix).max()
        if change < np.finfo(np.float64).eps / 64 or before < 1e-6 and change > before / 2:
            break  # as exact as it gets
        before = change
    x = x + x @ (unit - x.T @ x) / 2
    values = ((a @ x) * x).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(np.float64), x[:, order].astype(np.float64)


def fit_whitening(vectors: DataFrame, vector_col: str, components: int = 32) -> Whitening:
    """Fit on all rows. Vectors hold whole numbers, without nulls, and have one length (see
    of_usual_length). There are fewer components if fewer have any variance, none without rows."""
    first = vectors.select(vector_col).first()
    if first is None:
        return Whitening(0, [], np.empty((0, 0)), np.empty(0), 0.0)
    # Sums of differences from any one row are small numbers, and exact sums don't depend on the row.
    near = vectors.select(F.zip_with(vector_col, F.lit(first[0]).cast("array<long>"), lambda x, o: x - o).alias("near"))
    n, sums, products = summed_products(near, "near", "long", exact_products)
    covariance = (products * n - np.outer(sums, sums)).astype(np.longdouble) / np.longdouble(n) / np.longdouble(n)
    values, axes = refined_eigenvectors(covariance)
    used = int((values[:components] > FLAT * max(values[0], 0)).sum())
    total = float(np.trace(covariance))
    return Whitening(n, [int(s) + n * o for s, o in zip(sums, first[0], strict=True)], axes[:, :used], values[:used], total)


def add_whitened(vectors: DataFrame, model: Whitening, vector_col: str) -> DataFrame:
    """vectors with whitened, an array of the components' values, and deviation: the exact squared
    distance from the mean times the square of the number of rows fitted on. Columns of these names
    are replaced."""
    kept = [f for f in vectors.schema.fields if f.name not in ("whitened", "deviation")]
    centre = np.array([round(s / model.n) for s in model.sums] if model.n else [], np.int64)
    rest = np.array(model.sums, object) - model.n * centre.astype(object)
    scaled = model.components / np.sqrt(model.variances) if len(model.variances) else model.components

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            away = (matrix(batch[vector_col]) - centre) * model.n - rest.astype(np.int64)
            if int(np.abs(away).max()) ** 2 * away.shape[1] < 1 << 62:
                deviation = pa.array((away * away).sum(axis=1)).cast(pa.decimal128(38, 0))
            else:
                wide = away.astype(object)
                deviation = pa.array((wide * wide).sum(axis=1).tolist(), pa.decimal128(38, 0))
            whitened = (away / model.n) @ scaled
            offsets = np.arange(len(whitened) + 1, dtype=np.int32) * whitened.shape[1]
            columns = {f.name: batch[f.name] for f in kept}
            columns |= {"whitened": pa.ListArray.from_arrays(offsets, whitened.ravel()), "deviation": deviation}
            yield pa.RecordBatch.from_pydict(columns)

    schema = T.StructType([*kept]).add("whitened", T.ArrayType(T.DoubleType())).add("deviation", T.DecimalType(38, 0))
    return vectors.select(*[f.name for f in kept]).mapInArrow(project, schema)


def identity_error(whitened: DataFrame, vector_col: str = "whitened") -> float:
    """By how much the covariance of whitened vectors differs from the identity, at the worst entry."""
    n, sums, products = summed_products(whitened, vector_col, "double", lambda rows: rows.T @ rows)
    if not len(sums):
        return 0.0
    return float(np.abs(products / n - np.outer(sums / n, sums / n) - np.eye(len(sums))).max())


def whiten(vectors: DataFrame, vector_col: str, components: int = 32) -> tuple[DataFrame, Whitening]:
    """Fit on all rows whose vector has the usual length, and whiten these."""
    usable = of_usual_length(vectors, vector_col)
    model = fit_whitening(usable, vector_col, components)
    return add_whitened(usable, model, vector_col), model
