"""Checks and sums over columns of numeric vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_whole(vector: Column) -> Column:
    """Whether a vector is present, has entries, and none of them is null, infinite or not a number."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~broken, F.lit(False))


def of_usual_length(df: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector is as long as most are; the longer length in a tie."""
    sizes = df.groupBy(F.size(vector_col).alias("size")).agg(F.count("*").alias("rows"))
    usual = sizes.orderBy(F.desc("rows"), F.desc("size")).first()
    return df.where(F.size(vector_col) == (usual["size"] if usual else 0))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    chunks = vectors.chunks if isinstance(vectors, pa.ChunkedArray) else [vectors]
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in chunks]) if chunks else np.empty(0)
    return flat.reshape(len(vectors), -1) if len(vectors) else np.empty((0, 0))


def summed_products(
    df: DataFrame, vector_col: str, kind: str, products: Callable[[np.ndarray], np.ndarray]
) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of vectors, their sum, and the sum of each vector's products of all pairs of its
    entries. products gives a matrix of rows times itself; kind is the SQL type of the sums. Every
    task adds up its own rows, so what is shuffled and returned depends on the length alone."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                rows = matrix(batch[vector_col])
                own = np.vstack([rows.sum(axis=0)[None, :], products(rows)])
                count, total = (len(rows), own) if total is None else (count + len(rows), total + own)
        if total is not None:
            cells = np.concatenate([np.array([count], total.dtype), total.ravel()])
            yield pa.RecordBatch.from_pydict({"cell": np.arange(len(cells), dtype=np.int32), "total": cells})

    parts = df.select(vector_col).mapInArrow(partial, f"cell int, total {kind}")
    cells = sorted(parts.groupBy("cell").agg(F.sum("total")).collect())
    if not cells:
        return 0, np.empty(0), np.empty((0, 0))
    totals = np.array([c[1] for c in cells[1:]], object if kind == "long" else float)
    dims = int(np.sqrt(len(totals)))
    return int(cells[0][1]), totals[:dims], totals[dims:].reshape(dims, dims)
