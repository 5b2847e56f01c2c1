"""Reproducible shuffling into shards by a Feistel permutation of row numbers.

A few rounds of a Feistel network permute the numbers of the next power of four, and walking its
cycles until a number below the row count comes up restricts it to the rows. The permuted number's
remainder is the shard and its quotient the slot, so shard sizes differ by at most one, and both the
place of a row and the row at a place can be computed without any table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnlens.llm.numbering import number_rows

ROUNDS = 6


def _feistel(values: np.ndarray, half: int, seed: int, inverse: bool) -> np.ndarray:
    mask, bits = np.uint64((1 << half) - 1), np.uint64(half)
    left, right = values >> bits, values & mask
    for number in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
        known = left if inverse else right
        mixed = (known + np.uint64((seed * ROUNDS + number + 1) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = ((mixed ^ mixed >> np.uint64(31)) * np.uint64(0x94D049BB133111EB) >> np.uint64(32)) & mask
        left, right = (right ^ mixed, left) if inverse else (right, left ^ mixed)
    return left << bits | right


def permute(numbers: np.ndarray, rows: int, seed: int = 42, inverse: bool = False) -> np.ndarray:
    """A permutation of 0 .. rows - 1, or its inverse, applied to some of these numbers."""
    half = max(1, (max(rows - 1, 1).bit_length() + 1) // 2)
    out = _feistel(np.asarray(numbers, np.uint64), half, seed, inverse)
    while (outside := out >= rows).any():
        out[outside] = _feistel(out[outside], half, seed, inverse)
    return out.astype(np.int64)


def row_at(shard: int, slot: int, rows: int, shards: int, seed: int = 42) -> int:
    """The number of the row that lies at a slot of a shard."""
    return int(permute(np.array([slot * shards + shard]), rows, seed, inverse=True)[0])


def shard_rows(df: DataFrame, shards: int, *order: str | Column, seed: int = 42) -> DataFrame:
    """All rows and columns of df with shard and slot, both from 0; columns of these names are
    replaced. Rows are numbered in the given order; equal rows take places of their own."""
    rows = number_rows(df, "_number", *order)
    total = rows.count()

    def places(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), total, seed))

    placed = rows.withColumn("_number", F.pandas_udf(places, "long")("_number"))
    return placed.withColumns({"shard": F.pmod("_number", F.lit(shards)).cast("int"), "slot": F.floor(F.col("_number") / shards)}).drop("_number")
