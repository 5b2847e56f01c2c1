"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a side that may be copied to every task.
BROADCAST_MAX_ROWS = 100_000


# Rows of one key on either side that meet in one task.
BLOCK_ROWS = 10_000


def join_in_blocks(left: DataFrame, right: DataFrame, key: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Inner join on a key with many rows on both sides. The result of a key grows with the product
    of its row counts, so its rows are dealt into blocks in proportion to their number and every pair
    of blocks is joined apart: a frequent key spreads over many tasks."""

    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias(name))

    sizes = blocks(left, "_m").join(blocks(right, "_n"), key)

    def dealt(df: DataFrame, own: str, own_blocks: str, other: str, other_blocks: str) -> DataFrame:
        block = F.pmod(F.xxhash64(*df.columns), F.col(own_blocks)).alias(own)
        every = F.explode(F.sequence(F.lit(0), F.col(other_blocks) - 1)).alias(other)
        return df.join(sizes, key).select(*df.columns, block.cast("int").alias(own), every)

    a, b = dealt(left, "_i", "_m", "_j", "_n"), dealt(right, "_j", "_n", "_i", "_m")
    return a.join(b, [key, "_i", "_j"]).drop("_i", "_j")


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join with a side expected to be small, broadcasting it only after counting it.

    Use this when the join key has few distinct values (regions, managers): a shuffle join on
    such a key would put each value's rows into one task. If the small side turns out larger
    than max_rows, a regular join is planned and adaptive execution handles skew.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
