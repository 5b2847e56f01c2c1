"""Bounded samples for fitting classifiers. Only model fitting samples; every other count or
statistic covers all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1 << 40


def bounded_rows(df: DataFrame, key: str, max_rows: int, seed: int = 42) -> DataFrame:
    """About max_rows rows of df, picked by a seeded hash of the key column, so that the pick does
    not depend on partitioning. All rows when there are no more than that."""
    total = df.select(key).count()
    if total <= max_rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(SCALE)) < int(SCALE * max_rows / total))


def bounded_rows_by_group(df: DataFrame, key: str, group: str, sizes: dict[str, int], max_rows: int, seed: int = 42) -> DataFrame:
    """As bounded_rows, but the bound is shared out evenly over the groups: small groups keep all
    their rows, and only groups above the common share are sampled. sizes has every group's rows."""
    left, share = max_rows, 0.0
    for i, size in enumerate(sorted(sizes.values())):
        share = left / (len(sizes) - i)
        if size > share:
            break
        left -= size
    else:
        return df
    large = {name: int(SCALE * share / size) for name, size in sizes.items() if size > share}
    limits = F.create_map(*[F.lit(x) for pair in large.items() for x in pair])
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(SCALE)) < F.coalesce(F.try_element_at(limits, F.col(group)), F.lit(SCALE)))
