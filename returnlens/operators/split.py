"""Repeatable train/test splits that do not depend on partitioning or row order.

A line's side is decided by a 64-bit hash of the seed and the line's values. Exact copies of a
line are told apart by a copy number assigned after grouping equal rows, so copies fall on either
side independently and the result is the same multiset of rows on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnlens.session import stored

_UNIT = float(1 << 53)


def unit_hash(seed: int, *cols: Column) -> Column:
    """A value in [0, 1) that is a deterministic hash of the seed and the columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(_UNIT)


def with_copy_number(df: DataFrame) -> DataFrame:
    """Add _copy = 1..n to the n exact copies of each row (one group-by, combined map-side)."""
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return grouped.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_copy"))


def split_random(df: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Each row is test with probability test_fraction, independently of the others."""
    cols = df.columns
    numbered = with_copy_number(df)
    u = unit_hash(seed, *[F.col(c) for c in cols], F.col("_copy"))
    return numbered.select(*cols, (u < F.lit(test_fraction)).alias("is_test"))


def split_by_group(df: DataFrame, group: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Each group (for example an order) is test with probability test_fraction; all rows of a
    group land on the same side."""
    return df.withColumn("is_test", unit_hash(seed, F.col(group)) < F.lit(test_fraction))


def split_stratified(
    df: DataFrame, label: str, test_fraction: float = 0.2, seed: int = 42, buckets: int = 1 << 20, out: str = "is_test", keep: list[str] | None = None
) -> DataFrame:
    """Per label value with n rows, exactly round(test_fraction * n) rows are test.

    Rows are ordered by their hash and stored with it once, so that df is computed only once. Hash buckets are counted per label (a table of at most
    labels x buckets rows), prefix sums over those counts find the bucket where the test quota
    ends, and only the rows of that one bucket are ranked individually.

    keep: the columns to store and return, the label among them; all if not given. Rows fall on the same
    sides either way.
    """
    cols = keep or df.columns
    numbered = with_copy_number(df)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns], F.col("_copy"))
    bucket = F.floor(unit_hash(seed, F.col("_h")) * F.lit(buckets)).cast("long")
    keyed = stored(numbered.withColumn("_h", h).withColumn("_b", bucket).select(*cols, "_copy", "_h", "_b"), "split")
    counts = keyed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    per_label = Window.partitionBy(label).orderBy("_b")
    cum = counts.select(
        label,
        "_b",
        "_n",
        F.sum("_n").over(per_label.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("_n").over(Window.partitionBy(label)).alias("_total"),
    ).withColumn("_quota", F.floor(F.col("_total") * F.lit(test_fraction) + F.lit(0.5)).cast("long"))
    cut = cum.filter((F.col("_cum") >= F.col("_quota")) & (F.col("_cum") - F.col("_n") < F.col("_quota"))).select(
        label, F.col("_b").alias("_cut"), (F.col("_quota") - (F.col("_cum") - F.col("_n"))).alias("_need")
    )
    # One row per label value with a positive quota; labels without one stay all train.
    cuts = cut.collect()
    cut_at, need = (
        F.coalesce(F.lit(None).cast("long"), *[F.when(F.col(label).eqNullSafe(F.lit(r[label])), F.lit(r[c])) for r in cuts])
        for c in ("_cut", "_need")
    )
    outside = F.coalesce(F.col("_b") != cut_at, F.lit(True))
    decided = keyed.filter(outside).select(*cols, F.coalesce(F.col("_b") < cut_at, F.lit(False)).alias(out))
    inside = Window.partitionBy(label).orderBy("_h", *cols, "_copy")
    ranked = keyed.filter(~outside).select(*cols, (F.row_number().over(inside) <= need).alias(out))
    return decided.unionByName(ranked)


def stratified_folds(df: DataFrame, label: str, folds: int, seed: int = 42, out: str = "fold") -> DataFrame:
    """df with a fold from 0 on; every fold has the same share of each label value."""
    rest, done = df, None
    for k in range(folds - 1):
        parted = split_stratified(rest, label, 1 / (folds - k), seed + k, out="_held")
        own = parted.where("_held").drop("_held").withColumn(out, F.lit(k))
        done = own if done is None else done.unionByName(own)
        rest = parted.where("not _held").drop("_held")
    last = rest.withColumn(out, F.lit(folds - 1))
    return last if done is None else done.unionByName(last)
