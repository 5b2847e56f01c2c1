"""Global row numbers without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnlens.session import stored

ROW_BITS = 33  # monotonically_increasing_id holds the row within its partition in these bits


def offsets_before(totals: DataFrame, part: str, total: str) -> DataFrame:
    """part and offset, the sum of total over all smaller parts. One row per partition of a job."""
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(part, F.coalesce(F.sum(total).over(before), F.lit(0)).alias("offset"))


def number_rows(df: DataFrame, name: str, *order: str | Column) -> DataFrame:
    """df with a column of row numbers from 0 in the given order. The order must name every column
    that tells rows apart for the numbers to be reproducible."""
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    rows = stored(placed, "numbered").withColumn("_part", F.shiftright("_place", ROW_BITS))
    offsets = offsets_before(rows.groupBy("_part").agg(F.count("*").alias("n")), "_part", "n")
    number = F.col("offset") + F.col("_place").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    # One row per partition of the sort.
    return rows.join(F.broadcast(offsets), "_part").withColumn(name, number).drop("_part", "_place", "offset")
