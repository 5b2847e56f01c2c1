"""Exact de-duplication by sorting contents.

Rows are range-partitioned by splitters sampled from the SHA-256 digest of the whole normalised text and
the row's id, and sorted outside memory within each partition. Equal texts then lie side by side, told by
their digests, so that the texts themselves need not be shuffled. The id in the sort key lets a text with
very many copies spread over several partitions. Rows are passed on as they are read, so a group of any
size takes no more memory than a batch; groups that may go on in another batch are counted apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnlens.functions.joins import join_small
from returnlens.session import stored

MAX_BROADCAST = 500_000  # groups sent to every task, some hundred bytes each


@F.arrow_udf(T.StringType())
def lower_ascii(texts: pa.Array) -> pa.Array:
    """Texts with only A-Z lower-cased."""
    return pc.ascii_lower(texts)


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to sorted rows what one batch tells of their run of equal texts. Runs at either end of a
    batch may go on in another batch or partition and are marked as open."""
    part = TaskContext.get().partitionId()
    last = None  # digest of the row before
    for batch in batches:
        if not len(batch):
            continue
        digest = batch["text_sha256"]
        changes = np.flatnonzero(~np.asarray(pc.equal(digest[1:], digest[:-1]).to_numpy(zero_copy_only=False), bool)) + 1
        starts = np.concatenate([[0], changes])
        sizes = np.diff(starts, append=len(batch))
        opening = np.repeat(starts, sizes)
        first = opening == np.arange(len(batch))
        first[0] = last != digest[0].as_py()
        last = digest[-1].as_py()
        open_run = (opening == 0) | (opening == starts[-1])
        known = {"keep_id": batch["_id"].take(pa.array(opening)), "group_size": pa.array(np.repeat(sizes, sizes)), "kept": pa.array(first)}
        known |= {"_part": pa.array(np.full(len(batch), part, np.int32)), "_open": pa.array(open_run)}
        yield pa.RecordBatch.from_arrays([*batch.columns, *known.values()], names=[*batch.schema.names, *known])


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "min", carry: list[str] | None = None) -> DataFrame:
    """A row for every row of docs: the columns named in carry (all if not given), keep_id (the id
    of the row that stays), group_size, kept and text_sha256; columns of these names are replaced.

    Texts are equal when they are after lower-casing A-Z; null counts as empty. The row with the
    smallest or largest id stays (keep: min or max), exactly one of rows with equal ids, and one
    without id only if no row of the group has one.
    """
    added = ("keep_id", "group_size", "kept", "text_sha256")
    carry = [c for c in (docs.columns if carry is None else carry) if c not in added]
    order = F.col("_id").asc_nulls_last() if keep == "min" else F.col("_id").desc_nulls_last()
    text = lower_ascii(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    rows = docs.select(*[F.col(c) for c in carry], F.col(id_col).alias("_id"), F.sha2(text.cast("binary"), 256).alias("text_sha256"))
    ranges = rows.repartitionByRange("text_sha256", order).sortWithinPartitions("text_sha256", order)
    fields = list(ranges.schema.fields)
    fields += [T.StructField("keep_id", ranges.schema["_id"].dataType), T.StructField("group_size", T.LongType())]
    fields += [T.StructField("kept", T.BooleanType()), T.StructField("_part", T.IntegerType()), T.StructField("_open", T.BooleanType())]
    runs = stored(ranges.mapInArrow(_mark_runs, T.StructType(fields)), "copies")
    best = F.min("_id") if keep == "min" else F.max("_id")
    groups = runs.where("_open").groupBy("text_sha256").agg(F.min("_part").alias("_first"), best.alias("_keep"), F.count("*").alias("_n"))
    # At most two rows for every batch of the sort.
    joined = join_small(runs, groups, "text_sha256", "left", MAX_BROADCAST)
    return joined.select(
        *[F.col(c) for c in carry],
        F.when(F.col("_n").isNotNull(), F.col("_keep")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("_n", "group_size").alias("group_size"),
        (F.col("kept") & F.coalesce(F.col("_first") == F.col("_part"), F.lit(True))).alias("kept"),
        "text_sha256",
    )
