"""Hard negatives for contrastive training, by vertical scans of the vectors (BOND).

Vectors are kept by dimension. For each anchor the dimensions are read from its largest entry to its
smallest, adding to every candidate's partial score. What the unread dimensions can still add at
least and at most bounds the final score, and candidates whose bounds rule them out leave the scan.
Those left at the end have exact scores.

The anchors are a query set compared with all rows: both are dealt into blocks, and every block of
anchors meets every block of rows in a task of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnlens.llm.vectors import is_whole, matrix, of_usual_length
from returnlens.session import stored

ROWS = 65_536  # rows of a block at most
ANCHORS = 8_192  # anchors of a block
STEP = 8  # dimensions read between two looks at the bounds


class VerticalBlock:
    """Vectors by dimension, with each dimension's least and largest entry."""

    def __init__(self, vectors: np.ndarray):
        self.columns = np.ascontiguousarray(vectors.T, np.float64)
        self.least, self.most = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, keep: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The rows left by keep, which sees their scores' lower and upper bounds, and their exact
        scores."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(np.stack([anchor * self.least, anchor * self.most]), axis=0)[:, order]
        rest = np.append(ends[:, ::-1].cumsum(axis=1)[:, ::-1], [[0], [0]], axis=1)  # of the dimensions from here on
        scores = np.zeros(len(rows))
        for at in range(0, len(order), STEP):
            read = order[at : at + STEP]
            if 2 * len(rows) > self.columns.shape[1]:
                scores += (anchor[read] @ self.columns[read])[rows]
            else:
                scores += anchor[read] @ self.columns[np.ix_(read, rows)]
            low, high = rest[:, min(at + STEP, len(order))]
            kept = keep(scores + low, scores + high)
            if not kept.all():
                rows, scores = rows[kept], scores[kept]
                if not len(rows):
                    break
        return rows, scores


def largest(values: np.ndarray, k: int) -> float:
    """The k-th largest value; minus infinity if there are fewer."""
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -np.inf


def in_windows(low: np.ndarray, high: np.ndarray, windows: list[tuple[float, float]], k: int) -> np.ndarray:
    """Which scores, known by their bounds, may be among the k largest of any window."""
    kept = np.zeros(len(low), bool)
    for least, most in windows:
        inside = low[(low >= least) & (high <= most)]
        kept |= (high >= max(least, largest(inside, k))) & (low <= most)
    return kept


def meet(rows: DataFrame, anchors: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """compare's results for every block of rows with every block of anchors; both have column id."""
    spark = rows.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    row_blocks = max(1, min(tasks, rows.count() // 1000), -(-rows.count() // ROWS))
    anchor_blocks = max(1, -(-anchors.count() // ANCHORS))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(other, every)

    left = dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks)
    right = dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks)
    keys = ["row_block", "anchor_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, schema)


def first_of(df: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
    """The k rows with the largest score for each key, smaller ids first in ties, numbered by rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    An anchor's positives are the rows of its label with the largest inner products. For each, the
    negatives are the rows of other labels that score best among those between low and high
    hundredths of the positive's score. Smaller ids come first in ties.

    Ids are whole numbers and so are the vectors' entries, which keeps scores exact. Rows without id
    or label, or whose vector is missing, incomplete or not of the usual length, take no part. Of
    rows with equal ids, the one with the least label and vector does.
    """
    whole = vectors.where(is_whole(F.col(vector_col)) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    row = F.struct(F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"), is_anchor.alias("anchor"))
    single = of_usual_length(whole, vector_col).groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(row).alias("row"))
    rows = stored(single.select("id", "row.*"), "vectors")
    anchors = rows.where("anchor").drop("anchor")
    rows = rows.drop("anchor")

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            ids, labels = left["id"].to_numpy(), left["label"].to_numpy()
            block = VerticalBlock(matrix(left["vector"]))
            for anchor, label, vector in zip(right["id"].to_numpy(), right["label"].to_numpy(), matrix(right["vector"]), strict=True):
                own = np.flatnonzero((labels == label) & (ids != anchor))
                near, scores = block.scan(vector, own, lambda lower, upper: upper >= largest(lower, positives))
                best = np.lexsort([ids[near], -scores])[:positives]
                found.append((np.full(len(best), anchor), ids[near[best]], scores[best].astype(np.int64)))
        return table(found, ["anchor_id", "positive_id", "positive_score"])

    pairs = meet(rows, anchors, find_positives, "anchor_id long, positive_id long, positive_score long")
    chosen = first_of(pairs, ["anchor_id"], "positive_score", "positive_id", positives)
    listed = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("positive_id").alias("positives"), F.collect_list("positive_score").alias("scores"))
    asked = stored(anchors.join(listed, "id"), "anchors")

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            ids, labels = left["id"].to_numpy(), left["label"].to_numpy()
            block = VerticalBlock(matrix(left["vector"]))
            asked = zip(*[right[c].to_pylist() for c in ("id", "label", "positives", "scores")], matrix(right["vector"]), strict=True)
            for anchor, label, partners, partner_scores, vector in asked:
                # Scores are whole, so a window's limits may be rounded inwards.
                windows = [(-(-low * s // 100), high * s // 100) for s in partner_scores]
                others = np.flatnonzero(labels != label)
                near, scores = block.scan(vector, others, lambda lower, upper, w=windows: in_windows(lower, upper, sorted(set(w)), negatives))
                order = np.lexsort([ids[near], -scores])
                near, scores = near[order], scores[order]
                for partner, score, (least, most) in zip(partners, partner_scores, windows, strict=True):
                    best = np.flatnonzero((scores >= least) & (scores <= most))[:negatives]
                    same = [np.full(len(best), x) for x in (anchor, partner, score)]
                    found.append((*same, ids[near[best]], scores[best].astype(np.int64)))
        return table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    candidates = meet(rows, asked, find_negatives, schema)
    ranked = first_of(candidates, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def table(parts: list[tuple], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*parts, strict=True)] if parts else [np.empty(0, np.int64)] * len(names)
    return pa.Table.from_arrays([pa.array(c) for c in columns], names=names)
