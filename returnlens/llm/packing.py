"""Packing documents into training sequences by a grouping genetic algorithm.

Pieces are dealt evenly into blocks of a few thousand. A block's pieces are first placed best-fit
from the longest down; blocks that thereby need no more sequences than their tokens do are finished.
The others evolve on several islands: a crossover injects whole well-filled sequences of one parent
into the other, drops the sequences that hold the same pieces, and best-fits the displaced ones.
After every epoch each island receives the best packing of its neighbour. The least filled sequences
of all blocks are then packed once more, across blocks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnlens.llm.tokens import encoder
from returnlens.session import stored

BLOCK_PIECES = 4096
BLOCK_SEQUENCES = 32  # sequences that a block's tokens fill at least, unless there is only one block
LOOSE = 4  # least filled sequences of a block that are packed again
ISLANDS, EPOCHS = 3, 2
POPULATION, CHILDREN = 4, 12  # packings of an island, crossovers in an epoch


def cut_pieces(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """id, piece, start, length and ids (little-endian unsigned 32-bit) of the pieces of every
    document: its token ids and end_id, cut every capacity ids. Null texts are empty."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(tokenizer_json)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows, own = [], batch.slice(at, 500)
                for k, text in enumerate(own["text"]):
                    ids = np.append(tokenizer.encode(text.as_py()), np.uint32(end_id)).astype("<u4")
                    rows += [(k, p, s, ids[s : s + capacity]) for p, s in enumerate(range(0, len(ids), capacity))]
                of, piece, start, ids = zip(*rows, strict=True)
                values = [own["id"].take(pa.array(of)), pa.array(piece, pa.int32()), pa.array(start, pa.int64())]
                values += [pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids])]
                yield pa.RecordBatch.from_arrays(values, names=[id_col, "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(cut, f"`{id_col}` {kind}, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, pieces: np.ndarray, assigned: np.ndarray, capacity: int) -> np.ndarray:
    """Put pieces, in the given order, each into the fullest sequence that has room for it.
    assigned holds every piece's sequence, numbered from 0 without gaps, and is completed."""
    others = np.ones(len(lengths), bool)
    others[pieces] = False
    filled = np.bincount(assigned[others], weights=lengths[others]).astype(np.int64)
    room = sorted((free, i) for i, free in enumerate((capacity - filled).tolist()) if free)
    used = len(filled)
    for piece, size in zip(pieces.tolist(), lengths[pieces].tolist(), strict=True):
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, chosen = room.pop(at)
        else:
            free, chosen, used = capacity, used, used + 1
        assigned[piece] = chosen
        if free > size:
            insort(room, (free - size, chosen))
    return assigned


def fitness(lengths: np.ndarray, assigned: np.ndarray) -> tuple[int, int]:
    """Fewer sequences are better, then unevenly filled ones; the least value is the best packing."""
    filled = np.bincount(assigned, weights=lengths).astype(np.int64)
    return len(filled), -int((filled * filled).sum())  # whole numbers: the same on every machine


def cross(lengths: np.ndarray, one: np.ndarray, other: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """A child of two packings: whole well-filled sequences of one, what they leave whole of the
    other, and the displaced pieces placed best-fit from the longest down."""
    full = np.bincount(one, weights=lengths) >= 0.995 * capacity
    taken = (full & (rng.random(len(full)) < 0.5))[one]
    broken = (np.bincount(other, weights=taken) > 0)[other]
    displaced = np.flatnonzero(broken & ~taken)
    child = np.where(taken, one, other + len(full))
    kept = np.ones(len(lengths), bool)
    kept[displaced] = False
    child[kept] = np.unique(child[kept], return_inverse=True)[1]
    return best_fit(lengths, displaced[np.argsort(-lengths[displaced], kind="stable")], child, capacity)


def evolve(lengths: np.ndarray, elites: list[np.ndarray], capacity: int, seed: int) -> np.ndarray:
    """One epoch of an island that starts from the given packings; its best packing."""
    rng, least = np.random.default_rng(seed), -(-int(lengths.sum()) // capacity)
    population = list(elites)
    while len(population) < POPULATION:  # newcomers: best fit in a slightly shuffled order
        order = np.argsort(-lengths * rng.uniform(0.8, 1.2, len(lengths)))
        population.append(best_fit(lengths, order, np.zeros(len(lengths), np.int64), capacity))
    scored = sorted(((fitness(lengths, p), i, p) for i, p in enumerate(population)), key=lambda x: x[:2])
    for number in range(CHILDREN):
        if scored[0][0][0] <= least:
            break
        one, other = rng.choice(len(scored), 2, replace=False)
        child = cross(lengths, scored[one][2], scored[other][2], capacity, rng)
        scored = sorted([*scored, (fitness(lengths, child), POPULATION + number, child)], key=lambda x: x[:2])[:POPULATION]
    return scored[0][2]


def pack_pieces(pieces: DataFrame, length_col: str = "length", capacity: int = 2048, first_id: int = 0) -> DataFrame:
    """All rows and columns of pieces with sequence_id and offset: rows that share a sequence_id lie
    end to end from offset 0 and fill at most capacity. Columns of these names are replaced; lengths
    must lie between 1 and capacity. Pass a stored table, as it is read twice. Sequences are numbered
    from first_id on, with gaps."""
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    total, tokens = pieces.agg(F.count("*"), F.coalesce(F.sum(length_col), F.lit(0))).first()
    blocks = max(1, min(-(-total // BLOCK_PIECES), tokens // (capacity * BLOCK_SEQUENCES)))
    dealt = pieces.select(F.struct(*kept).alias("row"), F.pmod(F.monotonically_increasing_id(), F.lit(blocks)).alias("block"))
    block = dealt.groupBy("block").agg(F.collect_list("row").alias("rows"))  # BLOCK_PIECES rows or so

    def first_fit(all_lengths: pd.Series) -> pd.Series:
        out = []
        for x in all_lengths:
            lengths = np.asarray(x, np.int64)
            out.append(best_fit(lengths, np.argsort(-lengths, kind="stable"), np.zeros(len(lengths), np.int64), capacity))
        return pd.Series(out)

    def epoch(all_lengths: pd.Series, elites: pd.Series, seeds: pd.Series) -> pd.Series:
        return pd.Series([evolve(np.asarray(x, np.int64), [np.asarray(a) for a in e], capacity, int(s)) for x, e, s in zip(all_lengths, elites, seeds, strict=True)])

    evolved = F.pandas_udf(epoch, "array<long>")
    lengths = F.transform("rows", lambda r: r[length_col].cast("long"))
    seeded = stored(
        block.withColumn("lengths", lengths).withColumn("packing", F.pandas_udf(first_fit, "array<long>")("lengths")), "packing"
    )
    least = F.ceil(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x) / capacity)
    bins = F.array_max("packing") + 1
    islands = seeded.where(bins > least).select("block", "lengths", "packing", F.explode(F.sequence(F.lit(1), F.lit(ISLANDS))).alias("island"))
    # Few bytes but much work: a fixed number of tasks keeps adaptive execution from merging them.
    tasks = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ring = Window.partitionBy("block").orderBy("island")
    for number in range(EPOCHS):
        last = F.max_by("packing", "island").over(Window.partitionBy("block"))
        neighbour = F.coalesce(F.lag("packing").over(ring), last)
        seed = F.xxhash64("block", "island", F.lit(number)).bitwiseAND(F.lit((1 << 62) - 1))
        moved = islands.select("block", "island", "lengths", F.array_distinct(F.array("packing", neighbour)).alias("elites"), seed.alias("seed"))
        islands = stored(moved.repartition(tasks, "block", "island").select("block", "island", "lengths", evolved("lengths", "elites", "seed").alias("packing")), "islands")
    best = islands.groupBy("block").agg(F.min_by("packing", F.struct(bins, F.col("island"))).alias("evolved"))
    final = seeded.join(best, "block", "left").select("block", "rows", "lengths", F.coalesce("evolved", "packing").alias("packing"))

    def offsets(all_lengths: pd.Series, packings: pd.Series) -> pd.Series:
        out = []
        for x, assigned in zip(all_lengths, packings, strict=True):
            order = np.argsort(assigned, kind="stable")
            sizes, own = np.asarray(x)[order], np.asarray(assigned)[order]
            before = np.cumsum(sizes) - sizes
            first = np.flatnonzero(np.diff(own, prepend=-1))
            place = np.empty(len(order), np.int64)
            place[order] = before - np.repeat(before[first], np.diff(first, append=len(own)))
            out.append(place)
        return pd.Series(out)

    def least_filled(all_lengths: pd.Series, packings: pd.Series) -> pd.Series:
        return pd.Series([np.argsort(np.bincount(a, weights=x), kind="stable")[:LOOSE] for x, a in zip(all_lengths, packings, strict=True)])

    placed = final.withColumn("offsets", F.pandas_udf(offsets, "array<long>")("lengths", "packing"))
    placed = placed.withColumn("least", F.pandas_udf(least_filled, "array<long>")("lengths", "packing") if blocks > 1 else F.array().cast("array<long>"))
    each = placed.select("block", "least", F.explode(F.arrays_zip("rows", "packing", "offsets")).alias("x"))
    packed = each.select(
        *[F.col("x.rows")[c].alias(c) for c in kept],
        (F.lit(first_id) + F.col("block") * (1 << 32) + F.col("x.packing")).alias("sequence_id"),
        F.col("x.offsets").alias("offset"),
        F.array_contains("least", F.col("x.packing")).alias("_loose"),
    )
    if blocks == 1:
        return packed.drop("_loose")
    packed = stored(packed, "packed")
    again = pack_pieces(packed.where("_loose").select(*kept), length_col, capacity, first_id + (blocks << 32))
    return packed.where("not _loose").drop("_loose").unionByName(again)
