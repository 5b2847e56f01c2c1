"""Near-duplicate texts by circulant MinHash.

A text is the set of its distinct word shingles. One permutation scatters the shingles over the
numbers of 32 bits; a second one, shifted on by one place for every coordinate, ranks them, and the
least rank is the coordinate. Two permutations thus give signatures of any length. Texts that agree
in all coordinates of a band are candidates. Chains of candidates form clusters, inside which full
sets are compared until every text is linked or has been compared with all others.

Bands are chosen so that a pair at the limit of similarity shares none less than once in ten million
pairs; pairs above it are missed far more seldom still.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnlens.functions.components import connected_nodes
from returnlens.functions.joins import join_small
from returnlens.llm.runs import runs
from returnlens.llm.words import LOWER, MULTIPLIER
from returnlens.session import stored

BAND = 7  # coordinates in a band
MISSED = 1e-7  # share of pairs at the limit that may have no band in common
BLOCK_SHINGLES = 2_000_000  # shingles of a cluster's block; two blocks meet in a task
MAX_BROADCAST = 500_000  # rows of two numbers each
CHUNK = 512  # shingles ranked at a time, so that their ranks stay in the processor's cache
BYTES = 1 << 20  # bytes hashed at a time; a block ends at white space

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
SCATTER, FIRST, SECOND = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35)


def word_hashes(raw: bytes) -> np.ndarray:
    """A 64-bit hash of every run of bytes without ASCII white space; case of A-Z is ignored."""
    found, at = [], 0
    data = np.frombuffer(raw, np.uint8)
    while at < len(data):
        end = min(len(data), at + BYTES)
        while end < len(data) and not SPACE[data[end]]:
            end += 1
        part = data[at:end]
        at = end
        borders = np.flatnonzero(np.diff(SPACE[part], prepend=True))
        if not len(borders):
            continue
        part, borders = part[borders[0] :], borders - borders[0]
        sizes = np.diff(borders, append=len(part))
        place = np.arange(len(part)) - np.repeat(borders, sizes)
        powers = np.multiply.accumulate(np.full(int(sizes.max()), MULTIPLIER, np.uint64))
        mixed = np.add.reduceat((LOWER[part] + np.uint64(1)) * powers[place], borders)[::2]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MULTIPLIER
        found.append(mixed ^ (mixed >> np.uint64(32)))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_set(raw: bytes, size: int) -> np.ndarray:
    """The distinct hashes, in order, of all runs of so many words; of the whole text if it has fewer."""
    words = word_hashes(raw)
    size = min(size, len(words))
    if not size:
        return words
    total = len(words) - size + 1
    hashes = np.zeros(total, np.uint64)
    for shift in range(size):
        hashes = (hashes ^ (hashes >> np.uint64(31))) * MULTIPLIER + words[shift : shift + total]
    hashes ^= hashes >> np.uint64(29)
    hashes.sort()
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """The circulant MinHash of a set that isn't empty."""
    scattered = (shingles >> np.uint64(32)).astype(np.uint32) * SCATTER
    scattered ^= scattered >> np.uint32(16)
    # The second permutation multiplies first, so its shift by k is one by k times the factor.
    shifts = (np.arange(coordinates, dtype=np.uint32) * FIRST)[:, None]
    least = np.full(coordinates, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(scattered), CHUNK):
        rank = (scattered[at : at + CHUNK] * FIRST)[None, :] - shifts
        rank ^= rank >> np.uint32(15)
        rank *= SECOND
        np.minimum(least, rank.min(axis=1), out=least)
    return least


def bands_for(percent: int) -> int:
    """How many bands a pair at the limit needs."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND))


def band_keys(shingles: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit number for every band of the signature; it tells bands apart."""
    coordinates = signature(shingles, bands * BAND).reshape(bands, BAND).astype(np.uint64)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in coordinates.T:
        keys = (keys ^ (keys >> np.uint64(29))) * MULTIPLIER + column
    return (keys ^ (keys >> np.uint64(32))).view(np.int64)


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set the number of the first one that a chain of similar sets leads to.

    Every set reached is compared with all that are still unreached, so a group whose members are
    alike costs one comparison each.
    """
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    inside = np.zeros(int(codes.max()) + 1, np.int32)
    group = np.arange(len(sets))
    rows, left, flat = group.copy(), np.ones(len(sets), bool), codes
    starts = ends - sizes
    while left.any():
        at = int(np.argmax(left))
        left[at] = False
        first = rows[at]
        reached = [first]
        while reached and left.any():
            one = reached.pop()
            own = codes[ends[one] - sizes[one] : ends[one]]
            inside[own] = 1
            shared = np.add.reduceat(inside[flat], starts)
            inside[own] = 0
            near = left & (100 * shared >= percent * (sizes[rows] + sizes[one] - shared))
            left &= ~near
            group[rows[near]] = first
            reached.extend(rows[near].tolist())
            if 2 * left.sum() < len(rows):
                flat, rows = flat[np.repeat(left, sizes[rows])], rows[left]
                starts, left = np.cumsum(sizes[rows]) - sizes[rows], np.ones(len(rows), bool)
    return group


def candidate_clusters(texts: DataFrame, bands: int) -> DataFrame:
    """node and component: texts that a chain of shared bands connects. Takes columns node and bands."""

    def first_of_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band, first = None, 0
        for batch in batches:
            if not len(batch):
                continue
            keys, nodes = batch["band"].to_numpy(), batch["node"].to_numpy()
            opens = np.flatnonzero(np.diff(keys, prepend=keys[0] ^ 1))
            leaders = nodes[opens]
            if keys[0] == band:
                leaders[0] = first
            leader = np.repeat(leaders, np.diff(opens, append=len(keys)))
            band, first = keys[-1], leader[-1]
            pairs = np.unique(np.stack([leader, nodes], axis=1)[leader != nodes], axis=0)
            yield pa.RecordBatch.from_pydict({"a": pairs[:, 0], "b": pairs[:, 1]})

    buckets = texts.select("node", F.explode("bands").alias("band")).repartition("band").sortWithinPartitions("band", "node")
    return connected_nodes(buckets.mapInArrow(first_of_bucket, "a long, b long"), "a", "b")


def similar_links(sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar texts of every cluster. Takes node, shingles and size of
    all texts, and node and component of those in clusters. A cluster above BLOCK_SHINGLES is dealt
    into blocks, and each pair of blocks meets in a task of its own."""
    inside = stored(join_small(sets, members, "node", max_rows=MAX_BROADCAST), "clustered-texts")
    sizes = inside.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own"))
    )
    dealt = inside.join(sizes, "component").withColumn("own", block).withColumn("other", F.explode(others))
    met = dealt.select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cluster in runs(batches, "component", "i", "j"):
            nodes = cluster["node"].to_numpy()
            group = similar_groups([np.frombuffer(s, np.uint64) for s in cluster["shingles"].to_pylist()], percent)
            linked = np.flatnonzero(group != np.arange(len(group)))
            if len(linked):
                yield pa.RecordBatch.from_pydict({"a": nodes[group[linked]], "b": nodes[linked]})

    keys = ["component", "i", "j"]
    return met.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")


def group_similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, percent: int = 80) -> DataFrame:
    """For every row of docs its id, n_shingles (distinct word shingles) and component_id, the smallest
    id that a chain of similar texts leads to.

    Texts are similar when their sets share at least percent hundredths of their union. A text
    without words, or null, has no shingle and is alone. Equal texts are linked, rows with equal ids
    or without one too; a missing id names a component only if all its members lack one. Other
    columns aren't read.
    """
    bands = bands_for(percent)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["_text"].cast(pa.large_binary())
            for at in range(0, len(batch), 500):
                sets = [shingle_set(t or b"", shingle) for t in texts[at : at + 500].to_pylist()]
                columns = {
                    id_col: batch[id_col][at : at + 500],
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "digest": pa.array([blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                    "shingles": pa.array([s.tobytes() for s in sets], pa.binary()),
                    "bands": pa.array([band_keys(s, bands) if len(s) else None for s in sets], pa.list_(pa.int64())),
                }
                yield pa.RecordBatch.from_pydict(columns)

    schema = T.StructType([docs.schema[id_col]]).add("n_shingles", "long").add("digest", "binary")
    schema = schema.add("shingles", "binary").add("bands", T.ArrayType(T.LongType()))
    read = docs.select(id_col, F.col(text_col).cast("string").alias("_text"))
    rows = stored(read.mapInArrow(described, schema).withColumn("node", F.monotonically_increasing_id()), "shingles")
    # Of rows with equal sets, one takes part.
    texts = stored(rows.where("n_shingles > 0").groupBy("digest").agg(F.min("node").alias("node"), F.min(id_col).alias("least")), "texts")
    banded = join_small(rows.select("node", "bands"), texts.select("node"), "node", max_rows=MAX_BROADCAST)
    clusters = candidate_clusters(banded, bands)
    sets = rows.select("node", "shingles", F.col("n_shingles").alias("size"))
    member = connected_nodes(similar_links(sets, clusters, percent), "a", "b")
    grouped = stored(texts.join(member, "node", "left").withColumn("component", F.coalesce("component", "node")), "similar-texts")
    named = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = grouped.join(named, "component").select("digest", "component_id")
    joined = rows.select(id_col, "n_shingles", "digest").join(labels, "digest", "left")
    alone = F.when(F.col("n_shingles") == 0, F.col(id_col)).otherwise(F.col("component_id"))
    return joined.select(id_col, "n_shingles", alone.alias("component_id"))
