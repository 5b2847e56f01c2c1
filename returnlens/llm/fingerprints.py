"""SimHash near-de-duplication by anchor-point covering.

The anchors are the codewords of a covering code: two binary Golay codes side by side, over 46 of
the 64 fingerprint bits. Every word of 23 bits lies within three bits of exactly one Golay codeword,
so every fingerprint has one home anchor, and each fingerprint within the distance threshold of it
lies within three bits plus the threshold of that anchor. Sending every fingerprint to all anchors
that near, and comparing per anchor those at home with the rest, therefore finds every link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlens.functions.components import connected_nodes
from returnlens.functions.joins import join_small
from returnlens.session import stored

GOLAY_BITS, GOLAY_RADIUS = 23, 3
GOLAY_POLYNOMIAL = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
MAX_BROADCAST = 500_000  # ids sent to every task when rows are dropped
CROWDED = 64  # fingerprints of an anchor up to which each is compared with each


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash over the XXH64 (seed 42) of all word shingles, repeats included, as a signed
    number; zero without words. A-Z is lower-cased, words end at ASCII white space."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    ones = np.zeros(64, np.int64)
    total = len(words) - size + 1
    for at in range(0, total, 1 << 16):
        spans = zip(starts[at : min(total, at + (1 << 16))].tolist(), ends[at + size - 1 :].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


@cache
def nearby_patterns(threshold: int) -> list[list[np.ndarray]]:
    """By syndrome and excess, the changes of a 23-bit word that lead to a codeword; excess is by how
    much the change is larger than the covering radius, from 0 to the threshold."""
    remainder = [1 << i for i in range(GOLAY_BITS)]
    for i in range(11, GOLAY_BITS):
        value = remainder[i - 1] << 1
        remainder[i] = value ^ GOLAY_POLYNOMIAL if value >> 11 else value
    found: list[list[list[int]]] = [[[] for _ in range(threshold + 1)] for _ in range(1 << 11)]
    for weight in range(GOLAY_RADIUS + threshold + 1):
        for bits in combinations(range(GOLAY_BITS), weight):
            syndrome = change = 0
            for bit in bits:
                syndrome, change = syndrome ^ remainder[bit], change | 1 << bit
            found[syndrome][max(0, weight - GOLAY_RADIUS)].append(change)
    return [[np.array(changes, np.int64) for changes in levels] for levels in found]


@cache
def syndromes(low: int, high: int) -> np.ndarray:
    """The syndromes of all 23-bit words whose ones lie from bit low to before bit high."""
    out = np.arange(1 << (high - low), dtype=np.int32) << low
    for bit in range(GOLAY_BITS - 1, 10, -1):
        out = np.where(out >> bit & 1, out ^ (GOLAY_POLYNOMIAL << (bit - 11)), out)
    return out


def syndrome(word: int) -> int:
    """The syndrome of a 23-bit word; it is linear, so two small tables give it."""
    return int(syndromes(0, 12)[word & 0xFFF] ^ syndromes(12, GOLAY_BITS)[word >> 12])


def anchors(value: int, threshold: int) -> np.ndarray:
    """All anchors that a fingerprint within the threshold may have as home; its own comes first."""
    low, high = value & 0x7FFFFF, value >> GOLAY_BITS & 0x7FFFFF
    patterns = nearby_patterns(threshold)
    lows, highs = patterns[syndrome(low)], patterns[syndrome(high)]
    pairs = [
        ((a ^ low)[:, None] << GOLAY_BITS | (b ^ high)[None, :]).ravel()
        for i, a in enumerate(lows)
        for b in highs[: threshold - i + 1]
    ]
    return np.concatenate(pairs)


def near_in_crowd(values: np.ndarray, threshold: int) -> np.ndarray:
    """Links that connect all values within the threshold of each other, without comparing all:
    such values share a neighbour at half the threshold, and a chain through those that share one
    links them. Holds for even thresholds, where values that share one are near indeed."""
    changes = [sum(1 << b for b in bits) for weight in range((threshold + 1) // 2 + 1) for bits in combinations(range(64), weight)]
    parts = -(-len(values) * len(changes) // (1 << 22))  # neighbours by hash class, for bounded memory
    found = []
    for part in range(parts):
        keys, owners = [], []
        for change in changes:
            key = values ^ np.uint64(change)
            own = np.flatnonzero((key * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(parts) == part)
            keys.append(key[own])
            owners.append(own)
        key, owner = np.concatenate(keys), np.concatenate(owners)
        order = np.argsort(key, kind="stable")
        same = np.flatnonzero(key[order][1:] == key[order][:-1])
        found.append(np.stack([values[owner[order[same]]], values[owner[order[same + 1]]]]))
    return np.concatenate(found, axis=1)


def links_by_anchor(anchor: np.ndarray, value: np.ndarray, home: np.ndarray, threshold: int) -> np.ndarray:
    """Pairs of fingerprints within the threshold that meet at an anchor where one is at home. The
    rows are sorted by anchor."""
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    sizes = np.diff(first, append=len(anchor))
    found = [near_in_crowd(value[a : a + n], threshold) for a, n in zip(first[sizes > CROWDED], sizes[sizes > CROWDED], strict=True)]
    left = np.repeat(first + sizes, sizes) - np.arange(len(anchor))  # rows of the anchor from here on
    at = np.flatnonzero(np.repeat(sizes <= CROWDED, sizes))
    for shift in range(1, CROWDED):
        at = at[left[at] > shift]
        if not len(at):
            break
        near = np.bitwise_count(value[at] ^ value[at + shift]) <= threshold
        hit = at[near & (home[at] | home[at + shift])]
        found.append(np.stack([value[hit], value[hit + shift]]))
    return np.concatenate(found, axis=1) if found else np.empty((2, 0), np.uint64)


def near_links(fingerprints: DataFrame, threshold: int) -> DataFrame:
    """Pairs (a, b) of different fingerprints that connect all within the threshold of each other.
    Takes distinct signed 64-bit numbers in column fingerprint."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for at in range(0, len(values), 2000):
                own = values[at : at + 2000]
                near = [anchors(v, threshold) for v in own.tolist()]
                sizes = np.array([len(x) for x in near])
                home = np.zeros(int(sizes.sum()), bool)
                home[np.cumsum(sizes) - sizes] = True
                yield pa.RecordBatch.from_pydict({"anchor": np.concatenate(near), "fingerprint": np.repeat(own, sizes), "home": home})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[list[np.ndarray]] = []  # rows of the last anchor, which may go on
        for batch in chain(batches, [None]):
            if batch is not None:
                rows = [batch[name].to_numpy(zero_copy_only=False) for name in ("anchor", "fingerprint", "home")]
                if not len(rows[0]):
                    continue
                waiting.append(rows)
                if waiting[0][0][0] == rows[0][-1]:
                    continue
            if not waiting:
                continue
            anchor, value, home = (np.concatenate(x) for x in zip(*waiting, strict=True))
            end = int(np.searchsorted(anchor, anchor[-1])) if batch is not None else len(anchor)
            waiting = [[anchor[end:], value[end:], home[end:]]] if end < len(anchor) else []
            a, b = links_by_anchor(anchor[:end], value[:end].view(np.uint64), home[:end], threshold)
            yield pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

    spread_out = fingerprints.select("fingerprint").mapInArrow(spread, "anchor long, fingerprint long, home boolean")
    met = spread_out.repartition("anchor").sortWithinPartitions("anchor")
    return met.mapInArrow(compare, "a long, b long").distinct()


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, threshold: int = 2) -> DataFrame:
    """id, fingerprint (signed long) and component_id, the smallest id that a chain of fingerprints
    at most threshold bits apart leads to, for every row of docs. Null and empty texts have
    fingerprint zero and link like any other; a row without id never names a component unless all
    its members lack one. The threshold must be even."""
    if threshold % 2:
        raise ValueError("the bit distance must be even")

    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    printed = docs.select(F.col(id_col), F.pandas_udf(hashed, "long")(F.col(text_col).cast("string")).alias("fingerprint"))
    rows = stored(printed, "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min(id_col).alias("least")), "distinct-fingerprints")
    member = connected_nodes(near_links(distinct, threshold), "a", "b")
    joined = distinct.join(member, F.col("fingerprint") == F.col("node"), "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = joined.join(named, "component").select("fingerprint", "component_id")
    return rows.join(labels, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, threshold: int = 2) -> DataFrame:
    """The rows of docs, with their columns, whose id names their component: one for each group of
    near copies. Ids must be present and unique."""
    groups = group_near_copies(docs, id_col, text_col, shingle, threshold)
    extra = stored(groups.where(F.col(id_col) != F.col("component_id")).select(id_col), "near-copies")
    return join_small(docs, extra, id_col, "left_anti", MAX_BROADCAST).select(docs.columns)
