"""Token ids of whole corpora in a compact binary form: Simple-8b words in blocks.

A 64-bit word holds a selector in its upper four bits and as many ids as fit into the other sixty
at one width. Widths run from 1 bit (sixty ids) to 60 bits (one id, the escape for ids too wide for
any shorter form). Every block of 1,024 ids starts a new word, and each file row keeps the number of
words of its blocks, so blocks are packed and unpacked side by side in numpy. Files are Parquet, one
row for about a million ids of whole documents, in ascending document order over all files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.llm.numbering import offsets_before
from returnlens.llm.tokens import encoder

COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])  # ids in a word, by selector
WIDTHS = 60 // COUNTS  # bits of an id in it
BLOCK = 1024  # ids
ROW_IDS = 1 << 20  # ids after which a file row ends with the document


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of all blocks in a row and the number of words of each block."""
    blocks = -(-len(ids) // BLOCK)
    if not blocks:
        return np.empty(0, np.uint64), np.empty(0, np.int32)
    width = BLOCK + COUNTS[0]  # a word may reach past its block's end, where zeros stand
    padded = np.zeros((blocks, width), ids.dtype)
    padded[:, :BLOCK] = np.pad(ids, (0, blocks * BLOCK - len(ids))).reshape(blocks, BLOCK)
    needed = np.zeros(padded.shape, np.uint8)  # narrowest form that holds the ids from here on
    largest = int(ids.max())
    for bits in WIDTHS[:-1].tolist():
        if largest >= 1 << bits:
            needed += padded >= 1 << bits
    selector = np.full(padded.shape, len(COUNTS) - 1, np.uint8)  # of a word that starts here
    for s in range(len(COUNTS) - 2, -1, -1):
        more = COUNTS[s] - COUNTS[s + 1]
        needed[:, :-more] = np.maximum(needed[:, :-more], needed[:, more:])
        selector[needed <= s] = s
    padded, selector = padded.ravel(), selector.ravel()
    at = np.arange(blocks) * width
    limit = at + np.minimum(BLOCK, len(ids) - np.arange(blocks) * BLOCK)
    starts = []
    while len(at):  # the next word of every block that has one
        starts.append(at)
        at = at + COUNTS[selector[at]]
        at, limit = at[at < limit], limit[at < limit]
    start = np.sort(np.concatenate(starts))
    chosen = selector[start]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        own = np.flatnonzero(chosen == s)
        for k in range(COUNTS[s]):
            words[own] |= padded[start[own] + k].astype(np.uint64) << np.uint64(k * WIDTHS[s])
    return words, np.bincount(start // width, minlength=blocks).astype(np.int32)


def unpack(words: np.ndarray, block_words: np.ndarray, n: int) -> np.ndarray:
    """The n ids that pack() was given, as unsigned 32-bit numbers."""
    width = BLOCK + COUNTS[0]
    out = np.empty(len(block_words) * width, np.uint32)
    chosen = (words >> np.uint64(60)).astype(np.int64)
    before = np.cumsum(COUNTS[chosen]) - COUNTS[chosen]
    first = np.cumsum(block_words) - block_words
    start = before + np.repeat(np.arange(len(block_words)) * width - before[first], block_words)
    for s in np.unique(chosen):
        own = np.flatnonzero(chosen == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            out[start[own] + k] = words[own] >> np.uint64(k * WIDTHS[s]) & mask
    return out.reshape(-1, width)[:, :BLOCK].ravel()[:n]


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0) -> None:
    """Encode every text, end it with end_id and write the ids to a new folder in ascending order of
    a whole-number id; rows without id come first, equal ids in any order. Null texts are empty."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, names, parts = TaskContext.get().partitionId(), 0, [], []
        tokenizer, end = encoder(tokenizer_json), np.array([end_id], np.uint32)

        def row() -> pa.RecordBatch:
            words, block_words = pack(np.concatenate(parts))
            values = {"part": part, "start": start, "doc_ids": names, "lengths": [len(p) for p in parts]}
            values |= {"block_words": block_words, "words": words.astype("<u8").tobytes()}
            return pa.RecordBatch.from_pylist([values], schema=batch_schema)

        held = 0
        for batch in batches:
            for name, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                names.append(name)
                parts.append(np.concatenate([tokenizer.encode(text.as_py()), end]))
                held += len(parts[-1])
                if held >= ROW_IDS:
                    yield row()
                    start, held, names, parts = start + held, 0, [], []
        if names:
            yield row()

    numbers = pa.list_(pa.int64())
    batch_schema = pa.schema(
        {"part": pa.int64(), "start": pa.int64(), "doc_ids": numbers, "lengths": numbers, "block_words": pa.list_(pa.int32()), "words": pa.binary()}
    )
    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = ordered.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(
        encode, "part long, start long, doc_ids array<long>, lengths array<long>, block_words array<int>, words binary"
    )
    rows.write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (the ids of all documents before it), n_tokens and ids (little-endian unsigned
    32-bit numbers) of every document in a folder of token files."""
    rows = spark.read.parquet(path)
    totals = rows.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    # One row per partition of the writing job.
    placed = rows.join(F.broadcast(offsets_before(totals, "part", "n")), "part").withColumn("start", F.col("start") + F.col("offset"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                lengths = np.array(batch["lengths"][row].values)
                words = np.frombuffer(batch["words"][row].as_buffer(), "<u8")
                ids = unpack(words, np.array(batch["block_words"][row].values), int(lengths.sum()))
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_ids"][row].values,
                        "start": ends - lengths + batch["start"][row].as_py(),
                        "n_tokens": lengths,
                        "ids": [ids[a:b].astype("<u4").tobytes() for a, b in zip(ends - lengths, ends, strict=True)],
                    }
                )

    wanted = placed.select("start", "doc_ids", "lengths", "block_words", "words")
    return wanted.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
