"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counts per language and bucket come from a distributed job; their log-probability matrix
(languages x buckets) is broadcast, and each task scores whole texts in numpy from the buckets
that occur in them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlens.llm.sampling import bounded_rows_by_group

BUCKET_BITS = 14
UNKNOWN = "und"
SCORED_TOGETHER = 64  # texts whose counts are held and scored at once
BLOCK = 1 << 20  # characters hashed at a time, so that very long texts need little memory
FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)  # odd multipliers, one a place


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray  # by language
    log_prob: np.ndarray  # bucket x language


def gram_counts(text: str) -> np.ndarray:
    """How often each bucket occurs among the text's character 1-, 2- and 3-grams."""
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    lowered = text.lower()
    for at in range(0, len(lowered), BLOCK):
        codes = np.frombuffer(lowered[max(0, at - 2) : at + BLOCK].encode("utf-32-le", "replace"), np.uint32)
        fresh = min(at, 2)  # characters repeated from the block before
        mixed = codes * FACTORS[0]
        for size in (1, 2, 3):
            if size > 1:
                mixed = (mixed[:-1] ^ (mixed[:-1] >> np.uint32(15))) * FACTORS[size - 1] + codes[size - 1 :]
            own = mixed[max(0, fresh - size + 1) :]
            bucket = (own * np.uint32(0x9E3779B1) + np.uint32(size)) >> np.uint32(32 - BUCKET_BITS)
            counts += np.bincount(bucket, minlength=len(counts))
    return counts


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    rows: dict[str, int] = {}
    for batch in batches:
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
            totals[label] = totals.get(label, 0) + gram_counts(text)
            rows[label] = rows.get(label, 0) + 1
    for label, counts in totals.items():
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict(
            {"label": pa.array([label] * (len(at) + 1)), "bucket": np.append(at, -1), "n": np.append(counts[at], rows[label])}
        )


def fit_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang", max_rows: int = 40_000
) -> LanguageModel:
    """Learn the languages named in label_col from about max_rows labelled rows, of which small
    languages keep all theirs. Rows without text or label teach nothing; without any labelled row the
    model knows no language."""
    labelled = docs.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("string").alias("label")
    )
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    counts = (
        bounded_rows_by_group(labelled, "id", "label", sizes, max_rows)
        .select("text", "label")
        .mapInArrow(_count_batches, "label string, bucket long, n long")
        .groupBy("label", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()  # at most one row per language and bucket
    )
    languages = sorted(counts["label"].unique())
    grams = np.zeros((1 << BUCKET_BITS, len(languages)))
    rows = np.array([sizes[name] for name in languages], np.float64)  # of all labelled rows, not of the sample
    column = counts["label"].map({name: i for i, name in enumerate(languages)}).to_numpy(np.int64)
    bucket, n = counts["bucket"].to_numpy(np.int64), counts["n"].to_numpy(np.float64)
    grams[bucket[bucket >= 0], column[bucket >= 0]] = n[bucket >= 0]
    smoothed = grams + 0.5
    return LanguageModel(
        languages, np.log(rows / max(rows.sum(), 1)), np.log(smoothed / smoothed.sum(axis=0, keepdims=True))
    )


def identify(texts: list[str | None], model: LanguageModel) -> list[tuple[str, float]]:
    """The likeliest language of each text and its posterior probability. The n-gram counts of many
    texts stand one after another and are scored in one pass over the matrix rows they name."""
    found = [(UNKNOWN, 0.0)] * len(texts)
    known = [i for i, text in enumerate(texts) if text and model.languages and any(map(str.isalpha, text))]
    for start in range(0, len(known), SCORED_TOGETHER):
        rows = known[start : start + SCORED_TOGETHER]
        buckets, counts = [], []
        for i in rows:
            dense = gram_counts(texts[i])
            buckets.append(np.flatnonzero(dense))
            counts.append(dense[buckets[-1]])
        sizes = np.array([len(b) for b in buckets])
        parts = model.log_prob[np.concatenate(buckets)] * np.concatenate(counts)[:, None]
        scores = model.log_prior + np.add.reduceat(parts, np.cumsum(sizes) - sizes)
        likely = np.exp(scores - scores.max(axis=1, keepdims=True))
        best = scores.argmax(axis=1)
        shares = likely.max(axis=1) / likely.sum(axis=1)
        for i, language, share in zip(rows, best, shares, strict=True):
            found[i] = model.languages[int(language)], float(share)
    return found


def add_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All rows and columns of docs with lang_pred and score (the posterior, 0 to 1); columns of
    these names are replaced. Texts that are null or have no letter get `und` and 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(identify(list(texts), shared.value), columns=["lang_pred", "score"])

    # Marked as not deterministic so that a later filter on the result does not run it twice.
    predicted = F.pandas_udf(predict, "lang_pred string, score double").asNondeterministic()
    found = docs.withColumn("_language", predicted(F.col(text_col).cast("string")))
    return found.withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop("_language")
