"""Quality scores: random-indexing word vectors pooled per document, then a two-layer network.

Every hashed word owns a sparse random index vector; its word vector adds the index vectors of the
words around it in the training texts. A document is the mean of its words' vectors. A small numpy
network turns that into a score, and a temperature fitted on rows kept out of training makes the
score a calibrated probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlens.llm.sampling import bounded_rows
from returnlens.llm.words import word_hashes
from returnlens.session import stored

BUCKET_BITS = 14
SIZE = 64  # numbers in a word vector
WINDOW = 2  # neighbours on each side
CHUNK = 1 << 16  # words whose neighbourhoods are summed at a time
BLOCKS = 16  # parts of the word-vector table that are summed apart


def index_vectors(seed: int = 42) -> np.ndarray:
    """A sparse random vector for every bucket: eight of its numbers are 1 or -1."""
    rng = np.random.default_rng(seed)
    chosen = np.argsort(rng.random((1 << BUCKET_BITS, SIZE)), axis=1)[:, :8]
    vectors = np.zeros((1 << BUCKET_BITS, SIZE), np.float32)
    np.put_along_axis(vectors, chosen, rng.choice([-1.0, 1.0], chosen.shape).astype(np.float32), axis=1)
    return vectors


def word_buckets(text: str | None) -> np.ndarray:
    hashes, _, _ = word_hashes((text or "").encode("utf-8", "replace"), symbols=True)
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def context_sums(texts: list[str], index: np.ndarray) -> np.ndarray:
    """For every bucket the sum of the index vectors of its words' neighbours."""
    total = np.zeros_like(index)
    for text in texts:
        buckets = word_buckets(text)
        for at in range(0, len(buckets), CHUNK):
            own = buckets[at : at + CHUNK]
            around = np.zeros((len(own), SIZE), np.float32)
            for shift in (s for s in range(-WINDOW, WINDOW + 1) if s):
                low, high = max(0, at + shift), min(len(buckets), at + len(own) + shift)
                if low < high:
                    around[low - at - shift : high - at - shift] += index[buckets[low:high]]
            order = np.argsort(own, kind="stable")
            first = np.flatnonzero(np.diff(own[order], prepend=-1))
            total[own[order][first]] += np.add.reduceat(around[order], first, axis=0)
    return total


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray  # bucket x SIZE
    mean: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float


def pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """The mean of the text's word vectors; zeros without words."""
    buckets = word_buckets(text)
    counts = np.bincount(buckets, minlength=len(vectors))
    at = np.flatnonzero(counts)
    return counts[at].astype(np.float32) @ vectors[at] / np.float32(max(len(buckets), 1))


def logits(inputs: np.ndarray, layers: tuple) -> np.ndarray:
    weights, bias, out, shift = layers
    return np.tanh(inputs @ weights + bias) @ out + shift


def probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


def train_network(inputs: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 42) -> tuple:
    """Fit the two layers by mini-batch Adam on the logistic loss."""
    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 1 / np.sqrt(inputs.shape[1]), (inputs.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.1, hidden), np.zeros(1)]
    mean, square, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        order = rng.permutation(len(inputs))
        for at in range(0, len(order), 256):
            x, y = inputs[order[at : at + 256]], labels[order[at : at + 256]]
            inner = np.tanh(x @ params[0] + params[1])
            error = (probability(inner @ params[2] + params[3]) - y) / len(x)
            back = np.outer(error, params[2]) * (1 - inner**2)
            slopes = [x.T @ back + 1e-4 * params[0], back.sum(axis=0), inner.T @ error + 1e-4 * params[2], error.sum(keepdims=True)]
            step += 1
            for i, slope in enumerate(slopes):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.999 * square[i] + 0.001 * slope**2
                params[i] -= 0.003 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    return params[0], params[1], params[2], float(params[3][0])


def fit_temperature(logit: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits with the least logistic loss on rows not trained on."""
    choices = np.geomspace(0.25, 8, 60)
    losses = [np.mean(np.logaddexp(0, logit / t) - labels * logit / t) for t in choices]
    return float(choices[int(np.argmin(losses))])


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_rows: int = 20_000
) -> QualityModel:
    """Learn from the texts of about max_rows rows of labels, a table of (id, 0/1 label). Null
    labels teach nothing, a null text is an empty one. Without any labelled row every score is 0.5."""
    spark = docs.sparkSession
    index = index_vectors()
    picked = bounded_rows(labels.where(F.col(label_col).isNotNull()), id_col, max_rows)
    labelled = docs.select(id_col, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).join(
        F.broadcast(picked.select(id_col, F.col(label_col).cast("double").alias("label"))), id_col
    )  # about max_rows short rows
    sample = stored(labelled.select("text", "label"), "labelled")
    part = len(index) // BLOCKS

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(index)
        for batch in batches:
            total += context_sums(batch["text"].to_pylist(), index)
        yield pa.RecordBatch.from_pydict(
            {"block": np.arange(BLOCKS), "sums": [total[i * part : (i + 1) * part].tobytes() for i in range(BLOCKS)]}
        )

    def add_up(block: pd.DataFrame) -> pd.DataFrame:
        sums = sum(np.frombuffer(s, np.float32).astype(np.float64) for s in block["sums"])
        return pd.DataFrame({"block": block["block"].iloc[:1], "sums": [sums.tobytes()]})

    tables = (
        sample.coalesce(16)
        .mapInArrow(sum_contexts, "block long, sums binary")
        .groupBy("block")
        .applyInPandas(add_up, "block long, sums binary")
        .toPandas()
        .sort_values("block")
    )
    vectors = index.astype(np.float64)
    if len(tables):
        around = np.concatenate([np.frombuffer(s) for s in tables["sums"]]).reshape(index.shape)
        vectors = vectors + around / np.maximum(np.linalg.norm(around, axis=1, keepdims=True), 1e-9)
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    shared = spark.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [pooled(t, shared.value).tolist() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"label": batch["label"], "vector": pa.array(rows, pa.list_(pa.float32()))})

    rows = sample.mapInArrow(pool, "label double, vector array<float>").toPandas()  # max_rows short vectors
    if rows.empty:
        return QualityModel(vectors, np.zeros(SIZE), np.ones(SIZE), (np.zeros((SIZE, 1)), np.zeros(1), np.zeros(1), 0.0), 1.0)
    rows["vector"] = rows["vector"].map(tuple)
    rows = rows.sort_values(["vector", "label"])  # the same model whatever order the rows came in
    inputs, labels = np.array(rows["vector"].tolist(), np.float64), rows["label"].to_numpy()
    mean, spread = inputs.mean(axis=0), inputs.std(axis=0) + 1e-6
    inputs = (inputs - mean) / spread
    held = np.arange(len(inputs)) % 5 == 4
    layers = train_network(inputs[~held], labels[~held])
    temperature = fit_temperature(logits(inputs[held], layers), labels[held]) if held.any() else 1.0
    return QualityModel(vectors, mean, spread, layers, temperature)


def add_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """All rows and columns of docs with quality_score, the calibrated probability of label 1; a
    column of that name is replaced. Null and empty texts are scored as texts without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pd.Series) -> pd.Series:
        m = shared.value
        inputs = np.array([pooled(t, m.vectors) for t in texts]).reshape(len(texts), SIZE)
        return pd.Series(probability(logits((inputs - m.mean) / m.spread, m.layers) / m.temperature))

    scored = F.pandas_udf(score, "double").asNondeterministic()
    return docs.withColumn("quality_score", scored(F.col(text_col).cast("string")))
