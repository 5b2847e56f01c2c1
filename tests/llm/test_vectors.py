"""Whitening and hard-negative mining against plain computations."""

import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from returnlens.llm.negatives import mine_negatives
from returnlens.llm.queries import find_hard_negatives, whiten_embeddings
from returnlens.llm.whitening import fit_whitening, identity_error, refined_eigenvectors, whiten


def write_embeddings(spark, folder, vectors, labels):
    """A table with null vectors, null and non-finite entries, null labels and an extra column."""
    rows = [(i, [float(x) for x in v], int(c), "x") for i, (v, c) in enumerate(zip(vectors, labels, strict=True))]
    broken = [None, [], [None] * 8, [math.nan] * 8, [1.0] * 7 + [math.inf]]
    rows += [(1000 + 100 * i, v, 1, None) for i, v in enumerate(broken)] + [(2100, [0.25] * 8, None, "y")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, whitened string")
    frame.repartition(4).write.parquet(f"{folder}/embeddings.parquet")
    return [(i, np.array(v, np.float32).astype(float), c) for i, v, c, _ in rows if v and None not in v and np.isfinite(v).all()]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = np.random.default_rng(2)
    folder = tmp_path_factory.mktemp("embeddings")
    labels = rng.integers(0, 3, 700)
    return str(folder), write_embeddings(spark, folder, rng.normal(size=(700, 8)) * np.linspace(1, 2, 8) + labels[:, None] / 4, labels)


def test_whitened_embeddings(spark, tables):
    folder, rows = tables
    found = whiten_embeddings(spark, folder).toPandas()
    x = np.array([np.floor(64 * v).astype(int) + 1_000_000 for _, v, _ in rows])
    n, centred = len(x), x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == n * 8 and set(found.n) == {n}
    table = found.pivot(index="vec_id", columns="component", values="whitened").loc[[i for i, *_ in rows]].to_numpy()
    plain = centred @ axes / np.sqrt(values)
    assert np.abs(np.abs(table) - np.abs(plain)).max() < 1e-9
    assert np.allclose(found.drop_duplicates("component").sort_values("component").explained, values / values.sum(), rtol=1e-12)
    assert found.identity_error.max() < 1e-10
    sums = [int(s) for s in x.sum(axis=0)]
    exact = {i: sum((n * int(a) - s) ** 2 for a, s in zip(row, sums, strict=True)) for (i, *_), row in zip(rows, x, strict=True)}
    assert dict(zip(found.vec_id, found.deviation, strict=True)) == exact


def test_close_and_equal_eigenvalues():
    rng = np.random.default_rng(4)
    basis = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    values = np.concatenate([[9, 9, 9, 7 + 3e-9, 7 + 1e-9, 7], np.linspace(5, 1, 30), [1e-3] * 4])
    found, axes = refined_eigenvectors((basis * values) @ basis.T)
    assert np.abs(found - values).max() < 1e-13 * 50
    assert np.abs(axes.T @ axes - np.eye(40)).max() < 1e-15 * 10
    assert np.abs(((basis * values) @ basis.T) @ axes - axes * found).max() < 1e-13
    assert np.abs(np.abs((axes * basis).sum(axis=0))[6:36] - 1).max() < 1e-13


def test_whitening_of_few_flat_and_far_rows(spark):
    schema = "id long, v array<long>"
    empty = spark.createDataFrame([], schema)
    whitened, model = whiten(empty, "v")
    assert whitened.count() == 0 and model.n == 0 and identity_error(whitened) == 0
    same = spark.createDataFrame([(1, [5, 5]), (1, [5, 5]), (2, [1])], schema)
    whitened, model = whiten(same, "v")
    assert [(r.whitened, r.deviation) for r in whitened.collect()] == [([], 0)] * 2
    far = spark.createDataFrame([(1, [0, 3 * 10**8]), (2, [0, 0]), (3, [10**8, 0])] * 40, schema)
    whitened, model = whiten(far, "v")
    assert model.n == 120 and identity_error(whitened) < 1e-12
    assert whitened.where("id = 3").first().deviation == Decimal((120 * 10**8 - 40 * 10**8) ** 2 + (40 * 3 * 10**8) ** 2)
    with pytest.raises(Exception, match="coarser fixed point"):
        fit_whitening(spark.createDataFrame([(1, [0]), (2, [2**40])], schema).coalesce(1), "v")


def plain_negatives(rows, positives=5, negatives=10, low=30, high=90):
    """rows: (id, whole-number vector, label)."""
    out = set()
    for anchor, vector, label in rows:
        if anchor % 100:
            continue
        scored = sorted((-int(vector @ v), i, c) for i, v, c in rows)
        for positive, partner, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
            fit = [s for s in scored if s[2] != label and -low * positive <= -100 * s[0] <= -high * positive]
            out |= {(anchor, partner, rank, i, -positive, -s) for rank, (s, i, _) in enumerate(fit[:negatives], 1)}
    return out


def test_hard_negatives(spark, tables):
    folder, rows = tables
    whole = [(i, np.floor(256 * v).astype(int), (c + 1) % 10 if i % 7 == 0 else c) for i, v, c in rows if c is not None]
    found = find_hard_negatives(spark, folder).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    assert {tuple(r) for r in found.collect()} == plain_negatives(whole)


def test_hard_negatives_with_ties_and_repeated_rows(spark):
    """Few different vectors, so that most scores tie, and more rows of equal ids than of others."""
    rng = np.random.default_rng(6)
    rows = [(i, rng.integers(-2, 4, 3), int(rng.integers(0, 2))) for i in range(301)]
    data = [(i, [int(x) for x in v], c) for i, v, c in rows]
    frame = spark.createDataFrame(data + data[:50] * 3 + [(100, [9, 9, 9], 5)], "vec_id long, embedding array<long>, label int")
    found = mine_negatives(frame, F.col("vec_id") % 100 == 0)
    assert {tuple(r) for r in found.collect()} == plain_negatives(rows)
    assert found.count() == len(found.distinct().collect())
    assert mine_negatives(frame.where("false"), F.col("vec_id") % 100 == 0).count() == 0
    assert mine_negatives(frame, F.lit(False)).count() == 0
