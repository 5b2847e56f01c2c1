"""Linear models fitted together against a plain optimiser, and the model search end to end."""

import os

import numpy as np
import pytest
from returnlens.operators.split import stratified_folds


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(900, 4)) * [1, 10, 0.1, 1] + [0, 50, 0, 0]
    y = (x[:, 0] + x[:, 1] / 10 - 5 + rng.normal(size=900) > 1).astype(float)
    x[rng.random(900) < 0.1, 3] = np.nan
    data = [(float(b), i % 3, [float(v) for v in a]) for i, (a, b) in enumerate(zip(x, y, strict=True))]
    return data, spark.createDataFrame(data, "label double, fold int, features array<double>").repartition(4)


def plain_fit(data, setting, fold, steps=20_000):
    """Proximal gradient descent, one model alone."""
    x = np.array([f for *_, f in data])
    x = np.nan_to_num((x - np.nanmean(x, axis=0)) / np.nanstd(x, axis=0))
    y, folds = np.array([r[0] for r in data]), np.array([r[1] for r in data])
    x, y = np.hstack([x, np.ones((len(x), 1))])[folds != fold], y[folds != fold]
    share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
    w = np.zeros(x.shape[1])
    l1, l2 = setting.penalty * setting.l1_share, setting.penalty * (1 - setting.l1_share)
    for _ in range(steps):
        step = w - 0.5 * ((share * (1 / (1 + np.exp(-x @ w)) - y)) @ x + l2 * np.append(w[:-1], 0))
        w = np.append(np.sign(step[:-1]) * np.maximum(np.abs(step[:-1]) - 0.5 * l1, 0), step[-1])
    return w


def test_folds_hold_equal_shares_of_each_label(spark):
    df = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(600)], "id long, label int")
    folds = stratified_folds(df, "label", 3).groupBy("fold", "label").count().collect()
    assert sorted((r["fold"], r["label"], r["count"]) for r in folds) == [(f, y, n) for f in range(3) for y, n in ((0, 180), (1, 20))]
