"""Return models: what they may learn from, what they store, and that they predict at all. Small
ensembles keep the fits short."""

import os
import subprocess
import sys

import pytest
from returnlens.plans import return_model as RM
from returnlens.plans.model_prep import stratified_split_of
from returnlens.plans.reports import cleaned, load_graph
from returnlens.session import stored


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def split(spark, tables):
    return stored(stratified_split_of(spark, tables), "test-sides")


def test_best_threshold_by_hand(spark):
    rows = [(1, 0.9), (0, 0.8), (1, 0.7), (1, 0.7), (0, 0.3), (0, 0.2), (0, 0.15), (1, 0.1)]
    assert RM.best_f1_threshold(spark.createDataFrame(rows, "returned_flag int, predicted_proba double")) == 0.7


def test_stored_graph_holds_all_nodes(spark, tables):
    clean = cleaned(spark, tables)
    stored_tables = {r["name"]: r["rows"] for r in load_graph(spark, tables).collect()}
    for name, key in (("nodes_customer", "customer_id"), ("nodes_order", "order_id"), ("nodes_product", "product_id")):
        assert stored_tables[name] == clean.select(key).distinct().count()
