"""Laws of the repaired tables."""

import os

import pytest
from pyspark.sql import functions as F

from returnlens.operators.repair import recovered_returns, spelling_changes
from returnlens.plans import reports
from returnlens.schema import CATEGORICAL_FEATURES
from returnlens.sources.tables import read_order_returns


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_spellings_are_unified_once(spark, data_root, tmp_path, folder):
    tables, out = os.path.join(data_root, folder), str(tmp_path / "out")
    changes = reports.unify_spellings(spark, tables, out)
    assert changes.count() > 0
    repaired, clean = spark.read.parquet(f"{out}/orders_clean"), reports.cleaned(spark, tables)
    assert spelling_changes(repaired).count() == 0
    assert repaired.count() == clean.count()
    for name in CATEGORICAL_FEATURES:
        assert repaired.select(F.lower(F.trim(name))).distinct().count() == repaired.select(name).distinct().count()


def test_recovered_returns_count_once(spark, data_root, tmp_path):
    tables, out = os.path.join(data_root, "sf0.01"), str(tmp_path / "out")
    found = reports.recover_unmatched_returns(spark, tables, out)
    gained = found.where("matched_order_id is not null").agg(F.sum("records")).first()[0]
    assert gained > 0
    per_order = F.max("returned_count").alias("n")
    before = reports.cleaned(spark, tables).groupBy("order_id").agg(per_order)
    after = spark.read.parquet(f"{out}/orders_clean").groupBy("order_id").agg(per_order.alias("m"))
    both = before.join(after, "order_id").agg(F.sum(F.col("m") - F.col("n")), F.min(F.col("m") - F.col("n")), F.count("*")).first()
    assert (both[0], both[1], both[2]) == (gained, 0, before.count())
    left = spark.read.parquet(f"{out}/unmatched_returns").count()
    counted = after.agg(F.sum("m")).first()[0]
    assert left + counted == read_order_returns(spark, tables).count()


def test_ids_that_are_alike_to_two_orders_stay_unmatched(spark):
    clean = spark.createDataFrame([("A1",), ("B1",), ("b1 ",), ("É1",)], "order_id string")
    returns = spark.createDataFrame([("Yes", i) for i in ("a1\t", "A1", " B1", "é1", None, "a1\t")], "returned string, order_id string")
    found = {r.order_id: (r.records, r.matched_order_id) for r in recovered_returns(clean, returns).collect()}
    assert found == {"a1\t": (2, "A1"), " B1": (1, None), "é1": (1, None)}
