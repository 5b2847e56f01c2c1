"""Exact measures on many distinct scores, and streams and upserts that lose no line."""
from returnlens.operators import clean as C
from returnlens.plans import model_prep, reports
from returnlens.sources.tables import read_order_lines


def test_removing_copies_shuffles_only_needed_columns(spark, data_root):
    kept = C.distinct_keyed_lines(read_order_lines(spark, f"{data_root}/sf0.001"))
    assert kept.count() == C.drop_missing_keys(read_order_lines(spark, f"{data_root}/sf0.001")).distinct().count()
    shuffled = kept.select("order_id").groupBy("order_id").count()._jdf.queryExecution().optimizedPlan().toString().split("Aggregate")[2]
    assert "RepartitionByExpression [order_id" in shuffled and "first(" not in shuffled


def test_projected_graph_cleans_raw_lines_once(spark, data_root):
    files = reports.project_graph(spark, f"{data_root}/sf0.001").inputFiles()
    assert files and not any("order_lines" in file for file in files)


def test_target_encoding_cleans_raw_lines_once(spark, data_root):
    files = model_prep.target_encoding(spark, f"{data_root}/sf0.001").inputFiles()
    assert files and not any("order_lines" in file for file in files)
