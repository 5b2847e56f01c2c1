"""Retention, delay and rank reports against plain pandas on the small tables."""

from returnlens.operators.explore import with_rank
from returnlens.plans import reports


def test_repeat_customers(spark, data_root):
    tables = f"{data_root}/sf0.001"
    lines = reports.clean_orders(spark, tables).select("customer_id", "region", "order_id").toPandas()
    orders = lines.groupby(["customer_id", "region"], dropna=False)["order_id"].nunique()
    found = reports.repeat_customers_by_segment(spark, tables).toPandas()
    assert found["customers"].sum() == len(orders)
    assert found["repeat_customers"].sum() == (orders > 1).sum()
    assert not found.duplicated(["segment", "region"]).any()


def test_delay_buckets_cover_all_orders(spark, data_root):
    tables = f"{data_root}/odd"
    found = reports.return_rate_by_ship_mode_and_delay(spark, tables).toPandas()
    assert found["orders"].sum() == reports.nodes_order(spark, tables).count()
    assert set(found["delay_bucket"]) <= {"before order", "0-3", "4-7", "8+", "unknown"}
    assert not found.duplicated(["ship_mode", "delay_bucket"]).any()


def test_equal_values_share_a_rank(spark):
    rows = spark.createDataFrame([("a", 3.001), ("b", 3.0), ("c", 9.0), ("d", -1.0)], "name string, x double")
    assert {r["name"]: r["rank"] for r in with_rank(rows, "x", 2, "rank").collect()} == {"c": 1, "a": 2, "b": 2, "d": 4}
