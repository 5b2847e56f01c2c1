"""Cleaning, splitting, encoding, oversampling, sampling and approximate answers on rows built
by the tests, checked against brute-force answers computed in Python."""

import datetime as dt
from collections import Counter
import os
import random

import pytest
from pyspark.sql import functions as F

from returnlens.operators import clean as C
from returnlens.operators import explore as E
from returnlens.operators import features as FT
from returnlens.operators import split as SP
from returnlens.plans import reports
from returnlens.schema import RAW_ORDER_LINES, RAW_RETURNS, RAW_TEXT_COLUMNS

T0 = dt.datetime(2024, 1, 1)


def raw_line(order_id, customer_id="C1", product_id="P1", sales="10.5", order_date="1/5/2024", loaded=0, **extra):
    row = {c: None for c in RAW_TEXT_COLUMNS}
    row.update(
        order_id=order_id, customer_id=customer_id, product_id=product_id, sales=sales,
        order_date=order_date, ship_date="2024-01-09", ship_mode="Standard", region="West",
    )
    row.update(extra)
    return tuple(row[c] for c in RAW_TEXT_COLUMNS) + (T0 + dt.timedelta(hours=loaded),)


def test_clean_orders_rules(spark):
    lines = spark.createDataFrame(
        [
            raw_line("O1"),
            raw_line("O1"),  # an exact copy, kept once
            raw_line("O1", loaded=5),  # same text landed again later: a distinct raw row
            raw_line("O2", sales=" 7 ", order_date="2024-02-30"),  # padded amount, impossible date
            raw_line("O3", sales="n/a", order_date="13/45/2024"),
            raw_line(None),  # no order id: dropped
            raw_line("O4", customer_id=None),  # no customer id: dropped
        ],
        RAW_ORDER_LINES,
    )
    returns = spark.createDataFrame([("Yes", "O1"), ("Yes", "O1"), ("Yes", None), ("Yes", "O9")], RAW_RETURNS)
    got = C.clean_orders(lines, returns).collect()
    by_order = {}
    for r in got:
        by_order.setdefault(r["order_id"], []).append(r)
    assert sorted(by_order) == ["O1", "O2", "O3"]
    assert len(by_order["O1"]) == 2 and all(r["returned_count"] == 2 for r in by_order["O1"])
    assert by_order["O1"][0]["order_date"] == dt.date(2024, 1, 5)
    assert by_order["O2"][0]["sales"] == 7.0 and by_order["O2"][0]["order_date"] is None
    assert by_order["O3"][0]["sales"] is None and by_order["O3"][0]["returned_count"] == 0
    rejected = {r["reason"] for r in C.rejected_order_lines(lines).collect()}
    assert rejected == {"order_id", "customer_id"}


def split_rows(n=1000, positives=0.1, seed=5):
    rng = random.Random(seed)
    rows = [(f"O{i // 3}", f"C{rng.randint(0, 40)}", f"P{rng.randint(0, 20)}", int(rng.random() < positives)) for i in range(n)]
    rows += rows[:20]  # repeated lines
    return rows


SPLIT_SCHEMA = "order_id string, customer_id string, product_id string, returned_flag int"


def test_stratified_split_quota_and_repeatable(spark):
    rows = split_rows()
    df = spark.createDataFrame(rows, SPLIT_SCHEMA)
    first = SP.split_stratified(df, "returned_flag", 0.2, 42)
    counts = {(r["returned_flag"], r["is_test"]): r["count"] for r in first.groupBy("returned_flag", "is_test").count().collect()}
    for label in (0, 1):
        n = sum(1 for r in rows if r[3] == label)
        assert counts[(label, True)] == int(n * 0.2 + 0.5)
        assert counts[(label, True)] + counts[(label, False)] == n
    again = SP.split_stratified(df.repartition(7), "returned_flag", 0.2, 42)
    assert sorted(first.collect()) == sorted(again.collect())


def test_group_split_keeps_orders_together(spark):
    df = spark.createDataFrame(split_rows(), SPLIT_SCHEMA)
    sides = SP.split_by_group(df, "order_id", 0.2, 42).groupBy("order_id").agg(F.countDistinct("is_test").alias("k"))
    assert sides.filter(F.col("k") > 1).count() == 0


def test_leave_one_out_encoding_brute_force(spark):
    rows = split_rows(200)
    df = SP.split_random(spark.createDataFrame(rows, SPLIT_SCHEMA), 0.2, 42)
    encoded = FT.target_encode(df, leave_one_out=True).collect()
    train = [r for r in df.collect() if not r["is_test"]]
    for r in encoded:
        same = [t for t in train if t["customer_id"] == r["customer_id"]]
        own = 0 if r["is_test"] else 1
        n = len(same) - own
        s = sum(t["returned_flag"] for t in same) - (r["returned_flag"] if own else 0)
        assert r["cust_order_cnt"] == max(n, 0)
        assert r["cust_ret_rate"] == pytest.approx(s / n if n > 0 else 0.0)


def test_sample_is_repeatable_and_near_one_percent(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    a = reports.sample_order_lines(spark, tables)
    b = reports.sample_order_lines(spark, tables)
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))
    lines = reports.cleaned(spark, tables)
    per_region = {r["region"]: r["count"] for r in lines.groupBy("region").count().collect()}
    sampled = {r["region"]: r["count"] for r in a.groupBy("region").count().collect()}
    for region, n in per_region.items():
        assert abs(sampled.get(region, 0) - 0.01 * n) <= 4 * (0.0099 * n) ** 0.5 + 1


def test_approximate_answers_within_bounds(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    lines = reports.cleaned(spark, tables)
    exact = {r["region"]: r["n"] for r in lines.groupBy("region").agg(F.countDistinct("customer_id").alias("n")).collect()}
    for r in E.approx_distinct_customers_by_region(lines).collect():
        assert abs(r["customers"] - exact[r["region"]]) <= 0.05 * exact[r["region"]]
    total = lines.count()
    counts = {r["product_id"]: r["count"] for r in lines.groupBy("product_id").count().collect()}
    hitters = {r["product_id"]: r["est_lines"] for r in E.heavy_hitter_products(lines).collect()}
    assert {p for p, n in counts.items() if n >= 0.01 * total} <= set(hitters)
    assert all(counts[p] >= 0.005 * total and abs(v - counts[p]) <= 0.001 * total for p, v in hitters.items())


def test_approx_median_rank_within_one_percent(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    graph = reports.graph_of(spark, tables)
    orders = graph.orders.filter(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
    delays = {}
    for r in orders.select("ship_mode", F.datediff("ship_date", "order_date").alias("d")).collect():
        delays.setdefault(r["ship_mode"], []).append(r["d"])
    for r in E.approx_median_delay_by_mode(graph).collect():
        values = sorted(delays[r["mode"]])
        n = len(values)
        assert r["orders"] == n
        ranks = [i for i, v in enumerate(values) if v == r["median_delay"]]
        assert ranks and min(abs(i - (n - 1) / 2) for i in ranks) <= 0.01 * n + 1
