"""What jobs over all lines shuffle, and how often they compute their input."""

import datetime as dt

import pytest

from returnlens.operators import clean as C
from returnlens.operators import explore as E
from returnlens.operators import graph as G
from returnlens.operators import validate as V
from returnlens.schema import RAW_ORDER_LINES, RAW_RETURNS


@pytest.fixture
def no_broadcast(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def order_lines(spark, rows):
    """Lines of the given order, product, region and day of landing."""
    names = RAW_ORDER_LINES.fieldNames()
    base = dict.fromkeys(names) | {"customer_id": "C1"}
    made = [base | {"order_id": o, "product_id": p, "region": r, "loaded_at": dt.datetime(2024, 1, day)} for o, p, r, day in rows]
    return spark.createDataFrame([tuple(row[n] for n in names) for row in made], RAW_ORDER_LINES)


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def counted(spark, df):
    """df and a counter of the rows that were computed."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    return df.mapInArrow(count, df.schema), seen


@pytest.mark.parametrize("whole", [False, True])
def test_lines_are_shuffled_once_for_cleaning_and_reports_by_order(spark, no_broadcast, whole):
    lines = order_lines(spark, [("O1", "P1", "East", 1), ("O1", "P1", "East", 1), ("O1", "P2", "West", 1), ("O2", "P1", "East", 1)])
    returns = spark.createDataFrame([("Yes", "O1")], RAW_RETURNS)
    clean = C.clean_orders(lines, returns, whole)
    assert clean.count() == 3
    found = V.order_attribute_conflicts(clean)
    assert [tuple(r) for r in found.collect()] == [("O1", "region", 2, 2)]
    assert shuffles(found) == 2  # the lines and the return records


def test_only_lines_that_landed_again_are_compared_whole(spark):
    lines = order_lines(spark, [("O1", "P1", None, 1), ("O1", "P1", None, 2), ("O1", None, "P1", 3), ("O2", "P1", None, 1), ("O2", "P1", None, 1)])
    found = V.redelivered_lines(lines)
    assert [(r["order_id"], r["product_id"], r["deliveries"], r["rows"]) for r in found.collect()] == [("O1", "P1", 2, 2)]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()


def test_lines_are_computed_once_for_frequent_products(spark):
    lines, seen = counted(spark, spark.range(1000).selectExpr("if(id < 500, 'P', string(id)) as product_id"))
    assert [tuple(r) for r in E.heavy_hitter_products(lines).collect()] == [("P", 500)]
    assert seen.value == 1000


def test_the_product_side_of_the_graph_needs_no_second_shuffle_by_order(spark, no_broadcast):
    lines = order_lines(spark, [("O1", "P1", "East", 1), ("O1", "P1", "East", 2), ("O1", "P2", "West", 1)])
    contained = G.contained_products(C.clean_orders(lines, spark.createDataFrame([("Yes", "O1")], RAW_RETURNS)))
    assert shuffles(contained) <= 2  # the lines and, unless they are left out, the return records
    graph = G.product_graph(contained)
    assert sorted((r["src"], r["dst"], r["lines"]) for r in graph.contains.collect()) == [("O1", "P1", 2), ("O1", "P2", 1)]
    assert sorted(r["id"] for r in graph.products.collect()) == ["P1", "P2"]
