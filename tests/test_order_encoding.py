"""Customer and product rates that leave a training line's own order out, and exact balancing."""

from returnlens.operators.features import apply_encoding, fit_encoding


def test_own_order_is_left_out_of_training_rates(spark):
    rows = [("o1", "c", "p", 1, False), ("o1", "c", "q", 1, False), ("o2", "c", "p", 0, False), ("o3", "c", "p", 1, True), ("o4", "d", "q", 0, False)]
    df = spark.createDataFrame(rows, "order_id string, customer_id string, product_id string, returned_flag int, is_test boolean")
    found = apply_encoding(df, *fit_encoding(df.where("not is_test")), leave_order_out=True)
    rates = {(r.order_id, r.product_id): (round(r.cust_ret_rate, 6), r.cust_order_cnt, r.prod_ret_rate) for r in found.collect()}
    assert rates == {
        ("o1", "p"): (0.0, 1, 0.0),  # only o2 is left
        ("o1", "q"): (0.0, 1, 0.0),  # only o4 bought q as well
        ("o2", "p"): (1.0, 2, 1.0),
        ("o3", "p"): (0.666667, 3, 0.5),  # a test line sees all training lines
        ("o4", "q"): (0.0, 0, 1.0),
    }


def test_rates_reach_the_lines_without_a_shuffle(spark, capsys):
    """Lines made up for the test; the threshold is off so that their small number doesn't decide the plan."""
    rows = [(f"o{i}", f"c{i % 3}", f"p{i % 5}", i % 2, i % 4 == 0) for i in range(40)]
    df = spark.createDataFrame(rows, "order_id string, customer_id string, product_id string, returned_flag int, is_test boolean")
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, -1)
    try:
        apply_encoding(df, *fit_encoding(df.where("not is_test"))).explain()
    finally:
        spark.conf.set(name, before)
    plan = capsys.readouterr().out
    assert plan.count("BroadcastHashJoin") == 2 and "hashpartitioning" not in plan
