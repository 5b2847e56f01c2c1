"""Sales, profit, return-rate and shipping-delay questions over the order graph and clean lines.

Aggregations are pushed below joins wherever the grouping allows it: edges are first summed per
product or per customer (partial aggregation on the map side), and only those per-key totals meet
the node tables. Rates are divided and rounded as decimals, so half-up rounding is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnlens.functions.joins import join_small
from returnlens.functions.ordering import running_totals
from returnlens.functions.parsing import days_between
from returnlens.operators.clean import with_clean_orders
from returnlens.operators.graph import OrderGraph, with_graph
from returnlens.session import stored


def rank_top(df: DataFrame, n: int, ordering: list[Column], columns: list[str]) -> DataFrame:
    """The first n rows under a total ordering, with rank 1..n (a distributed top-k)."""
    top = df.orderBy(*ordering).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*ordering)).alias("rank"), *columns)


def rank_all(df: DataFrame, ordering: list[Column], columns: list[str]) -> DataFrame:
    """Rank every row of a small result (one row per region, mode and the like)."""
    return df.select(F.row_number().over(Window.orderBy(*ordering)).alias("rank"), *columns)


def exact_pct(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """numerator * 100 / denominator, computed as a decimal and rounded half up, as double."""
    ratio = numerator.cast("decimal(20,0)") * F.lit(100) / denominator.cast("decimal(20,0)")
    return F.round(ratio, scale).cast("double")


def exact_mean(total: Column, count: Column, scale: int = 2) -> Column:
    ratio = total.cast("decimal(20,0)") / count.cast("decimal(20,0)")
    return F.round(ratio, scale).cast("double")


def top_products_by_sales(graph: OrderGraph, n: int = 10) -> DataFrame:
    """Product names with the largest total sales over CONTAINS edges (grouped by name)."""
    per_product = graph.contains.groupBy(F.col("dst").alias("id")).agg(
        F.sum(F.coalesce("sales", F.lit(0.0))).alias("sales")
    )
    per_name = (
        per_product.join(graph.products.select("id", "name"), "id")
        .groupBy(F.col("name").alias("product"))
        .agg(F.sum("sales").alias("total_sales"))
    )
    ordering = [F.col("total_sales").desc(), F.col("product").asc_nulls_last()]
    return rank_top(per_name, n, ordering, ["product", "total_sales"])


def top_customers_by_profit(graph: OrderGraph, n: int = 10) -> DataFrame:
    """Customer names with the largest total order profit over PLACED edges."""
    order_profit = graph.orders.select(F.col("id").alias("dst"), F.coalesce("profit", F.lit(0.0)).alias("profit"))
    per_customer = (
        graph.placed.join(order_profit, "dst")
        .groupBy(F.col("src").alias("id"))
        .agg(F.sum("profit").alias("profit"))
    )
    per_name = (
        per_customer.join(graph.customers.select("id", "name"), "id")
        .groupBy(F.col("name").alias("customer"))
        .agg(F.sum("profit").alias("total_profit"))
    )
    ordering = [F.col("total_profit").desc(), F.col("customer").asc_nulls_last()]
    return rank_top(per_name, n, ordering, ["customer", "total_profit"])


def return_rate_by_region(graph: OrderGraph) -> DataFrame:
    """Share of orders returned per region text (SHIPPED_TO edges), highest first."""
    returned = graph.orders.select(F.col("id").alias("src"), "returned")
    per_region = (
        graph.shipped_to.join(returned, "src")
        .groupBy(F.col("dst").alias("region"))
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("returned")).alias("returned_orders"))
        .withColumn("return_rate_pct", exact_pct(F.col("returned_orders"), F.col("orders")))
    )
    ordering = [F.col("return_rate_pct").desc(), F.col("region").asc()]
    return rank_all(per_region, ordering, ["region", "orders", "returned_orders", "return_rate_pct"])


def order_delay(orders: DataFrame) -> Column:
    return days_between(orders["ship_date"], orders["order_date"])


def avg_delay_by_mode(graph: OrderGraph) -> DataFrame:
    """Mean shipping delay in days per ship mode, shortest first."""
    per_mode = (
        graph.orders.withColumn("delay", order_delay(graph.orders))
        .groupBy(F.col("ship_mode").alias("mode"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("delay").alias("total"), F.count("delay").alias("n"))
        .withColumn("avg_delay_days", exact_mean(F.col("total"), F.col("n")))
    )
    ordering = [F.col("avg_delay_days").asc_nulls_last(), F.col("mode").asc_nulls_last()]
    return rank_all(per_mode, ordering, ["mode", "orders", "avg_delay_days"])


def orders_by_manager(graph: OrderGraph) -> DataFrame:
    """Orders, returned orders and sales in the regions each manager manages."""
    manages = graph.manages.select(F.col("src").alias("manager"), F.col("dst").alias("region"))
    regions = manages.groupBy("manager").agg(F.count_distinct("region").alias("regions"))
    shipped = graph.shipped_to.select(F.col("src").alias("order_id"), F.col("dst").alias("region"))
    # Few regions: broadcast the (manager, region) pairs after checking their size.
    manager_orders = join_small(shipped, manages, "region").select("manager", "order_id").distinct()
    order_sales = graph.contains.groupBy(F.col("src").alias("order_id")).agg(
        F.sum(F.coalesce("sales", F.lit(0.0))).alias("sales")
    )
    facts = graph.orders.select(F.col("id").alias("order_id"), "returned").join(order_sales, "order_id", "left")
    per_manager = (
        manager_orders.join(facts, "order_id")
        .groupBy("manager")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("returned")).alias("returned_orders"),
            F.sum(F.coalesce("sales", F.lit(0.0))).alias("sales"),
        )
    )
    return regions.join(per_manager, "manager", "left").select(
        "manager",
        "regions",
        F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
        F.coalesce("returned_orders", F.lit(0).cast("bigint")).alias("returned_orders"),
        F.coalesce("sales", F.lit(0.0)).alias("sales"),
    )


def _line_return_rate(df: DataFrame, keys: list[Column]) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("returned_count") > 0).alias("returned_lines"))
        .withColumn("return_rate", F.col("returned_lines") / F.col("lines"))
    )


def return_rate_by_category(clean: DataFrame) -> DataFrame:
    """Share of clean lines in returned orders per (category, sub_category)."""
    return _line_return_rate(clean, [F.col("category"), F.col("sub_category")])


def return_rate_by_discount(clean: DataFrame) -> DataFrame:
    return _line_return_rate(clean, [F.col("discount")])


def return_rate_by_delay(graph: OrderGraph) -> DataFrame:
    """Share of orders returned per shipping delay in days (null delay is one row)."""
    return (
        graph.orders.withColumn("delay_days", order_delay(graph.orders))
        .groupBy("delay_days")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("returned")).alias("returned_orders"))
        .withColumn("return_rate", F.col("returned_orders") / F.col("orders"))
    )


def monthly_sales_by_region(clean: DataFrame) -> DataFrame:
    """Per (month, region): lines, distinct orders, sales and profit of dated clean lines."""
    dated = clean.filter(F.col("order_date").isNotNull()).withColumn("month", F.trunc("order_date", "month"))
    # Order-level partials first (clean lines are partitioned by order_id), then per month/region.
    per_order = dated.groupBy("month", "region", "order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"), F.sum("profit").alias("profit")
    )
    return per_order.groupBy("month", "region").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("sales").alias("sales"),
        F.sum("profit").alias("profit"),
    )


def _per_order_returns(clean: DataFrame, key: str) -> DataFrame:
    return clean.groupBy(key, "order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("returned_count") > 0).alias("returned_lines"),
    )


def customer_return_stats(clean: DataFrame) -> DataFrame:
    """Per customer: lines, returned lines, line return rate, orders and returned orders."""
    per_order = _per_order_returns(clean, "customer_id")
    return per_order.groupBy("customer_id").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("returned_lines").cast("bigint").alias("returned_lines"),
        (F.sum("returned_lines") / F.sum("lines")).alias("return_rate"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("returned_lines") > 0).alias("returned_orders"),
    )


def product_return_stats(clean: DataFrame) -> DataFrame:
    """Per product: lines, returned lines, line return rate and orders."""
    per_order = _per_order_returns(clean, "product_id")
    return per_order.groupBy("product_id").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("returned_lines").cast("bigint").alias("returned_lines"),
        (F.sum("returned_lines") / F.sum("lines")).alias("return_rate"),
        F.count(F.lit(1)).alias("orders"),
    )


# --- approximate answers for very large tables ----------------------------------------------


def approx_distinct_customers_by_region(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct customer count per region: each task keeps a fixed-size sketch per
    region, so memory does not grow with the number of customers."""
    return clean.groupBy("region").agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))


def approx_median_delay_by_mode(graph: OrderGraph, accuracy: int = 10000) -> DataFrame:
    """Median shipping delay per ship mode from a mergeable quantile summary (rank error at most
    1/accuracy of the group size), with the exact order count."""
    orders = graph.orders
    return (
        orders.filter(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
        .withColumn("delay", order_delay(orders))
        .groupBy(F.col("ship_mode").alias("mode"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.percentile_approx("delay", 0.5, accuracy).cast("int").alias("median_delay"),
        )
    )


def heavy_hitter_products(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least `share` of all lines. Counting per product is a map-side combined
    aggregation, so the counts are exact; they are stored, and their sum is the line total."""
    counts = stored(clean.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines")), "product-lines")
    total = counts.agg(F.coalesce(F.sum("est_lines"), F.lit(0))).first()[0]
    return counts.filter(F.col("est_lines") >= F.lit(share * total))


# --- SQL statements of the same questions, used to test the DataFrame operators -------------

TOP_PRODUCTS_BY_SALES_SQL = with_graph(
    "SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, product ASC NULLS LAST) AS INTEGER) AS rank, "
    "product, total_sales FROM (SELECT p.name AS product, sum(coalesce(e.sales, 0)) AS total_sales "
    "FROM edges_contains e JOIN nodes_product p ON e.dst = p.id GROUP BY p.name) "
    "ORDER BY rank LIMIT 10"
)

TOP_CUSTOMERS_BY_PROFIT_SQL = with_graph(
    "SELECT CAST(row_number() OVER (ORDER BY total_profit DESC, customer ASC NULLS LAST) AS INTEGER) AS rank, "
    "customer, total_profit FROM (SELECT c.name AS customer, sum(coalesce(o.profit, 0)) AS total_profit "
    "FROM edges_placed e JOIN nodes_customer c ON e.src = c.id JOIN nodes_order o ON e.dst = o.id "
    "GROUP BY c.name) ORDER BY rank LIMIT 10"
)

RETURN_RATE_BY_REGION_SQL = with_graph(
    "SELECT CAST(row_number() OVER (ORDER BY return_rate_pct DESC, region ASC) AS INTEGER) AS rank, * FROM ("
    "SELECT s.dst AS region, count(*) AS orders, count(*) FILTER (WHERE o.returned) AS returned_orders, "
    "CAST(round(CAST(count(*) FILTER (WHERE o.returned) AS DECIMAL(20,0)) * 100 / CAST(count(*) AS DECIMAL(20,0)), 2) AS DOUBLE) "
    "AS return_rate_pct FROM edges_shipped_to s JOIN nodes_order o ON s.src = o.id GROUP BY s.dst)"
)

AVG_DELAY_BY_MODE_SQL = with_graph(
    "SELECT CAST(row_number() OVER (ORDER BY avg_delay_days ASC NULLS LAST, mode ASC NULLS LAST) AS INTEGER) AS rank, "
    "mode, orders, avg_delay_days FROM (SELECT ship_mode AS mode, count(*) AS orders, "
    "CAST(round(CAST(sum(ship_date - order_date) AS DECIMAL(20,0)) / CAST(count(ship_date - order_date) AS DECIMAL(20,0)), 2) AS DOUBLE) "
    "AS avg_delay_days FROM nodes_order GROUP BY ship_mode)"
)

ORDERS_BY_MANAGER_SQL = with_graph(
    "SELECT m.manager, m.regions, coalesce(x.orders, 0) AS orders, coalesce(x.returned_orders, 0) AS returned_orders, "
    "coalesce(x.sales, 0.0) AS sales FROM "
    "(SELECT src AS manager, count(DISTINCT dst) AS regions FROM edges_manages GROUP BY src) m LEFT JOIN ("
    "SELECT mo.manager, count(*) AS orders, count(*) FILTER (WHERE o.returned) AS returned_orders, "
    "sum(coalesce(os.sales, 0)) AS sales FROM (SELECT DISTINCT em.src AS manager, s.src AS order_id "
    "FROM edges_manages em JOIN edges_shipped_to s ON em.dst = s.dst) mo "
    "JOIN nodes_order o ON mo.order_id = o.id "
    "LEFT JOIN (SELECT src, sum(coalesce(sales, 0)) AS sales FROM edges_contains GROUP BY src) os ON os.src = mo.order_id "
    "GROUP BY mo.manager) x ON m.manager = x.manager"
)

RETURN_RATE_BY_CATEGORY_SQL = with_clean_orders(
    "SELECT category, sub_category, count(*) AS lines, count(*) FILTER (WHERE returned_count > 0) AS returned_lines, "
    "count(*) FILTER (WHERE returned_count > 0) / count(*) AS return_rate FROM clean_orders GROUP BY category, sub_category"
)

RETURN_RATE_BY_DISCOUNT_SQL = with_clean_orders(
    "SELECT discount, count(*) AS lines, count(*) FILTER (WHERE returned_count > 0) AS returned_lines, "
    "count(*) FILTER (WHERE returned_count > 0) / count(*) AS return_rate FROM clean_orders GROUP BY discount"
)

RETURN_RATE_BY_DELAY_SQL = with_graph(
    "SELECT CAST(ship_date - order_date AS INTEGER) AS delay_days, count(*) AS orders, "
    "count(*) FILTER (WHERE returned) AS returned_orders, count(*) FILTER (WHERE returned) / count(*) AS return_rate "
    "FROM nodes_order GROUP BY 1"
)

MONTHLY_SALES_BY_REGION_SQL = with_clean_orders(
    "SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, region, count(*) AS lines, "
    "count(DISTINCT order_id) AS orders, sum(sales) AS sales, sum(profit) AS profit "
    "FROM clean_orders WHERE order_date IS NOT NULL GROUP BY 1, 2"
)

CUSTOMER_RETURN_STATS_SQL = with_clean_orders(
    "SELECT customer_id, count(*) AS lines, count(*) FILTER (WHERE returned_count > 0) AS returned_lines, "
    "count(*) FILTER (WHERE returned_count > 0) / count(*) AS return_rate, count(DISTINCT order_id) AS orders, "
    "count(DISTINCT order_id) FILTER (WHERE returned_count > 0) AS returned_orders FROM clean_orders GROUP BY customer_id"
)

PRODUCT_RETURN_STATS_SQL = with_clean_orders(
    "SELECT product_id, count(*) AS lines, count(*) FILTER (WHERE returned_count > 0) AS returned_lines, "
    "count(*) FILTER (WHERE returned_count > 0) / count(*) AS return_rate, count(DISTINCT order_id) AS orders "
    "FROM clean_orders GROUP BY product_id"
)

APPROX_DISTINCT_CUSTOMERS_BY_REGION_SQL = with_clean_orders(
    "SELECT region, count(DISTINCT customer_id) AS customers FROM clean_orders GROUP BY region"
)


def repeat_customers_by_segment(clean: DataFrame, graph: OrderGraph) -> DataFrame:
    """Per customer segment and region text, the customers with lines there, those with more than
    one order there, and their share."""
    per_customer = clean.groupBy(F.col("customer_id").alias("id"), "region").agg(
        (F.min("order_id") != F.max("order_id")).alias("repeats")
    )
    return (
        per_customer.join(graph.customers.select("id", "segment"), "id")
        .groupBy("segment", "region")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if("repeats").alias("repeat_customers"))
        .withColumn("repeat_share", F.col("repeat_customers") / F.col("customers"))
    )


def return_rate_by_ship_mode_and_delay(graph: OrderGraph) -> DataFrame:
    """Share of orders returned per ship mode and bucket of the shipping delay in days."""
    delay = order_delay(graph.orders)
    bucket = (
        F.when(delay.isNull(), "unknown").when(delay < 0, "before order").when(delay <= 3, "0-3").when(delay <= 7, "4-7").otherwise("8+")
    )
    return (
        graph.orders.groupBy("ship_mode", bucket.alias("delay_bucket"))
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if("returned").alias("returned_orders"))
        .withColumn("return_rate", F.col("returned_orders") / F.col("orders"))
    )


def with_rank(df: DataFrame, value: str, digits: int, name: str) -> DataFrame:
    """df with 1 + the number of rows whose rounded value is greater; equal values share a rank."""
    rounded = df.withColumn("_value", F.round(value, digits))
    counts = rounded.groupBy("_value").agg(F.count(F.lit(1)).alias("n"))
    ranks = running_totals(counts, "_value", ["n"], descending=True)
    return rounded.join(ranks.select("_value", (F.col("cum_n") - F.col("n") + 1).alias(name)), "_value").drop("_value")


def pagerank_vs_sales_rank(graph: OrderGraph, scores: DataFrame) -> DataFrame:
    """Each product's rank by PageRank score next to its rank by total sales; scores holds
    (product_id, pr_score)."""
    sales = graph.contains.groupBy(F.col("dst").alias("product_id")).agg(F.sum("sales").alias("s"))
    both = scores.join(sales, "product_id", "left").select("product_id", "pr_score", F.coalesce("s", F.lit(0.0)).alias("total_sales"))
    ranked = with_rank(with_rank(both, "pr_score", 6, "pagerank_rank"), "total_sales", 2, "sales_rank")
    gap = (F.col("sales_rank") - F.col("pagerank_rank")).alias("rank_gap")
    return ranked.select("product_id", "pr_score", "total_sales", "pagerank_rank", "sales_rank", gap)
