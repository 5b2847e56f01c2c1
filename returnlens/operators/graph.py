"""The order property graph as DataFrames: one node table per label, one edge table per type.

Labels: Customer, Order, Product, Region, Manager. Types: PLACED (customer -> order),
CONTAINS (order -> product, summed sales), SHIPPED_TO (order -> region), MANAGES
(manager -> region). Node keys are unique by construction; node_key_check verifies it.

Built from the clean lines, which arrive hash partitioned by order_id: order nodes and the
PLACED, CONTAINS and SHIPPED_TO edges are keyed by order_id, so they aggregate without another
shuffle. Customer and product attributes are the most frequent value, found by two
partially-aggregated group-bys, which keeps a customer with a large share of all lines cheap.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlens.operators.clean import with_clean_orders


# The columns of the clean lines that the graph holds.
LINE_COLUMNS = [
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "customer_segment",
    "region",
    "product_id",
    "product_name",
    "category",
    "sub_category",
    "sales",
    "profit",
    "returned_count",
]


def most_frequent_values(df: DataFrame, key: str, attrs: dict[str, str]) -> DataFrame:
    """Per key, for each attribute the non-null value on most rows; ties to the smallest value.

    attrs maps an output name to a text column. Keys whose values are all null get null.
    """
    stacked = df.select(
        F.col(key).alias("key"),
        F.inline(
            F.array(*[F.struct(F.lit(out).alias("attr"), F.col(src).alias("value")) for out, src in attrs.items()])
        ),
    )
    counts = stacked.groupBy("key", "attr", "value").agg(F.count(F.lit(1)).alias("n"))
    # Smallest (value is null, -count, value): non-null first, then most frequent, then smallest.
    rank_key = F.struct(
        F.col("value").isNull().alias("missing"), (-F.col("n")).alias("neg_n"), F.col("value").alias("value")
    )
    return counts.groupBy(F.col("key").alias(key)).agg(
        *[F.min(F.when(F.col("attr") == out, rank_key)).getField("value").alias(out) for out in attrs]
    )


def nodes_customer(clean: DataFrame) -> DataFrame:
    nodes = most_frequent_values(clean, "customer_id", {"name": "customer_name", "segment": "customer_segment"})
    return nodes.withColumnRenamed("customer_id", "id").select("id", "name", "segment")


def nodes_product(clean: DataFrame) -> DataFrame:
    nodes = most_frequent_values(
        clean, "product_id", {"name": "product_name", "category": "category", "sub_category": "sub_category"}
    )
    return nodes.withColumnRenamed("product_id", "id").select("id", "name", "category", "sub_category")


def nodes_order(clean: DataFrame) -> DataFrame:
    """Order-level facts: summed profit, returned flag, earliest order date, latest ship date and
    smallest ship mode over the order's clean lines."""
    return clean.groupBy(F.col("order_id").alias("id")).agg(
        F.sum("profit").alias("profit"),
        (F.max("returned_count") > 0).alias("returned"),
        F.min("order_date").alias("order_date"),
        F.max("ship_date").alias("ship_date"),
        F.min("ship_mode").alias("ship_mode"),
    )


def nodes_region(clean: DataFrame, people: DataFrame) -> DataFrame:
    regions = clean.select(F.col("region").alias("name")).unionByName(people.select(F.col("region").alias("name")))
    return regions.filter(F.col("name").isNotNull()).distinct()


def nodes_manager(people: DataFrame) -> DataFrame:
    return people.select(F.col("manager").alias("name")).filter(F.col("name").isNotNull()).distinct()


def edges_placed(clean: DataFrame) -> DataFrame:
    return clean.select(F.col("customer_id").alias("src"), F.col("order_id").alias("dst")).distinct()


def edges_contains(clean: DataFrame) -> DataFrame:
    """One edge per (order, product): summed non-null sales and the number of lines."""
    return clean.groupBy(F.col("order_id").alias("src"), F.col("product_id").alias("dst")).agg(
        F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("lines")
    )


def edges_shipped_to(clean: DataFrame) -> DataFrame:
    return (
        clean.filter(F.col("region").isNotNull())
        .select(F.col("order_id").alias("src"), F.col("region").alias("dst"))
        .distinct()
    )


def edges_manages(people: DataFrame) -> DataFrame:
    return (
        people.filter(F.col("manager").isNotNull() & F.col("region").isNotNull())
        .select(F.col("manager").alias("src"), F.col("region").alias("dst"))
        .distinct()
    )


@dataclass
class OrderGraph:
    """The nine tables of the order graph."""

    customers: DataFrame
    orders: DataFrame
    products: DataFrame
    regions: DataFrame
    managers: DataFrame
    placed: DataFrame
    contains: DataFrame
    shipped_to: DataFrame
    manages: DataFrame

    def tables(self) -> dict[str, tuple[str, DataFrame]]:
        """Stored name -> (kind, table)."""
        return {
            "nodes_customer": ("node", self.customers),
            "nodes_order": ("node", self.orders),
            "nodes_product": ("node", self.products),
            "nodes_region": ("node", self.regions),
            "nodes_manager": ("node", self.managers),
            "edges_placed": ("edge", self.placed),
            "edges_contains": ("edge", self.contains),
            "edges_shipped_to": ("edge", self.shipped_to),
            "edges_manages": ("edge", self.manages),
        }


def build_graph(clean: DataFrame, people: DataFrame) -> OrderGraph:
    return OrderGraph(
        customers=nodes_customer(clean),
        orders=nodes_order(clean),
        products=nodes_product(clean),
        regions=nodes_region(clean, people),
        managers=nodes_manager(people),
        placed=edges_placed(clean),
        contains=edges_contains(clean),
        shipped_to=edges_shipped_to(clean),
        manages=edges_manages(people),
    )


@dataclass
class ProductGraph:
    """The product side of the order graph: its nodes and the edges from orders."""

    products: DataFrame
    contains: DataFrame


def contained_products(clean: DataFrame) -> DataFrame:
    """The contains edges with the product attributes of their lines, which is all that the product side
    of the graph needs of the clean lines."""
    return clean.groupBy(F.col("order_id").alias("src"), F.col("product_id").alias("dst")).agg(
        F.sum("sales").alias("sales"),
        F.count(F.lit(1)).alias("lines"),
        F.collect_list(F.struct("product_name", "category", "sub_category")).alias("details"),
    )


def product_graph(contained: DataFrame) -> ProductGraph:
    lines = contained.select(F.col("dst").alias("product_id"), F.inline("details"))
    return ProductGraph(nodes_product(lines), contained.drop("details"))


def key_check(label: str, nodes: DataFrame, key: str) -> DataFrame:
    """One row: node rows, distinct non-null keys and key values held by more than one row."""
    per_key = nodes.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.lit(label).alias("label"),
        F.sum("n").cast("bigint").alias("nodes"),
        F.count(key).alias("distinct_keys"),
        F.count_if(F.col("n") > 1).alias("violations"),
    ).select("label", F.coalesce("nodes", F.lit(0).cast("bigint")).alias("nodes"), "distinct_keys", "violations")


def node_key_check(graph: OrderGraph) -> DataFrame:
    checks = [
        key_check("Customer", graph.customers, "id"),
        key_check("Order", graph.orders, "id"),
        key_check("Product", graph.products, "id"),
        key_check("Region", graph.regions, "name"),
        key_check("Manager", graph.managers, "name"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


# Edge type -> (source label, target label, weight column or None)
EDGE_ENDS = {
    "PLACED": ("Customer", "Order", None),
    "CONTAINS": ("Order", "Product", "sales"),
    "SHIPPED_TO": ("Order", "Region", None),
    "MANAGES": ("Manager", "Region", None),
}


def project_graph(
    graph: OrderGraph,
    labels: tuple[str, ...] = ("Customer", "Order", "Product"),
    types: tuple[str, ...] = ("PLACED", "CONTAINS", "SHIPPED_TO"),
) -> DataFrame:
    """Edges of the given types whose both ends are nodes of projected labels of the right kind,
    as one (type, src, dst, weight) table."""
    node_ids = {
        "Customer": graph.customers.select("id"),
        "Order": graph.orders.select("id"),
        "Product": graph.products.select("id"),
        "Region": graph.regions.select(F.col("name").alias("id")),
        "Manager": graph.managers.select(F.col("name").alias("id")),
    }
    edges = {
        "PLACED": graph.placed,
        "CONTAINS": graph.contains,
        "SHIPPED_TO": graph.shipped_to,
        "MANAGES": graph.manages,
    }
    out = None
    for t in types:
        src_label, dst_label, weight = EDGE_ENDS[t]
        e = edges[t]
        if src_label not in labels or dst_label not in labels:
            e = e.limit(0)
        else:
            e = e.join(node_ids[src_label].withColumnRenamed("id", "src"), "src", "left_semi")
            e = e.join(node_ids[dst_label].withColumnRenamed("id", "dst"), "dst", "left_semi")
        w = F.col(weight).cast("double") if weight else F.lit(None).cast("double")
        part = e.select(F.lit(t).alias("type"), "src", "dst", w.alias("weight"))
        out = part if out is None else out.unionByName(part)
    return out


# --- SQL statements of the same tables, used to test the DataFrame operators ----------------


def _sql_mode(key: str, col: str) -> str:
    return (
        f"(SELECT {key}, {col} AS v FROM (SELECT {key}, {col}, row_number() OVER "
        f"(PARTITION BY {key} ORDER BY count(*) DESC, {col} ASC) AS r FROM clean_orders "
        f"WHERE {col} IS NOT NULL GROUP BY {key}, {col}) WHERE r = 1)"
    )


NODES_CUSTOMER_BODY = (
    "SELECT k.customer_id AS id, n.v AS name, s.v AS segment FROM "
    "(SELECT DISTINCT customer_id FROM clean_orders) k "
    f"LEFT JOIN {_sql_mode('customer_id', 'customer_name')} n ON k.customer_id = n.customer_id "
    f"LEFT JOIN {_sql_mode('customer_id', 'customer_segment')} s ON k.customer_id = s.customer_id"
)
NODES_PRODUCT_BODY = (
    "SELECT k.product_id AS id, n.v AS name, c.v AS category, s.v AS sub_category FROM "
    "(SELECT DISTINCT product_id FROM clean_orders) k "
    f"LEFT JOIN {_sql_mode('product_id', 'product_name')} n ON k.product_id = n.product_id "
    f"LEFT JOIN {_sql_mode('product_id', 'category')} c ON k.product_id = c.product_id "
    f"LEFT JOIN {_sql_mode('product_id', 'sub_category')} s ON k.product_id = s.product_id"
)
NODES_ORDER_BODY = (
    "SELECT order_id AS id, sum(profit) AS profit, max(returned_count) > 0 AS returned, "
    "min(order_date) AS order_date, max(ship_date) AS ship_date, min(ship_mode) AS ship_mode "
    "FROM clean_orders GROUP BY order_id"
)
NODES_REGION_BODY = (
    "SELECT DISTINCT name FROM (SELECT region AS name FROM clean_orders UNION ALL "
    "SELECT region AS name FROM people) WHERE name IS NOT NULL"
)
EDGES_PLACED_BODY = "SELECT DISTINCT customer_id AS src, order_id AS dst FROM clean_orders"
EDGES_CONTAINS_BODY = (
    "SELECT order_id AS src, product_id AS dst, sum(sales) AS sales, count(*) AS lines "
    "FROM clean_orders GROUP BY order_id, product_id"
)
EDGES_SHIPPED_TO_BODY = (
    "SELECT DISTINCT order_id AS src, region AS dst FROM clean_orders WHERE region IS NOT NULL"
)

NODES_CUSTOMER_SQL = with_clean_orders(NODES_CUSTOMER_BODY)
NODES_PRODUCT_SQL = with_clean_orders(NODES_PRODUCT_BODY)
NODES_ORDER_SQL = with_clean_orders(NODES_ORDER_BODY)
NODES_REGION_SQL = with_clean_orders(NODES_REGION_BODY)
NODES_MANAGER_SQL = "SELECT DISTINCT manager AS name FROM people WHERE manager IS NOT NULL"
EDGES_PLACED_SQL = with_clean_orders(EDGES_PLACED_BODY)
EDGES_CONTAINS_SQL = with_clean_orders(EDGES_CONTAINS_BODY)

GRAPH_VIEWS_SQL = (
    f"nodes_customer AS ({NODES_CUSTOMER_BODY}), nodes_product AS ({NODES_PRODUCT_BODY}), "
    f"nodes_order AS ({NODES_ORDER_BODY}), nodes_region AS ({NODES_REGION_BODY}), "
    f"nodes_manager AS ({NODES_MANAGER_SQL}), edges_placed AS ({EDGES_PLACED_BODY}), "
    f"edges_contains AS ({EDGES_CONTAINS_BODY}), edges_shipped_to AS ({EDGES_SHIPPED_TO_BODY}), "
    "edges_manages AS (SELECT DISTINCT manager AS src, region AS dst FROM people "
    "WHERE manager IS NOT NULL AND region IS NOT NULL)"
)


def with_graph(sql: str) -> str:
    """Prefix a statement over the graph views with the statements that build them."""
    return with_clean_orders("").rstrip() + f", {GRAPH_VIEWS_SQL}\n{sql}"


NODE_KEY_CHECK_SQL = with_graph(
    " UNION ALL ".join(
        f"SELECT '{label}' AS label, count(*) AS nodes, count(DISTINCT {key}) AS distinct_keys, "
        f"(SELECT count(*) FROM (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)) AS violations "
        f"FROM {table}"
        for label, table, key in [
            ("Customer", "nodes_customer", "id"),
            ("Order", "nodes_order", "id"),
            ("Product", "nodes_product", "id"),
            ("Region", "nodes_region", "name"),
            ("Manager", "nodes_manager", "name"),
        ]
    )
)

PROJECT_GRAPH_SQL = with_graph(
    "SELECT 'PLACED' AS type, src, dst, CAST(NULL AS DOUBLE) AS weight FROM edges_placed "
    "WHERE src IN (SELECT id FROM nodes_customer) AND dst IN (SELECT id FROM nodes_order) "
    "UNION ALL SELECT 'CONTAINS', src, dst, sales FROM edges_contains "
    "WHERE src IN (SELECT id FROM nodes_order) AND dst IN (SELECT id FROM nodes_product)"
)
