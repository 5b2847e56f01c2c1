"""Graph-algorithm jobs on the product side of the order graph: co-purchase projection,
PageRank, connected components, modularity and Louvain communities written onto products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from returnlens.operators import algorithms as A
from returnlens.operators import explore as E
from returnlens.operators.explore import rank_top
from returnlens.operators.graph import OrderGraph, ProductGraph, with_graph
from returnlens.plans.reports import cleaned, graph_of, product_graph_of
from returnlens.session import run_folder


def co_purchase_graph(graph: OrderGraph | ProductGraph) -> DataFrame:
    return A.co_purchase_pairs(graph.contains)


def co_purchase_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co_purchase_graph(graph_of(spark, tables_dir))


def top_co_purchase_pairs(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The n product pairs bought together most often, with product names."""
    graph = product_graph_of(spark, tables_dir)
    pairs = A.strongest_pairs(graph.contains, n)
    ordering = [F.col("weight").desc(), F.col("src").asc(), F.col("dst").asc()]
    top = rank_top(pairs, n, ordering, ["src", "dst", "weight"])
    names = graph.products.select("id", "name")
    return (
        top.join(names.select(F.col("id").alias("src"), F.col("name").alias("src_name")), "src", "left")
        .join(names.select(F.col("id").alias("dst"), F.col("name").alias("dst_name")), "dst", "left")
        .select("rank", "src", "src_name", "dst", "dst_name", "weight")
    )


def recommend_products(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n products for each customer that are bought most often with what the customer owns."""
    path = f"{run_folder(spark, 'recommendations')}/clean"
    cleaned(spark, tables_dir).select("order_id", "customer_id", "product_id").distinct().write.parquet(path)
    lines = spark.read.parquet(path)
    pairs = A.co_purchase_pairs(lines.select(F.col("order_id").alias("src"), F.col("product_id").alias("dst")))
    return A.recommend(lines.select("customer_id", "product_id").distinct(), pairs, n)


def co_purchase_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    graph = product_graph_of(spark, tables_dir)
    comps = A.connected_components(graph.products.select("id"), co_purchase_graph(graph))
    return comps.select(F.col("id").alias("product_id"), "component")


ORDER, PRODUCT = "order ", "product "  # an order and a product with the same id are different nodes


def order_product_edges(graph: ProductGraph) -> DataFrame:
    """The contains edges with ids that name their kind."""
    return graph.contains.withColumns({"src": F.concat(F.lit(ORDER), "src"), "dst": F.concat(F.lit(PRODUCT), "dst")})


def sales_pagerank(graph: ProductGraph) -> DataFrame:
    """Sales-weighted PageRank on the order-product graph (edges with positive sales, both
    directions), reported for every product node."""
    kept = graph.contains.where("sales > 0").select("src", "dst", F.col("sales").alias("weight"))
    return A.pagerank(graph.products, kept, two_sided=True).withColumnRenamed("id", "product_id")


def pagerank_products_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales-weighted PageRank of products, stored onto the product nodes as pr_score."""
    return stored_sales_pagerank(spark, product_graph_of(spark, tables_dir))


def stored_sales_pagerank(spark: SparkSession, graph: ProductGraph) -> DataFrame:
    scores = sales_pagerank(graph)
    path = f"{run_folder(spark, 'product-scores')}/nodes_product"
    graph.products.join(scores.withColumnRenamed("product_id", "id"), "id", "left").write.parquet(path)
    return spark.read.parquet(path).select(F.col("id").alias("product_id"), "pr_score")


def pagerank_co_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    graph = product_graph_of(spark, tables_dir)
    edges = A.symmetric(co_purchase_graph(graph))
    ranks = A.pagerank(graph.products.select("id"), edges)
    return ranks.select(F.col("id").alias("product_id"), "pr_score")


def modularity_by_sub_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modularity of the weighted co-purchase graph with products grouped by sub-category;
    a product without sub-category is its own community."""
    graph = product_graph_of(spark, tables_dir)
    community = F.struct(
        F.col("sub_category").isNull().alias("alone"),
        F.coalesce(F.col("sub_category"), F.col("id")).alias("name"),
    )
    assignment = graph.products.select("id", community.alias("community"))
    return A.modularity(co_purchase_graph(graph), assignment)


def product_nodes_with_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product nodes with the sales PageRank written back as pr_score, stored as a new table."""
    graph = product_graph_of(spark, tables_dir)
    scores = sales_pagerank(graph).withColumnRenamed("product_id", "id")
    path = f"{run_folder(spark, 'product-nodes')}/nodes_product"
    graph.products.join(scores, "id", "left").select("id", "name", "category", "sub_category", "pr_score").write.parquet(path)
    return spark.read.parquet(path)


def product_communities(graph: ProductGraph, weighted: bool = True) -> DataFrame:
    """Louvain communities of products on the co-purchase graph, as (id, communityId)."""
    pairs = co_purchase_graph(graph)
    comm = A.louvain(graph.products.select("id"), pairs, weight="weight" if weighted else None)
    return comm.select("id", F.col("community").alias("communityId"))


def _store_product_property(spark: SparkSession, graph: ProductGraph, prop: DataFrame, name: str) -> DataFrame:
    path = f"{run_folder(spark, name)}/nodes_product"
    graph.products.join(prop, "id", "left").write.parquet(path)
    return spark.read.parquet(path)


def louvain_co_purchase_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    graph = product_graph_of(spark, tables_dir)
    scored = _store_product_property(spark, graph, product_communities(graph, True), "louvain-weighted")
    return scored.select(F.col("id").alias("product_id"), "communityId")


def louvain_co_purchase_unweighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    graph = product_graph_of(spark, tables_dir)
    scored = _store_product_property(spark, graph, product_communities(graph, False), "louvain-unweighted")
    return scored.select(F.col("id").alias("product_id"), "communityId")


def detect_product_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted co-purchase Louvain communities written to products, then the ten largest
    communities by member count."""
    graph = product_graph_of(spark, tables_dir)
    scored = _store_product_property(spark, graph, product_communities(graph, True), "communities")
    return A.top_communities(scored.select("id", F.col("communityId").alias("community")), 10)


def score_product_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graph-algorithm step: sales PageRank and unweighted Louvain communities of the
    order-product (contains) graph, both written onto product nodes."""
    graph = product_graph_of(spark, tables_dir)
    scores = sales_pagerank(graph).withColumnRenamed("product_id", "id")
    contains = order_product_edges(graph).select("src", "dst")
    products = graph.products.select(F.concat(F.lit(PRODUCT), "id").alias("id"))
    nodes = contains.select(F.col("src").alias("id")).unionByName(products).distinct()
    found = A.louvain(nodes, contains, weight=None).where(F.col("id").startswith(PRODUCT))
    # A community is named by its smallest product.
    smallest = Window.partitionBy("community")
    product = F.substr("id", F.lit(len(PRODUCT) + 1))
    comm = found.select("community", product.alias("id")).select("id", F.min("id").over(smallest).alias("communityId"))
    path = f"{run_folder(spark, 'scored-products')}/nodes_product"
    graph.products.join(scores, "id", "left").join(comm, "id", "left").write.parquet(path)
    return spark.read.parquet(path)


# --- SQL statements, used to test the DataFrame jobs ----------------------------------------

_PAIRS = (
    "co_purchase AS (SELECT a.dst AS src, b.dst AS dst, count(*) AS weight FROM edges_contains a "
    "JOIN edges_contains b ON a.src = b.src AND a.dst < b.dst GROUP BY a.dst, b.dst)"
)

CO_PURCHASE_PAIRS_SQL = with_graph(f", {_PAIRS} SELECT * FROM co_purchase").replace("\n, co_purchase", ", co_purchase")

RECOMMEND_PRODUCTS_SQL = with_graph(
    f", {_PAIRS}, owned AS (SELECT DISTINCT customer_id, product_id FROM clean_orders), "
    "links AS (SELECT src, dst, weight FROM co_purchase UNION ALL SELECT dst, src, weight FROM co_purchase), "
    "scores AS (SELECT customer_id, dst AS product_id, CAST(sum(weight) AS BIGINT) AS score "
    "FROM owned JOIN links ON product_id = src GROUP BY ALL) "
    "SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INTEGER) AS rank, "
    "product_id, score FROM scores ANTI JOIN owned USING (customer_id, product_id) QUALIFY rank <= 5"
).replace("\n, co_purchase", ", co_purchase")

TOP_CO_PURCHASE_PAIRS_SQL = with_graph(
    f", {_PAIRS} SELECT CAST(row_number() OVER (ORDER BY weight DESC, src, dst) AS INTEGER) AS rank, "
    "c.src, s.name AS src_name, c.dst, d.name AS dst_name, c.weight FROM co_purchase c "
    "LEFT JOIN nodes_product s ON c.src = s.id LEFT JOIN nodes_product d ON c.dst = d.id "
    "ORDER BY rank LIMIT 20"
).replace("\n, co_purchase", ", co_purchase")

MODULARITY_BY_SUB_CATEGORY_SQL = with_graph(
    f", {_PAIRS}, comm AS (SELECT id, CASE WHEN sub_category IS NULL THEN 'N:' || id ELSE 'S:' || sub_category END AS c "
    "FROM nodes_product), e AS (SELECT p.weight AS w, a.c AS cs, b.c AS cd FROM co_purchase p "
    "JOIN comm a ON p.src = a.id JOIN comm b ON p.dst = b.id), "
    "deg AS (SELECT c, sum(w) AS d FROM (SELECT cs AS c, w FROM e UNION ALL SELECT cd, w FROM e) GROUP BY c), "
    "s AS (SELECT CAST(coalesce((SELECT sum(w) FROM e WHERE cs = cd), 0) AS DOUBLE) AS l, "
    "CAST(coalesce((SELECT sum(d * d) FROM deg), 0) AS DOUBLE) AS d2, "
    "CAST(coalesce((SELECT sum(weight) FROM co_purchase), 0) AS DOUBLE) AS m, "
    "(SELECT count(DISTINCT c) FROM comm) AS communities) "
    "SELECT CASE WHEN m > 0 THEN l / m - d2 / (4 * m * m) END AS modularity, communities, m AS total_weight FROM s"
).replace("\n, co_purchase", ", co_purchase")


def product_pagerank_vs_sales_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the graph score adds information beyond sales: both ranks of every product."""
    graph = product_graph_of(spark, tables_dir)
    return E.pagerank_vs_sales_rank(graph, stored_sales_pagerank(spark, graph))
