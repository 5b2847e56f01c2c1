"""Jobs over one folder of raw tables: cleaning, validation reports, graph tables and analytics.

Every job takes a SparkSession and the folder holding order_lines, order_returns and people as
parquet, and returns a DataFrame. Jobs that store tables write them into a new folder under the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.operators import clean as C
from returnlens.operators import explore as E
from returnlens.operators import graph as G
from returnlens.operators import repair as R
from returnlens.operators import validate as V
from returnlens.schema import CLEAN_ORDERS, ORDER_EXPORT_HEADERS, RETURN_EXPORT_HEADERS
from returnlens.session import run_folder, stored
from returnlens.sources.csv import read_csv, read_export, read_unquoted_export, write_csv
from returnlens.sources.tables import read_order_lines, read_order_returns, read_people


def cleaned(spark: SparkSession, tables_dir: str, whole: bool = False) -> DataFrame:
    """The clean lines; whole: the job needs all their columns."""
    return C.clean_orders(read_order_lines(spark, tables_dir), read_order_returns(spark, tables_dir), whole)


def graph_of(spark: SparkSession, tables_dir: str) -> G.OrderGraph:
    return G.build_graph(cleaned(spark, tables_dir), read_people(spark, tables_dir))


def stored_graph_of(spark: SparkSession, tables_dir: str) -> G.OrderGraph:
    """The order graph over clean lines that are stored once, for jobs that read it several times."""
    return G.build_graph(stored(cleaned(spark, tables_dir).select(*G.LINE_COLUMNS), "clean-lines"), read_people(spark, tables_dir))


def product_graph_of(spark: SparkSession, tables_dir: str) -> G.ProductGraph:
    """The product side of the order graph, stored once, for jobs that read it several times."""
    graph = G.product_graph(stored(G.contained_products(cleaned(spark, tables_dir)), "contained-products"))
    return G.ProductGraph(stored(graph.products, "products"), graph.contains)


# --- cleaning -------------------------------------------------------------------------------


def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw export and store it as the orders_clean table; returns the stored rows."""
    path = f"{run_folder(spark, 'clean')}/orders_clean"
    cleaned(spark, tables_dir, whole=True).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def order_headers(load_times: bool) -> dict[str, str]:
    """Headers of an order export, with or without the time that a line landed."""
    return {header: column for header, column in ORDER_EXPORT_HEADERS.items() if load_times or column != "loaded_at"}


def clean_headed_export(spark: SparkSession, orders: str, returns: str, output: str, load_times: bool = True) -> DataFrame:
    """Clean the order and return exports as they come, headed CSV files with their original column
    names, and write orders_clean as headed CSV to the new folder output; returns what it holds.
    Without load_times the order export needs no Loaded At column, and later deliveries of a line
    count as copies."""
    lines = read_export(spark, orders, order_headers(load_times))
    write_csv(C.clean_orders(lines, read_export(spark, returns, RETURN_EXPORT_HEADERS), whole=True), output)
    return read_csv(spark, output, CLEAN_ORDERS)


def clean_damaged_export(spark: SparkSession, orders: str, returns: DataFrame, output: str) -> DataFrame:
    """Clean an order export without quotes and load times in which commas and line breaks inside
    values have damaged lines. The new folder output receives orders_clean, from the good lines, and
    damaged_lines, with each line's file and unchanged text; returns the cleaned table."""
    good, damaged = read_unquoted_export(spark, orders, order_headers(load_times=False))
    damaged.write.parquet(f"{output}/damaged_lines")
    C.clean_orders(good, returns).write.parquet(f"{output}/orders_clean")
    return spark.read.parquet(f"{output}/orders_clean")


def recover_unmatched_returns(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Bring return records whose order id is misspelt by case or outer spaces back to their order.
    Stores the cleaned table with the repaired counts as orders_clean and the return records that still
    have no order as unmatched_returns, in output or a new folder; returns one row per misspelt id."""
    folder = output or run_folder(spark, "recovered-returns")
    clean, returns = stored(cleaned(spark, tables_dir, whole=True), "clean-lines"), read_order_returns(spark, tables_dir)
    R.recovered_returns(clean, returns).write.parquet(f"{folder}/recovered")
    recovered = spark.read.parquet(f"{folder}/recovered")
    R.with_recovered_returns(clean, recovered).write.parquet(f"{folder}/orders_clean")
    lost = recovered.where("matched_order_id is null").select("order_id")
    left = returns.where("order_id is null").unionByName(returns.join(lost, "order_id", "left_semi"))
    left.write.parquet(f"{folder}/unmatched_returns")
    return recovered


def unify_spellings(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Give each ship mode, segment, region, category and sub-category one spelling. Stores the cleaned
    table with standard spellings as orders_clean, in output or a new folder; returns the changes."""
    folder = output or run_folder(spark, "unified")
    clean = stored(cleaned(spark, tables_dir, whole=True), "clean-lines")
    R.spelling_changes(clean).write.parquet(f"{folder}/spellings")
    changes = spark.read.parquet(f"{folder}/spellings")
    R.with_standard_spellings(clean, changes).write.parquet(f"{folder}/orders_clean")
    return changes


def recover_unread_amounts(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Report every amount text that cleaning can't read, with the amount it stands for if that is
    clear. Stores the cleaned table with recovered amounts as orders_clean and the raw lines with an
    amount that stays unreadable as unread_lines, in output or a new folder."""
    folder = output or run_folder(spark, "recovered")
    kept = C.distinct_keyed_lines(read_order_lines(spark, tables_dir), whole=True)
    kept.write.parquet(f"{folder}/kept_lines")
    lines = spark.read.parquet(f"{folder}/kept_lines")
    C.recover_clean_orders(lines, read_order_returns(spark, tables_dir)).write.parquet(f"{folder}/orders_clean")
    C.lines_with_unread_amounts(lines).write.parquet(f"{folder}/unread_lines")
    return C.unread_amounts(lines)


def parse_order_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.parse_order_fields(read_order_lines(spark, tables_dir))


def dedupe_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.dedupe_order_lines(read_order_lines(spark, tables_dir))


def returns_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.returns_per_order(read_order_returns(spark, tables_dir))


def rejected_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine lines without an essential key into their own stored table."""
    path = f"{run_folder(spark, 'quarantine')}/rejected_order_lines"
    C.rejected_order_lines(read_order_lines(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


# --- validation -----------------------------------------------------------------------------


def preview_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.preview_order_lines(read_order_lines(spark, tables_dir))


def profile_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.profile(read_order_lines(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.null_counts(read_order_lines(spark, tables_dir))


def parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.parse_failures(read_order_lines(spark, tables_dir))


def unmatched_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.unmatched_returns(read_order_lines(spark, tables_dir), read_order_returns(spark, tables_dir))


def order_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.order_attribute_conflicts(cleaned(spark, tables_dir))


def redelivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.redelivered_lines(read_order_lines(spark, tables_dir))


def profile_returns_and_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.profile_tables(
        {"order_returns": read_order_returns(spark, tables_dir), "people": read_people(spark, tables_dir)}
    )


# --- graph tables ---------------------------------------------------------------------------


def nodes_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.nodes_customer(cleaned(spark, tables_dir))


def nodes_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.nodes_order(cleaned(spark, tables_dir))


def nodes_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.nodes_product(cleaned(spark, tables_dir))


def nodes_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.nodes_region(cleaned(spark, tables_dir), read_people(spark, tables_dir))


def nodes_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.nodes_manager(read_people(spark, tables_dir))


def edges_placed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.edges_placed(cleaned(spark, tables_dir))


def edges_contains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.edges_contains(cleaned(spark, tables_dir))


def edges_shipped_to(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.edges_shipped_to(cleaned(spark, tables_dir))


def edges_manages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.edges_manages(read_people(spark, tables_dir))


def node_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.node_key_check(stored_graph_of(spark, tables_dir))


def project_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.project_graph(stored_graph_of(spark, tables_dir))


def store_graph(spark: SparkSession, tables_dir: str) -> tuple[str, G.OrderGraph]:
    """Clean once, build the nine graph tables from the stored clean lines, store them and
    check the node keys. Returns the folder and the graph read back from it."""
    folder = run_folder(spark, "graph")
    clean_path = f"{folder}/orders_clean"
    cleaned(spark, tables_dir, whole=True).write.parquet(clean_path)
    graph = G.build_graph(spark.read.parquet(clean_path), read_people(spark, tables_dir))
    for name, (_, table) in graph.tables().items():
        table.write.parquet(f"{folder}/{name}")
    stored = G.OrderGraph(**{
        field: spark.read.parquet(f"{folder}/{name}")
        for field, name in zip(G.OrderGraph.__dataclass_fields__, graph.tables())
    })
    bad = G.node_key_check(stored).filter(F.col("violations") > 0).count()
    if bad:
        raise ValueError(f"{bad} node tables hold duplicate keys")
    return folder, stored


def load_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the order graph and report each stored table's kind and row count."""
    _, graph = store_graph(spark, tables_dir)
    parts = [
        table.agg(F.lit(name).alias("name"), F.lit(kind).alias("kind"), F.count(F.lit(1)).alias("rows"))
        for name, (kind, table) in graph.tables().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- analytics ------------------------------------------------------------------------------


def top_products_by_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.top_products_by_sales(graph_of(spark, tables_dir))


def top_customers_by_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.top_customers_by_profit(graph_of(spark, tables_dir))


def return_rate_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.return_rate_by_region(graph_of(spark, tables_dir))


def avg_delay_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.avg_delay_by_mode(graph_of(spark, tables_dir))


def orders_by_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.orders_by_manager(graph_of(spark, tables_dir))


def return_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.return_rate_by_category(cleaned(spark, tables_dir))


def return_rate_by_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.return_rate_by_discount(cleaned(spark, tables_dir))


def return_rate_by_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.return_rate_by_delay(graph_of(spark, tables_dir))


def monthly_sales_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.monthly_sales_by_region(cleaned(spark, tables_dir))


def customer_return_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.customer_return_stats(cleaned(spark, tables_dir))


def product_return_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.product_return_stats(cleaned(spark, tables_dir))


def export_clean_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean lines as a headed CSV folder and read them back with the cleaned schema."""
    path = f"{run_folder(spark, 'export')}/orders_clean_csv"
    write_csv(cleaned(spark, tables_dir, whole=True), path)
    return read_csv(spark, path, CLEAN_ORDERS)


def approx_distinct_customers_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.approx_distinct_customers_by_region(cleaned(spark, tables_dir))


def approx_median_delay_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.approx_median_delay_by_mode(graph_of(spark, tables_dir))


def approx_top_products_by_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.heavy_hitter_products(cleaned(spark, tables_dir))


def sample_order_lines(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Seeded one-percent sample of the cleaned lines; every region is sampled at the same rate."""
    return C.sample_clean_lines(
        read_order_lines(spark, tables_dir), read_order_returns(spark, tables_dir), fraction, seed
    )


def repeat_customers_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.repeat_customers_by_segment(cleaned(spark, tables_dir), graph_of(spark, tables_dir))


def return_rate_by_ship_mode_and_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.return_rate_by_ship_mode_and_delay(graph_of(spark, tables_dir))
