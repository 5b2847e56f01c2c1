"""Independent SQL statements of the jobs whose result SQL can state, keyed by job name.

Each statement reads the raw views order_lines, order_returns and people and is written for
DuckDB; the test suite runs it next to the Spark job and compares the rows.
"""

from __future__ import annotations

from returnlens.operators import clean as C
from returnlens.operators import explore as E
from returnlens.operators import features as FT
from returnlens.operators import graph as G
from returnlens.operators import repair as R
from returnlens.operators import validate as V
from returnlens.plans import graph_jobs as GJ

REPORT_SQL = {
    "clean_orders": C.CLEAN_ORDERS_SQL,
    "export_clean_csv": C.CLEAN_ORDERS_SQL,
    "recover_unread_amounts": C.RECOVER_UNREAD_AMOUNTS_SQL,
    "recover_unmatched_returns": R.RECOVER_UNMATCHED_RETURNS_SQL,
    "unify_spellings": R.UNIFY_SPELLINGS_SQL,
    "parse_order_fields": C.PARSE_ORDER_FIELDS_SQL,
    "dedupe_order_lines": C.DEDUPE_ORDER_LINES_SQL,
    "returns_per_order": C.RETURNS_PER_ORDER_SQL,
    "rejected_order_lines": C.REJECTED_ORDER_LINES_SQL,
    "preview_order_lines": V.PREVIEW_ORDER_LINES_SQL,
    "profile_order_lines": V.PROFILE_ORDER_LINES_SQL,
    "null_counts": V.NULL_COUNTS_SQL,
    "parse_failures": V.PARSE_FAILURES_SQL,
    "unmatched_returns": V.UNMATCHED_RETURNS_SQL,
    "order_attribute_conflicts": V.ORDER_ATTRIBUTE_CONFLICTS_SQL,
    "redelivered_lines": V.REDELIVERED_LINES_SQL,
    "profile_returns_and_people": V.PROFILE_RETURNS_AND_PEOPLE_SQL,
    "nodes_customer": G.NODES_CUSTOMER_SQL,
    "nodes_order": G.NODES_ORDER_SQL,
    "nodes_product": G.NODES_PRODUCT_SQL,
    "nodes_region": G.NODES_REGION_SQL,
    "nodes_manager": G.NODES_MANAGER_SQL,
    "edges_placed": G.EDGES_PLACED_SQL,
    "edges_contains": G.EDGES_CONTAINS_SQL,
    "node_key_check": G.NODE_KEY_CHECK_SQL,
    "project_graph": G.PROJECT_GRAPH_SQL,
    "top_products_by_sales": E.TOP_PRODUCTS_BY_SALES_SQL,
    "top_customers_by_profit": E.TOP_CUSTOMERS_BY_PROFIT_SQL,
    "return_rate_by_region": E.RETURN_RATE_BY_REGION_SQL,
    "avg_delay_by_mode": E.AVG_DELAY_BY_MODE_SQL,
    "orders_by_manager": E.ORDERS_BY_MANAGER_SQL,
    "return_rate_by_category": E.RETURN_RATE_BY_CATEGORY_SQL,
    "return_rate_by_discount": E.RETURN_RATE_BY_DISCOUNT_SQL,
    "return_rate_by_delay": E.RETURN_RATE_BY_DELAY_SQL,
    "monthly_sales_by_region": E.MONTHLY_SALES_BY_REGION_SQL,
    "customer_return_stats": E.CUSTOMER_RETURN_STATS_SQL,
    "product_return_stats": E.PRODUCT_RETURN_STATS_SQL,
}

GRAPH_JOB_SQL = {
    "co_purchase_pairs": GJ.CO_PURCHASE_PAIRS_SQL,
    "recommend_products": GJ.RECOMMEND_PRODUCTS_SQL,
    "top_co_purchase_pairs": GJ.TOP_CO_PURCHASE_PAIRS_SQL,
    "modularity_by_sub_category": GJ.MODULARITY_BY_SUB_CATEGORY_SQL,
}

MODEL_PREP_SQL = {
    "line_features": FT.LINE_FEATURES_SQL,
    "class_weights": FT.CLASS_WEIGHTS_SQL,
}
