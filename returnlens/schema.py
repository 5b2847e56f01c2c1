"""Column lists and Spark schemas of the raw and cleaned order tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw order export: every field arrives as text, except the landing time.
RAW_TEXT_COLUMNS = [
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "customer_segment",
    "country_region",
    "city",
    "state_province",
    "postal_code",
    "region",
    "product_id",
    "product_name",
    "category",
    "sub_category",
    "sales",
    "quantity",
    "discount",
    "profit",
]
RAW_COLUMNS = RAW_TEXT_COLUMNS + ["loaded_at"]

# Headers of the order and return exports, with the column each one becomes.
ORDER_EXPORT_HEADERS = {
    "Order ID": "order_id",
    "Order Date": "order_date",
    "Ship Date": "ship_date",
    "Ship Mode": "ship_mode",
    "Customer ID": "customer_id",
    "Customer Name": "customer_name",
    "Customer Segment": "customer_segment",
    "Country/Region": "country_region",
    "City": "city",
    "State/Province": "state_province",
    "Postal Code": "postal_code",
    "Region": "region",
    "Product ID": "product_id",
    "Product Name": "product_name",
    "Category": "category",
    "Sub-Category": "sub_category",
    "Sales": "sales",
    "Quantity": "quantity",
    "Discount": "discount",
    "Profit": "profit",
    "Loaded At": "loaded_at",
}
RETURN_EXPORT_HEADERS = {"Returned": "returned", "Order ID": "order_id"}

KEY_COLUMNS = ["order_id", "customer_id", "product_id"]
DATE_COLUMNS = ["order_date", "ship_date"]
NUMERIC_COLUMNS = ["sales", "quantity", "discount", "profit"]

RAW_ORDER_LINES = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_TEXT_COLUMNS]
    + [T.StructField("loaded_at", T.TimestampType(), True)]
)

RETURNS_COLUMNS = ["returned", "order_id"]
RAW_RETURNS = T.StructType([T.StructField(c, T.StringType(), True) for c in RETURNS_COLUMNS])

PEOPLE_COLUMNS = ["manager", "region"]
RAW_PEOPLE = T.StructType([T.StructField(c, T.StringType(), True) for c in PEOPLE_COLUMNS])

# The cleaned line table, in its published column order.
CLEAN_COLUMNS = [
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "customer_segment",
    "country_region",
    "city",
    "state_province",
    "postal_code",
    "region",
    "product_id",
    "product_name",
    "category",
    "sub_category",
    "sales",
    "quantity",
    "discount",
    "profit",
    "returned_count",
]


def _clean_type(name: str) -> T.DataType:
    if name in DATE_COLUMNS:
        return T.DateType()
    if name in NUMERIC_COLUMNS:
        return T.DoubleType()
    if name == "returned_count":
        return T.LongType()
    return T.StringType()


CLEAN_ORDERS = T.StructType([T.StructField(c, _clean_type(c), True) for c in CLEAN_COLUMNS])

# Categorical attributes used as model inputs.
CATEGORICAL_FEATURES = ["ship_mode", "customer_segment", "region", "category", "sub_category"]

LINE_FEATURE_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "ship_mode",
    "customer_segment",
    "region",
    "category",
    "sub_category",
    "sales",
    "quantity",
    "discount",
    "profit",
    "ship_delay_days",
    "unit_price",
    "returned_flag",
]
