"""Inspection and validation reports over the raw export and the cleaned lines.

Column profiles are computed in one aggregation pass and unpivoted afterwards, so a report over
N columns costs one scan of the table, not N.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnlens.functions.joins import join_small
from returnlens.functions.parsing import parse_date, parse_number
from returnlens.operators.clean import (
    _sql_date,
    _sql_number,
    drop_missing_keys,
    returns_per_order,
    with_clean_orders,
)
from returnlens.schema import DATE_COLUMNS, NUMERIC_COLUMNS, RAW_COLUMNS, RAW_TEXT_COLUMNS
from returnlens.session import stored

MAX_HASHES = 2_000_000  # hashes of repeated lines sent to every task, some ten bytes each


def _unpivot_one_row(agg_row: DataFrame, entries: list[dict]) -> DataFrame:
    """Turn a one-row aggregate into one row per entry; entry values are columns of agg_row."""
    structs = [F.struct(*[v.alias(k) for k, v in e.items()]) for e in entries]
    return agg_row.select(F.inline(F.array(*structs)))


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """First n rows under an explicit total order (Spark tables have no row order), with rank."""
    order_cols = order_by or df.columns
    ordering = [F.col(c).asc_nulls_first() for c in order_cols]
    top = df.orderBy(*ordering).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*ordering)))
    return ranked.select("rank", *df.columns)


def preview_order_lines(lines: DataFrame, n: int = 5) -> DataFrame:
    """The first raw lines in landing order, ties broken by the other columns in table order."""
    order = ["loaded_at"] + [c for c in lines.columns if c != "loaded_at"]
    return preview(lines, n, order)


def profile(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, type name, non-null count and total row count."""
    aggs = [F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(df.columns)]
    row = df.agg(*aggs, F.count(F.lit(1)).alias("rows"))
    entries = [
        {
            "column_name": F.lit(field.name),
            "position": F.lit(i + 1),
            "data_type": F.lit(field.dataType.simpleString()),
            "non_null": F.col(f"n{i}"),
            "rows": F.col("rows"),
        }
        for i, field in enumerate(df.schema.fields)
    ]
    return _unpivot_one_row(row, entries)


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: number of rows where the value is null (empty text is a value)."""
    aggs = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    row = df.agg(*aggs)
    entries = [
        {"column_name": F.lit(c), "nulls": F.col(f"n{i}")} for i, c in enumerate(df.columns)
    ]
    return _unpivot_one_row(row, entries)


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile of several tables: rows, non-null and null counts per column."""
    out = None
    for name, df in tables.items():
        p = profile(df).select(
            F.lit(name).alias("table"),
            "column_name",
            "position",
            "rows",
            "non_null",
            (F.col("rows") - F.col("non_null")).alias("nulls"),
        )
        out = p if out is None else out.unionByName(p)
    return out


def parse_failures(lines: DataFrame) -> DataFrame:
    """Per parsed field: raw values present and how many of them fail to parse."""
    fields = [(c, parse_date) for c in DATE_COLUMNS] + [(c, parse_number) for c in NUMERIC_COLUMNS]
    aggs = []
    for c, parser in fields:
        aggs.append(F.count(c).alias(f"{c}_present"))
        aggs.append(F.count_if(F.col(c).isNotNull() & parser(F.col(c)).isNull()).alias(f"{c}_failed"))
    row = lines.agg(*aggs)
    entries = [
        {"field": F.lit(c), "present": F.col(f"{c}_present"), "failed": F.col(f"{c}_failed")}
        for c, _ in fields
    ]
    return _unpivot_one_row(row, entries)


def unmatched_returns(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Return order ids, with their record counts, that match no order id of the clean lines.

    The order ids of the clean lines are those of the raw lines with all keys present
    (de-duplication removes copies, never an id), so only the id column is read.
    """
    order_ids = drop_missing_keys(lines).select("order_id").distinct()
    counts = returns_per_order(returns).withColumnRenamed("returned_count", "records")
    return counts.join(order_ids, "order_id", "left_anti")


ORDER_ATTRIBUTES = ["order_date", "ship_date", "ship_mode", "customer_id", "region"]


def order_attribute_conflicts(clean: DataFrame, attributes: list[str] = ORDER_ATTRIBUTES) -> DataFrame:
    """(order, attribute) pairs where the order's clean lines hold two or more distinct values. An order's
    values are gathered in place: clean lines already lie together by order."""
    per_order = clean.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.size(F.collect_set(a)).cast("bigint").alias(a) for a in attributes],
    )
    entries = [
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("values")) for a in attributes
    ]
    return (
        per_order.select("order_id", "lines", F.inline(F.array(*entries)))
        .filter(F.col("values") >= 2)
        .select("order_id", "attribute", "values", "lines")
    )


def redelivered_lines(lines: DataFrame) -> DataFrame:
    """Raw lines (all columns but loaded_at) that landed at two or more distinct times. Only lines whose
    hash landed at several times are compared whole."""
    hashed = lines.withColumn("_hash", F.xxhash64(*RAW_TEXT_COLUMNS))
    times = hashed.groupBy("_hash").agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"))
    repeated = stored(times.where("first < last").select("_hash"), "repeated-lines")
    return (
        join_small(hashed, repeated, "_hash", "left_semi", MAX_HASHES)
        .groupBy(*RAW_TEXT_COLUMNS)
        .agg(
            F.count_distinct("loaded_at").alias("deliveries"),
            F.count(F.lit(1)).alias("rows"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter(F.col("deliveries") >= 2)
    )


# --- SQL statements of the same reports, used to test the DataFrame operators ---------------

PREVIEW_ORDER_LINES_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in ["loaded_at"] + RAW_TEXT_COLUMNS)
    + f") AS INTEGER) AS rank, {', '.join(RAW_COLUMNS)} FROM order_lines "
    + "ORDER BY rank LIMIT 5"
)

PROFILE_ORDER_LINES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position, "
    f"'{'timestamp' if c == 'loaded_at' else 'string'}' AS data_type, "
    f"count({c}) AS non_null, count(*) AS rows FROM order_lines"
    for i, c in enumerate(RAW_COLUMNS)
)

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS nulls FROM order_lines"
    for c in RAW_COLUMNS
)

PARSE_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS field, count({c}) AS present, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({_sql_date(c) if c in DATE_COLUMNS else _sql_number(c)}) IS NULL) AS failed "
    "FROM order_lines"
    for c in DATE_COLUMNS + NUMERIC_COLUMNS
)

PROFILE_RETURNS_AND_PEOPLE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position, "
    f"count(*) AS rows, count({c}) AS non_null, count(*) - count({c}) AS nulls FROM {t}"
    for t, cols in [("order_returns", ["returned", "order_id"]), ("people", ["manager", "region"])]
    for i, c in enumerate(cols)
)

UNMATCHED_RETURNS_SQL = with_clean_orders(
    "SELECT order_id, count(*) AS records FROM order_returns "
    "WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM clean_orders) "
    "GROUP BY order_id"
)

ORDER_ATTRIBUTE_CONFLICTS_SQL = with_clean_orders(
    "SELECT * FROM (SELECT order_id, attribute, values, lines FROM ("
    "SELECT order_id, count(*) AS lines, "
    + ", ".join(f"count(DISTINCT {a}) AS {a}" for a in ORDER_ATTRIBUTES)
    + " FROM clean_orders GROUP BY order_id) "
    + "UNPIVOT (values FOR attribute IN ("
    + ", ".join(ORDER_ATTRIBUTES)
    + "))) WHERE values >= 2"
)

REDELIVERED_LINES_SQL = (
    f"SELECT {', '.join(RAW_TEXT_COLUMNS)}, count(DISTINCT loaded_at) AS deliveries, "
    "count(*) AS rows, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at "
    f"FROM order_lines GROUP BY {', '.join(RAW_TEXT_COLUMNS)} HAVING count(DISTINCT loaded_at) >= 2"
)
