"""Cleaning of the raw order export: parse, quarantine lines without keys, de-duplicate, attach
return counts.

The cleaned table is line level; every line carries the number of return records of its order.
Lines are shuffled once, by order: exact copies have the same order, the return counts meet the lines
in a join on order_id, and jobs that group the clean lines by order find them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlens.functions.parsing import parse_date, parse_number, recover_number
from returnlens.schema import (
    CLEAN_COLUMNS,
    DATE_COLUMNS,
    KEY_COLUMNS,
    NUMERIC_COLUMNS,
    RAW_COLUMNS,
    RAW_ORDER_LINES,
    RAW_TEXT_COLUMNS,
)


RAW_TYPES = [(f.name, f.dataType.simpleString()) for f in RAW_ORDER_LINES]


def with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Replace the date and amount text columns by their parsed values, all other columns kept."""
    parsed = {c: parse_date(F.col(c)) for c in DATE_COLUMNS}
    parsed.update({c: parse_number(F.col(c)) for c in NUMERIC_COLUMNS})
    return lines.withColumns(parsed)


def parse_order_fields(lines: DataFrame) -> DataFrame:
    """Typed view of every raw line: keys and loaded_at copied, dates and amounts parsed."""
    return with_parsed_fields(lines).select(
        "order_id",
        "customer_id",
        "product_id",
        "loaded_at",
        *DATE_COLUMNS,
        *NUMERIC_COLUMNS,
    )


def missing_key_condition(keys: list[str] = KEY_COLUMNS):
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def drop_missing_keys(lines: DataFrame, keys: list[str] = KEY_COLUMNS) -> DataFrame:
    return lines.na.drop("any", subset=keys)


def rejected_order_lines(lines: DataFrame, keys: list[str] = KEY_COLUMNS) -> DataFrame:
    """Raw lines that cleaning drops for a missing key, with the names of the missing keys."""
    reason = F.concat_ws(",", *[F.when(F.col(k).isNull(), F.lit(k)) for k in keys])
    return lines.filter(missing_key_condition(keys)).select(*RAW_COLUMNS, reason.alias("reason"))


def dedupe_order_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct raw row (all columns, nulls equal) with its number of copies."""
    return lines.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def returns_per_order(returns: DataFrame) -> DataFrame:
    """Number of return records per exact order_id text; records without an id are ignored."""
    return (
        returns.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("returned_count"))
    )


def attach_returns(lines: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join the per-order return counts onto lines; orders without returns get 0."""
    return lines.join(counts, "order_id", "left").withColumn(
        "returned_count", F.coalesce(F.col("returned_count"), F.lit(0).cast("bigint"))
    )


def row_digest(columns: list[tuple[str, str]] = RAW_TYPES):
    """A digest of a whole raw line, the same for exact copies only; columns: their names and types."""
    values = [F.unix_micros(c).alias(c) if kind == "timestamp" else F.col(c) for c, kind in columns]
    return F.sha2(F.to_json(F.struct(*values)).cast("binary"), 256)


def distinct_keyed_lines(lines: DataFrame, whole: bool = False) -> DataFrame:
    """Raw lines with all keys present, exact copies kept once; partitioned by order_id.

    Copies are told by 128 bits of the whole line's digest, so that a job which needs few columns shuffles
    only these. With whole, for jobs that need all columns, the lines themselves are compared.
    """
    if whole:
        return drop_missing_keys(lines).repartition("order_id").dropDuplicates()
    digest = F.unhex(F.substring(row_digest(lines.dtypes), 1, 32))
    dealt = drop_missing_keys(lines).withColumn("_row", digest).repartition("order_id")
    return dealt.dropDuplicates(["order_id", "_row"]).drop("_row")


def clean_orders(lines: DataFrame, returns: DataFrame, whole: bool = False) -> DataFrame:
    """The cleaned line table: typed, de-duplicated, with each order's return count; whole: the job needs
    all its columns."""
    kept = with_parsed_fields(distinct_keyed_lines(lines, whole))
    return attach_returns(kept, returns_per_order(returns)).select(*CLEAN_COLUMNS)


def recovered_amount(field: str):
    """The amount behind an amount column's text that cleaning reads as null, if that is clear."""
    return recover_number(F.col(field), percent=field == "discount")


def unread_amounts(kept: DataFrame) -> DataFrame:
    """Per amount column and text that cleaning reads as null: the lines that hold it and the
    recovered amount, null where the text stays unreadable. kept: distinct_keyed_lines()."""
    fields = [
        F.struct(
            F.lit(c).alias("field"),
            F.when(parse_number(F.col(c)).isNull(), F.col(c)).alias("raw_text"),
            recovered_amount(c).alias("amount"),
        )
        for c in NUMERIC_COLUMNS
    ]
    unread = kept.select(F.inline(F.array(*fields))).where("raw_text is not null")
    return unread.groupBy("field", "raw_text").agg(F.count(F.lit(1)).alias("lines"), F.first("amount").alias("amount"))


def lines_with_unread_amounts(kept: DataFrame) -> DataFrame:
    """Raw lines with at least one amount text that neither cleaning nor recovery can read."""
    unread = F.lit(False)
    for c in NUMERIC_COLUMNS:
        unread = unread | (F.col(c).isNotNull() & parse_number(F.col(c)).isNull() & recovered_amount(c).isNull())
    return kept.where(unread)


def recover_clean_orders(kept: DataFrame, returns: DataFrame) -> DataFrame:
    """The cleaned line table with recovered amounts in place of their nulls."""
    amounts = {c: F.coalesce(parse_number(F.col(c)), recovered_amount(c)) for c in NUMERIC_COLUMNS}
    typed = kept.withColumns({c: parse_date(F.col(c)) for c in DATE_COLUMNS} | amounts)
    return attach_returns(typed, returns_per_order(returns)).select(*CLEAN_COLUMNS)


def sample_clean_lines(lines: DataFrame, returns: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample of the cleaned lines: a line is kept when a seeded 64-bit hash of its whole
    raw row (loaded_at included, so every kept raw row is distinct) falls below fraction. The
    sample is the same on every run and for every partitioning, and needs no shuffle beyond the
    cleaning itself; lines are sampled before the return counts are joined."""
    unit = F.pmod(F.xxhash64(F.lit(seed), *RAW_COLUMNS), F.lit(1 << 53)) / F.lit(float(1 << 53))
    kept = distinct_keyed_lines(lines).filter(unit < F.lit(fraction))
    return attach_returns(with_parsed_fields(kept), returns_per_order(returns)).select(*CLEAN_COLUMNS)


# --- SQL statements of the same rules, used to test the DataFrame operators -----------------

_WS = r"[ \t\n\x0B\f\r]"
_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def _sql_number(c: str) -> str:
    stripped = f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({stripped}, '{_NUMBER}') THEN TRY_CAST({stripped} AS DOUBLE) END"


def _sql_date(c: str) -> str:
    us = (
        f"TRY_CAST(split_part({c}, '/', 3) || '-' || lpad(split_part({c}, '/', 1), 2, '0') || '-' "
        f"|| lpad(split_part({c}, '/', 2), 2, '0') AS DATE)"
    )
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN {us} "
        f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END"
    )


def _sql_clean_select(source: str) -> str:
    cols = []
    for c in RAW_TEXT_COLUMNS:
        if c in DATE_COLUMNS:
            cols.append(f"{_sql_date(c)} AS {c}")
        elif c in NUMERIC_COLUMNS:
            cols.append(f"{_sql_number(c)} AS {c}")
        else:
            cols.append(c)
    return ", ".join(cols) + f" FROM {source}"


_KEPT = """kept AS (
  SELECT DISTINCT * FROM order_lines
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
)"""


def _sql_recovered(c: str) -> str:
    stripped = f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"
    grouped = f"WHEN regexp_full_match({stripped}, '[+-]?[0-9]{{1,3}}(,[0-9]{{3}})+([.][0-9]*)?') THEN CAST(replace({stripped}, ',', '') AS DOUBLE)"
    percent = f" WHEN regexp_full_match({stripped}, '{_NUMBER}%') THEN CAST(rtrim({stripped}, '%') AS DOUBLE) / 100"
    return f"CASE {grouped}{percent if c == 'discount' else ''} END"


RECOVER_UNREAD_AMOUNTS_SQL = f"WITH {_KEPT}\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS field, {c} AS raw_text, count(*) AS lines, any_value({_sql_recovered(c)}) AS amount "
    f"FROM kept WHERE {c} IS NOT NULL AND ({_sql_number(c)}) IS NULL GROUP BY {c}"
    for c in NUMERIC_COLUMNS
)

PARSE_ORDER_FIELDS_SQL = (
    "SELECT order_id, customer_id, product_id, loaded_at, "
    + ", ".join(
        [f"{_sql_date(c)} AS {c}" for c in DATE_COLUMNS]
        + [f"{_sql_number(c)} AS {c}" for c in NUMERIC_COLUMNS]
    )
    + " FROM order_lines"
)

RETURNS_PER_ORDER_SQL = (
    "SELECT order_id, count(*) AS returned_count FROM order_returns "
    "WHERE order_id IS NOT NULL GROUP BY order_id"
)

CLEAN_ORDERS_SQL = f"""
WITH {_KEPT}, parsed AS (
  SELECT {_sql_clean_select('kept')}
), counts AS ({RETURNS_PER_ORDER_SQL})
SELECT p.*, CAST(coalesce(c.returned_count, 0) AS BIGINT) AS returned_count
FROM parsed p LEFT JOIN counts c ON p.order_id = c.order_id
"""

DEDUPE_ORDER_LINES_SQL = (
    f"SELECT {', '.join(RAW_COLUMNS)}, count(*) AS copies FROM order_lines "
    f"GROUP BY {', '.join(RAW_COLUMNS)}"
)

REJECTED_ORDER_LINES_SQL = (
    f"SELECT {', '.join(RAW_COLUMNS)}, concat_ws(',', "
    + ", ".join(f"CASE WHEN {k} IS NULL THEN '{k}' END" for k in KEY_COLUMNS)
    + ") AS reason FROM order_lines WHERE "
    + " OR ".join(f"{k} IS NULL" for k in KEY_COLUMNS)
)


def with_clean_orders(sql: str) -> str:
    """Prefix a statement over the view clean_orders with the cleaning statement itself."""
    return f"WITH clean_orders AS ({CLEAN_ORDERS_SQL})\n{sql}"
