"""Repairs of values that differ only in spelling: return records whose order id has another case or
outer spaces, and attribute values with several spellings."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnlens.functions.joins import join_small
from returnlens.operators.clean import attach_returns, returns_per_order, with_clean_orders
from returnlens.schema import CATEGORICAL_FEATURES, CLEAN_COLUMNS

OUTER_SPACE = " \t\n\r"


def trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(OUTER_SPACE))


def plain_id(order_id: Column) -> Column:
    """What two ids have in common if they differ only in outer space and the case of A to Z."""
    return F.translate(trimmed(order_id), ascii_lowercase, ascii_uppercase)


def recovered_returns(clean: DataFrame, returns: DataFrame) -> DataFrame:
    """Per order id of return records that no clean line has: order_id, records, and matched_order_id,
    the only id of clean lines that is alike; null if there is none or more than one."""
    ids = clean.select("order_id").distinct()
    unmatched = returns_per_order(returns).join(ids, "order_id", "left_anti").withColumnRenamed("returned_count", "records")
    alike = ids.groupBy(plain_id(F.col("order_id")).alias("plain")).agg(F.min("order_id").alias("matched_order_id"), F.count("*").alias("ids"))
    single = alike.where("ids = 1").drop("ids")
    return unmatched.withColumn("plain", plain_id(F.col("order_id"))).join(single, "plain", "left").select("order_id", "records", "matched_order_id")


def with_recovered_returns(clean: DataFrame, recovered: DataFrame) -> DataFrame:
    """The cleaned table with the recovered records added to their orders' return counts."""
    more = recovered.where("matched_order_id is not null").groupBy(F.col("matched_order_id").alias("order_id")).agg(F.sum("records").alias("returned_count"))
    added = attach_returns(clean.withColumnRenamed("returned_count", "_own"), more)
    return added.withColumn("returned_count", F.col("_own") + F.col("returned_count")).select(*CLEAN_COLUMNS)


def spelling_changes(clean: DataFrame, fields: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Per field and text that isn't its value's standard spelling: field, raw_text, standard, lines.

    Texts name one value if they are equal without outer space and in lower case. The standard is the
    spelling on most lines, outer space removed, and the smallest of those in ties.
    """
    each = clean.select(F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("raw_text")) for f in fields])))
    texts = each.where("raw_text is not null").groupBy("field", "raw_text").agg(F.count("*").alias("lines"))
    spelled = texts.withColumn("spelling", trimmed(F.col("raw_text"))).withColumn("value", F.lower("spelling"))
    counts = spelled.groupBy("field", "value", "spelling").agg(F.sum("lines").alias("n"))
    standard = counts.groupBy("field", "value").agg(F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("standard"))
    return spelled.join(standard, ["field", "value"]).where("raw_text != standard").select("field", "raw_text", "standard", "lines")


def with_standard_spellings(clean: DataFrame, changes: DataFrame, fields: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """The cleaned table with every changed text replaced by its standard."""
    out = clean
    for name in fields:
        own = changes.where(F.col("field") == name).select(F.col("raw_text").alias(name), F.col("standard").alias("_standard"))
        out = join_small(out, own, name, "left").withColumn(name, F.coalesce("_standard", name)).drop("_standard")
    return out.select(*clean.columns)


# --- SQL statements, used to test the DataFrame operators -----------------------------------

_TRIM = "trim({}, ' ' || chr(9) || chr(10) || chr(13))"
_PLAIN = f"translate({_TRIM}, '{ascii_lowercase}', '{ascii_uppercase}')"

RECOVER_UNMATCHED_RETURNS_SQL = with_clean_orders(
    "SELECT u.order_id, u.records, CASE WHEN count(c.order_id) = 1 THEN min(c.order_id) END AS matched_order_id "
    "FROM (SELECT order_id, count(*) AS records FROM order_returns WHERE order_id IS NOT NULL "
    "AND order_id NOT IN (SELECT order_id FROM clean_orders) GROUP BY order_id) u "
    "LEFT JOIN (SELECT DISTINCT order_id FROM clean_orders) c "
    f"ON {_PLAIN.format('c.order_id')} = {_PLAIN.format('u.order_id')} GROUP BY u.order_id, u.records"
)

UNIFY_SPELLINGS_SQL = with_clean_orders(
    ", texts AS ("
    + " UNION ALL ".join(f"SELECT '{f}' AS field, {f} AS raw_text FROM clean_orders WHERE {f} IS NOT NULL" for f in CATEGORICAL_FEATURES)
    + f"), spellings AS (SELECT field, {_TRIM.format('raw_text')} AS spelling, count(*) AS n FROM texts GROUP BY ALL), "
    "standards AS (SELECT field, lower(spelling) AS value, spelling AS standard FROM spellings "
    "QUALIFY row_number() OVER (PARTITION BY field, lower(spelling) ORDER BY n DESC, spelling) = 1) "
    "SELECT field, raw_text, standard, count(*) AS lines FROM texts JOIN standards USING (field) "
    f"WHERE lower({_TRIM.format('raw_text')}) = value AND raw_text <> standard GROUP BY field, raw_text, standard"
).replace("\n, texts", ", texts")
