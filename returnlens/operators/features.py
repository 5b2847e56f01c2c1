"""Model inputs: per-line features, train-only target encodings, class weights and the one-hot
feature vector."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnlens.functions.joins import join_small
from returnlens.functions.parsing import days_between
from returnlens.operators.clean import with_clean_orders
from returnlens.schema import CATEGORICAL_FEATURES, LINE_FEATURE_COLUMNS
from returnlens.session import stored

MAX_RATES = 2_000_000  # customers or products whose sums are sent to every task, some 20 bytes each beside the id
BASIC_NUMERIC = ["sales", "quantity", "discount", "profit"]
ENCODED_NUMERIC = [
    "sales",
    "quantity",
    "discount",
    "profit",
    "ship_delay_days",
    "unit_price",
    "cust_ret_rate",
    "cust_order_cnt",
    "prod_ret_rate",
]


def line_features(clean: DataFrame) -> DataFrame:
    """One row per clean line: label, shipping delay, unit price, ids and attributes."""
    return clean.select(
        "order_id",
        "customer_id",
        "product_id",
        *CATEGORICAL_FEATURES,
        "sales",
        "quantity",
        "discount",
        "profit",
        days_between(F.col("ship_date"), F.col("order_date")).alias("ship_delay_days"),
        F.try_divide(F.col("sales"), F.col("quantity")).alias("unit_price"),
        (F.col("returned_count") > 0).cast("int").alias("returned_flag"),
    ).select(*LINE_FEATURE_COLUMNS)


def class_weights(df: DataFrame, label: str = "returned_flag", classes: int = 2) -> DataFrame:
    """Balanced weights total / (classes x lines of the class), one row per label value."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("lines"))
    # One row per class: the window sees a table bounded by the number of classes.
    total = F.sum("lines").over(Window.partitionBy())
    return counts.select(label, "lines", (total / (F.lit(classes) * F.col("lines"))).alias("weight"))


def with_class_weight(df: DataFrame, weights: DataFrame, label: str = "returned_flag", out: str = "weight") -> DataFrame:
    return join_small(df, weights.select(label, F.col("weight").alias(out)), label, "left", max_rows=1000)


def fit_encoding(train: DataFrame, label: str = "returned_flag") -> tuple[DataFrame, DataFrame]:
    """Per customer and per product over training lines: label sum and line count, stored."""
    cust = train.groupBy("customer_id").agg(
        F.sum(label).cast("double").alias("cust_sum"), F.count(F.lit(1)).alias("cust_n")
    )
    prod = train.groupBy("product_id").agg(
        F.sum(label).cast("double").alias("prod_sum"), F.count(F.lit(1)).alias("prod_n")
    )
    return stored(cust, "customer-rates"), stored(prod, "product-rates")


def apply_encoding(
    df: DataFrame,
    cust: DataFrame,
    prod: DataFrame,
    label: str = "returned_flag",
    leave_one_out: bool = False,
    train_col: str = "is_test",
    leave_order_out: bool = False,
) -> DataFrame:
    """Attach cust_ret_rate, cust_order_cnt and prod_ret_rate; keys unseen in training get 0.

    With leave_one_out, a training row's own label is taken out of its customer's and product's
    statistics (rate (sum - y) / (n - 1), count n - 1, rate 0 when n - 1 is 0); with leave_order_out,
    all training rows of its order are. Statistics of up to MAX_RATES customers or products are sent to
    every task, so that the rows themselves are not shuffled; adaptive execution splits a hot customer
    otherwise.
    """
    joined = join_small(df, cust, "customer_id", "left", MAX_RATES)
    joined = join_small(joined, prod, "product_id", "left", MAX_RATES)
    train = ~F.col(train_col)
    for name, key in (("cust", "customer_id"), ("prod", "product_id")):
        if leave_order_out:
            own = df.filter(train).groupBy("order_id", key).agg(
                F.sum(label).cast("double").alias(f"{name}_own_sum"), F.count(F.lit(1)).alias(f"{name}_own_n")
            )
            joined = joined.join(own, ["order_id", key], "left").fillna(0, [f"{name}_own_sum", f"{name}_own_n"])
        else:
            own = train if leave_one_out else F.lit(False)
            own_sum = F.when(own, F.col(label).cast("double")).otherwise(0.0)
            joined = joined.withColumns({f"{name}_own_sum": own_sum, f"{name}_own_n": own.cast("int")})

    def rate(name: str):
        s, n = f"{name}_sum", f"{name}_n"
        num = F.col(s) - F.col(f"{name}_own_sum")
        den = F.col(n) - F.col(f"{name}_own_n")
        return F.when(F.col(n).isNull() | (den <= 0), F.lit(0.0)).otherwise(num / den)

    return joined.select(
        *df.columns,
        rate("cust").alias("cust_ret_rate"),
        F.coalesce(F.col("cust_n") - F.col("cust_own_n"), F.lit(0)).cast("bigint").alias("cust_order_cnt"),
        rate("prod").alias("prod_ret_rate"),
    )


def target_encode(split: DataFrame, label: str = "returned_flag", leave_one_out: bool = False) -> DataFrame:
    """Encodings learned from the rows with is_test false, attached to every row."""
    cust, prod = fit_encoding(split.filter(~F.col("is_test")), label)
    return apply_encoding(split, cust, prod, label, leave_one_out)


def one_hot_stages(categoricals: list[str], numerics: list[str], output: str = "features", keep_unseen: bool = False):
    """Index + one-hot each categorical and assemble them with the numerics.

    Nulls are first turned into their own text value. With keep_unseen, values not seen in
    training (and nulls) share one extra bucket; otherwise they get an all-zero slot. Null
    numerics are kept (NaN) so that no line is dropped.
    """
    filled = [f"{c}__txt" for c in categoricals]
    indexed = [f"{c}__idx" for c in categoricals]
    encoded = [f"{c}__vec" for c in categoricals]
    indexer = StringIndexer(
        inputCols=filled, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"
    )
    encoder = OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=not keep_unseen)
    assembler = VectorAssembler(inputCols=numerics + encoded, outputCol=output, handleInvalid="keep")
    return [indexer, encoder, assembler]


def with_text_categoricals(df: DataFrame, categoricals: list[str], null_as: str | None = "(null)") -> DataFrame:
    """Copy each categorical into a text column for indexing; nulls become null_as (or stay
    null, which the indexer then treats as unseen)."""
    return df.withColumns(
        {f"{c}__txt": (F.coalesce(F.col(c), F.lit(null_as)) if null_as is not None else F.col(c)) for c in categoricals}
    )


def one_hot_features(df: DataFrame, categoricals: list[str] = CATEGORICAL_FEATURES, numerics: list[str] = ENCODED_NUMERIC) -> DataFrame:
    """Fit the one-hot encoding on df and return (ids, label, features vector)."""
    prepared = with_text_categoricals(df, categoricals)
    model = Pipeline(stages=one_hot_stages(categoricals, numerics)).fit(prepared)
    return model.transform(prepared)


def slot_names(df: DataFrame, column: str = "features") -> list[str]:
    """Names of the slots of an assembled vector column, from its ML attribute metadata:
    numeric inputs keep their name, one-hot slots read column=value."""
    meta = df.schema[column].metadata.get("ml_attr", {})
    attrs = []
    for group in meta.get("attrs", {}).values():
        attrs.extend(group)
    names = [""] * meta.get("num_attrs", len(attrs))
    for a in attrs:
        name = a.get("name", str(a["idx"]))
        name = name.removesuffix("__num")
        if "__vec_" in name:
            col, value = name.split("__vec_", 1)
            name = f"{col.replace('__txt', '')}={value}"
        names[a["idx"]] = name
    return names


# --- SQL statements, used to test the DataFrame operators -----------------------------------

LINE_FEATURES_BODY = (
    "SELECT order_id, customer_id, product_id, ship_mode, customer_segment, region, category, sub_category, "
    "sales, quantity, discount, profit, CAST(ship_date - order_date AS INTEGER) AS ship_delay_days, "
    "CASE WHEN quantity <> 0 THEN sales / quantity END AS unit_price, "
    "CAST(returned_count > 0 AS INTEGER) AS returned_flag FROM clean_orders"
)
LINE_FEATURES_SQL = with_clean_orders(LINE_FEATURES_BODY)
CLASS_WEIGHTS_SQL = with_clean_orders(
    f"SELECT returned_flag, count(*) AS lines, (SELECT count(*) FROM ({LINE_FEATURES_BODY})) / (2.0 * count(*)) AS weight "
    f"FROM ({LINE_FEATURES_BODY}) GROUP BY returned_flag"
)
