"""Jobs that prepare model inputs: line features, splits, train-only encodings, class weights and
the one-hot feature vector."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.operators import features as FT
from returnlens.operators import split as SP
from returnlens.plans.reports import cleaned

SEED = 42
TEST_FRACTION = 0.2


def features_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.line_features(cleaned(spark, tables_dir))


def line_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features_of(spark, tables_dir)


def stratified_split_of(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    """The lines with their side, of which only the columns keep are stored and returned, if given. Jobs may
    read it several times, as its rows are stored."""
    return SP.split_stratified(features_of(spark, tables_dir), "returned_flag", TEST_FRACTION, SEED, keep=keep)


def split_stratified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stratified_split_of(spark, tables_dir)


def split_random(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SP.split_random(features_of(spark, tables_dir), TEST_FRACTION, SEED)


def order_split_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SP.split_by_group(features_of(spark, tables_dir), "order_id", TEST_FRACTION, SEED)


def split_by_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_split_of(spark, tables_dir)


LEARNED_FROM = ["order_id", "customer_id", "product_id", "returned_flag"]
ENCODING_COLUMNS = [
    *LEARNED_FROM,
    "is_test",
    "cust_ret_rate",
    "cust_order_cnt",
    "prod_ret_rate",
]


def target_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.target_encode(stratified_split_of(spark, tables_dir, LEARNED_FROM)).select(*ENCODING_COLUMNS)


def target_encoding_loo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.target_encode(stratified_split_of(spark, tables_dir, LEARNED_FROM), leave_one_out=True).select(*ENCODING_COLUMNS)


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.class_weights(features_of(spark, tables_dir))


def one_hot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric features (with train-only encodings) and one-hot categoricals in one vector per
    line of the stratified split; the encoding is fitted on the training side."""
    encoded = FT.target_encode(stratified_split_of(spark, tables_dir))
    prepared = FT.with_text_categoricals(encoded, FT.CATEGORICAL_FEATURES)
    model = Pipeline(stages=FT.one_hot_stages(FT.CATEGORICAL_FEATURES, FT.ENCODED_NUMERIC)).fit(
        prepared.filter(~F.col("is_test"))
    )
    return model.transform(prepared).select("order_id", "returned_flag", "is_test", "features")
