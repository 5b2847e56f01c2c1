"""Readers for the raw order tables stored as parquet in one folder, with explicit all-text
schemas (no inference: postal codes keep their leading zeros, bad numbers stay readable)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from returnlens.schema import RAW_ORDER_LINES, RAW_PEOPLE, RAW_RETURNS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order lines, all export fields as text plus loaded_at."""
    return spark.read.schema(RAW_ORDER_LINES).parquet(table_path(tables_dir, "order_lines"))


def read_order_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(RAW_RETURNS).parquet(table_path(tables_dir, "order_returns"))


def read_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(RAW_PEOPLE).parquet(table_path(tables_dir, "people"))
