"""Compare a Spark result with the answer of an independent SQL statement run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("order_lines", "order_returns", "people")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame.from_records(cur.fetchall(), columns=names)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> Counter:
    df = df[columns].astype(object)
    return Counter(tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None))


def compare(spark_df, sql: str, tables_dir: str) -> tuple[bool, str]:
    """True when both sides hold the same rows with the same multiplicities."""
    columns = spark_df.columns
    left = _rows(spark_df.toPandas(), columns)
    right_df = duckdb_rows(sql, tables_dir)
    missing = [c for c in columns if c not in right_df.columns]
    if missing:
        return False, f"columns missing on the SQL side: {missing}"
    right = _rows(right_df, columns)
    if left == right:
        return True, f"{sum(left.values())} rows equal"
    only_left = list((left - right).elements())[:2]
    only_right = list((right - left).elements())[:2]
    return False, (
        f"spark {sum(left.values())} rows, sql {sum(right.values())} rows; "
        f"only in spark: {only_left}; only in sql: {only_right}"
    )
