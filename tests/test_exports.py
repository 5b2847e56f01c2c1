"""Headed CSV files in and out, and cleaning straight from exports."""

import pytest

from returnlens.operators.clean import clean_orders
from returnlens.plans import reports

# Made-up texts that are hard to keep in CSV.
TEXTS = [None, "", " ", "a,b", 'say "hi"', '"', "two\nlines", "cr\r\nlf", " padded ", "Zoë", "\\", "#x", "NA"]


def with_headers(df, headers):
    return df.select(*[df[column].alias(header) for header, column in headers.items()])


def test_missing_column_writes_nothing(spark, tmp_path):
    (tmp_path / "returns.csv").write_text("Returned,Order\nYes,1\n", encoding="utf-8")
    with pytest.raises(ValueError, match="Order ID"):
        reports.clean_headed_export(spark, str(tmp_path / "returns.csv"), str(tmp_path / "returns.csv"), str(tmp_path / "clean"))
    assert not (tmp_path / "clean").exists()


def test_recovered_amounts_fill_only_nulls(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    report = reports.recover_unread_amounts(spark, tables, str(tmp_path / "out")).toPandas()
    recovered = report[report["amount"].notna()].groupby("field")["lines"].sum()
    clean, repaired = reports.clean_orders(spark, tables), spark.read.parquet(str(tmp_path / "out/orders_clean"))
    for field in ("sales", "quantity", "discount", "profit"):
        gained = repaired.where(f"{field} is not null").count() - clean.where(f"{field} is not null").count()
        assert gained == recovered.get(field, 0)
    assert recovered["sales"] > 0
