"""Scalar column functions on hand-picked cells."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from countwise.functions import (
     number_or_null, number_or_zero, sku_key, snapshot_date,
    snapshot_label, warehouse_code,
)
from countwise.operators.filters import watch_match
from countwise.schema import DEFAULT_WATCHLIST, MONEY_TYPE


def _values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_snapshot_label(spark):
    got = _values(spark, ["31.01 sayim.xlsx", "1.2.xlsx", "rapor_final.xlsx", "20.02 sayim (1).xlsx"],
                  snapshot_label)
    assert got == ["31.01", "1.2", "rapor", "20.02"]


def test_snapshot_date_uses_as_of_year(spark):
    got = _values(spark, ["1.2", "29.02", "31.12", "rapor", "31.02"],
                  lambda c: snapshot_date(c, "2024-03-01"))
    assert got == [dt.date(2024, 2, 1), dt.date(2024, 2, 29), dt.date(2023, 12, 31),
                   dt.date(1900, 1, 1), dt.date(1900, 1, 1)]


def test_snapshot_date_across_year_end(spark):
    got = _values(spark, ["04.11", "20.02", "29.02"], lambda c: snapshot_date(c, "2025-03-01"))
    assert got == [dt.date(2024, 11, 4), dt.date(2025, 2, 20), dt.date(2024, 2, 29)]


def test_sku_and_warehouse_keys(spark):
    assert _values(spark, ["1001.0", "1001", None, "1001 "], sku_key) == ["1001", "1001", None, "1001 "]
    assert _values(spark, ["20.0", "0020", "20.05", "20.0.0"], warehouse_code) == ["20", "0020", "20.05", "20.0"]


def test_number_or_zero(spark):
    got = _values(spark, ["1e3", "abc", "1,5", "NaN", None, "", " 3", "3\n", "-2.5", "+4", ".5"], number_or_zero)
    assert got == [Decimal("1000.000"), 0, 0, 0, 0, 0, 0, 0, Decimal("-2.500"), Decimal("4.000"),
                   Decimal("0.500")]


def test_unit_price_unreadable_is_null(spark):
    got = _values(spark, ["12,5", "99.90", None, "x"], lambda c: number_or_null(c, MONEY_TYPE))
    assert got == [None, Decimal("99.90"), None, None]


def test_watchlist_matching_is_plain_lower_case(spark):
    df = spark.createDataFrame([(t,) for t in ["CEP TELEFONU", "IPL Cihazları", "IPL CİHAZLARI",
                                               "Tabletler ", "TAŞINABİLİR BİLGİSAYAR"]], "product_type string")
    got = [r[0] for r in df.select(watch_match(DEFAULT_WATCHLIST)).collect()]
    assert got == [True, True, False, False, False]
