"""Stacking and presenting report tables."""

from __future__ import annotations

import pytest

from countwise.operators.presentation import present, union_reports


def test_union_reports_fills_missing_columns(spark):
    a = spark.createDataFrame([("0020", 1)], "warehouse string, loss int")
    b = spark.createDataFrame([(2, "x")], "loss int, note string")
    out = union_reports([a, b]).orderBy("loss").collect()
    assert [(r.warehouse, r.loss, r.note) for r in out] == [("0020", 1, None), (None, 2, "x")]


def test_present_orders_and_relabels(spark):
    df = spark.createDataFrame([("1001", 5, "LOSS")], "sku string, delta_qty int, status string")
    out = present(df, {"status": "DURUM", "sku": "malzeme no"})
    assert out.columns == ["DURUM", "malzeme no"]
    with pytest.raises(ValueError):
        present(df, {"nope": "x"})
