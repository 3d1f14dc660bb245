"""Reconciliation on the hand-built F2 run."""

from __future__ import annotations

import pytest

from countwise.operators import reconcile as rc
from tests.fixtures import f2_tables


@pytest.fixture(scope="module")
def values(spark):
    files, lines = f2_tables(spark)
    return rc.recon_line_values(files, lines).cache()


def test_reconcile_detail(values):
    out = rc.order_detail(rc.reconcile(values)).collect()
    got = [(r.sku, r.description, r.final_price, float(r.base_qty), float(r.other_qty),
            float(r.net_qty), r.residual_value) for r in out]
    assert got == [
        ("2002", "Beta", 200.0, -2, 0, -2, 400.0),
        ("2005", "Epsilon", 40.0, 0, -4, -4, 160.0),
        ("2004", "Delta v2", 50.0, 2, -1, 1, 50.0),
        ("2008", "Bilinmiyor", 10.0, 0, 2, 2, 20.0),
        ("2001", "Alpha", 120.0, 6, -6, 0, 0.0),
        ("2003", "Gamma", 0.0, 0, 3, 3, 0.0),
        ("2004", "Delta", 50.0, 1, -1, 0, 0.0),
    ]


def test_reconciliation_stages(values):
    out = {r.stage: (float(r.loss_qty), r.loss_amount, float(r.found_qty), r.found_amount)
           for r in rc.reconciliation_stages(values).collect()}
    assert out == {"base": (9, 870.0, 2, 400.0), "other": (5, 20.0, 12, 980.0), "net": (6, 70.0, 6, 560.0)}


def test_sku_grain_counts_other_side_once(values):
    out = {r.sku: (r.description, float(r.base_qty), float(r.other_qty))
           for r in rc.reconcile(values, base_grain="sku").collect()}
    assert out["2004"] == ("Delta", 3, -1)
    # 2006 has base lines without a description: at SKU grain it is kept.
    assert out["2006"] == ("Bilinmiyor", 4, 0)


def test_double_counted_and_unmatched(values):
    dbl = [(r.sku, r.description_count, float(r.other_qty), float(r.extra_qty))
           for r in rc.double_counted_skus(values).collect()]
    assert dbl == [("2004", 2, -1, -1)]
    unmatched = sorted((r.sku, r.side, float(r.qty)) for r in rc.unmatched_skus(values).collect())
    assert unmatched == [("2002", "base_only", -2), ("2005", "other_only", -4), ("2006", "base_only", 4),
                         ("2007", "base_only", 0), ("2008", "other_only", 2)]


def test_residual_side(values):
    sides = {(r.sku, r.description): r.side for r in rc.reconcile_with_side(rc.reconcile(values)).collect()}
    assert sides[("2002", "Beta")] == "FOUND" and sides[("2008", "Bilinmiyor")] == "LOSS"
    assert sides[("2001", "Alpha")] == "RESOLVED"


def test_null_sku_groups_and_joins(spark):
    files, lines = f2_tables(spark)
    lines = lines.union(spark.createDataFrame(
        [(10, 99, None, "No key", "2", "20"), (11, 99, None, "No key other", "-2", "-20")], lines.schema))
    out = rc.reconcile(rc.recon_line_values(files, lines)).where("sku IS NULL").collect()
    assert [(r.description, float(r.base_qty), float(r.other_qty), float(r.net_qty)) for r in out] == [
        ("No key", 2, -2, 0)]
