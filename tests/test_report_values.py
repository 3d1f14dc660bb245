"""Report jobs over the hand-built tables, against values worked out by hand."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from countwise.operators import summaries
from countwise.operators.calendar import EVERY_LINE
from countwise.plans import daily, exports, quality, reconciliation, trend
from countwise.plans.context import daily_context
from tests.fixtures import f1_tables, f2_tables

LAPTOP, PHONE, PHONE_UPPER = "Taşınabilir Bilgisayar", "Cep Telefonu", "CEP TELEFONU"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    materials = spark.createDataFrame([("1001", "Phone A", PHONE, "Mobile", decimal.Decimal("9000.00"))],
                                      "sku string, description string, product_type string, buying_category string, "
                                      "list_price decimal(18,2)")
    named = zip(["count_files", "count_lines", "recon_files", "recon_lines", "materials"],
                [*f1_tables(spark), *f2_tables(spark), materials])
    for name, table in named:
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def _plain(value):
    return float(value) if isinstance(value, decimal.Decimal) else value


def _rows(df, *columns):
    return {tuple(_plain(r[c]) for c in columns) for r in df.collect()}


def test_warehouse_code_map(spark, tables):
    assert _rows(quality.warehouse_code_map(spark, tables),
                 "raw_warehouse", "warehouse", "selectable", "named", "line_count") == {
        ("0020", "0020", True, True, 13), ("0030", "0030", True, True, 6),
        ("none", "none", True, False, 1), (None, None, False, False, 1)}


def test_sku_key_map(spark, tables, tmp_path):
    # Made-up lines whose material numbers came out of the workbook as decimals.
    _, lines = f1_tables(spark, rows=[("30.01", "0020", sku, "x", "x", "x", "1", "1", "1")
                                      for sku in ("1001.0", "1001.0", "77.0", "1001", "5.05")])
    lines.write.parquet(f"{tmp_path}/count_lines.parquet")
    for name in ("count_files", "recon_files", "recon_lines", "materials"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    assert _rows(quality.sku_key_map(spark, str(tmp_path)), "source", "raw_sku", "sku", "in_master", "line_count") == {
        ("count", "1001.0", "1001", True, 2), ("count", "77.0", "77", False, 1)}


def test_watchlist_type_variants(spark, tables):
    assert _rows(quality.watchlist_type_variants(spark, tables), "position", "product_type", "line_count") == {
        (1, LAPTOP, 3), (2, PHONE, 4), (2, PHONE_UPPER, 2), (3, "Tabletler", 4), (4, "IPL Cihazları", 1)}


def test_snapshot_file_inventory(spark, tables):
    assert _rows(quality.snapshot_file_inventory(spark, tables), "snapshot", "report_date", "file_count",
                 "line_count", "warehouse_count") == {
        ("30.01", dt.date(2025, 1, 30), 1, 6, 2), ("31.01", dt.date(2025, 1, 31), 1, 3, 2),
        ("01.02", dt.date(2025, 2, 1), 1, 12, 3)}


def test_file_variance_totals(spark, tables):
    assert _rows(quality.file_variance_totals(spark, tables), "file_id", "loss_qty", "loss_amount", "found_qty",
                 "found_amount", "net_qty", "net_amount") == {
        (1, 14, 130500, 6, 10000, 8, 120500), (2, 10, 37400, 2, 16000, 8, 21400),
        (3, 24, 109300, 7, 36800, 17, 121000)}


def test_sku_attribute_variants(spark, tables, tmp_path):
    rows = [("30.01", "0020", "1", "Phone", PHONE, "x", "1", "1", "1"),
            ("30.01", "0020", "1", "Phone new", PHONE, "x", "1", "1", "1"),
            ("30.01", "0020", "2", "Fan", "Mutfak", "x", "1", "1", "1"),
            ("30.01", "0020", "2", "Fan", "Mutfak", "x", "1", "1", "1")]
    for name, table in zip(["count_files", "count_lines"], f1_tables(spark, rows=rows)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    assert _rows(quality.sku_attribute_variants(spark, str(tmp_path)),
                 "sku", "description_count", "type_count", "line_count") == {("1", 2, 1, 2)}


def test_watchlist_series(spark, tables):
    got = _rows(daily.watchlist_series(spark, tables), "product_type", "snapshot", "net_qty", "net_amount",
                "loss_qty", "found_qty", "loss_amount", "found_amount")
    assert len(got) == 10
    assert {r for r in got if r[1] == "01.02"} == {
        (LAPTOP, "01.02", 1, 30500, 1, 0, 30000, 0),  # the line without a quantity counts in the net value only
        (PHONE, "01.02", 5, 51000, 5, 0, 51000, 0), (PHONE_UPPER, "01.02", 0, 0, 2, -2, 12000, -12000),
        ("Tabletler", "01.02", -2, 31000, 1, -3, 7000, -24000)}


def test_latest_snapshot_extract(spark, tables):
    got = exports.latest_snapshot_extract(spark, tables)
    assert sorted(r.sku for r in got.collect()) == [
        "1001", "1001", "1002", "1002", "1003", "1005", "1007", "1008", "1008", "1010", "1011"]


def test_warehouse_snapshot_series(spark, tables):
    assert _rows(daily.warehouse_snapshot_series(spark, tables), "warehouse", "snapshot", "loss_qty", "loss_amount",
                 "found_qty", "found_amount", "net_qty", "net_amount") == {
        ("0020", "30.01", 10, 110500, 5, 2000, 5, 108500), ("0020", "31.01", 10, 37400, 0, 0, 10, 37400),
        ("0020", "01.02", 13, 89000, 2, 800, 11, 88700), ("0030", "30.01", 4, 20000, 1, 8000, 3, 12000),
        ("0030", "31.01", 0, 0, 2, 16000, -2, -16000), ("0030", "01.02", 1, 11000, 5, 36000, -4, 23000)}


def test_category_snapshot_series(spark, tables):
    got = _rows(daily.category_snapshot_series(spark, tables), "buying_category", "snapshot", "loss_amount",
                "found_amount", "net_amount")
    assert len(got) == 12
    assert {r for r in got if r[0] == "Computing"} == {
        ("Computing", "30.01", 90000, 8000, 82000), ("Computing", "31.01", 0, 16000, -16000),
        ("Computing", "01.02", 30000, 24000, 54500)}


def test_type_category_matrix(spark, tables):
    assert _rows(daily.type_category_matrix(spark, tables), "product_type", "buying_category", "loss_qty",
                 "loss_amount", "found_qty", "found_amount", "net_amount") == {
        (PHONE, "Mobile", 5, 51000, 0, 0, 51000), (PHONE_UPPER, "Mobile", 2, 12000, 2, 12000, 0),
        (LAPTOP, "Computing", 1, 30000, 0, 0, 30500), ("Tabletler", "Computing", 0, 0, 3, 24000, 24000),
        ("Kablo", "Accessories", 5, 0, 0, 0, 0), ("Mutfak", "Home", 1, 300, 2, 800, -500)}


def test_top_loss_skus_overall(spark, tables):
    assert _rows(daily.top_loss_skus_overall(spark, tables), "rank", "sku", "loss_qty", "loss_amount") == {
        (1, "1001", 5, 51000), (2, "1002", 1, 30000), (3, "1008", 2, 12000), (4, "1011", 1, 300), (5, "1005", 5, 0)}


def test_day_over_day(spark, tables):
    measures = ["prev_loss_qty", "prev_loss_amount", "prev_found_qty", "prev_found_amount",
                "loss_qty", "loss_amount", "found_qty", "found_amount"]
    assert _rows(daily.day_over_day_all_types(spark, tables), "type_key", *measures) == {
        ("cep telefonu", 3, 36000, 0, 0, 7, 63000, 2, 12000), ("aksesuar", 7, 1400, 0, 0, 0, 0, 0, 0),
        ("taşınabilir bilgisayar", 0, 0, 0, 0, 1, 30000, 0, 0), ("kablo", 0, 0, 0, 0, 5, 0, 0, 0),
        ("tabletler", 0, 0, 2, 16000, 1, 7000, 3, 24000), ("mutfak", 0, 0, 0, 0, 1, 300, 2, 800)}
    assert _rows(daily.warehouse_day_over_day(spark, tables), "warehouse", *measures) == {
        ("0020", 10, 37400, 0, 0, 13, 89000, 2, 800), ("0030", 0, 0, 2, 16000, 1, 11000, 5, 36000)}


def test_facet_values(spark, tables):
    got = _rows(trend.facet_values(spark, tables), "facet", "value")
    assert {v for f, v in got if f == "warehouse"} == {"0020", "0030", "none"}
    assert {v for f, v in got if f == "status"} == {"LOSS", "FOUND", "STABLE", "RESOLVED"}
    # 1006 differs in neither the first nor the latest snapshot, 1008 nets to zero, 1010 has no description.
    assert {v for f, v in got if f == "sku"} == {"1001", "1002", "1003", "1004", "1005", "1007", "1011"}


def test_snapshot_pivot_and_peak_price(spark, tables):
    got = _rows(trend.snapshot_pivot(spark, tables), "sku", "snapshot", "qty", "mean_price")
    assert len(got) == 27  # nine SKUs in each of three snapshots
    assert {r for r in got if r[0] in ("1001", "1006")} == {
        ("1001", "30.01", 2, 10000), ("1001", "31.01", 3, 12000), ("1001", "01.02", 5, 10500),
        ("1006", "30.01", 0, 0), ("1006", "31.01", 7, 200), ("1006", "01.02", 0, 0)}
    assert _rows(trend.sku_peak_price(spark, tables), "sku", "peak_price") >= {("1001", 12000), ("1006", 200)}


def test_trend_severity(spark, tables):
    got = {r.sku: r.severity for r in trend.trend_severity(spark, tables).collect()}
    # 0.1 plus 0.4 times the share of the largest value of the same sign; none without a value.
    assert got.pop("1004") is None
    assert got == pytest.approx({"1001": 0.5, "1002": 0.3, "1005": 0.1 + 0.4 * 500 / 60000,
                                 "1011": 0.1 + 0.4 * 300 / 60000, "1003": 0.5, "1007": 0.1 + 0.4 * 800 / 24000})


def test_trend_summaries(spark, tables):
    assert _rows(trend.trend_status_summary(spark, tables),
                 "status", "sku_count", "delta_qty", "latest_qty", "current_value") == {
        ("LOSS", 3, 7, 4, 59500), ("FOUND", 2, -4, -2, 6000), ("STABLE", 1, 0, 5, 500), ("RESOLVED", 1, -4, 0, 0)}
    assert _rows(trend.trend_type_summary(spark, tables), "product_type", "loss_rows", "found_rows", "resolved_rows",
                 "stable_rows", "latest_qty", "current_value") == {
        ("Mutfak", 2, 0, 0, 0, -1, -500), (PHONE, 1, 0, 0, 0, 5, 60000), (LAPTOP, 0, 1, 0, 0, 1, 30000),
        ("Tabletler", 0, 1, 0, 0, -3, -24000), ("Kablo", 0, 0, 0, 1, 5, 500), ("IPL Cihazları", 0, 0, 1, 0, 0, 0)}


def test_recon_run_overview(spark, tables):
    # Open: 2002 at 400, 2003 without a price, 2004 at 50, 2005 at 160, 2008 at 20.
    assert _rows(reconciliation.recon_run_overview(spark, tables), "run_id", "other_files", "detail_rows",
                 "open_rows", "netted_rows", "residual_value") == {(7, 2, 7, 5, 2, 630)}


def test_labelled_top_skus(spark, tables):
    got = daily.warehouse_top_skus_labelled(spark, tables)
    assert got.columns == ["Depo", "Durum", "Ürün Tipi", "malzeme no", "Malzeme Tanımı", "Adet", "Tutar (TL)"]
    assert [tuple(map(_plain, r)) for r in got.collect()][-2:] == [
        ("0030", "BULDUM", "Tabletler", "1003", "Tablet C", 3, 24000),
        ("0030", "BULDUM", PHONE_UPPER, "1008", "Phone H", 2, 12000)]


def test_every_line_reports_without_a_warehouse(spark, tables):
    latest = daily_context(spark, tables, warehouses=EVERY_LINE).latest
    assert _rows(summaries.variance_totals(latest), "loss_qty", "loss_amount", "found_qty") == {(24, 109300, 7)}
