"""Daily overview, rankings and trend on the hand-built F1 reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from countwise.operators import rankings, summaries, trend as tr
from countwise.operators.calendar import at_snapshot, collect_calendar, filter_warehouses
from countwise.operators.ledger import ledger_from_lines
from tests.fixtures import F1_AS_OF, F1_ROWS, f1_tables


def _f(rows, *cols):
    return sorted(tuple(None if r[c] is None else (float(r[c]) if not isinstance(r[c], str) else r[c])
                        for c in cols) for r in rows)


@pytest.fixture(scope="module")
def f1(spark):
    files, lines = f1_tables(spark)
    ledger = ledger_from_lines(files, lines, F1_AS_OF).cache()
    cal = collect_calendar(ledger)
    active = filter_warehouses(ledger)
    return ledger, cal, active, at_snapshot(active, cal.latest)


def test_calendar(f1):
    _, cal, _, _ = f1
    assert [s.label for s in cal.snapshots] == ["30.01", "31.01", "01.02"]
    assert cal.first.report_date == dt.date(2024, 1, 30)
    assert cal.previous.label == "31.01" and cal.latest.label == "01.02"


def test_ledger_keeps_every_line(f1):
    ledger, _, _, _ = f1
    assert ledger.count() == len(F1_ROWS)


def test_variance_totals(f1):
    _, _, _, latest = f1
    r = summaries.variance_totals(latest).collect()
    assert _f(r, "loss_qty", "loss_amount", "found_qty", "found_amount") == [(15, 100300, 7, 36800)]


def test_warehouse_summary_hides_none(f1):
    _, _, _, latest = f1
    r = summaries.warehouse_summary(latest).collect()
    assert _f(r, "warehouse", "loss_qty", "loss_amount", "found_qty", "found_amount") == [
        ("0020", 13, 89000, 2, 800), ("0030", 1, 11000, 5, 36000)]


def test_watchlist_day_over_day(f1):
    _, cal, active, _ = f1
    r = summaries.watchlist_day_over_day(active, cal).collect()
    cols = ["product_type", "prev_loss_qty", "prev_loss_amount", "prev_found_qty", "prev_found_amount",
            "loss_qty", "loss_amount", "found_qty", "found_amount"]
    got = [tuple(x[c] if c == "product_type" else float(x[c]) for c in cols) for x in r]
    assert got == [
        ("taşınabilir bilgisayar", 0, 0, 0, 0, 1, 30000, 0, 0),
        ("cep telefonu", 3, 36000, 0, 0, 7, 63000, 2, 12000),
        ("tabletler", 0, 0, 2, 16000, 1, 7000, 3, 24000),
        ("IPL cihazları", 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_watchlist_sku_summary(f1):
    _, _, _, latest = f1
    r = summaries.watchlist_sku_summary(latest).collect()
    assert _f(r, "product_type", "sku", "loss_qty", "found_qty", "net_qty", "net_amount") == sorted([
        ("CEP TELEFONU", "1008", 2, -2, 0, 0),
        ("Cep Telefonu", "1001", 5, 0, 5, 51000),
        ("Tabletler", "1003", 0, -3, -3, 24000),
        ("Taşınabilir Bilgisayar", "1002", 1, 0, 1, 30500),
    ])


def test_category_rankings(f1):
    _, _, _, latest = f1
    loss = rankings.top_loss_categories(latest).collect()
    found = rankings.top_found_categories(latest).collect()
    assert [(r["rank"], r.buying_category, float(r.amount)) for r in loss] == [
        (1, "Mobile", 63000), (2, "Computing", 30000), (3, "Home", 300)]
    assert [(r["rank"], r.buying_category, float(r.amount)) for r in found] == [
        (1, "Computing", 24000), (2, "Mobile", 12000), (3, "Home", 800)]


def test_warehouse_top_skus(f1):
    _, _, _, latest = f1
    r = rankings.warehouse_top_skus(latest).collect()
    assert [(x.warehouse, x.side, x.sku, float(x.qty), float(x.amount)) for x in r] == [
        ("0020", "LOSS", "1001", 4, 40000), ("0020", "LOSS", "1002", 1, 30000),
        ("0020", "LOSS", "1008", 2, 12000), ("0020", "LOSS", "1005", 5, 0),
        ("0020", "FOUND", "1007", 2, 800),
        ("0030", "LOSS", "1001", 1, 11000),
        ("0030", "FOUND", "1003", 3, 24000), ("0030", "FOUND", "1008", 2, 12000),
    ]


def test_sku_trend_with_total(f1):
    ledger, cal, _, _ = f1
    out = tr.order_trend(tr.append_total(tr.sku_trend(ledger, cal), cal)).collect()
    got = [(r.sku, [float(q) for q in r.quantities] if r.quantities else None,
            float(r.delta_qty), r.status, r.current_value) for r in out]
    assert got == [
        ("1001", [2, 3, 5], 3, "LOSS", 60000.0),
        ("1002", [3, 0, 1], -2, "FOUND", 30000.0),
        ("1005", [5, 0, 5], 0, "STABLE", 500.0),
        ("1011", [0, 0, 1], 1, "LOSS", 300.0),
        ("1004", [4, 0, 0], -4, "RESOLVED", 0.0),
        ("1007", [-5, 0, -2], 3, "LOSS", -800.0),
        ("1003", [-1, -2, -3], -2, "FOUND", -24000.0),
        ("-", None, -1, None, 66000.0),
    ]
    total = out[-1]
    assert total.is_total and float(total.first_qty) == 8 and float(total.latest_qty) == 7


def test_trend_wide_columns(f1):
    ledger, cal, _, _ = f1
    wide = tr.spread_wide(tr.append_total(tr.sku_trend(ledger, cal), cal), cal)
    assert wide.columns[3:6] == ["qty_20240130", "qty_20240131", "qty_20240201"]
    total = wide.where("is_total").collect()[0]
    assert float(total.qty_20240130) == 8 and total.qty_20240131 is None and float(total.qty_20240201) == 7


def test_trend_filtered_total_after_filters(f1):
    ledger, cal, _, _ = f1
    filtered = tr.filter_facets(tr.sku_trend(ledger, cal), statuses=["FOUND"])
    out = tr.append_total(filtered, cal).collect()
    assert sorted(r.sku for r in out if not r.is_total) == ["1002", "1003"]
    assert [r.current_value for r in out if r.is_total] == [6000.0]


def test_trend_for_none_warehouse(f1):
    ledger, cal, _, _ = f1
    out = tr.sku_trend(ledger, cal, warehouses=["none"]).collect()
    assert [(r.sku, float(r.delta_qty), r.status) for r in out] == [("1011", 1, "LOSS")]


def test_empty_warehouse_selection(f1):
    ledger, cal, _, _ = f1
    trend = tr.sku_trend(ledger, cal, warehouses=[])
    assert trend.count() == 0
    assert tr.append_total(trend, cal).count() == 0


def test_single_snapshot_variant(spark):
    files, lines = f1_tables(spark, rows=[r for r in F1_ROWS if r[0] == "01.02"], file_names={"01.02": "01.02.xlsx"})
    ledger = ledger_from_lines(files, lines, F1_AS_OF)
    cal = collect_calendar(ledger)
    active = filter_warehouses(ledger)
    dod = summaries.watchlist_day_over_day(active, cal).collect()
    assert all(float(r.prev_loss_qty) == 0 and float(r.prev_found_amount) == 0 for r in dod)
    trend = tr.append_total(tr.sku_trend(ledger, cal), cal).collect()
    assert {r.status for r in trend if not r.is_total} == {"STABLE"}
    assert [r.latest_qty for r in trend if r.is_total] == [None]


def test_uploading_reports_twice_doubles_totals(spark):
    files, lines = f1_tables(spark, copies=2)
    ledger = ledger_from_lines(files, lines, F1_AS_OF)
    cal = collect_calendar(ledger)
    latest = at_snapshot(filter_warehouses(ledger), cal.latest)
    r = summaries.variance_totals(latest).collect()[0]
    assert float(r.loss_qty) == 30 and float(r.found_amount) == 73600


def test_missing_warehouse_column_is_unselectable(spark):
    files, lines = f1_tables(spark)
    ledger = ledger_from_lines(files, lines.withColumn("warehouse", F.lit(None).cast("string")), F1_AS_OF)
    assert filter_warehouses(ledger).count() == 0


def test_lines_of_unknown_files_add_no_snapshot(spark):
    files, lines = f1_tables(spark)
    # A made-up line whose file_id has no file row.
    orphan = lines.where(F.col("row_no") == 2).limit(1).withColumn("file_id", F.lit(999).cast("bigint"))
    ledger = ledger_from_lines(files, lines.unionByName(orphan), F1_AS_OF)
    assert ledger.count() == len(F1_ROWS) + 1
    assert [s.label for s in collect_calendar(ledger).snapshots] == ["30.01", "31.01", "01.02"]


def test_open_streak(f1):
    ledger, cal, _, _ = f1
    out = {r.sku: (r.open_snapshots, r.open_since) for r in tr.sku_open_streak(ledger, cal).collect()}
    assert out == {"1001": (3, "30.01"), "1002": (1, "01.02"), "1005": (1, "01.02"), "1011": (1, "01.02"),
                   "1007": (1, "01.02"), "1003": (3, "30.01")}


def test_warehouse_category_day_over_day(f1):
    _, cal, active, _ = f1
    out = {(r.warehouse, r.buying_category): (float(r.prev_loss_amount), float(r.loss_amount),
                                               float(r.prev_found_amount), float(r.found_amount))
           for r in summaries.warehouse_category_day_over_day(active, cal).collect()}
    assert out[("0020", "Mobile")] == (36000, 52000, 0, 0)
    assert out[("0030", "Computing")] == (0, 0, 16000, 24000)
    assert ("none", "Home") not in out


def test_trend_by_warehouse_equals_one_trend_per_warehouse(f1):
    ledger, cal, active, _ = f1
    together = tr.sku_trend(ledger, cal, by=("warehouse",)).drop("quantities")
    warehouses = [r.warehouse for r in active.select("warehouse").distinct().collect()]
    assert sorted(warehouses) == ["0020", "0030", "none"]
    for w in warehouses:
        alone = tr.sku_trend(ledger, cal, warehouses=[w]).drop("quantities").collect()
        mine = together.where(F.col("warehouse") == w).drop("warehouse").collect()
        assert sorted(map(tuple, alone)) == sorted(map(tuple, mine))


def test_file_calendar_matches_ledger_calendar(spark):
    from countwise.operators.calendar import collect_file_calendar
    files, lines = f1_tables(spark)
    extra = spark.createDataFrame([(50, "02.02.xlsx", None, ["x"], dt.datetime(2024, 2, 2))], files.schema)
    files = files.unionByName(extra)  # a file without lines adds no snapshot
    cal, n = collect_file_calendar(files, lines, F1_AS_OF)
    assert n == 4
    assert cal == collect_calendar(ledger_from_lines(files, lines, F1_AS_OF))


def test_warehouse_snapshot_gaps(f1):
    _, cal, active, _ = f1
    gaps = sorted((r.warehouse, r.snapshot) for r in tr.warehouse_snapshot_gaps(active, cal).collect())
    assert gaps == [("none", "30.01"), ("none", "31.01")]


def test_trend_facets(f1):
    ledger, cal, _, _ = f1
    trend = tr.sku_trend(ledger, cal).collect()
    assert {r.status for r in trend} == {"LOSS", "FOUND", "STABLE", "RESOLVED"}
    assert sorted(r.sku for r in trend) == ["1001", "1002", "1003", "1004", "1005", "1007", "1011"]
