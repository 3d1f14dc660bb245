"""Tables in several files, reruns that find less than before, resumed runs."""

from __future__ import annotations

import os
import re
import shutil

import pytest
from pyspark.sql import functions as F

from countwise.operators import reconcile as rc
from countwise.operators.calendar import Calendar, Snapshot, collect_calendar
from countwise.operators.ledger import MissingHeadersError, check_headers, ledger_from_lines, write_ledger
from countwise.operators.refresh import read_ledger, refresh_ledger
from countwise.operators.summaries import variance_at_list_price
from countwise.operators.trend import sku_trend
from countwise.plans import daily, exports, quality, stored, streams, trend
from countwise.session import LOCAL_ROOT, checkpoint_root
from countwise.sinks.datasets import write_report_bundle
from countwise.streaming.reconcile import read_detail, reconcile_batch
from tests.fixtures import F1_AS_OF, f1_tables, f2_tables


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.select(sorted(df.columns)).collect())


@pytest.fixture(scope="module")
def split_dir(spark, sf0001_dir, tmp_path_factory):
    """The tables with both line tables as folders of several files."""
    folder = tmp_path_factory.mktemp("split")
    for name in ("count_files", "recon_files", "materials"):
        shutil.copy(f"{sf0001_dir}/{name}.parquet", folder)
    for name in ("count_lines", "recon_lines"):
        spark.read.parquet(f"{sf0001_dir}/{name}.parquet").repartition(4).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", [
    streams.build_ledger_streaming, streams.streaming_snapshot_totals, streams.streaming_latest_totals,
    streams.streaming_file_progress, streams.streaming_reconcile_runs])
def test_streams_read_tables_of_one_or_many_files(spark, sf0001_dir, split_dir, job):
    whole = _rows(job(spark, sf0001_dir))
    assert whole and _rows(job(spark, split_dir)) == whole


def test_a_named_run_continues_and_repeats_nothing(spark, split_dir, monkeypatch):
    monkeypatch.setattr(streams, "MAX_FILES_PER_BATCH", 1)
    first = streams.build_ledger_streaming(spark, split_dir, run="nightly").count()
    extra = spark.read.parquet(f"{split_dir}/count_lines.parquet").limit(7)
    extra.coalesce(1).write.mode("append").parquet(f"{split_dir}/count_lines.parquet")
    assert streams.build_ledger_streaming(spark, split_dir, run="nightly").count() == first + 7
    assert streams.build_ledger_streaming(spark, split_dir, run="nightly").count() == first + 7


def test_a_calendar_may_have_any_number_of_snapshots(spark):
    files, lines = f1_tables(spark)
    ledger = ledger_from_lines(files, lines, F1_AS_OF)
    known = collect_calendar(ledger)
    day = known.snapshots[0].report_date
    many = Calendar((*known.snapshots[:-1], *(Snapshot(f"x{i}", day) for i in range(20_001)), known.snapshots[-1]))
    found = sku_trend(ledger, many).drop("quantities")
    assert _rows(found) == _rows(sku_trend(ledger, known).drop("quantities"))


def test_header_error_tells_how_many_files_are_bad(spark):
    files, _ = f1_tables(spark, copies=9)
    with pytest.raises(MissingHeadersError, match=r"^27 count files .*and 7 more"):
        check_headers(files.withColumn("headers", F.array(F.lit("Depo"))))


def test_an_emptied_dataset_keeps_no_old_rows(spark, tmp_path):
    rows, root = spark.range(5), str(tmp_path)
    write_report_bundle(spark, {"a": rows, "b": rows}, root, "01.02")
    manifest = write_report_bundle(spark, {"a": rows.where("false"), "b": rows}, root, "01.02")
    assert [(r.dataset, r.row_count) for r in manifest.collect()] == [("b", 5)]
    assert spark.read.parquet(f"{root}/01.02/a").count() == 0
    write_report_bundle(spark, {"a": rows.where("false"), "b": rows.where("false")}, root, "01.02")
    assert spark.read.parquet(f"{root}/01.02/notice").count() == 1
    write_report_bundle(spark, {"a": rows}, root, "01.02")
    assert spark.read.parquet(f"{root}/01.02/notice").count() == 0


def test_an_export_without_rows_replaces_the_old_one(spark, tmp_path):
    files, lines = f2_tables(spark)
    root = str(tmp_path / "export")
    assert exports.export_reconciliations(files, lines, root).first().row_count > 0
    assert [r.row_count for r in exports.export_reconciliations(files, lines.where("false"), root).collect()] == [0]
    fresh = exports.export_reconciliations(files, lines.where("false"), str(tmp_path / "new"))
    assert [r.row_count for r in fresh.collect()] == [0]


def test_a_refresh_empties_dates_without_lines(spark, tmp_path):
    files, lines = f1_tables(spark)
    path = str(tmp_path / "ledger")
    write_ledger(ledger_from_lines(files, lines, F1_AS_OF), path)
    left = lines.where("file_id <> 2")
    counts = refresh_ledger(files, left, path, "2000-01-01 00:00:00", F1_AS_OF)
    assert {r.report_date.day: r.line_count for r in counts.collect()} == {30: 6, 31: 0, 1: 12}
    assert _rows(read_ledger(spark, path)) == _rows(ledger_from_lines(files, left, F1_AS_OF))


def test_a_replayed_reconciliation_batch_replaces_its_result(spark, tmp_path):
    files, lines = f2_tables(spark)
    landed, out = str(tmp_path / "landed"), str(tmp_path / "out")
    reconcile_batch(lines, 0, files, landed, out)
    assert _rows(read_detail(spark, out)) == _rows(rc.reconcile(rc.recon_line_values(files, lines)))
    reconcile_batch(lines.where("file_id = 10"), 0, files, landed, out)
    assert read_detail(spark, out).count() == 0


def test_quarantined_cells_are_a_table(spark, sf0001_dir):
    found = quality.measure_cell_quarantine(spark, sf0001_dir)
    folder = os.path.dirname(found.inputFiles()[0])
    assert "measure_cell_quarantine" in folder and found.count() > 0
    again = quality.measure_cell_quarantine(spark, sf0001_dir)
    assert os.path.dirname(again.inputFiles()[0]) == folder and spark.read.parquet(folder).count() == again.count()


def test_the_shared_folder_stays_the_same(spark):
    root = checkpoint_root(spark)
    assert checkpoint_root(spark) == root == spark.conf.get(LOCAL_ROOT)


def test_reports_from_the_stored_ledger_equal_those_from_raw_lines(spark, sf0001_dir):
    found = stored.ledger_reports_from_table(spark, sf0001_dir)
    top = found.where("report = 'top_skus'").select("warehouse", "side", "rank", "sku", "description", "product_type", "qty")
    assert _rows(top) == _rows(daily.warehouse_top_skus(spark, sf0001_dir).select(top.columns))
    open_rows = found.where("report = 'trend'").select("sku", "description", "product_type", "side", "delta_qty")
    raw = trend.sku_trend(spark, sf0001_dir).withColumnRenamed("status", "side")
    assert _rows(open_rows) == _rows(raw.select(open_rows.columns))
    totals = daily.variance_totals(spark, sf0001_dir).first()
    assert {r.side: r.qty for r in found.where("report = 'totals'").collect()} == {"LOSS": totals.loss_qty, "FOUND": totals.found_qty}


def test_stored_totals_read_one_date_only(spark, sf0001_dir):
    stored.ledger_reports_from_table(spark, sf0001_dir)
    ctx = stored.context_from_ledger_table(spark, exports.ledger_table_path(spark, sf0001_dir))
    plan = ctx.latest._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"PartitionFilters: \[[^\]]*report_date#\d+ = {ctx.calendar.latest.report_date}", plan)


def test_value_at_list_price(spark):
    columns = "warehouse string, sku string, qty decimal(18,3), amount decimal(18,2), loss_qty decimal(18,3), " \
              "found_qty decimal(18,3), loss_amount decimal(18,2), found_amount decimal(18,2)"
    rows = [("0020", "1", "2", "0", "2", "0", "0", "0"), ("0020", "1", "-1", "-5", "0", "-1", "0", "-5"),
            ("0020", "9", "3", "30", "3", "0", "30", "0"), ("0030", None, "0", "0", "0", "0", "0", "0")]
    latest = spark.createDataFrame(rows, ", ".join(f"{c.split()[0]} string" for c in columns.split(", "))).selectExpr(
        *(f"cast({c.split()[0]} as {c.split()[1]}) {c.split()[0]}" for c in columns.split(", ")))
    materials = spark.createDataFrame([("1", 10.0)], "sku string, list_price double")
    found = {r.warehouse: [float(v) for v in r[1:]] for r in variance_at_list_price(latest, materials).collect()}
    assert found == {"0020": [30, 5, 20, 10, 1, 1], "0030": [0, 0, 0, 0, 0, 0]}


def test_open_skus_beside_the_latest_count(spark):
    detail = spark.createDataFrame([(1, "a", "A", 5.0, 50.0), (1, None, "N", 1.0, 1.0), (1, "b", "B", 0.0, 0.0), (2, "a", "A", 2.0, 2.0)],
                                   "run_id bigint, sku string, description string, net_qty double, residual_value double")
    files = spark.createDataFrame([(1, "base", "0020_01.02.xlsx"), (1, "other", "0030_01.02.xlsx"), (2, "base", "0099_01.02.xlsx")],
                                  "run_id bigint, role string, file_name string")
    ledger = spark.createDataFrame([("20", "a", "30.01", "2025-01-30", 9), ("20", "a", "01.02", "2025-02-01", 3), ("0020", "a", "01.02", "2025-02-01", 4),
                                    ("20", None, "01.02", "2025-02-01", 6), ("0030", "a", "02.02", "2025-02-02", 8)],
                                   "warehouse string, sku string, snapshot string, report_date string, qty int")
    found = {(r.run_id, r.sku): (r.base_warehouse, r.count_snapshot, int(r.count_qty)) for r in rc.beside_latest_counts(detail, files, ledger).collect()}
    assert found == {(1, "a"): ("0020", "01.02", 7), (1, None): ("0020", "01.02", 6), (2, "a"): ("0099", None, 0)}
