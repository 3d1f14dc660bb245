"""Written tables: read them back and compare with what was meant to be written."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from countwise.operators import reconcile as rc, summaries
from countwise.operators.calendar import at_snapshot, collect_calendar, filter_warehouses
from countwise.operators.ledger import (
    MissingHeadersError, check_headers, ledger_from_lines, write_ledger,
)
from countwise.operators.refresh import read_ledger, refresh_ledger
from countwise.plans.exports import export_reconciliations
from countwise.sinks.datasets import write_report_bundle
from tests.fixtures import F1_AS_OF, f1_tables, f2_tables


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_header_check_names_file_and_missing_headers(spark):
    files, _ = f1_tables(spark)
    check_headers(files)
    broken = files.withColumn("headers", F.expr("filter(headers, h -> h <> 'Birim Fiyat')"))
    try:
        check_headers(broken)
    except MissingHeadersError as err:
        assert "30.01.xlsx" in str(err) and "Birim Fiyat" in str(err)
    else:
        raise AssertionError("missing header was not reported")


def test_padded_headers_pass(spark):
    files, _ = f1_tables(spark)
    padded = files.withColumn("headers", F.expr("transform(headers, h -> concat('  ', h, ' '))"))
    check_headers(padded)


def test_ledger_table_round_trip(spark):
    files, lines = f1_tables(spark)
    ledger = ledger_from_lines(files, lines, F1_AS_OF)
    path = os.path.join(tempfile.mkdtemp(prefix="ledger-"), "t")
    write_ledger(ledger, path)
    assert sorted(os.path.basename(p) for p in glob.glob(os.path.join(path, "report_date=*"))) == [
        "report_date=2024-01-30", "report_date=2024-01-31", "report_date=2024-02-01"]
    assert _rows(read_ledger(spark, path)) == _rows(ledger)


def test_refresh_rewrites_only_touched_partitions(spark):
    files, lines = f1_tables(spark)
    since = "2024-02-01 10:30:00"  # files 1 and 2 were uploaded before, file 3 after
    path = os.path.join(tempfile.mkdtemp(prefix="ledger-"), "t")
    old_files = files.where(F.col("uploaded_at") <= F.lit(since).cast("timestamp"))
    write_ledger(ledger_from_lines(old_files, lines.join(old_files.select("file_id"), "file_id", "left_semi"),
                                   F1_AS_OF), path)
    untouched = {p: os.path.getmtime(p) for p in glob.glob(os.path.join(path, "report_date=2024-01-3*", "*"))}
    out = refresh_ledger(files, lines, path, since, F1_AS_OF).collect()
    assert [(str(r.report_date), r.file_count, r.line_count) for r in out] == [("2024-02-01", 1, 12)]
    assert _rows(read_ledger(spark, path)) == _rows(ledger_from_lines(files, lines, F1_AS_OF))
    assert {p: os.path.getmtime(p) for p in untouched} == untouched
    again = refresh_ledger(files, lines, path, since, F1_AS_OF).collect()
    assert again == out
    assert _rows(read_ledger(spark, path)) == _rows(ledger_from_lines(files, lines, F1_AS_OF))


def test_bundle_writes_notice_when_everything_is_empty(spark):
    files, lines = f1_tables(spark)
    ledger = ledger_from_lines(files, lines, F1_AS_OF)
    latest = at_snapshot(filter_warehouses(ledger, []), collect_calendar(ledger).latest)
    root = tempfile.mkdtemp(prefix="bundle-")
    manifest = write_report_bundle(spark, {"sku_summary": summaries.watchlist_sku_summary(latest)}, root, "01.02")
    assert [(r.dataset, r.snapshot, r.row_count) for r in manifest.collect()] == [("notice", "01.02", 1)]
    assert spark.read.parquet(os.path.join(root, "01.02", "notice")).count() == 1


def test_bundle_round_trip(spark):
    files, lines = f1_tables(spark)
    ledger = ledger_from_lines(files, lines, F1_AS_OF)
    latest = at_snapshot(filter_warehouses(ledger), collect_calendar(ledger).latest)
    summary = summaries.watchlist_sku_summary(latest)
    root = tempfile.mkdtemp(prefix="bundle-")
    manifest = write_report_bundle(spark, {"sku_summary": summary, "empty": summary.where("false")}, root, "01.02")
    assert [(r.dataset, r.row_count) for r in manifest.collect()] == [("sku_summary", 4)]
    assert _rows(spark.read.parquet(os.path.join(root, "01.02", "sku_summary"))) == _rows(summary)


def test_reconciliation_export_round_trip(spark):
    files, lines = f2_tables(spark)
    root = os.path.join(tempfile.mkdtemp(prefix="recon-export-"), "out")
    manifest = export_reconciliations(files, lines, root).collect()
    assert [(r.run_id, str(r.run_date), r.row_count) for r in manifest] == [(7, "2024-02-01", 7)]
    folder = os.path.join(root, "dataset=reconciliation_7_01_02_2024")
    assert os.path.isdir(folder)
    written = spark.read.parquet(folder)
    expected = rc.reconcile(rc.recon_line_values(files, lines))
    assert _rows(written.select(*expected.columns)) == _rows(expected)
    values = [r.residual_value for r in written.collect()]
    assert values == sorted(values, reverse=True)


def test_a_run_without_rows_has_an_empty_dataset(spark):
    files, lines = f2_tables(spark)
    root = os.path.join(tempfile.mkdtemp(prefix="recon-export-"), "out")
    for _ in range(2):  # a rerun replaces the output
        manifest = export_reconciliations(files, lines.withColumn("qty", F.lit("0")), root).collect()
        assert [(r.run_id, r.row_count) for r in manifest] == [(7, 0)]
        written = spark.read.parquet(os.path.join(root, "dataset=reconciliation_7_01_02_2024"))
        assert written.count() == 0 and written.columns == rc.RECONCILE_COLUMNS
    assert [r.row_count for r in export_reconciliations(files, lines, root).collect()] == [7]


def test_empty_ledger_reads_back(spark):
    files, lines = f1_tables(spark)
    path = os.path.join(tempfile.mkdtemp(prefix="ledger-"), "t")
    write_ledger(ledger_from_lines(files, lines.where(F.lit(False)), F1_AS_OF), path)
    empty = read_ledger(spark, path)
    assert empty.count() == 0 and empty.columns[:4] == ["file_id", "row_no", "snapshot", "report_date"]


def test_reports_from_the_stored_ledger_prune_partitions(spark):
    import contextlib
    import io

    from countwise.plans.context import context_from_ledger_table

    files, lines = f1_tables(spark)
    ledger = ledger_from_lines(files, lines, F1_AS_OF)
    path = os.path.join(tempfile.mkdtemp(prefix="ledger-"), "t")
    write_ledger(ledger, path)
    ctx = context_from_ledger_table(spark, path)
    assert [s.label for s in ctx.calendar.snapshots] == ["30.01", "31.01", "01.02"]
    totals = summaries.variance_totals(ctx.latest)
    assert [float(v) for v in totals.collect()[0]] == [15, 100300, 7, 36800]
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        totals.explain("formatted")
    assert "PartitionFilters: [isnotnull(report_date" in buf.getvalue()
    assert "2024-02-01" in buf.getvalue()
