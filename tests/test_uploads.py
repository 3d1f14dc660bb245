"""Uploaded workbooks reported on upload by upload, with hand-worked values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from countwise.operators.reconcile import recon_line_values, reconcile
from countwise.plans.uploads import reconcile_workbooks, upload_dashboard
from countwise.schema import REQUIRED_HEADERS
from countwise.sources.workbooks import encode_workbook
from tests.fixtures import F2_ROWS, f2_tables

COLUMNS = ("workbook_id bigint, upload_id bigint, role string, upload_order int, file_name string, "
           "uploaded_at timestamp, content binary")


def _write(spark, folder, workbooks):
    now = dt.datetime(2025, 2, 1)
    rows = [(i, upload, role, order, name, now, bytearray(content)) for i, (upload, role, order, name, content) in enumerate(workbooks)]
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{folder}/workbooks.parquet")
    return str(folder)


def _report(lines, warehouse="Tesis Kodu"):
    """A made-up daily workbook of (warehouse, quantity, amount) lines; without a
    warehouse header the first column is left out."""
    headers = ([f" {warehouse} "] if warehouse else []) + REQUIRED_HEADERS
    values = {"Stokta Bulunan": 1, "Toplam Fiyat": 2}
    rows = [([line[0]] if warehouse else []) + [line[values[h]] if h in values else "x" for h in REQUIRED_HEADERS] for line in lines]
    return encode_workbook(headers, rows, extra_sheet=True)


def test_uploads_with_and_without_a_warehouse_column(spark, tmp_path):
    old = _report([("0020", 100, 100)])
    folder = _write(spark, tmp_path, [
        # The last day is 01.02, of this year; 31.12 belongs to the year before.
        (1, "count", 0, "31.12.xlsx", old),
        (1, "count", 1, "01.02.xlsx", _report([("0020", 2, 20), ("0020", -1, 7), ("none", 5, 50), ("nan", 9, 90), (None, 8, 80), (30, "3", "-30")])),
        (2, "count", 0, "01.02 a.xlsx", _report([(None, 2, 20), (None, -1, 7)], warehouse=None)),
        (2, "count", 1, "01.02 b.xlsx", _report([(None, "abc", 7), (None, 4, None)], warehouse=None)),
        # Lines of a workbook without the column have no warehouse once another workbook has it.
        (3, "count", 0, "01.02.xlsx", _report([(None, 2, 20)], warehouse=None)),
        (3, "count", 1, "31.01.xlsx", _report([("0020", 1, 10)])),
        (4, "count", 0, "01.02.xlsx", old),
        (5, "count", 0, "01.02.xlsx", _report([])), (5, "count", 1, "31.01.xlsx", _report([])),
        (6, "base", 0, "0020_18.01.xlsx", old), (6, "other", 1, "0030_18.01.xlsx", old)])
    found = {tuple(r)[:5]: tuple(r)[5:] for r in upload_dashboard(spark, folder).collect()}
    assert found == {
        (1, True, None, True, "01.02"): (D(10), D(100), D(1), D(7)),
        (1, False, "0020", True, "01.02"): (D(2), D(20), D(1), D(7)),
        (1, False, "30", True, "01.02"): (D(3), D(30), D(0), D(0)),
        (2, True, None, False, "01.02"): (D(6), D(20), D(1), D(7)),
        (3, True, None, True, "01.02"): (D(0), D(0), D(0), D(0)),
        (5, True, None, True, None): (D(0), D(0), D(0), D(0))}


def test_uploaded_reconciliations_equal_those_of_the_tables(spark, tmp_path):
    headers = ["Toplam Fiyat ", "Raf", " malzeme no", "Malzeme Tanımı", "Stokta Bulunan"]
    books = [encode_workbook(headers, [[r[5], "A1", int(r[2]), r[3], r[4]] for r in F2_ROWS if r[0] == source],
                             row_numbers=[r[1] + 1 for r in F2_ROWS if r[0] == source], inline_strings=source == 1) for source in range(3)]
    folder = _write(spark, tmp_path, [
        (7, "base", 0, "0020_1.xlsx", books[0]), (7, "other", 2, "0040_1.xlsx", books[2]), (7, "other", 1, "0030_1.xlsx", books[1]),
        (8, "base", 0, "0020_1.xlsx", books[0]), (9, "other", 1, "0020_1.xlsx", books[0]), (9, "other", 2, "0030_1.xlsx", books[1])])
    for _ in range(2):  # a second run replaces the stored tables
        found = reconcile_workbooks(spark, folder)
        assert found.columns[0] == "upload_id"
        assert sorted(map(tuple, found.collect()), key=str) == sorted(
            map(tuple, reconcile(recon_line_values(*f2_tables(spark, run_id=7))).collect()), key=str)


@pytest.mark.parametrize("job", [upload_dashboard, reconcile_workbooks])
def test_no_uploads_give_no_rows(spark, tmp_path, job):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/workbooks.parquet")
    assert job(spark, str(tmp_path)).count() == 0
