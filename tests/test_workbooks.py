"""Count workbooks written to a fresh folder and read back through Spark.

The three workbooks carry the F1 reports in three layouts: shared strings
with a second sheet, inline strings with padded, reordered headers and an
extra column, and omitted empty cells with numeric material numbers.
"""

from __future__ import annotations

import os
import tempfile
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from countwise.operators.ledger import ledger_from_lines
from countwise.operators.reconcile import recon_line_values, reconcile
from countwise.schema import RECON_HEADERS, REQUIRED_HEADERS
from countwise.sources import workbooks
from countwise.sources.workbooks import decode_workbook, encode_workbook, read_recon_workbooks, read_workbooks
from tests.fixtures import F1_AS_OF, F1_ROWS, F2_ROWS, f1_tables, f2_tables

CANONICAL = ["sku", "description", "product_type", "buying_category", "qty", "unit_price", "amount"]


def _rows_for(label):
    return [r for r in F1_ROWS if r[0] == label]


def _write_f1_workbooks(folder):
    base_headers = ["Depo Yeri", *REQUIRED_HEADERS]
    rows = [[r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8]] for r in _rows_for("30.01")]
    with open(os.path.join(folder, "30.01.xlsx"), "wb") as f:
        f.write(encode_workbook(base_headers, rows, extra_sheet=True))

    # Padded, reordered headers and an extra column, inline strings.
    order = [7, 0, 3, 1, 2, 4, 5, 6]
    headers = [f"  {base_headers[i]} " for i in order] + ["Raf"]
    rows = [[[r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8]][i] for i in order] + ["A-1"]
            for r in _rows_for("31.01")]
    with open(os.path.join(folder, "31.01 sayim.xlsx"), "wb") as f:
        f.write(encode_workbook(headers, rows, inline_strings=True))

    # Missing cells left out; material numbers and measures as numeric cells.
    def num(v):
        if v is None:
            return None
        return int(v) if v.lstrip("-").isdigit() else v
    rows = [[r[1], int(r[2]), r[3], r[4], r[5], num(r[6]), num(r[7]), num(r[8])] for r in _rows_for("01.02")]
    with open(os.path.join(folder, "01.02.xlsx"), "wb") as f:
        f.write(encode_workbook(base_headers, rows))


def _canonical(ledger):
    cols = ["snapshot", "report_date", "warehouse", *CANONICAL, "loss_qty", "found_qty", "loss_amount", "found_amount"]
    return sorted(tuple(str(r[c]) for c in cols) for r in ledger.collect())


def test_decode_keeps_headers_and_sparse_cells():
    data = encode_workbook(["Depo", "malzeme no", "Stokta Bulunan"], [["0020", 1001, None], [None, "x", "2.5"]])
    headers, wh, lines = decode_workbook(data)
    lines = list(lines)
    assert headers == ["Depo", "malzeme no", "Stokta Bulunan"] and wh == "Depo"
    assert lines[0][:3] == (2, "0020", "1001") and lines[0][6] is None
    assert lines[1][1] is None and lines[1][6] == "2.5"


@pytest.mark.parametrize("inline", [False, True])
def test_usual_rows_are_read_like_any_xml(inline):
    # Made-up cells: markup, blanks, numbers and references that only an XML parser resolves.
    rows = [["a & b", "<c>", None, "", " x "], [], [1, 2.50, 1e20, "007", "é\n日"], [None, None, "&amp;lt;"]]
    sheet, shared = workbooks._first_sheet(encode_workbook(["Depo"], rows, inline_strings=inline))
    for part in workbooks.sheet_slices(sheet):
        parsed = workbooks._parsed_cells(ET.fromstring(b"".join(part)), shared)
        assert workbooks._usual_cells(part[1], shared) == parsed == workbooks._cells(part, shared) and len(parsed) == 4
    for odd in (b"&#65;", b"&quot;", b"a\rb", b"<!-- -->"):
        row = b'<row r="2"><c r="A2" t="str"><v>' + odd + b"</v></c></row>"
        assert workbooks._usual_cells(row, shared) is None
    assert workbooks._cells((part[0], row.replace(odd, b"&#65;"), part[2]), shared) == {2: {0: "A"}}


def test_workbooks_load_to_the_f1_ledger(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-")
    _write_f1_workbooks(folder)
    files, lines = read_workbooks(spark, folder, min_files=2)
    assert sorted(r.warehouse_header for r in files.collect()) == ["Depo Yeri"] * 3
    got = ledger_from_lines(files, lines, F1_AS_OF)
    ref_files, ref_lines = f1_tables(spark)
    assert _canonical(got) == _canonical(ledger_from_lines(ref_files, ref_lines, F1_AS_OF))


@pytest.mark.parametrize("n", [0, 1, 2, 500])
def test_shares_of_a_workbook_hold_every_line_once(monkeypatch, n):
    data = encode_workbook(["malzeme no", "Depo"], [[f"<row {i}>", str(i)] for i in range(n)], inline_strings=True)
    headers, _, lines = decode_workbook(data)
    whole = list(lines)
    assert [x[:3] for x in whole] == [(i + 2, str(i), f"<row {i}>") for i in range(n)]
    monkeypatch.setattr(workbooks, "SLICE_BYTES", 300)
    for parts in (1, 3, 7):
        found = [decode_workbook(data, part=i, parts=parts) for i in range(parts)]
        assert all(f[0] == headers for f in found)
        assert [x for f in found for x in f[2]] == whole


def test_several_tasks_share_a_large_workbook(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workbooks, "PART_BYTES", 200)
    (tmp_path / "30.01.xlsx").write_bytes(encode_workbook(["malzeme no", "Depo"], [[str(i), "0020"] for i in range(300)]))
    files, lines = read_workbooks(spark, str(tmp_path))
    assert files.count() == 1
    found = lines.select("row_no", "sku", F.spark_partition_id().alias("task"))
    monkeypatch.setattr(workbooks, "parallelism", lambda _: 8)
    shares = workbooks.decode_workbooks(spark, str(tmp_path), tasks=8).where("row_no > 1").select(F.spark_partition_id()).distinct()
    assert sorted((r.row_no, r.sku) for r in found.collect()) == [(i + 2, str(i)) for i in range(300)] and shares.count() > 1


def test_too_few_workbooks_fail(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-")
    with open(os.path.join(folder, "30.01.xlsx"), "wb") as f:
        f.write(encode_workbook(["malzeme no"], [["1"]]))
    with pytest.raises(ValueError):
        read_workbooks(spark, folder, min_files=2)


def test_recon_workbooks_reconcile_like_the_tables(spark, tmp_path):
    paths = []
    for source in range(3):
        rows = [[r[2], r[3], r[4], r[5]] for r in F2_ROWS if r[0] == source]
        path = tmp_path / f"depo [{source}].xlsx"  # brackets must not be read as a pattern
        path.write_bytes(encode_workbook([f" {h}" for h in RECON_HEADERS], rows))
        paths.append(str(path))
    files, lines = read_recon_workbooks(spark, paths[0], paths[1:], run_id=7)
    assert [(r.role, r.upload_order, r.file_name) for r in files.orderBy("upload_order").collect()] == [
        ("base", 0, "depo [0].xlsx"), ("other", 1, "depo [1].xlsx"), ("other", 2, "depo [2].xlsx")]
    got, expected = (sorted(map(str, reconcile(recon_line_values(*tables)).collect()))
                     for tables in ((files, lines), f2_tables(spark)))
    assert got == expected and got


def test_recon_workbooks_need_others_and_headers(spark, tmp_path):
    for name, headers in (("a", RECON_HEADERS), ("b", RECON_HEADERS[:3])):
        (tmp_path / f"{name}.xlsx").write_bytes(encode_workbook(headers, [["1"] * len(headers)]))
    a, b = str(tmp_path / "a.xlsx"), str(tmp_path / "b.xlsx")
    for others in ([], [a], [f"file:{a}"]):
        with pytest.raises(ValueError):
            read_recon_workbooks(spark, a, others, run_id=1)
    with pytest.raises(Exception, match=RECON_HEADERS[3]):
        read_recon_workbooks(spark, a, [b], run_id=1)[1].collect()
