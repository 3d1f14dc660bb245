"""The ledger without re-sent files and repeated lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from countwise.operators.ledger import ledger_from_lines
from countwise.plans import corrections
from tests.fixtures import f1_tables


def _value(rows, measure):
    return abs(sum(r[measure] for r in rows))


def test_cleaning_report_builds_the_ledger_once(spark, tmp_path):
    # Every report is uploaded twice. Rows 3 come three times, rows without a number twice.
    files, lines = f1_tables(spark, copies=2)
    again = lines.where("row_no = 3")
    unnumbered = lines.where("row_no = 2").withColumn("row_no", F.lit(None).cast("bigint"))
    for extra in (again, again, unnumbered, unnumbered):
        lines = lines.unionByName(extra)
    files.write.parquet(f"{tmp_path}/count_files.parquet")
    lines.write.parquet(f"{tmp_path}/count_lines.parquet")
    report = corrections.clean_ledger(spark, str(tmp_path))
    assert not [f for f in report.inputFiles() if "count_lines" in f]

    ledger = [r for r in ledger_from_lines(files, lines).collect() if r.warehouse is not None]
    found = {r.snapshot: tuple(r)[2:] for r in report.collect()}
    assert set(found) == {"30.01", "31.01", "01.02"}
    for snapshot, row in found.items():
        rows = [r for r in ledger if r.snapshot == snapshot]
        first_upload = [r for r in rows if r.file_id < 100]
        clean = [*{r.row_no: r for r in first_upload if r.row_no}.values(), *(r for r in first_upload if not r.row_no)]
        assert row == (len(rows), len(rows) - len(first_upload), len(first_upload) - len(clean), _value(rows, "loss_amount"),
                       _value(rows, "found_amount"), _value(clean, "loss_amount"), _value(clean, "found_amount"))


def test_cleaning_report_of_no_lines(spark, tmp_path):
    files, lines = f1_tables(spark)
    files.write.parquet(f"{tmp_path}/count_files.parquet")
    lines.where("false").write.parquet(f"{tmp_path}/count_lines.parquet")
    assert corrections.clean_ledger(spark, str(tmp_path)).collect() == []
