"""Data-quality checks on hand-built files."""

from __future__ import annotations

from pyspark.sql import functions as F

from countwise.operators import corrections, quality
from countwise.operators.ledger import ledger_from_lines
from tests.fixtures import f1_tables


def test_reupload_detection_ignores_repeats_and_catches_changes(spark):
    files, lines = f1_tables(spark, copies=2)
    # File 101 (second upload of 30.01) also carries a repeated line, which
    # must not stop it being a copy; file 103 (second upload of 01.02) has
    # one changed cell, so it is a different report.
    repeated = lines.where((F.col("file_id") == 101) & (F.col("row_no") == 2))
    changed = lines.withColumn("qty", F.when((F.col("file_id") == 103) & (F.col("row_no") == 2), F.lit("99"))
                               .otherwise(F.col("qty")))
    out = quality.reupload_candidates(files, changed.unionByName(repeated)).collect()
    assert sorted((r.file_id, r.original_file_id, r.snapshot) for r in out) == [
        (101, 1, "30.01"), (102, 2, "31.01")]


def test_repeated_lines_and_quarantine(spark):
    files, lines = f1_tables(spark)
    junk = lines.where(F.col("row_no") == 2).withColumn("qty", F.lit("2 adet"))
    audit = quality.repeated_line_audit(lines.unionByName(lines.where(F.col("row_no") == 3))).collect()
    assert sorted((r.file_id, r.row_no, r.copies) for r in audit) == [(1, 3, 2), (2, 3, 2), (3, 3, 2)]
    bad = quality.measure_cell_quarantine(junk.unionByName(junk)).collect()
    assert sorted((r.file_id, r.column_name, r.raw_value) for r in bad) == [
        (1, "qty", "2 adet"), (2, "qty", "2 adet"), (3, "qty", "2 adet")]


def test_count_file_check_flags_missing_headers(spark):
    files, lines = f1_tables(spark)
    files = files.withColumn("headers", F.when(F.col("file_id") == 2, F.array(F.lit(" Depo Yeri "),
                                                                            F.lit("malzeme no ")))
                             .otherwise(F.col("headers")))
    out = {r.file_id: r for r in quality.count_file_check(files, lines, "2024-02-01").collect()}
    assert out[1].missing_headers == [] and out[1].warehouse_column == "Depo Yeri"
    assert out[2].missing_headers == ["Malzeme Tanımı", "Ürün Tipi", "Buying Category Name", "Stokta Bulunan",
                                      "Birim Fiyat", "Toplam Fiyat"]
    assert out[2].warehouse_column == "Depo Yeri" and out[2].line_count == 3


def test_cleaning_shuffles_only_repeated_lines(spark, tmp_path, capsys):
    files, lines = f1_tables(spark)
    ledger = ledger_from_lines(files, lines.unionByName(lines.where(F.col("row_no") == 3)), "2024-02-01")
    files.where("file_id = 2").select("file_id").write.parquet(f"{tmp_path}/resent")
    ledger.where("row_no = 3").select("file_id", "row_no").distinct().write.parquet(f"{tmp_path}/repeated")
    clean = corrections.clean_ledger(ledger, *(spark.read.parquet(f"{tmp_path}/{t}") for t in ("resent", "repeated")))
    assert clean.columns == ledger.columns
    assert sorted(map(str, clean.collect())) == sorted(map(str, ledger.where("file_id <> 2").distinct().collect()))
    clean.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
