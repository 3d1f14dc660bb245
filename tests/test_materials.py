"""Ledger lines described by the material master."""

from __future__ import annotations

from pyspark.sql import functions as F

from countwise.operators.ledger import ledger_from_lines
from countwise.operators.materials import type_totals, with_material
from tests.fixtures import F1_AS_OF, f1_tables


def test_how_lines_find_their_material(spark):
    # Made-up lines: SKU cells as written, and descriptions.
    cells = {" 1.0 ": "x", "2": "Kettle", "": " Phone ", "  ": "Twice", None: "phone", "9": "Phone"}
    rows = [("30.01", "0020", sku, name, "raw", "raw", "1", "10", "10") for sku, name in cells.items()]
    files, lines = f1_tables(spark, rows, {"30.01": "30.01.xlsx"})
    materials = spark.createDataFrame([("1", "Phone", "Type 1", None), ("2", "Twice", "Type 2", "C"), ("3", "Twice", "Type 3", "C")],
                                      "sku string, description string, product_type string, buying_category string")
    ledger = ledger_from_lines(files, lines.withColumn("sku_cell", F.col("sku")), F1_AS_OF, also=("sku_cell",))
    found = with_material(ledger, materials)
    described = [(r.sku, r.description, r.product_type, r.buying_category, r.matched) for r in found.orderBy("row_no").collect()]
    assert described == [
        ("1", "Phone", "Type 1", None, True), ("2", "Twice", "Type 2", "C", True), ("1", "Phone", "Type 1", None, True),
        ("  ", "Twice", "raw", "raw", False), (None, "phone", "raw", "raw", False), ("9", "Phone", "raw", "raw", False)]
    assert {(r.product_type, r.reported_lines, r.line_count, r.unmatched_lines, int(r.loss_amount)) for r in type_totals(found).collect()} == {
        ("raw", 6, 3, 3, 30), ("Type 1", 0, 2, 0, 20), ("Type 2", 0, 1, 0, 10)}
