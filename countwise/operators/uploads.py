"""Workbooks uploaded together: several daily reports, or one reconciliation.

Each upload is a small data set of its own. All of them are decoded and
reported on in one job, grouped by ``upload_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.operators.calendar import named, selectable
from countwise.operators.ledger import file_snapshots, join_file_table, parse_count_cells, split_amount, split_quantity
from countwise.operators.reconcile import BASE, OTHER
from countwise.operators.summaries import four_measures
from countwise.schema import DEFAULT_AS_OF

COUNT = "count"

UPLOAD_REPORT_COLUMNS = ["upload_id", "is_total", "warehouse", "has_warehouse", "snapshot",
                         "loss_qty", "loss_amount", "found_qty", "found_amount"]


def count_uploads(workbooks: DataFrame) -> DataFrame:
    """The daily workbooks of uploads that have two or more."""
    daily = workbooks.where(F.col("role") == COUNT)
    several = daily.groupBy("upload_id").agg(F.count("*").alias("n")).where("n > 1").select("upload_id")
    return daily.join(several, "upload_id", "left_semi")


def reconciliation_uploads(workbooks: DataFrame) -> DataFrame:
    """The workbooks of uploads that have a base and at least one other."""
    sides = workbooks.where(F.col("role").isin(BASE, OTHER))
    both = (sides.groupBy("upload_id").agg(F.count_distinct("role").alias("n")).where("n = 2").select("upload_id"))
    return sides.join(both, "upload_id", "left_semi")


def upload_dashboard(workbooks: DataFrame, decoded: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Lost and found totals of each upload's last snapshot, overall and per warehouse.

    ``decoded`` holds the lines of ``workbooks``, as ``decode_uploaded`` gives
    them. Whether an upload reports by warehouse is read off its workbooks: if
    any has a warehouse column, lines without a selectable warehouse are left
    out and every named warehouse has a row. Otherwise all lines count, in one
    total. An upload without lines has a total of zeros and no snapshot.
    """
    files = file_snapshots(workbooks.select(F.col("workbook_id").alias("file_id"), "upload_id", "file_name"), as_of)
    lines = join_file_table(decoded, files.drop("file_name"), "inner")
    # One row per upload; Spark joins it back to the lines without shuffling them if it is small.
    uploads = lines.groupBy("upload_id").agg(
        F.max("has_warehouse").alias("upload_has_warehouse"),
        F.max(F.when(F.col("row_no") > 1, F.struct("report_date", "snapshot"))).alias("last"))
    at_last = F.struct("report_date", "snapshot") == F.col("last")
    latest = (split_amount(split_quantity(parse_count_cells(lines.where(F.col("row_no") > 1))))
              .join(uploads, "upload_id").where(at_last & (~F.col("upload_has_warehouse") | selectable()))
              .groupBy("upload_id", "warehouse").agg(*four_measures(found_as_magnitude=False)))
    totals = uploads.join(latest, "upload_id", "left").groupBy("upload_id", "upload_has_warehouse", "last").agg(*four_measures())
    by_warehouse = (latest.join(uploads.where("upload_has_warehouse"), "upload_id").where(named())
                    .withColumns({"found_qty": F.abs("found_qty"), "found_amount": F.abs("found_amount"), "is_total": F.lit(False)}))
    return (totals.withColumns({"is_total": F.lit(True), "warehouse": F.lit(None).cast("string")})
            .unionByName(by_warehouse)
            .withColumns({"has_warehouse": F.col("upload_has_warehouse"), "snapshot": F.col("last.snapshot")})
            .select(*UPLOAD_REPORT_COLUMNS))


def as_recon_tables(workbooks: DataFrame, decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Uploaded reconciliations as the ``recon_files`` and ``recon_lines`` tables,
    each upload being a run."""
    files = workbooks.select(F.col("workbook_id").alias("file_id"), F.col("upload_id").alias("run_id"), "role",
                             "upload_order", "file_name", "uploaded_at")
    return files, decoded.where(F.col("row_no") > 1).select("file_id", "row_no", "sku", "description", "qty", "amount")
