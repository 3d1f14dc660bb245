"""Data-quality jobs over the uploaded count and reconciliation tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from countwise.operators import quality as q
from countwise.plans.context import daily_context
from countwise.session import apply_session_conf, job_folder
from countwise.sources.tables import CountInputs, read_table


def _inputs(spark: SparkSession, data_dir: str) -> CountInputs:
    apply_session_conf(spark)
    return CountInputs.load(spark, data_dir)


def count_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation of every uploaded count workbook."""
    i = _inputs(spark, data_dir)
    return q.count_file_check(i.files, i.lines)


def measure_cell_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cells that are present but not numbers, written as a table of
    their own; returns the written table."""
    cells = q.measure_cell_quarantine(_inputs(spark, data_dir).lines)
    path = job_folder(spark, "measure_cell_quarantine", os.path.abspath(data_dir))
    cells.write.mode("overwrite").parquet(path)
    return spark.read.schema(cells.schema).parquet(path)


def warehouse_code_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw warehouse cells mapped to report codes."""
    return q.warehouse_code_map(_inputs(spark, data_dir).lines)


def sku_key_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw material-number forms that differ from their SKU key."""
    i = _inputs(spark, data_dir)
    return q.sku_key_map(i.lines, read_table(spark, data_dir, "recon_lines"),
                         read_table(spark, data_dir, "materials"))


def watchlist_type_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which raw product-type spellings each watch item catches."""
    return q.watchlist_type_variants(daily_context(spark, data_dir, with_calendar=False).active)


def snapshot_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, lines, warehouses and upload window per snapshot."""
    calendar = daily_context(spark, data_dir).calendar
    i = _inputs(spark, data_dir)
    return q.snapshot_file_inventory(i.files, i.lines, calendar.to_frame(spark))


def file_variance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and lost / found / net totals per uploaded file."""
    i = _inputs(spark, data_dir)
    return q.file_variance_totals(i.files, i.lines)


def repeated_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines that landed more than once."""
    return q.repeated_line_audit(_inputs(spark, data_dir).lines)


def reupload_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files repeating an earlier file of the same snapshot line for line."""
    i = _inputs(spark, data_dir)
    return q.reupload_candidates(i.files, i.lines)


def sku_attribute_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs whose description or product type varies across lines."""
    return q.sku_attribute_variants(daily_context(spark, data_dir, with_calendar=False).active)
