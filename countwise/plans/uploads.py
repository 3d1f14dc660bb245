"""Jobs over uploaded workbooks, which are kept as files in a table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.operators import reconcile as rc, uploads
from countwise.session import apply_session_conf, job_folder
from countwise.sources.tables import ReconInputs, read_table, table_path
from countwise.sources.workbooks import UPLOADED_SCHEMA, decode_uploaded


def _decoded(workbooks: DataFrame) -> DataFrame:
    return decode_uploaded(workbooks.select(F.col("workbook_id").alias("file_id"), "content"))


def upload_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest lost and found totals of every upload of daily workbooks, overall
    and per warehouse; without any warehouse column, over all lines."""
    apply_session_conf(spark)
    workbooks = uploads.count_uploads(read_table(spark, data_dir, "workbooks"))
    # Written once, as several steps read the lines and decoding costs most.
    path = os.path.join(job_folder(spark, "uploaded_counts", os.path.abspath(data_dir)), "lines")
    _decoded(workbooks).write.mode("overwrite").parquet(path)
    return uploads.upload_dashboard(workbooks.drop("content"), spark.read.schema(UPLOADED_SCHEMA).parquet(path))


def reconcile_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded reconciliation netted, from its workbooks; the decoded files
    and lines are stored as tables that the reconciliation jobs can read."""
    apply_session_conf(spark)
    workbooks = uploads.reconciliation_uploads(read_table(spark, data_dir, "workbooks"))
    folder = job_folder(spark, "uploaded_reconciliations", os.path.abspath(data_dir))
    for name, table in zip(("recon_files", "recon_lines"), uploads.as_recon_tables(workbooks, _decoded(workbooks))):
        table.write.mode("overwrite").parquet(table_path(folder, name))
    inputs = ReconInputs.load(spark, folder)
    return rc.reconcile(rc.recon_line_values(inputs.files, inputs.lines)).withColumnRenamed("run_id", "upload_id")
