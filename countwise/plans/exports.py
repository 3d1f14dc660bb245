"""Jobs that write tables: the stored ledger, extracts and export bundles.

Outputs go under the shared folder named by ``spark.checkpoint.dir`` (see
:func:`countwise.session.job_folder`), one stable folder per job and input,
so a rerun replaces its own earlier output.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.functions.formatting import date_stamp
from countwise.operators import rankings, reconcile as rc, summaries, trend as tr
from countwise.operators.ledger import check_headers, ledger_from_lines, write_ledger
from countwise.operators.refresh import read_ledger, refresh_ledger
from countwise.plans.context import daily_context
from countwise.schema import DEFAULT_AS_OF, DEFAULT_WATCHLIST, LEDGER_COLUMNS, LEDGER_SCHEMA
from countwise.session import apply_session_conf, job_folder
from countwise.sinks.datasets import safe_name, write_report_bundle
from countwise.sources.tables import CountInputs, ReconInputs

#: Files uploaded after this moment trigger a partition refresh.
DEFAULT_SINCE = "2025-01-15 00:00:00"


def ledger_table_path(spark: SparkSession, data_dir: str) -> str:
    """Folder of the stored ledger built from the tables in ``data_dir``."""
    return job_folder(spark, "ledger", os.path.abspath(data_dir))


def build_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate headers, write the ledger partitioned by report_date, and
    return the stored table."""
    apply_session_conf(spark)
    inputs = CountInputs.load(spark, data_dir)
    check_headers(inputs.files)
    path = ledger_table_path(spark, data_dir)
    write_ledger(ledger_from_lines(inputs.files, inputs.lines, DEFAULT_AS_OF), path)
    return read_ledger(spark, path)


def refresh_ledger_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored ledger's partitions touched by late uploads.

    When no stored ledger exists yet it is first built in full (with the
    header check), so the refresh always leaves a complete table behind.
    """
    apply_session_conf(spark)
    inputs = CountInputs.load(spark, data_dir)
    check_headers(inputs.files)
    path = ledger_table_path(spark, data_dir)
    if not _table_exists(spark, path):
        write_ledger(ledger_from_lines(inputs.files, inputs.lines, DEFAULT_AS_OF), path)
    return refresh_ledger(inputs.files, inputs.lines, path, DEFAULT_SINCE, DEFAULT_AS_OF)


def _table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable Parquet table is stored at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def _write_latest_extract(spark: SparkSession, data_dir: str, ctx) -> DataFrame:
    """Write the latest snapshot's active rows to their own table (named after
    the snapshot) and return the written table."""
    label = ctx.calendar.latest.label if ctx.calendar.latest else "none"
    path = os.path.join(job_folder(spark, "latest_extract", os.path.abspath(data_dir)),
                        f"snapshot_{safe_name(label)}")
    ctx.latest.write.mode("overwrite").parquet(path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path).select(*LEDGER_COLUMNS)


def latest_snapshot_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest snapshot's active rows as a table named after it."""
    return _write_latest_extract(spark, data_dir, daily_context(spark, data_dir))


def daily_report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SKU summary, the trend with total and the top SKUs, named
    after the latest snapshot; returns what was written.

    The latest snapshot's rows are written once as their own extract and
    both latest-snapshot datasets are built from that table, so the line
    table is scanned once for them (and once more for the trend, which needs
    every snapshot).
    """
    ctx = daily_context(spark, data_dir)
    latest = _write_latest_extract(spark, data_dir, ctx)
    sku_summary = (summaries.watchlist_sku_summary(latest, DEFAULT_WATCHLIST)
                   .orderBy("product_type", F.col("net_amount").desc(), F.col("sku").asc_nulls_first(),
                            "description"))
    trend = tr.order_trend(tr.append_total(tr.sku_trend(ctx.ledger, ctx.calendar), ctx.calendar))
    top = rankings.warehouse_top_skus(latest, 20)
    label = ctx.calendar.latest.label if ctx.calendar.latest else ""
    root = job_folder(spark, "daily_bundle", os.path.abspath(data_dir))
    return write_report_bundle(spark, {"sku_summary": sku_summary, "trend": trend, "top_skus": top},
                               root, label)


def reconciliation_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's reconciliation detail as a dataset named with its run
    date, all runs in one distributed write; returns rows per run."""
    apply_session_conf(spark)
    inputs = ReconInputs.load(spark, data_dir)
    root = job_folder(spark, "reconciliation_export", os.path.abspath(data_dir))
    return export_reconciliations(inputs.files, inputs.lines, root)


def export_reconciliations(files: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """One dataset folder per run (``dataset=reconciliation_<run>_<dd_MM_yyyy>``)
    written by a single partitioned write, which replaces all earlier output
    under ``root``.  Rows keep the export order (residual value descending)
    inside each dataset, across its files in name order.  A partitioned write
    makes no folder for a run without detail rows, so those (few, as such a run
    has no difference at all) get an empty dataset one by one."""
    spark = files.sparkSession
    runs = (files.where(F.col("role") == rc.BASE)
            .groupBy("run_id").agg(F.to_date(F.min("uploaded_at")).alias("run_date"))
            .withColumn("dataset", F.concat(F.lit("reconciliation_"), F.col("run_id").cast("string"),
                                            F.lit("_"), date_stamp("run_date"))))
    detail = rc.reconcile(rc.recon_line_values(files, lines))
    out = detail.join(runs.select("run_id", "dataset"), "run_id")
    # Range partitioning keeps each dataset's rows in export order across
    # output files and splits a very large run over several tasks.
    order = [F.col("dataset"), F.col("residual_value").desc(), F.col("sku").asc_nulls_first()]
    (out.repartitionByRange(*order)
     .sortWithinPartitions(*order)
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("dataset").parquet(root))
    written = (spark.read.schema(out.schema).parquet(root).groupBy("dataset").agg(F.count(F.lit(1)).alias("row_count")))
    manifest = runs.join(written, "dataset", "left")
    for run in manifest.where("row_count is null").select("dataset").toLocalIterator():
        spark.createDataFrame([], out.drop("dataset").schema).write.mode("overwrite").parquet(f"{root}/dataset={run.dataset}")
    return (manifest
            .select("run_id", "run_date", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))
