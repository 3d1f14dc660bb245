"""Reports that start from the stored ledger instead of the raw line table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.operators import rankings, summaries, trend as tr
from countwise.operators.calendar import Calendar, Snapshot
from countwise.operators.ledger import ledger_from_lines
from countwise.plans.context import DailyContext, context_from_ledger_table
from countwise.plans.exports import DEFAULT_SINCE, build_ledger, ledger_table_path
from countwise.session import apply_session_conf, job_folder
from countwise.sources.tables import CountInputs

REPORT_COLUMNS = {
    "report": "string", "warehouse": "string", "side": "string", "rank": "int", "product_type": "string",
    "sku": "string", "description": "string", "qty": "decimal(28,3)", "delta_qty": "decimal(28,3)", "value": "double"}


def _report(rows: DataFrame, name: str, **columns: str | Column) -> DataFrame:
    """``rows`` in the common layout; columns that it doesn't have are null."""
    found = {"report": F.lit(name)} | {c: F.col(c) for c in REPORT_COLUMNS if c in rows.columns} | columns
    return rows.select(*((F.col(x) if isinstance(x := found.get(c, F.lit(None)), str) else x).cast(kind).alias(c)
                         for c, kind in REPORT_COLUMNS.items()))


def reports_of(ctx: DailyContext) -> DataFrame:
    """Latest totals (one row per side), top SKUs per warehouse and SKU trend."""
    totals = summaries.variance_totals(ctx.latest).select(F.explode(F.array(
        F.struct(F.lit("LOSS").alias("side"), F.col("loss_qty").alias("qty"), F.col("loss_amount").alias("value")),
        F.struct(F.lit("FOUND").alias("side"), F.col("found_qty").alias("qty"), F.col("found_amount").alias("value")),
    )).alias("t")).select("t.*")
    return (_report(totals, "totals")
            .unionByName(_report(rankings.warehouse_top_skus(ctx.latest, 20), "top_skus", value="amount"))
            .unionByName(_report(tr.sku_trend(ctx.ledger, ctx.calendar), "trend",
                                 side="status", qty="latest_qty", value="current_value")))


def ledger_reports_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ledger by report date, then report from it: totals and top SKUs
    read the latest date's partition only, the trend reads all."""
    build_ledger(spark, data_dir)
    return reports_of(context_from_ledger_table(spark, ledger_table_path(spark, data_dir)))


SUMS_SCHEMA = ("product_type string, sku string, description string, snapshot string, qty decimal(28,3), "
               "price_sum decimal(28,2), prices bigint, load string")


def store_daily_sums(files: DataFrame, lines: DataFrame, root: str, load: str) -> None:
    """Store the trend's daily sums over the lines of ``files``, and the snapshots
    that these have, as one load. Storing a load again replaces it and leaves the
    others alone, so they add up to the same however often one is repeated."""
    ids = files.agg(F.min("file_id"), F.max("file_id")).first()
    own = (lines.where(F.col("file_id").between(ids[0], ids[1]))  # other row groups aren't read
           .join(files.select("file_id"), "file_id", "left_semi"))
    ledger = ledger_from_lines(files, own)
    tr.daily_sums(tr.trend_base(ledger)).write.mode("overwrite").parquet(f"{root}/sums/load={load}")
    (ledger.where("snapshot is not null").select("snapshot", "report_date").distinct()
     .write.mode("overwrite").parquet(f"{root}/snapshots/load={load}"))


def trend_from_sums(spark: SparkSession, root: str, *loads: str) -> DataFrame:
    """The SKU trend over the given loads, without reading any line."""
    days = (spark.read.schema("snapshot string, report_date date, load string").parquet(f"{root}/snapshots")
            .where(F.col("load").isin(*loads)).select("report_date", "snapshot").distinct())
    calendar = Calendar(tuple(Snapshot(r.snapshot, r.report_date) for r in sorted(days.collect())))  # a row per report day
    return tr.trend_of_sums(spark.read.schema(SUMS_SCHEMA).parquet(f"{root}/sums").where(F.col("load").isin(*loads)), calendar)


def sku_trend_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the count files that came after DEFAULT_SINCE to the stored daily sums,
    and show what they changed in the SKU trend."""
    apply_session_conf(spark)
    inputs = CountInputs.load(spark, data_dir)
    root = job_folder(spark, "trend_sums", os.path.abspath(data_dir), DEFAULT_SINCE)
    is_old = F.col("uploaded_at") <= F.lit(DEFAULT_SINCE).cast("timestamp")
    store_daily_sums(inputs.files.where(is_old), inputs.lines, root, "before")
    store_daily_sums(inputs.files.where(~is_old), inputs.lines, root, "after")
    return tr.trend_changes(trend_from_sums(spark, root, "before"), trend_from_sums(spark, root, "before", "after"))
