"""Incremental maintenance of the stored, report_date-partitioned ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.operators.ledger import file_snapshots, ledger_from_lines, write_ledger
from countwise.schema import DEFAULT_AS_OF, LEDGER_COLUMNS, LEDGER_SCHEMA


def touched_report_dates(files: DataFrame, since: str | dt.datetime,
                         as_of: str | dt.date = DEFAULT_AS_OF) -> list[dt.date]:
    """Report dates of files uploaded after ``since`` (at most one per day)."""
    rows = (file_snapshots(files.select("file_id", "file_name", "uploaded_at"), as_of)
            .where(F.col("uploaded_at") > F.lit(since).cast("timestamp"))
            .select("report_date").distinct().orderBy("report_date").collect())
    return [r.report_date for r in rows]


def refresh_ledger(files: DataFrame, lines: DataFrame, table_path: str,
                   since: str | dt.datetime, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rewrite only the ledger partitions touched by files uploaded after
    ``since``; returns one row per touched report_date with its file and
    line counts.

    A touched date is rebuilt from all of its files, old and new, and written
    with dynamic partition overwrite, so untouched partitions are left alone
    and a rerun produces the same table.
    """
    spark = files.sparkSession
    dates = touched_report_dates(files, since, as_of)
    schema = "report_date date, file_count bigint, line_count bigint"
    if not dates:
        return spark.createDataFrame([], schema)
    in_touched = F.col("report_date").isin(dates)
    touched_files = file_snapshots(files, as_of).where(in_touched)
    # A semi-join against the (small) touched file table restricts the line
    # table; only touched dates' lines are parsed and written.
    touched_lines = lines.join(touched_files.select("file_id"), "file_id", "left_semi")
    ledger = ledger_from_lines(touched_files.select("file_id", "file_name"), touched_lines, as_of)
    (ledger.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("report_date")
     .parquet(table_path))
    # Dynamic overwrite leaves a date alone that has no line any more.
    filled = {r.report_date for r in ledger.select("report_date").distinct().collect()}
    stored = {r.report_date for r in read_ledger(spark, table_path).where(in_touched)
              .select("report_date").distinct().collect()}
    for day in sorted(stored - filled):
        (ledger.where(F.lit(False)).drop("report_date").write.mode("overwrite")
         .parquet(f"{table_path}/report_date={day}"))
    file_counts = touched_files.groupBy("report_date").agg(F.count(F.lit(1)).alias("file_count"))
    line_counts = (read_ledger(spark, table_path).where(in_touched)
                   .groupBy("report_date").agg(F.count(F.lit(1)).alias("line_count")))
    return (file_counts.join(line_counts, "report_date", "left")
            .select("report_date", "file_count",
                    F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count")))


def read_ledger(spark, table_path: str) -> DataFrame:
    """The stored ledger in canonical column order."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(table_path).select(*LEDGER_COLUMNS)


__all__ = ["touched_report_dates", "refresh_ledger", "read_ledger", "write_ledger"]
