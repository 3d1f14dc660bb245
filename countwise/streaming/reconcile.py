"""Streaming reconciliation: each run is netted as soon as its base file and
at least one other file have landed, and re-netted as more others arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countwise.operators import reconcile as rc

#: Columns of the streamed reconciliation detail; fixed so that output without any ready run still reads back.
DETAIL_SCHEMA = ("run_id bigint, sku string, description string, final_price double, "
                 "base_qty decimal(28,3), other_qty decimal(28,3), net_qty decimal(28,3), "
                 "residual_value double")


#: Columns that landed lines have besides their own.
KEY_FIELDS = [T.StructField("run_id", T.LongType()), T.StructField("batch", T.LongType())]


def touched_runs(landed: DataFrame, batch_id: int) -> DataFrame:
    """The runs that a batch has lines of."""
    return landed.where(F.col("batch") == batch_id).select("run_id").distinct()


def landed_lines(landed: DataFrame, batch_id: int) -> DataFrame:
    """All lines, up to a batch, of the runs it touches. The runs become a filter
    on the folders to read."""
    return landed.where(F.col("batch") <= batch_id).join(touched_runs(landed, batch_id), "run_id", "left_semi")


def reconcile_batch(batch: DataFrame, batch_id: int, files: DataFrame,
                    landed_path: str, out_path: str) -> None:
    """Land one micro-batch of lines and re-net the runs it touches.

    Everything is written under ``batch=<id>`` folders, which a replay of the
    batch replaces.  Only runs touched by the batch are recomputed, from all
    their landed lines.  These are stored by run, so Spark reads no others.
    :func:`read_detail` then takes each run's newest
    result, so a run whose result became empty shows no old rows.
    """
    spark = batch.sparkSession
    runs = files.select("file_id", "run_id")
    (batch.join(runs, "file_id")
     .write.mode("overwrite").partitionBy("run_id").parquet(os.path.join(landed_path, f"batch={batch_id}")))
    landed = spark.read.schema(T.StructType([*batch.schema.fields, *KEY_FIELDS])).parquet(landed_path)
    touched = touched_runs(landed, batch_id)
    touched.write.mode("overwrite").parquet(os.path.join(out_path, "touched", f"batch={batch_id}"))
    lines = landed_lines(landed, batch_id).drop("batch", "run_id")
    values = rc.recon_line_values(files, lines)
    ready = (values.groupBy("run_id")
             .agg(F.count(F.when(F.col("role") == rc.BASE, 1)).alias("_b"),
                  F.count(F.when(F.col("role") == rc.OTHER, 1)).alias("_o"))
             .where((F.col("_b") > 0) & (F.col("_o") > 0))
             .select("run_id"))
    detail = rc.reconcile(values.join(ready, "run_id", "left_semi"))
    detail.write.mode("overwrite").parquet(os.path.join(out_path, "detail", f"batch={batch_id}"))


def read_detail(spark, out_path: str) -> DataFrame:
    """The newest reconciliation detail of every run (empty before any run has
    both a base and an other file)."""
    newest = (spark.read.schema("run_id bigint, batch bigint").parquet(os.path.join(out_path, "touched"))
              .groupBy("run_id").agg(F.max("batch").alias("batch")))
    detail = spark.read.schema(f"{DETAIL_SCHEMA}, batch bigint").parquet(os.path.join(out_path, "detail"))
    return detail.join(newest, ["run_id", "batch"], "left_semi").select(*rc.RECONCILE_COLUMNS)


def run_reconcile_stream(lines: DataFrame, files: DataFrame, landed_path: str,
                         out_path: str, checkpoint: str) -> None:
    """Process every reconciliation line file available now."""
    (lines.writeStream
     .option("checkpointLocation", checkpoint)
     .foreachBatch(lambda b, i: reconcile_batch(b, i, files, landed_path, out_path))
     .trigger(availableNow=True)
     .start()
     .awaitTermination())
