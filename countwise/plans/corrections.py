"""Jobs that show what late, re-sent and misplaced lines do to the reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from countwise.operators import corrections, materials, offsets, quality
from countwise.operators.ledger import ledger_from_lines, write_ledger
from countwise.operators.refresh import read_ledger
from countwise.plans.context import daily_context
from countwise.schema import LEDGER_COLUMNS, LEDGER_SCHEMA
from countwise.session import apply_session_conf, job_folder
from countwise.sources.tables import CountInputs, read_table


def clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger without re-sent files and repeated lines; returns per
    snapshot what was left out and how it changes the totals."""
    ctx = daily_context(spark, data_dir)
    inputs = CountInputs.load(spark, data_dir)
    folder = job_folder(spark, "clean_ledger", os.path.abspath(data_dir))
    resent_path = os.path.join(folder, "resent_files")
    quality.reupload_candidates(inputs.files, inputs.lines).write.mode("overwrite").parquet(resent_path)
    resent = spark.read.schema("file_id bigint").parquet(resent_path)
    repeated_path = os.path.join(folder, "repeated_lines")
    quality.repeated_line_audit(inputs.lines).select("file_id", "row_no").write.mode("overwrite").parquet(repeated_path)
    repeated = spark.read.schema("file_id bigint, row_no bigint").parquet(repeated_path)
    # The few doubtful lines are parsed and stored once, for the clean ledger and for the report.
    doubtful_path, single_path, ledger_path = (os.path.join(folder, t) for t in ("doubtful_lines", "single_lines", "ledger"))
    (ledger_from_lines(inputs.files, corrections.doubtful_lines(inputs.lines, resent, repeated), also=("resent",))
     .write.mode("overwrite").parquet(doubtful_path))
    doubtful = spark.read.schema(StructType([*LEDGER_SCHEMA, StructField("resent", BooleanType())])).parquet(doubtful_path)
    (doubtful.where("resent is null").drop("resent").dropDuplicates(corrections.LINE_KEY)
     .write.mode("overwrite").parquet(single_path))
    single = spark.read.schema(LEDGER_SCHEMA).parquet(single_path)
    write_ledger(corrections.clean_ledger(ctx.ledger, resent, repeated, single), ledger_path)
    return corrections.cleaning_report(read_ledger(spark, ledger_path), doubtful, single, ctx.calendar)


def snapshot_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot's totals as they stood when the next report came due, beside
    today's."""
    ctx = daily_context(spark, data_dir, also=("loaded_at",))
    return corrections.snapshot_restatement(ctx.ledger, ctx.calendar)


def warehouse_offset_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SKU, warehouses that miss stock in the latest snapshot paired with those
    that have too much."""
    return offsets.warehouse_offset_pairs(daily_context(spark, data_dir).latest)


def conformed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger with SKU, description, type and category as the material
    master has them; returns what that changes in the totals of each product type."""
    apply_session_conf(spark)
    inputs = CountInputs.load(spark, data_dir)
    ledger = ledger_from_lines(inputs.files, inputs.lines.withColumn("sku_cell", F.col("sku")), also=("sku_cell",))
    conformed = materials.with_material(ledger, read_table(spark, data_dir, "materials"))
    write_ledger(conformed.select(LEDGER_COLUMNS), os.path.join(job_folder(spark, "conformed_ledger", os.path.abspath(data_dir)), "ledger"))
    return materials.type_totals(conformed)
