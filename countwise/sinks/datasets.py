"""Report datasets written as Parquet (or CSV) folders.

Each dataset is one folder named after its report (the latest snapshot for
the daily bundle, the run date for a reconciliation).  Writing with mode
``overwrite`` replaces an earlier run's output of the same name, and every
writer returns a small manifest DataFrame of what it wrote.
"""

from __future__ import annotations

import os
import re

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

NOTICE_TEXT = "No data matched the selection."


def safe_name(text: str) -> str:
    """A folder-safe form of a label such as '20.02' or '18_01_2025'."""
    return re.sub(r"[^0-9A-Za-z_.-]+", "_", text)


def write_dataset(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Write ``df`` to ``path`` (replacing it) and return the rows written.

    The rows are counted by reading the written folder back, which costs a
    metadata-sized scan for Parquet instead of a second pass over the plan.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)
    reader = df.sparkSession.read.format(fmt).schema(df.schema)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(path).count()


def stored_before(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Whether an earlier run left a dataset at ``path``."""
    try:
        spark.read.format(fmt).load(path)
    except AnalysisException:
        return False
    return True


def write_report_bundle(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                        snapshot: str, fmt: str = "parquet") -> DataFrame:
    """Write every non-empty dataset under ``root/<snapshot>/<name>``.

    Each dataset is persisted while it is checked for rows and written, so
    its plan runs once; empty datasets are skipped.  When all are empty a
    one-row 'notice' dataset is written instead.  Earlier output for the same
    snapshot is replaced; a dataset that has no rows any more is left empty.  Returns (dataset, snapshot,
    row_count).
    """
    folder = os.path.join(root, safe_name(snapshot or "no_snapshot"))
    written = []
    for name, df in tables.items():
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            path = os.path.join(folder, name)
            if not kept.isEmpty():
                written.append((name, snapshot, write_dataset(kept, path, fmt)))
            elif stored_before(spark, path, fmt):
                write_dataset(kept, path, fmt)
        finally:
            kept.unpersist()
    notice = spark.createDataFrame([(NOTICE_TEXT,)], "message string")
    path = os.path.join(folder, "notice")
    if not written:
        written.append(("notice", snapshot, write_dataset(notice, path, fmt)))
    elif stored_before(spark, path, fmt):
        write_dataset(notice.where("false"), path, fmt)
    return spark.createDataFrame(written, "dataset string, snapshot string, row_count bigint")
