"""Streaming jobs: the count and reconciliation line tables are read as a
stream of landed Parquet files, processed with the checkpoint kept under the
shared checkpoint folder, and the committed result is returned.

By default a call streams its input from the start into a fresh run folder.
With a ``run`` name it uses that run's folder, so a stopped job continues where
its last committed batch ended.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from countwise.schema import DEFAULT_AS_OF
from countwise.session import apply_session_conf, job_folder
from countwise.sources.tables import read_table
from countwise.streaming import ledger as sl
from countwise.streaming.reconcile import read_detail, run_reconcile_stream


#: Landed files that one micro-batch takes at most; a failure repeats no more.
MAX_FILES_PER_BATCH = 1000


def _landed(data_dir: str, table: str) -> str:
    """A path pattern that a stream can read whether the table is one Parquet
    file or a folder of them (a plain path works for folders only)."""
    return f"{data_dir.rstrip('/')}/{table}.parque[t]"


def _run_folder(spark: SparkSession, job: str, data_dir: str, run: str | None) -> str:
    return os.path.join(job_folder(spark, job, os.path.abspath(data_dir)), run or uuid.uuid4().hex)


def _folders(spark: SparkSession, job: str, data_dir: str, run: str | None) -> tuple[str, str]:
    root = _run_folder(spark, job, data_dir, run)
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")


def build_ledger_streaming(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """The ledger built by a stream over the count lines, appended exactly once."""
    apply_session_conf(spark)
    table, checkpoint = _folders(spark, "ledger_stream", data_dir, run)
    files = read_table(spark, data_dir, "count_files")
    return sl.build_ledger_stream(spark, _landed(data_dir, "count_lines"), files, table, checkpoint,
                                  max_files_per_trigger=MAX_FILES_PER_BATCH, as_of=DEFAULT_AS_OF)


def streaming_snapshot_totals(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Per-snapshot lost / found totals kept current as lines stream in."""
    apply_session_conf(spark)
    out, checkpoint = _folders(spark, "snapshot_totals_stream", data_dir, run)
    files = read_table(spark, data_dir, "count_files")
    lines = sl.line_stream(spark, _landed(data_dir, "count_lines"), max_files_per_trigger=MAX_FILES_PER_BATCH)
    sl.run_complete(sl.snapshot_totals_stream(sl.ledger_stream(lines, files)), out, checkpoint)
    return spark.read.parquet(out)


def streaming_latest_totals(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Headline totals of whichever snapshot is latest, kept current."""
    apply_session_conf(spark)
    out, checkpoint = _folders(spark, "latest_totals_stream", data_dir, run)
    files = read_table(spark, data_dir, "count_files")
    lines = sl.line_stream(spark, _landed(data_dir, "count_lines"), max_files_per_trigger=MAX_FILES_PER_BATCH)
    sl.run_complete(sl.all_snapshot_totals_stream(sl.ledger_stream(lines, files)), out, checkpoint,
                    finish=sl.latest_of)
    return spark.read.parquet(out)


def streaming_file_progress(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Per count file: lines landed and first / last landing time."""
    apply_session_conf(spark)
    out, checkpoint = _folders(spark, "file_progress_stream", data_dir, run)
    files = read_table(spark, data_dir, "count_files")
    lines = sl.line_stream(spark, _landed(data_dir, "count_lines"), max_files_per_trigger=MAX_FILES_PER_BATCH)
    sl.run_file_progress(lines, out, checkpoint)
    return sl.with_file_details(sl.read_file_progress(spark, out), files)


def streaming_reconcile_runs(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Reconciliation detail of every run whose base and other files have landed."""
    apply_session_conf(spark)
    root = _run_folder(spark, "reconcile_stream", data_dir, run)
    files = read_table(spark, data_dir, "recon_files")
    lines = sl.recon_line_stream(spark, _landed(data_dir, "recon_lines"), max_files_per_trigger=MAX_FILES_PER_BATCH)
    out = os.path.join(root, "detail")
    run_reconcile_stream(lines, files, os.path.join(root, "landed"), out, os.path.join(root, "checkpoint"))
    return read_detail(spark, out)
