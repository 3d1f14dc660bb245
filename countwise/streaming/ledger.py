"""Streaming ledger and running totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countwise.operators.calendar import selectable
from countwise.operators.ledger import file_snapshots, ledger_from_lines
from countwise.operators.summaries import four_measures
from countwise.schema import COUNT_LINE_SCHEMA, DEFAULT_AS_OF, LEDGER_COLUMNS, LEDGER_SCHEMA, RECON_LINE_SCHEMA


def line_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None, schema=COUNT_LINE_SCHEMA) -> DataFrame:
    """Raw lines from the Parquet files landing in ``source_dir``, oldest
    file first, with a fixed schema (no inference on a stream)."""
    reader = (spark.readStream.schema(schema)
              .option("pathGlobFilter", file_glob)
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def ledger_stream(lines: DataFrame, files: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The ledger of a line stream: the same projection as the batch ledger,
    joined per micro-batch to the static file table."""
    return ledger_from_lines(files, lines, as_of)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def append_ledger(ledger: DataFrame, table_path: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append the streaming ledger to a report_date-partitioned Parquet table.

    The file sink records every committed batch in the table's metadata log,
    and the checkpoint records consumed source files, so after a crash or a
    stop the restarted query neither loses nor repeats a line; late lines of
    older snapshots land in their own report_date folder.
    """
    writer = (ledger.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint)
              .partitionBy("report_date"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(table_path)


def read_streamed_ledger(spark: SparkSession, table_path: str) -> DataFrame:
    """The committed rows of a streamed ledger table (the metadata log hides
    files of uncommitted batches)."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(table_path).select(*LEDGER_COLUMNS)


def build_ledger_stream(spark: SparkSession, source_dir: str, files: DataFrame, table_path: str,
                        checkpoint: str, file_glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None,
                        as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Process every line file available now, then return the ledger table."""
    lines = line_stream(spark, source_dir, file_glob, max_files_per_trigger)
    _run(append_ledger(ledger_stream(lines, files, as_of), table_path, checkpoint))
    return read_streamed_ledger(spark, table_path)


def snapshot_totals_stream(ledger: DataFrame) -> DataFrame:
    """Running lost / found totals per snapshot over active-view lines.

    State holds one row per snapshot (bounded by report days), so late lines
    of any older snapshot update their own row and no watermark is needed.
    """
    return (ledger.where(selectable())
            .groupBy("snapshot", "report_date")
            .agg(F.count(F.lit(1)).alias("line_count"), *four_measures()))


def all_snapshot_totals_stream(ledger: DataFrame) -> DataFrame:
    """Per snapshot: whether it has any line, and the active-view totals, so
    the latest snapshot can be chosen over all lines."""
    active = selectable()
    return (ledger.groupBy("snapshot", "report_date")
            .agg(F.count(F.lit(1)).alias("all_lines"), *four_measures(active)))


def latest_of(totals: DataFrame) -> DataFrame:
    """The row of the latest snapshot among per-snapshot totals."""
    latest = totals.orderBy(F.col("report_date").desc(), F.col("snapshot").desc()).limit(1)
    return latest.select("snapshot", "loss_qty", "loss_amount", "found_qty", "found_amount")


def file_progress_stream(lines: DataFrame) -> DataFrame:
    """Running per-file line counts and first / last landing times."""
    return (lines.groupBy("file_id")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at")))


def with_file_details(progress: DataFrame, files: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Attach file name and upload lag (days from report date to upload)."""
    snaps = file_snapshots(files.select("file_id", "file_name", "uploaded_at"), as_of)
    return (progress.join(snaps, "file_id", "left")
            .select("file_id", "file_name", "line_count", "first_loaded_at", "last_loaded_at",
                    F.datediff(F.to_date("uploaded_at"), F.col("report_date")).alias("upload_lag_days")))


def run_complete(aggregate: DataFrame, out_path: str, checkpoint: str,
                 finish=None) -> None:
    """Run a streaming aggregate in complete mode over all available input,
    rewriting ``out_path`` with the full result after every batch.

    ``finish`` optionally maps the complete result before it is written
    (for example picking the latest snapshot or attaching static data).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        result = finish(batch) if finish is not None else batch
        result.write.mode("overwrite").parquet(out_path)
    (aggregate.writeStream.outputMode("complete")
     .option("checkpointLocation", checkpoint)
     .foreachBatch(write)
     .trigger(availableNow=True)
     .start()
     .awaitTermination())


PROGRESS_SCHEMA = "file_id bigint, line_count bigint, first_loaded_at timestamp, last_loaded_at timestamp, batch bigint"


def run_file_progress(lines: DataFrame, out_path: str, checkpoint: str) -> None:
    """Run the per-file progress over all available input in update mode: a batch
    writes the rows of the files it has lines of, and no others.

    They go to a ``batch=<id>`` folder, which a replay of the batch replaces.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")
    (file_progress_stream(lines).writeStream.outputMode("update")
     .option("checkpointLocation", checkpoint)
     .foreachBatch(write)
     .trigger(availableNow=True)
     .start()
     .awaitTermination())


def read_file_progress(spark: SparkSession, out_path: str) -> DataFrame:
    """Each file's newest progress."""
    values = F.struct("line_count", "first_loaded_at", "last_loaded_at")
    return (spark.read.schema(PROGRESS_SCHEMA).parquet(out_path)
            .groupBy("file_id").agg(F.max_by(values, "batch").alias("newest")).select("file_id", "newest.*"))


def recon_line_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Reconciliation lines landing as Parquet files."""
    return line_stream(spark, source_dir, file_glob, max_files_per_trigger, RECON_LINE_SCHEMA)
