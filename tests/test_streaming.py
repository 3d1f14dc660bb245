"""Streaming jobs survive stops and restarts without losing or repeating lines.

Lines land as small Parquet files in a fresh folder; each run processes what
has landed, stops, and the next run resumes from the checkpoint.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from countwise.operators.calendar import selectable
from countwise.operators.ledger import ledger_from_lines
from countwise.operators.summaries import four_measures
from countwise.streaming import ledger as sl
from tests.fixtures import F1_AS_OF, f1_tables


def _land(lines_pdf, folder, name):
    table = pa.Table.from_pandas(lines_pdf, preserve_index=False)
    pq.write_table(table, os.path.join(folder, name), coerce_timestamps="us", allow_truncated_timestamps=True)


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


@pytest.fixture()
def landing(spark):
    files, lines = f1_tables(spark)
    pdf = lines.orderBy("loaded_at").toPandas()
    folder = tempfile.mkdtemp(prefix="landing-")
    return files, lines, pdf, folder


def test_ledger_stream_restarts_exactly_once(spark, landing):
    files, lines, pdf, folder = landing
    work = tempfile.mkdtemp(prefix="ledger-stream-")
    table, checkpoint = os.path.join(work, "table"), os.path.join(work, "checkpoint")
    chunks = [pdf.iloc[0:5], pdf.iloc[5:12], pdf.iloc[12:]]
    # A late line of the oldest snapshot arrives after the newest report
    # (its file's row repeated, as a landing retry would).
    late = pdf.iloc[0:1]
    _land(chunks[0], folder, "000.parquet")
    sl.build_ledger_stream(spark, folder, files, table, checkpoint, max_files_per_trigger=1, as_of=F1_AS_OF)
    _land(chunks[1], folder, "001.parquet")
    _land(chunks[2], folder, "002.parquet")
    sl.build_ledger_stream(spark, folder, files, table, checkpoint, max_files_per_trigger=1, as_of=F1_AS_OF)
    _land(late, folder, "003.parquet")
    out = sl.build_ledger_stream(spark, folder, files, table, checkpoint, max_files_per_trigger=1, as_of=F1_AS_OF)
    # A restart with nothing new changes nothing.
    again = sl.build_ledger_stream(spark, folder, files, table, checkpoint, as_of=F1_AS_OF)
    all_lines = lines.unionByName(spark.createDataFrame(late, lines.schema))
    expected = ledger_from_lines(files, all_lines, F1_AS_OF)
    assert _rows(out) == _rows(expected)
    assert _rows(again) == _rows(expected)
    assert os.path.isdir(os.path.join(table, "report_date=2024-01-30"))


def test_snapshot_totals_stream_updates_late_snapshots(spark, landing):
    files, lines, pdf, folder = landing
    work = tempfile.mkdtemp(prefix="totals-stream-")
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    _land(pdf.iloc[:10], folder, "000.parquet")
    stream = sl.snapshot_totals_stream(sl.ledger_stream(sl.line_stream(spark, folder, max_files_per_trigger=1),
                                                        files, F1_AS_OF))
    sl.run_complete(stream, out, checkpoint)
    _land(pdf.iloc[10:], folder, "001.parquet")
    _land(pdf.iloc[0:2], folder, "002.parquet")
    stream = sl.snapshot_totals_stream(sl.ledger_stream(sl.line_stream(spark, folder, max_files_per_trigger=1),
                                                        files, F1_AS_OF))
    sl.run_complete(stream, out, checkpoint)
    all_lines = lines.unionByName(spark.createDataFrame(pdf.iloc[0:2], lines.schema))
    expected = (ledger_from_lines(files, all_lines, F1_AS_OF).where(selectable())
                .groupBy("snapshot", "report_date")
                .agg(F.count(F.lit(1)).alias("line_count"),
                     *four_measures()))
    assert _rows(spark.read.parquet(out).select(*expected.columns)) == _rows(expected)


def test_latest_totals_and_file_progress_across_restarts(spark, landing):
    files, lines, pdf, folder = landing
    work = tempfile.mkdtemp(prefix="progress-stream-")

    def run():
        stream = sl.ledger_stream(sl.line_stream(spark, folder, max_files_per_trigger=1), files, F1_AS_OF)
        sl.run_complete(sl.all_snapshot_totals_stream(stream), os.path.join(work, "latest"),
                        os.path.join(work, "cp-latest"), finish=sl.latest_of)
        sl.run_file_progress(sl.line_stream(spark, folder, max_files_per_trigger=1),
                             os.path.join(work, "progress"), os.path.join(work, "cp-progress"))

    _land(pdf.iloc[:6], folder, "000.parquet")
    run()
    first = spark.read.parquet(os.path.join(work, "latest")).collect()
    assert [r.snapshot for r in first] == ["30.01"]
    _land(pdf.iloc[6:], folder, "001.parquet")
    run()
    latest = spark.read.parquet(os.path.join(work, "latest")).collect()
    assert [(r.snapshot, float(r.loss_qty), float(r.found_amount)) for r in latest] == [("01.02", 15, 36800)]

    def progress():
        found = sl.with_file_details(sl.read_file_progress(spark, os.path.join(work, "progress")), files, F1_AS_OF)
        return {r.file_id: (r.line_count, r.upload_lag_days) for r in found.collect()}

    assert progress() == {1: (6, 2), 2: (3, 1), 3: (12, 0)}
    _land(pdf[pdf.file_id == 2].iloc[:2], folder, "002.parquet")
    run()
    assert progress() == {1: (6, 2), 2: (5, 1), 3: (12, 0)}
    written = spark.read.schema(sl.PROGRESS_SCHEMA).parquet(os.path.join(work, "progress")).where("batch = 2")
    assert [(r.file_id, r.line_count) for r in written.collect()] == [(2, 5)]  # the batch wrote the one file it changed


def test_reconcile_stream_matches_batch_for_complete_runs(spark):
    from countwise.operators import reconcile as rc
    from countwise.streaming.reconcile import read_detail, run_reconcile_stream
    from tests.fixtures import f2_tables

    files, lines = f2_tables(spark)
    pdf = lines.toPandas()
    folder = tempfile.mkdtemp(prefix="recon-landing-")
    work = tempfile.mkdtemp(prefix="recon-stream-")
    out, landed, cp = os.path.join(work, "out"), os.path.join(work, "landed"), os.path.join(work, "cp")

    def run():
        stream = sl.recon_line_stream(spark, folder, max_files_per_trigger=1)
        run_reconcile_stream(stream, files, landed, out, cp)

    # The base file lands alone first: the run is not reconciled yet.
    _land(pdf[pdf.file_id == 10], folder, "000.parquet")
    run()
    assert read_detail(spark, out).count() == 0
    _land(pdf[pdf.file_id == 11], folder, "001.parquet")
    run()
    partial = rc.reconcile(rc.recon_line_values(files, lines.where("file_id IN (10, 11)")))
    assert _rows(read_detail(spark, out)) == _rows(partial)
    _land(pdf[pdf.file_id == 12], folder, "002.parquet")
    run()
    full = rc.reconcile(rc.recon_line_values(files, lines))
    assert _rows(read_detail(spark, out)) == _rows(full)


def test_a_batch_reads_only_the_runs_it_touches(spark):
    from countwise.streaming.reconcile import landed_lines, reconcile_batch
    from tests.fixtures import f2_tables

    work = tempfile.mkdtemp(prefix="recon-runs-")
    landed = os.path.join(work, "landed")
    files, lines = f2_tables(spark)
    others = files.withColumns({"run_id": F.lit(8).cast("bigint"), "file_id": F.col("file_id") + 100})
    both = files.unionByName(others)
    reconcile_batch(lines.withColumn("file_id", F.col("file_id") + 100), 0, both, landed, os.path.join(work, "out"))
    reconcile_batch(lines, 1, both, landed, os.path.join(work, "out"))
    table = spark.read.schema("file_id bigint, row_no bigint, run_id bigint, batch bigint").parquet(landed)
    found = landed_lines(table, 1)
    assert {r.run_id for r in found.collect()} == {7} and found.count() == lines.count()
    assert "dynamicpruning" in found._jdf.queryExecution().toString()
