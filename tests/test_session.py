"""Where jobs put their outputs."""

from __future__ import annotations

import pytest

from countwise.operators.ledger import file_snapshots
from countwise.plans import exports, stored, streams
from countwise.session import apply_session_conf, checkpoint_root, job_folder, parallelism


def test_job_folders_are_stable_per_input_and_apart_between_inputs(spark):
    root = checkpoint_root(spark)
    a = job_folder(spark, "ledger", "/data/a")
    assert a.startswith(root) and a == job_folder(spark, "ledger", "/data/a")
    assert a != job_folder(spark, "ledger", "/data/b")
    assert a != job_folder(spark, "extract", "/data/a")


def test_checkpoint_folder_comes_from_the_session(spark):
    assert checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert parallelism(spark) >= 1


def test_tasks_write_partitioned_tables_without_sorting_their_rows(spark, tmp_path):
    apply_session_conf(spark)
    spark.sql(f"CREATE TABLE lines_by_day (n BIGINT, day DATE) USING parquet PARTITIONED BY (day) LOCATION '{tmp_path}'")
    try:
        plan = spark.sql("EXPLAIN INSERT INTO lines_by_day SELECT id, date_add(date'2025-01-01', int(id % 5)) FROM range(10)").first()[0]
    finally:
        spark.sql("DROP TABLE lines_by_day")
    assert "WriteFiles" in plan and "Sort" not in plan


@pytest.mark.parametrize("job", [
    streams.build_ledger_streaming,
    exports.refresh_ledger_partitions,
    stored.ledger_reports_from_table,
])
def test_a_task_can_keep_a_file_open_for_each_date(spark, sf0001_dir, job):
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "0")
    job(spark, sf0001_dir)
    files = spark.read.parquet(f"{sf0001_dir}/count_files.parquet")
    dates = file_snapshots(files).select("report_date").distinct().count()
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) >= dates > 1
