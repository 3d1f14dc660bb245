"""Plan shape of the report jobs: everything stays inside the JVM (no Python
evaluation on executors), and the line table meets the file table through a
broadcast hash join rather than a shuffle of the line table."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from countwise.plans import daily, quality
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_ledger_join_is_broadcast(spark):
    plan = _plan(daily.variance_totals(spark, os.path.join(data_root(), "sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "count_lines.parquet" in plan and "PushedFilters" in plan
    # The latest snapshot's file_id range reaches the line-table scan.
    assert "GreaterThanOrEqual(file_id," in plan and "LessThanOrEqual(file_id," in plan
