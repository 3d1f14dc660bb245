"""The command line lists and runs report jobs."""

from __future__ import annotations

import os
import tempfile

from countwise.__main__ import available_jobs, main
from tests.conftest import data_root


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "variance_totals" in out and "reconcile" in out and "sku_trend" in out
    assert {"build_ledger", "workbook_ingest"} & set(available_jobs()) == {"build_ledger"}


def test_runs_a_job_and_writes_csv(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "totals")
    assert main(["variance_totals", os.path.join(data_root(), "sf0.001"), "--out", out, "--format", "csv",
                 "--master", "local[2]"]) == 0
    rows = spark.read.option("header", True).csv(out).collect()
    assert len(rows) == 1 and set(rows[0].asDict()) == {"loss_qty", "loss_amount", "found_qty", "found_amount"}


def test_unknown_job_is_rejected(capsys):
    import pytest
    with pytest.raises(SystemExit):
        main(["no_such_report", "/nowhere"])
    assert "unknown job" in capsys.readouterr().err
