"""Every report copes with tables that have no lines at all."""

from __future__ import annotations

from pyspark.sql import functions as F

from countwise.operators import quality, reconcile as rc
from countwise.operators.calendar import  snapshot_calendar
from tests.fixtures import  f2_tables


def test_reconciliation_on_empty_lines(spark):
    files, lines = f2_tables(spark)
    values = rc.recon_line_values(files, lines.where(F.lit(False)))
    assert rc.reconcile(values).count() == 0
    assert rc.reconciliation_stages(values).count() == 0
    overview = rc.run_overview(files, rc.reconcile(values)).collect()
    assert [(r.run_id, r.other_files, r.detail_rows, r.residual_value) for r in overview] == [(7, 2, 0, 0.0)]
