"""Which ledger rows the trend of each warehouse needs."""

from __future__ import annotations

import pytest

from countwise.operators import trend as tr
from countwise.operators.calendar import Calendar, collect_calendar
from countwise.operators.ledger import ledger_from_lines
from countwise.plans import trend
from tests.fixtures import F1_AS_OF, F1_ROWS, f1_tables

ODD_ROWS = [
    *F1_ROWS,
    ("30.01", "0020", None, "No SKU", "Kablo", "Accessories", "2", "5", "10"),
    ("31.01", "0020", "1012", "Only between", "Kablo", "Accessories", "2", "900", "1800"),
    ("31.01", "0030", "1001", "Phone A", "Cep Telefonu", "Mobile", "2", "99000", "198000"),
    ("01.02", "0020", "1013", "Nets to zero", "Kablo", "Accessories", "2", "5", "10"),
    ("01.02", "0020", "1013", "Nets to zero", "Kablo", "Accessories", "-2", "5", "-10"),
]


@pytest.mark.parametrize("snapshots", [0, 1, 2, 3])
def test_rows_of_skus_closed_at_both_ends_are_not_needed(spark, snapshots):
    ledger = ledger_from_lines(*f1_tables(spark, ODD_ROWS), F1_AS_OF)
    calendar = Calendar(collect_calendar(ledger).snapshots[:snapshots])
    needed = tr.open_at_either_end(ledger, calendar, by=("warehouse",))
    assert needed.columns == ledger.columns

    def rows(ledger):
        return sorted(map(str, tr.sku_trend(ledger, calendar, by=("warehouse",)).collect()))

    assert rows(needed) == rows(ledger)
    if snapshots == 3:
        assert {r.sku for r in ledger.collect()} - {r.sku for r in needed.collect()} == {"1006", "1012"}


def test_trend_by_warehouse_leaves_rows_out_before_it_shuffles(spark, sf0001_dir, capsys):
    trend.sku_trend_by_warehouse(spark, sf0001_dir).explain()
    plan = capsys.readouterr().out
    assert "LeftSemi, BuildRight" in plan and "SortMergeJoin" not in plan
