"""Differences followed from report to report."""

from __future__ import annotations

import math
import re
from decimal import Decimal as D

from pyspark.sql import functions as F

from countwise.operators.calendar import Calendar, collect_calendar
from countwise.operators.ledger import ledger_from_lines
from countwise.operators.movements import difference_resolution_forecast, variance_movements
from countwise.plans import movements
from tests.fixtures import F1_AS_OF, f1_tables


def _ledger(spark, reports):
    """A made-up ledger of (snapshot, warehouse, sku, quantity), each piece worth 10."""
    rows = [(day, w, sku, "x", "x", "x", str(qty), "10", str(10 * abs(qty))) for day, w, sku, qty in reports]
    days = {day: f"{day}.xlsx" for day in dict.fromkeys(r[0] for r in rows)}
    return ledger_from_lines(*f1_tables(spark, rows, days), F1_AS_OF)


def test_movements_worked_by_hand(spark):
    ledger = _ledger(spark, [
        ("29.01", "A", "grows", 2), ("29.01", "A", "turns", 3), ("29.01", "A", None, -4), ("29.01", "A", "nets", 1), ("29.01", "A", "nets", -1),
        # Warehouse A has no report on 30.01, which closes nothing.
        ("30.01", "B", "once", 1), ("30.01", "none", "x", 1),
        ("31.01", "A", "grows", 5), ("31.01", "A", "turns", -1), ("31.01", "A", "opens", -2), ("31.01", "A", "nets", 0)])
    found = {(r.warehouse, r.snapshot, r.previous_snapshot, r.side, r.movement): tuple(r)[5:] for r in variance_movements(ledger).collect()}
    assert found == {
        ("A", "31.01", "29.01", "LOSS", "GROWN"): (1, D(2), D(20), D(5), D(50)),
        ("A", "31.01", "29.01", "LOSS", "FLIPPED"): (1, D(3), D(30), D(-1), D(-10)),
        ("A", "31.01", "29.01", "FOUND", "CLOSED"): (1, D(-4), D(-40), D(0), D(0)),
        ("A", "31.01", "29.01", "FOUND", "OPENED"): (1, D(0), D(0), D(-2), D(-20))}


def test_movements_without_a_sku_for_some_reports(spark, capsys):
    ledger = _ledger(spark, [
        *((day, "A", "always", 1) for day in ("28.01", "29.01", "30.01", "31.01")),
        ("28.01", "A", "pauses", 2), ("31.01", "A", "pauses", 2),
        ("29.01", "A", None, 3), ("30.01", "A", None, -1),
        ("28.01", "A", "nets", 1), ("28.01", "A", "nets", -2), ("28.01", "A", "nets", 1), ("29.01", "A", "nets", 4)])
    movements = variance_movements(ledger)
    # Only the balances themselves are grouped by SKU, in two steps: they aren't doubled and summed again.
    movements.explain()
    assert len(re.findall(r"HashAggregate\(keys=\[[^]]*sku#", capsys.readouterr().out)) == 2
    found = {(r.snapshot, r.previous_snapshot, r.side, r.movement): tuple(r)[5:] for r in movements.collect()}
    assert found == {
        ("29.01", "28.01", "LOSS", "SAME"): (1, D(1), D(10), D(1), D(10)),
        ("29.01", "28.01", "LOSS", "CLOSED"): (1, D(2), D(20), D(0), D(0)),
        ("29.01", "28.01", "LOSS", "OPENED"): (2, D(0), D(0), D(7), D(70)),
        ("30.01", "29.01", "LOSS", "SAME"): (1, D(1), D(10), D(1), D(10)),
        ("30.01", "29.01", "LOSS", "FLIPPED"): (1, D(3), D(30), D(-1), D(-10)),
        ("30.01", "29.01", "LOSS", "CLOSED"): (1, D(4), D(40), D(0), D(0)),
        ("31.01", "30.01", "LOSS", "SAME"): (1, D(1), D(10), D(1), D(10)),
        ("31.01", "30.01", "LOSS", "OPENED"): (1, D(0), D(0), D(2), D(20)),
        ("31.01", "30.01", "FOUND", "CLOSED"): (1, D(-1), D(-10), D(0), D(0))}


def test_forecast_beats_the_overall_share(spark, sf001_dir):
    rows = movements.difference_resolution_forecast(spark, sf001_dir).where("resolved is not null").collect()
    share = sum(r.resolved for r in rows) / len(rows)
    loss = -sum(math.log(r.chance if r.resolved else 1 - r.chance) for r in rows) / len(rows)
    constant = -(share * math.log(share) + (1 - share) * math.log(1 - share))
    assert len(rows) > 100 and loss < 0.9 * constant


def test_forecast_looks_back_only(spark):
    reports = [(f"{day}.01", "A", sku, 1) for day in range(10, 31) for sku in ("lasting", f"of day {day}")] + [("30.01", "B", "b", 2)]
    ledger = _ledger(spark, reports)
    calendar = collect_calendar(ledger)

    def chances(ledger, calendar, day):
        return {(r.warehouse, r.sku): (r.resolved, r.chance) for r in difference_resolution_forecast(ledger, calendar).where(F.col("snapshot") == day).collect()}

    before = chances(ledger, calendar, "29.01")
    assert before["A", "lasting"][0] is False and before["A", "of day 29"][0] is True
    assert before["A", "lasting"][1] < 0.3 < 0.7 < before["A", "of day 29"][1]
    as_of_then = chances(ledger.where("snapshot <> '30.01'"), Calendar(calendar.snapshots[:-1]), "29.01")
    assert {k: c for k, (_, c) in before.items()} == {k: c for k, (_, c) in as_of_then.items()}
    assert {r for r, _ in chances(ledger, calendar, "30.01").values()} == {None}
    one = _ledger(spark, [("30.01", "B", "b", 2)])
    assert chances(one, collect_calendar(one), "30.01") == {("B", "b"): (None, 0.5)}
