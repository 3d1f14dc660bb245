"""Shared starting point of the daily report jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from countwise.operators.calendar import (
    Calendar, at_snapshot, collect_calendar, collect_file_calendar, filter_warehouses,
)
from countwise.operators.ledger import ledger_from_lines
from countwise.operators.refresh import read_ledger
from countwise.schema import DEFAULT_AS_OF
from countwise.session import apply_session_conf
from countwise.sources.tables import CountInputs


@dataclass(frozen=True)
class DailyContext:
    """Ledger, its calendar and the views every daily report starts from.

    ``active`` is the ledger restricted to the chosen warehouses; ``latest``
    and ``previous`` are the active rows of the calendar's last two snapshots.
    The calendar is fixed over the whole ledger before any filter.
    """

    ledger: DataFrame
    calendar: Calendar | None
    active: DataFrame

    def _calendar(self) -> Calendar:
        if self.calendar is None:
            raise ValueError("this context was built without its calendar")
        return self.calendar

    @property
    def latest(self) -> DataFrame:
        return at_snapshot(self.active, self._calendar().latest)

    @property
    def previous(self) -> DataFrame:
        return at_snapshot(self.active, self._calendar().previous)


def daily_context(spark: SparkSession, data_dir: str, as_of: str | dt.date = DEFAULT_AS_OF,
                  warehouses: list[str] | str | None = None, with_calendar: bool = True,
                  also: tuple[str, ...] = ()) -> DailyContext:
    """Ledger, calendar and active view of the count tables in ``data_dir``.
    The ledger keeps the line columns named in ``also``, too.

    Reports over every snapshot pass ``with_calendar=False`` and skip the
    calendar job (the file table's size is then read from its metadata).
    """
    apply_session_conf(spark)
    inputs = CountInputs.load(spark, data_dir)
    calendar, file_count = None, None
    if with_calendar:
        calendar, file_count = collect_file_calendar(inputs.files, inputs.lines, as_of)
    ledger = ledger_from_lines(inputs.files, inputs.lines, as_of, file_count=file_count, also=also)
    return DailyContext(ledger, calendar, filter_warehouses(ledger, warehouses))


def context_from_ledger_table(spark: SparkSession, table_path: str,
                              warehouses: list[str] | str | None = None) -> DailyContext:
    """Reports over a stored ledger (written by ``build_ledger`` or kept up
    to date by ``refresh_ledger_partitions``).

    The table is partitioned by report_date, so the calendar is answered
    from partition values and the literal latest / previous filters prune the
    scan to one or two date partitions instead of the whole history.
    """
    apply_session_conf(spark)
    ledger = read_ledger(spark, table_path)
    return DailyContext(ledger, collect_calendar(ledger), filter_warehouses(ledger, warehouses))
