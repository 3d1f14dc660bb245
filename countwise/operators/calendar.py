"""The report calendar and the active view every report starts from.

The calendar has one row per distinct snapshot, so its size is bounded by the
number of report days, not by data volume.  It is the only thing the reports
bring to the driver: the first, previous and latest snapshots become literal
filters, which Catalyst pushes into the file table and, for a stored ledger,
into partition pruning on report_date.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countwise.schema import UNNAMED_WAREHOUSE, UNSELECTABLE_WAREHOUSE


def snapshot_calendar(ledger: DataFrame) -> DataFrame:
    """Distinct (snapshot, report_date) in date order with position and the
    first / previous / latest flags.  Lines whose file is unknown have no
    snapshot and cannot be placed in time, so they add no calendar entry.

    The distinct runs as a partial aggregate next to the scan, so only one row
    per snapshot and task is shuffled.  The ordering window then runs over at
    most one row per report day.
    """
    snaps = ledger.where(F.col("snapshot").isNotNull()).select("snapshot", "report_date").distinct()
    order = Window.orderBy("report_date", "snapshot")
    everything = Window.partitionBy()
    return (snaps
            .withColumn("position", F.row_number().over(order))
            .withColumn("_n", F.count(F.lit(1)).over(everything))
            .select("snapshot", "report_date", "position",
                    (F.col("position") == 1).alias("is_first"),
                    ((F.col("position") == F.col("_n") - 1) & (F.col("_n") > 1)).alias("is_previous"),
                    (F.col("position") == F.col("_n")).alias("is_latest"))
            .orderBy("position"))


@dataclass(frozen=True)
class Snapshot:
    """One report snapshot.  ``file_ids`` is the (smallest, largest) file_id
    among its files when known: a range filter on it reaches the line-table
    scan, where Parquet statistics skip row groups of other reports."""

    label: str
    report_date: dt.date
    file_ids: tuple[int, int] | None = field(default=None, compare=False)


@dataclass(frozen=True)
class Calendar:
    """Ordered snapshots of a ledger, collected once to the driver."""

    snapshots: tuple[Snapshot, ...]

    @property
    def first(self) -> Snapshot | None:
        return self.snapshots[0] if self.snapshots else None

    @property
    def latest(self) -> Snapshot | None:
        return self.snapshots[-1] if self.snapshots else None

    @property
    def previous(self) -> Snapshot | None:
        return self.snapshots[-2] if len(self.snapshots) > 1 else None

    def __len__(self) -> int:
        return len(self.snapshots)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The calendar as a small DataFrame with its 1-based position."""
        rows = [(s.label, s.report_date, i + 1) for i, s in enumerate(self.snapshots)]
        return spark.createDataFrame(rows, "snapshot string, report_date date, position int")


def collect_file_calendar(files: DataFrame, lines: DataFrame, as_of) -> tuple[Calendar, int]:
    """The calendar of the ledger of ``lines`` and the size of the file table,
    from one small job.

    Only snapshots of files that have lines enter the calendar, as in
    :func:`collect_calendar`, but the job reads just the file_id column of the
    line table (reduced to distinct ids next to the scan) and never builds the
    ledger.  The per-snapshot file counts it brings back (one row per report
    day) also give the file table's row count, which decides whether that
    table can be broadcast, and each snapshot's file_id range.
    """
    from countwise.operators.ledger import file_snapshots

    snaps = file_snapshots(files.select("file_id", "file_name"), as_of)
    used = lines.select("file_id").distinct().withColumn("_has_lines", F.lit(True))
    with_lines = F.col("_has_lines").isNotNull()
    rows = (snaps.join(used, "file_id", "left")
            .groupBy("snapshot", "report_date")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.max(with_lines).alias("has_lines"),
                 F.min(F.when(with_lines, F.col("file_id"))).alias("lo"),
                 F.max(F.when(with_lines, F.col("file_id"))).alias("hi"))
            .collect())
    file_count = sum(r.files for r in rows)
    dated = sorted((r.report_date, r.snapshot, r.lo, r.hi) for r in rows
                   if r.has_lines and r.snapshot is not None)
    return Calendar(tuple(Snapshot(label, day, (lo, hi)) for day, label, lo, hi in dated)), file_count


def collect_calendar(ledger: DataFrame) -> Calendar:
    """Run the calendar job and return its snapshots in order."""
    rows = (ledger.where(F.col("snapshot").isNotNull()).select("snapshot", "report_date").distinct()
            .orderBy("report_date", "snapshot").collect())
    return Calendar(tuple(Snapshot(r.snapshot, r.report_date) for r in rows))


def is_snapshot(snap: Snapshot | None) -> Column:
    """Predicate selecting one snapshot; false for a missing one.

    When the snapshot's file_id range is known it is added as well: it never
    changes the rows selected (every line of the snapshot lies in the range)
    but is pushed into the line-table scan for row-group skipping.
    """
    if snap is None:
        return F.lit(False)
    cond = (F.col("snapshot") == F.lit(snap.label)) & (F.col("report_date") == F.lit(snap.report_date))
    if snap.file_ids is not None:
        cond = cond & F.col("file_id").between(F.lit(snap.file_ids[0]), F.lit(snap.file_ids[1]))
    return cond


def at_snapshot(df: DataFrame, snap: Snapshot | None) -> DataFrame:
    """Rows of one snapshot (none when the snapshot does not exist)."""
    return df.where(is_snapshot(snap))


def selectable(warehouse: Column | None = None) -> Column:
    """A warehouse reports can select: present and not the text 'nan'."""
    w = F.col("warehouse") if warehouse is None else warehouse
    return w.isNotNull() & (F.lower(w) != F.lit(UNSELECTABLE_WAREHOUSE))


def named(warehouse: Column | None = None) -> Column:
    """A warehouse with its own per-warehouse row: selectable and not 'none'."""
    w = F.col("warehouse") if warehouse is None else warehouse
    return selectable(w) & (F.lower(w) != F.lit(UNNAMED_WAREHOUSE))


#: Chooses every line, with a warehouse or without: for count workbooks that
#: have no warehouse column at all.
EVERY_LINE = "every line"


def filter_warehouses(ledger: DataFrame, warehouses: list[str] | str | None = None) -> DataFrame:
    """The active view: rows of the chosen warehouses.

    ``None`` chooses every selectable warehouse; an empty list chooses none.
    Rows without a warehouse are only part of ``EVERY_LINE``.
    """
    if warehouses == EVERY_LINE:
        return ledger
    if warehouses is None:
        return ledger.where(selectable())
    if not warehouses:
        return ledger.where(F.lit(False))
    return ledger.where(selectable() & F.col("warehouse").isin(list(warehouses)))


def named_warehouses(df: DataFrame) -> DataFrame:
    """Drop rows whose warehouse is 'nan' or 'none' in any case (or null)."""
    return df.where(named())
