"""How far late, re-sent and repeated lines change the reported totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.operators.calendar import Calendar, selectable
from countwise.operators.summaries import four_measures
from countwise.schema import MEASURES, MONEY_SUM_TYPE

LINE_KEY = ["file_id", "row_no"]


def doubtful_lines(lines: DataFrame, resent: DataFrame, repeated: DataFrame) -> DataFrame:
    """Lines of the files in ``resent``, marked as ``resent``, and all copies of the
    other lines in ``repeated``.

    Works on raw count lines, so that only these few need to be parsed.
    """
    return (lines.join(resent.select("file_id", F.lit(True).alias("resent")), "file_id", "left")
            .join(repeated.select(*LINE_KEY, F.lit(True).alias("repeated")), LINE_KEY, "left")
            .where("resent or repeated").drop("repeated"))


def clean_ledger(ledger: DataFrame, resent: DataFrame, repeated: DataFrame, single: DataFrame | None = None) -> DataFrame:
    """The ledger without the files listed in ``resent`` and with one line of each
    (file_id, row_no) listed in ``repeated``.

    Both lists are short, so Spark broadcasts them if they are stored tables; then
    only the repeated lines are shuffled. ``single`` has those lines once each if they
    are stored already; without it, they take a second pass over the ledger.
    """
    repeated = repeated.select(LINE_KEY)
    kept = ledger.join(resent.select("file_id"), "file_id", "left_anti")
    once = kept.join(repeated, LINE_KEY, "left_anti")
    if single is None:
        single = kept.join(repeated, LINE_KEY, "left_semi").dropDuplicates(LINE_KEY)
    return once.unionByName(single).select(ledger.columns)


def _on_calendar(calendar: Calendar, totals: DataFrame) -> DataFrame:
    """``totals`` per snapshot for every snapshot of the calendar, with 0 for none."""
    days = calendar.to_frame(totals.sparkSession).drop("position")
    return days.join(totals, ["snapshot", "report_date"], "left").fillna(0)


def cleaning_report(clean: DataFrame, doubtful: DataFrame, single: DataFrame, calendar: Calendar) -> DataFrame:
    """Per snapshot: lines of selectable warehouses, how many of them the clean
    ledger lacks and why, and the lost and found value with and without those.

    The clean ledger and the doubtful lines add up to the whole ledger once the
    ``single`` copies, which are in both, are taken off, so it isn't built again.
    """
    by = ["snapshot", "report_date"]

    def part(lines: DataFrame, whole: int, clean: int, resent: Column) -> DataFrame:
        return lines.where(selectable()).select(*by, "loss_amount", "found_amount", F.lit(whole).alias("whole"),
                                                F.lit(clean).alias("clean"), resent.alias("resent"))

    def amounts(counted: str, prefix: str = "") -> list[Column]:
        return [F.abs(F.sum(F.col(c) * F.col(counted))).cast(MONEY_SUM_TYPE).alias(prefix + c) for c in ("loss_amount", "found_amount")]

    lines = (part(clean, 1, 1, F.lit(False)).unionByName(part(doubtful, 1, 0, F.col("resent")))
             .unionByName(part(single, -1, 0, F.lit(False))))
    totals = lines.groupBy(*by).agg(F.sum("whole").alias("line_count"), F.count_if("resent").alias("resent_lines"),
                                    F.sum("clean").alias("clean_lines"), *amounts("whole"), *amounts("clean", "clean_"))
    return (_on_calendar(calendar, totals)
            .withColumn("repeated_lines", F.expr("line_count - resent_lines - clean_lines"))
            .select(*by, "line_count", "resent_lines", "repeated_lines", "loss_amount", "found_amount",
                    "clean_loss_amount", "clean_found_amount"))


def snapshot_restatement(ledger: DataFrame, calendar: Calendar) -> DataFrame:
    """Per snapshot: the four measures of the lines that had landed before the next
    report date began, those of all lines, and how many lines came later.

    ``ledger`` also has ``loaded_at``. Snapshots of the last report date have no
    later one yet, so nothing of theirs is late.
    """
    dates = sorted({s.report_date for s in calendar.snapshots})
    following = ledger.sparkSession.createDataFrame(list(zip(dates, dates[1:])), "report_date date, next_date date")
    late = F.coalesce(F.col("loaded_at") >= F.col("next_date").cast("timestamp"), F.lit(False))
    totals = (ledger.where(selectable()).join(F.broadcast(following), "report_date", "left")  # a row per report day
              .groupBy("snapshot", "report_date")
              .agg(F.count_if(late).alias("late_lines"), *four_measures(~late, "first_"), *four_measures()))
    return _on_calendar(calendar, totals).select("snapshot", "report_date", "late_lines", *(f"first_{m}" for m in MEASURES), *MEASURES)
