"""The canonical variance ledger built from raw count lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.functions.parsing import (
    number_or_null, number_or_zero, snapshot_date, snapshot_label, sku_key,
    warehouse_code,
)
from countwise.schema import (
    DEFAULT_AS_OF, LEDGER_COLUMNS, MONEY_TYPE, QTY_TYPE, REQUIRED_HEADERS,
    WAREHOUSE_KEYWORDS,
)


#: Largest file table that is broadcast to every task.  The table has one row
#: per uploaded workbook; projected to file_id, snapshot and date a row costs
#: about 40 bytes in the broadcast hash table, so the bound keeps it under
#: roughly 100 MB.  Beyond it the join is left to Spark (a sort-merge join on
#: file_id, with adaptive execution splitting skewed partitions).
MAX_BROADCAST_FILES = 2_000_000


def join_file_table(lines: DataFrame, files: DataFrame, how: str = "left",
                    max_rows: int = MAX_BROADCAST_FILES, file_count: int | None = None) -> DataFrame:
    """Join lines to their file's attributes on ``file_id``.

    The file table's row count (``file_count`` when the caller already knows
    it, otherwise a metadata-only count for Parquet) is checked first; the
    table is broadcast only within ``max_rows``.
    """
    rows = files.count() if file_count is None else file_count
    small = rows <= max_rows
    return lines.join(F.broadcast(files) if small else files, "file_id", how)


class MissingHeadersError(ValueError):
    """Raised when a count workbook lacks required headers."""


def stripped_headers(headers: Column) -> Column:
    """Header cells with surrounding whitespace removed."""
    return F.transform(headers, lambda h: F.regexp_replace(h, r"^\s+|\s+$", ""))


def missing_headers(headers: Column, required: list[str] = REQUIRED_HEADERS) -> Column:
    """Required headers (in their listed order) that equal no stripped header."""
    req = F.array(*[F.lit(h) for h in required])
    return F.array_except(req, F.coalesce(stripped_headers(headers), F.array().cast("array<string>")))


def warehouse_column(headers: Column, keywords: list[str] = WAREHOUSE_KEYWORDS) -> Column:
    """First stripped header whose lower-cased text contains a warehouse keyword."""
    def is_warehouse(h: Column) -> Column:
        low = F.lower(h)
        cond = F.lit(False)
        for k in keywords:
            cond = cond | low.contains(k)
        return cond
    return F.get(F.filter(stripped_headers(headers), is_warehouse), 0)


def file_snapshots(files: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Snapshot label and report date of every count file."""
    return (files
            .withColumn("snapshot", snapshot_label("file_name"))
            .withColumn("report_date", snapshot_date("snapshot", as_of)))


def check_headers(files: DataFrame, required: list[str] = REQUIRED_HEADERS,
                  report_at_most: int = 20) -> None:
    """Fail when any count file lacks a required header.

    Runs one small job over the file table (never the line table) and brings
    back at most ``report_at_most`` offending files for the error message.
    """
    bad = (files
           .select("file_id", "file_name", missing_headers(F.col("headers"), required).alias("missing"))
           .where(F.size("missing") > 0))
    total = bad.count()
    if total:
        bad = bad.orderBy("file_id").limit(report_at_most).collect()
        detail = "; ".join(f"{r.file_name} (file {r.file_id}): missing {', '.join(r.missing)}"
                           for r in bad)
        more = f"; and {total - len(bad)} more, all listed by count_file_check" if total > len(bad) else ""
        raise MissingHeadersError(f"{total} count files lack required headers: {detail}{more}")


def split_quantity(df: DataFrame, qty: str = "qty", dtype=QTY_TYPE) -> DataFrame:
    """Add loss_qty (positive differences) and found_qty (negative ones).

    The split is per line, before any sum, so +2 and -2 count on both sides.
    """
    q = F.col(qty)
    zero = F.lit(0).cast(dtype)
    return df.withColumns({
        "loss_qty": F.when(q > 0, q).otherwise(zero),
        "found_qty": F.when(q < 0, q).otherwise(zero),
    })


def split_amount(df: DataFrame, qty: str = "qty", amount: str = "amount", dtype=MONEY_TYPE) -> DataFrame:
    """Add loss_amount = |amount| for lost lines and found_amount = -|amount|
    for found lines; the quantity's sign decides, not the amount's."""
    q, a = F.col(qty), F.col(amount)
    zero = F.lit(0).cast(dtype)
    return df.withColumns({
        "loss_amount": F.when(q > 0, F.abs(a)).otherwise(zero),
        "found_amount": F.when(q < 0, -F.abs(a)).otherwise(zero),
    })


def parse_count_cells(lines: DataFrame) -> DataFrame:
    """Typed measures and normalised keys of raw count lines (no file data).

    Unreadable qty and amount cells count as 0; an unreadable unit price is
    null.  Warehouse and SKU cells lose one trailing '.0'.
    """
    return lines.withColumns({
        "warehouse": warehouse_code("warehouse"),
        "sku": sku_key("sku"),
        "qty": number_or_zero("qty", QTY_TYPE),
        "unit_price": number_or_null("unit_price", MONEY_TYPE),
        "amount": number_or_zero("amount", MONEY_TYPE),
    })


def ledger_from_lines(files: DataFrame, lines: DataFrame,
                      as_of: str | dt.date = DEFAULT_AS_OF, file_count: int | None = None,
                      also: tuple[str, ...] = ()) -> DataFrame:
    """The canonical ledger: one row per count line, nothing deduplicated.
    ``also`` names further columns of the lines to keep.

    The file table is joined on ``file_id`` for the snapshot label and date;
    it is broadcast after a size check (:func:`join_file_table`), so the line
    table is not shuffled for the join.
    """
    snaps = file_snapshots(files.select("file_id", "file_name"), as_of).drop("file_name")
    parsed = parse_count_cells(lines)
    joined = join_file_table(parsed, snaps, "left", file_count=file_count)
    return split_amount(split_quantity(joined)).select(*LEDGER_COLUMNS, *also)


def write_ledger(ledger: DataFrame, path: str, mode: str = "overwrite",
                 max_records_per_file: int = 5_000_000) -> None:
    """Write the whole ledger as Parquet partitioned by report_date, replacing
    every partition of an earlier build.

    Rows are not shuffled before the write: lines arrive roughly in date
    order, so each task writes few date folders, and a hot date is spread over
    all tasks instead of landing in one.
    """
    (ledger.write.mode(mode)
     .option("partitionOverwriteMode", "static")
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy("report_date")
     .parquet(path))
