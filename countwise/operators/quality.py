"""Data-quality checks of the uploaded count reports.

The checks aggregate the line table per file (or per raw cell value) first and
only then meet the file table, so the large table is scanned once, reduced
map-side, and never joined row by row to anything but the small file table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.functions.parsing import is_number_text, sku_key, warehouse_code
from countwise.operators.calendar import named, selectable
from countwise.operators.ledger import (
    file_snapshots, join_file_table, missing_headers, parse_count_cells, split_amount, split_quantity,
    warehouse_column,
)
from countwise.operators.summaries import four_measures, net_measures
from countwise.schema import DEFAULT_AS_OF, DEFAULT_WATCHLIST

#: Raw cells of a count line that make up a file's content.
CONTENT_CELLS = ["row_no", "warehouse", "sku", "description", "product_type",
                 "buying_category", "qty", "unit_price", "amount"]


def lines_per_file(lines: DataFrame) -> DataFrame:
    """Line count per file_id (repeats included), aggregated map-side."""
    return lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("line_count"))


def count_file_check(files: DataFrame, lines: DataFrame,
                     as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per uploaded workbook: snapshot, date, detected warehouse column,
    missing required headers and line count (0 when it has no lines)."""
    snaps = file_snapshots(files, as_of)
    counts = lines_per_file(lines)
    return (snaps.join(counts, "file_id", "left")
            .select("file_id", "file_name", "snapshot", "report_date",
                    warehouse_column(F.col("headers")).alias("warehouse_column"),
                    missing_headers(F.col("headers")).alias("missing_headers"),
                    F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count")))


def measure_cell_quarantine(lines: DataFrame) -> DataFrame:
    """Present but unreadable qty, unit_price and amount cells, once per
    (file, row, column) however often the line repeats."""
    cells = (lines.select("file_id", "row_no", "qty", "unit_price", "amount")
             .unpivot(["file_id", "row_no"], ["qty", "unit_price", "amount"], "column_name", "raw_value"))
    bad = cells.where(F.col("raw_value").isNotNull() & ~F.coalesce(is_number_text("raw_value"), F.lit(False)))
    return bad.dropDuplicates(["file_id", "row_no", "column_name"])


def warehouse_code_map(lines: DataFrame) -> DataFrame:
    """Every raw warehouse cell (null included) with its normalised code,
    whether reports can select and name it, and its line count."""
    counts = lines.groupBy(F.col("warehouse").alias("raw_warehouse")).agg(F.count(F.lit(1)).alias("line_count"))
    code = warehouse_code("raw_warehouse")
    return counts.select("raw_warehouse", code.alias("warehouse"),
                         F.coalesce(selectable(code), F.lit(False)).alias("selectable"),
                         F.coalesce(named(code), F.lit(False)).alias("named"),
                         "line_count")


def sku_key_map(count_lines: DataFrame, recon_lines: DataFrame, materials: DataFrame) -> DataFrame:
    """Raw SKU forms whose key differs from the raw text, per source, with
    their line counts and whether the key is a known material."""
    def forms(lines: DataFrame, source: str) -> DataFrame:
        return (lines.where(F.col("sku").isNotNull())
                .groupBy(F.col("sku").alias("raw_sku")).agg(F.count(F.lit(1)).alias("line_count"))
                .withColumn("sku", sku_key("raw_sku"))
                .where(F.col("sku") != F.col("raw_sku"))
                .withColumn("source", F.lit(source)))
    differing = forms(count_lines, "count").unionByName(forms(recon_lines, "recon"))
    master = materials.select(F.col("sku").alias("_m_sku")).distinct().withColumn("_known", F.lit(True))
    return (differing.join(master, differing.sku == master._m_sku, "left")
            .select("source", "raw_sku", "sku",
                    F.coalesce("_known", F.lit(False)).alias("in_master"), "line_count"))


def watchlist_type_variants(active: DataFrame, watchlist: list[str] = DEFAULT_WATCHLIST) -> DataFrame:
    """Raw product-type spellings each watch item catches, with line counts."""
    spark = active.sparkSession
    items = spark.createDataFrame([(i + 1, w, w.lower()) for i, w in enumerate(watchlist)],
                                  "position int, watch_item string, _key string")
    counts = (active.where(F.col("product_type").isNotNull())
              .groupBy("product_type").agg(F.count(F.lit(1)).alias("line_count"))
              .withColumn("_key", F.lower("product_type")))
    # Both sides are tiny: one row per watch item and one per distinct spelling.
    return items.join(counts, "_key").select("position", "watch_item", "product_type", "line_count")


def snapshot_file_inventory(files: DataFrame, lines: DataFrame, calendar: DataFrame,
                            as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per calendar snapshot: files, ledger lines, selectable warehouses and
    the upload window of its files."""
    snaps = file_snapshots(files.select("file_id", "file_name", "uploaded_at"), as_of)
    per_file_wh = (lines.select("file_id", warehouse_code("warehouse").alias("warehouse"))
                   .groupBy("file_id", "warehouse").agg(F.count(F.lit(1)).alias("n")))
    line_stats = (per_file_wh.join(snaps.select("file_id", "snapshot", "report_date"), "file_id")
                  .groupBy("snapshot", "report_date")
                  .agg(F.sum("n").alias("line_count"),
                       F.count_distinct(F.when(selectable(), F.col("warehouse"))).alias("warehouse_count")))
    file_stats = (snaps.groupBy("snapshot", "report_date")
                  .agg(F.count(F.lit(1)).alias("file_count"),
                       F.min("uploaded_at").alias("first_upload"),
                       F.max("uploaded_at").alias("last_upload")))
    cal = calendar.select("snapshot", "report_date")
    return (cal.join(file_stats, ["snapshot", "report_date"], "left")
            .join(line_stats, ["snapshot", "report_date"], "left")
            .select("snapshot", "report_date",
                    F.coalesce("file_count", F.lit(0)).cast("bigint").alias("file_count"),
                    F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
                    F.coalesce("warehouse_count", F.lit(0)).cast("bigint").alias("warehouse_count"),
                    "first_upload", "last_upload"))


def file_variance_totals(files: DataFrame, lines: DataFrame,
                         as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per uploaded file: lines and lost, found and net totals over all its
    lines whatever the warehouse; zeros for a file without lines.

    The split only needs the line's own cells, so lines are summed per
    file_id before they meet the file table.
    """
    measured = split_amount(split_quantity(parse_count_cells(lines)))
    per_file = measured.groupBy("file_id").agg(F.count(F.lit(1)).alias("line_count"),
                                               *four_measures(), *net_measures())
    snaps = file_snapshots(files.select("file_id", "file_name"), as_of)
    joined = snaps.join(per_file, "file_id", "left")
    zero_cols = [c for c in per_file.columns if c != "file_id"]
    return joined.select("file_id", "snapshot", *[
        F.coalesce(F.col(c), F.lit(0).cast(per_file.schema[c].dataType)).alias(c) for c in zero_cols])


def repeated_line_audit(lines: DataFrame) -> DataFrame:
    """(file, row) pairs that landed more than once, with their copy count."""
    return (lines.groupBy("file_id", "row_no").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


#: Number of min-hash values in a file's first-pass signature.
MIN_HASHES = 4


def _content_hash(seed: int) -> Column:
    """64-bit hash of a line's raw content cells; a null mask keeps the
    positions of missing cells apart ('a', null) != (null, 'a')."""
    cells = [F.col(c).cast("string") for c in CONTENT_CELLS]
    null_mask = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in CONTENT_CELLS])
    return F.xxhash64(F.lit(seed), null_mask, *[F.coalesce(c, F.lit("")) for c in cells])


def reupload_candidates(files: DataFrame, lines: DataFrame,
                        as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Files that repeat an earlier file of the same snapshot line for line.

    A file's content is the set of its distinct raw lines, so repeated lines
    must not change it.  The job runs in two passes and never pairs files:

    1. A signature per file from aggregates that ignore repeats (smallest and
       largest row number and the minimum of several independent line
       hashes).  These are partial aggregates, so only one row per file and
       task is shuffled.  Equal sets always have equal signatures; files whose
       signature is unique are done.
    2. Only lines of files that share a (snapshot, signature) group are
       deduplicated on (file, row, hash) and reduced to an exact fingerprint
       (distinct line count and two 32-bit hash sums).  Files with equal
       snapshot and fingerprint are copies; each group elects its original
       (earliest upload, then smallest file_id).
    """
    snaps = file_snapshots(files.select("file_id", "file_name", "uploaded_at"), as_of)
    signature = (lines.groupBy("file_id")
                 .agg(F.min("row_no").alias("r_min"), F.max("row_no").alias("r_max"),
                      *[F.min(_content_hash(k)).alias(f"m{k}") for k in range(MIN_HASHES)]))
    sig_cols = ["snapshot", "r_min", "r_max", *[f"m{k}" for k in range(MIN_HASHES)]]
    signed = snaps.join(signature, "file_id")
    shared = (signed.groupBy(*sig_cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
              .drop("n"))
    candidates = signed.join(shared, sig_cols, "left_semi").select("file_id", "snapshot", "uploaded_at")

    h = _content_hash(MIN_HASHES)
    candidate_lines = join_file_table(lines, candidates.select("file_id"), "left_semi", file_count=files.count())
    distinct_lines = (candidate_lines.select("file_id", "row_no", h.alias("h"))
                      .dropDuplicates(["file_id", "row_no", "h"]))
    low = F.col("h").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned(F.col("h"), 32)
    prints = (distinct_lines.groupBy("file_id")
              .agg(F.count(F.lit(1)).alias("n_lines"), F.sum(low).alias("h_low"), F.sum(high).alias("h_high")))
    keyed = candidates.join(prints, "file_id")
    group = ["snapshot", "n_lines", "h_low", "h_high"]
    originals = (keyed.groupBy(*group)
                 .agg(F.min_by("file_id", F.struct("uploaded_at", "file_id")).alias("original_file_id"),
                      F.count(F.lit(1)).alias("members"))
                 .where(F.col("members") > 1))
    return (keyed.join(originals, group)
            .where(F.col("file_id") != F.col("original_file_id"))
            .select("file_id", "original_file_id", "snapshot"))


def sku_attribute_variants(active: DataFrame) -> DataFrame:
    """SKUs whose description or product type varies across active lines."""
    return (active.where(F.col("sku").isNotNull())
            .groupBy("sku")
            .agg(F.count_distinct("description").alias("description_count"),
                 F.count_distinct("product_type").alias("type_count"),
                 F.count(F.lit(1)).alias("line_count"))
            .where((F.col("description_count") >= 2) | (F.col("type_count") >= 2)))
