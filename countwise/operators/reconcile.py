"""Netting a base warehouse against the other warehouses of a reconciliation run.

Both sides are aggregated per (run, SKU) before they meet, so the one full
outer join sees at most one row per SKU and run on each side (two on the base
side for a SKU with two descriptions).  A missing SKU is a value of its own:
the join key is compared null-safely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.functions.labels import residual_side
from countwise.functions.parsing import implied_price, number_or_zero, sku_key
from countwise.operators.filters import any_nonzero
from countwise.operators.ledger import join_file_table
from countwise.schema import MONEY_TYPE, QTY_SUM_TYPE, QTY_TYPE, UNKNOWN_DESCRIPTION

BASE, OTHER = "base", "other"


def recon_line_values(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Each reconciliation line with run, side, SKU key, parsed quantity and
    amount (unreadable as 0) and implied unit price.

    The file table has one row per uploaded workbook and is joined on
    file_id, broadcast after a size check.
    """
    f = files.select("file_id", "run_id", "role", "upload_order")
    parsed = lines.select(
        "file_id", "row_no",
        sku_key("sku").alias("sku"), "description",
        number_or_zero("qty", QTY_TYPE).alias("qty"),
        number_or_zero("amount", MONEY_TYPE).alias("amount"))
    return (join_file_table(parsed, f, "inner")
            .withColumn("implied_price", implied_price("amount", "qty")))


def _first_description(order: list[str]) -> Column:
    """First non-null description in ``order`` (deterministic after shuffles)."""
    d = F.col("description")
    return F.min_by(d, F.when(d.isNotNull(), F.struct(*order)))


def base_position(values: DataFrame, grain: str = "description") -> DataFrame:
    """Net quantity and highest implied price of each run's base lines.

    ``grain="description"`` groups per (run, SKU, description) and leaves out
    lines without a description, so a SKU with two base descriptions has two
    base positions.  ``grain="sku"`` groups per (run, SKU) over all base lines
    and keeps the first known description by row order.
    """
    base = values.where(F.col("role") == BASE)
    if grain == "description":
        return (base.where(F.col("description").isNotNull())
                .groupBy("run_id", "sku", "description")
                .agg(F.sum("qty").cast(QTY_SUM_TYPE).alias("base_qty"),
                     F.max("implied_price").alias("base_price")))
    if grain == "sku":
        return (base.groupBy("run_id", "sku")
                .agg(F.sum("qty").cast(QTY_SUM_TYPE).alias("base_qty"),
                     F.max("implied_price").alias("base_price"),
                     _first_description(["upload_order", "row_no"]).alias("description")))
    raise ValueError(f"unknown base grain {grain!r}")


def other_position(values: DataFrame) -> DataFrame:
    """Net quantity, highest implied price and first known description (in
    upload order, then row order) per run and SKU over the other files."""
    return (values.where(F.col("role") == OTHER)
            .groupBy("run_id", "sku")
            .agg(F.sum("qty").cast(QTY_SUM_TYPE).alias("other_qty"),
                 F.max("implied_price").alias("other_price"),
                 _first_description(["upload_order", "row_no"]).alias("other_description")))


def join_positions(base: DataFrame, other: DataFrame) -> DataFrame:
    """Full outer join of the two positions on run and SKU (null-safe)."""
    b = base.withColumnRenamed("run_id", "_b_run").withColumnRenamed("sku", "_b_sku")
    o = other.withColumnRenamed("run_id", "_o_run").withColumnRenamed("sku", "_o_sku")
    cond = (F.col("_b_run") == F.col("_o_run")) & F.col("_b_sku").eqNullSafe(F.col("_o_sku"))
    joined = b.join(o, cond, "full_outer")
    return (joined
            .withColumn("_has_base", F.col("_b_run").isNotNull())
            .withColumn("run_id", F.coalesce("_b_run", "_o_run"))
            .withColumn("sku", F.when(F.col("_has_base"), F.col("_b_sku")).otherwise(F.col("_o_sku")))
            .drop("_b_run", "_o_run", "_b_sku", "_o_sku"))


def resolve_attributes(joined: DataFrame, unknown: str = UNKNOWN_DESCRIPTION) -> DataFrame:
    """Missing quantities become 0; description is the base one, else the
    other side's, else ``unknown``; the base price wins whenever a base row
    exists, even when it is 0."""
    zero = F.lit(0).cast(QTY_SUM_TYPE)
    return joined.select(
        "run_id", "sku",
        F.coalesce(F.col("description"), F.col("other_description"), F.lit(unknown)).alias("description"),
        F.when(F.col("_has_base"), F.col("base_price")).otherwise(F.col("other_price")).alias("final_price"),
        F.coalesce("base_qty", zero).alias("base_qty"),
        F.coalesce("other_qty", zero).alias("other_qty"))


def net_position(df: DataFrame) -> DataFrame:
    """net_qty = base + other and the unsigned residual value."""
    return (df.withColumn("net_qty", (F.col("base_qty") + F.col("other_qty")).cast(QTY_SUM_TYPE))
            .withColumn("residual_value", F.abs(F.col("net_qty")).cast("double") * F.col("final_price")))


def netted_positions(values: DataFrame, base_grain: str = "description") -> DataFrame:
    """All netted rows of every run, before dropping all-zero rows."""
    joined = join_positions(base_position(values, base_grain), other_position(values))
    return net_position(resolve_attributes(joined))


RECONCILE_COLUMNS = ["run_id", "sku", "description", "final_price", "base_qty",
                     "other_qty", "net_qty", "residual_value"]


def reconcile(values: DataFrame, base_grain: str = "description") -> DataFrame:
    """Reconciliation detail of every run: rows with any non-zero quantity;
    fully netted SKUs stay."""
    netted = netted_positions(values, base_grain)
    return (netted.where(any_nonzero("base_qty", "other_qty", "net_qty"))
            .select(*RECONCILE_COLUMNS))


def order_detail(detail: DataFrame) -> DataFrame:
    """Export order: residual value descending (keys break ties)."""
    return detail.orderBy(F.col("run_id"), F.col("residual_value").desc(),
                          F.col("sku").asc_nulls_first(), F.col("description"))


def reconcile_with_side(detail: DataFrame) -> DataFrame:
    """Label each detail row LOSS, FOUND or RESOLVED by its net quantity."""
    return detail.select("run_id", "sku", "description", "net_qty", "residual_value",
                         residual_side(F.col("net_qty")).alias("side"))


def reconciliation_stages(values: DataFrame, base_grain: str = "description") -> DataFrame:
    """Per run and stage (base, other, net): lost and found quantity and value
    at the final price.  Netting happens per row before the split."""
    netted = netted_positions(values, base_grain)
    stages = netted.select("run_id", "final_price", F.posexplode(F.array(
        F.struct(F.lit("base").alias("stage"), F.col("base_qty").alias("q")),
        F.struct(F.lit("other").alias("stage"), F.col("other_qty").alias("q")),
        F.struct(F.lit("net").alias("stage"), F.col("net_qty").alias("q")))).alias("_i", "s"))
    q = F.col("s.q")
    value = q.cast("double") * F.col("final_price")
    zero_q = F.lit(0).cast(QTY_SUM_TYPE)
    return (stages.groupBy("run_id", F.col("s.stage").alias("stage"))
            .agg(F.coalesce(F.sum(F.when(q > 0, q)), zero_q).cast(QTY_SUM_TYPE).alias("loss_qty"),
                 F.abs(F.coalesce(F.sum(F.when(q < 0, q)), zero_q)).cast(QTY_SUM_TYPE).alias("found_qty"),
                 F.coalesce(F.sum(F.when(q > 0, value)), F.lit(0.0)).alias("loss_amount"),
                 F.abs(F.coalesce(F.sum(F.when(q < 0, value)), F.lit(0.0))).alias("found_amount")))


def double_counted_skus(values: DataFrame) -> DataFrame:
    """(run, SKU) pairs with several base descriptions and a non-zero other
    quantity, which the netting therefore counts more than once."""
    counts = (base_position(values, "description")
              .groupBy("run_id", "sku").agg(F.count(F.lit(1)).alias("description_count"))
              .where(F.col("description_count") >= 2))
    other = other_position(values).select("run_id", "sku", "other_qty")
    cond = (counts.run_id == other.run_id) & counts.sku.eqNullSafe(other.sku)
    return (counts.join(other, cond)
            .where(F.col("other_qty") != 0)
            .select(counts.run_id, counts.sku, "description_count", "other_qty",
                    ((F.col("description_count") - 1) * F.col("other_qty")).cast(QTY_SUM_TYPE).alias("extra_qty")))


def unmatched_skus(values: DataFrame) -> DataFrame:
    """(run, SKU) present on exactly one side, with that side's quantity."""
    per_side = (values.groupBy("run_id", "sku")
                .agg(F.sum(F.when(F.col("role") == BASE, F.col("qty"))).alias("_bq"),
                     F.sum(F.when(F.col("role") == OTHER, F.col("qty"))).alias("_oq"),
                     F.count(F.when(F.col("role") == BASE, 1)).alias("_bn"),
                     F.count(F.when(F.col("role") == OTHER, 1)).alias("_on")))
    return (per_side.where((F.col("_bn") == 0) != (F.col("_on") == 0))
            .select("run_id", "sku",
                    F.when(F.col("_bn") > 0, F.lit("base_only")).otherwise(F.lit("other_only")).alias("side"),
                    F.when(F.col("_bn") > 0, F.col("_bq")).otherwise(F.col("_oq")).cast(QTY_SUM_TYPE).alias("qty")))


def run_overview(files: DataFrame, detail: DataFrame) -> DataFrame:
    """Per run: other files, detail rows, open and netted rows, residual value."""
    runs = (files.groupBy("run_id")
            .agg(F.count(F.when(F.col("role") == OTHER, 1)).alias("other_files")))
    stats = (detail.groupBy("run_id")
             .agg(F.count(F.lit(1)).alias("detail_rows"),
                  F.count(F.when(F.col("net_qty") != 0, 1)).alias("open_rows"),
                  F.count(F.when(F.col("net_qty") == 0, 1)).alias("netted_rows"),
                  F.sum("residual_value").alias("residual_value")))
    return (runs.join(stats, "run_id", "left")
            .select("run_id", "other_files",
                    F.coalesce("detail_rows", F.lit(0)).cast("bigint").alias("detail_rows"),
                    F.coalesce("open_rows", F.lit(0)).cast("bigint").alias("open_rows"),
                    F.coalesce("netted_rows", F.lit(0)).cast("bigint").alias("netted_rows"),
                    F.coalesce("residual_value", F.lit(0.0)).alias("residual_value")))


def _number_code(warehouse: Column) -> Column:
    """A warehouse code without leading zeros, which number cells lose."""
    return F.regexp_replace(warehouse, "^0+", "")


def beside_latest_counts(detail: DataFrame, files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Open rows of a reconciliation with the same SKU's quantity in the last
    snapshot that has any row of the run's base warehouse (0 if it lacks the
    SKU). The base warehouse is the base file's name up to the first '_'."""
    bases = files.where(F.col("role") == BASE).select(
        "run_id", F.substring_index("file_name", "_", 1).alias("base_warehouse"))
    counts = (ledger.where(F.col("snapshot").isNotNull())
              .groupBy(_number_code(F.col("warehouse")).alias("code"), "report_date", "snapshot", "sku")
              .agg(F.sum("qty").alias("qty")))
    last = counts.groupBy("code").agg(F.max(F.struct("report_date", "snapshot")).alias("last"))
    last_qty = counts.join(last, "code").where(F.struct("report_date", "snapshot") == F.col("last")).select(
        F.col("code").alias("c"), F.col("sku").alias("s"), "qty")
    open_rows = (detail.where(F.col("net_qty") != 0).join(bases, "run_id", "left")
                 .withColumn("code", _number_code(F.col("base_warehouse"))).join(last, "code", "left"))
    return (open_rows.join(last_qty, (F.col("code") == F.col("c")) & F.col("sku").eqNullSafe(F.col("s")), "left")
            .select("run_id", "sku", "description", "base_warehouse", "net_qty", "residual_value",
                    F.col("last.snapshot").alias("count_snapshot"),
                    F.coalesce("qty", F.lit(0)).cast("decimal(28,3)").alias("count_qty")))
