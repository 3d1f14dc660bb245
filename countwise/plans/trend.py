"""SKU trend jobs over the count tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.operators import trend as tr
from countwise.operators.calendar import selectable
from countwise.plans.context import daily_context

#: Selections used by the filtered trend job.
FILTER_TYPES = ["Cep Telefonu", "Tabletler"]
FILTER_STATUSES = ["LOSS", "FOUND"]


def snapshot_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (type, SKU, description) and calendar snapshot: quantity and mean price."""
    ctx = daily_context(spark, data_dir)
    return tr.snapshot_pivot(tr.trend_base(ctx.ledger), ctx.calendar)


def sku_peak_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest per-snapshot mean unit price per (type, SKU, description)."""
    ctx = daily_context(spark, data_dir)
    return tr.sku_peak_price(tr.trend_base(ctx.ledger), ctx.calendar)


def sku_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SKU: quantities per snapshot, change, status and open value."""
    ctx = daily_context(spark, data_dir)
    return tr.order_trend(tr.sku_trend(ctx.ledger, ctx.calendar))


def sku_trend_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SKU trend with its grand-total row last."""
    ctx = daily_context(spark, data_dir)
    return tr.order_trend(tr.append_total(tr.sku_trend(ctx.ledger, ctx.calendar), ctx.calendar))


def trend_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand totals of the SKU trend (no row when it is empty)."""
    ctx = daily_context(spark, data_dir)
    return tr.trend_total(tr.sku_trend(ctx.ledger, ctx.calendar))


def sku_trend_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend narrowed to phones and tablets that are LOSS or FOUND, with
    the total computed after the filters."""
    ctx = daily_context(spark, data_dir)
    trend = tr.filter_facets(tr.sku_trend(ctx.ledger, ctx.calendar),
                             types=FILTER_TYPES, statuses=FILTER_STATUSES, skus=[])
    return tr.order_trend(tr.append_total(trend, ctx.calendar))


def trend_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trend row's open value against the most extreme row of its sign."""
    ctx = daily_context(spark, data_dir)
    return tr.trend_severity(tr.sku_trend(ctx.ledger, ctx.calendar))


def trend_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKU count, change and open value per trend status."""
    ctx = daily_context(spark, data_dir)
    return tr.trend_status_summary(tr.sku_trend(ctx.ledger, ctx.calendar))


def trend_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend rows per status and open value per product type."""
    ctx = daily_context(spark, data_dir)
    return tr.trend_type_summary(tr.sku_trend(ctx.ledger, ctx.calendar))


def sku_trend_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend of every selectable warehouse on its own, in one job.

    The warehouse is an extra grouping key, so all warehouses share the same
    two shuffles instead of one job per warehouse. Most SKUs of a warehouse are
    listed in a few reports only, so they are left out before the shuffles.
    """
    ctx = daily_context(spark, data_dir)
    ledger = tr.open_at_either_end(ctx.ledger, ctx.calendar, by=("warehouse",))
    trend = tr.sku_trend(ledger, ctx.calendar, by=("warehouse",))
    return trend.drop("quantities")


def sku_trend_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported trend sheet: one quantity column per snapshot."""
    ctx = daily_context(spark, data_dir)
    with_total = tr.append_total(tr.sku_trend(ctx.ledger, ctx.calendar), ctx.calendar)
    return tr.order_trend(tr.spread_wide(with_total, ctx.calendar))


def warehouse_snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar snapshots in which a selectable warehouse has no lines."""
    ctx = daily_context(spark, data_dir)
    return tr.warehouse_snapshot_gaps(ctx.ledger.where(selectable()), ctx.calendar)


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values users can filter by: selectable warehouses, and the types,
    statuses and SKUs present in the trend."""
    ctx = daily_context(spark, data_dir)
    trend = tr.sku_trend(ctx.ledger, ctx.calendar)
    warehouses = ctx.ledger.where(selectable()).select(F.lit("warehouse").alias("facet"),
                                                      F.col("warehouse").alias("value"))
    # One pass over the trend yields all three of its facets.
    trend_facets = trend.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("facet"), F.col(c).alias("value")) for c in ("product_type", "status", "sku")])))
    out = warehouses.unionByName(trend_facets)
    return out.distinct()


def sku_open_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open trend SKUs with the number of consecutive non-zero snapshots."""
    ctx = daily_context(spark, data_dir)
    return tr.sku_open_streak(ctx.ledger, ctx.calendar)
