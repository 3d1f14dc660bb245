"""Daily overview, series and ranking jobs over the count tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countwise.functions.formatting import compact_money, format_count
from countwise.operators import rankings, summaries
from countwise.operators.calendar import named_warehouses, snapshot_calendar as calendar_frame
from countwise.operators.presentation import present
from countwise.plans.context import daily_context
from countwise.schema import DEFAULT_WATCHLIST, SIDE_LABELS, TOP_SKU_LABELS
from countwise.sources.tables import read_table


def snapshot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct snapshots in date order with first / previous / latest flags."""
    return calendar_frame(daily_context(spark, data_dir, with_calendar=False).ledger)


def variance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost and found totals of the latest snapshot over all selected warehouses."""
    return summaries.variance_totals(daily_context(spark, data_dir).latest)


def warehouse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost and found totals of the latest snapshot per named warehouse."""
    return summaries.warehouse_summary(daily_context(spark, data_dir).latest)


def warehouse_summary_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse summary as display text (grouped counts, compact money)."""
    s = summaries.warehouse_summary(daily_context(spark, data_dir).latest)
    return s.select("warehouse",
                    format_count("loss_qty").alias("loss_qty_text"),
                    compact_money("loss_amount").alias("loss_amount_text"),
                    format_count("found_qty").alias("found_qty_text"),
                    compact_money("found_amount").alias("found_amount_text"))


def watchlist_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watched type spelling and snapshot: net and split variance."""
    return summaries.watchlist_series(daily_context(spark, data_dir, with_calendar=False).active, DEFAULT_WATCHLIST)


def watchlist_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watch item: previous and latest measures side by side."""
    ctx = daily_context(spark, data_dir)
    return summaries.watchlist_day_over_day(ctx.active, ctx.calendar, DEFAULT_WATCHLIST)


def watchlist_sku_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watched (type, SKU, description) in the latest snapshot."""
    return summaries.watchlist_sku_summary(daily_context(spark, data_dir).latest, DEFAULT_WATCHLIST)


def day_over_day_all_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous vs latest measures for every (lower-cased) product type."""
    ctx = daily_context(spark, data_dir)
    return summaries.day_over_day_all_types(ctx.active, ctx.calendar)


def warehouse_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous vs latest measures for every named warehouse."""
    ctx = daily_context(spark, data_dir)
    return summaries.warehouse_day_over_day(ctx.active, ctx.calendar)


def warehouse_snapshot_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split and net measures per named warehouse and snapshot."""
    return summaries.warehouse_snapshot_series(daily_context(spark, data_dir, with_calendar=False).active)


def category_snapshot_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost, found and net value per buying category and snapshot."""
    return summaries.category_snapshot_series(daily_context(spark, data_dir, with_calendar=False).active)


def category_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost and found value per buying category in the latest snapshot."""
    return summaries.category_amounts(daily_context(spark, data_dir).latest)


def type_category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per product type and buying category in the latest snapshot."""
    return summaries.type_category_matrix(daily_context(spark, data_dir).latest)


def top_loss_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten categories with the most lost value."""
    return rankings.top_loss_categories(daily_context(spark, data_dir).latest, 10)


def top_found_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten categories with the most found value."""
    return rankings.top_found_categories(daily_context(spark, data_dir).latest, 10)


def warehouse_sku_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed measures per named warehouse, SKU, description and type."""
    return summaries.warehouse_sku_totals(daily_context(spark, data_dir).latest)


def top_loss_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per named warehouse, the twenty SKUs with the most lost value."""
    return rankings.top_loss_skus(daily_context(spark, data_dir).latest, 20)


def top_found_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per named warehouse, the twenty SKUs with the most found value."""
    return rankings.top_found_skus(daily_context(spark, data_dir).latest, 20)


def warehouse_top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both per-warehouse rankings stacked in export order."""
    return rankings.warehouse_top_skus(daily_context(spark, data_dir).latest, 20)


def warehouse_top_skus_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stacked per-warehouse rankings with the headers and side labels that
    count teams know from their workbooks."""
    return present(warehouse_top_skus(spark, data_dir).replace(SIDE_LABELS, subset="side"), TOP_SKU_LABELS)


def top_loss_skus_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty SKUs with the most lost value over all selected warehouses."""
    return rankings.top_loss_skus_overall(daily_context(spark, data_dir).latest, 20)


def warehouse_category_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous vs latest measures per named warehouse and buying category."""
    ctx = daily_context(spark, data_dir)
    return summaries.warehouse_category_day_over_day(ctx.active, ctx.calendar)


def variance_at_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest lost and found value per named warehouse, as reported and at the
    material master's list prices, with the lines that one of them misses."""
    latest = named_warehouses(daily_context(spark, data_dir).latest)
    return summaries.variance_at_list_price(latest, read_table(spark, data_dir, "materials"))
