"""Jobs that follow each difference from report to report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countwise.operators import movements
from countwise.plans.context import daily_context


def variance_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per warehouse and report, how many differences opened, grew, shrank, closed
    or turned round, and their balances before and after."""
    return movements.variance_movements(daily_context(spark, data_dir, with_calendar=False).active)


def difference_resolution_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open differences with the chance that the next report no longer has them."""
    ctx = daily_context(spark, data_dir)
    return movements.difference_resolution_forecast(ctx.active, ctx.calendar)
