"""Row filters shared by the reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.schema import DEFAULT_WATCHLIST

LOSS, FOUND = "LOSS", "FOUND"


def any_nonzero(*columns: str) -> Column:
    """True when any of the listed measures is not 0."""
    return reduce(lambda acc, c: acc | (F.col(c) != 0), columns, F.lit(False))


def side_condition(side: str, measure: str) -> Column:
    """Lost rows have a positive measure, found rows a negative one."""
    if side == LOSS:
        return F.col(measure) > 0
    if side == FOUND:
        return F.col(measure) < 0
    raise ValueError(f"unknown side {side!r}")


def filter_side(df: DataFrame, side: str, measure: str) -> DataFrame:
    """Keep the lost (> 0) or found (< 0) rows, judged by ``measure``."""
    return df.where(side_condition(side, measure))


def watch_match(watchlist: list[str] = DEFAULT_WATCHLIST) -> Column:
    """product_type equals a watch item after plain (locale-free) lower-casing,
    without trimming: 'Tabletler ' and Turkish 'İ' spellings do not match."""
    return F.lower(F.col("product_type")).isin([w.lower() for w in watchlist])


def filter_watchlist(df: DataFrame, watchlist: list[str] = DEFAULT_WATCHLIST) -> DataFrame:
    """Rows whose product type is on the watch list."""
    return df.where(watch_match(watchlist))
