"""Reading raw workbook cells into typed values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from countwise.schema import QTY_TYPE, UNDATED

# A cell is a number when it is an optional sign, digits with optional '.'
# decimals, and an optional exponent.  Anything else (comma decimals, units,
# 'NaN', blanks, surrounding spaces or line breaks) is not.  The body is shared
# with the SQL statements of the reports; Java needs explicit anchors, and \z
# (unlike $) does not match before a trailing line break.
NUMBER_BODY = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
NUMBER_PATTERN = r"^" + NUMBER_BODY + r"\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(cell: Column | str) -> Column:
    """True when the text cell is readable as a number, null for a null cell."""
    return _col(cell).rlike(NUMBER_PATTERN)


def number_or_null(cell: Column | str, dtype: DataType = QTY_TYPE) -> Column:
    """The cell as ``dtype``, or null when missing or unreadable."""
    c = _col(cell)
    return F.when(is_number_text(c), c.try_cast(dtype))


def number_or_zero(cell: Column | str, dtype: DataType = QTY_TYPE) -> Column:
    """The cell as ``dtype``; missing or unreadable cells count as 0."""
    return F.coalesce(number_or_null(cell, dtype), F.lit(0).cast(dtype))


def zero_if_null(c: Column | str, dtype: DataType | None = None) -> Column:
    """Missing measures become 0 (an empty sum is 0, not null)."""
    zero = F.lit(0)
    if dtype is not None:
        zero = zero.cast(dtype)
    return F.coalesce(_col(c), zero)


def strip_float_suffix(cell: Column | str) -> Column:
    """Remove one trailing '.0' that a spreadsheet adds to whole numbers.

    '100123456.0' becomes '100123456' and '20.0' becomes '20'; other text
    (including spaces and leading zeros) is kept as it is.
    """
    c = _col(cell)
    return F.when(c.endswith(".0"), c.substr(F.lit(1), F.length(c) - 2)).otherwise(c)


def sku_key(cell: Column | str) -> Column:
    """Material number as the join key of all reports."""
    return strip_float_suffix(cell)


def warehouse_code(cell: Column | str) -> Column:
    """Warehouse code as reports select and name it ('20.0' -> '20')."""
    return strip_float_suffix(cell)


def snapshot_label(file_name: Column | str) -> Column:
    """Snapshot label of a daily report: the first five characters of its file
    name once every '.xlsx' is removed ('31.01 sayim.xlsx' -> '31.01')."""
    return F.substring(F.replace(_col(file_name), F.lit(".xlsx"), F.lit("")), 1, 5)


def snapshot_date(label: Column | str, as_of: str | dt.date) -> Column:
    """Date of a year-less 'day.month' label.

    The label takes the year of ``as_of``, or the year before when that date
    does not exist or lies after ``as_of`` (a report from late December read
    in February).  A label that is not a day.month date gets 1900-01-01.
    """
    as_of_date = dt.date.fromisoformat(str(as_of))
    c = _col(label)
    this_year = F.try_to_date(F.concat(c, F.lit(f".{as_of_date.year}")), "d.M.yyyy")
    last_year = F.try_to_date(F.concat(c, F.lit(f".{as_of_date.year - 1}")), "d.M.yyyy")
    return (F.when(this_year <= F.lit(as_of_date), this_year)
            .when(last_year.isNotNull(), last_year)
            .otherwise(F.lit(dt.date.fromisoformat(UNDATED))))


def implied_price(amount: Column | str, qty: Column | str) -> Column:
    """Unit price implied by a line: |amount| / |qty| as double, 0 when qty is 0."""
    a = F.abs(_col(amount)).cast("double")
    q = F.abs(_col(qty)).cast("double")
    return F.coalesce(F.try_divide(a, F.when(q != 0, q)), F.lit(0.0))
