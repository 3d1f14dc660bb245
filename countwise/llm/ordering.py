"""Exact positions in a global order, without one task seeing all rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countwise.llm.storage import stored

#: Values that ``kth_largest`` may read to the driver, and the bins of a step.
DRIVER_VALUES = 10_000
BINS = 4096


def ranked(df: DataFrame, *order: str) -> DataFrame:
    """``df`` with ``position``: 0, 1, 2, ... in the given order.

    Rows are range-partitioned, sorted and written, so positions within a
    partition are fixed; the partitions' sizes then give each one's offset.
    Ties get different positions; order by a key as well where that matters.
    """
    rows = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("_at", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("_at", 33).alias("_part")
    sizes = rows.groupBy(part).agg(F.count("*").alias("n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_offset"))
    return (rows.withColumn("_part", part).join(F.broadcast(offsets), "_part")  # one row per partition
            .withColumn("position", F.col("_offset") + F.col("_at") - F.shiftleft("_part", 33))
            .drop("_at", "_part", "_offset"))


def range_limits(df: DataFrame, column: str, ranges: int) -> list:
    """The values after which a column is cut into ``ranges`` ranges of about
    equally many rows, in order. A value that fills several ranges is listed as
    often. Nulls don't count; any type that sorts will do."""
    values = ranked(df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n")), "value")
    values = values.withColumn("block", F.expr(f"position div {BINS}"))
    blocks = values.groupBy("block").agg(F.sum("n").alias("rows"))
    total = blocks.agg(F.sum("rows")).first()[0]
    if total is None:
        return []
    before = F.sum("rows").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    end = F.col("before") + F.sum("n").over(Window.partitionBy("block").orderBy("position"))
    found = (values.join(blocks.select("block", F.coalesce(before, F.lit(0)).alias("before")), "block").withColumn("end", end)
             .withColumn("times", F.expr(f"int(end * {ranges} div {total} - (end - n) * {ranges} div {total})"))
             .filter("times > 0").select("position", "value", "times").collect())  # at most one row a range
    return [r.value for r in sorted(found) for _ in range(r.times)][:ranges - 1]


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """The k-th largest value, by counting values in ever narrower bins; minus
    infinity if there are fewer than k, infinity for k = 0."""
    if k <= 0:
        return math.inf
    value = F.col(column)
    low, high, n = df.agg(F.min(value), F.max(value), F.count(value)).first()
    if n < k:
        return -math.inf
    inside = df.select(value.alias("v"))
    while n > DRIVER_VALUES and low < high:
        width = (high - low) / BINS
        bins = {r.bin: r for r in inside.filter(F.col("v").between(low, high)).groupBy(
            F.least(F.floor((F.col("v") - low) / width), F.lit(BINS - 1)).alias("bin")).agg(
            F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).collect()}
        for number in sorted(bins, reverse=True):
            if bins[number].n >= k:
                break
            k -= bins[number].n
        low, high, n = bins[number].low, bins[number].high, bins[number].n
    if low == high:
        return low
    return inside.filter(F.col("v").between(low, high)).orderBy(F.desc("v")).limit(k).agg(F.min("v")).first()[0]
