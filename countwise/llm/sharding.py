"""Sharding along a Hilbert curve for multidimensional file pruning.

Several metadata columns are quantised to a grid whose cells a Hilbert curve
visits. Rows sorted by curve position and cut into runs of equal length have a
narrow range in every one of the columns, so readers can skip whole shards
whichever column they filter by.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.llm.ordering import range_limits, ranked

#: Each dimension is cut into 2 ** BITS ranges of about equally many rows.
BITS = 5


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of grid cells (one row per dimension),
    after Skilling, "Programming the Hilbert curve" (2004)."""
    x = cells.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in x:
            turned = (axis >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(turned, below, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | (axis >> bit & 1)
    return index


def curve_position(df: DataFrame, dimensions: list[str], bits: int = BITS) -> Column:
    """Each row's position on the curve. A null is in the lowest range."""
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    texts = [d for d in dimensions if dict(df.dtypes)[d] == "string"]
    limits = {d: range_limits(df, d, 1 << bits) for d in texts}
    numbers = [d for d in dimensions if d not in limits]
    if numbers:
        limits |= zip(numbers, df.agg(*(F.percentile_approx(d, steps).alias(str(i)) for i, d in enumerate(numbers))).first())

    def run(*cells: pa.Array) -> pa.Array:
        return pa.array(hilbert_index(np.stack([c.to_numpy(zero_copy_only=False) for c in cells]), bits))

    def cell(name: str) -> Column:
        if not limits[name]:
            return F.lit(0)
        below = F.filter(F.array(*map(F.lit, limits[name])), lambda limit: limit < F.col(name))
        return F.greatest(F.size(below), F.lit(0)).cast("int")

    return F.arrow_udf(run, "bigint")(*map(cell, dimensions))


def assign_shards(df: DataFrame, dimensions: list[str], key: str, shards: int) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within
    it). Shards differ by at most one row. Rows with equal dimensions are
    ordered by ``key``; rows equal in that too are put in any order."""
    rows = ranked(df.withColumn("_curve", curve_position(df, dimensions)), "_curve", key).drop("_curve")
    n = df.count()
    shard = F.expr(f"position * {shards} div {max(n, 1)}")
    return (rows.withColumn("shard", shard.cast("int"))
            .withColumn("slot", F.col("position") - F.expr(f"(shard * {n}L + {shards - 1}) div {shards}"))
            .drop("position"))


def write_shards(docs: DataFrame, shards: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write ``docs`` as one folder per shard, in slot order. ``shards`` has the
    ``key``, ``shard`` and ``slot`` of each document."""
    rows = docs.drop("shard", "slot").join(shards.select(key, "shard", "slot"), key)
    (rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
