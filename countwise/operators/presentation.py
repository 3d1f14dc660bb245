"""Stacking report tables and presenting them with display labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_reports(frames: list[DataFrame]) -> DataFrame:
    """Union-all of report tables by column name; a column missing from a
    table is null there.  For files, prefer one multi-path scan instead."""
    if not frames:
        raise ValueError("no tables to stack")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def present(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Select report columns in the order of ``labels`` and rename each to its
    display label (for example Turkish export headers)."""
    missing = [c for c in labels if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in the report: {', '.join(missing)}")
    return df.select(*[F.col(c).alias(label) for c, label in labels.items()])
