"""Status labels of SKU trends and reconciliation rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOSS, FOUND, RESOLVED, STABLE = "LOSS", "FOUND", "RESOLVED", "STABLE"


def snapshot_delta(first_qty: Column, latest_qty: Column, single_snapshot: bool) -> Column:
    """Change from the first to the latest snapshot; 0 when the calendar has a
    single snapshot (first and latest are then the same report)."""
    if single_snapshot:
        return F.lit(0)
    return latest_qty - first_qty


def classify_status(latest_qty: Column, delta_qty: Column) -> Column:
    """First match wins: nothing left open is RESOLVED; otherwise the sign of
    the change decides, so a find shrinking from -5 to -2 is a LOSS."""
    return (F.when(latest_qty == 0, F.lit(RESOLVED))
            .when(delta_qty > 0, F.lit(LOSS))
            .when(delta_qty < 0, F.lit(FOUND))
            .otherwise(F.lit(STABLE)))


def residual_side(net_qty: Column) -> Column:
    """Which way a reconciled SKU is still off: LOSS, FOUND or RESOLVED."""
    return (F.when(net_qty > 0, F.lit(LOSS))
            .when(net_qty < 0, F.lit(FOUND))
            .otherwise(F.lit(RESOLVED)))
