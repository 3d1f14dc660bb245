"""Top-k rankings of categories and SKUs.

Global top-k uses ``orderBy().limit()``, which Spark runs as a per-partition
top-k followed by one small merge.  Per-warehouse top-k uses ``row_number``
over a window filtered to ``<= n``; Spark turns that filter into a
``WindowGroupLimit`` that already trims each partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwise.operators.filters import FOUND, LOSS, filter_side
from countwise.operators.summaries import category_amounts, total, warehouse_sku_totals


def sku_tie_break() -> list[Column]:
    """Tie-break of every SKU ranking: ascending keys, nulls first, binary text order."""
    return [F.col(c).asc_nulls_first() for c in ("sku", "description", "product_type")]


def top_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rank`` counting from 1."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_categories(latest: DataFrame, side: str, n: int = 10) -> DataFrame:
    """The ``n`` buying categories with the largest lost (or found) value."""
    amounts = category_amounts(latest).where(F.col("side") == side)
    ranked = top_n(amounts, [F.col("amount").desc(), F.col("buying_category").asc()], n)
    return ranked.select("rank", "buying_category", "amount")


def top_loss_categories(latest: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` buying categories with the most lost value."""
    return top_categories(latest, LOSS, n)


def top_found_categories(latest: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` buying categories with the most found value (as magnitudes)."""
    return top_categories(latest, FOUND, n)


def _ranked_per_warehouse(candidates: DataFrame, value: Column, n: int) -> DataFrame:
    w = Window.partitionBy("warehouse").orderBy(value.desc(), *sku_tie_break())
    return (candidates.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n))


def top_loss_skus(latest: DataFrame, n: int = 20) -> DataFrame:
    """Per named warehouse, the ``n`` SKUs with the most lost value.

    Candidates are admitted by quantity (loss_qty > 0), so SKUs without a
    value can still appear.
    """
    cands = filter_side(warehouse_sku_totals(latest), LOSS, "loss_qty")
    ranked = _ranked_per_warehouse(cands, F.col("loss_amount"), n)
    return ranked.select("warehouse", "rank", "sku", "description", "product_type",
                         F.col("loss_qty").alias("qty"), F.col("loss_amount").alias("amount"))


def top_found_skus(latest: DataFrame, n: int = 20) -> DataFrame:
    """Per named warehouse, the ``n`` SKUs with the most found value, reported
    as magnitudes.  A SKU may also be among the lost ones."""
    cands = filter_side(warehouse_sku_totals(latest), FOUND, "found_qty")
    ranked = _ranked_per_warehouse(cands, F.abs(F.col("found_amount")), n)
    return ranked.select("warehouse", "rank", "sku", "description", "product_type",
                         F.abs(F.col("found_qty")).alias("qty"),
                         F.abs(F.col("found_amount")).alias("amount"))


def warehouse_top_skus(latest: DataFrame, n: int = 20) -> DataFrame:
    """Both rankings stacked for export: warehouse, LOSS before FOUND, rank.

    The per-warehouse SKU totals are computed once and shared by both sides.
    """
    totals = warehouse_sku_totals(latest)
    loss = _ranked_per_warehouse(filter_side(totals, LOSS, "loss_qty"), F.col("loss_amount"), n)
    found = _ranked_per_warehouse(filter_side(totals, FOUND, "found_qty"), F.abs(F.col("found_amount")), n)
    cols = ["warehouse", "rank", "sku", "description", "product_type"]
    stacked = (loss.select(F.lit(LOSS).alias("side"), *cols,
                           F.col("loss_qty").alias("qty"), F.col("loss_amount").alias("amount"))
               .unionByName(found.select(F.lit(FOUND).alias("side"), *cols,
                                         F.abs("found_qty").alias("qty"),
                                         F.abs("found_amount").alias("amount"))))
    return stacked.orderBy("warehouse", F.col("side").desc(), "rank")


def top_loss_skus_overall(latest: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` SKUs with the most lost value over all selected warehouses
    ('none' included)."""
    totals = (latest.where(F.col("description").isNotNull() & F.col("product_type").isNotNull())
              .groupBy("sku", "description", "product_type")
              .agg(total("loss_qty").alias("loss_qty"), total("loss_amount").alias("loss_amount")))
    totals = filter_side(totals, LOSS, "loss_qty")
    ranked = top_n(totals, [F.col("loss_amount").desc(), *sku_tie_break()], n)
    return ranked.select("rank", "sku", "description", "product_type", "loss_qty", "loss_amount")
