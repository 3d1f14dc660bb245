"""Stock missing in one warehouse set against surplus of the same SKU in another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countwise.functions.parsing import implied_price
from countwise.operators.calendar import named
from countwise.schema import QTY_SUM_TYPE


def warehouse_offset_pairs(latest: DataFrame) -> DataFrame:
    """Pairs of a missing and a surplus warehouse, with the quantity they share.

    Both sides of a SKU are laid end to end, largest balance first. Wherever a
    balance starts on either side, a stretch begins that belongs to one
    warehouse of each; it ends at the next start, or where the shorter side
    ends. So a SKU has no more pairs than warehouses and no two lists are joined.
    The quantity is valued at the SKU's highest price per piece.
    """
    balances = (latest.where(named() & F.col("sku").isNotNull())
                .groupBy("sku", "warehouse")
                .agg(F.sum("qty").cast(QTY_SUM_TYPE).alias("balance"), F.max(implied_price("amount", "qty")).alias("price")))
    of_sku = Window.partitionBy("sku")
    missing, size = F.col("balance") > 0, F.abs("balance").cast(QTY_SUM_TYPE)
    laid = (balances.withColumn("price", F.max("price").over(of_sku)).where("balance <> 0")
            .withColumns({"missing": missing, "size": size})
            .withColumn("until", F.sum("size").over(Window.partitionBy("sku", "missing").orderBy(F.desc("size"), "warehouse")
                                                    .rowsBetween(Window.unboundedPreceding, 0))))
    starts = (laid.groupBy("sku", (F.col("until") - F.col("size")).alias("start"))
              .agg(F.max("price").alias("price"),
                   F.max(F.when(F.col("missing"), F.col("warehouse"))).alias("missing_warehouse"),
                   F.max(F.when(~F.col("missing"), F.col("warehouse"))).alias("surplus_warehouse"),
                   F.max(F.when(F.col("missing"), F.col("until"))).alias("missing_until"),
                   F.max(F.when(~F.col("missing"), F.col("until"))).alias("surplus_until")))
    in_order = of_sku.orderBy("start")
    shorter = F.least(F.max("missing_until").over(of_sku), F.max("surplus_until").over(of_sku))
    both = F.max("missing_until").over(of_sku).isNotNull() & F.max("surplus_until").over(of_sku).isNotNull()
    stretches = starts.select(
        "sku", "price", "start", both.alias("both"),
        F.last("missing_warehouse", ignorenulls=True).over(in_order).alias("missing_warehouse"),
        F.last("surplus_warehouse", ignorenulls=True).over(in_order).alias("surplus_warehouse"),
        F.least(F.lead("start").over(in_order), shorter).alias("end"))
    return (stretches.where("both and end > start")
            .withColumn("qty", (F.col("end") - F.col("start")).cast(QTY_SUM_TYPE))
            .select("sku", "missing_warehouse", "surplus_warehouse", "qty",
                    (F.col("qty").cast("double") * F.col("price")).alias("value")))
