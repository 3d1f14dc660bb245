"""Ledger lines described as the material master has them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.functions.parsing import sku_key
from countwise.operators.calendar import selectable
from countwise.schema import MONEY_SUM_TYPE

DESCRIBED = ["sku", "description", "product_type", "buying_category"]


def with_material(ledger: DataFrame, materials: DataFrame) -> DataFrame:
    """``ledger`` with SKU, description, type and category of its material, and
    with ``reported_type`` and ``matched``. Lines without a material stay as they are.

    ``ledger`` also has ``sku_cell``, the SKU as written. Lines without one get
    the only material of their description. Both ways share one join.
    """
    entry = F.struct(*DESCRIBED)
    by_name = (materials.groupBy(F.trim("description").alias("_text")).agg(F.count("*").alias("n"), F.first(entry).alias("material"))
               .where("n = 1").select(F.lit(True).alias("_by_name"), "_text", "material"))
    known = materials.select(F.lit(False).alias("_by_name"), F.col("sku").alias("_text"), entry.alias("material")).unionByName(by_name)
    cell = F.trim("sku_cell")
    blank = F.coalesce(cell == "", F.lit(True))
    matched = F.col("material").isNotNull()
    return (ledger.withColumns({"_by_name": blank, "_text": F.when(blank, F.trim("description")).otherwise(sku_key(cell))})
            .join(known, ["_by_name", "_text"], "left")
            .withColumns({"matched": matched, "reported_type": F.col("product_type")})
            .withColumns({c: F.when(matched, F.col(f"material.{c}")).otherwise(F.col(c)) for c in DESCRIBED})
            .drop("_by_name", "_text", "material", "sku_cell"))


def type_totals(conformed: DataFrame) -> DataFrame:
    """Lines, lost and found value per snapshot and product type, by the types as
    reported and by those of the material master.

    The lines are summed once per pair of types; each sum then counts on both sides.
    """
    measures = ["line_count", "unmatched_lines", "loss_amount", "found_amount"]
    pairs = (conformed.where(selectable() & F.col("snapshot").isNotNull()).groupBy("snapshot", "reported_type", "product_type")
             .agg(F.count("*").alias("line_count"), F.count_if(~F.col("matched")).alias("unmatched_lines"),
                  F.sum("loss_amount").alias("loss_amount"), (-F.sum("found_amount")).alias("found_amount")))
    sides = F.array(F.struct(F.lit(True).alias("reported"), F.col("reported_type").alias("type")),
                    F.struct(F.lit(False).alias("reported"), F.col("product_type").alias("type")))

    def total(measure: str, reported: bool, name: str) -> Column:
        summed = F.coalesce(F.sum(F.when(F.col("reported") == reported, F.col(measure))), F.lit(0))
        return summed.cast("bigint" if measure.endswith(("count", "lines")) else MONEY_SUM_TYPE).alias(name)

    return (pairs.select("snapshot", *measures, F.inline(sides)).groupBy("snapshot", F.col("type").alias("product_type"))
            .agg(total("line_count", True, "reported_lines"), total("loss_amount", True, "reported_loss_amount"),
                 total("found_amount", True, "reported_found_amount"), *(total(m, False, m) for m in measures)))
