"""How the difference of a SKU in a warehouse changes from report to report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwise.operators.calendar import Calendar, named
from countwise.schema import MONEY_SUM_TYPE, QTY_SUM_TYPE


def balances(ledger: DataFrame) -> DataFrame:
    """Net quantity, value and number of lines per named warehouse, SKU and snapshot."""
    return (ledger.where(named() & F.col("snapshot").isNotNull())
            .groupBy("warehouse", "sku", "snapshot", "report_date")
            .agg(F.sum("qty").cast(QTY_SUM_TYPE).alias("qty"),
                 F.sum(F.col("loss_amount") + F.col("found_amount")).cast(MONEY_SUM_TYPE).alias("value"),
                 F.count("*").alias("lines")))


def warehouse_reports(ledger: DataFrame) -> DataFrame:
    """The snapshots in which each named warehouse has lines, with the one before
    and the one after; null at the ends."""
    in_order = Window.partitionBy("warehouse").orderBy("report_date", "snapshot")
    return (ledger.where(named() & F.col("snapshot").isNotNull()).select("warehouse", "snapshot", "report_date").distinct()
            .withColumns({"previous_snapshot": F.lag("snapshot").over(in_order), "next_snapshot": F.lead("snapshot").over(in_order)})
            .drop("report_date"))


def movement(before: Column, after: Column) -> Column:
    """What happened to a difference between two reports."""
    return (F.when(before == 0, "OPENED").when(after == 0, "CLOSED")
            .when(F.signum(before) != F.signum(after), "FLIPPED")
            .when(F.abs(after) > F.abs(before), "GROWN")
            .when(F.abs(after) < F.abs(before), "SHRUNK").otherwise("SAME"))


def variance_movements(ledger: DataFrame) -> DataFrame:
    """Per warehouse and report: the SKUs whose difference opened, closed, turned
    round, grew, shrank or stayed, with their balances in the warehouse's last
    earlier report and in this one.

    Each balance stands beside the SKU's last one, which counts if it is from the
    warehouse's last earlier report. One that the next report lacks is closed there.
    """
    none = {"qty": F.lit(0).cast(QTY_SUM_TYPE), "value": F.lit(0).cast(MONEY_SUM_TYPE)}
    of_sku = Window.partitionBy("warehouse", "sku").orderBy("report_date", "snapshot")
    follows = F.lag("snapshot").over(of_sku) == F.col("previous_snapshot")
    closes = ~F.coalesce(F.lead("snapshot").over(of_sku) == F.col("next_snapshot"), F.lit(False))
    earlier = {f"previous_{c}": F.when(follows, F.lag(c).over(of_sku)).otherwise(zero) for c, zero in none.items()}
    now = F.struct("snapshot", "previous_snapshot", "previous_qty", "previous_value", "qty", "value")
    later = F.struct(F.col("next_snapshot").alias("snapshot"), F.col("snapshot").alias("previous_snapshot"),
                     F.col("qty").alias("previous_qty"), F.col("value").alias("previous_value"), none["qty"].alias("qty"), none["value"].alias("value"))
    sums = {"previous_qty": QTY_SUM_TYPE, "previous_value": MONEY_SUM_TYPE, "qty": QTY_SUM_TYPE, "value": MONEY_SUM_TYPE}
    totals = [F.sum(c).cast(t).alias(c) for c, t in sums.items()]
    before, after = F.col("previous_qty"), F.col("qty")
    return (balances(ledger).join(warehouse_reports(ledger), ["warehouse", "snapshot"])
            .withColumns(earlier | {"closes": closes})
            .select("warehouse", F.inline(F.array(now, F.when(F.col("closes"), later))))
            .where("snapshot is not null and previous_snapshot is not null")
            .where((before != 0) | (after != 0))
            .withColumns({"movement": movement(before, after),
                          "side": F.when(F.when(before == 0, after).otherwise(before) > 0, "LOSS").otherwise("FOUND")})
            .groupBy("warehouse", "snapshot", "previous_snapshot", "side", "movement")
            .agg(F.count("*").alias("sku_count"), *totals))


#: Weight of the overall share of resolved differences in that of each kind, in differences.
PRIOR_WEIGHT = 10


def difference_resolution_forecast(ledger: DataFrame, calendar: Calendar) -> DataFrame:
    """The open differences of the last two snapshots with the chance that the next
    report no longer has them; for the earlier one, also whether that came true.

    Differences are of one kind if they were open in a like share of the
    warehouse's earlier reports and have as many lines. The chance is the share of
    that kind that was gone one report later, over the reports up to the row's own.
    Without any earlier report it is a half.
    """
    days = F.broadcast(calendar.to_frame(ledger.sparkSession).drop("report_date"))  # a row per report day
    in_order = Window.partitionBy("warehouse").orderBy("position")
    reports = (warehouse_reports(ledger).select("warehouse", "snapshot").join(days, "snapshot")
               .withColumns({"earlier": F.row_number().over(in_order) - 1,
                             "continued": F.coalesce(F.lead("position").over(in_order) == F.col("position") + 1, F.lit(False))}))
    of_sku = Window.partitionBy("warehouse", "sku").orderBy("position")
    still_open = F.coalesce(F.lead("position").over(of_sku) == F.col("position") + 1, F.lit(False))
    share = (F.row_number().over(of_sku) - 1) / F.greatest("earlier", F.lit(1))
    seen = (balances(ledger).where("sku is not null and qty <> 0").join(reports, ["warehouse", "snapshot"])
            .withColumns({"resolved": F.when(F.col("continued"), ~still_open),
                          "often": F.round(10 * share).cast("int"), "many": F.least("lines", F.lit(5))}))
    latest = len(calendar)
    asked = F.explode(F.array(F.lit(latest - 1), F.lit(latest))).alias("asked")
    kinds = (seen.where("resolved is not null").groupBy("position", "often", "many")
             .agg(F.count("*").alias("n"), F.count_if("resolved").alias("gone"))
             .select("*", asked).where("position < asked").groupBy("asked", "often", "many")
             .agg(F.sum("n").alias("n"), F.sum("gone").alias("gone")))
    overall = kinds.groupBy("asked").agg((F.sum("gone") / F.sum("n")).alias("overall"))
    rate = F.coalesce("overall", F.lit(0.5))
    chance = (F.coalesce("gone", F.lit(0)) + PRIOR_WEIGHT * rate) / (F.coalesce("n", F.lit(0)) + PRIOR_WEIGHT)
    return (seen.where(F.col("position") >= latest - 1).withColumn("asked", F.col("position"))
            .join(F.broadcast(kinds), ["asked", "often", "many"], "left")  # at most 2 * 11 * 5 rows
            .join(F.broadcast(overall), "asked", "left")
            .select("snapshot", "warehouse", "sku", "qty", "resolved", chance.cast("double").alias("chance")))
