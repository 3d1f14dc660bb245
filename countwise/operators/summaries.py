"""Lost / found summaries of the ledger.

Every summary is a single grouped aggregate: Spark sums partially next to the
scan (map-side combine), so a hot SKU or warehouse costs one partial row per
task rather than a skewed shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.operators.calendar import Calendar, is_snapshot, named
from countwise.operators.filters import FOUND, LOSS, any_nonzero, side_condition, watch_match
from countwise.schema import DEFAULT_WATCHLIST, MONEY_SUM_TYPE, QTY_SUM_TYPE


def _type_of(measure: str):
    return QTY_SUM_TYPE if measure.endswith("qty") else MONEY_SUM_TYPE


def total(measure: str, where: Column | None = None, magnitude: bool = False) -> Column:
    """Sum of ``measure`` (optionally only where ``where`` holds); an empty sum
    is 0 and ``magnitude`` reports its absolute value."""
    c = F.col(measure) if where is None else F.when(where, F.col(measure))
    s = F.coalesce(F.sum(c), F.lit(0)).cast(_type_of(measure))
    return F.abs(s) if magnitude else s


def four_measures(where: Column | None = None, prefix: str = "",
                  found_as_magnitude: bool = True) -> list[Column]:
    """loss_qty, loss_amount, found_qty, found_amount sums."""
    return [
        total("loss_qty", where).alias(f"{prefix}loss_qty"),
        total("loss_amount", where).alias(f"{prefix}loss_amount"),
        total("found_qty", where, found_as_magnitude).alias(f"{prefix}found_qty"),
        total("found_amount", where, found_as_magnitude).alias(f"{prefix}found_amount"),
    ]


def net_measures(where: Column | None = None) -> list[Column]:
    """net_qty and net_amount: raw sums of qty and amount, zero-quantity lines
    included, so net_amount need not equal the split values."""
    q = F.col("qty") if where is None else F.when(where, F.col("qty"))
    a = F.col("amount") if where is None else F.when(where, F.col("amount"))
    return [F.coalesce(F.sum(q), F.lit(0)).cast(QTY_SUM_TYPE).alias("net_qty"),
            F.coalesce(F.sum(a), F.lit(0)).cast(MONEY_SUM_TYPE).alias("net_amount")]


def variance_totals(latest: DataFrame) -> DataFrame:
    """One row: the four measures over the latest rows, finds as magnitudes."""
    return latest.agg(*four_measures())


def warehouse_summary(latest: DataFrame) -> DataFrame:
    """The four measures per named warehouse, finds as magnitudes."""
    return latest.where(named()).groupBy("warehouse").agg(*four_measures())


def watchlist_series(active: DataFrame, watchlist: list[str] = DEFAULT_WATCHLIST) -> DataFrame:
    """Net and split variance per watched product-type spelling and snapshot."""
    return (active.where(watch_match(watchlist))
            .groupBy("product_type", "snapshot", "report_date")
            .agg(*net_measures(),
                 total("loss_qty").alias("loss_qty"),
                 total("found_qty").alias("found_qty"),
                 total("loss_amount").alias("loss_amount"),
                 total("found_amount").alias("found_amount")))


def _side_by_side(active: DataFrame, calendar: Calendar, key: Column) -> DataFrame:
    """prev_* and latest measures per ``key`` in one aggregate over the two
    snapshots (the previous snapshot may be missing: its sums are then 0)."""
    prev = is_snapshot(calendar.previous)
    last = is_snapshot(calendar.latest)
    return (active.where(prev | last)
            .groupBy(key.alias("_key"))
            .agg(*four_measures(prev, "prev_"), *four_measures(last)))


def watchlist_day_over_day(active: DataFrame, calendar: Calendar,
                           watchlist: list[str] = DEFAULT_WATCHLIST) -> DataFrame:
    """One row per watch item, in list order: the four measures of the
    previous and the latest snapshot side by side, all spellings merged."""
    spark = active.sparkSession
    items = spark.createDataFrame(
        [(i + 1, w, w.lower()) for i, w in enumerate(watchlist)],
        "position int, product_type string, _key string")
    sums = _side_by_side(active.where(watch_match(watchlist)), calendar,
                         F.lower(F.col("product_type")))
    cols = [c for c in sums.columns if c != "_key"]
    # The item list is a parameter of a handful of rows; the aggregate has at
    # most one row per item, so this join is tiny on both sides.
    joined = items.join(sums, "_key", "left")
    return (joined.select("position", "product_type",
                          *[F.coalesce(F.col(c), F.lit(0)).cast(_type_of(c)).alias(c) for c in cols])
            .orderBy("position"))


def day_over_day(active: DataFrame, calendar: Calendar, key: Column, key_name: str) -> DataFrame:
    """Previous vs latest measures for every value of ``key`` with rows in
    either snapshot."""
    return _side_by_side(active, calendar, key).withColumnRenamed("_key", key_name)


def day_over_day_all_types(active: DataFrame, calendar: Calendar) -> DataFrame:
    """Previous vs latest per lower-cased product type (case variants merge)."""
    return day_over_day(active.where(F.col("product_type").isNotNull()), calendar,
                        F.lower(F.col("product_type")), "type_key")


def warehouse_day_over_day(active: DataFrame, calendar: Calendar) -> DataFrame:
    """Previous vs latest per named warehouse."""
    return day_over_day(active.where(named()), calendar, F.col("warehouse"), "warehouse")


def warehouse_category_day_over_day(active: DataFrame, calendar: Calendar) -> DataFrame:
    """Previous vs latest measures per named warehouse and buying category,
    to see which category moved a warehouse's totals."""
    rows = active.where(named() & F.col("buying_category").isNotNull())
    key = F.struct(F.col("warehouse").alias("warehouse"), F.col("buying_category").alias("buying_category"))
    out = _side_by_side(rows, calendar, key)
    return out.select("_key.warehouse", "_key.buying_category", *[c for c in out.columns if c != "_key"])


def watchlist_sku_summary(latest: DataFrame, watchlist: list[str] = DEFAULT_WATCHLIST) -> DataFrame:
    """Lost, found and net quantity and net value per watched (type, SKU,
    description); finds keep their sign; all-zero groups are dropped."""
    return (latest.where(watch_match(watchlist)
                         & F.col("product_type").isNotNull()
                         & F.col("description").isNotNull())
            .groupBy("product_type", "sku", "description")
            .agg(total("loss_qty").alias("loss_qty"),
                 total("found_qty").alias("found_qty"),
                 *net_measures())
            .where(any_nonzero("loss_qty", "found_qty", "net_qty")))


def category_amounts(latest: DataFrame) -> DataFrame:
    """Lost value (side LOSS) and found magnitude (side FOUND) per buying
    category.  Rows are admitted by amount, so a zero or null amount never
    admits a row.  One aggregate computes both sides."""
    loss_in = side_condition(LOSS, "loss_amount")
    found_in = side_condition(FOUND, "found_amount")
    sums = (latest.where(F.col("buying_category").isNotNull() & (loss_in | found_in))
            .groupBy("buying_category")
            .agg(F.sum(F.when(loss_in, F.col("loss_amount"))).cast(MONEY_SUM_TYPE).alias(LOSS),
                 F.sum(F.when(found_in, -F.col("found_amount"))).cast(MONEY_SUM_TYPE).alias(FOUND)))
    return (sums.unpivot("buying_category", [LOSS, FOUND], "side", "amount")
            .where(F.col("amount").isNotNull())
            .select("side", "buying_category", "amount"))


def warehouse_snapshot_series(active: DataFrame) -> DataFrame:
    """Split and net measures per named warehouse and snapshot."""
    return (active.where(named())
            .groupBy("warehouse", "snapshot", "report_date")
            .agg(*four_measures(), *net_measures()))


def category_snapshot_series(active: DataFrame) -> DataFrame:
    """Lost, found and net value per buying category and snapshot."""
    return (active.where(F.col("buying_category").isNotNull())
            .groupBy("buying_category", "snapshot", "report_date")
            .agg(total("loss_amount").alias("loss_amount"),
                 total("found_amount", magnitude=True).alias("found_amount"),
                 net_measures()[1]))


def type_category_matrix(latest: DataFrame) -> DataFrame:
    """The four measures and net value per (product type, buying category)."""
    return (latest.where(F.col("product_type").isNotNull() & F.col("buying_category").isNotNull())
            .groupBy("product_type", "buying_category")
            .agg(*four_measures(), net_measures()[1]))


def warehouse_sku_totals(latest: DataFrame) -> DataFrame:
    """The four signed measures per (named warehouse, SKU, description, type);
    rows without description or type are left out, a null SKU is a group."""
    return (latest.where(named() & F.col("description").isNotNull() & F.col("product_type").isNotNull())
            .groupBy("warehouse", "sku", "description", "product_type")
            .agg(total("loss_qty").alias("loss_qty"), total("loss_amount").alias("loss_amount"),
                 total("found_qty").alias("found_qty"), total("found_amount").alias("found_amount")))


def variance_at_list_price(latest: DataFrame, materials: DataFrame) -> DataFrame:
    """Per warehouse: reported value and value at list price of what was lost
    and found. Rows of one warehouse and SKU are summed before they meet the
    material master, so a frequent SKU is one row in the join."""
    moved = F.col("qty") != 0
    per_sku = latest.groupBy("warehouse", "sku").agg(
        *(F.sum(c).alias(c) for c in ("loss_qty", "found_qty", "loss_amount", "found_amount")),
        F.count_if(moved & (F.col("amount") == 0)).alias("unvalued_lines"), F.count_if(moved).alias("moved_lines"))
    priced = per_sku.join(materials.select("sku", F.col("list_price").cast("double").alias("price")), "sku", "left")

    def at_list(column: str) -> Column:
        return F.coalesce(F.sum(F.col(column).cast("double") * F.col("price")), F.lit(0.0))

    return priced.groupBy("warehouse").agg(
        total("loss_amount").alias("loss_amount"), total("found_amount", None, True).alias("found_amount"),
        at_list("loss_qty").alias("list_loss_amount"), F.abs(at_list("found_qty")).alias("list_found_amount"),
        F.sum("unvalued_lines").alias("unvalued_lines"),
        F.coalesce(F.sum(F.when(F.col("price").isNull(), F.col("moved_lines"))), F.lit(0)).alias("unpriced_lines"))
