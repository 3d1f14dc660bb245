"""The SKU trend: each SKU's variance across every snapshot of the calendar.

Plan shape, per trend: the ledger is joined to the calendar (small; one
row per report day) for each row's snapshot position, summed per (key,
position) with map-side partial aggregation, then regrouped per key into one
map of at most ``len(calendar)`` entries.  Quantities and prices become
fixed-length arrays in calendar order with gaps as 0.  Two shuffles, both of
already-aggregated rows; no group ever holds raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.functions.labels import classify_status, snapshot_delta
from countwise.operators.calendar import Calendar, filter_warehouses, is_snapshot
from countwise.schema import MONEY_SUM_TYPE, QTY_SUM_TYPE

KEY = ["product_type", "sku", "description"]


def trend_base(ledger: DataFrame, warehouses: list[str] | str | None = None) -> DataFrame:
    """Ledger rows of the chosen warehouses that have a type and description."""
    return (filter_warehouses(ledger, warehouses)
            .where(F.col("product_type").isNotNull() & F.col("description").isNotNull()))


def _calendar_positions(base: DataFrame, calendar: Calendar) -> DataFrame:
    positions = calendar.to_frame(base.sparkSession).select("snapshot", "position")
    return base.join(F.broadcast(positions), "snapshot")  # a row per report day


def _mean_price():
    """Plain mean of the non-null unit prices: an exact decimal sum divided
    once in double, so the result does not depend on partitioning."""
    n = F.count("unit_price")
    return F.when(n > 0, F.sum("unit_price").cast("double") / n)


def trend_state(base: DataFrame, calendar: Calendar, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (by, key): ``quantities`` and ``mean_prices`` arrays in calendar
    order (gaps 0) and ``peak_price``, the highest per-snapshot mean price."""
    cells = (_calendar_positions(base, calendar)
             .groupBy(*by, *KEY, "position")
             .agg(F.sum("qty").alias("qty"), _mean_price().alias("mean_price")))
    return _state_of(cells, calendar, by)


def _state_of(cells: DataFrame, calendar: Calendar, by: tuple[str, ...] = ()) -> DataFrame:
    """The trend state from one row per (by, key, position)."""
    n = max(len(calendar), 1)
    keys = [*by, *KEY]
    per_key = (cells.groupBy(*keys)
               .agg(F.map_from_entries(F.collect_list(
                   F.struct("position", F.struct("qty", "mean_price")))).alias("_cells")))
    steps = F.sequence(F.lit(1), F.lit(n))
    zero_qty = F.lit(0).cast(QTY_SUM_TYPE)
    quantities = F.transform(steps, lambda i: F.coalesce(
        F.try_element_at(F.col("_cells"), i).getField("qty").cast(QTY_SUM_TYPE), zero_qty))
    prices = F.transform(steps, lambda i: F.coalesce(
        F.try_element_at(F.col("_cells"), i).getField("mean_price"), F.lit(0.0)))
    state = (per_key.select(*keys, quantities.alias("quantities"), prices.alias("mean_prices"))
             .withColumn("peak_price", F.array_max("mean_prices")))
    if len(calendar) == 0:
        state = state.where(F.lit(False))
    return state


def add_trend_measures(state: DataFrame, calendar: Calendar) -> DataFrame:
    """first / latest quantity, change, status and open value of each key."""
    n = max(len(calendar), 1)
    first = F.element_at("quantities", 1)
    latest = F.element_at("quantities", n)
    delta = snapshot_delta(first, latest, single_snapshot=len(calendar) <= 1)
    return (state
            .withColumn("first_qty", first)
            .withColumn("latest_qty", latest)
            .withColumn("delta_qty", delta.cast(QTY_SUM_TYPE))
            .withColumn("status", classify_status(F.col("latest_qty"), F.col("delta_qty")))
            .withColumn("current_value", F.col("latest_qty").cast("double") * F.col("peak_price")))


TREND_COLUMNS = [*KEY, "quantities", "first_qty", "latest_qty", "delta_qty", "status", "current_value"]


def sku_trend(ledger: DataFrame, calendar: Calendar, warehouses: list[str] | str | None = None,
              by: tuple[str, ...] = ()) -> DataFrame:
    """Per key: quantities in calendar order, change from the first to the
    latest snapshot, status and open value, for keys still open or changed.

    The calendar is the whole ledger's, fixed before the warehouse filter, so
    a warehouse missing from a snapshot simply shows 0 there.
    """
    return _open_or_changed(trend_state(trend_base(ledger, warehouses), calendar, by), calendar, by)


#: Most rows that the list of open keys can have. It is broadcast, so this keeps it
#: under roughly 100 MB however many keys there are.
OPEN_KEY_BUCKETS = 2_000_000


def open_at_either_end(ledger: DataFrame, calendar: Calendar, by: tuple[str, ...] = ()) -> DataFrame:
    """Ledger rows without those of keys that can't be in the trend, as they have no
    quantity in the first and the latest snapshot.

    Keys are told apart by a bucket of their hash only. A few others stay for that,
    which the trend drops later; none of the trend's own rows is lost.
    """
    bucket = F.pmod(F.xxhash64(*by, *KEY), F.lit(OPEN_KEY_BUCKETS)).alias("bucket")
    ends = ledger.where((is_snapshot(calendar.first) | is_snapshot(calendar.latest)) & (F.col("qty") != 0))
    return (ledger.withColumn("bucket", bucket)
            .join(F.broadcast(ends.select(bucket).distinct()), "bucket", "left_semi").drop("bucket"))


def _open_or_changed(state: DataFrame, calendar: Calendar, by: tuple[str, ...] = ()) -> DataFrame:
    trend = add_trend_measures(state, calendar)
    return (trend.where((F.col("latest_qty") != 0) | (F.col("delta_qty") != 0))
            .select(*by, *TREND_COLUMNS))


def daily_sums(base: DataFrame) -> DataFrame:
    """What the trend needs of each key and snapshot, in a form that adds up over
    files: summed quantity, summed unit price and the number of prices."""
    return (base.groupBy(*KEY, "snapshot").agg(
        F.sum("qty").cast(QTY_SUM_TYPE).alias("qty"), F.sum("unit_price").cast(MONEY_SUM_TYPE).alias("price_sum"),
        F.count("unit_price").alias("prices")))


def trend_of_sums(sums: DataFrame, calendar: Calendar) -> DataFrame:
    """The SKU trend from daily sums, in any number of parts per snapshot."""
    price = F.try_divide(F.sum("price_sum").cast("double"), F.sum("prices"))
    cells = (_calendar_positions(sums, calendar).groupBy(*KEY, "position")
             .agg(F.sum("qty").alias("qty"), price.alias("mean_price")))
    return _open_or_changed(_state_of(cells, calendar), calendar)


def trend_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each key's latest quantity, change, status and value in two trends, null
    where a trend lacks the key."""
    measures = {"latest_qty": "latest_qty", "delta_qty": "delta_qty", "status": "status", "current_value": "value"}
    before = old.select(*(F.col(k).alias(f"_{k}") for k in KEY), *(F.col(m).alias(f"old_{name}") for m, name in measures.items()))
    same = F.lit(True)
    for k in KEY:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    # Only the SKU of a trend row may be null, so its product type tells whether there is one.
    keys = [F.when(F.col("product_type").isNotNull(), F.col(k)).otherwise(F.col(f"_{k}")).alias(k) for k in KEY]
    return (new.select(*KEY, *measures).join(before, same, "full_outer")
            .select(*keys, *(f"old_{name}" for name in measures.values()), *measures))


def order_trend(trend: DataFrame) -> DataFrame:
    """Export order: trend rows by open value descending, total row last."""
    cols = trend.columns
    is_total = F.col("is_total") if "is_total" in cols else F.lit(False)
    return trend.orderBy(is_total.asc(), F.col("current_value").desc(),
                         *[F.col(k).asc_nulls_first() for k in KEY])


def _qty_sum(column: str) -> Column:
    """Sum of a trend quantity, kept at the trend's decimal type."""
    return F.sum(column).cast(QTY_SUM_TYPE).alias(column)


def trend_total(trend: DataFrame) -> DataFrame:
    """Grand totals of the trend; no row at all when the trend is empty."""
    return (trend.agg(F.count(F.lit(1)).alias("row_count"),
                      _qty_sum("first_qty"), _qty_sum("latest_qty"), _qty_sum("delta_qty"),
                      F.sum("current_value").alias("current_value"))
            .where(F.col("row_count") > 0))


def append_total(trend: DataFrame, calendar: Calendar) -> DataFrame:
    """Trend rows plus a final 'TOTAL' row of first, latest, change and value.

    With a one-snapshot calendar the total's latest quantity stays null.
    """
    totals = trend_total(trend)
    latest = F.col("latest_qty") if len(calendar) > 1 else F.lit(None).cast(QTY_SUM_TYPE)
    total_row = totals.select(
        F.lit("TOTAL").alias("product_type"), F.lit("-").alias("sku"), F.lit("-").alias("description"),
        F.lit(None).cast("array<decimal(28,3)>").alias("quantities"),
        F.col("first_qty"), latest.alias("latest_qty"), F.col("delta_qty"),
        F.lit(None).cast("string").alias("status"), F.col("current_value"),
        F.lit(True).alias("is_total"))
    return (trend.select(*TREND_COLUMNS).withColumn("is_total", F.lit(False))
            .unionByName(total_row))


def filter_facets(trend: DataFrame, types: list[str] | None = None,
                  statuses: list[str] | None = None, skus: list[str] | None = None) -> DataFrame:
    """Keep trend rows in every non-empty selection (empty means no filter)."""
    for column, values in (("product_type", types), ("status", statuses), ("sku", skus)):
        if values:
            trend = trend.where(F.col(column).isin(list(values)))
    return trend


def snapshot_pivot(base: DataFrame, calendar: Calendar) -> DataFrame:
    """Long form: one row per (key, calendar snapshot) with summed quantity and
    mean unit price, 0 for snapshots the key lacks."""
    state = trend_state(base, calendar)
    cal = calendar.to_frame(base.sparkSession)
    cells = state.select(*KEY, F.posexplode(F.arrays_zip("quantities", "mean_prices")).alias("_pos", "_cell"))
    return (cells.withColumn("position", (F.col("_pos") + 1).cast("int"))
            .join(cal, "position")
            .select(*KEY, "snapshot", "report_date",
                    F.col("_cell.quantities").alias("qty"),
                    F.col("_cell.mean_prices").alias("mean_price")))


def sku_peak_price(base: DataFrame, calendar: Calendar) -> DataFrame:
    """Highest per-snapshot mean price per key (snapshots without rows count
    as 0); it values the open variance and is not the latest price."""
    return trend_state(base, calendar).select(*KEY, "peak_price")


def trend_severity(trend: DataFrame) -> DataFrame:
    """0.1 + 0.4 * value / extreme, the extreme being the largest positive
    (or most negative) open value; null for resolved and zero-value rows.

    The two extremes come from one scalar subquery over the same trend, so
    no row is broadcast and no single-partition window is needed.
    """
    extremes = trend.select(F.struct(F.max("current_value").alias("max_pos"),
                                     F.min("current_value").alias("min_neg")).alias("e"))
    e = extremes.scalar()
    v = F.col("current_value")
    severity = (F.when((F.col("status") == "RESOLVED") | (v == 0), F.lit(None).cast("double"))
                .when(v > 0, 0.1 + 0.4 * v / e.getField("max_pos"))
                .when(v < 0, 0.1 + 0.4 * v / e.getField("min_neg")))
    return trend.select(*KEY, "current_value", severity.alias("severity"))


def trend_status_summary(trend: DataFrame) -> DataFrame:
    """SKU count, change, latest quantity and open value per status."""
    return (trend.groupBy("status")
            .agg(F.count(F.lit(1)).alias("sku_count"),
                 _qty_sum("delta_qty"), _qty_sum("latest_qty"),
                 F.sum("current_value").alias("current_value")))


def trend_type_summary(trend: DataFrame) -> DataFrame:
    """Rows per status and open value per raw product type."""
    def rows(status: str) -> Column:
        return F.count(F.when(F.col("status") == status, 1))
    return (trend.groupBy("product_type")
            .agg(rows("LOSS").alias("loss_rows"), rows("FOUND").alias("found_rows"),
                 rows("RESOLVED").alias("resolved_rows"), rows("STABLE").alias("stable_rows"),
                 _qty_sum("latest_qty"),
                 F.sum("current_value").alias("current_value")))


def wide_column_names(calendar: Calendar) -> list[str]:
    """qty_<yyyyMMdd> per snapshot in calendar order; a later label on the same
    date gets a numeric suffix."""
    names, seen = [], {}
    for s in calendar.snapshots:
        base = f"qty_{s.report_date:%Y%m%d}"
        seen[base] = seen.get(base, 0) + 1
        names.append(base if seen[base] == 1 else f"{base}_{seen[base]}")
    return names


def spread_wide(with_total: DataFrame, calendar: Calendar) -> DataFrame:
    """One quantity column per snapshot; on the total row the first and the
    latest columns carry the totals and the middle ones stay null."""
    names = wide_column_names(calendar)
    n = len(names)
    cols = []
    for i, name in enumerate(names):
        trend_value = F.element_at("quantities", i + 1)
        if i == 0:
            total_value = F.col("first_qty")
        elif i == n - 1:
            total_value = F.col("latest_qty")
        else:
            total_value = F.lit(None).cast(QTY_SUM_TYPE)
        cols.append(F.when(F.col("is_total"), total_value).otherwise(trend_value).alias(name))
    return with_total.select(*KEY, *cols, "delta_qty", "status", "current_value", "is_total")


def warehouse_snapshot_gaps(active: DataFrame, calendar: Calendar) -> DataFrame:
    """(selectable warehouse, calendar snapshot) pairs without any ledger row.

    Per warehouse the snapshots present are gathered as a set of positions
    (at most one per report day) and subtracted from the full calendar, so no
    warehouse x snapshot product is ever materialised beyond the answer.
    """
    n = len(calendar)
    if n == 0:
        return active.sparkSession.createDataFrame([], "warehouse string, snapshot string, report_date date")
    present = (_calendar_positions(active.select("warehouse", "snapshot"), calendar)
               .groupBy("warehouse").agg(F.collect_set("position").alias("_present")))
    missing = present.select("warehouse", F.explode(
        F.array_except(F.sequence(F.lit(1), F.lit(n)), F.col("_present"))).alias("position"))
    cal = calendar.to_frame(active.sparkSession)
    return missing.join(cal, "position").select("warehouse", "snapshot", "report_date")


def sku_open_streak(ledger: DataFrame, calendar: Calendar, warehouses: list[str] | str | None = None) -> DataFrame:
    """For every trend key still open in the latest snapshot: how many
    consecutive snapshots, ending with the latest, show a non-zero quantity,
    and the snapshot where that run began.

    Works on the per-key quantity arrays of the trend (at most one entry per
    report day), so it adds no shuffle beyond the trend's own two.
    """
    n = max(len(calendar), 1)
    state = trend_state(trend_base(ledger, warehouses), calendar)
    q = F.col("quantities")
    last_zero = F.aggregate(F.sequence(F.lit(1), F.lit(n)), F.lit(0),
                            lambda acc, i: F.when(F.element_at(q, i) == 0, i).otherwise(acc))
    streaks = (state.withColumn("latest_qty", F.element_at(q, n))
               .where(F.col("latest_qty") != 0)
               .withColumn("open_snapshots", (F.lit(n) - last_zero).cast("int"))
               .withColumn("position", (last_zero + 1).cast("int")))
    cal = (calendar.to_frame(ledger.sparkSession)
                      .withColumnRenamed("snapshot", "open_since")
                      .withColumnRenamed("report_date", "open_since_date"))
    return (streaks.join(cal, "position")
            .select(*KEY, "latest_qty", "open_snapshots", "open_since", "open_since_date"))
