"""Properties that hold for any input, checked on generated count lines.

The generated cells are made up for the test: random signed quantities
(including junk text), amounts and a handful of warehouses and SKUs.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from countwise.operators import reconcile as rc, summaries
from countwise.operators.calendar import at_snapshot, collect_calendar, filter_warehouses
from countwise.operators.ledger import ledger_from_lines

QTY = st.one_of(st.integers(-20, 20).map(str), st.sampled_from(["abc", "1,5", "", None, "2.5", "-0.125"]))
AMOUNT = st.one_of(st.integers(-5000, 5000).map(str), st.sampled_from([None, "x"]))
LINE = st.tuples(st.sampled_from([1, 2, 3]), st.sampled_from(["0010", "0020", "none", None, "nan"]),
                 st.sampled_from(["1", "2", "3", None]), QTY, AMOUNT)

FILES = [(1, "01.02.xlsx"), (2, "02.02.xlsx"), (3, "02.02 (1).xlsx")]


def _tables(spark, lines):
    files = spark.createDataFrame(
        [(fid, name, "Depo", ["Depo"], dt.datetime(2025, 2, fid)) for fid, name in FILES],
        "file_id bigint, file_name string, warehouse_header string, headers array<string>, uploaded_at timestamp")
    rows = [(fid, i + 2, wh, sku, "d", "t", "c", qty, "1", amount, dt.datetime(2025, 2, 3))
            for i, (fid, wh, sku, qty, amount) in enumerate(lines)]
    lines_df = spark.createDataFrame(rows, "file_id bigint, row_no bigint, warehouse string, sku string, "
                                           "description string, product_type string, buying_category string, "
                                           "qty string, unit_price string, amount string, loaded_at timestamp")
    return files, lines_df


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(LINE, min_size=1, max_size=30))
def test_split_adds_up_to_net(spark, lines):
    files, lines_df = _tables(spark, lines)
    ledger = ledger_from_lines(files, lines_df, "2025-03-01")
    r = ledger.agg(F.sum("qty").alias("q"), F.sum("loss_qty").alias("l"), F.sum("found_qty").alias("f"),
                   F.sum(F.when(F.col("loss_amount") < 0, 1)).alias("neg_loss"),
                   F.sum(F.when(F.col("found_amount") > 0, 1)).alias("pos_found")).collect()[0]
    assert r.q == r.l + r.f
    assert r.neg_loss is None and r.pos_found is None


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(LINE, min_size=1, max_size=30), st.integers(1, 6))
def test_totals_do_not_depend_on_partitioning(spark, lines, parts):
    files, lines_df = _tables(spark, lines)

    def totals(df):
        ledger = ledger_from_lines(files, df, "2025-03-01")
        latest = at_snapshot(filter_warehouses(ledger), collect_calendar(ledger).latest)
        return summaries.variance_totals(latest).collect()

    assert totals(lines_df) == totals(lines_df.repartition(parts)) == totals(lines_df.orderBy(F.rand(7)))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from([10, 11, 12]), st.sampled_from(["1", "2", None]),
                          st.sampled_from(["a", "b", None]), QTY, AMOUNT), min_size=1, max_size=25))
def test_net_stage_is_base_plus_other(spark, lines):
    files = spark.createDataFrame([(10, 1, "base", 0), (11, 1, "other", 1), (12, 1, "other", 2)],
                                  "file_id bigint, run_id bigint, role string, upload_order int")
    rows = [(fid, i + 2, sku, desc, qty, amount) for i, (fid, sku, desc, qty, amount) in enumerate(lines)]
    lines_df = spark.createDataFrame(rows, "file_id bigint, row_no bigint, sku string, description string, "
                                           "qty string, amount string")
    netted = rc.netted_positions(rc.recon_line_values(files, lines_df)).collect()
    for r in netted:
        assert r.net_qty == r.base_qty + r.other_qty
        assert r.residual_value >= 0


ROW = st.tuples(st.integers(2, 5), st.sampled_from(["a", "b", None]), st.sampled_from(["a", "b", None]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(ROW, min_size=1, max_size=6), min_size=2, max_size=6),
       st.lists(st.booleans(), min_size=6, max_size=6))
def test_reupload_candidates_match_brute_force(spark, contents, same_label):
    from countwise.operators import quality

    # Made-up files: two snapshot labels, contents drawn from a tiny alphabet
    # (so equal sets are common), lines repeated at random.
    names = [("01.02" if same_label[i] else "02.02") + f" v{i}.xlsx" for i in range(len(contents))]
    files = spark.createDataFrame(
        [(i + 1, names[i], "Depo", ["Depo"], dt.datetime(2025, 2, 3, i)) for i in range(len(contents))],
        "file_id bigint, file_name string, warehouse_header string, headers array<string>, uploaded_at timestamp")
    rows = [(i + 1, row_no, wh, sku, "d", "t", "c", "1", "1", "1", dt.datetime(2025, 2, 3))
            for i, content in enumerate(contents) for row_no, wh, sku in content]
    lines = spark.createDataFrame(rows, "file_id bigint, row_no bigint, warehouse string, sku string, "
                                        "description string, product_type string, buying_category string, "
                                        "qty string, unit_price string, amount string, loaded_at timestamp")
    got = sorted((r.file_id, r.original_file_id) for r in quality.reupload_candidates(files, lines).collect())

    # Brute force: equal snapshot and equal set of distinct lines.
    def content_of(i):
        return frozenset(c for c in contents[i])
    expected = []
    for i in range(len(contents)):
        group = [j for j in range(len(contents))
                 if names[j][:5] == names[i][:5] and content_of(j) == content_of(i)]
        original = min(group)  # upload times rise with the index
        if len(group) > 1 and original != i:
            expected.append((i + 1, original + 1))
    assert got == sorted(expected)
