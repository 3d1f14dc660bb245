"""DuckDB statements of what the report jobs return.

Each constant states one report in plain SQL over the input tables, registered
as views under their table names.  They are executable specifications used by
the tests to check the Spark jobs; they are never run by the jobs themselves.
The statements follow the jobs' default parameters (as_of 2025-03-01, the
default watchlist, all selectable warehouses).
"""

from __future__ import annotations

import datetime as dt

from countwise.functions.parsing import NUMBER_BODY
from countwise.schema import DEFAULT_AS_OF, DEFAULT_WATCHLIST, REQUIRED_HEADERS


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _num(cell: str, dtype: str, zero: bool = True) -> str:
    parsed = f"CASE WHEN regexp_full_match({cell}, '{NUMBER_BODY}') THEN TRY_CAST({cell} AS {dtype}) END"
    return f"COALESCE({parsed}, 0)" if zero else parsed


def _strip_float(cell: str) -> str:
    return f"CASE WHEN {cell} LIKE '%.0' THEN left({cell}, length({cell}) - 2) ELSE {cell} END"


def _plain_lower(cell: str) -> str:
    # Plain Unicode lower-casing maps 'İ' to 'i' + combining dot above (two
    # code points); DuckDB maps it to a bare 'i', so spell that case out.
    return f"lower(replace({cell}, 'İ', 'i' || chr(775)))"


def ledger_sql(as_of: str = DEFAULT_AS_OF) -> str:
    """CTEs: files_dated, ledger, calendar, latest_snap, prev_snap, active,
    latest, previous."""
    year = dt.date.fromisoformat(as_of).year
    return f"""
WITH files_labelled AS (
    SELECT *, substr(replace(file_name, '.xlsx', ''), 1, 5) AS snapshot FROM count_files
), files_parsed AS (
    SELECT *,
           CAST(try_strptime(snapshot || '.{year}', '%d.%m.%Y') AS DATE) AS d_this,
           CAST(try_strptime(snapshot || '.{year - 1}', '%d.%m.%Y') AS DATE) AS d_last
    FROM files_labelled
), files_dated AS (
    SELECT file_id, file_name, warehouse_header, headers, uploaded_at, snapshot,
           CASE WHEN d_this IS NOT NULL AND d_this <= DATE '{as_of}' THEN d_this
                WHEN d_last IS NOT NULL THEN d_last
                ELSE DATE '1900-01-01' END AS report_date
    FROM files_parsed
), parsed AS (
    SELECT l.file_id, l.row_no, f.snapshot, f.report_date,
           {_strip_float('l.warehouse')} AS warehouse,
           {_strip_float('l.sku')} AS sku,
           l.description, l.product_type, l.buying_category,
           {_num('l.qty', 'DECIMAL(18,3)')} AS qty,
           {_num('l.unit_price', 'DECIMAL(18,2)', zero=False)} AS unit_price,
           {_num('l.amount', 'DECIMAL(18,2)')} AS amount,
           l.loaded_at
    FROM count_lines l LEFT JOIN files_dated f USING (file_id)
), ledger AS (
    SELECT file_id, row_no, snapshot, report_date, warehouse, sku, description,
           product_type, buying_category, qty, unit_price, amount,
           CASE WHEN qty > 0 THEN qty ELSE 0 END AS loss_qty,
           CASE WHEN qty < 0 THEN qty ELSE 0 END AS found_qty,
           CASE WHEN qty > 0 THEN abs(amount) ELSE 0 END AS loss_amount,
           CASE WHEN qty < 0 THEN -abs(amount) ELSE 0 END AS found_amount
    FROM parsed
), calendar AS (
    SELECT snapshot, report_date,
           row_number() OVER (ORDER BY report_date, snapshot) AS position,
           count(*) OVER () AS n
    FROM (SELECT DISTINCT snapshot, report_date FROM ledger WHERE snapshot IS NOT NULL)
), latest_snap AS (
    SELECT snapshot, report_date FROM calendar WHERE position = n
), prev_snap AS (
    SELECT snapshot, report_date FROM calendar WHERE position = n - 1
), active AS (
    SELECT * FROM ledger WHERE warehouse IS NOT NULL AND lower(warehouse) <> 'nan'
), latest AS (
    SELECT a.* FROM active a JOIN latest_snap USING (snapshot, report_date)
), previous AS (
    SELECT a.* FROM active a JOIN prev_snap USING (snapshot, report_date)
)"""


LEDGER = ledger_sql()

NAMED = "lower(warehouse) NOT IN ('nan', 'none')"
WATCH_KEYS = ", ".join(_quote(w.lower()) for w in DEFAULT_WATCHLIST)
WATCH_MATCH = f"{_plain_lower('product_type')} IN ({WATCH_KEYS})"


def _four(prefix: str = "", where: str | None = None) -> str:
    def s(col: str) -> str:
        expr = col if where is None else f"CASE WHEN {where} THEN {col} END"
        return f"COALESCE(sum({expr}), 0)"
    return (f"{s('loss_qty')} AS {prefix}loss_qty, {s('loss_amount')} AS {prefix}loss_amount, "
            f"abs({s('found_qty')}) AS {prefix}found_qty, abs({s('found_amount')}) AS {prefix}found_amount")


NET = "COALESCE(sum(qty), 0) AS net_qty, COALESCE(sum(amount), 0) AS net_amount"

BUILD_LEDGER_SQL = LEDGER + "\nSELECT * FROM ledger"

REFRESH_LEDGER_PARTITIONS_SQL = LEDGER + """
, touched AS (
    SELECT DISTINCT report_date FROM files_dated WHERE uploaded_at > TIMESTAMP '2025-01-15 00:00:00'
)
SELECT t.report_date,
       (SELECT count(*) FROM files_dated f WHERE f.report_date = t.report_date) AS file_count,
       (SELECT count(*) FROM ledger l WHERE l.report_date = t.report_date) AS line_count
FROM touched t"""

_REQUIRED = "[" + ", ".join(_quote(h) for h in REQUIRED_HEADERS) + "]"
COUNT_FILE_CHECK_SQL = LEDGER + f"""
, stripped AS (
    SELECT file_id, list_transform(headers, lambda h: regexp_replace(h, '^\\s+|\\s+$', '', 'g')) AS hs
    FROM count_files
), counts AS (
    SELECT file_id, count(*) AS line_count FROM count_lines GROUP BY file_id
)
SELECT f.file_id, f.file_name, f.snapshot, f.report_date,
       list_filter(s.hs, lambda h: lower(h) LIKE '%depo%' OR lower(h) LIKE '%plant%'
                            OR lower(h) LIKE '%tesis%' OR lower(h) LIKE '%lokasyon%')[1] AS warehouse_column,
       list_filter({_REQUIRED}, lambda r: NOT list_contains(s.hs, r)) AS missing_headers,
       COALESCE(c.line_count, 0) AS line_count
FROM files_dated f JOIN stripped s USING (file_id) LEFT JOIN counts c USING (file_id)"""

SNAPSHOT_CALENDAR_SQL = LEDGER + """
SELECT snapshot, report_date, position,
       position = 1 AS is_first,
       (n > 1 AND position = n - 1) AS is_previous,
       position = n AS is_latest
FROM calendar"""

MEASURE_CELL_QUARANTINE_SQL = f"""
SELECT DISTINCT file_id, row_no, column_name, raw_value FROM (
    SELECT file_id, row_no, 'qty' AS column_name, qty AS raw_value FROM count_lines
    UNION ALL SELECT file_id, row_no, 'unit_price', unit_price FROM count_lines
    UNION ALL SELECT file_id, row_no, 'amount', amount FROM count_lines
)
WHERE raw_value IS NOT NULL AND NOT regexp_full_match(raw_value, '{NUMBER_BODY}')"""

WAREHOUSE_CODE_MAP_SQL = f"""
SELECT raw_warehouse, warehouse,
       COALESCE(warehouse IS NOT NULL AND lower(warehouse) <> 'nan', false) AS selectable,
       COALESCE(warehouse IS NOT NULL AND lower(warehouse) NOT IN ('nan', 'none'), false) AS named,
       line_count
FROM (SELECT warehouse AS raw_warehouse, {_strip_float('warehouse')} AS warehouse, count(*) AS line_count
      FROM count_lines GROUP BY ALL)"""

SKU_KEY_MAP_SQL = f"""
WITH forms AS (
    SELECT 'count' AS source, sku AS raw_sku, count(*) AS line_count FROM count_lines
    WHERE sku IS NOT NULL GROUP BY sku
    UNION ALL
    SELECT 'recon', sku, count(*) FROM recon_lines WHERE sku IS NOT NULL GROUP BY sku
), keyed AS (
    SELECT source, raw_sku, {_strip_float('raw_sku')} AS sku, line_count FROM forms
)
SELECT k.source, k.raw_sku, k.sku,
       EXISTS (SELECT 1 FROM materials m WHERE m.sku = k.sku) AS in_master, k.line_count
FROM keyed k WHERE k.sku <> k.raw_sku"""

_WATCH_ITEMS = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, {_quote(w)} AS watch_item, {_quote(w.lower())} AS k"
    for i, w in enumerate(DEFAULT_WATCHLIST))

WATCHLIST_TYPE_VARIANTS_SQL = LEDGER + f"""
, items AS ({_WATCH_ITEMS})
SELECT i.position, i.watch_item, a.product_type, a.line_count
FROM items i JOIN (SELECT product_type, count(*) AS line_count FROM active
                   WHERE product_type IS NOT NULL GROUP BY product_type) a
  ON {_plain_lower('a.product_type')} = i.k"""

SNAPSHOT_FILE_INVENTORY_SQL = LEDGER + """
SELECT c.snapshot, c.report_date,
       (SELECT count(*) FROM files_dated f WHERE f.snapshot = c.snapshot) AS file_count,
       (SELECT count(*) FROM ledger l WHERE l.snapshot = c.snapshot) AS line_count,
       (SELECT count(DISTINCT warehouse) FROM active a WHERE a.snapshot = c.snapshot) AS warehouse_count,
       (SELECT min(uploaded_at) FROM files_dated f WHERE f.snapshot = c.snapshot) AS first_upload,
       (SELECT max(uploaded_at) FROM files_dated f WHERE f.snapshot = c.snapshot) AS last_upload
FROM calendar c"""

VARIANCE_TOTALS_SQL = LEDGER + f"\nSELECT {_four()} FROM latest"

WAREHOUSE_SUMMARY_SQL = LEDGER + f"\nSELECT warehouse, {_four()} FROM latest WHERE {NAMED} GROUP BY warehouse"

WAREHOUSE_SUMMARY_FORMATTED_SQL = LEDGER + f"""
, s AS (SELECT warehouse, {_four()} FROM latest WHERE {NAMED} GROUP BY warehouse)
SELECT warehouse,
       format('{{:,.0f}}', loss_qty::DOUBLE) AS loss_qty_text,
       CASE WHEN loss_amount >= 1000000 THEN printf('%.1fM', loss_amount::DOUBLE / 1000000)
            WHEN loss_amount >= 1000 THEN printf('%.1fK', loss_amount::DOUBLE / 1000)
            ELSE printf('%.0f', loss_amount::DOUBLE) END AS loss_amount_text,
       format('{{:,.0f}}', found_qty::DOUBLE) AS found_qty_text,
       CASE WHEN found_amount >= 1000000 THEN printf('%.1fM', found_amount::DOUBLE / 1000000)
            WHEN found_amount >= 1000 THEN printf('%.1fK', found_amount::DOUBLE / 1000)
            ELSE printf('%.0f', found_amount::DOUBLE) END AS found_amount_text
FROM s"""

WATCHLIST_SERIES_SQL = LEDGER + f"""
SELECT product_type, snapshot, report_date, {NET},
       COALESCE(sum(loss_qty), 0) AS loss_qty, COALESCE(sum(found_qty), 0) AS found_qty,
       COALESCE(sum(loss_amount), 0) AS loss_amount, COALESCE(sum(found_amount), 0) AS found_amount
FROM active WHERE {WATCH_MATCH}
GROUP BY product_type, snapshot, report_date"""

_PREV = "(snapshot, report_date) IN (SELECT (snapshot, report_date) FROM prev_snap)"
_LAST = "(snapshot, report_date) IN (SELECT (snapshot, report_date) FROM latest_snap)"

WATCHLIST_DAY_OVER_DAY_SQL = LEDGER + f"""
, items AS ({_WATCH_ITEMS})
, two AS (
    SELECT *, {_plain_lower('product_type')} AS k,
           EXISTS (SELECT 1 FROM prev_snap p
                   WHERE p.snapshot = active.snapshot AND p.report_date = active.report_date) AS is_prev,
           EXISTS (SELECT 1 FROM latest_snap p
                   WHERE p.snapshot = active.snapshot AND p.report_date = active.report_date) AS is_last
    FROM active WHERE {WATCH_MATCH}
), sums AS (
    SELECT k, {_four('prev_', 'is_prev')}, {_four('', 'is_last')} FROM two GROUP BY k
)
SELECT i.position, i.watch_item AS product_type,
       COALESCE(prev_loss_qty, 0) AS prev_loss_qty, COALESCE(prev_loss_amount, 0) AS prev_loss_amount,
       COALESCE(prev_found_qty, 0) AS prev_found_qty, COALESCE(prev_found_amount, 0) AS prev_found_amount,
       COALESCE(loss_qty, 0) AS loss_qty, COALESCE(loss_amount, 0) AS loss_amount,
       COALESCE(found_qty, 0) AS found_qty, COALESCE(found_amount, 0) AS found_amount
FROM items i LEFT JOIN sums s ON s.k = i.k"""


def _day_over_day(key_expr: str, key_name: str, where: str) -> str:
    return LEDGER + f"""
, two AS (
    SELECT *, {key_expr} AS {key_name},
           EXISTS (SELECT 1 FROM prev_snap p
                   WHERE p.snapshot = active.snapshot AND p.report_date = active.report_date) AS is_prev,
           EXISTS (SELECT 1 FROM latest_snap p
                   WHERE p.snapshot = active.snapshot AND p.report_date = active.report_date) AS is_last
    FROM active WHERE {where}
)
SELECT {key_name}, {_four('prev_', 'is_prev')}, {_four('', 'is_last')}
FROM two WHERE is_prev OR is_last GROUP BY {key_name}"""


DAY_OVER_DAY_ALL_TYPES_SQL = _day_over_day(_plain_lower("product_type"), "type_key", "product_type IS NOT NULL")
WAREHOUSE_DAY_OVER_DAY_SQL = _day_over_day("warehouse", "warehouse_key", NAMED).replace(
    "SELECT warehouse_key,", "SELECT warehouse_key AS warehouse,")

WATCHLIST_SKU_SUMMARY_SQL = LEDGER + f"""
SELECT * FROM (
    SELECT product_type, sku, description,
           COALESCE(sum(loss_qty), 0) AS loss_qty, COALESCE(sum(found_qty), 0) AS found_qty, {NET}
    FROM latest
    WHERE {WATCH_MATCH} AND product_type IS NOT NULL AND description IS NOT NULL
    GROUP BY product_type, sku, description)
WHERE loss_qty <> 0 OR found_qty <> 0 OR net_qty <> 0"""

LATEST_SNAPSHOT_EXTRACT_SQL = LEDGER + "\nSELECT * FROM latest"

WAREHOUSE_SNAPSHOT_SERIES_SQL = LEDGER + f"""
SELECT warehouse, snapshot, report_date, {_four()}, {NET}
FROM active WHERE {NAMED} GROUP BY warehouse, snapshot, report_date"""

CATEGORY_AMOUNTS_SQL = LEDGER + """
SELECT 'LOSS' AS side, buying_category, sum(loss_amount) AS amount
FROM latest WHERE loss_amount > 0 AND buying_category IS NOT NULL GROUP BY buying_category
UNION ALL
SELECT 'FOUND', buying_category, sum(abs(found_amount))
FROM latest WHERE found_amount < 0 AND buying_category IS NOT NULL GROUP BY buying_category"""


def _top_categories(side: str) -> str:
    return CATEGORY_AMOUNTS_SQL.replace(LEDGER, LEDGER + "\n, amounts AS (", 1) + f"""
)
SELECT row_number() OVER (ORDER BY amount DESC, buying_category) AS rank, buying_category, amount
FROM amounts WHERE side = '{side}'
ORDER BY rank LIMIT 10"""


TOP_LOSS_CATEGORIES_SQL = _top_categories("LOSS")
TOP_FOUND_CATEGORIES_SQL = _top_categories("FOUND")

_WH_SKU = f"""
, wh_sku AS (
    SELECT warehouse, sku, description, product_type,
           COALESCE(sum(loss_qty), 0) AS loss_qty, COALESCE(sum(loss_amount), 0) AS loss_amount,
           COALESCE(sum(found_qty), 0) AS found_qty, COALESCE(sum(found_amount), 0) AS found_amount
    FROM latest WHERE {NAMED} AND description IS NOT NULL AND product_type IS NOT NULL
    GROUP BY warehouse, sku, description, product_type
)"""

WAREHOUSE_SKU_TOTALS_SQL = LEDGER + _WH_SKU + "\nSELECT * FROM wh_sku"

_TIE = "sku ASC NULLS FIRST, description ASC NULLS FIRST, product_type ASC NULLS FIRST"

_TOP_LOSS = f"""
, top_loss AS (
    SELECT * FROM (
        SELECT warehouse, row_number() OVER (PARTITION BY warehouse ORDER BY loss_amount DESC, {_TIE}) AS rank,
               sku, description, product_type, loss_qty AS qty, loss_amount AS amount
        FROM wh_sku WHERE loss_qty > 0)
    WHERE rank <= 20
)"""

_TOP_FOUND = f"""
, top_found AS (
    SELECT * FROM (
        SELECT warehouse, row_number() OVER (PARTITION BY warehouse ORDER BY abs(found_amount) DESC, {_TIE}) AS rank,
               sku, description, product_type, abs(found_qty) AS qty, abs(found_amount) AS amount
        FROM wh_sku WHERE found_qty < 0)
    WHERE rank <= 20
)"""

TOP_LOSS_SKUS_SQL = LEDGER + _WH_SKU + _TOP_LOSS + "\nSELECT * FROM top_loss"
TOP_FOUND_SKUS_SQL = LEDGER + _WH_SKU + _TOP_FOUND + "\nSELECT * FROM top_found"
WAREHOUSE_TOP_SKUS_SQL = LEDGER + _WH_SKU + _TOP_LOSS + _TOP_FOUND + """
SELECT 'LOSS' AS side, * FROM top_loss
UNION ALL
SELECT 'FOUND' AS side, * FROM top_found
ORDER BY warehouse, side DESC, rank"""

TOP_LOSS_SKUS_OVERALL_SQL = LEDGER + f"""
SELECT row_number() OVER (ORDER BY loss_amount DESC, {_TIE}) AS rank, sku, description, product_type,
       loss_qty, loss_amount
FROM (SELECT sku, description, product_type,
             COALESCE(sum(loss_qty), 0) AS loss_qty, COALESCE(sum(loss_amount), 0) AS loss_amount
      FROM latest WHERE description IS NOT NULL AND product_type IS NOT NULL
      GROUP BY sku, description, product_type)
WHERE loss_qty > 0
ORDER BY rank LIMIT 20"""

CATEGORY_SNAPSHOT_SERIES_SQL = LEDGER + """
SELECT buying_category, snapshot, report_date,
       COALESCE(sum(loss_amount), 0) AS loss_amount, abs(COALESCE(sum(found_amount), 0)) AS found_amount,
       COALESCE(sum(amount), 0) AS net_amount
FROM active WHERE buying_category IS NOT NULL GROUP BY buying_category, snapshot, report_date"""

TYPE_CATEGORY_MATRIX_SQL = LEDGER + f"""
SELECT product_type, buying_category, {_four()}, COALESCE(sum(amount), 0) AS net_amount
FROM latest WHERE product_type IS NOT NULL AND buying_category IS NOT NULL
GROUP BY product_type, buying_category"""


def _trend_ctes(by_warehouse: bool = False) -> str:
    by = "warehouse, " if by_warehouse else ""
    by_join = "g.warehouse = x.warehouse AND " if by_warehouse else ""
    return f"""
, base AS (
    SELECT * FROM active WHERE product_type IS NOT NULL AND description IS NOT NULL
), keys AS (
    SELECT DISTINCT {by}product_type, sku, description FROM base
), cells AS (
    SELECT {by}product_type, sku, description, snapshot,
           sum(qty) AS qty, avg(unit_price)::DOUBLE AS mean_price
    FROM base GROUP BY ALL
), grid AS (
    SELECT k.*, c.snapshot, c.report_date, c.position, c.n FROM keys k CROSS JOIN calendar c
), filled AS (
    SELECT g.*, COALESCE(x.qty, 0) AS qty, COALESCE(x.mean_price, 0.0) AS mean_price
    FROM grid g LEFT JOIN cells x
      ON {by_join}g.product_type = x.product_type AND g.sku IS NOT DISTINCT FROM x.sku
     AND g.description = x.description AND g.snapshot = x.snapshot
), state AS (
    SELECT {by}product_type, sku, description,
           list(qty ORDER BY position) AS quantities,
           max(mean_price) AS peak_price,
           max(CASE WHEN position = 1 THEN qty END) AS first_qty,
           max(CASE WHEN position = n THEN qty END) AS latest_qty,
           max(n) AS n
    FROM filled GROUP BY ALL
), measured AS (
    SELECT *, CASE WHEN n > 1 THEN latest_qty - first_qty ELSE 0 END AS delta_qty FROM state
), trend AS (
    SELECT {by}product_type, sku, description, quantities, first_qty, latest_qty, delta_qty,
           CASE WHEN latest_qty = 0 THEN 'RESOLVED' WHEN delta_qty > 0 THEN 'LOSS'
                WHEN delta_qty < 0 THEN 'FOUND' ELSE 'STABLE' END AS status,
           latest_qty::DOUBLE * peak_price AS current_value, n
    FROM measured WHERE latest_qty <> 0 OR delta_qty <> 0
)"""


TREND = LEDGER + _trend_ctes()

SNAPSHOT_PIVOT_SQL = TREND + """
SELECT product_type, sku, description, snapshot, report_date, qty, mean_price FROM filled"""

SKU_PEAK_PRICE_SQL = TREND + "\nSELECT product_type, sku, description, peak_price FROM state"

SKU_TREND_SQL = TREND + """
SELECT product_type, sku, description, quantities, first_qty, latest_qty, delta_qty, status, current_value
FROM trend ORDER BY current_value DESC"""

_WITH_TOTAL = """
, with_total AS (
    SELECT product_type, sku, description, quantities, first_qty, latest_qty, delta_qty, status,
           current_value, false AS is_total FROM filtered
    UNION ALL
    SELECT 'TOTAL', '-', '-', NULL, sum(first_qty),
           CASE WHEN max(n) > 1 THEN sum(latest_qty) END, sum(delta_qty), NULL, sum(current_value), true
    FROM filtered HAVING count(*) > 0
)"""

SKU_TREND_WITH_TOTAL_SQL = TREND + ", filtered AS (SELECT * FROM trend)" + _WITH_TOTAL + """
SELECT * FROM with_total ORDER BY is_total, current_value DESC"""

TREND_TOTAL_SQL = TREND + """
SELECT count(*) AS row_count, sum(first_qty) AS first_qty, sum(latest_qty) AS latest_qty,
       sum(delta_qty) AS delta_qty, sum(current_value) AS current_value
FROM trend HAVING count(*) > 0"""

SKU_TREND_FILTERED_SQL = TREND + """
, filtered AS (
    SELECT * FROM trend
    WHERE product_type IN ('Cep Telefonu', 'Tabletler') AND status IN ('LOSS', 'FOUND')
)""" + _WITH_TOTAL + """
SELECT * FROM with_total ORDER BY is_total, current_value DESC"""

TREND_SEVERITY_SQL = TREND + """
, ext AS (SELECT max(current_value) AS max_pos, min(current_value) AS min_neg FROM trend)
SELECT product_type, sku, description, current_value,
       CASE WHEN status = 'RESOLVED' OR current_value = 0 THEN NULL
            WHEN current_value > 0 THEN 0.1 + 0.4 * current_value / max_pos
            ELSE 0.1 + 0.4 * current_value / min_neg END AS severity
FROM trend, ext"""

TREND_STATUS_SUMMARY_SQL = TREND + """
SELECT status, count(*) AS sku_count, sum(delta_qty) AS delta_qty, sum(latest_qty) AS latest_qty,
       sum(current_value) AS current_value
FROM trend GROUP BY status"""

TREND_TYPE_SUMMARY_SQL = TREND + """
SELECT product_type,
       count(*) FILTER (WHERE status = 'LOSS') AS loss_rows,
       count(*) FILTER (WHERE status = 'FOUND') AS found_rows,
       count(*) FILTER (WHERE status = 'RESOLVED') AS resolved_rows,
       count(*) FILTER (WHERE status = 'STABLE') AS stable_rows,
       sum(latest_qty) AS latest_qty, sum(current_value) AS current_value
FROM trend GROUP BY product_type"""

SKU_TREND_BY_WAREHOUSE_SQL = LEDGER + _trend_ctes(by_warehouse=True) + """
SELECT warehouse, product_type, sku, description, first_qty, latest_qty, delta_qty, status, current_value
FROM trend"""

WAREHOUSE_SNAPSHOT_GAPS_SQL = LEDGER + """
SELECT w.warehouse, c.snapshot, c.report_date
FROM (SELECT DISTINCT warehouse FROM active) w CROSS JOIN calendar c
WHERE NOT EXISTS (SELECT 1 FROM active a WHERE a.warehouse = w.warehouse AND a.snapshot = c.snapshot)"""

FACET_VALUES_SQL = TREND + """
SELECT DISTINCT 'warehouse' AS facet, warehouse AS value FROM active
UNION SELECT 'product_type', product_type FROM trend
UNION SELECT 'status', status FROM trend
UNION SELECT 'sku', sku FROM trend"""


FILE_VARIANCE_TOTALS_SQL = LEDGER + f"""
, per_file AS (SELECT file_id, count(*) AS line_count, {_four()}, {NET} FROM ledger GROUP BY file_id)
SELECT f.file_id, f.snapshot, COALESCE(line_count, 0) AS line_count,
       COALESCE(loss_qty, 0) AS loss_qty, COALESCE(loss_amount, 0) AS loss_amount,
       COALESCE(found_qty, 0) AS found_qty, COALESCE(found_amount, 0) AS found_amount,
       COALESCE(net_qty, 0) AS net_qty, COALESCE(net_amount, 0) AS net_amount
FROM files_dated f LEFT JOIN per_file p USING (file_id)"""

REPEATED_LINE_AUDIT_SQL = """
SELECT file_id, row_no, count(*) AS copies FROM count_lines GROUP BY file_id, row_no HAVING count(*) > 1"""

REUPLOAD_CANDIDATES_SQL = LEDGER + """
, content AS (
    SELECT file_id, list(DISTINCT (row_no, warehouse, sku, description, product_type, buying_category,
                                   qty, unit_price, amount)
                         ORDER BY (row_no, warehouse, sku, description, product_type, buying_category,
                                   qty, unit_price, amount)) AS lines
    FROM count_lines GROUP BY file_id
), keyed AS (
    SELECT f.file_id, f.snapshot, f.uploaded_at, c.lines FROM files_dated f JOIN content c USING (file_id)
), originals AS (
    SELECT snapshot, lines, arg_min(file_id, (uploaded_at, file_id)) AS original_file_id
    FROM keyed GROUP BY snapshot, lines HAVING count(*) > 1
)
SELECT k.file_id, o.original_file_id, k.snapshot
FROM keyed k JOIN originals o ON k.snapshot = o.snapshot AND k.lines = o.lines
WHERE k.file_id <> o.original_file_id"""

SKU_ATTRIBUTE_VARIANTS_SQL = LEDGER + """
SELECT sku, count(DISTINCT description) AS description_count, count(DISTINCT product_type) AS type_count,
       count(*) AS line_count
FROM active WHERE sku IS NOT NULL GROUP BY sku
HAVING count(DISTINCT description) >= 2 OR count(DISTINCT product_type) >= 2"""

STREAMING_SNAPSHOT_TOTALS_SQL = LEDGER + f"""
SELECT snapshot, report_date, count(*) AS line_count, {_four()} FROM active GROUP BY snapshot, report_date"""

STREAMING_LATEST_TOTALS_SQL = LEDGER + f"""
SELECT (SELECT snapshot FROM latest_snap) AS snapshot, {_four()} FROM latest"""

STREAMING_FILE_PROGRESS_SQL = LEDGER + """
SELECT l.file_id, f.file_name, count(*) AS line_count, min(l.loaded_at) AS first_loaded_at,
       max(l.loaded_at) AS last_loaded_at,
       CAST(datediff('day', f.report_date, CAST(f.uploaded_at AS DATE)) AS INTEGER) AS upload_lag_days
FROM count_lines l JOIN files_dated f USING (file_id)
GROUP BY l.file_id, f.file_name, f.report_date, f.uploaded_at"""

RECON_VALUES = f"""
WITH vals0 AS (
    SELECT l.file_id, l.row_no, f.run_id, f.role, f.upload_order,
           {_strip_float('l.sku')} AS sku, l.description,
           {_num('l.qty', 'DECIMAL(18,3)')} AS qty,
           {_num('l.amount', 'DECIMAL(18,2)')} AS amount
    FROM recon_lines l JOIN recon_files f USING (file_id)
), vals AS (
    SELECT *, CASE WHEN qty = 0 THEN 0.0 ELSE abs(amount)::DOUBLE / abs(qty)::DOUBLE END AS implied_price
    FROM vals0
), base AS (
    SELECT run_id, sku, description, sum(qty) AS base_qty, max(implied_price) AS base_price
    FROM vals WHERE role = 'base' AND description IS NOT NULL GROUP BY run_id, sku, description
), other AS (
    SELECT run_id, sku, sum(qty) AS other_qty, max(implied_price) AS other_price,
           arg_min(description, [upload_order::BIGINT, row_no]) FILTER (WHERE description IS NOT NULL)
             AS other_description
    FROM vals WHERE role = 'other' GROUP BY run_id, sku
), netted AS (
    SELECT COALESCE(b.run_id, o.run_id) AS run_id,
           CASE WHEN b.run_id IS NOT NULL THEN b.sku ELSE o.sku END AS sku,
           COALESCE(b.description, o.other_description, 'Bilinmiyor') AS description,
           CASE WHEN b.run_id IS NOT NULL THEN b.base_price ELSE o.other_price END AS final_price,
           COALESCE(b.base_qty, 0) AS base_qty, COALESCE(o.other_qty, 0) AS other_qty,
           COALESCE(b.base_qty, 0) + COALESCE(o.other_qty, 0) AS net_qty
    FROM base b FULL OUTER JOIN other o ON b.run_id = o.run_id AND b.sku IS NOT DISTINCT FROM o.sku
), detail AS (
    SELECT run_id, sku, description, final_price, base_qty, other_qty, net_qty,
           abs(net_qty)::DOUBLE * final_price AS residual_value
    FROM netted WHERE base_qty <> 0 OR other_qty <> 0 OR net_qty <> 0
)"""

RECON_LINE_VALUES_SQL = RECON_VALUES + """
SELECT file_id, row_no, run_id, role, sku, qty, amount, implied_price FROM vals"""

BASE_POSITION_SQL = RECON_VALUES + "\nSELECT * FROM base"

OTHER_POSITION_SQL = RECON_VALUES + "\nSELECT * FROM other"

RECONCILE_SQL = RECON_VALUES + "\nSELECT * FROM detail ORDER BY residual_value DESC"

RECONCILE_SKU_GRAIN_SQL = RECON_VALUES.replace(
    """    SELECT run_id, sku, description, sum(qty) AS base_qty, max(implied_price) AS base_price
    FROM vals WHERE role = 'base' AND description IS NOT NULL GROUP BY run_id, sku, description""",
    """    SELECT run_id, sku, sum(qty) AS base_qty, max(implied_price) AS base_price,
           arg_min(description, row_no) FILTER (WHERE description IS NOT NULL) AS description
    FROM vals WHERE role = 'base' GROUP BY run_id, sku""") + """
SELECT * FROM detail ORDER BY residual_value DESC"""

RECONCILIATION_STAGES_SQL = RECON_VALUES + """
, stages AS (
    SELECT run_id, 'base' AS stage, base_qty AS q, final_price FROM netted
    UNION ALL SELECT run_id, 'other', other_qty, final_price FROM netted
    UNION ALL SELECT run_id, 'net', net_qty, final_price FROM netted
)
SELECT run_id, stage,
       COALESCE(sum(q) FILTER (WHERE q > 0), 0) AS loss_qty,
       abs(COALESCE(sum(q) FILTER (WHERE q < 0), 0)) AS found_qty,
       COALESCE(sum(q::DOUBLE * final_price) FILTER (WHERE q > 0), 0) AS loss_amount,
       abs(COALESCE(sum(q::DOUBLE * final_price) FILTER (WHERE q < 0), 0)) AS found_amount
FROM stages GROUP BY run_id, stage"""

RECONCILE_WITH_SIDE_SQL = RECON_VALUES + """
SELECT run_id, sku, description, net_qty, residual_value,
       CASE WHEN net_qty > 0 THEN 'LOSS' WHEN net_qty < 0 THEN 'FOUND' ELSE 'RESOLVED' END AS side
FROM detail"""

RECONCILIATION_EXPORT_SQL = RECON_VALUES + """
, runs AS (
    SELECT run_id, CAST(min(uploaded_at) AS DATE) AS run_date FROM recon_files WHERE role = 'base' GROUP BY run_id
)
SELECT r.run_id, r.run_date, (SELECT count(*) FROM detail d WHERE d.run_id = r.run_id) AS row_count
FROM runs r"""

RECON_DOUBLE_COUNTED_SKUS_SQL = RECON_VALUES + """
SELECT b.run_id, b.sku, b.description_count, o.other_qty, (b.description_count - 1) * o.other_qty AS extra_qty
FROM (SELECT run_id, sku, count(*) AS description_count FROM base GROUP BY run_id, sku HAVING count(*) >= 2) b
JOIN other o ON b.run_id = o.run_id AND b.sku IS NOT DISTINCT FROM o.sku
WHERE o.other_qty <> 0"""

RECON_RUN_OVERVIEW_SQL = RECON_VALUES + """
SELECT r.run_id,
       count(*) FILTER (WHERE r.role = 'other') AS other_files,
       (SELECT count(*) FROM detail d WHERE d.run_id = r.run_id) AS detail_rows,
       (SELECT count(*) FROM detail d WHERE d.run_id = r.run_id AND d.net_qty <> 0) AS open_rows,
       (SELECT count(*) FROM detail d WHERE d.run_id = r.run_id AND d.net_qty = 0) AS netted_rows,
       (SELECT COALESCE(sum(residual_value), 0) FROM detail d WHERE d.run_id = r.run_id) AS residual_value
FROM recon_files r GROUP BY r.run_id"""

STREAMING_RECONCILE_RUNS_SQL = RECON_VALUES + """
SELECT * FROM detail
WHERE run_id IN (SELECT run_id FROM vals GROUP BY run_id
                 HAVING count(*) FILTER (WHERE role = 'base') > 0 AND count(*) FILTER (WHERE role = 'other') > 0)"""

RECON_UNMATCHED_SKUS_SQL = RECON_VALUES + """
SELECT run_id, sku,
       CASE WHEN count(*) FILTER (WHERE role = 'base') > 0 THEN 'base_only' ELSE 'other_only' END AS side,
       sum(qty) AS qty
FROM vals GROUP BY run_id, sku
HAVING (count(*) FILTER (WHERE role = 'base') > 0) <> (count(*) FILTER (WHERE role = 'other') > 0)"""

#: Report name -> statement of its result.
REFERENCE_SQL = {
    "build_ledger": BUILD_LEDGER_SQL,
    "build_ledger_streaming": BUILD_LEDGER_SQL,
    "refresh_ledger_partitions": REFRESH_LEDGER_PARTITIONS_SQL,
    "count_file_check": COUNT_FILE_CHECK_SQL,
    "snapshot_calendar": SNAPSHOT_CALENDAR_SQL,
    "measure_cell_quarantine": MEASURE_CELL_QUARANTINE_SQL,
    "warehouse_code_map": WAREHOUSE_CODE_MAP_SQL,
    "sku_key_map": SKU_KEY_MAP_SQL,
    "watchlist_type_variants": WATCHLIST_TYPE_VARIANTS_SQL,
    "snapshot_file_inventory": SNAPSHOT_FILE_INVENTORY_SQL,
    "variance_totals": VARIANCE_TOTALS_SQL,
    "warehouse_summary": WAREHOUSE_SUMMARY_SQL,
    "warehouse_summary_formatted": WAREHOUSE_SUMMARY_FORMATTED_SQL,
    "watchlist_series": WATCHLIST_SERIES_SQL,
    "watchlist_day_over_day": WATCHLIST_DAY_OVER_DAY_SQL,
    "watchlist_sku_summary": WATCHLIST_SKU_SUMMARY_SQL,
    "latest_snapshot_extract": LATEST_SNAPSHOT_EXTRACT_SQL,
    "facet_values": FACET_VALUES_SQL,
    "warehouse_snapshot_series": WAREHOUSE_SNAPSHOT_SERIES_SQL,
    "category_amounts": CATEGORY_AMOUNTS_SQL,
    "top_loss_categories": TOP_LOSS_CATEGORIES_SQL,
    "top_found_categories": TOP_FOUND_CATEGORIES_SQL,
    "warehouse_sku_totals": WAREHOUSE_SKU_TOTALS_SQL,
    "top_loss_skus": TOP_LOSS_SKUS_SQL,
    "top_found_skus": TOP_FOUND_SKUS_SQL,
    "warehouse_top_skus": WAREHOUSE_TOP_SKUS_SQL,
    "top_loss_skus_overall": TOP_LOSS_SKUS_OVERALL_SQL,
    "category_snapshot_series": CATEGORY_SNAPSHOT_SERIES_SQL,
    "type_category_matrix": TYPE_CATEGORY_MATRIX_SQL,
    "snapshot_pivot": SNAPSHOT_PIVOT_SQL,
    "sku_peak_price": SKU_PEAK_PRICE_SQL,
    "sku_trend": SKU_TREND_SQL,
    "sku_trend_with_total": SKU_TREND_WITH_TOTAL_SQL,
    "trend_total": TREND_TOTAL_SQL,
    "sku_trend_filtered": SKU_TREND_FILTERED_SQL,
    "trend_severity": TREND_SEVERITY_SQL,
    "trend_status_summary": TREND_STATUS_SUMMARY_SQL,
    "trend_type_summary": TREND_TYPE_SUMMARY_SQL,
    "sku_trend_by_warehouse": SKU_TREND_BY_WAREHOUSE_SQL,
    "warehouse_snapshot_gaps": WAREHOUSE_SNAPSHOT_GAPS_SQL,
    "day_over_day_all_types": DAY_OVER_DAY_ALL_TYPES_SQL,
    "warehouse_day_over_day": WAREHOUSE_DAY_OVER_DAY_SQL,
    "file_variance_totals": FILE_VARIANCE_TOTALS_SQL,
    "repeated_line_audit": REPEATED_LINE_AUDIT_SQL,
    "reupload_candidates": REUPLOAD_CANDIDATES_SQL,
    "sku_attribute_variants": SKU_ATTRIBUTE_VARIANTS_SQL,
    "streaming_snapshot_totals": STREAMING_SNAPSHOT_TOTALS_SQL,
    "streaming_latest_totals": STREAMING_LATEST_TOTALS_SQL,
    "streaming_file_progress": STREAMING_FILE_PROGRESS_SQL,
    "recon_line_values": RECON_LINE_VALUES_SQL,
    "base_position": BASE_POSITION_SQL,
    "other_position": OTHER_POSITION_SQL,
    "reconcile": RECONCILE_SQL,
    "reconcile_sku_grain": RECONCILE_SKU_GRAIN_SQL,
    "reconciliation_stages": RECONCILIATION_STAGES_SQL,
    "reconcile_with_side": RECONCILE_WITH_SIDE_SQL,
    "reconciliation_export": RECONCILIATION_EXPORT_SQL,
    "recon_double_counted_skus": RECON_DOUBLE_COUNTED_SKUS_SQL,
    "recon_run_overview": RECON_RUN_OVERVIEW_SQL,
    "streaming_reconcile_runs": STREAMING_RECONCILE_RUNS_SQL,
    "recon_unmatched_skus": RECON_UNMATCHED_SKUS_SQL,
}


_WIDE_CELLS = TREND + """
SELECT f.product_type, f.sku, f.description, false AS is_total,
       'qty_' || strftime(f.report_date, '%Y%m%d') AS col, f.qty
FROM filled f JOIN trend t
  ON f.product_type = t.product_type AND f.sku IS NOT DISTINCT FROM t.sku AND f.description = t.description
UNION ALL
SELECT 'TOTAL', '-', '-', true, 'qty_' || strftime(c.report_date, '%Y%m%d'),
       CASE WHEN c.position = 1 THEN (SELECT sum(first_qty) FROM trend)
            WHEN c.position = c.n THEN (SELECT sum(latest_qty) FROM trend) END
FROM calendar c WHERE EXISTS (SELECT 1 FROM trend)"""

_WIDE_MEASURES = TREND + """
SELECT product_type, sku, description, delta_qty, status, current_value, false AS is_total FROM trend
UNION ALL
SELECT 'TOTAL', '-', '-', sum(delta_qty), NULL, sum(current_value), true FROM trend HAVING count(*) > 0"""

# DuckDB's PIVOT names one column per distinct snapshot; it needs a
# self-contained source, so both halves are inline subqueries.
SKU_TREND_WIDE_SQL = f"""
SELECT w.* EXCLUDE (is_total), t.delta_qty, t.status, t.current_value, t.is_total
FROM (PIVOT ({_WIDE_CELLS}) ON col USING first(qty) GROUP BY product_type, sku, description, is_total) w
JOIN ({_WIDE_MEASURES}) t
  ON w.product_type = t.product_type AND w.sku IS NOT DISTINCT FROM t.sku
 AND w.description = t.description AND w.is_total = t.is_total
ORDER BY t.is_total, t.current_value DESC"""

DAILY_REPORT_BUNDLE_SQL = TREND + _WH_SKU + _TOP_LOSS + _TOP_FOUND + f"""
, summary AS (
    SELECT * FROM (
        SELECT product_type, sku, description FROM latest
        WHERE {WATCH_MATCH} AND product_type IS NOT NULL AND description IS NOT NULL
        GROUP BY product_type, sku, description
        HAVING COALESCE(sum(loss_qty), 0) <> 0 OR COALESCE(sum(found_qty), 0) <> 0 OR COALESCE(sum(qty), 0) <> 0)
), counts AS (
    SELECT 'sku_summary' AS dataset, (SELECT count(*) FROM summary) AS row_count
    UNION ALL SELECT 'trend', (SELECT CASE WHEN count(*) > 0 THEN count(*) + 1 ELSE 0 END FROM trend)
    UNION ALL SELECT 'top_skus', (SELECT count(*) FROM top_loss) + (SELECT count(*) FROM top_found)
)
SELECT dataset, (SELECT snapshot FROM latest_snap) AS snapshot, row_count FROM counts WHERE row_count > 0
UNION ALL
SELECT 'notice', (SELECT snapshot FROM latest_snap), 1 WHERE (SELECT sum(row_count) FROM counts) = 0"""

REFERENCE_SQL["sku_trend_wide"] = SKU_TREND_WIDE_SQL
REFERENCE_SQL["daily_report_bundle"] = DAILY_REPORT_BUNDLE_SQL

SKU_OPEN_STREAK_SQL = TREND + """
, last_zero AS (
    SELECT product_type, sku, description, max(n) AS n,
           COALESCE(max(position) FILTER (WHERE qty = 0), 0) AS z,
           max(CASE WHEN position = n THEN qty END) AS latest_qty
    FROM filled GROUP BY product_type, sku, description
)
SELECT l.product_type, l.sku, l.description, l.latest_qty, CAST(l.n - l.z AS INTEGER) AS open_snapshots,
       c.snapshot AS open_since, c.report_date AS open_since_date
FROM last_zero l JOIN calendar c ON c.position = l.z + 1
WHERE l.latest_qty <> 0"""

WAREHOUSE_CATEGORY_DAY_OVER_DAY_SQL = LEDGER + f"""
, two AS (
    SELECT *,
           EXISTS (SELECT 1 FROM prev_snap p
                   WHERE p.snapshot = active.snapshot AND p.report_date = active.report_date) AS is_prev,
           EXISTS (SELECT 1 FROM latest_snap p
                   WHERE p.snapshot = active.snapshot AND p.report_date = active.report_date) AS is_last
    FROM active WHERE {NAMED} AND buying_category IS NOT NULL
)
SELECT warehouse, buying_category, {_four('prev_', 'is_prev')}, {_four('', 'is_last')}
FROM two WHERE is_prev OR is_last GROUP BY warehouse, buying_category"""

REFERENCE_SQL["sku_open_streak"] = SKU_OPEN_STREAK_SQL
REFERENCE_SQL["warehouse_category_day_over_day"] = WAREHOUSE_CATEGORY_DAY_OVER_DAY_SQL

SNAPSHOT_RESTATEMENT_SQL = LEDGER + f"""
, following AS (
    SELECT report_date, (SELECT min(d.report_date) FROM calendar d WHERE d.report_date > c.report_date) AS next_date
    FROM (SELECT DISTINCT report_date FROM calendar) c
), timed AS (
    SELECT p.snapshot, p.report_date, COALESCE(p.loaded_at >= f.next_date, false) AS late,
           CASE WHEN qty > 0 THEN qty ELSE 0 END AS loss_qty, CASE WHEN qty < 0 THEN qty ELSE 0 END AS found_qty,
           CASE WHEN qty > 0 THEN abs(amount) ELSE 0 END AS loss_amount,
           CASE WHEN qty < 0 THEN -abs(amount) ELSE 0 END AS found_amount
    FROM parsed p JOIN following f USING (report_date) WHERE lower(p.warehouse) <> 'nan'
), totals AS (
    SELECT snapshot, report_date, count(*) FILTER (WHERE late) AS late_lines, {_four('first_', 'NOT late')}, {_four()}
    FROM timed GROUP BY snapshot, report_date
)
SELECT snapshot, report_date, COALESCE(COLUMNS(t.* EXCLUDE (snapshot, report_date)), 0)
FROM calendar LEFT JOIN totals t USING (snapshot, report_date)"""

WAREHOUSE_OFFSET_PAIRS_SQL = LEDGER + f"""
, lines AS (
    SELECT * FROM latest WHERE {NAMED} AND sku IS NOT NULL
), prices AS (
    SELECT sku, max(CAST(abs(amount) AS DOUBLE) / CAST(abs(qty) AS DOUBLE)) AS price FROM lines WHERE qty <> 0 GROUP BY sku
), balances AS (
    SELECT sku, warehouse, sum(qty) AS balance FROM lines GROUP BY sku, warehouse HAVING sum(qty) <> 0
), laid AS (
    SELECT *, abs(balance) AS size,
           sum(abs(balance)) OVER (PARTITION BY sku, balance > 0 ORDER BY abs(balance) DESC, warehouse ROWS UNBOUNDED PRECEDING) AS until
    FROM balances
), pairs AS (
    SELECT m.sku, m.warehouse AS missing_warehouse, s.warehouse AS surplus_warehouse,
           least(m.until, s.until) - greatest(m.until - m.size, s.until - s.size) AS qty
    FROM laid m JOIN laid s ON m.sku = s.sku AND m.balance > 0 AND s.balance < 0
)
SELECT pairs.*, CAST(qty AS DOUBLE) * price AS value FROM pairs JOIN prices USING (sku) WHERE qty > 0"""

CLEAN_LEDGER_SQL = LEDGER + f"""
, resent AS (
    SELECT file_id FROM ({REUPLOAD_CANDIDATES_SQL})
), marked AS (
    SELECT *, file_id IN (SELECT file_id FROM resent) AS is_resent,
           row_number() OVER (PARTITION BY file_id, row_no) > 1 AS is_repeat
    FROM active
), totals AS (
    SELECT snapshot, report_date, count(*) AS line_count, count(*) FILTER (WHERE is_resent) AS resent_lines,
           count(*) FILTER (WHERE NOT is_resent AND is_repeat) AS repeated_lines,
           sum(loss_amount) AS loss_amount, abs(sum(found_amount)) AS found_amount,
           sum(loss_amount) FILTER (WHERE NOT is_resent AND NOT is_repeat) AS clean_loss_amount,
           abs(sum(found_amount) FILTER (WHERE NOT is_resent AND NOT is_repeat)) AS clean_found_amount
    FROM marked GROUP BY snapshot, report_date
)
SELECT snapshot, report_date, COALESCE(COLUMNS(t.* EXCLUDE (snapshot, report_date)), 0)
FROM calendar LEFT JOIN totals t USING (snapshot, report_date)"""

REFERENCE_SQL["snapshot_restatement"] = SNAPSHOT_RESTATEMENT_SQL
REFERENCE_SQL["warehouse_offset_pairs"] = WAREHOUSE_OFFSET_PAIRS_SQL
REFERENCE_SQL["clean_ledger"] = CLEAN_LEDGER_SQL

_OLD_TREND = TREND.replace("WITH files_labelled", """WITH count_lines AS (
    SELECT l.* FROM main.count_lines l JOIN count_files f USING (file_id) WHERE f.uploaded_at <= TIMESTAMP '2025-01-15 00:00:00'
), files_labelled""", 1)

SKU_TREND_REFRESH_SQL = f"""
SELECT COALESCE(n.product_type, o.product_type) AS product_type, COALESCE(n.sku, o.sku) AS sku,
       COALESCE(n.description, o.description) AS description, o.latest_qty AS old_latest_qty, o.delta_qty AS old_delta_qty,
       o.status AS old_status, o.current_value AS old_value, n.latest_qty, n.delta_qty, n.status, n.current_value
FROM ({TREND} SELECT * FROM trend) n FULL JOIN ({_OLD_TREND} SELECT * FROM trend) o
  ON n.product_type = o.product_type AND n.sku IS NOT DISTINCT FROM o.sku AND n.description = o.description"""

REFERENCE_SQL["sku_trend_refresh"] = SKU_TREND_REFRESH_SQL

VARIANCE_MOVEMENTS_SQL = LEDGER + f"""
, balances AS (
    SELECT warehouse, sku, snapshot, report_date, sum(qty) AS qty, sum(loss_amount + found_amount) AS value
    FROM active WHERE {NAMED} AND snapshot IS NOT NULL GROUP BY ALL
), reports AS (
    SELECT *, lag(snapshot) OVER (PARTITION BY warehouse ORDER BY report_date, snapshot) AS previous_snapshot
    FROM (SELECT DISTINCT warehouse, snapshot, report_date FROM balances)
), keys AS (
    SELECT r.warehouse, r.snapshot, r.previous_snapshot, b.sku
    FROM reports r JOIN balances b ON b.warehouse = r.warehouse AND b.snapshot IN (r.snapshot, r.previous_snapshot)
    WHERE r.previous_snapshot IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT k.*, COALESCE(o.qty, 0) AS previous_qty, COALESCE(o.value, 0) AS previous_value, COALESCE(n.qty, 0) AS qty, COALESCE(n.value, 0) AS value
    FROM keys k
    LEFT JOIN balances o ON o.warehouse = k.warehouse AND o.snapshot = k.previous_snapshot AND o.sku IS NOT DISTINCT FROM k.sku
    LEFT JOIN balances n ON n.warehouse = k.warehouse AND n.snapshot = k.snapshot AND n.sku IS NOT DISTINCT FROM k.sku
)
SELECT warehouse, snapshot, previous_snapshot,
       CASE WHEN previous_qty > 0 OR previous_qty = 0 AND qty > 0 THEN 'LOSS' ELSE 'FOUND' END AS side,
       CASE WHEN previous_qty = 0 THEN 'OPENED' WHEN qty = 0 THEN 'CLOSED' WHEN (qty > 0) <> (previous_qty > 0) THEN 'FLIPPED'
            WHEN abs(qty) > abs(previous_qty) THEN 'GROWN' WHEN abs(qty) < abs(previous_qty) THEN 'SHRUNK' ELSE 'SAME' END AS movement,
       count(*) AS sku_count, sum(previous_qty) AS previous_qty, sum(previous_value) AS previous_value, sum(qty) AS qty, sum(value) AS value
FROM compared WHERE previous_qty <> 0 OR qty <> 0 GROUP BY ALL"""

CONFORMED_LEDGER_SQL = LEDGER + """
, cells AS (
    SELECT DISTINCT file_id, row_no, trim(sku, ' ') AS cell FROM count_lines
), single AS (
    SELECT trim(description, ' ') AS name, any_value(product_type) AS product_type FROM materials GROUP BY name HAVING count(*) = 1
), described AS (
    SELECT a.*, COALESCE(m.product_type, s.product_type) AS master_type
    FROM active a JOIN cells c USING (file_id, row_no)
    LEFT JOIN materials m ON c.cell <> '' AND m.sku = regexp_replace(c.cell, '\\.0$', '')
    LEFT JOIN single s ON COALESCE(c.cell, '') = '' AND s.name = trim(a.description, ' ')
    WHERE a.snapshot IS NOT NULL
), sides AS (
    SELECT snapshot, product_type, 1 AS reported, 0 AS conformed, 0 AS unmatched, loss_amount, found_amount FROM described
    UNION ALL
    SELECT snapshot, COALESCE(master_type, product_type), 0, 1, CAST(master_type IS NULL AS INT), loss_amount, found_amount FROM described
)
SELECT snapshot, product_type, sum(reported) AS reported_lines, sum(reported * loss_amount) AS reported_loss_amount,
       abs(sum(reported * found_amount)) AS reported_found_amount, sum(conformed) AS line_count, sum(unmatched) AS unmatched_lines,
       sum(conformed * loss_amount) AS loss_amount, abs(sum(conformed * found_amount)) AS found_amount
FROM sides GROUP BY snapshot, product_type"""

REFERENCE_SQL["variance_movements"] = VARIANCE_MOVEMENTS_SQL
REFERENCE_SQL["conformed_ledger"] = CONFORMED_LEDGER_SQL
