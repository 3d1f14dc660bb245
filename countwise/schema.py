"""Canonical names, types and the constants of the count reports."""

from __future__ import annotations

from pyspark.sql import types as T

# Decimal types of the stored measures: sums of decimals do not depend on
# partitioning or row order, unlike sums of doubles.
QTY_TYPE = T.DecimalType(18, 3)
MONEY_TYPE = T.DecimalType(18, 2)
QTY_SUM_TYPE = T.DecimalType(28, 3)
MONEY_SUM_TYPE = T.DecimalType(28, 2)

# Workbook headers that every daily count report must carry, in the order
# they are reported when missing, mapped to the canonical column names.
REQUIRED_HEADERS = [
    "malzeme no",
    "Malzeme Tanımı",
    "Ürün Tipi",
    "Buying Category Name",
    "Stokta Bulunan",
    "Birim Fiyat",
    "Toplam Fiyat",
]
HEADER_TO_COLUMN = {
    "malzeme no": "sku",
    "Malzeme Tanımı": "description",
    "Ürün Tipi": "product_type",
    "Buying Category Name": "buying_category",
    "Stokta Bulunan": "qty",
    "Birim Fiyat": "unit_price",
    "Toplam Fiyat": "amount",
}

# Reconciliation workbooks carry only these four headers.
RECON_HEADERS = ["malzeme no", "Malzeme Tanımı", "Stokta Bulunan", "Toplam Fiyat"]

# A header naming the warehouse contains one of these words once lower-cased
# (Turkish and English words for depot, plant, facility and location).
WAREHOUSE_KEYWORDS = ["depo", "plant", "tesis", "lokasyon"]

# Product types watched on the overview page, in display order: laptops,
# mobile phones, tablets and IPL devices.
DEFAULT_WATCHLIST = ["taşınabilir bilgisayar", "cep telefonu", "tabletler", "IPL cihazları"]

# Warehouse cells that mean "no warehouse" ('nan' is never selectable,
# 'none' is selectable but has no per-warehouse row).
UNSELECTABLE_WAREHOUSE = "nan"
UNNAMED_WAREHOUSE = "none"

# Description given to a reconciled SKU that no file describes ("unknown").
UNKNOWN_DESCRIPTION = "Bilinmiyor"

# Headers and side labels of the exported per-warehouse ranking, in order.
TOP_SKU_LABELS = {
    "warehouse": "Depo",
    "side": "Durum",
    "product_type": "Ürün Tipi",
    "sku": "malzeme no",
    "description": "Malzeme Tanımı",
    "qty": "Adet",
    "amount": "Tutar (TL)",
}
SIDE_LABELS = {"LOSS": "KAYIP", "FOUND": "BULDUM"}

# Fallback date for a snapshot label that is not a day.month date.
UNDATED = "1900-01-01"

# Default reference date used to give year-less labels a year.
DEFAULT_AS_OF = "2025-03-01"

# Raw count line cells, as decoded from the workbooks.
COUNT_LINE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("warehouse", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("buying_category", T.StringType()),
    T.StructField("qty", T.StringType()),
    T.StructField("unit_price", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

COUNT_FILE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("warehouse_header", T.StringType()),
    T.StructField("headers", T.ArrayType(T.StringType())),
    T.StructField("uploaded_at", T.TimestampType()),
])

RECON_FILE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("role", T.StringType()),
    T.StructField("upload_order", T.IntegerType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
])

RECON_LINE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("qty", T.StringType()),
    T.StructField("amount", T.StringType()),
])

# Uploaded workbooks as files; ``role`` is count, base or other.
WORKBOOK_SCHEMA = T.StructType([
    T.StructField("workbook_id", T.LongType()),
    T.StructField("upload_id", T.LongType()),
    T.StructField("role", T.StringType()),
    T.StructField("upload_order", T.IntegerType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

MATERIAL_SCHEMA = T.StructType([
    T.StructField("sku", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("buying_category", T.StringType()),
    T.StructField("list_price", MONEY_TYPE),
])

TABLE_SCHEMAS = {
    "count_lines": COUNT_LINE_SCHEMA,
    "count_files": COUNT_FILE_SCHEMA,
    "recon_files": RECON_FILE_SCHEMA,
    "recon_lines": RECON_LINE_SCHEMA,
    "materials": MATERIAL_SCHEMA,
    "workbooks": WORKBOOK_SCHEMA,
}

# Column order of the canonical ledger.
LEDGER_COLUMNS = [
    "file_id", "row_no", "snapshot", "report_date", "warehouse", "sku",
    "description", "product_type", "buying_category", "qty", "unit_price",
    "amount", "loss_qty", "found_qty", "loss_amount", "found_amount",
]

# Schema of the canonical ledger, used to read stored ledgers back (an empty
# partitioned table has no data files to infer it from).
LEDGER_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("snapshot", T.StringType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("warehouse", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("buying_category", T.StringType()),
    T.StructField("qty", QTY_TYPE),
    T.StructField("unit_price", MONEY_TYPE),
    T.StructField("amount", MONEY_TYPE),
    T.StructField("loss_qty", QTY_TYPE),
    T.StructField("found_qty", QTY_TYPE),
    T.StructField("loss_amount", MONEY_TYPE),
    T.StructField("found_amount", MONEY_TYPE),
])

# The four split measures every summary reports.
MEASURES = ["loss_qty", "loss_amount", "found_qty", "found_amount"]
