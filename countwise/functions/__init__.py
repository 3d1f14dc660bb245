"""Column expressions: cell parsing, labels and display formatting.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none of them calls Python per row.
"""

from countwise.functions.parsing import (
    is_number_text, number_or_zero, number_or_null, strip_float_suffix,
    sku_key, warehouse_code, snapshot_label, snapshot_date, implied_price,
    zero_if_null,
)
from countwise.functions.labels import classify_status, residual_side, snapshot_delta

__all__ = [
    "is_number_text", "number_or_zero", "number_or_null", "strip_float_suffix",
    "sku_key", "warehouse_code", "snapshot_label", "snapshot_date",
    "implied_price", "zero_if_null", "classify_status", "residual_side",
    "snapshot_delta",
]
