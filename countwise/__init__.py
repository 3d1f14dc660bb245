"""countwise: stock-count variance analytics on Spark.

Daily warehouse count reports are stacked into one ledger of signed count
differences (positive = stock lost, negative = stock found).  The library
splits every difference into lost and found quantity and value, summarises and
ranks them by warehouse, category and SKU, follows each SKU's variance across
reports, and nets a base warehouse against the others to show what remains
open.  Every operator is a DataFrame -> DataFrame function, so Catalyst plans
the whole job and nothing but small calendars reaches the driver.
"""

__version__ = "0.1.0"
