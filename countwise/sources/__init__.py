"""Readers for the count and reconciliation tables and for raw workbooks."""

from countwise.sources.tables import read_table, CountInputs, ReconInputs
from countwise.sources.workbooks import read_recon_workbooks, read_workbooks, decode_workbooks

__all__ = ["read_table", "CountInputs", "ReconInputs", "read_workbooks", "read_recon_workbooks",
           "decode_workbooks"]
