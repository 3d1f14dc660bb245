"""Writers of report datasets."""

from countwise.sinks.datasets import write_dataset, write_report_bundle

__all__ = ["write_dataset", "write_report_bundle"]
