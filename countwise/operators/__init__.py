"""DataFrame operators of the variance reports.

Each operator takes and returns DataFrames (or Columns), adds no action of its
own unless documented, and leaves physical planning to Catalyst.
"""
