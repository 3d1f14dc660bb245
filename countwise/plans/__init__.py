"""Runnable report jobs: each takes a session and the folder holding the
input tables and returns the report as a DataFrame.

The jobs wire the operators together with the default parameters of the
daily reports; the operators themselves take DataFrames, so the same logic
runs over any Spark source.
"""
