"""Structured Streaming jobs over count lines arriving as files.

Lines land as Parquet files in a folder; the file source reads them in
arrival (modification time) order, each micro-batch joins the static file
table, and progress is committed to a checkpoint folder so a restart resumes
exactly where the last committed batch ended.
"""
