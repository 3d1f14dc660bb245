"""Parquet tables of decoded workbook cells.

Each table is read with its fixed schema, so no job infers types and the scan
only decodes the columns a plan actually uses (Catalyst prunes the rest and
pushes filters into the Parquet reader).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from countwise.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class CountInputs:
    """The daily count report tables: one row per file and per decoded line."""

    files: DataFrame
    lines: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "CountInputs":
        return cls(read_table(spark, data_dir, "count_files"),
                   read_table(spark, data_dir, "count_lines"))


@dataclass(frozen=True)
class ReconInputs:
    """The reconciliation upload tables: one row per file and per line."""

    files: DataFrame
    lines: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "ReconInputs":
        return cls(read_table(spark, data_dir, "recon_files"),
                   read_table(spark, data_dir, "recon_lines"))
