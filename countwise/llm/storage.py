"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.session import checkpoint_root

#: Rows up to which a stored table is broadcast to the tasks that join it.
BROADCAST_ROWS = 200_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors reach and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a
    recomputation, and row positions or samples stay as they were written.
    Every call takes a folder of its own, so nothing earlier is overwritten.
    """
    path = f"{checkpoint_root(df.sparkSession)}/countwise/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_side(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored as the narrow side of a join: broadcast if it has at most
    BROADCAST_ROWS rows, so that the texts on the other side needn't be
    shuffled, and left to Spark beyond that."""
    table = stored(df, name)
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
