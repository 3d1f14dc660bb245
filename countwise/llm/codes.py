"""Vector compression: each part of a vector becomes the number of its nearest
codebook entry.

Components are small integers, so a batch has few distinct ones per dimension.
Their squared differences to all entries are tabulated once, and the distances
of every part are gathered from these tables and added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Integer steps between two whole numbers of a component.
STEPS = 1024

#: Parts of a vector, entries of a codebook (at most 256, so that a byte names
#: one) and times that the entries are moved.
PARTS, ENTRIES, ROUNDS = 4, 256, 4

#: Vectors whose distances are added up at once.
_ROWS = 1024


def to_integers(vector: Column) -> Column:
    """Each component times STEPS, rounded down. Null for a null vector and for
    one with a null or non-finite component."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS).cast("bigint")))


def _matrix(vectors: pa.Array, length: int) -> np.ndarray:
    """The vectors as rows; none of them may be null."""
    if not (np.diff(vectors.offsets) == length).all():
        raise ValueError(f"vectors must all have {length} components")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def nearest(numbers: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` to each row of ``numbers`` (the first of equally
    near ones) and its squared distance."""
    tables, codes = [], []
    for column, entry in zip(numbers.T, entries.T):
        values, code = np.unique(column, return_inverse=True)
        tables.append((values[:, None] - entry) ** 2)
        codes.append(code)
    at, error = np.empty(len(numbers), np.int64), np.empty(len(numbers), np.int64)
    for start in range(0, len(numbers), _ROWS):
        rows = slice(start, start + _ROWS)
        distance = sum(table[code[rows]] for table, code in zip(tables, codes))
        at[rows] = distance.argmin(axis=1)
        error[rows] = distance.min(axis=1)
    return at, error


def _sums(codebooks: np.ndarray):
    """Per task, the count and the component sums of the parts at each entry."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            numbers = _matrix(batch["numbers"], parts * width)
            if not len(numbers):
                continue
            for p in range(parts):
                part = numbers[:, p * width:(p + 1) * width]
                at, _ = nearest(part, codebooks[p])
                order = np.argsort(at, kind="stable")
                used, first = np.unique(at[order], return_index=True)
                total[p, used, 0] += np.diff(np.append(first, len(at)))
                total[p, used, 1:] += np.add.reduceat(part[order], first)
        at = np.nonzero(total.ravel())[0]
        yield pa.record_batch({"at": pa.array(at), "total": pa.array(total.ravel()[at])})
    return run


def fit_codebooks(vectors: DataFrame) -> np.ndarray | None:
    """Codebooks (part, entry, component) for ``vectors`` (vec_id, numbers).

    They start from the vectors with the smallest ids. ROUNDS times, each entry
    moves to the mean of the parts nearest to it, rounded down; one without
    parts stays. All vectors need the same length, a multiple of PARTS. Rows
    without numbers don't count. Without any other there are no codebooks (None).
    """
    vectors = vectors.select("vec_id", "numbers").filter("numbers is not null")
    start = [r.numbers for r in vectors.orderBy("vec_id", "numbers").limit(ENTRIES).collect()]
    if not start:
        return None
    if len(start[0]) % PARTS or len(set(map(len, start))) > 1:
        raise ValueError(f"vectors need one length, a multiple of {PARTS}")
    codebooks = np.array(start, np.int64).reshape(len(start), PARTS, -1).transpose(1, 0, 2)
    for _ in range(ROUNDS):
        total = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        sums = (vectors.select("numbers").mapInArrow(_sums(codebooks), "at bigint, total bigint")
                .groupBy("at").agg(F.sum("total").alias("total")).toPandas())  # no more rows than the codebooks have numbers
        total.ravel()[sums["at"].to_numpy(np.int64)] = sums["total"].to_numpy(np.int64)
        count = total[..., :1]
        codebooks = np.where(count > 0, total[..., 1:] // np.maximum(count, 1), codebooks)
    return codebooks


def encode(numbers: Column, codebooks: np.ndarray) -> Column:
    """Struct of a vector's ``code``, one byte a part, and its ``error``, the
    squared distance to what the code stands for. Both are null without numbers."""
    parts, _, width = codebooks.shape

    def run(vectors: pa.Array) -> pa.Array:
        known = np.asarray(vectors.is_valid())
        rows = _matrix(vectors.drop_null(), parts * width)
        found = [nearest(rows[:, p * width:(p + 1) * width], codebooks[p]) for p in range(parts)]
        codes, errors = np.full(len(known), None), np.full(len(known), None)
        codes[known] = [bytes(row) for row in np.stack([at for at, _ in found], axis=1).astype(np.uint8)]
        errors[known] = sum(error for _, error in found)
        return pa.StructArray.from_arrays([pa.array(codes, pa.binary()), pa.array(errors, pa.int64())], names=["code", "error"])

    return F.arrow_udf(run, "struct<code: binary, error: bigint>")(numbers)


def decode(codes: Column, codebooks: np.ndarray) -> Column:
    """The vector that each code stands for; null for a null code."""

    def run(values: pa.Array) -> pa.Array:
        parts = np.arange(len(codebooks))
        return pa.array([None if code is None else (codebooks[parts, list(code)].ravel() / STEPS).tolist()
                         for code in values.to_pylist()], pa.list_(pa.float64()))

    return F.arrow_udf(run, "array<double>")(codes)
