"""Vector compression against plain arithmetic."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from countwise.llm import codes


def _plain(rows):
    kept = {i: [math.floor(1024 * x) for x in v] for i, v in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // 4
    parts = {i: [tuple(v[p * width:(p + 1) * width]) for p in range(4)] for i, v in kept.items()}
    books = [[parts[i][p] for i in sorted(parts)[:256]] for p in range(4)]

    def near(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(4):
        for p, book in enumerate(books):
            members = {}
            for v in parts.values():
                members.setdefault(near(v[p], book)[1], []).append(v[p])
            books[p] = [tuple(sum(c) // len(c) for c in zip(*members[k])) if k in members else e for k, e in enumerate(book)]
    found = {i: [near(v[p], books[p]) for p in range(4)] for i, v in parts.items()}
    return books, {i: (bytes(k for _, k in f), sum(e for e, _ in f)) for i, f in found.items()}


@pytest.mark.parametrize("n", [3, 420])
def test_codes_equal_plain_arithmetic(spark, n):
    rng = random.Random(n)
    rows = [(i, [rng.gauss(0, 0.02) for _ in range(8)]) for i in rng.sample(range(-500, 500), n)]
    rows += [(1000 + i, rows[0][1]) for i in range(30)]
    odd = [(2001, None), (2002, [None] * 8), (2003, [math.nan] + [0.0] * 7), (2004, [math.inf] + [0.0] * 7)]
    table = spark.createDataFrame([*rows, *odd], "vec_id bigint, embedding array<double>").repartition(4)
    vectors = table.withColumn("numbers", codes.to_integers(F.col("embedding")))
    books = codes.fit_codebooks(vectors)
    expected_books, expected = _plain([*rows, *odd])
    assert books.tolist() == [[list(e) for e in book] for book in expected_books]
    found = vectors.select("vec_id", codes.encode(F.col("numbers"), books).alias("c")).select("vec_id", "c.*")
    by_id = {r.vec_id: (r.code and bytes(r.code), r.error) for r in found.collect()}
    assert by_id == expected | {i: (None, None) for i, _ in odd}
    back = found.select("code", codes.decode(F.col("code"), books).alias("v")).filter("code is not null").first()
    assert np.allclose(back.v, np.concatenate([books[p][k] for p, k in enumerate(back.code)]) / 1024)


def test_no_vectors_give_no_codebooks(spark):
    for rows in ([], [(1, None)]):
        assert codes.fit_codebooks(spark.createDataFrame(rows, "vec_id bigint, numbers array<bigint>")) is None
