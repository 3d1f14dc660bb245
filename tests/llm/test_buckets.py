"""The set of frequent hashes against plain counts."""

from __future__ import annotations

from collections import Counter

import numpy as np

from countwise.llm.buckets import _packed, frequent_buckets, in_buckets


def _hashes(batches):
    for batch in batches:
        yield np.array(batch["hash"].to_pylist(), np.int64)


def test_frequent_hashes_are_marked(spark):
    random = np.random.default_rng(5)
    pool = random.integers(-2 ** 63, 2 ** 63 - 1, 3000)
    found = [int(h) for h in random.choice(pool, 20_000, p=np.arange(1, 3001) / 4_501_500)] + [-1] * 500
    rows = spark.createDataFrame([(h,) for h in found], "hash bigint").repartition(7)
    marked = in_buckets(np.array([*pool, -1]), frequent_buckets(rows, _hashes, 9))
    counts = Counter(found)
    assert [bool(m) for m in marked] == [counts[int(h)] >= 9 for h in [*pool, -1]]


def test_no_hashes(spark):
    assert not frequent_buckets(spark.createDataFrame([], "hash bigint"), _hashes, 1).any()


def test_a_hash_takes_three_bytes_on_its_way():
    hashes = np.random.default_rng(6).integers(-2 ** 63, 2 ** 63 - 1, 1000)
    assert sum(map(len, _packed(hashes, 9)["keys"].to_pylist())) == 3 * len(hashes)
