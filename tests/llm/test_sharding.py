"""Ranges of text columns, and shards that they tell apart."""

from __future__ import annotations

from countwise.llm.ordering import range_limits
from countwise.llm.sharding import assign_shards


def test_limits_equal_a_plain_cut(spark):
    values = ["b"] * 50 + [f"https://example.org/{i:03}" for i in range(45)] + ["", "é", "zz", "zz", "a"]
    rows = spark.createDataFrame([(v,) for v in [*values, None]], "source string")
    ordered = sorted(values, key=str.encode)
    for ranges in (2, 8, 32):
        # The last row that ends in or before each range.
        expected = [ordered[-(-len(ordered) * i // ranges) - 1] for i in range(1, ranges)]
        assert range_limits(rows, "source", ranges) == expected
    assert range_limits(rows.filter("source is null"), "source", 8) == []


def test_shards_part_sources_with_one_beginning(spark):
    rows = spark.createDataFrame([(i, f"https://example.org/{i % 64:02}") for i in range(640)], "id long, source string")
    placed = assign_shards(rows, ["source"], "id", shards=16).collect()
    sources = [{r.source for r in placed if r.shard == s} for s in range(16)]
    assert sum(map(len, sources)) <= 64 + 15  # neighbouring shards share one source at most
