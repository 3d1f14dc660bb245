"""The Jaccard join against comparing all pairs."""

from __future__ import annotations

import random
import re

import pytest

from countwise.llm import overlaps


def _plain(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("seed, common", [(1, 100), (2, 4), (3, 2)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, seed, common):
    monkeypatch.setattr(overlaps, "COMMON", common)
    monkeypatch.setattr(overlaps, "COMPARED", 7)
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdÉ", k=rng.randint(2, 6))) for _ in range(400)]
    passage = rng.choices(vocabulary, k=25)  # made up, shared by many texts
    texts = [None, "", " \n", "x", "X", "x y", "x y", " ".join("abcdefghijk"), " ".join("abcdefghijkl")]
    for family in range(12):
        base = rng.choices(vocabulary, k=rng.choice([12, 40, 90, 200])) + passage * (family % 2)
        for _ in range(12):  # chains of small changes, so that some are linked only through others
            texts.append(" ".join(base))
            for _ in range(rng.randint(0, 3)):
                base[rng.randrange(len(base))] = rng.choice(vocabulary)
            if rng.random() < 0.2:
                base = base[rng.randint(0, 3):]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id bigint, text string, size int, digest string").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in overlaps.overlapping(docs).collect()}
    expected = _plain(rows)
    assert found == expected and len({g for _, g in expected.values()}) < len(rows) - 20


def test_an_empty_table_gives_no_rows(spark):
    assert overlaps.overlapping(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_the_index_is_shuffled_once(spark, tmp_path):
    spark.createDataFrame([(1, 30, [5, 7]), (2, 31, [7, 9]), (3, 8, [9]), (4, 8, [4])],
                          "doc_id bigint, size bigint, filed array<bigint>").write.parquet(str(tmp_path / "sets"))
    index = overlaps._index(spark.read.parquet(str(tmp_path / "sets")))
    assert sorted(map(tuple, index.select("shingle", "id", "size", "at", "first").collect())) == [
        (7, 1, 30, 1, 1), (7, 2, 31, 0, 1), (9, 2, 31, 1, 2), (9, 3, 8, 0, 2)]
    index.createOrReplaceTempView("index_entries")
    assert spark.sql("EXPLAIN SELECT * FROM index_entries").first()[0].count("Exchange") == 1
