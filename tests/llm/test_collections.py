"""Operators that compare documents, against plain versions of themselves."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from countwise.llm import components, lines, ordering, sharding, simhash, substrings


def _copies(seed: int, n: int = 60) -> list[tuple[int, str | None]]:
    """Made-up texts with copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(300)]
    passage = " ".join(rng.choices(words, k=20))
    texts: list[str | None] = [None, "", "", " ", "x", "aaaa" * 60, "aaaa" * 50, "short one"]
    for i in range(n):
        if i % 3 and len(texts) > 10:
            base = (rng.choice(texts[8:]) or "").split(" ")
            base[rng.randrange(len(base))] = rng.choice(words)
            texts.append(" ".join(base))
        else:
            texts.append(" ".join(rng.choices(words, k=rng.randint(5, 80))) + ("\n" + passage if i % 2 else ""))
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts))


def _table(spark, rows):
    return spark.createDataFrame([(*r, "other") for r in rows], "doc_id bigint, text string, component string").repartition(5)


def _groups(nodes, linked):
    group = {n: n for n in nodes}
    for a, b in linked:
        low, high = sorted((group[a], group[b]))
        group = {n: low if g == high else g for n, g in group.items()}
    return group


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 20)] + [(50, 50), (60, 61), (61, 60)]
    found = components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    nodes = {x for e in edges if e[0] != e[1] for x in e}
    assert {r.node: r.component for r in found.collect()} == _groups(nodes, [e for e in edges if e[0] != e[1]])
    assert found.count() == len(nodes)


def test_near_duplicates_equal_all_comparisons(spark):
    rows = _copies(1)
    prints = {i: simhash.fingerprint_of(t or "") for i, t in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(_table(spark, rows)).collect()}
    assert found == _groups(prints, links)
    kept = simhash.keep_one_of_each(_table(spark, rows))
    assert {r.doc_id for r in kept.collect()} == set(found.values())
    assert kept.columns == ["doc_id", "text", "component"]


@pytest.mark.parametrize("seed", [1, 2])
def test_anchors_bring_all_links_together(seed):
    rng = np.random.default_rng(seed)
    prints = np.full(5000, 0x123456789ABCDEF0, np.uint64)
    for _ in range(5):  # a dense cloud, more than DIRECT fingerprints at one anchor
        prints ^= np.where(rng.random(5000) < 0.6, np.uint64(1) << rng.integers(0, 64, 5000).astype(np.uint64), np.uint64(0))
    prints = np.unique(np.append(prints, ~prints[:1]))  # and one far from all others
    rows, anchors = simhash.anchors(prints)
    order = np.argsort(anchors, kind="stable")
    first = rows[order][simhash.link_rows(anchors[order], prints[rows[order]])]
    label, plain = np.arange(len(prints)), np.arange(len(prints))
    simhash._tie(label, rows[order], first)
    near = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3)
    simhash._tie(plain, *near)
    assert (label == plain).all() and len(set(plain)) > 1


def test_repeated_strings_equal_a_plain_search(spark):
    rows = _copies(2) + [(2000 + i, "x" * i + "A license line that very many documents have in common." + str(i)) for i in range(40)]
    seen, expected = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        cut = {j for k, s in enumerate(strings) if s in seen for j in range(k, k + 50)}
        seen.update(strings)
        expected[i] = bytes(b for k, b in enumerate(data) if k not in cut)
    found = substrings.remove_repeats(_table(spark, rows)).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == expected


def test_suffix_array_sorts_all_suffixes():
    rng = random.Random(3)
    for _ in range(500):
        text = bytes(rng.choices(b"ab\x00\xff"[:rng.randint(1, 4)], k=rng.randint(0, 50)))
        assert substrings.suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_common_lines_go_from_the_later_document(spark):
    long = [f"line {i} of a made-up text that is long enough to count" for i in range(8)]
    rows = [(1, "\n".join(long[:5])), (2, "\n".join(["new start", *long[1:4], "new end"])), (3, "\n".join(long[:5])),
            (4, "nothing in common"), (5, None), (6, ""), (7, "\n".join([long[7], "x"])), (8, "\n".join(["y", long[7]]))]
    found = {r.doc_id: r.text for r in lines.remove_repeated_lines(_table(spark, rows)).collect()}
    assert found == {1: rows[0][1], 2: "new start\nnew end", 3: "", 4: "nothing in common", 5: None, 6: "", 7: rows[6][1], 8: "y"}


@pytest.mark.parametrize("n", [50, 51, 400])
def test_a_line_goes_from_all_later_documents_however_many_have_it(spark, n):
    notice = "This notice stands at the end of every single document here."
    rows = [(i, f"document number {i} has its own text, and no other has it\n{notice}") for i in range(n)]
    found = {r.doc_id: r.text for r in lines.remove_repeated_lines(_table(spark, rows)).collect()}
    assert found == {i: text if i == 0 else text.split("\n")[0] for i, text in rows}


def test_blocks_of_short_lines_go_from_the_later_document(spark):
    verse = [f"short line {i}" for i in range(9)]  # made up; four of them have 48 characters, three have 36
    rows = [(1, "\n".join(verse)), (2, "\n".join(verse)), (3, "\n".join(["new", *verse[2:6], "end"])),
            (4, "\n".join(["new", *verse[2:5], "end"]))]
    found = {r.doc_id: r.text for r in lines.remove_repeated_lines(_table(spark, rows)).collect()}
    assert found == {1: rows[0][1], 2: "", 3: "new\nend", 4: rows[3][1]}


def test_every_block_that_is_long_enough_holds_a_shortest_run():
    rng = random.Random(6)
    for _ in range(200):
        sizes = [rng.choice((0, 0, 3, 12, 25, 39, 40, 90)) for _ in range(rng.randint(0, 12))]
        runs = lines.shortest_runs(sizes)
        assert all(sum(sizes[at:at + n]) >= lines.MIN_CHARS for at, n in runs)
        for i in range(len(sizes)):
            for j in range(i, len(sizes)):
                held = any(i <= at and at + n <= j + 1 for at, n in runs)
                assert held == (sum(sizes[i:j + 1]) >= lines.MIN_CHARS)


def test_alignment_rises_on_both_sides():
    rng = random.Random(5)
    for _ in range(300):
        a, b = ([rng.randrange(12) for _ in range(rng.randint(0, 15))] for _ in range(2))
        pairs = lines.align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
        assert lines.align(a, a) == [(i, i) for i in range(len(a))]
        for (i, j), (i_end, j_end) in zip([(-1, -1), *pairs], [*pairs, (len(a), len(b))]):
            assert not set(a[i + 1:i_end]) & set(b[j + 1:j_end])  # nothing shared is left in a gap


def test_lines_that_repeat_in_a_document_go_from_the_later_one(spark):
    line = "A made-up line of more than forty characters, held twice."
    rows = [(1, f"a\n{line}\nb\n{line}\nc"), (2, f"d\n{line}\ne\n{line}\nf"), (3, f"{line}\ng\n{line}\nh\n{line}\ni")]
    found = {r.doc_id: r.text for r in lines.remove_repeated_lines(_table(spark, rows)).collect()}
    assert found == {1: rows[0][1], 2: "d\ne\nf", 3: f"g\nh\n{line}\ni"}


def test_hilbert_curve_visits_each_cell_next_to_the_last():
    for dimensions, bits in ((2, 3), (3, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions)).reshape(dimensions, -1)
        order = np.argsort(sharding.hilbert_index(cells, bits))
        assert (np.abs(np.diff(cells[:, order], axis=1)).sum(axis=0) == 1).all()


@pytest.mark.parametrize("n", [0, 5, 203])
def test_shards_differ_by_one_row_at_most(spark, n):
    rows = [(i, None if i % 7 == 0 else f"s{i % 5}", i * i % 37) for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    found = sharding.assign_shards(table, ["source", "size"], "doc_id", 16).collect()
    by_shard = {s: sorted(r.slot for r in found if r.shard == s) for s in range(16)}
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    assert sum(map(len, by_shard.values())) == n and max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1


def test_kth_largest_of_many_equal_and_far_values(spark, monkeypatch):
    monkeypatch.setattr(ordering, "DRIVER_VALUES", 10)
    values = [float(x) for x in [5] * 40 + list(range(100)) + [1e12, -1e12]]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 50, 96, 120, 142):
        assert ordering.kth_largest(table, "v", k) == sorted(values, reverse=True)[k - 1]
    assert ordering.kth_largest(table, "v", 0) == float("inf") and ordering.kth_largest(table, "v", 143) == -float("inf")


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    for operator in (simhash.near_duplicates, lines.remove_repeated_lines, substrings.remove_repeats):
        assert operator(empty).count() == 0


def test_written_shards_hold_every_document_once(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}", f"s{i % 3}") for i in range(40)], "doc_id bigint, text string, source string")
    sharding.write_shards(docs, sharding.assign_shards(docs, ["source", "doc_id"], "doc_id", 4), str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert {(r.doc_id, r.text) for r in back.collect()} == {(i, f"text {i}") for i in range(40)}
    assert [r["count"] for r in back.groupBy("shard").count().collect()] == [10] * 4
