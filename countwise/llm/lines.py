"""Line deduplication by pairwise alignment.

Each document is aligned line by line, with patience diff, with the first
document that has one of its long lines or runs of short ones, and the blocks
they have in common are deleted from the later one (the one with the larger id).
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.llm.storage import stored, stored_side

#: Characters that a run of lines needs to bring documents together, and that a
#: common block needs to be deleted.
MIN_CHARS = 40


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, in order, that rises on both sides."""
    tops: list[int] = []
    at: list[int] = []
    before: list[int] = []
    for i, (_, right) in enumerate(pairs):
        pile = bisect_left(tops, right)
        before.append(at[pile - 1] if pile else -1)
        tops[pile:pile + 1] = [right]
        at[pile:pile + 1] = [i]
    found, i = [], at[-1] if at else -1
    while i >= 0:
        found.append(pairs[i])
        i = before[i]
    return found[::-1]


def _numbered(lines: list[int]) -> list[tuple[int, int]]:
    """Each line with the number of equal lines before it."""
    seen: Counter[int] = Counter()
    found = []
    for line in lines:
        found.append((line, seen[line]))
        seen[line] += 1
    return found


def align(left: list[int], right: list[int]) -> list[tuple[int, int]]:
    """Patience diff: pairs of positions of equal lines, rising on both sides.

    Equal lines at both ends are matched first. Between them, the lines that
    occur once on each side are matched in the longest common order, and every
    gap so made is treated likewise. In a gap without such lines, the n-th
    occurrence of a line may match the n-th on the other side. So no line is
    left on both sides of a gap.
    """
    found, gaps = [], [(0, len(left), 0, len(right))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and left[a] == right[b]:
            found.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and left[a_end - 1] == right[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            found.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        once, once_right = Counter(left[a:a_end]), Counter(right[b:b_end])
        place = {line: j for j, line in enumerate(right[b:b_end], b) if once_right[line] == 1}
        anchors = _increasing([(i, place[line]) for i, line in enumerate(left[a:a_end], a)
                               if once[line] == 1 and line in place])
        if not anchors:
            place = {line: j for j, line in enumerate(_numbered(right[b:b_end]), b)}
            anchors = _increasing([(i, place[line]) for i, line in enumerate(_numbered(left[a:a_end]), a) if line in place])
        if anchors:
            found += anchors
            for (i, j), (i_end, j_end) in zip([(a - 1, b - 1), *anchors], [*anchors, (a_end, b_end)]):
                gaps.append((i + 1, i_end, j + 1, j_end))
    return sorted(found)


def common_lines(later: list[int], sizes: list[int], earlier: list[int]) -> list[int]:
    """Positions in ``later`` of the aligned blocks with at least MIN_CHARS."""
    found, block = [], []
    for i, j in [*align(later, earlier), (-1, -1)]:
        if block and (i, j) != (block[-1][0] + 1, block[-1][1] + 1):
            if sum(sizes[k] for k, _ in block) >= MIN_CHARS:
                found += [k for k, _ in block]
            block = []
        block.append((i, j))
    return found


def shortest_runs(sizes: list[int]) -> list[tuple[int, int]]:
    """(position, count) of the runs of lines that have MIN_CHARS characters and
    hold no shorter run that has. Every block with MIN_CHARS holds one of them."""
    found, start, total = [], 0, 0
    for end, size in enumerate(sizes):
        total += size
        if total >= MIN_CHARS:
            while total >= MIN_CHARS:
                total -= sizes[start]
                start += 1
            found.append((start - 1, end - start + 2))
    return found


def _runs(sizes: pa.Array) -> pa.Array:
    return pa.array([[{"at": at, "n": n} for at, n in shortest_runs(x)] for x in sizes.to_pylist()],
                    pa.list_(pa.struct([("at", pa.int32()), ("n", pa.int32())])))


def _aligned(later: pa.Array, sizes: pa.Array, earlier: pa.Array) -> pa.Array:
    return pa.array([common_lines(*x) for x in zip(later.to_pylist(), sizes.to_pylist(), earlier.to_pylist())],
                    pa.list_(pa.int32()))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, removed): the positions of the lines to delete, for documents
    that have any.

    Each of the shortest runs leads from every document that has it to the first
    one only, so the pairs never outnumber the lines, however many copies there
    are. A run is kept in the first document that has it.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    rows = stored(docs.select("doc_id", F.transform(lines, lambda x: F.xxhash64(x)).alias("lines"),
                              F.transform(lines, lambda x: F.length(x)).alias("sizes")), "lines")
    runs = F.arrow_udf(_runs, "array<struct<at: int, n: int>>")("sizes")
    hashes = F.transform("runs", lambda x: F.xxhash64(F.slice("lines", x["at"] + 1, x["n"])))
    each = rows.withColumn("runs", runs).select("doc_id", F.explode(F.array_distinct(hashes)).alias("run"))
    shared = each.groupBy("run").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    # Stored, so that Spark can split the join at a run that very many documents have.
    shared = stored_side(shared.filter("last_id > first_id").select("run", "first_id"), "shared-runs")
    pairs = each.join(shared, "run").filter("doc_id > first_id").select("doc_id", "first_id").distinct()
    earlier = rows.select(F.col("doc_id").alias("first_id"), F.col("lines").alias("first_lines"))
    removed = F.arrow_udf(_aligned, "array<int>")("lines", "sizes", "first_lines")
    return (pairs.join(rows, "doc_id").join(earlier, "first_id")
            .select("doc_id", F.explode(removed).alias("at"))
            .groupBy("doc_id").agg(F.collect_set("at").alias("removed")))


def without_lines(text: Column, removed: Column) -> Column:
    """The text without the lines at the given positions (null: none)."""
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(removed, i))
    return F.when(removed.isNull(), text).otherwise(F.array_join(kept, "\n"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` cut and the count of deleted lines in
    ``n_removed_lines``, a column that is replaced if there is one.

    Null and empty texts stay as they are. Rows that repeat a doc_id are one
    document and are all cut alike.
    """
    removed = stored_side(repeated_lines(docs).withColumnRenamed("removed", "_removed"), "removed-lines")
    return (docs.drop("n_removed_lines").join(removed, "doc_id", "left")
            .withColumn("text", without_lines(F.col("text"), F.col("_removed")))
            .withColumn("n_removed_lines", F.coalesce(F.array_size("_removed"), F.lit(0))).drop("_removed"))
