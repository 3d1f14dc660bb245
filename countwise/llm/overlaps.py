"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Every set of shingles is filed under its rarest ones, in an index whose lists are
cut into blocks by the place that the shingle has in the set; a set looks only
into blocks where enough shingles can still agree. First each set is compared
with one leader, the first set that shares a list with it. That answers for all
sets near the same leader: they are in one group already, or too far apart from
each other by their distances to it. Only what this leaves open is compared.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwise.llm.buckets import frequent_buckets, in_buckets
from countwise.llm.components import connected_components
from countwise.llm.storage import stored, stored_side

SHINGLE_WORDS = 3

#: Least share, in percent, of the shingles of two sets that both must have.
SIMILARITY = 90

#: Bits of a set's sketch. Two sets differ in no fewer shingles than sketch bits.
SKETCH_BITS = 1024

#: Sets from which a shingle is filed last, as it tells little.
COMMON = 100

#: Sets compared with one other set in a task, before its text is sent to more.
COMPARED = 500

_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str) -> np.ndarray:
    """Hashes of a text's distinct shingles, in order. A text of fewer words has
    all of them as one shingle; one without words has none."""
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    found = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        found = found * _MIX + hashes[i:len(words) - width + 1 + i]
        found ^= found >> np.uint64(29)
    return np.unique(found * _MIX)


def _all_shingles(batches):
    """The shingles of each batch of texts, once for each text that has them."""
    for batch in batches:
        yield np.concatenate([*(shingles(t.as_py() or "") for t in batch["text"]), np.empty(0, np.uint64)])


def _described(text: Column, common: np.ndarray) -> Column:
    """A set's size, a digest of it (null if it is empty), its sketch and the
    shingles that it is filed under. Linked sets have one of these in common."""

    def run(texts: pa.Array) -> pa.Array:
        sizes, digests, sketches, filed = [], [], [], []
        for text in texts:
            found = shingles(text.as_py() or "")
            late = in_buckets(found, common)
            first = np.concatenate((found[~late], found[late]))[:len(found) * (100 - SIMILARITY) // 100 + 1]
            sizes.append(len(found))
            digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            odd = np.bincount((found >> np.uint64(32)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS) & 1
            sketches.append(np.packbits(odd.astype(bool)).view(np.int64))
            filed.append(first.view(np.int64))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.list_(pa.int64())),
             pa.array(filed, pa.list_(pa.int64()))], names=["size", "digest", "sketch", "filed"])

    return F.arrow_udf(run, "struct<size: bigint, digest: binary, sketch: array<bigint>, filed: array<bigint>>")(text)


def _shared(left: Column, right: Column) -> Column:
    """The number of shingles that both texts have."""

    def run(texts: pa.Array, others: pa.Array) -> pa.Array:
        known = functools.lru_cache(maxsize=4)(shingles)  # rows with one text often follow each other
        return pa.array([len(np.intersect1d(shingles(a.as_py()), known(b.as_py()), assume_unique=True))
                         for a, b in zip(texts, others)], pa.int64())

    return F.arrow_udf(run, "bigint")(left, right)


def _linked(gap: str = "gap", sizes: str = "size_a + size_b") -> str:
    return f"{100 + SIMILARITY} * ({gap}) <= {100 - SIMILARITY} * ({sizes})"


def compare(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) that may be linked by size and sketch, as (a, b, size_a,
    size_b, gap); ``gap`` is the number of shingles that only one of the two has.

    The text of a ``b`` in many pairs is sent to several tasks, so that none has
    to compare them all.
    """
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("size").alias(f"size_{side}"),
                                       F.col("sketch").alias(f"sketch_{side}")), side)
    bits = " + ".join(f"bit_count(sketch_a[{i}] ^ sketch_b[{i}])" for i in range(SKETCH_BITS // 64))
    pairs = stored(pairs.filter(_linked(f"greatest(abs(size_a - size_b), {bits})")).select("a", "b", "size_a", "size_b"), "near-pairs")
    spread = pairs.groupBy("b").agg(F.ceil(F.count("*") / COMPARED).cast("int").alias("tasks"))
    pairs = stored_side(pairs.join(spread, "b").withColumn("task", F.pmod(F.xxhash64("a"), "tasks").cast("int")), "pairs")
    others = stored_side(spread.select("b", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task")), "others")
    texts = docs.select("doc_id", "text")
    left = texts.join(pairs, texts["doc_id"] == pairs["a"]).drop("doc_id").withColumnRenamed("text", "text_a")
    right = texts.join(others, texts["doc_id"] == others["b"]).drop("doc_id").withColumnRenamed("text", "text_b")
    both = left.hint("merge").join(right, ["b", "task"]).withColumn("both", _shared(F.col("text_a"), F.col("text_b")))
    return stored(both.withColumn("gap", F.expr("size_a + size_b - 2 * both"))
                  .select("a", "b", "size_a", "size_b", "gap"), "compared")


def _index(sets: DataFrame) -> DataFrame:
    """An entry for each set under each of its filed shingles, with the ``first`` set
    there. Shingles of a single set are left out. All entries are shuffled once."""
    entries = sets.select(F.col("doc_id").alias("id"), "size", F.posexplode("filed").alias("at", "shingle"))
    same = Window.partitionBy("shingle")
    return (entries.select("*", F.min("id").over(same).alias("first"), F.max("id").over(same).alias("last"))
            .filter("first < last").drop("last"))


def _open_pairs(entries: DataFrame, groups: DataFrame, answers: DataFrame) -> DataFrame:
    """The pairs that may be linked, but are in different groups so far."""
    members = stored(entries.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id"))
                     .join(answers, "id", "left")
                     .select("shingle", "id", "size", "at", "group", "leader", "gap",
                             F.floor(F.log2(F.col("at") + 1)).cast("int").alias("block")), "members")
    parts = members.groupBy("shingle", "group").agg(F.count("*").alias("n"))
    mixed = (parts.groupBy("shingle").agg(F.max(F.struct("n", "group")).alias("largest"), F.count("*").alias("groups"))
             .filter("groups > 1").select("shingle", F.col("largest.group").alias("largest")))
    # One of the two is outside the largest group, so only such sets search the list.
    searching = members.join(mixed, "shingle").filter("group <> largest")
    # The other set is no larger than what is left of this one allows, which bounds the place of the shingle in it.
    largest = f"(100 * size - {100 + SIMILARITY} * at) / {SIMILARITY}"
    last = f"greatest(floor((100 * {largest} - {SIMILARITY} * size) / {100 + SIMILARITY}), 0)"
    searching = searching.withColumn("last", F.expr(last)).select(
        "shingle", F.col("id").alias("a"), F.col("size").alias("size_a"), F.col("at").alias("at_a"), F.col("group").alias("group_a"),
        F.col("leader").alias("leader_a"), F.col("gap").alias("gap_a"), "largest",
        F.explode(F.sequence(F.lit(0), F.floor(F.log2(F.col("last") + 1)).cast("int"))).alias("block"))
    found = searching.join(members, ["shingle", "block"]).filter(
        "group <> group_a and (group = largest or a > id)"
        f" and {100 + SIMILARITY} * least(size_a - at_a, size - at) >= {SIMILARITY} * (size_a + size)"
        f" and {_linked('abs(size_a - size)', 'size_a + size')}"
        # Two sets differ by no less than their distances to one leader do.
        f" and (leader is null or leader_a is null or leader <> leader_a or {_linked('abs(gap_a - gap)', 'size_a + size')})")
    return found.select("a", F.col("id").alias("b")).distinct()


def overlapping(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of ``docs`` (doc_id, text).

    Two documents are linked if both have at least SIMILARITY percent of the
    shingles that either has; ``component_id`` is the smallest id that a document
    reaches over links, its own included. Texts without words (null and empty
    ones too) have no shingles and no links. Equal sets are joined into one
    before any comparison. Rows that repeat a doc_id need equal texts.
    """
    docs = docs.select("doc_id", "text")
    common = frequent_buckets(docs.select("text"), _all_shingles, COMMON)
    rows = stored(docs.select("doc_id", _described(F.col("text"), common).alias("s")).select("doc_id", "s.*"), "shingle-sets")
    sets = stored(rows.filter("digest is not null").groupBy("digest")
                  .agg(F.min(F.struct("doc_id", "size", "sketch", "filed")).alias("s")).select("digest", "s.*"), "distinct-sets")
    entries = stored(_index(sets), "index")
    leaders = entries.filter("first < id").groupBy(F.col("id").alias("a")).agg(F.min("first").alias("b"))
    answers = compare(leaders, sets, docs)
    links = answers.filter(_linked()).select("a", "b")
    groups = connected_components(links)
    more = compare(_open_pairs(entries, groups.withColumnRenamed("node", "id"),
                               answers.select(F.col("a").alias("id"), F.col("b").alias("leader"), "gap")), sets, docs).filter(_linked())
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more.select("a", "b")))
    found = (sets.select("digest", "doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .select("digest", F.coalesce("component", "doc_id").alias("component_id")))
    return (rows.select("doc_id", F.col("size").alias("n_shingles"), "digest").join(found, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
