"""Exact removal of repeated byte strings with suffix arrays.

A byte goes if a string of ``LENGTH`` bytes around it also starts in an earlier
document. To bring equal strings together, each string of ``LENGTH`` bytes is
filed under the smallest gram hash inside it, which is the same wherever the
string occurs. Strings next to each other mostly share that gram, so a document
becomes a row of short blocks. If the blocks under a gram that several documents
have all agree in their content hash, they are repeats as a whole. If not, they
are sorted with a suffix array, whose neighbours with a common prefix of
``LENGTH`` bytes are the repeats.
"""

from __future__ import annotations

from collections import Counter
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.llm.storage import stored, stored_side

LENGTH = 50
GRAM = 16

#: Bits of the filter that keeps grams of a single document out of the second
#: pass. It is broadcast and always has this size (16 MB); the fuller it gets,
#: the more blocks pass that then match nothing.
FILTER_BITS = 27

#: Bytes of blocks that one suffix array covers.
ARRAY_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def blocks_of(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Gram hash, place of the gram, first start and last start of each block: a
    run of LENGTH-byte strings that are filed under the same gram occurrence."""
    n = len(text) - LENGTH + 1
    if n <= 0:
        return np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3
    gram, width, base = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), 1, _BASE
    while width < GRAM:
        gram = gram[:-width] * np.uint64(base) + gram[width:]
        width, base = width * 2, base * base & _MASK
    gram ^= gram >> np.uint64(31)
    gram *= np.uint64(_BASE)
    # Smallest hash, then leftmost place, of the grams inside each string.
    least = (gram & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(gram), dtype=np.uint64)
    window, width = LENGTH - GRAM + 1, 1
    while width * 2 <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[window - width:window - width + n])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    return gram[place[first]], place[first], first, np.append(first[1:], n) - 1


def _ids(text: bytes, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A number for each block's content; 48 bits, as it only tells apart blocks
    that share a gram."""
    view, digest = memoryview(text), xxhash.xxh64_intdigest
    return np.array([digest(view[a:b]) >> 16 for a, b in zip(first.tolist(), (last + LENGTH).tolist())], np.int64)


def _blocks(words: np.ndarray | None):
    """(gram, id, doc_id, start, size) of the blocks whose gram is in the filter,
    or of all blocks."""

    def run(batches):
        for batch in batches:
            columns, sizes = [[np.empty(0, np.int64)] * 4], []
            for text in batch["text"].cast(pa.binary()):
                text = text.as_py() or b""
                gram, _, first, last = blocks_of(text)
                if words is not None:
                    found = _held(words, gram)
                    gram, first, last = gram[found], first[found], last[found]
                columns.append([gram.view(np.int64), _ids(text, first, last), first, last - first + LENGTH])
                sizes.append(len(gram))
            gram, ids, start, size = (np.concatenate(c) for c in zip(*columns))
            yield pa.record_batch({
                "gram": pa.array(gram), "id": pa.array(ids),
                "doc_id": batch["doc_id"].take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
                "start": pa.array(start.astype(np.int32)), "size": pa.array(size.astype(np.int32))})
    return run


def _held(words: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Positions of the grams whose bit is set."""
    slot = gram & np.uint64((1 << FILTER_BITS) - 1)
    return np.flatnonzero(words[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1))


def _filter(repeated: DataFrame) -> np.ndarray:
    """The bits of all ``repeated`` grams in words of 64."""
    slot = F.col("gram").bitwiseAND((1 << FILTER_BITS) - 1)
    words = (repeated.select(F.shiftright(slot, 6).alias("word"),
                             F.expr("shiftleft(1L, cast(gram & 63 as int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    found = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    found[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return found


def _contents(words: np.ndarray):
    """(gram, id, at, block, first_id) of the blocks whose gram is in the filter:
    one row for equal blocks of a batch, with the smallest doc_id. ``at`` is the
    place of the gram in the block."""

    def run(batches):
        for batch in batches:
            rows: dict[tuple[int, bytes], list] = {}
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary())):
                text = text.as_py() or b""
                gram, place, first, last = blocks_of(text)
                found = _held(words, gram)
                first, last = first[found], last[found]
                for g, i, at, a, b in zip(*(x.tolist() for x in (
                        gram[found].view(np.int64), _ids(text, first, last), place[found] - first, first, last + LENGTH))):
                    row = rows.setdefault((g, text[a:b]), [i, at, doc_id])
                    row[2] = min(row[2], doc_id)
            ids, at, first_id = zip(*rows.values()) if rows else ((), (), ())
            yield pa.record_batch({
                "gram": pa.array([g for g, _ in rows], pa.int64()), "id": pa.array(ids, pa.int64()),
                "at": pa.array(at, pa.int32()), "block": pa.array([b for _, b in rows], pa.binary()),
                "first_id": pa.array(first_id, pa.int64())})
    return run


def suffix_array(text: bytes, depth: int = LENGTH) -> np.ndarray:
    """Starts of the suffixes of ``text`` in the order of their first ``depth``
    bytes at least, by two-stage sorting.

    Only suffixes smaller than their successor are sorted by comparison. Every
    other suffix is larger than the one after it, so a scan over the buckets of
    first bytes meets that one first and then knows the place of its
    predecessor: the next free one in its bucket.
    """
    n = len(text)
    if n == 0:
        return np.empty(0, np.int64)
    codes = np.frombuffer(text, np.uint8)
    changes = np.flatnonzero(np.append(codes[1:] != codes[:-1], True))
    after = changes[np.searchsorted(changes, np.arange(n))]  # last place of each run of equal bytes
    smaller = np.append(codes, 0)[after + 1] > codes
    smaller[after == n - 1] = False
    direct = np.flatnonzero(smaller).tolist()
    direct.sort(key=lambda i: text[i:i + depth])
    sizes = np.bincount(codes, minlength=256)
    ends = np.cumsum(sizes)
    order = np.full(n, -1, np.int64)
    kept = np.bincount(codes[smaller], minlength=256)  # these fill the back of each bucket
    places = np.concatenate([np.arange(e - k, e) for e, k in zip(ends, kept)])
    order[places] = direct
    order, free, larger = order.tolist(), (ends - sizes).tolist(), (~smaller).tolist()
    order[free[text[-1]]] = n - 1  # larger than the empty suffix after it
    free[text[-1]] += 1
    for i in order:  # places ahead are filled on the way
        if i > 0 and larger[i - 1]:
            byte = text[i - 1]
            order[free[byte]] = i - 1
            free[byte] += 1
    return np.array(order, np.int64)


def earliest_owner(blocks: list[bytes], owners: np.ndarray) -> list[np.ndarray]:
    """For each string of LENGTH bytes in each block, the smallest owner of a
    block that has it."""
    text = b"".join(blocks)
    sizes = np.fromiter(map(len, blocks), np.int64)
    ends = np.cumsum(sizes)
    order = suffix_array(text)
    block = np.searchsorted(ends, order, "right")
    whole = order + LENGTH <= ends[block]
    order, owner = order[whole], owners[block[whole]]
    strings = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), LENGTH)
    new = np.ones(len(order), bool)
    for at in range(0, len(order) - 1, 100_000):  # common prefixes of neighbours
        part = order[at:at + 100_001]
        new[at + 1:at + len(part)] = (strings[part[1:]] != strings[part[:-1]]).any(axis=1)
    runs = np.flatnonzero(new)
    least = np.full(len(text), np.iinfo(np.int64).max)
    least[order] = np.repeat(np.minimum.reduceat(owner, runs), np.diff(runs, append=len(order)))
    return [least[e - s:e - LENGTH + 1] for s, e in zip(sizes, ends)]


def _may_repeat(rows: list[tuple]) -> np.ndarray:
    """Rows (gram, at, block, ...) that may share a string with another one. A
    common string holds the gram and half of what is left on one side of it, so
    those bytes must be equal."""
    half = (LENGTH - GRAM) // 2
    sides = [((gram, block[at - half:at] if at >= half else None),
              (gram, None, block[at + GRAM:at + GRAM + half] if len(block) >= at + GRAM + half else None))
             for gram, at, block, *_ in rows]
    seen = Counter(side for pair in sides for side in pair if side[-1] is not None)
    return np.flatnonzero([seen[a] > 1 or seen[b] > 1 for a, b in sides])


def _first_ranges(rows: list[tuple]) -> pa.RecordBatch:
    """(gram, id, first_id, ranges) of whole groups of different blocks (gram, at,
    block, id, first_id): the strings of each block, as runs of starts, that a
    document before the block's first one has too."""
    ranges: list[list[dict]] = [[] for _ in rows]
    close = _may_repeat(rows)
    if len(close):
        owners = np.array([rows[i][4] for i in close], np.int64)
        for i, owner, least in zip(close, owners, earliest_owner([rows[i][2] for i in close], owners)):
            edges = np.flatnonzero(np.diff(np.concatenate(([0], least < owner, [0]))))
            ranges[i] = [{"a": int(a), "b": int(b) - 1} for a, b in zip(edges[::2], edges[1::2])]
    return pa.record_batch({
        "gram": pa.array([r[0] for r in rows], pa.int64()), "id": pa.array([r[3] for r in rows], pa.int64()),
        "first_id": pa.array([r[4] for r in rows], pa.int64()),
        "ranges": pa.array(ranges, pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())])))})


def _rows(batches):
    for batch in batches:
        yield from zip(*(batch[c].to_pylist() for c in ("gram", "at", "block", "id", "first_id")))


def _compare(batches):
    """Suffix arrays over the blocks of rows sorted by gram, of about ARRAY_BYTES
    each. Grams with a single block are left out."""
    held: list[tuple] = []
    size = 0
    for _, group in groupby(_rows(batches), key=itemgetter(0)):
        blocks: dict[bytes, tuple] = {}
        for row in group:  # equal blocks of different batches
            known = blocks.get(row[2])
            if known is None or row[4] < known[4]:
                blocks[row[2]] = row
        if len(blocks) > 1:
            held += blocks.values()
            size += sum(map(len, blocks))
        if size >= ARRAY_BYTES:
            yield _first_ranges(held)
            held, size = [], 0
    if held:
        yield _first_ranges(held)


def _merge(starts: list[dict]) -> list[dict]:
    """Byte spans covered by the strings with the given runs of starts."""
    found: list[dict] = []
    for run in sorted(starts, key=lambda r: r["a"]):
        if found and run["a"] <= found[-1]["end"]:
            found[-1]["end"] = max(found[-1]["end"], run["b"] + LENGTH)
        else:
            found.append({"start": run["a"], "end": run["b"] + LENGTH})
    return found


SPANS_TYPE = "array<struct<start: int, end: int>>"
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): the byte spans of each document (doc_id, text) that are
    covered by strings of LENGTH bytes of earlier documents. Documents without
    any are left out, so are null texts and those under LENGTH bytes."""
    docs = docs.select("doc_id", "text").filter("octet_length(text) >= %d" % LENGTH)
    schema = "gram bigint, id bigint, doc_id bigint, start int, size int"
    repeated = stored(docs.mapInArrow(_blocks(None), schema).groupBy("gram").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"),
        F.min("id").alias("id"), F.max("id").alias("other_id")).filter("first_id < last_id"), "repeated-grams")
    # All blocks under a gram are equal, so they are repeats as a whole ...
    ranges_type = "array<struct<a: int, b: int>>"
    equal = repeated.filter("id = other_id").select("gram", "id", "first_id", F.array().cast(ranges_type).alias("ranges"))
    # ... or they differ and are compared string by string.
    mixed = _filter(repeated.filter("id <> other_id"))
    compared = (docs.mapInArrow(_contents(mixed), "gram bigint, id bigint, at int, block binary, first_id bigint")
                .repartition("gram").sortWithinPartitions("gram")
                .mapInArrow(_compare, f"gram bigint, id bigint, first_id bigint, ranges {ranges_type}"))
    own = F.transform("ranges", lambda r: F.struct((r["a"] + F.col("start")).alias("a"), (r["b"] + F.col("start")).alias("b")))
    whole = F.array(F.struct(F.col("start").alias("a"), (F.col("start") + F.col("size") - LENGTH).alias("b")))
    found = (docs.mapInArrow(_blocks(_filter(repeated)), schema).join(equal.unionByName(compared), ["gram", "id"])
             .select("doc_id", F.when(F.col("doc_id") > F.col("first_id"), whole).otherwise(own).alias("runs"))
             .filter(F.size("runs") > 0))
    merge = F.arrow_udf(lambda runs: pa.array(map(_merge, runs.to_pylist()), _ARROW_SPANS), SPANS_TYPE)
    return found.groupBy("doc_id").agg(F.flatten(F.collect_list("runs")).alias("runs")).select(
        "doc_id", merge("runs").alias("spans"))


def cut_spans(text: bytes, spans: list[dict] | None) -> bytes:
    """The bytes outside the spans."""
    ends = [0, *(s["end"] for s in spans or [])]
    starts = [*(s["start"] for s in spans or []), len(text)]
    return b"".join(text[a:b] for a, b in zip(ends, starts))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``kept``, the remaining bytes of the text (empty for a null
    text), and ``spans``, what was removed. Columns of these names are replaced."""
    spans = stored_side(repeated_spans(docs), "repeated-spans")
    cut = F.arrow_udf(lambda texts, found: pa.array(
        [cut_spans(t.as_py() or b"", s.as_py()) for t, s in zip(texts.cast(pa.binary()), found)], pa.binary()), "binary")
    return docs.drop("spans", "kept").join(spans, "doc_id", "left").withColumn("kept", cut("text", "spans"))
