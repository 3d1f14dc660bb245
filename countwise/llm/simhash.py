"""Near-duplicate documents by SimHash fingerprints and anchor points.

Two fingerprints that differ in at most ``MAX_DISTANCE`` of 64 bits differ in
at most one bit of one of their 32-bit halves. The code words of a Hamming code
on 31 of those bits are the anchors: each half lies within one bit of exactly
one (the covering radius). So a half goes to every anchor within that radius
plus the one differing bit, which are 16 at most, and any two linked
fingerprints meet at an anchor, where all 64 bits are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.llm.components import connected_components
from countwise.llm.storage import stored, stored_side

SHINGLE_WORDS = 3
SEED = 42
MAX_DISTANCE = 3

#: Fingerprints at an anchor that are compared directly; larger groups are
#: first split by the bytes of their other half.
DIRECT = 2048


def fingerprint_of(text: str) -> int:
    """The SimHash of a text's word shingles; 0 if it has no words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    line, width = b" ".join(words), min(SHINGLE_WORDS, len(words))
    lengths = np.fromiter(map(len, words), np.int64) + 1
    ends = np.cumsum(lengths) - 1
    starts = ends - lengths + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(
        starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def fingerprint(text: Column) -> Column:
    """The fingerprint as a signed 64-bit integer; that of a null text is 0."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint_of(t.as_py() or "") for t in texts], np.uint64).view(np.int64))

    return F.arrow_udf(run, "bigint")(text)


def _syndrome(half: np.ndarray) -> np.ndarray:
    """XOR of the positions (1 to 31) of the bits that are set: 0 for anchors,
    otherwise the position of the one bit to flip to reach an anchor."""
    found = np.zeros(len(half), np.uint64)
    for position in range(1, 32):
        found ^= (half >> np.uint64(position - 1) & np.uint64(1)) * np.uint64(position)
    return found


#: The sets of at most two of 31 positions whose XOR is the row's number, as bit masks.
_FLIPS = [[0]] + [[1 << s - 1] + [1 << i - 1 | 1 << (i ^ s) - 1 for i in range(1, 32) if i < i ^ s]
                  for s in range(1, 32)]


def anchors(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All anchors of each fingerprint: row numbers and anchors. Bit 31 of an
    anchor tells the two halves apart."""
    rows, found = [], []
    for which in (0, 1):
        half = fingerprints >> np.uint64(32 * which) & np.uint64(0x7FFFFFFF)
        syndromes = _syndrome(half)
        for s, flips in enumerate(_FLIPS):
            at = np.flatnonzero(syndromes == s)
            for flip in flips:
                rows.append(at)
                found.append(half[at] ^ np.uint64(flip) | np.uint64(which << 31))
    return np.concatenate(rows), np.concatenate(found)


def _replicate(batches):
    for batch in batches:
        fingerprints = batch["fp"].to_numpy()
        rows, found = anchors(fingerprints.view(np.uint64))
        yield pa.record_batch({"anchor": pa.array(found.view(np.int64)), "fp": pa.array(fingerprints[rows])})


def _tie(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Lower labels until linked rows share the smallest of their group."""
    while len(left):
        least = np.minimum(label[left], label[right])
        np.minimum.at(label, label[left], least)
        np.minimum.at(label, label[right], least)
        label[:] = label[label]
        apart = label[left] != label[right]
        left, right = left[apart], right[apart]
    while (label != label[label]).any():
        label[:] = label[label]


def _tie_group(label: np.ndarray, fp: np.ndarray, rows: np.ndarray) -> None:
    """Link the given rows by comparing each with all, a block at a time."""
    for at in range(0, len(rows), 256):
        block, rest = rows[at:at + 256], rows[at:]
        i, j = np.nonzero(np.bitwise_count(fp[block][:, None] ^ fp[rest][None, :]) <= MAX_DISTANCE)
        apart = label[block[i]] != label[rest[j]]
        _tie(label, block[i[apart]], rest[j[apart]])


def link_rows(anchor: np.ndarray, fp: np.ndarray) -> np.ndarray:
    """For rows sorted by anchor, the first row that each one is linked with,
    directly or through others at the same anchor."""
    n = len(fp)
    label = np.arange(n)
    starts = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    sizes = np.diff(starts, append=n)
    left = np.repeat(sizes <= 32, sizes)  # rows of small groups: compare with the next ones
    for step in range(1, min(32, int(sizes.max(initial=0)))):
        i = np.flatnonzero(left[:-step] & (anchor[step:] == anchor[:-step])
                           & (np.bitwise_count(fp[step:] ^ fp[:-step]) <= MAX_DISTANCE))
        _tie(label, i, i + step)
    for start, size in zip(starts[sizes > 32], sizes[sizes > 32]):
        rows = np.arange(start, start + size)
        if size <= DIRECT:
            _tie_group(label, fp, rows)
            continue
        # At most three bits differ in the other half, so one of its four bytes is equal.
        other = 0 if anchor[start] >> 31 & 1 else 32
        for shift in range(other, other + 32, 8):
            byte = fp[rows] >> np.uint64(shift) & np.uint64(0xFF)
            for value in np.unique(byte):
                _tie_group(label, fp, rows[byte == value])
    return label


def _link(batches):
    """Links (a, b) between fingerprints, from rows sorted by anchor. An
    anchor's rows may continue in the next batch; they wait for it."""
    waiting = (np.empty(0, np.int64), np.empty(0, np.int64))

    def links(anchor, fp):
        first = link_rows(anchor, fp.view(np.uint64))
        linked = np.flatnonzero(first != np.arange(len(fp)))
        return pa.record_batch({"a": pa.array(fp[linked]), "b": pa.array(fp[first[linked]])})

    for batch in batches:
        anchor, fp = (np.concatenate((held, batch[c].to_numpy())) for held, c in zip(waiting, ("anchor", "fp")))
        last = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
        waiting = anchor[last:], fp[last:]
        if last:
            yield links(anchor[:last], fp[:last])
    yield links(*waiting)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) of ``docs`` (doc_id, text).

    ``component_id`` is the smallest id that a document reaches over links
    between fingerprints, its own included. Texts without words (null and empty
    ones too) have fingerprint 0 and are linked like any other. Equal
    fingerprints are joined into one before any comparison, so groups of copies
    cost nothing more.
    """
    rows = stored(docs.select("doc_id", fingerprint(F.col("text")).alias("fp")), "fingerprints")
    groups = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprint-groups")
    links = (groups.select("fp").mapInArrow(_replicate, "anchor bigint, fp bigint")
             .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_link, "a bigint, b bigint"))
    parts = connected_components(links).withColumnRenamed("node", "fp")
    linked = stored(parts.join(groups, "fp"), "fingerprint-components")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(smallest, "component").select("fp", "component_id")
    ids = groups.join(linked, "fp", "left").select("fp", F.coalesce("component_id", "first_id").alias("component_id"))
    return rows.join(ids, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each group, with its columns."""
    others = stored_side(near_duplicates(docs).filter("doc_id <> component_id").select("doc_id"), "near-duplicates")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)
