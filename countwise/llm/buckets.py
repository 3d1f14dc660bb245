"""A fixed-size set of the hashes that occur often in a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Buckets that hashes fall into; one bit each, so 4 MB whatever the corpus.
BUCKETS = 1 << 25

#: Neighbouring buckets that are counted together. A task holds eight bytes for
#: each hash of one such range, from each batch that has the hash.
RANGE_BITS = 12

#: Bytes in which a hash is sent: its place in the range and as many more bits as fit.
SENT_BYTES = 3


def _packed(hashes: np.ndarray, at_least: int) -> pa.RecordBatch:
    """The hashes by range, SENT_BYTES each. One that occurs more than ``at_least``
    times is sent so often."""
    hashes = hashes.view(np.uint64)
    bucket = hashes & np.uint64(BUCKETS - 1)
    keys, n = np.unique(bucket >> np.uint64(RANGE_BITS) << np.uint64(32) | hashes >> np.uint64(64 - 8 * SENT_BYTES + RANGE_BITS) << np.uint64(RANGE_BITS)
                        | bucket & np.uint64((1 << RANGE_BITS) - 1), return_counts=True)
    keys = np.repeat(keys, np.minimum(n, at_least))
    ranges, starts = np.unique(keys >> np.uint64(32), return_index=True)
    ends = np.append(starts, len(keys)).astype(np.int32) * SENT_BYTES
    sent = np.ascontiguousarray(keys.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :SENT_BYTES])
    data = pa.Array.from_buffers(pa.binary(), len(ranges), [None, pa.py_buffer(ends), pa.py_buffer(sent)])
    return pa.record_batch({"range": pa.array(ranges.astype(np.int32)), "keys": data})


def _frequent(keys: list[np.ndarray], at_least: int) -> pa.RecordBatch:
    """The buckets of frequent hashes in whole ranges, as words of 64 bits."""
    found, n = np.unique(np.concatenate([*keys, np.empty(0, np.uint64)]), return_counts=True)
    found = found[n >= at_least]
    bucket = np.unique(found >> np.uint64(32) << np.uint64(RANGE_BITS) | found & np.uint64((1 << RANGE_BITS) - 1))
    words, starts = np.unique(bucket >> np.uint64(6), return_index=True)
    bits = np.uint64(1) << (bucket & np.uint64(63))
    bits = np.bitwise_or.reduceat(bits, starts) if len(starts) else bits
    return pa.record_batch({"at": pa.array(words.view(np.int64)), "bits": pa.array(bits.view(np.int64))})


def frequent_buckets(df: DataFrame, hashes: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
                     at_least: int) -> np.ndarray:
    """The buckets of all hashes that occur ``at_least`` times or more in what
    ``hashes`` makes of the batches of ``df``, for ``in_buckets``.

    A hash may share its bucket with a frequent one, so the set holds too many
    rather than too few.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_packed(found, at_least) for found in hashes(batches))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []  # of the last range, which may go on in the next batch
        at = -1
        for batch in filter(len, batches):
            parts = batch["keys"].to_pylist()
            numbers = np.repeat(batch["range"].to_numpy().astype(np.uint64), [len(p) // SENT_BYTES for p in parts])
            sent = np.zeros((len(numbers), 4), np.uint8)
            sent[:, :SENT_BYTES] = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, SENT_BYTES)
            keys = numbers << np.uint64(32) | sent.view("<u4").ravel()
            last = int(numbers[-1])
            if last != at:
                done = np.searchsorted(numbers, last)
                yield _frequent([*waiting, keys[:done]], at_least)
                waiting, keys, at = [], keys[done:], last
            waiting.append(keys)
        yield _frequent(waiting, at_least)

    words = (df.mapInArrow(pack, "range int, keys binary").repartition("range").sortWithinPartitions("range")
             .mapInArrow(count, "at bigint, bits bigint").toPandas())
    found = np.zeros(BUCKETS // 64, np.int64)  # at most this many rows were collected
    found[words["at"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return found.view(np.uint8)


def in_buckets(hashes: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Whether each hash falls into one of the buckets."""
    at = hashes.view(np.uint64) & np.uint64(BUCKETS - 1)
    return (buckets[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
