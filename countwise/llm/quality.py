"""Quality classifier by importance resampling.

Two generative models over hashed word n-grams are estimated, one from texts
labelled good (the target) and one from all texts. Their log ratio is a
document's importance; Gumbel top-k draws documents in proportion to it, as
many as have a higher importance than texts labelled bad.
"""

from __future__ import annotations

import dataclasses
import functools
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.llm.ordering import kth_largest
from countwise.llm.storage import stored

#: Buckets of the hashed word n-grams (single words and pairs); a power of two.
BUCKETS = 1 << 14

#: Labelled texts of each class, good and bad, that the target model and the
#: number of documents to draw are taken from. The model of all texts reads all.
LABELLED_TEXTS = 20_000

#: Words kept with their hashes in each Python worker, about 15 MB when full, and
#: the longest word that is kept.
CACHED_WORDS = 60_000
CACHED_CHARS = 32

_TOKEN = re.compile(r"\w+|[^\w\s]+")
_REPEAT = 1


class _WordHashes(dict):
    """The hashes of a word's parts (letters and digits, or signs) as bytes."""

    def __missing__(self, word: str) -> bytes:
        value = np.array([zlib.crc32(t.encode()) for t in _TOKEN.findall(word)], np.uint64).tobytes()
        if len(word) <= CACHED_CHARS:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = value
        return value


@functools.lru_cache(maxsize=1)
def _hashes() -> _WordHashes:
    return _WordHashes()


def features(text: str) -> np.ndarray:
    """Buckets of a text's words and word pairs, with repeats. Words are runs
    of letters and digits, or of signs, in lower case. A word equal to the one
    before it is read as a repeat mark, whatever the word."""
    known = _hashes()
    words = np.frombuffer(b"".join(map(known.__getitem__, text.lower().split())), np.uint64).copy()
    words[1:][words[1:] == words[:-1]] = _REPEAT
    pairs = words[:-1] * np.uint64(0x9E3779B1) + words[1:] + np.uint64(7)
    return (np.concatenate((words, pairs ^ (pairs >> np.uint64(17)))) & np.uint64(BUCKETS - 1)).astype(np.int64)


def _count_features(batches):
    """Per Arrow batch of (text, good): each bucket's count in all texts and in
    the good ones."""
    for batch in batches:
        counts = np.zeros((2, BUCKETS), np.int64)
        good = batch["good"].to_pylist()
        for start in range(0, len(good), 256):
            part = [features(t.as_py() or "") for t in batch["text"][start:start + 256]]
            counts[0] += np.bincount(np.concatenate(part), minlength=BUCKETS)
            target = [x for x, g in zip(part, good[start:start + 256]) if g]
            if target:
                counts[1] += np.bincount(np.concatenate(target), minlength=BUCKETS)
        yield pa.record_batch({"bucket": pa.array(np.arange(BUCKETS)), "n_all": pa.array(counts[0]),
                               "n_good": pa.array(counts[1])})


@dataclasses.dataclass(frozen=True)
class QualityModel:
    """The log ratio of each bucket, and the importance that parts good from bad."""

    log_ratio: np.ndarray
    cut: float


def importance(text: Column, model: QualityModel) -> Column:
    """Log ratio of the target model to the model of all texts; 0 for a null or
    empty text."""
    log_ratio = model.log_ratio

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([float(log_ratio[features(t.as_py() or "")].sum()) for t in texts], pa.float64())

    return F.arrow_udf(run, "double")(text)


def _best_cut(weights: list[tuple[float, bool]]) -> float:
    """The importance that tells good from bad with the fewest errors, each
    class weighing the same; midway between the texts on its two sides."""
    good = np.sort([w for w, g in weights if g])
    bad = np.sort([w for w, g in weights if not g])
    if not len(good) or not len(bad):
        return -np.inf
    at = np.unique(np.concatenate((good, bad)))
    lost = np.searchsorted(good, at, "right") / len(good)
    passed = 1 - np.searchsorted(bad, at, "right") / len(bad)
    best = int(np.argmin(lost + passed))
    return float((at[best] + at[min(best + 1, len(at) - 1)]) / 2)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality: 1 good, 0
    bad), best a thousand or more. Without labels of both classes nothing is told apart and all pass."""
    label = labels.filter("doc_id is not null").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    chosen = None
    for good in (True, False):
        part = (label.filter(F.col("good") == good).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_TEXTS))
        chosen = part if chosen is None else chosen.unionByName(part)
    chosen = F.broadcast(stored(chosen, "labelled"))  # at most 2 * LABELLED_TEXTS rows
    docs = docs.select("doc_id", "text")
    # Half of the good texts make the target; the cut is set on the other labels.
    target = F.col("good") & (F.pmod(F.xxhash64(F.lit("target"), "doc_id"), 2) == 0)
    counts = (docs.join(chosen, "doc_id", "left").select("text", F.coalesce(target, F.lit(False)).alias("good"))
              .mapInArrow(_count_features, "bucket bigint, n_all bigint, n_good bigint")
              .groupBy("bucket").agg(F.sum("n_all"), F.sum("n_good")).collect())  # BUCKETS rows
    n_all, n_good = np.ones(BUCKETS), np.zeros(BUCKETS)
    for bucket, in_all, in_good in counts:
        n_all[bucket] += in_all
        n_good[bucket] = in_good
    p_all = n_all / n_all.sum()
    p_good = (n_good + BUCKETS * p_all) / (n_good.sum() + BUCKETS)  # leans on all texts where the target says little
    model = QualityModel(np.log(p_good / p_all), -np.inf)
    weights = docs.join(chosen.filter(~target), "doc_id").select(importance(F.col("text"), model), "good").collect()
    return dataclasses.replace(model, cut=_best_cut([(w, g) for w, g in weights]))


def draw_key(log_weight: Column, seed: int) -> Column:
    """Importance plus Gumbel noise. The noise comes from the id, so a task that
    runs again draws the same."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / F.lit(float(1 << 53))
    return log_weight - F.log(-F.log(uniform))


def resample(docs: DataFrame, model: QualityModel, seed: int = 17) -> tuple[DataFrame, float]:
    """The importance of each document (doc_id, log_weight, draw_key) and the
    key from which documents are drawn.

    As many are drawn as have an importance above the model's cut. Documents
    with equal keys (repeated rows) are drawn together.
    """
    weights = stored(docs.select("doc_id", importance(F.col("text"), model).alias("log_weight"))
                     .withColumn("draw_key", draw_key(F.col("log_weight"), seed)), "importance")
    k = weights.filter(F.col("log_weight") > model.cut).count()
    return weights, kth_largest(weights, "draw_key", k)


def keep_good(docs: DataFrame, labels: DataFrame, seed: int = 17) -> DataFrame:
    """The documents drawn, with their columns as they were."""
    model = fit_quality(docs, labels)
    _, least = resample(docs, model, seed)
    return docs.filter(draw_key(importance(F.col("text"), model), seed) >= least)
