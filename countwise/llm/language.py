"""Language identification with interpolated Kneser-Ney character models.

One model per language predicts each character of a word from the three before
it. All n-grams count. Models with few are sorted arrays of n-gram hashes in
every worker, looked up by binary search; models with many stay in stored tables
that the n-grams of the texts are joined with. Both score alike. A text gets the language with the lowest cross-entropy per character;
a calibrated limit on that cross-entropy marks texts that fit no language.
"""

from __future__ import annotations

import dataclasses
import functools
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.llm.ordering import kth_largest
from countwise.llm.storage import stored

ORDER = 4

#: n-grams of the highest order, over all languages, up to which the models are
#: sent to every worker (about 100 bytes an entry). Larger ones stay in tables.
BROADCAST_NGRAMS = 400_000

#: Share of the learned texts that the rejection limit accepts.
ACCEPTED = 0.995

#: Words kept with their scores in each Python worker.
CACHED_WORDS = 500_000

#: Probability of a character that no language has seen.
UNSEEN = 1e-6

UNKNOWN = "und"

_MIX = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier of the n-gram hash


def _hash(characters) -> np.ndarray:
    """Hash of n-grams, given an array for each of their characters."""
    value = np.uint64(0)
    for codes in characters:
        value = (value + codes.astype(np.uint64) + np.uint64(1)) * _MIX
        value ^= value >> np.uint64(29)
    return value


def _windows(codes: np.ndarray, order: int) -> list[np.ndarray]:
    """The characters of the n-gram that ends at each position from ORDER on."""
    return [codes[ORDER - back:len(codes) - back] for back in range(order - 1, -1, -1)]


def _padded(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of all words with spaces between, and the positions (from
    ORDER on) to predict: each word's characters and the space that ends it."""
    pad = " " * (ORDER - 1)
    codes = np.frombuffer((" " + pad + pad.join(words) + pad).encode("utf-32-le"), np.uint32)
    return codes, np.flatnonzero((codes[ORDER:] != 32) | (codes[ORDER - 1:-1] != 32))


def words_of(text: str) -> list[str]:
    return text.lower().split()


@dataclasses.dataclass(frozen=True)
class LanguageModels:
    """Log probabilities and back-off weights of all languages, a row for each
    n-gram hash. ``limit`` is the highest accepted cross-entropy."""

    languages: tuple[str, ...]
    keys: tuple[np.ndarray, ...]  # by order, sorted
    log_p: tuple[np.ndarray, ...]
    contexts: tuple[np.ndarray, ...]  # by order of the context, sorted
    back_off: tuple[np.ndarray, ...]
    limit: float = np.inf

    def score_words(self, words: list[str]) -> np.ndarray:
        """Per word: the log probability in each language, then its characters."""
        codes, at = _padded(words)
        score = np.full((len(at), len(self.languages)), np.log(UNSEEN), np.float32)
        for order in range(1, ORDER + 1):
            # Back off from the longer context, unless the longer n-gram is known.
            row, known = _find(self.contexts[order - 1], _hash([c[at] for c in _windows(codes, order)[:-1]])
                               if order > 1 else np.zeros(len(at), np.uint64))
            score[known] += self.back_off[order - 1][row[known]]
            row, known = _find(self.keys[order - 1], _hash([c[at] for c in _windows(codes, order)]))
            score[known] = self.log_p[order - 1][row[known]]
        ends = np.flatnonzero(codes[ORDER:][at] == 32)
        sizes = np.diff(ends, prepend=-1)
        return np.column_stack((np.add.reduceat(score, ends - sizes + 1, axis=0), sizes)).astype(np.float32)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    row = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return row, keys[row] == wanted


def _count_ngrams(batches):
    """(lang, ngram, n) of each Arrow batch of (lang, text)."""
    for batch in batches:
        words: dict[str, Counter] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            words.setdefault(lang, Counter()).update(words_of(text.as_py()))
        for lang, counts in words.items():
            if not counts:
                continue
            codes, at = _padded(list(counts))
            grams = np.stack([c[at] for c in _windows(codes, ORDER)], axis=1)
            word = np.concatenate(([0], np.cumsum(grams[:-1, -1] == 32)))
            _, first, which = np.unique(_hash(grams.T), return_index=True, return_inverse=True)
            n = np.bincount(which, np.fromiter(counts.values(), np.int64)[word])
            texts = np.ascontiguousarray(grams[first]).tobytes().decode("utf-32-le")
            yield pa.record_batch({
                "lang": pa.array([lang] * len(first), pa.string()),
                "ngram": pa.array([texts[i:i + ORDER] for i in range(0, len(texts), ORDER)], pa.string()),
                "n": pa.array(n.astype(np.int64))})


def _smoothed(counts: pd.DataFrame) -> LanguageModels:
    """Kneser-Ney models from n-gram counts (lang, ngram, n) of the highest order.

    A shorter n-gram counts as often as there are different characters before
    it. Each order subtracts a discount from its counts and gives what that
    frees to the next shorter order.
    """
    languages = tuple(sorted(counts.lang.unique()))
    by_order = [counts]
    for _ in range(ORDER - 1):
        shorter = by_order[0].assign(ngram=by_order[0].ngram.str[1:])
        by_order.insert(0, shorter.groupby(["lang", "ngram"]).size().rename("n").reset_index())
    keys, log_p, contexts, back_off = [], [], [], []
    lower = pd.DataFrame(UNSEEN, index=[""], columns=languages)
    for table in by_order:
        n = table.pivot(index="ngram", columns="lang", values="n").reindex(columns=languages).fillna(0.0)
        ones, twos = (n == 1).sum(), (n == 2).sum()
        discount = (ones / (ones + 2 * twos)).fillna(0.5).clip(0.1, 0.9)
        context = n.index.str[:-1]
        total, kinds = n.groupby(context).sum(), (n > 0).groupby(context).sum()
        freed = (discount * kinds / total).where(total > 0, 1.0)
        p = ((n - discount).clip(lower=0) / total.loc[context].to_numpy()).fillna(0.0)
        p += freed.loc[context].to_numpy() * lower.loc[n.index.str[1:]].to_numpy()
        for frame, into, values in ((p, keys, log_p), (freed, contexts, back_off)):
            size = len(frame.index[0])
            codes = np.array(frame.index.to_list(), f"U{max(1, size)}").view(np.uint32).reshape(len(frame), -1)
            hashed = _hash(codes.T) if size else np.zeros(len(frame), np.uint64)
            order = np.argsort(hashed)
            into.append(hashed[order])
            values.append(np.log(frame.to_numpy())[order].astype(np.float32))
        lower = p
    return LanguageModels(languages, tuple(keys), tuple(log_p), tuple(contexts), tuple(back_off))


@dataclasses.dataclass(frozen=True)
class StoredModels:
    """The same models in tables. ``seen`` has, by order, the share of each
    n-gram after its context, less the discount; ``freed`` what the discount
    leaves to the shorter n-gram, by context. Both are maps by the number of the
    language, in columns named after their order."""

    languages: tuple[str, ...]
    seen: tuple[DataFrame, ...]
    freed: tuple[DataFrame, ...]
    limit: float = np.inf


def _smoothed_tables(counts: DataFrame) -> StoredModels:
    """What ``_smoothed`` computes, for any number of n-grams."""
    languages = tuple(sorted(r.lang for r in counts.select("lang").distinct().collect()))
    numbers = F.create_map(*(F.lit(x) for pair in zip(languages, range(len(languages))) for x in pair))
    counts = counts.select(numbers[F.col("lang")].alias("lang"), "ngram", "n")
    seen, freed = [], []
    for order in range(ORDER, 0, -1):
        ones, twos = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
        share = F.coalesce(F.try_divide(ones, ones + 2 * twos), F.lit(0.5))
        discounts = counts.groupBy("lang").agg(F.least(F.greatest(share, F.lit(0.1)), F.lit(0.9)).alias("discount"))
        each = counts.join(F.broadcast(discounts), "lang").withColumn("context", F.substring("ngram", 1, order - 1))
        contexts = stored(each.groupBy("lang", "context").agg(
            F.sum("n").alias("total"), (F.first("discount") * F.count("*") / F.sum("n")).alias("freed")), "contexts")
        share = F.greatest(F.col("n") - F.col("discount"), F.lit(0.0)) / F.col("total")
        for table, key, value, into in ((each.join(contexts, ["lang", "context"]), "ngram", share, seen),
                                        (contexts, "context", F.col("freed"), freed)):
            by_language = F.map_from_entries(F.collect_list(F.struct("lang", value)))
            name = f"{'seen' if into is seen else 'freed'}_{order}"
            into.insert(0, stored(table.groupBy(F.col(key).alias(f"{name}_key")).agg(by_language.alias(name)), name))
        counts = stored(counts.groupBy("lang", F.substring("ngram", 2, order).alias("ngram"))
                        .agg(F.count("*").alias("n")), "ngrams") if order > 1 else counts
    return StoredModels(languages, tuple(seen), tuple(freed))


def _interpolated(order: int) -> Column:
    """The probabilities of this order from ``p``, those of the next shorter one."""
    def in_language(shorter: Column, i: Column) -> Column:
        return (F.coalesce(F.try_element_at(f"seen_{order}", i), F.lit(0.0))
                + F.coalesce(F.try_element_at(f"freed_{order}", i), F.lit(1.0)) * shorter)
    return F.transform("p", in_language)


def _scored_ngrams(ngrams: DataFrame, models: StoredModels) -> DataFrame:
    """``ngrams`` with ``log_p``: the log probability in each language."""
    p = F.array_repeat(F.lit(UNSEEN), len(models.languages))
    for order, (seen, freed) in enumerate(zip(models.seen, models.freed), 1):
        gram = F.substring("ngram", ORDER - order + 1, order)
        context = F.substring("ngram", ORDER - order + 1, order - 1)
        ngrams = (ngrams.withColumn("p", p)
                  .join(seen, gram == F.col(f"seen_{order}_key"), "left")
                  .join(F.broadcast(freed) if order == 1 else freed, context == F.col(f"freed_{order}_key"), "left"))
        p = _interpolated(order)
    return ngrams.select("ngram", F.transform(p, lambda x: F.ln(x)).alias("log_p"))


def _identify_by_tables(docs: DataFrame, models: StoredModels, name: str) -> DataFrame:
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id().cast("string")), "texts")
    ngrams = stored(rows.filter(F.col("text").rlike(r"\p{L}")).select(F.col("_row").alias("lang"), "text")
                    .mapInArrow(_count_ngrams, "lang string, ngram string, n bigint"), "text-ngrams")
    scored = stored(_scored_ngrams(ngrams.select("ngram").distinct(), models), "scored-ngrams")
    sums = F.array(*(F.sum(F.col("n") * F.col("log_p")[i]) for i in range(len(models.languages))))
    found = (ngrams.join(scored, "ngram").groupBy(F.col("lang").alias("_row")).agg(sums.alias("_sums"), F.sum("n").alias("_size"))
             .withColumn("_best", F.array_max("_sums")))
    entropy = -F.col("_best") / F.col("_size")
    total = F.aggregate("_sums", F.lit(0.0), lambda x, s: x + F.exp(s - F.col("_best")))
    names = F.array(*map(F.lit, models.languages))
    return rows.join(found, "_row", "left").withColumn(name, F.struct(
        F.when(F.col("_best").isNull(), UNKNOWN)
        .otherwise(F.element_at(names, F.array_position("_sums", F.col("_best")).cast("int"))).alias("lang"),
        F.coalesce(1 / total, F.lit(0.0)).alias("score"), entropy.alias("cross_entropy"),
        F.coalesce(entropy <= models.limit, F.lit(False)).alias("accepted"))).drop("_row", "_sums", "_size", "_best")


def with_language(docs: DataFrame, models: LanguageModels | StoredModels, name: str) -> DataFrame:
    """``docs`` with what ``identify`` finds for ``text`` in the column ``name``."""
    if isinstance(models, StoredModels):
        return _identify_by_tables(docs, models, name)
    return docs.withColumn(name, identify(F.col("text"), models))


def _percentile(df: DataFrame, column: str, share: float) -> float:
    """The exact percentile of a column, between its two nearest values; infinity
    if it has none."""
    n = df.select(F.count(column)).first()[0]
    if not n:
        return np.inf
    at = (n - 1) * share
    below = int(at)
    low = kth_largest(df, column, n - below)
    return low if at == below else (below + 1 - at) * low + (at - below) * kth_largest(df, column, n - below - 1)


def fit_languages(docs: DataFrame, broadcast_ngrams: int = BROADCAST_NGRAMS) -> LanguageModels | StoredModels:
    """Learn from all ``docs`` (text, lang) with a text and a language.

    n-grams are counted over every text, and all are kept: in memory up to
    ``broadcast_ngrams``, else in tables. The rejection limit comes from the
    cross-entropies of all these texts, too.
    """
    docs = docs.select("lang", "text").filter("text is not null and lang is not null")
    counts = stored(docs.mapInArrow(_count_ngrams, "lang string, ngram string, n bigint")
                    .groupBy("lang", "ngram").agg(F.sum("n").alias("n")), "ngrams")
    size = counts.count()
    if not size:
        return LanguageModels((), (), (), (), ())
    models = _smoothed(counts.toPandas()) if size <= broadcast_ngrams else _smoothed_tables(counts)
    found = with_language(docs.select("text"), models, "found").select("found.cross_entropy")
    return dataclasses.replace(models, limit=_percentile(stored(found, "cross-entropies"), "cross_entropy", ACCEPTED))


class _WordScores(dict):
    """Rows of ``table`` by word; new words wait until ``fill``."""

    def __init__(self) -> None:
        self.waiting: list[str] = []
        self.table: np.ndarray | None = None

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        self.waiting.append(word)
        return row

    def fill(self, models: LanguageModels) -> None:
        while self.waiting:
            part, self.waiting = self.waiting[:100_000], self.waiting[100_000:]
            scores = models.score_words(part)
            self.table = scores if self.table is None else np.concatenate((self.table, scores))


@functools.lru_cache(maxsize=1)
def _scores(key: bytes) -> _WordScores:
    return _WordScores()


def identify(text: Column, models: LanguageModels) -> Column:
    """The language of each text: struct of ``lang``, ``score`` (its probability
    among the learned ones), ``cross_entropy`` per character, and ``accepted``
    (false if the text fits none of them well).

    ``lang`` is ``und`` for a null text and one without any letter. Of equally
    likely languages the first in alphabetical order is taken.
    """
    names, limit = models.languages, models.limit
    key = b"".join(x[:1000].tobytes() for x in models.log_p)
    nothing = {"lang": UNKNOWN, "score": 0.0, "cross_entropy": None, "accepted": False}

    def run(texts: pa.Array) -> pa.Array:
        known = _scores(key)
        if len(known) > CACHED_WORDS:
            known.clear()
            known.table = None
        rows = []
        for text in texts:
            text = text.as_py() or ""
            rows.append(np.fromiter(map(known.__getitem__, words_of(text)), np.int32)
                        if names and any(map(str.isalpha, text)) else None)
        known.fill(models)
        found = []
        for row in rows:
            if row is None:
                found.append(nothing)
                continue
            *sums, size = known.table[row].sum(axis=0, dtype=np.float64)
            best = int(np.argmax(sums))
            found.append({"lang": names[best], "score": float(1 / np.exp(np.array(sums) - sums[best]).sum()),
                          "cross_entropy": -sums[best] / size, "accepted": bool(-sums[best] / size <= limit)})
        return pa.array(found, pa.struct([("lang", pa.string()), ("score", pa.float64()),
                                          ("cross_entropy", pa.float64()), ("accepted", pa.bool_())]))

    return F.arrow_udf(run, "struct<lang: string, score: double, cross_entropy: double, accepted: boolean>")(text)
