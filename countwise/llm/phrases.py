"""Phrase mining: word sequences that occur together more often than their parts.

The texts form a de Bruijn graph: its nodes are three words in a row, its edges
four. Edges are counted by task, chains of edges without branches and with one
count are joined into paths, and the paths are added up over the corpus. A
shorter phrase occurs as often as paths lead on from it, plus the times that it
ends a piece of text. Two passes first mark the pairs and triples of words that
are frequent enough; others end a path like the end of a piece, as no phrase can
hold them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwise.llm.buckets import frequent_buckets, in_buckets
from countwise.llm.storage import stored

#: Most words of a phrase, and so the words of an edge.
LONGEST = 4

#: Bytes of text whose graph is built at once in a task.
CHUNK_BYTES = 4 << 20

#: Marks that end a piece become line feeds, other spaces blanks.
_MARKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b"\n" * 10 + b" ")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    """Per language and chunk of text: the number of each word, 0 between
    pieces, and the words by number."""
    texts: dict[str, list[bytes]] = defaultdict(list)
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            texts[lang].append(text.as_py())
            size += len(texts[lang][-1])
            if size >= CHUNK_BYTES:
                yield from _numbered(texts)
                texts.clear()
                size = 0
    yield from _numbered(texts)


def _numbered(texts: dict[str, list[bytes]]) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    for lang, parts in texts.items():
        words = b"\n".join(parts).lower().translate(_MARKS).replace(b"\n", b" \n ").split(b" ")
        numbers: dict[bytes, int] = defaultdict(None, {b"\n": 0, b"": 1})
        numbers.default_factory = numbers.__len__
        found = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        yield lang, found[found != 1], list(numbers)


def _run_hashes(lang: str, at: np.ndarray, words: list[bytes], length: int) -> np.ndarray:
    """A hash of each word and the ``length`` - 1 next ones."""
    seed = xxhash.xxh32_intdigest(lang.encode())
    known = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))
    n = max(len(at) - length + 1, 0)
    found = np.zeros(n, np.uint64)
    for i in range(length):
        found = found * np.uint64(0x9E3779B97F4A7C15) + known[at[i:n + i]]
    return (found ^ found >> np.uint64(32)).view(np.int64)


def _frequent_pairs(lang: str, at: np.ndarray, words: list[bytes], pairs: np.ndarray | None) -> np.ndarray:
    """Whether each word and the next are in one piece and in ``pairs`` (None: all)."""
    found = (at[:-1] > 0) & (at[1:] > 0)
    return found if pairs is None else found & in_buckets(_run_hashes(lang, at, words, 2), pairs)


def _runs(length: int, pairs: np.ndarray | None = None):
    """Hashes of the runs of ``length`` words whose pairs are all in ``pairs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for lang, at, words in _chunks(batches):
            follows, hashes = _frequent_pairs(lang, at, words, pairs), _run_hashes(lang, at, words, length)
            kept = np.logical_and.reduce([follows[i:len(hashes) + i] for i in range(length - 1)])
            yield hashes[kept]
    return run


def _counted(*columns: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct rows of some columns, in order, and how often each occurs."""
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return [c[new] for c in columns], np.diff(np.append(np.nonzero(new)[0], len(order)))


def join_edges(edges: list[np.ndarray], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The path of each edge, named by its first edge, and the edge's place in it.

    Two edges are joined at a node that has no others if both have one count.
    Edges in a ring without a start stay apart.
    """
    n, base = len(counts), int(max(map(np.max, edges))) + 1 if len(counts) else 1
    pairs = np.unique(np.concatenate([edges[0] * base + edges[1], edges[1] * base + edges[2]]), return_inverse=True)[1]
    nodes = np.unique(np.concatenate([pairs[:n] * base + edges[2], pairs[n:] * base + edges[3]]), return_inverse=True)[1]
    start, end = nodes[:n], nodes[n:]
    size = int(nodes.max()) + 1 if n else 0
    single = (np.bincount(start, minlength=size) == 1) & (np.bincount(end, minlength=size) == 1)
    into = np.zeros(size, np.int64)
    into[end] = np.arange(n)
    before = into[start]
    joined = single[start] & (counts[before] == counts)
    first, place = np.where(joined, before, np.arange(n)), joined.astype(np.int64)
    for _ in range(n.bit_length()):
        if not joined[first].any():
            break
        place += place[first]
        first = first[first]
    ring = joined[first]
    return np.where(ring, np.arange(n), first), np.where(ring, 0, place)


def _paths(pairs: np.ndarray, triples: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, at, words in _chunks(batches):
            n = len(at)
            at = np.append(at, np.zeros(LONGEST, np.int64))
            follows = _frequent_pairs(lang, at, words, pairs)
            triple = follows[:-1] & follows[1:] & in_buckets(_run_hashes(lang, at, words, 3), triples)
            two, three, four = follows[:n], triple[:n], triple[:n] & triple[1:n + 1]
            texts, counts = [b""], [np.count_nonzero(at)]  # the empty phrase stands for all words
            for ends, length in ((~two & (at[:n] > 0), 1), (two & ~three, 2), (three & ~four, 3)):
                found, times = _counted(*(at[i:n + i][ends] for i in range(length)))
                texts += [b" ".join([words[w] for w in row]) for row in zip(*(c.tolist() for c in found))]
                counts += times.tolist()
            edges, times = _counted(*(at[i:n + i][four] for i in range(LONGEST)))
            path, place = join_edges(edges, times)
            order = np.lexsort((place, path))
            bounds = np.append(np.nonzero(place[order] == 0)[0], len(order)).tolist()
            heads, tails = edges[0][order].tolist(), np.stack(edges[1:], axis=1)[order].tolist()
            for a, b in zip(bounds, bounds[1:]):
                texts.append(b" ".join([words[w] for w in heads[a:b] + tails[b - 1]]))
            counts += times[order][bounds[:-1]].tolist()
            yield pa.record_batch({"lang": pa.array([lang] * len(texts)), "path": pa.array(texts, pa.binary()).cast(pa.string()),
                                   "n": pa.array(counts, pa.int64())})
    return run


def phrase_counts(docs: DataFrame, min_count: int) -> DataFrame:
    """(lang, phrase, words, n) of all phrases of up to LONGEST words that occur
    ``min_count`` times or more within pieces of text. The empty phrase has the
    count of all words of its language.

    ``docs`` has text and lang; a null text is empty, a null lang is ``und``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")).filter("text is not null")
    pairs = frequent_buckets(texts, _runs(2), min_count)
    triples = frequent_buckets(texts, _runs(3, pairs), min_count)
    paths = (texts.mapInArrow(_paths(pairs, triples), "lang string, path string, n bigint")
             .groupBy("lang", "path").agg(F.sum("n").alias("n")).withColumn("path", F.split("path", " ")))
    # Every edge of a path counts for the phrases that start with it.
    starts = F.sequence(F.lit(1), F.greatest(F.size("path") - LONGEST + 1, F.lit(1)))
    edges = paths.select("lang", "n", F.explode(F.transform(starts, lambda i: F.slice("path", i, LONGEST))).alias("edge"))
    phrases = F.transform(F.sequence(F.lit(1), F.size("edge")), lambda k: F.struct(
        F.array_join(F.slice("edge", 1, k), " ").alias("phrase"), k.alias("words")))
    return (edges.select("lang", "n", F.inline(phrases)).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
            .filter((F.col("n") >= min_count) | (F.col("phrase") == "")))


def _exact(count: str) -> Column:
    return F.col(count).cast("decimal(20,0)")


def mine_phrases(docs: DataFrame, min_count: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase of 2 to 4 words that occurs ``a`` times is cut into a first and a
    last part that occur ``l`` and ``r`` times. Its score is twice a / (l + r) in
    millionths, rounded down, at the cut where that is lowest. Phrases that stand
    within a longer one in at least four of five places are left out. ``n`` is
    the number of words of the language. A table without words gives no rows.
    """
    counts = stored(phrase_counts(docs, min_count), "phrases")
    found = counts.filter("words > 1").withColumnRenamed("n", "a").withColumn("w", F.split("phrase", " "))
    part = counts.select("lang", F.col("phrase").alias("part"), "n")
    cuts = found.select("lang", "phrase", "a", F.explode(F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice("w", 1, k), " ").alias("left"),
        F.array_join(F.slice("w", k + 1, LONGEST), " ").alias("right")))).alias("cut")).select("lang", "phrase", "a", "cut.*")
    scored = (cuts.join(part.withColumnsRenamed({"part": "left", "n": "l"}), ["lang", "left"])
              .join(part.withColumnsRenamed({"part": "right", "n": "r"}), ["lang", "right"])
              .withColumns({"exact_a": _exact("a"), "parts": _exact("l") + _exact("r")})
              .withColumn("score", F.expr("2000000BD * exact_a div parts"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("best")))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda k: F.transform(
        F.sequence(F.lit(1), F.col("words") - k + 1), lambda i: F.array_join(F.slice("w", i, k), " "))))
    within = (found.filter("words > 2").select("lang", "a", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (scored.join(within, ["lang", "phrase"], "left")
            .filter(F.col("longer").isNull() | (100 * _exact("longer") < 80 * _exact("a"))))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    totals = counts.filter("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r",
                                              "n", F.col("best.score").alias("score"))
