"""Benchmark decontamination: find test questions and answers inside documents.

Benchmark texts and documents are normalised alike (ASCII letters in lower
case, every run of ASCII punctuation, controls and white space as one space).
All windows of ``WINDOW_WORDS`` consecutive benchmark words go into one
Aho-Corasick automaton, which reads each document once; hits are mapped back
to character offsets of the original text.
"""

from __future__ import annotations

import functools

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.llm.storage import stored

#: Consecutive benchmark words that count as an occurrence; a shorter item is
#: one window as a whole.
WINDOW_WORDS = 13

#: Benchmark text (characters) per automaton. A larger benchmark is scanned in
#: several passes, so neither the driver nor a task holds more than this.
BLOCK_CHARS = 16_000_000

#: A document is contaminated if at least one word in this many is hit.
CONTAMINATED_ONE_IN = 20

_NORMAL = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalnum() else 0x20
                for b in range(0x100))

HITS_TYPE = ("struct<n_words: bigint, n_hit: bigint, items: array<string>, "
             "spans: array<struct<start: int, end: int, first_word: int, last_word: int>>>")
_ARROW_HITS = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([(x, pa.int32()) for x in ("start", "end", "first_word", "last_word")])))])


def normal_words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: runs of digits, ASCII letters (lower-cased) and
    any non-ASCII characters."""
    return text.translate(_NORMAL).split()


@functools.lru_cache(maxsize=2)
def _automaton(items: tuple[tuple[str | None, str], ...], window: int) -> ahocorasick.Automaton:
    """Windows of all items, each with its word count and the items that hold
    it. Words are stored as Latin-1 views of their UTF-8 bytes, which keeps
    document strings at one byte a character."""
    found: dict[bytes, tuple[int, set]] = {}
    for item, text in items:
        words = normal_words(text.encode())
        for at in range(max(1, len(words) - window + 1) if words else 0):
            part = words[at:at + window]
            found.setdefault(b" %b " % b" ".join(part), (len(part), set()))[1].add(item)
    automaton = ahocorasick.Automaton()
    for key, value in found.items():
        automaton.add_word(key.decode("latin-1"), value)
    if found:
        automaton.make_automaton()
    return automaton


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of True."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edges[::2], edges[1::2]


def _spans(text: bytes, hit: np.ndarray) -> list[dict]:
    """Character offsets in the original text of each run of hit words."""
    word_starts, word_ends = _runs(np.frombuffer(text.translate(_NORMAL), np.uint8) != 0x20)
    chars = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
    first, last = _runs(hit)
    return [{"start": int(chars[word_starts[a]]) - 1, "end": int(chars[word_ends[b - 1] - 1]),
             "first_word": int(a), "last_word": int(b) - 1} for a, b in zip(first, last)]


def scan_text(text: bytes, automaton: ahocorasick.Automaton) -> dict:
    words = normal_words(text)
    result = {"n_words": len(words), "n_hit": 0, "items": [], "spans": []}
    if not words or not len(automaton):
        return result
    line = b" %b " % b" ".join(words)
    matches = list(automaton.iter(line.decode("latin-1")))
    if matches:
        word_of = np.cumsum(np.frombuffer(line, np.uint8) == 0x20)
        hit, items = np.zeros(len(words), bool), set()
        for end, (length, owners) in matches:
            last = int(word_of[end]) - 1
            hit[last - length:last] = True
            items |= owners
        result |= {"n_hit": int(hit.sum()), "spans": _spans(text, hit),
                   "items": sorted(str(x) for x in items if x is not None)}
    return result


def hits(text: Column, items: list[tuple[str | None, str]], window: int = WINDOW_WORDS) -> Column:
    """Benchmark hits in ``text`` as a struct: ``n_words``, ``n_hit``, the ids
    of the ``items`` found and the hit passages as character ``spans``."""
    held = tuple(items)

    def scan(texts: pa.Array) -> pa.Array:
        automaton = _automaton(held, window)
        return pa.array([scan_text(t.as_py() or b"", automaton) for t in texts.cast(pa.binary())],
                        type=_ARROW_HITS)

    return F.arrow_udf(scan, HITS_TYPE)(text)


def _blocks(benchmark: DataFrame, block_chars: int):
    """The benchmark's (item_id, text) pairs in lists of bounded size."""
    block, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), "text").filter("text is not null")
    for item, text in rows.toLocalIterator():
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                       block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` (doc_id, text, ...) with the struct column ``benchmark_hits``.

    A benchmark of up to ``block_chars`` characters takes one pass without any
    shuffle. A larger one is scanned block by block; each pass keeps only the
    documents with hits, whose results are merged at the end (their spans may
    then overlap).

    A null or empty text has no words and no hits. Benchmark rows with a null
    text are skipped; those with a null id mark words but are not listed.
    Repeated benchmark rows count once. A ``benchmark_hits`` column that
    ``docs`` already has is replaced.
    """
    blocks = _blocks(benchmark, block_chars)
    block, following = next(blocks), next(blocks, None)
    if following is None:
        return docs.withColumn("benchmark_hits", hits(F.col("text"), block, window))
    docs = docs.withColumn("benchmark_hits", hits(F.col("text"), [], window))
    found = None
    while block:
        part = stored(docs.select("doc_id", hits(F.col("text"), block, window).alias("h"))
                      .filter("h.n_hit > 0"), "benchmark-hits")
        found = part if found is None else found.unionByName(part)
        block, following = following, next(blocks, None)
    merged = found.groupBy("doc_id").agg(
        F.first("h.n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("h.items")))).alias("items"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("h.spans")))).alias("spans"))
    n_hit = F.expr("size(array_distinct(flatten(transform(spans, "
                   "s -> sequence(s.first_word, s.last_word)))))").cast("long")
    merged = merged.select("doc_id", F.struct("n_words", n_hit.alias("n_hit"), "items", "spans").alias("_merged"))
    return (docs.join(merged, "doc_id", "left")
            .withColumn("benchmark_hits", F.coalesce("_merged", "benchmark_hits")).drop("_merged"))


def contaminated(found: Column) -> Column:
    """Whether a document's hits make up enough of it to call it contaminated."""
    return (found["n_hit"] > 0) & (CONTAMINATED_ONE_IN * found["n_hit"] >= found["n_words"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their columns as they were."""
    columns = docs.columns
    found = find_contamination(docs, benchmark)
    return found.filter(~contaminated(F.col("benchmark_hits"))).select(columns)
