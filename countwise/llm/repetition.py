"""Quality rules from the repeated passages of each document.

A suffix array over a document's words with the common prefixes of neighbours
gives every maximal repeated passage. The rules limit the share of the words
that such passages cover and the length of the longest one, beside a few
plain counts (words, symbols, repeated lines).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words from which a passage that occurs again counts as repeated.
PASSAGE_WORDS = 8
#: Base rules: fewest words, and the most words in repeated passages (percent).
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Method rules: the share of words that maximal repeats may cover, and the
#: longest repeat as a share of the document and in words (either may pass).
MAX_COVERED = 0.2
MAX_LONGEST_SHARE = 0.1
MAX_LONGEST_WORDS = 50

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat", "n_repeats")


def suffix_array(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes of ``ids`` and each one's common prefix with the
    next. Ranks by 1, 2, 4, ... words are kept, so the common prefixes are
    read off them from the longest step down."""
    n = len(ids)
    ranks, width = [ids.astype(np.int32)], 1
    order = np.argsort(ids, kind="stable")
    while width < n:
        key = ranks[-1].astype(np.int64) * (n + 1)
        key[:-width] += ranks[-1][width:] + 1
        order = np.argsort(key, kind="stable")
        by = key[order]
        rank = np.empty(n, np.int32)
        rank[order] = np.concatenate(([0], np.cumsum(by[1:] != by[:-1])))
        ranks.append(rank)
        width *= 2
        if rank[order[-1]] == n - 1:
            break
    common = np.zeros(max(0, n - 1), np.int64)
    left, right = order[:-1].copy(), order[1:].copy()
    for step in range(len(ranks) - 1, -1, -1):
        width, rank = 1 << step, ranks[step]
        inside = np.flatnonzero(np.maximum(left, right) + width <= n)
        same = inside[rank[left[inside]] == rank[right[inside]]]
        common[same] += width
        left[same] += width
        right[same] += width
    return order, common


def repeated_passages(ids: np.ndarray, least: int = PASSAGE_WORDS) -> tuple[np.ndarray, int, int]:
    """Which words lie in passages of ``least`` or more words that occur twice,
    the longest such passage, and how many maximal passages there are."""
    n = len(ids)
    covered = np.zeros(n, bool)
    if n <= least:
        return covered, 0, 0
    order, common = suffix_array(ids)
    longest = int(common.max())
    if longest < least:
        return covered, 0, 0
    reach = np.zeros(n, np.int64)  # longest repeat that starts at each word
    np.maximum.at(reach, order[:-1], common)
    np.maximum.at(reach, order[1:], common)
    starts = np.flatnonzero(reach >= least)
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + reach[starts], -1)
    # A repeat is maximal unless it continues the one that starts a word earlier.
    maximal = starts[(starts == 0) | (reach[starts - 1] != reach[starts] + 1)]
    return np.cumsum(edges[:-1]) > 0, longest, len(maximal)


def measure(text: str) -> tuple[int, ...]:
    """The ``COUNTS`` of one text."""
    words = text.encode().split()
    ids = {word: i for i, word in enumerate(dict.fromkeys(words))}
    covered, longest, maximal = repeated_passages(np.fromiter(map(ids.__getitem__, words), np.int64, len(words)))
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), int(covered.sum()), longest, maximal)


def repetition(text: Column) -> Column:
    """The ``COUNTS`` of each text as a struct; all are 0 for a null text.

    A word is a run of characters other than ASCII white space. ``n_dup_lines``
    counts lines with a word that equal an earlier line.
    """

    def run(texts: pa.Array) -> pa.Array:
        rows = np.array([measure(t.as_py() or "") for t in texts], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], names=list(COUNTS))

    return F.arrow_udf(run, ", ".join(f"{c}: bigint" for c in COUNTS).join(("struct<", ">")))(text)


def base_failed(r: Column) -> Column:
    """Too short, or too much of it in repeated passages."""
    return (r["n_words"] < MIN_WORDS) | (100 * r["n_repeat_words"] > MAX_REPEATED_PERCENT * r["n_words"])


def repeats_little(r: Column) -> Column:
    """The limits on covered share and longest repeat."""
    return ((r["n_repeat_words"] <= MAX_COVERED * r["n_words"])
            & ((r["longest_repeat"] <= MAX_LONGEST_WORDS) | (r["longest_repeat"] <= MAX_LONGEST_SHARE * r["n_words"])))
