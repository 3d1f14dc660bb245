"""Phrase mining against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from countwise.llm import phrases


def _plain(rows, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 5):
                for i in range(len(words) - k + 1):
                    counts[lang or "und"][tuple(words[i:i + k])] += 1
    found = []
    for lang, f in counts.items():
        frequent = [p for p, a in f.items() if len(p) > 1 and a >= min_count]
        hidden = {p[i:j] for p in frequent for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * f[p] >= 80 * f[p[i:j]]}
        kept = []
        for p in frequent:
            if p not in hidden:
                score, _, l, r = min((2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                kept.append((-score, -f[p], " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("seed, top", [(1, 2000), (2, 2000), (3, 5)])
def test_phrases_equal_plain_counts(spark, monkeypatch, seed, top):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 900)
    rng = random.Random(seed)
    words = ["a", "B", "É", "é", "cc", "日本", "x\xa0y", "it's", "Z"]
    passage = "the quick Brown fox jumps over a made-up dog again"
    rows = [("en", None), (None, ""), ("en", "a a a a a a a a"), (None, " \t\n . ,")]
    for i in range(60):
        text = "".join(rng.choice(words) + rng.choice(["  ", " ", " ", " ", "\t", ". ", ",", "\r\n"]) for _ in range(rng.randint(0, 40)))
        rows.append((rng.choice(["en", "en", "de", None, "und"]), text + (passage if i % 3 == 0 else "")))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, rank string").repartition(4)
    found = sorted(tuple(r) for r in phrases.mine_phrases(docs, min_count=4, top=top).collect())
    assert found == _plain(rows, 4, top) and found


def test_no_words_give_no_phrases(spark):
    for rows in ([], [("en", None), (None, " ")]):
        assert phrases.mine_phrases(spark.createDataFrame(rows, "lang string, text string")).count() == 0


def test_paths_hold_every_edge_once_in_order():
    rng = np.random.default_rng(4)
    for _ in range(100):
        at = rng.integers(1, 5, rng.integers(4, 60))
        edges, counts = phrases._counted(*(at[i:len(at) - 3 + i] for i in range(4)))
        path, place = phrases.join_edges(edges, counts)
        by_place = {(p, i): e for e, (p, i) in enumerate(zip(path.tolist(), place.tolist()))}
        assert len(by_place) == len(counts)
        for (p, i), e in by_place.items():
            if i:
                before = by_place[p, i - 1]
                assert counts[before] == counts[e] and all(edges[k + 1][before] == edges[k][e] for k in range(3))
