"""Operators that read one text at a time, against plain versions of themselves."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql import functions as F

from countwise.llm import decontamination, language, pieces, quality, repetition, secrets

# Made-up words and texts for these tests.
WORDS = "alpha beta Gamma delta, eps-ilon 42 été straße naïve 日本 x y".split(" ")
ODD_TEXTS = [None, "", " ", "\n\n", "a", "A a A a " * 40, "▁▁ x  y ", "\x00\x01 tab\tnew\nline", "word " * 30_000, "z" * 5_000]


def _texts(seed: int, n: int = 60) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice((" ", "  ", "\n")).join(rng.choices(WORDS, k=rng.randint(0, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def _table(spark, texts):
    return spark.createDataFrame([(i, t, "kept as it is") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, words string")


def test_tokens_equal_the_library(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ODD_TEXTS + _texts(1)
    found = _table(spark, texts).select("doc_id", pieces.round_trip(F.col("text"), model).alias("r")).collect()
    for row in found:
        expected = library.encode(texts[row.doc_id] or "")
        assert row.r.ids == expected
        assert row.r.decoded == library.decode(expected)


def test_encode_then_decode_gives_the_text(spark, model):
    table = _table(spark, _texts(2))
    back = table.withColumn("ids", pieces.encode(F.col("text"), model)).withColumn("back", pieces.decode(F.col("ids"), model))
    assert back.filter("not text <=> back").count() == 0


def test_words_in_use_are_encoded_once(model, monkeypatch):
    monkeypatch.setattr(pieces, "CACHED_WORDS", 20)
    own, encoded = pieces.PieceModel(model), []
    encode_word = own.encode_word
    own.encode_word = lambda word: encoded.append(word) or encode_word(word)
    for i in range(100):
        text = f"often w{i} often, often.\n"
        assert own.encode(text).tolist() == own.library.encode(text)
    assert encoded.count(pieces.SPACE + "often") == 1 and len(encoded) == 103


def test_pieces_stay_apart_as_merging_leaves_them(model):
    own = pieces.PieceModel(model)
    alike = [p for p in own.halves if set(p) <= set("an.=")]
    for a, b in itertools.product(alike, alike):
        assert own.compatible(a, b) == (own.merge(a + b) == [a, b])


def test_any_ids_decode_like_the_library(model):
    rng, library, own = random.Random(3), sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceModel(model)
    for top in (300, 32_000):
        for _ in range(200):
            ids = [rng.randrange(top) for _ in range(12)]
            assert own.decode(ids) == library.decode(ids)


def _plain_hits(text, items, window=decontamination.WINDOW_WORDS):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        target = words(item_text)
        for i in range(max(1, len(target) - window + 1) if target else 0):
            part = target[i:i + window]
            for j in range(len(own) - len(part) + 1):
                if own[j:j + len(part)] == part:
                    hit.update(range(j, j + len(part)))
                    found.add(item)
    return len(own), len(hit), found


@pytest.mark.parametrize("block_chars", [10**6, 60])
def test_contamination_equals_a_plain_search(spark, block_chars):
    rng = random.Random(4)
    items = [(i, " ".join(rng.choices(WORDS, k=k))) for i, k in enumerate([20, 15, 3, 1, 13, 0])] + [(0, "alpha beta"), (9, None)]
    texts = ODD_TEXTS[:8] + [f"{t} {rng.choice(items)[1] or ''} {t[:20]}" for t in _texts(5, 40)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.find_contamination(_table(spark, texts), benchmark, block_chars=block_chars).collect()
    assert len(found) == len(texts)
    for row in found:
        n_words, n_hit, owners = _plain_hits(texts[row.doc_id], items)
        assert (row.benchmark_hits.n_words, row.benchmark_hits.n_hit) == (n_words, n_hit)
        assert row.benchmark_hits["items"] == sorted(map(str, owners))


def test_spans_point_into_the_original_text():
    automaton = decontamination._automaton((("q", "Été, the BIG red fox"),), 13)
    text = "日本! so ÉTÉ… no; Été -- the big?? RED (fox) end"
    spans = decontamination.scan_text(text.encode(), automaton)["spans"]
    assert [text[s["start"]:s["end"]] for s in spans] == ["Été -- the big?? RED (fox"]


def test_an_empty_benchmark_hits_nothing(spark):
    found = decontamination.remove_contaminated(_table(spark, ODD_TEXTS), spark.createDataFrame([], "item_id bigint, text string"))
    assert found.count() == len(ODD_TEXTS) and found.columns == ["doc_id", "text", "words"]


def test_repeats_equal_a_plain_count(spark):
    rng = random.Random(6)
    texts = ODD_TEXTS[:8] + [" ".join(rng.choices("ab", k=rng.randint(0, 50))) for _ in range(80)] + ["a b c d e f g h\n" * 3]
    for row in _table(spark, texts).select("doc_id", repetition.repetition(F.col("text")).alias("r")).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.r.n_words, row.r.word_chars, row.r.n_dup_lines, row.r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


def test_languages_are_told_apart(spark, sf001_dir):
    docs = spark.read.parquet(f"{sf001_dir}/documents.parquet").select("doc_id", "text", "lang")
    learned = language.fit_languages(docs.filter("doc_id % 3 <> 0"))
    found = docs.filter("doc_id % 3 = 0").withColumn("f", language.identify(F.col("text"), learned))
    assert found.agg(F.avg((F.col("f.lang") == F.col("lang")).cast("int"))).first()[0] > 0.98
    odd = _table(spark, ODD_TEXTS + ["123 !!"]).select("text", language.identify(F.col("text"), learned).alias("f"))
    for row in odd.collect():
        assert (row.f.lang == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.f.score <= 1


def test_models_in_tables_keep_all_ngrams_and_score_alike(spark):
    # Made-up languages: one with very many texts, and a small one whose n-grams are all rarer.
    rng = random.Random(9)
    texts = [(i, " ".join("".join(rng.choices("abcdeé", k=4)) for _ in range(30)), "big") for i in range(80)]
    texts += [(100 + i, " ".join("".join(rng.choices("vwxyz日", k=4)) for _ in range(5)), "small") for i in range(6)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    odd = _table(spark, [*ODD_TEXTS, "123 !!", "vwxy abcd zzzz", "q"]).select("doc_id", "text")
    rows = docs.select("doc_id", "text").unionByName(odd.withColumn("doc_id", F.col("doc_id") + 1000))
    in_memory, in_tables = (
        {r.doc_id: r.f for r in language.with_language(rows, language.fit_languages(docs, n), "f").collect()} for n in (10**6, 100))
    assert {in_tables[i].lang for i, _, lang in texts if lang == "small"} == {"small"}
    assert in_memory.keys() == in_tables.keys()
    for i, f in in_memory.items():
        assert (in_tables[i].lang, in_tables[i].score) == (f.lang, pytest.approx(f.score, abs=1e-3))
        assert in_tables[i].cross_entropy == (f.cross_entropy and pytest.approx(f.cross_entropy, rel=1e-4))


def test_the_rejection_limit_comes_from_all_texts(spark):
    import numpy as np
    # Made-up words; texts differ in how usual theirs are.
    rng = random.Random(4)
    texts = [(i, " ".join("".join(rng.choices("abcdefgh", range(1, 9), k=rng.randint(1, 6))) for _ in range(6)), "x") for i in range(1500)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    learned = language.fit_languages(docs)
    found = [r.e for r in docs.select(language.identify(F.col("text"), learned)["cross_entropy"].alias("e")).collect()]
    assert learned.limit == pytest.approx(np.percentile(found, 100 * language.ACCEPTED), rel=1e-9)


def test_nothing_learned_gives_no_language(spark):
    learned = language.fit_languages(spark.createDataFrame([(1, None, "en"), (2, "x", None)], "doc_id bigint, text string, lang string"))
    assert {r[0] for r in _table(spark, ODD_TEXTS).select(language.identify(F.col("text"), learned)["lang"]).collect()} == {"und"}


def test_kneser_ney_probabilities_sum_to_one():
    import numpy as np
    import pandas as pd
    text = "   abab    aab    b   "
    grams = Counter(text[i - 3:i + 1] for i in range(3, len(text)) if text[i - 1:i + 1] != "  ")
    learned = language._smoothed(pd.DataFrame([("x", g, n) for g, n in grams.items()], columns=["lang", "ngram", "n"]))
    scores = learned.score_words(["a", "b", "ab"])
    assert np.isfinite(scores).all() and list(scores[:, 1]) == [2, 2, 3]
    kept_for_unseen = float(np.exp(learned.back_off[0][0, 0]))
    assert float(np.exp(learned.log_p[0]).sum()) + kept_for_unseen == pytest.approx(1, abs=1e-3)


def test_good_texts_are_drawn_and_bad_ones_are_not(spark):
    folder = Path(os.environ["TEST_DATA_DIR"], "sf0.1")  # the classifier needs about a thousand labelled texts
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    learned = quality.fit_quality(docs, labels.filter("doc_id % 2 = 0"))
    weights, least = quality.resample(docs, learned)
    held_out = weights.join(labels.filter("doc_id % 2 = 1"), "doc_id").withColumn("kept", F.col("draw_key") >= least)
    kept = {r.quality: r.share for r in held_out.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.1


def test_without_labels_all_documents_are_kept(spark):
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert quality.keep_good(_table(spark, ODD_TEXTS), none).count() == len(ODD_TEXTS)


def test_secrets_are_told_from_other_long_words(spark):
    # Invented credentials and look-alikes, only for this test.
    rng = random.Random(8)
    secret = [(i, "set password=" + "".join(rng.choices("0123456789abcdef", k=20)) + " now", True) for i in range(60)]
    other = [(100 + i, f"see https://site{i}.example.com/page/{i} or reference-{i}-number", False) for i in range(60)]
    docs = spark.createDataFrame([*secret, *other, (500, None, None), (501, "", None)], "doc_id bigint, text string, is_secret boolean")
    rows = secrets.with_features(secrets.find_candidates(docs), secrets.frequent_words(docs)).join(docs.drop("text"), "doc_id")
    forest = secrets.train(rows.filter("doc_id % 2 = 0"))
    found = secrets.judge(rows.drop("is_secret"), forest).filter("doc_id % 2 = 1").collect()
    assert {r.doc_id for r in found if r.is_secret} == {i for i in range(60) if i % 2}
    assert {r.doc_id for r in found} >= {100 + i for i in range(60) if i % 2}


@pytest.mark.parametrize("labels, expected", [([False] * 4, (0.0, False)), ([None] * 4, (None, None)), ([], None)])
def test_findings_of_one_class_or_none_still_give_a_result(spark, labels, expected):
    # Invented credentials, only for this test.
    docs = spark.createDataFrame([(i, f"token=abc{i}def{i}ghi{i}", x) for i, x in enumerate(labels)],
                                 "doc_id bigint, text string, is_secret boolean")
    rows = secrets.with_features(secrets.find_candidates(docs), secrets.frequent_words(docs)).join(docs.drop("text"), "doc_id")
    found = secrets.judge(rows.drop("is_secret"), secrets.train(rows)).collect()
    assert {(r.probability, r.is_secret) for r in found} == ({expected} if labels else set())


def test_each_value_that_may_be_a_secret_is_a_candidate(spark):
    # Invented credentials, only for this test.
    texts = ["password: hunter2", 'my passwd is "correcthorse" ok', '{"user":"bob","apiKey":"QWxhZGRpbg==","n":1}',
             "go?token=abcdefgh&id=77", "plain words only", "long-word-1234567 here", None, ""]
    found: dict[int, set[str]] = {}
    for r in secrets.find_candidates(_table(spark, texts)).collect():
        found.setdefault(r.doc_id, set()).add(r.candidate)
    assert found[0] == {"hunter2"} and "correcthorse" in found[1]
    assert found[2] >= {"bob", "QWxhZGRpbg=="} and found[3] >= {"abcdefgh", "77"}
    assert found[5] == {"long-word-1234567"} and not found.keys() & {4, 6, 7}
