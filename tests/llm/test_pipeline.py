"""The stages of the corpus pipeline on small tables."""

from __future__ import annotations

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], COLUMNS)


def test_documents_of_which_only_blank_lines_are_left_go(spark):
    line = "A made-up line of more than forty characters in all."
    docs = _docs(spark, [line, f"{line}\n\t\n ", f"{line}\nown words", None, "", "\n"])
    found = corpus_pipeline.cut_repeated_lines(spark, docs, "")
    assert found.columns == docs.columns
    assert {r.doc_id: (r.text, r.n_chars) for r in found.collect()} == {
        0: (line, len(line)), 2: ("own words", 9), 3: (None, 0), 4: ("", 0), 5: ("\n", 1)}


def test_one_of_each_group_of_copies_stays(spark):
    docs = _docs(spark, ["one two three four five", "something else is written here", "one two three four five"])
    found = corpus_pipeline.keep_one_near_duplicate(spark, docs, "")
    assert found.columns == docs.columns and {r.doc_id for r in found.collect()} == {0, 1}
