"""The operators applied to the whole ``documents`` table of a data folder.

Each query is ``query(spark, data_dir) -> DataFrame``. Those with one row per
document shorten its texts, spans and token lists to counts and SHA-256
digests. ``vector_codes`` reads the ``embeddings`` table instead.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm import (codes, decontamination, language, lines, overlaps, phrases, pieces, quality, repetition, sharding,
                           simhash, substrings)
from countwise.llm.storage import stored


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _joined_digest(values) -> F.Column:
    return F.sha2(F.array_join(values, ","), 256)


def piece_model() -> bytes:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = decontamination.find_contamination(_table(spark, data_dir, "documents").select("doc_id", "text"),
                                               _table(spark, data_dir, "benchmark"))
    hits = F.col("benchmark_hits")
    return found.select("doc_id", hits["n_words"].alias("n_words"), hits["n_hit"].alias("n_hit"),
                        F.size(hits["items"]).cast("long").alias("n_items"),
                        _joined_digest(hits["items"]).alias("items_sha256"),
                        decontamination.contaminated(hits).alias("contaminated"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's token ids and the text they decode to, as digests."""
    found = _table(spark, data_dir, "documents").select(
        "doc_id", pieces.round_trip(F.col("text"), piece_model()).alias("r"))
    return found.select("doc_id", F.size("r.ids").cast("long").alias("n_tokens"),
                        _joined_digest(F.col("r.ids").cast("array<string>")).alias("ids_sha256"),
                        F.sha2("r.decoded", 256).alias("decoded_sha256"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document, learned from two thirds of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    models = language.fit_languages(docs.filter(~held_out))
    found = language.with_language(docs.select("doc_id", "text", held_out.alias("held_out")), models, "found")
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
                        "found.cross_entropy", "found.accepted")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of words, symbols and repeats per document, and whether it passes
    the quality rules on them."""
    found = _table(spark, data_dir, "documents").select("doc_id", repetition.repetition(F.col("text")).alias("r"))
    r = F.col("r")
    return found.select("doc_id", *(r[c].alias(c) for c in repetition.COUNTS[:5]),
                        repetition.base_failed(r).alias("base_failed"),
                        (~repetition.base_failed(r) & repetition.repeats_little(r)).alias("kept"),
                        *(r[c].alias(c) for c in repetition.COUNTS[5:]))


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's importance for a corpus like the texts labelled good, and
    whether it is drawn."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, _table(spark, data_dir, "labels"))
    weights, least = quality.resample(docs, model)
    return weights.withColumn("kept", F.col("draw_key") >= least)


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of equally many documents, along a Hilbert curve through
    language, source and size."""
    text = F.coalesce("text", F.lit(""))
    docs = stored(_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")), "sizes")
    placed = sharding.assign_shards(docs, ["lang", "source", "size"], "doc_id", shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "lang", "source")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near duplicates."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the lines that an earlier,
    overlapping document has too."""
    found = lines.remove_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_removed_lines", F.length("text").alias("n_kept_chars"),
                        F.sha2("text", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the strings of fifty bytes that an
    earlier document has too."""
    found = substrings.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return found.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
                        F.coalesce(F.array_size("spans"), F.lit(0)).cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together most often."""
    return phrases.mine_phrases(_table(spark, data_dir, "documents").select("lang", "text"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's code of four bytes and what it loses, by itself and over
    all embeddings of its label."""
    vectors = stored(_table(spark, data_dir, "embeddings").select("vec_id", "label", codes.to_integers(F.col("embedding")).alias("numbers"))
                     .filter("numbers is not null"), "vectors")
    books = codes.fit_codebooks(vectors)
    if books is None:
        found = vectors.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
    else:
        coded = vectors.withColumn("c", codes.encode(F.col("numbers"), books))
        found = stored(coded.select("vec_id", "label", F.lower(F.hex("c.code")).alias("code"), "c.error"), "codes")
    digest = hashlib.sha256(b"" if books is None else ",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    totals = found.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return (found.join(totals, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, by the shingles they share."""
    return overlaps.overlapping(_table(spark, data_dir, "documents"))
