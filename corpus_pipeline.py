"""From raw documents to token ids for language-model training.

``STAGES`` lists the steps. Each takes (spark, docs, data_dir) and returns the
documents that it keeps, with the columns of the ``documents`` table; the last
one returns token ids. ``run`` applies them all, each to what the one before
has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm import decontamination, lines, pieces, quality, simhash
from countwise.llm.queries import piece_model
from countwise.llm.storage import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier doesn't draw."""
    return quality.keep_good(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete lines shared with an earlier document, and documents of which
    nothing is left."""
    cut = lines.remove_repeated_lines(docs)
    changed = F.col("n_removed_lines") > 0
    return (cut.filter(~changed | F.col("text").rlike(r"\S"))
            .withColumn("n_chars", F.when(changed, F.length("text").cast("bigint")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark questions or answers."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    found = docs.withColumn("_tokens", pieces.round_trip(F.col("text"), piece_model()))
    return found.select("doc_id", "lang", "source", F.col("_tokens.ids").alias("token_ids"),
                        F.size("_tokens.ids").alias("n_tokens"), F.col("_tokens.decoded").alias("text"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", cut_repeated_lines),
    ("SimHash near-dedup", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_texts),
    ("SentencePiece encoding and decoding", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
