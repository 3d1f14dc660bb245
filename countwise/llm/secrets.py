"""Secret scanning with a random forest that removes false findings.

The values in long words with a digit are candidates, and so is any value after
an assignment or a word that announces a secret. The forest, trained from labelled
findings, judges each by its length, its changes between kinds of characters,
how much of it dictionary words cover, whether it looks like a path or an
address, and the words before it. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.llm.storage import stored

#: Fewest characters of a word with a digit whose values are candidates anywhere.
MIN_CHARS = 12

#: Most frequent words that count as a dictionary, and their fewest letters.
DICTIONARY_WORDS = 300
DICTIONARY_LETTERS = 3

#: Labelled findings of each class that the forest is trained on at most.
LABELLED_FINDINGS = 10_000

#: Words that announce a secret.
ANNOUNCING = "key|token|secret|passw|pwd|credential|auth"

#: An assignment right before a value, and one value of a word with the marks
#: before it. Equals signs that end a value belong to it.
ASSIGNED = r"[=:]\s*[\"'`]*$"
VALUE = r"[\"'`=:,;&]*[^\"'`=:,;&]+(?:=+(?=$|[\"'`,;&]))?"

FEATURES = ("length", "transitions", "digits", "upper", "hexadecimal", "dictionary", "path", "announced", "assigned")


def find_candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, word_no, candidate, before): the values that may be secrets, with
    the two values before them in their word; the first two have the two words
    before theirs, too.

    Words are cut into values at quotes, ``=``, ``:``, ``,``, ``;`` and ``&``.
    Null and empty texts have none.
    """
    def long_word(word: Column) -> Column:
        return (F.length(word) >= MIN_CHARS) & word.rlike("[0-9]")

    def worth_cutting(word: Column, i: Column) -> Column:
        before = F.concat_ws(" ", F.get("words", i - 2), F.get("words", i - 1))
        return F.when(long_word(word) | F.concat_ws(" ", before, word).rlike(f"(?i)[=:]|{ANNOUNCING}"),
                      F.struct(i.alias("word_no"), word.alias("word"), before.alias("before")))

    def with_before(part: Column, i: Column) -> Column:
        near = F.concat_ws("", F.get("parts", i - 2), F.get("parts", i - 1))
        return F.struct(part.alias("part"), F.when(i < 2, F.concat("before", F.lit(" "), near)).otherwise(near).alias("before"))

    words = (docs.select("doc_id", F.split(F.col("text"), r"\s+").alias("words"))
             .select("doc_id", F.explode(F.filter(F.transform("words", worth_cutting), lambda x: x.isNotNull())).alias("w"))
             .select("doc_id", "w.word_no", "w.before", long_word(F.col("w.word")).alias("long"),
                     F.regexp_extract_all("w.word", F.lit(VALUE), F.lit(0)).alias("parts")))
    values = (words.select("doc_id", "word_no", "long", F.explode(F.transform("parts", with_before)).alias("v"))
              .withColumn("marks", F.regexp_extract("v.part", "^[\"'`=:,;&]*", 0))
              .select("doc_id", "word_no", "long", F.expr("substring(v.part, length(marks) + 1)").alias("candidate"),
                      F.concat("v.before", "marks").alias("before")))
    hinted = F.col("before").rlike(f"(?i){ANNOUNCING}") | F.col("before").rlike(ASSIGNED)
    return (values.filter(F.col("candidate").rlike(r"\w") & (F.col("long") | hinted))
            .select("doc_id", "word_no", "candidate", "before"))


def frequent_words(docs: DataFrame) -> list[str]:
    """The DICTIONARY_WORDS most frequent words of all texts."""
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(rf"\b[a-z]{{{DICTIONARY_LETTERS},12}}\b"), F.lit(0)))
    return [r.word for r in docs.select(words.alias("word")).groupBy("word").count()
            .orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()]


def with_features(candidates: DataFrame, dictionary: list[str]) -> DataFrame:
    """``candidates`` with the columns FEATURES."""
    word = F.col("candidate")
    value = F.regexp_replace(word, r"^\W+|\W+$", "")  # without brackets and full stops
    length = F.greatest(F.length(value), F.lit(1))

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    known = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "(?!)"
    return candidates.withColumns({
        "length": length.cast("double"),
        "transitions": share("(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[a-z0-9])|(?<=[0-9])(?=[A-Za-z])"),
        "digits": share("[0-9]"),
        "upper": share("[A-Z]"),
        "hexadecimal": share("[0-9a-f]"),
        "dictionary": 1 - F.length(F.regexp_replace(F.lower(value), known, "")) / length,
        "path": word.rlike(r"://|@|/.*/|\.[a-z]{2,5}\b").cast("double"),
        "announced": F.concat("before", word).rlike(f"(?i){ANNOUNCING}").cast("double"),
        "assigned": F.col("before").rlike(ASSIGNED).cast("double"),
    })


def train(findings: DataFrame, seed: int = 7) -> PipelineModel | None:
    """A forest from labelled findings: FEATURES and ``is_secret`` (boolean).
    Findings without a label are left out; at most LABELLED_FINDINGS of each
    class are used, by the hash of the candidate. Without any labelled finding
    there is no forest (None)."""
    order = (F.xxhash64("candidate"), "doc_id", "word_no", "before")
    labelled = None
    for secret in (True, False):
        part = findings.filter(F.col("is_secret") == secret).orderBy(*order).limit(LABELLED_FINDINGS)
        labelled = part if labelled is None else labelled.unionByName(part)
    labelled = stored(labelled.select(*FEATURES, F.col("is_secret").cast("double").alias("label")), "findings")
    if labelled.isEmpty():
        return None
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep"),
        RandomForestClassifier(numTrees=24, maxDepth=6, seed=seed)]).fit(labelled)


def judge(candidates: DataFrame, forest: PipelineModel | None) -> DataFrame:
    """(doc_id, word_no, candidate, probability, is_secret) of candidates with features.

    A forest that has seen no secret gives every candidate the probability 0.
    Without a forest nothing is judged: both columns are null."""
    if forest is None:
        return candidates.select("doc_id", "word_no", "candidate", F.lit(None).cast("double").alias("probability"),
                                 F.lit(None).cast("boolean").alias("is_secret"))
    return forest.transform(candidates).select(
        "doc_id", "word_no", "candidate",
        F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0)).alias("probability"),
        (F.col("prediction") == 1).alias("is_secret"))
