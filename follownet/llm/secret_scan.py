"""Scan texts for secrets, and let a random forest drop false positives.

Long runs of key-like characters are candidates.  Their length, how often they
change between kinds of characters, how much of them common words cover, their
path and the words before them describe them; a forest trained on labelled
findings says which are secrets.  Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_CHARACTERS = 20
DICTIONARY_WORDS = 150
TRAINING_ROWS = 5000
CANDIDATE = rf"[A-Za-z0-9+/_-]{{{LEAST_CHARACTERS},}}"
FEATURES = ("length", "digits", "runs", "distinct", "covered", "example_path", "names_secret", "names_example")


def candidates(documents: DataFrame, path: str) -> DataFrame:
    """Key-like runs of every whole text: ``(doc_id, path, at, run, candidate, before)``.

    ``at`` is the word's number in the text, ``run`` the candidate's number in
    the word, since a URL or a line of JSON can hold several, and ``before`` the
    three words that precede the word.  Null and empty texts have none; repeated
    rows repeat theirs.
    """
    words = F.split(F.coalesce("text", F.lit("")), r"\s+")
    long = F.filter(F.transform(words, lambda w, i: F.struct(i.alias("at"), w.alias("word"))),
                    lambda w: (F.char_length(w["word"]) >= LEAST_CHARACTERS) & w["word"].rlike(CANDIDATE))
    found = F.transform(long, lambda w: F.struct(
        w["at"].alias("at"), F.regexp_extract_all(w["word"], F.lit(CANDIDATE), F.lit(0)).alias("runs"),
        F.array_join(F.slice(words, F.greatest(w["at"] - 2, F.lit(1)), F.least(w["at"], F.lit(3))), " ").alias("before")))
    return (documents.select("doc_id", F.col(path).alias("path"), F.explode(found).alias("f"))
            .select("doc_id", "path", "f.at", "f.before", F.posexplode("f.runs").alias("run", "candidate"))
            .select("doc_id", "path", "at", "run", "candidate", "before"))


def common_words(documents: DataFrame) -> list[str]:
    """The ``DICTIONARY_WORDS`` most frequent words of 3 to 8 letters in all documents."""
    words = documents.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("word")).where(F.col("word").rlike("^[a-z]{3,8}$"))
    return [r.word for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()]


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the forest's features to candidates."""
    text: Column = F.col("candidate")
    size = F.char_length(text)
    left = F.regexp_replace(F.lower(text), "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "^$", "")
    columns = {
        "length": F.least(size, F.lit(200)),
        "digits": F.regexp_count(text, F.lit("[0-9]")) / size,
        "runs": F.regexp_count(text, F.lit("[0-9]+|[a-z]+|[A-Z]+|[^0-9a-zA-Z]+")) / size,
        "distinct": F.size(F.array_distinct(F.split(text, ""))),
        "covered": 1 - F.char_length(left) / size,
        "example_path": F.coalesce(F.col("path").rlike("(?i)test|example|sample|docs|mock"), F.lit(False)),
        "names_secret": F.col("before").rlike("(?i)key|token|secret|passw|auth|credential"),
        "names_example": F.col("before").rlike("(?i)example|sample|dummy|placeholder|commit|sha|digest"),
    }
    return found.select("*", *(columns[n].cast("double").alias(n) for n in FEATURES))


def train_forest(findings: DataFrame, dictionary: list[str]) -> PipelineModel:
    """Fit on at most ``TRAINING_ROWS`` labelled findings: candidates with a ``label`` of 0 or 1."""
    sample = findings.orderBy(F.xxhash64("candidate", "before"), "candidate").limit(TRAINING_ROWS)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    rows = assembler.transform(with_features(sample, dictionary).withColumn("label", F.col("label").cast("double")))
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=3).fit(rows)
    # A copy has no training summary, whose session cannot be sent to tasks once it has observed a query.
    return PipelineModel([assembler, forest.copy()])


def scan_secrets(documents: DataFrame, findings: DataFrame, path: str = "source") -> DataFrame:
    """All candidates with the forest's probability that they are secrets: ``(doc_id, at, run, candidate, score, secret)``.

    A forest needs findings of both kinds.  With one kind only, every candidate
    gets its label as score, and 1 without any findings, so that none is missed.
    """
    labels = findings.agg(F.min("label"), F.max("label")).first()
    if labels[0] == labels[1]:
        scored = candidates(documents, path)
        score = F.lit(1.0 if labels[0] is None else float(labels[0]))
    else:
        dictionary = common_words(documents)
        scored = train_forest(findings, dictionary).transform(with_features(candidates(documents, path), dictionary))
        score = F.element_at(vector_to_array("probability"), 2)
    return scored.select("doc_id", "at", "run", "candidate", score.alias("score"), (score >= 0.5).alias("secret"))
