"""A quality score from a sparse ensemble of rules.

Small trees are grown on statistics of labelled texts.  Every path to a node of
a tree is a rule, a conjunction of comparisons.  A logistic regression with an
absolute-value penalty keeps the few rules that matter, and those are compiled
into one Spark expression over the statistics.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.llm.tables import held_out, labelled_sample, read_documents, stored
from follownet.sources.tables import read_table

TRAINING_ROWS = 6000
THRESHOLD = 0.7
CONDITION = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; shares are 0 for a text without characters or words."""
    text = F.coalesce(text, F.lit(""))
    size = F.char_length(text)
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    count = F.size(words)

    def characters(kept: str) -> Column:
        return F.regexp_count(text, F.lit(kept)) / F.greatest(size, F.lit(1))

    return {
        "words": F.log1p(count.cast("double")),
        "word_length": size / F.greatest(count, F.lit(1)),
        "distinct_words": F.size(F.array_distinct(words)) / F.greatest(count, F.lit(1)),
        "symbols": characters(r"[#$%&*|{}<>=~^_\\]"),
        "capitals": characters(r"\p{Lu}"),
        "exclamations": characters(r"[!?]"),
        "digits": characters(r"[0-9]"),
        "lines": characters(r"\n"),
    }


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted SQL conditions over the statistics, and an intercept."""

    rules: tuple[tuple[str, float], ...]
    intercept: float

    def score(self, statistics: str) -> Column:
        total = F.lit(self.intercept)
        for condition, weight in self.rules:
            total = total + F.when(F.expr(condition.replace("$", f"{statistics}.")), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str, names: list[str]) -> list[str]:
    """The path to every node below a root, as SQL conditions, from the trees' printed form."""
    rules, path = [], []
    for line in description.splitlines():
        found = CONDITION.match(line)
        if not found:
            path = [] if "Tree" in line else path
            continue
        depth, feature, comparison, value = found.groups()
        path = [p for p in path if p[0] < len(depth)] + [(len(depth), f"${names[int(feature)]} {comparison} {value}D")]
        rules.append(" AND ".join(p[1] for p in path))
    return sorted(set(rules))


def fit_rules(sample: DataFrame, names: list[str], trees: int = 12, depth: int = 3, penalty: float = 0.003) -> RuleEnsemble:
    """Fit the ensemble on rows with a struct ``s`` of statistics and an integer ``label``.

    With one class only there is nothing to tell apart, and the score is constant.
    """
    counts = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleEnsemble((), 4.0 if 1 in counts else -4.0)
    flat = sample.select(F.col("label").cast("double").alias("label"), *(F.col(f"s.{n}").cast("double").alias(n) for n in names))
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(flat)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5, subsamplingRate=0.7).fit(rows)
    rules = tree_rules(forest.toDebugString, names)
    if not rules:
        return RuleEnsemble((), 0.0)
    held = flat.select("label", *(F.expr(r.replace("$", "")).cast("double").alias(f"r{i}") for i, r in enumerate(rules)))
    held = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(held)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(held.select("label", "features"))
    weights = zip(rules, lasso.coefficients.toArray().tolist(), strict=True)
    return RuleEnsemble(tuple((r, w) for r, w in weights if w), float(lasso.intercept))


def score_quality(documents: DataFrame, model: RuleEnsemble, output: str = "score") -> DataFrame:
    """Add the quality of each whole text, 0 to 1; null counts as empty, and repeated rows stay."""
    statistics = F.struct(*(c.cast("double").alias(n) for n, c in text_statistics(F.col("text")).items()))
    measured = documents.withColumn(f"{output}_statistics", statistics)
    return measured.withColumn(output, model.score(f"{output}_statistics")).drop(f"{output}_statistics")


def train_from_tables(spark: SparkSession, tables_dir: str, max_rows: int = TRAINING_ROWS) -> RuleEnsemble:
    """Fit on at most ``max_rows`` labelled documents outside the held-out quarter."""
    sample = labelled_sample(read_documents(spark, tables_dir), read_table(spark, tables_dir, "labels"), "quality", max_rows)
    statistics = text_statistics(F.col("text"))
    measured = sample.select("label", F.struct(*(c.cast("double").alias(n) for n, c in statistics.items())).alias("s"))
    return fit_rules(stored(measured, "quality-sample").coalesce(2), list(statistics))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision for every stored document."""
    model = train_from_tables(spark, tables_dir)
    return (score_quality(read_documents(spark, tables_dir).select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
