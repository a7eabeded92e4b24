"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mix and encode.

Each stage is a function of ``(spark, docs, tables_dir)``.  All but the last
return the columns of ``documents``, so that stages can be left out or reordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.llm import decontamination, ngram_jaccard, source_mix, token_store, toxicity
from follownet.llm.tables import read_documents, stored
from follownet.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold."""
    model = toxicity.train_from_tables(spark, tables_dir)
    return toxicity.score_toxicity(docs, model, output="toxicity").where(
        F.col("toxicity") < toxicity.THRESHOLD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Exactly one row of each group of near-equal texts: the one with the smallest id.

    Ids may be missing or repeated, so rows are told apart by their id and text
    together, and equal rows by their other columns.  Texts without words are
    in no group and all stay.
    """
    row_key = F.xxhash64("doc_id", "text")
    members = (ngram_jaccard.near_duplicates(docs.select(row_key.alias("doc_id"), "text")).where("n_shingles > 0")
               .groupBy(F.col("doc_id").alias("row_key")).agg(F.first("component_id").alias("component"), F.count("*").alias("n_rows")))
    members = stored(members.join(docs.groupBy(row_key.alias("row_key")).agg(F.min("doc_id").alias("doc_id")), "row_key"),
                     "near-duplicate-rows")
    best = members.groupBy("component").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key"))["row_key"].alias("row_key"))
    repeated = members.where("n_rows > 1").join(best, "row_key", "left_semi").select("row_key")
    extra = members.join(best, "row_key", "left_anti").select("row_key")
    rows = docs.withColumn("row_key", row_key)
    single = rows.join(extra.unionByName(repeated), "row_key", "left_anti").select(*docs.columns)
    first = rows.join(repeated, "row_key", "left_semi").groupBy("row_key").agg(F.min(F.struct(*docs.columns)).alias("row"))
    return single.unionByName(first.select("row.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = decontamination.find_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where("leak.n_hit = 0").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as its source's target weight asks for."""
    sizes = stored(docs.select("doc_id", "source", source_mix.word_count(F.col("text")).alias("size")), "source-mix")
    copies = (source_mix.mix_sources(sizes).where("copies > 0").groupBy("doc_id", "source").agg(F.max("copies").alias("copies"))
              .select(F.col("doc_id").alias("mixed_id"), F.col("source").alias("mixed_source"), "copies"))
    return (docs.join(copies, docs["doc_id"].eqNullSafe(copies["mixed_id"]) & docs["source"].eqNullSafe(copies["mixed_source"]))
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies").cast("long"))))
            .select(*(docs[c] for c in docs.columns)))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the mix in a token store, described per document."""
    return token_store.token_report(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each one's result is written before the next begins."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
