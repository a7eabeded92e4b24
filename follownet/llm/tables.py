"""Readers and helpers that the corpus operators share."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.session import new_run_dir
from follownet.sources.tables import read_table

HELD_OUT_REMAINDER = 2
_kept: list[dict] = []


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels no model may see."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == HELD_OUT_REMAINDER, F.lit(False))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return it read from there.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` documents with a known label, as ``(text, label)``.

    Only documents outside the held-out quarter are taken, in the order of a
    hash of their id.  The ids are chosen from the label table first, so the
    side that is broadcast holds at most ``max_rows`` rows.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(F.coalesce("text", F.lit("")).alias("text"), "label"))


def fold_ascii(text: Column) -> Column:
    """``text`` with A-Z, and no other letters, in lower case."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def keep_only(cache: dict) -> None:
    """Empty the cache that another job has left in this Python worker, before ``cache`` is filled.

    Workers live on after a task, so that tasks of one job can share what they
    looked up; the next job needs the memory.
    """
    for other in _kept:
        if other is not cache:
            other.clear()
    _kept[:] = [cache]
