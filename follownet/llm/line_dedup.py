"""Drop lines that many documents share.

Lines are exploded and hashed after trimming and lower-casing.  A hash that is
found in several documents marks boilerplate: all its lines go, except those of
the document with the largest id that holds it.  Each document is put together
again from the runs of lines between the dropped positions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.llm.tables import read_documents, stored

LEAST_CHARACTERS = 20
LEAST_DOCUMENTS = 3
BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without blanks at its ends and with A-Z in lower case."""
    trimmed = F.btrim(line, F.lit(BLANKS))
    only_ascii = F.octet_length(trimmed) == F.char_length(trimmed)
    return F.when(only_ascii, F.lower(trimmed)).otherwise(F.translate(trimmed, ascii_uppercase, ascii_lowercase))


def drop_shared_lines(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                      least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """Rewrite ``text`` without shared lines; add ``n_lines`` (before) and ``n_dropped``.

    Null and empty texts are one empty line.  Rows that repeat a ``doc_id`` are
    one document when documents are counted, and each keeps or loses its own
    lines.  A row without a ``doc_id`` does not count as a document and keeps no
    shared line.  Text crosses the network once, for the final join; everything
    before it moves hashes.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    keys = F.filter(
        F.transform(F.transform(lines, line_key), lambda key, i: F.struct(
            i.alias("at"), F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"),
            (F.char_length(key) >= least_characters).alias("counts"))),
        lambda k: k["counts"])
    exploded = stored(documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(keys).alias("k"))
                      .select("doc_id", "text_hash", "k.at", "k.h1", "k.h2"), "line-dedup")
    shared = (exploded.groupBy("h1", "h2")
              .agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper"))
              .where(F.col("documents") >= least_documents).drop("documents"))
    dropped = (exploded.join(shared, ["h1", "h2"])
               .where(F.coalesce(F.col("doc_id") < F.col("keeper"), F.lit(True)))
               .groupBy(F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash"))
               .agg(F.array_sort(F.collect_set("at")).alias("dropped_at")))
    joined = (documents.join(dropped, F.col("doc_id").eqNullSafe(F.col("dropped_id"))
                             & (F.xxhash64(F.col("text")) == F.col("dropped_hash")), "left")
              .withColumn("dropped_at", F.coalesce("dropped_at", F.array().cast("array<int>"))))
    gaps = F.arrays_zip(F.concat(F.array(F.lit(0)), F.transform("dropped_at", lambda at: at + 1)).alias("first"),
                        F.concat(F.col("dropped_at"), F.array(F.size(lines))).alias("end"))
    kept = F.flatten(F.transform(gaps, lambda g: F.slice(lines, g["first"] + 1, g["end"] - g["first"])))
    return joined.select(
        *(F.when(F.size("dropped_at") > 0, F.array_join(kept, "\n")).otherwise(F.col(c)).alias(c) if c == "text"
          else F.col(c) for c in documents.columns),
        F.size(lines).cast("long").alias("n_lines"), F.size("dropped_at").cast("long").alias("n_dropped"))


def document_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from every stored document, and a digest of what stays."""
    deduped = drop_shared_lines(read_documents(spark, tables_dir).select("doc_id", "text"))
    return deduped.select("doc_id", "n_lines", "n_dropped",
                          F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
