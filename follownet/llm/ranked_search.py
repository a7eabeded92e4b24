"""Rank all documents for a set of items by weighted terms, without a central index.

Terms are divided among owners, from the rarest terms to the most frequent ones,
so that each owner holds a similar number of postings.  Items travel in bundles
from owner to owner.  A bundle holds some hundred items and their scores for one
block of documents; at each stage it is cogrouped with the owner's postings for
that block, which add their whole-number contributions.  What later owners can
still add to an item is known, so a bundle drops a document once the block has
enough documents that it can no longer catch up with.  The result stays exact.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from follownet.llm.tables import fold_ascii, read_documents, stored
from follownet.sources.tables import read_table

BETWEEN_TERMS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TOP = 50
OWNERS = 3
ITEMS_PER_BUNDLE = 256
DOCUMENTS_PER_BLOCK = 8192
BROADCAST_TERMS = 500_000
MOST_PER_WEIGHT = 1_000_000  # a term's contribution is below its weight times this

HITS = ArrayType(StructType([StructField("doc_id", LongType()), StructField("score", LongType())]))
BUNDLE = "bundle long, block long, item long, terms binary, rest array<long>, docs binary, scores binary"


def _words(rows: DataFrame, key: str) -> DataFrame:
    """One row ``(key, word)`` for every term of ``text``."""
    parts = F.split(F.coalesce("text", F.lit("")), BETWEEN_TERMS)
    return rows.select(key, F.explode(F.array_remove(parts, "")).alias("word")).withColumn("word", fold_ascii(F.col("word")))


def _longs(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype="int64")


def _stage(owner: int, top: int):
    """The work of one owner on one bundle: add contributions, then drop documents that are out of reach."""
    def add(bundle: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        if bundle.empty:
            return bundle
        docs = np.unique(np.concatenate([postings["doc_id"].to_numpy("int64"), *map(_longs, bundle["docs"])]))
        scores = np.zeros((len(bundle), len(docs)), dtype="int64")
        holders: dict[int, list[int]] = {}
        for i, (terms, known, score) in enumerate(zip(bundle["terms"], bundle["docs"], bundle["scores"], strict=True)):
            scores[i, np.searchsorted(docs, _longs(known))] = _longs(score)
            for term in _longs(terms):
                holders.setdefault(int(term), []).append(i)
        postings = postings.sort_values("term", kind="stable")
        terms = postings["term"].to_numpy("int64")
        places = np.searchsorted(docs, postings["doc_id"].to_numpy("int64"))
        added = postings["added"].to_numpy("int64")
        starts = np.flatnonzero(np.diff(terms, prepend=-1)) if len(terms) else []
        for start, end in zip(starts, [*starts[1:], len(terms)], strict=True):
            for i in holders.get(int(terms[start]), ()):
                scores[i, places[start:end]] += added[start:end]
        kept_docs, kept_scores = [], []
        for row, rest in zip(scores, bundle["rest"], strict=True):
            found = np.flatnonzero(row)
            if len(found) > top:
                least = np.partition(row[found], -top)[-top]
                found = found[row[found] + rest[owner] >= least]
            kept_docs.append(docs[found].tobytes())
            kept_scores.append(row[found].tobytes())
        return bundle.assign(docs=kept_docs, scores=kept_scores)
    return add


@F.pandas_udf(BinaryType())
def _packed(numbers: pd.Series) -> pd.Series:
    return numbers.map(lambda n: np.asarray(n, dtype="int64").tobytes())


@F.pandas_udf(HITS)
def _best(docs: pd.Series, scores: pd.Series, top: pd.Series) -> pd.Series:
    out = []
    for d, s, k in zip(docs, scores, top, strict=True):
        d, s = _longs(d), _longs(s)
        order = np.lexsort((d, -s))[:k]
        out.append([{"doc_id": int(a), "score": int(b)} for a, b in zip(d[order], s[order], strict=True)])
    return pd.Series(out)


def _if_small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_TERMS else df


def rank_documents(documents: DataFrame, items: DataFrame, top: int = TOP, owners: int = OWNERS,
                   documents_per_block: int = DOCUMENTS_PER_BLOCK) -> DataFrame:
    """Each item's ``top`` documents with a score above 0: ``(item_id, rank, doc_id, score)``.

    Terms are runs of ASCII letters and digits and of all other characters beyond
    ASCII, with A-Z in lower case.  Equal scores go by ascending ``doc_id``.  Null
    and empty texts have no terms.  Rows that repeat an id are one document, or one
    item, with the terms of all; documents without an id are left out.  Items
    without a match get no row.  Other columns are ignored.
    """
    wanted = _words(items, "item_id").distinct()
    numbered = stored(wanted.select("word").distinct().withColumn("term", F.monotonically_increasing_id()), "search-terms")
    n_terms = numbered.count()

    # Per document, how often it holds each wanted term; all its other terms share the term null.
    found = _words(documents.where("doc_id is not null"), "doc_id").join(_if_small(numbered, n_terms), "word", "left")
    counts = stored(found.groupBy("doc_id", "term").agg(F.count("*").alias("tf")), "search-counts")
    lengths = counts.groupBy("doc_id").agg(F.sum("tf").alias("n"))
    total = lengths.agg(F.count("*").alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()

    frequency = counts.where("term is not null").groupBy("term").agg(F.count("*").alias("df"))
    bounds = frequency.agg(F.percentile("df", [i / owners for i in range(1, owners)], F.col("df"))).first()[0] or []
    owner = sum(((F.col("df") > b).cast("int") for b in bounds), F.lit(0))
    weights = stored(frequency.select("term", owner.alias("owner"), F.floor(
        1000 * F.log((2.0 * total["documents"] + 2) / (2 * F.col("df") + 1))).alias("w")), "search-weights")

    n_items = wanted.select("item_id").distinct().count()
    bundles = math.ceil(n_items / ITEMS_PER_BUNDLE) or 1
    blocks = math.ceil(total["documents"] / documents_per_block) or 1
    entries = (wanted.join(numbered, "word").join(weights, "term")
               .withColumn("bundle", F.pmod(F.xxhash64("item_id"), F.lit(bundles))))
    rest = [F.sum(F.when(F.col("owner") > i, F.col("w") * MOST_PER_WEIGHT).otherwise(0)) for i in range(owners)]
    lists = stored(entries.groupBy("bundle", "item_id").agg(F.collect_list("term").alias("terms"), F.array(*rest).alias("rest"))
                   .withColumn("item", F.monotonically_increasing_id()), "search-items")

    nothing = F.lit(b"")
    state = lists.select("bundle", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"), "item",
                         _packed("terms").alias("terms"), "rest", nothing.alias("docs"), nothing.alias("scores"))
    length = F.expr(f"50 + (50 * n * {total['documents']}L) div {max(total['terms'], 1)}L")
    holders = entries.groupBy("term").agg(F.collect_set("bundle").alias("bundles"))
    asked = weights.join(holders, "term")
    postings = stored(counts.where("term is not null").join(_if_small(asked, n_terms), "term")
                      .join(lengths.withColumn("m", length), "doc_id")
                      .select("owner", "bundles", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"), "term", "doc_id",
                              F.expr("w * ((1000000000 * tf) div (1000 * tf + 20 * m))").alias("added")), "search-postings")
    for i in range(owners):
        own = postings.where(F.col("owner") == i).select(F.explode("bundles").alias("bundle"), "block", "term", "doc_id", "added")
        state = state.groupBy("bundle", "block").cogroup(own.groupBy("bundle", "block")).applyInPandas(_stage(i, top), BUNDLE)
    best = (state.select("item", F.explode(_best("docs", "scores", F.lit(top))).alias("hit"))
            .select("item", "hit.doc_id", "hit.score"))
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    ranked = best.withColumn("rank", place).where(F.col("rank") <= top)
    return ranked.join(lists.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return rank_documents(read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
