"""Exact top-k inner-product search over an impact-ordered index.

Vectors are integers.  A block of the index cuts each dimension's values into
segments.  For a query, a segment's impact is the most it can add to a score.
Segments are read in waves of falling impact, for many queries at once.  What a
vector can still get from unread segments bounds its score from above; what it
has got so far bounds it from below.  Reading stops only once the k best lower
bounds leave few vectors that could still belong to the answer, or everything is
read; those vectors are then scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from follownet.llm.tables import stored
from follownet.sources.tables import read_table

TOP = 5
SCALE = 256
QUERY_EVERY = 50
SEGMENTS = 8
WAVES = (0.4, 1.0)  # shares of a query's segments that have been read after each wave
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


class ImpactBlock:
    """The index of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        count, width = vectors.shape
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        level = np.minimum((vectors - low) * SEGMENTS // np.maximum(high - low, 1), SEGMENTS - 1).astype(int)
        place = level + np.arange(width) * SEGMENTS
        self.member = np.zeros((count, width * SEGMENTS))
        self.member[np.arange(count)[:, None], place] = 1
        self.low = np.full(width * SEGMENTS, np.inf)
        self.high = np.full(width * SEGMENTS, -np.inf)
        np.minimum.at(self.low, place, vectors)
        np.maximum.at(self.high, place, vectors)
        empty = np.isinf(self.low)
        self.low[empty] = self.high[empty] = np.repeat(low, SEGMENTS)[empty]

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> pd.DataFrame:
        """The k best vectors of each query, ``own`` left out: ``query_id, vec_id, score``."""
        weight = np.repeat(queries, SEGMENTS, axis=1)
        least, most = np.sort([weight * self.low, weight * self.high], axis=0)
        by_dimension = (len(queries), -1, SEGMENTS)
        base = np.repeat(least.reshape(by_dimension).min(axis=2), SEGMENTS, axis=1)
        least, most = least - base, most - base
        waiting, rows = np.arange(len(queries)), []
        for share in WAVES:
            cut = np.quantile(most[waiting], 1 - share, axis=1, keepdims=True)
            read = (most[waiting] >= cut) | (share == 1)
            unread = np.where(read, 0, most[waiting]).reshape(len(waiting), -1, SEGMENTS).max(axis=2)
            lower = self.member @ np.where(read, least[waiting], 0).T
            upper = self.member @ np.where(read, most[waiting], np.repeat(unread, SEGMENTS, axis=1)).T
            other = self.ids[:, None] != own[waiting]
            lower[~other] = -np.inf
            kth = np.partition(lower, -min(k, len(lower)), axis=0)[-min(k, len(lower))]
            possible = other & (upper >= kth - 1e-6 * (1 + np.abs(kth)))
            done = (possible.sum(axis=0) <= 20 * k) | (share == 1)
            for column in np.flatnonzero(done):
                query, members = waiting[column], np.flatnonzero(possible[:, column])
                scores = np.rint(self.vectors[members] @ queries[query]).astype(np.int64)
                best = np.lexsort((self.ids[members], -scores))[:k]
                rows.append((np.full(len(best), own[query]), self.ids[members][best], scores[best]))
            waiting = waiting[~done]
            if not len(waiting):
                break
        return pd.DataFrame({n: np.concatenate([r[i] for r in rows]) for i, n in enumerate(("query_id", "vec_id", "score"))})


def _search_block(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    if not len(vectors) or not len(queries):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    width = max(vectors["v"].map(len).max(), queries["v"].map(len).max(), 1)
    block = ImpactBlock(vectors["vec_id"].to_numpy(), _matrix(vectors["v"], width))
    return block.search(_matrix(queries["v"], width), queries["vec_id"].to_numpy(), TOP)


def top_matches(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """The ``TOP`` best other vectors of each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and an integer array ``v``; shorter arrays count
    as padded with zeros.  Equal scores go to the smaller id; rows that share an
    id are all left out of that id's own answer.  Queries meet the index block by
    block, so a task holds one block of each, whatever their number.
    """
    blocks = max(1, -(-vectors.count() // BLOCK_VECTORS))
    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    index = vectors.select("vec_id", "v", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))).alias("part"))
    asked = queries.select("vec_id", "v", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).alias("part"))
    found = (index.groupBy("block", "part").cogroup(asked.groupBy("block", "part"))
             .applyInPandas(_search_block, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best matches of every fiftieth embedding among all others, by integer inner product.

    Vectors that are null or hold a null or a non-finite component take no part.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    vectors = stored(read_table(spark, tables_dir, "embeddings").where(F.col("vec_id").isNotNull() & finite)
                     .select("vec_id", F.transform(value, lambda x: F.floor(x.cast("double") * SCALE)).alias("v")),
                     "topk-vectors")
    return top_matches(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
