"""Edge-table transforms: filters, transposition, symmetric views, vertex sets.

All functions take and return edge DataFrames with ``src`` and ``dst``
columns; other columns (such as ``edge_id``) pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_max_id(edges: DataFrame, max_id: int) -> DataFrame:
    """Edges whose two ends are both at or below ``max_id`` (inclusive).

    The bound is on stored columns, so it reaches the Parquet scan as a
    pushed filter.
    """
    return edges.where((F.col("src") <= F.lit(max_id)) & (F.col("dst") <= F.lit(max_id)))


def drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("src") != F.col("dst"))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Transpose: every edge points from the followed user to the follower."""
    cols = [F.col("dst").alias("src") if c == "src" else
            F.col("src").alias("dst") if c == "dst" else F.col(c) for c in edges.columns]
    return edges.select(*cols)


def symmetrize(edges: DataFrame, flag: str | None = "reversed") -> DataFrame:
    """Each edge and its reverse, in one pass over the input (no union).

    With ``flag`` set, a boolean column of that name marks the reversed copy.
    Nothing is deduplicated: a self-loop yields two equal pairs.
    """
    keep = [c for c in edges.columns if c not in ("src", "dst")]
    fwd = [F.col(c).alias(c) for c in keep] + [F.col("src").alias("src"), F.col("dst").alias("dst")]
    bwd = [F.col(c).alias(c) for c in keep] + [F.col("dst").alias("src"), F.col("src").alias("dst")]
    if flag:
        fwd.append(F.lit(False).alias(flag))
        bwd.append(F.lit(True).alias(flag))
    both = F.array(F.struct(*fwd), F.struct(*bwd))
    return edges.select(F.inline(both))


def vertices(edges: DataFrame) -> DataFrame:
    """Distinct ids at either end of an edge, as ``(id)``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def simple_pairs(edges: DataFrame) -> DataFrame:
    """The simple directed graph: distinct ``(src, dst)`` pairs without self-loops."""
    return drop_self_loops(edges.select("src", "dst")).distinct()


def undirected_pairs(edges: DataFrame) -> DataFrame:
    """Undirected simple graph with direction multiplicities.

    One row per unordered pair ``a < b`` joined by some non-loop row, with
    ``n_ab`` rows going a->b and ``n_ba`` rows going b->a.  One aggregate with
    a map-side partial, so repeated rows are combined before the shuffle.
    """
    loopfree = drop_self_loops(edges.select("src", "dst"))
    forward = F.col("src") < F.col("dst")
    return (loopfree
            .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"),
                    forward.alias("fwd"))
            .groupBy("a", "b")
            .agg(F.count_if(F.col("fwd")).alias("n_ab"),
                 F.count_if(~F.col("fwd")).alias("n_ba")))


def duplicate_edges(edges: DataFrame) -> DataFrame:
    """Ordered pairs carried by two or more edge rows, with their row count."""
    return (edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def mutual_follows(edges: DataFrame) -> DataFrame:
    """Unordered pairs ``a < b`` that follow each other.

    Computed with one aggregate over the undirected view instead of a
    self-join, so no edge is shuffled twice.
    """
    pairs = undirected_pairs(edges)
    return pairs.where((F.col("n_ab") > 0) & (F.col("n_ba") > 0)).select("a", "b")


def reciprocity(edges: DataFrame) -> DataFrame:
    """``(id, n_following, n_mutual, reciprocity)`` for users who follow somebody else.

    One aggregate finds each pair's two directions, a second one counts them per user.
    """
    pairs = undirected_pairs(edges).withColumn("mutual", ((F.col("n_ab") > 0) & (F.col("n_ba") > 0)).cast("long"))
    ends = pairs.select("mutual", F.explode(F.array(F.when(F.col("n_ab") > 0, F.col("a")), F.when(F.col("n_ba") > 0, F.col("b")))).alias("id"))
    return (ends.where("id is not null").groupBy("id").agg(F.count(F.lit(1)).alias("n_following"), F.sum("mutual").alias("n_mutual"))
            .select("*", (F.col("n_mutual") / F.col("n_following")).alias("reciprocity")))
