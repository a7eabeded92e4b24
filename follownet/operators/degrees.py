"""Degree counts and their distributions.

Every count is a hash aggregate with a map-side partial step, so a user that
owns a large share of all rows (a bulk-follow account) is combined inside
each task before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def degree_counts(edges: DataFrame, by: str = "src") -> DataFrame:
    """Edge rows per ``by`` id, as ``(id, degree)``; no zero rows."""
    return edges.groupBy(F.col(by).alias("id")).agg(F.count(F.lit(1)).alias("degree"))


def follower_counts(nodes: DataFrame, edges: DataFrame, by: str = "src") -> DataFrame:
    """Edge rows per first-column id, listing every node, zero where unmatched.

    A union of ``(node, 0)`` and ``(src, 1)`` rows summed per id, not a join:
    ids missing from the node list still get a row, and repeated node rows
    collapse into one.
    """
    zero = nodes.select(F.col("id"), F.lit(0).cast("long").alias("n"))
    ones = edges.select(F.col(by).alias("id"), F.lit(1).cast("long").alias("n"))
    return zero.unionByName(ones).groupBy("id").agg(F.sum("n").alias("followers"))


def active_user_count(edges: DataFrame, by: str = "src") -> DataFrame:
    """Exact number of distinct ``by`` ids, as one ``(n_users)`` row."""
    return edges.agg(F.count_distinct(F.col(by)).alias("n_users"))


def degree_histogram(degrees: DataFrame, value: str = "degree") -> DataFrame:
    """Users per exact degree value, unbinned: ``(degree, n_users)``."""
    return degrees.groupBy(F.col(value).alias("degree")).agg(F.count(F.lit(1)).alias("n_users"))


def top_by_degree(degrees: DataFrame, n: int = 100, value: str = "degree",
                  out: str = "in_degree") -> DataFrame:
    """The ``n`` ids with the largest degree, ties by id, numbered 1..n.

    Planned as a distributed top-k (each task keeps n rows); the numbering
    runs over the n surviving rows only.
    """
    top = degrees.orderBy(F.col(value).desc(), F.col("id").asc()).limit(n)
    order = Window.orderBy(F.col(value).desc(), F.col("id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("position"),
                      F.col("id"), F.col(value).alias(out))
