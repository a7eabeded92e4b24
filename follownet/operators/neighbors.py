"""Neighbourhood lists: out-lists with repeats, and distinct neighbour sets.

Lists are built with ``collect_list`` / ``collect_set`` partial aggregates,
so each task merges its own rows before the shuffle.  A list is, by
definition, one row per user; these outputs are for inspection and export,
and the triangle and path operators never materialise them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.operators.edges import symmetrize


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """``(id, neighbors)``: every out-neighbour, repeats kept, ascending."""
    return edges.groupBy(F.col("src").alias("id")).agg(
        F.sort_array(F.collect_list("dst")).alias("neighbors"))


def neighbor_sets(edges: DataFrame, direction: str = "out") -> DataFrame:
    """``(id, neighbors)``: distinct neighbours, ascending.

    ``direction`` is ``out`` (accounts followed), ``in`` (followers) or
    ``both`` (the undirected neighbourhood).
    """
    pairs = edges.select("src", "dst")
    if direction == "in":
        key, val = "dst", "src"
    elif direction == "out":
        key, val = "src", "dst"
    elif direction == "both":
        pairs = symmetrize(pairs, flag=None)
        key, val = "src", "dst"
    else:
        raise ValueError("direction must be 'out', 'in' or 'both'")
    return pairs.groupBy(F.col(key).alias("id")).agg(
        F.sort_array(F.collect_set(val)).alias("neighbors"))
