"""Whom to follow: accounts that many of the accounts a user follows do follow.

Counting candidates means counting two-step paths, and there are far more of these
than edges.  So paths are never shuffled.  Users are dealt into groups, and each
group's task receives the follows of every account that somebody in it follows,
once.  It then sees all paths of its users and keeps only the best candidates.  A
user with very many paths is cut into slices by candidate; a slice is complete for
its candidates, and only the best few of each slice meet again.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from follownet.operators.edges import simple_pairs
from follownet.operators.skew import BROADCAST_KEYS, grid_join
from follownet.session import materialize, new_run_dir, settings

PATHS_PER_SLICE = 20_000_000
MOST_SLICES = (1 << 20) - 1
PATHS_PER_GROUP = 1_000_000


def _ranked(rows: DataFrame, keys: list[str], n: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("n_shared"), "suggested_id")
    return rows.withColumn("position", F.row_number().over(order)).where(F.col("position") <= n)


def follow_suggestions(edges: DataFrame, n: int = 10, paths_per_slice: int = PATHS_PER_SLICE,
                       groups: int | None = None) -> DataFrame:
    """``(id, position, suggested_id, n_shared)``: each user's ``n`` best accounts not followed yet.

    ``n_shared`` counts the accounts that the user follows and that follow the
    suggested one; equal counts go by id.  Self-loops and repeated edges add
    nothing.  Users without a candidate get no row.
    """
    spark = edges.sparkSession
    graph = materialize(simple_pairs(edges))
    out = graph.groupBy(F.col("src").alias("dst")).agg(F.count(F.lit(1)).alias("n_paths"))
    slices = F.least(F.ceil(F.col("n_paths") / paths_per_slice), F.lit(MOST_SLICES)).cast("long")
    users = materialize(graph.join(out, "dst").groupBy(F.col("src").alias("busy")).agg(F.sum("n_paths").alias("n_paths")))
    # More groups on a larger graph, so that a task's share of the paths stays the same.
    groups = groups or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                           math.ceil((users.agg(F.sum("n_paths")).first()[0] or 0) / PATHS_PER_GROUP))
    busy = materialize(users.select("busy", slices.alias("cut")).where("cut > 1"))
    busy = F.broadcast(busy) if busy.count() <= BROADCAST_KEYS else busy
    # A cell is a slice of a group's users with equally many slices: group, slices and slice in one number.
    dealt = (graph.join(busy, F.col("src") == F.col("busy"), "left")
             .selectExpr("src id", "dst via", f"pmod(xxhash64(src), {groups}) * 1099511627776 + coalesce(cut, 1) * 1048576 cells", "coalesce(cut, 1) cut"))
    needed = dealt.select("via", "cells", "cut").distinct()
    steps = (grid_join(needed, graph.select(F.col("src").alias("via"), F.col("dst").alias("suggested_id")), "via",
                       ["cells"], ["suggested_id"])
             .selectExpr("cells + pmod(xxhash64(suggested_id), cut) cell", "via", "suggested_id").repartition(groups, "cell"))
    firsts = (dealt.select(F.expr("explode(sequence(cells, cells + cut - 1))").alias("cell"), "id", "via")
              .repartition(groups, "cell"))
    known = dealt.selectExpr("cells + pmod(xxhash64(via), cut) cell", "id", "via suggested_id").repartition(groups, "cell")
    counts = (firsts.join(steps.hint("merge"), ["cell", "via"]).where("id <> suggested_id")
              .groupBy("cell", "id", "suggested_id").agg(F.count(F.lit(1)).alias("n_shared"))
              .join(known.hint("merge"), ["cell", "id", "suggested_id"], "left_anti"))
    path = new_run_dir(spark, "suggestions")
    # Rows dealt by cell are together for every key that contains the cell.
    with settings(spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false", "spark.sql.shuffle.partitions": groups}):
        _ranked(counts, ["cell", "id"], n).drop("position", "cell").write.parquet(path)
    return _ranked(spark.read.parquet(path), ["id"], n).select("id", "position", "suggested_id", "n_shared")
