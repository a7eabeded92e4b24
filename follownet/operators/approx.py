"""Approximate summaries for edge tables too large for exact answers.

Distinct users use HyperLogLog++ (``approx_count_distinct``) and degree
quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``): both
are fixed-size partial aggregates merged across tasks.  Heavy hitters use a
partial count per task, which is exact and already bounded by the number of
distinct accounts.  The triangle estimate draws a fixed number of
wedges and looks up which of them an edge closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from follownet.operators.degrees import degree_counts
from follownet.operators.edges import drop_self_loops
from follownet.operators.triangles import oriented_edges, undirected_triangles
from follownet.session import materialize


def approx_distinct_users(edges: DataFrame, rsd: float = 0.01, by: str = "src") -> DataFrame:
    """One row ``estimate``: approximate number of distinct ``by`` ids."""
    return edges.agg(F.approx_count_distinct(F.col(by), rsd).cast("double").alias("estimate"))


def approx_degree_quantiles(edges: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999),
                            accuracy: int = 10_000, by: str = "src") -> DataFrame:
    """``(quantile, degree)`` of the per-user degree distribution."""
    degrees = degree_counts(edges, by)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = degrees.agg(F.percentile_approx("degree", qs, accuracy).alias("d"))
    return est.select(F.inline(F.arrays_zip(qs.alias("quantile"), F.col("d").alias("degree")))).select(
        F.col("quantile").cast("double"), F.col("degree").cast("long"))


def approx_top_followed(edges: DataFrame, n: int = 100) -> DataFrame:
    """``(id, estimate)`` for the ``n`` accounts receiving the most rows."""
    deg = degree_counts(edges, "dst")
    return (deg.orderBy(F.col("degree").desc(), F.col("id").asc()).limit(n)
            .select("id", F.col("degree").cast("double").alias("estimate")))


# Wedges drawn first for a triangle estimate, and how many of the drawn ones have to be closed.
SAMPLED_WEDGES = 1_000_000
CLOSED_WEDGES = 3000


def _closed(oriented: DataFrame, centres: DataFrame, share: float, seed: int) -> int:
    """How many of the drawn pairs of out-neighbours are joined by an edge; ``share`` of all pairs are drawn."""
    def uniform(*of: str):
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *(F.lit(c) if c.isdigit() else F.col(c) for c in of)), 11) / float(1 << 53)

    draws = F.floor(F.col("pairs") * share + uniform("x"))
    drawn = (centres.withColumn("draws", draws).where("draws > 0")
             .select("x", "d", F.explode(F.sequence(F.lit(1).cast("long"), "draws")).alias("draw"))
             .select("x", F.floor(uniform("x", "draw", "1") * F.col("d")).alias("i"),
                     F.floor(uniform("x", "draw", "2") * (F.col("d") - 1)).alias("j"))
             .withColumn("j", F.when(F.col("j") >= F.col("i"), F.col("j") + 1).otherwise(F.col("j")))
             .select("x", F.least("i", "j").alias("i"), F.greatest("i", "j").alias("j")))
    placed = oriented.select("x", "y", (F.row_number().over(Window.partitionBy("x").orderBy("ry")) - 1).cast("long").alias("place"))
    ends = (drawn.join(placed.select("x", F.col("place").alias("i"), F.col("y").alias("u")), ["x", "i"])
            .join(placed.select("x", F.col("place").alias("j"), F.col("y").alias("v")), ["x", "j"]))
    return ends.join(oriented.select(F.col("x").alias("u"), F.col("y").alias("v")), ["u", "v"]).count()


def approx_triangle_count(edges: DataFrame, wedges: int = SAMPLED_WEDGES, seed: int = 7, closed: int = CLOSED_WEDGES) -> DataFrame:
    """One row ``estimate`` of the undirected triangle count.

    With edges oriented from lower to higher ``(degree, id)``, each triangle is
    exactly one closed pair of a user's out-neighbours.  About ``wedges`` such
    pairs are drawn, spread over users in proportion to how many they have, and
    the share that an edge closes is scaled to all pairs.  The error depends only
    on how many drawn pairs are closed, about 2 % for 3000.  Where fewer than
    ``closed`` are, more pairs are drawn; once that would be as many as there
    are, all triangles are counted instead.
    """
    spark = edges.sparkSession
    oriented = materialize(oriented_edges(drop_self_loops(edges.select("src", "dst"))).select("x", "y", "ry"))
    centres = (oriented.groupBy("x").agg(F.count(F.lit(1)).alias("d")).where("d > 1")
               .withColumn("pairs", F.expr("d * (d - 1) div 2")))
    total = centres.agg(F.sum("pairs")).first()[0] or 0
    while wedges < total:
        found = _closed(oriented, centres, wedges / total, seed)
        if found >= closed:
            return spark.range(1).select(F.lit(found * total / wedges).alias("estimate"))
        wedges *= min(100, max(2, 2 * closed // max(found, 1)))
        seed += 1
    return undirected_triangles(edges).agg(F.count(F.lit(1)).cast("double").alias("estimate"))
