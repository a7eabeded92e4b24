"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every end of the links ``(a, b)`` with the smallest value it can reach: ``(node, component)``.

    Each round first ties the larger neighbours of a node to the smallest one,
    then the smaller neighbours, so paths shrink by a large factor per round.  Each round is
    written to the shared work folder.  No node's neighbours are ever gathered:
    a node needs only their minimum, which is aggregated before the shuffle.
    """
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    edges = stored(links.where("a <> b").select(low, high).distinct(), "components")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(low, high))")).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = state
        both = edges.selectExpr("low u", "high v").unionByName(edges.selectExpr("high u", "low v"))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(smallest, "u").where("v <> m").selectExpr("m low", "v high").distinct()
        smallest = larger.groupBy("high").agg(F.min("low").alias("m"))
        smaller = larger.join(smallest, "high")
        edges = stored(smaller.where("low <> m").selectExpr("m low", "low high")
                       .unionByName(smallest.selectExpr("m low", "high")).distinct(), "components")
