"""How many pairs of users lie within each number of hops, from a sample of starting users.

The exact search from every user grows with the square of the user count.  Here it
starts from a bounded number of users.  Those with an outstanding number of follows
always take part, since a few of them can make up a large part of all pairs; the
others are drawn at random, and each stands for several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from follownet.operators.edges import simple_pairs
from follownet.operators.paths import DistanceSearch
from follownet.session import materialize

STARTS = 8192


def hop_distribution(edges: DataFrame, starts: int = STARTS, seed: int = 42, run_dir: str | None = None) -> DataFrame:
    """``(hops, reachable_pairs)``: an estimate of the ordered pairs within each number of hops.

    One row per number of hops up to the last that reaches somebody new.  The
    search starts from about ``starts`` users; with no more in the graph, the
    numbers are exact.  The number of pairs within one hop always is.
    """
    pairs = materialize(simple_pairs(edges))
    follows = materialize(pairs.groupBy("src").agg(F.count(F.lit(1)).alias("n")))
    users, n_pairs = follows.agg(F.count(F.lit(1)), F.sum("n")).first()
    # Fewer than a quarter of ``starts`` users can have more than this share of all follows.
    busy = F.col("n") * starts > 4 * (n_pairs or 0)
    chosen = materialize(follows.where(busy).select("src", F.lit(True).alias("busy")))
    others = follows.where(~busy)
    drawn = others.orderBy(F.xxhash64(F.lit(seed), "src"), "src").limit(starts).select("src", F.lit(False).alias("busy"))
    n_others = users - chosen.count()
    weight = max(1.0, n_others / starts)
    chosen = materialize(chosen.unionByName(drawn))
    search = DistanceSearch(pairs, chosen, run_dir)

    marked = [F.coalesce(F.bit_or(F.when((F.col("word") == i) & F.col("busy"), F.expr("shiftleft(1L, bit)"))), F.lit(0).cast("long")).alias(f"busy_{w}")
              for i, w in enumerate(search.words)]
    masks = search.sources.join(chosen, "src").groupBy("block").agg(*marked)
    reached = search.rounds.rounds(1, search.last).join(F.broadcast(masks), "block")
    sure = " + ".join(f"bit_count(coalesce({w}, 0L) & busy_{w})" for w in search.words)
    sampled = " + ".join(f"bit_count(coalesce({w}, 0L) & ~busy_{w})" for w in search.words)
    new = reached.groupBy(F.col("round").cast("int").alias("hops")).agg((F.sum(F.expr(sure)) + weight * F.sum(F.expr(sampled))).alias("new"))
    exact_first = F.when(F.col("hops") == 1, F.lit(float(n_pairs or 0))).otherwise(F.col("new"))
    return new.select("hops", F.sum(exact_first).over(Window.orderBy("hops")).alias("reachable_pairs"))


def effective_diameter(distribution: DataFrame, share: float = 0.9) -> DataFrame:
    """One row ``effective_diameter``: the fewest hops that hold ``share`` of all reachable pairs, null without any."""
    most = distribution.agg(F.max("reachable_pairs").alias("most"))
    return (distribution.join(F.broadcast(most), F.col("reachable_pairs") >= share * F.col("most"))
            .agg(F.min("hops").alias("effective_diameter")))
