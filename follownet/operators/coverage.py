"""Choose accounts whose followers together make up a large audience.

Each choice takes the account that adds most users not reached yet.  What an account
can add never exceeds its number of followers, so the accounts with most followers
are enough as candidates as long as each choice adds more than the largest account
left out could.  Followers who follow the same candidates are counted as one row,
which makes a choice a small aggregate without a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.operators.edges import simple_pairs
from follownet.session import materialize

CANDIDATES = 1000
BROADCAST_CANDIDATES = 500_000


def _choices(audiences: DataFrame, n: int, left_out: int) -> tuple[list[tuple[int, int]], bool]:
    """Greedy choices ``(id, users added)``, and whether no account with ``left_out`` followers could change them."""
    chosen: list[tuple[int, int]] = []
    while len(chosen) < n:
        taken = F.array(*(F.lit(i) for i, _ in chosen)).cast("array<long>")
        best = (audiences.where(~F.arrays_overlap("accounts", taken)).select(F.explode("accounts").alias("id"), "users")
                .groupBy("id").agg(F.sum("users").alias("added")).orderBy(F.desc("added"), "id").first())
        if (best.added if best else 0) <= left_out:
            return chosen, left_out == 0
        chosen.append((best.id, best.added))
    return chosen, True


def widest_reach(edges: DataFrame, n: int = 20, candidates: int = CANDIDATES) -> DataFrame:
    """``(position, id, n_followers, n_new, n_reached)`` of up to ``n`` accounts, chosen one after another.

    Ties go to the smallest id, and the choice ends when no account adds a user.
    If the ``candidates`` largest accounts are too few to be sure of every choice,
    ten times as many are tried.
    """
    spark = edges.sparkSession
    pairs = materialize(simple_pairs(edges))
    sizes = materialize(pairs.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("n_followers")))
    while True:
        largest = materialize(sizes.orderBy(F.desc("n_followers"), "id").limit(candidates + 1))
        left_out = largest.agg(F.min("n_followers")).first()[0] if largest.count() > candidates else 0
        wanted = largest.where(F.col("n_followers") >= left_out).select(F.col("id").alias("dst"))
        wanted = F.broadcast(wanted) if candidates <= BROADCAST_CANDIDATES else wanted
        audiences = materialize(pairs.join(wanted, "dst").groupBy("src").agg(F.array_sort(F.collect_list("dst")).alias("accounts"))
                                .groupBy("accounts").agg(F.count(F.lit(1)).alias("users")))
        chosen, sure = _choices(audiences, n, left_out)
        if sure:
            break
        candidates *= 10
    followers = {r.id: r.n_followers for r in sizes.where(F.col("id").isin([i for i, _ in chosen])).collect()} if chosen else {}
    rows, reached = [], 0
    for position, (account, added) in enumerate(chosen, start=1):
        reached += added
        rows.append((position, account, followers[account], added, reached))
    return spark.createDataFrame(rows, "position int, id long, n_followers long, n_new long, n_reached long")
