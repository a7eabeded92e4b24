"""Values that travel along the edges of a graph, round by round, until nothing changes.

Distances, reachability and component labels all follow one pattern: users hold
values, a round sends the values that are new along the edges, and the receivers
keep what improves on theirs.  Two things make a round cheap on a large graph:

* :class:`PlacedEdges` is shuffled and sorted once.  Its stored copy keeps that
  layout, so a round moves the values to the edges and never the edges.
* Only news travels.  What users already know lies in a stored table with its own
  fixed layout, which a round scans in place; news of later rounds is folded into
  it each time it has grown by half.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.session import RoundStore, settings, shared_dir

EDGES_PER_PARTITION = 1_000_000
FOLDED_ROWS = 1_000_000  # less news than this is merged anew in each round


class PlacedEdges:
    """Edges ``(src, dst, ...)`` that stay hash-partitioned and sorted by ``(src, slot)``.

    A user with more edges than an average partition holds is a hub: its edges
    are dealt over several slots.  There are fewer hubs than partitions, so the
    table of hubs that :meth:`send` broadcasts is small at every graph size.
    ``keep`` names further columns that the edges carry.
    """

    def __init__(self, edges: DataFrame, keep: tuple[str, ...] = (), partitions: int | None = None,
                 hub_edges: int | None = None):
        self.spark = edges.sparkSession
        shared_dir(self.spark)
        out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
        self.n_edges = int(out.agg(F.sum("n")).first()[0] or 0)
        # One partition per core at least, and no more than the session's shuffles use.
        wanted = max(self.spark.sparkContext.defaultParallelism, math.ceil(self.n_edges / EDGES_PER_PARTITION))
        self.partitions = partitions or min(wanted, int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        share = hub_edges or max(1, math.ceil(self.n_edges / self.partitions))
        self.hubs = out.where(F.col("n") > share).select(
            F.col("src").alias("hub"), F.ceil(F.col("n") / share).cast("int").alias("slots")).checkpoint()
        slots = F.coalesce("slots", F.lit(1))
        with self.layout():
            self.edges = (edges.join(F.broadcast(self.hubs), F.col("src") == F.col("hub"), "left")
                          .select("src", F.pmod(F.xxhash64("dst"), slots).cast("int").alias("slot"), "dst", *keep)
                          .repartition(self.partitions, "src", "slot").sortWithinPartitions("src", "slot").checkpoint())

    def layout(self):
        """Settings under which stored tables keep their partitioning and joins use it."""
        return settings(self.spark, {"spark.sql.adaptive.enabled": "false",
                                     "spark.sql.shuffle.partitions": self.partitions})

    def send(self, rows: DataFrame) -> DataFrame:
        """``rows`` of user ``id`` at the other end of each of its edges, plus the columns the edges carry.

        Run the result under :meth:`layout`; then only ``rows`` are shuffled.
        """
        extra = [c for c in self.edges.columns if c not in ("src", "slot", "dst")]
        dealt = (rows.join(F.broadcast(self.hubs), F.col("id") == F.col("hub"), "left")
                 .withColumn("at", F.explode(F.sequence(F.lit(0), F.coalesce("slots", F.lit(1)) - 1))))
        met = dealt.join(self.edges.hint("merge"), (F.col("id") == F.col("src")) & (F.col("at") == F.col("slot")))
        return met.select(*[F.col("dst").alias("id") if c == "id" else F.col(c) for c in rows.columns], *extra)


def spread(graph: PlacedEdges, store: RoundStore, start: DataFrame, values: list[str], merge: str, news: str,
           last_hop: int | None = None, max_rounds: int | None = None) -> int:
    """Send the values of ``start`` along the edges until no user learns anything new.

    ``start`` holds the key columns, ``id`` among them, and ``values``, all longs.
    ``merge`` is the SQL aggregate that combines values which meet at one key, such
    as ``min({value})``; ``news`` is the part of ``{value}`` that ``{known}`` does
    not hold yet, or null.  Round r of ``store`` holds what was new after r hops,
    and the number of the last round is returned.  A store with finished rounds is
    continued.  ``last_hop`` ends the search early; ``max_rounds`` makes an
    unfinished search fail.
    """
    keys = [c for c in start.columns if c not in values]
    any_news = f"coalesce({', '.join(values)}) is not null"
    learn = [news.format(value=v, known=f"known_{v}") + f" {v}" for v in values]
    merged = [merge.format(value=v) + f" {v}" for v in values]
    hop = store.last_round(last_hop)
    with graph.layout():
        if hop < 0:
            store.save(start, 0)
            hop = 0
        known, folded, n_known, n_later = None, -1, 0, 0
        while True:
            fresh = store.load(hop)
            n_fresh = fresh.count()
            if n_fresh == 0 or (last_hop is not None and hop >= last_hop):
                return hop
            if max_rounds is not None and hop >= max_rounds:
                raise RuntimeError(f"search stopped by max_rounds={max_rounds} before reaching everything")
            n_later += n_fresh
            if n_later > max(FOLDED_ROWS, n_known / 2):
                known = (store.rounds(0, hop).groupBy(*keys).agg(*[F.expr(merge.format(value=v)).alias(f"known_{v}") for v in values])
                         .repartition(graph.partitions, *keys).sortWithinPartitions(*keys).checkpoint())
                folded, n_known, n_later = hop, known.count(), 0
            sent = graph.send(fresh).selectExpr(*keys, *values, *[f"null known_{v}" for v in values])
            later = store.rounds(folded + 1, hop).selectExpr(*keys, *[f"null {v}" for v in values], *[f"{v} known_{v}" for v in values])
            learned = (sent.union(later).groupBy(*keys)
                       .agg(*map(F.expr, merged), *[F.expr(merge.format(value=f"known_{v}") + f" known_{v}") for v in values])
                       .selectExpr(*keys, *learn).where(any_news))
            if known is not None:
                learned = learned.join(known.hint("merge"), keys, "left").selectExpr(*keys, *learn).where(any_news)
            store.save(learned, hop + 1)
            hop += 1
