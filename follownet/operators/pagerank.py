"""The follower graph's undamped rank recurrence, with a sink for dangling users.

With ``in(v)`` the rank that v's followers send it (each sends its rank
divided by its out-degree along every edge row), one round is::

    in(sink) = rank sent along edges into the sink, plus that of users with no out-edge
    rank'(sink) = in(sink)
    rank'(v)    = in(v) + in(sink) / N     if v is followed by someone
    rank'(v)    = rank(v)                  otherwise

There is no damping and no normalisation, so users nobody follows keep
their rank while still sending it on, and the total mass grows.  N counts
real users only.  The sink is not one of them: edges may lead into it, but an
edge out of it is an error.

A user's degrees travel with its rank, and the edge table keeps its layout
(:class:`follownet.operators.spread.PlacedEdges`), so a round shuffles one row
per user to the edges and one partial sum per user back.  Each finished round is
stored, so a stopped run resumes from its last round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from follownet.operators.spread import PlacedEdges
from follownet.session import RoundStore, materialize, new_run_dir, sized_shuffles


def user_table(edges: DataFrame, sink: int = 0, more_users: DataFrame | None = None) -> DataFrame:
    """``(id, out_deg, to_sink, has_in)`` for every real user, in one pass over the edges.

    ``to_sink`` counts a user's edge rows into the sink.  A user without edges
    gets one.  ``more_users`` adds ids that may be in no edge.
    """
    out_end = F.struct(F.col("src").alias("id"), F.lit(1).alias("o"), (F.col("dst") == sink).cast("int").alias("s"), F.lit(False).alias("i"))
    in_end = F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(0).alias("s"), F.lit(True).alias("i"))
    ends = edges.select(F.inline(F.array(out_end, in_end)))
    if more_users is not None:
        ends = ends.union(more_users.select("id", F.lit(0), F.lit(0), F.lit(False)))
    users = ends.where(F.col("id") != sink).groupBy("id").agg(
        F.sum("o").alias("out"), F.sum("s").alias("s"), F.max("i").alias("has_in"))
    dangling = F.col("out") == 0
    return users.select("id", F.when(dangling, 1).otherwise(F.col("out")).alias("out_deg"),
                        F.when(dangling, 1).otherwise(F.col("s")).alias("to_sink"), "has_in")


def check_sink(edges: DataFrame, sink: int = 0) -> None:
    """Raise if an edge starts at the sink."""
    if not edges.where(F.col("src") == sink).isEmpty():
        raise ValueError(f"sink id {sink} starts an edge; choose an id that follows nobody")


def _sink_row(edges: DataFrame, sink: int, value: Column | float, name: str) -> DataFrame:
    value = value if isinstance(value, Column) else F.lit(float(value))
    return edges.sparkSession.range(1).select(F.lit(sink).cast("long").alias("id"), value.alias(name))


def initial_ranks(edges: DataFrame, sink: int = 0) -> DataFrame:
    """``(id, rank)``: 1/N for each of the N users, 0 for the sink."""
    users = edges.select(F.explode(F.array("src", "dst")).alias("id")).where(F.col("id") != sink).distinct()
    n = users.agg(F.count(F.lit(1)).alias("n"))
    real = users.crossJoin(F.broadcast(n)).select("id", (F.lit(1.0) / F.col("n")).alias("rank"))
    return real.unionByName(_sink_row(edges, sink, 0.0, "rank"))


def rank_inflows(edges: DataFrame, ranks: DataFrame | None = None, sink: int = 0) -> DataFrame:
    """``(id, inflow)``: rank sent along edges per followed user, plus the sink's row.

    ``ranks`` are the starting ranks by default.  The sink row is present only if
    a user follows the sink or nobody.
    """
    with sized_shuffles(edges.sparkSession, edges.count()):
        return materialize(_inflows(edges, materialize(user_table(edges, sink)), ranks, sink))


def _inflows(edges: DataFrame, users: DataFrame, ranks: DataFrame | None, sink: int) -> DataFrame:
    if ranks is None:
        ranks = users.select("id", F.lit(1.0 / max(users.count(), 1)).alias("rank"))
    senders = ranks.join(users, "id").select("id", (F.col("rank") / F.col("out_deg")).alias("share"), "to_sink")
    flows = (edges.where(F.col("dst") != sink).join(senders, F.col("src") == F.col("id"))
             .groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("inflow")))
    into_sink = (senders.where("to_sink > 0").agg(F.sum(F.col("share") * F.col("to_sink")).alias("inflow"))
                 .where("inflow is not null"))
    return flows.unionByName(into_sink.select(F.lit(sink).cast("long").alias("id"), "inflow"))


def redistribute_dangling(inflows: DataFrame, n_users: int, sink: int = 0) -> DataFrame:
    """``(id, inflow)``: each followed user's inflow plus the sink's inflow / N."""
    share = inflows.where(F.col("id") == sink).agg((F.coalesce(F.sum("inflow"), F.lit(0.0)) / max(n_users, 1)).alias("share"))
    return (inflows.where(F.col("id") != sink).crossJoin(F.broadcast(share))
            .select("id", (F.col("inflow") + F.col("share")).alias("inflow")))


def dangling_redistribution(edges: DataFrame, sink: int = 0) -> DataFrame:
    """The first round's inflows after the sink's share is spread over followed users."""
    with sized_shuffles(edges.sparkSession, edges.count()):
        users = materialize(user_table(edges, sink))
        inflows = materialize(_inflows(edges, users, None, sink))
    return redistribute_dangling(inflows, users.count(), sink)


class RankRun:
    """One run of the recurrence, stored round by round under ``run_dir``.

    ``users`` adds users who may be in no edge.  ``hub_edges`` is the number of
    edges above which a user's edges are dealt over several tasks.
    """

    def __init__(self, edges: DataFrame, sink: int = 0, run_dir: str | None = None,
                 users: DataFrame | None = None, hub_edges: int | None = None):
        self.spark = edges.sparkSession
        self.sink = sink
        self.store = RoundStore(self.spark, run_dir or new_run_dir(self.spark, "pagerank"), "ranks")
        self.edges = edges.select("src", "dst")
        self.users = users
        self.hub_edges = hub_edges

    def _start(self) -> DataFrame:
        users = materialize(user_table(self.edges, self.sink, self.users))
        return users.select("id", F.lit(1.0 / max(users.count(), 1)).alias("rank"), F.lit(0.0).alias("change"),
                            "out_deg", "to_sink", "has_in")

    def _sink_state(self, rank: float) -> DataFrame:
        return _sink_row(self.edges, self.sink, rank, "rank").selectExpr(
            "id", "rank", "null change", "null out_deg", "null to_sink", "false has_in")

    def _save(self, state: DataFrame, mass: float, round_no: int) -> tuple[DataFrame, float]:
        """Store the users' ranks and the sink's, ``mass``; also return what the users send to the sink next."""
        seen = Observation()
        watched = state.observe(seen, F.sum(F.expr("rank * to_sink / out_deg")).alias("mass"))
        saved = self.store.save(watched.union(self._sink_state(mass)), round_no)
        return saved, seen.get["mass"] or 0.0

    def _round(self, graph: PlacedEdges, state: DataFrame, mass: float, n: int) -> DataFrame:
        users = state.where("out_deg is not null")
        sent = graph.send(users.where("out_deg > to_sink").selectExpr("id", "rank / out_deg inflow"))
        met = (users.selectExpr("id", "cast(null as double) inflow", "rank", "out_deg", "to_sink", "has_in")
               .union(sent.selectExpr("id", "inflow", "null", "null", "null", "null"))
               .groupBy("id").agg(*[F.expr(f"{f}({c}) {c}") for f, c in (
                   ("sum", "inflow"), ("max", "rank"), ("max", "out_deg"), ("max", "to_sink"), ("max", "has_in"))]))
        new = F.when(F.col("has_in"), F.coalesce("inflow", F.lit(0.0)) + mass / max(n, 1)).otherwise(F.col("rank"))
        return met.select("id", new.alias("rank"), F.abs(new - F.col("rank")).alias("change"),
                          "out_deg", "to_sink", "has_in")

    def run(self, iterations: int = 10) -> DataFrame:
        """``(id, rank)`` after ``iterations`` rounds, one row per user plus the sink."""
        last = self.store.last_round(iterations)
        if last < iterations:
            check_sink(self.edges, self.sink)
            if last < 0:
                state, mass = self._save(self._start(), 0.0, 0)
            else:
                state = self.store.load(last)
                mass = state.agg(F.sum(F.expr("rank * to_sink / out_deg"))).first()[0] or 0.0
            n = state.where("out_deg is not null").count()
            graph = PlacedEdges(self.edges.where(F.col("dst") != self.sink), hub_edges=self.hub_edges)
            with graph.layout():
                for r in range(max(last, 0) + 1, iterations + 1):
                    state, mass = self._save(self._round(graph, state, mass, n), mass, r)
        return self.store.load(iterations).select("id", "rank")

    def mass_history(self, iterations: int = 10) -> DataFrame:
        """``(iteration, total)``: the sum of all ranks, the sink's included, after each round."""
        return self._history(iterations, F.sum("rank").alias("total"))

    def change_history(self, iterations: int = 10) -> DataFrame:
        """``(iteration, max_change)``: how far any user's rank moved in each round, the sink left out."""
        return self._history(iterations, F.max("change").alias("max_change"))

    def _history(self, iterations: int, figure: Column) -> DataFrame:
        self.run(iterations)
        return self.store.rounds(1, iterations).groupBy(F.col("round").cast("int").alias("iteration")).agg(figure)


def pagerank(edges: DataFrame, iterations: int = 10, sink: int = 0, run_dir: str | None = None) -> DataFrame:
    """``(id, rank)`` after ``iterations`` rounds; see the module docstring."""
    return RankRun(edges, sink, run_dir).run(iterations)


def rank_mass(edges: DataFrame, iterations: int = 10, sink: int = 0, run_dir: str | None = None) -> DataFrame:
    return RankRun(edges, sink, run_dir).mass_history(iterations)


def top_ranks(ranks: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` highest ranks, ties by id (a distributed top-k).

    Ranks that agree in twelve significant digits are ties: sums in another
    order differ in the last digits.
    """
    digits = F.format_string("%.11e", F.col("rank")).cast("double")
    return ranks.orderBy(digits.desc(), F.col("id").asc()).limit(n)
