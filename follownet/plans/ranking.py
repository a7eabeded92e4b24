"""Rank reports: the undamped recurrence on the stored edge export.

Sink id 0 collects the rank of users with no out-edge; ten rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from follownet.operators import pagerank as pr
from follownet.sources.tables import read_edges_table

SINK = 0
ROUNDS = 10
TOP_N = 100

_EDGES = "(SELECT src, dst FROM follow_edges WHERE dst IS NOT NULL)"
_V = f"(SELECT src AS id FROM {_EDGES} e1 UNION SELECT dst FROM {_EDGES} e2)"
_OUT = f"(SELECT src, COUNT(*) AS out_deg FROM {_EDGES} e GROUP BY src)"


def initial_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1/N per user and 0 for the sink."""
    return pr.initial_ranks(read_edges_table(spark, tables_dir, False), SINK)


INITIAL_RANKS_SQL = f"""
SELECT id, 1.0 / (SELECT COUNT(*) FROM {_V} v0) AS rank FROM {_V} v
UNION ALL SELECT {SINK}, 0.0
"""


def rank_inflows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-round inflow per followed user, and the sink's dangling mass."""
    return pr.rank_inflows(read_edges_table(spark, tables_dir, False), sink=SINK)


RANK_INFLOWS_SQL = f"""
WITH n AS (SELECT COUNT(*) AS n FROM {_V} v),
flows AS (SELECT e.dst AS id, SUM((1.0 / n.n) / o.out_deg) AS inflow
          FROM {_EDGES} e JOIN {_OUT} o ON o.src = e.src CROSS JOIN n GROUP BY e.dst),
dangling AS (SELECT COUNT(*) AS k, COUNT(*) * 1.0 / MAX(n.n) AS mass
             FROM {_V} v CROSS JOIN n WHERE v.id NOT IN (SELECT src FROM {_OUT} o2))
SELECT id, inflow FROM flows
UNION ALL SELECT {SINK}, mass FROM dangling WHERE k > 0
"""


def dangling_redistribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-round inflow per followed user plus the sink's inflow spread evenly."""
    return pr.dangling_redistribution(read_edges_table(spark, tables_dir, False), SINK)


DANGLING_REDISTRIBUTION_SQL = f"""
WITH r AS ({RANK_INFLOWS_SQL}),
n AS (SELECT COUNT(*) AS n FROM {_V} v),
s AS (SELECT COALESCE(SUM(inflow), 0.0) AS s FROM r WHERE id = {SINK})
SELECT r.id, r.inflow + s.s / n.n AS inflow FROM r CROSS JOIN s CROSS JOIN n WHERE r.id <> {SINK}
"""


def follower_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks after ten rounds, the sink included."""
    return pr.pagerank(read_edges_table(spark, tables_dir, False), ROUNDS, SINK)


def follower_rank_mass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rank after each of the ten rounds."""
    return pr.rank_mass(read_edges_table(spark, tables_dir, False), ROUNDS, SINK)


def rank_convergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per round, how far any user's rank moved, to choose the number of rounds."""
    return pr.RankRun(read_edges_table(spark, tables_dir, False), SINK).change_history(ROUNDS)


def _rank_rounds_sql(rounds: int) -> str:
    """The recurrence written out round by round, for graphs small enough to check."""
    steps = ["r0 AS MATERIALIZED (SELECT id, 1.0::DOUBLE / (SELECT COUNT(*) FROM v) AS rank FROM v)"]
    for i in range(1, rounds + 1):
        steps.append(f"""s{i} AS (SELECT COALESCE(SUM(rank), 0) / (SELECT COUNT(*) FROM v) AS s
    FROM r{i - 1} WHERE id NOT IN (SELECT src FROM o)),
f{i} AS (SELECT e.dst AS id, SUM(r.rank / o.out_deg) AS inflow FROM {_EDGES} e JOIN o ON o.src = e.src
    JOIN r{i - 1} r ON r.id = e.src GROUP BY e.dst),
r{i} AS MATERIALIZED (SELECT r.id, CASE WHEN f.id IS NULL THEN r.rank ELSE f.inflow + s.s END AS rank
    FROM r{i - 1} r LEFT JOIN f{i} f ON f.id = r.id CROSS JOIN s{i} s)""")
    return f"WITH v AS MATERIALIZED {_V}, o AS MATERIALIZED {_OUT}, " + ",\n".join(steps)


RANK_CONVERGENCE_SQL = _rank_rounds_sql(ROUNDS) + " UNION ALL ".join(
    f"\nSELECT {i} AS iteration, MAX(ABS(a.rank - b.rank)) AS max_change FROM r{i} a JOIN r{i - 1} b ON b.id = a.id"
    for i in range(1, ROUNDS + 1))


def top_ranked_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 highest ranks after ten rounds, ties by id."""
    return pr.top_ranks(follower_pagerank(spark, tables_dir), TOP_N)
